"""A store of token ids with keyed access in constant time.

A store is a folder of shards. Each shard holds the documents of one range of ids, in
ascending order, as two files:

* ``<shard>.ids``: the ids of all its documents end to end, little-endian unsigned
  integers without any header, so any reader can map the file into memory; 16 bits each if the
  vocabulary fits, else 32;
* ``<shard>.idx``: a numpy archive with the documents' keys and offsets in file order, and a
  minimal perfect hash over the distinct keys. The hash sends each key to its own slot of a
  table as long as the keys; the slot holds a 32-bit fingerprint of the key, which tells an
  unknown key with an error of 2^-32, and the number of the key's first document.

The hash is of the "hash and displace" kind: keys fall into small buckets, and each bucket
stores the seed that sends all of its keys to free slots. A lookup computes two hashes and
reads one seed and one slot, however many documents there are.

Tasks write under names of their own and report them; the manifest, written by Spark, lists
only what successful tasks reported. Files of a task that was lost or run twice are never read.
"""

from __future__ import annotations

import io
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightlens.llm.common import map_rows
from flightlens.llm.tokens import ID_BYTES, encode_rows, vocabulary_size

_SHARD = "shard int, file string, n_docs long, n_ids long"
_KEYS_PER_BUCKET = 4


def _mixed(keys: np.ndarray, seed: np.ndarray | int) -> np.ndarray:
    """A 64-bit hash of integer keys under a seed (the finaliser of SplitMix64)."""
    x = keys.astype(np.uint64) + (np.atleast_1d(seed).astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class KeyIndex:
    """A minimal perfect hash from distinct integer keys to numbers."""

    def __init__(self, seeds: np.ndarray, fingerprints: np.ndarray, values: np.ndarray):
        self.seeds, self.fingerprints, self.values = seeds, fingerprints, values

    @classmethod
    def build(cls, keys: np.ndarray, values: np.ndarray) -> KeyIndex:
        n = len(keys)
        seeds = np.zeros(max(1, -(-n // _KEYS_PER_BUCKET)), np.uint32)
        bucket = (_mixed(keys, 0) % np.uint64(len(seeds))).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        sizes = np.bincount(bucket, minlength=len(seeds))
        ends = np.cumsum(sizes)
        taken, slot_of = np.zeros(n, bool), np.zeros(n, np.int64)
        for b in np.argsort(-sizes, kind="stable"):  # full buckets first, while slots abound
            if not sizes[b]:
                break
            own = order[ends[b] - sizes[b] : ends[b]]
            first = 1
            while True:
                tried = np.arange(first, first + 64)
                slots = (_mixed(keys[own][None, :], tried[:, None]) % np.uint64(n)).astype(np.int64)
                free = ~taken[slots].any(axis=1)
                if len(own) > 1:
                    ordered = np.sort(slots, axis=1)
                    free &= (ordered[:, 1:] != ordered[:, :-1]).all(axis=1)
                if free.any():
                    i = int(free.argmax())
                    seeds[b], slot_of[own] = tried[i], slots[i]
                    taken[slots[i]] = True
                    break
                first += 64
        fingerprints, placed = np.zeros(n, np.uint32), np.zeros(n, np.int64)
        fingerprints[slot_of] = _fingerprint(keys)
        placed[slot_of] = values
        return cls(seeds, fingerprints, placed)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, or -1 for a key that the index does not hold."""
        if not len(self.values) or not len(keys):
            return np.full(len(keys), -1, np.int64)
        seed = self.seeds[(_mixed(keys, 0) % np.uint64(len(self.seeds))).astype(np.int64)]
        slot = (_mixed(keys, seed) % np.uint64(len(self.values))).astype(np.int64)
        return np.where(self.fingerprints[slot] == _fingerprint(keys), self.values[slot], -1)


def _fingerprint(keys: np.ndarray) -> np.ndarray:
    return (_mixed(keys, 0xF1A6) >> np.uint64(32)).astype(np.uint32)


def _open(folder: str):
    """File system and path of a folder; a plain path is local."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(folder)


class Shard:
    """One shard, opened for reading."""

    def __init__(self, folder: str, file: str):
        self.files, root = _open(folder)
        self.path = f"{root}/{file}"
        with self.files.open_input_stream(f"{self.path}.idx") as f:
            index = np.load(io.BytesIO(f.read()))
        self.keys, self.keyed, self.offsets = index["keys"], index["keyed"], index["offsets"]
        self.kind = np.dtype(str(index["kind"]))
        self.index = KeyIndex(index["seeds"], index["fingerprints"], index["values"])

    def number(self, key: int) -> int:
        """Number of the first document with this key, or -1."""
        return int(self.index.find(np.array([key], np.int64))[0])

    def read(self, number: int) -> np.ndarray:
        """The ids of one document, read from its place in the file."""
        start, stop = self.offsets[number : number + 2].tolist()
        with self.files.open_input_file(f"{self.path}.ids") as f:
            f.seek(start * self.kind.itemsize)
            return np.frombuffer(f.read((stop - start) * self.kind.itemsize), self.kind).astype("<u4")

    def stream(self) -> Iterator[np.ndarray]:
        """The ids of every document in file order."""
        with self.files.open_input_stream(f"{self.path}.ids", buffer_size=1 << 20) as f:
            for n in np.diff(self.offsets).tolist():
                yield np.frombuffer(f.read(n * self.kind.itemsize), self.kind).astype("<u4")


def write_store(docs: DataFrame, folder: str, tokenizer: str, *, end_id: int = 1, shards: int | None = None) -> None:
    """Encode every document and write the store into ``folder``, which must be new.

    ``docs`` has doc_id and text; documents go to ``shards`` ranges of doc_id (by default
    as many as the session's shuffle partitions) and each ends with ``end_id``. A null or
    empty text is stored as the end id alone. Rows that repeat a doc_id lie side by side;
    its key leads to the first. Rows without a doc_id come first and have no key. The
    folder must be one that all executors share.
    """
    spark = docs.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def work(rows):
        name, keys, offsets = f"shard-{uuid.uuid4().hex}", [], [0]
        kind = "<u2" if max(vocabulary_size(tokenizer), end_id + 1) <= 1 << 16 else "<u4"
        files, root = _open(folder)
        files.create_dir(root, recursive=True)
        shard = None
        with files.open_output_stream(f"{root}/{name}.ids", buffer_size=1 << 20) as f:
            for shard, doc_id, ids in encode_rows(rows, tokenizer, end_id):
                f.write(np.frombuffer(ids, "<u4").astype(kind).tobytes())
                keys.append(doc_id)
                offsets.append(offsets[-1] + len(ids) // ID_BYTES)
        if shard is None:
            return
        keyed = np.array([k is not None for k in keys])
        stored = np.array([k or 0 for k in keys], np.int64)
        distinct, first = np.unique(stored[keyed], return_index=True)
        index = KeyIndex.build(distinct, np.flatnonzero(keyed)[first])
        with files.open_output_stream(f"{root}/{name}.idx") as f:
            held = io.BytesIO()
            np.savez(
                held, keys=stored, keyed=keyed, offsets=np.array(offsets, np.int64), kind=np.array(kind),
                seeds=index.seeds, fingerprints=index.fingerprints, values=index.values,
            )
            f.write(held.getbuffer())
        yield shard, name, len(keys), offsets[-1]

    ranged = docs.select("doc_id", "text").repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id", "text")
    ranged = ranged.select(F.spark_partition_id().alias("shard"), "doc_id", "text")
    map_rows(ranged, ["shard", "doc_id", "text"], _SHARD, work).write.parquet(f"{folder.rstrip('/')}/manifest")


def manifest(spark: SparkSession, folder: str) -> DataFrame:
    """One row per shard in key order: shard, file, n_docs, n_ids and start, the ids of all shards before it."""
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    table = spark.read.schema(_SHARD).parquet(f"{folder.rstrip('/')}/manifest")
    return table.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_store(spark: SparkSession, folder: str) -> DataFrame:
    """One row per stored document, from the files alone, one task per shard.

    Columns: doc_id, start (ids of all documents before it), n_tokens, ids_crc32 (of its
    ids as stored) and found, whether its key leads to it through the index (null for rows
    without a key; a repeated doc_id leads to its first row).
    """

    def work(rows):
        for file, start in rows:
            shard = Shard(folder, file)
            numbers = shard.index.find(shard.keys)
            first = np.where(shard.keyed, numbers, -1)
            found = (first >= 0) & (shard.keys[first] == shard.keys)
            columns = shard.keys.tolist(), shard.keyed.tolist(), shard.offsets.tolist(), found.tolist()
            for key, keyed, offset, hit, ids in zip(*columns, shard.stream()):
                yield key if keyed else None, start + offset, len(ids), zlib.crc32(ids), hit if keyed else None

    table = manifest(spark, folder)
    shards = max(1, table.count())
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long, found boolean"
    return map_rows(table.repartitionById(shards, "shard"), ["file", "start"], schema, work)
