"""Language-model scores from class-based word n-grams (Brown clustering by exchange).

Each word belongs to one class. A text's probability is that of its sequence of classes, each
given the two before it, times that of each word within its class. There are so few classes
that three in a row are seen often, where three words hardly ever are.

How words get their classes:
* The ``core`` most frequent words are clustered by exchange: each word in turn moves to the
  class that makes the corpus most likely, judged by which core words follow each other.
* From there all ``frequent`` words are clustered by exchange, over the whole text. In a pass, Spark
  gathers the neighbours of each word, and all words move at once to the class that is best for them.
  Passes follow each other for as long as they make the corpus notably more likely.
* Words that are rarer still, and unknown ones, share a few classes by their shape (last sign, accents).

All counts cover the whole training text. What is sent to every task is bounded by ``frequent``
words and the number of classes. The counts of rarer words, which grow with the corpus, stay in
a table that is joined to the rare words of the texts; as every frequent word is known to the
tasks, no word in that join is common.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.llm.common import stored
from flightlens.llm.word_arrays import count_words, lowered, split_words, text_blocks

END = "\n"  # ends every text; no word holds it
SHAPES = 8
_BLOCK = 2 << 20  # bytes of text that a task works on at once
_TOGETHER = 4096  # words whose classes are chosen in one task
_STEPS = 8  # frequencies are told apart in steps of an eighth of a doubling
ADDED = 0.1  # added to the count of every word, and of one unknown word


def shapes_of(words: pa.Array) -> np.ndarray:
    """One of ``SHAPES`` classes for each word: letter, comma, stop or another sign last; accents or not."""
    words = words.cast(pa.large_binary())
    ends = np.frombuffer(words.buffers()[1], np.int64)[words.offset : words.offset + len(words) + 1]
    last = np.frombuffer(words.buffers()[2] or b"", np.uint8)[ends[1:] - 1] if len(words) else np.zeros(0, np.uint8)
    kind = np.select([last == ord(","), last == ord("."), last > ord("`")], [1, 2, 0], 3)
    return kind + 4 * ~pc.string_is_ascii(words.cast(pa.large_string())).to_numpy(zero_copy_only=False)


@dataclass(frozen=True)
class WordIds:
    """Numbers of the frequent words. Any other word gives minus one, less its shape."""

    words: pa.Array

    @property
    def end(self) -> int:
        """The number of the end of a text."""
        return len(self.words)

    def number(self, words: pa.Array) -> np.ndarray:
        numbers = pc.index_in(words, value_set=self.words)
        out = pc.fill_null(numbers, -1).to_numpy().astype(np.int64)
        rare = out < 0
        out[rare] -= shapes_of(words.filter(pa.array(rare)))
        return out

    def sequence(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """The texts as one row of numbers, where each begins, and all words.

        Each text has two ends before it, which stand for what goes before its first words, and one behind.
        """
        words, lengths = split_words(lowered(texts))
        starts = np.cumsum(np.append(0, lengths + 3))
        row = np.full(starts[-1], self.end)
        row[np.arange(len(words)) + np.repeat(3 * np.arange(len(lengths)) + 2, lengths)] = self.number(words)
        return row, starts[:-1], words


def token_counts(docs: DataFrame) -> DataFrame:
    """word and n over all texts: lower-cased words, and ``END`` once a text."""
    ends = docs.agg(F.count(F.lit(1)).alias("n")).where("n > 0").select(F.lit(END).alias("word"), "n")
    return count_words(docs).unionByName(ends)


def _step(n: Column | str) -> Column:
    return F.floor(F.log2(n) * _STEPS)


def frequent_words(counts: DataFrame, most: int) -> list[tuple[str, int]]:
    """Up to ``most`` words with all words that are as frequent or more, most frequent first.

    A word of over 64 bytes never counts as frequent, so the size of the list is bounded too.
    """
    short = counts.where((F.octet_length("word") <= 64) & (F.col("word") != END))
    steps = short.groupBy(_step("n").alias("step")).count().orderBy(F.desc("step")).collect()
    total, least = 0, None
    for step, words in steps:
        total += words
        if total > most:
            break
        least = step
    if least is None:
        return []
    found = short.where(_step("n") >= least).select("word", "n").toArrow()
    return sorted(zip(*(c.to_pylist() for c in found.columns)), key=lambda r: (-r[1], r[0]))


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def joining_gains(joint: np.ndarray, of: np.ndarray, out: np.ndarray, into: np.ndarray, own: np.ndarray) -> np.ndarray:
    """How much more likely the corpus gets if a word, taken out of its class, joins each class: [word, class].

    ``joint[a, b]`` counts how often class b follows class a. For each word, ``of`` is its class,
    ``out`` and ``into`` count the classes behind and before it, and ``own`` how often it follows itself.
    """
    word = np.arange(len(of))
    left = np.repeat(joint[None].astype(float), len(of), 0)
    left[word, of] -= out
    left[word, :, of] -= into
    left[word, of, of] += own
    out, into, own = out.astype(float), into.astype(float), own[:, None]
    out[word, of] -= own[:, 0]
    into[word, of] -= own[:, 0]
    now = _xlogx(left)
    gain = (_xlogx(left + out[:, None]) - now).sum(2) + (_xlogx(left + into[:, :, None]) - now).sum(1)
    both = left.diagonal(0, 1, 2)  # a self-pair lands on the diagonal
    gain += _xlogx(both + out + into + own) - _xlogx(both + out) - _xlogx(both + into) + _xlogx(both)
    # The pairs that others form with the word count for their classes wherever it goes.
    for sums, added in ((left.sum(2) + into, out), (left.sum(1) + out, into)):
        gain -= _xlogx(sums + added.sum(1, keepdims=True) + own) - _xlogx(sums)
    return gain


def exchange(pairs: np.ndarray, classes: int, passes: int = 12) -> np.ndarray:
    """Cluster words by exchange; ``pairs[a, b]`` counts how often word b follows word a.

    Returns the class of each word, 0 to ``classes`` - 1. Every move makes the corpus more
    likely, so the passes end once none does. Words start out dealt in turn by frequency.
    """
    words = len(pairs)
    of = np.arange(words) % classes
    member = np.eye(classes)[of]
    after, before = pairs @ member, pairs.T @ member  # [word, class] that follows, goes before
    joint = member.T @ after
    own = np.diag(pairs).astype(float)
    for _ in range(passes):
        moved = 0
        for w in range(words):
            one, old = slice(w, w + 1), of[w]
            gain = joining_gains(joint, of[one], after[one], before[one], own[one])[0]
            new = int(gain.argmax())
            if gain[new] <= gain[old] + 1e-6:
                continue
            moved += 1
            of[w] = new
            joint[old] -= after[w]
            joint[:, old] -= before[w]
            joint[old, old] += own[w]
            after[:, old] -= pairs[:, w]
            after[:, new] += pairs[:, w]
            before[:, old] -= pairs[w]
            before[:, new] += pairs[w]
            joint[new] += after[w]
            joint[:, new] += before[w]
            joint[new, new] -= own[w]
        if not moved:
            break
    return of


def _packed(numbers: np.ndarray) -> bytes:
    """32-bit numbers, all lowest bytes first: small ones then compress to little more than a byte each."""
    return numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpacked(data: pa.BinaryScalar) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data.as_buffer(), np.uint8).reshape(4, -1).T).view("<i4")[:, 0]


def number_rows(docs: DataFrame, ids: WordIds) -> DataFrame:
    """The texts as rows of word numbers, many texts a row, as ``WordIds.sequence`` gives them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, _BLOCK):
            row = _packed(ids.sequence(batch.column(0))[0])
            yield pa.RecordBatch.from_arrays([pa.array([row], pa.binary())], names=["numbers"])

    return stored(docs.select("text").mapInArrow(run, "numbers binary"), "word-numbers")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for row in batch.column(0):
            yield _unpacked(row).astype(np.int64)


def count_cells(rows: DataFrame, cells: int, cells_of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """How often each of ``cells`` numbered events happens in all texts.

    ``cells_of`` turns a row of word numbers into the numbers of the events in it. Every
    partition sends at most ``cells`` sums, and so many reach the Spark driver.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(cells, np.int64)
        for row in _rows(batches):
            total += np.bincount(cells_of(row), minlength=cells)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["cell", "n"])

    summed = rows.mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(cells, np.int64)
    out[summed["cell"].to_numpy()] = summed["n"].to_numpy()
    return out


def best_classes(rows: DataFrame, class_of: np.ndarray, joint: np.ndarray, settled: int, classes: int) -> np.ndarray:
    """The class, below ``classes``, that is best for each of the ``settled`` first words while all others stay.

    ``class_of`` holds the present class of every word number. Tasks count the neighbours in their
    texts by class. The counts of ``_TOGETHER`` words at a time then meet in one task, which compares the classes.
    """
    kinds = len(joint)
    width = 2 * kinds + 1  # classes behind a word, classes before it, and the word itself behind it
    size = _TOGETHER * width
    groups = -(-settled // _TOGETHER)

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            first, second, kind = row[:-1], row[1:], class_of[row]
            leads, follows = (first >= 0) & (first < settled), (second >= 0) & (second < settled)
            cells, n = np.unique(np.concatenate([
                first[leads] * width + kind[1:][leads],
                second[follows] * width + kinds + kind[:-1][follows],
                first[leads & (first == second)] * width + 2 * kinds,
            ]), return_counts=True)  # in ascending order, so the steps between them are small
            ends = np.searchsorted(cells, np.arange(groups + 1) * size)
            found = np.flatnonzero(np.diff(ends))
            parts = [slice(ends[g], ends[g + 1]) for g in found]
            yield pa.RecordBatch.from_arrays([
                pa.array(found.astype(np.int32)),
                pa.array([_packed(np.diff(cells[p] % size, prepend=0)) for p in parts], pa.binary()),
                pa.array([_packed(n[p]) for p in parts], pa.binary()),
            ], names=["group", "steps", "n"])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, group = np.zeros(size, np.int64), None
        for batch in batches:
            for group, steps, n in zip(*batch.columns):
                total[np.cumsum(_unpacked(steps))] += _unpacked(n)
        if group is None:
            return
        first = group.as_py() * _TOGETHER
        counts = total.reshape(-1, width)[: settled - first]
        for i in range(0, len(counts), 128):
            own = counts[i : i + 128]
            old = class_of[first + i : first + i + len(own)]
            gain = joining_gains(joint, old, own[:, :kinds], own[:, kinds:-1], own[:, -1])[:, :classes]
            new, there = gain.argmax(1), old < classes
            stays = np.take_along_axis(gain, np.where(there, old, 0)[:, None], 1)[:, 0] + 1e-6 >= gain.max(1)
            new = np.where(there & stays, old, new)
            numbers = np.arange(first + i, first + i + len(own))
            yield pa.RecordBatch.from_arrays([pa.array(numbers), pa.array(new)], names=["word", "class"])

    gathered = rows.mapInArrow(neighbours, "group int, steps binary, n binary").repartitionById(groups, "group")
    found = gathered.mapInArrow(choose, "word long, class long").toArrow()
    out = class_of[:settled].copy()
    out[found["word"].to_numpy()] = found["class"].to_numpy()
    return out


def exchange_all(rows: DataFrame, class_of: np.ndarray, settled: int, classes: int, passes: int = 8) -> np.ndarray:
    """Cluster the ``settled`` first words by exchange over all texts, from the classes in ``class_of``.

    As all words move at once, a pass can make the corpus less likely; it is then undone. The
    passes end there, or when one adds less than half a percent to what the classes gain in all.
    """
    kinds = int(class_of.max()) + 1
    kept, best = class_of, -np.inf
    for left in range(passes, -1, -1):
        joint = count_cells(rows, kinds**2, lambda row: class_of[row[:-1]] * kinds + class_of[row[1:]]).reshape(kinds, kinds)
        likelihood = _xlogx(joint).sum() - _xlogx(joint.sum(0)).sum() - _xlogx(joint.sum(1)).sum() + _xlogx(joint.sum())
        if (class_of[:settled] < classes).all():
            gained, before = likelihood - best, best
            if gained > 0:
                kept, best = class_of, likelihood
            if gained <= abs(before) / 200 and before > -np.inf:
                break
        if left:
            class_of = np.append(best_classes(rows, class_of, joint, settled, classes), class_of[settled:])
    return kept


def transitions(triples: np.ndarray) -> np.ndarray:
    """Log10 probability of each class after two others, from their counts (Witten-Bell smoothing)."""
    lower = (triples.sum((0, 1)) + 1.0) / (triples.sum() + len(triples))
    for counts in (triples.sum(0), triples):
        kinds = np.maximum((counts > 0).sum(-1, keepdims=True), 1)
        lower = (counts + kinds * lower) / (counts.sum(-1, keepdims=True) + kinds)
    return np.log10(lower)


@dataclass(frozen=True)
class ClassModel:
    """What a task needs to score a text, and the table of all word counts.

    The three arrays end in the values of the end of a text and of the shapes, in reverse, so
    that the numbers that ``WordIds`` gives to rare words find them.
    """

    counts: DataFrame
    tokens: int
    ids: WordIds
    classes: np.ndarray
    follows: np.ndarray
    emitted: np.ndarray
    plain: np.ndarray


def fit_class_model(
    train: DataFrame, *, frequent: int = 200_000, settled: int = 200_000, core: int = 1_000, classes: int = 40
) -> ClassModel:
    """Learn word counts, word classes and class transitions from every text of ``train``.

    ``frequent``, ``settled`` and ``core`` bound the words that tasks know by heart, that are clustered
    by exchange, and that are so clustered first. ``train`` needs only text.
    """
    counts = stored(token_counts(train), "token-counts")
    tokens, types = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    ends = (counts.where(F.col("word") == END).select("n").first() or [0])[0]
    words = frequent_words(counts, frequent)
    ids = WordIds(pa.array([word for word, _ in words], pa.string()))
    known, core, settled = len(words), min(core, len(words)), min(settled, len(words))

    rows = number_rows(train, ids)

    def core_pairs(row):
        first, second = row[:-1], row[1:]
        both = (first >= 0) & (first < core) & (second >= 0) & (second < core)
        return first[both] * core + second[both]

    pairs = count_cells(rows, core * core, core_pairs).reshape(core, core) if core else np.zeros((0, 0))
    shapes = shapes_of(ids.words)
    tail = classes + np.arange(SHAPES + 1)[::-1]  # the end of a text is the last class
    class_of = np.concatenate([exchange(pairs, classes), classes + shapes[core:], tail]).astype(np.int64)
    if settled > core:
        class_of = exchange_all(rows, class_of, settled, classes)
    all_classes = classes + SHAPES + 1

    def triples(row):
        at = predicted(row, np.flatnonzero(row == ids.end)[::3])  # three ends a text, two of them before it
        kind = class_of[row]
        return (kind[at - 2] * all_classes + kind[at - 1]) * all_classes + kind[at]

    seen = count_cells(rows, all_classes**3, triples).reshape((all_classes,) * 3)
    rare_types = _types_by_shape(counts) - np.bincount(shapes[:settled], minlength=SHAPES)
    in_class = seen.sum((0, 1)).astype(float)
    in_class[classes:-1] += ADDED * (rare_types + 1)
    n = np.array([n for _, n in words], float)
    counted = np.where(np.arange(known) < settled, n, n + ADDED)
    none = np.zeros(SHAPES)
    emitted = np.concatenate([np.log10(counted), [np.log10(max(in_class[-1], 1))], none]) - np.log10(np.maximum(in_class, ADDED))[class_of]
    plain = np.concatenate([np.log10(n + ADDED), [np.log10(ends + ADDED)], none]) - np.log10(tokens + ADDED * (types + 1))
    return ClassModel(counts, tokens, ids, class_of, transitions(seen), emitted, plain)


def predicted(row: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The places of a row of texts that hold a word or the end behind a text."""
    inside = np.ones(len(row), bool)
    inside[starts] = inside[starts + 1] = False
    return np.flatnonzero(inside)


def _types_by_shape(counts: DataFrame) -> np.ndarray:
    """Number of distinct words of each shape."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = np.bincount(shapes_of(batch.column(0)), minlength=SHAPES)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(SHAPES)), pa.array(total)], names=["shape", "n"])

    found = counts.where(F.col("word") != END).select("word").mapInArrow(run, "shape long, n long")
    out = np.zeros(SHAPES, np.int64)
    for shape, n in found.groupBy("shape").agg(F.sum("n")).collect():
        out[shape] = n
    return out


def score_texts(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Log10 probability of every whole text under the class model and under plain word frequencies.

    Columns: doc_id, n_tokens (words, and one end), n_known (those seen in training), base_score
    (word frequencies), score (the model) and perplexity (the model's, a token). ``docs`` has
    doc_id and text; other columns are ignored. A null text counts as empty and is scored by
    its end alone. Each row is scored, repeated ones too.
    """
    ids, class_of, follows, emitted, plain = model.ids, model.classes, model.follows, model.emitted, model.plain

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, _BLOCK):
            row, starts, words = ids.sequence(batch.column(1))
            at, classes = predicted(row, starts), class_of[row]
            base, score = np.zeros(len(row)), np.zeros(len(row))
            base[at] = plain[row[at]]
            score[at] = follows[classes[at - 2], classes[at - 1], classes[at]] + emitted[row[at]]
            rare = np.add.reduceat(row < 0, starts, dtype=np.int64)
            lengths = np.diff(np.append(starts, len(row))) - 2
            unknown = words.filter(pa.array(row[at][row[at] != ids.end] < 0))
            listed = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(rare)), pa.int32()), unknown)
            sums = [pa.array(np.add.reduceat(x, starts)) for x in (base, score)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths), pa.array(lengths - rare), *sums, listed],
                names=["doc_id", "n_tokens", "n_known", "base_score", "score", "rare"],
            )

    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double, rare array<string>"
    partly = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)
    partly = stored(partly.withColumn("row", F.monotonically_increasing_id()), "class-model-scores")
    rare = partly.select("row", F.explode("rare").alias("word")).join(model.counts, "word", "left")
    rare = rare.groupBy("row").agg(
        F.count("n").alias("known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + F.lit(ADDED))).alias("words")
    )
    words = F.coalesce("words", F.lit(0.0))
    return (
        partly.drop("rare").join(rare, "row", "left")
        .select(
            "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
            (F.col("base_score") + words).alias("base_score"), (F.col("score") + words).alias("score"),
        )
        .withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))
    )
