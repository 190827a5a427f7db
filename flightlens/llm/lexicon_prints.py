"""Document fingerprints by I-Match over several randomised lexicons.

I-Match keeps the terms of a text whose document frequency lies within a band (neither
stop words nor one-off noise), sorts the distinct ones and hashes them as one string.
One changed term changes that hash, so several lexicons are used: each keeps a random
part of the band. Part k of the fingerprint is the hash of the terms that lexicon k keeps.
The lexicons differ in density, from one term in 8 to one in 1024, so that a short text and
a long one both have some in which they keep only a term or two. There the share of equal
hashes is close to the share of terms in common, and that is the likeness reported.
The fingerprint starts with a hash of all usable terms, since a text with very few of them may
have none in any lexicon.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm.common import map_rows, words_of

# Set apart from the words beside them; a term is what lies between blanks then.
_MARKS = '.,;:!?"()'
DENSITIES = tuple(range(3, 11))  # a lexicon of density d keeps one term in 2**d
EACH = 16  # lexicons of each density
ALL = 4  # leading numbers, of 16 bits each, that hold the hash of all usable terms


def term_hashes(text: str) -> np.ndarray:
    """XXH64 (seed 42) of the distinct lower-cased terms of a text, sorted."""
    data = text.lower().encode("utf-8", "surrogatepass")
    for mark in _MARKS:
        data = data.replace(mark.encode(), b" ")
    terms = data.split()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, terms, repeat(42)), np.uint64, len(terms))
    hashes.sort()
    return hashes[np.append(True, hashes[1:] != hashes[:-1])] if len(hashes) else hashes


def band_terms(docs: DataFrame, rarest: float = 0.001, commonest: float = 0.05) -> np.ndarray:
    """Sorted hashes of the terms found in ``rarest`` to ``commonest`` of all documents.

    Frequencies are counted over every document. A document of t distinct terms adds to t
    frequencies, so at most (mean t) / ``rarest`` terms qualify: some hundred thousand,
    however large the corpus. That is what is collected and sent to the tasks.
    """
    text = F.lower("text")
    for mark in _MARKS:
        text = F.replace(text, F.lit(mark), F.lit(" "))
    terms = docs.select(F.explode(F.array_distinct(words_of(text))).alias("term"))
    counts = terms.groupBy(F.xxhash64("term").alias("term")).agg(F.count(F.lit(1)).alias("n"))
    total = docs.count()
    band = counts.where(F.col("n").between(rarest * total, commonest * total)).select("term").toPandas()
    return np.sort(band["term"].to_numpy(np.int64).view(np.uint64))


class Printer:
    """Fingerprints texts against one band of terms."""

    def __init__(self, band: np.ndarray, seed: int = 5):
        self.band = band
        odd = np.random.default_rng(seed).integers(0, 1 << 63, (EACH, 1), np.uint64)
        self.factors = odd * np.uint64(2) + np.uint64(1)

    def prints(self, text: str) -> np.ndarray:
        """The hash of all terms, then one number per lexicon, 0 where it keeps no term.

        A text without terms in the band uses all its terms; one without any term has zeros only.
        """
        terms = term_hashes(text)
        if len(self.band) and len(terms):
            at = np.minimum(np.searchsorted(self.band, terms), len(self.band) - 1)
            inside = terms[self.band[at] == terms]
            terms = inside if len(inside) else terms
        out, digest = np.zeros(ALL + len(DENSITIES) * EACH, np.uint32), xxhash.xxh3_64_intdigest
        if len(terms):
            out[:ALL] = np.frombuffer((digest(terms.tobytes()) | 1).to_bytes(8, "big"), ">u2")
        drawn = (terms * self.factors).ravel()  # a random number for each lexicon and term
        kept = np.flatnonzero(drawn < np.uint64(1 << (64 - DENSITIES[0])))
        drawn = drawn[kept]
        for row, density in zip(out[ALL:].reshape(-1, EACH), DENSITIES):  # a sparser lexicon is part of a denser one
            inside = drawn < np.uint64(1 << (64 - density))
            drawn, kept = drawn[inside], kept[inside]
            if not len(kept):
                break
            lexicon, term = np.divmod(kept, len(terms))
            held, start = terms[term].tobytes(), 0
            for k, n in enumerate(np.bincount(lexicon, minlength=EACH).tolist()):
                if n:
                    row[k] = digest(held[start : start + 8 * n]) % 0xFFFF + 1
                    start += 8 * n
        return out


def as_text(prints: np.ndarray) -> str:
    """A fingerprint as hex digits, four per number."""
    return prints.astype(">u2").tobytes().hex()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """How alike two fingerprints are, 0 to 1: the best share of equal lexicons among those of one density.

    Lexicons that keep no term of either text say nothing; under four that speak count as four.
    Equal fingerprints are wholly alike, those of two texts without terms included.
    """
    if np.array_equal(a, b):
        return 1.0
    a, b = a[ALL:].reshape(-1, EACH), b[ALL:].reshape(-1, EACH)
    speak = ((a > 0) | (b > 0)).sum(axis=1)
    return float((((a == b) & (a > 0)).sum(axis=1) / np.maximum(speak, 4)).max())


def compare_versions(
    docs: DataFrame, versions: list[str], carried: tuple[str, ...] = (), *, rarest: float = 0.001, commonest: float = 0.05
) -> DataFrame:
    """Fingerprint every text and other versions of it, and say how alike they are.

    ``docs`` has doc_id, text and the text columns named in ``versions``. Columns: doc_id, those
    named in ``carried`` as they are, fingerprint, and for each version v: v_fingerprint and near_v
    (likeness to the text, 0 to 1). A null text counts as empty. Rows stay where they are. The
    lexicons are drawn from the terms of ``text``.
    """
    printer = Printer(band_terms(docs, rarest, commonest))
    texts = ["text", *versions]

    def work(rows):
        prints = lru_cache(2 * len(texts))(printer.prints)  # a version may be the text of the next row
        for row in rows:
            own, *others = (prints(text or "") for text in row[-len(texts) :])
            yield *row[: -len(texts)], as_text(own), *(x for p in others for x in (as_text(p), likeness(own, p)))

    kept = docs.select("doc_id", *carried).schema
    schema = ", ".join(
        [f"{f.name} {f.dataType.simpleString()}" for f in kept]
        + ["fingerprint string", *(f"{v}_fingerprint string, near_{v} double" for v in versions)]
    )
    return map_rows(docs, ["doc_id", *carried, *texts], schema, work)
