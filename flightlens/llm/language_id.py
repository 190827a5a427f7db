"""Language identification by character language models with interpolated Kneser-Ney smoothing.

One model per language gives each letter of a word a probability from up to three letters
before it. Counts of each order are kept in arrays sorted by the hash of the letters, so a
lookup is a binary search. A text's language is the one whose model needs the fewest bits
per letter. How many bits ordinary texts need is measured on texts of the training sample that
were kept out of the counts; a text above that is marked as rejected: it is likely in none
of the languages.

A model never looks past a word, so a word's score is computed once and remembered.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import DataFrame

from flightlens.llm.common import map_rows
from flightlens.llm.samples import LETTERS, WordTable, in_blocks, labelled_sample

ORDER = 4
_START, _END = 1, 2


def words_in(text: str | None) -> list[str]:
    """The lower-cased runs of letters of a text."""
    return LETTERS.findall(text.lower()) if text else []


def grams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the letters up to each position, by order: keys[n, i] covers n letters ending at i.

    Each word is preceded by start signs and closed by an end sign; also returns the word
    that each position to be predicted belongs to, or -1 for the start signs.
    """
    joined = "".join("\x01" * ORDER + w + "\x02" for w in words)
    letters = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + ORDER + 1
    word = np.repeat(np.arange(len(words)), lengths)
    place = np.arange(len(letters)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    keys = np.zeros((ORDER + 1, len(letters)), np.uint64)
    for n in range(1, ORDER + 1):
        keys[n] = letters
        keys[n, 1:] += keys[n - 1, :-1] * np.uint64(0x9E3779B97F4A7C15)
        keys[n] = (keys[n] ^ (keys[n] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return keys, np.where(place >= ORDER, word, -1)


def _lookup(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: float) -> np.ndarray:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where((keys[at] == wanted)[:, None], values[at], np.float32(missing))


def _letter_counts(words: Counter[str]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """One language's smoothed shares, by order from 1 up.

    For each order: grams and the share of each after its context, less the discount; then
    contexts and the weight that each leaves to the next lower order.
    """
    keys, word = grams(list(words))
    at = np.flatnonzero(word >= 0)
    counts = np.fromiter(words.values(), np.float64, len(words))[word[at]]
    orders = []
    for n in range(ORDER, 0, -1):
        # Below the highest order, a gram counts once for each different letter before it.
        types, first, back = np.unique(keys[n, at], return_index=True, return_inverse=True)
        sums = np.bincount(back, counts)
        once, twice = (sums == 1).sum(), (sums == 2).sum()
        discount = once / (once + 2 * twice) if once else 0.5
        at = at[first]
        contexts, owner = np.unique(keys[n - 1, at - 1], return_inverse=True)
        totals = np.bincount(owner, sums)
        orders.insert(0, (types, np.maximum(sums - discount, 0) / totals[owner], contexts, discount * np.bincount(owner) / totals))
        counts = np.ones(len(at))
    return orders


def _side_by_side(parts: list[tuple[np.ndarray, np.ndarray]], missing: float) -> tuple[np.ndarray, np.ndarray]:
    """Join the sorted arrays of all languages into one, with a column for each."""
    keys = np.unique(np.concatenate([k for k, _ in parts]))
    values = np.full((len(keys), len(parts)), missing, np.float32)
    for column, (own, value) in enumerate(parts):
        values[np.searchsorted(keys, own), column] = value
    return keys, values


class LanguageModels:
    """Models of several languages and the bits per letter that their texts need."""

    def __init__(self, sample: list[tuple[str, str]], reject: float = 0.999):
        counted = {lang: Counter() for lang in sorted({lang for _, lang in sample})}
        aside = []
        for i, (text, lang) in enumerate(sample):
            words = words_in(text)
            if i % 10 == 9:
                aside.append((lang, words))
            else:
                counted[lang].update(words)
        counted = {lang: words for lang, words in counted.items() if words}
        alphabet = len({c for words in counted.values() for w in words for c in w}) + 2
        self.languages = list(counted)
        self.alphabet = alphabet
        orders = list(zip(*map(_letter_counts, counted.values())))
        self.shares = [_side_by_side([(own[0], own[1]) for own in order], 0) for order in orders]
        self.lower = [_side_by_side([(own[2], own[3]) for own in order], 1) for order in orders]
        self.table = None
        own = [self.judge(words) for lang, words in aside if words and lang in counted] if counted else []
        self.limit = float(np.quantile([bits for _, _, bits in own], reject)) if own else np.inf

    def __getstate__(self):
        return self.__dict__ | {"table": None}

    def score_words(self, words: list[str]) -> np.ndarray:
        """For each word its letters (the end counted) and the bits each language needs for it."""
        keys, word = grams(words)
        at = np.flatnonzero(word >= 0)
        p = np.full((len(at), len(self.languages)), 1 / self.alphabet, np.float32)
        for n, (shares, lower) in enumerate(zip(self.shares, self.lower), 1):
            p *= _lookup(*lower, keys[n - 1, at - 1], 1)
            p += _lookup(*shares, keys[n, at], 0)
        begins = np.flatnonzero(np.diff(word[at], prepend=-1))
        letters = np.diff(np.append(begins, len(at)))
        return np.column_stack([letters, np.add.reduceat(-np.log2(p), begins, axis=0)])

    def judge_all(self, texts: list[list[str]]) -> list[tuple[str, float, float]]:
        """Language, confidence (0 to 1) and bits per letter of each list of words."""
        self.table = WordTable(self.score_words) if self.table is None else self.table
        out = []
        for words, rows in zip(texts, self.table.of(texts)):
            if not self.languages or not any(c.isalpha() for w in words for c in w):
                out.append(("und", 0.0, 0.0))
                continue
            total = rows.sum(axis=0, dtype=np.float64)
            bits = total[1:] / total[0]
            best = int(bits.argmin())
            out.append((self.languages[best], float(1 / np.exp2(8 * (bits[best] - bits)).sum()), float(bits[best])))
        return out

    def judge(self, words: list[str]) -> tuple[str, float, float]:
        return self.judge_all([words])[0]


def fit_languages(labelled: DataFrame, *, characters: int = 2_000_000) -> LanguageModels:
    """Fit one model per value of ``lang`` on about ``characters`` bytes of its texts (doc_id, text, lang)."""
    return LanguageModels(labelled_sample(labelled, "lang", characters))


def identify(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """The language of every whole text.

    Columns: doc_id, lang_pred (``und`` for a null text or one without letters), score (0 to
    1), bits per letter, and rejected (the text needs more bits than ordinary ones).
    """

    def work(rows):
        for block in in_blocks(rows):
            found = models.judge_all([words_in(text) for _, text in block])
            for (doc_id, _), (lang, score, bits) in zip(block, found):
                yield doc_id, lang, score, bits, bits > models.limit

    return map_rows(docs, ["doc_id", "text"], "doc_id long, lang_pred string, score double, bits double, rejected boolean", work)
