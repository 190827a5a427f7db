"""Toxicity scores from a small convolutional text classifier.

A word's embedding is the sum of hashed vectors of the word, its first letters and its last
ones, so unseen forms of a known word are placed near it. Filters of one to three words slide
over the text; each keeps its highest response anywhere in the text, and a logistic layer
turns those into a score.

The model learns from every labelled text. What each hashed vector tells about the labels is
counted over all of them; then each task trains the same first model on its own texts, and what
the tasks changed is averaged. Only the model, whose size is fixed, passes through the Spark driver.

When applied, what each word adds to each filter is computed once and remembered, so a text
costs a table lookup, shifted sums and a maximum.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm.common import map_rows, stored
from flightlens.llm.language_id import words_in
from flightlens.llm.samples import WordTable, in_blocks

BUCKETS, WIDTH, FILTERS, SPANS = 1 << 14, 16, 8, (1, 2, 3)
_PARTS = 4
_UNIT = 1 << 24  # changes are summed as whole parts of this, so their order does not matter


def word_parts(words: list[str]) -> np.ndarray:
    """Buckets of each word: the whole, its first four and five letters, its last four."""
    crc = zlib.crc32
    return np.array(
        [
            [crc(b"w" + b), crc(b"p" + b[:4]), crc(b"q" + b[:5]), crc(b"s" + b[-4:])]
            for b in (w.encode("utf-8", "surrogatepass") for w in words)
        ],
        np.int64,
    ).reshape(-1, _PARTS) % BUCKETS


@dataclass
class ToxicityModel:
    """Weights: embeddings, one filter bank per span, and the logistic layer."""

    embeddings: np.ndarray
    filters: list[np.ndarray]  # [span, WIDTH, FILTERS]
    weights: np.ndarray
    bias: float
    cutoffs: dict[str, float]

    def numbers(self) -> np.ndarray:
        """All trained numbers in one row."""
        parts = [self.embeddings, *self.filters, self.weights, np.array([self.bias])]
        return np.concatenate([part.ravel() for part in parts]).astype(np.float64)

    def with_numbers(self, numbers: np.ndarray) -> ToxicityModel:
        """A model of the same shape with other trained numbers and no cutoffs."""
        shapes = [a.shape for a in (self.embeddings, *self.filters, self.weights)]
        *parts, bias = np.split(numbers, np.cumsum([np.prod(shape) for shape in shapes]))
        embeddings, *filters, weights = [part.reshape(shape).astype(np.float32) for part, shape in zip(parts, shapes)]
        return ToxicityModel(embeddings, filters, weights, float(bias[0]), {})

    def responses(self, words: list[str]) -> np.ndarray:
        """What each word adds to each filter, for each place the word can take under it."""
        embedded = self.embeddings[word_parts(words)].sum(axis=1)
        return np.concatenate([embedded @ place for bank in self.filters for place in bank], axis=1)

    def pooled(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Highest response of every filter over a text, and where it begins."""
        peaks, places, column = [], [], 0
        rows = np.ascontiguousarray(rows.T)
        for span in SPANS:
            parts = [rows[column + i * FILTERS : column + (i + 1) * FILTERS] for i in range(span)]
            column += span * FILTERS
            reach = rows.shape[1] - span + 1
            if reach < 1:
                peaks.append(np.zeros(FILTERS, np.float32))
                places.append(np.full(FILTERS, -1))
                continue
            total = parts[0][:, :reach]
            for i, part in enumerate(parts[1:], 1):
                total = total + part[:, i : i + reach]
            at = total.argmax(axis=1)
            peaks.append(np.maximum(total[np.arange(FILTERS), at], 0))
            places.append(np.where(peaks[-1] > 0, at, -1))
        return np.concatenate(peaks), np.concatenate(places)

    def score(self, rows: np.ndarray) -> float:
        """Chance that a text is toxic, from its words' responses."""
        value = float(self.pooled(rows)[0] @ self.weights) + self.bias if len(rows) else self.bias
        return float(1 / (1 + np.exp(-np.clip(value, -30, 30))))


def telling_parts(found: np.ndarray, sizes: np.ndarray, least: int = 3) -> np.ndarray:
    """How much each bucket tells for a toxic text: its log odds over their standard error.

    ``found[label]`` counts the texts that hold each bucket, ``sizes[label]`` all texts.
    Buckets found in under ``least`` texts get zero: they tell nothing yet.
    """
    clean, bad = found
    odds = np.log((bad + 0.5) / max(sizes[1], 1)) - np.log((clean + 0.5) / max(sizes[0], 1))
    return np.where(clean + bad >= least, odds / np.sqrt(1 / (bad + 0.5) + 1 / (clean + 0.5)), 0)


def first_model(telling: np.ndarray, seed: int = 3) -> ToxicityModel:
    """The model that training starts from.

    The first number of an embedding starts from what its bucket tells about the labels, and
    the first filter of each span starts by reading it. Buckets that tell nothing stay zero,
    so rare words are not learnt by heart.
    """
    rng = np.random.default_rng(seed)
    embeddings = rng.normal(0, 0.1, (BUCKETS, WIDTH)) * (telling != 0)[:, None]
    embeddings[:, 0] = np.maximum(telling - 1, 0)
    filters = [rng.normal(0, 0.1, (span, WIDTH, FILTERS)).astype(np.float32) for span in SPANS]
    weights = rng.normal(0, 0.1, FILTERS * len(SPANS)).astype(np.float32)
    for i, bank in enumerate(filters):
        bank[:, 0, 0] = 1 / len(bank)
        weights[i * FILTERS] = 0.5
    return ToxicityModel(embeddings.astype(np.float32), filters, weights, -2.0, {})


def train(
    model: ToxicityModel, known: np.ndarray, blocks: Iterable[tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]],
    *, passes: int = 4, rate: float = 0.02, seed: int = 3,
) -> None:
    """Fit ``model`` in place by Adagrad steps, one text at a time, with ``passes`` over each block.

    A block holds its texts, each as the parts of its distinct words and the word at every place,
    and their labels. Only the words under each
    filter's peak are updated, and of their buckets only the ``known`` ones.
    """
    rng = np.random.default_rng(seed)
    known = known[:, None]
    squares = [np.full_like(a, 1e-2) for a in (model.embeddings, *model.filters, model.weights)]
    bias_square = 1e-2
    for texts, toxic in blocks:
        for i in (i for _ in range(passes) for i in rng.permutation(len(texts))):
            parts, at = texts[i]
            embedded = model.embeddings.take(parts.T, axis=0).sum(axis=0)
            every = np.concatenate([place for bank in model.filters for place in bank], axis=1)
            peaks, places = model.pooled((embedded @ every).take(at, axis=0))
            value = float(peaks @ model.weights) + model.bias
            error = float(1 / (1 + np.exp(-np.clip(value, -30, 30))) - toxic[i])
            if abs(error) < 0.02:
                continue
            back = error * model.weights
            slope = error * peaks
            squares[-1] += slope**2
            model.weights -= rate * slope / np.sqrt(squares[-1])
            bias_square += error**2
            model.bias -= rate * error / bias_square**0.5
            for bank, span in enumerate(SPANS):
                columns = np.flatnonzero(places[bank * FILTERS : (bank + 1) * FILTERS] >= 0)
                k = bank * FILTERS + columns
                words = at[places[k] + np.arange(span)[:, None]]
                to_filter = (back[k][:, None] * embedded[words]).transpose(0, 2, 1)
                to_words = (back[k] * model.filters[bank][:, :, columns]).transpose(0, 2, 1)
                squares[1 + bank][:, :, columns] += to_filter**2
                model.filters[bank][:, :, columns] -= rate * to_filter / np.sqrt(squares[1 + bank][:, :, columns])
                own = parts[words]
                step = np.repeat(to_words[:, :, None, :], _PARTS, axis=2)
                np.add.at(squares[0], own, step**2)
                np.subtract.at(model.embeddings, own, rate * step / np.sqrt(squares[0][own]) * known[own])


def _blocks(rows: Iterable[tuple]) -> Iterator[tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]]:
    """(label, text) rows as ``train`` takes them, a few megabytes of text at a time."""
    table = WordTable(word_parts, 200_000)
    for block in in_blocks(rows, 4 << 20):
        distinct, places = [], []
        for _, text in block:
            words = words_in(text)
            number = {word: i for i, word in enumerate(dict.fromkeys(words))}
            distinct.append(list(number))
            places.append(np.fromiter(map(number.__getitem__, words), np.int64, len(words)))
        parts = [own.astype(np.int64) for own in table.of(distinct)]
        yield list(zip(parts, places)), np.array([label for label, _ in block], float)


def count_parts(texts: DataFrame) -> np.ndarray:
    """How many of all ``texts`` (toxic, text) hold each bucket, by label."""

    def work(rows):
        found = np.zeros((2, BUCKETS), np.int64)
        for texts, toxic in _blocks(rows):
            for (parts, _), label in zip(texts, toxic):
                found[int(label), np.unique(parts)] += 1
        cells = np.flatnonzero(found)
        yield from zip(cells.tolist(), found.flat[cells].tolist())

    out = np.zeros(2 * BUCKETS, np.int64)
    for cell, n in map_rows(texts, ["toxic", "text"], "cell long, n long", work).groupBy("cell").agg(F.sum("n")).collect():
        out[cell] = n
    return out.reshape(2, BUCKETS)


def train_on_all(texts: DataFrame, start: ToxicityModel, known: np.ndarray) -> ToxicityModel:
    """Train on every one of ``texts`` (toxic, text): each task its own, then the changes are averaged.

    A number's new value is the mean over the tasks that changed it, weighted by their texts.
    """
    first = start.numbers()

    def work(rows):
        model, seen = start.with_numbers(first), 0

        def counted():
            nonlocal seen
            for block in _blocks(rows):
                seen += len(block[0])
                yield block

        train(model, known, counted())
        change = model.numbers() - first
        cells = np.flatnonzero(change)
        whole = np.rint(change[cells] * seen * _UNIT).astype(np.int64)
        yield from ((cell, value, seen) for cell, value in zip(cells.tolist(), whole.tolist()))

    changes = map_rows(texts, ["toxic", "text"], "cell long, change long, texts long", work)
    summed = changes.groupBy("cell").agg(F.sum("change").alias("change"), F.sum("texts").alias("texts")).toArrow()
    numbers = first.copy()
    numbers[summed["cell"].to_numpy()] += summed["change"].to_numpy() / summed["texts"].to_numpy() / _UNIT
    return start.with_numbers(numbers)


def fit_toxicity(docs: DataFrame, labels: DataFrame, *, false_alarms: float = 0.01) -> ToxicityModel:
    """Fit on all ``docs`` (doc_id, text, lang) that have ``labels`` (doc_id, toxic: 0 or 1).

    One text in five is kept out of training; on those, each language gets the cutoff that at
    most ``false_alarms`` of its clean texts exceed. With one class or none every text gets the
    share of toxic labels as its score.

    The labelled texts are shuffled and stored once. The join is always a shuffle, as labels
    grow with the documents.
    """
    known = labels.where("toxic in (0, 1)").select(F.col("doc_id").alias("_id"), F.col("toxic").cast("int").alias("_toxic"))
    texts = docs.select("doc_id", "lang", "text").where("text is not null")
    texts = texts.join(known.distinct().hint("merge"), F.col("doc_id") == F.col("_id"))
    aside = F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(5)) == 0
    texts = stored(texts.select(aside.alias("aside"), "lang", F.col("_toxic").alias("toxic"), "text"), "toxicity-texts")
    sizes = np.zeros((2, 2), np.int64)
    for kept_out, label, n in texts.groupBy("aside", "toxic").count().collect():
        sizes[int(kept_out), label] = n
    used = texts.where("not aside")
    if not sizes[0].all():
        share = (sizes[:, 1].sum() + 0.5) / (sizes.sum() + 1)
        return ToxicityModel(
            np.zeros((BUCKETS, WIDTH), np.float32), [np.zeros((s, WIDTH, FILTERS), np.float32) for s in SPANS],
            np.zeros(FILTERS * len(SPANS), np.float32), float(np.log(share / (1 - share))), {},
        )
    telling = telling_parts(count_parts(used), sizes[0])
    model = train_on_all(used, first_model(telling), telling != 0)
    clean = map_rows(texts.where("aside and toxic = 0"), ["lang", "text"], "lang string, score double", _scores(model))
    cutoff = F.percentile_approx("score", F.lit(1 - false_alarms), F.lit(100_000))
    model.cutoffs.update(clean.groupBy(F.coalesce("lang", F.lit(""))).agg(cutoff).collect())
    return model


def _scores(model: ToxicityModel):
    """A function that turns rows ending in a text into the same rows ending in its score."""

    def work(rows):
        words = WordTable(model.responses, 200_000)
        for block in in_blocks(rows):
            for (*others, _), own in zip(block, words.of([words_in(text) for *_, text in block])):
                yield *others, model.score(own)

    return work


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every whole text: doc_id, score (0 to 1) and toxic, whether it exceeds its language's cutoff.

    The score depends on the text alone. A text without words, null ones included, gets the
    score of no evidence. A language without a cutoff uses the highest of the others'.
    """
    highest = max(model.cutoffs.values(), default=0.5)

    def work(rows):
        for doc_id, lang, score in _scores(model)(rows):
            yield doc_id, score, score > max(0.3, model.cutoffs.get(lang or "", highest))

    return map_rows(docs, ["doc_id", "lang", "text"], "doc_id long, score double, toxic boolean", work)
