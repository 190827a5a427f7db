"""Stretches of text that repeat the same words over and over, found with a dictionary of basic factors.

The basic factors of a text are its stretches of 1, 2, 4, 8 ... words. All places of a factor
get the same number, made from the numbers of its two halves, so equal stretches are found
without comparing words again. Places of one factor that follow each other within twice its
length lie in a run: they are one period apart. A period of q words shows in the factors of the
smallest such length that is no shorter than q. There the places that share a distance form an
unbroken row, from the run's first word to the last place where the factor still fits, which
gives the run's exact ends. Each run shows at one length only, so none is found twice.

Many texts are searched at once. Factors that occur once are dropped at every length, so
ordinary prose is done after a few lengths.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.llm.common import map_rows
from flightlens.llm.samples import in_blocks

Run = tuple[int, int, int]


def find_runs(names: np.ndarray, least_words: int, times: int) -> list[Run]:
    """All runs (start, length, period) in a row of numbered words, by start, then period.

    A run is as long as it can be, has its smallest period and holds at least ``least_words``
    words and ``times`` periods (3 or more). Words numbered 0 match nothing, not even each other.
    """
    found = []
    span, live = 1, np.flatnonzero(names)
    keys = names[live]
    while len(live):
        order = np.argsort(keys, kind="stable")  # by factor, then place
        place, key = live[order], keys[order]
        same, gap = key[1:] == key[:-1], np.diff(place)
        near = same & (gap <= span) & (2 * gap > span)
        start, period = place[:-1][near], gap[near]
        if len(start):
            order = np.argsort(start)
            start, period = start[order], period[order]
            first = np.append(True, (np.diff(start) != 1) | (np.diff(period) != 0))
            last = np.append(first[1:], True)
            length = start[last] - start[first] + span + period[first]
            long = length >= np.maximum(least_words, times * period[first])
            found += zip(start[first][long].tolist(), length[long].tolist(), period[first][long].tolist())
        again = np.append(same, False) | np.append(False, same)
        number = np.zeros(len(names) + span, np.int64)
        number[place[again]] = np.cumsum(np.append(True, ~same))[again]
        live = np.sort(place[again])
        live = live[number[live + span] > 0]
        keys = number[live] * (len(names) + 1) + number[live + span]
        span *= 2
    return sorted(found, key=lambda run: (run[0], run[2]))


def runs_of_texts(texts: list[list[bytes]], least_words: int, times: int) -> list[list[Run]]:
    """The runs of each text, given as its words."""
    numbers: dict[bytes, int] = defaultdict(lambda: len(numbers) + 1)
    starts = np.cumsum([0, *(len(words) + 1 for words in texts)])
    names = np.zeros(starts[-1], np.int64)
    for start, words in zip(starts.tolist(), texts):
        names[start : start + len(words)] = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    # A word has another number in each text, and nothing matches the gap between two texts.
    own = np.repeat(np.arange(len(texts)), np.diff(starts)) * (len(numbers) + 1)
    out: list[list[Run]] = [[] for _ in texts]
    for start, length, period in find_runs(np.where(names > 0, names + own, 0), least_words, times):
        text = int(np.searchsorted(starts, start, "right")) - 1
        out[text].append((start - int(starts[text]), length, period))
    return out


def collapsed(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """The words without those that a run holds after its first period."""
    if not runs:
        return words
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return [words[i] for i in np.flatnonzero(kept).tolist()]


def periodic_runs(docs: DataFrame, *, least_words: int = 6, times: int = 4) -> DataFrame:
    """The periodic runs of every whole text, and the text with each run cut to one period.

    Columns: doc_id, runs (start, length and period in words, the first word being 0; by start,
    then period) and collapsed (the words that stay, joined by single blanks). ``docs`` has
    doc_id and text; other columns are ignored. There is one row for each row of ``docs``,
    repeated ones too. A text without words, null included, has no runs and collapses to an
    empty text. Rows stay where they are: nothing is shuffled.
    """

    def work(rows):
        for block in in_blocks(rows):
            texts = [(text or "").encode().split() for _, text in block]
            for (doc_id, _), words, runs in zip(block, texts, runs_of_texts(texts, least_words, times)):
                yield doc_id, runs, b" ".join(collapsed(words, runs)).decode()

    schema = "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return map_rows(docs, ["doc_id", "text"], schema, work)


def strongest(runs: Column) -> Column:
    """The run with the most periods, compared exactly; ties go to the first, then to the shorter period."""
    ahead = lambda a, b: F.signum(b["length"] * a["period"] - a["length"] * b["period"])
    by_periods = lambda a, b: F.coalesce(
        *[F.nullif(x.cast("int"), F.lit(0)) for x in (ahead(a, b), F.signum(a["start"] - b["start"]), F.signum(a["period"] - b["period"]))],
        F.lit(0),
    )
    return F.get(F.array_sort(runs, by_periods), 0)
