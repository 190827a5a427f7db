"""Groups of spelling variants, found by composing finite-state machines.

The words that may be variants of each other are the pairs that the composition of three
machines accepts: the vocabulary's acceptor, a transducer that makes exactly one edit (a letter
inserted, deleted or replaced), and the acceptor again. The acceptor is minimal: equal endings
are held once, so when both sides of the composition reach the same state after the edit,
everything that follows is accepted at once.

One machine for a whole vocabulary would not fit in a task, so the composition is run in parts,
each beginning at the state that words with the same letters reach. An edit leaves the letters
before and behind it alone. Each word is therefore listed once with its first half free and
once with its second half free, and only words that agree in the rest can meet. A part
with too many words has its free letters halved again, until at most one letter is free; then
no more than one word per letter of the alphabet, or two letters together, can be in it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from os.path import commonprefix

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.llm.common import map_rows, stored
from flightlens.llm.word_arrays import count_words, lowered
from flightlens.session import bounded_broadcast

WORD_LETTERS = "[A-Za-zÀ-ÿ]+"
OTHER_SIGNS = "[^A-Za-zÀ-ÿ]+"


class Acceptor:
    """Minimal acyclic acceptors that share their states; a state's words are numbered in sorted order."""

    def __init__(self):
        self.known: dict[tuple, int] = {}
        self.final: list[bool] = []
        self.size: list[int] = []
        self.arcs: list[dict[str, tuple[int, int]]] = []  # letter: next state, words that come before

    def _state(self, final: bool, arcs: list[tuple[str, int]]) -> int:
        key = (final, tuple(arcs))
        if key not in self.known:
            self.known[key] = len(self.size)
            before, out = int(final), {}
            for letter, to in arcs:
                out[letter] = to, before
                before += self.size[to]
            self.final.append(final)
            self.size.append(before)
            self.arcs.append(out)
        return self.known[key]

    def add(self, words: list[str]) -> int:
        """The start state of an acceptor of ``words``, which are sorted and distinct."""
        path: list[tuple[bool, list]] = [(words[:1] == [""], [])]
        last = ""
        for word in [*words, ""]:
            shared = len(commonprefix((last, word)))
            while len(path) > shared + 1:  # nothing more can follow these letters
                final, arcs = path.pop()
                path[-1][1].append((last[len(path) - 1], self._state(final, arcs)))
            path += [(i == len(word), []) for i in range(shared + 1, len(word) + 1)]
            last = word
        return self._state(*path[0])

    def same(self, a: int, i: int, b: int, j: int) -> Iterator[tuple[int, int]]:
        """Numbers of the words that both states accept, counted from ``i`` and ``j``."""
        open_states = [(a, i, b, j)]
        while open_states:
            a, i, b, j = open_states.pop()
            if a == b:
                yield from zip(range(i, i + self.size[a]), range(j, j + self.size[b]))
                continue
            if self.final[a] and self.final[b]:
                yield i, j
            others = self.arcs[b]
            for letter, (to, before) in self.arcs[a].items():
                if letter in others:
                    open_states.append((to, i + before, others[letter][0], j + others[letter][1]))

    def replaced(self, start: int) -> Iterator[tuple[int, int]]:
        """Numbers of the words that differ in one letter, each pair once."""
        open_states = [(start, 0)]
        while open_states:
            a, i = open_states.pop()
            arcs = list(self.arcs[a].values())
            for k, (to, before) in enumerate(arcs):
                if self.size[to] > 1:
                    open_states.append((to, i + before))
                for other, further in arcs[k + 1 :]:
                    yield from self.same(to, i + before, other, i + further)

    def inserted(self, short: int, long: int, at_end: bool) -> Iterator[tuple[int, int]]:
        """Numbers of the words of ``short`` and ``long`` where the second has one letter more.

        The letter counts as inserted where the two first differ, so each pair comes once. Only
        with ``at_end`` may that be behind the last letter.
        """
        open_states = [(short, 0, long, 0)]
        while open_states:
            a, i, b, j = open_states.pop()
            own = self.arcs[a]
            for extra, (to, before) in self.arcs[b].items():
                if extra in own:
                    open_states.append((own[extra][0], i + own[extra][1], to, j + before))
                if at_end and self.final[a] and self.final[to]:
                    yield i, j + before
                behind = self.arcs[to]
                for letter, (after, skipped) in own.items():
                    if letter != extra and letter in behind:
                        yield from self.same(after, i + skipped, behind[letter][0], j + before + behind[letter][1])


def variants_in(part: list[tuple[str, int]], length: int, start: int, end: int) -> Iterator[tuple[str, int, int, str]]:
    """Near words among words of ``length`` letters or one more that differ between ``start`` and ``end`` only.

    Yields (word, number of near words, occurrences of its best near word, that word). Pairs of two
    longer words are left to the part for their own length.
    """
    words = sorted(part)
    short = [w for w in words if len(w[0]) == length]
    long = [w for w in words if len(w[0]) > length]
    if not short or len(words) < 2:
        return
    machine = Acceptor()
    first = machine.add([w[start:end] for w, _ in short])
    found: dict[str, list] = {}

    def meet(a: tuple[str, int], b: tuple[str, int]) -> None:
        for (word, _), (near, n) in ((a, b), (b, a)):
            own = found.setdefault(word, [0, -n, near])
            own[0] += 1
            own[1:] = min(own[1:], [-n, near])

    for i, j in machine.replaced(first):
        meet(short[i], short[j])
    if long:
        second = machine.add([w[start : end + 1] for w, _ in long])
        for i, j in machine.inserted(first, second, end == length):
            meet(short[i], long[j])
    for word, (count, n, near) in found.items():
        yield word, count, -n, near


def _halves(start: Column, end: Column) -> Column:
    """The two halves of a span of letters, as an array of (start, end)."""
    middle = F.floor((start + end) / 2).cast("int")
    return F.array(*[F.struct(a.alias("start"), b.alias("end")) for a, b in ((start, middle), (middle, end))])


def near_words(words: DataFrame, most: int = 20_000) -> DataFrame:
    """For each word with a near one: word, n_near, near_n and near (the most frequent, ties to the smallest).

    ``words`` has word (distinct) and n. ``most`` is the number of words beyond which a part is
    split further; it changes the work, not the result.
    """
    part = ["length", "start", "end", "before", "behind"]
    own = F.length("word")
    listed = words.select("word", "n", F.explode(F.array(own - 1, own)).alias("length")).where("length > 0")
    spans, done = listed.select("*", F.inline(_halves(F.lit(0), F.col("length")))).where("start < end"), None
    while True:
        keyed = spans.select(
            "word", "n", "length", "start", "end",
            F.expr("left(word, start)").alias("before"), F.expr("right(word, length - end)").alias("behind"),
        )
        large = keyed.where("end - start > 1").groupBy(*part).count().where(F.col("count") > most).drop("count")
        large = stored(large, "large-word-parts")
        if large.isEmpty():
            done = keyed if done is None else done.unionByName(keyed)
            break
        large = bounded_broadcast(large)
        fits = keyed.join(large, part, "left_anti").select(*keyed.columns)
        done = fits if done is None else done.unionByName(fits)
        halves = _halves(F.col("start"), F.col("end"))
        spans = keyed.join(large, part, "left_semi").select("word", "n", "length", F.inline(halves))

    def work(rows):
        for (length, start, end, *_), own in groupby(rows, key=lambda r: r[:5]):
            yield from variants_in([r[5:] for r in own], length, start, end)

    dealt = done.repartition(*part).sortWithinPartitions(*part)
    schema = "word string, n_near long, near_n long, near string"
    found = map_rows(dealt, [*part, "word", "n"], schema, work)
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", (-F.col("best.less")).alias("near_n"), F.col("best.near").alias("near")
    )


def word_counts(docs: DataFrame, shortest: int, least: int) -> DataFrame:
    """word and n: runs of Latin letters of all texts, A-Z lower-cased, with enough letters and occurrences."""
    only_letters = lambda texts: pc.replace_substring_regex(lowered(texts), OTHER_SIGNS, " ")
    return count_words(docs, only_letters, shortest).where(F.col("n") >= least)


def follow(forms: DataFrame) -> DataFrame:
    """word and root: the end of the chain that begins with each word's form.

    ``forms`` has word and form and no cycles. Each step doubles how far every word looks ahead.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = roots.join(ahead, "root", "left")
        further = stored(
            further.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots"
        )
        roots = further.select("word", "root")
        if further.where("moved").isEmpty():
            return roots


def spelling_variants(
    docs: DataFrame, *, shortest: int = 5, least: int = 3, times: int = 2, most: int = 20_000
) -> DataFrame:
    """Which usual form each word of the corpus is a spelling variant of.

    A word's form is the most frequent word one edit away, if that is at least ``times`` as
    frequent; its root is where the chain of forms ends. Columns: word, form (or null), root, n,
    n_near (number of words one edit away) and form_n (or null). Words are runs of Latin letters
    with at least ``shortest`` letters and ``least`` occurrences. ``docs`` needs only text. Null
    and empty texts have no words; repeated rows count each time; an empty table gives no rows.
    """
    words = stored(word_counts(docs, shortest, least), "words")
    near = words.join(near_words(words, most), "word", "left")
    usual = F.col("near_n") >= times * F.col("n")
    judged = stored(
        near.select(
            "word", F.when(usual, F.col("near")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, F.col("near_n")).alias("form_n"),
        ),
        "word-forms",
    )
    roots = follow(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
