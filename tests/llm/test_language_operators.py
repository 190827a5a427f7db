"""Periodic runs, spelling variants and the class-based model, against plain versions on small made-up texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from flightlens.llm import class_model, periodic_runs, spelling_variants

SCHEMA = "doc_id long, text string, word string, n string, row string"


def frame(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, text, "x", "y", "z") for i, text in enumerate(texts)], SCHEMA)


def plain_runs(words, least=6, times=4):
    found = set()
    for q in range(1, len(words) // times + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            length = j + q - i
            own = words[i : i + length]
            smallest = next(p for p in range(1, q + 1) if own[p:] == own[:-p])
            if j > i and length >= max(least, times * q) and smallest == q:
                found.add((i, length, q))
            i = max(j, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_match_trying_every_period(spark):
    rng = random.Random(1)
    texts = [None, "", " \n", "a " * 5, "a " * 6, "x" * 5000, "one two " * 3000]
    for _ in range(400):
        words = [rng.choice("aab") if rng.random() < 0.4 else rng.choice("cde") for _ in range(rng.randrange(30))]
        texts.append("\t".join(words + words[-rng.randint(1, 5) :] * rng.randrange(8)))
    rows = {r["doc_id"]: r for r in periodic_runs.periodic_runs(frame(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = [(0, 6000, 2)] if i == 6 else plain_runs(words)
        assert [tuple(r) for r in rows[i]["runs"]] == runs
        kept = [w for k, w in enumerate(words) if not any(s + q <= k < s + n for s, n, q in runs)]
        assert rows[i]["collapsed"] == " ".join(kept)
    assert periodic_runs.periodic_runs(frame(spark, [])).count() == 0


def test_the_strongest_run_is_chosen_exactly(spark):
    runs = [(0, 13, 3), (2, 9, 2), (20, 9, 2), (30, 8, 2)]
    df = spark.createDataFrame([(runs,), ([],)], "runs array<struct<start:long,length:long,period:long>>")
    assert [r[0] and tuple(r[0]) for r in df.select(periodic_runs.strongest(df["runs"])).collect()] == [(2, 9, 2), None]


def near(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("most", [20_000, 30, 4])
def test_near_words_match_comparing_all_pairs(spark, most):
    rng = random.Random(3)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(1, 7))) for _ in range(350)} | {"x" * 300, "x" * 301}
    counts = {w: rng.randint(3, 9) for w in words}
    expected = {}
    for word in words:
        own = [w for w in words if near(word, w)]
        if own:
            best = min(own, key=lambda w: (-counts[w], w))
            expected[word] = (len(own), counts[best], best)
    found = spelling_variants.near_words(spark.createDataFrame(list(counts.items()), "word string, n long"), most)
    assert {r["word"]: tuple(r)[1:] for r in found.collect()} == expected


def test_variants_lead_to_their_root(spark):
    texts = ["Garden " * 9 + "gardon " * 4, "gardn, jardon? " * 1 + "gardon", None, "", "gardn jardon", "gardn;jardon", "tiny abc"]
    rows = {r["word"]: r for r in spelling_variants.spelling_variants(frame(spark, texts), times=1).collect()}
    assert {w: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for w, r in rows.items()} == {
        "garden": (None, "garden", 9, 2, None), "gardon": ("garden", "garden", 5, 3, 9),
        "gardn": ("garden", "garden", 3, 2, 9), "jardon": ("gardon", "garden", 3, 1, 5),
    }
    assert spelling_variants.spelling_variants(frame(spark, [])).count() == 0


def test_exchange_finds_planted_classes():
    rng, planted = np.random.default_rng(0), np.arange(60) % 3
    pairs = rng.poisson(np.where((planted[:, None] + 1) % 3 == planted, 20, 1))
    assert len(set(zip(planted, class_model.exchange(pairs, 3)))) == 3


def test_words_outside_the_core_are_clustered_by_exchange_too(spark):
    """Made-up words that follow each other in three kinds; only words of the core show their kind to the others."""
    rng = random.Random(5)
    kinds = [[f"{a}{b}" for b in "abcdefghijklmnopqrst"] for a in "xyz"]
    texts = [" ".join(rng.choice(kinds[i % 3]) for i in range(rng.randrange(3), 90)) for _ in range(300)]
    model = class_model.fit_class_model(frame(spark, texts), frequent=60, core=6, classes=3)
    found = {(word[0], int(of)) for word, of in zip(model.ids.words.to_pylist(), model.classes)}
    assert len(model.ids.words) == 60 and len(found) == len({of for _, of in found}) == 3


def test_gains_are_those_of_counting_again():
    rng = np.random.default_rng(1)
    pairs, of = rng.poisson(3, (12, 12)), np.arange(12) % 4

    def likelihood(of):
        joint = np.eye(4)[of].T @ pairs @ np.eye(4)[of]
        return sum(x * math.log(x) for x in joint.flat) - sum(x * math.log(x) for side in (0, 1) for x in joint.sum(side))

    member = np.eye(4)[of]
    gains = class_model.joining_gains(member.T @ pairs @ member, of, pairs @ member, pairs.T @ member, np.diag(pairs))
    for word in range(12):
        moved = [likelihood(np.where(np.arange(12) == word, new, of)) for new in range(4)]
        assert gains[word] - gains[word, of[word]] == pytest.approx(np.array(moved) - likelihood(of), abs=1e-6)


def invented(rng, n):
    """Words of two kinds in turn, made up so that the kind before tells much about the next word."""
    return " ".join(rng.choice(("ka", "ki", "ku", "ke") if i % 2 else ("mo", "ma", "mi", "mu")) + rng.choice("aeiou") for i in range(n))


def test_class_model_counts_right_and_predicts_better_than_frequencies(spark):
    rng = random.Random(2)
    train = [invented(rng, 60) for _ in range(150)] + [None, ""]
    held_out = [invented(rng, 60) for _ in range(20)] + [None, " ", "unseen, WORDS kaa", "unseen, WORDS kaa"]
    model = class_model.fit_class_model(frame(spark, train), frequent=30, settled=25, core=20, classes=4)
    rows = {r["doc_id"]: r for r in class_model.score_texts(frame(spark, held_out), model).collect()}
    counts = Counter(w for text in train for w in [*(text or "").lower().split(), "\n"])
    total = sum(counts.values())
    for i, text in enumerate(held_out):
        tokens = [*(text or "").lower().split(), "\n"]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in tokens)
        assert (rows[i]["n_tokens"], rows[i]["n_known"]) == (len(tokens), sum(w in counts for w in tokens))
        assert rows[i]["base_score"] == pytest.approx(base) and rows[i]["score"] < 0
    assert model.tokens == total
    assert all(rows[i]["score"] > rows[i]["base_score"] + 5 for i in range(20))


def test_class_model_is_a_probability(spark):
    """Over all words that can follow in a text, one unknown word of each shape included, chances add up to one."""
    rng = random.Random(4)
    model = class_model.fit_class_model(frame(spark, [invented(rng, 40) for _ in range(50)]), frequent=30, settled=20, core=10, classes=3)
    words = [r["word"] for r in model.counts.collect() if r["word"] != class_model.END]
    texts = [*words, "qqqq", "qqqq,", "qqqq.", "qqqq!", "éqqq", "éqqq,", "éqqq.", "éqqq!", ""]
    scores = {r["doc_id"]: r["score"] for r in class_model.score_texts(frame(spark, texts), model).collect()}
    ends = {}
    for i, text in enumerate(texts[:-1]):  # take out the chance that the text ends after the word
        number = model.ids.number(class_model.pa.array([text]))[0]
        end = model.classes[model.ids.end]
        ends[i] = model.follows[end, model.classes[number], end]
    total = sum(10 ** (scores[i] - ends[i]) for i in ends) + 10 ** scores[len(texts) - 1]
    assert total == pytest.approx(1)


def test_empty_training_text_still_scores(spark):
    model = class_model.fit_class_model(frame(spark, []))
    rows = class_model.score_texts(frame(spark, ["some words", None]), model).collect()
    assert len(rows) == 2 and all(math.isfinite(r["score"]) for r in rows)
    assert class_model.score_texts(frame(spark, []), model).count() == 0
