"""The corpus operators on small made-up documents, against plain Python versions of their rules."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from flightlens.llm import (
    language_id,
    lexicon_prints,
    mixing,
    packing,
    quality_classifier,
    quality_rules,
    queries,
    simhash,
    token_store,
    toxicity,
    url_reputation,
)
from flightlens.llm.tokens import Encoder, tokenizer_path

WORDS = "river stone light under carry meadow seven quiet people window garden simple answer morning".split()
SCHEMA = "doc_id long, text string, lang string, source string, _shards string, size string"


def prose(seed: int, n: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "ly"]) for _ in range(n))


# Made up for these tests: nulls, empty and blank texts, copies, a repeated row and a long text.
ROWS = [
    (1, prose(1), "en", "a"), (2, prose(1), "en", "a"), (3, prose(3), None, None), (4, None, "en", "b"), (5, "", "fr", "b"),
    (6, " \n\t", "fr", None), (7, prose(7, 9000), "en", "a"), (8, "x", "en", "c"), (8, "x", "en", "c"), (9, "été  À  la\n\nmer", "fr", "c"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*r, "x", "y") for r in ROWS], SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(1, 1, 0), (3, 0, 1), (None, None, None)], "doc_id long, quality int, toxic int")


def test_encoder_gives_the_ids_of_the_whole_text():
    from tokenizers import Tokenizer

    rng = random.Random(4)
    letters = "ab Z'é1 2\t\n\x0b\x1c\x85\xa0　́.,!ΣßİÅ²<|endoftext|>"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 50))) for _ in range(1500)] + [r[1] for r in ROWS]
    special = ["<|endoftext|>", "<unk>", "<s>", "[UNK]", "a", " b", "\n", ", ", "é"]
    texts += ["".join(rng.choices(special, k=rng.randint(1, 9))) for _ in range(500)]
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        plain = Tokenizer.from_file(tokenizer_path(name))
        expected = [np.array(plain.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
        own = Encoder(tokenizer_path(name), remembered=500)
        found = [ids for i in range(0, len(texts), 50) for ids in own.encode_all(texts[i : i + 50])]
        assert found == expected


def test_packing_fills_sequences_without_gaps(docs, empty):
    path = tokenizer_path("byte_bpe_50k.json")
    pieces = packing.pack(docs, path, capacity=256).collect()
    places = defaultdict(list)
    for p in pieces:
        places[p["sequence_id"]].append((p["offset"], p["length"]))
    for own in places.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
        assert sum(n for _, n in own) <= 256
    ids = next(Encoder(path).encode_all([ROWS[6][1]])) + bytes(4)
    long = sorted((p for p in pieces if p["doc_id"] == 7), key=lambda p: p["piece"])
    assert all(p["length"] == 256 for p in long[1:]) and sum(p["length"] for p in long) * 4 == len(ids)
    assert [p["ids_crc32"] for p in long] == [
        zlib.crc32(ids[4 * p["start"] : 4 * (p["start"] + p["length"])]) for p in long
    ]
    assert packing.pack(empty, path).count() == 0


def test_packing_plan_is_close_to_the_fewest_sequences():
    rng = random.Random(2)
    counts = Counter(min(2048, int(rng.expovariate(1 / 500)) + 1) for _ in range(5000))
    runs = packing.plan_lengths(dict(counts), 2048)
    used = 1 + max(r[2] for r in runs)
    assert used <= 1.02 * math.ceil(sum(n * c for n, c in counts.items()) / 2048) + 1


def test_store_returns_every_document(spark, docs, empty, tmp_path):
    path = tokenizer_path("word_bpe_49k.json")
    token_store.write_store(docs, f"file://{tmp_path}/store", path, shards=3)
    rows = token_store.read_store(spark, f"file://{tmp_path}/store").orderBy("start").collect()
    ordered = sorted(ROWS, key=lambda r: r[0])
    start = 0
    for row, (doc_id, text, *_) in zip(rows, ordered, strict=True):
        ids = next(Encoder(path).encode_all([text])) + (1).to_bytes(4, "little")
        assert (row["doc_id"], row["start"], row["n_tokens"], row["ids_crc32"], row["found"]) == (
            doc_id, start, len(ids) // 4, zlib.crc32(ids), True,
        )
        start += len(ids) // 4
    shard = token_store.manifest(spark, f"file://{tmp_path}/store").orderBy("shard").first()
    opened = token_store.Shard(f"file://{tmp_path}/store", shard["file"])
    assert opened.number(10**12) == -1 and opened.read(opened.number(1))[-1] == 1
    token_store.write_store(empty, f"file://{tmp_path}/none", path)
    assert token_store.read_store(spark, f"file://{tmp_path}/none").count() == 0


def test_simhash_groups_match_comparing_all_pairs(spark):
    rng = random.Random(9)
    base = rng.getrandbits(64)
    values = {base ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(150)} | {rng.getrandbits(64) for _ in range(50)} | {0, 1, 7}
    signed = {v - (1 << 64) if v >> 63 else v for v in values}
    fps = spark.createDataFrame([(v,) for v in signed], "fp long")
    for bucket in (2, 1000):
        parts = {r["node"]: r["component"] for r in simhash.components(simhash.links(fps, bucket=bucket)).collect()}
        parent = {v: v for v in signed}

        def root(v):
            while parent[v] != v:
                v = parent[v]
            return v

        for a in signed:
            for b in signed:
                if a < b and ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 2:
                    x, y = sorted((root(a), root(b)))
                    parent[y] = x
        assert all(parts.get(v, v) == root(v) for v in signed)


def test_one_of_each_group_stays(docs, empty):
    kept = simhash.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 3, 4, 7, 8, 9]
    assert simhash.near_duplicates(empty).count() == 0


def test_different_texts_that_share_an_id_or_have_none_stay(spark):
    """Made-up ids: 5 stands for two texts and a copy, 6 for a copy of text 1 and a text of its own."""
    rows = [(1, prose(1)), (5, prose(5)), (5, prose(5)), (5, prose(50)), (6, prose(1)), (6, prose(60)), (None, prose(7)), (None, prose(8))]
    kept = simhash.one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    expected = [(1, 1), (5, 5), (5, 50), (6, 60), (None, 7), (None, 8)]
    assert Counter(map(tuple, kept.collect())) == Counter((i, prose(seed)) for i, seed in expected)


def test_mix_meets_its_targets_and_agrees_on_a_rerun(spark, docs, empty):
    many = spark.createDataFrame([(i, prose(i, 5 + i % 90), f"s{i % 4}") for i in range(800)], "doc_id long, text string, source string")
    weigh = lambda sources: [3.0, 1.0, 2.0, 1.0][: len(sources)]
    rows = mixing.mix(many, weigh, shards=4).collect()
    taken, target = Counter(), {}
    for r in rows:
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
        assert r["taken"] <= 2 * r["size"] and len(r["shards"]) == r["copies"]
    assert all(abs(taken[s] - target[s]) <= 0.01 * target[s] for s in target)
    assert sorted(rows) == sorted(mixing.mix(many, weigh, shards=4).collect())
    assert mixing.mixed_documents(many, weigh, shards=4).count() == sum(r["copies"] for r in rows)
    assert mixing.mixed_documents(docs, lambda s: [1.0] * len(s)).columns == docs.columns
    assert mixing.mix(docs, lambda s: [1.0] * len(s)).count() == len(ROWS)
    assert mixing.mix(empty, lambda s: []).count() == 0


def test_quality_measures_match_plain_counting(docs, empty, labels):
    for r in quality_rules.judge(docs, labels).collect():
        text = next(t for i, t, *_ in ROWS if i == r["doc_id"]) or ""
        words = [w.decode() for w in text.encode().split()]
        lines = [line for line in text.split("\n") if line.encode().split()]
        windows = list(zip(words, words[1:], words[2:]))
        seen = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
        expected = (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == expected
    assert quality_rules.judge(empty, labels).count() == 0
    assert quality_rules.keep_good(docs, labels).columns == docs.columns


def test_binomial_tail_is_exact(spark):
    cases = [(0, 50), (3, 900), (7, 1000), (20, 1000)]
    df = spark.createDataFrame(cases, "k long, n long")
    tail = quality_rules.binomial_tail(F.col("k"), F.col("n"), 0.01)
    for (k, n), (found,) in zip(cases, df.select(tail).collect()):
        exact = sum(math.comb(n, i) * 0.01**i * 0.99 ** (n - i) for i in range(k + 1)) if k < n * 0.01 else 1.0
        assert found == pytest.approx(exact, rel=1e-9)


def test_few_labels_prove_quality_rules(spark):
    """Made-up measures: symbols mark the bad texts; the words of language yy are all long, zz has few labels."""
    sizes = {"xx": 300, "yy": 400, None: 200, "zz": 60}
    rows = [
        (f"{lang}{i}", lang, False, 0.3 * (i % 10 == 0), 0.05, 0.0, 0.0, 25.0 if lang == "yy" else 5.0)
        for lang, n in sizes.items() for i in range(n)
    ]
    measured = spark.createDataFrame(
        rows, "doc_id string, stratum string, base_failed boolean, " + ", ".join(f"{rule} double" for rule in quality_rules.CUTOFFS)
    )
    labels = measured.select("doc_id", (F.col("symbol_share") == 0).cast("int").alias("quality"))
    found = {r["stratum"]: r for r in quality_rules.choose_cutoffs(measured, labels, 0.03, 0.05).collect()}
    assert set(found) == {"xx", "yy", None}
    assert all(r["symbol_share_cutoff"] < 0.3 for r in found.values())
    assert found["yy"]["word_length_cutoff"] is None and found["yy"]["dup_line_share_cutoff"] is not None
    assert found["xx"]["word_length_cutoff"] is not None


def test_quality_classifier_separates_noise(spark, docs, empty, labels):
    """Half of the documents are deliberately noisy text made up for this test."""
    rows = [(i, " ".join(w + "###" for w in prose(i).split()) if i % 2 else prose(i), "en", f"s{i % 3}") for i in range(200)]
    many = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    known = many.where("doc_id < 100").selectExpr("doc_id", "int(doc_id % 2 = 0) AS quality")
    judged = {r["doc_id"]: r["kept"] for r in quality_classifier.classify(many, known).collect()}
    assert all(kept == (i % 2 == 0) for i, kept in judged.items())
    assert quality_classifier.classify(docs, labels).count() == len(ROWS)
    assert quality_classifier.classify(empty, labels).count() == 0


def test_url_rules_and_reputation(spark):
    urls = ["http://WWW.Example.com/en/a?b", "https://example.com/en/x", "http://x.net/fr/#y", "http://bad.org/p", "http://ok.org", None, "nothing"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    outcomes = spark.createDataFrame([("bad.org", 1)] * 60 + [("ok.org", 0)] * 60 + [("new.org", 1)], "host string, bad int")
    rules = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/fr/")]
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_reputation.judge_urls(pages, outcomes, rules).collect()}
    assert found == {
        0: ("www.example.com", "/en/a", "www.example.com/en/", "allow"), 1: ("example.com", "/en/x", "example.com/en/", "block"),
        2: ("x.net", "/fr/", "net/fr/", "block"), 3: ("bad.org", "/p", None, "block"), 4: ("ok.org", "", None, "allow"),
        5: ("", "", None, "allow"), 6: ("", "", None, "allow"),
    }
    assert url_reputation.judge_urls(pages, outcomes.limit(0), rules).count() == len(urls)


def test_registered_domains_follow_the_public_suffix_list():
    rules = url_reputation.public_suffixes()
    expected = {
        "www.a.org.uk": ("a.org.uk", "org.uk"), "b.co.nz:8080": ("b.co.nz", "co.nz"), "x.y.com.cn": ("y.com.cn", "com.cn"),
        "a.b.example.com": ("example.com", "com"), "x.www.ck": ("www.ck", "ck"), "a.b.c.ck": ("b.c.ck", "c.ck"),
        "me.github.io": ("me.github.io", "github.io"), "a.b.unlisted": ("b.unlisted", "unlisted"), "com": ("com", "com"),
        "10.0.0.1": ("10.0.0.1", "10.0.0.1"), "": ("", ""),
    }
    assert {host: url_reputation.domain_and_suffix(host, rules) for host in expected} == expected


def test_url_filter_blocks_hosts_far_above_the_crawl(spark, tmp_path):
    """Invented pages: a tenth is noise on most hosts, 60 % on one. Invented labelled documents show what noise is."""
    hosts = ["noisy.example.org", *[f"h{i}.example.org" for i in range(30)]]
    noise = lambda seed: " ".join(w + " # $ *" for w in prose(seed, 30).split())
    bad = lambda host, i: i % 5 < 3 if host.startswith("noisy") else i % 10 == 0
    rows = [(f"http://{host}/a/{i}", f"<p>{noise(i) if bad(host, i) else prose(i, 60)}</p>") for host in hosts for i in range(40)]
    pages = [(i, *row) for i, row in enumerate([*rows, (None, None)])]
    texts = [(i, noise(i) if i % 2 else prose(i, 60), i % 2 == 0) for i in range(100)]
    tables = {
        "pages": spark.createDataFrame(pages, "page_id long, url string, html string"),
        "documents": spark.createDataFrame(texts, "doc_id long, text string, good boolean").drop("good"),
        "labels": spark.createDataFrame([(i, int(good), 0) for i, _, good in texts], "doc_id long, quality int, toxic int"),
    }
    for name, table in tables.items():
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    found = queries.url_verdicts(spark, str(tmp_path))
    assert found.count() == len(pages)
    assert {r["host"] for r in found.where("verdict = 'block'").collect()} == {"noisy.example.org"}


def test_visible_text_of_broken_pages():
    """Deliberately broken pages; a megabyte of them must not take longer than its length asks for."""
    import time

    shown = "a<b>c</b><script>x<y></p></Script >d &amp; e<style>f</style>g<img"
    assert url_reputation.visible_text(shown).split() == ["a", "c", "d", "&", "e", "g"]
    assert url_reputation.visible_text(None) == "" and url_reputation.visible_text("a<script>b<p>c") == "a"
    start = time.perf_counter()
    for page in ("<" * 1_000_000, "<script>" * 125_000, "<a " * 300_000, "</style" * 150_000):
        url_reputation.visible_text(page)
    assert time.perf_counter() - start < 5


def test_languages_and_toxicity_on_held_out_texts(spark, docs, empty):
    """Two invented languages, and an invented insult that marks the toxic texts."""
    def row(i):
        text = prose(i, 60) if i % 2 else " ".join(w[::-1] for w in prose(i, 60).split())
        return i, text + (" zorgblat" if i % 5 == 0 else "") + " end", "en" if i % 2 else "xx", int(i % 5 == 0)

    many = spark.createDataFrame([row(i) for i in range(300)], "doc_id long, text string, lang string, toxic int")
    train, test = many.where("doc_id < 200"), many.where("doc_id >= 200")
    models = language_id.fit_languages(train)
    found = language_id.identify(test, models).join(test, "doc_id").collect()
    assert all(r["lang"] == r["lang_pred"] for r in found)
    odd = {r["doc_id"]: r["lang_pred"] for r in language_id.identify(docs, models).collect()}
    assert odd[4] == odd[5] == odd[6] == "und"
    model = toxicity.fit_toxicity(train, train.select("doc_id", "toxic"))
    scored = toxicity.score_toxicity(test, model).select("doc_id", "score").collect()
    assert all((r["score"] >= 0.3) == (r["doc_id"] % 5 == 0) for r in scored)
    assert toxicity.score_toxicity(docs, model).count() == len(ROWS)
    nothing = empty.withColumn("toxic", F.lit(1))  # a column of the documents that the labels have too
    assert language_id.identify(docs, language_id.fit_languages(empty)).count() == len(ROWS)
    assert toxicity.score_toxicity(empty, toxicity.fit_toxicity(nothing, nothing)).count() == 0


def test_toxicity_learns_from_every_labelled_text(spark):
    """An invented insult that few of many megabytes of toxic texts hold still marks a text."""
    filler = F.repeat(F.concat(F.lit("plain words about place "), F.chr(F.col("id") % 26 + 97), F.lit(" ")), 8_000)
    insult = F.when(F.col("id") % 2 == 0, "").when(F.col("id") < 20, "vrukdash").otherwise("zorgblat")
    texts = spark.range(120, numPartitions=4).select(
        F.col("id").alias("doc_id"), F.concat(filler, insult).alias("text"), F.lit("en").alias("lang"),
        (F.col("id") % 2).cast("int").alias("toxic"),
    )
    model = toxicity.fit_toxicity(texts, texts.select("doc_id", "toxic"))
    new = spark.createDataFrame([(1, "plain words vrukdash", "en"), (2, "plain words", "en")], "doc_id long, text string, lang string")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(new, model).collect()}
    assert scores[1] >= 0.3 > scores[2]


def test_versions_are_as_near_as_their_fingerprints(docs, empty):
    """Each text beside itself, and beside a text in which every word is another."""
    versions = docs.withColumn("same", F.col("text")).withColumn("other", F.lit("nothing of this stands anywhere else"))
    found = lexicon_prints.compare_versions(versions, ["same", "other"], ("lang",), rarest=0, commonest=1).collect()
    assert len(found) == len(ROWS)
    prints = {r["doc_id"]: r["fingerprint"] for r in found}
    assert prints[1] == prints[2] != prints[3] and prints[4] == prints[5]
    assert all(r["same_fingerprint"] == r["fingerprint"] and r["near_same"] == 1 and r["near_other"] == 0 for r in found)
    versions = empty.withColumn("same", F.col("text"))
    assert lexicon_prints.compare_versions(versions, ["same"]).count() == 0


def test_every_text_with_a_term_has_a_fingerprint_of_its_own():
    printer = lexicon_prints.Printer(np.zeros(0, np.uint64))
    prints = [printer.prints(f"word{i}") for i in range(300)]
    assert len({lexicon_prints.as_text(p) for p in [*prints, printer.prints("")]}) == 301
    assert max(lexicon_prints.likeness(a, b) for a, b in zip(prints, prints[1:])) < 1
    assert lexicon_prints.likeness(printer.prints(""), printer.prints(" ,")) == 1


def test_encoder_forgets_pieces_and_stays_right():
    """A reader that stops at the last text must not keep the encoder from forgetting."""
    own = Encoder(tokenizer_path("byte_bpe_50k.json"), remembered=100)
    for block in "abcde":
        texts = [f"common {block}{i} words" for i in range(200)]
        for text, ids in zip(texts, own.encode_all(texts)):
            assert np.frombuffer(ids, "<u4").tolist() == own.tokenizer.encode(text, add_special_tokens=False).ids
    assert len(own) <= 100 + 200 + 3
