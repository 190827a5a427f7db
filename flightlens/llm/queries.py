"""The corpus operators applied to the tables of one folder, with production settings.

Each function takes (spark, folder). The folder holds ``documents`` (doc_id, text, lang,
source), ``labels`` (doc_id, quality, toxic) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.llm import (
    class_model,
    language_id,
    mixing,
    packing,
    quality_classifier,
    quality_rules,
    simhash,
    token_store,
    toxicity,
    url_reputation,
)
from flightlens.llm.common import read_table
from flightlens.llm.tokens import tokenizer_path
from flightlens.session import run_folder

URL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def source_weights(sources: list[str | None]) -> list[float]:
    """Weights of the standard mix: 3, 1 and 2 in turn over the sources in order."""
    return [(3.0, 1.0, 2.0)[i % 3] for i in range(len(sources))]


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document the standard mix takes."""
    mixed = mixing.mix(read_table(spark, folder, "documents"), source_weights)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies", "shards")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Base counts of each document and whether the risk-controlled rules keep it."""
    return quality_rules.judge(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to a new store, and what reading the store gives."""
    store = run_folder(spark, "token-store")
    documents = read_table(spark, folder, "documents")
    token_store.write_store(documents, store, tokenizer_path("word_bpe_49k.json"))
    return token_store.read_store(spark, store)


def site_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document from its text and the record of its source."""
    return quality_classifier.classify(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to allow each page, by rule or by its host's share of pages whose text reads like bad documents."""
    pages = read_table(spark, folder, "pages")
    weights = quality_classifier.fit_text_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return url_reputation.judge_urls(pages, url_reputation.page_outcomes(pages, weights), URL_RULES)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document; a quarter of the ids, chosen by hash, is held out of training."""
    documents = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = toxicity.fit_toxicity(documents.where(~held_out), read_table(spark, folder, "labels"))
    scored = toxicity.score_toxicity(documents, model)
    predicted = (F.col("score") >= 0.3).cast("int")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"), "toxic")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document; a fifth of the ids, chosen by hash, is held out of training."""
    documents = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = language_id.identify(documents, language_id.fit_languages(documents.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits", "rejected")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of each document, or piece of it, in sequences of 2048 tokens."""
    return packing.pack(read_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of each document; a tenth of the ids, chosen by hash, is held out of training."""
    documents = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    model = class_model.fit_class_model(documents.where(~held_out))
    return class_model.score_texts(documents, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score", "perplexity",
    )
