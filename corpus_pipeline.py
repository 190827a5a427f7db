"""From raw documents to packed training sequences, as a chain of stored stages.

Each stage is a function of (spark, docs, folder) that returns a DataFrame; ``folder`` holds
the ``labels`` table. All stages but the last return documents with the columns they came
with. ``run`` stores every stage's result as Parquet and reads it for the next one, so a
stage that fails can be run again from the one before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlens.llm import mixing, packing, quality_classifier, quality_rules, simhash
from flightlens.llm.common import read_table, stored
from flightlens.llm.queries import source_weights
from flightlens.llm.tokens import tokenizer_path


def quality_rules_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the base test or a risk-controlled quality rule."""
    return quality_rules.keep_good(docs, read_table(spark, folder, "labels"))


def quality_classifier_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the classifier holds for bad, given their text and source."""
    return quality_classifier.keep_good(docs, read_table(spark, folder, "labels"))


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each SimHash group."""
    return simhash.one_of_each(docs)


def mixing_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source as often as its weight asks for, shuffled into shards."""
    return mixing.mixed_documents(docs, source_weights)


def packing_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the mix into sequences of 2048 tokens.

    The executors still hold the memory that earlier stages grew into, so fewer word forms are remembered.
    """
    return packing.pack(docs, tokenizer_path("byte_bpe_50k.json"), remembered=250_000)


STAGES = [
    ("quality rules", quality_rules_stage),
    ("quality classifier", quality_classifier_stage),
    ("near duplicates", near_duplicate_stage),
    ("source mix", mixing_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``folder``; returns the packed pieces."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
