"""Clean, de-duplicate, mix and pack a document corpus for language-model training.

Each stage takes ``(spark, docs, data_dir)`` and works on all documents that
the stage before it kept.  ``run`` writes every stage's result as Parquet to
the shared work folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from effortlens.llm import mixing, near_duplicates, packing, quality_model, quality_rules
from effortlens.llm.frames import stored
from effortlens.llm.jobs import rank_file, table


def apply_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the weighted quality rules reject."""
    return quality_rules.accepted_documents(docs)


def apply_classifier(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are likelier bad than good, by a classifier fitted on the whole labelled corpus."""
    weights = quality_model.fit_quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
    return quality_model.accepted_documents(docs, weights)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate class."""
    return near_duplicates.one_per_class(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents of every source up to its target; documents of wanted sources come twice."""
    return mixing.mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the mix and pack it into training sequences."""
    return packing.pack_documents(docs, rank_file())


STAGES = [
    ("quality rules", apply_rules),
    ("quality classifier", apply_classifier),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
