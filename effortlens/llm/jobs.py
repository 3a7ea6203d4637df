"""One job per training-data operator, each taking ``(spark, data_dir)`` and returning its whole result."""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from effortlens.llm import domain_scoring, importance, language, mixing, near_duplicates, packing, quality_model, quality_rules, sharding, url_filter, vector_search
from effortlens.llm.frames import held_out, stored, word_count
from effortlens.session import apply_settings, ship_package, work_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ship_package(spark)
    apply_settings(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by profiles learned from the documents that aren't held out."""
    docs = table(spark, data_dir, "documents")
    profiles = language.language_profiles(docs.where(~held_out()))
    return language.identify_languages(docs, profiles).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, by a classifier fitted on labels that aren't held out."""
    docs = table(spark, data_dir, "documents")
    weights = quality_model.fit_quality(docs, table(spark, data_dir, "labels").where(~held_out()))
    return quality_model.score_quality(docs, weights).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def rank_file(folder: str | None = None) -> bytes:
    """Content of the byte-pair rank file in ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def special_tokens(folder: str | None = None) -> dict[str, int]:
    """Special tokens of the tokenizer that belongs to ``rank_file``, with their ids."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return {token["content"]: token["id"] for token in json.load(f)["added_tokens"]}


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 1,024 tokens."""
    pieces = packing.pack_documents(table(spark, data_dir, "documents"), rank_file(), special_tokens=special_tokens())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts of every document and whether the weighted rules keep it."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return quality_rules.judge(docs, keep_text=False).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix whole documents of all sources, and count how many words of every document the mix has."""
    docs = table(spark, data_dir, "documents")
    turns = stored(mixing.document_turns(docs), "turns")
    mixed = mixing.write_mix(docs, turns, work_dir(spark, "source-mix"))
    # Equal rows share their turns: each turn counts once for each of them.
    taken = (mixed.select("row_key", "turn", word_count("document.text").alias("words")).distinct()
             .groupBy("row_key").agg(F.sum("words").alias("taken")))
    return turns.join(taken, "row_key", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle whole documents uniformly into 16 shards of equal row counts, and describe every document written."""
    written = sharding.write_shards(table(spark, data_dir, "documents"), work_dir(spark, "shards"), shards=16)
    text = F.coalesce("text", F.lit(""))
    return written.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the URL of every page, by rules on hosts and paths and by the page's aliases."""
    rules = [url_filter.Rule("allow", "org/"), url_filter.Rule("block", "example.org/es/"),
             url_filter.Rule("block", "example.org/en/1"), url_filter.Rule("allow", "com/fr/"),
             url_filter.Rule("block", "com/de/")]
    return url_filter.judge_urls(table(spark, data_dir, "pages"), rules)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every twentieth vector."""
    vectors = table(spark, data_dir, "embeddings")
    found = vector_search.search(vectors, vectors.where("vec_id % 20 = 0"), "vec_id", "embedding", 20)
    return found.withColumnRenamed("id", "vec_id")


def domain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much every document looks like those labelled as good, by cross-entropy difference."""
    docs = table(spark, data_dir, "documents")
    return domain_scoring.score_documents(docs, table(spark, data_dir, "labels").where("quality = 1"))


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class and number of similar texts of every document."""
    return near_duplicates.near_duplicates(table(spark, data_dir, "documents"))


def importance_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a quarter of all documents so that they resemble the benchmark texts."""
    docs = table(spark, data_dir, "documents")
    weighed = importance.weigh_documents(docs, importance.fit_gains(docs, table(spark, data_dir, "benchmark")), keep=["doc_id"])
    return importance.draw(weighed).select("doc_id", "n_features", "weight", "score", "rank")
