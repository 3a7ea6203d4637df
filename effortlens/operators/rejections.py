"""Answers that the feature table leaves out, with what is wrong with each."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from effortlens.functions.parsing import null_if_missing, parse_timestamp
from effortlens.operators.features import collect_waves, place_in_waves
from effortlens.sources.responses import check_columns


def rejected_responses(raw: DataFrame, waves: DataFrame) -> DataFrame:
    """Every answer of the raw export that isn't in the feature table, once, with its reasons and raw values."""
    check_columns(raw)
    kept = ["site_name", "score", "responded_at", "account_started", "user_type"]
    rows = raw.select("response_id", *kept, parse_timestamp(null_if_missing("responded_at")).alias("answered"),
                      parse_timestamp(null_if_missing("account_started")).alias("started"))
    placed = place_in_waves(rows, collect_waves(waves), "answered")
    reasons = F.concat_ws(
        ", ", F.when(F.col("score").isNull(), "no score"), F.when(F.col("answered").isNull(), "no answer time"),
        F.when(F.col("started").isNull(), "no account start"),
        F.when(F.col("answered").isNotNull() & F.col("wave_order").isNull(), "outside waves"),
        F.when(null_if_missing("user_type") == "Lender", "lender"))
    return (placed.withColumn("reasons", reasons).where("reasons <> ''").select("response_id", "reasons", *kept)
            .dropDuplicates(["response_id"]))
