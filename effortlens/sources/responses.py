"""Typed reading of the raw survey-answer export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from effortlens.functions.parsing import (
    normalize_id, null_if_missing, parse_double, parse_timestamp, strip_space)

RESPONSE_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("score", T.IntegerType()),
    T.StructField("score_label", T.StringType()),
    T.StructField("responded_at", T.TimestampNTZType()),
    T.StructField("account_started_at", T.TimestampNTZType()),
    T.StructField("site_id", T.StringType()),
    T.StructField("fe_site_id", T.StringType()),
    T.StructField("site_name", T.StringType()),
    T.StructField("site_type", T.StringType()),
    T.StructField("user_type", T.StringType()),
    T.StructField("user_ref", T.StringType()),
    T.StructField("partner", T.StringType()),
    T.StructField("addon_status", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("seats", T.LongType()),
    T.StructField("leads", T.LongType()),
    T.StructField("logins", T.LongType()),
    T.StructField("page_views_30d", T.LongType()),
    T.StructField("plan_amount", T.DoubleType()),
    T.StructField("community_pages", T.DoubleType()),
    T.StructField("content_pages", T.DoubleType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

# Columns of the raw export and their types; counts and times still in text are parsed below.
RAW_TYPES = {
    "response_id": "bigint",
    "score": "int",
    "score_label": "string",
    "responded_at": "string",
    "account_started": "string",
    "site_id": "string",
    "fe_site_id": "string",
    "site_name": "string",
    "site_type": "string",
    "user_type": "string",
    "user_ref": "string",
    "partner": "string",
    "addon_status": "string",
    "region": "string",
    "seats": "bigint",
    "leads": "bigint",
    "logins": "bigint",
    "page_views_30d": "bigint",
    "plan_amount": "double",
    "community_pages": "string",
    "content_pages": "string",
    "loaded_at": "timestamp_ntz",
}

_TEXT_COLUMNS = ["score_label", "site_id", "fe_site_id", "site_name", "site_type",
                 "user_type", "user_ref", "partner", "addon_status", "region"]


def read_responses(raw: DataFrame) -> DataFrame:
    """Raw answer export to typed columns.

    Missing-value tokens become null, the two timestamps are parsed from
    their three layouts, and the page counts are read as numbers with
    thousands separators removed.  Copies are kept: one row per input row.
    A missing column, or one of the wrong type, raises ``ValueError``.
    """
    check_columns(raw)
    cols = {
        "response_id": F.col("response_id").cast("long"),
        "score": F.col("score").cast("int"),
        "responded_at": parse_timestamp(null_if_missing("responded_at")),
        "account_started_at": parse_timestamp(null_if_missing("account_started")),
        "seats": F.col("seats").cast("long"),
        "leads": F.col("leads").cast("long"),
        "logins": F.col("logins").cast("long"),
        "page_views_30d": F.col("page_views_30d").cast("long"),
        "plan_amount": F.col("plan_amount").cast("double"),
        "community_pages": parse_double(null_if_missing("community_pages"), ","),
        "content_pages": parse_double(null_if_missing("content_pages"), ","),
        "loaded_at": F.col("loaded_at").cast("timestamp_ntz"),
    }
    for name in _TEXT_COLUMNS:
        cols[name] = null_if_missing(F.col(name).cast("string"))
    return raw.select([cols[f.name].cast(f.dataType).alias(f.name) for f in RESPONSE_SCHEMA])


def check_columns(raw: DataFrame) -> None:
    """Raise if the raw export lacks a column or holds one of another kind than declared.

    Widths don't matter (an ``int`` serves for a ``bigint``), nor do time
    zones; a column without any value may have the type ``void``.
    """
    kinds = {"tinyint": "whole number", "smallint": "whole number", "int": "whole number", "bigint": "whole number",
             "float": "number", "double": "number", "timestamp": "time", "timestamp_ntz": "time"}
    found = {f.name: f.dataType.simpleString() for f in raw.schema}
    for name, wanted in RAW_TYPES.items():
        if name not in found:
            raise ValueError(f"column {name} is missing")
        got = found[name]
        if got != "void" and kinds.get(got, got) != kinds.get(wanted, wanted):
            raise ValueError(f"column {name} has type {got} instead of {wanted}")


def backfill_site_id(responses: DataFrame) -> DataFrame:
    """One row per answer with the second site id filled from the first.

    The trimmed second id is kept when present and non-empty; otherwise the
    primary id, trimmed and without a trailing '.0', fills it.
    """
    fe = strip_space(F.col("fe_site_id"))
    filled = F.when(F.col("fe_site_id").isNotNull() & (fe != ""), fe) \
        .otherwise(normalize_id("site_id"))
    return responses.select("response_id", filled.alias("fe_site_id")) \
        .dropDuplicates(["response_id"])


def cleaning_audit(responses: DataFrame) -> DataFrame:
    """Answers left after each cleaning step, and missing timestamps among scored ones.

    Input is the typed export; copies are removed first, so every measure
    counts distinct answers.  One aggregation computes all five measures.
    """
    once = responses.select("response_id", "score", "responded_at", "account_started_at") \
        .dropDuplicates(["response_id"])
    scored = F.col("score").isNotNull()
    counts = once.agg(
        F.count(F.lit(1)).alias("input"),
        F.count_if(scored).alias("scored"),
        F.count_if(scored & F.col("responded_at").isNotNull()
                   & F.col("account_started_at").isNotNull()).alias("dated"),
        F.count_if(scored & F.col("responded_at").isNull()).alias("missing_responded_at"),
        F.count_if(scored & F.col("account_started_at").isNull()).alias("missing_account_started_at"),
    )
    return counts.unpivot([], ["input", "scored", "dated", "missing_responded_at",
                               "missing_account_started_at"], "measure", "rows") \
        .select("measure", F.col("rows").cast("long"))
