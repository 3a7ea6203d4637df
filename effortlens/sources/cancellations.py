"""Typed reading of scheduled site cancellations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effortlens.functions.parsing import (
    normalize_id, ntz_literal, null_if_missing, parse_timestamp)

# Cancellations scheduled before this moment are outside the churn study.
CHURN_CUTOFF = dt.datetime(2024, 2, 1)


def cancellation_load(raw: DataFrame, cutoff: dt.datetime = CHURN_CUTOFF) -> DataFrame:
    """Cancellations with normalised site ids, dated on or after the cutoff.

    Rows whose date is missing or unreadable are dropped; sites that appear
    more than once keep every row.
    """
    parsed = raw.select(
        normalize_id("site_id").alias("site_id"),
        parse_timestamp(null_if_missing("cancelled_on")).alias("cancelled_at"),
    )
    return parsed.filter(F.col("cancelled_at") >= ntz_literal(cutoff))
