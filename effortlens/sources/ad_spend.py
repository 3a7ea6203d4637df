"""Typed reading of the monthly search-advertising export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effortlens.functions.parsing import (
    parse_double, parse_long, parse_money, parse_month, parse_percent)

AD_METRICS = ["cost", "clicks", "impressions", "ctr", "cpc", "conversions",
              "cost_per_conversion", "conversion_rate", "impression_share", "lost_share"]


def ad_spend_load(raw: DataFrame) -> DataFrame:
    """Formatted ad export text to a typed table keyed by site and month.

    Money loses '$' and ','; percents lose '<', '>', '%' and spaces and are
    divided by 100, so '< 10%' reads as 0.10; '--' and other unreadable text
    are null.  Every input row is kept, including re-exported copies.
    """
    return raw.select(
        F.col("site_name"),
        parse_month("month").alias("spend_month"),
        parse_money("cost").alias("cost"),
        parse_long("clicks", ",").alias("clicks"),
        parse_long("impressions", ",").alias("impressions"),
        parse_percent("ctr").alias("ctr"),
        parse_money("cpc").alias("cpc"),
        parse_double("conversions", ",").alias("conversions"),
        parse_money("cost_per_conversion").alias("cost_per_conversion"),
        parse_percent("conversion_rate").alias("conversion_rate"),
        parse_percent("impression_share").alias("impression_share"),
        parse_percent("lost_share").alias("lost_share"),
    )
