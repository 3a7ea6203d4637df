"""Grouped distribution summaries computed from value counts.

Row-level data is first reduced to one row per (group, value) with a count,
in a single shuffle with map-side combining.  Quartiles, whiskers, standard
deviations and densities are then computed on that compact table.  Exact
linear-interpolation quantiles use Spark's weighted ``percentile``, so a
group that holds a third of all rows costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def value_counts(df: DataFrame, keys: Sequence[str], value: str, weight: str = "w") -> DataFrame:
    """Rows per group and non-null value: one shuffle, combined map-side."""
    return df.filter(F.col(value).isNotNull()) \
        .groupBy(*keys, value).agg(F.count(F.lit(1)).alias(weight))


def weighted_moments(counts: DataFrame, keys: Sequence[str], value: str, weight: str = "w",
                     quantiles: Sequence[float] = (0.25, 0.5, 0.75)) -> DataFrame:
    """n, mean, min, max and linear-interpolation quantiles per group from value counts."""
    v = F.col(value).cast("double")
    w = F.col(weight)
    return counts.groupBy(*keys).agg(
        F.sum(w).alias("n"),
        (F.sum(v * w) / F.sum(w)).alias("mean"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
        F.percentile(F.col(value), list(quantiles), w).alias("_q"),
    )


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str],
                 how: str = "inner") -> DataFrame:
    """Join on key columns that may be null, with null matching null."""
    if not keys:
        return _scalar_join(left, right)
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c)
                             for c in right.columns])
    cond = [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def _scalar_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Attach the columns of a one-row summary to every row as scalar subqueries."""
    cols = [right.select(c).scalar().alias(c) for c in right.columns]
    return left.select("*", *cols)


def describe(counts: DataFrame, keys: Sequence[str], value: str, weight: str = "w") -> DataFrame:
    """n, mean, sample std, min, quartiles and max per group, from value counts."""
    stats = weighted_moments(counts, keys, value, weight)
    joined = join_on_keys(counts, stats, keys)
    dev = F.col(value).cast("double") - F.col("mean")
    spread = joined.groupBy(*keys).agg(F.sum(dev * dev * F.col(weight)).alias("_ss"))
    out = join_on_keys(stats, spread, keys)
    return out.select(
        *keys, F.col("n").cast("long").alias("n"), "mean",
        F.when(F.col("n") > 1, F.sqrt(F.col("_ss") / (F.col("n") - 1))).alias("std"),
        "min",
        F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q75"),
        "max")


def box_stats(counts: DataFrame, keys: Sequence[str], value: str, weight: str = "w") -> DataFrame:
    """Box-plot figures per group from value counts.

    Quartiles interpolate linearly; whiskers are the most extreme values
    within 1.5 inter-quartile ranges of the quartiles; outliers count the
    rows beyond them.
    """
    stats = weighted_moments(counts, keys, value, weight).select(
        *keys, "n", "mean", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"))
    fenced = stats.withColumns({
        "_lo": F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")),
        "_hi": F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")),
    })
    joined = join_on_keys(counts, fenced.select(*keys, "_lo", "_hi"), keys)
    v = F.col(value).cast("double")
    whiskers = joined.groupBy(*keys).agg(
        F.min(F.when(v >= F.col("_lo"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("_hi"), v)).alias("upper_whisker"),
        F.coalesce(F.sum(F.when((v < F.col("_lo")) | (v > F.col("_hi")), F.col(weight))),
                   F.lit(0)).cast("long").alias("outliers"),
    )
    out = join_on_keys(stats, whiskers, keys)
    return out.select(*keys, F.col("n").cast("long").alias("n"), "mean", "q1", "median", "q3",
                      "lower_whisker", "upper_whisker", "outliers")


def text(c: str | Column) -> Column:
    """A key value as text, for tables that stack several key columns."""
    return (F.col(c) if isinstance(c, str) else c).cast("string")
