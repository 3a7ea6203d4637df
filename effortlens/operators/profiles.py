"""Segment profiles and score distributions over the feature table.

Every profile is a grouped aggregation.  Those that need quantiles or
densities first reduce rows to (group, score) counts, so the work after the
one shuffle is proportional to the number of distinct values, not rows.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from effortlens.functions.summaries import (
    box_stats, describe, join_on_keys, text, value_counts)
from effortlens.operators.binning import bin_ranges, collect_edges, quantile_bin_index

# The seven effort labels in score order, 1 (hardest) to 7 (easiest).
SCORE_LABELS = ["Very Difficult", "Difficult", "Somewhat Difficult", "Neutral",
                "Somewhat Easy", "Easy", "Very Easy"]
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def segment_scorecard(features: DataFrame, column: str = "site_type",
                      segment: str | None = None, score: str = "score") -> DataFrame:
    """Mean score, answers and the count of each score 1 to 7 per segment value."""
    s = F.col(score)
    counts = [F.count_if(s == i).alias(f"count_{i}") for i in range(1, 8)]
    return features.filter(F.col(column).isNotNull()).groupBy(column).agg(
        F.avg(s).alias("mean_score"), F.count(F.lit(1)).alias("responses"), *counts,
    ).select(F.lit(segment or column).alias("segment"), text(column).alias("value"),
             "mean_score", "responses", *[f"count_{i}" for i in range(1, 8)])


def segment_scorecards(features: DataFrame, columns: Sequence[str], score: str = "score") -> DataFrame:
    """The scorecard of every column in ``columns``, stacked in one table.

    One scan: each row is fanned out to one (segment, value) pair per
    column, and the pairs are reduced to partial counts in the scan stage,
    so the shuffle carries one row per segment value and task, whatever
    the number of answers.  A null value drops the row from that column's
    scorecard only.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("segment"), text(c).alias("value"))
                                for c in columns]))
    fanned = features.select(pairs.alias("_p"), F.col(score).alias("_s")) \
        .select("_p.segment", "_p.value", "_s").filter(F.col("value").isNotNull())
    s = F.col("_s")
    counts = [F.count_if(s == i).alias(f"count_{i}") for i in range(1, 8)]
    return fanned.groupBy("segment", "value").agg(
        F.avg(s).alias("mean_score"), F.count(F.lit(1)).alias("responses"), *counts,
    ).select("segment", "value", "mean_score", "responses", *[f"count_{i}" for i in range(1, 8)])


def group_summary(features: DataFrame, keys: Sequence[str] = ("db_number",),
                  score: str = "score") -> DataFrame:
    """Mean score and answers per combination of key values, none of them null."""
    keys = list(keys)
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    return features.filter(present).groupBy(*keys).agg(
        F.avg(score).alias("mean_score"), F.count(F.lit(1)).alias("responses"))


def describe_by_group(features: DataFrame, factors: Sequence[str] = ("wave", "user_type"),
                      score: str = "score") -> DataFrame:
    """Count, mean, std, min, quartiles and max of score per value of each factor.

    All factors share one scan: each row is fanned out to one (factor, value)
    pair per factor and reduced to score counts in the same stage.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("factor"), text(f).alias("value"))
                                for f in factors]))
    fanned = features.select(pairs.alias("_p"), F.col(score)) \
        .select("_p.factor", "_p.value", score).filter(F.col("value").isNotNull())
    counts = value_counts(fanned, ["factor", "value"], score)
    out = describe(counts, ["factor", "value"], score)
    return out.select("factor", "value", "n", "mean", "std", F.col("min").cast("int").alias("min"),
                      "q25", "median", "q75", F.col("max").cast("int").alias("max"))


def category_shares(features: DataFrame, column: str = "user_type") -> DataFrame:
    """Rows and percent of all non-null rows per value of a column."""
    counts = features.filter(F.col(column).isNotNull()).groupBy(column) \
        .agg(F.count(F.lit(1)).alias("count"))
    total = counts.agg(F.sum("count")).scalar()
    return counts.select(text(column).alias("value"), "count",
                         (F.lit(100.0) * F.col("count") / total).alias("percent"))


def response_crosstab(features: DataFrame, group: str = "wave", score: str = "score",
                      labels: Sequence[str] = SCORE_LABELS) -> DataFrame:
    """Row percentages of the effort labels within each group value.

    An empty cell is 0; a label that occurs in no group is null.
    """
    n = len(labels)
    labelled = features.filter(F.col(group).isNotNull() & F.col(score).between(1, n))
    counts = labelled.groupBy(text(group).alias("group"), F.col(score).cast("int").alias("label_order")) \
        .agg(F.count(F.lit(1)).alias("cnt"))
    totals = counts.groupBy("group").agg(F.sum("cnt").alias("total"))
    seen = counts.groupBy("label_order").agg(F.lit(True).alias("seen"))
    label_map = F.create_map(*[x for i, lab in enumerate(labels, 1) for x in (F.lit(i), F.lit(lab))])
    grid = totals.select("group", "total", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("label_order"))
    out = grid.join(counts, ["group", "label_order"], "left").join(seen, ["label_order"], "left")
    pct = F.when(F.col("seen").isNull(), F.lit(None).cast("double")) \
        .otherwise(F.lit(100.0) * F.coalesce(F.col("cnt"), F.lit(0)) / F.col("total"))
    return out.select("group", label_map[F.col("label_order")].alias("label"),
                      F.col("label_order").cast("int"), pct.alias("percent"))


def wave_trend(features: DataFrame, segment: str | None = "rollout_cohort",
               score: str = "score") -> DataFrame:
    """Mean score and answers per segment value and wave, in wave start order."""
    if segment is None:
        base = features.withColumn("_segment", F.lit(None).cast("string"))
    else:
        base = features.filter(F.col(segment).isNotNull()).withColumn("_segment", text(segment))
    return base.groupBy("_segment", "wave", "wave_order").agg(
        F.avg(score).alias("mean_score"), F.count(F.lit(1)).alias("responses"),
    ).select(F.col("_segment").alias("segment"), "wave", F.col("wave_order").cast("int"),
             "mean_score", "responses")


def cohort_variation(features: DataFrame, score: str = "score") -> DataFrame:
    """Per wave: answers, mean, sample std and their ratio (null for one row or a zero mean)."""
    agg = features.groupBy("wave", "wave_order").agg(
        F.count(F.lit(1)).alias("responses"), F.avg(score).alias("mean_score"),
        F.stddev_samp(score).alias("std_score"))
    std = F.when(F.col("responses") > 1, F.col("std_score"))
    return agg.select("wave", F.col("wave_order").cast("int"), "responses", "mean_score",
                      std.alias("std_score"),
                      F.when((F.col("responses") > 1) & (F.col("mean_score") != 0),
                             F.col("std_score") / F.col("mean_score")).alias("variation"))


def score_by_quantile(features: DataFrame, column: str = "logins", n: int = 4,
                      score: str = "score") -> DataFrame:
    """Mean score within each quantile range of a column, beside the overall mean."""
    rows = features.filter(F.col(column).isNotNull())
    edges = collect_edges(rows, column, n)
    per_bin = rows.groupBy(quantile_bin_index(column, edges).alias("bin")).agg(
        F.count(F.lit(1)).alias("responses"), F.avg(score).alias("mean_score"))
    overall = rows.agg(F.avg(score)).scalar()
    out = bin_ranges(features.sparkSession, edges).join(per_bin, "bin", "left")
    return out.select(F.col("bin").cast("int"), "lower", "upper",
                      F.coalesce(F.col("responses"), F.lit(0)).cast("long").alias("responses"),
                      "mean_score", overall.alias("overall_mean"))


def box_summary(features: DataFrame, group: str = "site_type", score: str = "score") -> DataFrame:
    """Box-plot figures of score per non-null group value."""
    base = features.filter(F.col(group).isNotNull()).select(text(group).alias("group"), score)
    return box_stats(value_counts(base, ["group"], score), ["group"], score)


def score_by_hour(features: DataFrame, time: str = "responded_at", score: str = "score") -> DataFrame:
    """Box-plot figures of score per hour of day of the answer, as written."""
    base = features.select(F.hour(time).cast("int").alias("hour"), score)
    return box_stats(value_counts(base, ["hour"], score), ["hour"], score)


def score_by_weekday(features: DataFrame, time: str = "responded_at", score: str = "score") -> DataFrame:
    """Box-plot figures of score per weekday of the answer, Monday first."""
    base = features.select(F.date_format(time, "EEEE").alias("weekday"),
                           (F.weekday(time) + 1).cast("int").alias("weekday_order"), score)
    return box_stats(value_counts(base, ["weekday", "weekday_order"], score),
                     ["weekday", "weekday_order"], score)


def score_histogram(features: DataFrame, bins: int = 7, group: str | None = None,
                    score: str = "score") -> DataFrame:
    """Counts of score in equal-width bins shared by all groups, empty bins included.

    Bins are left-closed and the last is also closed.  A constant score
    widens the range by 0.5 each way.
    """
    rows = features.filter(F.col(score).isNotNull())
    rng = rows.agg(F.min(score).cast("double").alias("lo0"), F.max(score).cast("double").alias("hi0"))
    rng = rng.select(F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
                     F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"))
    lo, hi = rng.select("lo").scalar(), rng.select("hi").scalar()
    g = F.lit(None).cast("string") if group is None else text(group)
    base = rows.select(g.alias("group"), F.col(score).cast("double").alias("_v"))
    if group is not None:
        base = base.filter(F.col("group").isNotNull())
    k = F.least(F.floor((F.col("_v") - lo) * F.lit(bins) / (hi - lo)) + 1, F.lit(bins)).cast("int")
    counts = base.groupBy("group", k.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    groups = base.groupBy("group").agg(F.lit(1).alias("_x"))
    grid = groups.select("group", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = join_on_keys(grid, counts, ["group", "bin"], "left")
    w = (F.lit(hi) - F.lit(lo)) / bins
    return out.select("group", F.col("bin").cast("int"),
                      (lo + (F.col("bin") - 1) * w).alias("lower"), (lo + F.col("bin") * w).alias("upper"),
                      F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))


def score_density(features: DataFrame, group: str = "wave", primary_only: bool = False,
                  points: int = 200, score: str = "score") -> DataFrame:
    """Gaussian kernel density of score per group on an evenly spaced grid.

    Bandwidth is std * n^(-1/5); the grid reaches three bandwidths past the
    data.  Each distinct (group, score) count is fanned out over the grid and
    summed, so the cost is points x distinct values, whatever the row count.
    """
    rows = features
    if primary_only:
        rows = rows.filter(F.col("user_type") == "Primary Manager")
    base = rows.filter(F.col(group).isNotNull()).select(text(group).alias("group"), score)
    counts = value_counts(base, ["group"], score)
    return density_from_counts(counts, ["group"], score, "w", points)


def cohort_density_shares(features: DataFrame, group: str = "rollout_cohort", points: int = 200,
                          score: str = "score") -> DataFrame:
    """Score density per group, scaled by the group's share of all rows, so that areas compare group sizes."""
    counts = value_counts(features.select(text(group).alias("group"), score).filter(F.col("group").isNotNull()),
                          ["group"], score)
    sizes = features.select(text(group).alias("group")).filter(F.col("group").isNotNull()) \
        .groupBy("group").agg(F.count(F.lit(1)).alias("n"))
    total = sizes.agg(F.sum("n")).scalar()
    curves = density_from_counts(counts, ["group"], score, "w", points)
    return curves.join(sizes, "group").withColumn("share", F.col("n") / total) \
        .select("group", "point", "x", "share", (F.col("share") * F.col("density")).alias("density"))


def density_from_counts(counts: DataFrame, keys: Sequence[str], value: str, weight: str,
                        points: int = 200) -> DataFrame:
    """Kernel density per group from (group, value, weight) counts."""
    v = F.col(value).cast("double")
    w = F.col(weight)
    stats = counts.groupBy(*keys).agg(
        F.sum(w).alias("_n"), F.sum(v * w).alias("_s1"), F.sum(v * v * w).alias("_s2"),
        F.min(v).alias("_min"), F.max(v).alias("_max"))
    mean = F.col("_s1") / F.col("_n")
    stats = stats.withColumn("_mean", mean)
    spread = join_on_keys(counts, stats.select(*keys, "_mean"), keys) \
        .groupBy(*keys).agg(F.sum((v - F.col("_mean")) * (v - F.col("_mean")) * w).alias("_ss"))
    stats = join_on_keys(stats, spread, keys)
    std = F.sqrt(F.col("_ss") / (F.col("_n") - 1))
    stats = stats.filter((F.col("_n") >= 2) & (F.col("_ss") > 0)) \
        .withColumn("_h", std * F.pow(F.col("_n"), F.lit(-0.2)))
    stats = stats.withColumns({"_x0": F.col("_min") - 3 * F.col("_h"),
                               "_step": (F.col("_max") - F.col("_min") + 6 * F.col("_h")) / (points - 1)})
    joined = join_on_keys(counts, stats.select(*keys, "_n", "_h", "_x0", "_step"), keys)
    fanned = joined.select(*keys, v.alias("_v"), w.alias("_w"), "_n", "_h", "_x0", "_step",
                           F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    x = F.col("_x0") + F.col("point") * F.col("_step")
    z = (x - F.col("_v")) / F.col("_h")
    kern = F.col("_w") * F.exp(-0.5 * z * z) / (F.col("_n") * F.col("_h") * math.sqrt(2 * math.pi))
    return fanned.groupBy(*keys, "point").agg(F.first(x).alias("x"), F.sum(kern).alias("density")) \
        .select(*keys, F.col("point").cast("int"), "x", "density")


def category_flows(features: DataFrame, source: str = "rollout_cohort", target: str = "wave") -> DataFrame:
    """Rows from each source value to each target value, with node ids over all labels."""
    pairs = features.filter(F.col(source).isNotNull() & F.col(target).isNotNull()) \
        .groupBy(text(source).alias("source"), text(target).alias("target")) \
        .agg(F.count(F.lit(1)).alias("count"))
    labels = pairs.select(F.col("source").alias("label")).union(pairs.select(F.col("target").alias("label"))) \
        .distinct()
    # The label list is aggregated data: one row per distinct category value.
    ids = labels.select("label", (F.row_number().over(Window.orderBy("label")) - 1).cast("int").alias("id"))
    return pairs.join(ids.select(F.col("label").alias("source"), F.col("id").alias("source_id")), "source") \
        .join(ids.select(F.col("label").alias("target"), F.col("id").alias("target_id")), "target") \
        .select("source", "target", "source_id", "target_id", "count")


def top_regions(features: DataFrame, n: int = 10, score: str = "score") -> DataFrame:
    """Box-plot figures of score for the regions with the most answers, ranked."""
    counts = value_counts(features.filter(F.col("region").isNotNull()), ["region"], score)
    per_region = counts.groupBy("region").agg(F.sum("w").alias("_rows"))
    top = per_region.orderBy(F.desc("_rows"), F.asc("region")).limit(n)
    ranked = top.select("region", F.row_number().over(Window.orderBy(F.desc("_rows"), F.asc("region")))
                        .cast("int").alias("rank"))
    stats = box_stats(counts.join(ranked.select("region"), "region", "left_semi"), ["region"], score)
    return stats.join(ranked, "region").select("region", "rank", "n", "mean", "q1", "median", "q3",
                                               "lower_whisker", "upper_whisker", "outliers")


def top_sites_by_responses(features: DataFrame, n: int = 20, score: str = "score") -> DataFrame:
    """The n sites with most answers, with share of all input rows and mean score."""
    rows = features.filter(F.col("site_id").isNotNull())
    total = rows.agg(F.count(F.lit(1))).scalar()
    per_site = rows.groupBy("site_id").agg(F.count(F.lit(1)).alias("responses"),
                                          F.avg(score).alias("mean_score"))
    top = per_site.orderBy(F.desc("responses"), F.asc("site_id")).limit(n)
    return top.select(F.row_number().over(Window.orderBy(F.desc("responses"), F.asc("site_id")))
                      .cast("int").alias("rank"), "site_id", "responses",
                      (F.lit(100.0) * F.col("responses") / total).alias("share"), "mean_score")


def dataset_overview(features: DataFrame, churn: DataFrame) -> DataFrame:
    """Rows, columns, distinct sites and date range of the feature rows and the cancellations."""
    def one(df, name, date_col):
        return df.agg(F.lit(name).alias("dataset"), F.count(F.lit(1)).alias("rows"),
                      F.lit(len(df.columns)).cast("int").alias("columns"),
                      F.count_distinct("site_id").alias("distinct_sites"),
                      F.min(date_col).alias("first_date"), F.max(date_col).alias("last_date"))
    return one(features, "responses", "responded_at").unionByName(one(churn, "churn", "cancelled_at"))


def approx_page_view_quantiles(features: DataFrame, column: str = "page_views_30d",
                               accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 90th percentile of a count column per wave.

    Uses mergeable quantile sketches, so the cost is one pass with bounded
    memory per wave; the rank error is at most n / accuracy.
    """
    q = F.percentile_approx(column, [0.25, 0.5, 0.75, 0.9], accuracy)
    agg = features.filter(F.col(column).isNotNull()).groupBy("wave") \
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("wave", "n", *[F.col("_q")[i].cast("long").alias(name)
                                     for i, name in enumerate(["p25", "p50", "p75", "p90"])])


def approx_distinct_sites(features: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact answers and a HyperLogLog++ estimate of distinct sites per wave."""
    return features.groupBy("wave").agg(
        F.count(F.lit(1)).alias("responses"),
        F.approx_count_distinct("site_id", rsd).alias("sites"))


_BOOT_SCHEMA = T.StructType([
    T.StructField("rollout_cohort", T.StringType()), T.StructField("wave", T.StringType()),
    T.StructField("wave_order", T.IntegerType()), T.StructField("n", T.LongType()),
    T.StructField("mean_score", T.DoubleType()), T.StructField("ci_low", T.DoubleType()),
    T.StructField("ci_high", T.DoubleType())])


def _cell_seed(seed: int, *parts) -> int:
    digest = hashlib.sha256(("|".join(str(p) for p in (seed, *parts))).encode()).digest()
    return int.from_bytes(digest[:8], "little")


def trend_confidence(features: DataFrame, segment: str = "rollout_cohort", resamples: int = 1000,
                     level: float = 0.95, seed: int = 42, score: str = "score") -> DataFrame:
    """Mean score per segment and wave with a percentile bootstrap band.

    Rows are reduced to score counts per cell; each cell is then resampled
    from its own counts with a seeded multinomial draw, which is the same
    distribution as drawing rows with replacement.  One Python task handles
    one cell's handful of counts, never its rows.
    """
    base = features.filter(F.col(segment).isNotNull()).select(
        text(segment).alias("rollout_cohort"), "wave", "wave_order", F.col(score).cast("double").alias("_v"))
    counts = value_counts(base, ["rollout_cohort", "wave", "wave_order"], "_v")
    alpha = (1 - level) / 2

    def boot(pdf: pd.DataFrame) -> pd.DataFrame:
        cohort, wave, order = pdf["rollout_cohort"].iloc[0], pdf["wave"].iloc[0], pdf["wave_order"].iloc[0]
        values = pdf["_v"].to_numpy(dtype=float)
        weights = pdf["w"].to_numpy(dtype=np.int64)
        n = int(weights.sum())
        rng = np.random.default_rng(_cell_seed(seed, cohort, wave))
        draws = rng.multinomial(n, weights / n, size=resamples)
        means = draws @ values / n
        lo, hi = np.quantile(means, [alpha, 1 - alpha])
        return pd.DataFrame([{"rollout_cohort": cohort, "wave": wave, "wave_order": int(order), "n": n,
                              "mean_score": float(values @ weights / n), "ci_low": float(lo),
                              "ci_high": float(hi)}])

    return counts.groupBy("rollout_cohort", "wave", "wave_order").applyInPandas(boot, _BOOT_SCHEMA)
