"""Churn labelling and its descriptive summaries.

The unit is the joined answer row: an answer whose site has k scheduled
cancellations appears k times.  Cancellations are numbered per site on the
small cancellation table, so the big side of the join is never re-shuffled
to number its matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from effortlens.functions.summaries import describe, value_counts
from effortlens.operators.features import FEATURE_COLUMNS, floor_days
from effortlens.operators.inference import pearson
from effortlens.session import work_dir
from effortlens.sources.tables import write_parquet

LABEL_COLUMNS = FEATURE_COLUMNS + ["match_no", "cancelled_at", "days_to_churn", "churned"]
HORIZONS = [30, 90, 180, 365]
SCORE_BANDS = [("1-3", 1, 3), ("4-5", 4, 5), ("6-7", 6, 7)]


def label_churn(features: DataFrame, churn: DataFrame) -> DataFrame:
    """Feature rows joined to cancellations by site, with days to churn and the churn flag.

    Null site ids never match.  ``churned`` is true when a cancellation is
    scheduled at or after the answer; an earlier cancellation is not churn.
    """
    # Cancellations per site are a handful of rows, numbered on the small side.  Joined as a written
    # table, they leave Spark free to split a site with very many answers.
    numbered = churn.filter(F.col("site_id").isNotNull()).withColumn(
        "match_no", F.row_number().over(Window.partitionBy("site_id").orderBy("cancelled_at")).cast("int"))
    numbered = write_parquet(numbered, work_dir(features.sparkSession, "numbered-cancellations"))
    joined = features.join(numbered, "site_id", "left")
    days = F.when(F.col("cancelled_at").isNotNull(), floor_days("responded_at", "cancelled_at"))
    return joined.select(
        *FEATURE_COLUMNS, F.coalesce(F.col("match_no"), F.lit(1)).cast("int").alias("match_no"),
        "cancelled_at", days.alias("days_to_churn"),
        F.coalesce(F.col("cancelled_at") >= F.col("responded_at"), F.lit(False)).alias("churned"))


def churn_match_audit(labelled: DataFrame) -> DataFrame:
    """Joined, unmatched, matched, future, past, dateless and churned row counts."""
    matched = F.col("cancelled_at").isNotNull()
    agg = labelled.agg(
        F.count(F.lit(1)).alias("joined"), F.count_if(~matched).alias("unmatched"),
        F.count_if(matched).alias("matched"), F.count_if(F.col("days_to_churn") > 0).alias("future"),
        F.count_if(F.col("days_to_churn") <= 0).alias("past"),
        F.lit(0).cast("long").alias("dateless"), F.count_if("churned").alias("churned"))
    names = ["joined", "unmatched", "matched", "future", "past", "dateless", "churned"]
    return agg.unpivot([], names, "measure", "rows").select("measure", F.col("rows").cast("long"))


def duplicate_matches(labelled: DataFrame) -> DataFrame:
    """Site and match-state groups with more than one joined row, as a check on multiplication."""
    return labelled.groupBy("site_id", F.col("cancelled_at").isNotNull().alias("matched")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("response_id").alias("responses"),
        F.count_distinct("cancelled_at").alias("cancellations"),
    ).filter(F.col("rows") > 1)


def time_to_churn(labelled: DataFrame, score: str = "score") -> DataFrame:
    """Summary of days to churn among churned rows and its correlation with score."""
    rows = labelled.filter(F.col("churned"))
    d = F.col("days_to_churn")
    # Whole days within the answer and cancellation span: a few thousand
    # distinct values at most, however many rows, so the exact quartiles'
    # value map stays small.
    return rows.agg(
        F.count(F.lit(1)).alias("n"), F.avg(d.cast("double")).alias("mean"),
        F.stddev_samp(d.cast("double")).alias("std"), F.min(d).alias("min"),
        F.percentile(d, [0.25, 0.5, 0.75]).alias("_q"), F.max(d).alias("max"),
        pearson(score, "days_to_churn").alias("correlation"),
    ).select("n", "mean", F.when(F.col("n") > 1, F.col("std")).alias("std"), "min",
             F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q75"),
             "max", "correlation")


def churn_by_horizon(labelled: DataFrame, horizons=HORIZONS) -> DataFrame:
    """Rows and percent of all rows with a cancellation 0 to h days after the answer."""
    d = F.col("days_to_churn")
    agg = labelled.agg(F.count(F.lit(1)).alias("_all"),
                       *[F.count_if(d.between(0, h)).alias(f"h{h}") for h in horizons])
    stack = F.explode(F.array(*[F.struct(F.lit(h).alias("horizon_days"), F.col(f"h{h}").alias("rows"))
                                for h in horizons]))
    return agg.select("_all", stack.alias("_s")).select(
        F.col("_s.horizon_days").cast("int").alias("horizon_days"), F.col("_s.rows").cast("long").alias("rows"),
        F.try_divide(F.lit(100.0) * F.col("_s.rows"), F.col("_all")).alias("percent"))


def score_band(score: str = "score") -> Column:
    """Name of the effort-score band, null outside all bands."""
    return F.coalesce(*[F.when(F.col(score).between(lo, hi), F.lit(name)) for name, lo, hi in SCORE_BANDS])


def churn_survival(features: DataFrame, churn: DataFrame, score: str = "score") -> DataFrame:
    """Kaplan-Meier share of answers whose site hasn't cancelled, per score band and day with cancellations.

    An answer ends with its site's first cancellation at or after it; without
    one it is followed up to the latest cancellation of any site, and left
    out if it came later.  Each cancellation covers the time since the site's
    one before, so an answer meets one row of the join at most.
    """
    times = churn.filter(F.col("site_id").isNotNull()).select("site_id", "cancelled_at").distinct()
    spans = times.withColumn("after", F.lag("cancelled_at").over(Window.partitionBy("site_id").orderBy("cancelled_at")))
    # As a written table they leave Spark free to split a site with very many answers.
    spans = write_parquet(spans, work_dir(features.sparkSession, "cancellation-spans")).alias("c")
    answers = features.filter(F.col("site_id").isNotNull()) \
        .select("site_id", "responded_at", score_band(score).alias("band")).filter(F.col("band").isNotNull()).alias("a")
    ended = answers.join(spans, F.expr("a.site_id = c.site_id and a.responded_at <= c.cancelled_at "
                                       "and (c.after is null or a.responded_at > c.after)"), "left")
    last = churn.agg(F.max("cancelled_at")).scalar()
    followed = ended.withColumn("until", F.coalesce("cancelled_at", last)).filter(F.col("responded_at") <= F.col("until"))
    days = followed.groupBy("band", floor_days("responded_at", "until").alias("day")).agg(
        F.count(F.lit(1)).alias("leaving"), F.count("cancelled_at").alias("events"))
    # One row per band and day: the windows grow with the time span, not with the answers.
    from_day = Window.partitionBy("band").orderBy(F.desc("day"))
    up_to_day = Window.partitionBy("band").orderBy("day")
    curve = days.withColumn("at_risk", F.sum("leaving").over(from_day)).filter(F.col("events") > 0)
    return curve.select("band", "day", "at_risk", "events",
                        F.product(1 - F.col("events") / F.col("at_risk")).over(up_to_day).alias("survival"))


def churn_by_score_band(labelled: DataFrame, score: str = "score") -> DataFrame:
    """Rows, churned rows and churn percent per effort-score band; empty bands omitted."""
    return labelled.select(score_band(score).alias("band"), "churned").filter(F.col("band").isNotNull()) \
        .groupBy("band").agg(F.count(F.lit(1)).alias("rows"), F.count_if("churned").alias("churned")) \
        .select("band", "rows", "churned", (F.lit(100.0) * F.col("churned") / F.col("rows")).alias("churn_percent"))


def score_by_churn(labelled: DataFrame, score: str = "score") -> DataFrame:
    """Rows, share and score summary for churned and retained rows."""
    counts = value_counts(labelled, ["churned"], score)
    out = describe(counts, ["churned"], score)
    total = labelled.agg(F.count(F.lit(1))).scalar()
    return out.select("churned", F.col("n").alias("rows"),
                      F.try_divide(F.lit(100.0) * F.col("n"), total).alias("share"), "mean", "std",
                      F.col("min").cast("int").alias("min"), "q25", "median", "q75",
                      F.col("max").cast("int").alias("max"))
