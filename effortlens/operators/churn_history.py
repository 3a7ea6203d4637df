"""Churn seen over time: what a falling score foretells, and how well earlier waves predict later ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from effortlens.operators.category_logit import fit_category_logit
from effortlens.operators.features import collect_waves
from effortlens.operators.logit import CHURN_COVARIATES, complete_cases, roc_curve
from effortlens.session import materialize


def score_change_churn(features: DataFrame, churn: DataFrame, score: str = "score") -> DataFrame:
    """Churn rate per wave of sites whose mean score fell, stayed or rose since the last wave they answered in.

    A site counts once per wave, and as churned if it has a cancellation at or after its last answer of that wave.
    """
    per_wave = features.where("site_id is not null").groupBy("site_id", "wave", "wave_order").agg(
        F.avg(F.col(score).cast("double")).alias("mean"), F.max("responded_at").alias("answered"))
    # A site has at most one row per wave here.
    change = F.col("mean") - F.lag("mean").over(Window.partitionBy("site_id").orderBy("wave_order"))
    last = churn.where("site_id is not null").groupBy("site_id").agg(F.max("cancelled_at").alias("cancelled"))
    rows = per_wave.withColumn("change", change).where("change is not null").join(last, "site_id", "left")
    direction = F.when(F.col("change") < 0, "fell").when(F.col("change") == 0, "same").otherwise("rose")
    counts = rows.groupBy("wave", direction.alias("direction")).agg(
        F.count("*").alias("sites"), F.avg("change").alias("mean_change"), F.count_if(F.col("cancelled") >= F.col("answered")).alias("churned"))
    return counts.withColumn("churn_rate", 100.0 * F.col("churned") / F.col("sites"))


BACKTEST = "wave string, train_rows long, train_churned long, test_rows long, test_churned long, auc double"


def churn_backtest(features: DataFrame, churn: DataFrame, waves: DataFrame, covariates: Sequence[str] = CHURN_COVARIATES) -> DataFrame:
    """Area under the ROC curve of each wave's answers under a churn model of the earlier waves.

    A training answer is churned if a cancellation followed before the tested
    wave began: only what was known then counts.  ``auc`` is null if the tested
    answers have one outcome or the model has no unique finite maximum.
    """
    terms = ["score", *covariates]
    cancelled = materialize(churn.where("site_id is not null").groupBy("site_id").agg(F.collect_set("cancelled_at").alias("cancellations")))
    following = F.array_min(F.filter("cancellations", lambda c: c >= F.col("responded_at")))
    rows = materialize(complete_cases(features, terms).join(cancelled, "site_id", "left")
                       .select("wave_order", following.alias("cancelled"), *[F.col(c).cast("double").alias(c) for c in terms]))
    present = {r["wave_order"] for r in rows.select("wave_order").distinct().collect()}
    out = []
    for wave in [w for w in collect_waves(waves) if w.order in present][1:]:
        known = F.coalesce(F.col("cancelled") < F.lit(wave.start).cast("timestamp_ntz"), F.lit(False))
        train = rows.where(F.col("wave_order") < wave.order).withColumn("churned", known)
        test = rows.where(F.col("wave_order") == wave.order).withColumn("churned", F.col("cancelled").isNotNull())
        sizes = [df.agg(F.count("*"), F.count_if("churned")).first() for df in (train, test)]
        fit, auc = fit_category_logit(train, "churned", terms, []), None
        if fit.ok:
            linear = sum((F.col(c) * float(b) for c, b in zip(terms, fit.coef[1:])), F.lit(float(fit.coef[0])))
            point = roc_curve(test.select("churned", (1 / (1 + F.exp(-linear))).alias("p"))).first()
            auc = point["auc"] if point else None
        out.append((wave.name, *sizes[0], *sizes[1], auc))
    return features.sparkSession.createDataFrame(out, BACKTEST)
