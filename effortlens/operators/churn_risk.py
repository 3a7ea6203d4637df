"""Which sites are likely to cancel, by a saved churn model, and how comparable matched answers are."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.sql import DataFrame, functions as F

from effortlens.operators.logit import CHURN_COVARIATES, fit_logit, impute_means
from effortlens.session import materialize


def fit_risk_model(labelled: DataFrame, path: str, covariates: Sequence[str] = CHURN_COVARIATES) -> bool:
    """Fit churn on score and covariates, nulls taking the column's mean, and save the model as one pipeline.

    Returns whether there is a model: not if all rows have one outcome or the classes separate.
    """
    numbers = labelled.select("churned", "score", *[F.col(c).cast("double").alias(c) for c in covariates])
    known = [c for c, n in numbers.agg(*[F.count(c).alias(c) for c in covariates]).first().asDict().items() if n]
    if not known:
        return False
    means = Imputer(strategy="mean", inputCols=known, outputCols=[f"known {c}" for c in known]).fit(numbers)
    rows = materialize(means.transform(numbers).select("churned", F.col("score").cast("double").alias("score"), *[f"known {c}" for c in known]))
    fit = fit_logit(rows, "churned", ["score", *[f"known {c}" for c in known]])
    if not fit.ok or fit.model is None:
        return False
    PipelineModel([means, VectorAssembler(inputCols=fit.used, outputCol="_x"), fit.model.setPredictionCol("probability")]).save(path)
    return True


def newest_answers(labelled: DataFrame, covariates: Sequence[str] = CHURN_COVARIATES) -> DataFrame:
    """The latest answer of each site, the number of its answers and whether a cancellation follows the latest.

    One aggregation that keeps the greatest (time, id) per site; a site with very many answers is reduced before the exchange.
    """
    latest = F.max(F.struct("responded_at", "response_id", "churned", "score", *[F.col(c).cast("double").alias(c) for c in covariates]))
    # Each answer has one row with match number 1, however many cancellations its site has.
    return (labelled.where("site_id is not null").groupBy("site_id")
            .agg(latest.alias("latest"), F.count_if(F.col("match_no") == 1).alias("responses")).select("site_id", "latest.*", "responses"))


def churn_risk_sites(labelled: DataFrame, model_path: str) -> DataFrame:
    """Probability of churn of every site whose latest answer isn't followed by a cancellation.

    The model is fitted, saved to ``model_path`` and read back.  Probabilities are null without a model.
    """
    waiting = newest_answers(labelled).where("not churned")
    columns = ["site_id", "response_id", "responded_at", "score", "responses"]
    if not fit_risk_model(labelled, model_path):
        return waiting.select(*columns, F.lit(None).cast("double").alias("probability"))
    return PipelineModel.load(model_path).transform(waiting).select(*columns, "probability")


def matching_balance(labelled: DataFrame, matches: DataFrame, covariates: Sequence[str] = CHURN_COVARIATES) -> DataFrame:
    """Standardised differences of each covariate between churned and other rows, before and after matching.

    ``matches`` names the control of each churned row; a control counts as
    often as it is used.  Both differences are divided by the same spread, from
    before matching, and are null if it is 0 or either side has under two rows.
    """
    uses = matches.groupBy(F.col("control_response_id").alias("response_id"), F.col("control_match_no").alias("match_no")).agg(F.count("*").alias("uses"))
    rows = impute_means(labelled.select("response_id", "match_no", "churned", *covariates), covariates).join(uses, ["response_id", "match_no"], "left")
    figures = []
    for c in covariates:
        treated, control = F.when(F.col("churned"), F.col(c)), F.when(~F.col("churned"), F.col(c))
        used = F.when(F.col(c).isNotNull(), F.col("uses"))
        figures.append(F.struct(
            F.lit(c).alias("covariate"), F.avg(treated).alias("mean_treated"), F.avg(control).alias("mean_control"),
            F.try_divide(F.sum(used * F.col(c)), F.sum(used)).alias("mean_matched"),
            F.sqrt((F.var_samp(treated) + F.var_samp(control)) / 2).alias("spread"),
            F.greatest(F.max(treated) - F.min(treated), F.max(control) - F.min(control)).alias("range")))
    def apart(other: str):
        return F.when(F.col("range") > 0, F.try_divide(F.col("mean_treated") - F.col(other), F.col("spread")))
    return (rows.agg(F.array(*figures).alias("figures")).select(F.explode("figures").alias("f")).select("f.*")
            .select("covariate", "mean_treated", "mean_control", "mean_matched", apart("mean_control").alias("smd_before"),
                    apart("mean_matched").alias("smd_after")))
