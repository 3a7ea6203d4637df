"""Logistic models of churn: design matrix, propensity scores, inference and diagnostics.

Fits use Spark ML's ``GeneralizedLinearRegression`` (binomial family,
logit link, no penalty), which runs iteratively reweighted least squares as
distributed passes over the data and reports standard errors from the
inverse information matrix.  Only the coefficients reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from effortlens.functions.distributions import chi2_upper, normal_two_sided
from effortlens.functions.ordering import running_totals
from effortlens.session import materialize

# Account covariates of the churn models.
CHURN_COVARIATES = ["account_age", "leads_per_seat", "seats", "leads", "logins", "page_views_30d",
                    "db_number", "plan_amount"]
Z_95 = 1.959964
MAX_ITER = 50


def encode_covariates(df: DataFrame, numeric: Sequence[str] = CHURN_COVARIATES,
                      categorical: Sequence[str] = (), keys: Sequence[str] = ("response_id", "match_no"),
                      ) -> DataFrame:
    """Design matrix: intercept, numeric columns as they are, one-hot text columns.

    Each text column gets one indicator per sorted level except the first;
    a null level gives all zeros.  The levels of all text columns, which become
    the names of output columns, are read in one pass.
    """
    found = df.agg(*[F.array_sort(F.collect_set(c)).alias(c) for c in categorical]).first() if categorical else {}
    levels = {c: found[c] for c in categorical}
    cols = [F.lit(1.0).alias("intercept")] + [F.col(c).cast("double").alias(c) for c in numeric]
    for c in categorical:
        for level in levels[c][1:]:
            cols.append(F.coalesce(F.col(c).eqNullSafe(F.lit(level)).cast("double"), F.lit(0.0))
                        .alias(f"{c}_{level}"))
    return df.select(*keys, *cols)


@dataclass
class LogitFit:
    """A fitted logit: terms in order with their estimates, and fit statistics."""
    terms: list[str]
    coef: list[float | None]
    std_err: list[float | None]
    converged: bool
    separated: bool
    iterations: int
    log_likelihood: float | None
    null_log_likelihood: float | None
    rows: int
    dropped: list[str] = field(default_factory=list)
    model: object = None
    used: list[str] = field(default_factory=list)

    @property
    def ok(self) -> bool:
        return self.converged and not self.separated

    def pseudo_r2(self):
        if not self.ok or not self.null_log_likelihood:
            return None
        return 1.0 - self.log_likelihood / self.null_log_likelihood

    def lr_test(self):
        if not self.ok:
            return None, None, None
        stat = 2.0 * (self.log_likelihood - self.null_log_likelihood)
        df = len(self.used)
        return stat, df, chi2_upper(stat, df) if df > 0 else None


def fit_logit(df: DataFrame, label: str, covariates: Sequence[str]) -> LogitFit:
    """Unpenalised maximum-likelihood logit of ``label`` on an intercept and covariates.

    Covariates that are constant over the rows are dropped (their terms get
    null estimates).  Separation shows as a vanishing deviance or fitted
    probabilities pinned at 0 or 1, and is reported instead of estimates.
    """
    stats = df.agg(F.count(F.lit(1)).alias("_n"), F.sum(F.col(label).cast("double")).alias("_pos"),
                   *[f(F.col(c).cast("double")).alias(f"{name}_{i}") for i, c in enumerate(covariates)
                     for f, name in ((F.min, "lo"), (F.max, "hi"))]).first()
    n, pos = stats["_n"], stats["_pos"] or 0.0
    used = [c for i, c in enumerate(covariates)
            if stats[f"lo_{i}"] is not None and stats[f"lo_{i}"] != stats[f"hi_{i}"]]
    dropped = [c for c in covariates if c not in used]
    terms = ["intercept"] + list(covariates)
    empty = LogitFit(terms, [None] * len(terms), [None] * len(terms), False, False, 0, None, None, n,
                     dropped, None, used)
    if n == 0 or pos == 0 or pos == n:
        empty.separated = n > 0
        return empty
    data = VectorAssembler(inputCols=list(used), outputCol="_x", handleInvalid="error") \
        .transform(df.select(F.col(label).cast("double").alias("_y"),
                             *[F.col(c).cast("double").alias(c) for c in used])) if used else \
        df.select(F.col(label).cast("double").alias("_y")).withColumn("_x", F.array().cast("array<double>"))
    if not used:
        p = pos / n
        import math
        coef0 = math.log(p / (1 - p))
        se0 = math.sqrt(1.0 / (n * p * (1 - p)))
        ll = pos * math.log(p) + (n - pos) * math.log(1 - p)
        return LogitFit(terms, [coef0] + [None] * len(covariates), [se0] + [None] * len(covariates),
                        True, False, 1, ll, ll, n, dropped, None, used)
    glr = GeneralizedLinearRegression(family="binomial", link="logit", regParam=0.0, maxIter=MAX_ITER,
                                      tol=1e-10, fitIntercept=True, labelCol="_y", featuresCol="_x")
    model = glr.fit(data)
    summary = model.summary
    iterations = summary.numIterations
    deviance, null_deviance = summary.deviance, summary.nullDeviance
    try:
        se = list(summary.coefficientStandardErrors)
    except Exception as error:
        # Collinear covariates leave probabilities well defined, but not single coefficients' errors.
        if "Std. Error" not in str(error):
            raise
        se = [None] * (len(used) + 1)
    converged = iterations < MAX_ITER
    coefs = list(model.coefficients)
    separated = deviance < 1e-8 * max(null_deviance, 1.0) or any(abs(c) > 1e6 for c in coefs)
    by_name = dict(zip(used, zip(coefs, se[:-1])))
    coef_out = [model.intercept] + [by_name.get(c, (None, None))[0] for c in covariates]
    se_out = [se[-1]] + [by_name.get(c, (None, None))[1] for c in covariates]
    return LogitFit(terms, coef_out, se_out, converged, separated, iterations, -deviance / 2.0,
                    -null_deviance / 2.0, n, dropped, model, used)


TERM_SCHEMA = T.StructType([
    T.StructField("term", T.StringType()), T.StructField("coef", T.DoubleType()),
    T.StructField("std_err", T.DoubleType()), T.StructField("z", T.DoubleType()),
    T.StructField("p_value", T.DoubleType()), T.StructField("odds_ratio", T.DoubleType()),
    T.StructField("ci_low", T.DoubleType()), T.StructField("ci_high", T.DoubleType())])


def term_table(spark: SparkSession, fit: LogitFit) -> DataFrame:
    """One row per term: estimate, standard error, z, p, odds ratio and 95% interval."""
    import math
    rows = []
    for term, b, se in zip(fit.terms, fit.coef, fit.std_err):
        if not fit.ok or b is None:
            rows.append((term, None, None, None, None, None, None, None))
            continue
        b = float(b)
        if se is None:
            rows.append((term, b, None, None, None, math.exp(b) if b < 700 else None, None, None))
            continue
        se = float(se)
        z = b / se if se > 0 else None
        rows.append((term, b, se, z, normal_two_sided(z) if z is not None else None,
                     math.exp(b) if b < 700 else None, b - Z_95 * se, b + Z_95 * se))
    return spark.createDataFrame(rows, TERM_SCHEMA)


FIT_SCHEMA = T.StructType([T.StructField("statistic", T.StringType()), T.StructField("value", T.DoubleType())])


def fit_summary(spark: SparkSession, fit: LogitFit) -> DataFrame:
    """Rows, iterations, log-likelihoods, McFadden pseudo-R squared and the likelihood-ratio test."""
    stat, df, p = fit.lr_test()
    values = [("rows", fit.rows), ("iterations", fit.iterations), ("converged", float(fit.converged)),
              ("separated", float(fit.separated)), ("log_likelihood", fit.log_likelihood if fit.ok else None),
              ("null_log_likelihood", fit.null_log_likelihood if fit.ok else None),
              ("pseudo_r2", fit.pseudo_r2()), ("lr_stat", stat), ("lr_df", df), ("lr_p_value", p)]
    return spark.createDataFrame([(k, None if v is None else float(v)) for k, v in values], FIT_SCHEMA)


def predict(fit: LogitFit, df: DataFrame, name: str = "p") -> DataFrame:
    """Fitted probabilities for the rows of ``df`` (null when the fit is unusable)."""
    if fit.model is None:
        if fit.ok and fit.coef[0] is not None:
            import math
            return df.withColumn(name, F.lit(1.0 / (1.0 + math.exp(-fit.coef[0]))))
        return df.withColumn(name, F.lit(None).cast("double"))
    data = VectorAssembler(inputCols=fit.used, outputCol="_x", handleInvalid="keep") \
        .transform(df.withColumns({c: F.col(c).cast("double") for c in fit.used}))
    out = fit.model.setPredictionCol(name).transform(data)
    return out.drop("_x")


def impute_means(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Nulls in each column replaced by the column's mean over the same rows (one aggregation)."""
    means = df.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in columns]).first()
    return df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(means[c]))
                           if means[c] is not None else F.col(c).cast("double") for c in columns})


def propensity_scores(labelled: DataFrame, covariates: Sequence[str] = CHURN_COVARIATES):
    """(per-row propensities, term table, fit summary) of churn on mean-imputed covariates."""
    spark = labelled.sparkSession
    # The fit passes over the rows once per iteration, then scores them: materialise them once.
    rows = materialize(impute_means(labelled.select("response_id", "match_no", "churned", *covariates),
                                    covariates))
    fit = fit_logit(rows, "churned", covariates)
    scored = predict(fit, rows, "propensity") if fit.ok else rows.withColumn("propensity", F.lit(None).cast("double"))
    out = scored.select("response_id", "match_no", "churned", F.col("propensity").cast("double"))
    return out, term_table(spark, fit), fit_summary(spark, fit)


def complete_cases(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def churn_logit(labelled: DataFrame, covariates: Sequence[str] = CHURN_COVARIATES, score: str = "score"):
    """(term table, fit summary, per-row probabilities) of churn on score and covariates.

    Complete cases only.  Terms are 'intercept', 'score', then the covariates.
    """
    spark = labelled.sparkSession
    terms = [score] + list(covariates)
    rows = materialize(complete_cases(labelled, terms).select("response_id", "match_no", "churned", *terms))
    fit = fit_logit(rows, "churned", terms)
    probs = materialize(predict(fit, rows, "p").select("response_id", "match_no", "churned", "p"))
    return term_table(spark, fit), fit_summary(spark, fit), probs


REPORT_SCHEMA = T.StructType([
    T.StructField("label", T.StringType()), T.StructField("precision", T.DoubleType()),
    T.StructField("recall", T.DoubleType()), T.StructField("f1", T.DoubleType()),
    T.StructField("support", T.LongType())])


def classification_report(probs: DataFrame, label: str = "churned", p: str = "p",
                          threshold: float = 0.5) -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, and macro and weighted means."""
    pred = F.col(p) > threshold
    y = F.col(label)
    c = probs.filter(F.col(p).isNotNull()).agg(
        F.count_if(y & pred).alias("tp"), F.count_if(~y & pred).alias("fp"),
        F.count_if(~y & ~pred).alias("tn"), F.count_if(y & ~pred).alias("fn"))

    def ratio(a, b):
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    tp, fp, tn, fn = F.col("tp"), F.col("fp"), F.col("tn"), F.col("fn")
    total = tp + fp + tn + fn
    prec_t, rec_t = ratio(tp, tp + fp), ratio(tp, tp + fn)
    prec_f, rec_f = ratio(tn, tn + fn), ratio(tn, tn + fp)

    def f1(pr, rc):
        return F.coalesce(F.try_divide(2 * pr * rc, pr + rc), F.lit(0.0))

    staged = c.select(prec_t.alias("pt"), rec_t.alias("rt"), f1(prec_t, rec_t).alias("ft"),
                      prec_f.alias("pf"), rec_f.alias("rf"), f1(prec_f, rec_f).alias("ff"),
                      (tp + fn).alias("st"), (tn + fp).alias("sf"), total.alias("n"),
                      ratio(tp + tn, total).alias("acc"))
    w_t, w_f = ratio(F.col("st"), F.col("n")), ratio(F.col("sf"), F.col("n"))
    def entry(name, pr, rc, f, support):
        return F.struct(F.lit(name).alias("label"), pr.cast("double").alias("precision"),
                        rc.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        support.cast("long").alias("support"))

    c_ = F.col
    rows = F.array(
        entry("false", c_("pf"), c_("rf"), c_("ff"), c_("sf")),
        entry("true", c_("pt"), c_("rt"), c_("ft"), c_("st")),
        entry("accuracy", c_("acc"), c_("acc"), c_("acc"), c_("n")),
        entry("macro avg", (c_("pf") + c_("pt")) / 2, (c_("rf") + c_("rt")) / 2, (c_("ff") + c_("ft")) / 2, c_("n")),
        entry("weighted avg", c_("pf") * w_f + c_("pt") * w_t, c_("rf") * w_f + c_("rt") * w_t,
              c_("ff") * w_f + c_("ft") * w_t, c_("n")))
    return staged.select(F.explode(rows).alias("_r")).select(
        F.col("_r.label").alias("label"), F.col("_r.precision").alias("precision"),
        F.col("_r.recall").alias("recall"), F.col("_r.f1").alias("f1"),
        F.col("_r.support").cast("long").alias("support"))


ROC_SCHEMA = T.StructType([T.StructField("threshold", T.DoubleType()), T.StructField("fpr", T.DoubleType()),
                           T.StructField("tpr", T.DoubleType()), T.StructField("auc", T.DoubleType())])


def roc_curve(probs: DataFrame, label: str = "churned", p: str = "p") -> DataFrame:
    """ROC points per distinct probability plus the origin, and the trapezoid AUC on every row.

    Tied probabilities are grouped first; true and false positive counts
    are running totals in descending probability order, computed by range
    so no single task holds the whole curve.
    """
    per_value = materialize(probs.filter(F.col(p).isNotNull()).groupBy(F.col(p).alias("threshold")).agg(
        F.count_if(F.col(label)).alias("pos"), F.count_if(~F.col(label)).alias("neg")))
    totals = per_value.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).first()
    P, N = (totals["P"] or 0), (totals["N"] or 0)
    spark = probs.sparkSession
    if P == 0 or N == 0:
        return spark.createDataFrame([], ROC_SCHEMA)
    cum = running_totals(per_value, "threshold", ["pos", "neg"], descending=True)
    pts = cum.select("threshold", (F.col("cum_neg") / N).alias("fpr"), (F.col("cum_pos") / P).alias("tpr"),
                     (F.col("neg") / N * ((F.col("cum_pos") - F.col("pos")) + F.col("cum_pos")) / (2.0 * P)).alias("_area"))
    auc = pts.agg(F.sum("_area")).scalar()
    origin = spark.createDataFrame([(None, 0.0, 0.0)], "threshold double, fpr double, tpr double")
    return origin.unionByName(pts.select("threshold", "fpr", "tpr")).select("threshold", "fpr", "tpr", auc.alias("auc"))
