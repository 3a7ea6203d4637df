"""The analysis flows: each chains operators and writes its result tables.

Intermediate tables that several steps reuse (the feature table, the
labelled churn rows, propensities) are written once under the run's work
folder and read back, which both cuts the lineage and lets a lost executor
recompute from the written table instead of from the raw exports.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from effortlens.operators import ad_spend as ads
from effortlens.operators import binning, churn, inference, logit, matching, modeling, significance_report, stability
from effortlens.session import materialize
from effortlens.sources import tables


@dataclass
class FlowResult:
    """The main table of a flow plus every side table it produced, by name."""
    main: DataFrame
    tables: dict[str, DataFrame] = field(default_factory=dict)
    paths: dict[str, str] = field(default_factory=dict)


def persist(df: DataFrame, work: str, name: str) -> DataFrame:
    """Write a reused intermediate under the work folder and read it back."""
    return tables.write_parquet(df, f"{work.rstrip('/')}/{name}")


def ad_spend_study(features: DataFrame, ad_spend: DataFrame, work: str) -> FlowResult:
    """Advertiser correlations (written as CSV), quintile, bracket and quadrant tables, coverage."""
    ad_spend = persist(ad_spend, work, "ad_spend")
    joined = persist(ads.join_ad_spend(features, ad_spend), work, "ad_joined")
    thresholds = ads.ad_thresholds(joined, ad_spend)
    correlations = persist(ads.ad_spend_correlations(joined), work, "ad_spend_correlations")
    csv_path = tables.write_csv(correlations, f"{work.rstrip('/')}/ad_spend_correlations_csv")
    out = FlowResult(correlations, paths={"correlations_csv": csv_path})
    out.tables.update({
        "quintiles": ads.spend_quintile_analysis(joined, edges=thresholds.cost_edges),
        "brackets": ads.spend_bracket_analysis(joined),
        "efficiency_vs_population": ads.efficiency_vs_population(joined, ad_spend, medians=thresholds.population),
        "efficiency_among_respondents": ads.efficiency_among_respondents(joined, medians=thresholds.respondents),
        "coverage": ads.ad_spend_coverage(features, ad_spend),
    })
    return out


def wave_comparison_study(features: DataFrame, waves: DataFrame,
                          factors=("wave", "db_number", "rollout_cohort", "user_type")) -> FlowResult:
    """Pairwise Welch tests between waves, plus ANOVA and Tukey HSD by each factor.

    The answers are aggregated once for all factors.
    """
    out = FlowResult(inference.pairwise_wave_tests(features, waves))
    moments = materialize(inference.factor_moments(features, {f: F.col(f) for f in factors}))
    for f in factors:
        own = moments.where(F.col("factor") == f)
        out.tables[f"anova_{f}"] = inference.anova_table(own)
        out.tables[f"tukey_{f}"] = inference.tukey_from_moments(own)
    return out


def significance_tests(features: DataFrame, ad_spend: DataFrame, work: str) -> FlowResult:
    """Every significance test of the study side by side, with the group moments they were computed from."""
    ad_spend = persist(ad_spend, work, "ad_spend")
    joined = persist(ads.join_ad_spend(features, ad_spend), work, "ad_joined")
    flagged = inference.advertiser_flag(features, ad_spend)
    moments = persist(significance_report.report_moments(flagged, joined, ads.ad_thresholds(joined, ad_spend)), work, "moments")
    return FlowResult(persist(significance_report.list_tests(moments), work, "report"), {"moments": moments})


def churn_study(features: DataFrame, churn_rows: DataFrame, work: str, k: int = 1) -> FlowResult:
    """Label churn, score propensity, match, and fit churn on score over the matched sample."""
    labelled = persist(churn.label_churn(features, churn_rows), work, "labelled")
    scored, p_terms, p_fit = logit.propensity_scores(labelled)
    scored = persist(scored, work, "propensity")
    matches = persist(matching.nearest_match(scored, k), work, "matches")
    sample = persist(matching.matched_sample(matches, labelled, scored), work, "matched_sample")
    terms, fit, probs = logit.churn_logit(sample)
    out = FlowResult(terms)
    out.tables.update({
        "propensity_terms": p_terms, "propensity_fit": p_fit, "matched_sample": sample,
        "matched_outcomes": matching.matched_outcomes(sample),
        "matched_density": matching.matched_density(sample), "logit_fit": fit,
        "classification_report": logit.classification_report(probs), "roc_curve": logit.roc_curve(probs),
    })
    return out


def stability_study(features: DataFrame, work: str, combos=None, n_extremes: int = 50) -> FlowResult:
    """Sweep segment combinations and score segment stability; list the extremes."""
    combos = combos or stability.sweep_combinations()
    binned = binning.add_equal_width_bins(features)
    sweep = persist(stability.stability_sweep(binned, combos), work, "stability_sweep")
    out = FlowResult(sweep)
    out.paths["sweep"] = f"{work.rstrip('/')}/stability_sweep"
    out.tables.update({
        "extremes": stability.stability_extremes(sweep, n_extremes),
        "drivers": stability.stability_drivers(sweep, combos),
        "rollup": stability.stability_rollup(sweep, combos),
        "matrix": stability.stability_matrix(sweep),
    })
    return out


def score_driver_model(features: DataFrame, work: str, settings=modeling.ForestSettings()) -> FlowResult:
    """Fit the forest on a hash hold-out split, evaluate, cross-validate, save and reload it."""
    spark = features.sparkSession
    rows = persist(modeling.model_rows(features), work, "model_rows")
    train, test = modeling.split_holdout(rows)
    model = modeling.fit_forest(train, settings=settings)
    train_mean = train.agg(F.avg("label")).first()[0]
    holdout = modeling.rmse_r2(model.transform(test), train_mean)
    folds = modeling.cross_validate(rows, settings=settings)
    fold_stats = folds.agg(F.avg("rmse").alias("m"), F.stddev_pop("rmse").alias("s")).first()
    path = f"{work.rstrip('/')}/score_forest"
    model.write().overwrite().save(path)
    from pyspark.ml import PipelineModel
    reloaded = PipelineModel.load(path)
    first = model.transform(test).select(*test.columns, F.col("prediction").alias("first_prediction"))
    mismatches = reloaded.transform(first).filter(F.abs(F.col("first_prediction") - F.col("prediction")) > 1e-9).count()
    metrics = spark.createDataFrame([
        ("holdout_rmse", holdout["rmse"]), ("holdout_r2", holdout["r2"]),
        ("cv_rmse_mean", fold_stats["m"]), ("cv_rmse_std", fold_stats["s"]),
    ], "metric string, value double")
    out = FlowResult(metrics, paths={"model": path})
    out.tables.update({
        "folds": folds, "feature_importance": modeling.feature_importance(model),
        "holdout_baseline": spark.createDataFrame([("baseline_rmse", holdout["baseline_rmse"]),
                                                   ("reload_mismatches", float(mismatches))],
                                                  "metric string, value double"),
    })
    out.model = model
    return out


def full_analysis_run(spark: SparkSession, data_dir: str, work: str) -> FlowResult:
    """Every flow in order from the raw exports, each result table written under ``work``."""
    from effortlens.plans import jobs
    features = persist(jobs.features(spark, data_dir), work, "features")
    ad_spend = persist(jobs.ad_spend(spark, data_dir), work, "ad_spend")
    churn_rows = persist(jobs.churn(spark, data_dir), work, "churn")
    waves = jobs.waves(spark, data_dir)
    written = []
    flows = [
        ("ad_spend", ad_spend_study(features, ad_spend, f"{work}/ad")),
        ("waves", wave_comparison_study(features, waves)),
        ("churn", churn_study(features, churn_rows, f"{work}/churn")),
        ("model", score_driver_model(features, f"{work}/model")),
        ("stability", stability_study(features, f"{work}/stability")),
    ]
    for name, result in flows:
        for tname, df in [("main", result.main), *result.tables.items()]:
            path = f"{work.rstrip('/')}/results/{name}/{tname}"
            df.write.mode("overwrite").parquet(path)
            rows = spark.read.parquet(path).count()
            written.append((name, tname, path, rows))
    summary = spark.createDataFrame(written, "flow string, table string, path string, rows long")
    return FlowResult(summary)
