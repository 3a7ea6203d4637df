"""Runnable jobs: each reads an export folder and returns one result table.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the four
exports as Parquet tables named ``effort_responses``, ``ad_spend_export``,
``site_cancellations`` and ``survey_waves``.  Jobs build lazy plans; nothing
runs until the caller collects or writes the result, except for bounded
driver reads (wave list, fitted model parameters).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from effortlens.operators import features as feat
from effortlens.operators import profiles as prof
from effortlens.sources import tables
from effortlens.sources.ad_spend import ad_spend_load
from effortlens.sources.cancellations import cancellation_load
from effortlens.sources.responses import backfill_site_id, cleaning_audit, read_responses


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed answer export."""
    return read_responses(tables.read_table(spark, data_dir, tables.RESPONSES, spread_key="response_id"))


def waves(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, tables.WAVES)


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned feature table every analysis reads."""
    return feat.build_feature_table(responses(spark, data_dir), waves(spark, data_dir))


def ad_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return ad_spend_load(tables.read_table(spark, data_dir, tables.AD_SPEND))


def churn(spark: SparkSession, data_dir: str) -> DataFrame:
    return cancellation_load(tables.read_table(spark, data_dir, tables.CANCELLATIONS))


# Sources and cleaning

def run_read_responses(spark, data_dir):
    return responses(spark, data_dir)


def run_cleaning_audit(spark, data_dir):
    return cleaning_audit(responses(spark, data_dir))


def run_rejected_responses(spark, data_dir):
    from effortlens.operators.rejections import rejected_responses
    raw = tables.read_table(spark, data_dir, tables.RESPONSES, spread_key="response_id")
    return _written(spark, rejected_responses(raw, waves(spark, data_dir)), "rejected")


def run_backfill_site_id(spark, data_dir):
    return backfill_site_id(responses(spark, data_dir))


def run_assign_waves(spark, data_dir):
    return feat.assign_waves(responses(spark, data_dir), waves(spark, data_dir))


def _written(spark, df, name):
    """Write a job's table under a fresh work folder and return it read back."""
    from effortlens.session import work_dir
    return tables.write_parquet(df, f"{work_dir(spark, name)}/{name}")


def _reported(spark, name, result):
    """Write every side table of a flow under a fresh work folder and return the main table.

    A flow's side tables (tests by factor, quintile tables, diagnostics)
    are part of its report, so they are computed and written here rather
    than left as plans nobody runs.
    """
    from effortlens.session import work_dir
    base = work_dir(spark, name)
    for table, df in result.tables.items():
        df.write.mode("overwrite").parquet(f"{base}/{table}")
    return result.main


def _features_once(spark, data_dir):
    """The feature table, checkpointed, for jobs that read it several times."""
    from effortlens.session import materialize
    return materialize(features(spark, data_dir))


def run_feature_table(spark, data_dir):
    return _written(spark, features(spark, data_dir), "features")


def run_ad_spend_load(spark, data_dir):
    return _written(spark, ad_spend(spark, data_dir), "ad_spend")


def run_cancellation_load(spark, data_dir):
    return _written(spark, churn(spark, data_dir), "churn")


# Profiles

def run_segment_scorecard(spark, data_dir):
    return prof.segment_scorecard(features(spark, data_dir))


def run_user_type_scorecard(spark, data_dir):
    return prof.segment_scorecard(features(spark, data_dir), "user_type")


def run_segment_scorecard_all(spark, data_dir):
    """Scorecards of the sweep's base and extra columns (metrics in equal-width bins), stacked."""
    from effortlens.operators import binning, stability
    binned = binning.add_equal_width_bins(features(spark, data_dir))
    return prof.segment_scorecards(binned, [*stability.BASE_COLUMNS, *stability.EXTRA_COLUMNS])


def run_group_summary(spark, data_dir):
    return prof.group_summary(features(spark, data_dir))


def run_describe_by_group(spark, data_dir):
    return prof.describe_by_group(features(spark, data_dir))


def run_category_shares(spark, data_dir):
    return prof.category_shares(features(spark, data_dir))


def run_response_crosstab(spark, data_dir):
    return prof.response_crosstab(features(spark, data_dir))


def run_wave_trend(spark, data_dir):
    return prof.wave_trend(features(spark, data_dir))


def run_trend_confidence(spark, data_dir):
    return prof.trend_confidence(features(spark, data_dir))


def run_cohort_variation(spark, data_dir):
    return prof.cohort_variation(features(spark, data_dir))


def run_score_by_quantile(spark, data_dir):
    return prof.score_by_quantile(features(spark, data_dir))


def run_box_summary(spark, data_dir):
    return prof.box_summary(features(spark, data_dir))


def run_score_by_hour(spark, data_dir):
    return prof.score_by_hour(features(spark, data_dir))


def run_score_by_weekday(spark, data_dir):
    return prof.score_by_weekday(features(spark, data_dir))


def run_score_histogram(spark, data_dir):
    return prof.score_histogram(features(spark, data_dir))


def run_score_density(spark, data_dir):
    return prof.score_density(features(spark, data_dir))


def run_cohort_density_shares(spark, data_dir):
    return prof.cohort_density_shares(features(spark, data_dir))


def run_category_flows(spark, data_dir):
    return prof.category_flows(features(spark, data_dir))


def run_top_regions(spark, data_dir):
    return prof.top_regions(features(spark, data_dir))


def run_top_sites_by_responses(spark, data_dir):
    return prof.top_sites_by_responses(features(spark, data_dir))


def run_dataset_overview(spark, data_dir):
    return prof.dataset_overview(features(spark, data_dir), churn(spark, data_dir))


def run_approx_page_view_quantiles(spark, data_dir):
    return prof.approx_page_view_quantiles(features(spark, data_dir))


def run_approx_distinct_sites(spark, data_dir):
    return prof.approx_distinct_sites(features(spark, data_dir))


# Joins, binning and ad spend

def _ad_joined(spark, data_dir):
    from effortlens.operators.ad_spend import join_ad_spend
    return join_ad_spend(features(spark, data_dir), ad_spend(spark, data_dir))


def _ad_joined_once(spark, data_dir):
    """The joined ad rows, materialised for jobs that aggregate them several times."""
    from effortlens.session import materialize
    return materialize(_ad_joined(spark, data_dir))


def run_join_ad_spend(spark, data_dir):
    return _ad_joined(spark, data_dir)


def run_ad_spend_coverage(spark, data_dir):
    from effortlens.operators.ad_spend import ad_spend_coverage
    return ad_spend_coverage(features(spark, data_dir), ad_spend(spark, data_dir))


def run_regional_summary(spark, data_dir):
    from effortlens.operators.ad_spend import regional_summary
    return regional_summary(_ad_joined(spark, data_dir))


def run_bin_equal_width(spark, data_dir):
    from effortlens.operators.binning import bin_equal_width
    return bin_equal_width(features(spark, data_dir))


def run_bin_quantile(spark, data_dir):
    from effortlens.operators.ad_spend import advertising_rows
    from effortlens.operators.binning import bin_quantile
    return bin_quantile(advertising_rows(_ad_joined_once(spark, data_dir)), "cost", 5)


def run_bin_brackets(spark, data_dir):
    from effortlens.operators.ad_spend import advertising_rows
    from effortlens.operators.binning import bin_brackets
    return bin_brackets(advertising_rows(_ad_joined(spark, data_dir)), "cost")


def run_spend_quintile_analysis(spark, data_dir):
    from effortlens.operators.ad_spend import spend_quintile_analysis
    return spend_quintile_analysis(_ad_joined_once(spark, data_dir))


def run_spend_bracket_analysis(spark, data_dir):
    from effortlens.operators.ad_spend import spend_bracket_analysis
    return spend_bracket_analysis(_ad_joined_once(spark, data_dir))


def run_cost_per_lead_study(spark, data_dir):
    from effortlens.operators.ad_spend import cost_per_lead_study
    return cost_per_lead_study(_ad_joined_once(spark, data_dir))


def run_efficiency_vs_population(spark, data_dir):
    from effortlens.operators.ad_spend import efficiency_vs_population
    return efficiency_vs_population(_ad_joined_once(spark, data_dir), ad_spend(spark, data_dir))


def run_efficiency_among_respondents(spark, data_dir):
    from effortlens.operators.ad_spend import efficiency_among_respondents
    return efficiency_among_respondents(_ad_joined_once(spark, data_dir))


def run_ad_spend_study(spark, data_dir):
    from effortlens.plans.flows import ad_spend_study
    from effortlens.session import work_dir
    flow = ad_spend_study(_features_once(spark, data_dir), ad_spend(spark, data_dir), work_dir(spark, "ad-study"))
    return _reported(spark, "ad-study-tables", flow)


# Correlations and tests

def run_target_correlations(spark, data_dir):
    from effortlens.operators.inference import target_correlations
    return target_correlations(features(spark, data_dir))


def run_content_correlations(spark, data_dir):
    from effortlens.operators.inference import content_correlations
    return content_correlations(features(spark, data_dir), responses(spark, data_dir))


def run_welch_t_test(spark, data_dir):
    from effortlens.operators.inference import welch_t_test
    return welch_t_test(features(spark, data_dir))


def run_pooled_t_test(spark, data_dir):
    from effortlens.operators.inference import advertiser_flag, pooled_t_test
    return pooled_t_test(advertiser_flag(features(spark, data_dir), ad_spend(spark, data_dir)))


def run_anova(spark, data_dir):
    from effortlens.operators.inference import anova
    return anova(features(spark, data_dir))


def run_tukey_hsd(spark, data_dir):
    from effortlens.operators.inference import tukey_hsd
    return tukey_hsd(features(spark, data_dir))


def run_rollout_comparison(spark, data_dir):
    from effortlens.operators.inference import rollout_comparison
    return rollout_comparison(features(spark, data_dir))


def run_wave_comparison_study(spark, data_dir):
    from effortlens.plans.flows import wave_comparison_study
    flow = wave_comparison_study(_features_once(spark, data_dir), waves(spark, data_dir))
    return _reported(spark, "wave-tests", flow)


def run_significance_tests(spark, data_dir):
    """Statistic, p-value and marker of every test of the study, written as a table."""
    from effortlens.plans.flows import significance_tests
    from effortlens.session import work_dir
    return significance_tests(_features_once(spark, data_dir), ad_spend(spark, data_dir), work_dir(spark, "test-report")).main


def run_wave_panel_test(spark, data_dir):
    from effortlens.operators.wave_changes import wave_panel_test
    return wave_panel_test(features(spark, data_dir))


def run_wave_change_drivers(spark, data_dir):
    from effortlens.operators.wave_changes import wave_change_drivers
    return wave_change_drivers(features(spark, data_dir))


# Churn

def labelled(spark, data_dir):
    from effortlens.operators.churn import label_churn
    return label_churn(features(spark, data_dir), churn(spark, data_dir))


def labelled_once(spark, data_dir):
    from effortlens.session import materialize
    return materialize(labelled(spark, data_dir))


def run_label_churn(spark, data_dir):
    return _written(spark, labelled(spark, data_dir), "labelled")


def run_churn_match_audit(spark, data_dir):
    from effortlens.operators.churn import churn_match_audit
    return churn_match_audit(labelled(spark, data_dir))


def run_duplicate_matches(spark, data_dir):
    from effortlens.operators.churn import duplicate_matches
    return duplicate_matches(labelled(spark, data_dir))


def run_time_to_churn(spark, data_dir):
    from effortlens.operators.churn import time_to_churn
    return time_to_churn(labelled(spark, data_dir))


def run_churn_by_horizon(spark, data_dir):
    from effortlens.operators.churn import churn_by_horizon
    return churn_by_horizon(labelled(spark, data_dir))


def run_churn_by_score_band(spark, data_dir):
    from effortlens.operators.churn import churn_by_score_band
    return churn_by_score_band(labelled(spark, data_dir))


def run_churn_survival(spark, data_dir):
    from effortlens.operators.churn import churn_survival
    return churn_survival(features(spark, data_dir), churn(spark, data_dir))


def run_score_by_churn(spark, data_dir):
    from effortlens.operators.churn import score_by_churn
    return score_by_churn(labelled_once(spark, data_dir))


def run_encode_covariates(spark, data_dir):
    from effortlens.operators.logit import encode_covariates
    return encode_covariates(labelled(spark, data_dir), categorical=["site_type", "has_partner"])


def _scored(spark, data_dir):
    from effortlens.operators.logit import propensity_scores
    from effortlens.plans.flows import persist
    from effortlens.session import work_dir
    work = work_dir(spark, "propensity")
    rows = persist(labelled(spark, data_dir), work, "labelled")
    scored, terms, fit = propensity_scores(rows)
    return rows, persist(scored, work, "scored"), terms, fit


def run_propensity_scores(spark, data_dir):
    """Per-row propensities, with the model's coefficients and fit summary written beside them."""
    from effortlens.plans.flows import FlowResult
    _, scored, terms, fit = _scored(spark, data_dir)
    return _reported(spark, "propensity-report", FlowResult(scored, {"terms": terms, "fit": fit}))


def run_propensity_terms(spark, data_dir):
    """Coefficients, odds ratios and intervals of the propensity model, one row per term."""
    from effortlens.operators.logit import propensity_scores
    return propensity_scores(labelled_once(spark, data_dir))[1]


def run_nearest_match(spark, data_dir):
    from effortlens.operators.matching import nearest_match
    return nearest_match(_scored(spark, data_dir)[1], 1)


def _sample(spark, data_dir):
    from effortlens.operators.matching import matched_sample, nearest_match
    rows, scored, _, _ = _scored(spark, data_dir)
    return matched_sample(nearest_match(scored, 1), rows, scored)


def run_matched_sample(spark, data_dir):
    return _sample(spark, data_dir).select(
        "treated_response_id", "treated_match_no", "rank", "arm", "response_id", "match_no", "score",
        "churned", "propensity")


def run_matched_outcomes(spark, data_dir):
    """Score summary per arm, with the per-arm score density written beside it."""
    from effortlens.operators.matching import matched_density, matched_outcomes
    from effortlens.plans.flows import FlowResult
    from effortlens.session import materialize
    sample = materialize(_sample(spark, data_dir))
    return _reported(spark, "matched-outcomes", FlowResult(
        matched_outcomes(sample), {"density": matched_density(sample)}))


def run_matched_density(spark, data_dir):
    from effortlens.operators.matching import matched_density
    return matched_density(_sample(spark, data_dir))


def run_churn_logit(spark, data_dir):
    """Term table, with the fit summary (log-likelihoods, pseudo-R squared, LR test) written beside it."""
    from effortlens.operators.logit import churn_logit
    from effortlens.plans.flows import FlowResult
    terms, fit, _ = churn_logit(labelled_once(spark, data_dir))
    return _reported(spark, "churn-logit", FlowResult(terms, {"fit": fit}))


def run_churn_category_model(spark, data_dir):
    """Terms of the churn model with role, site type, add-on and partner beside the numeric covariates."""
    from effortlens.operators.category_logit import churn_category_model
    return churn_category_model(labelled_once(spark, data_dir))


def run_score_regression(spark, data_dir):
    """Terms of the regression of effort score on account traits, with errors clustered by site."""
    from effortlens.operators.score_regression import score_regression
    return score_regression(features(spark, data_dir))


def run_churn_risk_sites(spark, data_dir):
    """Sites not yet due to cancel with their probability of churn, written beside the saved model."""
    from effortlens.operators.churn_risk import churn_risk_sites
    from effortlens.session import work_dir
    work = work_dir(spark, "churn-risk")
    return tables.write_parquet(churn_risk_sites(labelled_once(spark, data_dir), f"{work}/model"), f"{work}/sites")


def run_matching_balance(spark, data_dir):
    from effortlens.operators.churn_risk import matching_balance
    from effortlens.operators.matching import nearest_match
    rows, scored, _, _ = _scored(spark, data_dir)
    return matching_balance(rows, nearest_match(scored, 1))


def run_score_change_churn(spark, data_dir):
    from effortlens.operators.churn_history import score_change_churn
    return score_change_churn(features(spark, data_dir), churn(spark, data_dir))


def run_churn_backtest(spark, data_dir):
    from effortlens.operators.churn_history import churn_backtest
    return churn_backtest(features(spark, data_dir), churn(spark, data_dir), waves(spark, data_dir))


def run_classification_report(spark, data_dir):
    from effortlens.operators.logit import churn_logit, classification_report
    return classification_report(churn_logit(labelled_once(spark, data_dir))[2])


def run_roc_curve(spark, data_dir):
    from effortlens.operators.logit import churn_logit, roc_curve
    return roc_curve(churn_logit(labelled_once(spark, data_dir))[2])


def run_churn_study(spark, data_dir):
    from effortlens.plans.flows import churn_study
    from effortlens.session import work_dir
    flow = churn_study(features(spark, data_dir), churn(spark, data_dir), work_dir(spark, "churn-study"))
    return _reported(spark, "churn-study-tables", flow)


# Stability

def run_segment_wave_cells(spark, data_dir):
    from effortlens.operators.stability import segment_wave_cells
    return segment_wave_cells(features(spark, data_dir))


def run_stability_basic(spark, data_dir):
    from effortlens.operators.stability import stability_basic
    return stability_basic(features(spark, data_dir))


def run_segment_trends(spark, data_dir):
    from effortlens.operators.stability import segment_trends
    return segment_trends(features(spark, data_dir))


def _sweep(spark, data_dir):
    from effortlens.operators.binning import add_equal_width_bins
    from effortlens.operators.stability import stability_sweep
    from effortlens.session import materialize
    return stability_sweep(add_equal_width_bins(materialize(features(spark, data_dir))))


def run_stability_study(spark, data_dir):
    """The sweep table, written, with the extremes, drivers, roll-up and matrix written beside it."""
    from effortlens.plans.flows import stability_study
    from effortlens.session import work_dir
    flow = stability_study(_features_once(spark, data_dir), work_dir(spark, "stability"))
    return _reported(spark, "stability-tables", flow)


def run_stability_extremes(spark, data_dir):
    from effortlens.operators.stability import stability_extremes
    return stability_extremes(_sweep(spark, data_dir))


def run_stability_drivers(spark, data_dir):
    from effortlens.operators.stability import stability_drivers
    return stability_drivers(_sweep(spark, data_dir))


def run_stability_rollup(spark, data_dir):
    from effortlens.operators.stability import stability_rollup
    return stability_rollup(_sweep(spark, data_dir))


def run_stability_matrix(spark, data_dir):
    from effortlens.operators.stability import stability_matrix
    return stability_matrix(_sweep(spark, data_dir))


# Score-driver model

def run_score_driver_model(spark, data_dir):
    from effortlens.plans.flows import score_driver_model
    from effortlens.session import work_dir
    flow = score_driver_model(features(spark, data_dir), work_dir(spark, "forest"))
    return _reported(spark, "forest-tables", flow)


def run_cross_validate(spark, data_dir):
    from effortlens.operators.modeling import cross_validate, model_rows
    from effortlens.session import materialize
    from effortlens.plans.flows import FlowResult
    from pyspark.sql import functions as F
    folds = cross_validate(materialize(model_rows(features(spark, data_dir))))
    summary = folds.agg(F.avg("rmse").alias("rmse_mean"), F.stddev_pop("rmse").alias("rmse_std"))
    return _reported(spark, "cross-validation", FlowResult(
        folds.select("fold", "rows", "rmse"), {"summary": summary}))


def _fitted(spark, data_dir):
    from effortlens.operators.modeling import fit_forest, model_rows, split_holdout
    from effortlens.session import work_dir
    from effortlens.session import materialize
    rows = materialize(model_rows(features(spark, data_dir)))
    train, _ = split_holdout(rows)
    model = fit_forest(train)
    path = f"{work_dir(spark, 'forest')}/model"
    model.write().overwrite().save(path)
    return rows, model, path


def run_feature_importance(spark, data_dir):
    from effortlens.operators.modeling import feature_importance
    return feature_importance(_fitted(spark, data_dir)[1])


def run_shap_attribution(spark, data_dir):
    return _shap_with_ranking(spark, data_dir)[0]


def _shap_with_ranking(spark, data_dir):
    """Attributions and the feature ranking, each written once and read back."""
    from effortlens.operators.modeling import forest_trees, shap_attribution, shap_ranking
    from effortlens.plans.flows import persist
    from effortlens.session import work_dir
    rows, model, path = _fitted(spark, data_dir)
    work = work_dir(spark, "shap")
    shap = persist(shap_attribution(rows, model, forest_trees(path, spark)), work, "attributions")
    return shap, persist(shap_ranking(shap), work, "ranking")


def run_shap_ranking(spark, data_dir):
    return _shap_with_ranking(spark, data_dir)[1]


def run_full_analysis(spark, data_dir):
    from effortlens.plans.flows import full_analysis_run
    from effortlens.session import work_dir
    return full_analysis_run(spark, data_dir, work_dir(spark, "full-run")).main
