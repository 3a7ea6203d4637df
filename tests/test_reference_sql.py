"""Each query against the reference SQL that states what it returns, on sf0.01 and the odd tables."""

import pytest

from effortlens.operators import feature_sql as fs
from effortlens.operators import ad_spend_sql as ad
from effortlens.operators import churn_sql as cs
from effortlens.operators import inference_sql as isql
from effortlens.operators import profile_sql as ps
from effortlens.operators import stability_sql as ss
from effortlens.plans import jobs
from compare import assert_same, duck

CASES = [
    ("read_responses", jobs.run_read_responses, fs.READ_RESPONSES_SQL),
    ("cleaning_audit", jobs.run_cleaning_audit, fs.CLEANING_AUDIT_SQL),
    ("backfill_site_id", jobs.run_backfill_site_id, fs.BACKFILL_SITE_ID_SQL),
    ("assign_waves", jobs.run_assign_waves, fs.ASSIGN_WAVES_SQL),
    ("build_feature_table", jobs.run_feature_table, fs.FEATURE_TABLE_SQL),
    ("ad_spend_load", jobs.run_ad_spend_load, fs.AD_SPEND_LOAD_SQL),
    ("cancellation_load", jobs.run_cancellation_load, fs.CANCELLATION_LOAD_SQL),
    ("segment_scorecard", jobs.run_segment_scorecard, ps.SEGMENT_SCORECARD_SQL),
    ("user_type_scorecard", jobs.run_user_type_scorecard, ps.USER_TYPE_SCORECARD_SQL),
    ("group_summary", jobs.run_group_summary, ps.GROUP_SUMMARY_SQL),
    ("describe_by_group", jobs.run_describe_by_group, ps.DESCRIBE_BY_GROUP_SQL),
    ("category_shares", jobs.run_category_shares, ps.CATEGORY_SHARES_SQL),
    ("response_crosstab", jobs.run_response_crosstab, ps.RESPONSE_CROSSTAB_SQL),
    ("wave_trend", jobs.run_wave_trend, ps.WAVE_TREND_SQL),
    ("cohort_variation", jobs.run_cohort_variation, ps.COHORT_VARIATION_SQL),
    ("score_by_quantile", jobs.run_score_by_quantile, ps.SCORE_BY_QUANTILE_SQL),
    ("box_summary", jobs.run_box_summary, ps.BOX_SUMMARY_SQL),
    ("score_by_hour", jobs.run_score_by_hour, ps.SCORE_BY_HOUR_SQL),
    ("score_by_weekday", jobs.run_score_by_weekday, ps.SCORE_BY_WEEKDAY_SQL),
    ("score_histogram", jobs.run_score_histogram, ps.SCORE_HISTOGRAM_SQL),
    ("category_flows", jobs.run_category_flows, ps.CATEGORY_FLOWS_SQL),
    ("top_regions", jobs.run_top_regions, ps.TOP_REGIONS_SQL),
    ("top_sites_by_responses", jobs.run_top_sites_by_responses, ps.TOP_SITES_BY_RESPONSES_SQL),
    ("dataset_overview", jobs.run_dataset_overview, cs.DATASET_OVERVIEW_SQL),
    ("join_ad_spend", jobs.run_join_ad_spend, ad.JOIN_AD_SPEND_SQL),
    ("ad_spend_coverage", jobs.run_ad_spend_coverage, ad.AD_SPEND_COVERAGE_SQL),
    ("regional_summary", jobs.run_regional_summary, ad.REGIONAL_SUMMARY_SQL),
    ("bin_brackets", jobs.run_bin_brackets, ad.BIN_BRACKETS_SQL),
    ("bin_quantile", jobs.run_bin_quantile, ad.BIN_QUANTILE_SQL),
    ("ad_spend_study", jobs.run_ad_spend_study, ad.AD_SPEND_STUDY_SQL),
    ("target_correlations", jobs.run_target_correlations, isql.TARGET_CORRELATIONS_SQL),
    ("content_correlations", jobs.run_content_correlations, isql.CONTENT_CORRELATIONS_SQL),
    ("label_churn", jobs.run_label_churn, cs.LABEL_CHURN_SQL),
    ("churn_match_audit", jobs.run_churn_match_audit, cs.CHURN_MATCH_AUDIT_SQL),
    ("duplicate_matches", jobs.run_duplicate_matches, cs.DUPLICATE_MATCHES_SQL),
    ("time_to_churn", jobs.run_time_to_churn, cs.TIME_TO_CHURN_SQL),
    ("churn_by_horizon", jobs.run_churn_by_horizon, cs.CHURN_BY_HORIZON_SQL),
    ("churn_by_score_band", jobs.run_churn_by_score_band, cs.CHURN_BY_SCORE_BAND_SQL),
    ("score_by_churn", jobs.run_score_by_churn, cs.SCORE_BY_CHURN_SQL),
    ("segment_wave_cells", jobs.run_segment_wave_cells, ss.SEGMENT_WAVE_CELLS_SQL),
    ("stability_basic", jobs.run_stability_basic, ss.STABILITY_BASIC_SQL),
    ("segment_trends", jobs.run_segment_trends, ss.SEGMENT_TRENDS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, job, sql):
    import os
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    expected = duck(data_dir).execute(sql).df()
    assert_same(job(spark, data_dir), expected)
