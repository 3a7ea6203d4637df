"""Plan checks: no row-at-a-time Python, no Cartesian products, pruned scans, one shuffle for the features."""

import os

import pytest

from effortlens.plans import jobs

ROW_LEVEL_JOBS = [
    jobs.run_segment_scorecard, jobs.run_describe_by_group, jobs.run_box_summary, jobs.run_score_density,
    jobs.run_join_ad_spend, jobs.run_ad_spend_coverage, jobs.run_label_churn, jobs.run_target_correlations,
    jobs.run_stability_study, jobs.run_anova,
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def small():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.mark.parametrize("job", ROW_LEVEL_JOBS, ids=lambda j: j.__name__)
def test_no_python_rows_or_cartesian_products(spark, small, job):
    plan = plan_of(job(spark, small))
    assert "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan


def test_feature_scan_is_pruned_and_deduplicated_in_one_shuffle(spark, small):
    plan = plan_of(jobs.run_segment_scorecard(spark, small))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    columns = scan.split("FileScan parquet [", 1)[1].split("]", 1)[0].split(",")
    assert sorted(c.split("#")[0] for c in columns) == sorted(
        ["response_id", "score", "responded_at", "account_started", "site_type", "user_type"])
    assert "PushedFilters: [IsNotNull(score)" in scan
    # One exchange to spread and de-duplicate answers, one for the scorecard groups.
    assert plan.count("Exchange hashpartitioning") == 2


def test_no_generated_method_is_too_long_to_compile(spark, small):
    session = spark.newSession()
    jobs.features(session, small)
    assert int(session.conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000


def test_shares_sum_to_one_hundred(spark, small):
    shares = jobs.run_category_shares(spark, small).toPandas()
    assert shares.percent.sum() == pytest.approx(100.0)
    cross = jobs.run_response_crosstab(spark, small).toPandas().dropna()
    assert cross.groupby("group").percent.sum().to_numpy() == pytest.approx(100.0)


def test_repartitioning_changes_nothing(spark, small):
    from effortlens.operators import profiles
    feats = jobs.features(spark, small)
    a = profiles.box_summary(feats).toPandas().sort_values("group").reset_index(drop=True)
    b = profiles.box_summary(feats.repartition(13)).toPandas().sort_values("group").reset_index(drop=True)
    assert a.equals(b)


def _written_tables(spark, prefix):
    import glob
    from effortlens.session import checkpoint_dir
    base = checkpoint_dir(spark).replace("file:", "")
    folders = sorted(glob.glob(f"{base}/{prefix}-*"), key=os.path.getmtime)
    assert folders, prefix
    return {os.path.basename(p) for p in glob.glob(f"{folders[-1]}/*")}, folders[-1]


@pytest.mark.parametrize("job,prefix,tables", [
    (jobs.run_wave_comparison_study, "wave-tests",
     {f"{kind}_{f}" for kind in ("anova", "tukey") for f in ("wave", "db_number", "rollout_cohort", "user_type")}),
    (jobs.run_propensity_scores, "propensity-report", {"terms", "fit"}),
    (jobs.run_churn_logit, "churn-logit", {"fit"}),
])
def test_jobs_write_their_report_tables(spark, small, job, prefix, tables):
    job(spark, small)
    got, folder = _written_tables(spark, prefix)
    assert tables <= got
    for t in tables:
        assert spark.read.parquet(f"{folder}/{t}").count() > 0
