"""Values at bin edges, touching waves, collinear covariates, very large samples and bounded stream state."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from effortlens.operators import binning, churn, features, inference, logit, profiles
from effortlens.sources import tables
from effortlens.sources.responses import read_responses
from effortlens.streaming import ingest


def test_rows_equal_to_an_edge_fall_below_it(spark):
    rows = spark.createDataFrame([(0.1, 1), (1 / 3, 2), (1 / 3, 3), (0.5, 5), (1.0, 7)], "leads_per_seat double, score int")
    assert [r["rows"] for r in binning.bin_quantile(rows, "leads_per_seat", 2).orderBy("bin").collect()] == [3, 2]
    by_bin = profiles.score_by_quantile(rows, "leads_per_seat", 2).orderBy("bin").collect()
    assert [(r["responses"], r["mean_score"]) for r in by_bin] == [(3, 2.0), (2, 6.0)]


def test_midnight_between_touching_waves_belongs_to_the_first(spark):
    waves = spark.createDataFrame([("A", dt.date(2024, 1, 1), dt.date(2024, 1, 5)), ("B", dt.date(2024, 1, 5), dt.date(2024, 1, 9))],
                                  "wave_name string, start_date date, end_date date")
    answers = spark.createDataFrame([(1, "2024-01-05 00:00:00"), (2, "2024-01-05 00:00:01"), (3, "2024-01-10 00:00:00")],
                                    "response_id long, t string").select("response_id", F.col("t").cast("timestamp_ntz").alias("responded_at"))
    got = {r["response_id"]: r["wave"] for r in features.assign_waves(answers, waves).collect()}
    assert got == {1: "A", 2: "B", 3: "Other"}
    assert features.assign_waves(answers, waves).count() == 3


def test_collinear_covariates_keep_their_probabilities(spark):
    rows = [(i, 1, (i * 7919) % 10 < 3 + i % 4, float(i % 4), 2.0 * (i % 4)) for i in range(400)]
    data = spark.createDataFrame(rows, "response_id long, match_no int, churned boolean, a double, b double")
    both, terms, _ = logit.propensity_scores(data, ["a", "b"])
    one, _, _ = logit.propensity_scores(data, ["a"])
    want = {r["response_id"]: r["propensity"] for r in one.collect()}
    got = {r["response_id"]: r["propensity"] for r in both.collect()}
    assert got == pytest.approx(want, abs=1e-5)
    assert all(r["coef"] is not None for r in terms.collect())


def test_any_number_of_levels_is_encoded(spark):
    data = spark.range(1500).selectExpr("id AS response_id", "1 AS match_no", "format_string('v%04d', id) AS kind")
    assert len(logit.encode_covariates(data, numeric=[], categorical=["kind"]).columns) == 3 + 1499


def test_hot_sites_are_split_in_both_joins(spark):
    """With broadcasts off and low thresholds, adaptive execution splits the site that most answers name."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k"}
    before = {k: spark.conf.get(k, None) for k in settings}
    columns = [F.lit("x").alias(c) for c in features.FEATURE_COLUMNS if c not in ("response_id", "responded_at", "site_id", "site_name")]
    site = F.when(F.col("id") % 10 < 8, F.lit("hot")).otherwise(F.col("id").cast("string"))
    answers = spark.range(0, 40_000, 1, 8).select(
        F.col("id").alias("response_id"), F.lit("2024-03-05").cast("timestamp_ntz").alias("responded_at"),
        site.alias("site_id"), site.alias("site_name"), *columns)
    sites = answers.select("site_id").distinct()
    cancelled = sites.withColumn("cancelled_at", F.lit("2024-05-05").cast("timestamp_ntz"))
    spend = sites.select(F.col("site_id").alias("site_name"), F.lit("2024-03-01").cast("date").alias("spend_month"))
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        for joined in (churn.label_churn(answers, cancelled), inference.advertiser_flag(answers, spend)):
            joined.collect()
            assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_ingest_with_bounded_state_equals_batch(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    waves = tables.read_table(spark, data_dir, tables.WAVES)
    raw = tables.read_table(spark, data_dir, tables.RESPONSES)
    for part in (raw.where("response_id % 2 = 0"), raw.where("response_id % 2 = 1")):
        part.coalesce(1).write.mode("append").parquet(f"{base}/landing")
        ingest.run_feature_ingest(spark, f"{base}/landing", waves, f"{base}/out", f"{base}/state", dedupe_delay="400 days")
    assert_same(ingest.read_feature_output(spark, f"{base}/out"), features.build_feature_table(read_responses(raw), waves).toPandas())
