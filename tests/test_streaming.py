"""Streaming ingest and wave totals equal the batch feature table, across restarts and copies."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from effortlens.operators import features as feat
from effortlens.operators import profiles
from effortlens.sources import tables
from effortlens.sources.responses import read_responses
from effortlens.streaming import ingest, site_status
from compare import assert_same


def _stage(spark, data_dir, landing, parts):
    raw = tables.read_table(spark, data_dir, tables.RESPONSES)
    lo, hi = raw.agg(F.min("loaded_at"), F.max("loaded_at")).first()
    step = (hi - lo) / parts
    files = []
    for i in range(parts):
        cond = (F.col("loaded_at") >= F.lit(lo + step * i)) if i else F.lit(True)
        if i < parts - 1:
            cond = cond & (F.col("loaded_at") < F.lit(lo + step * (i + 1)))
        files.append(raw.filter(cond))
    # A later file repeats rows of the first one, so copies arrive in another batch.
    files.append(files[0].limit(50))
    return files


def test_ingest_with_restart_equals_batch(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, out, ckpt = f"{base}/landing", f"{base}/out", f"{base}/ckpt"
    waves = tables.read_table(spark, data_dir, tables.WAVES)
    files = _stage(spark, data_dir, landing, 4)
    for f in files[:2]:
        f.coalesce(1).write.mode("append").parquet(landing)
    first = ingest.run_feature_ingest(spark, landing, waves, out, ckpt, files_per_batch=1)
    assert first >= 2
    for f in files[2:]:
        f.coalesce(1).write.mode("append").parquet(landing)
    ingest.run_feature_ingest(spark, landing, waves, out, ckpt, files_per_batch=1)
    # A run with nothing new changes nothing.
    ingest.run_feature_ingest(spark, landing, waves, out, ckpt, files_per_batch=1)
    got = ingest.read_feature_output(spark, out)
    batch = feat.build_feature_table(read_responses(tables.read_table(spark, data_dir, tables.RESPONSES)), waves)
    assert got.count() == got.select("response_id").distinct().count()
    assert_same(got, batch.toPandas())


def test_wave_totals_stream_equals_batch(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, out, ckpt = f"{base}/landing", f"{base}/out", f"{base}/ckpt"
    waves = tables.read_table(spark, data_dir, tables.WAVES)
    files = _stage(spark, data_dir, landing, 3)
    for f in files[:1]:
        f.coalesce(1).write.mode("append").parquet(landing)
    ingest.run_wave_totals(spark, landing, waves, out, ckpt, files_per_batch=1)
    for f in files[1:]:
        f.coalesce(1).write.mode("append").parquet(landing)
    ingest.run_wave_totals(spark, landing, waves, out, ckpt, files_per_batch=1)
    got = ingest.read_wave_totals(spark, out)
    batch = feat.build_feature_table(read_responses(tables.read_table(spark, data_dir, tables.RESPONSES)), waves)
    want = profiles.wave_trend(batch, None).select("wave", "wave_order", "responses", "mean_score")
    assert_same(got, want.toPandas())


@pytest.mark.parametrize("files_per_batch,stop_after", [(1, 2), (3, 4)])
def test_site_status_equals_one_pass(spark, files_per_batch, stop_after):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, out, ckpt = f"{base}/landing", f"{base}/out", f"{base}/ckpt"
    waves = tables.read_table(spark, data_dir, tables.WAVES)
    # The newest answers come first, so that all others are late.
    files = _stage(spark, data_dir, landing, 4)[::-1]
    for part in (files[:stop_after], files[stop_after:]):
        for f in part:
            f.coalesce(1).write.mode("append").parquet(landing)
        site_status.run_site_status(spark, landing, waves, out, ckpt, files_per_batch)
    batch = feat.build_feature_table(read_responses(tables.read_table(spark, data_dir, tables.RESPONSES)), waves).toPandas()
    want = batch[batch.site_id.notna()].sort_values(["responded_at", "response_id"]).groupby("site_id").agg(
        responses=("response_id", "size"), mean_score=("score", "mean"), last_response_id=("response_id", "last"),
        last_responded_at=("responded_at", "last"), last_score=("score", "last")).reset_index()
    assert_same(site_status.read_site_status(spark, out), want)


def test_a_run_ends_with_its_last_answers(spark):
    """Forgetting old ids takes no batch of its own, and copies in later runs are still caught."""
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, out, ckpt = f"{base}/landing", f"{base}/out", f"{base}/ckpt"
    waves = tables.read_table(spark, data_dir, tables.WAVES)
    files = _stage(spark, data_dir, landing, 2)
    before = spark.conf.get("spark.sql.streaming.noDataMicroBatches.enabled")
    for part in (files[:2], files[2:]):
        for f in part:
            f.coalesce(1).write.mode("append").parquet(landing)
        assert ingest.run_feature_ingest(spark, landing, waves, out, ckpt, dedupe_delay="800 days") == len(part)
    assert spark.conf.get("spark.sql.streaming.noDataMicroBatches.enabled") == before
    batch = feat.build_feature_table(read_responses(tables.read_table(spark, data_dir, tables.RESPONSES)), waves)
    assert_same(ingest.read_feature_output(spark, out), batch.toPandas())
