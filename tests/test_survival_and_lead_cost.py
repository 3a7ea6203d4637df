"""Survival curves, lead-cost bins and weighted densities against plain computations."""

import datetime as dt
import os

import numpy as np
import pytest

from effortlens.operators.churn import churn_survival
from effortlens.plans import jobs
from effortlens.operators.ad_spend_sql import JOIN_AD_SPEND_SQL
from compare import duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_survival_equals_plain_count(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    cancelled = {}
    cancellations = jobs.churn(spark, data_dir).collect()
    for row in cancellations:
        cancelled.setdefault(row.site_id, []).append(row.cancelled_at)
    last = max(row.cancelled_at for row in cancellations)
    lives = {}
    for row in jobs.features(spark, data_dir).select("site_id", "responded_at", "score").collect():
        if row.site_id is None:
            continue
        ends = [c for c in cancelled.get(row.site_id, []) if c >= row.responded_at]
        until = min(ends, default=last)
        if row.responded_at <= until:
            band = "1-3" if row.score <= 3 else "4-5" if row.score <= 5 else "6-7"
            lives.setdefault(band, []).append(((until - row.responded_at) // dt.timedelta(days=1), bool(ends)))
    want = {}
    for band, rows in lives.items():
        survival = 1.0
        days, ended = np.array([d for d, _ in rows]), np.array([e for _, e in rows])
        for day in sorted(set(days[ended].tolist())):
            at_risk, events = int((days >= day).sum()), int((ended & (days == day)).sum())
            survival *= 1 - events / at_risk
            want[band, day] = (at_risk, events, pytest.approx(survival))
    got = churn_survival(jobs.features(spark, data_dir), jobs.churn(spark, data_dir)).collect()
    assert {(r.band, r.day): (r.at_risk, r.events, r.survival) for r in got} == want


def test_lead_cost_bins(spark, sf001):
    rows = duck(sf001).execute(JOIN_AD_SPEND_SQL).df()
    rows = rows[rows["ad_spend_yn"] & rows["cost_per_conversion"].notna()]
    cost, score = rows["cost_per_conversion"].to_numpy(), rows["score"].to_numpy(float)
    got = jobs.run_cost_per_lead_study(spark, sf001).collect()
    assert [r.label for r in sorted(got, key=lambda r: r.bin) if r.binning == "bracket"] == [
        "Very Efficient", "Efficient", "Average", "Inefficient", "Very Inefficient"]
    for r in got:
        above = cost >= r.lower - 1e-9 if r.bin == 1 else cost > r.lower + 1e-9
        inside = above & (cost <= (np.inf if r.upper is None else r.upper + 1e-9))
        assert r.n == inside.sum() and r.share == pytest.approx(100 * inside.mean())
        assert r.mean_score == pytest.approx(score[inside].mean()) if r.n else r.mean_score is None


def test_areas_under_density_are_shares(spark, sf001):
    curves = jobs.run_cohort_density_shares(spark, sf001).toPandas().sort_values(["group", "point"])
    assert curves.groupby("group")["share"].first().sum() == pytest.approx(1)
    for _, curve in curves.groupby("group"):
        area = np.trapezoid(curve["density"], curve["x"])
        assert len(curve) == 200 and area == pytest.approx(curve["share"].iloc[0], rel=0.01)
