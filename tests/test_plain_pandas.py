"""Operators against plain pandas over the given tables."""

import itertools
import math
import os

import numpy as np
import pandas as pd
import pytest

from effortlens.operators import churn_history, inference, logit, profiles
from effortlens.plans import jobs
from effortlens.sources import tables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def features(spark, folder):
    return jobs.features(spark, folder).cache()


@pytest.fixture(scope="module")
def plain(features):
    return features.toPandas()


def test_rejected_and_kept_answers_are_all_answers(spark, folder, plain):
    got = jobs.run_rejected_responses(spark, folder).toPandas()
    raw = spark.read.parquet(f"{folder}/effort_responses.parquet").toPandas().drop_duplicates("response_id").set_index("response_id")
    assert set(got.response_id) | set(plain.response_id) == set(raw.index) and not set(got.response_id) & set(plain.response_id)
    assert got.response_id.is_unique and (got.reasons != "").all()
    for r in got.itertuples():
        source, reasons = raw.loc[r.response_id], r.reasons.split(", ")
        assert ("no score" in reasons) == pd.isna(source.score) and ("lender" in reasons) == (source.user_type == "Lender")
        assert not {"no answer time", "outside waves"} <= set(reasons)
        assert (r.responded_at, r.site_name) == (source.responded_at, source.site_name)


def test_falling_scores_and_churn(spark, folder, plain, features):
    churn = jobs.churn(spark, folder)
    last = churn.toPandas().dropna(subset=["site_id"]).groupby("site_id").cancelled_at.max()
    want, before = {}, {}
    known = plain.dropna(subset=["site_id"])
    for (_, wave, site), rows in known.groupby(["wave_order", "wave", "site_id"]):
        mean = rows.score.sum() / len(rows)
        if site in before:
            change = mean - before[site]
            key = wave, "fell" if change < 0 else "rose" if change > 0 else "same"
            want.setdefault(key, []).append((change, site in last and last[site] >= rows.responded_at.max()))
        before[site] = mean
    got = {(r.wave, r.direction): r for r in churn_history.score_change_churn(features, churn).collect()}
    assert set(got) == set(want)
    for key, sites in want.items():
        r = got[key]
        assert (r.sites, r.churned) == (len(sites), sum(c for _, c in sites))
        assert r.mean_change == pytest.approx(np.mean([c for c, _ in sites])) and r.churn_rate == pytest.approx(100 * r.churned / r.sites)


def test_backtest_uses_what_was_known(spark, folder, plain, features):
    churn, waves = jobs.churn(spark, folder), jobs.waves(spark, folder)
    cancelled = churn.toPandas().dropna(subset=["site_id"]).groupby("site_id").cancelled_at.apply(list).to_dict()
    starts = dict(zip(*waves.toPandas()[["wave_name", "start_date"]].T.to_numpy()))
    terms = ["score", *logit.CHURN_COVARIATES]
    rows = plain.dropna(subset=terms)
    got = churn_history.churn_backtest(features, churn, waves).collect()
    order = rows.drop_duplicates("wave").sort_values("wave_order").wave.tolist()
    assert [r.wave for r in got] == order[1:]
    for r in got:
        test = rows[rows.wave == r.wave]
        train = rows[rows.wave_order < test.wave_order.iloc[0]]
        def follows(row, until=pd.Timestamp.max):
            return any(row.responded_at <= c < until for c in cancelled.get(row.site_id, []))
        y = np.array([follows(x, pd.Timestamp(starts[r.wave])) for x in train.itertuples()], float)
        later = np.array([follows(x) for x in test.itertuples()])
        assert (r.train_rows, r.train_churned, r.test_rows, r.test_churned) == (len(train), y.sum(), len(test), later.sum())
        if r.auc is None:
            assert y.sum() < 25 or later.all() or not later.any()
            continue
        center, spread = train[terms].astype(float).mean().to_numpy(), train[terms].astype(float).std().to_numpy()
        x, z = (np.column_stack([np.ones(len(t)), (t[terms].to_numpy(float) - center) / spread]) for t in (train, test))
        beta = np.zeros(len(terms) + 1)
        for _ in range(40):
            p = 1 / (1 + np.exp(-x @ beta))
            beta += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x, x.T @ (y - p))
        high, low = (z @ beta)[later], (z @ beta)[~later]
        wins = (high[:, None] > low).mean() + (high[:, None] == low).mean() / 2
        assert r.auc == pytest.approx(wins, abs=1e-3)


def test_bootstrap_bands(features, plain):
    got = profiles.trend_confidence(features).toPandas()
    cells = plain.dropna(subset=["rollout_cohort"]).groupby(["rollout_cohort", "wave"]).score
    assert len(got) == len(cells)
    for r in got.itertuples():
        scores = cells.get_group((r.rollout_cohort, r.wave)).astype(float)
        assert r.n == len(scores) and r.mean_score == pytest.approx(scores.mean()) and r.ci_low <= r.mean_score <= r.ci_high
        if len(scores) >= 30:
            width = 2 * 1.96 * scores.std(ddof=0) / math.sqrt(len(scores))
            assert r.ci_high - r.ci_low == pytest.approx(width, rel=0.25)


def test_pairwise_waves_and_cohorts(spark, folder, features, plain):
    groups = {w: g.score.astype(float) for w, g in plain.groupby("wave")}
    got = inference.pairwise_wave_tests(features, jobs.waves(spark, folder)).collect()
    order = plain.drop_duplicates("wave").sort_values("wave_order").wave.tolist()
    assert {(r.wave_a, r.wave_b) for r in got} == set(itertools.combinations(order, 2))
    for r in got:
        a, b = groups[r.wave_a], groups[r.wave_b]
        assert r.t_stat == pytest.approx((a.mean() - b.mean()) / math.sqrt(a.var() / len(a) + b.var() / len(b)))
    cohorts = {c: g.score.astype(float) for c, g in plain.groupby("rollout_cohort")}
    rows = {r.cohort: r for r in inference.rollout_comparison(features).collect()}
    assert set(rows) == set(cohorts)
    for c, scores in cohorts.items():
        assert (rows[c].n, rows[c]["mean"]) == (len(scores), pytest.approx(scores.mean()))
    if {"refactored_current", "refactored_legacy"} <= set(cohorts):
        a, b = cohorts["refactored_current"], cohorts["refactored_legacy"]
        pooled = ((len(a) - 1) * a.var() + (len(b) - 1) * b.var()) / (len(a) + len(b) - 2)
        assert rows["refactored_current"].t_stat == pytest.approx((a.mean() - b.mean()) / math.sqrt(pooled * (1 / len(a) + 1 / len(b))))


def test_design_matrix(features, plain):
    got = logit.encode_covariates(features, ["seats"], ["site_type", "has_partner"], ["response_id"]).toPandas().set_index("response_id")
    for c in ("site_type", "has_partner"):
        levels = sorted(plain[c].dropna().unique())
        assert f"{c}_{levels[0]}" not in got
        for level in levels[1:]:
            assert (got[f"{c}_{level}"] == (plain.set_index("response_id")[c] == level).astype(float).reindex(got.index)).all()
    assert (got.intercept == 1).all() and len(got) == len(plain)


def test_written_csv_reads_back(spark, tmp_path):
    rows = [("a, \"quoted\"", 1.5, 2), ("line\\slash", None, None), ("é", -0.1, 3)]
    table = spark.createDataFrame(rows, "name string, value double, n int")
    path = tables.write_csv(table, str(tmp_path / "csv"))
    assert sorted(map(str, tables.read_csv(spark, path, table.schema).collect())) == sorted(map(str, table.collect()))
