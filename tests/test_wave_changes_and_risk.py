"""Paired wave tests, drivers of change, churn risk and matching balance against plain computations."""

import math
import os
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from effortlens.operators import churn_risk
from effortlens.operators.logit import CHURN_COVARIATES

ANSWERS = "site_id string, wave string, wave_order int, user_type string, score int"


def made_up_answers():
    rng = np.random.default_rng(3)
    rows = [(f"s{rng.integers(30)}", f"W{w}", int(w), ["A", "B", None][rng.integers(3)], int(rng.integers(1, 8))) for w in (1, 2, 4) for _ in range(60)]
    rows += [("only once", "W1", 1, "A", 7)] * 5 + [("loner", "W9", 9, "only here", 3), (None, "W2", 2, "A", 1)]
    return rows


def labelled_rows(spark, rows):
    """Rows of (site, response, time, churned, match, score, covariate); the other covariates depend on that one or are constant."""
    table = spark.createDataFrame(rows, "site_id string, response_id long, responded_at string, churned boolean, match_no int, score int, seats double")
    return table.withColumns({"responded_at": F.col("responded_at").cast("timestamp_ntz"),
                              **{c: F.col("seats") * 2 if c == "leads" else F.lit(1.0) for c in CHURN_COVARIATES if c != "seats"}})


def test_risk_is_that_of_the_latest_answer(spark, tmp_path):
    rng = np.random.default_rng(5)
    rows = [(f"s{i % 90}", i, f"2024-01-{1 + i % 28:02d}", bool(rng.random() < 0.3), 1, int(rng.integers(1, 8)),
             None if i % 11 == 0 else float(rng.normal(10, 3))) for i in range(600)]
    # Of two answers at once the greater id counts; one of its two cancellations is churn.
    rows += [("tied", 1000, "2024-02-01", True, 1, 5, 9.0), ("tied", 1001, "2024-02-01", False, 1, 2, 9.0),
             ("due", 1002, "2024-02-01", False, 1, 5, 9.0), ("due", 1002, "2024-02-01", True, 2, 5, 9.0), (None, 1003, "2024-02-01", False, 1, 5, 9.0)]
    got = {r.site_id: r for r in churn_risk.churn_risk_sites(labelled_rows(spark, rows), str(tmp_path / "model")).collect()}
    latest = {}
    for r in rows:
        if r[0]:
            latest[r[0]] = max(latest.get(r[0], (("",), ())), ((r[2], r[1], r[3]), r))
    assert set(got) == {s for s, (key, _) in latest.items() if not key[2]} and "due" not in got
    assert got["tied"].response_id == 1001 and got["tied"].responses == 2
    # The same model by hand: nulls take the mean, dependent and constant covariates add nothing.
    mean = np.mean([r[6] for r in rows if r[6] is not None])
    x = np.array([[1.0, r[5], mean if r[6] is None else r[6]] for r in rows])
    y, beta = np.array([float(r[3]) for r in rows]), np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ beta))
        beta += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x, x.T @ (y - p))
    for site, r in got.items():
        row = latest[site][1]
        want = 1 / (1 + np.exp(-(beta @ [1.0, row[5], mean if row[6] is None else row[6]])))
        assert r.probability == pytest.approx(want, abs=1e-5)


def test_risk_without_a_model_is_null(spark, tmp_path):
    rows = [(f"s{i}", i, "2024-01-01", False, 1, i % 7 + 1, float(i)) for i in range(20)]
    got = churn_risk.churn_risk_sites(labelled_rows(spark, rows), str(tmp_path / "model")).collect()
    assert len(got) == 20 and {r.probability for r in got} == {None}
