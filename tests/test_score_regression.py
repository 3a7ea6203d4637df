"""Regression of effort score with errors clustered by site, on made-up rows."""

import random

import numpy as np
import pytest
from effortlens.operators.score_regression import score_regression

SCHEMA = "site_id string, score int, x double, z double, a string, b string"


def fit(spark, rows, numeric=("x", "z"), text=("a", "b")):
    return [tuple(r) for r in score_regression(spark.createDataFrame(rows, SCHEMA).repartition(3), numeric, text).collect()]


def made_rows(seed=1, n=600):
    """A third of all rows belong to one site."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        site = 0 if i % 3 == 0 else rng.randrange(1, 40)
        x, z, a, b = rng.gauss(5000, 20) + site, rng.random(), rng.choice("pqr"), rng.choice(["É", "Z", "a"])
        rows.append((f"s{site}", round(4 + z - (a == "q") + site % 3 / 2 + rng.gauss(0, 1)), x, z, a, b))
    return rows


def test_undefined_statistics_are_null(spark):
    rows = made_rows(2, 60)
    nothing = [(None,) * 4]
    assert {r[1:] for r in fit(spark, [(*r[:3], 2 * r[2] + 1, *r[4:]) for r in rows])} == set(nothing)
    assert {r[1:] for r in fit(spark, [(*r[:3], 7.0, *r[4:]) for r in rows])} == set(nothing)
    assert {r[1:] for r in fit(spark, rows[:3])} == set(nothing)
    assert fit(spark, [(None, *r[1:]) for r in rows]) == [(t, *nothing[0]) for t in ("intercept", "x", "z")]
    one_site = fit(spark, [("s", *r[1:]) for r in rows])
    assert all(r[1] is not None and r[2:] == (None,) * 3 for r in one_site)
    perfect = fit(spark, [(r[0], i % 7, float(i % 7), r[3], *r[4:]) for i, r in enumerate(rows)])
    assert perfect[1][1] == pytest.approx(1) and all(r[2:] == (None,) * 3 for r in perfect)
