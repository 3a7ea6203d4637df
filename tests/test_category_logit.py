"""Logistic regression with text covariates: known answers, separated levels, many levels."""

import math
import random

import numpy as np
import pytest

from effortlens.operators.category_logit import churn_category_model, fit_category_logit


def plain_fit(rows, numeric, levels):
    """Newton's method on the full design matrix; ``levels`` maps text positions to the levels with a term."""
    x = np.array([[1.0, *r[1:1 + numeric], *[float(r[1 + numeric + k] == v) for k, names in enumerate(levels) for v in names]] for r in rows])
    y = np.array([float(r[0]) for r in rows])
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        information = (x * (p * (1 - p))[:, None]).T @ x
        beta += np.linalg.solve(information, x.T @ (y - p))
    return beta, np.sqrt(np.linalg.inv(information).diagonal())


def made_rows(seed, n, kinds):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        a, b, x, z = rng.choice("pqr"), f"l{rng.randrange(kinds):05d}", rng.gauss(50, 20), rng.random()
        eta = -1 + 0.03 * x - z + {"p": 0, "q": 1, "r": -1}[a] + int(b[1:]) % 3 / 2
        rows.append((rng.random() < 1 / (1 + math.exp(-eta)), x, z, a, b))
    return rows


SCHEMA = "y boolean, x double, z double, a string, b string"


def test_fit_equals_newton_on_the_full_matrix(spark):
    rows = made_rows(1, 3000, 6)
    fit = fit_category_logit(spark.createDataFrame(rows, SCHEMA).repartition(3), "y", ["x", "z"], ["a", "b"])
    coef, errors = plain_fit(rows, 2, [["q", "r"], [f"l{i:05d}" for i in range(1, 6)]])
    assert fit.terms == ["intercept", "x", "z", "a_q", "a_r", *[f"b_l{i:05d}" for i in range(1, 6)]]
    assert fit.coef == pytest.approx(coef.tolist(), rel=1e-6) and fit.std_err == pytest.approx(errors.tolist(), rel=1e-6)


def test_one_text_column_has_log_odds(spark):
    rows = [(i < k, v) for v, k in [("a", 2), ("b", 5), ("c", 8)] for i in range(10)]
    fit = fit_category_logit(spark.createDataFrame(rows, "y boolean, a string"), "y", [], ["a"])
    assert fit.coef == pytest.approx([math.log(2 / 8), math.log(4), math.log(16)])
    assert fit.std_err[1] == pytest.approx(math.sqrt(1 / 2 + 1 / 8 + 1 / 5 + 1 / 5))


def test_separated_levels_are_left_out_in_turn(spark):
    rows = made_rows(2, 800, 3)
    # Level "gone" never churns; without its rows, level "then" always does.
    rows += [(False, 1.0, 0.5, "gone", "then")] * 5 + [(True, 2.0, 0.1, "p", "then")] * 4
    fit = fit_category_logit(spark.createDataFrame(rows, SCHEMA), "y", ["x", "z"], ["a", "b"])
    by_term = dict(zip(fit.terms, fit.coef))
    assert by_term["b_then"] is None and by_term["a_gone"] is None and fit.rows == 800 and fit.ok
    coef, _ = plain_fit(rows[:800], 2, [["q", "r"], ["l00001", "l00002"]])
    assert [c for c in fit.coef if c is not None] == pytest.approx(coef.tolist(), rel=1e-6)


def test_thousands_of_levels(spark):
    rows = made_rows(3, 60_000, 5000)
    fit = fit_category_logit(spark.createDataFrame(rows, SCHEMA), "y", ["x", "z"], ["a", "b"])
    by_term = dict(zip(fit.terms, zip(fit.coef, fit.std_err)))
    assert fit.ok and len(fit.terms) > 4900
    for term, value in [("x", 0.03), ("z", -1.0), ("a_q", 1.0), ("a_r", -1.0)]:
        coef, error = by_term[term]
        assert abs(coef - value) < 0.2 * abs(value) + 5 * error


@pytest.mark.parametrize("rows", [
    [], [(True, 1.0, 2.0, "a", "b")] * 3,
    [(i % 2 == 0, float(i), 2.0 * i, "a", "b") for i in range(20)],       # dependent numbers
    [(i % 2 == 0, 1.0, float(i), "a", "b") for i in range(20)],           # a constant number
    [(i > 10, float(i), float(i % 3), "a", "b") for i in range(20)],      # separated classes
    [(i % 3 == 0, float(i), float(i * i), "ab"[i % 2], "cd"[i % 2]) for i in range(30)],  # equal text columns
])
def test_fits_without_an_answer_are_null(spark, rows):
    fit = fit_category_logit(spark.createDataFrame(rows, SCHEMA), "y", ["x", "z"], ["a", "b"])
    assert set(fit.coef) == {None} and set(fit.terms) >= {"intercept", "x", "z"}
