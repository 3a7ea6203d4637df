"""The report of all tests against the single tests, and quantiles of several columns at once."""

import os

import numpy as np
import pytest

from effortlens.functions.ordering import named_quantiles
from effortlens.operators import inference as tests


def test_report_without_answers_keeps_its_fixed_rows(spark):
    from effortlens.operators.significance_report import list_tests
    nothing = "factor string, group string, n long, mean double, var double, wave_order int"
    rows = list_tests(spark.createDataFrame([], nothing)).collect()
    assert len(rows) == 10 and {(r.statistic, r.p_value, r.marker) for r in rows} == {(None, None, None)}


def test_named_quantiles_equal_percentile(spark):
    rng = np.random.default_rng(2)
    sets = {"even": rng.normal(0, 1, 3000), "tied": rng.integers(0, 4, 3000) * 1.5, "one": np.array([7.0]), "skewed": np.exp(rng.normal(0, 4, 500))}
    rows = [(name, float(v)) for name, values in sets.items() for v in values] + [("empty", None), ("one", None)]
    probs = [0, 0.2, 0.25, 0.5, 0.999, 1]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    got = named_quantiles(spark.createDataFrame(rows, "name string, value double"), {name: probs for name in [*sets, "empty"]})
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert got["empty"] == []
    for name, values in sets.items():
        assert got[name] == pytest.approx(np.percentile(values, [100 * p for p in probs]).tolist())
