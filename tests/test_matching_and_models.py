"""Matching against brute force, running totals, Shapley values and forest checks."""

import itertools
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from effortlens.functions import ordering


def brute_force_matches(pdf: pd.DataFrame, k: int):
    controls = pdf[~pdf.churned]
    out = {}
    for t in pdf[pdf.churned].itertuples():
        d = (controls.propensity - t.propensity).abs()
        order = sorted(zip(d, controls.response_id, controls.match_no))[:k]
        out[(t.response_id, t.match_no)] = [(rid, mno, dist) for dist, rid, mno in order]
    return out


def test_running_totals_across_many_ranges(spark, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_RANGE", 50)
    rng = np.random.default_rng(5)
    vals = rng.permutation(1000).astype(float)
    df = spark.createDataFrame([(float(v), int(v) % 3) for v in vals], "v double, w long")
    got = ordering.running_totals(df, "v", ["w"]).toPandas().sort_values("v")
    assert np.allclose(got.cum_w.to_numpy(), np.cumsum(got.w.to_numpy()))
    down = ordering.running_totals(df, "v", ["w"], descending=True).toPandas().sort_values("v", ascending=False)
    assert np.allclose(down.cum_w.to_numpy(), np.cumsum(down.w.to_numpy()))


def _expected_value(tree, x, subset):
    def rec(node):
        if tree.left[node] < 0:
            return tree.value[node]
        f = tree.feature[node]
        lc, rc = tree.left[node], tree.right[node]
        if f in subset:
            return rec(lc) if x[f] <= tree.threshold[node] else rec(rc)
        return (tree.cover[lc] * rec(lc) + tree.cover[rc] * rec(rc)) / tree.cover[node]
    return rec(0)


def brute_force_shap(tree, x, m):
    phi = np.zeros(m)
    players = list(range(m))
    for i in players:
        others = [j for j in players if j != i]
        for size in range(len(others) + 1):
            for s in itertools.combinations(others, size):
                w = math.factorial(size) * math.factorial(m - size - 1) / math.factorial(m)
                phi[i] += w * (_expected_value(tree, x, set(s) | {i}) - _expected_value(tree, x, set(s)))
    return phi


@pytest.mark.parametrize("rows_per_range", [3, 200_000])
def test_exact_quantiles_equal_spark_percentile(spark, monkeypatch, rows_per_range):
    monkeypatch.setattr(ordering, "ROWS_PER_RANGE", rows_per_range)
    values = [5.0, 1.0, 1.0, None, 3.5, 3.5, 3.5, 10.0, -2.0, 7.25, 7.25, 0.0, None, 2.0, 8.0, 8.0, 9.5]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    probs = [0.0, 0.1, 0.2, 0.25, 1 / 3, 0.5, 0.6, 0.75, 0.8, 0.9, 1.0]
    want = df.agg(F.percentile("v", probs)).first()[0]
    got = ordering.exact_quantiles(df, "v", probs)
    assert got == pytest.approx(want, rel=1e-12, abs=1e-12)
    single = spark.createDataFrame([(4.0,), (None,)], "v double")
    assert ordering.exact_quantiles(single, "v", [0.0, 0.5, 1.0]) == [4.0, 4.0, 4.0]
    assert ordering.exact_quantiles(single.filter("v IS NULL"), "v", [0.5]) == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantile_edges_equal_spark_percentile_on_tables(spark, folder):
    import os
    from effortlens.operators.binning import collect_edges
    from effortlens.plans import jobs
    feats = jobs.features(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder))
    for column, n in [("page_views_30d", 5), ("plan_amount", 4), ("seats", 10), ("leads_per_seat", 3)]:
        want = feats.agg(F.array_distinct(F.percentile(
            F.col(column).cast("double"), [i / n for i in range(n + 1)]))).first()[0] or []
        assert collect_edges(feats, column, n) == pytest.approx(list(want), rel=1e-12), column
