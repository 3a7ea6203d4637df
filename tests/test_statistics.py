"""Hypothesis tests, logit and stability metrics on small hand-built inputs with known answers."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from effortlens.operators import inference, logit

A = [1, 2, 3, 4, 5]
B = [4, 5, 6, 7]
C = [6, 7, 7]


def groups_frame(spark, groups):
    rows = [(i, g, float(v)) for i, (g, vals) in enumerate(groups.items()) for v in vals]
    rows = [(n, g, v) for n, (_, g, v) in enumerate(rows)]
    return spark.createDataFrame(rows, "response_id long, grp string, score double")


def test_welch_and_pooled_known_answers(spark):
    df = groups_frame(spark, {"A": A, "B": B})
    w = inference.welch_t_test(df, "grp", "A", "B").first()
    assert w.t_stat == pytest.approx(-2.611165, abs=1e-6)
    assert w.df == pytest.approx(6.980769, abs=1e-6)
    assert w.p_value == pytest.approx(0.034939, abs=1e-6)
    flagged = df.withColumn("ad_spend_yn", F.col("grp") == "A")
    p = inference.pooled_t_test(flagged).first()
    assert p.t_stat == pytest.approx(-2.545875, abs=1e-6)
    assert p.df == 7
    assert p.p_value == pytest.approx(0.038334, abs=1e-6)


def test_welch_single_row_group_gives_null_statistics(spark):
    df = groups_frame(spark, {"A": [3], "B": B})
    w = inference.welch_t_test(df, "grp", "A", "B").first()
    assert w.n1 == 1 and w.mean1 == 3.0
    assert w.t_stat is None and w.df is None and w.p_value is None


def test_anova_and_tukey_known_answers(spark):
    df = groups_frame(spark, {"A": A, "B": B, "C": C})
    a = inference.anova(df, "grp").first()
    assert a.f_stat == pytest.approx(8.210106, abs=1e-5)
    assert a.p_value == pytest.approx(0.009349, abs=1e-6)
    assert (a.groups, a.df_between, a.df_within) == (3, 2, 9)
    t = {(r.group1, r.group2): r for r in inference.tukey_hsd(df, "grp").collect()}
    assert t[("A", "B")].meandiff == pytest.approx(2.5)
    assert t[("A", "B")].p_adj == pytest.approx(0.047517, abs=1e-5)
    assert t[("A", "B")].lower == pytest.approx(0.028904, abs=1e-5)
    assert t[("A", "C")].upper == pytest.approx(6.356855, abs=1e-5)
    assert t[("B", "C")].p_adj == pytest.approx(0.505401, abs=1e-5)
    assert t[("B", "C")].reject is False


def test_two_group_anova_equals_squared_pooled_t(spark):
    rng = np.random.default_rng(3)
    vals = {"x": list(rng.integers(1, 8, 40)), "y": list(rng.integers(1, 8, 55))}
    df = groups_frame(spark, vals)
    f = inference.anova(df, "grp").first().f_stat
    t = inference.pooled_t_test(df.withColumn("ad_spend_yn", F.col("grp") == "x")).first().t_stat
    assert f == pytest.approx(t * t, rel=1e-9)


def test_correlations_skip_constant_columns(spark):
    df = spark.createDataFrame([(1, 1.0, 5.0, 2.0), (2, 2.0, 5.0, 4.0), (3, 4.0, 5.0, None)],
                               "response_id long, score double, flat double, x double")
    out = {r.column: r for r in inference.target_correlations(df, ["flat", "x"]).collect()}
    assert "flat" not in out
    assert out["x"].correlation == pytest.approx(1.0) and out["x"].n == 2


def test_logit_known_answer(spark):
    # One of four rows positive at x = 0, three of four at x = 1.
    rows = [(i, float(x), y) for i, (x, y) in enumerate(
        [(0, True), (0, False), (0, False), (0, False), (1, True), (1, True), (1, True), (1, False)])]
    df = spark.createDataFrame(rows, "response_id long, x double, churned boolean")
    fit = logit.fit_logit(df, "churned", ["x"])
    assert fit.ok
    assert fit.coef[0] == pytest.approx(-1.098612, abs=1e-5)
    assert fit.std_err[0] == pytest.approx(1.154701, abs=1e-5)
    assert fit.coef[1] == pytest.approx(2.197225, abs=1e-5)
    assert fit.std_err[1] == pytest.approx(1.632993, abs=1e-5)
    terms = {r.term: r for r in logit.term_table(spark, fit).collect()}
    assert terms["x"].odds_ratio == pytest.approx(9.0, rel=1e-5)
    assert terms["x"].p_value == pytest.approx(0.178457, abs=1e-5)


def test_logit_reports_separation_as_nulls(spark):
    rows = [(i, float(i), i >= 3) for i in range(6)]
    df = spark.createDataFrame(rows, "response_id long, x double, churned boolean")
    fit = logit.fit_logit(df, "churned", ["x"])
    assert not fit.ok
    assert all(r.coef is None for r in logit.term_table(spark, fit).collect())


def test_classification_report_and_roc(spark):
    probs = spark.createDataFrame([(1, 1, False, 0.25), (2, 1, False, 0.5), (3, 1, True, 0.5), (4, 1, True, 0.75)],
                                  "response_id long, match_no int, churned boolean, p double")
    roc = logit.roc_curve(probs).orderBy(F.col("fpr"), F.col("tpr")).collect()
    assert roc[0].auc == pytest.approx(0.875)
    assert [(r.fpr, r.tpr) for r in roc] == [(0.0, 0.0), (0.0, 0.5), (0.5, 1.0), (1.0, 1.0)]
    rep = {r.label: r for r in logit.classification_report(probs).collect()}
    assert rep["true"].recall == pytest.approx(0.5) and rep["true"].precision == pytest.approx(1.0)
    assert rep["accuracy"].f1 == pytest.approx(0.75) and rep["accuracy"].support == 4


def _cells_frame(spark, cells):
    rows, rid = [], 0
    for seg, items in cells.items():
        for wave, mean, n in items:
            for _ in range(n):
                rows.append((rid, seg, f"Group {wave}", wave, float(mean)))
                rid += 1
    return spark.createDataFrame(rows, "response_id long, user_type string, wave string, wave_order int, score double")
