"""Edge cases of parsing, cleaning, wave placement, joins and binning on hand-built rows."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from effortlens.functions import parsing
from effortlens.operators import binning, churn, features


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def test_timestamp_layouts_and_impossible_dates(spark):
    vals = ["2024-02-06 09:05:00", " 2024-02-06\t", "02/06/2024 09:05:00", "2024-02-30", "N/A", "", None,
            "02/30/2024 00:00:00", "2024-13-01 00:00:00"]
    got = [r[0] for r in one_col(spark, vals).select(parsing.parse_timestamp("v")).collect()]
    assert got[:3] == [dt.datetime(2024, 2, 6, 9, 5), dt.datetime(2024, 2, 6), dt.datetime(2024, 2, 6, 9, 5)]
    assert got[3:] == [None] * 6


def test_money_percent_and_numbers(spark):
    df = spark.createDataFrame([("< 10%", "$1,234.50", "--", "1,204", "12 pages")],
                               "p string, m string, c string, n string, j string")
    r = df.select(parsing.parse_percent("p"), parsing.parse_money("m"), parsing.parse_money("c"),
                  parsing.parse_double("n", ","), parsing.parse_double("j", ",")).first()
    assert r[0] == pytest.approx(0.1) and r[1] == 1234.5 and r[2] is None and r[3] == 1204.0 and r[4] is None
    assert one_col(spark, ["> 90%", "nan", "5d"]).select(parsing.parse_percent("v")).collect()[0][0] == pytest.approx(0.9)
    assert [r[0] for r in one_col(spark, ["nan", "5d"]).select(parsing.parse_double("v")).collect()] == [None, None]


def test_site_ids_normalise(spark):
    got = [r[0] for r in one_col(spark, [" 123 ", "123.0", "\t9900017", None, " "]).select(
        parsing.normalize_id("v")).collect()]
    assert got == ["123", "123", "9900017", None, None]


def test_derived_columns(spark):
    df = spark.createDataFrame([
        ("x12-a-b", 10, 0, "No", dt.datetime(2024, 7, 1), dt.datetime(2024, 7, 1, 1)),
        ("abc", 10, 2, None, dt.datetime(2024, 6, 30, 23), dt.datetime(2024, 6, 30, 22)),
        ("7-55", None, 5, "Acme", dt.datetime(2024, 3, 1), dt.datetime(2020, 3, 1)),
    ], "user_ref string, leads long, seats long, partner string, r timestamp_ntz, a timestamp_ntz")
    out = df.select(features.database_number(F.col("user_ref")).alias("db"),
                    F.try_divide(F.col("leads").cast("double"), F.col("seats").cast("double")).alias("lps"),
                    features.partner_flag(F.col("partner")).alias("p"),
                    features.floor_days("a", "r").alias("age"),
                    features.rollout_cohort(features.database_number(F.col("user_ref")), F.col("r")).alias("c")).collect()
    assert [r.db for r in out] == [12, None, 7]
    assert out[0].lps is None and out[1].lps == 5.0 and out[2].lps is None
    assert [r.p for r in out] == ["No", "No", "Yes"]
    assert out[0].age == -1 and out[1].age == 0
    assert [r.c for r in out] == ["stable_current", "stable_legacy", "refactored_legacy"]


def test_wave_end_day_after_midnight_is_outside(spark):
    waves = [features.Wave("Group 1", 1, dt.date(2024, 2, 26), dt.date(2024, 2, 28))]
    df = spark.createDataFrame([(1, dt.datetime(2024, 2, 28, 0, 0, 0)), (2, dt.datetime(2024, 2, 28, 0, 0, 1)),
                                (3, dt.datetime(2024, 2, 26)), (4, dt.datetime(2024, 2, 25, 23, 59, 59))],
                               "response_id long, responded_at timestamp_ntz")
    got = {r.response_id: (r.wave, r.wave_order) for r in features.place_in_waves(df, waves).collect()}
    assert got == {1: ("Group 1", 1), 2: ("Other", None), 3: ("Group 1", 1), 4: ("Other", None)}
    whole = {r.response_id: r.wave for r in features.place_in_waves(df, waves, include_end_day=True).collect()}
    assert whole[2] == "Group 1"


def test_equal_width_bins(spark):
    df = spark.createDataFrame([(float(v),) for v in [0, 25, 50, 75, 100]] + [(None,)], "x double")
    got = [r[0] for r in binning.add_equal_width_bins(df, ["x"]).select("x_binned").collect()]
    assert got == ["Bin 1", "Bin 1", "Bin 2", "Bin 3", "Bin 4", None]
    flat = spark.createDataFrame([(5.0,), (5.0,)], "x double")
    assert [r[0] for r in binning.add_equal_width_bins(flat, ["x"]).select("x_binned").collect()] == ["Bin 2", "Bin 2"]


def test_quantile_bins_merge_ties(spark):
    df = spark.createDataFrame([(float(v),) for v in [0, 0, 0, 0, 0, 1, 2, 3, 4, 5]], "cost double")
    got = binning.bin_quantile(df, "cost", 5).orderBy("bin").collect()
    assert [(r.lower, r.upper, r.rows) for r in got] == [(0.0, 1.4, 6), (1.4, 3.2, 2), (3.2, 5.0, 2)]


def test_brackets(spark):
    df = spark.createDataFrame([(v,) for v in [-1.0, 0.0, 500.0, 500.01, 9000.0, None]], "cost double")
    got = {r.bracket: r.rows for r in binning.bin_brackets(df, "cost").collect()}
    assert got == {1: 2, 2: 1, 3: 0, 4: 0, 5: 1}
    assert binning.bin_brackets(df, "cost").filter("bracket = 5").first().upper is None


def test_churn_label_rules(spark):
    feats = spark.createDataFrame([(1, "s1", dt.datetime(2024, 3, 1, 10)), (2, "s2", dt.datetime(2024, 3, 1, 10)),
                                   (3, "s3", dt.datetime(2024, 3, 1, 10)), (4, None, dt.datetime(2024, 3, 1))],
                                  "response_id long, site_id string, responded_at timestamp_ntz")
    for c in features.FEATURE_COLUMNS:
        if c not in feats.columns:
            feats = feats.withColumn(c, F.lit(None).cast("string"))
    cancels = spark.createDataFrame([("s1", dt.datetime(2024, 3, 1, 11)), ("s2", dt.datetime(2024, 3, 1, 9)),
                                     ("s2", dt.datetime(2024, 5, 1)), (None, dt.datetime(2024, 5, 1))],
                                    "site_id string, cancelled_at timestamp_ntz")
    got = {(r.response_id, r.match_no): r for r in churn.label_churn(feats, cancels).collect()}
    assert got[(1, 1)].churned and got[(1, 1)].days_to_churn == 0
    assert not got[(2, 1)].churned and got[(2, 1)].days_to_churn == -1
    assert got[(2, 2)].churned
    assert not got[(3, 1)].churned and got[(3, 1)].days_to_churn is None
    assert got[(4, 1)].cancelled_at is None
    audit = {r.measure: r.rows for r in churn.churn_match_audit(churn.label_churn(feats, cancels)).collect()}
    assert audit["joined"] == 5 and audit["past"] == 2 and audit["churned"] == 2 and audit["unmatched"] == 2
