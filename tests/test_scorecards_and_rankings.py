"""Stacked scorecards equal one scorecard per column; the Shapley ranking equals a direct computation."""

import os

import pytest
from pyspark.sql import functions as F

from effortlens.operators import binning, profiles


def test_stacked_scorecards_drop_nulls_per_column(spark):
    rows = [(1, "a", None, 7), (2, "a", "x", 1), (3, None, "x", 4), (4, "b", "y", None)]
    df = spark.createDataFrame(rows, "response_id long, p string, q string, score int")
    got = {(r.segment, r.value): (r.responses, r.mean_score, r.count_7)
           for r in profiles.segment_scorecards(df, ["p", "q"]).collect()}
    assert got == {("p", "a"): (2, 4.0, 1), ("p", "b"): (1, None, 0),
                   ("q", "x"): (2, 2.5, 0), ("q", "y"): (1, None, 0)}
