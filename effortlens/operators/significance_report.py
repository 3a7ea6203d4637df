"""Every significance test of the study in one table, from one table of group moments."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from effortlens.functions.distributions import t_pvalue
from effortlens.operators import binning
from effortlens.operators.ad_spend import UNCATEGORIZED, AdThresholds, advertising_rows, quadrant
from effortlens.operators.inference import anova_table, factor_moments, pooled_columns, significance, welch_columns

ANSWER_FACTORS = ["wave", "db_number", "rollout_cohort", "user_type"]
AD_FACTORS = ["cost_quintile", "cost_bracket", "efficiency_population", "efficiency_respondents"]
# Equal-variance tests: subject, factor and its two values.
POOLED_TESTS = [("ad_spend", "ad_spend", "true", "false"),
                ("refactored_current vs refactored_legacy", "rollout_cohort", "refactored_current", "refactored_legacy")]


def report_moments(flagged: DataFrame, joined: DataFrame, thresholds: AdThresholds) -> DataFrame:
    """Moments of the score by every factor: one pass over the answers and one over the advertising rows."""
    cost, conversions = F.col("cost"), F.col("conversions")
    among = quadrant(cost, conversions, *thresholds.respondents)
    answers = factor_moments(flagged, {**{f: F.col(f) for f in ANSWER_FACTORS}, "ad_spend": F.col("ad_spend_yn")})
    return answers.unionByName(factor_moments(advertising_rows(joined), {
        "cost_quintile": binning.quantile_bin_index("cost", thresholds.cost_edges),
        "cost_bracket": binning.bracket_index("cost", binning.COST_BRACKETS),
        "efficiency_population": quadrant(cost, conversions, *thresholds.population),
        "efficiency_respondents": F.when(among != UNCATEGORIZED, among)}))


def list_tests(moments: DataFrame) -> DataFrame:
    """``test``, ``subject``, ``statistic``, ``p_value`` and star ``marker`` of every test that the moments allow.

    The analyses of variance and equal-variance tests always have a row, null if
    they can't be computed; waves are compared pair by pair, earlier wave first.
    """
    spark = moments.sparkSession
    always = spark.createDataFrame([("anova", f) for f in ANSWER_FACTORS + AD_FACTORS] + [("pooled_t", t[0]) for t in POOLED_TESTS], "test string, subject string")
    anovas = anova_table(moments).select(F.lit("anova").alias("test"), F.col("factor").alias("subject"), F.col("f_stat").alias("statistic"), "p_value")

    def beside(pairs: DataFrame, columns) -> DataFrame:
        sides = [F.col(f"{side}.{c}") for side in "ab" for c in ("n", "mean", "var")]
        t, df, *_ = columns(*sides)
        return pairs.select("test", "subject", t.alias("statistic"), df.cast("double").alias("df")).withColumn(
            "p_value", t_pvalue("statistic", "df")).drop("df")

    # Groups are few: tests pair their moments, never rows.
    a, b = moments.alias("a"), moments.alias("b")
    named = spark.createDataFrame(POOLED_TESTS, "subject string, factor string, first string, second string").withColumn("test", F.lit("pooled_t")).alias("t")
    pooled = named.join(a, F.expr("a.factor = t.factor and a.group = t.first")).join(b, F.expr("b.factor = t.factor and b.group = t.second"))
    waves = a.join(b, F.expr("a.factor = 'wave' and b.factor = 'wave' and a.wave_order < b.wave_order")).withColumns(
        {"test": F.lit("welch_t"), "subject": F.concat("a.group", F.lit(" vs "), "b.group")})
    found = anovas.unionByName(beside(pooled, pooled_columns))
    rows = always.join(found, ["test", "subject"], "left").unionByName(beside(waves, welch_columns))
    return rows.select("test", "subject", "statistic", F.when(F.col("statistic").isNotNull(), F.col("p_value")).alias("p_value")).withColumn(
        "marker", significance(F.col("p_value")))
