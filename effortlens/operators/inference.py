"""Correlations and hypothesis tests of effort score.

Each test is two steps: one grouped aggregation reduces the rows to group
moments (count, mean, sample variance), then the statistic and its p-value
are computed on those few rows.  Pairwise tests pair the moments of groups,
never the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from effortlens.functions.distributions import f_pvalue, t_pvalue, tukey_pvalue, tukey_quantile
from effortlens.functions.summaries import text
from effortlens.session import work_dir
from effortlens.sources.tables import write_parquet

NUMERIC_FEATURES = ["seats", "leads", "logins", "page_views_30d", "plan_amount", "account_age",
                    "leads_per_seat", "db_number"]


def significance(p: Column) -> Column:
    """Star marker of a p-value: *** below 0.001, ** below 0.01, * below 0.05, else ns."""
    return F.when(p < 0.001, "***").when(p < 0.01, "**").when(p < 0.05, "*") \
        .when(p.isNotNull(), "ns")


def pearson(y: str | Column, x: str | Column) -> Column:
    """Pearson r over rows where both are non-null; null when undefined."""
    yc = F.col(y).cast("double") if isinstance(y, str) else y
    xc = F.col(x).cast("double") if isinstance(x, str) else x
    sxx, syy, sxy = F.regr_sxx(yc, xc), F.regr_syy(yc, xc), F.regr_sxy(yc, xc)
    return F.when((F.regr_count(yc, xc) >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))


def correlation_table(df: DataFrame, target: str, columns: Sequence[str], name: str = "column") -> DataFrame:
    """Pearson r and pair count of the target with each column, from one aggregation."""
    aggs = []
    for c in columns:
        aggs.append(pearson(target, c).alias(f"r__{c}"))
        aggs.append(F.regr_count(F.col(target).cast("double"), F.col(c).cast("double")).alias(f"n__{c}"))
    wide = df.agg(*aggs)
    stack = F.explode(F.array(*[F.struct(F.lit(c).alias(name), F.col(f"r__{c}").alias("correlation"),
                                         F.col(f"n__{c}").cast("long").alias("n")) for c in columns]))
    return wide.select(stack.alias("_s")).select(f"_s.{name}", "_s.correlation", "_s.n")


def _rank(df: DataFrame, order: list, name: str = "rank") -> DataFrame:
    # Ranked tables hold one row per column or metric, a short fixed list.
    from pyspark.sql import Window
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def target_correlations(features: DataFrame, columns: Sequence[str] = NUMERIC_FEATURES,
                        score: str = "score") -> DataFrame:
    """Pearson r of score with each numeric column (pairwise deletion), ranked descending."""
    table = correlation_table(features, score, columns).filter(F.col("correlation").isNotNull())
    return _rank(table, [F.desc("correlation"), F.asc("column")]) \
        .select("column", "correlation", "n", "rank")


def content_correlations(features: DataFrame, responses: DataFrame, score: str = "score") -> DataFrame:
    """r of score with the two page counts, over answers complete in all three."""
    pages = responses.select("response_id", "community_pages", "content_pages") \
        .dropDuplicates(["response_id"])
    rows = features.select("response_id", score).join(pages, "response_id") \
        .filter(F.col(score).isNotNull() & F.col("community_pages").isNotNull()
                & F.col("content_pages").isNotNull())
    table = correlation_table(rows, score, ["community_pages", "content_pages"])
    n = rows.agg(F.count(F.lit(1))).scalar()
    return table.select("column", "correlation", n.alias("n"))


def group_moments(df: DataFrame, group: str | Column, value: str = "score", name: str = "group") -> DataFrame:
    """Count, mean and sample variance of the value per non-null group."""
    g = text(group) if isinstance(group, str) else group
    return df.select(g.alias(name), F.col(value).cast("double").alias("_v")) \
        .filter(F.col(name).isNotNull() & F.col("_v").isNotNull()) \
        .groupBy(name).agg(F.count(F.lit(1)).alias("n"), F.avg("_v").alias("mean"),
                           F.var_samp("_v").alias("var"))


def factor_moments(df: DataFrame, factors: dict[str, Column], score: str = "score") -> DataFrame:
    """Count, mean and sample variance of the score per value of every factor, from one aggregation.

    One row per ``factor`` and non-null ``group``.  ``wave_order`` is the least in the group.
    """
    values = F.explode(F.array(*[F.struct(F.lit(name).alias("factor"), value.cast("string").alias("group"))
                                 for name, value in factors.items()]))
    return (df.select(values.alias("f"), F.col(score).cast("double").alias("_v"), "wave_order").select("f.*", "_v", "wave_order")
            .where("group is not null and _v is not null").groupBy("factor", "group")
            .agg(F.count("*").alias("n"), F.avg("_v").alias("mean"), F.var_samp("_v").alias("var"), F.min("wave_order").alias("wave_order")))


def anova_table(moments: DataFrame) -> DataFrame:
    """One-way ANOVA of every factor in ``factor_moments``, one row each."""
    grand = F.sum(F.col("n") * F.col("mean")).over(Window.partitionBy("factor")) / F.sum("n").over(Window.partitionBy("factor"))
    within = F.coalesce("var", F.lit(0.0)) * (F.col("n") - 1)
    sums = (moments.withColumn("off", F.col("mean") - grand).groupBy("factor")
            .agg(F.count("*").cast("int").alias("groups"), F.sum("n").cast("long").alias("n"), F.sum(within).alias("ssw"),
                 F.sum(F.col("n") * F.col("off") * F.col("off")).alias("ssb")))
    k, n = F.col("groups"), F.col("n")
    f = F.when((k >= 2) & (n > k) & (F.col("ssw") > 0), F.try_divide(F.col("ssb") / (k - 1), F.col("ssw") / (n - k)))
    return (sums.select("factor", "groups", "n", f.alias("f_stat"), (k - 1).cast("int").alias("df_between"), (n - k).cast("long").alias("df_within"))
            .withColumn("p_value", f_pvalue("f_stat", "df_between", "df_within")))


def welch_columns(n1, m1, v1, n2, m2, v2):
    """(t, df) of the unequal-variance test; null with under two rows a side or no variance."""
    div = F.try_divide
    a = div(v1, n1.cast("double"))
    b = div(v2, n2.cast("double"))
    ok = (n1 >= 2) & (n2 >= 2) & ((a + b) > 0)
    t = F.when(ok, div(m1 - m2, F.sqrt(a + b)))
    df = F.when(ok, div((a + b) * (a + b), div(a * a, (n1 - 1).cast("double")) + div(b * b, (n2 - 1).cast("double"))))
    return t, df


def pooled_columns(n1, m1, v1, n2, m2, v2):
    """(t, df, ok) of the equal-variance test."""
    div = F.try_divide
    df = n1 + n2 - 2
    s2 = div((n1 - 1) * F.coalesce(v1, F.lit(0.0)) + (n2 - 1) * F.coalesce(v2, F.lit(0.0)), df.cast("double"))
    ok = (n1 >= 1) & (n2 >= 1) & (df >= 1) & (s2 > 0)
    t = F.when(ok, div(m1 - m2, F.sqrt(s2 * (div(F.lit(1.0), n1.cast("double")) + div(F.lit(1.0), n2.cast("double"))))))
    return t, df, ok


def welch_t_test(features: DataFrame, column: str = "user_type", group1: str = "Primary Manager",
                 group2: str = "Agent", score: str = "score") -> DataFrame:
    """Two-sided unequal-variance t test of score between two values of a column."""
    rows = features.filter(F.col(column).isin(group1, group2))
    m = rows.agg(*[f for g, tag in ((group1, "1"), (group2, "2")) for f in (
        F.count_if(F.col(column) == g).alias(f"n{tag}"),
        F.avg(F.when(F.col(column) == g, F.col(score).cast("double"))).alias(f"mean{tag}"),
        F.var_samp(F.when(F.col(column) == g, F.col(score).cast("double"))).alias(f"var{tag}"))])
    t, df = welch_columns(F.col("n1"), F.col("mean1"), F.col("var1"), F.col("n2"), F.col("mean2"), F.col("var2"))
    out = m.select(F.lit(group1).alias("group1"), F.lit(group2).alias("group2"), "n1", "n2",
                   "mean1", "mean2", t.alias("t_stat"), df.alias("df"))
    return out.withColumn("p_value", t_pvalue("t_stat", "df"))


def advertiser_flag(features: DataFrame, ad_spend: DataFrame) -> DataFrame:
    """Feature rows, each once, with ``ad_spend_yn``: site and month appear in the ad table.

    The ad keys are reduced to distinct (site, month) pairs before the join,
    so repeated export rows cannot multiply answers.
    """
    keys = ad_spend.select("site_name", "spend_month").distinct().withColumn("_hit", F.lit(True))
    # As a written table they leave Spark free to split a site with very many answers.
    keys = write_parquet(keys, work_dir(features.sparkSession, "advertised-months"))
    month = F.trunc(F.col("responded_at").cast("date"), "month")
    flagged = features.withColumn("spend_month", month).join(keys, ["site_name", "spend_month"], "left")
    return flagged.withColumn("ad_spend_yn", F.coalesce(F.col("_hit"), F.lit(False))).drop("_hit")


def pooled_t_test(flagged: DataFrame, flag: str = "ad_spend_yn", score: str = "score") -> DataFrame:
    """Advertisers against the rest: n, mean, std, share and an equal-variance t test."""
    yes, no = F.col(flag), ~F.col(flag)
    v = F.col(score).cast("double")
    m = flagged.agg(
        F.count_if(yes).alias("n_yes"), F.count_if(no).alias("n_no"),
        F.avg(F.when(yes, v)).alias("mean_yes"), F.avg(F.when(no, v)).alias("mean_no"),
        F.var_samp(F.when(yes, v)).alias("v_yes"), F.var_samp(F.when(no, v)).alias("v_no"))
    t, df, ok = pooled_columns(F.col("n_yes"), F.col("mean_yes"), F.col("v_yes"),
                               F.col("n_no"), F.col("mean_no"), F.col("v_no"))
    out = m.select("n_yes", "n_no", "mean_yes", "mean_no",
                   F.sqrt("v_yes").alias("std_yes"), F.sqrt("v_no").alias("std_no"),
                   F.try_divide(F.col("n_yes").cast("double"), F.col("n_yes") + F.col("n_no")).alias("share_yes"),
                   t.alias("t_stat"), F.when(ok, df).cast("long").alias("df"))
    return out.withColumn("p_value", t_pvalue("t_stat", "df"))


def anova_from_moments(moments: DataFrame, factor: str) -> DataFrame:
    """One-way ANOVA from per-group (n, mean, var): one row with F and its p-value.

    Sums of squares are taken around the grand mean, so they stay accurate
    however many rows the groups hold.
    """
    grand = moments.agg(F.sum(F.col("n") * F.col("mean")) / F.sum("n")).scalar()
    within = F.coalesce(F.col("var"), F.lit(0.0)) * (F.col("n") - 1)
    dev = F.col("mean") - grand
    agg = moments.agg(
        F.count(F.lit(1)).cast("int").alias("groups"), F.sum("n").cast("long").alias("n"),
        F.sum(within).alias("ssw"), F.sum(F.col("n") * dev * dev).alias("ssb"))
    k, n = F.col("groups"), F.col("n")
    ok = (k >= 2) & ((n - k) >= 1) & (F.col("ssw") > 0)
    f = F.when(ok, F.try_divide(F.col("ssb") / (k - 1), F.col("ssw") / (n - k)))
    out = agg.select(F.lit(factor).alias("factor"), "groups", "n", f.alias("f_stat"),
                     (k - 1).cast("int").alias("df_between"), (n - k).cast("long").alias("df_within"),
                     "ssw")
    return out.withColumn("p_value", f_pvalue("f_stat", "df_between", "df_within"))


def anova(features: DataFrame, factor: str = "wave", score: str = "score") -> DataFrame:
    """One-way analysis of variance of score across the non-null values of a factor."""
    out = anova_from_moments(group_moments(features, factor, score), factor)
    return out.select("factor", "groups", "n", "f_stat", "df_between", "df_within", "p_value")


def tukey_from_moments(moments: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Tukey-Kramer comparisons of every pair of groups, sorted as text."""
    summary = anova_from_moments(moments, "_")
    k, n, ssw = summary.select("groups").scalar(), summary.select("n").scalar(), summary.select("ssw").scalar()
    a = moments.select(F.col("group").alias("group1"), F.col("n").alias("n1"), F.col("mean").alias("m1"))
    b = moments.select(F.col("group").alias("group2"), F.col("n").alias("n2"), F.col("mean").alias("m2"))
    # Pairs of group summaries: k groups give k(k-1)/2 rows, independent of row count.
    pairs = a.join(b, F.col("group1") < F.col("group2"))
    msw = ssw / (n - k)
    se = F.sqrt(msw / 2 * (F.lit(1.0) / F.col("n1") + F.lit(1.0) / F.col("n2")))
    diff = F.col("m2") - F.col("m1")
    ok = (k >= 2) & (n > k)
    staged = pairs.filter(ok).select("group1", "group2", diff.alias("meandiff"), se.alias("_se"),
                                     k.alias("_k"), (n - k).alias("_df"))
    staged = staged.withColumn("p_adj", tukey_pvalue(
        F.try_divide(F.abs(F.col("meandiff")), F.col("_se")), F.col("_k"), F.col("_df")))
    staged = staged.withColumn("_q", tukey_quantile(F.lit(1.0 - alpha), F.col("_k"), F.col("_df")))
    return staged.select("group1", "group2", "meandiff", "p_adj",
                         (F.col("meandiff") - F.col("_q") * F.col("_se")).alias("lower"),
                         (F.col("meandiff") + F.col("_q") * F.col("_se")).alias("upper"),
                         (F.col("p_adj") < alpha).alias("reject"))


def tukey_hsd(features: DataFrame, factor: str = "wave", score: str = "score") -> DataFrame:
    """Tukey-Kramer pairwise comparison of mean score between all values of a factor."""
    return tukey_from_moments(group_moments(features, factor, score))


def pairwise_wave_tests(features: DataFrame, waves: DataFrame, score: str = "score") -> DataFrame:
    """Welch test of score for every pair of waves present, earlier wave first."""
    m = features.groupBy("wave", "wave_order").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col(score).cast("double")).alias("mean"),
        F.var_samp(F.col(score).cast("double")).alias("var"))
    starts = waves.select(F.col("wave_name").alias("wave"), F.col("start_date"))
    m = m.join(starts, "wave", "left")
    a = m.select(*[F.col(c).alias(f"{c}_a") for c in ["wave", "wave_order", "n", "mean", "var", "start_date"]])
    b = m.select(*[F.col(c).alias(f"{c}_b") for c in ["wave", "wave_order", "n", "mean", "var", "start_date"]])
    # Pairs of wave summaries, a handful of rows.
    pairs = a.join(b, F.col("wave_order_a") < F.col("wave_order_b"))
    t, df = welch_columns(F.col("n_a"), F.col("mean_a"), F.col("var_a"), F.col("n_b"), F.col("mean_b"), F.col("var_b"))
    out = pairs.select("wave_a", "wave_b", F.col("start_date_a").alias("start_a"),
                       F.col("start_date_b").alias("start_b"), "n_a", "n_b", "mean_a", "mean_b",
                       t.alias("t_stat"), df.alias("df"))
    out = out.withColumn("p_value", t_pvalue("t_stat", "df"))
    return out.withColumn("significant", F.coalesce(F.col("p_value") < 0.05, F.lit(False)))


def rollout_comparison(features: DataFrame, cohort: str = "rollout_cohort", score: str = "score",
                       current: str = "refactored_current", legacy: str = "refactored_legacy") -> DataFrame:
    """Score per rollout cohort, ANOVA across cohorts, and current against legacy refactored."""
    m = group_moments(features, cohort, score, "cohort")
    summary = anova_from_moments(m.withColumnRenamed("cohort", "group"), cohort)
    def pick(c, name):
        return F.max(F.when(F.col("cohort") == name, F.col(c)))
    two = m.agg(pick("n", current).alias("n_c"), pick("mean", current).alias("m_c"),
                pick("var", current).alias("v_c"), pick("n", legacy).alias("n_l"),
                pick("mean", legacy).alias("m_l"), pick("var", legacy).alias("v_l"))
    t, df, ok = pooled_columns(F.col("n_c"), F.col("m_c"), F.col("v_c"), F.col("n_l"), F.col("m_l"), F.col("v_l"))
    test = two.select(F.lit(current).alias("cohort"), (F.col("m_c") - F.col("m_l")).alias("diff_vs_legacy"),
                      t.alias("t_stat"), F.when(ok, df).cast("double").alias("_df"))
    test = test.withColumn("p_value", t_pvalue("t_stat", "_df")).drop("_df")
    out = m.join(test, "cohort", "left")
    return out.select("cohort", "n", "mean", F.sqrt("var").alias("std"),
                      summary.select("f_stat").scalar().alias("anova_f"),
                      summary.select("p_value").scalar().alias("anova_p"),
                      "diff_vs_legacy", "t_stat", "p_value")
