"""Equal-width, quantile and fixed-bracket binning.

Bin edges are bounded summaries (a handful of numbers per column) computed
in one aggregation and then compiled into the plan as literals, so assigning
a bin is a chain of comparisons inside generated code.  All bins are
right-closed (a value equal to an edge falls in the lower bin); the minimum
falls in the first bin.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from effortlens.functions.ordering import exact_quantiles

# Account metrics binned into four equal-width bins for the stability sweep.
EQUAL_WIDTH_COLUMNS = ["seats", "leads", "logins", "page_views_30d", "plan_amount", "leads_per_seat"]
# Monthly ad-cost brackets (upper bounds), and cost-per-lead brackets.
COST_BRACKETS = [0.0, 500.0, 1000.0, 2000.0, 3000.0, math.inf]
COST_PER_LEAD_BRACKETS = [0.0, 10.0, 25.0, 50.0, 100.0, math.inf]
COST_PER_LEAD_LABELS = ["Very Efficient", "Efficient", "Average", "Inefficient", "Very Inefficient"]


def equal_width_edges(df: DataFrame, columns: Sequence[str], n: int = 4) -> dict[str, list[float]]:
    """Inner edges per column from one min/max aggregation (2 numbers per column reach the driver)."""
    row = df.agg(*[f(F.col(c).cast("double")).alias(f"{name}__{c}")
                   for c in columns for f, name in ((F.min, "lo"), (F.max, "hi"))]).first()
    edges = {}
    for c in columns:
        lo, hi = row[f"lo__{c}"], row[f"hi__{c}"]
        if lo is None:
            edges[c] = []
            continue
        if lo == hi:
            lo, hi = (lo - 0.001 * abs(lo), hi + 0.001 * abs(hi)) if lo != 0 else (-0.001, 0.001)
        edges[c] = [lo + i * (hi - lo) / n for i in range(1, n)]
    return edges


def bin_label(column: str, inner_edges: Sequence[float]) -> Column:
    """'Bin k' with k = 1 + the number of inner edges strictly below the value; null stays null."""
    v = F.col(column).cast("double")
    k = sum((F.when(v > F.lit(float(e)), 1).otherwise(0) for e in inner_edges), F.lit(1))
    return F.when(v.isNotNull(), F.concat(F.lit("Bin "), k.cast("string")))


def add_equal_width_bins(features: DataFrame, columns: Sequence[str] = EQUAL_WIDTH_COLUMNS,
                         n: int = 4, suffix: str = "_binned") -> DataFrame:
    """The input with a ``<column>_binned`` label per column, edges from its own min and max."""
    edges = equal_width_edges(features, columns, n)
    return features.withColumns({f"{c}{suffix}": bin_label(c, edges[c]) for c in columns})


def bin_equal_width(features: DataFrame, columns: Sequence[str] = EQUAL_WIDTH_COLUMNS,
                    n: int = 4) -> DataFrame:
    """One row per answer with the equal-width bin label of each metric."""
    binned = add_equal_width_bins(features, columns, n)
    return binned.select("response_id", *[f"{c}_binned" for c in columns])


def collect_edges(df: DataFrame, column: str, n: int) -> list[float]:
    """The exact quantile edges 0, 1/n, ..., 1 of a column, in ascending order.

    Edges that are equal, or differ by no more than interpolation noise, are
    merged; the value kept is never rounded, so a row equal to an edge stays
    on its side.  At most n + 1 values reach the driver.
    """
    return merged_edges(exact_quantiles(df, column, [i / n for i in range(n + 1)]))


def merged_edges(quantiles: Sequence[float]) -> list[float]:
    edges: list[float] = []
    for edge in quantiles:
        if not edges or edge - edges[-1] > 1e-12 * max(abs(edge), abs(edges[-1])):
            edges.append(edge)
    return edges


def quantile_bin_index(column: str, edges: Sequence[float]) -> Column:
    """Right-closed quantile bin from merged edges; the minimum falls in bin 1."""
    v = F.col(column).cast("double")
    k = sum((F.when(v > F.lit(float(e)), 1).otherwise(0) for e in list(edges)[1:-1]), F.lit(1))
    return F.when(v.isNotNull(), k).cast("int")


def bin_ranges(spark, edges: Sequence[float], name: str = "bin", open_top: bool = False) -> DataFrame:
    """One row per bin with its lower and upper edge (upper null for an infinite edge).

    Edges are shown rounded to nine places; bins are assigned by the exact ones.
    """
    edges = [round(float(e), 9) for e in edges]
    rows = []
    for i in range(len(edges) - 1):
        upper = None if (open_top and math.isinf(edges[i + 1])) else float(edges[i + 1])
        rows.append((i + 1, float(edges[i]), upper))
    if not rows and len(edges) == 1:
        rows = [(1, float(edges[0]), float(edges[0]))]
    schema = T.StructType([T.StructField(name, T.IntegerType()), T.StructField("lower", T.DoubleType()),
                           T.StructField("upper", T.DoubleType())])
    return spark.createDataFrame(rows, schema)


def bin_quantile(rows: DataFrame, column: str = "cost", n: int = 5) -> DataFrame:
    """Rows per quantile bin of a column, tied edges merged, bins numbered from 1."""
    kept = rows.filter(F.col(column).isNotNull())
    edges = collect_edges(kept, column, n)
    counts = kept.groupBy(quantile_bin_index(column, edges).alias("bin")).agg(F.count(F.lit(1)).alias("rows"))
    out = bin_ranges(rows.sparkSession, edges).join(counts, "bin", "left")
    return out.select("bin", "lower", "upper", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"))


def bracket_index(column: str, edges: Sequence[float]) -> Column:
    """Bracket k holds edge[k-1] < v <= edge[k]; bracket 1 also holds v = edge[0]; below is none."""
    v = F.col(column).cast("double")
    expr = None
    for k in range(len(edges) - 1, 0, -1):
        hi = edges[k]
        cond = (v > F.lit(float(edges[k - 1]))) if k > 1 else (v >= F.lit(float(edges[0])))
        if not math.isinf(hi):
            cond = cond & (v <= F.lit(float(hi)))
        expr = F.when(cond, F.lit(k)) if expr is None else F.when(cond, F.lit(k)).otherwise(expr)
    return expr.cast("int")


def bin_brackets(rows: DataFrame, column: str = "cost",
                 edges: Sequence[float] = COST_BRACKETS) -> DataFrame:
    """Rows per fixed bracket, empty brackets included; negative and null values are in none."""
    counts = rows.groupBy(bracket_index(column, edges).alias("bracket")) \
        .agg(F.count(F.lit(1)).alias("rows")).filter(F.col("bracket").isNotNull())
    out = bin_ranges(rows.sparkSession, edges, "bracket", open_top=True).join(counts, "bracket", "left")
    return out.select("bracket", "lower", "upper",
                      F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"))
