"""Running totals over a global order without a single-partition window.

A window ordered over a whole table runs in one task.  Instead, the values
are cut into ranges at approximate quantiles; each range is summed
separately (a bounded list of per-range totals reaches the driver), the
totals become per-range offsets, and a window partitioned by range adds the
offset to its own running sum.  The result is exact wherever the range
edges fall, and every range is about the same size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROWS_PER_RANGE = 200_000


def range_buckets(df: DataFrame, order_col: str, name: str = "_range",
                  rows_per_range: int | None = None, rows: int | None = None) -> DataFrame:
    """The input with a range number from approximate quantiles of ``order_col``.

    ``rows`` is the input's row count when the caller already knows it.
    """
    rows_per_range = rows_per_range or ROWS_PER_RANGE
    n = df.count() if rows is None else rows
    ranges = max(1, math.ceil(n / rows_per_range))
    if ranges == 1:
        return df.withColumn(name, F.lit(0.0))
    probs = [i / ranges for i in range(1, ranges)]
    cuts = sorted(set(v for v in df.approxQuantile(order_col, probs, 1.0 / (4 * ranges)) if v is not None))
    splits = [-math.inf] + [c for c in cuts if math.isfinite(c)] + [math.inf]
    casted = df.withColumn("_order_d", F.col(order_col).cast("double"))
    out = Bucketizer(splits=splits, inputCol="_order_d", outputCol=name, handleInvalid="keep").transform(casted)
    return out.drop("_order_d")


def running_totals(df: DataFrame, order_col: str, sum_cols: Sequence[str], descending: bool = False,
                   prefix: str = "cum_", rows: int | None = None) -> DataFrame:
    """Add ``cum_<col>``: the sum of ``col`` over all rows at or before each row in order.

    ``order_col`` must be unique per row (aggregate ties first).  ``rows``,
    when known, is the input's row count and saves counting it again.
    """
    bucketed = range_buckets(df, order_col, rows=rows)
    totals = bucketed.groupBy("_range").agg(*[F.sum(c).alias(c) for c in sum_cols]).collect()
    totals = sorted(totals, key=lambda r: r["_range"], reverse=descending)
    offsets = []
    acc = {c: 0 for c in sum_cols}
    for r in totals:
        offsets.append((float(r["_range"]), *[float(acc[c]) for c in sum_cols]))
        for c in sum_cols:
            acc[c] += r[c] or 0
    schema = T.StructType([T.StructField("_range", T.DoubleType())] +
                          [T.StructField(f"_off_{c}", T.DoubleType()) for c in sum_cols])
    offset_df = df.sparkSession.createDataFrame(offsets, schema)
    order = F.desc(order_col) if descending else F.asc(order_col)
    w = Window.partitionBy("_range").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The offset table has one row per range, a bounded list.
    joined = bucketed.join(F.broadcast(offset_df), "_range")
    return joined.withColumns({f"{prefix}{c}": F.sum(c).over(w) + F.col(f"_off_{c}") for c in sum_cols}) \
        .drop("_range", *[f"_off_{c}" for c in sum_cols])


def exact_quantiles(df: DataFrame, column: str, probs: Sequence[float]) -> list[float]:
    """Linearly interpolated quantiles of a column, as Spark's ``percentile`` computes them.

    ``percentile`` merges a map of every distinct value into one task.
    Here the values are reduced to (value, count) in parallel, ranked with
    range-partitioned running counts, and only the distinct values whose
    ranks cover the wanted positions reach the driver: at most two per
    probability.  An empty or all-null column gives an empty list.
    """
    from effortlens.session import materialize
    values = df.select(F.col(column).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    counts = materialize(values.groupBy("_v").agg(F.count(F.lit(1)).alias("_n")))
    stats = counts.agg(F.sum("_n").alias("total"), F.count(F.lit(1)).alias("distinct")).first()
    total = stats["total"]
    if not total:
        return []
    positions = [p * (total - 1) for p in probs]
    ranks = sorted({r for pos in positions for r in (math.floor(pos), math.ceil(pos))})
    ranked = running_totals(counts, "_v", ["_n"], rows=stats["distinct"])
    first, last = F.col("cum__n") - F.col("_n"), F.col("cum__n") - 1
    covers = None
    for r in ranks:
        cond = (first <= F.lit(r)) & (last >= F.lit(r))
        covers = cond if covers is None else covers | cond
    spans = [(row["_v"], int(row["cum__n"] - row["_n"]), int(row["cum__n"] - 1))
             for row in ranked.filter(covers).select("_v", "cum__n", "_n").collect()]

    def value_at(rank: int) -> float:
        return next(v for v, lo, hi in spans if lo <= rank <= hi)

    out = []
    for pos in positions:
        lower, higher = math.floor(pos), math.ceil(pos)
        low_v = value_at(lower)
        high_v = value_at(higher)
        if lower == higher or low_v == high_v:
            out.append(low_v)
        else:
            out.append((higher - pos) * low_v + (pos - lower) * high_v)
    return out


def interpolated(position: float, value_at) -> float:
    """The value at a fractional rank, between those at its neighbouring whole ranks."""
    lower, higher = math.floor(position), math.ceil(position)
    low, high = value_at(lower), value_at(higher)
    return low if low == high else (higher - position) * low + (position - lower) * high


def named_quantiles(values: DataFrame, probs: dict[str, Sequence[float]]) -> dict[str, list[float]]:
    """Exact quantiles of several sets of values at once, as Spark's ``percentile`` computes them.

    ``values`` has ``name`` and ``value``; nulls are left out, and a name without values
    gets an empty list.  One exchange sorts the counts of all distinct values by
    name and value.  Totals per sorted part, which reach the driver, show
    where each wanted rank lies, and only those parts are ranked.
    """
    from effortlens.session import materialize
    counts = values.where("value is not null").groupBy("name", F.col("value").cast("double").alias("value")).agg(F.count("*").alias("n"))
    counts = materialize(counts.repartitionByRange("name", "value").withColumn("part", F.spark_partition_id()))
    totals: dict[str, list] = {}
    for row in counts.groupBy("name", "part").agg(F.sum("n").alias("n")).orderBy("name", "part").collect():
        totals.setdefault(row["name"], []).append((row["part"], row["n"]))
    positions = {name: [p * (sum(n for _, n in totals[name]) - 1) for p in wanted] for name, wanted in probs.items() if name in totals}
    ranks = []
    for name, places in positions.items():
        before = 0
        for part, n in totals[name]:
            ranks += [(name, part, before, r) for r in sorted({f(p) for p in places for f in (math.floor, math.ceil)}) if before <= r < before + n]
            before += n
    if not ranks:
        return {name: [] for name in probs}
    wanted = values.sparkSession.createDataFrame(ranks, "name string, part int, before long, rank long")
    # A few ranks per name.
    ranked = counts.join(F.broadcast(wanted.select("name", "part").distinct()), ["name", "part"], "left_semi").withColumn(
        "through", F.sum("n").over(Window.partitionBy("name", "part").orderBy("value")))
    place = F.col("rank") - F.col("before")
    found = ranked.join(F.broadcast(wanted), ["name", "part"]).where((place < F.col("through")) & (place >= F.col("through") - F.col("n")))
    at = {(r["name"], r["rank"]): r["value"] for r in found.select("name", "rank", "value").collect()}
    return {name: [interpolated(p, lambda r: at[name, r]) for p in positions.get(name, [])] for name in probs}
