"""Least-squares regression of effort score on account traits.

One site often sends many answers, which resemble each other.  The standard
errors therefore come from sums of residuals per site instead of single rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from effortlens.functions.distributions import t_two_sided
from effortlens.operators.logit import complete_cases
from effortlens.operators.modeling import FOREST_FEATURES
from effortlens.session import materialize

TEXT_TRAITS = ["rollout_cohort", "user_type", "site_type", "addon_status", "has_partner"]
TERM_SCHEMA = "term string, coef double, std_err double, t_stat double, p_value double"
# Terms are dependent if one keeps less than this share of its own size beside the others.
INDEPENDENT = 1e-10
# A fit is perfect if residuals are no larger than rounding errors of the scores.
PERFECT = 1e-20
CELLS_AT_ONCE = 1 << 22


@dataclass
class Design:
    """Turns rows (site, score, numeric columns, text columns) into terms; numeric ones are centred and scaled."""
    centre: np.ndarray
    scale: np.ndarray
    levels: list[list[str]]

    @property
    def size(self) -> int:
        return 1 + len(self.centre) + sum(map(len, self.levels))

    def blocks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Sites, scores and term matrix of a bounded number of rows at a time."""
        step = max(CELLS_AT_ONCE // self.size, 1)
        for batch in batches:
            for first in range(0, len(batch), step):
                rows = batch.slice(first, step)
                x = np.zeros((len(rows), self.size))
                x[:, 0] = 1
                for j, (centre, scale) in enumerate(zip(self.centre, self.scale)):
                    x[:, 1 + j] = (rows.column(2 + j).to_numpy() - centre) / scale
                start = 1 + len(self.centre)
                for column, levels in zip(rows.columns[start + 1:], self.levels):
                    place = pc.index_in(column, value_set=pa.array(levels, pa.string())).fill_null(-1).to_numpy()
                    has_term = np.flatnonzero(place >= 0)
                    x[has_term, start + place[has_term]] = 1
                    start += len(levels)
                yield rows.column(0), rows.column(1).to_numpy(), x

    def original_units(self) -> np.ndarray:
        """Matrix that turns coefficients of centred and scaled columns into those of the columns as given."""
        back = np.eye(self.size)
        for j, (centre, scale) in enumerate(zip(self.centre, self.scale), start=1):
            back[j, j] = 1 / scale
            back[0, j] = -centre / scale
        return back


def cells(matrix: np.ndarray) -> pa.RecordBatch:
    """The cells of a matrix that aren't zero."""
    i, j = np.nonzero(matrix)
    return pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(matrix[i, j])], ["i", "j", "value"])


def added_up(parts: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """Sum of the matrices whose cells are the rows of ``parts``."""
    total = np.zeros(shape)
    for r in parts.groupBy("i", "j").agg(F.sum("value").alias("value")).toLocalIterator():
        total[r["i"], r["j"]] = r["value"]
    return total


def products(rows: DataFrame, design: Design) -> np.ndarray:
    """Sums of products of all terms with each other and, in the last column, with the score."""
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((design.size, design.size + 1))
        for _, y, x in design.blocks(batches):
            total += x.T @ np.column_stack([x, y])
        yield cells(total)

    return added_up(rows.mapInArrow(multiply, "i long, j long, value double"), (design.size, design.size + 1))


def site_products(rows: DataFrame, design: Design, coef: np.ndarray) -> tuple[np.ndarray, float]:
    """Sum over sites of u u', where u adds up residual times terms over a site's rows, and all squared residuals."""
    k = design.size

    def residuals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums per site and term; term k stands for the squared residuals."""
        for sites, y, x in design.blocks(batches):
            rest = y - x @ coef
            coded = sites.dictionary_encode()
            sums = np.zeros((len(coded.dictionary), k + 1))
            np.add.at(sums, coded.indices.to_numpy(), np.column_stack([x * rest[:, None], rest ** 2]))
            i, j = np.nonzero(sums)
            yield pa.RecordBatch.from_arrays([coded.dictionary.take(pa.array(i)), pa.array(j), pa.array(sums[i, j])],
                                             ["site", "term", "u"])

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k + 1, k + 1))
        step = max(CELLS_AT_ONCE // k, 1)
        for batch in batches:
            for first in range(0, len(batch), step):
                terms = batch.column(0).slice(first, step)
                u = np.zeros((len(terms), k + 1))
                u[pc.list_parent_indices(terms).to_numpy(), terms.flatten().field("term").to_numpy()] = terms.flatten().field("u").to_numpy()
                total[:k, :k] += u[:, :k].T @ u[:, :k]
                total[k, k] += u[:, k].sum()
        yield cells(total)

    per_site = (rows.mapInArrow(residuals, "site string, term long, u double")
                .groupBy("site", "term").agg(F.sum("u").alias("u"))
                .groupBy("site").agg(F.collect_list(F.struct("term", "u")).alias("terms")).select("terms"))
    total = added_up(per_site.mapInArrow(multiply, "i long, j long, value double"), (k + 1, k + 1))
    return total[:k, :k], total[k, k]


def score_regression(features: DataFrame, numeric: Sequence[str] = FOREST_FEATURES, text: Sequence[str] = TEXT_TRAITS,
                     score: str = "score", site: str = "site_id") -> DataFrame:
    """One row per term: ``coef``, ``std_err`` clustered by site, ``t_stat`` and two-sided ``p_value``.

    Terms are the intercept, the numeric columns and every level of a text
    column but its first.  Rows with a null in any used column are left out.
    All statistics are null if terms depend on each other or there are no more
    rows than terms; all but ``coef`` are null for a perfect fit or a single site.
    """
    spark = features.sparkSession
    used = complete_cases(features, [site, score, *numeric, *text]).select(
        F.col(site).cast("string").alias("site"), F.col(score).cast("double").alias("score"),
        *[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(numeric)],
        *[F.col(c).cast("string").alias(f"t{i}") for i, c in enumerate(text)])
    rows = materialize(used)
    numbers = [f"x{i}" for i in range(len(numeric))]
    facts = rows.agg(F.count("*").alias("n"), F.count_distinct("site").alias("sites"), F.sum(F.col("score") ** 2).alias("size"),
                     *[f(c).alias(f"{name}_{c}") for c in numbers
                       for name, f in (("mean", F.mean), ("spread", F.stddev_pop), ("least", F.min), ("most", F.max))]).first()
    levels = [sorted(r[0] for r in rows.select(f"t{i}").distinct().collect())[1:] for i in range(len(text))]
    terms = ["intercept", *numeric, *[f"{c}_{level}" for c, names in zip(text, levels) for level in names]]

    def table(coef=None, std_err=None) -> DataFrame:
        out = []
        for i, term in enumerate(terms):
            b = None if coef is None else float(coef[i])
            error = None if std_err is None else float(std_err[i])
            t = b / error if error else None
            out.append((term, b, error, t, None if t is None else t_two_sided(t, facts["sites"] - 1)))
        return spark.createDataFrame(out, TERM_SCHEMA)

    n, k = facts["n"], len(terms)
    if n <= k or any(facts[f"least_{c}"] == facts[f"most_{c}"] for c in numbers):
        return table()
    design = Design(np.array([facts[f"mean_{c}"] for c in numbers]), np.array([facts[f"spread_{c}"] for c in numbers]), levels)
    sums = products(rows, design)
    size = np.sqrt(sums.diagonal())
    if np.linalg.eigvalsh(sums[:, :k] / np.outer(size, size))[0] < INDEPENDENT:
        return table()
    inverse = np.linalg.inv(sums[:, :k] / np.outer(size, size)) / np.outer(size, size)
    scaled = inverse @ sums[:, k]
    back = design.original_units()
    if facts["sites"] < 2:
        return table(back @ scaled)
    between, squares = site_products(rows, design, scaled)
    if squares <= PERFECT * facts["size"]:
        return table(back @ scaled)
    correction = facts["sites"] / (facts["sites"] - 1) * (n - 1) / (n - k)
    variance = correction * back @ inverse @ between @ inverse @ back.T
    return table(back @ scaled, [math.sqrt(max(v, 0.0)) for v in variance.diagonal()])
