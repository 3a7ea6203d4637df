"""Logistic regression with text covariates of any number of levels.

Every level but the first of its column is a 0/1 term.  Spark's generalised
linear regression stops at 4,096 terms, so the fit here is Newton's method on
sparse sums: each pass over the rows adds up the gradient and those second
derivatives that aren't zero, one row per pair of terms that occur together.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from effortlens.operators.logit import CHURN_COVARIATES, LogitFit, complete_cases, term_table
from effortlens.session import materialize

TEXT_COVARIATES = ["user_type", "site_type", "addon_status", "has_partner"]
MAX_PASSES = 40
# Terms are dependent if one keeps less than this share of its own variation beside the others.
INDEPENDENT = 1e-10


def mixed_levels(rows: DataFrame, label: str, text: Sequence[str]) -> tuple[dict[str, list[str]], dict[str, list[str]]]:
    """All levels of each text column, and those left when levels with a single outcome are removed again and again.

    Removing a level's rows can leave another level with one outcome, so this
    repeats, on counts per combination of levels instead of the rows.
    """
    if not text:
        return {}, {}
    cells = materialize(rows.groupBy(*text).agg(F.count("*").alias("n"), F.count_if(label).alias("positive")))
    every, removed = None, {c: [] for c in text}
    while True:
        left = cells
        for c in text:
            if removed[c]:
                gone = rows.sparkSession.createDataFrame([(v,) for v in removed[c]], f"`{c}` string")
                left = left.join(gone, c, "left_anti")
        level = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.col(c).alias("value")) for i, c in enumerate(text)]))
        found = left.select(level.alias("level"), "n", "positive").groupBy("level").agg(F.sum("n").alias("n"), F.sum("positive").alias("positive")).collect()
        levels = {c: sorted(r["level"]["value"] for r in found if r["level"]["i"] == i) for i, c in enumerate(text)}
        every = every or levels
        single = [r for r in found if r["positive"] in (0, r["n"])]
        if not single:
            return every, levels
        for r in single:
            removed[text[r["level"]["i"]]].append(r["level"]["value"])


@dataclass
class Sums:
    """Log-likelihood, gradient and second derivatives of a logistic model.

    The terms are split in two: ``dense`` ones in front, and the levels of one
    text column behind, of which no two occur in a row, so that their block is diagonal.
    """
    log_likelihood: float
    gradient: np.ndarray
    dense: np.ndarray
    cross: np.ndarray
    diagonal: np.ndarray

    def inverse(self) -> tuple[np.ndarray, np.ndarray] | None:
        """Inverse of the dense block beside the others, and the cross block over the diagonal; None if terms are dependent."""
        size = len(self.dense)
        if (self.diagonal <= 0).any() or (self.dense.diagonal() <= 0).any():
            return None
        over = self.cross / self.diagonal
        rest = self.dense - over @ self.cross.T
        scale = np.sqrt(self.dense.diagonal())
        values, vectors = np.linalg.eigh(rest / np.outer(scale, scale))
        if values[0] < INDEPENDENT:
            return None
        return (vectors / values) @ vectors.T / np.outer(scale, scale) if size else rest, over

    def step(self) -> np.ndarray | None:
        """Newton's step."""
        inverse = self.inverse()
        if inverse is None:
            return None
        rest, over = inverse
        front, back = self.gradient[:len(rest)], self.gradient[len(rest):]
        dense = rest @ (front - over @ back)
        return np.concatenate([dense, back / self.diagonal - over.T @ dense])

    def covariance(self) -> tuple[np.ndarray, np.ndarray]:
        """Covariances of the dense terms and variances of the others."""
        rest, over = self.inverse()
        return rest, 1 / self.diagonal + np.einsum("ij,ik,kj->j", over, rest, over, optimize=True)


def add_up(rows: DataFrame, coef: np.ndarray, n_numbers: int, n_text: int, n_dense: int) -> Sums:
    """One pass over encoded rows: ``y``, ``x`` (numbers) and ``terms`` (index of each text column's term, -1 for none)."""
    shared = rows.sparkSession.sparkContext.broadcast(coef)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        beta = shared.value
        size, totals = len(beta), {}

        def add(keys: np.ndarray, values: np.ndarray) -> None:
            keys, place = np.unique(keys, return_inverse=True)
            for key, value in zip(keys.tolist(), np.bincount(place, values).tolist()):
                totals[key] = totals.get(key, 0.0) + value

        for batch in batches:
            y = batch.column(0).to_numpy()
            x = batch.column(1).flatten().to_numpy().reshape(len(y), n_numbers)
            terms = batch.column(2).flatten().to_numpy().reshape(len(y), n_text)
            eta = x @ beta[:n_numbers] + np.where(terms >= 0, beta[terms], 0).sum(axis=1)
            p = 1 / (1 + np.exp(-eta))
            weight, miss = p * (1 - p), y - p
            numbers = np.arange(n_numbers)
            add(np.zeros(1, np.int64), np.array([(y * eta - np.logaddexp(0, eta)).sum()]))
            add(1 + numbers, x.T @ miss)
            add(1 + size + (numbers[:, None] * size + numbers).ravel(), ((x * weight[:, None]).T @ x).ravel())
            for k in range(terms.shape[1]):
                known = terms[:, k] >= 0
                own = terms[known, k]
                add(1 + own, miss[known])
                for j in range(n_numbers):
                    add(1 + size + j * size + own, (weight * x[:, j])[known])
                for m in range(k, terms.shape[1]):
                    both = known & (terms[:, m] >= 0)
                    low, high = np.minimum(terms[both, k], terms[both, m]), np.maximum(terms[both, k], terms[both, m])
                    add(1 + size + low * size + high, weight[both])
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int64()), pa.array(list(totals.values()), pa.float64())],
                                         names=["key", "total"])

    sums = rows.select("y", "x", "terms").mapInArrow(partial, "key long, total double").groupBy("key").agg(F.sum("total").alias("total")).toPandas()
    key, total, size = sums["key"].to_numpy(), sums["total"].to_numpy(), len(coef)
    gradient = np.zeros(size)
    slope = (key > 0) & (key <= size)
    gradient[key[slope] - 1] = total[slope]
    pair = key > size
    a, b, value = *np.divmod(key[pair] - 1 - size, size), total[pair]
    dense, cross, diagonal = np.zeros((n_dense, n_dense)), np.zeros((n_dense, size - n_dense)), np.zeros(size - n_dense)
    front, back = b < n_dense, a >= n_dense
    dense[a[front], b[front]] = dense[b[front], a[front]] = value[front]
    cross[a[~front & ~back], b[~front & ~back] - n_dense] = value[~front & ~back]
    diagonal[a[back] - n_dense] = value[back]
    return Sums(float(total[key == 0].sum()), gradient, dense, cross, diagonal)


def fit_category_logit(rows: DataFrame, label: str, numeric: Sequence[str], text: Sequence[str]) -> LogitFit:
    """Unpenalised maximum-likelihood fit on an intercept, numbers and a 0/1 term per level.

    Rows of levels that all have one outcome are left out, since such a level has
    no finite coefficient; its term gets null estimates.  The first level left
    in code-point order is the baseline.  All estimates are null if no rows
    remain, the classes still separate or terms are linearly dependent.  The
    driver and every task hold one number per level, and the driver one per
    pair of a level of the largest text column and another term.
    """
    spark = rows.sparkSession
    every, levels = mixed_levels(rows, label, text)
    left = rows
    for c in text:
        left = left.join(F.broadcast(spark.createDataFrame([(v, i) for i, v in enumerate(levels[c])], f"`{c}` string, `index of {c}` int")), c)
    stats = left.agg(F.count("*"), *[f(F.col(c).cast("double")) for c in numeric for f in (F.avg, F.stddev_pop)]).first()
    terms = ["intercept", *numeric, *[f"{c}_{v}" for c in text for v in every[c] if v not in levels[c][:1]]]
    nothing = LogitFit(terms, [None] * len(terms), [None] * len(terms), False, True, 0, None, None, stats[0])
    mean, spread = np.array([[m or 0, s or 0] for m, s in zip(stats[1::2], stats[2::2])], float).reshape(-1, 2).T
    if not stats[0] or (spread <= 1e-12 * np.abs(mean)).any():
        return nothing

    # The largest text column comes last; its levels never meet each other in a row.
    ordered = sorted(text, key=lambda c: len(levels[c]))
    n_numbers = 1 + len(numeric)
    starts, size = {}, n_numbers
    for c in ordered:
        starts[c], size = size - 1, size + max(0, len(levels[c]) - 1)
    n_dense = starts[ordered[-1]] + 1 if text else size
    number = [F.lit(1.0), *[(F.col(c).cast("double") - float(m)) / float(s) for c, m, s in zip(numeric, mean, spread)]]
    index = [F.when(F.col(f"index of {c}") > 0, F.col(f"index of {c}") + starts[c]).otherwise(-1).cast("int") for c in ordered]
    encoded = materialize(left.select(F.col(label).cast("double").alias("y"), F.array(*number).alias("x"),
                                      F.array(*index).cast("array<int>").alias("terms")))

    coef, best = np.zeros(size), None
    for passes in range(1, MAX_PASSES + 1):
        sums = add_up(encoded, coef, n_numbers, len(text), n_dense)
        if best is not None and sums.log_likelihood < best[1] - 1e-9 * abs(best[1]):
            coef = (coef + best[0]) / 2
            continue
        step = sums.step()
        # Where no finite maximum exists, steps never shrink and second derivatives vanish.
        if step is None or np.abs(coef).max() > 1e3:
            return nothing
        best = coef, sums.log_likelihood
        if np.abs(step).max() < 1e-8:
            break
        coef = coef + step
    else:
        return nothing

    dense, others = sums.covariance()
    back = np.concatenate([[1.0], -mean / spread])
    estimates = {"intercept": (float(coef[:n_numbers] @ back), float(np.sqrt(back @ dense[:n_numbers, :n_numbers] @ back)))}
    errors = np.sqrt(np.concatenate([dense.diagonal(), others]))
    estimates |= {c: (coef[i + 1] / spread[i], errors[i + 1] / spread[i]) for i, c in enumerate(numeric)}
    estimates |= {f"{c}_{v}": (coef[starts[c] + i], errors[starts[c] + i]) for c in text for i, v in enumerate(levels[c]) if i}
    found = [estimates.get(t, (None, None)) for t in terms]
    return LogitFit(terms, [b for b, _ in found], [e for _, e in found], True, False, passes, sums.log_likelihood, None, stats[0])


def churn_category_model(labelled: DataFrame, text: Sequence[str] = TEXT_COVARIATES,
                         numeric: Sequence[str] = CHURN_COVARIATES) -> DataFrame:
    """Term table of churn on score, account covariates and text covariates, over rows complete in all of them."""
    columns = ["score", *numeric]
    rows = complete_cases(labelled, [*columns, *text]).select("churned", *columns, *[F.col(c).cast("string").alias(c) for c in text])
    return term_table(labelled.sparkSession, fit_category_logit(materialize(rows), "churned", columns, text))
