"""Approximate nearest neighbours over balanced posting lists.

Vectors are dealt to lists around centroids of about equally large clusters.
A vector near the boundary of several clusters is put into each of their
lists.  An in-memory graph of the centroids finds the lists of a vector or
query, and a query reads those whose centroids are hardly farther away than the nearest one.
Within a list, inner products are exact.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from effortlens.llm.frames import bounded_sample, stored


@dataclass(frozen=True)
class SearchSettings:
    """``list_size`` vectors per list are aimed at; in large tables lists grow with the square root of the rows, as their number does.

    Centroids are fitted on ``sample`` vectors, or on four per list if those are more.  A vector
    joins up to ``copies`` lists; all but the first must be within
    ``copy_ratio`` of the nearest one's squared distance.  A query reads the lists within
    ``read_ratio``, but no more than four and the number of lists to the power of ``read_power``.
    ``block`` bounds the vectors of a list that one task holds at a time.
    """
    list_size: int = 400
    sample: int = 20_000
    copies: int = 3
    copy_ratio: float = 1.3
    read_ratio: float = 1.3
    read_power: float = 0.75
    block: int = 20_000


def balanced_centroids(sample: np.ndarray, count: int) -> np.ndarray:
    """Centres of ``count`` clusters, made by halving the largest cluster again and again."""
    clusters = [(-len(sample), 0, sample)]
    made = 1
    while len(clusters) < count and -clusters[0][0] > 1:
        rows = heapq.heappop(clusters)[2]
        axis = rows[len(rows) // 2] - rows[0]
        for _ in range(4):
            order = np.argsort(rows @ axis, kind="stable")
            low, high = rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]
            axis = high.mean(axis=0) - low.mean(axis=0)
        for half in (low, high):
            heapq.heappush(clusters, (-len(half), made, half))
            made += 1
    return np.array([rows.mean(axis=0) for *_, rows in clusters])


class CentroidGraph:
    """Finds the centroids nearest to a point by walking from centroid to centroid.

    Each is linked to its nearest neighbours and to a few others far away, which
    hold the graph together.  The walk keeps the ``width`` nearest centroids met
    so far and looks at the neighbours of the nearest ones that it hasn't looked at yet.
    """

    def __init__(self, centroids: np.ndarray, near: int = 20, far: int = 4):
        self.centroids, self.square = centroids, (centroids ** 2).sum(axis=1)
        size, links = len(centroids), []
        for first in range(0, size, 1024):
            away = self.square - 2 * centroids[first:first + 1024] @ centroids.T
            links.append(np.argpartition(away, min(near, size - 1), axis=1)[:, :near + 1])
        steps = np.random.default_rng(0).integers(0, size, (size, far))
        self.links = np.concatenate([np.concatenate(links), steps], axis=1)
        self.entries = np.unique(np.linspace(0, size - 1, 64).astype(np.int64))

    def distances(self, points: np.ndarray, ids: np.ndarray) -> np.ndarray:
        products = np.einsum("ij,ikj->ik", points, self.centroids[ids])
        # The last digits of a sum depend on its order: compare without them.
        return np.round(np.maximum((points ** 2).sum(axis=1)[:, None] + self.square[ids] - 2 * products, 0), 9)

    def nearest(self, points: np.ndarray, width: int, at_once: int = 8) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest centroids found for each point, nearest first, and their squared distances; -1 and infinity fill up."""
        found = [self.walk(points[i:i + 256], max(width, 64), at_once) for i in range(0, len(points), 256)]
        return np.concatenate([ids[:, :width] for ids, _ in found]), np.concatenate([away[:, :width] for _, away in found])

    def walk(self, points: np.ndarray, beam: int, at_once: int) -> tuple[np.ndarray, np.ndarray]:
        rows = np.arange(len(points))[:, None]
        ids = np.broadcast_to(self.entries, (len(points), len(self.entries)))
        away, looked = self.distances(points, ids), np.zeros(ids.shape, bool)
        while True:
            # Sorted by id, copies follow each other, one that was looked at first; then the nearest are kept.
            order = np.argsort(2 * ids + ~looked, axis=1, kind="stable")
            ids, away, looked = ids[rows, order], away[rows, order], looked[rows, order]
            away[:, 1:][ids[:, 1:] == ids[:, :-1]] = np.inf
            order = np.argsort(away, axis=1, kind="stable")[:, :beam]
            ids, away, looked = ids[rows, order], away[rows, order], looked[rows, order]
            ids = np.where(away < np.inf, ids, -1)
            waiting = ~looked & (ids >= 0)
            if not waiting.any():
                return ids, away
            turn = waiting & (np.cumsum(waiting, axis=1) <= at_once)
            looked = looked | turn
            chosen = np.argsort(~turn, axis=1, kind="stable")[:, :at_once]
            sources = np.where(turn[rows, chosen], ids[rows, chosen], ids[:, :1])
            met = self.links[sources].reshape(len(points), -1)
            ids, away = np.concatenate([ids, met], axis=1), np.concatenate([away, self.distances(points, met)], axis=1)
            looked = np.concatenate([looked, np.zeros(met.shape, bool)], axis=1)


def usable_vectors(table: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id`` and ``vector`` of rows whose vector isn't null or zero and has only finite components."""
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (table.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
            .where(F.col("id").isNotNull() & ~bad & F.exists("vector", lambda x: x != 0)))


def matrix(column: pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def search(table: DataFrame, queries: DataFrame, id_column: str, vector_column: str, k: int = 20,
           settings: SearchSettings = SearchSettings()) -> DataFrame:
    """The ``k`` rows of ``table`` with the largest inner product found for each row of ``queries``.

    Columns ``query_id``, ``rank`` (from 1), ``id`` and ``score``; nearest
    first, ties to the smaller id, never the query's own id.  All vectors have
    the same length.  Null, zero and non-finite vectors take no part on either
    side.  Of rows with equal vectors only the ``k + 1`` with the smallest ids
    can be among anyone's nearest, so the index holds those.
    """
    vectors = usable_vectors(table, id_column, vector_column).withColumn("key", F.xxhash64("vector"))
    same = Window.partitionBy("key", "vector").orderBy("id")
    index = stored(vectors.withColumn("n", F.row_number().over(same)).where(F.col("n") <= k + 1).drop("n", "key"), "vectors")
    asked = stored(usable_vectors(queries, id_column, vector_column).withColumn("key", F.xxhash64("vector")), "queries")
    distinct = asked.groupBy("vector").agg(F.min("id").alias("asked"), F.min("key").alias("key"))

    # One more component makes all index vectors equally long: the nearest is then the one with the largest product.
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    size = index.agg(F.count("*").alias("rows"), F.max(squares).alias("longest")).first()
    if not size["rows"]:
        return index.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), "id", F.lit(0.0).alias("score"))

    def lifted(rows: np.ndarray) -> np.ndarray:
        return np.column_stack([rows, np.sqrt(np.maximum(size["longest"] - (rows ** 2).sum(axis=1), 0))])

    lists = max(1, min(size["rows"] // settings.list_size, 4 * math.isqrt(size["rows"])))
    sample = bounded_sample(index, "id", max(settings.sample, 4 * lists)).orderBy("id").select("vector").toArrow()
    graph = CentroidGraph(balanced_centroids(lifted(matrix(sample.column(0))), lists))
    shared = table.sparkSession.sparkContext.broadcast(graph)
    most = 4 + math.ceil(lists ** settings.read_power)

    def near_lists(width: int, ratio: float, lift):
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows in batches:
                if not len(rows):
                    continue
                ids, away = shared.value.nearest(lift(matrix(rows.column(1))), width)
                near = (away <= ratio * away[:, :1]) & (ids >= 0)
                chosen = pa.ListArray.from_arrays(np.append(0, near.sum(axis=1).cumsum()).astype(np.int32),
                                                  pa.array(ids[near].astype(np.int32)))
                yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), chosen], names=["id", "vector", "lists"])
        return find

    id_type = index.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, vector array<double>, lists array<int>"
    postings = stored(index.mapInArrow(near_lists(settings.copies, settings.copy_ratio, lifted), schema)
                      .select(F.explode("lists").alias("list"), "id", "vector"), "postings")
    reads = (distinct.select(F.col("asked").alias("id"), "vector")
             .mapInArrow(near_lists(most, settings.read_ratio, lambda rows: np.column_stack([rows, np.zeros(len(rows))])), schema)
             .select(F.explode("lists").alias("list"), "id", "vector"))
    reads = stored(reads, "reads")

    # A list longer than a block is searched in parts, and so are many queries of one list.
    parts = (postings.groupBy("list").agg(F.ceil(F.count("*") / settings.block).cast("int").alias("vector_parts"))
             .join(reads.groupBy("list").agg(F.ceil(F.count("*") / settings.block).cast("int").alias("query_parts")), "list"))
    parts = stored(parts, "list-parts")

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        return (rows.join(parts, "list").withColumn(own, F.pmod(F.xxhash64("id"), F.col(f"{own}s")).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1)))
                .select("list", "vector_part", "query_part", "id", "vector"))

    def best_of_list(found: pa.Table, asked: pa.Table) -> pa.Table:
        names = ["asked", "near"]
        if not found.num_rows or not asked.num_rows:
            return pa.table([pa.array([], asked.schema.field("id").type), pa.array([], near_type(found))], names)
        ids, candidates = found.column("id").to_numpy(), matrix(found.column("vector"))
        order = np.argsort(ids)
        ids, candidates = ids[order], candidates[order]
        kept, scores = [], []
        for first in range(0, asked.num_rows, 256):
            points = matrix(asked.column("vector").slice(first, 256))
            # A matrix product's last digits depend on its shape: rank without them, then sum row by row.
            top = np.argsort(-np.round(points @ candidates.T, 12), axis=1, kind="stable")[:, :k + 1]
            kept.append(ids[top].ravel())
            scores.append((candidates[top] * points[:, None]).sum(axis=2).ravel())
        width = min(k + 1, len(ids))
        pairs = pa.StructArray.from_arrays([pa.array(-np.concatenate(scores)), pa.array(np.concatenate(kept))],
                                           names=["away", "id"])
        offsets = np.arange(0, width * asked.num_rows + 1, width).astype(np.int32)
        return pa.table([asked.column("id"), pa.ListArray.from_arrays(offsets, pairs)], names)

    def near_type(found: pa.Table) -> pa.DataType:
        return pa.list_(pa.struct([("away", pa.float64()), ("id", found.schema.field("id").type)]))

    keys = ["list", "vector_part", "query_part"]
    found = (dealt(postings, "vector_part", "query_part").groupBy(*keys)
             .cogroup(dealt(reads, "query_part", "vector_part").groupBy(*keys))
             .applyInArrow(best_of_list, f"asked {id_type}, near array<struct<away: double, id: {id_type}>>"))
    # A vector found in several lists comes as equal neighbours once all are sorted; one pass drops the copies.
    # The one-element array binds the sorted hits, so that they are computed once.
    hits = F.sort_array(F.flatten(F.collect_list("near")))
    once = F.transform(F.array(hits), lambda near: F.filter(near, lambda hit, i: (i == 0) | (hit != F.get(near, i - 1))))[0]
    nearest = stored(found.groupBy("asked").agg(F.slice(once, 1, k + 1).alias("near")), "nearest")

    answers = asked.join(stored(distinct, "distinct"), ["key", "vector"]).join(nearest, "asked")
    others = F.slice(F.filter("near", lambda n: n["id"] != F.col("query_id")), 1, k)
    return (answers.select(F.col("id").alias("query_id"), "near").select("query_id", F.posexplode(others).alias("at", "hit"))
            .select("query_id", (F.col("at") + 1).alias("rank"), F.col("hit.id").alias("id"),
                    (-F.col("hit.away")).alias("score")))
