"""A uniform shuffle of documents into shards of exact size.

Sending every row to a random shard leaves shards of uneven size.  Here a
communication matrix says beforehand how many rows each block of the input
sends to each shard.  Its counts are drawn from the law they would have under
a uniform permutation of all rows (multivariate hypergeometric), so permuting
inside blocks, exchanging by the matrix and permuting inside shards is a
uniform permutation, and shard sizes are exact.  Blocks are the partitions in which
Spark reads the table, so whole rows are exchanged only once.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, functions as F

from effortlens.llm.frames import without

# Spark numbers the rows of partition p from p << 33.
ROW_BITS = 33


def hypergeometric(marked: int, others: int, draws: int, rng: random.Random) -> int:
    """Marked items among ``draws`` taken without return; exact, outwards from the likeliest count."""
    low, high = max(0, draws - others), min(marked, draws)
    if low == high:
        return low
    mode = min(max((draws + 1) * (marked + 1) // (marked + others + 2), low), high)

    def choose(n: int, k: int) -> float:
        return math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)

    peak = math.exp(choose(marked, mode) + choose(others, draws - mode) - choose(marked + others, draws))
    rest = rng.random() - peak
    up, p_up, down, p_down = mode, peak, mode, peak
    while rest > 0 and (up < high or down > low):
        if up < high:
            p_up *= (marked - up) * (draws - up) / ((up + 1) * (others - draws + up + 1))
            up, rest = up + 1, rest - p_up
            if rest <= 0:
                return up
        if down > low:
            p_down *= down * (others - draws + down) / ((marked - down + 1) * (draws - down + 1))
            down, rest = down - 1, rest - p_down
            if rest <= 0:
                return down
    return mode


def communication_matrix(blocks: list[int], shards: int, rng: random.Random) -> list[list[int]]:
    """Rows that each block sends to each shard; shard totals differ by one at most."""
    total = sum(blocks)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = []
    for rows in blocks:
        sent, others = [], sum(room)
        for s in range(shards):
            others -= room[s]
            sent.append(hypergeometric(room[s], others, rows, rng))
            rows -= sent[s]
        room = [r - x for r, x in zip(room, sent)]
        matrix.append(sent)
    return matrix


@contextmanager
def same_partitions(spark: SparkSession) -> Iterator[None]:
    """Files are cut by the number of cores at hand; hold it, so that lost executors don't change the cuts."""
    name = "spark.sql.leafNodeDefaultParallelism"
    before = spark.conf.get(name, None)
    spark.conf.set(name, before or str(spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)


def write_shards(docs: DataFrame, path: str, shards: int = 16, seed: int = 0) -> DataFrame:
    """Write whole rows in uniformly random order, one folder per shard, and read them back.

    Adds ``shard`` (0 to ``shards - 1``) and ``slot``, the row's place in its
    shard, gapless from 0; input columns with these names, ``part`` or ``row`` are replaced.
    Shard sizes differ by one row at most, also with null, repeated or equal
    rows, since permutations are hashes of where a row was read.  An empty table gives empty shards.

    The table is read twice, first for the row count of each partition.  Both
    times must give the same partitions: that holds for files, and other frames
    are best written first.  If rows moved in between, this raises an error.
    The driver holds ``shards`` counts per partition, and so does every task.
    """
    spark = docs.sparkSession
    docs = without(docs, "shard", "slot", "part", "row")

    def shuffled(step: str, number: str):
        return F.xxhash64(F.lit(f"{step} {seed}"), number)

    with same_partitions(spark):
        sizes = {r["block"]: r["count"] for r in docs.groupBy(F.spark_partition_id().alias("block")).count().collect()}
        blocks = sorted(sizes)
        matrix = communication_matrix([sizes[b] for b in blocks], shards, random.Random(seed))
        upto = [(b, [sum(sent[:s + 1]) for s in range(shards)]) for b, sent in zip(blocks, matrix)]
        parts = max(1, -(-len(blocks) // shards))
        rank = F.col("row").bitwiseAND((1 << ROW_BITS) - 1)
        sent = (docs.withColumn("row", F.monotonically_increasing_id()).sortWithinPartitions(shuffled("send", "row"))
                .withColumn("row", F.monotonically_increasing_id())
                .withColumn("block", F.shiftright("row", ROW_BITS).cast("int"))
                .join(F.broadcast(spark.createDataFrame(upto, "block int, upto array<long>")), "block")
                .withColumn("shard", F.size(F.filter("upto", lambda n: n <= rank)))
                .withColumn("part", F.pmod(shuffled("part", "row"), F.lit(parts)).cast("int")))
        received = (sent.repartitionById(shards * parts, F.col("shard") * parts + F.col("part"))
                    .sortWithinPartitions("shard", "part", shuffled("receive", "row"))
                    .withColumn("row", F.monotonically_increasing_id()).select(*docs.columns, "part", "row", "shard"))
        received.write.option("compression", "zstd").partitionBy("shard").parquet(path)

    written = spark.read.schema(received.schema).parquet(path)
    runs = written.groupBy("shard", "part").agg(F.count("*").alias("rows"), F.min("row").alias("first")).orderBy("shard", "part").collect()
    slots, starts = [0] * shards, []
    for run in runs:
        starts.append((run["shard"], run["part"], slots[run["shard"]] - run["first"]))
        slots[run["shard"]] += run["rows"]
    if slots != [sum(sent[s] for sent in matrix) for s in range(shards)]:
        raise RuntimeError("the table was cut into other partitions while it was read; write it to files first")
    return (written.join(F.broadcast(spark.createDataFrame(starts, "shard int, part int, shift long")), ["shard", "part"])
            .select(*[F.col(f"`{c}`") for c in docs.columns], "shard", (F.col("row") + F.col("shift")).alias("slot")))
