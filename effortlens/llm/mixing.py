"""Mixing sources to target weights by weighted fair queueing.

Each source is a queue of shuffled documents.  A document's virtual finish
time is the number of its source's words up to and including it, divided by
the source's target.  Taking documents in order of finish time until the
budget is spent gives every source its share at any point of the mix.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window, functions as F

from effortlens.llm.frames import stored, word_count

# A document's place in its source's queue is a hash below this; its leading part names the block.
QUEUE_SLOTS = 1 << 62


def source_targets(sizes: DataFrame, weights: tuple[float, ...], budget_share: float, max_passes: int) -> DataFrame:
    """Words to take of each source, from one row per source (``source``, ``source_size``).

    Sources ordered by code point, null last, get the ``weights`` in turn.
    They share ``budget_share`` of all words by weight; no target exceeds
    ``max_passes`` times its source's size, and the excess is shared again.
    With caps ``c`` and weights ``w`` that is ``min(c, level * w)`` for the one
    level at which the targets add up.
    """
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("source").asc_nulls_last())
    by_ratio = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    upwards = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    whole = by_ratio.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    ranked = (sizes.withColumn("weight", weight)
              .withColumn("cap", F.col("source_size") * float(max_passes))
              .withColumn("ratio", F.col("cap") / F.col("weight"))
              .withColumn("budget", F.sum("source_size").over(everything) * float(budget_share)))
    level = ((F.col("budget") - F.coalesce(F.sum("cap").over(upwards), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(upwards), F.lit(0.0))))
    return (ranked.withColumn("level", level)
            .withColumn("level", F.first(F.when(F.col("level") <= F.col("ratio"), F.col("level")), ignorenulls=True)
                        .over(whole))
            .select("source", "source_size", F.least(
                "cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target")))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), budget_share: float = 1.5,
                max_passes: int = 2, block_rows: int = 20_000, seed: int = 0) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` has ``doc_id``, ``source``, ``size`` and ``row_key``, a hash that tells
    apart documents without id or with the same one.  The result has these,
    ``source_size``, ``target`` and ``turns``, the finish time of each time it is
    taken (none to ``max_passes``): a source is queued again behind itself.

    The queue order is a hash of the row key, so reruns agree.  Running
    totals are taken in blocks of about ``block_rows`` documents whose number
    follows the data, so a source with most of the rows is spread over many
    tasks.  A null source is a source of its own.  A null or zero size takes
    no budget; such a document comes when its turn comes.  Equal rows share
    their place and are all taken or all left.  No documents give no rows.
    """
    if "row_key" not in docs.columns:
        docs = docs.withColumn("row_key", F.xxhash64("doc_id", "source", "size"))
    queue = docs.select("doc_id", "source", F.coalesce("size", F.lit(0)).cast("long").alias("size"), "row_key",
                        queue_place(seed).alias("place"))
    queue = stored(queue, "mix-queue")
    blocks = max(1, -(-queue.count() // block_rows))
    queue = queue.withColumn("block", queue_block(blocks))

    totals = stored(queue.groupBy("source", "block").agg(F.sum("size").alias("block_size")), "mix-blocks")
    targets = source_targets(totals.groupBy("source").agg(F.sum("block_size").alias("source_size")),
                             weights, budget_share, max_passes)
    before = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (totals.withColumn("before", F.coalesce(F.sum("block_size").over(before), F.lit(0))).alias("b")
              .join(targets.alias("t"), F.expr("b.source <=> t.source"))
              .select("b.source", "b.block", "b.before", "t.source_size", "t.target"))

    in_block = Window.partitionBy("source", "block").orderBy("place")
    queued = (queue.withColumn("inside", F.sum("size").over(in_block)).alias("q")
              .join(starts.alias("s"), F.expr("q.source <=> s.source and q.block = s.block"))
              .select("q.doc_id", "q.source", "q.size", "q.row_key", "q.place", "s.source_size", "s.target",
                      (F.col("inside") + F.col("before")).alias("words_through")))
    queued = stored(queued, "mix-queued")

    # Every pass over a source queues its documents once more, behind the pass before.
    turns = queued.withColumn("finishes", F.array(*[finish_time(F.lit(n)) for n in range(max_passes)]))
    budget = float(budget_share) * (queued.agg(F.sum("size")).first()[0] or 0)
    last = last_finish(turns.select("size", F.explode("finishes").alias("finish")), budget, blocks * max_passes)
    return turns.select("doc_id", "source", "size", "row_key", "source_size", "target", "place", "words_through",
                        F.filter("finishes", lambda finish: finish <= last).alias("turns"))


def queue_place(seed: int = 0) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), "row_key"), F.lit(QUEUE_SLOTS))


def queue_block(blocks: int) -> Column:
    return F.floor(F.col("place") / F.lit(QUEUE_SLOTS / blocks)).cast("int")


def finish_time(turn: Column) -> Column:
    """When a document ends its given turn (0, 1...); documents of a source without words come evenly."""
    return F.when(F.col("target") > 0, (F.col("words_through") + turn * F.col("source_size")) / F.col("target")).otherwise(
        turn + F.col("place") / F.lit(float(QUEUE_SLOTS)))


def last_finish(turns: DataFrame, budget: float, ranges: int) -> float:
    """Finish time at which documents taken in order of ``finish`` have spent the budget.

    The order is cut into ranges: their totals show in which one the budget
    runs out, and only that one is sorted.
    """
    turns = turns.withColumn("range", F.floor(F.col("finish") * ranges).cast("long"))
    crossing = (turns.groupBy("range").agg(F.sum("size").alias("size"))
                .withColumn("through", F.sum("size").over(Window.orderBy("range")))
                .where(F.col("through") > budget).orderBy("range").first())
    if crossing is None:
        return float("inf")
    spent = crossing["through"] - crossing["size"]
    # Added up first: documents without words may share one finish time in any number.
    inside = (turns.where(F.col("range") == crossing["range"]).groupBy("finish").agg(F.sum("size").alias("size"))
              .withColumn("through", spent + F.sum("size").over(Window.orderBy("finish"))))
    last = inside.where(F.col("through") <= budget).agg(F.max("finish")).first()[0]
    return last if last is not None else float(np.nextafter(crossing["range"] / ranges, -1))


def row_key() -> Column:
    """What tells documents apart, with or without an id."""
    return F.xxhash64("doc_id", "source", "text").alias("row_key")


def document_turns(docs: DataFrame, **settings) -> DataFrame:
    """Turns of whole documents, whose sizes are word counts."""
    return mix_sources(docs.select("doc_id", "source", word_count().alias("size"), row_key()), **settings)


def in_turn(docs: DataFrame, turns: DataFrame, range_rows: int = 20_000, seed: int = 0) -> DataFrame:
    """``row_key`` and whole ``document``, as often as ``turns`` takes it, each at its ``turn``.

    Rows with the same ``range`` are together, in order of ``turn``, and every
    range comes before the next.  Whole documents are exchanged once: where the
    queue of each source crosses from range to range is found from ``turns``
    alone, and a document's own place in the queue then tells its range.
    """
    every = turns.select("source", "size", "place", "words_through", "source_size", "target", F.posexplode("turns").alias("pass", "turn"))
    rows, last = every.agg(F.count("*"), F.max("turn")).first()
    ranges, blocks = max(1, -(-rows // range_rows)), max(1, -(-rows // range_rows))
    number = F.least(F.floor(F.col("turn") * F.lit(ranges / (last or 1.0))), F.lit(ranges - 1)).cast("int")
    spans = (every.withColumns({"range": number, "block": queue_block(blocks)}).groupBy("source", "block", "pass", "range")
             .agg(F.min("place").alias("first"), F.max("place").alias("last"), F.min("words_through").alias("through"),
                  F.first("source_size").alias("source_size"), F.first("target").alias("target")))
    same_range = Window.partitionBy("source", "pass", "range")
    spans = stored(spans.withColumn("through", F.min("through").over(same_range)), "mix-spans")

    whole = (docs.select(row_key(), F.col("source").alias("queue"), word_count().alias("size"),
                         F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))
             .withColumn("place", queue_place(seed)).withColumn("block", queue_block(blocks)).alias("d"))
    placed = whole.join(spans.alias("s"), F.expr(
        "d.queue <=> s.source and d.block = s.block and d.place between s.first and s.last")).drop("block", "first", "last", "source")
    along = Window.partitionBy("range", "queue", "pass").orderBy("place")
    # The first place's words are part of both sums.
    return (placed.repartition(ranges, "range").withColumn("inside", F.sum("size").over(along))
            .withColumn("words_through", F.col("through") + F.col("inside") - F.first("inside").over(along))
            .withColumn("turn", finish_time(F.col("pass"))).select("row_key", "document", "range", "turn")
            .sortWithinPartitions("range", "turn"))


def write_mix(docs: DataFrame, turns: DataFrame, path: str) -> DataFrame:
    """Write the rows of ``in_turn``, one folder per range in order of finish time, and read them back."""
    mix = in_turn(docs, turns)
    mix.write.option("compression", "zstd").partitionBy("range").parquet(path)
    return docs.sparkSession.read.schema(mix.schema).parquet(path)


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: documents with their own columns, as often as they are taken.

    Each partition is in order of finish time.  Null texts have no words;
    documents without id are told apart by source and text; no documents give no rows.
    """
    return in_turn(docs, stored(document_turns(docs, **settings), "turns")).select("document.*")
