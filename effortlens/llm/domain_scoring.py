"""Selecting documents like a target corpus by cross-entropy difference.

Two word-pair models, one of the target texts and one of all texts scaled to
the same size, share one vocabulary and smoothing.  A text's score is its loss per token under the
target model minus that under the background model: the lower, the more it
looks like the target.

All words and pairs of the corpus count.  Pairs of the very commonest words
are counted first, and their counts travel to the tasks that read texts.  Every
other pair is exchanged once, together with the text it stands in: where all
its occurrences meet, they are counted and priced at the same time.  Pairs
travel in arrays, one for each slice of texts and bucket of pairs, so Spark
moves and groups a few large rows instead of one for every pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

from effortlens.llm.frames import stored
from effortlens.llm.text_arrays import TOKEN_CLASSES, mix, runs, text_slices

# Stands before the first token of a text.
START = 0
# How many occurrences the less specific estimate weighs in a more specific one.
SMOOTHING = 50.0
# Each different word and pair is looked up once per slice of texts.
SLICE_BYTES = 1 << 21
# A task that prices pairs holds one bucket of about so many at a time.
PAIRS_PER_BUCKET = 1 << 21
# What some texts of a slice have lost so far; ``slice`` is the row number of its first text.
LOSSES = "slice long, row array<long>, tokens array<long>, target array<float>, background array<float>"


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every token; a text with tokens begins with ``START``."""
    hashes, counts = runs(data, offsets, TOKEN_CLASSES)
    counts = counts + (counts > 0)
    text = np.repeat(np.arange(len(counts)), counts)
    later = np.zeros(len(text), bool)
    later[1:] = text[1:] == text[:-1]
    token = np.full(len(text), START, np.int64)
    token[later] = hashes.view(np.int64)
    return text, token


def find(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each key is among the sorted ones, and whether it is there at all."""
    if not len(sorted_keys):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    place = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return place, sorted_keys[place] == keys


class RareWords:
    """Less frequent words of the vocabulary that occur in a batch of texts, from its column ``rare``."""
    TYPE = "array<struct<key: long, number: long, n_target: long, n: long>>"

    def __init__(self, column: pa.Array):
        found = column.flatten()
        self.numbers, first = np.unique(found.field("number").to_numpy(), return_index=True)
        self.found = found.take(pa.array(first))
        self.singles = np.stack([self.found.field(c).to_numpy() for c in ("n_target", "n")]).astype(np.float64)
        keys = self.found.field("key").to_numpy()
        order = np.argsort(keys)
        self.keys, self.key_numbers = keys[order], self.numbers[order]

    def among(self, pairs: np.ndarray, starts: np.ndarray) -> pa.Array:
        """The words that occur in each part of some pairs, as a column like the one they came from."""
        part = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
        place, known = find(self.numbers, np.concatenate([pairs >> 32, pairs & 0xFFFFFFFF]))
        cells = np.unique((np.tile(part, 2) * max(len(self.numbers), 1) + place)[known])
        ends = np.searchsorted(cells, np.arange(len(starts)) * max(len(self.numbers), 1))
        return lists(ends, self.found.take(pa.array(cells % max(len(self.numbers), 1))))


def lists(starts: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """A column of arrays, each with the values from its start to the next one's; the last start is the end."""
    return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(values) if isinstance(values, np.ndarray) else values)


def elements(column: pa.ChunkedArray) -> np.ndarray:
    """All elements of a column of arrays, one after the other."""
    return pc.list_flatten(column).to_numpy()


@dataclass
class WordCounts:
    """Occurrences in target texts (row 0) and in all texts (row 1).

    ``words`` are sorted hashes of the most frequent words.  Word number 0
    stands for all words outside the vocabulary, the word at place i has number
    i + 1, and less frequent words of the vocabulary have higher numbers.
    ``total`` counts all tokens, ``starts`` those before the first of a text,
    and ``size`` the numbers given to words.  ``common`` are the numbers of the
    commonest words, ascending.
    """
    words: np.ndarray
    singles: np.ndarray
    total: np.ndarray
    starts: np.ndarray
    size: int
    common: np.ndarray

    @cached_property
    def common_place(self) -> np.ndarray:
        """Place of each word number among the commonest words, -1 for the others and for the number after the last."""
        place = np.full(len(self.words) + 2, -1, np.int64)
        place[self.common] = np.arange(len(self.common))
        return place

    def text_pairs(self, data: np.ndarray, offsets: np.ndarray, rare: RareWords) -> tuple[np.ndarray, np.ndarray]:
        """Text number and pair key (number of the word before, own number) of every token."""
        text, token = tokens(data, offsets)
        different, use = np.unique(token, return_inverse=True)  # neighbours in order are found several times as fast
        place, known = find(self.words, different)
        number = np.where(known, place + 1, 0)
        if len(rare.keys):
            place, known = find(rare.keys, different)
            number[known] = rare.key_numbers[place[known]]
        number = number[use]
        inside = text[1:] == text[:-1]
        return text[1:][inside], (number[:-1] << 32 | number[1:])[inside]

    def common_cells(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cell of each pair in a square table of the commonest words, and whether both its words are among them."""
        last = len(self.common_place) - 1  # stands for all higher numbers, none of them common
        before = self.common_place[np.minimum(pairs >> 32, last)]
        word = self.common_place[np.minimum(pairs & 0xFFFFFFFF, last)]
        return before * len(self.common) + word, (before >= 0) & (word >= 0)

    def occurrences(self, number: np.ndarray, rare: RareWords | None = None) -> np.ndarray:
        """Occurrences of words by number."""
        if rare is None or not len(rare.numbers):
            return self.singles[:, number]
        place, known = find(rare.numbers, number)
        return np.where(known, rare.singles[:, place], self.singles[:, np.where(known, 0, number)])

    def losses(self, counts: np.ndarray, before: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Loss in nats of the second word of each pair after the first, under both models.

        Takes the occurrences of the pair and of both words, and scales them so
        that both models are equally large and smoothing weighs the same in both.
        The end of a text counts as a follower of its last word, but isn't scored.
        """
        scale = self.total[0] / np.maximum(self.total, 1)
        share = (word * scale + 1) / ((self.total - self.starts) * scale + self.size)
        return -np.log((counts * scale + SMOOTHING * share) / (before * scale + SMOOTHING))


def marked_texts(docs: DataFrame, target_ids: DataFrame) -> DataFrame:
    """Every text once: its ``row`` number, ``doc_id``, ``text`` and whether it is a ``target``."""
    wanted = target_ids.select(F.col("doc_id").alias("target_id")).distinct().hint("shuffle_hash")
    marked = docs.select("doc_id", "text").join(wanted, F.col("doc_id") == F.col("target_id"), "left")
    return stored(marked.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text",
                                F.col("target_id").isNotNull().alias("target")), "marked-texts")


def with_rare_words(texts: DataFrame, words: np.ndarray, rare_words: DataFrame | None) -> DataFrame:
    """Add ``rare``: those of the ``rare_words`` that occur in ``text``; null for none."""
    if rare_words is None:
        return texts.withColumn("rare", F.lit(None).cast(RareWords.TYPE))
    shared = texts.sparkSession.sparkContext.broadcast(words)

    def not_held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every word of a text that tasks don't hold, once."""
        for rows in batches:
            row = rows.column(0).to_numpy()
            for first, data, offsets in text_slices(rows.column(1), SLICE_BYTES):
                text, token = tokens(data, offsets)
                others = ~find(shared.value, token)[1]
                keys, place = np.unique(token[others], return_inverse=True)
                cells = np.unique(text[others] * len(keys) + place)
                yield pa.RecordBatch.from_arrays([pa.array(row[first + cells // max(len(keys), 1)]),
                                                  pa.array(keys[cells % max(len(keys), 1)])], names=["row", "key"])

    found = (texts.select("row", "text").mapInArrow(not_held, "row long, key long").join(rare_words, "key")
             .groupBy("row").agg(F.collect_list(F.struct("key", "number", "n_target", "n")).alias("rare")))
    return stored(texts.join(found, "row", "left"), "texts-with-rare-words")


def count_keys(texts: DataFrame, keys_of: Callable[[np.ndarray, np.ndarray, RareWords], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Occurrences of every key that ``keys_of`` finds in target texts and in all texts: ``key``, ``n_target`` and ``n``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            target, rare = rows.column(1).to_numpy(zero_copy_only=False), RareWords(rows.column(2))
            for first, data, offsets in text_slices(rows.column(0), SLICE_BYTES):
                text, key = keys_of(data, offsets, rare)
                keys, place = np.unique(key, return_inverse=True)
                wanted = np.bincount(place, target[first + text], len(keys)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys), pa.array(wanted), pa.array(np.bincount(place, minlength=len(keys)))],
                    names=["key", "n_target", "n"])

    return (texts.select("text", "target", "rare").mapInArrow(count, "key long, n_target long, n long")
            .groupBy("key").agg(F.sum("n_target").alias("n_target"), F.sum("n").alias("n")))


def most_frequent(counts: DataFrame, limit: int) -> Column:
    """Whether a row's ``n`` reaches the least power of two that at most ``limit`` rows reach."""
    level = F.length(F.bin("n"))
    kept, least = 0, 64
    for row in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        kept += row["count"]
        if kept > limit:
            break
        least = row["level"]
    return level >= least


def numbered(words: DataFrame, rows: int, first: int, block_rows: int = 100_000) -> DataFrame:
    """Add ``number``, different for every word, from ``first`` upwards with few gaps."""
    blocks = -(-rows // block_rows)
    block = F.pmod(F.xxhash64("key"), F.lit(blocks))
    place = F.row_number().over(Window.partitionBy("block").orderBy("key")).cast("long") - 1
    return words.withColumn("block", block).withColumn("number", place * blocks + F.col("block") + first).drop("block")


def count_words(texts: DataFrame, frequent_words: int, common_words: int) -> tuple[WordCounts, DataFrame | None]:
    """Word counts that every task holds, and a table of the vocabulary's other words, None if there are none."""
    words = stored(count_keys(with_rare_words(texts, np.zeros(0, np.int64), None),
                              lambda data, offsets, rare: tokens(data, offsets)), "word-counts")
    vocabulary = words.where((F.col("n_target") > 1) & (F.col("key") != START))
    held = most_frequent(vocabulary, frequent_words)
    known = vocabulary.where(held).union(words.where(F.col("key") == START)).toPandas().sort_values("key")
    if not len(known):
        known.loc[0] = (START, 0, 0)
    singles = known[["n_target", "n"]].to_numpy(np.float64).T
    keys = known["key"].to_numpy(np.int64)

    def totals(rows: DataFrame) -> tuple[int, np.ndarray]:
        row = rows.agg(F.count("*"), F.sum("n_target"), F.sum("n")).first()
        return row[0], np.array([[row[1] or 0], [row[2] or 0]], np.float64)

    total, (n_rare, rare_total) = totals(words)[1], totals(vocabulary.where(~held))
    rare_words = stored(numbered(vocabulary.where(~held), n_rare, len(keys) + 1), "rare-words") if n_rare else None
    singles = np.hstack([total - rare_total - singles.sum(axis=1, keepdims=True), singles])
    common = np.sort(np.argsort(-singles[1], kind="stable")[:common_words])
    return WordCounts(keys, singles, total, singles[:, 1:][:, keys == START], len(keys) + 1 + n_rare, common), rare_words


def score_documents(docs: DataFrame, target_ids: DataFrame, frequent_words: int = 1 << 20, common_words: int = 2048) -> DataFrame:
    """Per document ``doc_id``, ``n_tokens``, ``target_loss``, ``background_loss`` and ``score``, their difference.

    ``target_ids`` (``doc_id``) names the target texts among ``docs``; ids that
    are null, repeated or not in ``docs`` add nothing.  The vocabulary holds all
    words found twice or more in target texts.  Without target texts all words
    count as one and all scores are 0.

    Null and empty texts have no tokens and losses and score of 0.  Repeated
    rows count as often as they occur and are scored alike.  Other input
    columns are ignored; an empty table gives no rows.

    Tasks hold the counts of up to ``frequent_words`` words and of all pairs of
    the ``common_words`` commonest ones; these bounds don't change any loss.  No
    other pair makes up more than 1 / ``common_words`` of all tokens.
    """
    spark = docs.sparkSession
    texts = marked_texts(docs, target_ids)
    counts, rare_words = count_words(texts, frequent_words, common_words)
    texts = with_rare_words(texts, counts.words, rare_words)
    held_counts = spark.sparkContext.broadcast(counts)

    def common_pairs(data: np.ndarray, offsets: np.ndarray, rare: RareWords) -> tuple[np.ndarray, np.ndarray]:
        text, pair = held_counts.value.text_pairs(data, offsets, rare)
        cell, common = held_counts.value.common_cells(pair)
        return text[common], cell[common]

    counted = count_keys(texts, common_pairs).toPandas()
    table = np.zeros((2, len(counts.common) ** 2))
    table[:, counted["key"].to_numpy(np.int64)] = counted[["n_target", "n"]].to_numpy(np.float64).T
    held_pairs = spark.sparkContext.broadcast(table)
    buckets = 1 + int(counts.total[1, 0]) // PAIRS_PER_BUCKET
    loss_names = ["slice", "row", "tokens", "target", "background"]
    names = ["bucket", "of_target", "pair", "rare", *loss_names]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One record per slice with the losses of its texts over common pairs, and one for each bucket of other pairs.

        Pairs of target texts have records of their own.
        """
        model = held_counts.value
        for rows in batches:
            row, target = rows.column(0).to_numpy(), rows.column(2).to_numpy(zero_copy_only=False)
            rare_words_here = RareWords(rows.column(3))
            for first, data, offsets in text_slices(rows.column(1), SLICE_BYTES):
                n = len(offsets) - 1
                here, of_target = row[first:first + n], target[first:first + n]
                text, pair = model.text_pairs(data, offsets, rare_words_here)
                cell, common = model.common_cells(pair)
                cells, place = np.unique(cell[common], return_inverse=True)
                each = model.losses(held_pairs.value[:, cells], model.occurrences(model.common[cells // len(model.common)]),
                                    model.occurrences(model.common[cells % len(model.common)]))
                lost = [np.bincount(text[common], side[place], n).astype(np.float32) for side in each]
                slice_fields = (here, np.bincount(text[common], minlength=n), *lost)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(here[:1] % buckets), pa.array([False]), pa.nulls(1, pa.list_(pa.int64())),
                     rare_words_here.among(pair[:0], np.zeros(2, np.int64)), pa.array(here[:1]),
                     *(lists(np.array([0, n]), values) for values in slice_fields)], names)

                text, pair = text[~common], pair[~common]
                part = (mix(pair.view(np.uint64)) % np.uint64(buckets)).astype(np.int64) * 2 + of_target[text]
                order = np.argsort(part.astype(np.min_scalar_type(2 * buckets)), kind="stable")  # short numbers are sorted faster
                text, pair = text[order], pair[order]
                parts, starts = np.unique(part[order], return_index=True)
                starts = np.append(starts, len(pair))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(parts // 2), pa.array(parts % 2 == 1), lists(starts, pair), rare_words_here.among(pair, starts),
                     pa.array(np.full(len(parts), here[0])), lists(starts, here[text]),
                     *(pa.nulls(len(parts), pa.list_(t)) for t in (pa.int64(), pa.float32(), pa.float32()))], names)

    def price(records: pa.Table) -> pa.Table:
        """Count the pairs of a bucket and add up their losses for every text they stand in."""
        model = held_counts.value
        priced = records.filter(pc.is_null(records["pair"])).select(loss_names)
        records = records.filter(pc.is_valid(records["pair"]))
        if not len(records):
            return priced
        lengths = pc.list_value_length(records["pair"]).to_numpy()
        row, rare_words_here = elements(records["row"]), RareWords(records["rare"].combine_chunks())
        pair, place = np.unique(elements(records["pair"]), return_inverse=True)
        in_target = np.repeat(records["of_target"].to_numpy(), lengths)
        times = np.stack([np.bincount(place[in_target], minlength=len(pair)), np.bincount(place, minlength=len(pair))])
        losses = model.losses(times, model.occurrences(pair >> 32, rare_words_here),
                              model.occurrences(pair & 0xFFFFFFFF, rare_words_here))
        starts = np.flatnonzero(np.append(True, row[1:] != row[:-1]))  # pairs of a text stand together
        ends = np.searchsorted(starts, np.append(0, np.cumsum(lengths)))
        # Rounded, half the bytes are exchanged.
        lost = [np.add.reduceat(side[place], starts).astype(np.float32) for side in losses]
        found = [row[starts], np.diff(np.append(starts, len(row))), *lost]
        return pa.concat_tables([priced, pa.table([records["slice"], *(lists(ends, v) for v in found)], loss_names)])

    def add_up(records: pa.Table) -> pa.Table:
        """Number of tokens and losses of every text of a slice."""
        row, place = np.unique(elements(records["row"]), return_inverse=True)
        sums = [np.bincount(place, elements(records[c]), len(row)) for c in ("tokens", "target", "background")]
        return pa.table([row, sums[0].astype(np.int64), *sums[1:]], ["row", "n_tokens", "target_sum", "background_sum"])

    pairs = texts.select("row", "text", "target", "rare").mapInArrow(
        read, f"bucket long, of_target boolean, pair array<long>, rare {RareWords.TYPE}, {LOSSES}")
    losses = (pairs.groupBy("bucket").applyInArrow(price, LOSSES).groupBy("slice")
              .applyInArrow(add_up, "row long, n_tokens long, target_sum double, background_sum double"))

    def per_token(side: str) -> Column:
        return (F.col(f"{side}_sum") / F.greatest("n_tokens", F.lit(1))).alias(f"{side}_loss")

    return (texts.select("row", "doc_id").join(losses, "row")
            .select("doc_id", "n_tokens", per_token("target"), per_token("background"))
            .withColumn("score", F.col("target_loss") - F.col("background_loss")))
