"""Drawing documents like a target collection by importance resampling.

Texts are bags of words and word pairs, hashed into a fixed number of buckets.
A bucket's gain says how much commoner it is in the target texts than in the
corpus.  Documents are ranked by their mean gain plus random noise, so a draw
follows the target's distribution without taking the most typical texts only.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window, functions as F, types as T

from effortlens.llm.frames import stored, without
from effortlens.llm.text_arrays import text_slices

# Letters, digits and all non-ASCII characters make words.
WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20
LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

# The five primes of xxHash64, and CRC-32 of every single byte.
P1, P2, P3, P4, P5 = np.array([0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63,
                               0x27D4EB2F165667C5], np.uint64)
CRC = np.array([zlib.crc32(bytes([b ^ 0xFF])) ^ 0xFF000000 for b in range(256)], np.uint32)


def turn(x: np.ndarray, bits: int) -> np.ndarray:
    return x << np.uint64(bits) | x >> np.uint64(64 - bits)


def hash_words(eights: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """xxHash64 of byte strings of less than 32 bytes; ``eights`` has the eight bytes from every place on."""
    value, at, left = P5 + lengths.astype(np.uint64), starts.copy(), lengths.copy()
    for _ in range(3):
        i = np.flatnonzero(left >= 8)
        value[i] = turn(value[i] ^ turn(eights[at[i]] * P2, 31) * P1, 27) * P1 + P4
        at[i] += 8
        left[i] -= 8
    i = np.flatnonzero(left >= 4)
    value[i] = turn(value[i] ^ (eights[at[i]] & LOW_BYTES[4]) * P1, 23) * P2 + P3
    at[i] += 4
    left[i] -= 4
    for _ in range(3):
        i = np.flatnonzero(left > 0)
        value[i] = turn(value[i] ^ (eights[at[i]] & LOW_BYTES[1]) * P5, 11) * P1
        at[i] += 1
        left[i] -= 1
    value = (value ^ value >> np.uint64(33)) * P2
    value = (value ^ value >> np.uint64(29)) * P3
    return value ^ value >> np.uint64(32)


def checksums(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of byte strings, one byte of all of them at a time."""
    order = np.argsort(-lengths, kind="stable")
    at, value = starts[order], np.full(len(starts), 0xFFFFFFFF, np.uint32)
    longer = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
    for k, n in enumerate(longer.tolist()):
        value[:n] = CRC[(value[:n] ^ data[at[:n] + k]) & 0xFF] ^ value[:n] >> 8
    out = np.empty(len(starts), np.uint32)
    out[order] = value ^ 0xFFFFFFFF
    return out


def spaced_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased words with one space after each, where each starts and ends there, and its text's number."""
    data = LOWER[data]
    inside = WORD_BYTES[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[firsts] = inside[firsts]
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(np.flatnonzero(begins), offsets)))
    letters = data[inside]
    starts = np.flatnonzero(begins[inside])
    ends = np.append(starts[1:], len(letters))[:len(starts)]
    places = np.arange(len(starts))
    starts, ends = starts + places, ends + places
    spaced = np.full(len(letters) + len(starts), 0x20, np.uint8)
    filled = np.ones(len(spaced), bool)
    filled[ends] = False
    spaced[filled] = letters
    return spaced, starts, ends, text


class NgramTable:
    """An open-addressed hash table of the distinct n-grams in one buffer of words.

    An n-gram is looked up by its xxhash64 and then byte by byte, so two
    n-grams never share a slot.  A slot holds the place of its n-gram, the
    n-gram's ``bucket`` and how often it occurs (``count``); ``slots`` names the slot of
    every occurrence.
    """

    def __init__(self, words: np.ndarray, starts: np.ndarray, ends: np.ndarray, buckets: int):
        self.raw = words.tobytes()
        self.eights = np.ndarray(len(words) + 1, "<u8", self.raw + bytes(8), strides=(1,))
        self.starts, self.lengths = starts, ends - starts
        self.keys = np.zeros(len(starts), np.uint64)
        short = self.lengths < 32
        self.keys[short] = hash_words(self.eights, starts[short], self.lengths[short])
        for i in np.flatnonzero(~short):
            self.keys[i] = xxhash.xxh64_intdigest(self.raw[starts[i]:ends[i]])
        size = 1 << (2 * len(starts) + 1).bit_length()
        self.owner = np.full(size, -1, np.int32)
        self.slots = self.find_slots(size - 1)
        used = np.flatnonzero(self.owner >= 0)
        self.count = np.bincount(self.slots, minlength=size)
        self.bucket = np.zeros(size, np.int32)
        owners = self.owner[used]
        sums = np.zeros(len(used), np.uint32)
        short = short[owners]
        sums[short] = checksums(words, starts[owners[short]], self.lengths[owners[short]])
        for i in np.flatnonzero(~short):
            sums[i] = zlib.crc32(self.raw[starts[owners[i]]:ends[owners[i]]])
        self.bucket[used] = sums % buckets

    def find_slots(self, last: int) -> np.ndarray:
        """Slot of every occurrence: the first from its hash on that is free or holds the same n-gram."""
        slots = (self.keys & np.uint64(last)).astype(np.int64)
        waiting = np.arange(len(slots))
        while len(waiting):
            at = slots[waiting]
            free = self.owner[at] < 0
            self.owner[at[free]] = waiting[free]
            other = ~self.same(waiting, self.owner[at])
            waiting = waiting[other]
            slots[waiting] = (slots[waiting] + 1) & last
        return slots

    def same(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether occurrences ``a`` and ``b`` are the same n-gram."""
        equal = (self.keys[a] == self.keys[b]) & (self.lengths[a] == self.lengths[b])
        check = np.flatnonzero(equal & (a != b))
        at, to, left = self.starts[a[check]], self.starts[b[check]], self.lengths[a[check]]
        for k in np.flatnonzero(left > 64):
            equal[check[k]] = self.raw[at[k]:at[k] + left[k]] == self.raw[to[k]:to[k] + left[k]]
        short = left <= 64
        check, at, to, left = check[short], at[short], to[short], left[short]
        while len(check):
            differs = ((self.eights[at] ^ self.eights[to]) & LOW_BYTES[np.minimum(left, 8)]) != 0
            equal[check[differs]] = False
            more = left > 8
            check, at, to, left = check[more], at[more] + 8, to[more] + 8, left[more] - 8
        return equal


def ngram_tables(column: pa.Array, buckets: int, longest: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, NgramTable]]:
    """Per slice of texts: first row, number of rows, words of each, text number of every n-gram, table of n-grams."""
    for first, data, offsets in text_slices(column, 1 << 22):
        words, starts, ends, text = spaced_words(data, offsets)
        size = len(starts)
        together = [np.flatnonzero(text[:size - n] == text[n:]) for n in range(min(longest, size))]
        begin = np.concatenate([starts[:0], *[starts[i] for i in together]])
        end = np.concatenate([ends[:0], *[ends[i + n] for n, i in enumerate(together)]])
        owner = np.concatenate([text[:0], *[text[i] for i in together]])
        yield first, len(offsets) - 1, np.bincount(text, minlength=len(offsets) - 1), owner, NgramTable(words, begin, end, buckets)


def bucket_counts(texts: DataFrame, buckets: int, longest: int) -> list[int]:
    """N-grams of all whole texts that fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for rows in batches:
            for *_, table in ngram_tables(rows.column(0), buckets, longest):
                total += np.bincount(table.bucket, table.count, buckets).astype(np.int64)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["bucket", "n"])

    counts = [0] * buckets
    for row in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def fit_gains(docs: DataFrame, target: DataFrame, buckets: int = 10_000, longest: int = 2) -> np.ndarray:
    """Gain of each bucket in thousandths: log ratio of its smoothed share in ``target`` texts to that in ``docs``.

    All texts of both tables count; null and empty ones have no n-grams.  The
    driver holds one count per bucket.
    """
    corpus, wanted = bucket_counts(docs, buckets, longest), bucket_counts(target, buckets, longest)
    all_corpus, all_wanted = sum(corpus) + buckets, sum(wanted) + buckets
    return np.array([math.floor(1000 * math.log(float(t + 1) * all_corpus / (float(s + 1) * all_wanted)))
                     for s, t in zip(corpus, wanted)], np.int64)


def weigh_documents(docs: DataFrame, gains: np.ndarray, longest: int = 2, keep: list[str] | None = None) -> DataFrame:
    """Add ``n_words``, ``n_features`` (n-grams) and ``weight``, their mean gain rounded down.

    Keeps all columns of ``docs``, or those in ``keep``; input columns with the
    new names are replaced.  A null or empty text has no n-grams and weight 0.
    """
    added = ["n_words", "n_features", "weight"]
    kept = without(docs.select(*[F.col(f"`{c}`") for c in (docs.columns if keep is None else keep)]), *added)
    names = [*kept.columns, *added]
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            n_words, size, gain = (np.zeros(len(rows), np.int64) for _ in range(3))
            for first, texts, words, owner, table in ngram_tables(rows.column(0), len(shared.value), longest):
                here = slice(first, first + texts)
                n_words[here] = words
                size[here] = np.bincount(owner, minlength=texts)
                # Sums of whole numbers below 2^53 are exact in doubles.
                gain[here] = np.bincount(owner, shared.value[table.bucket][table.slots], texts)
            values = [n_words, size, gain // np.maximum(size, 1)]
            yield pa.RecordBatch.from_arrays([*rows.columns[1:], *map(pa.array, values)], names=names)

    schema = T.StructType([*kept.schema.fields, *[T.StructField(name, T.LongType()) for name in added]])
    return docs.select("text", *[F.col(f"`{c}`") for c in kept.columns]).toDF(
        "weighed text", *kept.columns).mapInArrow(weigh, schema)


def draw(weighed: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7) -> DataFrame:
    """Add ``score``, weight plus Gumbel noise, and ``rank``, from 1, to the rows of ``weigh_documents``.

    Of all documents with at least ``least_words`` words, ``percent`` percent are
    drawn, highest scores first and ties by smaller ``doc_id``; the others have
    a null rank.  Noise is a hash of the id, so reruns agree; null ids share
    theirs.  Scores are whole numbers within the range of log counts, so there
    are few different ones: counts per score give the ranks' offsets, and only
    documents about to be drawn are exchanged.
    """
    doc_id = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    drawn_at = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), doc_id), 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((drawn_at + 0.5) / 4294967296.0)))
    scored = stored(without(weighed, "score", "rank").withColumn("score", F.col("weight") + noise), "importance-scores")

    eligible = F.col("n_words") >= least_words
    levels = scored.where(eligible).groupBy("score").count()
    places = scored.where(eligible).count() * percent // 100
    before = F.sum("count").over(Window.orderBy(F.desc("score"))) - F.col("count")
    levels = levels.select("score", before.alias("before")).where(F.col("before") < places)
    lowest = levels.agg(F.min("score")).first()[0]
    if lowest is None:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    in_reach = eligible & (F.col("score") >= lowest)
    inside = F.row_number().over(Window.partitionBy("score").orderBy(F.col("doc_id").asc_nulls_last()))
    rank = F.col("before") + F.col("inside")
    ranked = (scored.where(in_reach).withColumn("inside", inside).join(levels, "score")
              .select(*[F.col(f"`{c}`") for c in scored.columns], F.when(rank <= places, rank).alias("rank")))
    return ranked.unionByName(scored.where(~in_reach).withColumn("rank", F.lit(None).cast("long")))


def sampled_documents(docs: DataFrame, target: DataFrame, percent: int = 25) -> DataFrame:
    """Whole documents drawn to look like ``target`` texts, with their own columns."""
    drawn = draw(weigh_documents(docs, fit_gains(docs, target)), percent)
    return drawn.where("rank is not null").select(*[F.col(f"`{c}`") for c in docs.columns])
