"""Near-duplicate documents by a Jaccard join on word n-grams.

1. Each whole text gets MinHash values; equal texts are one *text* from then on.
2. Texts that agree in a band of values meet in a bucket.  There they are
   compared value by value, and a pair is dropped as soon as the posterior
   probability that its similarity reaches the threshold falls below a
   tolerance.  Pairs that stay tie texts into candidate groups.
3. Inside a candidate group the same pruning runs over all pairs, and the
   rest is verified on the n-gram sets themselves.

Buckets and groups of any size are dealt out in pairs of bounded blocks, and
only counts and spanning links leave a block, never all its pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from effortlens.llm.components import connected_components
from effortlens.llm.frames import stored
from effortlens.llm.text_arrays import WORD_CLASSES, runs, shingles, text_slices


@dataclass(frozen=True)
class JoinSettings:
    """Pairs of at least ``threshold`` Jaccard similarity over ``width``-word n-grams are links.

    With 25 bands of 5 values, a pair at similarity 0.8 misses all buckets
    with a probability of 5 in 100,000.  ``block_texts`` and ``block_shingles``
    bound what a task compares at a time.
    """
    width: int = 5
    threshold: float = 0.8
    bands: int = 25
    rows: int = 5
    tolerance: float = 1e-4
    block_texts: int = 1000
    block_shingles: int = 1_000_000

    @property
    def values(self) -> int:
        return self.bands * self.rows


def least_matches(settings: JoinSettings) -> list[tuple[int, int]]:
    """After how many compared values, how many must be equal for a pair to stay.

    With all similarities equally likely beforehand, the posterior probability
    of reaching threshold t after m of n matches is that of at most m hits in
    n + 1 draws of chance t.
    """
    t, steps = settings.threshold, []
    for n in range(settings.bands, settings.values + 1, settings.bands):
        below, m = 0.0, -1
        while below < settings.tolerance:
            m += 1
            below += math.comb(n + 1, m) * t ** m * (1 - t) ** (n + 1 - m)
        steps.append((n, m))
    return steps


def likely(left: np.ndarray, right: np.ndarray, steps: list[tuple[int, int]]) -> np.ndarray:
    """Rows of two arrays of MinHash values that survive all steps of the comparison."""
    alive, matches, done = np.arange(len(left)), np.zeros(len(left), np.int64), 0
    for n, least in steps:
        matches = matches + (left[alive, done:n] == right[alive, done:n]).sum(axis=1)
        alive, matches, done = alive[matches >= least], matches[matches >= least], n
    return alive


class Groups:
    """Disjoint sets of row numbers."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def find(self, i: int) -> int:
        while self.root[i] != i:
            self.root[i] = self.root[self.root[i]]
            i = self.root[i]
        return int(i)

    def join(self, i: int, j: int) -> bool:
        i, j = self.find(i), self.find(j)
        self.root[max(i, j)] = min(i, j)
        return i != j

    def flatten(self) -> np.ndarray:
        while True:
            above = self.root[self.root]
            if (above == self.root).all():
                return self.root
            self.root = above


def sketch(docs: DataFrame, settings: JoinSettings) -> DataFrame:
    """``doc_id``, a 128-bit ``text_key``, the number of distinct ``shingles`` and the MinHash ``values``."""
    factors = np.random.default_rng(1).integers(1 << 62, 1 << 63, settings.values, np.uint64) * np.uint64(2) + np.uint64(1)

    def least_hashes(grams: np.ndarray) -> np.ndarray:
        out = np.full(len(factors), np.iinfo(np.uint64).max)
        for first in range(0, len(grams), 4096):  # a piece fits the processor's cache with some factors
            piece = grams[first:first + 4096]
            for k in range(0, len(factors), 8):
                np.minimum(out[k:k + 8], (factors[k:k + 8, None] * piece).min(axis=1), out=out[k:k + 8])
        return (out >> np.uint64(32)).astype("<u4")

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            keys, sizes, values = [], [], []
            for _, data, offsets in text_slices(rows.column(1)):
                words, counts = runs(data, offsets, WORD_CLASSES)
                ends = np.cumsum(counts)
                for i in range(len(counts)):
                    grams = shingles(words[ends[i] - counts[i]:ends[i]], settings.width)
                    keys.append(hashlib.blake2b(data[offsets[i]:offsets[i + 1]], digest_size=16).digest())
                    sizes.append(len(grams))
                    values.append(least_hashes(grams).tobytes() if len(grams) else None)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(keys, pa.binary()), pa.array(sizes, pa.int64()), pa.array(values, pa.binary())],
                names=["doc_id", "text_key", "shingles", "values"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        sketch_batches, f"doc_id {id_type}, text_key binary, shingles long, values binary")


def in_block_pairs(rows: DataFrame, group: str) -> DataFrame:
    """Deal each row's block of its group to every pair of blocks (``low``, ``high``) it belongs to.

    ``rows`` has ``parts``, the number of blocks of the group.
    """
    part = F.pmod(F.xxhash64("text_key"), F.col("parts")).cast("int")
    return (rows.withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))
            .drop("parts", "other"))


def candidate_links(texts: DataFrame, settings: JoinSettings) -> DataFrame:
    """Links ``a``, ``b`` between text keys that tie together all likely pairs of each bucket."""
    size = 4 * settings.rows
    bands = texts.select("text_key", F.explode(F.array(*[
        F.xxhash64(F.lit(b), F.substring("values", b * size + 1, size)) for b in range(settings.bands)])).alias("bucket"))
    shared = stored(bands.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select(
        "bucket", F.ceil(F.col("n") / settings.block_texts).cast("int").alias("parts")), "buckets")
    members = stored(bands.join(shared, "bucket"), "bucket-members")
    dealt = in_block_pairs(members.join(texts.select("text_key", "values"), "text_key"), "bucket")
    keys = ["bucket", "low", "high"]
    dealt = (dealt.select(F.xxhash64(*keys).alias("pair"), *keys, "text_key", "values")
             .repartition(*keys).sortWithinPartitions("pair", *keys, "text_key").select("pair", "text_key", "values"))
    steps = least_matches(settings)

    def compare(pair: np.ndarray, key: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        """Rows of a block pair are neighbours; texts already tied together aren't compared again."""
        groups, a, b = Groups(len(pair)), [], []
        for distance in range(1, len(pair)):
            near = np.flatnonzero(pair[distance:] == pair[:-distance])
            if not len(near):
                break
            root = groups.flatten()
            near = near[root[near] != root[near + distance]]
            for i in near[likely(values[near], values[near + distance], steps)]:
                if groups.join(int(i), int(i) + distance):
                    a.append(key[i])
                    b.append(key[i + distance])
        return pa.RecordBatch.from_arrays([pa.array(a, pa.binary()), pa.array(b, pa.binary())], names=["a", "b"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for rows in batches:
            if not len(rows):
                continue
            new = (rows.column(0).to_numpy(), np.array(rows.column(1).to_pylist(), object),
                   np.frombuffer(b"".join(rows.column(2).to_pylist()), "<u4").reshape(len(rows), -1))
            pair, key, values = new if kept is None else (np.concatenate(x) for x in zip(kept, new))
            cut = int(np.flatnonzero(pair == pair[-1])[0])  # the last block pair may go on in the next batch
            if cut:
                yield compare(pair[:cut], key[:cut], values[:cut])
            kept = pair[cut:], key[cut:], values[cut:]
        if kept is not None:
            yield compare(*kept)

    return dealt.mapInArrow(link, "a binary, b binary").distinct()


def verified_links(docs: DataFrame, texts: DataFrame, groups: DataFrame, settings: JoinSettings) -> DataFrame:
    """Per text of a candidate group and block pair: ``links`` found, and ``into``, a text it is tied to."""
    members = texts.join(groups.select(F.col("node").alias("text_key"), "component"), "text_key")
    members = stored(members, "group-members")
    parts = members.groupBy("component").agg(
        F.greatest(F.ceil(F.sum("shingles") / settings.block_shingles), F.ceil(F.count("*") / settings.block_texts))
        .cast("int").alias("parts"))
    whole = docs.select("doc_id", "text").join(members.join(stored(parts, "group-parts"), "component"), "doc_id")
    whole = stored(whole.dropDuplicates(["text_key"]), "group-texts")
    steps = least_matches(settings)

    def verify(rows: pa.Table) -> pa.Table:
        key, part = rows.column("text_key").to_pylist(), rows.column("part").to_numpy()
        values = np.frombuffer(b"".join(rows.column("values").to_pylist()), "<u4").reshape(len(key), -1)
        grams = []
        for _, data, offsets in text_slices(rows.column("text")):
            words, counts = runs(data, offsets, WORD_CLASSES)
            ends = np.cumsum(counts)
            grams += [shingles(words[e - n:e], settings.width) for e, n in zip(ends, counts)]
        sizes = np.array([len(g) for g in grams])
        distinct, flat = np.unique(np.concatenate(grams), return_inverse=True)
        grams = np.split(flat, np.cumsum(sizes)[:-1])
        mark, links, tied = np.zeros(len(distinct), np.int64), np.zeros(len(key), np.int64), Groups(len(key))
        between = part.min() != part.max()
        low, high = rows.column("low")[0].as_py(), rows.column("high")[0].as_py()
        if low != high and not between:
            return empty_result
        for i in range(len(key) - 1):
            others = np.arange(i + 1, len(key))
            if between:
                others = others[part[others] != part[i]]
            others = others[likely(np.broadcast_to(values[i], (len(others), values.shape[1])), values[others], steps)]
            if not len(others):
                continue
            mark[grams[i]] = 1
            common = np.add.reduceat(mark[np.concatenate([grams[j] for j in others])],
                                     np.cumsum(sizes[others]) - sizes[others])
            mark[grams[i]] = 0
            others = others[common >= settings.threshold * (sizes[i] + sizes[others] - common) - 1e-9]
            links[i] += len(others)
            links[others] += 1
            for j in others[tied.flatten()[others] != tied.find(i)]:
                tied.join(i, int(j))
        root = tied.flatten()
        return pa.table([pa.array(key, pa.binary()), pa.array(links), pa.array([key[r] for r in root], pa.binary())],
                        names=["text_key", "links", "into"])

    empty_result = pa.table([pa.array([], pa.binary()), pa.array([], pa.int64()), pa.array([], pa.binary())],
                            names=["text_key", "links", "into"])
    return (in_block_pairs(whole, "component").groupBy("component", "low", "high")
            .applyInArrow(verify, "text_key binary, links long, into binary"))


def near_duplicates(docs: DataFrame, settings: JoinSettings = JoinSettings()) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``class_id`` and ``n_links``.

    ``n_links`` counts the different texts similar to the document's own.
    ``class_id`` is the least id among the documents tied to it by equal texts
    or chains of links.  Texts under ``width`` words have one n-gram, the whole
    text.  Null texts and texts without words have no links and are each a
    class of their own.  A text whose documents all lack an id takes part only
    as copies of itself.  Other input columns are ignored; an empty table
    gives no rows.
    """
    sketches = stored(sketch(docs, settings), "sketches")
    texts = stored(sketches.where("shingles > 0").groupBy("text_key").agg(
        F.min("doc_id").alias("doc_id"), F.first("shingles").alias("shingles"), F.first("values").alias("values")), "texts")
    groups = connected_components(candidate_links(texts.where("doc_id is not null"), settings))
    verified = stored(verified_links(docs, texts, groups, settings), "links")
    ties = connected_components(verified.select(F.col("text_key").alias("a"), F.col("into").alias("b")))
    ties = ties.select(F.col("node").alias("text_key"), "component")
    links = verified.groupBy("text_key").agg(F.sum("links").alias("links"))
    classes = stored(texts.select("text_key", "doc_id").join(ties, "text_key", "left").join(links, "text_key", "left")
                     .withColumn("component", F.coalesce("component", "text_key")), "classes")
    least = classes.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    classes = stored(classes.join(least, "component").select("text_key", "class_id", "links"), "text-classes")
    with_words = F.col("shingles") > 0
    return (sketches.select("doc_id", "text_key", "shingles").join(classes, "text_key", "left")
            .select("doc_id", F.when(with_words, F.col("class_id")).otherwise(F.col("doc_id")).alias("class_id"),
                    F.coalesce("links", F.lit(0)).alias("n_links")))


def one_per_class(docs: DataFrame, settings: JoinSettings = JoinSettings()) -> DataFrame:
    """One document of every class, with its own columns: that with the least id, or any if none has an id.

    Documents are told apart by id and text, so different texts may share an
    id or lack one.  Of rows equal in both, one is kept.
    """
    no_id = F.lit(0).cast(docs.schema["doc_id"].dataType)
    key = F.struct(F.col("doc_id").isNull().alias("nameless"), F.coalesce("doc_id", no_id).alias("id"),
                   F.xxhash64("text").alias("text_hash"))
    keyed = docs.select(key.alias("doc_id"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))
    kept = near_duplicates(keyed.select("doc_id", "document.text"), settings).where("doc_id = class_id").select("doc_id")
    return keyed.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select("document.*")
