"""Quality classifier: logistic regression on hashed word n-grams.

Weights are learned by follow-the-regularised-leader updates, one document at
a time, in parallel on equal shares of a bounded sample; the shares' weights
are averaged.  A score is one sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from effortlens.llm.frames import bounded_sample
from effortlens.llm.text_arrays import BASE, TOKEN_CLASSES, mix, runs, text_slices


# A word that follows itself is one feature, whatever the word.
REPEATED = np.uint64(1)
# Weights are added up as whole multiples of 1 / SCALE.
SCALE = 1 << 24


@dataclass(frozen=True)
class FitSettings:
    """``alpha`` and ``beta`` set the per-weight learning rates, ``l1`` and ``l2`` the penalties."""
    bits: int = 18
    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.02
    l2: float = 0.1
    passes: int = 3
    max_documents: int = 20_000
    shares: int = 8


def features(data: np.ndarray, offsets: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct hashed words and word pairs: text number, index, value.

    Runs of letters and runs of punctuation are words of their own.  Values
    are square roots of counts, scaled to length 1 per text.  Index 0 is a
    constant of value 1, the only feature of an empty text.
    """
    hashes, counts = runs(data, offsets, TOKEN_CLASSES)
    text = np.repeat(np.arange(len(counts)), counts)
    pairs = text[1:] == text[:-1]
    follow = np.where(hashes[1:] == hashes[:-1], REPEATED, mix(hashes[:-1] * BASE + hashes[1:]))[pairs]
    slots = np.uint64((1 << bits) - 1)
    index = (np.concatenate([hashes, follow]) % slots).astype(np.int64) + 1
    keys, n = np.unique(np.concatenate([text, text[1:][pairs]]) << 32 | index, return_counts=True)
    text, index, value = keys >> 32, keys & 0xFFFFFFFF, np.sqrt(n)
    value /= np.sqrt(np.bincount(text, n, len(counts)))[text]
    every = np.arange(len(counts))
    text = np.concatenate([every, text])
    order = np.argsort(text, kind="stable")
    return (text[order], np.concatenate([np.zeros_like(every), index])[order],
            np.concatenate([np.ones(len(every)), value])[order])


def follow_the_leader(examples: list[tuple[np.ndarray, np.ndarray, float]], settings: FitSettings) -> np.ndarray:
    """Weights after ``passes`` over examples of (indices, values, label)."""
    z, n = np.zeros(1 << settings.bits), np.zeros(1 << settings.bits)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z) * settings.l1 - z
        return np.where(np.abs(z) <= settings.l1, 0.0,
                        shrunk / ((settings.beta + np.sqrt(n)) / settings.alpha + settings.l2))

    for _ in range(settings.passes):
        for index, value, label in examples:
            w = weights(z[index], n[index])
            gradient = (1 / (1 + np.exp(-np.clip(w @ value, -35, 35))) - label) * value
            grown = n[index] + gradient ** 2
            z[index] += gradient - (np.sqrt(grown) - np.sqrt(n[index])) / settings.alpha * w
            n[index] = grown
    return weights(z, n)


def fit_quality(docs: DataFrame, labels: DataFrame, settings: FitSettings = FitSettings()) -> np.ndarray:
    """Learn weights from documents with a label (``doc_id``, ``quality`` 0 or 1).

    About ``max_documents`` labels at most are used, chosen by id; that bounds
    the list of labels sent to the tasks that read texts.  Null labels are
    left out; without any label all weights are 0.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    sample = bounded_sample(known, "doc_id", settings.max_documents)
    examples = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
                .repartition(settings.shares, "doc_id").sortWithinPartitions(F.xxhash64("doc_id"), "text")
                .select("text", F.col("quality").cast("double").alias("quality")))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = []
        for rows in batches:
            label = rows.column(1).to_numpy(zero_copy_only=False)
            for first, data, offsets in text_slices(rows.column(0)):
                text, index, value = features(data, offsets, settings.bits)
                cuts = np.searchsorted(text, np.arange(len(offsets)))
                seen += [(index[a:b], value[a:b], label[first + i]) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
        if seen:
            weights = follow_the_leader(seen, settings)
            used = np.flatnonzero(weights)
            total = np.rint(weights[used] * len(seen) * SCALE).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1)), pa.array(np.append(total, len(seen)))],
                                             names=["index", "total"])

    # One row per weight reaches the driver, however many shares there are; whole numbers add up the same in any order.
    sums = examples.mapInArrow(fit, "index long, total long").groupBy("index").agg(F.sum("total").alias("total")).toPandas()
    weights, learned = np.zeros(1 << settings.bits), sums["index"] >= 0
    if len(sums):
        seen = sums.loc[~learned, "total"].iloc[0]
        weights[sums.loc[learned, "index"]] = sums.loc[learned, "total"] / SCALE / seen
    return weights.astype(np.float32)


def text_scores(texts: pa.Array, weights: np.ndarray, bits: int) -> np.ndarray:
    total = np.zeros(len(texts))
    for first, data, offsets in text_slices(texts):
        text, index, value = features(data, offsets, bits)
        total[first:first + len(offsets) - 1] = np.bincount(text, weights[index] * value, len(offsets) - 1)
    return 1 / (1 + np.exp(-np.clip(total, -35, 35)))


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Per document ``doc_id`` and ``score``, the probability that its quality label is 1.

    Whole texts are scored.  A null or empty text scores by the constant
    alone.  Other input columns are ignored.
    """
    bits = int(len(weights)).bit_length() - 1
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            scores = text_scores(rows.column(1), shared.value, bits)
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(scores)], names=["doc_id", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {id_type}, score double")


def accepted_documents(docs: DataFrame, weights: np.ndarray, least: float = 0.5) -> DataFrame:
    """Documents that score at least ``least``, with their own columns, scored as they stream by."""
    bits = int(len(weights)).bit_length() - 1
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            yield rows.filter(pa.array(text_scores(rows.column(rows.schema.names.index("text")), shared.value, bits) >= least))

    return docs.mapInArrow(keep, docs.schema)
