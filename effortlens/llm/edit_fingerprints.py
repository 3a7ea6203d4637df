"""Fingerprints whose likeness follows edit distance.

Every text is read by the same random walk: at each step the walk notes the
character it stands on, and then stays or moves on, as a random function of step and
character says.  After an insertion or deletion two walks soon fall back into
step, so texts a few edits apart leave notes that differ in few places: edit
distance becomes Hamming distance.  A fingerprint keeps the notes of some steps,
the same ones for all texts: all early steps, then one of every stretch that is
a fixed share of the way so far.  Its length thus grows with the logarithm of the text's.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from effortlens.llm.components import connected_components
from effortlens.llm.frames import passing_tables, stored, without
from effortlens.llm.text_arrays import mix

# The random function repeats after so many steps.
PERIOD = 1 << 10
# Every step is noted up to this one; later ones at a rate of one in 1/STRETCH of the way so far.
DENSE = 48
STRETCH = 1 / 48
# Fewer texts than this are walked one by one.
ONE_BY_ONE = 16
SIGNS = np.frombuffer(b"0123456789abcdef", np.uint8)


@lru_cache(maxsize=1)
def characters() -> np.ndarray:
    """For every code point its kind (0 to 3), which steers the walk, and four times its sign (0 to 15)."""
    return (mix(np.arange(0x110000, dtype=np.uint64)) >> np.uint64(50) & np.uint64(63)).astype(np.uint8)


@lru_cache(maxsize=1)
def stays() -> tuple[np.ndarray, np.ndarray]:
    """Steps the walk spends on one character and on four, by kinds and by the step at which it arrives."""
    moves = (mix(np.arange(4 * PERIOD, dtype=np.uint64)) >> np.uint64(40) & np.uint64(1)).astype(bool).reshape(4, PERIOD)
    one, wait = np.zeros((4, PERIOD), np.int64), np.zeros(4, np.int64)
    for step in range(2 * PERIOD - 1, -1, -1):
        wait = np.where(moves[:, step % PERIOD], 1, wait + 1)
        one[:, step % PERIOD] = wait
    kinds, steps = np.arange(256)[:, None], np.arange(PERIOD)[None, :]
    four = np.zeros((256, PERIOD), np.int64)
    for k in range(4):
        four += one[kinds >> 2 * k & 3, (steps + four) % PERIOD]
    return one, four.astype(np.uint8)


@lru_cache(maxsize=1)
def noted_steps() -> np.ndarray:
    """The steps kept in fingerprints, ascending; enough for texts of 10^12 characters."""
    edges = list(range(DENSE))
    while edges[-1] < 1 << 41:
        edges.append(edges[-1] + max(1, int(edges[-1] * STRETCH)))
    edges = np.array(edges, np.int64)
    width = np.diff(edges)
    return edges[:-1] + (mix(np.arange(len(width), dtype=np.uint64)) >> np.uint64(2)).astype(np.int64) % width


@lru_cache(maxsize=1)
def step_weights() -> np.ndarray:
    """How many steps each noted one stands for."""
    return np.diff(noted_steps(), append=noted_steps()[-1] * (1 + STRETCH))


def walk(fours: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The step at which the walk through each text arrives at every fourth character, and at its end.

    Texts are read side by side while there are many, and the longest few one by one.
    """
    table, last = stays()[1], PERIOD - 1
    size = np.diff(offsets)
    order = np.argsort(-size, kind="stable")
    start, step = offsets[:-1][order], np.zeros(len(size), np.int64)
    longer = np.searchsorted(-size[order], -np.arange(size.max(initial=0) + 1), side="left")
    arrivals = np.zeros(len(fours), np.int64)
    for place, active in enumerate(longer[:-1].tolist()):
        if active < ONE_BY_ONE:
            break
        at, now = start[:active] + place, step[:active]
        arrivals[at] = now
        now += table[fours[at], now & last]
    else:
        place = len(longer) - 1
    rows = [row.tobytes() for row in table] if longer[place:place + 1].any() else []
    for i in range(longer[place] if rows else 0):
        now, steps = int(step[i]), []
        for four in fours[start[i] + place:start[i] + size[order[i]]].tobytes():
            steps.append(now)
            now += rows[four][now & last]
        arrivals[start[i] + place:start[i] + size[order[i]]] = steps
        step[i] = now
    ends = np.empty(len(size), np.int64)
    ends[order] = step
    return arrivals, ends


def fingerprints(texts: pa.Array) -> pa.Array:
    """The signs noted by the walk through each whole text; empty for a null or empty one."""
    values = texts.cast(pa.large_string()).fill_null("")
    size = pc.utf8_length(values).to_numpy().astype(np.int64)
    found = characters()[np.frombuffer("".join(values.to_pylist()).encode("utf-32-le"), "<u4")]
    # Every text is filled up to a multiple of four characters.
    offsets = np.append(0, np.cumsum(-(-size // 4)))
    signs = np.zeros(4 * offsets[-1], np.uint8)
    signs[np.arange(len(found)) + np.repeat(4 * offsets[:-1] - np.cumsum(size) + size, size)] = found
    kinds = signs & 3
    arrivals, ends = walk(kinds[0::4] | kinds[1::4] << 2 | kinds[2::4] << 4 | kinds[3::4] << 6, offsets)

    # Which of the four characters the walk is on at each noted step.
    counts = np.searchsorted(noted_steps(), ends)
    text = np.repeat(np.arange(len(size)), counts)
    steps = noted_steps()[np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)]
    owner = np.repeat(np.arange(len(size)), np.diff(offsets))
    place = np.searchsorted(owner << 43 | arrivals, text << 43 | steps, side="right") - 1
    arrival, place = arrivals[place], place * 4
    for _ in range(3):
        after = arrival + stays()[0][kinds[place], arrival & PERIOD - 1]
        moved = after <= steps
        arrival, place = np.where(moved, after, arrival), place + moved
    inside = place - 4 * offsets[text] < size[text]
    notes = SIGNS[signs[place[inside]] >> 2]
    cuts = np.append(0, np.cumsum(np.bincount(text[inside], minlength=len(size)))).astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(size), pa.py_buffer(cuts), pa.py_buffer(notes)).cast(pa.string())


def fingerprint_batch(texts: pa.Array, characters_at_once: int = 1 << 23) -> pa.Array:
    """``fingerprints`` in slices of about so many bytes, at least one text each, which bounds memory."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy()
    part = np.cumsum(lengths) // characters_at_once
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    return pa.chunked_array([fingerprints(texts[a:b]) for a, b in zip(cuts, cuts[1:]) if b > a], pa.string()).combine_chunks()


def likeness(a: str, b: str) -> float:
    """Share of the steps, up to the end of the longer walk, at which both noted the same; 1 for two empty texts."""
    size, longer = min(len(a), len(b)), max(len(a), len(b))
    if not longer:
        return 1.0
    weights = step_weights()
    same = np.frombuffer(a[:size].encode(), np.uint8) == np.frombuffer(b[:size].encode(), np.uint8)
    return float(weights[:size][same].sum() / weights[:longer].sum())


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Add ``fingerprint`` to whole documents; an input column of that name is replaced.

    Null and empty texts have an empty fingerprint, equal texts equal ones.
    """
    kept = without(docs, "fingerprint")
    at = kept.columns.index("text")
    names = [*kept.columns, "fingerprint"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            yield pa.RecordBatch.from_arrays([*rows.columns, fingerprint_batch(rows.column(at))], names=names)

    schema = kept.withColumn("fingerprint", F.lit("")).schema
    return kept.mapInArrow(read, schema)


def band_keys(prints: pd.Series, bands: int, signs: int) -> pd.Series:
    """Hashes of ``bands`` samples of ``signs`` signs each, from each of two ranges of steps.

    A range covers two doublings of the way.  One ends at the last doubling
    that the text fills and one before it, so texts almost equally long share a range.
    """
    per_doubling = int(np.log(2) / np.log(1 + STRETCH))
    out = []
    for signs_noted in prints:
        full = max(0, len(signs_noted) - DENSE) // per_doubling
        keys = []
        for end in {full, max(0, full - 1)}:
            high = DENSE + end * per_doubling
            low = max(0, high - 2 * per_doubling)
            seed = np.uint64(end << 32)
            picks = low + (mix(np.arange(bands * signs, dtype=np.uint64) + seed) % np.uint64(high - low)).astype(np.int64)
            notes = np.frombuffer(signs_noted.ljust(high).encode(), np.uint8)[picks].reshape(bands, signs)
            value = mix(np.arange(bands, dtype=np.uint64) + seed)
            for k in range(signs):
                value = mix(value ^ notes[:, k].astype(np.uint64))
            keys += value.view(np.int64).tolist()
        out.append(keys)
    return pd.Series(out, dtype=object)


def similar_documents(docs: DataFrame, least: float = 0.8, bands: int = 24, signs: int = 6) -> DataFrame:
    """Classes of documents whose fingerprints are at least ``least`` alike, directly or through others.

    Returns ``doc_id`` and ``class_id``, the least id of the class.  Documents
    that agree in all signs of a band meet there.  Each is compared with the
    band's first fingerprint, and those unlike it meet again without it, so no
    band is compared pair by pair and none is cut short.  Equal fingerprints
    travel once.  Null and empty texts are alike; no documents give no rows.
    """
    @F.pandas_udf("array<long>")
    def keys(prints: pd.Series) -> pd.Series:
        return band_keys(prints, bands, signs)

    @F.pandas_udf("double")
    def alike(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([likeness(x, y) for x, y in zip(a, b)], dtype="float64")

    named = stored(fingerprint_documents(docs.select("doc_id", "text")).select("doc_id", "fingerprint"), "fingerprints")
    with passing_tables(docs.sparkSession) as keep:
        waiting = keep(named.select("fingerprint").distinct().select("fingerprint", F.explode(keys("fingerprint")).alias("band")), "bands")
        links = waiting.limit(0).select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b"))
        while not waiting.isEmpty():
            firsts = waiting.groupBy("band").agg(F.min("fingerprint").alias("first"))
            met = keep(waiting.join(firsts, "band").where("fingerprint <> first")
                       .withColumn("likeness", alike("fingerprint", "first")), "band-meetings")
            links = links.union(met.where(F.col("likeness") >= least).select("fingerprint", "first"))
            waiting = met.where(F.col("likeness") < least).select("fingerprint", "band")
        classes = stored(connected_components(links), "fingerprint-classes")
    members = named.join(classes.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "doc_id", F.coalesce("component", "fingerprint").alias("component"))
    least_ids = members.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    return members.join(least_ids, "component").select("doc_id", "class_id")
