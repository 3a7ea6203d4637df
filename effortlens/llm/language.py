"""Language identification by rank-order n-gram profiles.

A language's profile lists its most frequent letter n-grams in order of
frequency.  A document gets a profile of its own, and the language whose
profile has the document's n-grams most nearly in the same places, by the sum
of out-of-place distances, is its language.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from effortlens.llm.frames import bounded_sample
from effortlens.llm.text_arrays import text_slices

UNDETERMINED = "und"
# Three code points of 21 bits fit one 64-bit key.
LONGEST = 3


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def text_ngrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct n-grams of 1 to 3 letters of each text: text number, key, count.

    Words are runs of lower-cased letters with a blank on either side; other
    characters only separate them.
    """
    texts = [data[a:b].tobytes().decode("utf-8", "replace").lower() for a, b in zip(offsets, offsets[1:])]
    points = np.frombuffer((" " + " ".join(texts) + "  ").encode("utf-32-le", "replace"), "<u4")
    owner = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in texts])
    letter = letters()[points]
    # Letters get small numbers, so that text and n-gram fit one 64-bit key and one plain sort counts them.
    used = np.zeros(0x110000, bool)
    used[points] = letter
    used[32] = True
    alphabet = np.flatnonzero(used)
    numbers = np.zeros(0x110000, np.int64)
    numbers[alphabet] = np.arange(len(alphabet))
    blank = numbers[32]
    points = np.where(letter, numbers[points], blank)
    bits = int(len(alphabet)).bit_length()
    if LONGEST * bits + len(texts).bit_length() > 63:  # scripts with very many letters: take fewer texts at once
        half = len(texts) // 2
        low, high = text_ngrams(data[:offsets[half]], offsets[:half + 1]), text_ngrams(
            data[offsets[half]:], offsets[half:] - offsets[half])
        return tuple(np.concatenate(p) for p in ((low[0], high[0] + half), (low[1], high[1]), (low[2], high[2])))
    out = []
    size = len(owner)
    for n in range(1, LONGEST + 1):
        # Place i starts an n-gram of the text whose letters or leading blank lie there.
        key, some, inner = owner.copy(), np.zeros(size, bool), np.ones(size, bool)
        for k in range(n):
            key = key << bits | points[k:k + size]
            some |= letter[k:k + size]
            if 0 < k < n - 1:
                inner &= letter[k:k + size]
        key, count = np.unique(key[some & inner], return_counts=True)
        packed = np.zeros(len(key), np.int64)
        for k in range(n - 1, -1, -1):
            packed = packed << 21 | alphabet[key >> bits * k & (1 << bits) - 1]
        out.append((key >> bits * n, packed, count))
    return tuple(np.concatenate(parts) for parts in zip(*out))


def language_profiles(docs: DataFrame, size: int = 400, max_documents: int = 40_000) -> dict[str, np.ndarray]:
    """The ``size`` most frequent n-grams per value of ``lang``, most frequent first.

    Rows without text or language teach nothing.  Profiles are learned from
    whole texts of about ``max_documents`` documents at most, chosen by id.
    """
    sample = bounded_sample(docs.where("text is not null and lang is not null").select("doc_id", "text", "lang"),
                            "doc_id", max_documents).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            langs, names = pd.factorize(rows.column(0).to_pandas())
            for first, data, offsets in text_slices(rows.column(1)):
                text, key, n = text_ngrams(data, offsets)
                table = pd.DataFrame({"lang": langs[first + text], "key": key, "n": n})
                table = table.groupby(["lang", "key"], as_index=False)["n"].sum()
                yield pa.RecordBatch.from_arrays([pa.array(names[table["lang"]], pa.string()), pa.array(table["key"]),
                                                  pa.array(table["n"])], names=["lang", "key", "n"])

    counts = sample.mapInArrow(count, "lang string, key long, n long").groupBy("lang", "key").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "key"))
    top = counts.withColumn("rank", rank).where(F.col("rank") <= size).toPandas().sort_values(["lang", "rank"])
    return {lang: group["key"].to_numpy() for lang, group in top.groupby("lang")}


def identify_languages(docs: DataFrame, profiles: dict[str, np.ndarray], size: int = 400) -> DataFrame:
    """Per document ``doc_id``, ``lang_pred`` and ``score`` (0 to 1, higher: closer to the profile).

    Every n-gram of the document's own top ``size`` adds the distance between
    its places in both profiles, or ``size`` if the language's profile lacks
    it.  The score is 1 minus the distance over its largest possible value.
    Ties go to the language first in alphabetical order.  Null texts, texts
    without letters, and all texts if there are no profiles, are ``und`` with
    score 0.  Other input columns are ignored.
    """
    names = sorted(profiles)
    keys = np.unique(np.concatenate([profiles[n] for n in names])) if names else np.zeros(0, np.int64)
    places = np.full((len(names), len(keys) + 1), -1)
    for i, name in enumerate(names):
        places[i, np.searchsorted(keys, profiles[name])] = np.arange(len(profiles[name]))

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            best, score = np.full(len(rows), -1), np.zeros(len(rows))
            for first, data, offsets in text_slices(rows.column(1)) if names else ():
                text, key, count = text_ngrams(data, offsets)
                order = np.lexsort((key, -count, text))
                text, key = text[order], key[order]
                rank = np.arange(len(text)) - np.searchsorted(text, text)
                text, key, rank = text[rank < size], key[rank < size], rank[rank < size]
                column = np.searchsorted(keys, key)
                column[keys[np.minimum(column, len(keys) - 1)] != key] = len(keys)
                there = places[:, column]
                away = np.where(there < 0, size, np.abs(there - rank))
                found, starts, sizes = np.unique(text, return_index=True, return_counts=True)
                if not len(found):
                    continue
                total = np.add.reduceat(away, starts, axis=1)
                best[first + found] = total.argmin(axis=0)
                score[first + found] = 1 - total.min(axis=0) / (sizes * size)
            lang = pa.array([names[b] if b >= 0 else UNDETERMINED for b in best], pa.string())
            yield pa.RecordBatch.from_arrays([rows.column(0), lang, pa.array(score)],
                                             names=["doc_id", "lang_pred", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(identify, f"doc_id {id_type}, lang_pred string, score double")
