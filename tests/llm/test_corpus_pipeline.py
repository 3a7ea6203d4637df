"""The whole pipeline on a small made-up corpus."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from effortlens.llm.packing import SequencePacker, bounded_parts
from effortlens.session import apply_settings

WORDS = ("the of and to in a is that for it as was with be by on not he this are or his from at which but have an had "
         "they you were their one all we can her has there been if more when will would who so no river house letter "
         "garden winter market teacher bridge window music doctor village story morning").split()


def text(seed):
    rng = random.Random(seed)
    return " ".join(" ".join(rng.choices(WORDS, k=12)).capitalize() + "." for _ in range(12))


def test_good_documents_are_packed_and_copies_and_bad_ones_go(spark, tmp_path):
    good = [(i, text(i), "en", "ab"[i % 2]) for i in range(40)]
    copies = [(100, text(0), "en", "a"), (101, text(1) + " Winter.", "en", "b")]
    bad = [(200, None, "en", "a"), (201, "", "en", "b"), (202, "buy now " * 200, "en", "a")]
    schema = "doc_id long, text string, lang string, source string"
    spark.createDataFrame(good + copies + bad, schema).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1) for i in range(30)] + [(202, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    packed = {r["doc_id"] for r in pieces}
    assert packed and packed <= set(range(40))
    filled = {}
    for r in pieces:
        filled.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in filled.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= 1024


def test_python_gets_long_texts_in_small_batches(spark):
    def sizes(batches):
        for rows in batches:
            yield pa.RecordBatch.from_arrays([pa.array([rows.nbytes])], ["bytes"])

    apply_settings(spark)
    texts = spark.range(0, 5000, 1, 1).select(F.repeat(F.lit("x"), F.lit(4000)).alias("text"))
    assert texts.mapInArrow(sizes, "bytes long").agg(F.max("bytes")).first()[0] < 5 << 20


def test_packed_pieces_leave_python_in_small_batches():
    packer = SequencePacker(1024, 1.0, 0.0, 512)
    placed = list(packer.add("long", np.arange(5_000_000, dtype="<u4"))) + list(packer.finish())
    parts = list(bounded_parts(iter(placed)))
    assert [piece for part in parts for piece in part] == placed
    assert max(sum(len(ids) for _, _, ids, _, _ in part) for part in parts) < (1 << 18) + 1024
