"""Small DataFrame helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from effortlens.session import work_dir

WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write an intermediate table to the shared work folder and read it back.

    Later steps read columns of the written files instead of recomputing the
    plan, and a lost executor costs a re-read.
    """
    path = path or work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Gives a function like ``stored`` whose tables are removed at the end of the block.

    Whatever reads them must have been written by then.
    """
    paths = []

    def keep(df: DataFrame, name: str) -> DataFrame:
        paths.append(work_dir(spark, name))
        return stored(df, name, paths[-1])

    yield keep
    for path in paths:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def read_columns(spark: SparkSession, path: str, *columns: str) -> DataFrame:
    return spark.read.parquet(path).select(*columns)


def without(df: DataFrame, *names: str) -> DataFrame:
    """Drop input columns whose names an operator is about to add, whatever their case."""
    taken = {n.lower() for n in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])


def held_out(doc_id: str = "doc_id") -> Column:
    """The quarter of documents kept out of training: crc32 of the id as text, modulo 4, is 2."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def word_count(text: str = "text") -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """About ``max_rows`` rows at most, chosen by a hash of the key; all rows of a smaller table.

    The choice depends on the key alone, so reruns and retried tasks agree.
    """
    total = df.count()
    if total <= max_rows:
        return df
    slots = 1 << 40
    return df.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(slots)) < int(slots * max_rows / total))
