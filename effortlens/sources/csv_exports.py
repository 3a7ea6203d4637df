"""Reading the exports as CSV files, the form in which the survey and ad tools deliver them.

Columns are found by their headings in each file, so files may order them
differently and may carry title lines above the headings.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from effortlens.session import keep_methods_compiled, ship_package, work_dir
from effortlens.sources.ad_spend import ad_spend_load
from effortlens.sources.responses import RAW_TYPES, read_responses
from effortlens.sources.tables import write_parquet

# Headings of the monthly ad report and the columns they become.
AD_HEADINGS = {
    "Account name": "site_name",
    "Month": "month",
    "Cost": "cost",
    "Clicks": "clicks",
    "Impr.": "impressions",
    "CTR": "ctr",
    "Avg. CPC": "cpc",
    "Conversions": "conversions",
    "Cost / conv.": "cost_per_conversion",
    "Conv. rate": "conversion_rate",
    "Search impr. share": "impression_share",
    "Search lost IS (budget)": "lost_share",
}


def record_width(spark: SparkSession, path: str, headings: Sequence[str], most: int) -> int:
    """Number of columns up to which records are read: those of the widest heading line, but ``most`` at most.

    Records with fewer columns than asked for take several times as long to read.
    Where a file's headings don't stand in one line, ``most`` columns are read.
    """
    holds_all = reduce(and_, [F.contains("value", F.lit(h)) for h in headings])
    widths = (spark.read.option("recursiveFileLookup", True).text(path).groupBy(F.col("_metadata.file_path").alias("file"))
              .agg(F.max(F.when(holds_all, F.regexp_count("value", F.lit(",")) + 1)).alias("width")))
    unknown, widest = widths.agg(F.count_if(F.col("width").isNull()), F.max("width")).first()
    return most if unknown or widest is None else min(most, widest)


def read_headed_files(spark: SparkSession, path: str, headings: Sequence[str], width: int = 100) -> DataFrame:
    """The records below the headings of every CSV file in ``path``, as text columns named by heading.

    Quoted values may hold commas, doubled quotes and line breaks and come
    back unchanged; an empty unquoted value is null.  Lines above the
    headings are skipped, and other columns ignored.  A file without all
    headings among its first ``width`` columns raises ``ValueError``.  One
    task reads a whole file, as line breaks inside values forbid cutting it.
    """
    cells = [f"c{i}" for i in range(record_width(spark, path, headings, width))]
    # A marker that no text holds stands for null, so that quoted empty text stays empty.
    files = (spark.read.schema(", ".join(f"{c} string" for c in cells))
             .options(multiLine=True, quote='"', escape='"', nullValue="\0null", recursiveFileLookup=True).csv(path))
    # Within a file the numbers rise from record to record.
    records = write_parquet(
        files.select(F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("line"),
                     *cells), work_dir(spark, "csv-records"))
    # Most records fail at the first heading.
    is_heading = reduce(and_, [F.coalesce(F.array_contains(F.array(*cells), h), F.lit(False)) for h in headings])
    heads = write_parquet(records.groupBy("file").agg(
        F.min(F.when(is_heading, F.struct("line", F.array(*cells).alias("cells")))).alias("head")), work_dir(spark, "csv-headings"))
    unreadable = heads.where("head is null").first()
    if unreadable:
        raise ValueError(f"{unreadable['file']} lacks one of the headings {list(headings)}")
    # Places are looked up once a file: typing a value may refer to it dozens of times.
    places = heads.select("file", F.col("head.line").alias("head_line"), *[
        (F.array_position("head.cells", h) - 1).cast("int").alias(f"p{i}") for i, h in enumerate(headings)])
    below = records.join(places, "file").where("line > head_line")
    return below.select(*[F.get(F.array(*cells), F.col(f"p{i}")).alias(h) for i, h in enumerate(headings)])


def typed(name: str, type_name: str) -> Column:
    """A text column read as ``type_name``; blank is null, and text of another kind raises an error."""
    text = F.when(F.btrim(F.col(name)) != "", F.col(name))
    value = text.try_cast(type_name)
    wrong = F.raise_error(F.concat(F.lit(f"column {name} holds no {type_name}: "), text))
    return F.when(text.isNotNull() & value.isNull(), wrong.cast(type_name)).otherwise(value)


def read_response_csv(spark: SparkSession, path: str) -> DataFrame:
    """The typed answer table from CSV files headed by the export's column names."""
    ship_package(spark)
    keep_methods_compiled(spark)
    text = read_headed_files(spark, path, list(RAW_TYPES))
    raw = text.select(*[F.col(n) if t == "string" else typed(n, t).alias(n) for n, t in RAW_TYPES.items()])
    return write_parquet(read_responses(raw), work_dir(spark, "responses"))


def read_ad_csv(spark: SparkSession, path: str) -> DataFrame:
    """The typed ad-spend table from monthly reports with the ad tool's own headings and title lines."""
    ship_package(spark)
    keep_methods_compiled(spark)
    text = read_headed_files(spark, path, list(AD_HEADINGS))
    raw = text.select(*[F.col(f"`{heading}`").alias(name) for heading, name in AD_HEADINGS.items()])
    return write_parquet(ad_spend_load(raw), work_dir(spark, "ad-spend"))
