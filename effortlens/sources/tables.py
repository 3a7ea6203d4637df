"""Reading the raw exports and writing result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from effortlens.session import keep_methods_compiled, ship_package

RESPONSES = "effort_responses"
AD_SPEND = "ad_spend_export"
CANCELLATIONS = "site_cancellations"
WAVES = "survey_waves"


def read_table(spark: SparkSession, data_dir: str, name: str, spread_key: str | None = None) -> DataFrame:
    """One Parquet table of an export folder, by name.

    With ``spread_key``, rows are hash-partitioned on that key: use it where a
    grouping or de-duplication on the same key follows, which then needs no
    shuffle of its own.
    """
    ship_package(spark)
    keep_methods_compiled(spark)
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return df.repartition(spread_key) if spread_key else df


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write a table and return it read back, which also cuts the lineage."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_csv(df: DataFrame, path: str) -> str:
    """Write a result table as headed CSV files in ``path``."""
    df.write.mode("overwrite").option("header", True).option("escape", '"').csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a headed CSV result table back with a declared schema."""
    return spark.read.option("header", True).option("escape", '"').schema(schema).csv(path)
