"""Streaming ingestion of survey answers into the feature table, and running wave totals.

The raw export arrives as Parquet files in load order.  A Structured
Streaming query cleans each answer exactly as the batch feature table does,
drops copies with streaming de-duplication on ``response_id`` (state kept
in the checkpoint, so copies are caught across batches and restarts), and
appends to a Parquet sink whose commit log makes the output exactly-once.
Late answers (answered long before they were loaded) need no special
handling: nothing is windowed on answer time, so none is dropped.

Stopping a query and starting it again with the same checkpoint resumes
from the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from effortlens.operators import features as feat
from effortlens.sources.responses import read_responses

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

RAW_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()), T.StructField("score", T.IntegerType()),
    T.StructField("score_label", T.StringType()), T.StructField("responded_at", T.StringType()),
    T.StructField("account_started", T.StringType()), T.StructField("site_id", T.StringType()),
    T.StructField("fe_site_id", T.StringType()), T.StructField("site_name", T.StringType()),
    T.StructField("site_type", T.StringType()), T.StructField("user_type", T.StringType()),
    T.StructField("user_ref", T.StringType()), T.StructField("partner", T.StringType()),
    T.StructField("addon_status", T.StringType()), T.StructField("region", T.StringType()),
    T.StructField("seats", T.LongType()), T.StructField("leads", T.LongType()),
    T.StructField("logins", T.LongType()), T.StructField("page_views_30d", T.LongType()),
    T.StructField("plan_amount", T.DoubleType()), T.StructField("community_pages", T.StringType()),
    T.StructField("content_pages", T.StringType()), T.StructField("loaded_at", T.TimestampNTZType()),
])


def _use_rocksdb(spark: SparkSession) -> None:
    key = "spark.sql.streaming.stateStore.providerClass"
    try:
        current = spark.conf.get(key, None)
    except Exception:
        current = None
    if not current or "HDFSBackedStateStoreProvider" in current:
        try:
            spark.conf.set(key, ROCKSDB)
        except Exception:
            pass
    # A batch then saves what it changed in the state, not whole state files.
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    # Counting rows looks every key up once more before it is written.
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "false")


def answer_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = 1,
                  dedupe_delay: str | None = None) -> DataFrame:
    """The raw answer files as a stream, with copies removed.

    Without ``dedupe_delay`` every ``response_id`` seen stays in state, which
    is exact for any arrival order.  With a delay (the largest disorder of
    ``loaded_at`` in the stream), a watermark bounds the state instead: an id
    is forgotten once answers loaded that much later have arrived.  Answers
    without a score never reach the feature table and take up no state.
    """
    _use_rocksdb(spark)
    reader = spark.readStream.schema(RAW_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    raw = reader.parquet(source_dir).where("score IS NOT NULL")
    if dedupe_delay:
        # Watermarks need an instant; loaded_at is wall-clock time without a zone.
        timed = raw.withColumn("_loaded", F.col("loaded_at").cast("timestamp")).withWatermark("_loaded", dedupe_delay)
        return timed.dropDuplicatesWithinWatermark(["response_id"]).drop("_loaded")
    return raw.dropDuplicates(["response_id"])


def stream_features(answers: DataFrame, waves: list[feat.Wave]) -> DataFrame:
    """Cleaning, wave placement and derivations of the feature table, on a de-duplicated stream."""
    return feat.feature_rows(read_responses(answers), waves).select(feat.FEATURE_COLUMNS)


def run_feature_ingest(spark: SparkSession, source_dir: str, waves: DataFrame, output_dir: str,
                       checkpoint_dir: str, files_per_batch: int | None = 1,
                       dedupe_delay: str | None = None) -> int:
    """Run the ingest until the files present now are processed.

    Returns the number of batches committed in this run.  Restarting with
    the same ``checkpoint_dir`` continues where the previous run stopped.
    """
    wave_list = feat.collect_waves(waves)
    stream = stream_features(answer_stream(spark, source_dir, files_per_batch, dedupe_delay), wave_list)
    writer = stream.writeStream.format("parquet").option("path", output_dir) \
        .option("checkpointLocation", checkpoint_dir).outputMode("append")
    return _run(spark, writer)


def read_feature_output(spark: SparkSession, output_dir: str) -> DataFrame:
    """The committed rows of the ingest sink."""
    return spark.read.parquet(output_dir).select(*feat.FEATURE_COLUMNS)


def run_wave_totals(spark: SparkSession, source_dir: str, waves: DataFrame, output_dir: str,
                    checkpoint_dir: str, files_per_batch: int | None = 1,
                    dedupe_delay: str | None = None) -> int:
    """Maintain per-wave answer counts and score sums from the answer stream.

    Each batch writes a complete snapshot of the totals under its own batch
    number, so a batch replayed after a failure rewrites the same snapshot.
    """
    wave_list = feat.collect_waves(waves)
    stream = stream_features(answer_stream(spark, source_dir, files_per_batch, dedupe_delay), wave_list)
    totals = stream.groupBy("wave", "wave_order").agg(
        F.count(F.lit(1)).alias("responses"), F.sum(F.col("score").cast("long")).alias("score_sum"))

    def write_snapshot(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output_dir.rstrip('/')}/batch={batch_id:012d}")

    writer = totals.writeStream.outputMode("complete").foreachBatch(write_snapshot) \
        .option("checkpointLocation", checkpoint_dir)
    return _run(spark, writer)


def read_wave_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    """The latest snapshot of the per-wave totals, with the mean score."""
    snapshots = spark.read.parquet(output_dir)
    latest = snapshots.agg(F.max("batch")).scalar()
    return snapshots.filter(F.col("batch") == latest).select(
        "wave", F.col("wave_order").cast("int"), F.col("responses").cast("long"),
        (F.col("score_sum") / F.col("responses")).alias("mean_score"))


def _run(spark: SparkSession, writer: DataStreamWriter) -> int:
    """Process everything available now, in as many batches as the source limit gives.

    Every batch hands on all its results, so none without data follows: it
    would read the whole state only to forget old ids, which the next one with data does.
    """
    key = "spark.sql.streaming.noDataMicroBatches.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        query = writer.trigger(availableNow=True).start()
    finally:
        spark.conf.set(key, before)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return len(query.recentProgress)
