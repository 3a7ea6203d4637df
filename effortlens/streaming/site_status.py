"""One current row per site, kept from the answer stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from effortlens.operators import features as feat
from effortlens.streaming.ingest import _run, answer_stream, stream_features


def run_site_status(spark: SparkSession, source_dir: str, waves: DataFrame, output_dir: str, checkpoint_dir: str,
                    files_per_batch: int | None = 1, dedupe_delay: str | None = None) -> int:
    """Update the answer count, mean score and latest answer of every site that a batch touches.

    The state of a site is four numbers and its latest answer by answer time,
    so late answers count without replacing newer ones.  A batch writes the new
    rows of its sites under its own number; repeated after a failure, it
    writes the same rows again.  A later run continues from ``checkpoint_dir``.
    """
    rows = stream_features(answer_stream(spark, source_dir, files_per_batch, dedupe_delay), feat.collect_waves(waves))
    sites = rows.where("site_id is not null").groupBy("site_id").agg(
        F.count("*").alias("responses"), F.sum(F.col("score").cast("long")).alias("score_sum"),
        F.max(F.struct("responded_at", "response_id", "score")).alias("latest"))

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output_dir.rstrip('/')}/batch={batch_id:012d}")

    return _run(spark, sites.writeStream.outputMode("update").foreachBatch(write_changes).option("checkpointLocation", checkpoint_dir))


def read_site_status(spark: SparkSession, output_dir: str) -> DataFrame:
    """The current row of every site: the one of the last batch that touched it."""
    newest = F.max_by(F.struct("responses", "score_sum", "latest"), "batch").alias("now")
    return spark.read.parquet(output_dir).groupBy("site_id").agg(newest).select(
        "site_id", F.col("now.responses").alias("responses"), (F.col("now.score_sum") / F.col("now.responses")).alias("mean_score"),
        F.col("now.latest.response_id").alias("last_response_id"), F.col("now.latest.responded_at").alias("last_responded_at"),
        F.col("now.latest.score").alias("last_score"))
