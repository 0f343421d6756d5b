"""Files delivered out of order: landing after a later release of their dataset had started.

A release starts at the earliest arrival of its files. A file is out of order
when a release with a later label started strictly before the file arrived.
The start of every release that matters to a file comes from files that arrived
before it, so the answer for a file is fixed when it lands: the stream form
decides each landed file against everything landed so far and gives the same
rows as the batch form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from release_audit.streaming.landing import (MANIFEST_SCHEMA, first_per_key, read_batches, run_landing_stream,
                                             write_batch)

OUT_OF_ORDER_SCHEMA = ("file_id bigint, dataset string, release string, received_at timestamp_ntz, "
                       "later_release string, hours_after double")


def release_starts(files: DataFrame) -> DataFrame:
    """One row per (dataset, release): the earliest arrival of its files. Bounded by the release count."""
    return files.groupBy("dataset", "release").agg(F.min("received_at").alias("started_at"))


def out_of_order_files(files: DataFrame, candidates: DataFrame | None = None) -> DataFrame:
    """Out-of-order files among ``candidates`` (default: all of ``files``), judged against ``files``."""
    starts = release_starts(files).select("dataset", F.col("release").alias("later_release"), "started_at")
    target = files if candidates is None else candidates
    joined = target.select("file_id", "dataset", "release", "received_at").join(
        F.broadcast(starts), "dataset")
    later = joined.filter((F.col("later_release") > F.col("release")) & (F.col("started_at") < F.col("received_at")))
    latest = later.groupBy("file_id", "dataset", "release", "received_at").agg(
        F.max(F.struct("later_release", "started_at")).alias("latest"))
    # A difference of wall-clock times, independent of the session time zone.
    hours = F.expr("timestampdiff(MICROSECOND, latest.started_at, received_at)") / F.lit(3_600_000_000.0)
    return latest.select("file_id", "dataset", "release", "received_at",
                         F.col("latest.later_release").alias("later_release"), hours.alias("hours_after"))


def run_arrivals_stream(spark: SparkSession, landing_dir: str, state_dir: str, checkpoint_dir: str) -> None:
    landed_dir = f"{state_dir}/landed"
    found_dir = f"{state_dir}/out_of_order"

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, landed_dir, batch_id)
        landed = first_per_key(read_batches(spark, landed_dir, MANIFEST_SCHEMA + ", batch_id bigint"),
                               "file_id").drop("batch_id")
        write_batch(out_of_order_files(landed, batch), found_dir, batch_id)

    run_landing_stream(spark, landing_dir, checkpoint_dir, handle)


def stream_result(spark: SparkSession, state_dir: str) -> DataFrame:
    rows = read_batches(spark, f"{state_dir}/out_of_order", OUT_OF_ORDER_SCHEMA + ", batch_id bigint")
    return first_per_key(rows, "file_id").drop("batch_id")


# The same result as one DuckDB or Spark SQL statement over the manifest table.
OUT_OF_ORDER_FILES_SQL = """
WITH starts AS (
  SELECT dataset, release AS later_release, MIN(received_at) AS started_at
  FROM release_files GROUP BY dataset, release),
later AS (
  SELECT f.file_id, f.dataset, f.release, f.received_at, s.later_release, s.started_at,
         ROW_NUMBER() OVER (PARTITION BY f.file_id ORDER BY s.later_release DESC) AS pick
  FROM release_files f JOIN starts s
    ON s.dataset = f.dataset AND s.later_release > f.release AND s.started_at < f.received_at)
SELECT file_id, dataset, release, received_at, later_release,
       CAST(date_diff('microsecond', started_at, received_at) AS DOUBLE) / 3600000000.0 AS hours_after
FROM later WHERE pick = 1
"""
