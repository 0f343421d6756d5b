"""Routing of rows to the clean and quarantine tables, split counts and the quality gate.

Error outranks warning; info never affects a row. ``clean`` is every row
without an error, flagged rows included; ``flagged`` excludes quarantined rows.
Personal columns never reach either table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from release_audit.contract import Contract


def clean_rows(status: DataFrame, contract: Contract) -> DataFrame:
    """Rows without errors: row_id, public typed columns, key, ``flagged`` and ``warning_rules``."""
    return (status.filter(~F.col("has_error"))
            .select("row_id", *contract.public_columns, "snapshot_key", "key_count",
                    F.col("has_warning").alias("flagged"), "warning_rules"))


def quarantine_rows(status: DataFrame, contract: Contract) -> DataFrame:
    """Rows with an error: the failed rule ids, row_id, public typed columns and key."""
    return (status.filter(F.col("has_error"))
            .select("error_rules", "warning_rules", "row_id", *contract.public_columns,
                    "snapshot_key", "key_count"))


def split_counts(status: DataFrame, dataset: str) -> DataFrame:
    """One row: rows, quarantined, flagged, clean. A global aggregate, so an empty release gives zeros."""
    counts = status.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("has_error")).alias("quarantined"),
        F.count_if(F.col("has_warning") & ~F.col("has_error")).alias("flagged"))
    return counts.select(
        F.lit(dataset).alias("dataset"),
        F.col("rows").cast("bigint").alias("rows"),
        F.col("quarantined").cast("bigint").alias("quarantined"),
        F.col("flagged").cast("bigint").alias("flagged"),
        (F.col("rows") - F.col("quarantined")).cast("bigint").alias("clean"))


def quality_gate(counts: DataFrame, max_quarantine_rate: float | None = None,
                 max_flagged_rate: float | None = None) -> DataFrame:
    """``dataset, metric, rate, limit, breached`` per given limit; a breach is a rate strictly above it."""
    checks = []
    if max_quarantine_rate is not None:
        checks.append(("quarantine_rate", "quarantined", float(max_quarantine_rate)))
    if max_flagged_rate is not None:
        checks.append(("flagged_rate", "flagged", float(max_flagged_rate)))
    if not checks:
        return counts.sparkSession.createDataFrame(
            [], "dataset string, metric string, rate double, limit double, breached boolean")
    rows = []
    for metric, column, limit in checks:
        rate = F.coalesce(F.try_divide(F.col(column).cast("double"), F.col("rows").cast("double")),
                          F.lit(0.0))
        rows.append(F.struct(F.lit(metric).alias("metric"), rate.alias("rate"),
                             F.lit(limit).alias("limit"), (rate > F.lit(limit)).alias("breached")))
    return counts.select("dataset", F.inline(F.array(*rows)))


def routing_reason_counts(status: DataFrame, keep: Sequence[str] = ("dataset",)) -> DataFrame:
    """Rows per (route, exact rule combination) for quarantined and flagged rows."""
    routed = status.select(
        *keep,
        F.when(F.col("has_error"), F.lit("quarantine"))
         .when(F.col("has_warning"), F.lit("flagged")).alias("route"),
        F.when(F.col("has_error"), F.col("error_rules"))
         .when(F.col("has_warning"), F.col("warning_rules")).alias("rules"))
    return (routed.filter(F.col("route").isNotNull())
            .groupBy(*keep, "route", "rules").agg(F.count(F.lit(1)).cast("bigint").alias("rows")))
