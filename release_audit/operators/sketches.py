"""Cheap profiles of very large releases: distinct keys, amount quantiles and heavy hitters.

Each runs as one aggregate with bounded state per task: HyperLogLog++ for
distinct counts, Spark's percentile sketch for quantiles and the frequent-items
summary (bounded to 1/support entries per column) for candidate heavy hitters,
whose exact counts are then taken in a single filtered aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

QUARTILES = (0.25, 0.5, 0.75, 0.99)


def approx_distinct_keys(keyed: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """``dataset, release, estimate``: HyperLogLog++ estimate of distinct snapshot keys."""
    return (keyed.groupBy("dataset", "release")
            .agg(F.approx_count_distinct("snapshot_key", rsd=relative_sd).cast("double").alias("estimate")))


def approx_quantiles(typed: DataFrame, columns: Sequence[str], quantiles: Sequence[float] = QUARTILES,
                     accuracy: int = 10_000, by: Sequence[str] = ("release",)) -> DataFrame:
    """``by..., column_name, q, value``: values whose rank is within n/accuracy of the exact rank."""
    qs = [float(q) for q in quantiles]
    aggs = [F.percentile_approx(F.col(c), qs, accuracy).alias(f"q{i}") for i, c in enumerate(columns)]
    wide = typed.groupBy(*by).agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(q).alias("q"),
                              F.col(f"q{i}")[j].cast("double").alias("value"))
                     for i, c in enumerate(columns) for j, q in enumerate(qs)])
    return wide.select(*by, F.inline(rows))


def frequent_values(typed: DataFrame, columns: Sequence[str], min_share: float = 0.01,
                    support: float = 0.005) -> DataFrame:
    """``column_name, value, estimated_rows`` for non-NULL values held by at least ``min_share`` of rows.

    The frequent-items summary keeps at most 1/support candidates per column and
    never misses a value above ``support``; the candidates' counts are then
    exact, so no value below ``min_share`` is reported.
    """
    if not columns:
        return typed.sparkSession.createDataFrame([], "column_name string, value string, estimated_rows double")
    texts = typed.select(*[F.col(c).cast("string").alias(c) for c in columns])
    total = texts.count()
    found = texts.stat.freqItems(list(columns), support).collect()[0]
    candidates = {c: [v for v in found[f"{c}_freqItems"] if v is not None] for c in columns}
    cells = F.array_compact(F.array(*[
        F.when(F.col(c).isin(*candidates[c]), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
        for c in columns if candidates[c]]))
    if not any(candidates.values()):
        return typed.sparkSession.createDataFrame([], "column_name string, value string, estimated_rows double")
    counts = (texts.select(F.inline(cells)).groupBy("column_name", "value")
              .agg(F.count(F.lit(1)).alias("rows")))
    return (counts.filter(F.col("rows") >= F.lit(min_share * total))
            .select("column_name", "value", F.col("rows").cast("double").alias("estimated_rows")))
