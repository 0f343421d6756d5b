"""Drift between two releases: null rates per column and the publishing format side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from release_audit.contract import Contract


def null_rate_drift_between(typed: DataFrame, contract: Contract, previous: str, current: str,
                            threshold: float = 0.01) -> DataFrame:
    """Null-rate drift over a frame holding both releases (``release`` column), in one aggregate.

    Each share is the average of a NULL test over that release's rows only, so it is
    NULL when the release has no rows.
    """
    cols = contract.public_columns
    side = lambda label, c: F.avg(F.when(F.col("release") == label, F.col(c).isNull().cast("double")))
    rates = typed.agg(*[agg for i, c in enumerate(cols)
                        for agg in (side(previous, c).alias(f"p{i}"), side(current, c).alias(f"c{i}"))])
    rows = []
    for i, c in enumerate(cols):
        change = F.col(f"c{i}") - F.col(f"p{i}")
        rows.append(F.struct(F.lit(contract.dataset).alias("dataset"), F.lit(c).alias("column_name"),
                             F.col(f"p{i}").alias("null_previous"), F.col(f"c{i}").alias("null_current"),
                             change.alias("change"),
                             F.coalesce(F.abs(change) > F.lit(float(threshold)), F.lit(False)).alias("shifted")))
    return rates.select(F.inline(F.array(*rows)))


def format_drift(findings: DataFrame, previous: str, current: str) -> DataFrame:
    """Sets one dataset's per-release findings side by side.

    ``findings`` has ``dataset, release, section, column_name, kind, value`` for
    both releases (header styles, schema findings, repairs, parse failures). A
    finding absent from a release counts 0 there; rows that are 0 on both sides
    are dropped.
    """
    keys = ["dataset", "section", "column_name", "kind"]

    def side(label: str, name: str) -> DataFrame:
        return (findings.filter(F.col("release") == label)
                .groupBy(*keys).agg(F.sum("value").alias(name)))

    p = side(previous, "previous").alias("p")
    c = side(current, "current").alias("c")
    cond = [F.col(f"p.{k}").eqNullSafe(F.col(f"c.{k}")) for k in keys]
    joined = p.join(c, cond, "full_outer")
    out = joined.select(*[F.coalesce(F.col(f"p.{k}"), F.col(f"c.{k}")).alias(k) for k in keys],
                        F.coalesce(F.col("previous"), F.lit(0)).cast("bigint").alias("previous"),
                        F.coalesce(F.col("current"), F.lit(0)).cast("bigint").alias("current"))
    return out.filter((F.col("previous") != 0) | (F.col("current") != 0))
