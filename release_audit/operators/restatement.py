"""Why totals per group differ between two releases: records added, dropped, restated, or not to be tracked."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

PARTS = ("previous", "added", "dropped", "restated", "untrackable", "current")
MONEY = "decimal(28,2)"


def restated_totals(rows: DataFrame, previous: str | None, current: str, group: str, amounts: Sequence[str], records: str = "records") -> DataFrame:
    """``group, measure`` and the totals of ``PARTS``, for the number of records and for each amount.

    ``rows`` has ``release, snapshot_key``, the group and the amounts of both releases. Previous plus
    added, dropped, restated and untrackable is current, to the cent: amounts are rounded to cents,
    halves away from zero, before they are summed, and NULL counts as 0. A record counts in the group
    that its own release gives it, so one that moves restates two groups.
    """
    measures = {records: F.lit(1).cast(MONEY), **{a: F.coalesce(F.col(a).cast(MONEY), F.lit(0).cast(MONEY)) for a in amounts}}
    within = {"p": F.col("release") == F.lit(previous), "c": F.col("release") == F.lit(current)}
    # First one row per key and group, so that a key shared by many records is small before rows of a key meet.
    sums = rows.groupBy("snapshot_key", group).agg(
        *[F.count_if(test).alias(side) for side, test in within.items()],
        *[F.coalesce(F.sum(F.when(test, value)), F.lit(0)).alias(f"{side}{k}") for side, test in within.items() for k, value in enumerate(measures.values())])
    key = Window.partitionBy("snapshot_key")
    sums = sums.withColumns({"in_p": F.sum("p").over(key), "in_c": F.sum("c").over(key)})
    once_p, once_c = F.col("in_p") == 1, F.col("in_c") == 1

    def parts(k: int) -> list:
        p, c = F.col(f"p{k}"), F.col(f"c{k}")
        shared = F.when(F.col("in_c") > 1, c).otherwise(0) - F.when(F.col("in_p") > 1, p).otherwise(0)
        return [p, F.when(once_c & ~once_p, c), F.when(once_p & ~once_c, -p), F.when(once_p & once_c, c - p), shared, c]

    totals = sums.groupBy(group).agg(*[F.coalesce(F.sum(x), F.lit(0)).cast(MONEY).alias(f"{name}{k}")
                                       for k in range(len(measures)) for name, x in zip(PARTS, parts(k))])
    return totals.select(group, F.inline(F.array(*[
        F.struct(F.lit(measure).alias("measure"), *[F.col(f"{name}{k}").alias(name) for name in PARTS]) for k, measure in enumerate(measures)])))
