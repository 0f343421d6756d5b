"""How two releases would match if one column joined or left the record key.

A key is tried without a scan of its own. To leave a column out, the distinct keys are grouped
once more by the other columns. To add one, only records that share their key are grouped again;
a pair that matches now goes on matching if the column has the same value on both sides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from release_audit.operators.compare import MATCH_CLASSES, records_per_class
from release_audit.operators.history import fold_releases
from release_audit.operators.identity import with_snapshot_key
from release_audit.operators.values import value_counts


def _without(keys: DataFrame, key: Sequence[str]) -> DataFrame:
    """Match classes for the key without each of its columns; ``keys`` has the key columns and the records ``p`` and ``c`` of both releases."""
    left_out = F.coalesce(*[F.when(F.grouping(k) == 1, F.lit(k)) for k in key]).alias("column_name")
    rest = [[k for k in key if k != out] for out in key]
    groups = keys.groupingSets([[F.col(k) for k in r] for r in rest], *[F.col(k) for k in key]).agg(left_out, F.sum("p").alias("p"), F.sum("c").alias("c"))
    return groups.groupBy("column_name").agg(*records_per_class(F.col("p"), F.col("c")))


def _with(rows: DataFrame, labels: Sequence, columns: Sequence[str]) -> DataFrame:
    """Match classes for the key with each of ``columns`` added; ``rows`` has ``release, snapshot_key`` and the columns."""
    folded = fold_releases(rows, ["snapshot_key"], "release", labels, columns)
    p, c = F.col("counts")[0], F.col("counts")[1]
    single = folded.filter((p <= 1) & (c <= 1)).select(p.alias("p"), c.alias("c"), "states")
    same = [F.col("states")[0][x].eqNullSafe(F.col("states")[1][x]) for x in columns]
    sides = single.agg(
        F.count_if(F.col("p") == 1).alias("in_p"), F.count_if(F.col("c") == 1).alias("in_c"),
        *[F.count_if((F.col("p") == 1) & (F.col("c") == 1) & s).alias(f"m{k}") for k, s in enumerate(same)])
    none = F.lit(0).cast("bigint")
    single = sides.select(F.inline(F.array(*[
        F.struct(F.lit(x).alias("column_name"), *[v.alias(name) for name, v in zip(
            MATCH_CLASSES, (F.col(f"m{k}"), F.col("in_p") - F.col(f"m{k}"), F.col("in_c") - F.col(f"m{k}"), none, none))])
        for k, x in enumerate(columns)])))
    shared = rows.join(folded.filter((p > 1) | (c > 1)).select("snapshot_key"), "snapshot_key")
    counts = value_counts(shared, columns, {"p": F.col("release") == F.lit(labels[0]), "c": F.col("release") == F.lit(labels[1])}, by=["snapshot_key"])
    shared = counts.groupBy("column_name").agg(*records_per_class(F.col("p"), F.col("c")))
    return single.unionByName(shared).groupBy("column_name").agg(*[F.sum(x).cast("bigint").alias(x) for x in MATCH_CLASSES])


def key_trials(rows: DataFrame, previous: str | None, current: str, key: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """``column_name, in_key`` and the records per match class, for each of ``columns``.

    A column of the key is left out of it, any other is added. ``rows`` has ``release`` and all
    columns of both releases; they are read several times, so they should be stored. NULL equals
    NULL in a key.
    """
    within, added = [F.count_if(F.col("release") == F.lit(x)) for x in (previous, current)], [c for c in columns if c not in key]
    keys = rows.groupBy(*key).agg(within[0].alias("p"), within[1].alias("c"))
    trials = _without(keys, key).filter(F.col("column_name").isin(*columns)).withColumn("in_key", F.lit(True))
    if added:
        keyed = with_snapshot_key(rows, key).select("release", "snapshot_key", *added)
        trials = trials.unionByName(_with(keyed, [previous, current], added).withColumn("in_key", F.lit(False)))
    return trials.select("column_name", "in_key", *MATCH_CLASSES)
