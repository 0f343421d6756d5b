"""Record identity: the snapshot key of each row and how many rows of its release share it.

The share count is an aggregate joined back rather than a window: the
aggregate combines map-side, so a key held by a third of all rows shrinks to
one row per task before the shuffle, and the join back is a plain equi-join
that adaptive execution can split when one key is hot. A window partitioned by
the key would instead put every copy of a hot key into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from release_audit.functions.keys import snapshot_key


def with_snapshot_key(df: DataFrame, columns: Sequence[str], name: str = "snapshot_key") -> DataFrame:
    return df.withColumn(name, snapshot_key(df, columns))


def with_key_count(df: DataFrame, by: Sequence[str] = ("dataset", "release"),
                   key: str = "snapshot_key", name: str = "key_count") -> DataFrame:
    """Adds the number of rows of the same group (release) whose key equals this row's."""
    groups = [c for c in by if c in df.columns] + [key]
    counts = df.groupBy(*groups).agg(F.count(F.lit(1)).alias(name))
    return df.join(counts, groups).select(*df.columns, name)


def keyed(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ("dataset", "release")) -> DataFrame:
    return with_key_count(with_snapshot_key(df, columns), by)
