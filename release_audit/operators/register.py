"""A register of every version of every record, kept across releases that each replace the last.

The register is a table with one row per content: the values of a record, and ``seen``, the
releases that have it with its row id in each. A release is added by merging it into the stored
table. As the table only says what each release held, releases may arrive in any order and more
than once. From when to when a version was valid is read off it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from release_audit.operators.identity import with_key_count


def add_release(register: DataFrame | None, rows: DataFrame, release: dt.date, values: Sequence[str]) -> DataFrame:
    """The register with a release in it: ``values..., tracked, seen``. Whatever it held of that release before is replaced.

    ``rows`` has ``row_id, snapshot_key`` and the values. Records that share their key within the
    release cannot be followed to another one (``tracked`` is false), and each keeps a row of its own.
    """
    here = F.array(F.struct(F.lit(release).alias("release"), F.col("row_id").cast("bigint").alias("row_id")))
    new = with_key_count(rows, by=()).select(*values, (F.col("key_count") == 1).alias("tracked"), here.alias("seen"))
    if register is not None:
        others = register.withColumn("seen", F.filter("seen", lambda s: s.release != F.lit(release))).filter(F.size("seen") > 0)
        new = others.unionByName(new)
    tracked = new.filter("tracked").groupBy(*values, "tracked").agg(F.flatten(F.collect_list("seen")).alias("seen"))
    return tracked.unionByName(new.filter("NOT tracked"))


def versions(register: DataFrame, releases: Sequence[dt.date]) -> DataFrame:
    """``valid_from, valid_to, row_id`` and the values of every version; ``releases`` are all that the register holds.

    A version lasts over releases that follow each other. ``valid_to`` is the date of the first one
    without it, or NULL. ``row_id`` is that of its record in the release of ``valid_from``.
    """
    values = [c for c in register.columns if c not in ("tracked", "seen")]
    every = F.array(*map(F.lit, sorted(releases)))
    rows = register.select(*values, "seen", F.array_except(every, F.transform("seen", lambda s: s.release)).alias("missing"))
    before = lambda s: F.array_max(F.filter(every, lambda d: d < s.release))
    starts = F.filter("seen", lambda s: before(s).isNull() | F.array_contains("missing", before(s)))
    rows = rows.select(*values, "missing", F.inline(starts))
    end = F.array_min(F.filter("missing", lambda d: d > F.col("release")))
    return rows.select(F.col("release").alias("valid_from"), end.alias("valid_to"), "row_id", *values)
