"""Explains records that are gone from a release: their key is shared now, a key field was revised, or they are really gone.

A revised record agrees with the old one on the loose key, or on all key columns but one. For
the second kind every unmatched record is indexed once per key column, by its key without that
column, so records that differ in exactly one column meet by equality. New records are counted
per index entry before they meet the old ones: no pairs are formed, however many share an entry.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from release_audit.functions.keys import snapshot_key
from release_audit.operators.compare import differs_from_any, loose_key_stats, unmatched


def keys_without_one(records: DataFrame, key: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """``keep..., left_out, rest``: each record once per key column, with its key without that column."""
    if len(key) < 2:
        return records.select(*keep, F.lit("").alias("left_out"), F.lit("").alias("rest")).limit(0)
    entries = [F.struct(F.lit(c).alias("left_out"), snapshot_key(records, [k for k in key if k != c]).alias("rest")) for c in key]
    return records.select(*keep, F.inline(F.array(*entries)))


def explain_dropped(matching: DataFrame, key: Sequence[str], loose_key: Sequence[str]) -> DataFrame:
    """``previous_row_id, explanation, candidates, revised_fields`` for every record that only the previous release has.

    ``matching`` carries the key columns and ``snapshot_key`` of both sides. Candidates are the new
    records that equal the dropped one on every loose key column, where NULL equals nothing, or
    that differ from it in exactly one key column, where NULL equals NULL. The loose key is part
    of the key. ``revised_fields`` are the key columns in which some candidate differs.
    """
    if not set(loose_key) < set(key):
        raise ValueError("the loose key must be a part of the key")
    others = [c for c in key if c not in loose_key]
    dropped = unmatched(matching, "only_previous", "p_", [*key, "snapshot_key"], "previous_row_id")
    added = unmatched(matching, "only_current", "c_", key, "current_row_id")

    index = keys_without_one(added, key).groupBy("left_out", "rest").agg(F.count(F.lit(1)).alias("n"))
    near = (keys_without_one(dropped, key, ["row_id"]).join(index, ["left_out", "rest"]).groupBy("row_id")
            .agg(*[F.sum(F.when(F.col("left_out") == c, F.col("n"))).alias(f"near__{c}") for c in key]))
    shared = (matching.filter(F.col("match_class") == "ambiguous_current")
              .select(F.col("c_snapshot_key").alias("snapshot_key"), F.lit(True).alias("shared")).distinct())
    rows = dropped.join(near, "row_id", "left").join(shared, "snapshot_key", "left")

    def total(columns: Sequence[str]) -> Column:
        return reduce(lambda a, b: a + b, [F.coalesce(F.col(f"near__{c}"), F.lit(0)) for c in columns])

    candidates, revised = total(key), {c: F.col(f"near__{c}") > 0 for c in key}
    if loose_key:
        rows = rows.join(loose_key_stats(added, loose_key, others), list(loose_key), "left")
        complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in loose_key])
        # New records that differ in one of the other columns alone also agree on a complete loose key: count them once.
        candidates = F.when(complete, total(loose_key) + F.coalesce("matches", F.lit(0))).otherwise(candidates)
        revised |= {c: F.coalesce(revised[c], F.lit(False)) | differs_from_any(c) for c in others}
    return rows.select(
        F.col("row_id").alias("previous_row_id"),
        F.when(F.col("shared"), "shared_now").when(candidates > 0, "revised").otherwise("gone").alias("explanation"),
        candidates.cast("bigint").alias("candidates"), F.array_compact(F.array(*[F.when(revised[c], F.lit(c)) for c in key])).alias("revised_fields"))
