"""Record-by-record comparison of two releases of a dataset.

Only rows whose key is unique in their own release can be tracked. Trackable
rows of the two sides meet in one full outer equi-join on the snapshot key;
because each side is unique per key, that join has no fan-out and no hot key,
however skewed the data. Rows with a shared key are classed ambiguous without
any join. Every metric below is a filter and an aggregate over that one
classification, so a run shuffles each side once for matching.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from release_audit.operators.history import fold_releases

MATCH_CLASSES = ("matched", "only_previous", "only_current", "ambiguous_previous", "ambiguous_current")


def _side(df: DataFrame, prefix: str, carry: Sequence[str]) -> list[Column]:
    return [F.col(c).alias(f"{prefix}{c}") for c in carry]


def record_matching(previous: DataFrame, current: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """``match_class, previous_row_id, current_row_id`` plus ``p_<c>`` and ``c_<c>`` for carried columns.

    Both inputs are keyed rows of one release each (``row_id, snapshot_key,
    key_count``). Each row of each release appears in exactly one output row.
    """
    p = previous.filter(F.col("key_count") == 1).select(
        "snapshot_key", F.col("row_id").alias("previous_row_id"), *_side(previous, "p_", carry))
    c = current.filter(F.col("key_count") == 1).select(
        "snapshot_key", F.col("row_id").alias("current_row_id"), *_side(current, "c_", carry))
    joined = p.join(c, "snapshot_key", "full_outer")
    cls = (F.when(F.col("previous_row_id").isNotNull() & F.col("current_row_id").isNotNull(), F.lit("matched"))
           .when(F.col("previous_row_id").isNotNull(), F.lit("only_previous"))
           .otherwise(F.lit("only_current")))
    carried = [f"p_{x}" for x in carry] + [f"c_{x}" for x in carry]
    tracked = joined.select(cls.alias("match_class"), "previous_row_id", "current_row_id", *carried)

    def nulls(prefix: str, df: DataFrame) -> list[Column]:
        return [F.lit(None).cast(df.schema[x].dataType).alias(f"{prefix}{x}") for x in carry]

    amb_p = previous.filter(F.col("key_count") > 1).select(
        F.lit("ambiguous_previous").alias("match_class"), F.col("row_id").alias("previous_row_id"),
        F.lit(None).cast("bigint").alias("current_row_id"),
        *_side(previous, "p_", carry), *nulls("c_", current))
    amb_c = current.filter(F.col("key_count") > 1).select(
        F.lit("ambiguous_current").alias("match_class"), F.lit(None).cast("bigint").alias("previous_row_id"),
        F.col("row_id").alias("current_row_id"),
        *nulls("p_", previous), *_side(current, "c_", carry))
    return tracked.unionByName(amb_p).unionByName(amb_c)


def tracked_records(rows: DataFrame, previous: str | None, current: str, carry: Sequence[str] = ()) -> DataFrame:
    """The rows of ``record_matching`` that are not ambiguous, from the rows of both releases together.

    ``rows`` has ``release, row_id, snapshot_key`` and the carried columns. They are grouped once
    by key: no share counts are joined, and the two sides need not be joined either.
    """
    folded = fold_releases(rows, ["snapshot_key"], "release", [previous, current], ["row_id", *carry])
    p, c = F.get("states", F.lit(0)), F.get("states", F.lit(1))
    cls = F.when(p.isNotNull() & c.isNotNull(), "matched").when(p.isNotNull(), "only_previous").otherwise("only_current")
    return (folded.filter(p.isNotNull() | c.isNotNull())
            .select(cls.alias("match_class"), p.row_id.alias("previous_row_id"), c.row_id.alias("current_row_id"),
                    *[side[x].alias(f"{prefix}{x}") for prefix, side in (("p_", p), ("c_", c)) for x in carry]))


def records_per_class(p: Column, c: Column) -> list[Column]:
    """Aggregates over keys, one per match class, from how many records of each release have the key."""
    records = [F.when((p == 1) & (c == 1), 1), F.when((p == 1) & (c != 1), 1), F.when((p != 1) & (c == 1), 1), F.when(p > 1, p), F.when(c > 1, c)]
    return [F.coalesce(F.sum(x), F.lit(0)).cast("bigint").alias(k) for k, x in zip(MATCH_CLASSES, records)]


def match_counts(rows: DataFrame, previous: str | None, current: str, dataset: str) -> DataFrame:
    """``match_summary`` from the keys alone: ``rows`` has ``release, snapshot_key`` of both releases."""
    n = [F.count_if(F.col("release") == F.lit(label)) for label in (previous, current)]
    keys = rows.groupBy("snapshot_key").agg(n[0].alias("p"), n[1].alias("c"))
    return keys.agg(*records_per_class(F.col("p"), F.col("c"))).select(F.lit(dataset).alias("dataset"), *MATCH_CLASSES)


def match_summary(matching: DataFrame, dataset: str) -> DataFrame:
    """One row of counts per class; a global aggregate, so empty classes count 0."""
    return matching.agg(*[F.count_if(F.col("match_class") == k).cast("bigint").alias(k)
                          for k in MATCH_CLASSES]).select(F.lit(dataset).alias("dataset"), *MATCH_CLASSES)


def matched_pairs(matching: DataFrame) -> DataFrame:
    return matching.filter(F.col("match_class") == "matched")


def differs(a: Column, b: Column) -> Column:
    """A change, with NULL against a value counting and NULL against NULL not."""
    return ~a.eqNullSafe(b)


def changed_field_counts(pairs: DataFrame, fields: Sequence[str], dataset: str) -> DataFrame:
    """``dataset, field, changed`` for every tracked field, zeros kept."""
    if not fields:
        return pairs.sparkSession.createDataFrame([], "dataset string, field string, changed bigint")
    counts = pairs.agg(*[F.count_if(differs(F.col(f"p_{f}"), F.col(f"c_{f}"))).alias(f"n{i}")
                         for i, f in enumerate(fields)])
    rows = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"n{i}").cast("bigint").alias("changed"))
                     for i, f in enumerate(fields)])
    return counts.select(F.lit(dataset).alias("dataset"), F.inline(rows))


def status_transitions(pairs: DataFrame, status: str) -> DataFrame:
    """``previous_status, current_status, n`` for changed statuses, most frequent first."""
    p, c = F.col(f"p_{status}"), F.col(f"c_{status}")
    return (pairs.filter(differs(p, c))
            .groupBy(p.alias("previous_status"), c.alias("current_status"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("n"))
            .orderBy(F.desc("n"), F.asc_nulls_last("previous_status"), F.asc_nulls_last("current_status")))


def changes_by_status(pairs: DataFrame, field: str, status: str) -> DataFrame:
    """Matched records whose ``field`` changed, per current status (NULL a group of its own)."""
    return (pairs.filter(differs(F.col(f"p_{field}"), F.col(f"c_{field}")))
            .groupBy(F.col(f"c_{status}").alias("current_status"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("n"))
            .orderBy(F.desc("n"), F.asc_nulls_last("current_status")))


def reopened_records(pairs: DataFrame, status: str, resolved: Sequence[str],
                     reopened: Sequence[str]) -> DataFrame:
    """Matched records that moved from a resolved status to a reopened one."""
    p, c = F.col(f"p_{status}"), F.col(f"c_{status}")
    return (pairs.filter(p.isin(*resolved) & c.isin(*reopened))
            .select("previous_row_id", "current_row_id",
                    p.alias("previous_status"), c.alias("current_status")))


def added_by_group(matching: DataFrame, field: str) -> DataFrame:
    """Added (only current) records per group value, latest first; the NULL group is dropped."""
    g = F.col(f"c_{field}")
    return (matching.filter((F.col("match_class") == "only_current") & g.isNotNull())
            .groupBy(g.alias(field)).agg(F.count(F.lit(1)).cast("bigint").alias("added"))
            .orderBy(F.desc(field)))


def change_log(pairs: DataFrame, fields: Sequence[str], status: str | None) -> DataFrame:
    """Matched pairs with at least one changed tracked field, naming the fields in tracked order."""
    names = F.array_compact(F.array(*[F.when(differs(F.col(f"p_{f}"), F.col(f"c_{f}")), F.lit(f))
                                      for f in fields]))
    statuses = ([F.col(f"p_{status}").alias("previous_status"), F.col(f"c_{status}").alias("current_status")]
                if status else [F.lit(None).cast("string").alias("previous_status"),
                                F.lit(None).cast("string").alias("current_status")])
    return (pairs.select("previous_row_id", "current_row_id", names.alias("changed_fields"), *statuses)
            .filter(F.size("changed_fields") > 0))


def any_changed(fields: Sequence[str]) -> Column:
    """Row test: at least one of ``fields`` differs between the two sides."""
    out = F.lit(False)
    for f in fields:
        out = out | differs(F.col(f"p_{f}"), F.col(f"c_{f}"))
    return out


# ---- probable revisions ------------------------------------------------------

def unmatched(matching: DataFrame, cls: str, prefix: str, columns: Sequence[str], id_col: str) -> DataFrame:
    return (matching.filter(F.col("match_class") == cls)
            .select(F.col(id_col).alias("row_id"), *[F.col(f"{prefix}{c}").alias(c) for c in columns]))


def loose_key_stats(records: DataFrame, loose_key: Sequence[str], others: Sequence[str]) -> DataFrame:
    """One row per complete loose key: ``matches``, and of each other field its least and greatest value and how many are NULL or not."""
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in loose_key])
    return records.filter(complete).groupBy(*loose_key).agg(F.count(F.lit(1)).alias("matches"), *[
        agg for c in others for agg in (
            F.min(c).alias(f"min__{c}"), F.max(c).alias(f"max__{c}"),
            F.count_if(F.col(c).isNull()).alias(f"nulls__{c}"),
            F.count(c).alias(f"values__{c}"))])


def differs_from_any(column: str) -> Column:
    """Whether a row's value differs from that of some record behind the ``loose_key_stats`` joined to it."""
    v = F.col(column)
    return (F.when(v.isNull(), F.col(f"values__{column}") > 0)
            .otherwise((F.col(f"nulls__{column}") > 0) | (F.col(f"min__{column}") != v) | (F.col(f"max__{column}") != v)))


def probable_revisions(matching: DataFrame, key: Sequence[str], loose_key: Sequence[str]) -> DataFrame:
    """One row: added records equal to some removed record on the loose key, and per other key field
    how many of them differ from at least one such candidate. Records are never merged.

    Removed records are first reduced to one row per loose key holding, per field,
    its minimum, maximum and NULL/non-NULL counts; a value differs from some
    candidate exactly when the candidates hold a NULL or a different minimum or
    maximum. The join is then one-to-one per loose key on the removed side, so a
    loose key shared by many records cannot multiply rows. ``matching`` must carry
    the key columns (``p_<c>``, ``c_<c>``).
    """
    others = [c for c in key if c not in loose_key]
    out_cols = ["revisions"] + [f"{c}_changed" for c in others]
    spark = matching.sparkSession
    if not loose_key or not others:
        return spark.createDataFrame([(0,) + (0,) * len(others)],
                                     ", ".join(f"{c} bigint" for c in out_cols))
    added = unmatched(matching, "only_current", "c_", key, "current_row_id")
    removed = unmatched(matching, "only_previous", "p_", key, "previous_row_id")
    joined = added.join(loose_key_stats(removed, loose_key, others), list(loose_key))
    return joined.agg(F.count(F.lit(1)).cast("bigint").alias("revisions"),
                      *[F.count_if(differs_from_any(c)).cast("bigint").alias(f"{c}_changed") for c in others])


def revision_candidates(matching: DataFrame, key: Sequence[str], loose_key: Sequence[str]) -> DataFrame:
    """Every (added, removed) pairing equal on the loose key, with the other key fields that differ.

    The output is the list of pairings itself, for review by hand; it is an
    equi-join on the loose key (NULL parts never match), never a cross product.
    """
    others = [c for c in key if c not in loose_key]
    added = unmatched(matching, "only_current", "c_", key, "current_row_id")
    removed = unmatched(matching, "only_previous", "p_", key, "previous_row_id")
    a = added.select(F.col("row_id").alias("current_row_id"),
                     *[F.col(c).alias(f"a__{c}") for c in key])
    r = removed.select(F.col("row_id").alias("previous_row_id"),
                       *[F.col(c).alias(f"r__{c}") for c in key])
    cond = None
    for c in loose_key:
        e = F.col(f"a__{c}") == F.col(f"r__{c}")
        cond = e if cond is None else cond & e
    if cond is None:
        return matching.sparkSession.createDataFrame(
            [], "current_row_id bigint, previous_row_id bigint, differing_fields array<string>")
    fields = F.array_compact(F.array(*[F.when(differs(F.col(f"a__{c}"), F.col(f"r__{c}")), F.lit(c))
                                       for c in others])) if others else F.array().cast("array<string>")
    return a.join(r, cond).select("current_row_id", "previous_row_id", fields.alias("differing_fields"))


def matching_by_month(matching: DataFrame, date_column: str) -> DataFrame:
    """Rows per (month of the date, match class); the current row's date when there is one."""
    date = F.when(F.col("current_row_id").isNotNull(), F.col(f"c_{date_column}")).otherwise(
        F.col(f"p_{date_column}"))
    return (matching.groupBy(F.trunc(date, "month").alias("month"), "match_class")
            .agg(F.count(F.lit(1)).cast("bigint").alias("records")))
