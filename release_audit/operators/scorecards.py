"""Where the problems sit: routing per lender, rule failures per fiscal year, personal-data leaks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from release_audit.contract import Contract
from release_audit.operators.compare import any_changed
from release_audit.operators.rules import flag_name


def quality_scorecard(status: DataFrame, group: str) -> DataFrame:
    """Per group value (NULL its own group): rows, quarantined, flagged and both rates.

    A grouped aggregate with map-side combining, so a group holding a large
    share of the rows is reduced before the shuffle.
    """
    counts = status.groupBy(group).agg(
        F.count(F.lit(1)).alias("loans"),
        F.count_if(F.col("has_error")).alias("quarantined"),
        F.count_if(F.col("has_warning") & ~F.col("has_error")).alias("flagged"))
    rate = lambda c: F.try_divide(F.col(c).cast("double"), F.col("loans").cast("double"))
    return counts.select(group, F.col("loans").cast("bigint"), F.col("quarantined").cast("bigint"),
                         F.col("flagged").cast("bigint"),
                         rate("quarantined").alias("quarantine_rate"), rate("flagged").alias("flagged_rate"))


def change_scorecard(pairs: DataFrame, group: str, fields: Sequence[str], expected: Sequence[str] = ()) -> DataFrame:
    """Per current value of ``group`` (NULL its own group): matched records, those changed, those rewritten, and both rates.

    A record is changed if any of ``fields`` differs between the releases, and rewritten if one
    differs that is not ``expected`` to. Groups are combined before the shuffle.
    """
    fixed = [f for f in fields if f not in expected]
    counts = pairs.groupBy(F.col(f"c_{group}").alias(group)).agg(
        F.count(F.lit(1)).alias("matched"), F.count_if(any_changed(fields)).alias("changed"), F.count_if(any_changed(fixed)).alias("rewritten"))
    return counts.select("*", (F.col("changed") / F.col("matched")).alias("changed_rate"), (F.col("rewritten") / F.col("matched")).alias("rewritten_rate"))


def failures_by_group(flagged: DataFrame, contract: Contract, group: str) -> DataFrame:
    """``group, rule_id, rows, failed`` with failed > 0; one aggregate over all rules."""
    aggs = [F.count(F.lit(1)).alias("rows")] + [
        F.count_if(F.col(flag_name(r))).alias(f"f{i}") for i, r in enumerate(contract.rules)]
    wide = flagged.groupBy(group).agg(*aggs)
    rows = F.array(*[F.struct(F.lit(r.rule_id).alias("rule_id"), F.col(f"f{i}").cast("bigint").alias("failed"))
                     for i, r in enumerate(contract.rules)])
    return (wide.select(group, F.col("rows").cast("bigint").alias("rows"), F.inline(rows))
            .filter(F.col("failed") > 0)
            .select(group, "rule_id", "rows", "failed"))


def personal_values(typed: DataFrame, columns: Sequence[str], min_length: int = 8) -> DataFrame:
    """Distinct trimmed personal values of at least ``min_length`` characters, as ``value``."""
    vals = typed.select(F.explode(F.array(*[F.trim(F.col(c)) for c in columns])).alias("value"))
    return vals.filter(F.col("value").isNotNull() & (F.length("value") >= min_length)).distinct()


def table_exposure(output: DataFrame, personal: DataFrame, pii_columns: Sequence[str], name: str) -> DataFrame:
    """``output, pii_columns, pii_values`` for a table: personal columns present and string cells equal
    to a personal value. Cells are reduced to distinct values with counts before the equi-join."""
    strings = [f.name for f in output.schema.fields if f.dataType.simpleString() == "string"]
    present = sum(1 for c in pii_columns if c in output.columns)
    if strings:
        cells = (output.select(F.explode(F.array(*[F.col(c) for c in strings])).alias("value"))
                 .filter(F.col("value").isNotNull())
                 .groupBy("value").agg(F.count(F.lit(1)).alias("cells")))
        hits = cells.join(personal, "value").agg(F.coalesce(F.sum("cells"), F.lit(0)).alias("pii_values"))
    else:
        hits = output.sparkSession.range(1).select(F.lit(0).alias("pii_values"))
    return hits.select(F.lit(name).alias("output"), F.lit(present).cast("bigint").alias("pii_columns"),
                       F.col("pii_values").cast("bigint"))


def text_exposure(texts: Sequence[str], personal: DataFrame, name: str) -> DataFrame:
    """``output, pii_columns, pii_values`` for a few report strings (such as rule examples):
    how many of them contain a personal value. The strings are bounded by the rule
    count, so they are tested as literals in one scan of the personal values."""
    texts = [t for t in texts if t]
    if texts:
        hit = F.array(*[F.when(F.lit(t).contains(F.col("value")), F.lit(i)) for i, t in enumerate(texts)])
        found = (personal.select(F.explode(F.array_compact(hit)).alias("i"))
                 .agg(F.count_distinct("i").alias("pii_values")))
    else:
        found = personal.sparkSession.range(1).select(F.lit(0).alias("pii_values"))
    return found.select(F.lit(name).alias("output"), F.lit(0).cast("bigint").alias("pii_columns"),
                        F.col("pii_values").cast("bigint"))
