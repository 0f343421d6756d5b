"""Rule evaluation in one pass: a flag column per rule, then failures, summary and row status.

Every rule's predicate is Spark SQL over the typed columns plus ``row_id``,
``snapshot_key`` and ``key_count``; TRUE fails, FALSE and NULL pass. All flags
are computed in one projection, so adding a rule adds an expression, not a
scan. Failures are exploded row-locally, the summary is a single aggregate
with partial aggregation, and row status needs no shuffle at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from release_audit.contract import Contract, RuleSpec
from release_audit.functions.rules import ident, literal


def flag_name(rule: RuleSpec) -> str:
    return f"failed__{rule.rule_id}"


def rule_flag_sql(contract: Contract, rule: RuleSpec) -> str:
    return f"coalesce(CAST(({contract.rule_sql(rule)}) AS BOOLEAN), false) AS {ident(flag_name(rule))}"


def evaluate_rules(df: DataFrame, contract: Contract) -> DataFrame:
    """Adds one boolean ``failed__<rule_id>`` column per rule."""
    return df.selectExpr("*", *[rule_flag_sql(contract, r) for r in contract.rules])


def rule_failures(flagged: DataFrame, contract: Contract, keep: Sequence[str] = ("dataset",)) -> DataFrame:
    """One row per failed rule of each row: ``keep..., row_id, rule_id, severity``; info included."""
    kept = [F.lit(contract.dataset).alias("dataset") if c == "dataset" and c not in flagged.columns
            else F.col(c) for c in keep]
    if not contract.rules:
        return flagged.select(*kept, "row_id", F.lit(None).cast("string").alias("rule_id"),
                              F.lit(None).cast("string").alias("severity")).limit(0)
    failures = F.array_compact(F.array(*[
        F.when(F.col(flag_name(r)), F.struct(F.lit(r.rule_id).alias("rule_id"),
                                              F.lit(r.severity).alias("severity")))
        for r in contract.rules]))
    return flagged.select(*kept, "row_id", F.inline(failures))


def example_columns(contract: Contract, rule: RuleSpec, available: Sequence[str]) -> list[str]:
    """The rule's columns shown in examples: no snapshot key, no personal field."""
    pii = set(contract.pii_columns)
    return [c for c in rule.columns
            if c != "snapshot_key" and c not in pii and c in available]


def rule_summary(flagged: DataFrame, contract: Contract) -> DataFrame:
    """Per rule in contract order: rows, failures, rate and the lowest failing row as an example.

    One aggregate over the release. The example is the minimum of
    ``struct(row_id, columns...)`` over failing rows, which is the row with the
    lowest id; only its typed values travel, and the text is built afterwards.
    The wide aggregate and the per-rule rows are written as SQL expressions, so
    the plan is built in a few calls however many rules the contract has.
    """
    schema = ("dataset string, position int, rule_id string, check_kind string, severity string, "
              "description string, rows bigint, failed bigint, fail_rate double, "
              "example_row_id bigint, example string")
    if not contract.rules:
        return flagged.sparkSession.createDataFrame([], schema)
    aggs = ["count(1) AS `rows`"]
    rows = []
    for i, r in enumerate(contract.rules):
        flag = ident(flag_name(r))
        cols = example_columns(contract, r, flagged.columns)
        fields = ", ".join(["'row_id', row_id"] + [f"'v{j}', {ident(c)}" for j, c in enumerate(cols)])
        aggs.append(f"count_if({flag}) AS f{i}")
        aggs.append(f"min(CASE WHEN {flag} THEN named_struct({fields}) END) AS e{i}")
        if cols:
            parts = ", ".join(f"concat({literal(c + '=')}, coalesce(CAST(e{i}.v{j} AS STRING), 'missing'))"
                              for j, c in enumerate(cols))
            example = f"CASE WHEN e{i} IS NOT NULL THEN concat_ws('; ', {parts}) END"
        else:
            example = "CAST(NULL AS STRING)"
        rows.append(
            "named_struct("
            f"'dataset', {literal(contract.dataset)}, 'position', CAST({int(r.position)} AS INT), "
            f"'rule_id', {literal(r.rule_id)}, 'check_kind', {literal(r.check_kind)}, "
            f"'severity', {literal(r.severity)}, 'description', {literal(r.description)}, "
            f"'rows', CAST(`rows` AS BIGINT), 'failed', CAST(f{i} AS BIGINT), "
            f"'fail_rate', coalesce(try_divide(CAST(f{i} AS DOUBLE), CAST(`rows` AS DOUBLE)), 0.0D), "
            f"'example_row_id', CAST(e{i}.row_id AS BIGINT), 'example', {example})")
    totals = flagged.agg(*[F.expr(a) for a in aggs])
    return totals.selectExpr(f"inline(array({', '.join(rows)}))")


def _joined_ids_sql(rules: Sequence[RuleSpec]) -> str:
    # Ids sorted as text ('V10' before 'V2'); an empty list is NULL.
    ordered = sorted(rules, key=lambda r: r.rule_id)
    if not ordered:
        return "CAST(NULL AS STRING)"
    parts = ", ".join(f"CASE WHEN {ident(flag_name(r))} THEN {literal(r.rule_id)} END" for r in ordered)
    return f"nullif(concat_ws(',', {parts}), '')"


def _any_sql(rules: Sequence[RuleSpec]) -> str:
    if not rules:
        return "false"
    return "(" + " OR ".join(ident(flag_name(r)) for r in rules) + ")"


def with_row_status(flagged: DataFrame, contract: Contract) -> DataFrame:
    """Adds ``has_error, has_warning, error_rules, warning_rules``; info rules never count."""
    errors = contract.rules_by_severity("error")
    warnings = contract.rules_by_severity("warning")
    return flagged.selectExpr(
        "*",
        f"{_any_sql(errors)} AS has_error",
        f"{_any_sql(warnings)} AS has_warning",
        f"{_joined_ids_sql(errors)} AS error_rules",
        f"{_joined_ids_sql(warnings)} AS warning_rules")
