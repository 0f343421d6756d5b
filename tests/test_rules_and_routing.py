"""Planted problems in rows of our own: each labelled row carries one known defect."""

import json

import pytest
from pyspark.sql import functions as F

from release_audit.contract import ColumnSpec, Contract, RuleSpec
from release_audit.functions import rules as R
from release_audit.operators.identity import keyed
from release_audit.operators.routing import (clean_rows, quality_gate, quarantine_rows, routing_reason_counts,
                                             split_counts)
from release_audit.operators.rules import evaluate_rules, rule_failures, rule_summary, with_row_status
from release_audit.plans import jobs
from release_audit.sinks.outputs import json_safe

CONTRACT = Contract(
    dataset="toy",
    columns=(ColumnSpec("label", "label", "string"), ColumnSpec("amount", "amount", "number"),
             ColumnSpec("state", "state", "string"), ColumnSpec("owner", "owner", "string", pii=True),
             ColumnSpec("code", "code", "string")),
    rules=(RuleSpec("V2", "error", R.check_allowed("state", ["CA", "NY"], null_fails=True), ("state",)),
           RuleSpec("V10", "error", R.check_range("amount", 0, None, low_closed=False), ("amount", "owner")),
           RuleSpec("W1", "warning", R.check_pattern("code", r"^[0-9]{3}\z"), ("code",)),
           RuleSpec("K1", "info", R.check_not_null("code"), ("code",)),
           RuleSpec("U1", "warning", R.check_unique_key(), ("snapshot_key",))),
    settings={"snapshot_key": ("label",)})

ROWS = [(1, "ok", 10.0, "CA", "Alice Example", "123"),
        (2, "bad_state", 5.0, "ZZ", "Bob Example", "123"),
        (3, "bad_amount", -1.0, "NY", "Carol Example", "123"),
        (4, "both_errors", 0.0, None, "Dan Example", "12"),
        (5, "warn_code", 3.0, "CA", "Eve Example", "12a"),
        (6, "dup", 1.0, "CA", "Fay Example", None),
        (7, "dup", 1.0, "CA", "Fay Example", None)]


@pytest.fixture(scope="module")
def status(spark):
    df = spark.createDataFrame(ROWS, "row_id long, label string, amount double, state string, owner string, code string")
    return with_row_status(evaluate_rules(keyed(df, ["label"], by=()), CONTRACT), CONTRACT).cache()


def test_rule_failures(status):
    got = sorted((r.row_id, r.rule_id, r.severity) for r in rule_failures(status, CONTRACT).collect())
    assert got == [(2, "V2", "error"), (3, "V10", "error"), (4, "V10", "error"), (4, "V2", "error"),
                   (4, "W1", "warning"), (5, "W1", "warning"), (6, "K1", "info"), (6, "U1", "warning"),
                   (7, "K1", "info"), (7, "U1", "warning")]


def test_row_status_sorts_ids_as_text(status):
    row = status.filter("row_id = 4").collect()[0]
    assert row.has_error and row.has_warning
    assert row.error_rules == "V10,V2"
    assert row.warning_rules == "W1"
    ok = status.filter("row_id = 1").collect()[0]
    assert ok.error_rules is None and ok.warning_rules is None and not ok.has_error


def test_split_and_tables(status):
    counts = split_counts(status, "toy").collect()[0]
    assert (counts.rows, counts.quarantined, counts.flagged, counts.clean) == (7, 3, 3, 4)
    clean = clean_rows(status, CONTRACT)
    quarantine = quarantine_rows(status, CONTRACT)
    assert "owner" not in clean.columns and "owner" not in quarantine.columns
    assert clean.count() + quarantine.count() == 7
    assert {r.row_id for r in quarantine.collect()} == {2, 3, 4}
    assert {r.row_id: r.flagged for r in clean.collect()} == {1: False, 5: True, 6: True, 7: True}


def test_gate_is_strictly_above(status):
    counts = split_counts(status, "toy")
    gate = {r.metric: r.breached for r in quality_gate(counts, 0.01, 0.9).collect()}
    assert gate == {"quarantine_rate": True, "flagged_rate": False}
    exact = {r.metric: r.breached for r in quality_gate(counts, 3 / 7, None).collect()}
    assert exact == {"quarantine_rate": False}
    assert quality_gate(counts).count() == 0


def test_empty_release(spark):
    df = spark.createDataFrame([], "row_id long, label string, amount double, state string, owner string, code string")
    st = with_row_status(evaluate_rules(keyed(df, ["label"], by=()), CONTRACT), CONTRACT)
    counts = split_counts(st, "toy").collect()[0]
    assert (counts.rows, counts.quarantined, counts.flagged, counts.clean) == (0, 0, 0, 0)
    assert all(not r.breached and r.rate == 0.0 for r in quality_gate(split_counts(st, "toy"), 0.0, 0.0).collect())
    summary = rule_summary(st, CONTRACT).collect()
    assert [r.failed for r in summary] == [0] * 5 and all(r.fail_rate == 0.0 for r in summary)


def test_rule_summary_examples_skip_pii_and_key(status):
    rows = {r.rule_id: r for r in rule_summary(status, CONTRACT).collect()}
    assert rows["V10"].example_row_id == 3
    assert rows["V10"].example == "amount=-1.0"
    assert rows["K1"].example == "code=missing"
    assert rows["U1"].example is None and rows["U1"].failed == 2
    assert [r.rule_id for r in rule_summary(status, CONTRACT).collect()] == ["V2", "V10", "W1", "K1", "U1"]


def test_routing_reasons(status):
    got = {(r.route, r.rules): r.rows for r in routing_reason_counts(status, keep=()).collect()}
    assert got == {("quarantine", "V2"): 1, ("quarantine", "V10"): 1, ("quarantine", "V10,V2"): 1,
                   ("flagged", "W1"): 1, ("flagged", "U1"): 2}


def test_adding_a_rule_never_changes_another(spark, status):
    extra = Contract(CONTRACT.dataset, CONTRACT.columns,
                     CONTRACT.rules + (RuleSpec("X9", "error", "amount > 4", ("amount",)),), CONTRACT.settings)
    df = status.select("row_id", "label", "amount", "state", "owner", "code", "snapshot_key", "key_count")
    before = {(r.row_id, r.rule_id) for r in rule_failures(status, CONTRACT).collect()}
    after = {(r.row_id, r.rule_id) for r in rule_failures(evaluate_rules(df, extra), extra).collect()}
    assert {x for x in after if x[1] != "X9"} == before


def test_contract_rejects_mistakes():
    with pytest.raises(ValueError):
        Contract("x", (ColumnSpec("a", "a", "decimal"),))
    with pytest.raises(ValueError):
        Contract("x", (ColumnSpec("a", "a", "string"),), (RuleSpec("R", "fatal", "a IS NULL"),))
    with pytest.raises(ValueError):
        Contract("x", (ColumnSpec("a", "a", "string", pii=True),), settings={"snapshot_key": ("a",)})


def test_json_is_strict():
    doc = json_safe({"a": float("nan"), "b": float("inf"), "c": None, "d": [1.5]})
    assert json.dumps(doc, allow_nan=False) == '{"a": null, "b": null, "c": null, "d": [1.5]}'


def test_written_tables_are_complete_ordered_and_free_of_personal_columns(spark, tiny_dir):
    rs = jobs.current_set(jobs.deliveries(spark, tiny_dir), "loans")
    written = {kind: jobs.written_rows(rs, kind) for kind in ("clean", "quarantine")}
    ids = [r.row_id for df in written.values() for r in df.select("row_id").collect()]
    assert len(ids) == len(set(ids)) == rs.typed.count()
    stored = [spark.read.parquet(f"{rs.run_dir}/{name}") for name in ("typed", "clean", "quarantine")]
    assert rs.contract.pii_columns and all(not set(rs.contract.pii_columns) & set(df.columns) for df in stored)
    ranges = sorted((r.low, r.high) for r in written["clean"].groupBy(F.input_file_name()).agg(
        F.min("row_id").alias("low"), F.max("row_id").alias("high")).collect())
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
