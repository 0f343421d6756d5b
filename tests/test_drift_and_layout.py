"""Null-rate drift and required columns, with values worked out by hand. All rows are made up for the tests."""

import json

import pytest

from release_audit.contract import ColumnSpec, Contract
from release_audit.operators.drift import null_rate_drift_between
from release_audit.plans.release import Deliveries
from release_audit.sinks.outputs import write_document

CONTRACT = Contract("d", (ColumnSpec("a", "A", "string", True), ColumnSpec("b", "B", "number"), ColumnSpec("name", "Name", "string", pii=True)),
                    settings={"snapshot_key": ("a",)})


def test_null_rate_drift(spark):
    rows = [("1", "x", 1.0)] * 3 + [("1", None, None)] + [("2", "x", None)] * 2 + [("2", None, 1.0)] * 2
    typed = spark.createDataFrame([(r, a, b, "p") for r, a, b in rows], "release string, a string, b double, name string")
    got = {r.column_name: (r.null_previous, r.null_current, r.change, r.shifted) for r in null_rate_drift_between(typed, CONTRACT, "1", "2", 0.25).collect()}
    assert got == {"a": (0.25, 0.5, 0.25, False), "b": (0.25, 0.5, 0.25, False)}
    assert all(r.shifted for r in null_rate_drift_between(typed, CONTRACT, "1", "2", 0.2).collect())


def test_a_missing_required_column_stops_the_run_and_is_named(spark):
    files = spark.createDataFrame([(1, "d", "r1", "x.csv"), (2, "d", "r2", "x.csv")], "file_id bigint, dataset string, release string, file_name string")
    lines = spark.createDataFrame([(1, 1, "A,B"), (1, 2, "1,2"), (2, 1, "B,Name"), (2, 2, "1,2")], "file_id bigint, line_no bigint, text string")
    releases = Deliveries(files, {"d": lines}, {"d": CONTRACT})
    releases.release_set("d", ["r1"]).require_columns()
    with pytest.raises(ValueError, match=r"required column missing from every file \(r2: a\)"):
        releases.release_set("d", ["r1", "r2"]).require_columns()


def test_the_metrics_document_is_strict_json(spark, tmp_path):
    path = write_document(spark, {"rate": float("nan"), "none": None, "text": 'ü"\n', "list": [1, float("inf")]}, str(tmp_path / "doc"))
    text = spark.read.text(path).first().value
    assert json.loads(text, parse_constant=pytest.fail) == {"rate": None, "none": None, "text": 'ü"\n', "list": [1, None]}
