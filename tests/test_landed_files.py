"""Files opened in tasks, and releases of multi-line CSV files. All contents are made up for the tests."""

import csv
import gzip
import hashlib
import io
import os
import random

import pytest

from release_audit.contract import ColumnSpec, Contract, RuleSpec
from release_audit.plans.records import audit_records
from release_audit.sources.landed import file_checksums
from release_audit.sources.records import read_release


def write(folder, name, rows, **options):
    out = io.StringIO()
    csv.writer(out, lineterminator="\n", quoting=csv.QUOTE_ALL, **options).writerows(rows)
    (folder / name).write_text(out.getvalue(), encoding="utf-8", newline="")


def test_digests_are_those_of_the_stored_bytes(spark, tmp_path):
    bodies = {"plain.csv": b"a,b\n1,2\n", "mark.csv": b"\xef\xbb\xbfa,b\n1,2", "packed.csv.gz": gzip.compress(b"a,b\n1,2\n"), "empty.csv": b"",
              "%41 b+c.csv": b"\r\n\r\n", "café.csv": b"\x00" * 5_000_000}
    for name, body in bodies.items():
        (tmp_path / "in").mkdir(exist_ok=True)
        (tmp_path / "in" / name).write_bytes(body)
    (tmp_path / "in" / "_SUCCESS").write_bytes(b"")
    for start in ("", "file:", "file://"):
        got = {os.path.basename(r.path): (r.length, r.sha256) for r in file_checksums(spark, [f"{start}{tmp_path}/in"]).collect()}
        assert got == {name: (len(body), hashlib.sha256(body).hexdigest()) for name, body in bodies.items()}
    assert file_checksums(spark, [f"{tmp_path}/in/%41 b+c.csv"]).first().path == f"{tmp_path}/in/%41 b+c.csv"


def test_every_record_comes_back_as_it_was_written(spark, tmp_path):
    rng = random.Random(4)
    signs = ["\n", "\r\n", "\r", '"', ",", " ", "\t", "a", "ü", "\\", '""', "\n\n", "'"]
    texts = ["".join(rng.choice(signs) for _ in range(rng.randrange(12))) for _ in range(300)]
    (tmp_path / "in").mkdir()
    write(tmp_path / "in", "a 1.csv", [["Doc Id", "Text"], *([str(k), t] for k, t in enumerate(texts[:200]))])
    write(tmp_path / "in", "b+%41.csv", [["text", "more\nthan one line", "doc_id"], *([t, "x", str(k + 200)] for k, t in enumerate(texts[200:]))])
    write(tmp_path / "in", "c.csv", [["doc_id", "text"]])
    rows = read_release(spark, [f"{tmp_path}/in"], f"{tmp_path}/work")
    assert rows.columns == ["file_name", "row_id", "doc_id", "text", "more_than_one_line"]
    got = {r.row_id: (r.doc_id, r.text or "", r.more_than_one_line) for r in rows.collect()}
    assert got == {k + 1: (str(k), t, None if k < 200 else "x") for k, t in enumerate(texts)}


def test_compressed_files_with_a_byte_order_mark(spark, tmp_path):
    (tmp_path / "x.csv.gz").write_bytes(gzip.compress('﻿"a","b"\n"1","two\nlines"\n'.encode()))
    rows = read_release(spark, [f"{tmp_path}/x.csv.gz"], f"{tmp_path}/work").collect()
    assert [(r.a, r.b) for r in rows] == [("1", "two\nlines")]


def test_a_quote_that_never_closes_stops_the_reader(spark, tmp_path):
    (tmp_path / "good.csv").write_text('a,b\n1,"two\nlines"\n')
    (tmp_path / "bad one.csv").write_text('a,b\n1,"two\nlines\n2,x\n')
    with pytest.raises(ValueError, match="never closed in .*bad one.csv"):
        read_release(spark, [f"{tmp_path}/good.csv", f"{tmp_path}/bad one.csv"], f"{tmp_path}/work")


def test_records_are_routed_and_written(spark, tmp_path):
    write(tmp_path, "r.csv", [["id", "body"], ["1", "one\ntwo"], ["2", " "], ["3", "long text"], ["3", "x"]])
    contract = Contract("notes", (ColumnSpec("id", "id", "integer", True), ColumnSpec("body", "body", "string", True)),
                        (RuleSpec("E", "error", "body IS NULL"), RuleSpec("W", "warning", "length(body) > 8"), RuleSpec("U", "info", "key_count > 1")),
                        {"snapshot_key": ("id",)})
    raw = read_release(spark, [f"{tmp_path}/r.csv"], f"{tmp_path}/read")
    status = audit_records(raw, contract, f"{tmp_path}/out")
    assert [(r.row_id, r.route, r.key_count) for r in status.orderBy("row_id").collect()] == [
        (1, "clean", 1), (2, "quarantine", 1), (3, "flagged", 2), (4, "clean", 2)]
    assert [r.body for r in spark.read.parquet(f"{tmp_path}/out/clean").orderBy("row_id").collect()] == ["one\ntwo", "long text", "x"]
    assert [r.error_rules for r in spark.read.parquet(f"{tmp_path}/out/quarantine").collect()] == ["E"]
    with pytest.raises(ValueError, match="required column missing from every file .body."):
        audit_records(raw.drop("body"), contract, f"{tmp_path}/other")
