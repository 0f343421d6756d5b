"""Releases read from real CSV files agree with the same releases read from line tables."""

import hashlib
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from release_audit.plans.jobs import file_checksum_audit
from release_audit.plans.release import Deliveries
from release_audit.sources.files import delivery_tables
from release_audit.sources.landed import file_checksums


def write_release_files(data_dir, dataset, table, release, folder):
    files = [r for r in pq.read_table(f"{data_dir}/release_files.parquet").to_pylist()
             if r["dataset"] == dataset and r["release"] == release]
    lines = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    paths = []
    for f in files:
        body = sorted((r["line_no"], r["text"]) for r in lines if r["file_id"] == f["file_id"])
        path = os.path.join(folder, f["file_name"])
        with open(path, "w", encoding="utf-8", newline="") as out:
            out.write("".join(t + "\n" for _, t in body))
        paths.append(path)
    return files, paths


def test_files_read_like_line_tables(spark, tiny_dir):
    d = Deliveries.from_dir(spark, tiny_dir)
    release = d.pair("loans")[1]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    manifest_rows, paths = write_release_files(tiny_dir, "loans", "loan_lines", release, folder)
    files, lines = delivery_tables(spark, paths, "loans", release)
    from_files = Deliveries(files, {"loans": lines}, d.contracts).release_set("loans", [release]).raw
    from_tables = d.release_set("loans", [release]).raw
    cols = [c for c in from_tables.columns if c != "dataset" and c in from_files.columns]
    assert sorted(tuple(r) for r in from_files.select(*cols).collect()) == \
        sorted(tuple(r) for r in from_tables.select(*cols).collect())
    # A header seen only in the other release is all NULL here.
    for extra in set(from_tables.columns) - set(from_files.columns):
        assert from_tables.filter(F.col(extra).isNotNull()).count() == 0

    sums = {os.path.basename(r.path): r.sha256 for r in file_checksums(spark, paths).collect()}
    listed = {f["file_name"]: f["listed_sha256"] for f in manifest_rows if f["listed_sha256"]}
    digests = {r.file_name: r.computed_sha256 for r in
               file_checksum_audit(spark, tiny_dir).filter(F.col("release") == release).collect()}
    assert sums == digests
    assert len(sums) == len(manifest_rows) and listed


def test_no_file_is_lost_or_changed(spark, tmp_path):
    bodies = {"plain.csv": b"a,b\n1,2\n", "with space.csv": b"a,b\n3,4", "p%41.csv": b"a,b\r\n5,6\r\n", "café.csv": b"a,b\n\n\n"}
    for name, body in bodies.items():
        (tmp_path / name).write_bytes(body)
    paths = [str(tmp_path / name) for name in bodies]
    sums = {os.path.basename(r.path): (r.length, r.sha256) for r in file_checksums(spark, paths).collect()}
    assert sums == {name: (len(body), hashlib.sha256(body).hexdigest()) for name, body in bodies.items()}
    manifest, lines = delivery_tables(spark, paths, "d", "r")
    names = {r.file_id: r.file_name for r in manifest.collect()}
    assert sorted(names.values()) == sorted(bodies)
    read = {}
    for r in sorted(lines.collect(), key=lambda r: r.line_no):
        read.setdefault(names[r.file_id], []).append(r.text)
    assert read == {name: body.decode().splitlines() for name, body in bodies.items()}


def test_field_with_a_line_break_stops_the_reader(spark, tmp_path):
    (tmp_path / "split.csv").write_text('a,b\n1,"two\nlines"\n')
    _, lines = delivery_tables(spark, [str(tmp_path / "split.csv")], "d", "r")
    with pytest.raises(Exception, match="split.csv, line"):
        lines.collect()
