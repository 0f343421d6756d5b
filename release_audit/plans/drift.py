"""Per-release format findings of a dataset, in the long form that format drift sets side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from release_audit.functions.text import lower_case
from release_audit.operators.headers import schema_conformance
from release_audit.plans.release import Deliveries, ReleaseSet
from release_audit.sources.lines import header_lines, manifest

FINDING_COLUMNS = ("dataset", "release", "section", "column_name", "kind", "value")


def format_findings(d: Deliveries, rs: ReleaseSet) -> DataFrame:
    """``dataset, release, section, column_name, kind, value`` for the releases of ``rs``.

    Sections: header (files with quoted or CamelCase headers), schema (1 per
    column with a status other than present), fix (repair counts) and parse
    (unparseable values).
    """
    files = manifest(d.files, rs.dataset, rs.releases)
    heads = header_lines(d.lines[rs.dataset], files)
    first = F.col("headers")[0]
    styles = heads.groupBy("dataset", "release").agg(
        F.count_if(F.col("text").startswith('"')).alias("quoted"),
        F.count_if(F.coalesce(first != lower_case(first), F.lit(False))).alias("camel_case"))
    header = styles.select("dataset", "release", F.inline(F.array(*[
        F.struct(F.lit("header").alias("section"), F.lit(None).cast("string").alias("column_name"),
                 F.lit(k).alias("kind"), F.col(k).cast("bigint").alias("value"))
        for k in ("quoted", "camel_case")])))
    releases = files.select("dataset", "release").distinct()
    schema = (schema_conformance(heads, releases, rs.contract)
              .filter(F.col("status") != "present")
              .select("dataset", "release", F.lit("schema").alias("section"), "column_name",
                      F.col("status").alias("kind"), F.lit(1).cast("bigint").alias("value")))
    repairs = rs.repairs
    fixes = repairs.select("dataset", "release",
                           F.when(F.col("kind") == "unparseable", F.lit("parse"))
                           .otherwise(F.lit("fix")).alias("section"),
                           "column_name", "kind", F.col("n").cast("bigint").alias("value"))
    return header.unionByName(schema).unionByName(fixes).select(*FINDING_COLUMNS)


def findings_from_metrics(layout, schema_rows: list[dict], repair_rows: list[dict],
                          releases: list[str]) -> list[dict]:
    """The same findings as :func:`format_findings`, from a run's already collected metrics."""
    out = []
    for release in releases:
        heads = [h for h in layout.headers if h.release == release]
        for kind, n in (("quoted", sum(h.quoted for h in heads)), ("camel_case", sum(h.camel_case for h in heads))):
            out.append({"dataset": layout.dataset, "release": release, "section": "header",
                        "column_name": None, "kind": kind, "value": n})
    for r in schema_rows:
        if r["status"] != "present" and r["release"] in releases:
            out.append({"dataset": r["dataset"], "release": r["release"], "section": "schema",
                        "column_name": r["column_name"], "kind": r["status"], "value": 1})
    for r in repair_rows:
        if r["release"] in releases:
            out.append({"dataset": r["dataset"], "release": r["release"],
                        "section": "parse" if r["kind"] == "unparseable" else "fix",
                        "column_name": r["column_name"], "kind": r["kind"], "value": r["n"]})
    return out


def side_by_side(findings: list[dict], previous: str, current: str) -> list[dict]:
    """Format drift rows from findings: previous and current values, 0 when absent, both-0 rows dropped."""
    table: dict[tuple, dict] = {}
    for f in findings:
        key = (f["dataset"], f["section"], f["column_name"], f["kind"])
        row = table.setdefault(key, {"dataset": key[0], "section": key[1], "column_name": key[2],
                                     "kind": key[3], "previous": 0, "current": 0})
        if f["release"] == previous:
            row["previous"] += int(f["value"])
        elif f["release"] == current:
            row["current"] += int(f["value"])
    rows = [r for r in table.values() if r["previous"] or r["current"]]
    return sorted(rows, key=lambda r: (r["section"], r["column_name"] or "", r["kind"]))
