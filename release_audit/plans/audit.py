"""The whole audit of a release, optionally compared with the release before it.

Order of work, as a data team would run it:

1. Read the headers of every file; stop before any output if a required
   column is in no file of a release, naming it.
2. Type and key both releases in one scan of the line table and stage the
   keyed rows as a table under the run folder (one lineage cut that every
   later step reads, so a lost executor never reaches back to the text).
3. Evaluate every rule on the current release in one projection, route the
   rows, stage the routed rows, and write the clean and quarantine tables
   (personal columns removed) in row order.
4. Compute the metrics: schema report, repairs, rule summary, split counts,
   matching, changes, reopened records, probable revisions and drift. Each is
   an aggregate over the staged tables; only these small results reach the
   driver.
5. Judge the quality gate, after the tables are written, and write every
   metric as one strict JSON document.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, functions as F

from release_audit.operators import compare as C
from release_audit.operators.drift import null_rate_drift_between
from release_audit.operators.headers import schema_conformance
from release_audit.operators.routing import clean_rows, quality_gate, quarantine_rows, split_counts
from release_audit.operators.rules import evaluate_rules, rule_summary, with_row_status
from release_audit.plans.drift import findings_from_metrics, side_by_side
from release_audit.plans.release import Deliveries
from release_audit.session import stage
from release_audit.sinks.outputs import records, write_document, write_rows
from release_audit.sources.lines import header_lines, manifest

AUDIT_COLUMNS = ("row_id", "snapshot_key", "key_count", "quarantined", "flagged", "error_rules", "warning_rules")


@dataclass
class AuditOutcome:
    dataset: str
    previous: str | None
    current: str
    out_dir: str
    rows: DataFrame
    summary: dict
    gate: list[dict]
    metrics: dict = field(repr=False, default_factory=dict)

    @property
    def clean_path(self) -> str:
        return f"{self.out_dir}/clean"

    @property
    def quarantine_path(self) -> str:
        return f"{self.out_dir}/quarantine"

    @property
    def metrics_path(self) -> str:
        return f"{self.out_dir}/metrics"


def run_audit(d: Deliveries, dataset: str, out_dir: str, *, compare: bool = True,
              max_quarantine_rate: float | None = None, max_flagged_rate: float | None = None,
              drift_threshold: float = 0.01) -> AuditOutcome:
    """Audits the current release of ``dataset`` (and compares it with the previous one) into ``out_dir``."""
    previous, current = d.pair(dataset)
    if not compare:
        previous = None
    labels = [previous, current] if previous else [current]
    rs = d.release_set(dataset, labels, work_dir=f"{out_dir}/_stage", observe_repairs=True)
    contract = rs.contract
    rs.require_columns()

    keyed = rs.keyed
    cur = keyed.filter(F.col("release") == current)
    status = stage(with_row_status(evaluate_rules(cur, contract), contract), f"{out_dir}/_stage/status")
    write_rows(clean_rows(status, contract), f"{out_dir}/clean")
    write_rows(quarantine_rows(status, contract), f"{out_dir}/quarantine")

    counts = split_counts(status, dataset)
    split = records(counts)[0]
    metrics: dict = {"dataset": dataset, "previous_release": previous, "current_release": current}
    files = manifest(d.files, dataset, labels)
    releases = files.select("dataset", "release").distinct()
    # Small metric tables are sorted on the driver after collection.
    metrics["schema"] = sorted(records(schema_conformance(header_lines(d.lines[dataset], files), releases,
                                                          contract)),
                               key=lambda r: (r["release"], r["column_name"]))
    metrics["repairs"] = sorted(records(rs.repairs), key=lambda r: (r["release"], r["column_name"], r["kind"]))
    metrics["rule_summary"] = sorted(records(rule_summary(status, contract)), key=lambda r: r["position"])
    metrics["split"] = split
    summary = {"current_rows": split["rows"], "quarantined": split["quarantined"],
               "flagged": split["flagged"], "clean": split["clean"]}

    if previous:
        prev = keyed.filter(F.col("release") == previous)
        tracked = contract.tracked_fields
        status_field = contract.status_field
        carry = list(dict.fromkeys(tracked + contract.snapshot_key +
                                   [x for x in (status_field, contract.single("group_field"),
                                                contract.single("breakdown_field")) if x]))
        matching = stage(C.record_matching(prev, cur, carry), f"{out_dir}/_stage/matching")
        pairs = C.matched_pairs(matching)
        # Class counts, changed records and per-field changes in one aggregate over the matching.
        is_pair = F.col("match_class") == "matched"
        fused = records(matching.agg(
            *[F.count_if(F.col("match_class") == k).cast("bigint").alias(k) for k in C.MATCH_CLASSES],
            F.count_if(is_pair & C.any_changed(tracked)).cast("bigint").alias("changed_records"),
            *[F.count_if(is_pair & C.differs(F.col(f"p_{f}"), F.col(f"c_{f}"))).cast("bigint").alias(f"field__{f}")
              for f in tracked]))[0]
        match = {"dataset": dataset, **{k: fused[k] for k in C.MATCH_CLASSES}}
        comparison = {"matching": match,
                      "changed_records": fused["changed_records"],
                      "changed_fields": [{"dataset": dataset, "field": f, "changed": fused[f"field__{f}"]}
                                         for f in tracked]}
        if contract.single("group_field"):
            comparison["added_by_group"] = records(C.added_by_group(matching, contract.single("group_field")))
        if status_field:
            comparison["status_transitions"] = records(C.status_transitions(pairs, status_field))
            reopened = C.reopened_records(pairs, status_field, contract.setting("resolved"),
                                          contract.setting("reopened"))
            comparison["reopened"] = reopened.count()
            if contract.single("breakdown_field"):
                comparison["changes_by_status"] = records(
                    C.changes_by_status(pairs, contract.single("breakdown_field"), status_field))
        if contract.loose_key:
            comparison["probable_revisions"] = records(
                C.probable_revisions(matching, contract.snapshot_key, contract.loose_key))[0]
        metrics["comparison"] = comparison
        metrics["null_rate_drift"] = records(null_rate_drift_between(keyed, contract, previous, current,
                                                                     drift_threshold))
        metrics["format_drift"] = side_by_side(
            findings_from_metrics(rs.layout, metrics["schema"], metrics["repairs"], labels), previous, current)
        summary = {"previous_rows": match["matched"] + match["only_previous"] + match["ambiguous_previous"],
                   **summary,
                   **{k: match[k] for k in C.MATCH_CLASSES},
                   "changed_records": comparison["changed_records"]}
        if status_field:
            summary["reopened"] = comparison["reopened"]
        if contract.loose_key:
            summary["probable_revisions"] = comparison["probable_revisions"]["revisions"]

    # The gate is judged only now, after the clean and quarantine tables exist.
    gate = records(quality_gate(counts, max_quarantine_rate, max_flagged_rate))
    metrics["gate"] = gate
    write_document(d.spark, metrics, f"{out_dir}/metrics")

    rows = status.select("row_id", "snapshot_key", "key_count", F.col("has_error").alias("quarantined"),
                         (F.col("has_warning") & ~F.col("has_error")).alias("flagged"),
                         "error_rules", "warning_rules")
    return AuditOutcome(dataset, previous, current, out_dir, rows, summary, gate, metrics)
