"""Jobs over a folder of delivery tables: each is a function of (spark, data_dir) returning a DataFrame.

The folder holds ``release_files``, the line tables and the three contract
tables as Parquet. "Current" and "previous" are the last two releases of a
dataset by label (labels sort as text in time order).
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from release_audit.operators import compare as C
from release_audit.operators.checksum import checksum_audit, file_digests
from release_audit.operators.conform import fix_counts, parse_failures
from release_audit.operators.dropped import explain_dropped
from release_audit.operators.drift import format_drift as side_by_side, null_rate_drift_between
from release_audit.operators.headers import (header_names as header_names_op, header_styles as header_styles_op,
                                             release_profile, schema_conformance as schema_conformance_op)
from release_audit.operators.identity import with_key_count, with_snapshot_key
from release_audit.operators.lineage import cluster_table, connected_components, node_id, node_rank, node_row
from release_audit.operators.preview import changed_routes, check_conditions, with_severities
from release_audit.operators.routing import (clean_rows, quality_gate as quality_gate_op, quarantine_rows,
                                             routing_reason_counts as routing_reason_counts_op,
                                             split_counts as split_counts_op)
from release_audit.operators.rules import rule_failures as rule_failures_op, rule_summary as rule_summary_op
from release_audit.operators.scorecards import (change_scorecard, failures_by_group, personal_values, quality_scorecard,
                                                table_exposure, text_exposure)
from release_audit.operators.sketches import approx_distinct_keys as approx_distinct_op
from release_audit.operators.sketches import approx_quantiles, frequent_values
from release_audit.functions.keys import snapshot_key
from release_audit.plans.audit import run_audit
from release_audit.plans.drift import format_findings
from release_audit.plans.release import Deliveries, ReleaseSet
from release_audit.session import new_run_dir, stage
from release_audit.sinks.outputs import write_rows
from release_audit.sources.lines import header_lines, manifest, with_files

DATASETS = ("loans", "retail")


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def deliveries(spark: SparkSession, data_dir: str) -> Deliveries:
    return Deliveries.from_dir(spark, data_dir)


def current_set(d: Deliveries, dataset: str) -> ReleaseSet:
    return d.release_set(dataset, [d.pair(dataset)[1]])


def pair_sets(d: Deliveries, dataset: str) -> tuple[ReleaseSet, str, str]:
    prev, cur = d.pair(dataset)
    return d.release_set(dataset, [prev, cur]), prev, cur


def keyed_pair(d: Deliveries, dataset: str, carry: list[str]) -> tuple[DataFrame, str | None, str]:
    """``release, row_id, snapshot_key`` and the carried columns of the last two releases; nothing else is typed or stored."""
    rs, prev, cur = pair_sets(d, dataset)
    rows = with_snapshot_key(rs.typed, rs.contract.snapshot_key)
    return rows.select("release", "row_id", *dict.fromkeys(["snapshot_key", *carry])), prev, cur


def matching_for(d: Deliveries, dataset: str, carry: list[str] | None = None) -> DataFrame:
    """``record_matching`` of the last two releases; only the key and the carried columns are typed and stored."""
    carry = carry or []
    rows, prev, cur = keyed_pair(d, dataset, carry)
    rows = with_key_count(stage(rows, f"{new_run_dir(d.spark, dataset)}/keys"), by=["release"])
    return C.record_matching(rows.filter(F.col("release") == prev), rows.filter(F.col("release") == cur), carry)


def tracked_for(d: Deliveries, dataset: str, carry: list[str]) -> DataFrame:
    """Matched, dropped and new records of the last two releases."""
    carry = list(dict.fromkeys(carry))
    return C.tracked_records(*keyed_pair(d, dataset, carry), carry)


# ---- reading and typing -----------------------------------------------------

def raw_release(spark: SparkSession, data_dir: str, dataset: str, release: str | None = None) -> DataFrame:
    d = deliveries(spark, data_dir)
    release = release or d.pair(dataset)[1]
    rs = d.release_set(dataset, [release])
    return rs.raw.select("row_id", "file_name", *rs.layout.columns)


def loans_raw_records(spark: SparkSession, data_dir: str, release: str | None = None) -> DataFrame:
    """The loans release as text records (the current release unless one is named)."""
    return raw_release(spark, data_dir, "loans", release)


def retail_raw_records(spark: SparkSession, data_dir: str, release: str | None = None) -> DataFrame:
    """The retail release as text records (the current release unless one is named)."""
    return raw_release(spark, data_dir, "retail", release)


def typed_release(spark: SparkSession, data_dir: str, dataset: str, release: str | None = None) -> DataFrame:
    d = deliveries(spark, data_dir)
    release = release or d.pair(dataset)[1]
    rs = d.release_set(dataset, [release])
    return rs.typed.select("row_id", *rs.contract.column_names)


def loans_typed_records(spark: SparkSession, data_dir: str, release: str | None = None) -> DataFrame:
    return typed_release(spark, data_dir, "loans", release)


def retail_typed_records(spark: SparkSession, data_dir: str, release: str | None = None) -> DataFrame:
    return typed_release(spark, data_dir, "retail", release)


def all_heads(d: Deliveries) -> DataFrame:
    return union_all([header_lines(d.lines[ds], manifest(d.files, ds)) for ds in DATASETS])


def header_names(spark: SparkSession, data_dir: str) -> DataFrame:
    d = deliveries(spark, data_dir)
    return header_names_op(all_heads(d), d.contracts)


def header_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    return header_styles_op(all_heads(deliveries(spark, data_dir)))


def schema_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    d = deliveries(spark, data_dir)
    releases = d.files.select("dataset", "release").distinct()
    return union_all([schema_conformance_op(header_lines(d.lines[ds], manifest(d.files, ds)), releases,
                                            d.contracts[ds]) for ds in DATASETS])


def release_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    d = deliveries(spark, data_dir)
    out = []
    for ds in DATASETS:
        rs = d.release_set(ds)
        out.append(release_profile(manifest(d.files, ds), rs.typed, rs.contract.as_of_column))
    return union_all(out)


def file_checksum_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    d = deliveries(spark, data_dir)
    lines = union_all([with_files(d.lines[ds], manifest(d.files, ds)).select("file_id", "line_no", "text")
                       for ds in DATASETS])
    return checksum_audit(d.files, file_digests(lines))


def normalization_fix_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    d = deliveries(spark, data_dir)
    return union_all([fix_counts(d.release_set(ds).repairs) for ds in DATASETS])


def parse_failure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    d = deliveries(spark, data_dir)
    return union_all([parse_failures(d.release_set(ds).repairs) for ds in DATASETS])


def snapshot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    d = deliveries(spark, data_dir)
    return union_all([d.release_set(ds).keyed.select("dataset", "release", "row_id", "snapshot_key", "key_count")
                      for ds in DATASETS])


# ---- rules and routing ------------------------------------------------------

def rule_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    d = deliveries(spark, data_dir)
    out = []
    for ds in DATASETS:
        rs = current_set(d, ds)
        out.append(rule_failures_op(rs.flagged, rs.contract, keep=("dataset",)))
    return union_all(out)


def rule_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    d = deliveries(spark, data_dir)
    out = []
    for ds in DATASETS:
        rs = current_set(d, ds)
        out.append(rule_summary_op(rs.flagged, rs.contract))
    return union_all(out)


def row_status(spark: SparkSession, data_dir: str) -> DataFrame:
    d = deliveries(spark, data_dir)
    return union_all([current_set(d, ds).status.select(
        "dataset", "row_id", "has_error", "has_warning", "error_rules", "warning_rules") for ds in DATASETS])


def written_rows(rs: ReleaseSet, kind: str) -> DataFrame:
    """Writes the ``clean`` or ``quarantine`` table of a release in row order and reads it back."""
    rows = {"clean": clean_rows, "quarantine": quarantine_rows}[kind](rs.status, rs.contract)
    return rs.deliveries.spark.read.parquet(write_rows(rows, f"{rs.run_dir}/{kind}"))


def loans_clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return written_rows(current_set(deliveries(spark, data_dir), "loans"), "clean")


def loans_quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return written_rows(current_set(deliveries(spark, data_dir), "loans"), "quarantine")


def retail_clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return written_rows(current_set(deliveries(spark, data_dir), "retail"), "clean")


def retail_quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return written_rows(current_set(deliveries(spark, data_dir), "retail"), "quarantine")


def current_split_counts(d: Deliveries) -> DataFrame:
    return union_all([split_counts_op(current_set(d, ds).status, ds) for ds in DATASETS])


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_split_counts(deliveries(spark, data_dir))


def quality_gate(spark: SparkSession, data_dir: str, max_quarantine_rate: float | None = 0.01,
                 max_flagged_rate: float | None = 0.05) -> DataFrame:
    """Judges the current releases once their clean and quarantine tables are written."""
    counts = []
    for dataset in DATASETS:
        rs = current_set(deliveries(spark, data_dir), dataset)
        for kind in ("clean", "quarantine"):
            written_rows(rs, kind)
        counts.append(split_counts_op(rs.status, dataset))
    return quality_gate_op(union_all(counts), max_quarantine_rate, max_flagged_rate)


def routing_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    d = deliveries(spark, data_dir)
    return union_all([routing_reason_counts_op(current_set(d, ds).status) for ds in DATASETS])


def lender_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_scorecard(current_set(deliveries(spark, data_dir), "loans").status, "lender_id")


def rule_failures_by_fiscal_year(spark: SparkSession, data_dir: str) -> DataFrame:
    rs = current_set(deliveries(spark, data_dir), "loans")
    return failures_by_group(rs.flagged, rs.contract, "approval_fy")


def pii_exposure_check(spark: SparkSession, data_dir: str) -> DataFrame:
    d = deliveries(spark, data_dir)
    rs = current_set(d, "loans")
    contract = rs.contract
    personal = personal_values(rs.typed, contract.pii_columns)
    sets = [rs, *(current_set(d, ds) for ds in DATASETS if ds != "loans")]
    examples = [r.example for x in sets for r in rule_summary_op(x.flagged, x.contract).select("example").collect()]
    return union_all([
        table_exposure(written_rows(rs, "clean"), personal, contract.pii_columns, "clean"),
        table_exposure(written_rows(rs, "quarantine"), personal, contract.pii_columns, "quarantine"),
        text_exposure(examples, personal, "examples")])


# ---- comparison -------------------------------------------------------------

# Records per release pair, as one DuckDB statement over the manifest and line tables.
ROW_COUNT_CHANGE_SQL = """
WITH ranked AS (
  SELECT dataset, release, DENSE_RANK() OVER (PARTITION BY dataset ORDER BY release DESC) AS age
  FROM (SELECT DISTINCT dataset, release FROM release_files)),
records AS (
  SELECT f.dataset, f.release, COUNT(*) AS n FROM release_files f
  JOIN (SELECT file_id FROM loan_lines WHERE line_no > 1
        UNION ALL SELECT file_id FROM retail_lines WHERE line_no > 1) l USING (file_id)
  GROUP BY f.dataset, f.release)
SELECT r.dataset,
       COALESCE(SUM(CASE WHEN r.age = 2 THEN c.n END), 0)::BIGINT AS previous,
       COALESCE(SUM(CASE WHEN r.age = 1 THEN c.n END), 0)::BIGINT AS current,
       (COALESCE(SUM(CASE WHEN r.age = 1 THEN c.n END), 0)
        - COALESCE(SUM(CASE WHEN r.age = 2 THEN c.n END), 0))::BIGINT AS change
FROM ranked r LEFT JOIN records c ON c.dataset = r.dataset AND c.release = r.release
WHERE r.age <= 2 GROUP BY r.dataset
"""


def row_count_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per release come straight from line counts: every line after the header is a record."""
    d = deliveries(spark, data_dir)
    out = []
    for ds in DATASETS:
        prev, cur = d.pair(ds)
        files = manifest(d.files, ds, [prev, cur])
        lines = with_files(d.lines[ds].filter(F.col("line_no") > 1).select("file_id"), files)
        counts = lines.agg(F.count_if(F.col("release") == prev).alias("previous"),
                           F.count_if(F.col("release") == cur).alias("current"))
        out.append(counts.select(F.lit(ds).alias("dataset"), F.col("previous").cast("bigint"),
                                 F.col("current").cast("bigint"),
                                 (F.col("current") - F.col("previous")).cast("bigint").alias("change")))
    return union_all(out)


def record_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    d = deliveries(spark, data_dir)
    return union_all([matching_for(d, ds).select(
        F.lit(ds).alias("dataset"), "match_class", "previous_row_id", "current_row_id") for ds in DATASETS])


def match_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    d = deliveries(spark, data_dir)
    return union_all([C.match_counts(*keyed_pair(d, ds, []), ds) for ds in DATASETS])


def loans_added_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    d = deliveries(spark, data_dir)
    group = d.contracts["loans"].single("group_field")
    return C.added_by_group(tracked_for(d, "loans", [group]), group)


def changed_field_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    d = deliveries(spark, data_dir)
    out = []
    for ds in DATASETS:
        fields = d.contracts[ds].tracked_fields
        out.append(C.changed_field_counts(C.matched_pairs(tracked_for(d, ds, fields)), fields, ds))
    return union_all(out)


def loans_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    d = deliveries(spark, data_dir)
    status = d.contracts["loans"].status_field
    return C.status_transitions(C.matched_pairs(tracked_for(d, "loans", [status])), status)


def loans_changes_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    d = deliveries(spark, data_dir)
    c = d.contracts["loans"]
    field, status = c.single("breakdown_field"), c.status_field
    return C.changes_by_status(C.matched_pairs(tracked_for(d, "loans", [field, status])), field, status)


def loans_reopened_records(spark: SparkSession, data_dir: str) -> DataFrame:
    d = deliveries(spark, data_dir)
    c = d.contracts["loans"]
    status = c.status_field
    return C.reopened_records(C.matched_pairs(tracked_for(d, "loans", [status])), status,
                              c.setting("resolved"), c.setting("reopened"))


def loans_probable_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    d = deliveries(spark, data_dir)
    c = d.contracts["loans"]
    return C.probable_revisions(tracked_for(d, "loans", c.snapshot_key), c.snapshot_key, c.loose_key)


def loans_revision_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    d = deliveries(spark, data_dir)
    c = d.contracts["loans"]
    return C.revision_candidates(tracked_for(d, "loans", c.snapshot_key), c.snapshot_key, c.loose_key)


def dropped_loans_explained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each loan of the previous release is not in the current one."""
    d = deliveries(spark, data_dir)
    c = d.contracts["loans"]
    matching = stage(matching_for(d, "loans", [*c.snapshot_key, "snapshot_key"]), f"{new_run_dir(spark, 'dropped')}/matching")
    return explain_dropped(matching, c.snapshot_key, c.loose_key)


#: Fields of a loan that change in its lifetime; the others are fixed when it is approved.
LIFETIME_FIELDS = ("loan_status", "charge_off_date", "paid_in_full_date")


def lender_change_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched loans per lender and how many of them changed, to find publishers of unstable records."""
    d = deliveries(spark, data_dir)
    fields = d.contracts["loans"].tracked_fields
    pairs = C.matched_pairs(tracked_for(d, "loans", ["lender_id", *fields]))
    return change_scorecard(pairs, "lender_id", fields, LIFETIME_FIELDS)


def loan_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    d = deliveries(spark, data_dir)
    c = d.contracts["loans"]
    fields = c.tracked_fields
    carry = fields + ([c.status_field] if c.status_field not in fields else [])
    return C.change_log(C.matched_pairs(tracked_for(d, "loans", carry)), fields, c.status_field)


def retail_matching_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    d = deliveries(spark, data_dir)
    date = d.contracts["retail"].as_of_column
    return C.matching_by_month(matching_for(d, "retail", [date]), date)


def null_rate_drift(spark: SparkSession, data_dir: str, threshold: float = 0.01) -> DataFrame:
    d = deliveries(spark, data_dir)
    out = []
    for ds in DATASETS:
        rs, prev, cur = pair_sets(d, ds)
        out.append(null_rate_drift_between(rs.typed, rs.contract, prev, cur, threshold))
    return union_all(out)


def format_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    d = deliveries(spark, data_dir)
    out = []
    for ds in DATASETS:
        rs, prev, cur = pair_sets(d, ds)
        out.append(side_by_side(format_findings(d, rs), prev, cur))
    return union_all(out)


# ---- sketches and lineage -----------------------------------------------------

def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated from the key columns alone, in one pass over the lines: nothing else is typed, and nothing is stored."""
    d, out = deliveries(spark, data_dir), []
    for ds in DATASETS:
        rs = d.release_set(ds)
        out.append(approx_distinct_op(with_snapshot_key(rs.typed, rs.contract.snapshot_key)))
    return union_all(out)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    rs = deliveries(spark, data_dir).release_set("loans")
    return approx_quantiles(rs.typed, ["gross_approval", "sba_guaranteed"], by=("release",))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    rs = current_set(deliveries(spark, data_dir), "loans")
    return frequent_values(rs.typed, ["lender_id", "project_state", "bank_state", "naics_code"])


def record_lineage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan records of both releases joined into clusters by shared keys and probable revisions."""
    d = deliveries(spark, data_dir)
    c = d.contracts["loans"]
    prev, cur = d.pair("loans")
    loose = c.loose_key
    m = matching_for(d, "loans", ["snapshot_key", *loose])

    def record(prefix: str, id_col: str, rank: int) -> Column:
        return F.when(F.col(id_col).isNotNull(), F.struct(
            node_id(F.lit(rank), F.col(id_col)).alias("node"), F.col(f"{prefix}snapshot_key").alias("key_group"),
            *[F.col(f"{prefix}{k}").alias(f"loose__{k}") for k in loose]))

    rows = m.select("match_class", F.inline(F.array_compact(F.array(
        record("p_", "previous_row_id", 0), record("c_", "current_row_id", 1)))))
    loose_ok = F.col("match_class").isin("only_previous", "only_current")
    for k in loose:
        loose_ok = loose_ok & F.col(f"loose__{k}").isNotNull()
    group = snapshot_key(rows, [f"loose__{k}" for k in loose]) if loose else F.lit(None).cast("string")
    # Stored, as the steps below read the records several times and would match them anew each time.
    nodes = stage(rows.select("node", "key_group", "match_class", F.when(loose_ok, group).alias("loose_group")),
                  f"{new_run_dir(spark, 'lineage')}/nodes")
    eligible = (nodes.filter(F.col("loose_group").isNotNull()).groupBy("loose_group")
                .agg(((F.count_if(F.col("match_class") == "only_current") > 0)
                      & (F.count_if(F.col("match_class") == "only_previous") > 0)).alias("linked")))
    # Most records have no loose group; they stay out of the join, where they would all meet in one task.
    grouped = (nodes.filter(F.col("loose_group").isNotNull()).join(eligible, "loose_group")
               .select("node", "key_group", F.when(F.col("linked"), F.col("loose_group")).alias("loose_group")))
    nodes = grouped.unionByName(nodes.filter(F.col("loose_group").isNull()).select("node", "key_group", "loose_group"))
    clusters = cluster_table(connected_components(nodes, ["key_group", "loose_group"]))
    labels = [prev, cur]
    release_of = lambda n: F.element_at(F.array(*[F.lit(x) for x in labels]), node_rank(n) + 1)
    return clusters.select(release_of(F.col("node")).alias("release"), node_row(F.col("node")).alias("row_id"),
                           release_of(F.col("component")).alias("cluster_release"),
                           node_row(F.col("component")).alias("cluster_row_id"), "cluster_size")


#: Severities under which adopting stricter rules for loans is tried out.
PROPOSED_SEVERITIES = {"V6": "error", "K1": "warning"}


def contract_change_preview(spark: SparkSession, data_dir: str, severities: Mapping[str, str] = PROPOSED_SEVERITIES) -> DataFrame:
    """Current loans that would be routed differently if some rules had other severities."""
    d = deliveries(spark, data_dir)
    own = d.contracts["loans"]
    proposed = with_severities(own, severities)
    check_conditions(spark, proposed)
    return changed_routes(current_set(d, "loans").keyed, own, proposed)


# ---- whole runs -------------------------------------------------------------

GATE_LIMITS = {"max_quarantine_rate": 0.01, "max_flagged_rate": 0.05}

LOANS_COMPARISON = ("previous_rows", "current_rows", "quarantined", "flagged", "clean", "matched",
                    "only_previous", "only_current", "ambiguous_previous", "ambiguous_current",
                    "changed_records", "reopened", "probable_revisions")
RETAIL_COMPARISON = LOANS_COMPARISON[:-2]


def _audit(spark: SparkSession, data_dir: str, dataset: str, compare: bool):
    d = deliveries(spark, data_dir)
    kind = "comparison" if compare else "audit"
    return run_audit(d, dataset, new_run_dir(spark, f"{dataset}-{kind}"), compare=compare, **GATE_LIMITS)


def loans_release_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audits the current loans release end to end; one routed row per record."""
    return _audit(spark, data_dir, "loans", False).rows


def retail_release_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audits the current retail release end to end with the same engine; one routed row per record."""
    return _audit(spark, data_dir, "retail", False).rows


def _summary_frame(spark: SparkSession, summary: dict, columns) -> DataFrame:
    schema = ", ".join(f"{c} bigint" for c in columns)
    return spark.createDataFrame([tuple(int(summary[c]) for c in columns)], schema)


def loans_release_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full two-release loans run; one summary row."""
    return _summary_frame(spark, _audit(spark, data_dir, "loans", True).summary, LOANS_COMPARISON)


def retail_release_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full two-release retail run; one summary row."""
    return _summary_frame(spark, _audit(spark, data_dir, "retail", True).summary, RETAIL_COMPARISON)


def audit_metrics_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the two-release audit of every dataset and returns each written JSON document."""
    out = []
    for ds in DATASETS:
        outcome = _audit(spark, data_dir, ds, True)
        out.append(spark.read.text(outcome.metrics_path)
                   .select(F.lit(ds).alias("dataset"), F.col("value").alias("document")))
    return union_all(out)


def out_of_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files that landed after a later release of their dataset had started arriving."""
    from release_audit.streaming.arrivals import out_of_order_files as find
    return find(deliveries(spark, data_dir).files)
