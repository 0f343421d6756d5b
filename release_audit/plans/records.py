"""Audits the records of one release, wherever they were read from."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from release_audit.contract import Contract
from release_audit.functions.text import canonical_name
from release_audit.operators.conform import typed_records
from release_audit.operators.identity import with_key_count, with_snapshot_key
from release_audit.operators.routing import clean_rows, quarantine_rows
from release_audit.operators.rules import evaluate_rules, with_row_status
from release_audit.session import stage
from release_audit.sinks.outputs import write_rows


def audit_records(raw: DataFrame, contract: Contract, out_dir: str) -> DataFrame:
    """Types, keys, checks and routes text records, and writes the ``clean`` and ``quarantine`` tables below ``out_dir``.

    ``raw`` has ``row_id`` and one text column per canonical header. Returns the typed rows with
    their status and ``route``: quarantine, flagged or clean. A missing required column stops the
    run before anything is written.
    """
    missing = [c.name for c in contract.columns if c.required and canonical_name(c.source_header) not in raw.columns]
    if missing:
        raise ValueError(f"{contract.dataset}: required column missing from every file ({', '.join(missing)})")
    typed = typed_records(raw, contract).drop(*contract.unread_pii_columns)
    keyed = with_key_count(stage(with_snapshot_key(typed, contract.snapshot_key), f"{out_dir}/_stage/typed"))
    route = F.when(F.col("has_error"), "quarantine").when(F.col("has_warning"), "flagged").otherwise("clean")
    status = stage(with_row_status(evaluate_rules(keyed, contract), contract).withColumn("route", route), f"{out_dir}/_stage/status")
    write_rows(clean_rows(status, contract), f"{out_dir}/clean")
    write_rows(quarantine_rows(status, contract), f"{out_dir}/quarantine")
    return status
