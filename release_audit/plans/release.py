"""A dataset's releases as lazily built stages: raw text, typed, keyed, checked and routed.

``Deliveries`` holds the input tables; ``ReleaseSet`` builds the stages of one
or more releases of one dataset from them, sharing a single scan of the line
table for all chosen releases.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession

from release_audit.contract import Contract, load_contracts
from release_audit.functions.text import canonical_name
from release_audit.operators.conform import (REPAIR_SCHEMA, observed_repairs, repair_counts, repair_rows,
                                            typed_records, typed_with_raw)
from release_audit.operators.identity import with_key_count, with_snapshot_key
from release_audit.operators.rules import evaluate_rules, with_row_status
from release_audit.session import new_run_dir, stage
from release_audit.sources.lines import ReleaseLayout, raw_records, read_layout

# The line table that holds each dataset's files.
LINE_TABLES = {"loans": "loan_lines", "retail": "retail_lines"}


@dataclass
class Deliveries:
    """The manifest, the line tables per dataset and the contracts."""

    files: DataFrame
    lines: Mapping[str, DataFrame]
    contracts: Mapping[str, Contract]
    _layouts: dict = field(default_factory=dict, repr=False)

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str,
                 line_tables: Mapping[str, str] = LINE_TABLES) -> "Deliveries":
        def read(name: str) -> DataFrame:
            return spark.read.parquet(f"{data_dir}/{name}.parquet")

        contracts = load_contracts(read("contract_columns"), read("contract_rules"),
                                   read("contract_settings"))
        return cls(read("release_files"), {d: read(t) for d, t in line_tables.items()}, contracts)

    @property
    def spark(self) -> SparkSession:
        return self.files.sparkSession

    def layout(self, dataset: str) -> ReleaseLayout:
        if dataset not in self._layouts:
            self._layouts[dataset] = read_layout(self.files, self.lines[dataset], dataset,
                                                 self.file_count(dataset))
        return self._layouts[dataset]

    @cached_property
    def file_counts(self) -> dict[tuple[str, str], int]:
        """Files per (dataset, release): one small aggregate of the manifest, collected once."""
        rows = self.files.groupBy("dataset", "release").count().collect()
        return {(r.dataset, r.release): r["count"] for r in rows
                if r.dataset is not None and r.release is not None}

    @cached_property
    def release_labels(self) -> dict[str, list[str]]:
        """Release labels per dataset in time order (labels sort as text in time order)."""
        out: dict[str, list[str]] = {}
        for dataset, release in self.file_counts:
            out.setdefault(dataset, []).append(release)
        return {k: sorted(v) for k, v in out.items()}

    def file_count(self, dataset: str, releases: Sequence[str] | None = None) -> int:
        return sum(n for (d, r), n in self.file_counts.items()
                   if d == dataset and (releases is None or r in releases))

    def releases(self, dataset: str) -> list[str]:
        return list(self.release_labels.get(dataset, []))

    def pair(self, dataset: str) -> tuple[str | None, str]:
        """(previous, current): the last two releases of the dataset."""
        labels = self.releases(dataset)
        if not labels:
            raise ValueError(f"no release of {dataset!r} in the manifest")
        return (labels[-2] if len(labels) > 1 else None), labels[-1]

    def release_set(self, dataset: str, releases: Sequence[str] | None = None,
                    work_dir: str | None = None, observe_repairs: bool = False) -> "ReleaseSet":
        return ReleaseSet(self, dataset, None if releases is None else list(releases), work_dir,
                          observe_repairs)


@dataclass
class ReleaseSet:
    deliveries: Deliveries
    dataset: str
    releases: list[str] | None = None
    work_dir: str | None = None
    observe_repairs: bool = False

    @property
    def contract(self) -> Contract:
        return self.deliveries.contracts[self.dataset]

    @property
    def layout(self) -> ReleaseLayout:
        return self.deliveries.layout(self.dataset)

    @cached_property
    def raw(self) -> DataFrame:
        """Raw text records with ``dataset, release, file_name, row_id`` and one column per header."""
        return raw_records(self.deliveries.files, self.deliveries.lines[self.dataset], self.dataset,
                           self.releases, self.layout,
                           file_count=self.deliveries.file_count(self.dataset, self.releases))

    @cached_property
    def typed(self) -> DataFrame:
        return typed_records(self.raw, self.contract, keep=("dataset", "release"))

    @cached_property
    def keyed(self) -> DataFrame:
        """Typed rows plus ``snapshot_key`` and ``key_count`` (per release).

        The typed rows and their key are staged as a table once, so the lines are
        parsed a single time: the share counts and every later check, route and
        comparison read the stored columns, and filters of later stages meet the
        table scan instead of being pushed back into the parser. Repair counts are
        observed during the same write. Personal columns that no rule reads are not stored.
        """
        typed = self.typed
        if self.observe_repairs:
            labels = self.releases or self.deliveries.releases(self.dataset)
            wide = typed_with_raw(self.raw, self.contract, keep=("dataset", "release"))
            aggs, self._repair_labels = observed_repairs(wide, self.contract, labels)
            if aggs:
                self._repair_observation = Observation()
                wide = wide.observe(self._repair_observation, *aggs)
            typed = wide.select(*self.typed.columns)
        rows = with_snapshot_key(typed.drop(*self.contract.unread_pii_columns), self.contract.snapshot_key)
        staged = stage(rows, f"{self.run_dir}/typed")
        return with_key_count(staged, by=("dataset", "release"))

    @cached_property
    def run_dir(self) -> str:
        return self.work_dir or new_run_dir(self.deliveries.spark, f"{self.dataset}")

    @cached_property
    def flagged(self) -> DataFrame:
        return evaluate_rules(self.keyed, self.contract)

    @cached_property
    def status(self) -> DataFrame:
        return with_row_status(self.flagged, self.contract)

    @cached_property
    def repairs(self) -> DataFrame:
        """Repair and parse-failure counts, computed once per set.

        Taken from the counts observed while the typed rows were staged when that
        has happened; otherwise one aggregate over the raw text.
        """
        spark = self.deliveries.spark
        observation = getattr(self, "_repair_observation", None)
        if "keyed" in self.__dict__ and observation is not None:
            rows = repair_rows(self.dataset, observation.get, self._repair_labels)
            return spark.createDataFrame(rows, REPAIR_SCHEMA)
        counts = repair_counts(self.raw, self.contract)
        return spark.createDataFrame(counts.collect(), counts.schema)

    def missing_required(self) -> dict[str, list[str]]:
        """Per release, required contract columns whose header no file of the release has."""
        out = {}
        labels = self.releases or sorted({h.release for h in self.layout.headers})
        for label in labels:
            present = self.layout.release_columns(label)
            missing = [c.name for c in self.contract.columns
                       if c.required and canonical_name(c.source_header) not in present]
            if missing:
                out[label] = missing
        return out

    def require_columns(self) -> None:
        """Stops the run, naming the columns, when a required column is in no file of a release."""
        missing = self.missing_required()
        if missing:
            detail = "; ".join(f"{rel}: {', '.join(cols)}" for rel, cols in missing.items())
            raise ValueError(f"{self.dataset}: required column missing from every file ({detail})")
