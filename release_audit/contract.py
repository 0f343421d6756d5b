"""The data contract: columns, rules and named settings of one dataset.

A contract is small and fixed (tens of rows), so it lives on the driver as
plain Python values and is turned into Column expressions by the operators.
It can be built directly or loaded from the three contract tables
(``contract_columns``, ``contract_rules``, ``contract_settings``).
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass, field
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, functions as F

from release_audit.functions.rules import literal

DATA_TYPES = ("string", "date", "number", "integer", "boolean", "zip", "status")
SEVERITIES = ("error", "warning", "info")

# Columns every rule may read besides the typed contract columns.
ROW_COLUMNS = ("row_id", "snapshot_key", "key_count")


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    source_header: str
    data_type: str
    required: bool = False
    pii: bool = False
    position: int = 0


@dataclass(frozen=True)
class RuleSpec:
    rule_id: str
    severity: str
    predicate: str
    columns: tuple[str, ...] = ()
    check_kind: str = ""
    description: str = ""
    position: int = 0


@dataclass(frozen=True)
class Contract:
    """Everything the engine needs to know about one dataset."""

    dataset: str
    columns: tuple[ColumnSpec, ...]
    rules: tuple[RuleSpec, ...] = ()
    settings: Mapping[str, tuple[str, ...]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        names = [c.name for c in self.columns]
        if len(set(names)) != len(names):
            raise ValueError(f"{self.dataset}: duplicate column names")
        for c in self.columns:
            if c.data_type not in DATA_TYPES:
                raise ValueError(f"{self.dataset}.{c.name}: unknown type {c.data_type!r}")
        ids = [r.rule_id for r in self.rules]
        if len(set(ids)) != len(ids):
            raise ValueError(f"{self.dataset}: duplicate rule ids")
        for r in self.rules:
            if r.severity not in SEVERITIES:
                raise ValueError(f"{self.dataset}.{r.rule_id}: unknown severity {r.severity!r}")
        known = set(names)
        for key in ("snapshot_key", "loose_key", "tracked_fields", "status_field",
                    "group_field", "breakdown_field", "as_of_column", "float_id_columns"):
            for col in self.settings.get(key, ()):
                if col not in known:
                    raise ValueError(f"{self.dataset}: setting {key} names unknown column {col!r}")
        pii = set(self.pii_columns)
        for key in ("snapshot_key", "loose_key", "status_field", "group_field", "breakdown_field"):
            bad = pii.intersection(self.settings.get(key, ()))
            if bad:
                raise ValueError(f"{self.dataset}: personal column(s) {sorted(bad)} used in {key}")
        if len(self.settings.get("status_map_from", ())) != len(self.settings.get("status_map_to", ())):
            raise ValueError(f"{self.dataset}: status_map_from and status_map_to differ in length")

    # ---- derived views -------------------------------------------------
    def setting(self, name: str) -> tuple[str, ...]:
        return tuple(self.settings.get(name, ()))

    def single(self, name: str) -> str | None:
        items = self.setting(name)
        return items[0] if items else None

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def pii_columns(self) -> list[str]:
        return [c.name for c in self.columns if c.pii]

    @property
    def unread_pii_columns(self) -> list[str]:
        """Personal columns that no rule or comparison reads; they need not be stored anywhere."""
        read = set(self.tracked_fields).union(*(re.findall(r"\w+", r.predicate) for r in self.rules))
        return [c for c in self.pii_columns if c not in read]

    @property
    def public_columns(self) -> list[str]:
        return [c.name for c in self.columns if not c.pii]

    @property
    def snapshot_key(self) -> list[str]:
        return list(self.setting("snapshot_key"))

    @property
    def loose_key(self) -> list[str]:
        return list(self.setting("loose_key"))

    @property
    def tracked_fields(self) -> list[str]:
        return list(self.setting("tracked_fields"))

    @property
    def status_field(self) -> str | None:
        return self.single("status_field")

    @property
    def as_of_column(self) -> str:
        return self.single("as_of_column") or "as_of_date"

    @property
    def status_map(self) -> dict[str, str]:
        return dict(zip(self.setting("status_map_from"), self.setting("status_map_to")))

    @property
    def allowed(self) -> dict[str, tuple[str, ...]]:
        return {k[len("allowed."):]: tuple(v) for k, v in self.settings.items()
                if k.startswith("allowed.")}

    def column(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    def rules_by_severity(self, severity: str) -> list[RuleSpec]:
        return [r for r in self.rules if r.severity == severity]

    def rule_sql(self, rule: RuleSpec) -> str:
        """The rule's predicate with every ``{name}`` replaced by its quoted allowed list."""
        allowed = self.allowed

        def fill(m: re.Match) -> str:
            name = m.group(1)
            if name not in allowed:
                raise ValueError(f"{self.dataset}.{rule.rule_id}: unknown list {{{name}}}")
            return ", ".join(map(literal, allowed[name]))

        return re.sub(r"\{([A-Za-z_][A-Za-z0-9_.]*)\}", fill, rule.predicate)


def contract_from_rows(dataset: str, columns: Sequence[Mapping], rules: Sequence[Mapping],
                       settings: Sequence[Mapping]) -> Contract:
    cols = sorted((c for c in columns if c["dataset"] == dataset), key=lambda c: c["position"])
    rls = sorted((r for r in rules if r["dataset"] == dataset), key=lambda r: r["position"])
    sts = {s["setting"]: tuple(s["items"] or ()) for s in settings if s["dataset"] == dataset}
    return Contract(
        dataset=dataset,
        columns=tuple(ColumnSpec(c["column_name"], c["source_header"], c["data_type"],
                                 bool(c["required"]), bool(c["pii"]), int(c["position"]))
                      for c in cols),
        rules=tuple(RuleSpec(r["rule_id"], r["severity"], r["predicate"],
                             tuple(r["columns"] or ()), r["check_kind"], r["description"],
                             int(r["position"]))
                    for r in rls),
        settings=sts,
    )


def load_contracts(columns: DataFrame, rules: DataFrame, settings: DataFrame) -> dict[str, Contract]:
    """Collects the three small, fixed contract tables, in one job, into one Contract per dataset."""
    tagged = None
    for tag, table in (("columns", columns), ("rules", rules), ("settings", settings)):
        part = table.select(F.lit(tag).alias("tag"), F.to_json(F.struct(*table.columns), {"ignoreNullFields": "false"}).alias("row"))
        tagged = part if tagged is None else tagged.unionByName(part)
    rows: dict[str, list[dict]] = {"columns": [], "rules": [], "settings": []}
    for r in tagged.collect():
        rows[r.tag].append(json.loads(r.row))
    datasets = sorted({r["dataset"] for r in rows["columns"] if r.get("dataset")})
    return {d: contract_from_rows(d, rows["columns"], rows["rules"], rows["settings"]) for d in datasets}
