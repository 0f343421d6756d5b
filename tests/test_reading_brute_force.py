"""Raw records and typed records against a plain-Python reading of the same tables."""

import os

import pytest

from release_audit.functions.text import canonical_name
from release_audit.plans.release import Deliveries

import brute

CASES = [("loans", "loan_lines"), ("retail", "retail_lines")]


FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def deliveries(spark, folder):
    return Deliveries.from_dir(spark, folder)


@pytest.mark.parametrize("dataset,table", CASES)
def test_raw_records_match_python_csv(deliveries, folder, dataset, table):
    want = brute.raw_records(folder, dataset, table)
    rs = deliveries.release_set(dataset)
    cols = rs.layout.columns
    got = {(r.release, r.row_id): (r.file_name, {c: r[c] for c in cols}) for r in rs.raw.collect()}
    assert set(got) == set(want)
    for k, (fname, rec) in want.items():
        gname, grec = got[k]
        assert gname == fname
        for c in cols:
            assert grec[c] == rec.get(c), (k, c)


@pytest.mark.parametrize("dataset,table", CASES)
def test_typed_records_match_python_typing(deliveries, folder, dataset, table):
    raw = brute.raw_records(folder, dataset, table)
    rs = deliveries.release_set(dataset)
    contract = rs.contract
    settings = {k: list(v) for k, v in contract.settings.items()}
    got = {(r.release, r.row_id): r for r in rs.typed.collect()}
    assert set(got) == set(raw)
    for k, (_, rec) in raw.items():
        row = got[k]
        for spec in contract.columns:
            text = rec.get(canonical_name(spec.source_header))
            if spec.name in contract.setting("float_id_columns") and text is not None:
                stripped = text.strip(" ")
                text = stripped[:-2] if stripped.endswith(".0") else text
            assert row[spec.name] == brute.typed_value(text, spec.data_type, settings), (k, spec.name, text)


def test_row_ids_are_dense_and_follow_file_order(deliveries):
    rs = deliveries.release_set("loans")
    rows = rs.raw.select("release", "file_name", "row_id").collect()
    for release in {r.release for r in rows}:
        ids = sorted((r.row_id, r.file_name) for r in rows if r.release == release)
        assert [i for i, _ in ids] == list(range(1, len(ids) + 1))
        names = [n for _, n in ids]
        assert names == sorted(names)


def test_run_format_drift_equals_the_query(spark, tiny_dir):
    from release_audit.operators.drift import format_drift
    from release_audit.plans.audit import run_audit
    from release_audit.plans.drift import format_findings
    from release_audit.session import new_run_dir
    d = Deliveries.from_dir(spark, tiny_dir)
    outcome = run_audit(d, "loans", new_run_dir(spark, "test-audit"), max_quarantine_rate=0.5)
    prev, cur = d.pair("loans")
    query = sorted(tuple(r) for r in format_drift(format_findings(d, d.release_set("loans", [prev, cur])),
                                                  prev, cur).collect())
    run = sorted(tuple(r.values()) for r in outcome.metrics["format_drift"])
    assert run == query
    s = outcome.summary
    assert s["previous_rows"] == s["matched"] + s["only_previous"] + s["ambiguous_previous"]
    assert s["current_rows"] == s["matched"] + s["only_current"] + s["ambiguous_current"]
    assert s["clean"] == s["current_rows"] - s["quarantined"]
    assert [g["metric"] for g in outcome.gate] == ["quarantine_rate"]


@pytest.mark.parametrize("dataset,table", CASES)
def test_match_counts_match_python(deliveries, folder, dataset, table):
    from collections import Counter

    from release_audit.operators import compare as C
    raw = brute.raw_records(folder, dataset, table)
    rs = deliveries.release_set(dataset)
    contract = rs.contract
    settings = {k: list(v) for k, v in contract.settings.items()}
    specs = {s.name: s for s in contract.columns}
    prev, cur = deliveries.pair(dataset)

    def key(rec):
        out = []
        for name in contract.snapshot_key:
            spec = specs[name]
            text = rec.get(canonical_name(spec.source_header))
            if name in contract.setting("float_id_columns") and text is not None:
                stripped = text.strip(" ")
                text = stripped[:-2] if stripped.endswith(".0") else text
            out.append(brute.typed_value(text, spec.data_type, settings))
        return tuple(out)

    keys = {rel: Counter(key(rec) for (r, _), (_, rec) in raw.items() if r == rel) for rel in (prev, cur)}
    unique = {rel: {k for k, n in keys[rel].items() if n == 1} for rel in keys}
    want = {"matched": len(unique[prev] & unique[cur]),
            "only_previous": len(unique[prev] - unique[cur]),
            "only_current": len(unique[cur] - unique[prev]),
            "ambiguous_previous": sum(n for n in keys[prev].values() if n > 1),
            "ambiguous_current": sum(n for n in keys[cur].values() if n > 1)}
    k = rs.keyed
    got = C.match_summary(C.record_matching(k.filter(k.release == prev), k.filter(k.release == cur)),
                          dataset).collect()[0].asDict()
    assert {c: got[c] for c in want} == want
