"""Plain-Python restatements of the reading and typing rules, used as brute-force checks."""

import csv
import datetime as dt
import re

import pyarrow.parquet as pq


def canonical(name):
    return re.sub(r"[^a-z0-9]+", "_", name.lower()).strip("_")


def raw_records(data_dir, dataset, lines_table):
    files = [r for r in pq.read_table(f"{data_dir}/release_files.parquet").to_pylist() if r["dataset"] == dataset]
    lines = {}
    for r in pq.read_table(f"{data_dir}/{lines_table}.parquet").to_pylist():
        lines.setdefault(r["file_id"], []).append((r["line_no"], r["text"]))
    out = {}
    for release in sorted({f["release"] for f in files}):
        row_id = 0
        for f in sorted((f for f in files if f["release"] == release), key=lambda f: (f["file_name"], f["file_id"])):
            body = sorted(lines.get(f["file_id"], []))
            if not body:
                continue
            header = [canonical(h) for h in next(csv.reader([body[0][1]]))]
            for _, text in body[1:]:
                row_id += 1
                fields = next(csv.reader([text])) if text else []
                rec = {}
                for i, name in enumerate(header):
                    if name not in rec:
                        v = fields[i] if i < len(fields) else None
                        rec[name] = None if v == "" else v
                out[(release, row_id)] = (f["file_name"], rec)
    return out


def _blank(v):
    if v is None:
        return None
    v = v.strip(" ")
    return v or None


def typed_value(raw, data_type, settings):
    t = _blank(raw)
    if t is None:
        return None
    if data_type == "string":
        return t
    if data_type == "date":
        for f in settings.get("date_formats", []):
            try:
                return dt.datetime.strptime(t, f).date()
            except ValueError:
                continue
        return None
    if data_type in ("number", "integer"):
        if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", t):
            return None
        x = float(t)
        if data_type == "number":
            return x
        r = round(x)
        return r if -2 ** 31 <= r <= 2 ** 31 - 1 else None
    if data_type == "boolean":
        u = t.upper()
        if u in settings.get("boolean_true", []):
            return True
        if u in settings.get("boolean_false", []):
            return False
        return None
    if data_type == "zip":
        return t.zfill(5) if re.fullmatch(r"[0-9]{3,4}", t) else t[:5]
    if data_type == "status":
        mapping = dict(zip(settings.get("status_map_from", []), settings.get("status_map_to", [])))
        return mapping.get(t, t)
    raise ValueError(data_type)
