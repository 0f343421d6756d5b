"""Releases delivered as CSV files and stored line by line in a table.

Two tables describe a delivery: a manifest with one row per file
(``file_id, dataset, release, file_name, listed_sha256, received_at``) and a
line table with one row per physical line (``file_id, line_no, text``; line 1
is the header). This module turns them into raw records: one row per CSV
record, fields placed by canonical header name, never by position, with a
stable row id.

Plan shape: the manifest is tiny (one row per file) and is broadcast after its
size is checked. Per file, the header line and the last line number are the
only things brought to the driver (as Spark's own CSV reader reads a header to
learn a schema); from them the driver builds the per-file layout table (field
positions and row-id offset), which is broadcast to the line scan. Data lines
are parsed by Spark's JVM CSV parser and never leave the executors. Row ids
come from per-file line counts plus the line number, so no global sort or
single-task window is needed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F

from release_audit.functions.text import canonical_name_col, csv_record, csv_split, lower_case

# A manifest up to this many files is broadcast to the line scan; beyond it the
# join falls back to a shuffle join chosen by the planner.
MAX_BROADCAST_FILES = 200_000

MANIFEST_COLUMNS = ("file_id", "dataset", "release", "file_name")


def manifest(files: DataFrame, dataset: str | None = None,
             releases: Sequence[str] | None = None) -> DataFrame:
    """The manifest rows of one dataset (and some of its releases), as a small DataFrame."""
    out = files
    if dataset is not None:
        out = out.filter(F.col("dataset") == dataset)
    if releases is not None:
        out = out.filter(F.col("release").isin(*releases))
    return out


def _small(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= MAX_BROADCAST_FILES else df


def with_files(lines: DataFrame, files: DataFrame, file_count: int | None = None) -> DataFrame:
    """Lines joined to their manifest row; lines of files outside ``files`` drop out."""
    if file_count is None:
        file_count = files.count()
    return lines.join(_small(files.select(*MANIFEST_COLUMNS), file_count), "file_id")


def header_lines(lines: DataFrame, files: DataFrame, file_count: int | None = None) -> DataFrame:
    """Line 1 of every file: ``file_id, dataset, release, file_name, text, headers, canonical``."""
    heads = with_files(lines.filter(F.col("line_no") == 1), files, file_count)
    fields = csv_split(F.col("text"))
    return (heads
            .select(*MANIFEST_COLUMNS, "text", fields.alias("headers"))
            .withColumn("canonical", F.transform("headers", canonical_name_col)))


@dataclass(frozen=True)
class FileHeader:
    file_id: int
    release: str
    file_name: str
    canonical: tuple[str, ...]
    quoted: bool = False
    camel_case: bool = False
    last_line: int = 1


@dataclass(frozen=True)
class ReleaseLayout:
    """What the headers of a dataset's files say: canonical columns in first-seen order."""

    dataset: str
    headers: tuple[FileHeader, ...]

    @property
    def columns(self) -> list[str]:
        seen: dict[str, None] = {}
        for h in sorted(self.headers, key=lambda h: (h.release, h.file_name, h.file_id)):
            for name in h.canonical:
                seen.setdefault(name, None)
        return list(seen)

    @property
    def width(self) -> int:
        return max((len(h.canonical) for h in self.headers), default=1)

    def records(self, releases: Sequence[str | None] | None = None) -> int:
        """Records in the files of the given releases, or of all: every line after a header is one."""
        return sum(h.last_line - 1 for h in self.headers if releases is None or h.release in releases)

    def release_columns(self, release: str) -> set[str]:
        return {n for h in self.headers if h.release == release for n in h.canonical}


def read_layout(files: DataFrame, lines: DataFrame, dataset: str, file_count: int | None = None) -> ReleaseLayout:
    """Collects, per file of the dataset, its header and its last line number: one short row per file.

    Two small jobs: line 1 of each file (row groups without it are skipped by the
    scan), and the largest line number per file, which reads only two integer
    columns and combines map-side.
    """
    dataset_files = manifest(files, dataset)
    if file_count is None:
        file_count = dataset_files.count()
    first = F.col("headers")[0]
    heads = header_lines(lines, dataset_files, file_count).select(
        "file_id", "release", "file_name", "canonical",
        F.col("text").startswith('"').alias("quoted"),
        F.coalesce(first != lower_case(first), F.lit(False)).alias("camel_case")).collect()
    last = {r.file_id: r.last_line for r in
            lines.join(_small(dataset_files.select("file_id"), file_count), "file_id")
            .groupBy("file_id").agg(F.max("line_no").alias("last_line")).collect()}
    return ReleaseLayout(dataset, tuple(
        FileHeader(r.file_id, r.release, r.file_name, tuple(r.canonical), bool(r.quoted), bool(r.camel_case),
                   int(last.get(r.file_id) or 1))
        for r in heads))


def layout_table(spark, layout: ReleaseLayout, releases: Sequence[str] | None = None) -> DataFrame:
    """Per file of the chosen releases: manifest columns, row-id offset and the position of each column.

    Built from the collected layout (one row per file). Records of a release are
    numbered by (file_name, line_no); a file holds ``last_line - 1`` records, so a
    running sum in file-name order gives each file's offset. ``field_index[j]``
    is the 1-based position of output column j in the file's header, 0 if absent.
    """
    columns = layout.columns
    rows, offsets = [], {}
    for h in sorted(layout.headers, key=lambda h: (h.release, h.file_name, h.file_id)):
        if releases is not None and h.release not in releases:
            continue
        offset = offsets.get(h.release, 0)
        offsets[h.release] = offset + max(h.last_line - 1, 0)
        position = {}
        for i, name in enumerate(h.canonical):
            position.setdefault(name, i + 1)
        rows.append((h.file_id, layout.dataset, h.release, h.file_name, offset,
                     [position.get(c, 0) for c in columns]))
    schema = ("file_id bigint, dataset string, release string, file_name string, offset bigint, "
              "field_index array<int>")
    return spark.createDataFrame(rows, schema)


def raw_records(files: DataFrame, lines: DataFrame, dataset: str,
                releases: Sequence[str] | None = None, layout: ReleaseLayout | None = None,
                keep: Sequence[str] = ("dataset", "release", "file_name"),
                file_count: int | None = None) -> DataFrame:
    """One row per CSV record of the chosen releases, every field as text.

    Columns: ``keep`` manifest columns, ``row_id`` (1-based, by file name then line
    number within the release) and one string column per canonical header seen in
    any file of the dataset. A header absent from a file gives NULL there; an empty
    field, quoted or not, is NULL; other text is kept exactly.
    """
    if layout is None:
        layout = read_layout(files, lines, dataset, file_count)
    columns = layout.columns
    per_file = layout_table(files.sparkSession, layout, releases)
    file_count = sum(1 for h in layout.headers if releases is None or h.release in releases)

    data = lines.filter(F.col("line_no") > 1).join(_small(per_file, file_count), "file_id")
    # The parser runs once per line in its own projection; the field array then
    # only references the parsed struct.
    # Wide projections are written as SQL expressions: one call each to build.
    fields = "array(" + ", ".join(f"record._c{i}" for i in range(layout.width)) + ") AS fields"
    parsed = (data.select(*MANIFEST_COLUMNS, "line_no", "offset", "field_index",
                          csv_record(F.col("text"), layout.width).alias("record"))
              .selectExpr(*MANIFEST_COLUMNS, "line_no", "offset", "field_index", fields))
    # One expression places all fields; a CASE per column would make a generated method too large for the JVM to compile.
    placed = F.transform("field_index", lambda i: F.when((i > 0) & (F.get("fields", i - 1) != ""), F.get("fields", i - 1)))
    row_id = (F.col("offset") + F.col("line_no") - 1).cast("bigint").alias("row_id")
    return (parsed.select(*keep, row_id, placed.alias("placed"))
            .selectExpr(*[f"`{k}`" for k in keep], "row_id", *[f"get(placed, {j}) AS `{name}`" for j, name in enumerate(columns)]))
