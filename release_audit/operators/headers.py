"""What the files of a release say about themselves: header names, styles, schema and profile.

All of these read line 1 of each file (one short row per file) or small
per-file aggregates; only ``release_profile`` types the records, and it needs
just the as-of column.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, functions as F

from release_audit.contract import Contract
from release_audit.functions.text import canonical_name, lower_case


def header_names(heads: DataFrame, contracts: Mapping[str, Contract]) -> DataFrame:
    """``file_id, position, header, canonical, in_contract``: one row per header field of every file."""
    known = None
    for dataset, contract in contracts.items():
        sources = sorted({canonical_name(c.source_header) for c in contract.columns})
        test = (F.col("dataset") == dataset) & F.col("canonical").isin(*sources)
        known = test if known is None else (known | test)
    if known is None:
        known = F.lit(False)
    exploded = heads.select("file_id", "dataset",
                            F.posexplode(F.arrays_zip("headers", "canonical")).alias("pos", "field"))
    return exploded.select(
        "file_id", (F.col("pos") + 1).cast("int").alias("position"),
        F.col("field.headers").alias("header"), F.col("field.canonical").alias("canonical"),
        F.coalesce(known, F.lit(False)).alias("in_contract"))


def header_styles(heads: DataFrame) -> DataFrame:
    """Files per (dataset, release, quoted, camel_case) style that some file has."""
    first = F.col("headers")[0]
    return (heads.select("dataset", "release",
                         F.col("text").startswith('"').alias("quoted"),
                         F.coalesce(first != lower_case(first), F.lit(False)).alias("camel_case"))
            .groupBy("dataset", "release", "quoted", "camel_case")
            .agg(F.count(F.lit(1)).cast("bigint").alias("files")))


def schema_conformance(heads: DataFrame, releases: DataFrame, contract: Contract) -> DataFrame:
    """Per release of one dataset: every contract column and every unknown header, with its status.

    ``heads`` are the header lines of the dataset's files; ``releases`` has one
    row per (dataset, release). Status is present, missing_required,
    missing_optional or unexpected; ``files_with`` counts the release's files
    whose header has the column.
    """
    spark = heads.sparkSession
    found = (heads.filter(F.col("dataset") == contract.dataset)
             .select("dataset", "release", "file_id", F.explode(F.array_distinct("canonical")).alias("header"))
             .groupBy("dataset", "release", "header")
             .agg(F.count(F.lit(1)).cast("bigint").alias("files_with")))
    spec = spark.createDataFrame(
        [(contract.dataset, c.name, canonical_name(c.source_header), c.required, c.position)
         for c in contract.columns],
        "dataset string, column_name string, header string, required boolean, position int")
    expected = releases.filter(F.col("dataset") == contract.dataset).select("dataset", "release").join(
        spec, "dataset")
    joined = expected.join(found, ["dataset", "release", "header"], "full_outer")
    status = (F.when(F.col("column_name").isNull(), F.lit("unexpected"))
              .when(F.coalesce(F.col("files_with"), F.lit(0)) > 0, F.lit("present"))
              .when(F.col("required"), F.lit("missing_required"))
              .otherwise(F.lit("missing_optional")))
    return joined.select(
        "dataset", "release", F.coalesce(F.col("column_name"), F.col("header")).alias("column_name"),
        status.alias("status"), F.coalesce(F.col("files_with"), F.lit(0)).cast("bigint").alias("files_with"))


def file_lists(files: DataFrame) -> DataFrame:
    """Per (dataset, release): sorted file names and how many."""
    return (files.groupBy("dataset", "release")
            .agg(F.sort_array(F.collect_list("file_name")).alias("files"),
                 F.count(F.lit(1)).cast("bigint").alias("file_count")))


def release_profile(files: DataFrame, typed: DataFrame, as_of_column: str) -> DataFrame:
    """``dataset, release, files, file_count, rows, as_of`` for the releases in ``files``."""
    counts = (typed.groupBy("dataset", "release")
              .agg(F.count(F.lit(1)).cast("bigint").alias("rows"), F.max(as_of_column).alias("as_of")))
    return (file_lists(files).join(counts, ["dataset", "release"], "left")
            .select("dataset", "release", "files", "file_count",
                    F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
                    F.col("as_of").cast("date").alias("as_of")))


# Files per header style, as one DuckDB statement over the manifest and line tables.
HEADER_STYLES_SQL = """
WITH heads AS (
  SELECT f.dataset, f.release, l.text FROM release_files f
  JOIN (SELECT file_id, text FROM loan_lines WHERE line_no = 1
        UNION ALL SELECT file_id, text FROM retail_lines WHERE line_no = 1) l USING (file_id)),
styled AS (
  SELECT dataset, release, starts_with(text, '"') AS quoted,
         regexp_extract(text, '^"?([^",]*)', 1) AS first_name FROM heads)
SELECT dataset, release, quoted, first_name <> lower(first_name) AS camel_case, COUNT(*)::BIGINT AS files
FROM styled GROUP BY dataset, release, quoted, camel_case
"""
