"""Releases delivered as CSV files whose quoted fields may hold line breaks.

The unit of reading is the record, not the line. Spark's CSV parser reads each file from its
start, as only that tells a line break inside quotes from one between records; files are read in
parallel. Fields are placed by canonical header name, so files may order their columns
differently or lack some.

Reading stops, naming the file, when a quoted field is never closed: all records behind such a
quote would otherwise end up in one field.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from release_audit.functions.text import canonical_name, canonical_name_col
from release_audit.session import stage
from release_audit.sources.landed import csv_heads, without_prefix


def read_release(spark: SparkSession, paths: Sequence[str], work_dir: str) -> DataFrame:
    """``file_name, row_id`` and one text column per canonical header of every record at or below the paths.

    Row ids begin at 1 and follow the paths of the files, then the order within each file. An
    empty field is NULL, and so is a column that a file lacks. A record needs two fields or
    more, as an empty line is no record. ``work_dir`` is a new folder for the staged records.
    """
    heads = stage(csv_heads(spark, paths).withColumn("file", without_prefix(F.col("path"))), f"{work_dir}/heads")
    unclosed = heads.filter(~F.col("closed")).agg(F.min("path")).first()[0]
    if unclosed:
        raise ValueError(f"a quoted field is never closed in {unclosed}")
    # Only distinct headers come to the driver, which needs the names of the columns.
    layouts = heads.groupBy("header").agg(F.min("file").alias("file")).orderBy("file").collect()
    columns = list(dict.fromkeys(canonical_name(name) for r in layouts for name in r.header))
    if not columns:
        raise ValueError(f"no CSV file with a header in {', '.join(paths)}")
    fields = [f"_c{i}" for i in range(max(len(r.header) for r in layouts))]
    # Metadata paths are URL-encoded; a plus sign in a name would be decoded to a blank.
    own_path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    parsed = (spark.read.schema(", ".join(f"{f} string" for f in fields))
              .options(header=True, multiLine=True, quote='"', escape='"', recursiveFileLookup=True).csv(list(paths))
              .select(without_prefix(own_path).alias("file"), F.monotonically_increasing_id().alias("place"), F.array(*fields).alias("fields")))
    parsed = stage(parsed, f"{work_dir}/records")
    # One task reads a whole file, so places within a file are dense; files are numbered by a running sum over one row each.
    sizes = parsed.groupBy("file").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("records"))
    before = F.coalesce(F.sum("records").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    files = (heads.join(sizes, "file").select("file", (before + 1 - F.col("first")).alias("shift"),
                                              F.transform("header", canonical_name_col).alias("names")))
    return (parsed.join(files, "file")
            .select(F.substring_index("file", "/", -1).alias("file_name"), (F.col("place") + F.col("shift")).alias("row_id"),
                    *[F.nullif(F.get("fields", F.array_position("names", name).cast("int") - 1), F.lit("")).alias(name) for name in columns]))
