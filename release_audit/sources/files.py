"""Releases delivered as CSV files on a shared file system or object store.

The files are read as text lines and turned into the same manifest and line
tables that ``sources.lines`` reads, so every later stage is shared. A text scan
carries no line numbers, so they are rebuilt without a global sort: within one
split of one file, ``monotonically_increasing_id`` grows with the line; one
small aggregate gives, per split, its first id and its line count; a running
sum over the splits of each file (ordered by their start offset) gives each
split's first line number. A split boundary never cuts a line, so the numbers
are exact. The lines are then staged as a table, which pins them and cuts
lineage before anything reads them twice.

Files are matched by the path Spark reports for them, never by the text of a
requested path, so blanks, percent signs and accents in names do no harm. Files
whose records span lines are read by ``sources.records``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from release_audit.operators.checksum import EMPTY_SHA256, checksum_status
from release_audit.session import stage


def file_list(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """``file_path, path, length`` of every file at or below the paths; contents are not read.

    Spark's file sources pass over files without any bytes.
    """
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
            .select(F.col("_metadata.file_path").alias("file_path"), "path", "length"))


def file_lines(spark: SparkSession, paths: Sequence[str], stage_path: str | None = None) -> DataFrame:
    """``file_path, line_no, text`` for every line of the files, line numbers 1-based per file.

    Lines end in LF, CRLF or CR.
    """
    raw = (spark.read.option("recursiveFileLookup", "true").text(list(paths))
           .select(F.col("_metadata.file_path").alias("file_path"),
                   F.col("_metadata.file_block_start").alias("block_start"),
                   F.monotonically_increasing_id().alias("ordinal"),
                   F.col("value").alias("text")))
    if stage_path:
        raw = stage(raw, stage_path)
    splits = raw.groupBy("file_path", "block_start").agg(
        F.min("ordinal").alias("first_ordinal"), F.count(F.lit(1)).alias("lines"))
    before = (Window.partitionBy("file_path").orderBy("block_start")
              .rowsBetween(Window.unboundedPreceding, -1))
    splits = splits.withColumn("first_line", F.coalesce(F.sum("lines").over(before), F.lit(0)) + 1)
    return (raw.join(splits.select("file_path", "block_start", "first_ordinal", "first_line"),
                     ["file_path", "block_start"])
            .select("file_path",
                    (F.col("first_line") + F.col("ordinal") - F.col("first_ordinal")).cast("bigint").alias("line_no"),
                    "text"))


def delivery_tables(spark: SparkSession, paths: Sequence[str], dataset: str, release: str,
                    stage_path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """A manifest (one row per file) and a line table for files of one release.

    File ids are assigned by path order; the file name is the last path segment. A
    record with an unclosed quote goes on in the next line, which this line-based
    source cannot read: it stops and names the file.
    """
    listed = (file_list(spark, paths)
              .withColumn("file_id", F.row_number().over(Window.orderBy("path")).cast("bigint")))
    manifest = listed.select("file_id", F.lit(dataset).alias("dataset"), F.lit(release).alias("release"),
                             F.substring_index("path", "/", -1).alias("file_name"))
    quotes = F.length("text") - F.length(F.replace("text", F.lit('"'), F.lit("")))
    unclosed = F.concat(F.lit("a quoted field spans lines in "), F.col("path"), F.lit(", line "), F.col("line_no").cast("string"))
    text = F.when(quotes % 2 == 1, F.raise_error(unclosed).cast("string")).otherwise(F.col("text"))
    lines = file_lines(spark, paths, stage_path).join(listed, "file_path")
    return manifest, lines.select("file_id", "line_no", text.alias("text"))


def files_against_manifest(manifest: DataFrame, checksums: DataFrame) -> DataFrame:
    """Size, digest and ok / changed / unlisted for every landed file of a manifest.

    ``manifest`` has ``file_id, dataset, release, file_name, listed_sha256``; ``checksums`` has
    ``file_id, length, sha256``. A file that did not land has no bytes.
    """
    computed = F.coalesce("sha256", F.lit(EMPTY_SHA256))
    return (manifest.join(checksums, "file_id", "left")
            .select("file_id", "dataset", "release", "file_name", F.coalesce("length", F.lit(0)).cast("bigint").alias("size_bytes"),
                    computed.alias("computed_sha256"), "listed_sha256", checksum_status(computed, F.col("listed_sha256")).alias("status")))
