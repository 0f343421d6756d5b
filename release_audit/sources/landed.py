"""Files in storage, opened one by one in tasks: listing, checksums and headers.

Spark's text reader strips byte-order marks and unpacks compressed files, so digests cannot come
from it. Here each task opens the files it is given and reads them in pieces: memory stays
bounded whatever a file's size, nothing is shuffled but names, and files without any bytes count
like all others. Local disks, HDFS, S3 and Google Cloud Storage can be read.
"""

from __future__ import annotations

import csv
import hashlib
import io
import re
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

PIECE = 1 << 22
PREFIX = re.compile(r"(?:([A-Za-z][\w+.-]*):)?(//[^/]*)?")


def locate(path: str) -> tuple[FileSystem, str, str]:
    """The file system of a path, what is before the path's first slash, and the path as the file system names it.

    Only the part before the first slash is read as a URI, so percent signs and blanks in names stay as they are.
    """
    match = PREFIX.match(path)
    scheme, host = match[1] or "file", match[2] or "//"
    system, root = FileSystem.from_uri(f"{'s3' if scheme in ('s3a', 's3n') else scheme}:{host}/")
    return system, match[0], root.rstrip("/") + path[match.end():]


def without_prefix(path: Column) -> Column:
    """A path without scheme and host, as Spark and other readers write these in different ways."""
    return F.regexp_replace(path, "^([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/]*)?", "")


def list_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """``path, length`` of every file at or below the paths. Below a folder, names that begin with "_" or "." are passed over."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (x.as_py() for batch in batches for x in batch.column(0)):
            system, prefix, own = locate(path)
            info = system.get_file_info(own)
            if info.type == FileType.NotFound:
                raise FileNotFoundError(path)
            found = [info]
            if info.type == FileType.Directory:
                found = [x for x in system.get_file_info(FileSelector(own, recursive=True))
                         if x.type == FileType.File and not re.search(r"/[_.]", x.path[len(own):])]
            start = len(own) - len(path[len(prefix):])  # what the file system puts before the path
            yield pa.record_batch([pa.array([prefix + x.path[start:] for x in found], pa.string()),
                                   pa.array([x.size for x in found], pa.int64())], ["path", "length"])

    given = spark.createDataFrame([(p.rstrip("/"),) for p in paths], "path string").repartition(len(paths))
    return given.mapInArrow(run, "path string, length bigint")


def _for_each(files: DataFrame, function: Callable[[str], tuple], schema: str) -> DataFrame:
    """Calls a function for every file, spread over tasks, and adds what it returns as columns."""
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, length in zip(*(batch.column(i).to_pylist() for i in range(2))):
                yield pa.RecordBatch.from_pylist([{"path": path, "length": length} | dict(zip(names, function(path)))])

    # Only names are shuffled. Their number of partitions is given, or they would be merged into one.
    spread = files.select("path", "length").repartition(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return spread.mapInArrow(run, f"path string, length bigint, {schema}")


def _pieces(path: str, unpack: bool) -> Iterator[bytes]:
    system, _, own = locate(path)
    with system.open_input_stream(own, compression="detect" if unpack else None) as file:
        while piece := file.read(PIECE):
            yield piece


def file_checksums(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """``path, length, sha256`` of every file at or below the paths, from all its bytes as they are stored."""
    def digest(path: str) -> tuple[str]:
        found = hashlib.sha256()
        for piece in _pieces(path, unpack=False):
            found.update(piece)
        return found.hexdigest(),

    return _for_each(list_files(spark, paths), digest, "sha256 string")


def csv_heads(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """``path, length, header, closed`` of every CSV file: the fields of its first record, and whether every quote has its partner.

    A file without any record has an empty header. Compressed files are unpacked.
    """
    def head(path: str) -> tuple[list[str], bool]:
        quotes = sum(piece.count(b'"') for piece in _pieces(path, unpack=True))
        system, _, own = locate(path)
        with system.open_input_stream(own, compression="detect") as file:
            first = next(csv.reader(io.TextIOWrapper(file, "utf-8-sig", "replace", newline="")), [])
        return first, quotes % 2 == 0

    return _for_each(list_files(spark, paths), head, "header array<string>, closed boolean")
