"""WARC archives by way of a chunked record table.

A payload is a series of rows ``record_id, chunk_no, last, data`` of at most ``CHUNK`` bytes,
so no task ever holds a whole record: digests are carried from row to row, archives are
written and read chunk by chunk. Records are gzip members of their own, as WARC readers
expect.

Tasks write to the cluster's shared storage (any URI that pyarrow's filesystems open). A task
that is repeated writes a new file; only the files that the returned table names belong to
the archive, so a lost executor leaves nothing behind that is read.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, functions as F

from release_audit.session import new_run_dir, stage

CHUNK = 1 << 20
#: A task starts another archive file after this many compressed bytes.
FILE_BYTES = 1 << 30
_DIGESTS = "record_id bigint, n_bytes bigint, digest string"


def chunks(records: DataFrame, size: int = CHUNK) -> DataFrame:
    """The chunk rows of ``record_id, payload`` and any further columns, which the first chunk of each record keeps.

    The chunks of a record follow each other. A null or empty payload is one empty chunk.
    """
    more = [c for c in records.columns if c not in ("record_id", "payload")]
    data = F.coalesce(F.col("payload").cast("binary"), F.lit(b""))
    parts = F.transform(F.sequence(F.lit(0), F.greatest(F.ceil(F.octet_length("payload") / size) - 1, F.lit(0)).cast("int")),
                        lambda i: F.substring("payload", i * size + 1, F.lit(size)))
    return (records.withColumn("payload", data)
            .select("record_id", *more, F.octet_length("payload").cast("bigint").alias("n"), F.posexplode(parts).alias("chunk_no", "data"))
            .select("record_id", "chunk_no", ((F.col("chunk_no") + 1) * F.lit(size).cast("bigint") >= F.col("n")).alias("last"), "data",
                    *[F.when(F.col("chunk_no") == 0, F.col(c)).alias(c) for c in more]))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        columns = [batch.column(i) for i in range(batch.num_columns)]
        for i in range(batch.num_rows):
            yield {n: c[i].as_py() for n, c in zip(batch.schema.names, columns, strict=True)}


def _flushed(rows: Iterator[tuple], names: list[str], types: list[pa.DataType], weight: int | None = None) -> Iterator[pa.RecordBatch]:
    """Rows as batches of up to 1000, or of fewer once column ``weight`` holds 4 MB."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[weight]) if weight is not None else 0
        if len(held) >= 1000 or size >= 4 << 20:
            yield pa.record_batch([pa.array([r[k] for r in held], t) for k, t in enumerate(types)], names)
            held, size = [], 0
    if held:
        yield pa.record_batch([pa.array([r[k] for r in held], t) for k, t in enumerate(types)], names)


def digests(chunked: DataFrame) -> DataFrame:
    """``record_id, n_bytes, digest`` (base32 SHA-1) of records whose chunks follow each other."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def each():
            sha, n = hashlib.sha1(), 0
            for r in _rows(batches):
                sha.update(r["data"])
                n += len(r["data"])
                if r["last"]:
                    yield r["record_id"], n, base64.b32encode(sha.digest()).decode()
                    sha, n = hashlib.sha1(), 0

        return _flushed(each(), ["record_id", "n_bytes", "digest"], [pa.int64(), pa.int64(), pa.string()])

    return chunked.select("record_id", "last", "data").mapInArrow(run, _DIGESTS)


def revisits(digested: DataFrame, least: int = 0) -> DataFrame:
    """Adds ``refers_to``: for a payload of at least ``least`` bytes that another record has as well,
    the smallest id of those records; null for that record itself and for smaller payloads."""
    first = (digested.filter(F.col("n_bytes") >= least).groupBy(F.col("digest").alias("d"), F.col("n_bytes").alias("b"))
             .agg(F.min("record_id").alias("first")))
    return (digested.join(first, (F.col("digest") == F.col("d")) & (F.col("n_bytes") == F.col("b")), "left")
            .select("record_id", "n_bytes", "digest", F.when(F.col("first") != F.col("record_id"), F.col("first")).alias("refers_to")))


def _header(r: dict) -> bytes:
    kind = "response" if r["refers_to"] is None else "revisit"
    fields = [("WARC-Type", kind), ("WARC-Record-ID", f"<urn:record:{r['record_id']}>"), ("WARC-Date", r["date"]),
              ("WARC-Target-URI", re.sub(r"\s", lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), r["url"] or "about:blank")),
              ("WARC-Payload-Digest", f"sha1:{r['digest']}"), ("Content-Type", "text/html; charset=utf-8")]
    if kind == "revisit":
        fields += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                   ("WARC-Refers-To", f"<urn:record:{r['refers_to']}>")]
    fields.append(("Content-Length", str(r["n_bytes"] if kind == "response" else 0)))
    return ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n").encode()


def write_archives(records: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Writes ``record_id, url, payload, n_bytes, digest, refers_to`` rows as WARC files; ``file, n_records`` of each.

    A record with ``refers_to`` is a revisit and is written without its payload. The result is
    stored below ``folder`` beside the archives.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(folder)
        fs.create_dir(f"{path}/archives")

        def each():
            out, name, n, packed = None, "", 0, None
            try:
                for r in _rows(batches):
                    if r["chunk_no"] == 0:
                        if out is not None and out.tell() >= FILE_BYTES:
                            out.close()
                            yield name, n
                            out = None
                        if out is None:
                            name, n = f"{uuid.uuid4().hex}.warc.gz", 0
                            out = fs.open_output_stream(f"{path}/archives/{name}", compression=None)
                        packed = zlib.compressobj(3, zlib.DEFLATED, 31)
                        out.write(packed.compress(_header(r | {"date": date})))
                    out.write(packed.compress(r["data"]))
                    if r["last"]:
                        out.write(packed.compress(b"\r\n\r\n") + packed.flush())
                        n += 1
            finally:
                if out is not None:
                    out.close()
            if out is not None:
                yield name, n

        return _flushed(each(), ["file", "n_records"], [pa.string(), pa.int64()])

    rows = records.withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload").cast("binary")))
    return stage(chunks(rows).mapInArrow(run, "file string, n_records bigint"), f"{folder}/files")


def read_file(stream, size: int = CHUNK) -> Iterator[tuple[dict[str, str], int, bool, bytes]]:
    """Headers, chunk number, whether it is the last, and bytes of every chunk in a gzipped WARC file."""
    unpack, packed, data, ended = zlib.decompressobj(31), b"", b"", False

    def more() -> bool:
        nonlocal unpack, packed, data, ended
        while not ended:
            if unpack.eof:  # the next record is the next gzip member
                packed, unpack = unpack.unused_data, zlib.decompressobj(31)
            packed = packed or stream.read(size)
            if not packed:
                ended = True
                return False
            new = unpack.decompress(packed, size)
            packed = unpack.unconsumed_tail
            if new:
                data += new
                return True
        return False

    while True:
        while b"\r\n\r\n" not in data:
            if not more():
                if data.strip():
                    raise ValueError("the archive ends inside a record")
                return
        head, _, data = data.partition(b"\r\n\r\n")
        headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        left, k = int(headers["Content-Length"]), 0
        while True:
            while len(data) < min(left, size):
                if not more():
                    raise ValueError("the archive ends inside a record")
            part, data = data[:min(left, size)], data[min(left, size):]
            left -= len(part)
            yield headers, k, not left, part
            k += 1
            if not left:
                break
        while len(data) < 4:
            if not more():
                raise ValueError("the archive ends inside a record")
        data = data[4:]


def read_archives(files: DataFrame, folder: str) -> DataFrame:
    """The chunk rows of all records in the archives, the first one of each with ``url, digest, refers_to``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(folder)
        number = lambda h: int(h.rpartition(":")[2][:-1]) if h else None

        def each():
            for r in _rows(batches):
                with fs.open_input_stream(f"{path}/archives/{r['file']}", compression=None) as stream:
                    for h, k, last, data in read_file(stream):
                        first = k == 0
                        yield (number(h["WARC-Record-ID"]), k, last, data, h["WARC-Target-URI"] if first else None,
                               h["WARC-Payload-Digest"][5:] if first else None, number(h.get("WARC-Refers-To")) if first else None)

        return _flushed(each(), ["record_id", "chunk_no", "last", "data", "url", "digest", "refers_to"],
                        [pa.int64(), pa.int32(), pa.bool_(), pa.binary(), pa.string(), pa.string(), pa.int64()], weight=3)

    # The rows are only names, so few that Spark would merge them into one task if it were free to choose.
    return files.repartition(max(files.count(), 1)).mapInArrow(
        run, "record_id bigint, chunk_no int, last boolean, data binary, url string, digest string, refers_to bigint")


def archive(pages: DataFrame, folder: str, least: int = 0) -> DataFrame:
    """Writes ``page_id, url, html`` rows as WARC files below ``folder``; ``file, n_records`` of each.

    Of pages with equal payloads the one with the smallest id is archived whole, the others
    revisit it. Pages without an id cannot be referred to and are left out.
    """
    records = pages.select(F.col("page_id").cast("bigint").alias("record_id"), "url", F.col("html").alias("payload")).filter("record_id IS NOT NULL")
    known = stage(digests(chunks(records.select("record_id", "payload"))), f"{folder}/digests")
    known = revisits(known, least).dropDuplicates(["record_id"])
    return write_archives(records.join(known, "record_id"), folder)


def archived_records(files: DataFrame, folder: str) -> DataFrame:
    """``record_id, payload_bytes, payload_digest, record_type, refers_to`` as the archives hold them.

    Size and digest of a response are those of the bytes read back. A revisit has the digest it
    was written with and the size of the record it refers to.
    """
    # One pass over the bytes gives both: the digest of what was read, and the headers of revisits.
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def each():
            sha, n, head = hashlib.sha1(), 0, None
            for r in _rows(batches):
                head = r if r["chunk_no"] == 0 else head
                sha.update(r["data"])
                n += len(r["data"])
                if r["last"]:
                    read = base64.b32encode(sha.digest()).decode()
                    yield (r["record_id"], n, read, None) if head["refers_to"] is None else (r["record_id"], None, head["digest"], head["refers_to"])
                    sha, n = hashlib.sha1(), 0

        return _flushed(each(), ["record_id", "n_bytes", "digest", "refers_to"], [pa.int64(), pa.int64(), pa.string(), pa.int64()])

    read = stage(read_archives(files, folder).select("record_id", "chunk_no", "last", "data", "digest", "refers_to")
                 .mapInArrow(run, "record_id bigint, n_bytes bigint, digest string, refers_to bigint"), f"{folder}/read")
    whole = read.filter("refers_to IS NULL").select(F.col("record_id").alias("r"), F.col("n_bytes").alias("b")).dropDuplicates(["r"])
    return (read.join(whole, F.col("refers_to") == F.col("r"), "left")
            .select("record_id", F.coalesce("n_bytes", "b").alias("payload_bytes"), F.col("digest").alias("payload_digest"),
                    F.when(F.col("refers_to").isNull(), "response").otherwise("revisit").alias("record_type"), "refers_to"))


def archived_pages(spark, sf_dir: str) -> DataFrame:
    """Archives every page as a WARC record, reads the archives back and reports each record."""
    folder = new_run_dir(spark, "warc")
    files = archive(spark.read.parquet(f"{sf_dir}/pages.parquet"), folder)
    return archived_records(files, folder).withColumnRenamed("record_id", "page_id")
