"""SimHash near-duplicates: fingerprints that differ in few bits, found without missing any.

A document's fingerprint is the bitwise majority of the hashes of its word shingles. To
find fingerprints within ``radius`` bits of each other, every fingerprint is filed under
``2**(radius+1) - 1`` bit masks built so that any ``radius`` differing bits are blanked
together by at least one mask (covering locality-sensitive hashing, Pagh 2016). So every
pair within the radius meets in some bucket, whatever its bits; bit distances are then
checked exactly.

Equal fingerprints are one node, so thousands of exact copies cost one row. A crowded
bucket is filed again under a second and third family of masks, which keeps each bucket
small while every close pair still meets. Buckets report a spanning set of links, never
all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from release_audit.llm.components import components

SEED = 42
#: Fingerprints compared with each other at once; a larger bucket is filed again under finer masks.
BUCKET = 1024
#: With three families of masks at most a few free bits are left, so no bucket stays large.
FAMILIES = 3


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """Bitwise majority of the shingle hashes of a text; 0 without words.

    Words are split at ASCII white space after A-Z are lower-cased. A text with fewer words
    than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    parts = zip(*(words[k:] for k in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, parts), repeat(SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id, fp``: the fingerprint of every whole text as a signed bigint."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.record_batch([batch.column(0).cast(pa.int64()), pa.array(fps.view(np.int64))], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, fp bigint")


def covering_masks(radius: int, family: int = 0) -> list[int]:
    """Bits to keep, per mask, so that any ``radius`` bits are blanked together by some mask.

    Each bit position gets a non-zero vector of ``radius + 1`` binary digits; mask v keeps
    the positions whose vector has an odd product with v. Any ``radius`` vectors leave a v
    orthogonal to all of them. Families differ in which position gets which vector.
    """
    n = (1 << (radius + 1)) - 1
    vectors = np.arange(64) % n + 1
    vectors = np.random.default_rng(family).permutation(vectors)
    return [sum(1 << i for i in range(64) if (int(vectors[i]) & v).bit_count() % 2) for v in range(1, n + 1)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >= 1 << 63 else x


def _file(rows: DataFrame, radius: int, family: int) -> DataFrame:
    """Files each row under every mask of a family, on top of the masks it has passed already."""
    masks = F.array(*[F.struct(F.lit(k).alias("k"), F.lit(_signed(m)).cast("bigint").alias("m"))
                      for k, m in enumerate(covering_masks(radius, family))])
    mask = F.col("mask").bitwiseOR(F.col("x.m"))
    return (rows.select("node", "fp", "mask", "bucket", F.explode(masks).alias("x"))
            .select("node", "fp", mask.alias("mask"),
                    F.xxhash64("bucket", "x.k", F.col("fp").bitwiseAND(mask)).alias("bucket")))


def close_links(nodes: DataFrame, radius: int = 3) -> DataFrame:
    """Links between ``node`` s whose ``fp`` differ in at most ``radius`` bits, as ``a, b``.

    ``nodes`` has one row per distinct fingerprint. The links connect whatever the close
    pairs connect, but are at most as many as the rows of all buckets.
    """
    rows = nodes.select("node", "fp", F.lit(0).cast("bigint").alias("mask"), F.lit(0).cast("bigint").alias("bucket"))
    found = None
    for family in range(FAMILIES):
        rows = _file(rows, radius, family)
        sizes = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
        rows = rows.join(sizes, "bucket")
        fits = rows if family == FAMILIES - 1 else rows.filter(F.col("n") <= BUCKET)
        links = (fits.groupBy("bucket").agg(F.collect_list(F.struct("node", "fp")).alias("members"))
                 .select("members").mapInArrow(_span(radius), "a bigint, b bigint"))
        found = links if found is None else found.union(links)
        rows = rows.filter(F.col("n") > BUCKET).drop("n")
    return found


def _span(radius: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            values = lists.flatten()
            node, fp = (values.field(k).to_numpy(zero_copy_only=False) for k in (0, 1))
            ends = np.cumsum(np.diff(lists.offsets.to_numpy()))
            out = [spanning_links(node[i:j], fp[i:j], radius) for i, j in zip([0, *ends[:-1]], ends, strict=True)]
            a, b = (np.concatenate([x[k] for x in out]) for k in (0, 1))
            yield pa.record_batch([pa.array(a), pa.array(b)], ["a", "b"])

    return run


def spanning_links(node: np.ndarray, fp: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the members of a bucket as its close pairs do, found by walking outwards.

    A member leaves the open set once it is linked, so a dense group costs few comparisons.
    """
    fp = fp.view(np.uint64)  # bits are counted in the absolute value of a signed number
    open_ = np.arange(len(fp))
    a, b = [], []
    while len(open_):
        reached, open_ = [open_[0]], open_[1:]
        while reached and len(open_):
            here = reached.pop()
            near = np.bitwise_count(fp[open_] ^ fp[here]) <= radius
            if near.any():
                new = open_[near]
                a.append(np.full(len(new), node[here]))
                b.append(node[new])
                reached.extend(new)
                open_ = open_[~near]
    none = np.zeros(0, np.int64)
    return (np.concatenate(a), np.concatenate(b)) if a else (none, none)


def near_duplicates(docs: DataFrame, radius: int = 3, shingle: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every document.

    ``fingerprint`` has 16 hexadecimal digits; ``component_id`` is the smallest ``doc_id``
    reachable over links between fingerprints that differ in at most ``radius`` bits. Texts
    without words share fingerprint zero and are linked like any other. Rows without a
    ``doc_id`` get their fingerprint but no component of their own kind: theirs is that of
    the documents they are linked to, or null.
    """
    prints = fingerprints(docs, shingle).checkpoint()
    nodes = prints.groupBy("fp").agg(F.min("doc_id").alias("node"))
    found = components(close_links(nodes.filter("node IS NOT NULL"), radius))
    classes = (nodes.join(found, "node", "left")
               .select("fp", F.coalesce("component", "node").alias("component_id")))
    return (prints.join(classes, "fp", "left")
            .select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"))


def keep_one(docs: DataFrame, radius: int = 3, shingle: int = 3) -> DataFrame:
    """The documents without near-duplicates: of each group the one with the smallest id stays.

    Rows without an id cannot be told apart and all stay.
    """
    groups = near_duplicates(docs, radius, shingle)
    gone = groups.filter(F.col("component_id") < F.col("doc_id")).select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*[f"`{c}`" for c in docs.columns])


def document_fingerprints(spark, sf_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and its group of near-duplicates."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
