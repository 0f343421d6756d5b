"""Mixing sources to target weights out of fixed-length blocks of words.

The words of each source form one stream, cut evenly into blocks of at most ``BLOCK`` words. The mix is a
number of output shards made of slots, one block each. How many slots of a shard a source
gets is drawn multinomially; a source's slots are numbered through all shards, and slot j
takes block ``p(j mod blocks)``, where p is a pseudorandom permutation of the source's block
numbers. So a source is used up evenly: no block is taken a second time before all have been
taken once. Blocks and slots then meet by an equi-join on source and block number.

Draws depend only on the data and a seed, so a rerun gives the same mix.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from release_audit.session import new_run_dir, stage

#: Words in a block. Small blocks follow the targets closely, large ones keep more context.
BLOCK = 128
#: Slots in an output shard, on average.
SHARD = 1 << 16
#: How often the mix may repeat a source.
MOST = 3.0
WORDS_APART = "[ \\t\\n\\x0B\\f\\r]+"
SPACES = " \t\n\x0b\f\r"


def word_count(text: str = "text"):
    """Words between ASCII white space; 0 for a null or blank text."""
    trimmed = F.btrim(F.coalesce(F.col(text), F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, WORDS_APART))).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.0, most: float = MOST) -> DataFrame:
    """``source, weight, source_size, target`` from ``source, size`` rows, one row per source.

    Sources in code-point order, null last, weigh ``weights`` in turn and share ``share`` of
    all words by weight. A target stops at ``most`` times its source's size; what is cut off
    goes to the others by weight, until no target is above its limit.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    rows = (sizes.groupBy("source").agg(F.sum("size").cast("bigint").alias("source_size"))
            .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                               ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")))
            .withColumn("most", F.lit(float(most)) * F.col("source_size")))
    # Sources reach their limit in the order of limit by weight. The first k are at it if the
    # rest, sharing what those leave by weight, would lift the k-th above its limit as well.
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, whole = by_limit.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.lit(float(share)) * F.sum("source_size").over(whole) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    free = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    rows = rows.withColumn("level", left / free).withColumn("full", F.col("level") * F.col("weight") >= F.col("most"))
    level = F.min(F.when(~F.col("full"), F.struct((F.col("most") / F.col("weight")).alias("at"), F.col("level").alias("level")))).over(whole)
    return rows.select("source", "weight", "source_size",
                       F.when(F.col("full"), F.col("most")).otherwise(level["level"] * F.col("weight")).alias("target"))


def place_documents(sizes: DataFrame, buckets: int) -> DataFrame:
    """Adds ``start``: the first word of each document in its source's stream.

    The stream runs through hash buckets of documents. Sizes are summed by bucket first, so
    the running sum of a source that holds most documents is spread over all its buckets.
    Documents without an id are dealt by their text's ``digest``; ``row`` only orders equal ones.
    """
    dealt = F.when(F.col("doc_id").isNull(), F.xxhash64("digest")).otherwise(F.xxhash64("doc_id"))
    rows = sizes.withColumn("bucket", F.pmod(dealt, F.lit(buckets)))
    inside = Window.partitionBy("source", "bucket").orderBy("doc_id", "size", "digest", "row").rowsBetween(Window.unboundedPreceding, -1)
    along = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy("source", "bucket").agg(F.sum("size").alias("n"))
               .select(F.col("source").alias("s"), F.col("bucket").alias("b"), F.coalesce(F.sum("n").over(along), F.lit(0)).alias("offset")))
    return (rows.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
            .join(offsets, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b")))
            .select(*sizes.columns, (F.col("offset") + F.col("inside")).cast("bigint").alias("start")))


def permuted(j: np.ndarray, n: int, seed: int) -> np.ndarray:
    """Places of ``j`` in a pseudorandom permutation of 0..n-1: a keyed Feistel network that
    walks on while a value lies outside."""
    half = max(1, ((n - 1).bit_length() + 1) // 2)
    low = np.uint64((1 << half) - 1)
    keys = np.random.default_rng(seed).integers(1, 1 << 63, 4, dtype=np.uint64)
    x = np.array(j, np.uint64)
    open_ = np.ones(len(x), bool)
    while open_.any():
        left, right = x[open_] >> np.uint64(half), x[open_] & low
        for key in keys:
            mixed = (right + key) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & low)
        x[open_] = (left << np.uint64(half)) | right
        open_ = x >= np.uint64(n)
    return x.astype(np.int64)


def block_count(size, block: int):
    """Blocks of a source: at least eight where that leaves them an eighth of ``block`` words, so that small sources follow their targets."""
    return F.greatest(F.ceil(size / block), F.least(F.lit(8), F.floor(size / max(1, block // 8))), F.lit(1)).cast("bigint")


def draw_slots(targets: DataFrame, seed: int = 0, block: int = BLOCK, shard: int = SHARD, most: float = MOST) -> DataFrame:
    """``shard, source, first, n, blocks, number``: how many slots each shard gives a source, and the first one's number.

    A source's slots are dealt to the shards by one multinomial draw, which gives every shard
    multinomial source counts whose sums are the targets.
    """
    total = F.sum("slots").over(Window.partitionBy())
    rows = (targets.filter("source_size > 0")
            .withColumn("blocks", block_count(F.col("source_size"), block))
            .withColumn("slots", F.least(F.greatest(F.round(F.col("target") * F.col("blocks") / F.col("source_size")), F.lit(1)),
                                         F.col("blocks") * F.lit(int(most))).cast("bigint"))
            .withColumn("shards", F.ceil(total / shard))
            .withColumn("number", F.xxhash64(F.coalesce("source", F.lit("")), F.col("source").isNull()))
            .select("source", "blocks", "slots", "shards", "number"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                rng = np.random.default_rng([seed, r["number"] & (1 << 63) - 1])
                n = rng.multinomial(r["slots"], np.full(r["shards"], 1 / r["shards"]))
                yield pa.record_batch([pa.array(np.arange(len(n))), pa.array([r["source"]] * len(n), pa.string()), pa.array(np.cumsum(n) - n),
                                       pa.array(n), pa.array(np.full(len(n), r["blocks"])), pa.array(np.full(len(n), r["number"]))],
                                      ["shard", "source", "first", "n", "blocks", "number"])

    return rows.mapInArrow(run, "shard bigint, source string, first bigint, n bigint, blocks bigint, number bigint")


def fill_slots(drawn: DataFrame, seed: int = 0) -> DataFrame:
    """``shard, slot, source, block``: the block that each slot takes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                for at in range(r["first"], r["first"] + r["n"], 1 << 20):
                    slot = np.arange(at, min(at + (1 << 20), r["first"] + r["n"]))
                    block = permuted(slot % r["blocks"], r["blocks"], (r["number"] ^ seed) & (1 << 63) - 1)
                    yield pa.record_batch([pa.array(np.full(len(slot), r["shard"])), pa.array(slot), pa.array([r["source"]] * len(slot), pa.string()),
                                           pa.array(block)], ["shard", "slot", "source", "block"])

    return drawn.mapInArrow(run, "shard bigint, slot bigint, source string, block bigint")


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), seed: int = 0, block: int = BLOCK, shard: int = SHARD) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Plans a mix of ``docs`` (``doc_id, source, text``): documents, taken pieces and slots.

    - documents: ``row, doc_id, source, size, digest, start, source_size, target``
    - pieces: ``row, doc_id, source, start, first, n, times``: ``n`` words from word ``first`` of
      a document, which the mix takes ``times`` times
    - slots: ``shard, slot, source, block``: the shards' contents in order

    A document without words takes no part. Rows without an id are documents like any other, and
    so are rows that share one: ``row`` tells them apart.
    """
    return _mix_rows(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "source", "text"), weights, seed, block, shard)


def _mix_rows(docs: DataFrame, weights: Sequence[float], seed: int, block: int = BLOCK, shard: int = SHARD) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``mix`` for documents that have their ``row`` number."""
    spark = docs.sparkSession
    folder = new_run_dir(spark, "mix")
    sizes = stage(docs.select("row", "doc_id", "source", word_count().alias("size"), F.xxhash64("text").alias("digest")), f"{folder}/sizes")
    targets = stage(source_targets(sizes, weights), f"{folder}/targets")
    buckets = max(16, math.ceil(sizes.count() / 4096))
    placed = (place_documents(sizes, buckets)
              .join(targets.select(F.col("source").alias("s"), "source_size", "target"), F.col("source").eqNullSafe(F.col("s"))).drop("s"))
    placed = stage(placed, f"{folder}/placed")
    slots = fill_slots(draw_slots(targets, seed, block, shard), seed)
    # The planner takes the slots for as few as the draws they come from; they are as many as the blocks.
    times = slots.groupBy(F.col("source").alias("s"), "block").agg(F.count(F.lit(1)).alias("times")).hint("merge")
    end = F.col("start") + F.col("size")
    # The first ``longer`` blocks of a source have one word more than the others.
    cut = (placed.filter("size > 0").withColumn("blocks", block_count(F.col("source_size"), block))
           .withColumn("words", F.expr("source_size div blocks")).withColumn("longer", F.expr("source_size % blocks")))

    def holder(word: str) -> str:
        return f"IF({word} < longer * (words + 1), {word} div (words + 1), longer + ({word} - longer * (words + 1)) div words)"

    cut = cut.select("row", "doc_id", "source", "start", end.alias("end"), "words", "longer",
                     F.explode(F.expr(f"sequence({holder('start')}, {holder('(start + size - 1)')})")).alias("at"))
    begin = F.expr("at * words + least(at, longer)")
    stop = F.expr("(at + 1) * words + least(at + 1, longer)")
    first = F.greatest("start", begin)
    pieces = (cut.join(times, F.col("source").eqNullSafe(F.col("s")) & (F.col("at") == F.col("block")))
              .select("row", "doc_id", "source", "start", (first - F.col("start")).alias("first"),
                      (F.least("end", stop) - first).alias("n"), "times"))
    return placed, pieces, slots


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), seed: int = 0) -> DataFrame:
    """The documents as the mix takes them, with the columns they had; ``n_chars`` is counted anew if present.

    A document is one row for each time that words of it are taken: the first row has all words
    taken at least once, the next those taken at least twice, and so on. A row that has the
    whole text keeps its white space; the words of others are joined by one blank.
    """
    names = docs.columns
    # Row numbers hold only for one reading of the documents, so they are written with them.
    numbered = stage(docs.withColumn("_row", F.monotonically_increasing_id()), new_run_dir(docs.sparkSession, "numbered"))
    _, pieces, _ = _mix_rows(numbered.select(F.col("_row").alias("row"), "doc_id", "source", "text"), weights, seed)
    taken = pieces.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("first", "n", "times"))).alias("_pieces")).withColumnRenamed("row", "_taken_row")
    rows = numbered.join(taken, F.col("_row") == F.col("_taken_row"))
    words = F.split(F.btrim("text", F.lit(SPACES)), WORDS_APART)
    rows = rows.select(*[F.col(f"`{c}`") for c in names], "_pieces", words.alias("_words"),
                       F.explode(F.expr("sequence(1, CAST(array_max(transform(_pieces, p -> p.times)) AS int))")).alias("_time"))
    kept = F.expr("filter(_pieces, p -> p.times >= _time)")
    rows = rows.withColumn("_kept", kept)
    n = F.expr("aggregate(_kept, 0L, (a, p) -> a + p.n)")
    text = F.when(n == F.size("_words"), F.col("text")).otherwise(
        F.expr("array_join(flatten(transform(_kept, p -> slice(_words, CAST(p.first AS int) + 1, CAST(p.n AS int)))), ' ')"))
    rows = rows.withColumn("text", text)
    if "n_chars" in names:
        rows = rows.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return rows.select(*[f"`{c}`" for c in names])


def document_mix(spark, sf_dir: str) -> DataFrame:
    """Every document with its size, its source's size and target, and the number of its words in the mix."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "source", "text")
    placed, pieces, _ = mix(docs)
    taken = pieces.groupBy(F.col("row").alias("r")).agg(F.sum(F.col("n") * F.col("times")).alias("taken"))
    return (placed.join(taken, F.col("row") == F.col("r"), "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken"), "source"))
