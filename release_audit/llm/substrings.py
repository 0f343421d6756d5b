"""Removing passages that a corpus holds already, after relative Lempel-Ziv parsing.

A greedy parse would cut every document into factors: stretches copied from a place that comes
earlier in the corpus (a smaller ``doc_id``, or further up in the same document). A factor of at
least ``WINDOW`` words is a duplicate. Such a factor consists of windows of ``WINDOW`` words that
start earlier as well, so those windows are looked up directly, all documents at once, and the
words under them are removed. ``factors`` joins the windows to factors.

The reference that documents are parsed against is the whole corpus, indexed by phrases.
Each window of ``WINDOW`` words picks its smallest k-gram hash as anchor, so equal windows
pick the same anchor wherever they stand, and windows in a row with one anchor form a
phrase. The lookup then takes two steps:

1. Phrases are looked up whole. All but the first copy of a phrase lie inside a factor.
2. A factor rarely ends where a phrase ends. Where an anchor occurs in different phrases,
   those phrases are factor boundaries and are looked up again window by window.

Each lookup is one shuffle of small rows, sorted so that the first place of a key comes
first; memory does not grow with the number of copies. Before it, every batch keeps only
the first place of a key and settles its own copies, so a passage that a third of all
documents share reaches a task once per batch, not once per document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructType

from release_audit.session import new_run_dir, stage

WINDOW = 20
GRAM = 5
#: Bytes of text that are hashed at once; a longer document is hashed alone.
CHUNK = 1 << 20
_POSITION = np.uint64((1 << 28) - 1)

#: What a lookup is told about a place.
PLACE, COPY, CHECK, CROWDED = 0, 1, 2, 3
_LOOKUP = "key bigint, phrase bigint, doc bigint, start bigint, n int, kind int, ref_doc bigint, ref_start bigint"
_FOUND = "doc bigint, start bigint, n int, kind int, ref_doc bigint, ref_start bigint"
_NAMES = [x.split()[0] for x in _LOOKUP.split(", ")]
_TYPES = {"bigint": np.int64, "int": np.int32}
_DTYPES = [_TYPES[x.split()[1]] for x in _LOOKUP.split(", ")]


def _mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of a 64-bit number over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTES = _mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BASE = 0xD6E8FEB86659FD93


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(max(n - 1, 0), _BASE, np.uint64)], dtype=np.uint64)[:max(n, 1)]


def hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in order, and how many words each text has."""
    data = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
    space = _SPACE[data]
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    borders = np.cumsum([len(t) + 1 for t in texts]) + 1
    counts = np.diff(np.searchsorted(starts, borders), prepend=0)
    if not len(starts):
        return np.zeros(0, np.uint64), counts
    lengths = ends - starts
    letters = data[~space]
    first = np.cumsum(lengths) - lengths
    inside = np.arange(len(letters)) - np.repeat(first, lengths)
    terms = _BYTES[letters] * _powers(int(lengths.max()))[inside]
    return _mix(np.add.reduceat(terms, first) + lengths.astype(np.uint64)), counts


def _sums(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running polynomial sums of word hashes, and the inverse powers that align them."""
    inverse = pow(_BASE, -1, 1 << 64)
    back = np.cumprod(np.r_[np.uint64(1), np.full(len(words), inverse, np.uint64)], dtype=np.uint64)
    return np.r_[np.uint64(0), np.cumsum(words * _powers(len(words)), dtype=np.uint64)], back


def hash_runs(sums: tuple[np.ndarray, np.ndarray], start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    """One hash for each run of ``length`` words from word ``start``."""
    total, back = sums
    return _mix((total[start + length] - total[start]) * back[start] + np.asarray(length, np.uint64))


def phrases(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchor hash, content hash, text number, first word in its text and number of windows of each phrase."""
    offsets = np.cumsum(counts) - counts
    none = np.zeros(0, np.int64)
    if len(words) < WINDOW:
        return none.view(np.uint64), none.view(np.uint64), none, none, none
    sums = _sums(words)
    places = np.arange(len(words) - GRAM + 1)
    grams = hash_runs(sums, places, GRAM)
    # The place in the low bits makes the first of equal k-grams the smallest.
    least = (grams & ~_POSITION) | places.astype(np.uint64)
    width, span = 1, WINDOW - GRAM + 1
    while width < span:
        step = min(width, span - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    anchor = (least & _POSITION).astype(np.int64)
    text = np.repeat(np.arange(len(counts)), counts)[:len(anchor)]
    inside = np.arange(len(anchor)) + WINDOW <= (offsets + counts)[text]
    starts = np.flatnonzero(inside & np.r_[True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])])
    if not len(starts):
        return none.view(np.uint64), none.view(np.uint64), none, none, none
    ends = np.minimum(np.r_[starts[1:], len(anchor)], (offsets + counts)[text[starts]] - WINDOW + 1)
    n = ends - starts
    return grams[anchor[starts]], hash_runs(sums, starts, n + WINDOW - 1), text[starts], starts - offsets[text[starts]], n


def _firsts(key, phrase, doc, start):
    """Order by key, phrase and place; whether a row opens a key, opens a phrase; row of its phrase's first place."""
    order = np.lexsort((start, doc, phrase, key))
    k, p = key[order], phrase[order]
    new_key = np.r_[True, k[1:] != k[:-1]]
    new_phrase = new_key | np.r_[True, p[1:] != p[:-1]]
    return order, new_key, new_phrase, np.maximum.accumulate(np.where(new_phrase, np.arange(len(order)), 0))


def settle(key, phrase, doc, start, n) -> list[np.ndarray]:
    """Rows for a lookup: what a batch can tell alone is told, the rest asks with one row per key.

    Later copies of a phrase are settled as COPY. If a key has different phrases here, each
    is a boundary (CHECK) and the key is announced as CROWDED; otherwise its one phrase asks
    as PLACE. Settled rows get a key of their own, so that they spread evenly.
    """
    if not len(key):
        return [np.zeros(0, t) for t in _DTYPES]
    order, new_key, new_phrase, first = _firsts(key, phrase, doc, start)
    key, phrase, doc, start, n = (x[order] for x in (key, phrase, doc, start, n))
    group = np.cumsum(new_key) - 1
    several = (np.bincount(group, new_phrase) > 1)[group]
    kind = np.where(~new_phrase, COPY, np.where(several, CHECK, PLACE))
    # Rows that share an id and a place are one place, not copies of each other.
    same = ~new_phrase & (doc == doc[first]) & (start == start[first])
    own = _mix(doc.view(np.uint64) + start.view(np.uint64) * np.uint64(_BASE)).view(np.int64)
    rows = [np.where(kind == PLACE, key, own), phrase, doc, start, n, kind, doc[first], start[first]]
    rows = [x[~same] for x in rows]
    crowd = np.flatnonzero(new_key & several)
    zero = np.zeros(len(crowd), np.int64)
    more = [key[crowd], zero, zero, zero, zero, zero + CROWDED, zero, zero]
    return [np.r_[a, b].astype(t) for a, b, t in zip(rows, more, _DTYPES, strict=True)]


def _batch(columns: list[np.ndarray], names: list[str]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c) for c in columns], names)


def _chunks(docs: np.ndarray, texts: pa.Array, *more) -> Iterator[tuple]:
    """A batch in pieces of about CHUNK bytes of text."""
    at, size, held = 0, 0, []
    for i in range(len(docs)):
        text = (texts[i].as_py() or "").encode()
        held.append(text)
        size += len(text)
        if size >= CHUNK or i == len(docs) - 1:
            yield docs[at:i + 1], held, *(m[at:i + 1] for m in more)
            at, size, held = i + 1, 0, []


def _ask_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for docs, texts in _chunks(batch.column(0).to_numpy(zero_copy_only=False), batch.column(1)):
            anchor, phrase, text, start, n = phrases(*hash_words(texts))
            yield _batch(settle(anchor.view(np.int64), phrase.view(np.int64), docs[text], start, n), _NAMES)


def _ask_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Looks up the windows of boundary phrases: columns doc, text, list of (start, n)."""
    for batch in batches:
        spans = batch.column(2)
        for docs, texts, own in _chunks(batch.column(0).to_numpy(zero_copy_only=False), batch.column(1), spans):
            words, counts = hash_words(texts)
            values = own.flatten()
            start, n = (values.field(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in (0, 1))
            text = np.repeat(np.arange(len(docs)), np.diff(own.offsets.to_numpy()))
            each = np.repeat(start, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            text = np.repeat(text, n)
            window = hash_runs(_sums(words), each + (np.cumsum(counts) - counts)[text], WINDOW).view(np.int64)
            yield _batch(settle(window, window, docs[text], each, np.ones(len(each), np.int64)), _NAMES)


def _answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Answers sorted lookups: later copies of a phrase, and phrases of keys that have several.

    Rows stream through; only the open key's first place and its last undecided phrase are held.
    """
    names = [x.split()[0] for x in _FOUND.split(", ")]
    held = None  # key, phrase, doc, start, n of the open phrase's first place; whether its key is crowded
    told = True  # whether the held phrase has been reported as a boundary
    for batch in batches:
        c = {x: batch.column(i).to_numpy(zero_copy_only=False) for i, x in enumerate(_NAMES)}
        settled = (c["kind"] == COPY) | (c["kind"] == CHECK)
        yield _batch([c[x][settled] for x in names], names)
        key, phrase, doc, start, n, kind = (c[x][~settled] for x in _NAMES[:6])
        if not len(key):
            continue
        if held is not None:  # the open phrase leads the batch again
            key, phrase, doc, start, n = (np.r_[np.asarray([h], x.dtype), x] for h, x in zip(held[:5], (key, phrase, doc, start, n), strict=True))
            kind = np.r_[np.asarray([CROWDED if held[5] == "crowd" else PLACE], kind.dtype), kind]
        crowded = kind == CROWDED
        new_key = np.r_[True, key[1:] != key[:-1]]
        new_phrase = new_key | np.r_[True, (phrase[1:] != phrase[:-1]) | (crowded[1:] != crowded[:-1])]
        first = np.maximum.accumulate(np.where(new_phrase, np.arange(len(key)), 0))
        group = np.cumsum(new_key) - 1
        several = np.bincount(group, new_phrase) > 1
        if held is not None and told:  # its key was known to have several phrases
            several[0] = True
        copy = ~new_phrase & ~crowded & ((doc != doc[first]) | (start != start[first]))
        check = new_phrase & ~crowded & several[group]
        if held is not None and told:
            check[0] = False
        last = first[-1]
        told = bool(several[group[-1]])
        held = (key[last], phrase[last], doc[last], start[last], n[last], "crowd" if crowded[last] else "")
        out = copy | check
        yield _batch([x[out] for x in (doc, start, n, np.where(copy, COPY, CHECK).astype(np.int32), doc[first], start[first])], names)


def _look_up(asked: DataFrame) -> DataFrame:
    return (asked.repartition("key").sortWithinPartitions("key", F.col("kind").desc(), "phrase", "doc", "start")
            .mapInArrow(_answer, _FOUND))


def copied_windows(docs: DataFrame) -> DataFrame:
    """``doc, start, n, ref_doc, ref_start``: runs of ``n`` windows that also start at an earlier place.

    ``docs`` has ``doc_id``, which tells documents apart, and ``text``. Rows without an id are left out.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").filter("doc_id IS NOT NULL")
    found = stage(_look_up(docs.mapInArrow(_ask_phrases, _LOOKUP)), new_run_dir(docs.sparkSession, "copied"))
    borders = (found.filter(F.col("kind") == CHECK).groupBy("doc")
               .agg(F.collect_list(F.struct(F.col("start"), F.col("n").cast("bigint"))).alias("spans")))
    asked = (docs.join(borders, F.col("doc_id") == F.col("doc")).select("doc_id", "text", "spans")
             .mapInArrow(_ask_windows, _LOOKUP))
    return (found.union(_look_up(asked)).filter(F.col("kind") == COPY)
            .select("doc", "start", "n", "ref_doc", "ref_start"))


def parse(runs: list[dict]) -> list[tuple[int, int, int, int]]:
    """Joins copied runs of one document into factors ``(start, n_words, ref_doc, ref_start)``.

    The parse is greedy: a factor goes on as long as its reference does, then the next begins.
    """
    out: list[tuple[int, int, int, int]] = []
    for r in sorted(runs, key=lambda r: (r["start"], -r["n"])):
        end, shift = r["start"] + r["n"] + WINDOW - 1, r["ref_start"] - r["start"]
        if out:
            start, n, ref, ref_start = out[-1]
            if end <= start + n:
                continue
            if ref == r["ref_doc"] and ref_start - start == shift and r["start"] <= start + n:
                out[-1] = (start, end - start, ref, ref_start)
                continue
        out.append((r["start"], end - r["start"], r["ref_doc"], r["ref_start"]))
    return out


def factors(docs: DataFrame) -> DataFrame:
    """``doc_id, start, n_words, ref_doc_id, ref_start``: every duplicate factor with the place it was found at.

    Factors of a document can overlap where one reference ends and another has begun.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc, *f) for doc, runs in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
                    for f in parse(runs)]
            yield pa.record_batch([pa.array([r[k] for r in rows], pa.int64()) for k in range(5)],
                                  ["doc_id", "start", "n_words", "ref_doc_id", "ref_start"])

    runs = copied_windows(docs).groupBy("doc").agg(F.collect_list(F.struct("start", "n", "ref_doc", "ref_start")).alias("runs"))
    return runs.mapInArrow(run, "doc_id bigint, start bigint, n_words bigint, ref_doc_id bigint, ref_start bigint")


def _spans(docs: DataFrame) -> DataFrame:
    return (copied_windows(docs).groupBy(F.col("doc").alias("_copied_doc"))
            .agg(F.collect_list(F.struct("start", "n")).alias("_copied")))


def strip(text: str | None, runs: pa.ListScalar) -> tuple[list[bytes], int]:
    """The words of a text that no copied window covers, and how many it had."""
    words = (text or "").encode().split()
    if not runs.is_valid:
        return words, len(words)
    values = runs.values
    start, n = (values.field(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in (0, 1))
    start, end = np.minimum(start, len(words)), np.minimum(start + n + WINDOW - 1, len(words))
    depth = np.bincount(start, minlength=len(words) + 1) - np.bincount(end, minlength=len(words) + 1)
    return list(compress(words, np.cumsum(depth)[:len(words)] == 0)), len(words)


def remove_copies(docs: DataFrame) -> DataFrame:
    """The documents without passages that stand earlier in the corpus; ``n_chars`` is counted anew if present.

    A text that loses nothing stays as it is, white space included; otherwise the words left
    are joined by one blank. A text that loses all its words becomes empty; its row stays.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, runs in zip(batch.column(1), batch.column(2), strict=True):
                text = text.as_py()
                kept, n = strip(text, runs)
                out.append(text if len(kept) == n else b" ".join(kept).decode())
            yield pa.record_batch([batch.column(0), pa.array(out, pa.string())], ["row", "text"])

    names = docs.columns
    rest = F.struct(*[F.col(f"`{c}`") for c in names if c != "text"]).alias("row")
    rows = docs.select(rest, "text", F.col("doc_id").cast("bigint").alias("_doc")).join(_spans(docs), F.col("_doc") == F.col("_copied_doc"), "left")
    kept = rows.select("row", "text", "_copied")
    kept = kept.mapInArrow(run, StructType([kept.schema["row"], kept.schema["text"]]))
    value = {"text": F.col("text"), "n_chars": F.coalesce(F.length("text"), F.lit(0)).cast(docs.schema["n_chars"].dataType)} if "n_chars" in names else {"text": F.col("text")}
    return kept.select(*[value.get(c, F.col("row").getField(c)).alias(c) for c in names])


def document_copies(spark, sf_dir: str) -> DataFrame:
    """Every document with the number of its words, of those that repeat an earlier passage, and a digest of the rest."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [strip(text.as_py(), runs) for text, runs in zip(batch.column(1), batch.column(2), strict=True)]
            yield pa.record_batch([
                batch.column(0), pa.array([n for _, n in out], pa.int64()), pa.array([n - len(kept) for kept, n in out], pa.int64()),
                pa.array([hashlib.sha256(b" ".join(kept)).hexdigest() for kept, _ in out])],
                ["doc_id", "n_words", "n_removed", "kept_sha256"])

    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return (docs.join(_spans(docs), F.col("doc_id") == F.col("_copied_doc"), "left").select("doc_id", "text", "_copied")
            .mapInArrow(run, "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string"))
