"""Aligns the tokens of two tokenizers over the same text.

Both tokenizers cut a text into byte ranges. Ranges that overlap, directly or through others,
form a group: all ranges are sorted by start, the furthest end so far is carried along, and a
group ends where the next start reaches it. Inside a group every overlap of an A and a B token
is expanded; a pair whose ranges end together is a link. How often two ids are linked in the
whole corpus tells which token of one vocabulary stands for which of the other.

Neither tokenizer merges across a blank between two signs that are not white space, so texts
are cut there. What a piece yields is remembered, as most words come again.

A byte-level vocabulary (A) is read from a ``tokenizers`` file, one with byte fallback (B) from
a ``sentencepiece`` model. Strings of special tokens count as plain text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from release_audit.session import new_run_dir, stage

#: Where a text may be cut: a blank between two signs that are not white space.
CUT = re.compile(r" (?<=\S )(?=\S)")
#: Pieces that a worker remembers; when there are more, the oldest go.
REMEMBERED = 120_000
#: Letters of output that are handed on together.
HANDED_ON = 4_000_000
#: A link is one number: the A id times this, plus the B id.
SHIFT = 1 << 20
NOTHING = 0, 0, 0, b"", ""

Entry = tuple[int, int, int, bytes, str]  # A tokens, B tokens, groups, links, groups as text


def group_numbers(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The group of each range, numbered by position. Ranges that only touch are apart."""
    order = np.lexsort((end, start))
    reached = np.maximum.accumulate(end[order])
    first = np.ones(len(order), bool)
    first[1:] = start[order][1:] >= reached[:-1]
    out = np.empty(len(order), np.int64)
    out[order] = np.cumsum(first) - 1
    return out


def overlaps(a_start: np.ndarray, a_end: np.ndarray, b_start: np.ndarray, b_end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all overlapping pairs of an A and a B range; both sides are sorted and free of overlaps in themselves."""
    first = np.searchsorted(b_end, a_start, "right")
    n = np.maximum(np.searchsorted(b_start, a_end, "left") - first, 0)
    a = np.repeat(np.arange(len(n)), n)
    return a, np.arange(len(a)) - np.repeat(np.cumsum(n) - n - first, n)


def byte_alphabet() -> dict[str, int]:
    """The sign that byte-level vocabularies write for each byte: printable ones stand for themselves, the rest follow from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class Aligner:
    """Encodes texts with both tokenizers and groups the tokens."""

    def __init__(self, a_file: str, b_model: bytes):
        self.a, self.b = Tokenizer.from_str(a_file), SentencePieceProcessor(model_proto=b_model)
        self.a.encode_special_tokens = True
        alphabet = byte_alphabet()
        vocabulary = self.a.get_vocab(with_added_tokens=False)
        self.a_token = [b""] * (max(vocabulary.values()) + 1)
        for token, k in vocabulary.items():
            if alphabet.keys() >= set(token):
                self.a_token[k] = bytes(map(alphabet.__getitem__, token))
        self.b_token = [bytes([int(p[3:5], 16)]) if self.b.is_byte(k) else p.replace("▁", " ").encode()
                        for k, p in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.a_size, self.b_size = np.array(list(map(len, self.a_token))), np.array(list(map(len, self.b_token)))
        # An id as text with the sign behind it: "," or "|" after A ids, "," or ";" or a line break after B ids.
        a, b = range(len(self.a_token)), range(len(self.b_token))
        self.written = [f"{k}{sign}" for ids, signs in ((a, ",|"), (b, ",;\n")) for sign in signs for k in ids]
        self.known: dict[str, Entry | None] = {}
        self.older: dict[str, Entry | None] = {}

    def learn(self, pieces: list[str]) -> list[Entry | None]:
        """Encodes and aligns pieces of text, each behind a blank; None where tokens do not give back the bytes.

        Pieces are encoded together, as neither tokenizer merges across the blanks between them.
        """
        joined = " ".join(pieces)
        if len(pieces) > 1 and (joined[0].isspace() or CUT.split(joined) != pieces):
            return [self.learn([p])[0] for p in pieces]
        data = b" " + joined.encode()
        a, b = self.a.encode(" " + joined, add_special_tokens=False).ids, self.b.encode(joined)
        if not b"".join(map(self.a_token.__getitem__, a)) == data == b"".join(map(self.b_token.__getitem__, b)):
            return [self.learn([p])[0] for p in pieces] if len(pieces) > 1 else [None]
        return self._align(np.array(a), np.array(b), np.cumsum([len(p.encode()) + 1 for p in pieces]))

    def _align(self, a: np.ndarray, b: np.ndarray, ends: np.ndarray) -> list[Entry]:
        """Groups the tokens of pieces that lie end to end; each piece begins a new group."""
        a_end, b_end = np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b])
        a_start, b_start = a_end - self.a_size[a], b_end - self.b_size[b]
        group = group_numbers(np.concatenate([a_start, b_start]), np.concatenate([a_end, b_end]))
        a_group, b_group = group[:len(a)], group[len(a):]
        i, j = overlaps(a_start, a_end, b_start, b_end)
        together = a_end[i] == b_end[j]
        i, j = i[together], j[together]
        links = a[i] * SHIFT + b[j]
        # Groups as text: all A ids of a group, then its B ids, each with the sign that belongs behind it.
        upto_a, upto_b, upto_links = (np.searchsorted(x, ends, "right") for x in (a_end, b_end, a_end[i]))
        a_last, b_last = (np.append(g[1:] != g[:-1], True) for g in (a_group, b_group))
        b_sign = b_last.astype(np.int64)
        b_sign[upto_b - 1] = 2
        written = np.concatenate([a + len(self.a_token) * a_last, b + 2 * len(self.a_token) + len(self.b_token) * b_sign])
        order = np.argsort(2 * group + (np.arange(len(group)) >= len(a)), kind="stable")
        texts = "".join(map(self.written.__getitem__, written[order].tolist())).split("\n")
        counts = [np.diff(x, prepend=0).tolist() for x in (upto_a, upto_b, b_group[upto_b - 1] + 1)]
        raw, bounds = links.tobytes(), [0, *(8 * upto_links).tolist()]
        return [(*n, raw[x:y], text) for *n, x, y, text in zip(*counts, bounds, bounds[1:], texts)]

    def align(self, text: str) -> Entry:
        """Token counts, groups and links of a whole text; nothing if its tokens do not give back its bytes."""
        if not text:
            return NOTHING
        pieces = CUT.split(text)
        distinct = set(pieces)
        new = distinct.difference(self.known)
        if len(self.known) + len(new) > REMEMBERED:
            self.known, self.older, new = {}, self.known, distinct
        if new:
            self.known |= {p: self.older[p] for p in new if p in self.older}
            unseen = [p for p in new if p not in self.known]
            if unseen:
                self.known |= zip(unseen, self.learn(unseen))
        found = list(map(self.known.__getitem__, pieces))
        for long in [p for p in new if len(p) > 64]:
            del self.known[long]
        if None in found:
            return NOTHING
        n_a, n_b, n_groups, links, groups = zip(*found)
        return sum(n_a), sum(n_b), sum(n_groups), b"".join(links), ";".join(groups)


_loaded: dict[int, Aligner] = {}


def aligner(a_file: str, b_model: bytes) -> Aligner:
    """The aligner of two vocabularies, built once in each worker process."""
    key = hash((a_file, b_model))
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = Aligner(a_file, b_model)
    return _loaded[key]


def read_vocabularies(a_name: str = "byte_bpe_50k.json", b_name: str = "piece_bpe_32k.model", folder: str | None = None) -> tuple[str, bytes]:
    """The content of both vocabulary files, by default from the folder that TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, a_name), encoding="utf-8") as a, open(os.path.join(folder, b_name), "rb") as b:
        return a.read(), b.read()


def token_groups(docs: DataFrame, a_file: str, b_model: bytes) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, links, groups`` of every whole text.

    ``groups`` reads like ``a1,a2|b1;a3|b2,b3``; ``links`` holds one number per pair of tokens that
    end together (see ``SHIFT``). A null or empty text has no tokens, and neither has a text that
    the tokens of either side do not give back byte by byte.
    """
    schema = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, links array<bigint>, groups string"

    def handed_on(ids: list[int | None], found: list[Entry]) -> pa.RecordBatch:
        *counts, links, groups = zip(*found)
        ends = np.cumsum([0, *(len(x) // 8 for x in links)]).astype(np.int32)
        values = pa.array(np.frombuffer(b"".join(links), np.int64))
        return pa.record_batch([pa.array(ids, pa.int64()), *(pa.array(n, pa.int64()) for n in counts),
                                pa.ListArray.from_arrays(pa.array(ends), values), pa.array(groups, pa.string())],
                               ["doc_id", "n_a", "n_b", "n_groups", "links", "groups"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(a_file, b_model)
        for batch in batches:
            ids, found, size = [], [], 0
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids.append(doc_id.as_py())
                found.append(both.align(text.as_py() or ""))
                size += len(found[-1][4])
                if size > HANDED_ON:
                    yield handed_on(ids, found)
                    ids, found, size = [], [], 0
            if ids:
                yield handed_on(ids, found)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, schema)


def link_counts(groups: DataFrame) -> DataFrame:
    """``link, n, best`` for every linked pair of ids; ``best`` if no A id is linked to the B id more often.

    Tokens that end together end in the same bytes, so one is the end of the other. The two
    vocabularies therefore bound the number of rows, whatever the size of the corpus.
    """
    counts = groups.select(F.explode("links").alias("link")).groupBy("link").agg(F.count(F.lit(1)).alias("n"))
    b_id = F.col("link") % SHIFT
    most = counts.groupBy(b_id.alias("b_id")).agg(F.max("n").alias("most"))
    return counts.join(most, b_id == F.col("b_id")).select("link", "n", (F.col("n") == F.col("most")).alias("best"))


def weigh(groups: DataFrame, counts: DataFrame) -> DataFrame:
    """Adds ``n_best, count_sum`` in place of ``links``: its links that are ``best``, and the sum of their counts."""
    table = counts.toArrow().sort_by("link")  # bounded by the vocabularies
    link, n, best = (table.column(k).to_numpy() for k in range(3))
    names = [c for c in groups.columns if c != "links"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = batch.column("links")
            ends = np.cumsum(np.append(0, links.value_lengths().to_numpy(zero_copy_only=False)))
            at = np.searchsorted(link, links.flatten().to_numpy())
            sums = [np.diff(np.append(0, np.cumsum(x[at].astype(np.int64)))[ends]) for x in (best, n)]
            yield pa.record_batch([*(batch.column(c) for c in names), *map(pa.array, sums)], [*names, "n_best", "count_sum"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in groups.drop("links").schema)
    return groups.mapInArrow(run, f"{schema}, n_best bigint, count_sum bigint")


def aligned_documents(spark, sf_dir: str) -> DataFrame:
    """Every document with its tokens in two vocabularies, how they group, and how usual its links are in the corpus."""
    found = token_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"), *read_vocabularies())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    staged = stage(found.select("doc_id", "n_a", "n_b", "n_groups", F.size("links").cast("bigint").alias("n_links"), "links",
                                digest.alias("groups_sha256")), f"{new_run_dir(spark, 'alignment')}/links")
    return weigh(staged, link_counts(staged)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
