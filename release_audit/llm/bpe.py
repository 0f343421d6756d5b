"""Byte-level BPE by dynamic programming over prefixes.

Of all ways to cut a byte string into tokens, byte-pair encoding yields the one in which
every two neighbours would stay apart if they were encoded together. So each prefix has one
valid last token: the token that ends there and gets along with the last token of the prefix
before it. Storing that token per prefix gives the encoding in one pass, lets a string be
extended without starting over, and after an edit only the bytes from the edit on are done
again, until the table agrees with the old one.

Vocabularies are rank files (one base64 token and its rank per line). Their path is an
argument; nothing is trained or bundled here.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

#: Matches are encoded one by one: contractions, letters, digits, other signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Distinct words whose tokens a worker remembers; when there are more, the oldest go.
REMEMBERED = 200_000
#: First bytes of a match whose prefix table is remembered and appended to.
STEM = 7


class Vocabulary:
    """Tokens by rank and the splits that byte-pair merging made them from."""

    def __init__(self, ranks: bytes):
        pairs = (line.split() for line in ranks.splitlines() if line)
        self.rank = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.token = {rank: token for token, rank in self.rank.items()}
        self.longest = max(map(len, self.rank))
        #: Length of the longest token by its last three bytes; where there is none, two bytes at most.
        self.reach: dict[bytes, int] = {}
        for token in self.rank:
            self.reach[token[-3:]] = max(len(token), self.reach.get(token[-3:], 2))
        self.merged: dict[tuple[int, int], int] = {}
        #: Both halves of a token; a single byte has none. Tokens that no merge reaches are missing.
        self.halves: dict[int, tuple[int, int] | None] = {}
        self._fits: dict[tuple[int, int], bool] = {}
        for rank in sorted(self.token):
            token = self.token[rank]
            if len(token) == 1:
                self.halves[rank] = None
                continue
            for cut in range(1, len(token)):
                a, b = self.rank.get(token[:cut]), self.rank.get(token[cut:])
                if a in self.halves and b in self.halves and self._apart(a, b):
                    self.halves[rank], self.merged[a, b] = (a, b), rank
                    break

    def _apart(self, a: int, b: int) -> bool:
        """Whether merging the bytes of two neighbours together gives these two tokens again.

        Their merges are undone from the latest on; the pair that then meets at the border
        must not have had a merge that came before the one just undone.
        """
        undone = float("inf")
        while True:
            if self.merged.get((a, b), undone) < undone:
                return False
            left, right = self.halves[a], self.halves[b]
            if left is None and right is None:
                return True
            # At equal ranks the left one merged first, so the right one is undone first.
            if right is None or left is not None and a > b:
                undone, a = a, left[1]
            else:
                undone, b = b + 0.5, right[0]

    def extend(self, data: bytes, last: list[int], end: int) -> None:
        """Adds the valid last token of each further prefix of ``data``, up to ``end`` bytes."""
        rank, halves, fits, reach = self.rank.get, self.halves, self._fits, self.reach.get
        if len(fits) > 4 * REMEMBERED:
            fits.clear()
        for stop in range(len(last) + 1, end + 1):
            longest = reach(data[stop - 3:stop], 2) if stop > 2 else 2
            for start in range(stop - 1, stop - longest - 1 if stop > longest else -1, -1):
                token = rank(data[start:stop])
                if token is None or token not in halves:
                    continue
                if start:
                    pair = last[start - 1], token
                    fit = fits.get(pair)
                    if fit is None:
                        fit = fits[pair] = self._apart(*pair)
                    if not fit:
                        continue
                last.append(token)
                break
            else:
                raise ValueError(f"the vocabulary has no token for byte {data[stop - 1]}")

    def cut(self, last: list[int]) -> list[int]:
        """The tokens that a table of last tokens stands for."""
        out, end = [], len(last)
        while end:
            out.append(last[end - 1])
            end -= len(self.token[out[-1]])
        return out[::-1]


class PrefixTable:
    """The valid last token of every prefix of a byte string, kept while the string changes."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", []
        self.append(data)

    def append(self, more: bytes) -> None:
        """Extends the string; what is there stays as it is."""
        self.data += more
        self.vocabulary.extend(self.data, self.last, len(self.data))

    def replace(self, start: int, end: int, new: bytes) -> int:
        """Puts ``new`` in place of the bytes from ``start`` to ``end``; returns how many prefixes were worked out.

        Behind the edit, once as many last tokens in a row as the longest token has bytes agree
        with the old ones, all later ones do.
        """
        old = self.last[end:]
        self.data = self.data[:start] + new + self.data[end:]
        del self.last[start:]
        behind, same = start + len(new), 0
        while len(self.last) < len(self.data):
            at = len(self.last) - behind
            if same >= self.vocabulary.longest:
                done = len(self.last) - start
                self.last.extend(old[at:])
                return done
            self.vocabulary.extend(self.data, self.last, len(self.last) + 1)
            same = same + 1 if at >= 0 and old[at] == self.last[-1] else 0
        return len(self.last) - start

    def tokens(self) -> list[int]:
        return self.vocabulary.cut(self.last)


class Tokenizer:
    """Encodes texts match by match of the split pattern, remembering words it has seen."""

    def __init__(self, ranks: bytes, pattern: str = PATTERN):
        self.vocabulary, self.pattern = Vocabulary(ranks), regex.compile(pattern)
        #: Token ids of words with the blank before them; older words are kept until the next change of both.
        self.known: dict[str, tuple[int, ...]] = {}
        self.older: dict[str, tuple[int, ...]] = {}
        self.stems: dict[bytes, list[int]] = {}

    def stretch(self, text: str) -> tuple[int, ...]:
        """Token ids of a text, match by match."""
        out: list[int] = []
        for match in self.pattern.findall(text):
            data = match.encode()
            whole = self.vocabulary.rank.get(data)
            if whole is not None:
                out.append(whole)
            else:
                out += self.vocabulary.cut(self._table(data))
        return tuple(out)

    def _table(self, data: bytes) -> list[int]:
        """The last tokens of all prefixes; words that begin alike share the first few."""
        stem = data[:STEM]
        last = self.stems.get(stem)
        if last is None:
            if len(self.stems) >= REMEMBERED:
                self.stems.clear()
            last = self.stems[stem] = []
            self.vocabulary.extend(stem, last, len(stem))
        if len(data) > len(stem):
            last = last.copy()
            self.vocabulary.extend(data, last, len(data))
        return last

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text.

        A blank between two signs that are not white space always begins a match, so a text is
        cut there and each word is looked up by itself. Words beside other white space are
        encoded together with it.
        """
        parts = text.split(" ")
        found = list(map(self.known.get, parts))
        found[0] = None
        if None in found:
            held = ""  # text that has no safe end yet
            for i, ids in enumerate(found):
                if ids is None or held:
                    word, found[i] = parts[i], ()
                    blank = " " if i else ""
                    if not held and i and word and not word[0].isspace() and not word[-1].isspace():
                        found[i] = self._learn(word)
                        continue
                    held += blank + word
                following = parts[i + 1] if i + 1 < len(parts) else None
                if held and (following is None or word and following and not word[-1].isspace() and not following[0].isspace()):
                    found[i], held = self.stretch(held), ""
        return np.fromiter(chain.from_iterable(found), np.uint32)

    def _learn(self, word: str) -> tuple[int, ...]:
        ids = self.older.get(word) or self.stretch(" " + word)
        if len(word) <= 64:
            if len(self.known) >= REMEMBERED:
                self.known, self.older = {}, self.known
            self.known[word] = ids
        return ids

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.vocabulary.token.__getitem__, ids.tolist()))


_loaded: dict[bytes, Tokenizer] = {}


def tokenizer(ranks: bytes) -> Tokenizer:
    """The tokenizer of a rank file's content, built once in each worker process."""
    key = hashlib.sha256(ranks).digest()
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = Tokenizer(ranks)
    return _loaded[key]


def read_ranks(name: str = "byte_bpe_multi_50k.tiktoken", folder: str | None = None) -> bytes:
    """A rank file, by default from the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def encode(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id, n_tokens, ids, exact`` of every whole text; no ids for a null or empty one.

    ``exact`` tells that the ids decode to the text, byte by byte.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        t = tokenizer(ranks)
        for batch in batches:
            texts = [x.as_py() or "" for x in batch.column(1)]
            ids = [t.encode(x) for x in texts]
            exact = [t.decode(x) == text.encode() for x, text in zip(ids, texts, strict=True)]
            yield pa.record_batch([batch.column(0), pa.array(map(len, ids), pa.int64()), pa.array([x.astype(np.int32) for x in ids], pa.list_(pa.int32())),
                                   pa.array(exact, pa.bool_())], ["doc_id", "n_tokens", "ids", "exact"])

    return (docs.select(F.col("doc_id").cast("bigint"), "text")
            .mapInArrow(run, "doc_id bigint, n_tokens bigint, ids array<int>, exact boolean"))


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id, data``: the bytes that the token ids of ``encode`` stand for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        t = tokenizer(ranks)
        for batch in batches:
            data = [t.decode(np.asarray(x.values if x.is_valid else [], np.int64)) for x in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(data, pa.binary())], ["doc_id", "data"])

    return encoded.select(F.col("doc_id").cast("bigint"), "ids").mapInArrow(run, "doc_id bigint, data binary")


def digests(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256``: encodes and decodes every text and sums up both."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        t = tokenizer(ranks)
        for batch in batches:
            n, ids_digest, text_digest = [], [], []
            for x in batch.column(1):
                ids = t.encode(x.as_py() or "")
                n.append(len(ids))
                ids_digest.append(hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest())
                text_digest.append(hashlib.sha256(t.decode(ids)).hexdigest())
            yield pa.record_batch([batch.column(0), pa.array(n, pa.int64()), pa.array(ids_digest, pa.string()), pa.array(text_digest, pa.string())],
                                  ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return (docs.select(F.col("doc_id").cast("bigint"), "text")
            .mapInArrow(run, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"))


def document_tokens(spark, sf_dir: str) -> DataFrame:
    """Every document with its token count and digests of its token ids and of the text decoded from them."""
    return digests(spark.read.parquet(f"{sf_dir}/documents.parquet"), read_ranks())
