"""Licence notices in documents, found by MinHash over overlapping windows of words.

Every notice is a template: the usual wordings that name a licence, the standard headers and
the full texts. A text is cut into overlapping windows a little longer than the template, so
that some window holds any copy of it whole. Windows and templates are compared by MinHash
bands of one row: a window that holds 0.8 of a template's shingles shares at least half of
all shingles with it, so each band agrees with a chance of one half or more, and all
``BANDS`` disagree in less than one of 60,000 cases. What the bands retrieve is then checked
exactly: the share of the template's word shingles that the window contains.

Window lengths are multiples of powers of two, so templates of all lengths share the minima
of the same blocks. Texts without a single shingle of any template are passed over first.

Templates are few and go to the tasks with the code; documents are scanned where they are
read, without a shuffle.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from release_audit.llm.substrings import _chunks, _sums, hash_runs, hash_words

SHINGLE = 5
LEAST = 0.8
BANDS = 16

#: Names by licence. "GPL", "Apache" and their like stand for any version; a notice with a version is found under both.
NAMES: Mapping[str, tuple[str, ...]] = {
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0", "Apache-2.0", "Apache License v2.0"),
    "Apache": ("Apache License", "Apache Software License"),
    "MIT": ("MIT License", "MIT", "MIT/X11 License", "Expat License"),
    "GPL": ("GNU General Public License", "GNU GPL", "GPL"),
    "GPL-2.0": ("GNU General Public License, version 2", "GNU General Public License v2", "GNU GPL version 2", "GNU GPL v2", "GPLv2", "GPL v2",
                "GPL version 2", "GPL-2.0", "GNU GPLv2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GNU General Public License v3", "GNU GPL version 3", "GNU GPL v3", "GPLv3", "GPL v3",
                "GPL version 3", "GPL-3.0", "GNU GPLv3"),
    "LGPL": ("GNU Lesser General Public License", "GNU Library General Public License", "GNU LGPL", "LGPL"),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License v2.1", "LGPLv2.1", "LGPL v2.1", "LGPL-2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "GNU Lesser General Public License v3", "LGPLv3", "LGPL v3", "LGPL-3.0"),
    "AGPL": ("GNU Affero General Public License", "GNU AGPL", "AGPL"),
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "GNU Affero General Public License v3", "AGPLv3", "AGPL v3", "AGPL-3.0"),
    "BSD": ("BSD License", "BSD", "BSD-style License"),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "BSD-2-Clause", "FreeBSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License", "Revised BSD License", "BSD-3-Clause"),
    "ISC": ("ISC License", "ISC"),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License 2.0", "MPL 2.0", "MPL-2.0", "MPLv2"),
    "CC0-1.0": ("CC0", "Creative Commons Zero", "Creative Commons CC0", "CC0 1.0"),
    "Unlicense": ("Unlicense",),
    **{f"CC-{kind.upper()}-{version}": (f"CC {kind} {version}", f"Creative Commons {long} {version}")
       for version in ("4.0", "3.0") for kind, long in (("by", "Attribution"), ("by-sa", "Attribution-ShareAlike"), ("by-nc", "Attribution-NonCommercial"),
                          ("by-nd", "Attribution-NoDerivatives"), ("by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
                          ("by-nc-nd", "Attribution-NonCommercial-NoDerivatives"))},
}
#: What stands before a licence's name where a text is put under it.
LEADS = ("under the", "under", "under a", "terms of the", "SPDX-License-Identifier:", "License:")
#: Names that mean other things as well ask for a plainer lead.
AMBIGUOUS = frozenset(("MIT", "BSD", "ISC"))
PLAIN_LEADS = ("licensed under", "released under", "distributed under", "available under", "SPDX-License-Identifier:", "License:")
#: Up to this many words, a template has too few shingles to lose one: version and kind of a licence must agree.
VERBATIM = 8

#: Headers and permission texts by licence.
HEADERS: Mapping[str, str] = {
    "Apache-2.0 header": "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    "MIT permission": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                      "documentation files (the \"Software\"), to deal in the Software without restriction",
    "GNU header": "you can redistribute it and/or modify it under the terms of the GNU",
    "GNU header, version 2": "Software Foundation; either version 2 of the License",
    "GNU header, version 2 only": "Software Foundation; version 2 of the License",
    "GNU header, version 2.1": "Foundation; either version 2.1 of the License",
    "GNU header, version 3": "Software Foundation, either version 3 of the License",
    "BSD conditions": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
                      "following conditions are met",
    "BSD-3-Clause endorsement": "may be used to endorse or promote products derived from this software without specific prior written permission",
    "ISC permission": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
                      "provided that the above copyright notice and this permission notice appear in all copies",
    "MPL-2.0 header": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "CC0-1.0 waiver": "has waived all copyright and related or neighboring rights to",
    "Unlicense dedication": "This is free and unencumbered software released into the public domain",
    "All rights reserved": "All rights reserved",
}

_PLAIN = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))
_FAR = np.uint64((1 << 64) - 1)


def plain_words(text: str | bytes) -> list[bytes]:
    """Words of a text without case and ASCII punctuation."""
    data = text.encode() if isinstance(text, str) else text
    return data.lower().translate(_PLAIN).split()


def shingles(words: list[bytes], length: int) -> set[tuple[bytes, ...]]:
    return {tuple(words[k:k + length]) for k in range(len(words) - length + 1)}


def _notices() -> dict[str, str]:
    """Every wording once, the first of a licence under its bare name; then headers and full texts."""
    out: dict[str, str] = {}
    for license, names in NAMES.items():
        wordings = dict.fromkeys(b" ".join(plain_words(f"{lead} {name}")[-VERBATIM:]).decode()
                                 for name in names
                                 for lead in (PLAIN_LEADS if name in AMBIGUOUS else LEADS if "License" in name else ("under", *LEADS)))
        for words in wordings:
            if not any(other != words and f" {other} " in f" {words} " for other in wordings):
                out[f"{license}: {words}" if license in out else license] = words
    texts = {f"{path.stem} text": path.read_text() for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))}
    return out | dict(HEADERS) | texts


#: Notices by licence and wording. Case and punctuation do not matter.
NOTICES: Mapping[str, str] = _notices()


class Templates:
    """Shingles of all templates, and the band values of each kind of window."""

    def __init__(self, notices: Mapping[str, str]):
        words = {name: plain_words(text) for name, text in notices.items()}
        #: Odd factors: each puts all shingle hashes in another order, whose first one is the band's value.
        self.seeds = np.random.default_rng(0).integers(0, 1 << 63, BANDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.length = {name: min(SHINGLE, len(own)) for name, own in words.items() if own}
        self.shingles = {name: shingles(words[name], length) for name, length in self.length.items()}
        self.known: dict[int, np.ndarray] = {}
        #: Shingle length -> (stride's power of two, strides in a window) -> for each seed, templates by band value.
        self.windows: dict[int, dict[tuple[int, int], list[dict[int, list[str]]]]] = defaultdict(dict)
        hashed = defaultdict(list)
        for name, length in self.length.items():
            own = hash_shingles(hash_words([b" ".join(words[name])])[0], length)
            hashed[length].append(own)
            power = max(len(own) // 8, 1).bit_length() - 1
            # One stride more than the template: a copy lies whole in some window, wherever it starts.
            kind = power, -(-(len(own) + (1 << power) - 1) >> power)
            tables = self.windows[length].setdefault(kind, [defaultdict(list) for _ in self.seeds])
            for table, seed in zip(tables, self.seeds, strict=True):
                table[int((own * seed).min())].append(name)
        for length, parts in hashed.items():
            self.known[length] = np.unique(np.concatenate(parts))

    def retrieve(self, hashed: np.ndarray, inside: np.ndarray, length: int) -> Iterator[tuple[str, int, int]]:
        """Template, first shingle and shingles of every window that shares a band with it.

        ``inside`` is false for shingles that reach from one text into the next; they match nothing.
        """
        found = set()
        for k, seed in enumerate(self.seeds):
            blocks = [np.where(inside, hashed * seed, _FAR)]
            for (power, strides), tables in self.windows[length].items():
                while len(blocks) <= power:
                    last = np.r_[blocks[-1], np.full(len(blocks[-1]) % 2, _FAR)]
                    blocks.append(np.minimum(last[::2], last[1::2]))
                low, width = np.r_[blocks[power], np.full(strides - 1, _FAR)], 1
                while width < strides:
                    step = min(width, strides - width)
                    low = np.minimum(low[:-step], low[step:])
                    width += step
                table = tables[k]
                for at in np.flatnonzero(np.isin(low, np.fromiter(table, np.uint64, len(table)))).tolist():
                    found.update((name, at << power, strides << power) for name in table[int(low[at])])
        yield from sorted(found)


def hash_shingles(words: np.ndarray, length: int) -> np.ndarray:
    return hash_runs(_sums(words), np.arange(len(words) - length + 1), length)


def scan(texts: list[bytes], templates: Templates) -> list[tuple[int, str, int, int, float]]:
    """``(text number, template, first word, words, containment)`` of every notice in the texts."""
    texts = [t.lower().translate(_PLAIN) for t in texts]
    words, counts = hash_words(texts)
    text_of = np.repeat(np.arange(len(counts)), counts)
    offsets = np.cumsum(counts) - counts
    out, split = [], {}
    best: dict[tuple[str, int], tuple[int, str, int, int, float]] = {}
    for length, known in templates.known.items():
        if len(words) < length:
            continue
        hashed = hash_shingles(words, length)
        inside = text_of[:len(hashed)] == text_of[length - 1:]
        holds = np.zeros(len(counts), bool)
        holds[text_of[:len(hashed)][inside & np.isin(hashed, known)]] = True
        place = np.flatnonzero(holds[text_of[:len(hashed)]])
        if not len(place):
            continue
        for name, start, span in templates.retrieve(hashed[place], inside[place], length):
            # A window that holds 0.8 of the template in one text has its middle in that text.
            text = int(text_of[place[min(start + span // 2, len(place) - 1)]])
            if text not in split:
                split[text] = texts[text].split()
            begin = int(np.searchsorted(place, offsets[text]))
            first, end = max(start - begin, 0), start - begin + span + length - 1
            own = split[text][first:end]
            template = templates.shingles[name]
            share = len(template & shingles(own, length)) / len(template)
            if share < LEAST:
                continue
            last = best.get((name, text))
            if last and first < last[2] + last[3]:  # another window on the same notice
                if share > last[4]:
                    best[name, text] = (text, name, first, len(own), share)
                continue
            if last:
                out.append(last)
            best[name, text] = (text, name, first, len(own), share)
    return out + list(best.values())


def license_notices(docs: DataFrame, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """``doc_id, license, start, n_words, containment``: one row per notice found in the whole texts.

    ``license`` is a key of ``notices``. A text can hold several templates at one place; full
    texts that differ little, like those of the GPL and the AGPL, are told apart by containment.
    ``start`` counts words without punctuation; the window that holds most of the notice is
    reported. Null and empty texts hold none.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = Templates(notices)
        for batch in batches:
            ids = batch.column(0)
            at = 0
            for part, texts in _chunks(np.arange(len(ids)), batch.column(1)):
                rows = scan(texts, templates)
                yield pa.record_batch([ids.take(pa.array([at + r[0] for r in rows], pa.int64())), pa.array([r[1] for r in rows], pa.string()),
                                       pa.array([r[2] for r in rows], pa.int64()), pa.array([r[3] for r in rows], pa.int64()),
                                       pa.array([r[4] for r in rows], pa.float64())], ["doc_id", "license", "start", "n_words", "containment"])
                at += len(part)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, license string, start bigint, n_words bigint, containment double")


def document_licenses(spark, sf_dir: str) -> DataFrame:
    """Every licence notice in every document."""
    return license_notices(spark.read.parquet(f"{sf_dir}/documents.parquet"))
