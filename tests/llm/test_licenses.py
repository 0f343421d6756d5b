"""Licence notices against an exact search at every word. All texts are made up for the tests."""

import random

from release_audit.llm import licenses


def test_notices_are_found_wherever_they_stand(spark):
    rng = random.Random(4)
    filler = lambda n: " ".join(rng.choice(["the", "license", "under", "boat", "copy", "of"]) for _ in range(n))
    texts, expected = [None, "", "one", filler(3000)], set()
    for name, notice in licenses.NOTICES.items():
        for before, after in ((0, 0), (1, 0), (0, 7), (37, 50), (400, 3)):
            expected.add((len(texts), name))
            texts.append(f"{filler(before)}\n{notice.upper() if after else notice}.\n{filler(after)}")
    long = licenses.NOTICES["MIT permission"]
    expected.add((len(texts), "MIT permission"))
    texts.append(filler(20) + " " + long.replace("without restriction", "with restrictions"))
    texts.append(" ".join(long.split()[:12]))  # less than 0.8 of the notice
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(2)
    found = licenses.license_notices(rows).collect()
    exact = set()
    for i, text in enumerate(texts):
        words = licenses.plain_words(text or "")
        shared = {k: licenses.shingles(words, k) for k in range(1, licenses.SHINGLE + 1)}
        for name, notice in licenses.NOTICES.items():
            own = licenses.plain_words(notice)
            k = min(licenses.SHINGLE, len(own))
            template = licenses.shingles(own, k)
            # Only a text that holds enough of the notice can have a window that does.
            if len(template & shared[k]) >= licenses.LEAST * len(template) and any(len(template & licenses.shingles(words[a:a + len(own)], k)) >= licenses.LEAST * len(template) for a in range(len(words))):
                exact.add((i, name))
    assert {(r.doc_id, r.license) for r in found} == exact >= expected
    assert len(found) == len(exact) and all(r.containment >= licenses.LEAST for r in found)
    assert licenses.license_notices(rows.limit(0)).count() == 0


def test_everyday_wordings_and_headers():
    templates = licenses.Templates(licenses.NOTICES)
    cases = {
        "This project is licensed under the MIT License - see the LICENSE file for details.": "MIT",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
        "by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.": "GPL",
        "Distributed under the 3-clause BSD license.": "BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:": "BSD",
        "SPDX-License-Identifier: ISC": "ISC",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy was not distributed": "MPL-2.0",
        "released under the GNU Lesser General Public License v2.1": "LGPL-2.1",
        "You may use it under the terms of the GNU Affero General Public License.": "AGPL",
        "licensed under GPLv2 or later": "GPL-2.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": "CC-BY-4.0",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.": "CC0-1.0",
        "This is free and unencumbered software released into the public domain.": "Unlicense",
    }
    found = [set() for _ in cases]
    for text, name, *_ in licenses.scan([t.encode() for t in cases], templates):
        found[text].add(name)
    for names, license in zip(found, cases.values(), strict=True):
        assert any(n.startswith(license) for n in names), license
    assert not any(n.startswith("GPL-3.0") for _, n, *_ in licenses.scan([b"under the GNU General Public License, version 2"], templates))
    assert not licenses.scan([b"She studied under the MIT professor who wrote about copyright law and the history of the GPL."], templates)
