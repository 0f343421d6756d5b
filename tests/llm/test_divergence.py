"""Source divergence against the definition, term by term. All texts are made up for the tests."""

import collections
import random
import re

from release_audit.llm import divergence


def plain(rows, least, top):
    count, held = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        count[lang, source].update(words)
        held[lang].update(set(words))
    out = set()
    for lang in {k[0] for k in count}:
        kept = [t for t, n in held[lang].items() if n >= least]
        groups = {s: c for (own, s), c in count.items() if own == lang}

        def shares(c):
            total = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 2) // (total + 2 * len(kept)) for t in kept}

        p = {s: shares(c) for s, c in groups.items()}
        whole = shares(sum(groups.values(), collections.Counter()))
        gap = lambda x, y: (x - y) ** 2 // (x + y)
        for s in groups:
            pairs = [(sum(gap(p[s][t], p[o][t]) for t in kept), o) for o in groups if o != s]
            terms = [(gap(p[s][t], whole[t]), t) for t in kept if groups[s][t] and p[s][t] > whole[t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, top)):
                for rank, (value, item) in enumerate(sorted(found, key=lambda x: (-x[0], x[1].encode()))[:most], 1):
                    out.add((lang, s, part, item, value, rank))
    return out


def made_rows():
    rng = random.Random(11)
    words = ["Haus", "haus", "Ärger", "ÄRGER", "the", "a1b", "漢字", "x_y", "don't", "zebra", "éa", "Z"] + [f"w{chr(97 + k)}" for k in range(20)]
    rows = [(" ".join(rng.choice(words[k % 5:]) for _ in range(rng.randrange(40))), ["en", "de", None][k % 3], ["s1", "s2", None, "", "ü"][k % 5])
            for k in range(150)]
    rows += [("the same text again zebra", "en", s) for s in ["s1"] * 30 + ["s2"] * 3 + ["only copies"]]
    return rows + [(None, "en", "nothing"), ("", "fr", "alone"), ("rare words here", "es", "a"), ("12 34", "es", "b"), (None, None, None)]


def test_rows_equal_the_definition(spark, tmp_path):
    rows = made_rows()
    docs = spark.createDataFrame([(*r, 7) for r in rows], "text string, lang string, source string, term int").repartition(5)
    got = divergence.source_gaps(docs, str(tmp_path / "run"), least=4, top=3).collect()
    assert len(got) == len(set(map(tuple, got)))
    assert set(map(tuple, got)) == plain(rows, 4, 3)


def test_large_counts_stay_exact(spark):
    row = spark.sql("SELECT 4000000000000L AS n, 9000000000000L AS total, 5L AS terms").select(divergence.share("n").alias("p")).first()
    assert row.p == 1 + 10**9 * (4 * 10**12 + 2) // (9 * 10**12 + 10)


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "text string, lang string, source string")
    assert divergence.source_gaps(docs, str(tmp_path / "run")).collect() == []
