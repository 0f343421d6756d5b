"""Operators on documents against plain-Python versions. All texts are made up for the tests."""

import collections
import hashlib
import random
import re

import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from release_audit.llm import bpe, components, mixing, quality, simhash, substrings

WORD = re.compile("[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, source string, n_chars bigint, n_words string"


def rows_of(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = ["of", "the", "red", "boat", "Straße", "über", "|", "#x", "naïve", " ", "a", "b"]
    passage = " ".join(rng.choice(words) + str(i % 7) for i in range(60))
    made = [" ".join(rng.choice(words) + str(rng.randrange(300)) for _ in range(rng.randrange(5, 200))) for _ in range(30)]
    made += [made[0], made[0], passage, "start " + passage + " end", "other\n" + passage + "\t\tmore", passage[:200],
             None, "", " \t\n ", "one", "same line\nsame line\nsame line\n", "la " * 120, "x" * 5000, ("long " * 3 + "text ") * 4000]
    return dict(enumerate(made))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, [None, "a", "b", "ä"][i % 4] if i % 3 else "a", len(t or ""), "kept") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_quality_figures(docs, texts):
    got = rows_of(quality.ledger(docs.select("doc_id", "text")))
    for i, text in texts.items():
        text = text or ""
        words = WORD.findall(text)
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        count = collections.Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if count[w] > 1 for j in range(5)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert tuple(got[i][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == expected, i


def test_quality_policies_and_ablation(spark, docs):
    entries = quality.ledger(docs)
    kept = quality.quality_filter(docs)
    assert kept.columns == docs.columns
    failing = {r.doc_id for r in entries.filter(quality.fails(quality.POLICIES["v1"])).collect()}
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in docs.collect()} - failing
    assert {r.n_words for r in kept.collect()} == {"kept"}  # a column named like a measurement is left alone
    effect = rows_of(quality.ablation(entries, ["few_words", "repeated_words"]), "rule")
    bits = [r.failures & 3 for r in entries.collect()]
    assert (effect["few_words"].n_failed, effect["few_words"].n_only) == (sum(b & 1 for b in bits), bits.count(1))
    assert (effect["repeated_words"].n_failed, effect["repeated_words"].n_only) == (sum(b >> 1 for b in bits), bits.count(2))


def test_copied_passages(docs, texts):
    seen, kept = set(), {}
    for i, text in texts.items():
        words = WORD.findall(text or "")
        gone = set()
        for k in range(len(words) - 19):
            window = tuple(words[k:k + 20])
            if window in seen:
                gone.update(range(k, k + 20))
            seen.add(window)
        kept[i] = [w for k, w in enumerate(words) if k not in gone]
    got = rows_of(substrings.remove_copies(docs))
    assert {i: WORD.findall(r.text or "") for i, r in got.items()} == kept
    assert got[36].text is None and got[0].text == texts[0] and got[0].n_chars == len(texts[0])
    for f in substrings.factors(docs).collect():
        here, there = WORD.findall(texts[f.doc_id]), WORD.findall(texts[f.ref_doc_id])
        assert f.n_words >= 20 and (f.ref_doc_id, f.ref_start) < (f.doc_id, f.start)
        assert here[f.start:f.start + f.n_words] == there[f.ref_start:f.ref_start + f.n_words]


def brute_fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    parts = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def test_fingerprints(docs, texts):
    got = rows_of(simhash.near_duplicates(docs))
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{brute_fingerprint(t):016x}" for i, t in texts.items()}
    assert got[30].component_id == got[31].component_id == 0
    left = {r.doc_id for r in simhash.keep_one(docs).collect()}
    assert left == {r.component_id for r in got.values()}


def test_close_fingerprints_are_linked_whatever_their_bits(spark, monkeypatch):
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(20)]
    fps = sorted({c ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(4))) for c in centres for _ in range(40)})
    parent = list(range(len(fps)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(fps)):
        for j in range(i):
            if (fps[i] ^ fps[j]).bit_count() <= 3:
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    nodes = spark.createDataFrame([(i, f - (1 << 64) if f >> 63 else f) for i, f in enumerate(fps)], "node bigint, fp bigint")
    for bucket in (1024, 4):  # crowded buckets are filed under finer masks
        monkeypatch.setattr(simhash, "BUCKET", bucket)
        got = {r.node: r.component for r in components.components(simhash.close_links(nodes)).collect()}
        assert [got.get(i, i) for i in range(len(fps))] == [root(i) for i in range(len(fps))]


def test_mix_follows_weights(docs, texts):
    placed, pieces, slots = mixing.mix(docs, block=4)
    placed, pieces, slots = placed.collect(), pieces.collect(), slots.collect()
    sizes = collections.Counter()
    for r in placed:
        assert r["size"] == len(WORD.findall(texts[r.doc_id] or ""))
        sizes[r.source] += r["size"]
    names = sorted(x for x in sizes if x is not None) + [None]
    weights, full, total = dict(zip(names, (5, 2, 1, 5), strict=True)), set(), sum(sizes.values())
    while True:
        free = total - sum(3 * sizes[x] for x in full)
        level = free / sum(w for x, w in weights.items() if x not in full)
        more = {x for x, w in weights.items() if x not in full and level * w > 3 * sizes[x]}
        if not more:
            break
        full |= more
    target = {x: 3 * sizes[x] if x in full else level * weights[x] for x in names}
    taken, by_doc = collections.Counter(), collections.Counter()
    for p in pieces:
        taken[p.source] += p.n * p.times
        by_doc[p.doc_id] += p.n * p.times
    assert all(abs(r.target - target[r.source]) < 1e-6 and by_doc[r.doc_id] <= 3 * r["size"] for r in placed)
    assert all(abs(taken[x] - target[x]) <= 12 for x in names)
    uses = collections.Counter((s.source, s.block) for s in slots)
    for name in names:  # a block is taken again only after all others
        own = [n for (source, _), n in uses.items() if source == name]
        assert max(own) - min(own) <= 1
    again = mixing.mixed_documents(docs)
    assert again.columns == docs.columns
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, mixing.mixed_documents(docs).collect()), key=repr)


def test_documents_without_an_id_of_their_own_are_mixed_one_by_one(spark, tmp_path):
    words = {k: [f"w{k}x{i}" for i in range(mixing.BLOCK)] for k in range(12)}
    rows = [(None if k % 3 else 7, " ".join(w), "a") for k, w in words.items()]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string").repartition(3)
    mixed = [r.text.split() for r in mixing.mixed_documents(docs).collect()]
    assert sorted(mixed) == sorted(words.values())
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert [r.taken for r in mixing.document_mix(spark, str(tmp_path)).collect()] == [mixing.BLOCK] * 12


def test_small_sources_follow_their_targets(spark):
    sizes = {"a": 20, "b": 129, "c": 5000, "d": 1}
    docs = spark.createDataFrame([(i, " ".join(["w"] * n), s) for i, (s, n) in enumerate(sizes.items())], "doc_id bigint, text string, source string")
    placed, pieces, _ = mixing.mix(docs, weights=(5, 5, 1, 5))
    taken = collections.Counter()
    for p in pieces.collect():
        taken[p.source] += p.n * p.times
    for r in placed.collect():
        assert abs(taken[r.source] - r.target) <= (64 if r.source == "c" else 0), r


def test_tokens_equal_those_of_the_public_library(docs, texts):
    ranks = bpe.read_ranks()
    library = tiktoken.Encoding("test", pat_str=bpe.PATTERN, mergeable_ranks=bpe.Vocabulary(ranks).rank, special_tokens={})
    got = rows_of(bpe.encode(docs, ranks))
    assert {i: r.ids for i, r in got.items()} == {i: library.encode_ordinary(t or "") for i, t in texts.items()}
    assert all(r.exact for r in got.values())
    digests = rows_of(bpe.digests(docs, ranks))
    assert all(digests[i].decoded_sha256 == hashlib.sha256((t or "").encode()).hexdigest() for i, t in texts.items())


def test_tokens_after_edits():
    vocabulary = bpe.Vocabulary(bpe.read_ranks())
    table = bpe.PrefixTable(vocabulary, b"thequickbrownfoxjumps" * 40)
    table.append(b"overthelazydog")
    assert table.replace(100, 104, b"zz") < 120
    assert table.tokens() == bpe.PrefixTable(vocabulary, table.data).tokens()


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    for result in (quality.quality_filter(none), simhash.keep_one(none), substrings.remove_copies(none), mixing.mixed_documents(none)):
        assert result.columns == none.columns and result.count() == 0
    assert bpe.encode(none, bpe.read_ranks()).count() == 0
