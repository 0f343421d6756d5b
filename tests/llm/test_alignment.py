"""Token alignment against a plain version that encodes whole texts. All texts are made up for the tests."""

import collections
import os
import random

import pytest
import sentencepiece
import tokenizers

from release_audit.llm import alignment

TEXTS = [None, "", " ", "one", "Grüße aus  Köln", "a ▁ b", "▁", "<|endoftext|> and <s> </s> <0x41> <unk>", "tab\tand\n\n line \r\n end ", "日本語 テキスト 漢字😀 👩‍👩‍👧",
         " leading", "trailing ", "don't we'll 12345 3.14159", "\x00\x1c \x1c \x85 　x", "é é ﬁ ½", "same words same words", "same words same words",
         "x" * 3000, "word " * 3000 + "end", "...!!!--- ___ ###"]


def plain(texts):
    """Rows by the definition: tokens of whole texts, cut where both sides end."""
    folder = os.environ["TOKENIZER_DIR"]
    a = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    alphabet = alignment.byte_alphabet()
    found, count = {}, collections.Counter()
    for k, text in enumerate(texts):
        rows = []
        if text:
            a_tokens = [(i, bytes(alphabet[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
            b_tokens = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
                        for i in b.encode(text)]
            if b"".join(t for _, t in a_tokens) == b"".join(t for _, t in b_tokens) == (" " + text).encode():
                i = j = at_a = at_b = 0
                left, right = [], []
                while i < len(a_tokens) or j < len(b_tokens):
                    if at_a <= at_b:
                        left.append(a_tokens[i][0])
                        at_a += len(a_tokens[i][1])
                        i += 1
                    else:
                        right.append(b_tokens[j][0])
                        at_b += len(b_tokens[j][1])
                        j += 1
                    if at_a == at_b:
                        rows.append((left, right))
                        count[left[-1], right[-1]] += 1
                        left, right = [], []
        found[k] = rows
    most = collections.Counter()
    for (_, right), n in count.items():
        most[right] = max(most[right], n)
    out = {}
    for k, rows in found.items():
        links = [(left[-1], right[-1]) for left, right in rows]
        out[k] = (sum(len(x) for x, _ in rows), sum(len(x) for _, x in rows), len(rows), len(links),
                  sum(count[x] == most[x[1]] for x in links), sum(count[x] for x in links),
                  ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in rows))
    return out


@pytest.fixture(scope="module")
def files():
    return alignment.read_vocabularies()


def test_rows_equal_the_definition(spark, files):
    rng = random.Random(5)
    signs = "ab  etdh.,'1\n\tß▁é漢<>s|"
    texts = TEXTS + ["".join(rng.choice(signs) for _ in range(rng.randrange(60))) for _ in range(300)]
    docs = spark.createDataFrame([(k, t, "extra") for k, t in enumerate(texts)], "doc_id int, text string, links string").repartition(3)
    groups = alignment.token_groups(docs, *files).cache()
    got = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups)
           for r in alignment.weigh(groups.selectExpr("*", "CAST(size(links) AS bigint) AS n_links"), alignment.link_counts(groups)).collect()}
    groups.unpersist()
    assert got == plain(texts)


def test_pieces_are_forgotten_without_harm(files, monkeypatch):
    texts = [f"word{k % 9} other{k % 5} Straße{k}" for k in range(40)]
    expected = [alignment.Aligner(*files).align(t) for t in texts[:3]]
    monkeypatch.setattr(alignment, "REMEMBERED", 4)
    small = alignment.Aligner(*files)
    assert [small.align(t) for t in texts + texts][:3] == expected


def test_overlapping_ranges_expand():
    import numpy as np

    a, b = alignment.overlaps(np.array([0, 3, 5]), np.array([3, 5, 9]), np.array([0, 2, 5]), np.array([2, 5, 9]))
    assert list(zip(a.tolist(), b.tolist())) == [(0, 0), (0, 1), (1, 1), (2, 2)]
    assert alignment.group_numbers(np.array([5, 0, 4, 9]), np.array([9, 5, 6, 10])).tolist() == [0, 0, 0, 1]


def test_empty_table(spark, files):
    groups = alignment.token_groups(spark.createDataFrame([], "doc_id bigint, text string"), *files)
    assert alignment.weigh(groups, alignment.link_counts(groups)).collect() == []
