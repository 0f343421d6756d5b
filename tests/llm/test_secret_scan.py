"""Secret scan: known forms by definition, the models on held-out strings. All credentials are made up for the tests."""

import hashlib
import random
import re

import pytest

from release_audit.llm import secret_scan
from release_audit.llm.secret_scan import PARTS, Judge, identifiers, random_strings

KEY = "q7Zt0vXw3LmB9sKd4RfH"
TEXTS = [None, "", "no secrets here", 'password = "hunter42!" and PASSWD:abc, Api_Key=abcdef', "token=token=abcdef", "secret=token:xyzabcdef",
         f"AKIA{'A1' * 8} AKIASHORT xAKIA{'B' * 20}", "é" * 5 + " " + "0123456789abcdef" * 2, f"the key is {KEY}{KEY} and {KEY}", f"token = {KEY}{KEY}",
         "toKen=abcdefgh ſecret=abcdefgh", "Donaudampfschifffahrtsgesellschaftskapitän", "some/long/path/to/a/file_name-2024", "a" * 100_000,
         "api-key: x", "apikey\" : 'a.b-c/d+e='", f"{KEY} " * 500]


def known(text):
    """The known forms by their definition, without any model."""
    found = []
    for k, (kind, pattern, group, least) in enumerate((
            ("assign", r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
            ("access", r"AKIA[A-Z0-9]+", 0, 20), ("hex", r"[0-9a-f]+", 0, 24))):
        found += [(m.start(), k, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
    return [x[2] for x in sorted(found)]


@pytest.fixture(scope="module")
def rows(spark):
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(TEXTS)], "doc_id int, text string, secrets string")
    return {r.doc_id: r for r in secret_scan.summarize(secret_scan.find_secrets(docs)).collect()}


def test_known_forms_are_all_there(rows):
    for k, text in enumerate(TEXTS):
        expected = known(text)
        assert [s for s in rows[k].spans.split(",") if s and not s.startswith("random")] == expected, text
        assert rows[k].base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert (rows[k].n_assign, rows[k].n_access, rows[k].n_hex) == tuple(sum(s.startswith(f) for s in expected) for f in ("assign", "access", "hex"))
    assert rows[4].n_assign == 1 and rows[5].n_assign == 0  # a match that is dropped still uses up its text


def test_models_add_keys_of_no_known_form(rows):
    assert rows[8].spans == "random:11:51,random:56:76"
    assert rows[9].spans == "assign:0:48"  # not reported twice
    assert rows[16].spans.count("random") == 500
    assert all("random" not in rows[k].spans for k in (2, 11, 12, 13))


def test_held_out_strings():
    """Trained on half of the words, judged on identifiers made of the other half and on new random strings."""
    parts = random.Random(3).sample(PARTS, len(PARTS))
    half = len(parts) // 2
    judge = Judge.train(ordinary=identifiers(parts[:half]))
    ordinary = [x for x in identifiers(parts[half:], 4000, seed=99) if len(x) >= 16]
    keys = random_strings(3000, seed=77)
    assert sum(map(judge.is_secret, keys)) >= 0.98 * len(keys)
    assert sum(map(judge.is_secret, ordinary)) <= 0.005 * len(ordinary)


def test_empty_table(spark):
    assert secret_scan.summarize(secret_scan.find_secrets(spark.createDataFrame([], "doc_id bigint, text string"))).collect() == []
