"""Dropped records and changes per group against plain pairwise versions."""

import random

import pytest

from release_audit.operators import compare as C
from release_audit.operators.dropped import explain_dropped
from release_audit.operators.identity import keyed
from release_audit.operators.scorecards import change_scorecard

KEY = ["d", "amt", "jobs", "rate"]
SCHEMA = "row_id long, d string, amt double, jobs double, rate int"


def release(rng, n, start):
    return [(start + i, rng.choice(["a", "b|", "b", None]), rng.choice([1.0, 2.0, None]), rng.choice([1.0, 2.0, None]), rng.choice([3, 4, 5, None]))
            for i in range(n)]


def plain(previous, current, loose):
    """Compares every dropped record with every new one."""
    count = lambda rows, key: sum(r[1:] == key for r in rows)
    added = [r for r in current if count(current, r[1:]) == 1 and count(previous, r[1:]) != 1]
    out = {}
    for p in previous:
        if count(previous, p[1:]) != 1 or count(current, p[1:]) == 1:
            continue
        differing = [[k for k, a, b in zip(KEY, p[1:], c[1:]) if a != b] for c in added]
        near = [d for d, c in zip(differing, added) if len(d) == 1
                or loose and all(p[1 + KEY.index(k)] is not None and p[1 + KEY.index(k)] == c[1 + KEY.index(k)] for k in loose)]
        why = "shared_now" if count(current, p[1:]) else "revised" if near else "gone"
        out[p[0]] = (why, len(near), [k for k in KEY if any(k in d for d in near)])
    return out


@pytest.mark.parametrize("loose", [["d", "amt"], ["rate"], []])
def test_explanations_equal_the_pairwise_comparison(spark, loose):
    rng = random.Random(len(loose))
    previous, current = release(rng, 70, 0), release(rng, 60, 1000)
    sides = [keyed(spark.createDataFrame(rows, SCHEMA), KEY, by=()) for rows in (previous, current)]
    rows = explain_dropped(C.record_matching(*sides, [*KEY, "snapshot_key"]), KEY, loose).collect()
    got = {r.previous_row_id: (r.explanation, r.candidates, r.revised_fields) for r in rows}
    assert len(rows) == len(got) and got == plain(previous, current, loose)
    assert {why for why, *_ in got.values()} >= {"shared_now", "revised"}


def test_dropped_without_any_new_record(spark):
    sides = [keyed(spark.createDataFrame(rows, SCHEMA), KEY, by=()) for rows in ([(1, "a", 1.0, None, 3)], [])]
    rows = explain_dropped(C.record_matching(*sides, [*KEY, "snapshot_key"]), KEY, ["d"]).collect()
    assert [tuple(r) for r in rows] == [(1, "gone", 0, [])]


def test_changes_per_group(spark):
    pairs = spark.createDataFrame(
        [("x", 1, 1, "A", "A"), ("x", 1, 2, "A", "A"), ("x", 1, 1, "A", "B"), (None, None, 1, "A", "B"), (None, None, None, None, None)],
        "c_lender string, p_term int, c_term int, p_status string, c_status string")
    rows = change_scorecard(pairs, "lender", ["term", "status"], expected=["status"]).collect()
    assert {tuple(r) for r in rows} == {("x", 3, 2, 1, 2 / 3, 1 / 3), (None, 2, 1, 1, 0.5, 0.5)}
