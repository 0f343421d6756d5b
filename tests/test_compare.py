import random

from pyspark.sql import functions as F

from release_audit.operators import compare as C
from release_audit.operators.identity import keyed

SCHEMA = "row_id long, a string, b int, c double, s string"


def releases(spark, prev_rows, cur_rows, key=("a", "b")):
    p = keyed(spark.createDataFrame(prev_rows, SCHEMA), list(key), by=())
    c = keyed(spark.createDataFrame(cur_rows, SCHEMA), list(key), by=())
    return p, c


def test_unique_before_shared_now(spark):
    p, c = releases(spark, [(1, "k", 1, 1.0, "PIF")], [(1, "k", 1, 1.0, "PIF"), (2, "k", 1, 2.0, "PIF")])
    m = C.record_matching(p, c)
    got = sorted((r.match_class, r.previous_row_id, r.current_row_id) for r in m.collect())
    assert got == [("ambiguous_current", None, 1), ("ambiguous_current", None, 2), ("only_previous", 1, None)]


def test_null_key_parts_match(spark):
    p, c = releases(spark, [(1, None, 1, 1.0, "A")], [(9, None, 1, 1.0, "B")])
    s = C.match_summary(C.record_matching(p, c), "x").collect()[0]
    assert s.matched == 1 and s.only_previous == 0 and s.only_current == 0


def test_release_against_itself(spark):
    rows = [(i, f"k{i % 7}", i % 3, float(i), "S") for i in range(40)]
    p, c = releases(spark, rows, rows)
    m = C.record_matching(p, c, ["c", "s"])
    classes = {r.match_class for r in m.collect()}
    assert classes <= {"matched", "ambiguous_previous", "ambiguous_current"}
    pairs = C.matched_pairs(m)
    assert all(r.changed == 0 for r in C.changed_field_counts(pairs, ["c", "s"], "x").collect())
    s = C.match_summary(m, "x").collect()[0]
    assert s.matched + s.only_previous + s.ambiguous_previous == 40
    assert s.matched + s.only_current + s.ambiguous_current == 40


def test_changes_transitions_and_reopened(spark):
    p, c = releases(spark, [(1, "x", 1, 1.0, "PIF"), (2, "y", 1, 1.0, "EXEMPT"), (3, "z", 1, None, "CHGOFF")],
                    [(1, "x", 1, 2.0, "EXEMPT"), (2, "y", 1, 1.0, "PIF"), (3, "z", 1, 5.0, "COMMIT")])
    pairs = C.matched_pairs(C.record_matching(p, c, ["c", "s"]))
    assert {r.field: r.changed for r in C.changed_field_counts(pairs, ["c", "s"], "x").collect()} == {"c": 2, "s": 3}
    reopened = C.reopened_records(pairs, "s", ["PIF", "CHGOFF"], ["EXEMPT", "COMMIT"])
    assert sorted(r.previous_row_id for r in reopened.collect()) == [1, 3]
    log = {r.previous_row_id: r.changed_fields for r in C.change_log(pairs, ["c", "s"], "s").collect()}
    assert log == {1: ["c", "s"], 2: ["s"], 3: ["c", "s"]}


def test_probable_revisions_equal_the_plain_pairwise_join(spark):
    rng = random.Random(7)
    schema = "row_id long, d string, amt double, jobs double, rate double"
    def rows(n, start):
        return [(start + i, rng.choice(["d1", "d2", "d3", None]), rng.choice([1.0, 2.0]),
                 rng.choice([1.0, 2.0, None]), rng.choice([3.0, None])) for i in range(n)]
    prev = spark.createDataFrame(rows(60, 0), schema)
    cur = spark.createDataFrame(rows(60, 100), schema)
    key, loose = ["d", "amt", "jobs", "rate"], ["d", "amt"]
    m = C.record_matching(keyed(prev, key, by=()), keyed(cur, key, by=()), key)
    got = C.probable_revisions(m, key, loose).collect()[0]
    pairs = C.revision_candidates(m, key, loose).collect()
    # Brute force over the listed pairs.
    added = {r.current_row_id for r in pairs}
    changed = {f: len({r.current_row_id for r in pairs if f in r.differing_fields}) for f in ["jobs", "rate"]}
    assert got.revisions == len(added)
    assert got.jobs_changed == changed["jobs"] and got.rate_changed == changed["rate"]
    only_c = [r for r in m.collect() if r.match_class == "only_current"]
    only_p = [r for r in m.collect() if r.match_class == "only_previous"]
    want = {(a.current_row_id, b.previous_row_id) for a in only_c for b in only_p
            if all(a[f"c_{k}"] is not None and a[f"c_{k}"] == b[f"p_{k}"] for k in loose)}
    assert {(r.current_row_id, r.previous_row_id) for r in pairs} == want


def test_tracked_records_are_those_of_the_full_matching(spark):
    rng = random.Random(12)
    rows = [[(i, rng.choice("abcdefgh"), rng.choice([1, 2, 3, None]), rng.choice([1.0, None]), rng.choice("PQ")) for i in range(n)] for n in (30, 25)]
    sides = releases(spark, *rows)
    full = C.record_matching(*sides, ["c", "s"])
    both = sides[0].withColumn("release", F.lit("1")).unionByName(sides[1].withColumn("release", F.lit("2")))
    tracked = C.tracked_records(both, "1", "2", ["c", "s"])
    assert tracked.columns == full.columns
    assert sorted(map(str, tracked.collect())) == sorted(str(r) for r in full.collect() if not r.match_class.startswith("ambiguous"))
    assert C.match_counts(both, "1", "2", "x").collect() == C.match_summary(full, "x").collect()
    assert C.match_counts(both.limit(0), None, "2", "x").first().matched == 0


def test_order_of_transitions_groups_and_statuses(spark):
    moves = [("A", "B")] * 3 + [("A", None)] * 2 + [("A", "C")] * 2 + [(None, "A")] * 2 + [("B", "B")] * 9 + [(None, None)]
    pairs = spark.createDataFrame([(p, c, 1, 2 if c else 1) for p, c in moves], "p_s string, c_s string, p_t int, c_t int")
    assert [tuple(r) for r in C.status_transitions(pairs, "s").collect()] == [("A", "B", 3), ("A", "C", 2), ("A", None, 2), (None, "A", 2)]
    assert [tuple(r) for r in C.changes_by_status(pairs, "t", "s").collect()] == [("B", 12), ("A", 2), ("C", 2)]
    added = spark.createDataFrame([("only_current", 2024), ("only_current", 2025), ("only_current", 2025), ("only_current", None), ("matched", 2025)],
                                  "match_class string, c_year int")
    assert [tuple(r) for r in C.added_by_group(added, "year").collect()] == [(2025, 2), (2024, 1)]
