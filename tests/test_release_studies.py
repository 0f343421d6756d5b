"""Restated totals, trial keys, shifted values, drafted types, the register and the text-format law against plain versions.

All rows are made up for the tests.
"""

import datetime as dt
import itertools
import random
from collections import Counter
from decimal import Decimal

import pytest
from release_audit.operators import key_trials, register, restatement

P, C = "2025-01-01", "2025-04-01"


def classes(previous, current):
    """The class of each record by its key: matched, only here, or ambiguous."""
    p, c = Counter(previous), Counter(current)
    side = lambda keys, own, other, name: [f"ambiguous_{name}" if own[k] > 1 else "matched" if other[k] == 1 else f"only_{name}" for k in keys]
    return side(previous, p, c, "previous"), side(current, c, p, "current")


def test_restated_totals_equal_a_plain_sum_and_add_up(spark):
    rng = random.Random(3)
    rows = [(rng.choice([P, C]), str(rng.randrange(60)), rng.choice([2001, 2002, None]), rng.choice([None, 0.125, -0.005, 10.1, 1e9])) for _ in range(150)]
    got = {(r.fy, r.measure): tuple(r)[2:] for r in restatement.restated_totals(
        spark.createDataFrame(rows, "release string, snapshot_key string, fy int, amount double"), P, C, "fy", ["amount"]).collect()}
    sides = [[r for r in rows if r[0] == label] for label in (P, C)]
    found = classes(*[[r[1] for r in side] for side in sides])
    cents = {None: "0", 0.125: "0.13", -0.005: "-0.01", 10.1: "10.10", 1e9: "1000000000"}
    want = {(fy, m): dict.fromkeys(restatement.PARTS, Decimal(0)) for fy in {r[2] for r in rows} for m in ("records", "amount")}
    parts = {"matched": "restated", "only_previous": "dropped", "only_current": "added", "ambiguous_previous": "untrackable", "ambiguous_current": "untrackable"}
    for side, own, sign, total in zip(sides, found, (-1, 1), ("previous", "current")):
        for (_, _, fy, amount), cls in zip(side, own):
            for measure, value in (("records", Decimal(1)), ("amount", Decimal(cents[amount]))):
                want[fy, measure][total] += value
                want[fy, measure][parts[cls]] += sign * value
    assert got == {k: tuple(v.values()) for k, v in want.items()}
    assert all(sum(v[:5]) == v[5] for v in got.values())


def test_a_release_restates_nothing_of_itself(spark):
    rows = spark.createDataFrame([(P, "a", 1, 2.0), (P, "b", 1, 2.0), (P, "b", 1, None)], "release string, snapshot_key string, fy int, amount double")
    assert {tuple(map(int, tuple(r)[2:])) for r in restatement.restated_totals(rows, P, P, "fy", ["amount"]).collect()} == {(3, 0, 0, 0, 0, 3), (4, 0, 0, 0, 0, 4)}


def test_trial_keys_equal_matching_by_each_key(spark):
    rng = random.Random(5)
    names, key = ["a", "b", "x", "y"], ["a", "b"]
    rows = [(rng.choice([P, C]), rng.choice([1, 2, 3, 4, None]), rng.choice("pq|"), rng.choice([0.0, -0.0, 1.5, None]), rng.choice(["u", "v", None])) for _ in range(60)]
    df = spark.createDataFrame(rows, "release string, a int, b string, x double, y string")
    got = {r.column_name: tuple(r)[1:] for r in key_trials.key_trials(df, P, C, key, names).collect()}
    for name in names:
        trial = [k for k in key if k != name] if name in key else [*key, name]
        sides = [[tuple(r[1 + names.index(k)] for k in trial) for r in rows if r[0] == label] for label in (P, C)]
        own, other = map(Counter, classes(*sides))
        assert got[name] == (name in key, own["matched"], own["only_previous"], other["only_current"], own["ambiguous_previous"], other["ambiguous_current"])


def test_register_holds_every_release_in_any_order(spark):
    rng = random.Random(9)
    dates = [dt.date(2025, m, 1) for m in (1, 4, 7, 10)]
    releases = {d: [(i, str(k), rng.choice([1.0, None]), rng.choice("xy")) for i, k in enumerate(rng.choices(range(25), k=30))] for d in dates}
    found = []
    for order in (dates, [dates[2], dates[0], dates[2], dates[3], dates[1], dates[0]]):
        held = None
        for d in order:
            rows = spark.createDataFrame([(i, k, k, rate, state) for i, k, rate, state in releases[d]],
                                         "row_id long, snapshot_key string, id string, rate double, state string")
            held = register.add_release(held, rows, d, ["id", "rate", "state"]).checkpoint()
        found.append(sorted(map(tuple, register.versions(held, dates).collect()), key=repr))
    assert found[0] == found[1]
    for d in dates:
        valid = Counter(v[3:] for v in found[0] if v[0] <= d and (v[1] is None or v[1] > d))
        assert valid == Counter(r[1:] for r in releases[d])
    # One version goes on exactly where a key stands once in both releases, with equal values.
    single = {d: {r[1]: r[1:] for r in rows if sum(x[1] == r[1] for x in rows) == 1} for d, rows in releases.items()}
    kept = sum(single[a].get(k) == v for a, b in itertools.pairwise(dates) for k, v in single[b].items())
    assert len(found[0]) == sum(map(len, releases.values())) - kept
    assert all(releases[v[0]][v[2]][1:] == v[3:] for v in found[0])
