import datetime as dt
import hashlib

import pyarrow.parquet as pq

from release_audit import session
from release_audit.operators import lineage
from release_audit.operators.lineage import cluster_table, connected_components
from release_audit.streaming.arrivals import out_of_order_files


def test_components_equal_union_find(spark):
    import random
    rng = random.Random(3)
    nodes = [(i, rng.choice(["a", "b", "c", "d", None, None]), rng.choice(["x", "y", None, None, None]))
             for i in range(60)]
    df = spark.createDataFrame(nodes, "node long, g1 string, g2 string")
    got = {r.node: r.component for r in connected_components(df, ["g1", "g2"]).collect()}
    parent = {n: n for n, _, _ in nodes}
    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for k in (1, 2):
        groups = {}
        for row in nodes:
            if row[k] is not None:
                groups.setdefault(row[k], []).append(row[0])
        for members in groups.values():
            for m in members[1:]:
                a, b = find(members[0]), find(m)
                parent[max(a, b)] = min(a, b)
    comp = {}
    for n, _, _ in nodes:
        comp.setdefault(find(n), []).append(n)
    want = {n: min(members) for members in comp.values() for n in members}
    assert got == want
    sizes = {r.node: r.cluster_size for r in cluster_table(connected_components(df, ["g1", "g2"])).collect()}
    assert all(len(comp[find(n)]) == s for n, s in sizes.items())
    assert set(sizes) == {n for members in comp.values() if len(members) > 1 for n in members}


def test_only_records_in_several_groups_take_part_in_the_rounds(spark, monkeypatch):
    stored, stage = {}, session.stage

    def counted(df, path):
        out = stage(df, path)
        stored[path.rsplit("/", 1)[1]] = out.count()
        return out

    monkeypatch.setattr(lineage, "stage", counted, raising=False)
    nodes = [(i, str(i % 50), "x" if i in (3, 4) else None) for i in range(100)]
    found = connected_components(spark.createDataFrame(nodes, "node long, g1 string, g2 string"), ["g1", "g2"])
    assert {r.node: r.component for r in found.collect()} == {i: 3 if i % 50 == 4 else i % 50 for i in range(100)}
    assert stored["links"] == 2


def test_out_of_order_files(spark):
    t = lambda d, h=0: dt.datetime(2025, 1, d, h)
    # A made-up manifest: release "2" starts on day 5; a file of release "1" lands on day 6.
    files = spark.createDataFrame([
        (1, "ds", "1", "a", t(1)), (2, "ds", "1", "b", t(2)), (3, "ds", "2", "c", t(5)),
        (4, "ds", "1", "d", t(6, 12)), (5, "ds", "3", "e", t(7)), (6, "ds", "2", "f", t(8)),
        (7, "other", "1", "g", t(9))],
        "file_id long, dataset string, release string, file_name string, received_at timestamp_ntz")
    got = {r.file_id: (r.later_release, r.hours_after) for r in out_of_order_files(files).collect()}
    assert got == {4: ("2", 36.0), 6: ("3", 24.0)}
