"""Lineage clusters: connected components over records linked by shared keys and probable revisions.

Links are given as group memberships, never as pairs: every record in a group
is linked to every other, so a group is one star, not a clique. A group is first
named by its smallest member, in one aggregate and one equi-join per kind of
group. From then on only records in several groups matter, as they link these;
most records are in one. Components come from minimum-label propagation over
those links: each round takes, per group, the smallest label of its links and
gives it back to them. Rounds repeat until no label changes, with no cap; each
round is stored in the cluster's checkpoint folder so lineage stays short and a
lost executor costs one round at most.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from release_audit.session import new_run_dir, stage

ROW_BITS = 40


def node_id(rank: F.Column, row_id: F.Column) -> F.Column:
    """Orders nodes by release rank, then row id, as one bigint."""
    return rank.cast("bigint") * F.lit(1 << ROW_BITS) + row_id.cast("bigint")


def node_rank(node: F.Column) -> F.Column:
    return F.floor(node / F.lit(1 << ROW_BITS)).cast("int")


def node_row(node: F.Column) -> F.Column:
    return F.pmod(node, F.lit(1 << ROW_BITS)).cast("bigint")


def _with_least(rows: DataFrame, group: str, value: str) -> DataFrame:
    """Adds ``least``, the smallest ``value`` of the row's group; NULL for rows in no group."""
    members = rows.filter(F.col(group).isNotNull())
    least = members.groupBy(group).agg(F.min(value).alias("least"))
    # Rows in no group stay out of the join, where they would all meet in one task.
    return (members.join(least, group).select(*rows.columns, "least")
            .unionByName(rows.filter(F.col(group).isNull()).withColumn("least", F.lit(None).cast("bigint"))))


def connected_components(nodes: DataFrame, groups: Sequence[str]) -> DataFrame:
    """``node, component``: the smallest node id reachable through shared group values.

    ``nodes`` has a unique bigint ``node`` and one column per group kind; NULL
    means the node is in no group of that kind.
    """
    folder = new_run_dir(nodes.sparkSession, "components")
    named = nodes.select("node", *groups)
    for g in groups:
        named = _with_least(named, g, "node").select("node", *[F.col("least").alias(g) if x == g else x for x in groups])
        named = stage(named, f"{folder}/named-{g}")
    first = named.select("node", F.coalesce(*groups, "node").alias("group"))
    several = F.size(F.array_compact(F.array(*groups))) > 1
    links = named.filter(several).select(*groups).distinct().withColumn("label", F.array_min(F.array(*groups)))
    links, rounds = stage(links, f"{folder}/links"), 0
    while True:
        step = links.withColumn("before", F.col("label"))
        for g in groups:
            step = _with_least(step, g, "label").withColumn("label", F.least("label", "least")).drop("least")
        step, rounds = stage(step, f"{folder}/round-{rounds}"), rounds + 1
        links = step.drop("before")
        if step.filter(F.col("label") < F.col("before")).isEmpty():
            break
    labels = links.select(F.explode(F.array_compact(F.array(*groups))).alias("group"), "label").distinct()
    return first.join(labels, "group", "left").select("node", F.coalesce("label", "group").alias("component"))


def cluster_table(components: DataFrame, min_size: int = 2) -> DataFrame:
    """``node, component, cluster_size`` for components with at least ``min_size`` nodes."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (components.join(sizes, "component")
            .filter(F.col("cluster_size") >= min_size)
            .select("node", "component", F.col("cluster_size").cast("bigint")))
