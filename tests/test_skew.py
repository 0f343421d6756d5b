"""A key held by a third of all rows gives exact results even when adaptive execution splits it."""

from pyspark.sql import functions as F

from release_audit.operators.identity import keyed
from release_audit.operators.scorecards import quality_scorecard


def test_hot_key_counts_are_exact(spark):
    conf = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"}
    before = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        n = 3000
        rows = spark.range(n).select(
            F.col("id").alias("row_id"), F.lit("r").alias("release"),
            F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.col("id").cast("string")).alias("lender_id"),
            (F.col("id") % 7 == 0).alias("has_error"), (F.col("id") % 5 == 0).alias("has_warning"))
        counts = {r.lender_id: r.key_count for r in
                  keyed(rows, ["lender_id"], by=("release",)).select("lender_id", "key_count").distinct().collect()}
        assert counts["hot"] == n // 3
        assert all(v == 1 for k, v in counts.items() if k != "hot")
        card = {r.lender_id: r for r in quality_scorecard(rows, "lender_id").collect()}
        hot = [i for i in range(n) if i % 3 == 0]
        assert card["hot"].loans == len(hot)
        assert card["hot"].quarantined == sum(1 for i in hot if i % 7 == 0)
        assert card["hot"].flagged == sum(1 for i in hot if i % 5 == 0 and i % 7 != 0)
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
