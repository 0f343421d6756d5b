"""Session helpers: the shared folder for staged tables and checkpoints."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``), which every executor can read."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run's staged tables and outputs."""
    return f"{shared_dir(spark)}/release_audit/{name}-{uuid.uuid4().hex[:12]}"


def stage(df: DataFrame, path: str) -> DataFrame:
    """Writes ``df`` as Parquet and reads it back: a lineage cut that survives lost executors and
    keeps the optimizer from recomputing (or re-inlining) the work behind it."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


# Settings this engine is tuned for. Typing a wide contract builds large generated
# methods; past 8000 bytes of bytecode the JVM stops compiling a method, so a
# stage that large is better run operator by operator.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.session.timeZone": "UTC",
}


def apply_recommended_conf(spark: SparkSession) -> SparkSession:
    """Sets the runtime SQL settings of :data:`RECOMMENDED_CONF` on a session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark
