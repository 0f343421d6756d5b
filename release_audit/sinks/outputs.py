"""Writing audit outputs: row tables in row order, and metrics as one strict JSON document."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def write_rows(df: DataFrame, path: str, order_by: str = "row_id") -> str:
    """Writes a row table as Parquet in ``order_by`` order (a range-partitioned sort, no single task)."""
    df.orderBy(order_by).write.mode("errorifexists").parquet(path)
    return path


def json_safe(value):
    """Strict-JSON value: NaN and infinities become null, dates and times become ISO text."""
    if value is None:
        return None
    if isinstance(value, float):
        return value if math.isfinite(value) else None
    if isinstance(value, decimal.Decimal):
        return json_safe(float(value))
    if isinstance(value, (dt.datetime, dt.date)):
        return value.isoformat()
    if isinstance(value, Mapping):
        return {str(k): json_safe(v) for k, v in value.items()}
    if isinstance(value, (list, tuple)):
        return [json_safe(v) for v in value]
    if hasattr(value, "asDict"):
        return json_safe(value.asDict(recursive=True))
    return value


def records(df: DataFrame) -> list[dict]:
    """A small metric table as JSON-safe dicts (every key kept, nulls included)."""
    return [json_safe(r.asDict(recursive=True)) for r in df.collect()]


def write_document(spark: SparkSession, document: Mapping, path: str) -> str:
    """Writes one JSON document (no NaN, nulls kept, dates as text) as a single text file under ``path``."""
    text = json.dumps(json_safe(document), allow_nan=False, sort_keys=False)
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("errorifexists").text(path)
    return path
