
from release_audit.functions.keys import snapshot_key
from release_audit.operators.identity import keyed


def test_key_is_injective_and_null_safe(spark):
    df = spark.createDataFrame([("a|b", "c"), ("a", "b|c"), (None, "x"), ("\\N", "x"), ("a\\", "|b"), ("a", "\\|b")],
                               "p string, q string")
    keys = [r.k for r in df.select(snapshot_key(df, ["p", "q"]).alias("k")).collect()]
    assert len(set(keys)) == len(keys)
    assert all(k is not None for k in keys)


def test_typed_values_agree_across_formats(spark):
    df = spark.createDataFrame([(100000.0, -0.0), (100000.0, 0.0)], "a double, b double")
    keys = {r.k for r in df.select(snapshot_key(df, ["a", "b"]).alias("k")).collect()}
    assert len(keys) == 1


def test_key_count_counts_copies_and_null_parts(spark):
    df = spark.createDataFrame([(1, "r", "x", None), (2, "r", "x", None), (3, "r", "y", 1), (4, "s", "x", None)],
                               "row_id long, release string, a string, b int")
    out = {r.row_id: r.key_count for r in keyed(df, ["a", "b"], by=("release",)).collect()}
    assert out == {1: 2, 2: 2, 3: 1, 4: 1}
