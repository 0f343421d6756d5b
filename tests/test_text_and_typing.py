import csv
import datetime as dt

import pytest
from pyspark.sql import functions as F

from release_audit.functions import normalize as N
from release_audit.functions.text import canonical_name, csv_record, csv_split, lower_case, upper_case


def test_canonical_names():
    assert canonical_name("Customer ID") == "customer_id"
    assert canonical_name(" Program") == "program"
    assert canonical_name("SBAGuaranteedApproval") == "sbaguaranteedapproval"
    assert canonical_name("__Odd--Name__") == "odd_name"


def test_letter_case_is_that_of_spark(spark):
    texts = spark.createDataFrame([(x,) for x in ("BorrName", "a_Z [@`{] 09", "", None, "Straße ſ", "İI ıi", "\u212a ÉÀ éà Σς", "ﬁn")], "text string")
    pairs = texts.select(*[f(F.col("text")).alias(f"c{i}") for i, f in enumerate((lower_case, F.lower, upper_case, F.upper))]).collect()
    assert [r.c0 for r in pairs] == [r.c1 for r in pairs]
    assert [r.c2 for r in pairs] == [r.c3 for r in pairs]


LINES = [
    'a,"b,c",,"",  x ,"he said ""hi"""',
    ',b',
    'a,',
    'a,,b',
    '"quoted, with comma",plain',
    '',
    '"Renée ""R"" O\'Neil",12',
]


def test_csv_split_matches_python_csv(spark):
    df = spark.createDataFrame([(t,) for t in LINES], "t string")
    got = [r.f for r in df.select(csv_split(F.col("t")).alias("f")).collect()]
    want = [next(csv.reader([t])) if t else [""] for t in LINES]
    assert got == want


def test_csv_record_keeps_text_and_nulls_empties(spark):
    df = spark.createDataFrame([(t,) for t in LINES], "t string")
    rows = df.select(csv_record(F.col("t"), 6).alias("r")).select("r.*").collect()
    for line, row in zip(LINES, rows):
        expected = next(csv.reader([line])) if line else []
        expected = [None if v == "" else v for v in expected][:6]
        expected += [None] * (6 - len(expected))
        assert list(row) == expected


def test_date_patterns():
    assert N.spark_date_pattern("%m/%d/%Y") == "M/d/yyyy"
    assert N.spark_date_pattern("%Y-%m-%d %H:%M:%S") == "yyyy-M-d H:m:s"
    with pytest.raises(ValueError):
        N.spark_date_pattern("%b %d")


def test_typing_rules(spark):
    rows = [("3/5/2021", "100000", "6.0", "TRUE", "2134", "P I F"),
            ("2021-03-05", "100000.0", "2.5", "n", "600", "PIF"),
            ("2020-13-45", "1d", "3.5", "maybe", "12345-6789", "p i f"),
            ("  2021-03-05 ", "NaN", "3000000000", " Y ", "  ", None),
            ("2025-12-02 12:18:33", "-0x1p3", "-2.5", "0", "021340", " P I F ")]
    df = spark.createDataFrame(rows, "d string, n string, i string, b string, z string, s string")
    formats = ["%Y-%m-%d", "%m/%d/%Y"]
    out = df.select(
        N.to_date(F.col("d"), formats).alias("d"),
        N.to_number(F.col("n")).alias("n"),
        N.to_integer(F.col("i")).alias("i"),
        N.to_boolean(F.col("b"), ["Y", "TRUE", "T", "1"], ["N", "FALSE", "F", "0"]).alias("b"),
        N.to_zip(F.col("z")).alias("z"),
        N.to_status(F.col("s"), {"P I F": "PIF"}).alias("s")).collect()
    assert [r.d for r in out] == [dt.date(2021, 3, 5), dt.date(2021, 3, 5), None, dt.date(2021, 3, 5), None]
    assert [r.n for r in out] == [100000.0, 100000.0, None, None, None]
    # Half to even, and NULL beyond 32 bits.
    assert [r.i for r in out] == [6, 2, 4, None, -2]
    assert [r.b for r in out] == [True, False, None, True, False]
    assert [r.z for r in out] == ["02134", "00600", "12345", None, "02134"]
    assert [r.s for r in out] == ["PIF", "PIF", "p i f", None, "PIF"]


def test_time_of_day_is_dropped(spark):
    df = spark.createDataFrame([("2025-12-02 12:18:33",), ("2025-12-02",), ("2025-12-02 1:8:3",)], "d string")
    got = [r.d for r in df.select(N.to_date(F.col("d"), ["%Y-%m-%d %H:%M:%S", "%Y-%m-%d"]).alias("d")).collect()]
    assert got == [dt.date(2025, 12, 2)] * 3


def test_repair_detectors(spark):
    df = spark.createDataFrame([("3/5/2021", "TRUE", "2134", "P I F", "12345.0"),
                                (" 3/5/2021", "Y", "12345-6789", "PIF", "12345")], "d string, b string, z string, s string, f string")
    out = df.select(N.is_us_date(F.col("d")).alias("d"), N.is_true_false_word(F.col("b")).alias("b"),
                    N.is_short_zip(F.col("z")).alias("z"), N.is_respelled(F.col("s"), {"P I F": "PIF"}).alias("s"),
                    N.is_float_id(F.col("f")).alias("f")).collect()
    assert tuple(out[0]) == (True, True, True, True, True)
    # The US-date test looks at the untrimmed text; a cut long ZIP is no repair.
    assert tuple(out[1]) == (False, False, False, False, False)
