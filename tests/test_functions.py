"""Column functions on made-up fixed-width lines, including malformed and boundary cases."""

from __future__ import annotations

import datetime as dt

from feedspark.functions import text as T

# A made-up 13-line golden feed: spacing is significant.
GOLDEN = [
    "00000000001 A1                                                      X  OR",
    "00000000001 G1  01200010100305     Examplol Cap 250 MG",
    '00000000001 J1                                          EXAMPLOL "XR", 250MG',
    "00000000001 P01                                   Examplol",
    "00000000001 P02                                   Ignored",
    "00000000001 Q01            000000123456720221201",
    "00000000001 R01 X          000000150000020221115",
    "00000000002 A1                                                      x  IV",
    "00000000002 P01                                   Alpha",
    "00000000002 P01                                   Beta",
    "00000000003 R01 A          000000000000100000000",
    "00000000004 A1",
    "00000000005 Z9",
]

EXPECTED_OUTER = {
    ("00000000001", 1, "OR", "01200010100305", "Examplol Cap 250 MG", 'EXAMPLOL "XR", 250MG', "Examplol",
     12.34567, "20221201", 15.0, 1, "20221115"),
    ("00000000002", 0, "IV", None, None, None, "Alpha", None, None, None, None, None),
    ("00000000002", 0, "IV", None, None, None, "Beta", None, None, None, None, None),
    ("00000000003", None, None, None, None, None, None, None, None, 0.00001, 0, "00000000"),
    ("00000000004", 0, "", None, None, None, None, None, None, None, None, None),
}


def golden_lines(spark, lines=GOLDEN, path="f1"):
    return spark.createDataFrame([(path, i + 1, s) for i, s in enumerate(lines)], "file_path string, line_no int, line string")


def test_unicode_strip_matches_python(spark):
    samples = ["\t a ", "\u3000b\xa0", "  ", "", "x\u200by", "\u2028c\x85"]
    got = [r[0] for r in spark.createDataFrame([(s,) for s in samples], "s string").select(T.strip("s")).collect()]
    assert got == [s.strip() for s in samples]


def test_price_flag_and_slices(spark):
    rows = [("0000000000000",), ("9999999999999",), ("",), ("12a",), (" 0000000000001 ",), ("\t42",)]
    df = spark.createDataFrame(rows, "p string")
    got = [r[0] for r in df.select(T.implied_decimal("p")).collect()]
    assert got == [0.0, 99999999.99999, None, None, 0.00001, 0.00042]
    flags = spark.createDataFrame([("X",), ("x",), ("A",), (" ",), (" X ",)], "f string").select(T.flag("f")).collect()
    assert [r[0] for r in flags] == [1, 0, 0, 0, 1]
    short = spark.createDataFrame([("abc",)], "s string").select(T.cut("s", 1, 10), T.cut("s", 5, 9)).first()
    assert tuple(short) == ("bc", "")


def test_drop_cr_and_multibyte_positions(spark):
    df = spark.createDataFrame([("ab\r",), ("ab\r\r",), ("é12",)], "s string")
    got = [tuple(r) for r in df.select(T.drop_cr("s"), T.cut(T.drop_cr("s"), 1, 3)).collect()]
    assert got == [("ab", "b"), ("ab\r", "b\r"), ("é12", "12")]


def test_date_validation(spark):
    df = spark.createDataFrame([("20240229",), ("20230229",), ("00000000",), ("2024121",), ("20241301",)], "d string")
    assert [r[0] for r in df.select(T.yyyymmdd_valid("d")).collect()] == [True, False, False, False, False]
