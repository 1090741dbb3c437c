"""Record parsing for fixed-width feeds: one scan, one projection per record type.

A line table has ``file_path, line_no, line``. Every step here is a narrow
transformation (filter + project), so parsing never shuffles and the filters sit
directly above the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedspark.functions import text as T
from feedspark.layout import M25, Field, FeedLayout, RecordType


def field_expr(value: Column, f: Field) -> Column:
    raw = T.cut(value, f.start, f.end)
    if f.kind == "text":
        return T.strip(raw)
    if f.kind == "flag":
        return T.flag(raw)
    if f.kind == "price":
        return T.implied_decimal(raw, f.decimals)
    return raw


def with_value(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``value``: the line with one trailing CR removed."""
    return lines.withColumn("value", T.drop_cr(F.col(line_col)))


def key_expr(layout: FeedLayout = M25, value: str = "value") -> Column:
    a, b = layout.key_slice
    return T.strip(T.cut(F.col(value), a, b))


def code_expr(layout: FeedLayout = M25, value: str = "value") -> Column:
    a, b = layout.code_slice
    return T.strip(T.cut(F.col(value), a, b))


def envelopes(lines: DataFrame, layout: FeedLayout = M25) -> DataFrame:
    """Key and record code of every line (blank lines included), case kept."""
    v = with_value(lines)
    return v.select("file_path", "line_no",
                    key_expr(layout).alias(layout.key_name), code_expr(layout).alias("code"))


def tagged_lines(lines: DataFrame, layout: FeedLayout = M25, keep: tuple[str, ...] = ()) -> DataFrame:
    """Lines with ``value``, key and ``code`` columns (no filtering)."""
    v = with_value(lines)
    return v.select(*[F.col(c) for c in ("file_path", "line_no", *keep)], F.col("value"),
                    key_expr(layout).alias(layout.key_name), code_expr(layout).alias("code"))


def record_lines(lines: DataFrame, layout: FeedLayout = M25, keep: tuple[str, ...] = ()) -> DataFrame:
    """Only lines whose stripped code is exactly one of the layout's codes (case-sensitive)."""
    return tagged_lines(lines, layout, keep).where(F.col("code").isin(layout.codes))


def dropped_lines(lines: DataFrame, layout: FeedLayout = M25) -> DataFrame:
    """Lines the parser ignores: unknown or lower-case codes, blank lines and banners."""
    t = tagged_lines(lines, layout)
    return t.where(~F.col("code").isin(layout.codes)).select(
        "file_path", "line_no", "code", F.col("value").alias("line"))


def parse_type(lines: DataFrame, code: str, layout: FeedLayout = M25) -> DataFrame:
    """Parse every record of one type into key + that type's fields, one row per line."""
    rec = layout.record(code)
    t = tagged_lines(lines, layout).where(F.col("code") == F.lit(code))
    return t.select("file_path", "line_no", layout.key_name,
                    *[field_expr(F.col("value"), f).cast(f.spark_type).alias(f.name) for f in rec.fields])


def stacked(lines: DataFrame, layout: FeedLayout = M25, keep: tuple[str, ...] = ()) -> DataFrame:
    """All records in one sparse table: each row fills only its own type's columns."""
    t = record_lines(lines, layout, keep)
    cols = []
    for rec in layout.records:
        is_type = F.col("code") == F.lit(rec.code)
        for f in rec.fields:
            cols.append(F.when(is_type, field_expr(F.col("value"), f)).cast(f.spark_type).alias(f.name))
    return t.select("file_path", "line_no", *keep, layout.key_name, *cols)


def type_struct(rec: RecordType, value: Column) -> Column:
    return F.struct(*[field_expr(value, f).cast(f.spark_type).alias(f.name) for f in rec.fields])
