"""Positional CSV parsing of line tables.

Each line is split into fields by one JVM-side regular expression: a field is
either a double-quoted run (doubled quotes inside) or a run of non-commas.
Values are never trimmed and an empty field is ''. Line 1 of each file is its
header; a header whose first field is empty marks files with a leading row
index, whose first field is then skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedspark.functions.text import drop_cr
from feedspark.layout import SNAPSHOT_COLUMNS

# Every field is matched together with the comma before it (a comma is put in
# front of the line), so each match consumes input and empty fields are kept.
FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*)'


def split_fields(line: Column) -> Column:
    """array<string> of unquoted fields."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)
    return F.transform(raw, lambda f: F.when(
        f.startswith('"') & f.endswith('"') & (F.char_length(f) >= 2),
        F.replace(f.substr(F.lit(2), F.char_length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f))


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: header field count and index offset (1 when the first field is empty)."""
    h = lines.where(F.col("line_no") == 1).select("file_path", split_fields(drop_cr(F.col("line"))).alias("h"))
    return h.select("file_path", F.size("h").alias("_width"),
                    F.when(F.col("h")[0] == F.lit(""), 1).otherwise(0).alias("_offset"))


def parse_csv_lines(lines: DataFrame, names: list[str] | None = None, check_width: bool = True) -> DataFrame:
    """``file_path, line_no`` + one string column per name, from positional fields.

    Headers and empty lines are skipped. With ``check_width`` a line whose field
    count differs from its header's is skipped too.
    """
    names = names or SNAPSHOT_COLUMNS
    h = headers(lines)
    body = (lines.where(F.col("line_no") != 1)
            .select("file_path", "line_no", drop_cr(F.col("line")).alias("v"))
            .where(F.col("v") != F.lit("")))
    body = body.join(h, "file_path").select("file_path", "line_no", "_width", "_offset",
                                            split_fields(F.col("v")).alias("f"))
    if check_width:
        body = body.where(F.size("f") == F.col("_width"))
    cols = [F.get(F.col("f"), F.lit(i) + F.col("_offset")).alias(n) for i, n in enumerate(names)]
    return body.select("file_path", "line_no", *cols)


def last_row_per_key(rows: DataFrame, key: str, order: list[str], names: list[str]) -> DataFrame:
    """Keep, per key, the row that is last in ``order`` (each row replaces the whole item)."""
    item = F.struct(*[F.col(n) for n in names])
    agg = rows.groupBy(key).agg(F.max_by(item, F.struct(*[F.col(c) for c in order])).alias("_item"))
    return agg.select(*[F.col(f"_item.{n}").alias(n) for n in names])


def typed_items(items: DataFrame, key: str, names: list[str]) -> DataFrame:
    """Each item as a type-tagged JSON document: every field is ``{"S": text}``."""
    doc = F.struct(*[F.struct(F.coalesce(F.col(n).cast("string"), F.lit("")).alias("S")).alias(n) for n in names])
    return items.select(key, F.to_json(doc).alias("item"))
