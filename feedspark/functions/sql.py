"""Reusable SQL fragments for DuckDB reference queries over the same tables.

The reference queries state what a job must return in plain SQL; tests compare
the Spark jobs with them. These fragments keep the shared parsing rules (Unicode
strip, one trailing CR removed, record codes, price conversion) in one place.
"""

from __future__ import annotations

from feedspark.functions.text import UNICODE_WHITESPACE

# The Unicode whitespace set as a DuckDB string expression.
WS = "(" + "||".join(f"chr({ord(c)})" for c in UNICODE_WHITESPACE) + ")"

CODES = "('A1','G1','J1','P01','Q01','R01')"


def value(line: str = "line") -> str:
    """SQL for the line with one trailing CR removed."""
    return f"CASE WHEN ends_with({line}, chr(13)) THEN substring({line}, 1, length({line}) - 1) ELSE {line} END"


def cut(v: str, a: int, b: int) -> str:
    return f"substring({v}, {a + 1}, {b - a})"


def strip(x: str) -> str:
    return f"trim({x}, {WS})"


def text(v: str, a: int, b: int) -> str:
    return strip(cut(v, a, b))


def flag(v: str, a: int, b: int) -> str:
    return f"CASE WHEN {text(v, a, b)} = 'X' THEN 1 ELSE 0 END"


def price(v: str, a: int, b: int) -> str:
    s = text(v, a, b)
    return f"CASE WHEN regexp_full_match({s}, '[0-9]+') THEN CAST({s} AS DOUBLE) / 100000 END"


def tagged_lines(source: str = "feed_lines") -> str:
    """CTE body: file_path, line_no, value, NDC, code for every line."""
    v = value("line")
    return (f"SELECT file_path, line_no, v AS value, {text('v', 0, 11)} AS NDC, {text('v', 12, 15)} AS code "
            f"FROM (SELECT file_path, line_no, {v} AS v FROM {source})")


def object_lines(source: str = "feed_objects") -> str:
    """SQL for the lines of whole text objects, cut at LF, CR LF or CR, without byte-order marks."""
    return (f"SELECT file_path, 0 AS line_no, unnest(string_split_regex(ltrim(content, chr(65279)), '\\r\\n|\\r|\\n')) AS line "
            f"FROM {source}")


def parsed_columns(v: str = "value") -> dict[str, str]:
    """SQL for each wide-table field, valid on a line of its own record type."""
    return {
        "IsMaintenanceDrug": flag(v, 68, 69),
        "RouteOfAdmin": text(v, 71, 73),
        "GPICode": text(v, 16, 30),
        "GPIGenericName": text(v, 35, 95),
        "NDCName": text(v, 56, 81),
        "GenericIngredientName": text(v, 50, 90),
        "WACUnitPrice": price(v, 27, 40),
        "WACEffectiveDate": cut(v, 40, 48),
        "AWPUnitPrice": price(v, 27, 40),
        "IsAWP": flag(v, 16, 17),
        "AWPEffectiveDate": cut(v, 40, 48),
    }


TYPE_FIELDS = {
    "A1": ["IsMaintenanceDrug", "RouteOfAdmin"],
    "G1": ["GPICode", "GPIGenericName"],
    "J1": ["NDCName"],
    "P01": ["GenericIngredientName"],
    "Q01": ["WACUnitPrice", "WACEffectiveDate"],
    "R01": ["AWPUnitPrice", "IsAWP", "AWPEffectiveDate"],
}

WIDE = ["NDC"] + [c for fs in TYPE_FIELDS.values() for c in fs]


def type_cte(code: str, source: str = "recs", extra: str = "") -> str:
    pc = parsed_columns()
    cols = ", ".join(f"{pc[c]} AS {c}" for c in TYPE_FIELDS[code])
    return f"SELECT {extra}NDC, {cols} FROM {source} WHERE code = '{code}'"


def records_sql(source: str = "feed_lines", where: str = "") -> str:
    """SQL for record lines only: known codes, case-sensitive."""
    return f"SELECT * FROM ({tagged_lines(source)}) WHERE code IN {CODES}{where}"


def wide_join(recs_sql: str, anchor: str | None = None, by_file: bool = False) -> str:
    """SQL for the wide table as a join over the six record types.

    Full outer (``anchor=None``): every key left-joined to each type, so a missing
    type gives one row of nulls. Anchored: the anchor's records left-joined to the rest.
    """
    keys = "file_path, NDC" if by_file else "NDC"
    extra = "file_path, " if by_file else ""
    ctes = [f"recs AS ({recs_sql})"]
    ctes += [f"t_{code} AS ({type_cte(code, 'recs', extra)})" for code in TYPE_FIELDS]
    ctes.append(f"k AS (SELECT DISTINCT {keys} FROM recs)")
    using = f"USING ({keys})"
    if anchor is None:
        body = "SELECT * FROM k " + " ".join(f"LEFT JOIN t_{c} {using}" for c in TYPE_FIELDS)
    else:
        body = f"SELECT * FROM t_{anchor} " + " ".join(
            f"LEFT JOIN t_{c} {using}" for c in TYPE_FIELDS if c != anchor)
    cols = ", ".join((["file_path"] if by_file else []) + WIDE)
    return "WITH " + ", ".join(ctes) + f" SELECT {cols} FROM ({body})"
