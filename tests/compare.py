"""Order-insensitive comparison of Spark results with DuckDB reference queries."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
from collections import Counter

import duckdb

TABLES = ["feed_lines", "feed_files", "arrival_events", "export_lines", "product_items",
          "product_requests", "survey_responses", "feed_objects"]


def duckdb_con(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def _row(r, digits: int, json_cols: set[int]):
    out = []
    for i, v in enumerate(r):
        if i in json_cols and isinstance(v, str):
            v = canon_json(v)
        out.append(_norm(v, digits))
    return tuple(out)


def canon_json(text: str):
    """JSON text as a canonical value: member order free, numbers compared numerically."""
    def fix(x):
        if isinstance(x, dict):
            return {k: fix(v) for k, v in x.items()}
        if isinstance(x, list):
            return [fix(v) for v in x]
        if isinstance(x, bool) or x is None or isinstance(x, str):
            return x
        return float(x)
    try:
        return json.dumps(fix(json.loads(text)), sort_keys=True)
    except ValueError:
        return text


def spark_rows(df, digits: int = 12, json_cols: set[int] | None = None) -> Counter:
    return Counter(_row(tuple(r), digits, json_cols or set()) for r in df.collect())


def duckdb_rows(con, sql: str, digits: int = 12, json_cols: set[int] | None = None) -> Counter:
    return Counter(_row(r, digits, json_cols or set()) for r in con.execute(sql).fetchall())


def same_rows(left: Counter, right: Counter, show: int = 5) -> tuple[bool, str]:
    if left == right:
        return True, ""
    only_l = list((left - right).items())[:show]
    only_r = list((right - left).items())[:show]
    return False, (f"rows {sum(left.values())} vs {sum(right.values())}; "
                   f"only in spark: {only_l}; only in reference: {only_r}")
