"""Keyed document tables and the changes that maintain them.

A store is ``productId string, attrs map<string, variant>`` (attributes other than
the key, nested JSON kept). Changes come as DataFrames of requests, each with a
unique ``seq`` giving its order, instead of one call per key.

Replay without a per-key sequential loop: puts and deletes overwrite the whole
item and patches set one attribute, so the final item of a key is fixed by

- its last put-or-delete (existing items count as puts before every request),
- for each attribute, its last patch, which applies only if it is later.

Both are ``max_by`` aggregations, which combine partially before the shuffle,
so a key named by a large share of requests costs no more than others. The
aggregated state is itself mergeable: folding new requests into it gives the
same result in any order, which the streaming job relies on for late rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY = "productId"
BEFORE_ALL = -(2**63)  # seq of the stored items: before every request
ATTRS = "map<string,variant>"

ROUTES = [("health", "GET", "/health"), ("get", "GET", "/product"), ("scan", "GET", "/products"),
          ("put", "POST", "/product"), ("patch", "PATCH", "/product"), ("delete", "DELETE", "/product")]


def empty_attrs() -> Column:
    return F.create_map().cast(ATTRS)


def parse_item(text: Column) -> Column:
    """JSON object text -> map<string, variant>; null unless the whole text is one JSON object.

    The text becomes the first of two members, and the second holds the text's own hash. Only if the text
    is one whole value are these two found: text after the object ends the outer one early, or adds members.
    Both have fixed names, because the parser keeps every name it meets. Of members with equal names the last counts.
    """
    seal = F.md5(text)
    outer = F.from_json(F.concat(F.lit('{"item":'), text, F.lit(',"end":{"md5":"'), seal, F.lit('"}}')), f"map<string,{ATTRS}>",
                        {"allowSingleQuotes": "false"})

    def unique(item: Column) -> Column:
        names = F.map_keys(item)
        last = F.filter(F.map_entries(item), lambda e, i: ~F.array_contains(F.slice(names, i + 2, F.size(names)), e["key"]))
        return F.when(F.size(F.array_distinct(names)) == F.size(names), item).otherwise(F.map_from_entries(last))

    def sealed(members: Column) -> Column:
        found = F.try_variant_get(F.try_element_at(F.get(F.map_values(members), F.lit(1)), F.lit("md5")), "$", "string")
        both = F.map_keys(members) == F.array(F.lit("item"), F.lit("end"))
        return F.when(both & (found == seal), F.get(F.map_values(members), F.lit(0)))

    whole = _once(outer, sealed)
    return _once(whole, lambda item: F.when(item.isNotNull(), unique(item)))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def without_key(m: Column) -> Column:
    return F.map_filter(m, lambda k, v: k != F.lit(KEY))


def overlay(attrs: Column, newer: Column) -> Column:
    """Attributes with those of ``newer`` set or replaced."""
    return F.map_concat(F.map_filter(attrs, lambda k, v: ~F.array_contains(F.map_keys(newer), k)), newer)


def is_json_string(v: Column) -> Column:
    return v.isNotNull() & (F.schema_of_variant(v) == F.lit("STRING"))


def string_member(m: Column, name: str) -> Column:
    """The member ``name`` of a parsed object when it is a JSON string, else null."""
    v = F.try_element_at(m, F.lit(name))
    return F.when(is_json_string(v), F.variant_get(v, "$", "string"))


def item_json(key: Column, attrs: Column) -> Column:
    """The whole item as JSON text, key included."""
    return F.to_json(F.map_concat(F.create_map(F.lit(KEY), key.cast("variant")), attrs))


def store_from_items(items: DataFrame) -> DataFrame:
    """``productId, item`` rows (item = JSON object text) -> store rows."""
    return items.select(F.col(KEY), without_key(parse_item(F.col("item"))).alias("attrs"))


def store_rows(store: DataFrame) -> DataFrame:
    """One row per item and attribute (JSON text value); an item without attributes gives
    one row with attribute and value null."""
    e = store.select(KEY, F.explode_outer("attrs").alias("attribute", "v"))
    return e.select(KEY, "attribute", F.when(F.col("attribute").isNotNull(), F.to_json("v")).alias("value"))


# ---------------------------------------------------------------- requests

def route(method: Column, path: Column) -> Column:
    expr = F.lit("not_found")
    for name, m, p in reversed(ROUTES):
        expr = F.when((method == F.lit(m)) & (path == F.lit(p)), F.lit(name)).otherwise(expr)
    return expr


def classify(requests: DataFrame) -> DataFrame:
    """Route, arguments and validity of every request (``seq`` kept).

    The parsed body is a generated column, so that filters on what it holds use the parsed value. Filters on a
    projected column are moved below the projection, where each mention of the column would parse the text again.
    """
    r = requests.withColumn("route", route(F.col("httpMethod"), F.col("path")))
    body_route = F.col("route").isin("put", "patch", "delete")
    r = r.select("*", F.explode(F.array(F.when(body_route, parse_item(F.col("body"))))).alias("_body"))
    qp = F.try_element_at(F.col("queryStringParameters"), F.lit(KEY))
    pid = F.when(F.col("route") == "get", qp).when(body_route, string_member(F.col("_body"), KEY))
    r = r.withColumn(KEY, pid)
    is_patch = F.col("route") == "patch"
    upd_key = F.when(is_patch, string_member(F.col("_body"), "updateKey"))
    has_value = F.array_contains(F.map_keys(F.col("_body")), F.lit("updateValue"))
    upd_val = F.when(is_patch & has_value, F.try_element_at(F.col("_body"), F.lit("updateValue")))
    r = r.withColumn("update_key", upd_key).withColumn("_update_value", upd_val)
    body_ok = F.when(body_route, F.col("_body").isNotNull())
    valid = (F.when(F.col("route").isin("put", "delete"), F.col("_body").isNotNull() & F.col(KEY).isNotNull())
             .when(is_patch, F.col("_body").isNotNull() & F.col(KEY).isNotNull() & F.col("update_key").isNotNull()
                   & (F.col("update_key") != F.lit(KEY)) & F.coalesce(has_value, F.lit(False)))
             .otherwise(F.lit(False)))
    return r.withColumn("body_ok", body_ok).withColumn("valid", F.coalesce(valid, F.lit(False)))


def changes(classified: DataFrame) -> DataFrame:
    """Valid puts, patches and deletes: ``productId, seq, op, attrs, pkey, pvalue``."""
    c = classified.where(F.col("valid") & F.col("route").isin("put", "patch", "delete"))
    return c.select(KEY, F.col("seq").cast("bigint").alias("seq"), F.col("route").alias("op"),
                    F.when(F.col("route") == "put", without_key(F.col("_body"))).alias("attrs"),
                    F.col("update_key").alias("pkey"), F.col("_update_value").alias("pvalue"))


def base_changes(store: DataFrame) -> DataFrame:
    """The stored items as puts that precede every request."""
    return store.select(KEY, F.lit(BEFORE_ALL).cast("bigint").alias("seq"), F.lit("put").alias("op"), "attrs",
                        F.lit(None).cast("string").alias("pkey"), F.lit(None).cast("variant").alias("pvalue"))


def compact(requests: DataFrame, stored: DataFrame) -> DataFrame:
    """The requests that still shape the store: ``seq, productId, op, updateKey, body``.

    Of each key these are its last put or delete and, of each attribute, the last patch after that. A delete of
    a key that is not in ``stored(productId)`` removes nothing and goes. Replaying the result gives the same
    store as the whole log.
    """
    c = classify(requests).where("valid").select(KEY, F.col("seq").cast("bigint").alias("seq"), F.col("route").alias("op"),
                                                 F.col("update_key").alias("updateKey"), "body")
    # Puts and deletes have no updateKey, so they are a group of their own beside the patched attributes.
    last = c.groupBy(KEY, "updateKey").agg(F.max_by(F.struct("seq", "op", "body"), "seq").alias("r"))
    reset = F.max(F.when(F.col("updateKey").isNull(), F.col("r.seq"))).over(Window.partitionBy(KEY))
    held = stored.select(KEY, F.lit(True).alias("_stored")).distinct()
    kept = last.withColumn("_reset", reset).where("_reset is null or r.seq >= _reset").join(held, KEY, "left")
    return kept.where("r.op <> 'delete' or _stored").select("r.seq", KEY, "r.op", "updateKey", "r.body")


# ---------------------------------------------------------------- replay state

def fold(all_changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Mergeable replay state from changes (stored items included as early puts).

    Returns ``(last_whole, last_patch)``: per key the last put-or-delete
    ``(seq, op, attrs)``; per (key, attribute) the last patch ``(seq, value)``.
    """
    whole = all_changes.where(F.col("op").isin("put", "delete"))
    last_whole = whole.groupBy(KEY).agg(F.max_by(F.struct("seq", "op", "attrs"), "seq").alias("w"))
    patches = all_changes.where(F.col("op") == "patch")
    last_patch = patches.groupBy(KEY, F.col("pkey").alias("attribute")).agg(
        F.max_by(F.struct("seq", F.col("pvalue").alias("value")), "seq").alias("p"))
    return last_whole, last_patch


def merge_state(state: tuple[DataFrame, DataFrame], more: tuple[DataFrame, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Combine two replay states; order of arrival does not matter."""
    w = state[0].unionByName(more[0]).groupBy(KEY).agg(F.max_by("w", "w.seq").alias("w"))
    p = state[1].unionByName(more[1]).groupBy(KEY, "attribute").agg(F.max_by("p", "p.seq").alias("p"))
    return w, p


def resolve(state: tuple[DataFrame, DataFrame]) -> DataFrame:
    """The store a replay state stands for: ``productId, attrs`` of surviving items.

    An item meets a list of its patches, one for each attribute ever patched, and drops those before its
    last whole write. So both parts of the state are computed once and the items are moved once.
    """
    last_whole, last_patch = state
    patches = last_patch.groupBy(KEY).agg(F.collect_list(F.struct("p.seq", "attribute", "p.value")).alias("patches"))
    later = F.filter("patches", lambda p: F.col("w").isNull() | (p["seq"] > F.col("w.seq")))
    j = last_whole.join(patches, KEY, "full").select(KEY, "w", later.alias("later"))
    base = F.when(F.col("w.op") == "put", F.col("w.attrs")).otherwise(empty_attrs())
    patched = F.map_from_entries(F.transform("later", lambda p: F.struct(p["attribute"], p["value"])))
    alive = (F.col("w.op") == "put") | (F.size("later") > 0)
    return j.where(alive).select(KEY, overlay(base, F.coalesce(patched, empty_attrs())).alias("attrs"))


def replay(store: DataFrame, change_rows: DataFrame) -> DataFrame:
    """Final store after applying ``change_rows`` (from ``changes``) in seq order."""
    return resolve(fold(base_changes(store).unionByName(change_rows)))
