"""Product store: scans, batch lookups, puts, patches, deletes, replay of the API log,
request routing and outcomes, and the change feed.

The store is read from ``product_items`` (``productId``, ``item`` JSON text); the
API log from ``product_requests``. Every job takes whole tables and returns a
DataFrame; none loops over keys or requests on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedspark.operators import keyed as K
from feedspark.operators.asof import carry_forward, order_buckets, running_total
from feedspark.session import fresh_path, materialize
from feedspark.sinks.files import write_parquet
from feedspark.sources.tables import table

KEY = K.KEY


def items(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "product_items")


def requests(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "product_requests")


def store(spark: SparkSession, root: str) -> DataFrame:
    return K.store_from_items(items(spark, root))


def product_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every stored item, one row per item and attribute, no paging limit."""
    return K.store_rows(store(spark, root))


def item_json_export(spark: SparkSession, root: str) -> DataFrame:
    """Each stored item re-serialized as JSON text (numbers stay JSON numbers)."""
    s = store(spark, root)
    return s.select(KEY, K.item_json(F.col(KEY), F.col("attrs")).alias("json"))


def product_attribute_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Per top-level attribute: how many items carry it and how many hold JSON null."""
    e = store(spark, root).select(F.explode("attrs").alias("attribute", "v"))
    return e.groupBy("attribute").agg(F.count(F.lit(1)).cast("bigint").alias("items"),
                                      F.count_if(F.is_variant_null("v")).cast("bigint").alias("null_values"))


def product_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Batch lookup of every ``GET /product`` id against the stored items: 200 or 404."""
    c = K.classify(requests(spark, root)).where((F.col("route") == "get") & F.col(KEY).isNotNull())
    stored = items(spark, root).select(KEY, "item")
    j = c.select("seq", KEY).join(stored, KEY, "left")
    return j.select("seq", KEY, F.when(F.col("item").isNotNull(), 200).otherwise(404).alias("statusCode"), "item")


def _apply(spark: SparkSession, root: str, ops: list[str], as_of: int | None = None) -> DataFrame:
    ch = K.changes(K.classify(requests(spark, root)))
    ch = ch.where(F.col("op").isin(ops))
    if as_of is not None:
        ch = ch.where(F.col("seq") <= F.lit(as_of))
    return K.replay(store(spark, root), ch)


def product_puts(spark: SparkSession, root: str) -> DataFrame:
    """The store after every valid whole-item put; the last put per key wins."""
    return K.store_rows(_apply(spark, root, ["put"]))


def product_patches(spark: SparkSession, root: str) -> DataFrame:
    """The store after every valid single-attribute patch; missing items are created."""
    return K.store_rows(_apply(spark, root, ["patch"]))


def product_deletes(spark: SparkSession, root: str) -> DataFrame:
    """Surviving items (deleted=false) and the removed old items (deleted=true)."""
    s = store(spark, root)
    dels = K.changes(K.classify(requests(spark, root))).where(F.col("op") == "delete").select(KEY).distinct()
    gone = s.join(dels, KEY, "left_semi")
    kept = s.join(dels, KEY, "left_anti")
    return (K.store_rows(kept).withColumn("deleted", F.lit(False))
            .unionByName(K.store_rows(gone).withColumn("deleted", F.lit(True))))


def request_replay(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Replay every put, patch and delete in seq order over the store; write the new snapshot."""
    out_dir = out_dir or fresh_path(spark, "product_store")
    final = _apply(spark, root, ["put", "patch", "delete"])
    write_parquet(final.select(KEY, K.item_json(F.col(KEY), F.col("attrs")).alias("item")), out_dir)
    return K.store_rows(K.store_from_items(spark.read.parquet(out_dir)))


def request_log_compaction(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The API log reduced to what a replay still needs, written apart from the full log."""
    out_dir = out_dir or fresh_path(spark, "compact_requests")
    write_parquet(K.compact(requests(spark, root), items(spark, root)), out_dir)
    return spark.read.parquet(out_dir)


# A request sequence number inside the log's range, used when no other is given.
DEFAULT_AS_OF_SEQ = 171_000_000_000_000_000


def products_as_of_seq(spark: SparkSession, root: str, as_of_seq: int = DEFAULT_AS_OF_SEQ) -> DataFrame:
    """The store as it stood just after request ``as_of_seq``."""
    return K.store_rows(_apply(spark, root, ["put", "patch", "delete"], as_of=as_of_seq))


def request_routing(spark: SparkSession, root: str) -> DataFrame:
    """Route and arguments of every request."""
    c = K.classify(requests(spark, root))
    return c.select(F.col("seq").cast("bigint"), "route", KEY, "update_key",
                    F.to_json("_update_value").alias("update_value"), "body_ok")


def _timeline(classified: DataFrame, base: DataFrame) -> DataFrame:
    """Everything that concerns an item: stored items as early puts, valid changes and gets with an id.

    One row per event: productId, seq, op, attrs, pkey, pvalue, request (false for stored items).
    """
    gets = classified.where((F.col("route") == "get") & F.col(KEY).isNotNull())
    gets = gets.select(KEY, F.col("seq").cast("bigint").alias("seq"), F.lit("get").alias("op"))
    return (K.base_changes(base).withColumn("request", F.lit(False))
            .unionByName(K.changes(classified).unionByName(gets, allowMissingColumns=True).withColumn("request", F.lit(True))))


def _existence_before(timeline: DataFrame, buckets: Column) -> DataFrame:
    """``seq, op, found`` of every request on a product: did the item exist just before?"""
    known = timeline.select(KEY, "seq", "op", "request", F.when(F.col("op") != "get", F.col("op") != "delete").alias("exists"))
    known = carry_forward(known, [KEY], "seq", "exists", "_before", buckets=buckets)
    return known.where("request").select("seq", "op", F.coalesce("_before", F.lit(False)).alias("found"))


def _status() -> Column:
    status = (F.when(F.col("route") == "not_found", 404)
              .when(F.col("route").isin("health", "scan"), 200)
              .when(F.col("route") == "get",
                    F.when(F.col(KEY).isNull(), 400).when(F.col("found"), 200).otherwise(404))
              .otherwise(F.when(F.col("valid"), 200).otherwise(400)))
    return status.cast("int").alias("statusCode")


def outcomes(spark: SparkSession, root: str) -> DataFrame:
    c = materialize(K.classify(requests(spark, root)).select("seq", "route", KEY, "valid", "update_key"))
    keys = items(spark, root).select(KEY, F.lit(K.BEFORE_ALL).alias("seq"), F.lit("put").alias("op"), F.lit(False).alias("request"))
    named = c.where(F.col(KEY).isNotNull() & (F.col("valid") | (F.col("route") == "get")))
    timeline = keys.unionByName(named.select(KEY, "seq", F.col("route").alias("op"), F.lit(True).alias("request")))
    found = _existence_before(timeline, order_buckets(c, "seq")).where("op = 'get'").select("seq", "found")
    return c.join(found, "seq", "left").select(F.col("seq").cast("bigint"), "route", KEY, _status())


def request_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Route, product id and HTTP status of every request as the replayed store answers it."""
    return outcomes(spark, root)


def request_status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Requests and distinct products per route and status code."""
    o = outcomes(spark, root)
    return o.groupBy("route", "statusCode").agg(F.count(F.lit(1)).cast("bigint").alias("requests"),
                                               F.count_distinct(KEY).cast("bigint").alias("distinct_products"))


def top_requested_products(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` product ids named by the most requests (ties to the smaller id)."""
    c = K.classify(requests(spark, root)).where(F.col(KEY).isNotNull())
    counts = c.groupBy(KEY).agg(F.count(F.lit(1)).cast("bigint").alias("requests"))
    top = counts.orderBy(F.col("requests").desc(), F.col(KEY).asc()).limit(k)
    w = Window.orderBy(F.col("requests").desc(), F.col(KEY).asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), KEY, "requests")


def items_before(timeline: DataFrame, wanted: Column, buckets: Column) -> DataFrame:
    """The item just before each ``wanted`` request of a ``_timeline``: its columns, ``existed`` and ``before`` (attributes).

    Since the last whole write of an item (a put or delete) only patches touched it. So an item is that
    write's attributes, overlaid with the last patch of each attribute patched since. Only these few
    attributes are followed along the timeline, and hot keys are split over its buckets.
    """
    whole = F.when(F.col("op").isin("put", "delete"), F.col("seq"))
    rows = carry_forward(timeline.withColumn("_whole", whole), [KEY], "seq", "_whole", "_since", buckets=buckets)
    rows = materialize(rows.withColumn("_since", F.coalesce("_since", F.lit(2**63 - 1))).withColumn("_wanted", F.col("request") & wanted))
    patches = rows.where("op = 'patch'")
    names = patches.select(KEY, "_since", F.col("pkey").alias("_name")).distinct()
    value = F.when((F.col("op") == "patch") & (F.col("pkey") == F.col("_name")), F.struct("pvalue"))
    asked = rows.where("_wanted").join(names, [KEY, "_since"]).select(KEY, "_since", "_name", "seq", "_wanted", value.alias("_v"))
    others = patches.where("NOT _wanted").select(KEY, "_since", F.col("pkey").alias("_name"), "seq", "_wanted", F.struct("pvalue").alias("_v"))
    followed = carry_forward(asked.unionByName(others), [KEY, "_since", "_name"], "seq", "_v", "_last", buckets=buckets)
    patched = (followed.where(F.col("_wanted") & F.col("_last").isNotNull()).groupBy("seq")
               .agg(F.map_from_entries(F.collect_list(F.struct("_name", "_last.pvalue"))).alias("_patched")))
    written = rows.where("op = 'put'").select(KEY, F.col("seq").alias("_since"), F.col("attrs").alias("_written"))
    found = rows.where("_wanted").join(written, [KEY, "_since"], "left").join(patched, "seq", "left")
    before = K.overlay(F.coalesce("_written", K.empty_attrs()), F.coalesce("_patched", K.empty_attrs()))
    return (found.withColumn("existed", F.col("_written").isNotNull() | F.col("_patched").isNotNull())
            .withColumn("before", before).select(*timeline.columns, "existed", "before"))


def product_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """Every effective put, patch and delete with the item just before and just after it."""
    c = materialize(K.classify(requests(spark, root)))
    seen = items_before(_timeline(c, store(spark, root)), F.col("op") != "get", order_buckets(c, "seq"))
    after = F.when(F.col("op") == "put", F.col("attrs")).when(
        F.col("op") == "patch", K.overlay(F.col("before"), F.create_map("pkey", "pvalue")))
    return seen.select("seq", KEY, "op", F.when(F.col("existed"), K.item_json(F.col(KEY), F.col("before"))).alias("before"),
                       F.when(after.isNotNull(), K.item_json(F.col(KEY), after)).alias("after"))


def request_reply_bodies(spark: SparkSession, root: str) -> DataFrame:
    """The JSON reply body of every request, as the replayed store answers it.

    A scan's reply would be the whole store, so it has no body here but the number of items
    in the store at that moment: the running total of items that appear and disappear.
    """
    c = materialize(K.classify(requests(spark, root)))
    buckets = order_buckets(c, "seq")
    timeline = materialize(_timeline(c, store(spark, root)))
    exists = _existence_before(timeline, buckets)
    step = F.when(F.col("op") != "get", (F.col("op") != "delete").cast("int") - F.col("found").cast("int"))
    scans = c.where("route = 'scan'").select(F.col("seq").cast("bigint").alias("seq"), F.lit("scan").alias("op"), F.lit(0).alias("step"))
    counted = running_total(exists.where("op <> 'get'").select("seq", "op", step.alias("step")).unionByName(scans), "seq", "step", "_n", buckets)
    stored = items(spark, root).agg(F.count_distinct(KEY).alias("_stored"))
    counted = (counted.where("op = 'scan'").crossJoin(F.broadcast(stored))  # one row
               .select("seq", (F.col("_stored") + F.col("_n")).cast("bigint").alias("item_count")))
    seen = items_before(timeline, F.col("op").isin("get", "delete"), buckets).select("seq", F.col("existed").alias("found"), "before")
    own = F.col(KEY)
    old = F.when(F.col("found"), K.item_json(own, F.col("before")))
    missing = F.to_json(F.struct(F.concat(F.lit("ProductId: "), own, F.lit(" not found")).alias("Message")))

    def done(operation: str, member: str, value: Column) -> Column:
        return F.concat(F.lit(f'{{"Operation": "{operation}", "Message": "SUCCESS", "{member}": '), value, F.lit("}"))

    body = (F.when(F.col("route") == "not_found", F.lit('"Not found"'))
            .when((F.col("route") == "get") & own.isNotNull(), F.coalesce(old, missing))
            .when(F.col("valid") & (F.col("route") == "put"), done("SAVE", "Item", K.item_json(own, K.without_key(F.col("_body")))))
            .when(F.col("valid") & (F.col("route") == "patch"),
                  done("UPDATE", "UpdatedAttributes", F.to_json(F.create_map("update_key", "_update_value"))))
            .when(F.col("valid") & (F.col("route") == "delete"), done("DELETE", "deletedItem", F.coalesce(old, F.lit("null")))))
    return (c.join(seen, "seq", "left").join(counted, "seq", "left")
            .select(F.col("seq").cast("bigint"), _status(), body.alias("body"), "item_count"))
