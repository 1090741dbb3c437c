"""Jobs and reports over the whole fixed-width feed (all files as one feed).

Each public function takes ``(spark, tables_dir)`` and returns a DataFrame; the
``*_SQL`` constants state the same result in DuckDB SQL over the same tables and
serve as reference queries in the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedspark.functions import sql as S
from feedspark.functions import text as T
from feedspark.layout import M25
from feedspark.operators import assemble as A
from feedspark.operators import records as R
from feedspark.operators.numbering import dense_ids
from feedspark.operators.spelling import similar_pairs
from feedspark.session import fresh_path, materialize
from feedspark.sinks.files import write_json_lines, write_parquet
from feedspark.sources.tables import feed_files, feed_lines

WIDE = M25.wide_names()


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return feed_lines(spark, root)


# ---------------------------------------------------------------- line scans

def feed_line_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every line as data: ``file_path, line_no, value`` with one trailing CR removed."""
    return R.with_value(_lines(spark, root)).select("file_path", "line_no", "value")


FEED_LINE_SCAN_SQL = f"SELECT file_path, line_no, {S.value()} AS value FROM feed_lines"


def feed_lines_without_first(spark: SparkSession, root: str) -> DataFrame:
    """Lines of every file except its first, whatever the first line holds."""
    return feed_line_scan(spark, root).where(F.col("line_no") != 1)


FEED_LINES_WITHOUT_FIRST_SQL = FEED_LINE_SCAN_SQL + " WHERE line_no <> 1"


def record_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """Key and record code cut from every line."""
    return R.envelopes(_lines(spark, root))


RECORD_ENVELOPES_SQL = f"SELECT file_path, line_no, NDC, code FROM ({S.tagged_lines()})"


def dropped_record_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines that are not records: unknown or lower-case codes, blanks, banners."""
    return R.dropped_lines(_lines(spark, root))


DROPPED_RECORD_LINES_SQL = (f"SELECT file_path, line_no, code, value AS line FROM ({S.tagged_lines()}) "
                            f"WHERE code NOT IN {S.CODES}")


# ---------------------------------------------------------------- per-type parsers

def _parser(code: str):
    def run(spark: SparkSession, root: str) -> DataFrame:
        return R.parse_type(_lines(spark, root), code)
    return run


basic_drug_records = _parser("A1")
generic_product_records = _parser("G1")
label_name_records = _parser("J1")
ingredient_records = _parser("P01")
wac_price_records = _parser("Q01")
awp_price_records = _parser("R01")
basic_drug_records.__doc__ = "Every A1 record: key, maintenance flag, route of administration."
generic_product_records.__doc__ = "Every G1 record: key, generic class code, generic name."
label_name_records.__doc__ = "Every J1 record: key and label name."
ingredient_records.__doc__ = "Every P01 record: key and ingredient name (a key may have several)."
wac_price_records.__doc__ = "Every Q01 record: key, WAC unit price (null unless digits), raw date."
awp_price_records.__doc__ = "Every R01 record: key, AWP unit price, AWP flag, raw date."


def _type_sql(code: str) -> str:
    pc = S.parsed_columns()
    cols = ", ".join(f"{pc[c]} AS {c}" for c in S.TYPE_FIELDS[code])
    return f"SELECT file_path, line_no, NDC, {cols} FROM ({S.tagged_lines()}) WHERE code = '{code}'"


BASIC_DRUG_RECORDS_SQL = _type_sql("A1")
GENERIC_PRODUCT_RECORDS_SQL = _type_sql("G1")
LABEL_NAME_RECORDS_SQL = _type_sql("J1")
INGREDIENT_RECORDS_SQL = _type_sql("P01")
WAC_PRICE_RECORDS_SQL = _type_sql("Q01")
AWP_PRICE_RECORDS_SQL = _type_sql("R01")


def stacked_records(spark: SparkSession, root: str) -> DataFrame:
    """The six record tables stacked by column name, one sparse row per record."""
    return R.stacked(_lines(spark, root))


def _stacked_sql() -> str:
    pc = S.parsed_columns()
    cols = []
    for code, fields in S.TYPE_FIELDS.items():
        cols += [f"CASE WHEN code = '{code}' THEN {pc[c]} END AS {c}" for c in fields]
    return f"SELECT file_path, line_no, NDC, {', '.join(cols)} FROM ({S.records_sql()})"


STACKED_RECORDS_SQL = _stacked_sql()


# ---------------------------------------------------------------- wide table

def wide_products(spark: SparkSession, root: str, split_rows: int = A.DEFAULT_SPLIT_ROWS) -> DataFrame:
    """The wide product table: full outer join of the six record types by key."""
    return A.wide_table(_lines(spark, root), split_rows=split_rows)


WIDE_PRODUCTS_SQL = S.wide_join(S.records_sql())


def export_wide_table(wide: DataFrame, out_dir: str) -> DataFrame:
    """Write the wide table as JSON Lines (explicit nulls) and as Parquet (replacing
    earlier output); return the table as stored."""
    write_parquet(wide, f"{out_dir}/parquet")
    stored = wide.sparkSession.read.parquet(f"{out_dir}/parquet")
    write_json_lines(stored, f"{out_dir}/json")
    return stored


def feed_export(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Whole feed -> wide table -> JSON Lines + Parquet; returns the exported rows."""
    out_dir = out_dir or fresh_path(spark, "feed_export")
    return export_wide_table(wide_products(spark, root), out_dir)


FEED_EXPORT_SQL = WIDE_PRODUCTS_SQL


def a1_anchored_products(spark: SparkSession, root: str) -> DataFrame:
    """Wide table anchored on A1 basic drug records; keys without one vanish."""
    return A.wide_table(_lines(spark, root), anchor="A1")


A1_ANCHORED_PRODUCTS_SQL = S.wide_join(S.records_sql(), anchor="A1")


def numbered_wide_table(spark: SparkSession, root: str) -> DataFrame:
    """The whole-feed wide table with a dense id 0..n-1 in key-then-columns order."""
    wide = wide_products(spark, root)
    return dense_ids(wide, [F.col(c).asc_nulls_last() for c in WIDE])


NUMBERED_WIDE_TABLE_SQL = (
    f"SELECT *, (row_number() OVER (ORDER BY {', '.join(c + ' ASC NULLS LAST' for c in WIDE)}) - 1) AS id "
    f"FROM ({WIDE_PRODUCTS_SQL})")


# ---------------------------------------------------------------- key profiles

def key_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Per key: records of each type and the rows the outer join yields (hot-key radar)."""
    counts = A.type_counts(R.record_lines(_lines(spark, root)), ["NDC"])
    return counts.select("NDC", *[r.tag for r in M25.records], A.outer_rows().cast("bigint").alias("outer_rows"))


KEY_FANOUT_SQL = (
    "SELECT NDC, " + ", ".join(f"count(*) FILTER (WHERE code = '{c}') AS {c.lower()}" for c in S.TYPE_FIELDS)
    + ", " + " * ".join(f"greatest(count(*) FILTER (WHERE code = '{c}'), 1)" for c in S.TYPE_FIELDS)
    + f" AS outer_rows FROM ({S.records_sql()}) GROUP BY NDC")


def orphan_keys_without_basic_record(spark: SparkSession, root: str) -> DataFrame:
    """Keys with records but no A1 record: the A1-anchored export loses them."""
    recs = R.record_lines(_lines(spark, root))
    agg = recs.groupBy("NDC").agg(F.count(F.lit(1)).alias("records"),
                                  F.array_sort(F.collect_set("code")).alias("codes"),
                                  F.count_if(F.col("code") == "A1").alias("_a1"))
    return agg.where(F.col("_a1") == 0).select("NDC", F.col("records").cast("bigint"), "codes")


ORPHAN_KEYS_WITHOUT_BASIC_RECORD_SQL = (
    f"SELECT NDC, count(*) AS records, list_sort(list_distinct(list(code))) AS codes FROM ({S.records_sql()}) "
    "GROUP BY NDC HAVING count(*) FILTER (WHERE code = 'A1') = 0")


def feed_quality_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Per listed file: lines, CRLF lines, blank lines, records, dropped lines,
    distinct keys and bad prices (zeros for files without lines)."""
    t = R.tagged_lines(_lines(spark, root), keep=("line",))
    is_rec = F.col("code").isin(M25.codes)
    price_slice = T.cut(F.col("value"), 27, 40)
    per_file = t.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(F.col("line").endswith("\r")).alias("crlf_lines"),
        F.count_if(T.is_blank("value")).alias("blank_lines"),
        F.count_if(is_rec).alias("record_lines"),
        F.count_distinct(F.when(is_rec, F.col("NDC"))).alias("distinct_keys"),
        F.count_if(F.col("code").isin("Q01", "R01") & T.bad_price(price_slice)).alias("bad_price_lines"),
    )
    files = feed_files(spark, root).select("file_path")
    def z(c: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)

    out = files.join(per_file, "file_path", "left")
    return out.select("file_path", z("total_lines"), z("crlf_lines"), z("blank_lines"), z("record_lines"),
                      (F.coalesce(F.col("total_lines"), F.lit(0)) - F.coalesce(F.col("record_lines"), F.lit(0)))
                      .cast("bigint").alias("dropped_lines"),
                      z("distinct_keys"), z("bad_price_lines"))


FEED_QUALITY_BY_FILE_SQL = f"""
WITH t AS ({S.tagged_lines()}),
raw AS (SELECT file_path, line_no, line FROM feed_lines),
j AS (SELECT t.*, raw.line FROM t JOIN raw USING (file_path, line_no)),
agg AS (
  SELECT file_path, count(*) AS total_lines,
         count(*) FILTER (WHERE ends_with(line, chr(13))) AS crlf_lines,
         count(*) FILTER (WHERE {S.strip('value')} = '') AS blank_lines,
         count(*) FILTER (WHERE code IN {S.CODES}) AS record_lines,
         count(DISTINCT CASE WHEN code IN {S.CODES} THEN NDC END) AS distinct_keys,
         count(*) FILTER (WHERE code IN ('Q01','R01')
                          AND NOT regexp_full_match({S.text('value', 27, 40)}, '[0-9]+')) AS bad_price_lines
  FROM j GROUP BY file_path)
SELECT f.file_path, coalesce(total_lines, 0) AS total_lines, coalesce(crlf_lines, 0) AS crlf_lines,
       coalesce(blank_lines, 0) AS blank_lines, coalesce(record_lines, 0) AS record_lines,
       coalesce(total_lines, 0) - coalesce(record_lines, 0) AS dropped_lines,
       coalesce(distinct_keys, 0) AS distinct_keys, coalesce(bad_price_lines, 0) AS bad_price_lines
FROM feed_files f LEFT JOIN agg USING (file_path)
"""


def duplicate_feed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines repeated within one file (exact comparison), with copies and first position."""
    v = R.with_value(_lines(spark, root)).where(~T.is_blank("value"))
    agg = v.groupBy("file_path", "value").agg(F.count(F.lit(1)).alias("copies"),
                                              F.min("line_no").alias("first_line_no"))
    return agg.where(F.col("copies") > 1).select("file_path", "value", F.col("copies").cast("bigint"),
                                                 F.col("first_line_no").cast("int"))


DUPLICATE_FEED_LINES_SQL = f"""
SELECT file_path, value, count(*) AS copies, min(line_no) AS first_line_no
FROM (SELECT file_path, line_no, {S.value()} AS value FROM feed_lines)
WHERE {S.strip('value')} <> '' GROUP BY file_path, value HAVING count(*) > 1
"""


def hot_key_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per file with records: records, distinct keys, the key holding the most records
    (ties to the smaller key), its record count and its share of the file's records.
    A large share marks a file whose assembly relies on hot-key splitting."""
    recs = R.record_lines(_lines(spark, root))
    per_key = recs.groupBy("file_path", "NDC").agg(F.count(F.lit(1)).alias("n"))
    per_file = per_key.groupBy("file_path").agg(
        F.sum("n").cast("bigint").alias("records"), F.count(F.lit(1)).cast("bigint").alias("keys"),
        F.min_by("NDC", F.struct((-F.col("n")).alias("m"), F.col("NDC").alias("k"))).alias("top_key"),
        F.max("n").cast("bigint").alias("top_key_records"))
    return per_file.select("file_path", "records", "keys", "top_key", "top_key_records",
                           (F.col("top_key_records") / F.col("records")).alias("top_key_share"))


HOT_KEY_PROFILE_SQL = f"""
SELECT file_path, sum(n) AS records, count(*) AS keys, first(NDC ORDER BY n DESC, NDC) AS top_key,
       max(n) AS top_key_records, max(n) / sum(n) AS top_key_share
FROM (SELECT file_path, NDC, count(*) AS n FROM ({S.records_sql()}) GROUP BY file_path, NDC)
GROUP BY file_path
"""


def approx_distinct_keys_per_file(spark: SparkSession, root: str) -> DataFrame:
    """Per file: exact record count and an estimate of distinct keys, near exact for few keys."""
    recs = R.record_lines(_lines(spark, root))
    return recs.groupBy("file_path").agg(
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.hll_sketch_estimate(F.hll_sketch_agg("NDC", 14)).cast("bigint").alias("approx_keys"))


def gpi_group_summary(spark: SparkSession, root: str) -> DataFrame:
    """G1 records by the two-character group prefix of the class code."""
    g = R.parse_type(_lines(spark, root), "G1")
    return g.groupBy(F.substring("GPICode", 1, 2).alias("gpi_group")).agg(
        F.count_distinct("NDC").cast("bigint").alias("products"),
        F.count_distinct("GPIGenericName").cast("bigint").alias("generic_names"),
        F.count(F.lit(1)).cast("bigint").alias("records"))


GPI_GROUP_SUMMARY_SQL = f"""
SELECT substring(GPICode, 1, 2) AS gpi_group, count(DISTINCT NDC) AS products,
       count(DISTINCT GPIGenericName) AS generic_names, count(*) AS records
FROM ({GENERIC_PRODUCT_RECORDS_SQL}) GROUP BY 1
"""


def route_maintenance_summary(spark: SparkSession, root: str) -> DataFrame:
    """Products per route of administration, and how many are maintenance drugs."""
    a = R.parse_type(_lines(spark, root), "A1")
    per_key = a.groupBy(F.col("RouteOfAdmin").alias("route"), "NDC").agg(
        F.max("IsMaintenanceDrug").alias("m"))
    return per_key.groupBy("route").agg(F.count(F.lit(1)).cast("bigint").alias("products"),
                                        F.count_if(F.col("m") == 1).cast("bigint").alias("maintenance"))


ROUTE_MAINTENANCE_SUMMARY_SQL = f"""
SELECT route, count(*) AS products, count(*) FILTER (WHERE m = 1) AS maintenance
FROM (SELECT RouteOfAdmin AS route, NDC, max(IsMaintenanceDrug) AS m FROM ({BASIC_DRUG_RECORDS_SQL}) GROUP BY 1, 2)
GROUP BY route
"""


def lookalike_drug_names(spark: SparkSession, root: str, max_distance: int = 2) -> DataFrame:
    """Pairs of ingredient names so alike in spelling that one could be read as the other, with their product counts."""
    recs = R.record_lines(feed_lines(spark, root)).where(F.col("code") == "P01")
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    named = recs.select("NDC", F.translate(T.strip(T.cut(F.col("value"), 50, 90)), upper, lower).alias("name")).where("name <> ''")
    products = materialize(named.groupBy("name").agg(F.count_distinct("NDC").cast("bigint").alias("products")))
    pairs = similar_pairs(products, "name", max_distance)
    for side in "ab":
        pairs = pairs.join(products.select(F.col("name").alias(f"name_{side}"), F.col("products").alias(f"products_{side}")), f"name_{side}")
    return pairs.select("name_a", "name_b", "distance", "products_a", "products_b")
