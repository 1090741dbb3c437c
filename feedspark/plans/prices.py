"""Price reports over the Q01 (WAC) and R01 (AWP) records of the whole feed.

Per-key work is done by partial aggregation first (max of a (date, price)
struct), so a key with a very long price history never lands whole in one task.
Windows run over one row per key and calendar date or month, which bounds each
window partition by the number of dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedspark.functions import sql as S
from feedspark.functions import text as T
from feedspark.operators import records as R
from feedspark.operators.ranks import lower_median
from feedspark.plans.snapshots import export_lines, snapshot_rows
from feedspark.session import fresh_path, materialize
from feedspark.sinks.files import write_parquet
from feedspark.sources.tables import feed_lines, table
from feedspark.sources.text import object_lines


def valid_prices(lines: DataFrame, by_file: bool = False) -> DataFrame:
    """Q01/R01 records with an all-digit price and a real yyyyMMdd date; ``by_file`` keeps their file."""
    recs = R.record_lines(lines).where(F.col("code").isin("Q01", "R01"))
    p = recs.select(*(["file_path"] if by_file else []), "NDC", "code", T.implied_decimal(T.cut(F.col("value"), 27, 40)).alias("price"),
                    T.cut(F.col("value"), 40, 48).alias("date"))
    return p.where(F.col("price").isNotNull() & T.yyyymmdd_valid("date"))


def _current(lines: DataFrame) -> DataFrame:
    p = valid_prices(lines)

    def latest(code: str):
        return F.max(F.when(F.col("code") == code, F.struct("date", "price")))

    agg = p.groupBy("NDC").agg(latest("Q01").alias("w"), latest("R01").alias("a"))
    return agg.select("NDC", F.col("w.price").alias("wac_price"), F.col("w.date").alias("wac_date"),
                      F.col("a.price").alias("awp_price"), F.col("a.date").alias("awp_date"))


def current_prices(spark: SparkSession, root: str) -> DataFrame:
    """Per key, the WAC and AWP price with the latest valid date (highest price on ties)."""
    return _current(feed_lines(spark, root))


_VALID_SQL = f"""
SELECT NDC, code, {S.price('value', 27, 40)} AS price, {S.cut('value', 40, 48)} AS date
FROM ({S.records_sql(where=" AND code IN ('Q01','R01')")})
"""
_VALID_FILTERED_SQL = (f"SELECT * FROM ({_VALID_SQL}) WHERE price IS NOT NULL AND regexp_full_match(date, '[0-9]{{8}}') "
                       "AND strftime(try_strptime(date, '%Y%m%d'), '%Y%m%d') = date")

CURRENT_PRICES_SQL = f"""
WITH v AS ({_VALID_FILTERED_SQL}),
w AS (SELECT NDC, arg_max(price, (date, price)) AS wac_price, max(date) AS wac_date FROM v WHERE code = 'Q01' GROUP BY NDC),
a AS (SELECT NDC, arg_max(price, (date, price)) AS awp_price, max(date) AS awp_date FROM v WHERE code = 'R01' GROUP BY NDC)
SELECT NDC, wac_price, wac_date, awp_price, awp_date FROM w FULL OUTER JOIN a USING (NDC)
"""


def wac_price_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every change of a key's WAC price between consecutive effective dates."""
    p = valid_prices(feed_lines(spark, root)).where(F.col("code") == "Q01")
    daily = p.groupBy("NDC", "date").agg(F.max("price").alias("price"))
    w = Window.partitionBy("NDC").orderBy("date")
    seq = daily.select("NDC", F.col("date").alias("eff_date"), "price",
                       F.lag("date").over(w).alias("prev_date"), F.lag("price").over(w).alias("prev_price"))
    pct = F.when(F.col("prev_price") != 0,
                 F.lit(100.0) * (F.col("price") - F.col("prev_price")) / F.col("prev_price"))
    return (seq.where(F.col("prev_date").isNotNull() & (F.col("price") != F.col("prev_price")))
            .select("NDC", "eff_date", "prev_date", "price", "prev_price", pct.alias("pct_change")))


WAC_PRICE_CHANGES_SQL = f"""
WITH d AS (SELECT NDC, date, max(price) AS price FROM ({_VALID_FILTERED_SQL}) WHERE code = 'Q01' GROUP BY NDC, date),
s AS (SELECT NDC, date AS eff_date, price, lag(date) OVER (PARTITION BY NDC ORDER BY date) AS prev_date,
             lag(price) OVER (PARTITION BY NDC ORDER BY date) AS prev_price FROM d)
SELECT NDC, eff_date, prev_date, price, prev_price,
       CASE WHEN prev_price <> 0 THEN 100.0 * (price - prev_price) / prev_price END AS pct_change
FROM s WHERE prev_date IS NOT NULL AND price <> prev_price
"""


def awp_wac_spread(spark: SparkSession, root: str) -> DataFrame:
    """How far each key's current AWP sits above its current WAC."""
    c = _current(feed_lines(spark, root))
    c = c.where(F.col("wac_price").isNotNull() & F.col("awp_price").isNotNull() & (F.col("wac_price") > 0))
    return c.select("NDC", "wac_price", "awp_price",
                    (F.col("awp_price") / F.col("wac_price") - F.lit(1.0)).alias("spread"))


AWP_WAC_SPREAD_SQL = f"""
SELECT NDC, wac_price, awp_price, awp_price / wac_price - 1 AS spread FROM ({CURRENT_PRICES_SQL})
WHERE wac_price IS NOT NULL AND awp_price IS NOT NULL AND wac_price > 0
"""

QUANTILE_ACCURACY = 10_000


def wac_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact count and approximate median, p90 and p99 of every parsable WAC price.

    ``percentile_approx`` keeps a mergeable quantile summary per partition, so the
    estimate is computed in one pass with rank error at most n / 10000.
    """
    q = R.parse_type(feed_lines(spark, root), "Q01").where(F.col("WACUnitPrice").isNotNull())
    pct = F.percentile_approx("WACUnitPrice", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = q.agg(F.count(F.lit(1)).cast("bigint").alias("n"), pct.alias("p"))
    return agg.select("n", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p90"), F.col("p")[2].alias("p99"))


def quarantine_split(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Q01/R01 records split into (quarantined, clean) by their price field.

    A price slice that is blank after stripping, or holds anything but ASCII
    digits, is quarantined with its reason; all-zero prices are clean.
    """
    recs = R.record_lines(lines).where(F.col("code").isin("Q01", "R01"))
    raw = T.cut(F.col("value"), 27, 40)
    s = T.strip(raw)
    reason = F.when(s == F.lit(""), F.lit("blank")).when(~T.all_digits(s), F.lit("not_numeric"))
    tagged = recs.select("file_path", "line_no", "NDC", "code", raw.alias("price_text"), reason.alias("reason"), "value")
    bad = tagged.where(F.col("reason").isNotNull()).drop("value")
    good = tagged.where(F.col("reason").isNull()).drop("reason", "price_text")
    return bad, good


def price_line_quarantine(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Price records with a blank or non-numeric price, written apart from the clean records."""
    out_dir = out_dir or fresh_path(spark, "price_quarantine")
    bad, good = quarantine_split(feed_lines(spark, root))
    write_parquet(bad, f"{out_dir}/quarantine")
    write_parquet(R.stacked(good.select("file_path", "line_no", F.col("value").alias("line"))), f"{out_dir}/records")
    return spark.read.parquet(f"{out_dir}/quarantine")


PRICE_LINE_QUARANTINE_SQL = f"""
SELECT file_path, line_no, NDC, code, {S.cut('value', 27, 40)} AS price_text,
       CASE WHEN {S.text('value', 27, 40)} = '' THEN 'blank' ELSE 'not_numeric' END AS reason
FROM ({S.records_sql(where=" AND code IN ('Q01','R01')")})
WHERE NOT regexp_full_match({S.text('value', 27, 40)}, '[0-9]+')
"""


PRICE_DIGITS = 13  # width of a price field, in units of its fifth decimal place


def price_outliers(spark: SparkSession, root: str, factor: int = 10) -> DataFrame:
    """WAC price records over ``factor`` times above or below their product's median price.

    Such prices are mostly filler values (all zeros or nines) and shifted decimals. The median is
    taken of the product's prices above 0, repeated records counted. Prices are compared as whole numbers.
    """
    recs = R.record_lines(feed_lines(spark, root)).where(F.col("code") == "Q01")
    text = T.strip(T.cut(F.col("value"), 27, 27 + PRICE_DIGITS))
    recs = recs.select("file_path", "line_no", "NDC", F.when(T.all_digits(text), text.try_cast("bigint")).alias("units"))
    recs = recs.where(F.col("units").isNotNull())
    median = lower_median(recs.where("units > 0"), "NDC", "units", PRICE_DIGITS, "median")
    far = (F.col("units") > F.col("median") * factor) | (F.col("units") * factor < F.col("median"))
    price = lambda c: (F.col(c).cast("double") / F.lit(100_000.0))
    return recs.join(median, "NDC").where(far).select("file_path", "line_no", "NDC", price("units").alias("price"),
                                                      price("median").alias("median_price"))


PRICE_OUTLIERS_SQL = f"""
WITH q AS (SELECT file_path, line_no, NDC, CAST({S.text('value', 27, 40)} AS BIGINT) AS units
           FROM ({S.records_sql(where=" AND code = 'Q01'")}) WHERE regexp_full_match({S.text('value', 27, 40)}, '[0-9]+')),
r AS (SELECT NDC, units, row_number() OVER (PARTITION BY NDC ORDER BY units) AS k, count(*) OVER (PARTITION BY NDC) AS n
      FROM q WHERE units > 0),
m AS (SELECT NDC, units AS median FROM r WHERE k = (n + 1) // 2)
SELECT file_path, line_no, NDC, units / 100000 AS price, median / 100000 AS median_price
FROM q JOIN m USING (NDC) WHERE units > 10 * median OR units * 10 < median
"""


def monthly_price_index(spark: SparkSession, root: str) -> DataFrame:
    """The general level of WAC prices by month, as a chained index that starts at 100.

    A month's change is the geometric mean over all products that already had a price. Products whose
    price stays the same add nothing to its logarithm, so only months in which a product gets a
    price are looked at, never each product in each month.
    """
    valid = valid_prices(feed_lines(spark, root)).where((F.col("code") == "Q01") & (F.col("price") > 0))
    monthly = valid.groupBy("NDC", F.substring("date", 1, 6).alias("month")).agg(F.max(F.struct("date", "price")).alias("p"))
    before = F.lag("p.price").over(Window.partitionBy("NDC").orderBy("month"))  # at most one row per month
    steps = monthly.select("month", F.col("p.price").alias("price"), before.alias("before"))
    months = steps.groupBy("month").agg(F.count_if(F.col("before").isNull()).alias("new"),
                                        F.count_if(F.col("before") != F.col("price")).alias("changed"),
                                        F.sum(F.log(F.col("price") / F.col("before"))).alias("logs"))
    # From here on there is one row per month.
    upto = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    months = months.withColumn("products", F.sum("new").over(upto))
    held = F.col("products") - F.col("new")
    months = months.withColumn("step", F.when(held > 0, F.coalesce("logs", F.lit(0.0)) / held))
    return months.select("month", "products", "changed", F.exp("step").alias("change"),
                         (100 * F.exp(F.coalesce(F.sum("step").over(upto), F.lit(0.0)))).alias("price_index"))


MONTHLY_PRICE_INDEX_SQL = f"""
WITH v AS (SELECT NDC, date[1:6] AS month, arg_max(price, (date, price)) AS price
           FROM ({_VALID_FILTERED_SQL}) WHERE code = 'Q01' AND price > 0 GROUP BY ALL),
m AS (SELECT month, lag(month) OVER (ORDER BY month) AS previous FROM (SELECT DISTINCT month FROM v)),
held AS (SELECT m.month, m.previous, v.NDC, arg_max(v.price, v.month) AS price FROM m JOIN v ON v.month <= m.month GROUP BY ALL),
steps AS (SELECT a.month, count(*) AS products, count(*) FILTER (WHERE a.price <> b.price) AS changed, avg(ln(a.price / b.price)) AS step
          FROM held a LEFT JOIN held b ON b.NDC = a.NDC AND b.month = a.previous GROUP BY a.month)
SELECT month, products, changed, exp(step) AS change, 100 * exp(coalesce(sum(step) OVER (ORDER BY month), 0)) AS price_index FROM steps
"""


def cheapest_equivalents(spark: SparkSession, root: str) -> DataFrame:
    """Each product beside the cheapest one of its generic class, by current WAC price.

    Reads the feed of whole text objects. A class is first reduced to its cheapest product and its
    size, so a class that holds many of the products is never gathered.
    """
    lines = materialize(object_lines(table(spark, root, "feed_objects")))
    priced = _current(lines).where("wac_price > 0").select("NDC", F.col("wac_price").alias("price"))
    classes = R.parse_type(lines, "G1").where("GPICode <> ''").select("GPICode", "NDC").distinct()
    members = materialize(classes.join(priced, "NDC"))
    best = members.groupBy("GPICode").agg(F.count(F.lit(1)).cast("bigint").alias("products"), F.min(F.struct("price", "NDC")).alias("b"))
    best = best.select("GPICode", "products", F.col("b.NDC").alias("cheapest_ndc"), F.col("b.price").alias("cheapest_price"))
    return members.join(best, "GPICode").select("GPICode", "NDC", "price", "products", "cheapest_ndc", "cheapest_price",
                                                (F.col("price") / F.col("cheapest_price")).alias("ratio"))


_OBJECT_RECORDS_SQL = S.records_sql(source=f"({S.object_lines()})")

CHEAPEST_EQUIVALENTS_SQL = f"""
WITH r AS ({_OBJECT_RECORDS_SQL}),
p AS (SELECT NDC, {S.price('value', 27, 40)} AS price, {S.cut('value', 40, 48)} AS date FROM r WHERE code = 'Q01'),
w AS (SELECT NDC, arg_max(price, (date, price)) AS price FROM p WHERE price IS NOT NULL AND regexp_full_match(date, '[0-9]{{8}}')
      AND strftime(try_strptime(date, '%Y%m%d'), '%Y%m%d') = date GROUP BY NDC),
g AS (SELECT DISTINCT NDC, {S.text('value', 16, 30)} AS GPICode FROM r WHERE code = 'G1'),
m AS (SELECT GPICode, NDC, price FROM g JOIN w USING (NDC) WHERE GPICode <> '' AND price > 0),
c AS (SELECT GPICode, count(*) AS products, arg_min(NDC, (price, NDC)) AS cheapest_ndc, min(price) AS cheapest_price FROM m GROUP BY GPICode)
SELECT GPICode, NDC, price, products, cheapest_ndc, cheapest_price, price / cheapest_price AS ratio FROM m JOIN c USING (GPICode)
"""


def price_in_force(prices: DataFrame, asked: DataFrame) -> DataFrame:
    """``prices(NDC, date, price)``, ``asked(NDC, date)`` -> NDC, date, feed_price, feed_date of every date asked for.

    The price in force is the one of the latest date up to then, and the highest of that date. Dates are yyyyMMdd texts.
    """
    days = prices.select("NDC", "date", "price").unionByName(asked.select("NDC", "date"), allowMissingColumns=True)
    days = days.groupBy("NDC", "date").agg(F.max("price").alias("price"))
    known = F.when(F.col("price").isNotNull(), F.struct("date", "price"))
    so_far = Window.partitionBy("NDC").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = days.withColumn("_last", F.last(known, ignorenulls=True).over(so_far))
    return found.select("NDC", "date", F.col("_last.price").alias("feed_price"), F.col("_last.date").alias("feed_date"))


def audit_snapshots(rows: DataFrame, lines: DataFrame) -> DataFrame:
    """Each snapshot row's WAC price beside the one that the feed had in force on the snapshot's date."""
    day = F.try_to_date("datetime", "yyyy-MM-dd")
    written = F.when(F.date_format(day, "yyyy-MM-dd") == F.col("datetime"), F.date_format(day, "yyyyMMdd"))
    exported = F.when(F.col("WACUnitPrice").rlike(r"^[0-9]+(\.[0-9]+)?\z"), F.col("WACUnitPrice").cast("double"))
    rows = rows.select("file_path", "line_no", "NDC", "datetime", exported.alias("exported_price"), written.alias("date"))
    prices = valid_prices(lines).where(F.col("code") == "Q01")
    found = price_in_force(prices, rows.where("date is not null and NDC is not null").select("NDC", "date"))
    return rows.join(found, ["NDC", "date"], "left").select(
        "file_path", "line_no", "NDC", "datetime", "exported_price", "feed_price", "feed_date",
        F.col("exported_price").eqNullSafe(F.col("feed_price")).alias("agrees"))


def snapshot_price_audit(spark: SparkSession, root: str) -> DataFrame:
    """Whether the WAC price on every line of the exported snapshots is the one that was in force that day."""
    return audit_snapshots(snapshot_rows(export_lines(spark, root)), feed_lines(spark, root))
