"""Landing listing, newest-file snapshots, CSV snapshot parsing and the keyed string table.

Flow: list the landing prefix -> pick the newest non-empty file -> wide table of
that file only -> load date and dense id -> CSV snapshot in a folder stamped with
the run time -> one SQL table over all snapshots -> keyed string table (one item
per key, last row wins).
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedspark.functions import sql as S
from feedspark.functions import time as TM
from feedspark.layout import M25, SNAPSHOT_COLUMNS
from feedspark.operators import assemble as A
from feedspark.operators import csv_lines as C
from feedspark.operators.numbering import dense_ids
from feedspark.session import fresh_path, materialize
from feedspark.sinks.files import CSV_OPTIONS, write_csv, write_parquet
from feedspark.sources.tables import feed_files, feed_lines, table
from feedspark.sources.text import read_text_lines

LANDING_PREFIX = "landing/m25/"
# Default run time of the snapshot jobs (UTC); a parameter of every job that stamps output.
DEFAULT_RUN_TS = dt.datetime(2022, 12, 3, 1, 4, 5, tzinfo=dt.timezone.utc)
SNAPSHOT_TABLE = "m25_snapshots"
WIDE = M25.wide_names()
PRICE_COLUMNS = ["WACUnitPrice", "AWPUnitPrice"]


# ---------------------------------------------------------------- listing

def landing_listing(files: DataFrame, prefix: str = LANDING_PREFIX) -> DataFrame:
    return files.where(F.col("file_path").startswith(prefix)).select("file_path", "modified_at", "size_bytes")


def landing_file_listing(spark: SparkSession, root: str, prefix: str = LANDING_PREFIX) -> DataFrame:
    """Every stored object under ``prefix`` (case-sensitive), empty files included."""
    return landing_listing(feed_files(spark, root), prefix)


LANDING_FILE_LISTING_SQL = (f"SELECT file_path, modified_at, size_bytes FROM feed_files "
                            f"WHERE starts_with(file_path, '{LANDING_PREFIX}')")


def list_objects(spark: SparkSession, path: str) -> DataFrame:
    """List a real folder tree: ``file_path, modified_at, size_bytes`` (content is not read)."""
    df = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
          .select(F.col("path").alias("file_path"), F.col("modificationTime").alias("modified_at"),
                  F.col("length").alias("size_bytes")))
    return df


def newest(listing: DataFrame) -> DataFrame:
    """The non-empty file with the greatest modification time; ties go to the smallest path."""
    ok = listing.where(F.col("size_bytes") > 0)
    order = F.struct(-F.unix_micros("modified_at"), F.col("file_path"))
    pick = ok.agg(F.min_by(F.struct("file_path", "modified_at"), order).alias("p"))
    return pick.where(F.col("p").isNotNull()).select("p.file_path", "p.modified_at")


def latest_feed_file(spark: SparkSession, root: str, prefix: str = LANDING_PREFIX) -> DataFrame:
    """The most recently modified non-empty feed file under the landing prefix."""
    return newest(landing_file_listing(spark, root, prefix))


LATEST_FEED_FILE_SQL = f"""
SELECT file_path, modified_at FROM feed_files
WHERE starts_with(file_path, '{LANDING_PREFIX}') AND size_bytes > 0
ORDER BY modified_at DESC, file_path ASC LIMIT 1
"""


def file_run_stamps(spark: SparkSession, root: str) -> DataFrame:
    """Each file's modification time as UTC load date, UTC clock time and UTC-8 stamp."""
    ts = F.col("modified_at")
    return feed_files(spark, root).select("file_path", TM.load_date(ts).alias("load_date"),
                                          TM.clock_time(ts).alias("load_time"), TM.run_stamp(ts).alias("stamp"))


FILE_RUN_STAMPS_SQL = """
SELECT file_path, strftime(modified_at AT TIME ZONE 'UTC', '%Y-%m-%d') AS load_date,
       strftime(modified_at AT TIME ZONE 'UTC', '%H:%M:%S') AS load_time,
       strftime((modified_at AT TIME ZONE 'UTC') - INTERVAL 8 HOUR, '%m-%d-%Y %H-%M-%S %p') AS stamp
FROM feed_files
"""


# ---------------------------------------------------------------- snapshot export

def pick_latest_path(listing: DataFrame) -> str:
    """Resolve the newest qualifying file on the driver (one path), failing clearly."""
    row = newest(listing).first()
    if row is None:
        raise ValueError("no non-empty feed file under the landing prefix; nothing to snapshot")
    return row["file_path"]


def numbered_snapshot(lines: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Wide table of ``lines`` with ``datetime`` (UTC load date of run_ts) and dense ``id``."""
    wide = A.wide_table(lines).withColumn("datetime", TM.load_date(TM.ts_literal(run_ts)))
    order = [F.col(c).asc_nulls_last() for c in WIDE]
    return dense_ids(wide, order).select(*SNAPSHOT_COLUMNS)


def plain_number(c: str) -> F.Column:
    """CSV text of a double without exponent: 1.0E-5 -> 0.00001, 12.5 -> 12.5."""
    col = F.col(c)
    txt = col.cast("string")
    dec = F.regexp_replace(F.regexp_replace(col.cast("decimal(38,18)").cast("string"), "0+$", ""), r"\.$", ".0")
    return F.when(txt.contains("E"), dec).otherwise(txt)


def as_csv_text(df: DataFrame, more: tuple[str, ...] = ()) -> DataFrame:
    """Every snapshot column as its CSV text; prices in plain decimal notation. ``more`` columns stay as they are."""
    return df.select(*more, *[(plain_number(c) if c in PRICE_COLUMNS else F.col(c).cast("string")).alias(c)
                       for c in SNAPSHOT_COLUMNS])


def snapshot_folder(out_root: str, run_ts: dt.datetime, feed_name: str = "m25") -> str:
    return f"{out_root.rstrip('/')}/{TM.stamp_text(run_ts)}-{feed_name}"


def register_snapshot(spark: SparkSession, folder: str, name: str = SNAPSHOT_TABLE, label: str | None = None) -> None:
    """Add the snapshot in ``folder`` to the SQL table ``name``, which keeps all earlier ones.

    Each snapshot is a partition, named by ``label`` (default: the folder's own name), so
    snapshots may lie anywhere; registering a label again points it to the new folder. An
    existing table that is not partitioned by snapshot is left alone and raises an error.
    """
    if not spark.catalog.tableExists(name):
        columns = ", ".join(f"`{c}` STRING" for c in SNAPSHOT_COLUMNS)
        spark.sql(f"""CREATE TABLE {name} ({columns}, snapshot STRING) USING csv
                      OPTIONS (header 'true', quote '"', escape '"', ignoreLeadingWhiteSpace 'false',
                               ignoreTrailingWhiteSpace 'false') PARTITIONED BY (snapshot)""")
    elif [c.name for c in spark.catalog.listColumns(name) if c.isPartition] != ["snapshot"]:
        raise ValueError(f"table {name} exists and is not a table of snapshots")
    part = f"PARTITION (snapshot = {_quoted(label or folder.rstrip('/').rsplit('/', 1)[-1])})"
    spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {part} LOCATION {_quoted(folder)}")
    spark.sql(f"ALTER TABLE {name} {part} SET LOCATION {_quoted(folder)}")
    spark.catalog.refreshTable(name)


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def export_snapshot(spark: SparkSession, lines: DataFrame, out_root: str, run_ts: dt.datetime, table_name: str) -> DataFrame:
    """The lines of one file -> numbered wide table -> stamped CSV folder -> registered table."""
    snap = numbered_snapshot(lines, run_ts)
    folder = snapshot_folder(out_root, run_ts)
    write_csv(as_csv_text(snap), folder)
    register_snapshot(spark, folder, table_name)
    return snap


def export_latest_snapshot(spark: SparkSession, listing: DataFrame, lines: DataFrame, out_root: str,
                           run_ts: dt.datetime = DEFAULT_RUN_TS, table_name: str = SNAPSHOT_TABLE) -> DataFrame:
    """The snapshot of the newest file in ``listing``, from its lines alone."""
    path = pick_latest_path(listing)
    return export_snapshot(spark, lines.where(F.col("file_path") == F.lit(path)), out_root, run_ts, table_name)


def export_landing_folder(spark: SparkSession, landing: str, out_root: str, table_name: str = SNAPSHOT_TABLE) -> DataFrame:
    """The snapshot of the newest raw text file under the folder ``landing``, stamped with its modification time.

    The folder is listed without reading any content, and only the newest file is read. Its lines may end in
    LF, CR LF or CR. Fails when there is no file with content.
    """
    row = newest(list_objects(spark, landing)).select("file_path", F.unix_micros("modified_at").alias("micros")).first()
    if row is None:
        raise ValueError(f"no non-empty file under {landing}; nothing to snapshot")
    run_ts = dt.datetime.fromtimestamp(0, dt.timezone.utc) + dt.timedelta(microseconds=row["micros"])
    return export_snapshot(spark, read_text_lines(spark, row["file_path"], any_line_end=True), out_root, run_ts, table_name)


def latest_snapshot_export(spark: SparkSession, root: str, run_ts: dt.datetime = DEFAULT_RUN_TS,
                           out_root: str | None = None) -> DataFrame:
    """Dated, numbered CSV snapshot of the newest landed feed file, registered as a table."""
    out_root = out_root or fresh_path(spark, "snapshots")
    return export_latest_snapshot(spark, landing_file_listing(spark, root), feed_lines(spark, root),
                                  out_root, run_ts)


_LATEST_PATH_SQL = (f"SELECT file_path FROM feed_files WHERE starts_with(file_path, '{LANDING_PREFIX}') "
                    "AND size_bytes > 0 ORDER BY modified_at DESC, file_path ASC LIMIT 1")


def _latest_snapshot_sql(run_ts: dt.datetime) -> str:
    wide = S.wide_join(S.records_sql(where=f" AND file_path = ({_LATEST_PATH_SQL})"))
    order = ", ".join(f"{c} ASC NULLS LAST" for c in WIDE)
    return (f"SELECT *, '{run_ts.astimezone(dt.timezone.utc):%Y-%m-%d}' AS datetime, "
            f"(row_number() OVER (ORDER BY {order}) - 1) AS id FROM ({wide})")


LATEST_SNAPSHOT_EXPORT_SQL = _latest_snapshot_sql(DEFAULT_RUN_TS)


DAILY_TABLE = "m25_daily_snapshots"


def daily_snapshot_backfill(spark: SparkSession, root: str, out_root: str | None = None, table_name: str = DAILY_TABLE) -> DataFrame:
    """The snapshot of every day on which feed files landed, each from the day's last file; all in one SQL table.

    One job builds all missing days: their records are joined within their file and numbered within their day. Each
    day's CSV lies in its own folder, stamped with the file's landing time, and is one partition of the table.
    Run again with the same ``out_root``, a day is rebuilt only if a later file of that day has landed since.
    """
    out_root = out_root or fresh_path(spark, "daily_snapshots")
    files = landing_file_listing(spark, root).where("size_bytes > 0").withColumn("datetime", TM.load_date(F.col("modified_at")))
    last = Window.partitionBy("datetime").orderBy(F.col("modified_at").desc(), F.col("file_path"))  # over the listing
    days = files.withColumn("_r", F.row_number().over(last)).where("_r = 1").select("datetime", "file_path", "modified_at")
    stored = f"{out_root}/days"
    schema = f"file_path string, {M25.wide_ddl()}, id bigint, datetime string"
    try:
        held = spark.read.schema(schema).parquet(stored).select("datetime", "file_path").distinct()
        days = days.join(held, ["datetime", "file_path"], "left_anti")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
    label = F.concat(TM.run_stamp(F.col("modified_at")), F.lit("-m25")).alias("snapshot")
    days = materialize(days.select("datetime", "file_path", label))
    wide = A.wide_table(feed_lines(spark, root).join(days.select("file_path"), "file_path", "left_semi"), by_file=True)
    rows = dense_ids(wide.join(days, "file_path"), [F.col(c).asc_nulls_last() for c in ["datetime", *WIDE]], "_n")
    first = rows.groupBy("datetime").agg(F.min("_n").alias("_first"))  # one row per day
    rows = rows.join(F.broadcast(first), "datetime").withColumn("id", F.col("_n") - F.col("_first"))
    dynamic = {"partitionOverwriteMode": "dynamic"}
    csv = as_csv_text(rows, ("snapshot",))
    csv.write.mode("overwrite").options(**CSV_OPTIONS, **dynamic).partitionBy("snapshot").csv(f"{out_root}/csv")
    written = rows.select("datetime", "snapshot").distinct()
    for day in written.orderBy("datetime").toLocalIterator():  # adds one partition per day to the catalog
        register_snapshot(spark, f"{out_root}/csv/snapshot={day['snapshot']}", table_name, day["datetime"])
    # Written last: a day counts as built once its rows are here.
    (rows.select("file_path", *WIDE, "id", "datetime").write.mode("overwrite").options(**dynamic)
     .partitionBy("datetime").parquet(stored))
    return spark.read.schema(schema).parquet(stored).select(*SNAPSHOT_COLUMNS)


def _daily_snapshots_sql() -> str:
    days = (f"SELECT strftime(modified_at AT TIME ZONE 'UTC', '%Y-%m-%d') AS datetime, arg_min(file_path, (-epoch_us(modified_at), file_path)) AS file_path "
            f"FROM feed_files WHERE starts_with(file_path, '{LANDING_PREFIX}') AND size_bytes > 0 GROUP BY 1")
    wide = S.wide_join(S.records_sql(), by_file=True)
    order = ", ".join(f"{c} ASC NULLS LAST" for c in WIDE)
    return (f"SELECT {', '.join(WIDE)}, datetime, row_number() OVER (PARTITION BY datetime ORDER BY {order}) - 1 AS id "
            f"FROM ({wide}) JOIN ({days}) USING (file_path)")


DAILY_SNAPSHOT_BACKFILL_SQL = _daily_snapshots_sql()


# ---------------------------------------------------------------- CSV snapshots as lines

def export_lines(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "export_lines")


def export_csv_fields(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot lines read positionally into the 14 named string fields (both shapes)."""
    return C.parse_csv_lines(export_lines(spark, root), check_width=False)


def snapshot_rows(lines: DataFrame) -> DataFrame:
    """Snapshot data lines whose field count matches their header."""
    return C.parse_csv_lines(lines, check_width=True)


def registered_snapshot_table(spark: SparkSession, root: str, name: str = "snapshot_rows") -> DataFrame:
    """All CSV snapshots, whatever their folder or field shape, as one SQL view."""
    snapshot_rows(export_lines(spark, root)).createOrReplaceTempView(name)
    return spark.table(name)


def keyed_items(rows: DataFrame, key: str = "NDC", order: list[str] | None = None) -> DataFrame:
    """One all-string item per key; rows apply in ``order`` (default file_path, line_no), last wins."""
    return C.last_row_per_key(rows, key, order or ["file_path", "line_no"], SNAPSHOT_COLUMNS)


def snapshot_keyed_load(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """CSV snapshots -> keyed string table written as Parquet, one item per NDC."""
    out_dir = out_dir or fresh_path(spark, "keyed_table")
    write_parquet(keyed_items(snapshot_rows(export_lines(spark, root))), out_dir)
    return spark.read.parquet(out_dir)


def typed_item_export(spark: SparkSession, root: str) -> DataFrame:
    """Every loaded item as type-tagged JSON, each field ``{"S": value}``."""
    return C.typed_items(keyed_items(snapshot_rows(export_lines(spark, root))), "NDC", SNAPSHOT_COLUMNS)


def feed_to_keyed_catalog(spark: SparkSession, root: str, run_ts: dt.datetime = DEFAULT_RUN_TS,
                          out_root: str | None = None) -> DataFrame:
    """Newest feed file -> stamped CSV snapshot -> registered table -> keyed string table."""
    out_root = out_root or fresh_path(spark, "catalog")
    export_latest_snapshot(spark, landing_file_listing(spark, root), feed_lines(spark, root),
                           f"{out_root}/snapshots", run_ts)
    folder = snapshot_folder(f"{out_root}/snapshots", run_ts)
    rows = snapshot_rows(read_text_lines(spark, folder)).withColumn("_id", F.col("id").cast("bigint"))
    items = keyed_items(rows, order=["_id"])
    write_parquet(items, f"{out_root}/keyed")
    return spark.read.parquet(f"{out_root}/keyed")
