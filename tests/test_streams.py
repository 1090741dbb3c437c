"""Each stream, run over arriving files and restarted from its checkpoint midway,
ends with exactly the batch job's result."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from feedspark.layout import M25
from feedspark.operators import keyed as K
from feedspark.operators import records as R
from feedspark.plans import history as H
from feedspark.plans import products as P
from feedspark.plans import snapshots as SN
from feedspark.sources.tables import feed_files, feed_lines, table
from feedspark.streaming import alerts as AL
from feedspark.streaming import feeds as FS
from feedspark.streaming import requests as RS
from feedspark.streaming import versions as V
from tests.compare import same_rows, spark_rows


def arrive(df, folder, n):
    df.coalesce(1).write.parquet(os.path.join(folder, f"{n:05d}"))


def landing(spark, root):
    return feed_lines(spark, root).where(F.col("file_path").startswith(SN.LANDING_PREFIX))


def run_feed_in_two_waves(spark, root, tmp_out, job):
    src, out, ckpt = (f"{tmp_out}/{n}" for n in ("src", "out", "ckpt"))
    lines = feed_lines(spark, root)
    paths = sorted(r[0] for r in lines.select("file_path").distinct().collect())
    half = len(paths) // 2
    for i, p in enumerate(paths):
        arrive(lines.where(F.col("file_path") == p), src, i)
        if i + 1 in (half, len(paths)):
            job(spark, f"{src}/*", out, ckpt)
    job(spark, f"{src}/*", out, ckpt)  # a restart with nothing new changes nothing
    return out


def test_record_table_stream(spark, sf001, tmp_out):
    out = run_feed_in_two_waves(spark, sf001, tmp_out, FS.record_table_stream)
    expected = R.stacked(landing(spark, sf001))
    ok, msg = same_rows(spark_rows(spark.read.parquet(out).select(*expected.columns)), spark_rows(expected))
    assert ok, msg


def test_latest_snapshot_stream(spark, sf001, tmp_out):
    src, out, ckpt = (f"{tmp_out}/{n}" for n in ("src", "out", "ckpt"))
    files = feed_files(spark, sf001)
    rows = files.orderBy("modified_at", "file_path").collect()
    for i, r in enumerate(rows):
        arrive(files.where(F.col("file_path") == r["file_path"]), src, i)
        FS.latest_snapshot_stream(spark, f"{src}/*", feed_lines(spark, sf001), out, ckpt)
    expected = SN.latest_snapshot_export(spark, sf001, out_root=f"{tmp_out}/batch")
    ok, msg = same_rows(spark_rows(FS.latest_snapshot_rows(spark, out)), spark_rows(expected))
    assert ok, msg


def slices(spark, root, n=4):
    reqs = table(spark, root, "product_requests")
    lo, hi = reqs.agg(F.min(F.unix_micros("ingested_at")), F.max(F.unix_micros("ingested_at"))).first()
    width = max(1, (hi - lo) // n + 1)
    s = reqs.withColumn("_s", F.floor((F.unix_micros("ingested_at") - F.lit(lo)) / F.lit(width)))
    return [s.where(F.col("_s") == i).drop("_s") for i in range(n)]


def test_product_change_stream(spark, sf001, tmp_out):
    src, out, ckpt = (f"{tmp_out}/{n}" for n in ("src", "out", "ckpt"))
    items = P.items(spark, sf001)
    for i, part in enumerate(slices(spark, sf001)):
        arrive(part, src, i)
        if i in (1, 3):
            RS.product_change_stream(spark, items, f"{src}/*", out, ckpt)
    ok, msg = same_rows(spark_rows(RS.current_snapshot(spark, out)),
                        spark_rows(P.request_replay(spark, sf001, out_dir=f"{tmp_out}/batch")))
    assert ok, msg


def test_a_batch_rewrites_only_the_parts_of_its_keys(spark, tmp_out):
    """Made-up store of 40 items, and one late batch that patches a single one."""
    items = spark.createDataFrame([(f"p{i}", f'{{"productId":"p{i}","n":{i}}}') for i in range(40)], "productId string, item string")
    src, out, ckpt = (f"{tmp_out}/{n}" for n in ("src", "out", "ckpt"))
    patch = '{"productId":"p7","updateKey":"n","updateValue":"%s"}'
    for i, (seq, value) in enumerate([(20, "new"), (10, "late")]):
        arrive(spark.createDataFrame([(seq, None, None, "PATCH", "/product", None, patch % value)], RS.REQUEST_SCHEMA), src, i)
        RS.product_change_stream(spark, items, f"{src}/*", out, ckpt, parts=8)
    log = V.committed(spark, out)
    assert log.where("v = 0").count() > 1 and log.where("v = 1").count() == 1
    got = {r["productId"]: r["value"] for r in RS.current_snapshot(spark, out).where("attribute = 'n'").collect()}
    assert got == {f"p{i}": str(i) for i in range(40)} | {"p7": '"new"'}


def test_hourly_counts_stream(spark, sf001, tmp_out):
    src, out, ckpt = (f"{tmp_out}/{n}" for n in ("src", "out", "ckpt"))
    for i, part in enumerate(slices(spark, sf001)):
        arrive(part, src, i)
        if i in (1, 3):
            RS.request_hourly_counts_stream(spark, f"{src}/*", out, ckpt)
    reqs = table(spark, sf001, "product_requests")
    expected = reqs.groupBy(F.date_trunc("hour", "received_at").alias("window_start"),
                            K.route(F.col("httpMethod"), F.col("path")).alias("route")).agg(
        F.count(F.lit(1)).alias("requests"))
    ok, msg = same_rows(spark_rows(RS.latest_counts(spark, out)), spark_rows(expected))
    assert ok, msg


def test_catalog_upsert_stream_out_of_order(spark, sf001, tmp_out):
    from feedspark.plans import history as H
    src, out, ckpt = (f"{tmp_out}/{n}" for n in ("src", "out", "ckpt"))
    lines = feed_lines(spark, sf001)
    newest_first = [r[0] for r in H.landed_files(feed_files(spark, sf001))
                    .orderBy(F.col("modified_at").desc(), "file_path").collect()]
    others = [r[0] for r in lines.select("file_path").distinct().collect() if r[0] not in newest_first]
    arrivals = newest_first + others
    for i, p in enumerate(arrivals):
        arrive(lines.where(F.col("file_path") == p), src, i)
        if i == 0:
            FS.catalog_upsert_stream(spark, f"{src}/*", feed_files(spark, sf001), out, ckpt)
        elif i == len(arrivals) - 1:
            FS.catalog_upsert_stream(spark, f"{src}/*", lambda: feed_files(spark, sf001), out, ckpt)
    FS.catalog_upsert_stream(spark, f"{src}/*", feed_files(spark, sf001), out, ckpt)
    got = H.catalog_table(spark, out).read().select("file_path", *M25.wide_names())
    expected = H.catalog_upsert_merge(spark, sf001, out_dir=f"{tmp_out}/batch")
    ok, msg = same_rows(spark_rows(got), spark_rows(expected))
    assert ok, msg


def test_only_committed_versions_are_read(spark, tmp_out):
    from feedspark.streaming import versions as V
    root = f"{tmp_out}/v"
    assert V.last_committed(spark, root) is None
    for b in (0, 1, 2):
        spark.range(3).write.parquet(f"{root}/version={b}")
    V.commit(spark, root, 0)
    V.commit(spark, root, 1)
    # Version 2 is written but its batch never committed (a failed batch): it is not read.
    assert V.last_committed(spark, root) == 1
    assert V.last_committed(spark, root, before=1) == 0
    assert V.last_committed(spark, root, before=0) is None
    V.commit(spark, root, 1)  # a retried batch commits again under the same id
    V.commit(spark, root, 2)
    assert V.last_committed(spark, root) == 2


def made_up_feed(spark, files=5):
    """Lines and listing of small made-up landing files, each with a header line, two products and their prices."""
    name, lines = f"{SN.LANDING_PREFIX}2024-01-0%d/a.txt", []
    for i in range(files):
        keys = [f"{k:011d}" for k in (i, i + 1)]
        text = ["header", *(f"{k} A1 ".ljust(100) for k in keys), *(f"{k} Q01".ljust(27) + f"{100000 + i:013d}20240101" for k in keys)]
        lines += [(name % (i + 1), n, line) for n, line in enumerate(text, 1)]
    listing = spark.createDataFrame([(name % (i + 1), 100, f"e{i}") for i in range(files)], "file_path string, size_bytes bigint, etag string")
    listing = listing.withColumn("modified_at", F.to_timestamp(F.substring("file_path", len(SN.LANDING_PREFIX) + 1, 10)))
    return spark.createDataFrame(lines, FS.LINE_SCHEMA), listing.select("file_path", "modified_at", "size_bytes", "etag")


def batches(ckpt):
    return [n for n in os.listdir(f"{ckpt}/commits") if n.isdigit()]


@pytest.mark.parametrize("job", ["catalog_upsert", "text_feed_file", "latest_snapshot", "price_alert", "feed_file", "record_table"])
def test_a_backlog_of_files_is_one_batch(spark, tmp_out, job):
    lines, listing = made_up_feed(spark)
    src, out, ckpt = (f"{tmp_out}/{n}" for n in ("src", "out", "ckpt"))
    arriving = listing if job == "latest_snapshot" else lines
    for i, r in enumerate(listing.collect()):
        rows = arriving.where(F.col("file_path") == r["file_path"])
        if job == "text_feed_file":
            rows.coalesce(1).sortWithinPartitions("line_no").select("line").write.text(f"{src}/{i}")
        else:
            arrive(rows, src, i)
    if job == "latest_snapshot":
        FS.latest_snapshot_stream(spark, f"{src}/*", lines, out, ckpt)
        assert FS.latest_snapshot_rows(spark, out).count() == 2
    elif job in ("catalog_upsert", "price_alert"):
        run = FS.catalog_upsert_stream if job == "catalog_upsert" else AL.price_alert_stream
        run(spark, f"{src}/*", listing, out, ckpt)
        found = H.catalog_table(spark, out).read() if job == "catalog_upsert" else AL.price_alerts(AL.price_table(spark, out))
        assert found.count() == (6 if job == "catalog_upsert" else 4)
    else:
        getattr(FS, f"{job}_stream")(spark, f"{src}/*/*.txt" if job == "text_feed_file" else f"{src}/*", out, ckpt)
        assert spark.read.parquet(out).where("NDC IS NOT NULL").count() == (20 if job == "record_table" else 10)
    assert len(batches(ckpt)) == 1


def test_an_exported_file_is_not_scattered(spark, tmp_out):
    lines, _ = made_up_feed(spark)
    FS.export_file_products(lines.repartition(8), tmp_out)
    assert all(len([n for n in names if n.endswith(".parquet")]) <= 1 for _, _, names in os.walk(tmp_out))
    assert FS.read_partitioned_output(spark, tmp_out).count() == 10


def test_a_backlog_of_requests_is_one_batch(spark, tmp_out):
    """Made-up patches of one item; the last one by ``seq`` counts."""
    src, out, ckpt = (f"{tmp_out}/{n}" for n in ("src", "out", "ckpt"))
    items = spark.createDataFrame([("p", '{"productId":"p"}')], "productId string, item string")
    for i, seq in enumerate([2, 3, 1]):
        body = f'{{"productId":"p","updateKey":"n","updateValue":{seq}}}'
        arrive(spark.createDataFrame([(seq, None, None, "PATCH", "/product", None, body)], RS.REQUEST_SCHEMA), src, i)
    RS.product_change_stream(spark, items, f"{src}/*", out, ckpt)
    assert [tuple(r) for r in RS.current_snapshot(spark, out).collect()] == [("p", "n", "3")] and len(batches(ckpt)) == 1
