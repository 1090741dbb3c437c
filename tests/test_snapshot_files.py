"""CSV snapshot parsing against Python's csv module, and sink round trips."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import json
import os
from collections import Counter

import duckdb

from feedspark.plans import snapshots as SN
from feedspark.plans.feed import export_wide_table, wide_products


def python_rows(root):
    rows = duckdb.sql(f"SELECT file_path, line_no, line FROM '{root}/export_lines.parquet'").fetchall()
    hdr, fields, kept = {}, [], []
    for fp, ln, line in rows:
        if ln == 1:
            f = next(csv.reader([line.rstrip("\r")]))
            hdr[fp] = (len(f), 1 if f and f[0] == "" else 0)
    for fp, ln, line in rows:
        v = line[:-1] if line.endswith("\r") else line
        if ln == 1 or v == "":
            continue
        f = next(csv.reader([v]))
        width, off = hdr[fp]
        vals = tuple(f[i + off] if i + off < len(f) else None for i in range(14))
        fields.append((fp, ln) + vals)
        if len(f) == width:
            kept.append((fp, ln) + vals)
    return fields, kept


def test_positional_fields_and_keyed_load(spark, sf01, tmp_out):
    fields, kept = python_rows(sf01)
    assert Counter(map(tuple, SN.export_csv_fields(spark, sf01).collect())) == Counter(fields)
    assert Counter(map(tuple, SN.registered_snapshot_table(spark, sf01).collect())) == Counter(kept)
    last = {}
    for r in sorted(kept, key=lambda r: (r[0], r[1])):
        last[r[2]] = r[2:]
    got = SN.snapshot_keyed_load(spark, sf01, out_dir=f"{tmp_out}/k").collect()
    assert Counter(map(tuple, got)) == Counter(last.values())
    typed = {r["NDC"]: json.loads(r["item"]) for r in SN.typed_item_export(spark, sf01).collect()}
    assert typed == {k: {n: {"S": v} for n, v in zip(SN.SNAPSHOT_COLUMNS, vals)} for k, vals in last.items()}


def test_json_lines_keep_nulls(spark, sf01, tmp_out):
    out = export_wide_table(wide_products(spark, sf01), f"{tmp_out}/w")
    first = open(sorted(glob.glob(f"{tmp_out}/w/json/part-*.json"))[0], encoding="utf-8").readline()
    assert set(json.loads(first)) == set(out.columns)
    assert out.count() == wide_products(spark, sf01).count()


def test_raw_folder_with_any_line_ends(spark, tmp_out):
    # Made-up feed files with the same records; only the newest non-empty one counts.
    import pytest
    record = [f"{n:011d} Q01{'':<12}{n * 1000:013d}20240{n % 9 + 1}01" for n in range(3000)]
    os.makedirs(f"{tmp_out}/land/day")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20011")
    try:
        found = []
        for k, (start, end) in enumerate([("", "\n"), ("\ufeff", "\r\n"), ("\ufeff", "\r"), ("", "")]):
            path = f"{tmp_out}/land/day/{k}.txt"
            with open(path, "w", encoding="utf-8", newline="") as f:
                f.write(start + end.join(record if end else []))
            os.utime(path, (1_700_000_000 + k * 86_400,) * 2)
            found.append(SN.export_landing_folder(spark, f"{tmp_out}/land", f"{tmp_out}/snaps{k}", "raw_files").collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [rows[0]["datetime"] for rows in found] == ["2023-11-14", "2023-11-15", "2023-11-16", "2023-11-16"]
    assert all([tuple(r)[:12] for r in rows] == [tuple(r)[:12] for r in found[0]] and len(rows) == 3000 for rows in found)
    assert os.path.isdir(f"{tmp_out}/snaps1/11-15-2023 14-13-20 PM-m25")
    os.makedirs(f"{tmp_out}/none")
    with pytest.raises(ValueError, match="nothing to snapshot"):
        SN.export_landing_folder(spark, f"{tmp_out}/none", f"{tmp_out}/x")


def test_days_are_built_once(spark, sf001, tmp_out):
    whole = Counter(map(tuple, SN.daily_snapshot_backfill(spark, sf001, f"{tmp_out}/d", "daily_test").collect()))
    folders = {f: os.path.getmtime(f) for f in glob.glob(f"{tmp_out}/d/csv/*/*.csv")}
    again = SN.daily_snapshot_backfill(spark, sf001, f"{tmp_out}/d", "daily_test").collect()
    assert Counter(map(tuple, again)) == whole and {f: os.path.getmtime(f) for f in glob.glob(f"{tmp_out}/d/csv/*/*.csv")} == folders
    assert spark.table("daily_test").count() == len(again) > 0
