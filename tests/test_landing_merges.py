"""Stored tables into which feed files are merged as they land, against plain Python over all files at once.

The feed is made up: few products, prices and days, so that contents and prices often return.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

from feedspark.plans import history as P
from feedspark.streaming import alerts as AL
from feedspark.streaming import versions as V
from tests import history_model as H
from tests.compare import _norm

LINES = "file_path string, line_no int, line string"
LISTING = "file_path string, modified_at timestamp, size_bytes bigint"


def price_line(ndc: str, price: str, date: str) -> str:
    return f"{ndc:<11} Q01{'':<12}{price:>13}{date:<8}"


def made_up_feed(count: int = 9):
    pick = random.Random(5)
    files, lines = [], {}
    for k in range(count):
        path = f"landing/m25/{pick.randrange(10**6):06d}.txt"
        files.append((path, dt.datetime(2030, 1, 1 + pick.randrange(5), tzinfo=dt.timezone.utc), 10))
        rows = [price_line(f"{n:011d}", pick.choice(["0000000100000", "0000000200000", "x", "0000000000000"]), pick.choice(["20290101", "20290201", "20291399"]))
                for n in range(6) for _ in range(pick.randrange(3))]
        lines[path] = rows + rows[:1] + ["", "a banner"] + ["J1".rjust(14)] * (k % 2)
    return files, lines


@pytest.fixture(scope="module")
def feed(spark):
    files, lines = made_up_feed()
    rows = [(path, n + 1, line) for path, text in lines.items() for n, line in enumerate(text)]
    return files, lines, spark.createDataFrame(rows, LINES), spark.createDataFrame(files, LISTING)


def in_order(files):
    return sorted(sorted(files, key=lambda f: f[0], reverse=True), key=lambda f: f[1])


def plain_alerts(files, lines):
    last, out = {}, []
    for path, _, _ in in_order(files):
        best = {}
        for line in lines[path]:
            price, date = line[27:40].strip(), line[40:48]
            if line[12:15] == "Q01" and price.isdigit() and date != "20291399":
                best[line[:11]] = max(best.get(line[:11], ("", 0.0)), (date, int(price) / 100000))
        for ndc, (_, price) in best.items():
            if ndc in last and last[ndc][1] != price:
                out.append((path, ndc, price, *last[ndc]))
            last[ndc] = (path, price)
    return sorted(out)


def plain_history(files, lines):
    content = {path: {} for path, _, _ in files}
    for path, text in lines.items():
        for line in text:
            key, code = H.key_code(line)
            if code in H.CODES:
                content[path].setdefault(key, Counter())[line] += 1
    return H.history([(path, time) for path, time, _ in in_order(files)], content)


def norm(rows):
    return Counter(tuple(_norm(v, 12) for v in r) for r in rows)


@pytest.mark.parametrize("order,size", [("oldest first", 4), ("newest first", 3), ("mixed", 5)])
def test_any_order_and_batches(spark, feed, tmp_out, order, size):
    files, lines, rows, listing = feed
    arrivals = in_order(files)
    if order != "oldest first":
        arrivals = arrivals[::-1] if order == "newest first" else random.Random(2).sample(arrivals, len(arrivals))
    batches = [[f[0] for f in arrivals[k: k + size]] for k in range(0, len(arrivals), size)]
    prices, history = AL.price_table(spark, f"{tmp_out}/p", parts=4), P.history_table(spark, f"{tmp_out}/h", parts=4)
    told = {}  # what a reader knows who only follows the changes
    for version, paths in enumerate([*batches, batches[0]]):  # the first files come again
        part = rows.where(rows["file_path"].isin(paths))
        AL.merge_prices(prices, part, listing, version)
        P.merge_history(history, part, listing)
        for r in AL.alert_changes(prices, version - 1).collect():
            told[r["file_path"], r["NDC"]] = tuple(r)[:5] if r["alert"] else None
    want = plain_alerts(files, lines)
    assert want and sorted(map(tuple, AL.price_alerts(prices).collect())) == want == sorted(filter(None, told.values()))
    assert norm(P.history_rows(history).collect()) == norm(plain_history(files, lines))


def test_failed_merge_leaves_the_table(spark, feed, tmp_out):
    _, lines, rows, listing = feed
    first, second = sorted(lines)[:2]
    table = P.history_table(spark, f"{tmp_out}/h", parts=3)
    P.merge_history(table, rows.where(rows["file_path"] == first), listing)
    before = norm(table.read().collect())

    def broken(held):
        raise RuntimeError("made up for this test")

    with pytest.raises(RuntimeError):
        table.merge(rows.selectExpr("file_path AS NDC"), listing, broken)
    rows.limit(1).write.parquet(f"{tmp_out}/h/rows/version=1/part=0")  # written, but never committed
    assert norm(table.read().collect()) == before and V.last_committed(spark, table.root) == 0
    P.merge_history(table, rows.where(rows["file_path"] == second), listing)
    assert V.last_committed(spark, table.root) == 1 and norm(table.read(before=1).collect()) == before
    assert {r["file_path"] for r in table.read().collect()} == {first, second}


def test_stream_with_restart(spark, feed, tmp_out):
    files, lines, rows, listing = feed
    arrivals = [f[0] for f in in_order(files)][::-1]
    for k, path in enumerate(arrivals):
        rows.where(rows["file_path"] == path).coalesce(1).write.parquet(f"{tmp_out}/src/{k:05d}")
        if k in (3, len(arrivals) - 1):
            AL.price_alert_stream(spark, f"{tmp_out}/src/*", lambda: listing, f"{tmp_out}/out", f"{tmp_out}/ckpt", files_per_batch=3)
    found = AL.price_alerts(AL.price_table(spark, f"{tmp_out}/out")).collect()
    assert sorted(map(tuple, found)) == plain_alerts(files, lines)
