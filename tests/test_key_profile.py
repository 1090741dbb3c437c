"""Per-file hot-key profile on made-up feed lines with a tie for the largest key."""

from __future__ import annotations

import pytest

from feedspark.plans.feed import hot_key_profile


def _line(key: str, code: str) -> str:
    # Made-up fixed-width record: key in [0:11], code in [12:15], rest padding.
    return f"{key:<11} {code:<3}" + " " * 80


def test_largest_key_share_and_tie(spark, tmp_out):
    rows = []
    # f1: keys B and A both hold 3 records (a tie: the smaller key wins), C holds 1;
    # an unknown code, a lower-case code and a blank line are not records.
    for i, (k, c) in enumerate([("B", "A1"), ("B", "Q01"), ("B", "Q01"), ("A", "G1"), ("A", "P01"),
                                ("A", "R01"), ("C", "J1"), ("A", "P02"), ("A", "a1")]):
        rows.append(("f1", i + 1, _line(k, c)))
    rows.append(("f1", 10, ""))
    # f2: one key holds every record.
    for i in range(4):
        rows.append(("f2", i + 1, _line("Z", "Q01") + "\r"))
    root = f"{tmp_out}/tables"
    spark.createDataFrame(rows, "file_path string, line_no int, line string").write.parquet(f"{root}/feed_lines.parquet")
    got = {r["file_path"]: r.asDict() for r in hot_key_profile(spark, root).collect()}
    assert set(got) == {"f1", "f2"}
    f1, f2 = got["f1"], got["f2"]
    assert (f1["records"], f1["keys"], f1["top_key"], f1["top_key_records"]) == (7, 3, "A", 3)
    assert f1["top_key_share"] == pytest.approx(3 / 7)
    assert (f2["records"], f2["keys"], f2["top_key"], f2["top_key_records"], f2["top_key_share"]) == (4, 1, "Z", 4, 1.0)
