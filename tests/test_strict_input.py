"""Malformed request bodies, long quoted fields and unreadable commit logs; all input is made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from feedspark.operators.csv_lines import split_fields
from feedspark.operators.keyed import parse_item
from feedspark.streaming.versions import commit, last_committed


def test_only_one_whole_json_object_is_an_item(spark):
    bodies = ['{"a": 1}', "{'a': 1}", '{"a": 1} junk', '{"a": 1}}', '{"a": 1}, {"a": 2}', '{"a": ', "[]", "3", "", None,
              '{"a": 1, "b": 2, "a": 3}', "{}", '{"a": 1}] junk', '{"a": 1}, "y": {}', '{"a": 1}, "y": {}} junk', '{"a": 1}, "x": {"a": 2}', "null",
              '{"a": 1}]', '"a"', '[{"a": 1}]', ' {"a": {"b": [1, "}"]}}\n']
    rows = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, b string")
    got = {r[0]: r[1] for r in rows.select("i", F.to_json(parse_item(F.col("b")))).collect()}
    assert got[0] == '{"a":1}'
    assert got[10] in ('{"b":2,"a":3}', '{"a":3,"b":2}')
    assert got[11] == "{}"
    assert got[20] == '{"a":{"b":[1,"}"]}}'
    assert all(got[i] is None for i in [*range(1, 10), *range(12, 20)])


def test_text_cannot_pass_for_the_end_of_an_item(spark):
    ends = ['"end":{}', '"end":{}}', '"end":{"md5":"x"}', '"end":{"md5":"x"}}', '"end":{"md5":"x"', '"end":{"md5":{}', '"end":5}', '"item":{"b":2}']
    rows = spark.createDataFrame([('{"a": 1},' + e,) for e in ends], "b string")
    assert rows.where(parse_item(F.col("b")).isNotNull()).isEmpty()


def test_long_quoted_field(spark):
    line = 'x,"' + 'long ""field"", ' * 10_000 + '",y'
    fields = spark.createDataFrame([(line,)], "line string").select(split_fields(F.col("line"))).first()[0]
    assert fields == ["x", 'long "field", ' * 10_000, "y"]


def test_unreadable_commit_log_raises(spark, tmp_path):
    root = str(tmp_path)
    assert last_committed(spark, root) is None
    commit(spark, root, 3)
    assert last_committed(spark, root) == 3
    for part in tmp_path.glob("_committed/*/part-*"):
        part.write_bytes(b"not a table")  # deliberately corrupted
    with pytest.raises(Exception):
        last_committed(spark, root)
