"""Column-oriented JSON documents against pandas ``DataFrame.to_json()``."""

from __future__ import annotations

import glob
import json

import pandas as pd

from feedspark.plans.arrivals import WIDE, export_column_documents


def _pairs(text):
    return json.loads(text, object_pairs_hook=lambda pairs: [list(p) for p in pairs])


def _rows(n):
    # Small made-up rows with nulls, empty strings and repeated values.
    return [(i, None if i % 4 == 0 else f"n{i % 3}", None if i % 5 == 1 else i * 0.25, "" if i % 7 == 0 else "x")
            for i in range(n)]


def _document(folder):
    (path,) = glob.glob(f"{folder}/part-*")
    return _pairs(open(path, encoding="utf-8").read())


def test_file_without_products_replaces_its_document(spark, tmp_out):
    # Made-up products of two files; the first file is processed again after it lost all of them.
    wide = spark.createDataFrame([("x", "1"), ("x", "2"), ("y", "3")], "file_path string, NDC string")
    empty = spark.createDataFrame([], f"file_path string, {', '.join(f'{c} string' for c in WIDE)}")
    products = empty.unionByName(wide, allowMissingColumns=True)
    export_column_documents(products, wide.select("file_path"), tmp_out)
    assert _document(f"{tmp_out}/file_path=x")[0] == ["NDC", [["0", "1"], ["1", "2"]]]
    export_column_documents(empty, wide.select("file_path").where("file_path = 'x'"), tmp_out)
    assert _document(f"{tmp_out}/file_path=x") == [[c, []] for c in WIDE]
    assert _document(f"{tmp_out}/file_path=y")[0] == ["NDC", [["0", "3"]]]
