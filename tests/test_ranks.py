"""The exact median found digit by digit equals a sort."""

import random

from feedspark.operators.ranks import lower_median


def test_equals_sorting(spark):
    pick = random.Random(1)
    groups = {"one": [7], "ties": [5] * 9 + [6] * 9, "zeros": [0, 0, 0], "wide": [pick.randrange(10**7) for _ in range(400)],
              "even": [1, 2, 3, 9999999], None: [3, 1, 2]}
    rows = [(key, v) for key, values in groups.items() for v in values] + [("one", None), ("empty", None)]
    values = spark.createDataFrame(rows, "k string, v long")
    want = {key: sorted(values)[(len(values) + 1) // 2 - 1] for key, values in groups.items() if key}
    for step in (1, 4):
        found = {r["k"]: r["m"] for r in lower_median(values.where("k IS NOT NULL"), "k", "v", 7, "m", step).collect()}
        assert found == want
