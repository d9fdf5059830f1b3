"""Bounded frequency summaries: estimates never exceed counts and miss by at most N/(capacity+1)."""

from __future__ import annotations

import random
from collections import Counter

from logscope.operators import frequent_values


def test_summary_error_bound_on_skewed_values(spark):
    rng = random.Random(3)
    values = [0] * 3000 + [1] * 800 + [2] * 300 + [rng.randrange(3, 5000) for _ in range(6000)] + [None] * 50
    rng.shuffle(values)
    frame = spark.createDataFrame([(v,) for v in values], "v bigint").repartition(6)
    capacity = 50
    rows = frequent_values(frame, "v", capacity).collect()
    exact = Counter(v for v in values if v is not None)
    total = sum(exact.values())
    assert {r["total"] for r in rows} == {total}
    estimates = {r["value"]: r["est"] for r in rows}
    for value, count in exact.items():
        est = estimates.get(value, 0)
        assert est <= count
        assert count - est <= total / (capacity + 1)
    assert estimates[0] >= 3000 - total / (capacity + 1)


def test_summary_of_strings_and_empty_input(spark):
    frame = spark.createDataFrame([("a",), ("b",), ("a",)], "v string")
    assert {(r["value"], r["est"]) for r in frequent_values(frame, "v", 10).collect()} == {("a", 2), ("b", 1)}
    empty = spark.createDataFrame([], "v string")
    assert frequent_values(empty, "v", 10).count() == 0
