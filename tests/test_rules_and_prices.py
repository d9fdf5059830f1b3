"""Network blocks, uncovered space and price history against plain Python; all rows are made up."""

from __future__ import annotations

import random
import tempfile
from datetime import datetime, timedelta

import pytest

from logscope.operators.ranges import merge_ranges, network_blocks
from logscope.operators.ranking import add_running_total
from logscope.plans import products

SPACE = 1 << 32


def _folder(spark, ranges):
    folder = tempfile.mkdtemp(prefix="rules-")
    lines = [(f"-|-|{low}|{high}|-|-|{province}",) for low, high, province in ranges]
    spark.createDataFrame(lines, "line string").write.parquet(f"{folder}/ip_rules.parquet")
    return folder


def _disjoint(seed: int):
    """Ranges around borders of the address space, some adjacent, some with a gap between."""
    rng = random.Random(seed)
    at, found = rng.choice((0, 5)), []
    while at < 700:
        size = rng.choice((1, 2, 3, 8, 64, 100))
        found.append((at, at + size - 1, rng.choice("AAB")))
        at += size + rng.choice((0, 0, 1, 7))
    edge = 16777216 * 3
    return found + [(edge - 3, edge - 1, "A"), (edge, edge + 16777216 * 2 + 4, "A"), (SPACE - 5, SPACE - 1, "B")]


def test_the_whole_space_is_one_block(spark):
    halves = spark.createDataFrame([(0, SPACE // 2, "A"), (SPACE // 2 - 9, SPACE - 1, "A")], "start_ip long, end_ip long, province string")
    assert [tuple(row) for row in network_blocks(merge_ranges(halves, "province")).collect()] == [("A", 0, 0)]
    assert network_blocks(merge_ranges(halves.limit(0), "province")).count() == 0


def _periods(reports):
    """Price periods of well-formed ``(name, price text, amount, time)`` reports."""
    best = {}
    for name, price, amount, at in reports:
        key = (name, at)
        best[key] = max(best.get(key, (amount, float(price))), (amount, float(price)))
    found, open_at = set(), {}
    for (name, at), (_, price) in sorted(best.items()):
        if name in open_at and open_at[name][0] == price:
            continue
        if name in open_at:
            found.add((name, *open_at[name], at))
        open_at[name] = (price, at)
    return found | {(name, *last, None) for name, last in open_at.items()}


def test_price_history_is_the_same_in_any_order_and_corrected_by_late_reports(spark):
    rng, start = random.Random(8), datetime(2026, 12, 1)
    reports = [
        (rng.choice(("tea", "Tea", "té")), rng.choice(("2.5", "2.50", "3", "4.25")), rng.choice((-1, 5, 9)), start + timedelta(hours=rng.randrange(120)))
        for _ in range(240)
    ]
    source = tempfile.mkdtemp(prefix="reports-")

    def merged(table, part):
        rows = [(f"{name} {price} {amount}", at, "feed_a") for name, price, amount, at in part] + [("tea two 1", start, "feed_a")]
        frame = spark.createDataFrame(rows, "line string, reported_at timestamp, source string")
        frame.write.mode("overwrite").parquet(f"{source}/product_lines.parquet")
        return {tuple(row) for row in products.product_price_history(spark, source, table).collect()}

    whole = tempfile.mkdtemp(prefix="history-") + "/prices"
    assert merged(whole, reports) == _periods(reports)
    assert merged(whole, reports) == _periods(reports)
    parts, at = tempfile.mkdtemp(prefix="history-") + "/prices", [reports[120:], reports[:60], reports[60:130]]
    assert merged(parts, at[0]) == _periods(at[0])
    merged(parts, at[1])
    assert merged(parts, at[2]) == _periods(reports)
    last = {row[0]: row[1] for row in _periods(reports) if row[3] is None}
    latest = products.latest_product_state_of(
        spark.createDataFrame([(f"{n} {p} {a}", at, "feed_a") for n, p, a, at in reports], "line string, reported_at timestamp, source string")
    )
    assert {row["name"]: row["price"] for row in latest.collect()} == last


def test_revenue_classes_follow_exact_sums(spark):
    """Products are made up; the class borders fall exactly on 80% and 95% of the revenue."""
    folder = tempfile.mkdtemp(prefix="revenue-")
    at = datetime(2026, 12, 5)
    sales = [("kite 0.10 700", at), ("kite 0.10 700", at), ("kite 0.1 100", at), ("jar 1.5 10", at), ("cup 5 1", at), ("ash 0 9", None)]
    rows = [(line, when, "feed") for line, when in sales] + [("bad  1 1", at, "feed"), (None, at, "feed")]
    schema = "line string, reported_at timestamp, source string"
    for order in (rows, rows[::-1]):
        spark.createDataFrame(order, schema).write.mode("overwrite").parquet(f"{folder}/product_lines.parquet")
        got = sorted(products.product_revenue_classes(spark, folder).collect(), key=lambda row: row["position"])
        assert [tuple(row) for row in got] == [
            ("kite", 800, 80.0, 0.8, 1, "A"), ("jar", 10, 15.0, 0.15, 2, "B"), ("cup", 1, 5.0, 0.05, 3, "C"), ("ash", 9, 0.0, 0.0, 4, "C"),
        ]


def test_running_totals_cross_blocks(spark):
    frame = spark.createDataFrame([(n, n * n) for n in range(1, 30)], "position long, value long")
    got = add_running_total(frame, "value", "before", block_rows=4).collect()
    assert {row["position"]: row["before"] for row in got} == {n: sum(m * m for m in range(1, n)) for n in range(1, 30)}
