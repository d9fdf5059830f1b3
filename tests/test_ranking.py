"""Numbering, top-k and top-n-per-group."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from logscope.operators import number_rows, top_k, top_n_per_group


def test_number_rows_matches_a_single_window(spark):
    rng = random.Random(7)
    rows = [(f"p{i}", rng.randrange(0, 20)) for i in range(500)]
    frame = spark.createDataFrame(rows, "page string, visits bigint").repartition(7)
    order = [F.col("visits").desc(), F.col("page").asc()]
    got = {(r["page"], r["position"]) for r in number_rows(frame, order).collect()}
    want = {
        (r["page"], r["position"])
        for r in frame.withColumn("position", F.row_number().over(Window.orderBy(*order))).collect()
    }
    assert got == want
    assert sorted(p for _, p in got) == list(range(1, 501))


def test_number_rows_on_empty_input(spark):
    frame = spark.createDataFrame([], "page string, visits bigint")
    assert number_rows(frame, [F.col("visits").desc()]).count() == 0


def test_top_k_cuts_inside_ties_by_the_next_key(spark):
    # Three rows tie at the cut; the store comes first, then the item.
    rows = [("west", "nails", 9), ("east", "wire", 9), ("east", "rope", 9), ("north", "glue", 20)]
    frame = spark.createDataFrame(rows, "store string, item string, sold bigint")
    order = [F.col("sold").desc(), F.col("store").asc(), F.col("item").asc()]
    got = [(r["item"], r["position"]) for r in top_k(frame, order, 2).orderBy("position").collect()]
    assert got == [("glue", 1), ("rope", 2)]


def test_top_n_per_group_with_and_without_ties(spark):
    rows = [("s", "a", 5), ("s", "b", 5), ("s", "c", 3), ("s", "d", 1), ("t", "x", 2)]
    frame = spark.createDataFrame(rows, "subject string, page string, visits bigint")
    order = [F.col("visits").desc(), F.col("page").asc()]
    plain = {(r["page"], r["rank"]) for r in top_n_per_group(frame, ["subject"], order, 1).collect()}
    assert plain == {("a", 1), ("x", 1)}
    tied = {(r["page"], r["rank"]) for r in top_n_per_group(frame, ["subject"], [F.col("visits").desc()], 1, ties=True).collect()}
    assert tied == {("a", 1), ("b", 1), ("x", 1)}


def test_top_n_plan_limits_groups_before_the_shuffle(spark):
    frame = spark.range(1000).select((F.col("id") % 3).alias("g"), F.col("id").alias("v"))
    ranked = top_n_per_group(frame, ["g"], [F.col("v").desc()], 4)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = ranked._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("WindowGroupLimit") == 2
