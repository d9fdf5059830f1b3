"""Jobs on small tables built here: visits, products and tokens made up for the tests, plus odd rows."""

from __future__ import annotations

import tempfile

import pytest

from logscope.operators import OverlappingRulesError
from logscope.plans import products, provinces, tokens, visits

# Made up for the tests: (subject, page, visits). One subject has four pages tied at
# the cut of its top four, two have a single page, and one page name is empty.
VISIT_COUNTS = [
    ("library", "keys", 1),
    ("library", "maps", 2),
    ("library", "", 2),
    ("library", "globes", 2),
    ("library", "atlas", 4),
    ("library", "charts", 2),
    ("harbour", "tides", 1),
    ("museum", "maps", 3),
    ("museum", "fossils", 3),
    ("theatre", "tickets", 6),
]


def _folder(spark, **tables) -> str:
    folder = tempfile.mkdtemp(prefix="small-")
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def visit_folder(spark):
    lines = [(f"http://{s}.example.com/{p}",) for s, p, n in VISIT_COUNTS for _ in range(n)]
    return _folder(spark, visit_log=(lines, "line string"))


def test_page_popularity_order(spark, visit_folder):
    rows = visits.page_popularity(spark, visit_folder).orderBy("position").collect()
    assert [r["position"] for r in rows] == list(range(1, 10))
    # Maps are read in two places and count together; ties go by page name.
    assert [(r["page"], r["visits"]) for r in rows] == [
        ("tickets", 6), ("maps", 5), ("atlas", 4), ("fossils", 3), ("", 2), ("charts", 2), ("globes", 2),
        ("keys", 1), ("tides", 1),
    ]


def test_distinct_subjects(spark, visit_folder):
    found = sorted(r["subject"] for r in visits.distinct_subjects(spark, visit_folder).collect())
    assert found == ["harbour", "library", "museum", "theatre"]


def test_top_pages_overall_and_per_subject(spark, visit_folder):
    overall = visits.top_pages_overall(spark, visit_folder).orderBy("position").collect()
    assert [(r["subject"], r["page"]) for r in overall] == [
        ("theatre", "tickets"), ("library", "atlas"), ("museum", "fossils"), ("museum", "maps")
    ]
    plain = {(r["subject"], r["page"], r["rank"]) for r in visits.top_pages_per_subject(spark, visit_folder).collect()}
    assert {(page, rank) for subject, page, rank in plain if subject == "library"} == {
        ("atlas", 1), ("", 2), ("charts", 3), ("globes", 4)
    }
    assert len(plain) == 8
    fused = {(r["subject"], r["page"], r["rank"]) for r in visits.top_pages_per_subject_fused(spark, visit_folder).collect()}
    assert fused == plain


def test_products_sort_by_amount_then_exact_price(spark):
    # Invented reports; most prices differ by less than one.
    lines = ["tea 3.40 7", "figs 1.5 -2", "salt 0.8 12", "cocoa 3.9 7", "dates 1.50 -2", "coffee 3.15 7", "milk 0.85 12",
             "tea 3.4", "tea cheap 7"]
    folder = _folder(
        spark,
        product_lines=([(line, None, "feed_a") for line in lines], "line string, reported_at timestamp, source string"),
    )
    rows = products.products_by_sales(spark, folder).orderBy("position").collect()
    assert [r["name"] for r in rows] == ["salt", "milk", "coffee", "tea", "cocoa", "dates", "figs"]
    malformed = {r["line"] for r in products.malformed_product_lines(spark, folder).collect()}
    assert malformed == {"tea 3.4", "tea cheap 7"}


def test_count_around_pivot(spark):
    folder = _folder(spark, tokens=([(v,) for v in ["k", "m", "m", "Q", "z", "7", "", "mm", "é"]] + [(None,)], "value string"))
    row = tokens.count_around_pivot(spark, folder).first()
    # Above "f": k, m, m, z, mm, é. Below: Q, 7 and the empty string.
    assert (row["n_above"], row["n_below"]) == (6, 3)
    empty = _folder(spark, tokens=([], "value string"))
    row = tokens.count_around_pivot(spark, empty).first()
    assert (row["n_above"], row["n_below"]) == (0, 0)
    assert tokens.count_around_pivots(spark, empty).count() == 4


def test_province_counts_and_overlap_failure(spark):
    # Invented access lines and rules covering the lookup edge cases.
    rules = ["-|-|2147483648|2147680255|-|-|West", "-|-|16777472|16778239|-|-|North",
             "-|-|16778240|16778240|-|-|South", "-|-|4294967040|4294967295|-|-|North", "# comment", ""]
    ips = ["0.0.0.0", "1.0.0.255", "1.0.1.0", "1.0.3.255", "1.0.4.0", "1.0.4.1", "128.1.0.0", "255.255.255.255"]
    access_rows = [(f"20261201000000|{ip}|GET", "f.log", None) for ip in ips] + [("no separator", "f.log", None)]
    folder = _folder(
        spark,
        access_log=(access_rows, "line string, source_file string, received_at timestamp"),
        ip_rules=([(x,) for x in rules], "line string"),
    )
    counts = {r["province"]: r["visits"] for r in provinces.visits_by_province(spark, folder).collect()}
    assert counts == {"North": 3, "South": 1, "West": 1, "unknow": 4}
    large = {r["province"]: r["visits"] for r in provinces.visits_by_province_large_rules(spark, folder).collect()}
    assert large == counts
    bad = _folder(
        spark,
        access_log=(access_rows, "line string, source_file string, received_at timestamp"),
        ip_rules=([(x,) for x in rules + ["-|-|16778000|16778100|-|-|East"]], "line string"),
    )
    with pytest.raises(OverlappingRulesError):
        provinces.visits_by_province(spark, bad).collect()


def test_partition_by_subject_keeps_each_subject_in_one_partition(spark, visit_folder):
    from pyspark.sql import functions as F

    laid_out = visits.partition_by_subject(spark, visit_folder)
    tagged = laid_out.withColumn("part", F.spark_partition_id())
    spread = tagged.groupBy("subject").agg(F.countDistinct("part").alias("parts")).collect()
    assert {r["subject"]: r["parts"] for r in spread} == dict.fromkeys(("harbour", "library", "museum", "theatre"), 1)
    assert sorted((r["subject"], r["page"], r["visits"]) for r in laid_out.collect()) == sorted(VISIT_COUNTS)


def test_changed_rules_take_effect_in_the_same_session(spark):
    # Invented line and rules: the rule file is replaced between two calls.
    folder = _folder(
        spark,
        access_log=([("20261201000000|9.9.9.9|GET", "f.log", None)], "line string, source_file string, received_at timestamp"),
    )
    for province in ("North", "South"):
        rules = spark.createDataFrame([(f"-|-|150000000|160000000|-|-|{province}",)], "line string").toPandas()
        rules.to_parquet(f"{folder}/ip_rules.parquet")
        counts = provinces.visits_by_province(spark, folder).collect()
        assert [(row["province"], row["visits"]) for row in counts] == [(province, 1)]
