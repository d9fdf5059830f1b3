"""Properties over random visit and access rows."""

from __future__ import annotations

import tempfile

from hypothesis import given, settings
from hypothesis import strategies as st

from logscope.plans import provinces, visits

SUBJECTS = ["data", "Data", "web", "www", "ops"]
PAGES = ["a", "b", "c", "", "x?y=1", "é", "long-page"]


def _lines(spark, pairs):
    rows = [(f"http://{s}.example.com/{p}",) for s, p in pairs] + [("nourl",)]
    return spark.createDataFrame(rows, "line string").repartition(3)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(SUBJECTS), st.sampled_from(PAGES)), min_size=1, max_size=80),
       st.integers(min_value=1, max_value=4))
def test_fused_ranking_equals_plain_ranking(spark, pairs, n):
    lines = _lines(spark, pairs)
    plain = {tuple(r) for r in visits.top_pages_per_subject_of(lines, n).collect()}
    fused = {tuple(r) for r in visits.top_pages_per_subject_fused_of(lines, n, buckets=5).collect()}
    assert fused == plain


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=2**32 - 1), min_size=1, max_size=60),
       st.lists(st.sampled_from(["1.2.3", "", "a.b.c.d", "300.1.1.1"]), max_size=5))
def test_province_visits_sum_to_the_row_count(spark, numbers, bad):
    # Invented rule and access lines: random addresses plus malformed ones.
    texts = [".".join(str((n >> s) & 255) for s in (24, 16, 8, 0)) for n in numbers] + bad
    folder = tempfile.mkdtemp(prefix="props-")
    rules = [(f"-|-|{i * 2**28}|{i * 2**28 + 2**27}|-|-|R{i % 3}",) for i in range(16)]
    spark.createDataFrame(rules, "line string").write.parquet(f"{folder}/ip_rules.parquet")
    spark.createDataFrame(
        [(f"20261201000000|{t}|GET", "f.log", None) for t in texts] + [("no separator", None, None)],
        "line string, source_file string, received_at timestamp",
    ).write.parquet(f"{folder}/access_log.parquet")
    small = {r["province"]: r["visits"] for r in provinces.visits_by_province(spark, folder).collect()}
    large = {r["province"]: r["visits"] for r in provinces.visits_by_province_large_rules(spark, folder).collect()}
    assert small == large
    assert sum(small.values()) == len(texts) + 1
