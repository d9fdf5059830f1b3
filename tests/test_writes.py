"""Jobs that write tables: reruns change nothing, quarantines hold exactly the bad lines."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

from conftest import assert_same_rows
from logscope.plans import access, products, visits


def test_latest_product_state_merge_is_idempotent(spark, odd_dir):
    table = tempfile.mkdtemp(prefix="products-") + "/state"
    first = sorted(tuple(r) for r in products.latest_product_state(spark, odd_dir, table).collect())
    second = sorted(tuple(r) for r in products.latest_product_state(spark, odd_dir, table).collect())
    assert first == second
    assert len({r[0] for r in first}) == len(first)


def test_ingest_quarantine_holds_exactly_the_bad_lines(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="ingest-")
    typed = access.ingest_access_log(spark, odd_dir, out)
    quarantine = spark.read.parquet(f"{out}/quarantine").select(*access.QUARANTINE_COLUMNS)
    assert_same_rows(quarantine, access.quarantine_bad_access_lines(spark, odd_dir).collect())
    total = spark.read.parquet(f"{odd_dir}/access_log.parquet").count()
    loaded = typed.count()
    assert loaded + quarantine.count() == total
    # A rerun replaces the files, so the table is read again afterwards.
    assert access.ingest_access_log(spark, odd_dir, out).count() == loaded


def test_a_failed_write_keeps_the_earlier_products(spark):
    # Invented reports; the second version is left without its completion mark.
    folder, table = tempfile.mkdtemp(prefix="reports-"), tempfile.mkdtemp(prefix="products-") + "/state"
    schema = "line string, reported_at timestamp, source string"

    def report(line):
        spark.createDataFrame([line], schema).write.mode("overwrite").parquet(f"{folder}/product_lines.parquet")
        return {tuple(row)[:3] for row in products.latest_product_state(spark, folder, table).collect()}

    now, before = datetime(2026, 12, 2), datetime(2026, 12, 1)
    assert report(("lamp 31 80", now, "feed_a")) == {("lamp", 31.0, 80)}
    os.makedirs(f"{table}/version-00000002/_temporary")
    both = {("lamp", 31.0, 80), ("rug", 12.0, 5)}
    assert report(("rug 12 5", now, "feed_a")) == both
    assert report(("lamp 99 1", before, "feed_b")) == both


def test_subject_folders_hold_only_their_subject(spark):
    # Invented URLs; the third has an empty subject, and two differ only in case.
    folder, out = tempfile.mkdtemp(prefix="visits-"), tempfile.mkdtemp(prefix="subjects-") + "/counts"
    lines = ["http://Garden.example.com/a", "http://garden.example.com/a", "http:///x"]
    spark.createDataFrame([(line,) for line in lines], "line string").write.parquet(f"{folder}/visit_log.parquet")
    written = visits.write_counts_by_subject_folder(spark, folder, out)
    assert {tuple(row) for row in written.collect()} == {("Garden", "a", 1), ("garden", "a", 1), ("", "x", 1)}
    folders = [name for name in os.listdir(out) if name.startswith("folder=")]
    held = [{row["subject"] for row in spark.read.parquet(f"{out}/{name}").collect()} for name in folders]
    assert sorted(map(sorted, held)) == [[""], ["Garden"], ["garden"]]
