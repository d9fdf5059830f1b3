"""Streaming jobs: results after several batches and a restart equal the batch jobs."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from conftest import assert_same_rows
from logscope.plans import access, provinces, tallies, visits
from logscope.streaming import jobs as streams
from logscope.streaming.core import latest_rows


def _arriving_folder(spark, source_dir: str, chunks: int = 3) -> tuple[str, list]:
    """A data folder whose access_log and visit_log are folders filled chunk by chunk.

    Returns the folder and one callable per chunk that adds that chunk's files.
    """
    work = tempfile.mkdtemp(prefix="arrivals-")
    for name in ("ip_rules", "visit_tallies"):
        spark.read.parquet(f"{source_dir}/{name}.parquet").write.parquet(f"{work}/{name}.parquet")
    access_rows = spark.read.parquet(f"{source_dir}/access_log.parquet")
    visit_rows = spark.read.parquet(f"{source_dir}/visit_log.parquet")
    access_rows = access_rows.withColumn("_part", F.ntile(chunks).over(_by("received_at")))
    visit_rows = visit_rows.withColumn("_part", F.abs(F.xxhash64("line")) % chunks + 1)
    adders = []
    for part in range(1, chunks + 1):
        def add(part=part):
            access_rows.where(F.col("_part") == part).drop("_part").write.mode("append").parquet(
                f"{work}/access_log.parquet"
            )
            visit_rows.where(F.col("_part") == part).drop("_part").write.mode("append").parquet(
                f"{work}/visit_log.parquet"
            )

        adders.append(add)
    return work, adders


def _by(column):
    from pyspark.sql import Window

    return Window.orderBy(column)


def test_streams_survive_restarts_and_match_batch_results(spark, sf0001):
    data, adders = _arriving_folder(spark, sf0001)
    out = {name: tempfile.mkdtemp(prefix=f"{name}-") for name in ("counts", "top", "ingest", "dedupe", "table", "hourly")}
    for add in adders:
        add()
        # Each pass is a fresh start on the same folders: a stop and restart.
        streams.run_to_end(streams.start_visits_by_province_stream(spark, data, out["counts"]))
        streams.run_to_end(streams.start_top_pages_per_subject_stream(spark, data, out["top"]))
        for query in streams.start_ingest_access_log_stream(spark, data, out["ingest"]):
            streams.run_to_end(query)
        streams.run_to_end(streams.start_dedupe_access_stream(spark, data, out["dedupe"]))
        streams.run_to_end(streams.start_visits_by_province_to_table_stream(spark, data, out["table"]))
        streams.run_to_end(streams.start_visits_by_province_hourly_stream(spark, data, out["hourly"]))

    batch_counts = provinces.visits_by_province(spark, data)
    assert_same_rows(streams.province_counts_table(spark, out["counts"]), batch_counts.collect())
    assert_same_rows(streams.top_pages_per_subject_stream(spark, data, out["top"]), visits.top_pages_per_subject(spark, data).collect())
    assert_same_rows(streams.ingest_access_log_stream(spark, data, out["ingest"]), access.ingest_access_log(spark, data).collect())
    assert_same_rows(streams.dedupe_access_stream(spark, data, out["dedupe"]), access.dedupe_access_log(spark, data).collect())
    hourly = latest_rows(
        spark, f"{out['hourly']}/changes", ["hour_start", "province"], ["visits"],
        "hour_start TIMESTAMP, province STRING, visits BIGINT, batch_id BIGINT",
    )
    assert_same_rows(hourly, provinces.visits_by_province_hourly(spark, data).collect())
    final_table = {r["province"]: r["visits"] for r in streams.visits_by_province_to_table_stream(spark, data, out["table"]).collect()}
    upsert = {r["province"]: r["visits"] for r in tallies.upsert_province_visits(spark, data).collect()}
    assert final_table == upsert
    assert os.path.isdir(f"{out['counts']}/counts_checkpoint")


def test_watermarked_stream_counts_only_closed_hours(spark, sf0001):
    closed = streams.visits_by_province_watermarked_stream(spark, sf0001)
    exact = {(r["hour_start"], r["province"]): r["visits"] for r in provinces.visits_by_province_hourly(spark, sf0001).collect()}
    got = {(r["hour_start"], r["province"]): r["visits"] for r in closed.collect()}
    assert got
    for key, value in got.items():
        assert value <= exact[key]


def test_late_rows_pass_the_deduplication_once(spark):
    # Invented lines: the second file was received three hours before the first.
    data, out = tempfile.mkdtemp(prefix="late-"), tempfile.mkdtemp(prefix="passed-")
    for hour in (10, 7, 7):
        row = ("line", "f.log", datetime(2026, 12, 1, hour))
        frame = spark.createDataFrame([row], "line string, source_file string, received_at timestamp")
        frame.write.mode("append").parquet(f"{data}/access_log.parquet")
        passed = streams.dedupe_access_stream(spark, data, out).collect()
    assert sorted(row["received_at"].hour for row in passed) == [7, 10]
