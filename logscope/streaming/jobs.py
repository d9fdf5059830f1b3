"""Streaming jobs over arriving access and visit lines.

Each job has two forms:

- ``start_<job>(spark, data_dir, out_dir, trigger)`` starts the streaming
  query and returns it, for long-running use with any trigger;
- ``<job>(spark, data_dir, out_dir=None)`` runs the query with an
  ``availableNow`` trigger until everything that has arrived is processed,
  then returns the job's current result table.

The rules (``ip_rules``) are a static table: they are checked and indexed
once when the query starts and joined to every micro-batch. Output and
progress go under ``out_dir`` (by default a new folder under the shared
``spark.checkpoint.dir``); restarting on the same ``out_dir`` resumes from
the saved offsets and state.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logscope.functions.times import utc_date, utc_hour
from logscope.functions.urls import url_page
from logscope.operators.ranges import lookup_ranges
from logscope.operators.ranking import top_n_per_group
from logscope.operators.records import client_numbers, parse_access_lines, subject_pages
from logscope.plans.access import QUARANTINE_COLUMNS, TYPED_COLUMNS, classify_access_lines, read_typed_access
from logscope.plans.provinces import rule_index
from logscope.plans.tallies import upsert_of
from logscope.sources.jdbc import replace_rows
from logscope.sources.storage import ensure_checkpoint_dir, read_existing, run_folder
from logscope.sources.tables import read_table
from logscope.streaming.core import (
    changelog_writer,
    latest_rows,
    latest_version,
    run_to_end,
    table_stream,
)

AVAILABLE_NOW = {"availableNow": True}
def _page_order() -> list:
    """Ordering columns, built on call so importing needs no Spark session."""
    return [F.col("visits").desc(), F.col("page").asc()]


def _sink(frame: DataFrame, out_dir: str, name: str, trigger: Mapping):
    return frame.writeStream.option("checkpointLocation", f"{out_dir}/{name}_checkpoint").trigger(**trigger)


# -- province counts -----------------------------------------------------------


def start_visits_by_province_stream(
    spark: SparkSession, data_dir: str, out_dir: str, trigger: Mapping = AVAILABLE_NOW
) -> StreamingQuery:
    """Running per-province line counts, appended to ``out_dir/changes`` after each batch."""
    index = rule_index(spark, data_dir)
    lines = client_numbers(table_stream(spark, data_dir, "access_log").select("line"))
    counts = lookup_ranges(lines, "ip_num", index).groupBy("province").agg(F.count(F.lit(1)).alias("visits"))
    return _sink(counts, out_dir, "counts", trigger).outputMode("update").foreachBatch(
        changelog_writer(f"{out_dir}/changes")
    ).start()


def province_counts_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current per-province counts of a province count stream."""
    return latest_rows(
        spark, f"{out_dir}/changes", ["province"], ["visits"], "province STRING, visits BIGINT, batch_id BIGINT"
    )


def visits_by_province_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Province counts kept up to date as access lines arrive; returns the current counts."""
    target = out_dir or run_folder(spark, "visits_by_province_stream")
    run_to_end(start_visits_by_province_stream(spark, data_dir, target))
    return province_counts_table(spark, target)


def start_visits_by_province_hourly_stream(
    spark: SparkSession, data_dir: str, out_dir: str, trigger: Mapping = AVAILABLE_NOW
) -> StreamingQuery:
    """Running counts per event hour and province that accept late lines into their hour.

    No watermark is set, so no line is dropped however late it arrives;
    the state holds one counter per (hour, province), which grows with the
    number of hours, not with the number of lines.
    """
    index = rule_index(spark, data_dir)
    lines = parse_access_lines(table_stream(spark, data_dir, "access_log").select("line"))
    timed = lines.where(F.col("event_time").isNotNull()).select(
        "ip_num", utc_hour(F.col("event_time")).alias("hour_start")
    )
    counts = lookup_ranges(timed, "ip_num", index).groupBy("hour_start", "province").agg(
        F.count(F.lit(1)).alias("visits")
    )
    return _sink(counts, out_dir, "hourly", trigger).outputMode("update").foreachBatch(
        changelog_writer(f"{out_dir}/changes")
    ).start()


def visits_by_province_hourly_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hourly province counts maintained as lines arrive; returns the current counts."""
    target = out_dir or run_folder(spark, "visits_by_province_hourly_stream")
    run_to_end(start_visits_by_province_hourly_stream(spark, data_dir, target))
    return latest_rows(
        spark,
        f"{target}/changes",
        ["hour_start", "province"],
        ["visits"],
        "hour_start TIMESTAMP, province STRING, visits BIGINT, batch_id BIGINT",
    )


def start_visits_by_province_watermarked_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    trigger: Mapping = AVAILABLE_NOW,
    lateness: str = "2 hours",
) -> StreamingQuery:
    """Hourly province counts that are final once the watermark passes the hour.

    The watermark trails the largest event time seen by ``lateness``; an
    hour's row is appended to ``out_dir/hours`` when the watermark passes its
    end, and lines arriving for an hour already closed are dropped. State
    is bounded by the hours still open.
    """
    index = rule_index(spark, data_dir)
    lines = parse_access_lines(table_stream(spark, data_dir, "access_log").select("line"))
    timed = lines.where(F.col("event_time").isNotNull()).select("ip_num", "event_time")
    looked = lookup_ranges(timed, "ip_num", index).withWatermark("event_time", lateness)
    counts = looked.groupBy(F.window("event_time", "1 hour"), "province").agg(F.count(F.lit(1)).alias("visits"))
    rows = counts.select(F.col("window.start").alias("hour_start"), "province", "visits")
    return _sink(rows, out_dir, "hours", trigger).outputMode("append").format("parquet").option(
        "path", f"{out_dir}/hours"
    ).start()


def visits_by_province_watermarked_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Closed hourly province counts; hours still open at the end are not in the result yet."""
    target = out_dir or run_folder(spark, "visits_by_province_watermarked_stream")
    run_to_end(start_visits_by_province_watermarked_stream(spark, data_dir, target))
    schema = "hour_start TIMESTAMP, province STRING, visits BIGINT"
    return spark.read.schema(schema).parquet(f"{target}/hours")


# -- visit pages -----------------------------------------------------------------


def start_page_counts_stream(
    spark: SparkSession, data_dir: str, out_dir: str, trigger: Mapping = AVAILABLE_NOW
) -> StreamingQuery:
    """Running visits per page, appended to ``out_dir/changes`` after each batch."""
    lines = table_stream(spark, data_dir, "visit_log").select("line")
    counts = lines.groupBy(url_page(F.col("line")).alias("page")).agg(F.count(F.lit(1)).alias("visits"))
    return _sink(counts, out_dir, "pages", trigger).outputMode("update").foreachBatch(
        changelog_writer(f"{out_dir}/changes")
    ).start()


def page_counts_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Page visit counts maintained as visit URLs arrive; returns the current counts."""
    target = out_dir or run_folder(spark, "page_counts_stream")
    run_to_end(start_page_counts_stream(spark, data_dir, target))
    return latest_rows(spark, f"{target}/changes", ["page"], ["visits"], "page STRING, visits BIGINT, batch_id BIGINT")


_RANKING_SCHEMA = "subject STRING, page STRING, visits BIGINT, rank BIGINT, batch_id BIGINT"


def _ranking_writer(path: str, n: int):
    """Update the per-subject top ``n`` from each batch's changed page totals.

    Totals only grow, so a page outside a subject's top ``n`` whose total did
    not change cannot enter it: the new ranking is the top ``n`` of the
    previous ranking and the changed pages. Each version is written under
    ``batch_id=<id>`` (replaced on replay) and holds at most ``n`` rows per
    subject.
    """

    def write(changes: DataFrame, batch_id: int) -> None:
        spark = changes.sparkSession
        changes = changes.select("subject", "page", "visits").persist()
        versions = read_existing(spark, path, _RANKING_SCHEMA)
        candidates = changes
        if versions is not None:
            previous = latest_version(versions.where(F.col("batch_id") < batch_id))
            kept = previous.select("subject", "page", "visits").join(changes, ["subject", "page"], "left_anti")
            candidates = kept.unionByName(changes)
        ranked = top_n_per_group(candidates, ["subject"], _page_order(), n)
        ensure_checkpoint_dir(spark)
        ranked = ranked.checkpoint(eager=True)
        changes.unpersist()
        (
            ranked.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(path)
        )

    return write


def start_top_pages_per_subject_stream(
    spark: SparkSession, data_dir: str, out_dir: str, trigger: Mapping = AVAILABLE_NOW, n: int = 4
) -> StreamingQuery:
    """Per-subject top ``n`` pages, re-ranked after each batch into ``out_dir/ranking``."""
    visits = subject_pages(table_stream(spark, data_dir, "visit_log").select("line"))
    counts = visits.groupBy("subject", "page").agg(F.count(F.lit(1)).alias("visits"))
    return _sink(counts, out_dir, "ranking", trigger).outputMode("update").foreachBatch(
        _ranking_writer(f"{out_dir}/ranking", n)
    ).start()


def top_pages_per_subject_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each subject's four most visited pages, maintained as visit URLs arrive."""
    target = out_dir or run_folder(spark, "top_pages_per_subject_stream")
    run_to_end(start_top_pages_per_subject_stream(spark, data_dir, target))
    versions = read_existing(spark, f"{target}/ranking", _RANKING_SCHEMA)
    if versions is None:
        return spark.createDataFrame([], _RANKING_SCHEMA).drop("batch_id")
    return latest_version(versions).select("subject", "page", "visits", "rank")


# -- loading ---------------------------------------------------------------------


def start_ingest_access_log_stream(
    spark: SparkSession, data_dir: str, out_dir: str, trigger: Mapping = AVAILABLE_NOW
) -> tuple[StreamingQuery, StreamingQuery]:
    """Two file-sink queries: usable lines to ``typed`` (by event date), bad lines to ``quarantine``.

    File sinks commit each batch through their metadata log, so replays
    after a stop add nothing twice and readers see only committed files.
    """
    lines = table_stream(spark, data_dir, "access_log").select("line", "source_file", "received_at")
    classified = classify_access_lines(lines)
    typed = classified.where(F.col("reason").isNull()).select(*TYPED_COLUMNS)
    bad = classified.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
    typed_query = _sink(typed, out_dir, "typed", trigger).format("parquet").partitionBy("event_date").option(
        "path", f"{out_dir}/typed"
    ).start()
    bad_query = _sink(bad, out_dir, "quarantine", trigger).format("parquet").option(
        "path", f"{out_dir}/quarantine"
    ).start()
    return typed_query, bad_query


def ingest_access_log_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load arriving access lines into the typed table and quarantine; returns the typed table."""
    target = out_dir or run_folder(spark, "ingest_access_log_stream")
    for query in start_ingest_access_log_stream(spark, data_dir, target):
        run_to_end(query)
    return read_typed_access(spark, target)


_PASSED_SCHEMA = "line STRING, source_file STRING, received_at TIMESTAMP, received_date DATE, batch_id BIGINT"
_PASSED_COLUMNS = ["line", "source_file", "received_at"]


def _distinct_writer(path: str):
    """Write the rows of each batch that no earlier batch has passed on.

    A repeat carries the ``received_at`` of its first copy, so only the
    written rows of the days that the batch touches are compared. Nothing is
    kept in state, and rows may arrive as late as they like. A replayed batch
    leaves out its own earlier output and replaces it.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        day = F.coalesce(utc_date(F.col("received_at")), F.lit("1970-01-01").cast("date"))
        rows = batch.dropDuplicates(_PASSED_COLUMNS).withColumn("received_date", day)
        passed = read_existing(spark, path, _PASSED_SCHEMA)
        if passed is not None:
            days = [row[0] for row in rows.select("received_date").distinct().collect()]
            earlier = passed.where(F.col("received_date").isin(days) & (F.col("batch_id") != batch_id)).alias("earlier")
            same = [F.col(f"now.{name}").eqNullSafe(F.col(f"earlier.{name}")) for name in _PASSED_COLUMNS]
            rows = rows.alias("now").join(earlier, same, "left_anti")
        (
            rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("received_date", "batch_id")
            .parquet(path)
        )

    return write


def start_dedupe_access_stream(
    spark: SparkSession, data_dir: str, out_dir: str, trigger: Mapping = AVAILABLE_NOW
) -> StreamingQuery:
    """Pass each distinct ``(line, source_file, received_at)`` on once, to ``out_dir/rows``, however late it comes."""
    lines = table_stream(spark, data_dir, "access_log").select(*_PASSED_COLUMNS)
    return _sink(lines, out_dir, "rows", trigger).foreachBatch(_distinct_writer(f"{out_dir}/rows")).start()


def dedupe_access_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Access rows with re-shipped repeats dropped as they arrive; returns the rows passed on."""
    target = out_dir or run_folder(spark, "dedupe_access_stream")
    run_to_end(start_dedupe_access_stream(spark, data_dir, target))
    passed = read_existing(spark, f"{target}/rows", _PASSED_SCHEMA)
    rows = spark.createDataFrame([], _PASSED_SCHEMA) if passed is None else passed
    return rows.select(*_PASSED_COLUMNS)


# -- result table ----------------------------------------------------------------

_TABLE_SCHEMA = "province STRING, visits BIGINT, id BIGINT, batch_id BIGINT"


def _table_writer(path: str, initial: DataFrame, url: str | None, table: str, properties):
    """Upsert each batch's changed province totals into the result table.

    Without a JDBC ``url`` the table is kept as versions under ``path``
    (``batch_id=<id>``, replaced on replay), starting from ``initial``. With a
    ``url`` the live table is read, merged and rewritten after each batch.
    """

    def write(changes: DataFrame, batch_id: int) -> None:
        spark = changes.sparkSession
        fresh = changes.select("province", "visits")
        if url is not None:
            current = spark.read.jdbc(url, table, properties=dict(properties or {}))
            merged = upsert_of(fresh, current.select("id", "province", "visits"))
            ensure_checkpoint_dir(spark)
            replace_rows(merged.checkpoint(eager=True), url, table, properties)
            return
        versions = read_existing(spark, path, _TABLE_SCHEMA)
        earlier = None if versions is None else versions.where(F.col("batch_id") < batch_id)
        if earlier is None or earlier.isEmpty():
            current = initial.select("id", "province", "visits")
        else:
            current = latest_version(earlier).select("id", "province", "visits")
        merged = upsert_of(fresh, current)
        ensure_checkpoint_dir(spark)
        (
            merged.checkpoint(eager=True)
            .withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(path)
        )

    return write


def start_visits_by_province_to_table_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    trigger: Mapping = AVAILABLE_NOW,
    url: str | None = None,
    table: str = "province_visits",
    properties: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Running province totals upserted into the result table after each batch."""
    index = rule_index(spark, data_dir)
    lines = client_numbers(table_stream(spark, data_dir, "access_log").select("line"))
    counts = lookup_ranges(lines, "ip_num", index).groupBy("province").agg(F.count(F.lit(1)).alias("visits"))
    initial = read_table(spark, data_dir, "visit_tallies")
    return _sink(counts, out_dir, "table", trigger).outputMode("update").foreachBatch(
        _table_writer(f"{out_dir}/table", initial, url, table, properties)
    ).start()


def visits_by_province_to_table_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The result table after all arrived lines were upserted batch by batch."""
    target = out_dir or run_folder(spark, "visits_by_province_to_table_stream")
    run_to_end(start_visits_by_province_to_table_stream(spark, data_dir, target))
    versions = read_existing(spark, f"{target}/table", _TABLE_SCHEMA)
    if versions is None:
        initial = read_table(spark, data_dir, "visit_tallies")
        return upsert_of(initial.limit(0).select("province", "visits"), initial)
    return latest_version(versions).select("province", "visits", "id")
