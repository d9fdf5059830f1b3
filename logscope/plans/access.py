"""Jobs that parse, clean and load the raw access log.

An access line is pipe-delimited: field 0 is the event time
(``yyyyMMddHHmmss``, UTC) and field 1 the client IPv4 address. A line is
usable when it has a separator, a valid address and a valid time; other
lines go to a quarantine table with the first reason that applies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.functions.fields import field, split_fields
from logscope.functions.ipv4 import ipv4_number
from logscope.functions.times import utc_date
from logscope.operators.records import access_line_reason, parse_access_lines as parse_access_fields
from logscope.plans.sql_parts import ACCESS_CTE, with_ctes
from logscope.sources.storage import run_folder
from logscope.sources.tables import read_table

_BASE = with_ctes(ACCESS_CTE)
ACCESS_COLUMNS = ("line", "source_file", "received_at")
TYPED_COLUMNS = ("event_time", "event_date", "ip", "ip_num", "source_file", "received_at")
QUARANTINE_COLUMNS = ("line", "source_file", "received_at", "reason")


def _access(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, "access_log").select(*(columns or ACCESS_COLUMNS))


def parse_access_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every access line with ``event_time``, ``ip`` (field 1 text) and ``ip_num``."""
    parsed = parse_access_fields(_access(spark, data_dir, "line", "received_at"))
    return parsed.select("line", "received_at", "event_time", "ip", "ip_num")


PARSE_ACCESS_LINES_SQL = _BASE + "SELECT line, received_at, event_time, ip, ip_num FROM access"


def ip_to_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct address text with its number (NULL if invalid) and line count.

    Counting happens on the text before it is converted, so each distinct
    text is parsed once, after the per-task partial counts.
    """
    ips = _access(spark, data_dir, "line").select(field(split_fields(F.col("line"), "|"), 1).alias("ip"))
    counts = ips.where(F.col("ip").isNotNull()).groupBy("ip").agg(F.count(F.lit(1)).alias("lines"))
    return counts.select("ip", ipv4_number(F.col("ip")).alias("ip_num"), "lines")


IP_TO_NUMBER_SQL = _BASE + "SELECT ip, any_value(ip_num) AS ip_num, count(*) AS lines FROM access WHERE ip IS NOT NULL GROUP BY ip"


def classify_access_lines(lines: DataFrame) -> DataFrame:
    """Access rows with typed columns and ``reason`` (NULL for usable rows)."""
    parsed = parse_access_fields(lines)
    reason = access_line_reason(F.col("line"), F.col("ip_num"), F.col("event_time"))
    return parsed.withColumn("reason", reason).withColumn("event_date", utc_date(F.col("event_time")))


def quarantine_bad_access_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Access rows lacking a separator, a valid address or a valid time, with the reason."""
    classified = classify_access_lines(_access(spark, data_dir))
    return classified.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


QUARANTINE_BAD_ACCESS_LINES_SQL = _BASE + (
    "SELECT line, source_file, received_at, CASE WHEN NOT has_separator THEN 'no_separator' "
    "WHEN ip_num IS NULL THEN 'bad_address' ELSE 'bad_time' END AS reason FROM access "
    "WHERE NOT has_separator OR ip_num IS NULL OR event_time IS NULL"
)


def dedupe_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct ``(line, source_file, received_at)``; NULL equals NULL."""
    return _access(spark, data_dir).dropDuplicates(list(ACCESS_COLUMNS))


DEDUPE_ACCESS_LOG_SQL = "SELECT DISTINCT line, source_file, received_at FROM access_log"


def ingest_access_lines(lines: DataFrame, out_dir: str) -> None:
    """Load access rows into ``out_dir/typed`` (partitioned by event date) and ``out_dir/quarantine``.

    Both writes overwrite what was there. A failure may leave them empty or only
    one of them new, and a rerun then rebuilds both from the log. The log arrives roughly in time order, so each
    scan task holds lines of one or two event dates and writes that many
    files; no shuffle of the log is needed to keep files few.
    """
    classified = classify_access_lines(lines)
    typed = classified.where(F.col("reason").isNull()).select(*TYPED_COLUMNS)
    typed.write.mode("overwrite").partitionBy("event_date").parquet(f"{out_dir}/typed")
    classified.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS).write.mode("overwrite").parquet(
        f"{out_dir}/quarantine"
    )


def read_typed_access(spark: SparkSession, out_dir: str) -> DataFrame:
    """The typed access table written by :func:`ingest_access_lines`, in its column order."""
    schema = "event_time TIMESTAMP, ip STRING, ip_num BIGINT, source_file STRING, received_at TIMESTAMP, event_date DATE"
    return spark.read.schema(schema).parquet(f"{out_dir}/typed").select(*TYPED_COLUMNS)


def ingest_access_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the access log into a typed table partitioned by event date; return the table."""
    target = out_dir or run_folder(spark, "access_ingest")
    ingest_access_lines(_access(spark, data_dir), target)
    return read_typed_access(spark, target)


INGEST_ACCESS_LOG_SQL = _BASE + (
    "SELECT event_time, CAST(timezone('UTC', event_time) AS DATE) AS event_date, ip, ip_num, source_file, "
    "received_at FROM access WHERE has_separator AND ip_num IS NOT NULL AND event_time IS NOT NULL"
)


def late_access_lines_by_day(spark: SparkSession, data_dir: str, late_after_seconds: int = 3600) -> DataFrame:
    """Per UTC event day: lines, lines arriving over an hour late, and the largest delay in seconds."""
    parsed = parse_access_fields(_access(spark, data_dir, "line", "received_at"))
    timed = parsed.where(F.col("event_time").isNotNull())
    delay_us = F.unix_micros("received_at") - F.unix_micros("event_time")
    timed = timed.select(utc_date(F.col("event_time")).alias("event_date"), delay_us.alias("_delay"))
    return timed.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("_delay") > F.lit(late_after_seconds * 1_000_000)).cast("long").alias("late_lines"),
        F.floor(F.max("_delay") / F.lit(1_000_000)).cast("long").alias("max_delay_seconds"),
    )


LATE_ACCESS_LINES_BY_DAY_SQL = _BASE + (
    "SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date, count(*) AS lines, "
    "count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(event_time) > 3600000000) AS late_lines, "
    "CAST(floor(max(epoch_us(received_at) - epoch_us(event_time)) / 1000000) AS BIGINT) AS max_delay_seconds "
    "FROM access WHERE event_time IS NOT NULL GROUP BY 1"
)
