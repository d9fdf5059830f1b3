"""Turning raw text lines into typed records.

Each parser adds typed columns to the frame it receives and keeps the
original ones, so callers can copy through arrival times or source names
and can route malformed lines to a quarantine table instead of failing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logscope.functions.fields import field, leading_field, split_fields
from logscope.functions.ipv4 import ipv4_number
from logscope.functions.products import product_fields
from logscope.functions.times import compact_utc_time
from logscope.functions.urls import url_page, url_subject

ACCESS_SEPARATOR = "|"
RULE_SEPARATOR = "|"
MAX_IPV4 = 4294967295

# Reasons a rule line cannot be used, in the order they are checked.
RULE_REASONS = ("too_few_fields", "bad_start", "bad_end", "inverted", "empty_province")
# Reasons an access line cannot be loaded, in the order they are checked.
ACCESS_REASONS = ("no_separator", "bad_address", "bad_time")


def parse_access_lines(frame: DataFrame, line: str = "line") -> DataFrame:
    """Add ``event_time``, ``ip`` and ``ip_num`` parsed from pipe-delimited access lines.

    Field 0 is the event time as ``yyyyMMddHHmmss`` UTC (NULL unless valid),
    field 1 the client address text (NULL when the line has no separator),
    and ``ip_num`` its number (NULL unless a valid dotted IPv4 address).
    """
    text = F.col(line)
    staged = frame.withColumn("ip", leading_field(text, ACCESS_SEPARATOR, 1)).withColumn(
        "_time_text", leading_field(text, ACCESS_SEPARATOR, 0)
    )
    return (
        staged.withColumn("event_time", compact_utc_time(F.col("_time_text")))
        .withColumn("ip_num", ipv4_number(F.col("ip")))
        .drop("_time_text")
    )


def access_line_reason(line: Column, ip_num: Column, event_time: Column) -> Column:
    """First reason an access line is unusable, or NULL when it is usable."""
    return (
        F.when(~line.contains(ACCESS_SEPARATOR), F.lit("no_separator"))
        .when(ip_num.isNull(), F.lit("bad_address"))
        .when(event_time.isNull(), F.lit("bad_time"))
    )


def client_numbers(frame: DataFrame, line: str = "line") -> DataFrame:
    """Add only ``ip_num`` (the client address number) to access lines."""
    staged = frame.withColumn("_ip", leading_field(F.col(line), ACCESS_SEPARATOR, 1))
    return staged.withColumn("ip_num", ipv4_number(F.col("_ip"))).drop("_ip")


def _rule_fields(frame: DataFrame, line: str, keep: tuple[str, ...]) -> DataFrame:
    """Split rule lines and type the two bounds, as flat columns ``_n, _s, _e, _p``.

    A bound is NULL unless it is plain decimal digits no greater than the
    largest IPv4 number. Staging the typed fields as columns keeps each
    later check a small expression over them.
    """
    parts = split_fields(F.col(line), RULE_SEPARATOR)
    staged = frame.select(*keep, parts.alias("_f"))
    bounds = []
    for name, index in (("_s", 2), ("_e", 3)):
        text = field(F.col("_f"), index)
        value = text.try_cast("long")
        bounds.append(F.when(text.rlike(r"^[0-9]+\z") & (value <= MAX_IPV4), value).alias(name))
    return staged.select(
        *keep,
        F.size("_f").alias("_n"),
        *bounds,
        field(F.col("_f"), 6).alias("_p"),
    )


def parse_rule_lines(frame: DataFrame, line: str = "line") -> DataFrame:
    """Rule lines with ``start_ip``, ``end_ip``, ``province`` and ``reason``.

    Fields 2 and 3 are the inclusive bounds and field 6 the province, kept
    exactly as written. ``reason`` is NULL for a well-formed rule and
    otherwise the first failing check of :data:`RULE_REASONS`; the typed
    columns are NULL for malformed lines. All columns of ``frame`` are kept.
    """
    fields = _rule_fields(frame, line, tuple(frame.columns))
    s, e, p = F.col("_s"), F.col("_e"), F.col("_p")
    reason = (
        F.when(F.coalesce(F.col("_n"), F.lit(0)) < 7, F.lit("too_few_fields"))
        .when(s.isNull(), F.lit("bad_start"))
        .when(e.isNull(), F.lit("bad_end"))
        .when(s > e, F.lit("inverted"))
        .when(p == "", F.lit("empty_province"))
    )
    with_reason = fields.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    return with_reason.select(
        *frame.columns,
        "reason",
        F.when(ok, s).alias("start_ip"),
        F.when(ok, e).alias("end_ip"),
        F.when(ok, p).alias("province"),
    )


def well_formed_rules(rule_lines: DataFrame, line: str = "line", distinct: bool = True) -> DataFrame:
    """Well-formed rules ``(start_ip, end_ip, province)`` from raw rule lines.

    Malformed lines are skipped; with ``distinct`` identical rules count
    once however many lines carry them (the range index de-duplicates on
    its own partitioning, so it asks for ``distinct=False``). The checks
    are those of :func:`parse_rule_lines`, written as one flat filter.
    """
    fields = _rule_fields(rule_lines, line, ())
    s, e, p = F.col("_s"), F.col("_e"), F.col("_p")
    usable = (F.col("_n") >= 7) & (s <= e) & (p != "")
    rules = fields.where(usable).select(s.alias("start_ip"), e.alias("end_ip"), p.alias("province"))
    return rules.distinct() if distinct else rules


def parse_visit_urls(frame: DataFrame, line: str = "line") -> DataFrame:
    """Add ``subject`` (NULL when malformed), ``page`` and ``malformed`` to visit URLs."""
    return (
        frame.withColumn("subject", url_subject(F.col(line)))
        .withColumn("page", url_page(F.col(line)))
        .withColumn("malformed", F.col("subject").isNull())
    )


def subject_pages(visits: DataFrame, line: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Well-formed visits only, as ``subject, page`` plus the ``keep`` columns."""
    parsed = parse_visit_urls(visits.select(line, *keep), line)
    return parsed.where(~F.col("malformed")).select("subject", "page", *keep)


def parse_products(frame: DataFrame, line: str = "line") -> DataFrame:
    """Add ``name``, ``price``, ``amount`` and ``malformed`` to product report lines."""
    ok, name, price, amount = product_fields(F.col(line))
    return (
        frame.withColumn("name", name)
        .withColumn("price", price)
        .withColumn("amount", amount)
        .withColumn("malformed", ~ok)
    )


def well_formed_products(reports: DataFrame, line: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Well-formed product reports as ``name, price, amount`` plus the ``keep`` columns."""
    parsed = parse_products(reports.select(line, *keep), line)
    return parsed.where(~F.col("malformed")).select("name", "price", "amount", *keep)
