"""Column expressions: IPv4 numbers, URL parts, compact times, product fields, delimited fields."""

from __future__ import annotations

import datetime as dt
import ipaddress

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logscope.functions import (
    compact_utc_time,
    field,
    ipv4_number,
    ipv4_prefix16,
    ipv4_text,
    product_fields,
    split_fields,
    url_page,
    url_subject,
    utc_date,
    utc_hour,
)
from logscope.functions.fields import leading_field


def _one_column(spark, values, expr, dtype="string"):
    frame = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in frame.select(expr(F.col("v"))).collect()]


def test_ipv4_number_valid_and_malformed(spark):
    cases = {
        "1.0.1.0": 16777472,
        "010.0.0.1": 167772161,
        "10.0.0.1": 167772161,
        "0.0.0.0": 0,
        "255.255.255.255": 4294967295,
        "128.1.0.0": 2147549184,
        "1.2.3": None,
        "1.1.1.256": None,
        "1.2.3.4.": None,
        "a.b.c.d": None,
        "::1": None,
        "2001:db8::5": None,
        "": None,
        " 1.2.3.4": None,
        "10.0.0.1 ": None,
        "1.2.3.0004": None,
        None: None,
    }
    got = _one_column(spark, list(cases), ipv4_number)
    assert dict(zip(cases, got)) == cases


@settings(max_examples=40, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=2**32 - 1), min_size=1, max_size=30))
def test_ipv4_number_matches_python_ipaddress(spark, numbers):
    texts = [str(ipaddress.IPv4Address(n)) for n in numbers]
    assert _one_column(spark, texts, ipv4_number) == numbers
    assert _one_column(spark, numbers, ipv4_text, "bigint") == texts


def test_ipv4_prefix16(spark):
    assert _one_column(spark, [167772161, 4294967295], ipv4_prefix16, "bigint") == ["10.0", "255.255"]


def test_url_page_and_subject_rules(spark):
    cases = [
        ("https://blog.x.example.com/en/853/", "blog", ""),
        ("http://a.example.com/c?x=1#t", "a", "c?x=1#t"),
        ("http://a.example.com/c?x=/y", "a", "y"),
        ("http://user@Big.example.com:80/c", "Big", "c"),
        ("http://my_sub.example.com/c d", "my_sub", "c d"),
        ("http://a.example.com", None, "a.example.com"),
        ("nourl", None, "nourl"),
        ("", None, ""),
        ("  http://a.example.com/x", None, "x"),
        ("http://www.example.com/p", "www", "p"),
        ("http://Datalab.example.com/p", "Datalab", "p"),
    ]
    frame = spark.createDataFrame([(c[0],) for c in cases], "line string")
    rows = frame.select(url_subject(F.col("line")), url_page(F.col("line"))).collect()
    assert [(r[0], r[1]) for r in rows] == [(c[1], c[2]) for c in cases]


def test_compact_utc_time_rejects_unreal_times(spark):
    values = ["20261201000037", "20261232000000", "20260230120000", "20261201240000", "2026120100003", "x0261201000037"]
    got = _one_column(spark, values, compact_utc_time)
    assert got[0] == dt.datetime(2026, 12, 1, 0, 0, 37)
    assert got[1:] == [None] * 5


def test_utc_date_and_hour_ignore_session_time_zone(spark):
    frame = spark.createDataFrame([("20261201233037",)], "t string").select(compact_utc_time(F.col("t")).alias("ts"))
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        row = frame.select(utc_date(F.col("ts")).alias("d"), F.unix_micros(utc_hour(F.col("ts"))).alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert row["d"] == dt.date(2026, 12, 1)
    assert row["h"] == int(dt.datetime(2026, 12, 1, 23, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000


def test_product_fields_strict_split(spark):
    lines = ["lamp 31 80", "rug 12.10 80", "a 2.0", "a x 1", "a 2.0 7.5", "a  2.0 7", "a 2.0 7 extra", "a 1.0 3000000000", " 1.0 3", "ß_1 1.5 -3"]
    frame = spark.createDataFrame([(x,) for x in lines], "line string")
    ok, name, price, amount = product_fields(F.col("line"))
    rows = frame.select(ok, name, price, amount).collect()
    assert [tuple(r) for r in rows] == [
        (True, "lamp", 31.0, 80),
        (True, "rug", 12.1, 80),
        (False, None, None, None),
        (False, None, None, None),
        (False, None, None, None),
        (False, None, None, None),
        (False, None, None, None),
        (False, None, None, None),
        (False, None, None, None),
        (True, "ß_1", 1.5, -3),
    ]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet="ab|.é ", max_size=12), min_size=1, max_size=25))
def test_leading_field_equals_split_field(spark, lines):
    frame = spark.createDataFrame([(x,) for x in lines], "line string")
    parts = split_fields(F.col("line"), "|")
    rows = frame.select(
        leading_field(F.col("line"), "|", 0), field(parts, 0), leading_field(F.col("line"), "|", 1), field(parts, 1)
    ).collect()
    for r in rows:
        assert r[0] == r[1] and r[2] == r[3]


def test_split_keeps_trailing_empty_fields_and_quotes(spark):
    frame = spark.createDataFrame([('a|"b|',)], "line string")
    assert frame.select(split_fields(F.col("line"), "|")).first()[0] == ["a", '"b', ""]


def test_a_trailing_line_break_is_not_part_of_a_valid_field(spark):
    # Invented values, each followed by the line ends that a collector may leave.
    rows = [(ending,) for ending in ("", "\r", "\n", "\r\n")]
    end = F.col("ending")
    found = spark.createDataFrame(rows, "ending string").select(
        ipv4_number(F.concat(F.lit("1.2.3.4"), end)).isNotNull(),
        compact_utc_time(F.concat(F.lit("20261201233037"), end)).isNotNull(),
        product_fields(F.concat(F.lit("lamp 31 80"), end))[0],
    )
    assert [tuple(row) for row in found.collect()] == [(True,) * 3] + [(False,) * 3] * 3
