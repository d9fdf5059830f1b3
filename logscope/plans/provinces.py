"""Jobs that attribute access-log lines to provinces through the IPv4 range rules.

Every job here reads the raw ``access_log`` and ``ip_rules`` tables from a
data folder. Rules are parsed from their text, malformed rule lines are
skipped, identical rules count once, and overlapping rules stop the job
(:class:`logscope.operators.OverlappingRulesError`). A line whose address is
missing, invalid or covered by no rule belongs to the province ``unknow``.

Plan shape. With a rule index below the broadcast limit (the usual case:
about 100,000 rules expand to well under 10 MB), the lookup is a broadcast
hash join inside the scan stage and counts leave each task already
partially aggregated, so the only shuffle carries one row per province per
task. When the rules must stay distributed, lines are first reduced to one
row per address (map-side combine absorbs a gateway address carrying a
tenth of all lines) and only those rows are shuffled to meet the rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logscope.functions.fields import field, split_fields
from logscope.functions.ipv4 import ipv4_prefix16, ipv4_text
from logscope.functions.times import utc_date, utc_hour
from logscope.operators.ranges import RangeIndex, build_range_index, lookup_ranges
from logscope.operators.ranking import top_k, top_n_per_group
from logscope.operators.records import client_numbers, parse_access_lines, well_formed_rules
from logscope.operators.summaries import frequent_values
from logscope.plans.sql_parts import ACCESS_CTE, ATTRIBUTED_CTE, RULES_CTE, with_ctes
from logscope.sources.tables import read_table

_BASE = with_ctes(RULES_CTE, ACCESS_CTE, ATTRIBUTED_CTE)

BIN_COPIES = 16


def rule_index(spark: SparkSession, data_dir: str, allow_broadcast: bool = True) -> RangeIndex:
    """Parse, check and index the rules of ``data_dir``."""
    rules = well_formed_rules(read_table(spark, data_dir, "ip_rules"), distinct=False)
    return build_range_index(rules, allow_broadcast=allow_broadcast)


def access_numbers(spark: SparkSession, data_dir: str, *keep: str) -> DataFrame:
    """Access lines as ``ip_num`` plus the ``keep`` columns of the raw table."""
    lines = read_table(spark, data_dir, "access_log").select("line", *keep)
    return client_numbers(lines).select("ip_num", *keep)


def access_events(spark: SparkSession, data_dir: str, *keep: str) -> DataFrame:
    """Access lines as ``ip_num, event_time`` plus the ``keep`` columns."""
    lines = read_table(spark, data_dir, "access_log").select("line", *keep)
    return parse_access_lines(lines).select("ip_num", "event_time", *keep)


def province_rollup(
    lines: DataFrame,
    index: RangeIndex,
    keys: tuple[str, ...] = (),
    distinct_ips: bool = False,
    approx_rsd: float | None = None,
    sum_of: str | None = None,
) -> DataFrame:
    """Count lines (``visits``) per ``province`` and ``keys``; lines carry ``ip_num``.

    ``distinct_ips`` adds the exact number of distinct valid address numbers
    and ``approx_rsd`` an HyperLogLog++ estimate of it (``distinct_ips_est``);
    ``sum_of`` names a numeric column whose total is added under the same name.
    With a broadcast index each line is looked up in its scan task; otherwise
    lines are first reduced to one row per (address, keys) before the
    shuffled lookup.
    """
    if index.broadcast:
        looked = lookup_ranges(lines, "ip_num", index)
        aggs: list[Column] = [F.count(F.lit(1)).alias("visits")]
        if distinct_ips:
            aggs.append(F.count_distinct("ip_num").alias("distinct_ips"))
        if sum_of is not None:
            aggs.append(F.sum(sum_of).alias(sum_of))
    else:
        partial = [F.count(F.lit(1)).alias("_lines")]
        if sum_of is not None:
            partial.append(F.sum(sum_of).alias(sum_of))
        reduced = lines.groupBy("ip_num", *keys).agg(*partial)
        looked = lookup_ranges(reduced, "ip_num", index)
        aggs = [F.sum("_lines").alias("visits")]
        if distinct_ips:
            aggs.append(F.count("ip_num").alias("distinct_ips"))
        if sum_of is not None:
            aggs.append(F.sum(sum_of).alias(sum_of))
    if approx_rsd is not None:
        aggs.append(F.approx_count_distinct("ip_num", approx_rsd).alias("distinct_ips_est"))
    return looked.groupBy("province", *keys).agg(*aggs)


def visits_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Access lines per province (``province, visits``); misses count as ``unknow``."""
    index = rule_index(spark, data_dir)
    return province_rollup(access_numbers(spark, data_dir), index)


VISITS_BY_PROVINCE_SQL = _BASE + "SELECT province, count(*) AS visits FROM attributed GROUP BY province"


def visits_by_province_large_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Province counts with the rules kept distributed (never broadcast).

    Lines are reduced to one row per address before a sort-merge join on the
    address bin, so neither side is ever gathered on one machine.
    """
    index = rule_index(spark, data_dir, allow_broadcast=False)
    return province_rollup(access_numbers(spark, data_dir), index)


def attribute_access_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every access line with ``ip_num`` and its province (``line, received_at, ip_num, province``)."""
    index = rule_index(spark, data_dir)
    lines = access_numbers(spark, data_dir, "line", "received_at")
    return lookup_ranges(lines, "ip_num", index).select("line", "received_at", "ip_num", "province")


ATTRIBUTE_ACCESS_LINES_SQL = _BASE + "SELECT line, received_at, ip_num, province FROM attributed"


def attribute_access_lines_large_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every access line with its province, the rules staying distributed.

    Lines meet the rule bins in a sort-merge join. Each bin comes in
    ``BIN_COPIES`` copies among which its lines are dealt, so a very busy address
    is spread over as many tasks. Lines without a valid address match no bin
    and are spread over all tasks.
    """
    index = rule_index(spark, data_dir, allow_broadcast=False)
    lines = access_numbers(spark, data_dir, "line", "received_at")
    return lookup_ranges(lines, "ip_num", index, spread=BIN_COPIES).select("line", "received_at", "ip_num", "province")


ATTRIBUTE_ACCESS_LINES_LARGE_RULES_SQL = ATTRIBUTE_ACCESS_LINES_SQL


def visits_by_province_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per UTC event date and province; lines without a valid time have a NULL date."""
    index = rule_index(spark, data_dir)
    lines = access_events(spark, data_dir).withColumn("event_date", utc_date(F.col("event_time")))
    out = province_rollup(lines.select("ip_num", "event_date"), index, keys=("event_date",))
    return out.select("event_date", "province", "visits")


VISITS_BY_PROVINCE_DAILY_SQL = _BASE + (
    "SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date, province, count(*) AS visits "
    "FROM attributed GROUP BY ALL"
)


def visits_by_province_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per UTC event hour and province; lines without a valid time are left out."""
    index = rule_index(spark, data_dir)
    lines = access_events(spark, data_dir).where(F.col("event_time").isNotNull())
    lines = lines.select("ip_num", utc_hour(F.col("event_time")).alias("hour_start"))
    out = province_rollup(lines, index, keys=("hour_start",))
    return out.select("hour_start", "province", "visits")


VISITS_BY_PROVINCE_HOURLY_SQL = _BASE + (
    "SELECT timezone('UTC', date_trunc('hour', timezone('UTC', event_time))) AS hour_start, province, "
    "count(*) AS visits FROM attributed WHERE event_time IS NOT NULL GROUP BY ALL"
)


def province_visit_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each province's lines and their share of all access lines.

    The total comes from a window over the per-province counts, one row
    per province named by the rules plus ``unknow``, so the log is scanned
    once and the window's single partition is bounded by the rule set.
    """
    counts = visits_by_province(spark, data_dir)
    total = F.sum("visits").over(Window.partitionBy())
    return counts.select("province", "visits", (F.col("visits") / total).alias("share"))


PROVINCE_VISIT_SHARE_SQL = _BASE + (
    "SELECT province, count(*) AS visits, count(*) / sum(count(*)) OVER () AS share "
    "FROM attributed GROUP BY province"
)


def top_provinces(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` provinces with the most lines, numbered by visits then name."""
    counts = visits_by_province(spark, data_dir)
    return top_k(counts, [F.col("visits").desc(), F.col("province").asc()], k).select(
        "province", "visits", "position"
    )


TOP_PROVINCES_SQL = _BASE + (
    "SELECT * FROM (SELECT province, count(*) AS visits, "
    "row_number() OVER (ORDER BY count(*) DESC, province) AS position FROM attributed GROUP BY province) "
    "WHERE position <= 5"
)


def distinct_ips_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and distinct valid address numbers per province."""
    index = rule_index(spark, data_dir)
    return province_rollup(access_numbers(spark, data_dir), index, distinct_ips=True)


DISTINCT_IPS_BY_PROVINCE_SQL = _BASE + (
    "SELECT province, count(*) AS visits, count(DISTINCT ip_num) AS distinct_ips FROM attributed GROUP BY province"
)


def approx_distinct_ips_by_province(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact lines and a HyperLogLog++ estimate of distinct addresses per province.

    Memory per province is fixed by ``rsd`` (relative standard deviation);
    at 0.01 the 5% tolerance is five standard deviations.
    """
    index = rule_index(spark, data_dir)
    out = province_rollup(access_numbers(spark, data_dir), index, approx_rsd=rsd)
    return out.select("province", "visits", F.col("distinct_ips_est").cast("long"))


def sampled_visits_by_province(
    spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 20261201
) -> DataFrame:
    """Province counts estimated from a Bernoulli sample of the access lines.

    Each line enters the sample independently with probability ``fraction``
    (the sample is taken in the scan, before the lookup); the same seed and
    input give the same rows.
    """
    index = rule_index(spark, data_dir)
    sample = access_numbers(spark, data_dir).sample(withReplacement=False, fraction=fraction, seed=seed)
    out = province_rollup(sample, index)
    return out.select(
        "province",
        F.col("visits").alias("sampled_lines"),
        (F.col("visits") / F.lit(fraction)).alias("visits_est"),
    )


def _address_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per valid address number (``ip_num, visits``), partially combined per task."""
    lines = access_numbers(spark, data_dir).where(F.col("ip_num").isNotNull())
    return lines.groupBy("ip_num").agg(F.count(F.lit(1)).alias("visits"))


def top_ips_overall(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` addresses with the most lines, with canonical text and province."""
    index = rule_index(spark, data_dir)
    best = top_k(_address_counts(spark, data_dir), [F.col("visits").desc(), F.col("ip_num").asc()], k)
    looked = lookup_ranges(best, "ip_num", index)
    return looked.select("ip_num", ipv4_text(F.col("ip_num")).alias("ip"), "province", "visits", "position")


TOP_IPS_OVERALL_SQL = _BASE + (
    "SELECT ip_num, CONCAT_WS('.', ip_num // 16777216, (ip_num // 65536) % 256, (ip_num // 256) % 256, ip_num % 256) AS ip, "
    "province, visits, position FROM (SELECT ip_num, any_value(province) AS province, count(*) AS visits, "
    "row_number() OVER (ORDER BY count(*) DESC, ip_num) AS position FROM attributed WHERE ip_num IS NOT NULL "
    "GROUP BY ip_num) WHERE position <= 10"
)


def top_ips_per_province(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Each province's ``n`` busiest addresses, ranked by lines then number."""
    index = rule_index(spark, data_dir)
    looked = lookup_ranges(_address_counts(spark, data_dir), "ip_num", index)
    ranked = top_n_per_group(looked, ["province"], [F.col("visits").desc(), F.col("ip_num").asc()], n)
    return ranked.select("province", "ip_num", ipv4_text(F.col("ip_num")).alias("ip"), "visits", "rank")


TOP_IPS_PER_PROVINCE_SQL = _BASE + (
    "SELECT province, ip_num, CONCAT_WS('.', ip_num // 16777216, (ip_num // 65536) % 256, (ip_num // 256) % 256, "
    "ip_num % 256) AS ip, visits, rank FROM (SELECT province, ip_num, count(*) AS visits, "
    "row_number() OVER (PARTITION BY province ORDER BY count(*) DESC, ip_num) AS rank FROM attributed "
    "WHERE ip_num IS NOT NULL GROUP BY province, ip_num) WHERE rank <= 3"
)


def unmatched_ip_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid addresses that no rule covers, per /16 prefix: lines and distinct addresses."""
    index = rule_index(spark, data_dir)
    looked = lookup_ranges(_address_counts(spark, data_dir), "ip_num", index, default=None)
    misses = looked.where(F.col("province").isNull())
    return misses.groupBy(ipv4_prefix16(F.col("ip_num")).alias("prefix")).agg(
        F.sum("visits").alias("visits"), F.count(F.lit(1)).alias("distinct_ips")
    )


UNMATCHED_IP_PREFIXES_SQL = _BASE + (
    "SELECT CONCAT_WS('.', ip_num // 16777216, (ip_num // 65536) % 256) AS prefix, count(*) AS visits, "
    "count(DISTINCT ip_num) AS distinct_ips FROM attributed WHERE ip_num IS NOT NULL AND missed GROUP BY 1"
)


def visits_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and distinct addresses per rule that covers at least one address seen."""
    index = rule_index(spark, data_dir)
    looked = lookup_ranges(_address_counts(spark, data_dir), "ip_num", index, default=None, keep_bounds=True)
    hits = looked.where(F.col("start_ip").isNotNull())
    return hits.groupBy("start_ip", "end_ip", "province").agg(
        F.sum("visits").alias("visits"), F.count(F.lit(1)).alias("distinct_ips")
    )


VISITS_BY_RULE_SQL = _BASE + (
    "SELECT start_ip, end_ip, province, count(*) AS visits, count(DISTINCT ip_num) AS distinct_ips "
    "FROM attributed WHERE NOT missed GROUP BY ALL"
)


def visits_by_source_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shipped log file: lines, re-shipped repeats and lines attributed to ``unknow``.

    Lines are first combined into distinct ``(source_file, line,
    received_at)`` rows with their multiplicity; repeats and lookups are
    then computed on those rows only.
    """
    index = rule_index(spark, data_dir)
    rows = read_table(spark, data_dir, "access_log").select("source_file", "line", "received_at")
    distinct_rows = rows.groupBy("source_file", "line", "received_at").agg(F.count(F.lit(1)).alias("_n"))
    looked = lookup_ranges(client_numbers(distinct_rows), "ip_num", index)
    return looked.groupBy("source_file").agg(
        F.sum("_n").alias("lines"),
        F.sum(F.col("_n") - 1).alias("repeated_rows"),
        F.coalesce(F.sum(F.when(F.col("province") == "unknow", F.col("_n"))), F.lit(0)).alias("unknow_lines"),
    )


VISITS_BY_SOURCE_FILE_SQL = _BASE + (
    "SELECT source_file, count(*) AS lines, count(*) - count(DISTINCT (line, received_at)) AS repeated_rows, "
    "count(*) FILTER (WHERE province = 'unknow') AS unknow_lines FROM attributed GROUP BY source_file"
)


def province_visits_day_over_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily lines per province with the previous day's count and the change.

    Every date between a province's first and last event date gets a row,
    with 0 visits on days without lines. The per-province window only spans
    that province's dates.
    """
    index = rule_index(spark, data_dir)
    lines = access_events(spark, data_dir).where(F.col("event_time").isNotNull())
    lines = lines.select("ip_num", utc_date(F.col("event_time")).alias("event_date"))
    daily = province_rollup(lines, index, keys=("event_date",))
    spans = daily.groupBy("province").agg(F.min("event_date").alias("_first"), F.max("event_date").alias("_last"))
    calendar = spans.select("province", F.explode(F.sequence("_first", "_last")).alias("event_date"))
    filled = calendar.join(daily, ["province", "event_date"], "left").withColumn(
        "visits", F.coalesce(F.col("visits"), F.lit(0)).cast("long")
    )
    order = Window.partitionBy("province").orderBy("event_date")
    prev = F.lag("visits").over(order)
    return filled.select(
        "province", "event_date", "visits", prev.alias("prev_visits"), (F.col("visits") - prev).alias("change")
    )


PROVINCE_VISITS_DAY_OVER_DAY_SQL = _BASE + r"""
, daily AS (
  SELECT province, CAST(timezone('UTC', event_time) AS DATE) AS event_date, count(*) AS visits
  FROM attributed WHERE event_time IS NOT NULL GROUP BY ALL
), spans AS (
  SELECT province, min(event_date) AS lo, max(event_date) AS hi FROM daily GROUP BY province
), calendar AS (
  SELECT province, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS event_date FROM spans
), filled AS (
  SELECT c.province, c.event_date, coalesce(d.visits, 0) AS visits
  FROM calendar c LEFT JOIN daily d ON c.province = d.province AND c.event_date = d.event_date
)
SELECT province, event_date, visits,
       lag(visits) OVER (PARTITION BY province ORDER BY event_date) AS prev_visits,
       visits - lag(visits) OVER (PARTITION BY province ORDER BY event_date) AS change
FROM filled"""


def approx_heavy_hitter_ips(
    spark: SparkSession, data_dir: str, share: float = 0.01, capacity: int = 2000
) -> DataFrame:
    """Addresses carrying at least ``share`` of all valid-address lines, from bounded summaries.

    Each task keeps at most ``capacity`` counters (see
    :mod:`logscope.operators.summaries`), so estimates undercount by at most
    N / (capacity + 1). Reporting estimates of at least three quarters of
    the threshold keeps every true heavy hitter and no address below half of it.
    """
    numbers = access_numbers(spark, data_dir)
    summary = frequent_values(numbers, "ip_num", capacity)
    cutoff = F.lit(0.75 * share) * F.col("total")
    hits = summary.where((F.col("est") > 0) & (F.col("est") >= cutoff))
    return hits.select(
        F.col("value").alias("ip_num"), ipv4_text(F.col("value")).alias("ip"), F.col("est").alias("est_visits")
    )


def _access_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Access lines as ``ip_num``, ``event_time`` and the split fields ``_f``."""
    lines = read_table(spark, data_dir, "access_log").select("line")
    parsed = parse_access_lines(lines)
    return parsed.select("ip_num", "event_time", split_fields(F.col("line"), "|").alias("_f"))


def status_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per province and HTTP status class (``2xx`` ... ``5xx``) from field 4.

    A missing field or a status that is not three digits starting 1-5 has
    a NULL class; every line counts once.
    """
    index = rule_index(spark, data_dir)
    status = field(F.col("_f"), 4)
    klass = F.when(status.rlike(r"^[1-5][0-9][0-9]\z"), F.concat(F.substring(status, 1, 1), F.lit("xx")))
    lines = _access_fields(spark, data_dir).select("ip_num", klass.alias("status_class"))
    out = province_rollup(lines, index, keys=("status_class",))
    return out.select("province", "status_class", "visits")


STATUS_BY_PROVINCE_SQL = _BASE + r"""
, statuses AS (
  SELECT province, string_split(line, '|')[5] AS status FROM attributed
)
SELECT province, CASE WHEN regexp_full_match(status, '[1-5][0-9][0-9]') THEN substr(status, 1, 1) || 'xx' END
       AS status_class, count(*) AS visits
FROM statuses GROUP BY ALL"""


def bytes_by_province_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and bytes served (field 5) per UTC event day and province.

    Lines without a valid event time are left out; a byte count that is
    not plain digits adds nothing to ``bytes`` but the line still counts.
    """
    index = rule_index(spark, data_dir)
    size_text = field(F.col("_f"), 5)
    size = F.when(size_text.rlike(r"^[0-9]{1,18}\z"), size_text.try_cast("long"))
    lines = _access_fields(spark, data_dir).where(F.col("event_time").isNotNull())
    lines = lines.select("ip_num", utc_date(F.col("event_time")).alias("event_date"), size.alias("bytes"))
    out = province_rollup(lines, index, keys=("event_date",), sum_of="bytes")
    return out.select("event_date", "province", "visits", "bytes")


BYTES_BY_PROVINCE_DAILY_SQL = _BASE + r"""
, sized AS (
  SELECT province, event_time, string_split(line, '|')[6] AS size FROM attributed WHERE event_time IS NOT NULL
)
SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date, province, count(*) AS visits,
       sum(CASE WHEN regexp_full_match(size, '[0-9]{1,18}') THEN TRY_CAST(size AS BIGINT) END) AS bytes
FROM sized GROUP BY 1, 2"""
