"""Jobs over the page-visit log: pages, subjects, rankings and data-quality checks.

A visit line is a URL such as ``http://datalab.example.com/intro``. The
page is the text after the last ``/`` (the whole line when there is none)
and the subject is the first label of the host; lines whose host cannot be
read are malformed and are set aside rather than failing a job. Each job
has a core function over a DataFrame of lines (column ``line``, plus
``seen_at`` where used) and a wrapper that reads ``visit_log`` from a data
folder, so the same logic runs on any table or text file of URLs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logscope.functions.times import utc_date, utc_hour
from logscope.functions.urls import url_page
from logscope.operators.ranking import number_rows, top_k, top_n_per_group
from logscope.operators.records import parse_visit_urls as parse_visit_fields
from logscope.operators.records import subject_pages
from logscope.operators.summaries import frequent_values
from logscope.plans.sql_parts import VISITS_CTE, with_ctes
from logscope.sources.storage import run_folder
from logscope.sources.tables import read_table

_BASE = with_ctes(VISITS_CTE)
def _page_order() -> list:
    """Ordering columns, built on call so importing needs no Spark session."""
    return [F.col("visits").desc(), F.col("page").asc()]


def _visit_lines(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, "visit_log").select("line", *columns)


# -- parsing -----------------------------------------------------------------


def parse_visit_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every visit line with ``subject`` (NULL when malformed), ``page`` and ``malformed``."""
    return parse_visit_fields(_visit_lines(spark, data_dir, "seen_at")).select(
        "line", "seen_at", "subject", "page", "malformed"
    )


PARSE_VISIT_URLS_SQL = _BASE + "SELECT line, seen_at, subject, page, subject IS NULL AS malformed FROM visits"


def malformed_visit_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct malformed visit lines with how often each occurs."""
    parsed = parse_visit_fields(_visit_lines(spark, data_dir))
    return parsed.where("malformed").groupBy("line").agg(F.count(F.lit(1)).alias("occurrences"))


MALFORMED_VISIT_URLS_SQL = _BASE + (
    "SELECT line, count(*) AS occurrences FROM visits WHERE subject IS NULL GROUP BY line"
)


# -- counts ------------------------------------------------------------------


def page_counts_of(lines: DataFrame) -> DataFrame:
    """Visits per page (``page, visits``) over all lines, malformed ones included."""
    return lines.groupBy(url_page(F.col("line")).alias("page")).agg(F.count(F.lit(1)).alias("visits"))


PAGE_COUNTS_SQL = _BASE + "SELECT page, count(*) AS visits FROM visits GROUP BY page"


def page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per page over the whole visit log; equal pages on different hosts are merged."""
    return page_counts_of(_visit_lines(spark, data_dir))


def page_popularity_of(lines: DataFrame) -> DataFrame:
    """Pages numbered by visits descending, then page ascending (``page, visits, position``)."""
    return number_rows(page_counts_of(lines), _page_order()).select("page", "visits", "position")


def page_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per page over the whole log, numbered from most to least visited."""
    return page_popularity_of(_visit_lines(spark, data_dir))


PAGE_POPULARITY_SQL = _BASE + (
    "SELECT page, count(*) AS visits, row_number() OVER (ORDER BY count(*) DESC, page) AS position "
    "FROM visits GROUP BY page"
)


def subject_page_counts_of(lines: DataFrame) -> DataFrame:
    """Visits per well-formed ``(subject, page)``; malformed lines are skipped."""
    return subject_pages(lines).groupBy("subject", "page").agg(F.count(F.lit(1)).alias("visits"))


def subject_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per subject and page; subjects keep their case."""
    return subject_page_counts_of(_visit_lines(spark, data_dir))


SUBJECT_PAGE_COUNTS_SQL = _BASE + "SELECT subject, page, count(*) AS visits FROM good_visits GROUP BY ALL"


def partition_by_subject_of(counts: DataFrame) -> DataFrame:
    """The same rows, hash-partitioned so that all rows of a subject share one partition.

    Two subjects may share a partition. This is the layout a per-subject
    consumer (such as a writer of one file per subject) needs; the rows and
    values are unchanged.
    """
    return counts.repartition("subject")


def partition_by_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subject and page visit counts, laid out with each subject in a single partition."""
    return partition_by_subject_of(subject_page_counts_of(_visit_lines(spark, data_dir)))


PARTITION_BY_SUBJECT_SQL = SUBJECT_PAGE_COUNTS_SQL


def distinct_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct subjects of well-formed visit lines."""
    return subject_pages(_visit_lines(spark, data_dir)).select("subject").distinct()


DISTINCT_SUBJECTS_SQL = _BASE + "SELECT DISTINCT subject FROM good_visits"


def visits_by_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits and distinct pages per subject.

    Counting distinct pages goes through the ``(subject, page)`` counts, so
    a subject holding a third of all visits is still combined per task
    before any shuffle.
    """
    counts = subject_page_counts_of(_visit_lines(spark, data_dir))
    return counts.groupBy("subject").agg(
        F.sum("visits").alias("visits"), F.count(F.lit(1)).alias("distinct_pages")
    )


VISITS_BY_SUBJECT_SQL = _BASE + (
    "SELECT subject, count(*) AS visits, count(DISTINCT page) AS distinct_pages FROM good_visits GROUP BY subject"
)


def visits_by_subject_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per UTC hour of ``seen_at`` and subject; rows without a time are left out."""
    visits = subject_pages(_visit_lines(spark, data_dir, "seen_at"), keep=("seen_at",))
    visits = visits.where(F.col("seen_at").isNotNull())
    return visits.groupBy(utc_hour(F.col("seen_at")).alias("hour_start"), "subject").agg(
        F.count(F.lit(1)).alias("visits")
    )


VISITS_BY_SUBJECT_HOURLY_SQL = _BASE + (
    "SELECT timezone('UTC', date_trunc('hour', timezone('UTC', seen_at))) AS hour_start, subject, "
    "count(*) AS visits FROM good_visits WHERE seen_at IS NOT NULL GROUP BY ALL"
)


def page_share_within_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page's share of its subject's visits.

    Subject totals are aggregated separately (one row per subject) and
    joined back, rather than a window that would put a hot subject's pages
    into one task.
    """
    counts = subject_page_counts_of(_visit_lines(spark, data_dir))
    totals = counts.groupBy("subject").agg(F.sum("visits").alias("_total"))
    return counts.join(totals, "subject").select(
        "subject", "page", "visits", (F.col("visits") / F.col("_total")).alias("share")
    )


PAGE_SHARE_WITHIN_SUBJECT_SQL = _BASE + (
    "SELECT subject, page, count(*) AS visits, count(*) / sum(count(*)) OVER (PARTITION BY subject) AS share "
    "FROM good_visits GROUP BY subject, page"
)


def pages_in_many_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-empty page names seen under at least two subjects, with subjects and visits."""
    counts = subject_page_counts_of(_visit_lines(spark, data_dir)).where(F.col("page") != "")
    per_page = counts.groupBy("page").agg(
        F.count(F.lit(1)).alias("subjects"), F.sum("visits").alias("visits")
    )
    return per_page.where(F.col("subjects") >= 2)


PAGES_IN_MANY_SUBJECTS_SQL = _BASE + (
    "SELECT page, count(DISTINCT subject) AS subjects, count(*) AS visits FROM good_visits "
    "WHERE page <> '' GROUP BY page HAVING count(DISTINCT subject) >= 2"
)


def subject_case_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subjects that occur in more than one letter case, grouped by their lower-case form."""
    visits = subject_pages(_visit_lines(spark, data_dir))
    per_subject = visits.groupBy("subject").agg(F.count(F.lit(1)).alias("visits"))
    groups = per_subject.groupBy(F.lower("subject").alias("subject_lower")).agg(
        F.count(F.lit(1)).alias("variants"), F.sum("visits").alias("visits")
    )
    return groups.where(F.col("variants") >= 2)


SUBJECT_CASE_VARIANTS_SQL = _BASE + (
    "SELECT lower(subject) AS subject_lower, count(DISTINCT subject) AS variants, count(*) AS visits "
    "FROM good_visits GROUP BY 1 HAVING count(DISTINCT subject) >= 2"
)


# -- rankings ----------------------------------------------------------------


def top_pages_per_subject_of(lines: DataFrame, n: int = 4) -> DataFrame:
    """Each subject's ``n`` most visited pages, ties broken by page (``subject, page, visits, rank``).

    Counts are combined per task before the shuffle on ``(subject, page)``;
    the ranking then keeps at most ``n`` rows per subject in each task
    before the per-subject exchange, so a dominant subject costs no more
    than any other.
    """
    counts = subject_page_counts_of(lines)
    return top_n_per_group(counts, ["subject"], _page_order(), n).select("subject", "page", "visits", "rank")


def top_pages_per_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each subject's four most visited pages."""
    return top_pages_per_subject_of(_visit_lines(spark, data_dir))


TOP_PAGES_PER_SUBJECT_SQL = _BASE + (
    "SELECT * FROM (SELECT subject, page, count(*) AS visits, "
    "row_number() OVER (PARTITION BY subject ORDER BY count(*) DESC, page) AS rank "
    "FROM good_visits GROUP BY subject, page) WHERE rank <= 4"
)


def top_pages_per_subject_fused_of(lines: DataFrame, n: int = 4, buckets: int | None = None) -> DataFrame:
    """Per-subject top ``n`` pages with counting and grouping sharing one data movement.

    Well-formed visits are shuffled once on ``(subject, bucket)``, where the
    bucket is a hash of the page: every row of a page lands in the same
    task, so the counts are complete there and each task ranks its own
    pages. Splitting subjects into buckets keeps a subject with a third of
    all visits from landing in one task. Only each task's best ``n`` pages
    per subject then move once more to be merged. ``buckets`` defaults to
    the shuffle partition count.
    """
    visits = subject_pages(lines)
    spark = visits.sparkSession
    parts = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    bucket = F.pmod(F.xxhash64("page"), F.lit(parts))
    spread = visits.withColumn("_bucket", bucket).repartition(parts, "subject", "_bucket")
    counts = spread.groupBy("subject", "_bucket", "page").agg(F.count(F.lit(1)).alias("visits"))
    local_best = top_n_per_group(counts, ["subject", "_bucket"], _page_order(), n, name="_local")
    ranked = top_n_per_group(local_best, ["subject"], _page_order(), n)
    return ranked.select("subject", "page", "visits", "rank")


def top_pages_per_subject_fused(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each subject's four most visited pages, counted where the rows are grouped."""
    return top_pages_per_subject_fused_of(_visit_lines(spark, data_dir))


TOP_PAGES_PER_SUBJECT_FUSED_SQL = TOP_PAGES_PER_SUBJECT_SQL


def top_pages_per_subject_with_ties(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """Each subject's top pages where tied pages share a rank and all are kept."""
    counts = subject_page_counts_of(_visit_lines(spark, data_dir))
    ranked = top_n_per_group(counts, ["subject"], [F.col("visits").desc()], n, ties=True)
    return ranked.select("subject", "page", "visits", "rank")


TOP_PAGES_PER_SUBJECT_WITH_TIES_SQL = _BASE + (
    "SELECT * FROM (SELECT subject, page, count(*) AS visits, "
    "rank() OVER (PARTITION BY subject ORDER BY count(*) DESC) AS rank "
    "FROM good_visits GROUP BY subject, page) WHERE rank <= 4"
)


def top_pages_per_subject_daily(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Each subject's ``n`` most visited pages for every UTC day of ``seen_at``."""
    visits = subject_pages(_visit_lines(spark, data_dir, "seen_at"), keep=("seen_at",))
    visits = visits.where(F.col("seen_at").isNotNull()).withColumn("seen_date", utc_date(F.col("seen_at")))
    counts = visits.groupBy("seen_date", "subject", "page").agg(F.count(F.lit(1)).alias("visits"))
    ranked = top_n_per_group(counts, ["seen_date", "subject"], _page_order(), n)
    return ranked.select("seen_date", "subject", "page", "visits", "rank")


TOP_PAGES_PER_SUBJECT_DAILY_SQL = _BASE + (
    ", daily AS (SELECT CAST(timezone('UTC', seen_at) AS DATE) AS seen_date, subject, page, count(*) AS visits "
    "FROM good_visits WHERE seen_at IS NOT NULL GROUP BY 1, 2, 3) "
    "SELECT * FROM (SELECT seen_date, subject, page, visits, "
    "row_number() OVER (PARTITION BY seen_date, subject ORDER BY visits DESC, page) AS rank FROM daily) "
    "WHERE rank <= 3"
)


def top_pages_overall_of(lines: DataFrame, k: int = 4) -> DataFrame:
    """The ``k`` most visited ``(subject, page)`` pairs across all subjects."""
    counts = subject_page_counts_of(lines)
    order = [F.col("visits").desc(), F.col("subject").asc(), F.col("page").asc()]
    return top_k(counts, order, k).select("subject", "page", "visits", "position")


def top_pages_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four most visited subject and page pairs overall."""
    return top_pages_overall_of(_visit_lines(spark, data_dir))


TOP_PAGES_OVERALL_SQL = _BASE + (
    "SELECT * FROM (SELECT subject, page, count(*) AS visits, "
    "row_number() OVER (ORDER BY count(*) DESC, subject, page) AS position "
    "FROM good_visits GROUP BY subject, page) WHERE position <= 4"
)


# -- bounded-memory estimates ------------------------------------------------


def approx_top_pages(spark: SparkSession, data_dir: str, k: int = 10, capacity: int = 2000) -> DataFrame:
    """Estimated ``k`` most visited pages from per-task frequency summaries.

    Estimates undercount by at most N / (capacity + 1) visits, N being all
    visit rows.
    """
    pages = _visit_lines(spark, data_dir).select(url_page(F.col("line")).alias("page"))
    summary = frequent_values(pages, "page", capacity)
    best = summary.orderBy(F.col("est").desc(), F.col("value").asc()).limit(k)
    return best.select(F.col("value").alias("page"), F.col("est").alias("est_visits"))


def approx_distinct_pages_per_subject(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact visits and a HyperLogLog++ estimate of distinct pages per subject."""
    visits = subject_pages(_visit_lines(spark, data_dir))
    return visits.groupBy("subject").agg(
        F.count(F.lit(1)).alias("visits"),
        F.approx_count_distinct("page", rsd).cast("long").alias("distinct_pages_est"),
    )



# -- loading -----------------------------------------------------------------

VISIT_COLUMNS = ("subject", "page", "seen_at", "seen_date")


def ingest_visit_lines(lines: DataFrame, out_dir: str) -> None:
    """Load visit rows into ``out_dir/typed`` (partitioned by visit date) and ``out_dir/quarantine``.

    Well-formed rows keep ``subject, page, seen_at`` plus ``seen_date``, the
    UTC date of ``seen_at`` (NULL dates get their own folder). Malformed
    lines go to the quarantine only. Both writes replace what an earlier run
    left, so a rerun after a failure neither loses nor repeats rows.
    Visits arrive roughly in time order, so each task writes few date
    folders without a shuffle.
    """
    parsed = parse_visit_fields(lines.select("line", "seen_at"))
    typed = parsed.where(~F.col("malformed")).withColumn("seen_date", utc_date(F.col("seen_at")))
    typed.select(*VISIT_COLUMNS).write.mode("overwrite").partitionBy("seen_date").parquet(f"{out_dir}/typed")
    parsed.where("malformed").select("line", "seen_at").write.mode("overwrite").parquet(f"{out_dir}/quarantine")


def ingest_visit_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the visit log into a typed table partitioned by visit date; return the table."""
    target = out_dir or run_folder(spark, "visit_ingest")
    ingest_visit_lines(_visit_lines(spark, data_dir, "seen_at"), target)
    schema = "subject STRING, page STRING, seen_at TIMESTAMP, seen_date DATE"
    return spark.read.schema(schema).parquet(f"{target}/typed").select(*VISIT_COLUMNS)


INGEST_VISIT_LOG_SQL = _BASE + (
    "SELECT subject, page, seen_at, CAST(timezone('UTC', seen_at) AS DATE) AS seen_date FROM good_visits"
)


def write_counts_by_subject_folder_of(lines: DataFrame, out_dir: str) -> None:
    """Write ``(subject, page)`` visit counts with one folder per subject.

    Counts are range-partitioned on ``(subject, page)`` before the write, so
    each task writes one or two subject folders and a subject with a third
    of all pages is spread over several tasks. Folders are named by
    ``folder=<subject>`` and keep its case, so ``Datalab`` and ``datalab`` get
    separate ones. The subject also stays in the rows, since a folder name
    can't tell an empty subject from none.
    """
    counts = subject_page_counts_of(lines)
    (
        counts.repartitionByRange("subject", "page")
        .withColumn("folder", F.col("subject"))
        .write.mode("overwrite")
        .partitionBy("folder")
        .parquet(out_dir)
    )


def write_counts_by_subject_folder(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write per-subject folders of page counts and return the rows as written."""
    target = out_dir or run_folder(spark, "subject_folders")
    write_counts_by_subject_folder_of(_visit_lines(spark, data_dir), target)
    schema = "subject STRING, page STRING, visits BIGINT"
    return spark.read.schema(schema).parquet(target).select("subject", "page", "visits")


WRITE_COUNTS_BY_SUBJECT_FOLDER_SQL = SUBJECT_PAGE_COUNTS_SQL
