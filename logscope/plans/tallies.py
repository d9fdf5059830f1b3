"""Jobs around the SQL result table of province visit tallies (``id, province, visits``).

Earlier runs appended their province counts to this table, and the
database assigned increasing ids. The jobs read it, total it, compare it
with fresh counts, and merge fresh counts back into it.

Each job works on a DataFrame of the table. By default that frame is the
``visit_tallies`` Parquet copy in the data folder; given a JDBC ``url`` the
jobs read and write the live table instead (see :mod:`logscope.sources.jdbc`).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logscope.plans.provinces import VISITS_BY_PROVINCE_SQL, visits_by_province
from logscope.sources.jdbc import append_rows, read_id_range, replace_rows
from logscope.sources.storage import ensure_checkpoint_dir
from logscope.sources.tables import read_table

RESULT_TABLE = "province_visits"


def _tallies(spark: SparkSession, data_dir: str, url: str | None, table: str, properties) -> DataFrame:
    if url is None:
        return read_table(spark, data_dir, "visit_tallies").select("id", "province", "visits")
    frame = spark.read.jdbc(url, table, properties=dict(properties or {}))
    return frame.select(F.col("id").cast("long"), "province", F.col("visits").cast("long"))


def tallies_province_totals_of(tallies: DataFrame) -> DataFrame:
    """Per province (NULL is its own group): summed visits and number of loads."""
    return tallies.groupBy("province").agg(F.sum("visits").alias("visits"), F.count(F.lit(1)).alias("loads"))


def tallies_province_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits already loaded per province, with the number of loads."""
    return tallies_province_totals_of(_tallies(spark, data_dir, None, RESULT_TABLE, None))


TALLIES_PROVINCE_TOTALS_SQL = (
    "SELECT province, sum(visits) AS visits, count(*) AS loads FROM visit_tallies GROUP BY province"
)


def latest_tallies_of(tallies: DataFrame) -> DataFrame:
    """Per province, the most recently inserted row (largest id): ``province, id, visits``.

    ``max_by`` aggregates partially in every task, so a province loaded
    very many times is reduced before any shuffle.
    """
    return tallies.groupBy("province").agg(
        F.max("id").alias("id"), F.max_by("visits", "id").alias("visits")
    )


def tallies_latest_per_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest loaded row of each province."""
    return latest_tallies_of(_tallies(spark, data_dir, None, RESULT_TABLE, None))


TALLIES_LATEST_PER_PROVINCE_SQL = (
    "SELECT province, max(id) AS id, arg_max(visits, id) AS visits FROM visit_tallies GROUP BY province"
)


def reconcile_of(fresh: DataFrame, tallies: DataFrame) -> DataFrame:
    """Fresh province counts next to the latest loaded ones, with their difference."""
    latest = latest_tallies_of(tallies).select("province", F.col("visits").alias("loaded_visits"))
    both = fresh.select("province", F.col("visits").alias("fresh_visits")).join(
        latest, fresh["province"].eqNullSafe(latest["province"]), "full_outer"
    )
    return both.select(
        F.coalesce(fresh["province"], latest["province"]).alias("province"),
        "fresh_visits",
        "loaded_visits",
        (F.col("fresh_visits") - F.col("loaded_visits")).alias("difference"),
    )


def reconcile_visits_with_tallies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Freshly computed province counts compared with the latest loaded counts."""
    fresh = visits_by_province(spark, data_dir)
    return reconcile_of(fresh, _tallies(spark, data_dir, None, RESULT_TABLE, None))


RECONCILE_VISITS_WITH_TALLIES_SQL = (
    "WITH fresh AS (" + VISITS_BY_PROVINCE_SQL + "), latest AS (SELECT province, arg_max(visits, id) AS visits "
    "FROM visit_tallies GROUP BY province) SELECT coalesce(f.province, l.province) AS province, "
    "f.visits AS fresh_visits, l.visits AS loaded_visits, f.visits - l.visits AS difference "
    "FROM fresh f FULL OUTER JOIN latest l ON f.province IS NOT DISTINCT FROM l.province"
)


def upsert_of(fresh: DataFrame, tallies: DataFrame) -> DataFrame:
    """The result table after merging ``fresh`` counts by province: ``province, visits, id``.

    A province with a fresh count takes it; others keep their latest row.
    A province already in the table keeps its largest id; new provinces get
    ids above every existing id, numbered in province order. The numbering
    window covers only the new provinces, a set bounded by the number of
    provinces the rules name.
    """
    latest = latest_tallies_of(tallies)
    merged = fresh.select("province", F.col("visits").alias("_fresh")).join(
        latest, fresh["province"].eqNullSafe(latest["province"]), "full_outer"
    ).select(
        F.coalesce(fresh["province"], latest["province"]).alias("province"),
        F.coalesce(F.col("_fresh"), latest["visits"]).alias("visits"),
        latest["id"].alias("id"),
    )
    top = tallies.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_max_id"))
    known = merged.where(F.col("id").isNotNull())
    new = merged.where(F.col("id").isNull()).crossJoin(F.broadcast(top))
    numbered = new.withColumn(
        "id", (F.col("_max_id") + F.row_number().over(Window.orderBy("province"))).cast("long")
    ).drop("_max_id")
    return known.unionByName(numbered).select("province", "visits", "id")


def upsert_province_visits(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    table: str = RESULT_TABLE,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Merge fresh province counts into the result table so each province has one row.

    With a JDBC ``url`` the merged rows are checkpointed (cutting them off
    from the table they were read from) and then replace the table's
    content; running twice gives the same table.
    """
    tallies = _tallies(spark, data_dir, url, table, properties)
    merged = upsert_of(visits_by_province(spark, data_dir), tallies)
    if url is not None:
        ensure_checkpoint_dir(spark)
        merged = merged.checkpoint(eager=True)
        replace_rows(merged, url, table, properties)
    return merged


UPSERT_PROVINCE_VISITS_SQL = (
    "WITH fresh AS (" + VISITS_BY_PROVINCE_SQL + "), latest AS (SELECT province, max(id) AS id, "
    "arg_max(visits, id) AS visits FROM visit_tallies GROUP BY province), merged AS ("
    "SELECT coalesce(f.province, l.province) AS province, coalesce(f.visits, l.visits) AS visits, l.id "
    "FROM fresh f FULL OUTER JOIN latest l ON f.province IS NOT DISTINCT FROM l.province) "
    "SELECT province, visits, id FROM merged WHERE id IS NOT NULL UNION ALL "
    "SELECT province, visits, (SELECT coalesce(max(id), 0) FROM visit_tallies) + "
    "row_number() OVER (ORDER BY province) AS id FROM merged WHERE id IS NULL"
)


def read_tallies_by_id_range(
    spark: SparkSession,
    data_dir: str,
    lower: int = 6,
    upper: int = 10,
    slices: int = 2,
    url: str | None = None,
    table: str = RESULT_TABLE,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Rows with ``lower <= id <= upper``, each exactly once whatever the slice count.

    Over JDBC the id range is cut into ``slices`` parallel queries and the
    bounds are also applied as a filter. On the Parquet copy the filter is
    pushed into the scan and the reader's own splits run in parallel.
    """
    if url is not None:
        frame = read_id_range(spark, url, table, lower, upper, slices, properties=properties)
        return frame.select(F.col("id").cast("long"), "province", F.col("visits").cast("long"))
    tallies = _tallies(spark, data_dir, None, table, None)
    return tallies.where(F.col("id").between(lower, upper))


READ_TALLIES_BY_ID_RANGE_SQL = "SELECT id, province, visits FROM visit_tallies WHERE id BETWEEN 6 AND 10"


def visits_by_province_to_table(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    table: str = RESULT_TABLE,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute province counts and append them to the result table; return the appended rows.

    The counts are checkpointed first, so the rows written and the rows
    returned are the same computation. The database assigns the ids. A
    rerun appends again (at-least-once); without a ``url`` nothing is
    written and the rows that would be appended are returned.
    """
    counts = visits_by_province(spark, data_dir)
    if url is None:
        return counts
    ensure_checkpoint_dir(spark)
    counts = counts.checkpoint(eager=True)
    append_rows(counts.select("province", "visits"), url, table, properties)
    return counts


VISITS_BY_PROVINCE_TO_TABLE_SQL = VISITS_BY_PROVINCE_SQL
