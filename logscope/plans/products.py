"""Jobs over product reports (``name price amount`` lines).

A well-formed report splits on single spaces into exactly three fields: a
non-empty name, a decimal price and a 32-bit integer amount. Malformed
lines never stop a job: they are left out, reported, or set aside in a
quarantine table. Sorting compares prices exactly (2.1 < 2.9), never by a
truncated difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logscope.functions.fields import field, split_fields
from logscope.functions.times import utc_date
from logscope.operators.ranking import add_running_total, number_rows, top_k
from logscope.operators.records import parse_products as parse_product_fields
from logscope.operators.records import well_formed_products
from logscope.plans.sql_parts import PRODUCTS_CTE, with_ctes
from logscope.sources.storage import read_newest_version, run_folder, write_version
from logscope.sources.tables import read_table

_BASE = with_ctes(PRODUCTS_CTE)
def _sales_order() -> list:
    """Ordering columns, built on call so importing needs no Spark session."""
    return [F.col("amount").desc(), F.col("price").asc(), F.col("name").asc()]
_PRODUCT_COLUMNS = ("line", "reported_at", "source")


def _reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_lines").select(*_PRODUCT_COLUMNS)


def parse_products_of(reports: DataFrame, quarantine: str | None = None) -> DataFrame:
    """Every report with ``name, price, amount`` (all NULL for a malformed line).

    When ``quarantine`` names a folder, the malformed lines are also written
    there as Parquet (overwriting what an earlier run left).
    """
    parsed = parse_product_fields(reports)
    if quarantine is not None:
        parsed.where("malformed").select(*_PRODUCT_COLUMNS).write.mode("overwrite").parquet(quarantine)
    return parsed.select(*_PRODUCT_COLUMNS, "name", "price", "amount")


def parse_products(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Parse all product reports, writing malformed ones to a quarantine folder."""
    target = quarantine or run_folder(spark, "product_quarantine")
    return parse_products_of(_reports(spark, data_dir), target)


PARSE_PRODUCTS_SQL = _BASE + "SELECT line, reported_at, source, name, price, amount FROM products"


def malformed_product_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct malformed report lines with occurrences and first report time."""
    parsed = parse_product_fields(_reports(spark, data_dir))
    return parsed.where("malformed").groupBy("line").agg(
        F.count(F.lit(1)).alias("occurrences"), F.min("reported_at").alias("first_reported")
    )


MALFORMED_PRODUCT_LINES_SQL = _BASE + (
    "SELECT line, count(*) AS occurrences, min(reported_at) AS first_reported FROM products "
    "WHERE malformed GROUP BY line"
)


def products_by_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """All well-formed reports sorted by amount desc, price asc, name asc, numbered 1..n."""
    goods = well_formed_products(_reports(spark, data_dir))
    return number_rows(goods, _sales_order()).select("name", "price", "amount", "position")


PRODUCTS_BY_SALES_SQL = _BASE + (
    "SELECT name, price, amount, row_number() OVER (ORDER BY amount DESC, price, name) AS position "
    "FROM good_products"
)


def top_products_by_sales(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` reports with the most units sold, cheaper first on ties."""
    goods = well_formed_products(_reports(spark, data_dir))
    return top_k(goods, _sales_order(), k).select("name", "price", "amount", "position")


TOP_PRODUCTS_BY_SALES_SQL = _BASE + (
    "SELECT * FROM (SELECT name, price, amount, row_number() OVER (ORDER BY amount DESC, price, name) "
    "AS position FROM good_products) WHERE position <= 10"
)


def product_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products reported with at least two prices: reports, price range and latest price."""
    goods = well_formed_products(_reports(spark, data_dir), keep=("reported_at",))
    latest = F.max_by("price", F.struct("reported_at", "price"))
    per_name = goods.groupBy("name").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_distinct("price").alias("distinct_prices"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        latest.alias("last_price"),
    )
    return per_name.where(F.col("distinct_prices") >= 2)


PRODUCT_PRICE_CHANGES_SQL = _BASE + (
    "SELECT name, count(*) AS reports, count(DISTINCT price) AS distinct_prices, min(price) AS min_price, "
    "max(price) AS max_price, arg_max(price, (reported_at, price)) AS last_price FROM good_products "
    "GROUP BY name HAVING count(DISTINCT price) >= 2"
)


def _latest_per_name(rows: DataFrame) -> DataFrame:
    """Per name, the row with the latest time, then larger amount, larger price, smaller source.

    One aggregation over a key whose time, amount and price are negated, so
    that its minimum also takes the smallest source; an unknown source comes
    last. Each task sends one row for each name.
    """
    key = F.struct(
        (-F.unix_micros("reported_at")).alias("time"),
        (-F.col("amount").cast("long")).alias("amount"),
        (-F.col("price")).alias("price"),
        F.col("source").isNull().alias("unknown"),
        "source",
        "reported_at",
    )
    best = rows.groupBy("name").agg(F.min(key).alias("best"))
    return best.select(
        "name",
        (-F.col("best.price")).alias("price"),
        (-F.col("best.amount")).cast("int").alias("amount"),
        "best.reported_at",
        "best.source",
    )


def latest_product_state_of(reports: DataFrame) -> DataFrame:
    """One row per product name: its report with the latest time (ties as in :func:`_latest_per_name`)."""
    goods = well_formed_products(reports, keep=("reported_at", "source"))
    return _latest_per_name(goods)


def merge_product_state(current: DataFrame | None, reports: DataFrame) -> DataFrame:
    """Upsert ``reports`` into a product table ``current`` keyed by name.

    The merged table holds, per name, the latest row among the table's rows
    and the new reports under the same tie rules, so merging the same
    reports twice changes nothing.
    """
    goods = well_formed_products(reports, keep=("reported_at", "source"))
    columns = ("name", "price", "amount", "reported_at", "source")
    if current is not None:
        goods = goods.select(*columns).unionByName(current.select(*columns))
    return _latest_per_name(goods)


def latest_product_state(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Upsert all reports into the product table at ``table`` and return its content.

    The reports are merged with the table's newest complete version and
    written as the next one, so a failed run loses nothing. Running the same
    input twice gives the same table.
    """
    target = table or run_folder(spark, "product_state")
    merged = merge_product_state(read_newest_version(spark, target), _reports(spark, data_dir))
    return write_version(merged, target).select("name", "price", "amount", "reported_at", "source")


LATEST_PRODUCT_STATE_SQL = _BASE + (
    "SELECT name, price, amount, reported_at, source FROM (SELECT *, row_number() OVER (PARTITION BY name "
    "ORDER BY reported_at DESC, amount DESC, price DESC, source ASC NULLS LAST) AS n FROM good_products) WHERE n = 1"
)


def merge_price_points(current: DataFrame | None, reports: DataFrame) -> DataFrame:
    """The price of each product at each time it was reported: ``name, reported_at, price, amount``.

    Of several reports at one time, that with the larger amount holds, then
    that with the larger price. Points already in ``current`` are merged with
    the new ones by the same rule, so merging the same reports twice, or in any
    order, changes nothing.
    """
    columns = ("name", "reported_at", "price", "amount")
    points = well_formed_products(reports, keep=("reported_at",)).where(F.col("reported_at").isNotNull())
    points = points.select(*columns)
    if current is not None:
        points = points.unionByName(current.select(*columns))
    best = points.groupBy("name", "reported_at").agg(F.max(F.struct("amount", "price")).alias("best"))
    return best.select("name", "reported_at", "best.price", "best.amount")


def price_periods(points: DataFrame) -> DataFrame:
    """Periods of constant price from the points of :func:`merge_price_points`.

    ``valid_to`` is the start of the product's next period, NULL for its last.
    Points that repeat the price before them are dropped by product and day
    first, so a product with very many reports reaches the pass over all its
    days with little more than its price changes.
    """
    day = Window.partitionBy("name", utc_date(F.col("reported_at"))).orderBy("reported_at")
    name = Window.partitionBy("name").orderBy("reported_at")
    changes = points.select("name", "reported_at", "price")
    for order in (day, name):
        changes = changes.withColumn("_before", F.lag("price").over(order))
        changes = changes.where(F.col("_before").isNull() | (F.col("_before") != F.col("price"))).drop("_before")
    valid_to = F.lead("reported_at").over(name)
    return changes.select("name", "price", F.col("reported_at").alias("valid_from"), valid_to.alias("valid_to"))


def product_price_history(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Merge all reports into the price history at ``table`` and return its periods.

    ``table`` holds the reported prices (``points``), which late reports can
    correct at any time, and the ``periods`` derived from them. Both are
    written as new versions, points first, so a run that stops part-way loses
    nothing and the next run completes it.
    """
    target = table or run_folder(spark, "price_history")
    known = read_newest_version(spark, f"{target}/points")
    points = write_version(merge_price_points(known, _reports(spark, data_dir)), f"{target}/points")
    return write_version(price_periods(points), f"{target}/periods")


PRODUCT_PRICE_HISTORY_SQL = _BASE + r"""
, points AS (
  SELECT name, reported_at, price FROM good_products
  QUALIFY row_number() OVER (PARTITION BY name, reported_at ORDER BY amount DESC, price DESC) = 1
), changes AS (
  SELECT * FROM points QUALIFY lag(price) OVER (PARTITION BY name ORDER BY reported_at) IS DISTINCT FROM price
)
SELECT name, price, reported_at AS valid_from, lead(reported_at) OVER (PARTITION BY name ORDER BY reported_at) AS valid_to
FROM changes"""


def product_revenue_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products by revenue, in the classes A (the first 80% of it), B (up to 95%) and C (the rest).

    A product belongs to the class that the revenue of the products before it
    has reached. Repeated reports count once. Sums are exact decimals, with
    prices of up to 8 decimal places; prices of 10^19 and more are left out.
    """
    reports = parse_product_fields(_reports(spark, data_dir).distinct()).where("not malformed")
    price = field(split_fields("line", " "), 1).try_cast("decimal(27,8)")
    sales = reports.withColumn("_price", price).where(F.col("_price").isNotNull())
    revenue = F.sum(F.col("_price") * F.col("amount")).cast("decimal(34,8)")
    per_name = sales.groupBy("name").agg(F.sum("amount").alias("units"), revenue.alias("_revenue"))
    numbered = number_rows(per_name, [F.col("_revenue").desc(), F.col("name").asc()])
    every = numbered.agg(F.sum("_revenue").cast("decimal(34,8)").alias("_all"))
    ranked = add_running_total(numbered, "_revenue", "_before").join(F.broadcast(every))
    before, total = F.col("_before").cast("decimal(34,8)"), F.col("_all")
    revenue_class = F.when(before * 5 < total * 4, "A").when(before * 20 < total * 19, "B").otherwise("C")
    return ranked.select(
        "name",
        "units",
        F.col("_revenue").cast("double").alias("revenue"),
        F.try_divide(F.col("_revenue").cast("double"), total.cast("double")).alias("share"),
        "position",
        revenue_class.alias("revenue_class"),
    )


PRODUCT_REVENUE_CLASSES_SQL = _BASE + r"""
, reports AS (
  SELECT DISTINCT line, reported_at, source, name, amount FROM good_products
), sales AS (
  SELECT name, sum(amount)::BIGINT AS units,
         sum(CAST(string_split(line, ' ')[2] AS DECIMAL(20,8)) * amount)::DECIMAL(34,8) AS exact
  FROM reports GROUP BY name
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY exact DESC, name) AS position, (sum(exact) OVER ())::DECIMAL(34,8) AS total,
         (coalesce(sum(exact) OVER (ORDER BY exact DESC, name ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))
           ::DECIMAL(34,8) AS before
  FROM sales
)
SELECT name, units, exact::DOUBLE AS revenue, exact::DOUBLE / nullif(total::DOUBLE, 0) AS share, position,
       CASE WHEN before * 5 < total * 4 THEN 'A' WHEN before * 20 < total * 19 THEN 'B' ELSE 'C' END AS revenue_class
FROM ranked"""


def approx_price_quantiles(
    spark: SparkSession,
    data_dir: str,
    quantiles: tuple[float, ...] = (0.1, 0.25, 0.5, 0.75, 0.9),
    accuracy: int = 10000,
) -> DataFrame:
    """Estimated unit-price quantiles of well-formed reports, one row per quantile.

    ``percentile_approx`` keeps a bounded summary per task; its rank error is
    at most n / ``accuracy``, and each estimate is one of the input prices.
    Empty input gives NULL estimates.
    """
    goods = well_formed_products(_reports(spark, data_dir))
    estimates = goods.agg(F.percentile_approx("price", list(quantiles), accuracy).alias("_est"))
    rows = F.array(
        *[
            F.struct(F.lit(float(q)).alias("quantile"), F.get(F.col("_est"), i).alias("price_est"))
            for i, q in enumerate(quantiles)
        ]
    )
    return estimates.select(F.inline(rows))
