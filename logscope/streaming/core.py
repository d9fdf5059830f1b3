"""Streaming building blocks: table streams, changelog sinks and run control.

Counting streams run in ``update`` mode: after each micro-batch they emit
only the keys whose totals changed, with their new totals. A changelog sink
appends those rows tagged with the batch id, overwriting that batch's
partition when Spark replays a batch after a failure, so every batch lands
exactly once. The current table is the latest row per key, read with a
partially aggregated ``max_by`` over the batch id.

Progress (source offsets and operator state) lives in the query's
checkpoint folder, so a stopped stream restarted on the same folders loses
no line and counts none twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logscope.sources.storage import read_existing
from logscope.sources.tables import table_path


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` as they appear.

    A table stored as a folder is watched for new files; a table stored as
    a single file is read as one batch (through its folder and a file-name
    filter, since file streams watch folders).
    """
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir.rstrip("/"))


def changelog_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each batch's rows under ``batch_id=<id>``.

    Dynamic partition overwrite makes a replayed batch replace its own
    partition instead of adding its rows twice.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(path)
        )

    return write


def latest_rows(spark: SparkSession, path: str, keys: Sequence[str], values: Sequence[str], schema: str) -> DataFrame:
    """The current table of a changelog: per key, the values from its latest batch.

    ``schema`` lists the key and value columns (and ``batch_id BIGINT``);
    an empty changelog gives an empty table.
    """
    log = read_existing(spark, path, schema)
    if log is None:
        return spark.createDataFrame([], schema).drop("batch_id")
    latest = F.max_by(F.struct(*values), "batch_id").alias("_v")
    grouped = log.groupBy(*keys).agg(latest)
    return grouped.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything, then surface its error if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def latest_version(versions: DataFrame) -> DataFrame:
    """Rows of the highest ``batch_id`` in a table of versions (without the column)."""
    last = versions.agg(F.max("batch_id").alias("_last"))
    newest = versions.join(F.broadcast(last), versions["batch_id"] == last["_last"])
    return newest.drop("batch_id", "_last")
