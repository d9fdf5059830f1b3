"""Command line: run a visit-log job on the log named by the first argument.

    python -m logscope <visit-log> <job> [--out FOLDER] [--show N]

``<visit-log>`` is a text file or folder of URLs (one per line) or a
Parquet table with a ``line`` column (a path ending in ``.parquet``).
Without ``--out`` the first rows of the result are printed; with it the
whole result is written there as Parquet.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from logscope.plans import visits
from logscope.sources.text import scan_text_lines

JOBS = {
    "page_popularity": visits.page_popularity_of,
    "subject_page_counts": visits.subject_page_counts_of,
    "top_pages_per_subject": visits.top_pages_per_subject_of,
    "top_pages_per_subject_fused": visits.top_pages_per_subject_fused_of,
    "top_pages_overall": visits.top_pages_overall_of,
}


def read_visit_lines(spark: SparkSession, path: str) -> DataFrame:
    """Visit lines from a Parquet table (``line`` column) or from text files."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path).select("line")
    return scan_text_lines(spark, path)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="logscope", description=__doc__.splitlines()[0])
    parser.add_argument("visit_log", help="visit-log path: text files or a .parquet table")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--out", help="write the result to this folder as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"logscope-{args.job}").getOrCreate()
    result = JOBS[args.job](read_visit_lines(spark, args.visit_log))
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
