"""logscope: web-log and delimited-record analytics as Spark DataFrame jobs.

Raw text lines (access logs, IPv4 range rules, visit URLs, product reports)
become typed tables; client addresses are attributed to provinces with a
binned range join; pages, subjects, addresses and products are counted,
ranked and sorted; results are written to partitioned tables or over JDBC.

Layout:

- ``functions``: column expressions (field splitting, IPv4 numbers, URL
  parts, compact UTC times, product fields). All built-in Spark expressions.
- ``sources``: table, text and JDBC readers and writers.
- ``operators``: reusable DataFrame-to-DataFrame steps (record parsing,
  range lookup, ranking, counting, bounded-memory summaries).
- ``plans``: end-to-end jobs. Each takes ``(spark, data_dir)`` and returns a
  DataFrame; the reference SQL that states each result sits beside it.
- ``streaming``: Structured Streaming versions of the counting and loading
  jobs, with checkpointed progress.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
