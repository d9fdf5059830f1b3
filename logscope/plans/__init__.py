"""End-to-end jobs. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Modules group jobs by the table they start from: ``provinces`` (access log
plus range rules), ``access`` (access-log loading), ``rules``, ``visits``,
``products``, ``tokens`` and ``tallies`` (the SQL result table). Beside
each job sits its reference SQL (``<JOB>_SQL``), written for DuckDB over
views named after the input tables.
"""
