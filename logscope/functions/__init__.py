"""Column expressions used by the parsers and jobs.

Every function here takes and returns :class:`pyspark.sql.Column` objects
built from Spark's own expressions, so they stay inside whole-stage codegen.
"""

from logscope.functions.fields import field, split_fields
from logscope.functions.ipv4 import ipv4_number, ipv4_prefix16, ipv4_text
from logscope.functions.products import product_fields
from logscope.functions.times import compact_utc_time, utc_date, utc_hour
from logscope.functions.urls import SUBJECT_PATTERN, url_page, url_subject

__all__ = [
    "field",
    "split_fields",
    "ipv4_number",
    "ipv4_prefix16",
    "ipv4_text",
    "product_fields",
    "compact_utc_time",
    "utc_date",
    "utc_hour",
    "SUBJECT_PATTERN",
    "url_page",
    "url_subject",
]
