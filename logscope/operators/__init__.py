"""DataFrame-to-DataFrame steps shared by the jobs."""

from logscope.operators.counting import count_around_pivot, count_around_pivots
from logscope.operators.ranges import (
    MISS_LABEL,
    OverlappingRulesError,
    RangeIndex,
    build_range_index,
    coalesce_adjacent,
    lookup_ranges,
    overlapping_rules,
)
from logscope.operators.ranking import number_rows, top_k, top_n_per_group
from logscope.operators.records import (
    parse_access_lines,
    parse_products,
    parse_rule_lines,
    parse_visit_urls,
    subject_pages,
    well_formed_products,
    well_formed_rules,
)
from logscope.operators.summaries import frequent_values

__all__ = [
    "count_around_pivot",
    "count_around_pivots",
    "MISS_LABEL",
    "OverlappingRulesError",
    "RangeIndex",
    "build_range_index",
    "coalesce_adjacent",
    "lookup_ranges",
    "overlapping_rules",
    "number_rows",
    "top_k",
    "top_n_per_group",
    "parse_access_lines",
    "parse_products",
    "parse_rule_lines",
    "parse_visit_urls",
    "subject_pages",
    "well_formed_products",
    "well_formed_rules",
    "frequent_values",
]
