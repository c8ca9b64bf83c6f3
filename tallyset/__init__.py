"""tallyset: set algebra over large text collections and tables, on Spark.

Text is split into tokens, and two (or more) collections are combined as
counted unions, intersections and differences, with the steps behind them
available as reusable DataFrame operators: source tagging, per-key
membership, a two-stage difference that keeps its stored stage, and
sorted, sharded, tab-separated output.
"""

from tallyset.operators.tokenize import tag_sources, tokenize
from tallyset.operators.aggregates import (
    count_by_key,
    exclusion_marker,
    key_membership,
    side_counts,
)
from tallyset.operators.setops import (
    difference,
    except_all,
    intersect_all,
    intersection,
    symmetric_difference,
    union_counts,
)
from tallyset.operators.layout import sorted_shards
from tallyset.sources.text_files import (
    keys_where_value,
    read_key_values,
    read_lines,
    write_key_values,
    write_keys,
)

__all__ = [
    "count_by_key",
    "difference",
    "except_all",
    "exclusion_marker",
    "intersect_all",
    "intersection",
    "key_membership",
    "keys_where_value",
    "read_key_values",
    "read_lines",
    "side_counts",
    "sorted_shards",
    "symmetric_difference",
    "tag_sources",
    "tokenize",
    "union_counts",
    "write_key_values",
    "write_keys",
]
