"""Expressions that parse multi-valued string columns into arrays."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    lit,
    regexp_extract_all,
    split,
    when,
)

from tablecraft.functions.columns import ColumnLike, column

# Placeholders that exported data uses for a missing list value.
MISSING_LIST_PLACEHOLDERS = ("", "nan", "empty")

_NON_EMPTY_LIST_PATTERN = r"\A\[[^']*+(?:''[^']*+)*+'[^']++'"


def split_names(
    text: ColumnLike, separator: str = "|", distinct: bool = True
) -> Column:
    """Split delimited text into its non-empty parts, preserving order and whitespace; null yields an empty array."""
    names = array_remove(
        split(coalesce(column(text), lit("")), re.escape(separator)), ""
    )
    return array_distinct(names) if distinct else names


def parse_list_string(text: ColumnLike) -> Column:
    """Parse a stringified list such as ``['Grill', 'Tea Room']`` into an array.

    Text that does not start with a bracket is treated as a single item. Missing-value placeholders
    and empty lists yield null.
    """
    text = column(text)
    items = array_remove(regexp_extract_all(text, lit("'([^']*)'"), 1), "")
    is_single_item = ~text.startswith("[") & ~text.isin(*MISSING_LIST_PLACEHOLDERS)
    return when(text.rlike(_NON_EMPTY_LIST_PATTERN), items).when(
        is_single_item, array(text)
    )
