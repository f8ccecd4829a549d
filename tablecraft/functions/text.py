"""Expressions for tokenizing, matching and extracting values from free text."""

import operator
import re
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    concat,
    lit,
    lower,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    split,
    try_element_at,
    when,
)

from tablecraft.functions.columns import ColumnLike, column


def extract(text: ColumnLike, pattern: str) -> Column:
    """Return the first capture group of the first match, or null if it is empty or there is no match."""
    return nullif(regexp_extract(column(text), pattern, 1), lit(""))


def extract_number(text: ColumnLike, pattern: str, data_type: str = "int") -> Column:
    """Return the first capture group of the first match as a number, or null if there is no match."""
    return regexp_extract(column(text), pattern, 1).try_cast(data_type)


def is_full_match(text: ColumnLike, pattern: str) -> Column:
    """Check whether the pattern matches the entire value, including any trailing newline; null yields false."""
    return coalesce(
        column(text).cast("string").rlike(rf"\A(?:{pattern})\z"), lit(False)
    )


def contains_any(text: ColumnLike, keywords: Iterable[str]) -> Column:
    """Check whether the text contains any of the keywords as a literal substring."""
    text = column(text)
    return reduce(
        operator.or_, (text.contains(keyword) for keyword in keywords), lit(False)
    )


def first_word(text: ColumnLike) -> Column:
    """Return the first word, splitting on any Unicode whitespace, including non-breaking spaces."""
    return extract(text, r"(?U)(\S+)")


def last_word(text: ColumnLike) -> Column:
    """Return the last word, splitting on any Unicode whitespace, including non-breaking spaces."""
    return extract(text, r"(?U)(?<!\S)(\S++)\s*+\z")


def part_at(text: ColumnLike, separator: str, position: int) -> Column:
    """Split the text and return the part at a 1-based position (-1 is the last), or null if out of range."""
    return try_element_at(split(column(text), re.escape(separator)), lit(position))


def word_count(text: ColumnLike) -> Column:
    """Count words, defined as runs of Unicode letters, decimal digits and underscores."""
    text = column(text)
    return when(text.isNotNull(), regexp_count(text, lit(r"[\p{L}\p{Nd}_]+")))


def space_tokens(text: ColumnLike) -> Column:
    """Lowercase the text and split on single spaces; repeated, leading or trailing spaces yield empty tokens."""
    return split(lower(column(text)), " ")


def word_tokens(
    text: ColumnLike, pattern: str, stop_words: Iterable[str] = ()
) -> Column:
    """Extract all tokens matching the pattern from lowercased text and drop stop words; null yields no tokens."""
    tokens = regexp_extract_all(lower(coalesce(column(text), lit(""))), lit(pattern), 0)
    return reduce(array_remove, stop_words, tokens)


def append_parenthetical(text: ColumnLike, note: ColumnLike) -> Column:
    """Return ``text (note)``, or null if either input is null."""
    return concat(column(text), lit(" ("), column(note), lit(")"))
