"""Helpers for column references, literals, missing values and value mapping."""

import json
import re
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    lit,
    nanvl,
    try_element_at,
    when,
)

ColumnLike = Column | str


def quoted(name: str) -> str:
    """Quote a column name so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def string_literal(text: str) -> str:
    """Format text as a SQL string literal, for expressions generated in bulk.

    Escapes quotes and backslashes, as well as dollar signs to prevent Spark's variable substitution.
    """
    return "'" + re.sub(r"['\\$]", lambda match: f"\\u{ord(match[0]):04x}", text) + "'"


def double_literal(value: float) -> str:
    """Format a number as a SQL expression that round-trips to exactly the same double."""
    return f"double('{value!r}')"


def nan_to_null_sql(name: str) -> str:
    """Return the SQL equivalent of ``nan_to_null`` for the named column."""
    return f"nanvl(double({quoted(name)}), NULL)"


def column(value: ColumnLike) -> Column:
    """Convert to a Column, treating a string as the literal name of a top-level column."""
    return col(quoted(value)) if isinstance(value, str) else value


def nested_literal(value: Any, data_type: str) -> Column:
    """Build a single nested constant from a list or dict, which is far cheaper to plan than a literal per entry."""
    return from_json(lit(json.dumps(value)), data_type)


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def nan_to_null(value: ColumnLike) -> Column:
    """Cast to double and replace NaN with null. Spark would otherwise sort NaN above every number."""
    return nanvl(column(value).cast("double"), lit(None))


def recode(
    value: ColumnLike, mapping: Mapping[Any, Any], data_type: str = "string"
) -> Column:
    """Map string, integer or boolean codes to new values; unmapped codes become null."""
    return try_element_at(
        nested_literal(dict(mapping), f"map<string,{data_type}>"),
        column(value).cast("string"),
    )


def replace_aliases(value: ColumnLike, aliases: Mapping[str, str]) -> Column:
    """Replace aliases with their canonical values, leaving other values unchanged."""
    return coalesce(recode(value, aliases), column(value))
