"""Strictly typed field extraction from untrusted JSON.

``from_json`` coerces numbers in string fields and nulls an entire array if one element has the wrong
type. This module parses each document once into a variant and projects it onto a declared schema, so
a missing path or a type mismatch nulls only the fields that depend on it.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    expr,
    format_string,
    from_json,
    octet_length,
    sha2,
    try_parse_json,
    try_variant_get,
    when,
)

from tablecraft.functions.columns import ColumnLike, column, quoted
from tablecraft.session import settings

# SQL template per field kind that casts variant {0} only if its JSON type matches.
_VARIANT_CAST_TEMPLATES = {
    "string": "IF(schema_of_variant({0}) = 'STRING', try_cast({0} AS string), NULL)",
    "boolean": "IF(schema_of_variant({0}) = 'BOOLEAN', try_cast({0} AS boolean), NULL)",
    "int": "IF(schema_of_variant({0}) = 'BIGINT', try_cast({0} AS int), NULL)",
    "bigint": "IF(schema_of_variant({0}) = 'BIGINT', try_cast({0} AS bigint), NULL)",
    "double": "IF(schema_of_variant({0}) IN ('STRING', 'BOOLEAN'), NULL, try_cast({0} AS double))",
    "object": "IF(try_cast({0} AS struct<any_key:variant>) IS NULL, NULL, try_cast({0} AS string))",
}
DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Valid JSON up to this size stays within the variant parser's limits on string length and total value size.
_MAX_SAFE_VARIANT_BYTES = 16 << 20


class JsonField(NamedTuple):
    """A dotted path and its expected value type. Kind ``object`` is extracted as a JSON string."""

    path: str
    kind: str = "string"


def with_parsed_json(df: DataFrame, text: ColumnLike, output_col: str) -> DataFrame:
    """Parse JSON text into a variant column for use with ``extract_json_path``.

    Spark's parser ignores anything after the first complete value. To detect trailing content, the text
    is wrapped in an array between two copies of its own hash, which it cannot forge. The second hash is
    at the expected index only if nothing follows the value.

    Duplicate keys are allowed and the last value is kept. ``try_parse_json`` reads the duplicate-keys config
    at execution time, whereas ``from_json`` captures it at planning time but raises on malformed input.
    Text rejected by ``try_parse_json`` therefore falls back to ``from_json`` if it is syntactically valid,
    and the session config is left unchanged. Text over 16 MiB skips the fallback and is treated as unparseable.
    """
    wrapped_json = format_string(
        '["%1$s",%2$s,"%1$s"]', sha2(column(text), 256), column(text)
    )
    is_valid = (
        array_size(from_json(wrapped_json, "array<string>", _STRICT_JSON_OPTIONS)) == 3
    )
    fallback_json = when(
        (octet_length(column(text)) <= _MAX_SAFE_VARIANT_BYTES) & is_valid, wrapped_json
    )
    with settings(df.sparkSession, {DUPLICATE_KEYS_SETTING: "true"}):
        return df.withColumn(
            output_col,
            coalesce(try_parse_json(wrapped_json), from_json(fallback_json, "variant")),
        )


def extract_json_path(
    document: ColumnLike, path: str = "", data_type: str = "variant"
) -> Column:
    """Extract the value at a dotted path (the root by default) from a parsed document; invalid JSON yields null."""
    document = column(document)
    is_valid = try_variant_get(document, "$[0]", "string") == try_variant_get(
        document, "$[2]", "string"
    )
    return when(
        is_valid, try_variant_get(document, f"$[1].{path}".rstrip("."), data_type)
    )


def true_keys(map_col: str) -> Column:
    """Return the sorted keys of a ``map<string,variant>`` column whose values are the JSON boolean true."""
    is_true = _VARIANT_CAST_TEMPLATES["boolean"].format("member")
    return expr(
        f"sort_array(map_keys(map_filter({quoted(map_col)}, (name, member) -> {is_true})))"
    )


def cast_variant(variant_col: str, kind: str) -> Column:
    """Cast a variant column to ``kind``, returning null if its JSON type does not match."""
    return expr(_VARIANT_CAST_TEMPLATES[kind].format(quoted(variant_col)))


class JsonSchema:
    """The declared fields of a JSON record, keyed by output column name."""

    def __init__(self, fields: Mapping[str, JsonField]):
        self.fields = dict(fields)

    def data_type(self) -> str:
        """Return the DDL for a struct containing only the declared paths, each typed as variant."""
        tree: dict = {}
        for field in self.fields.values():
            node = tree
            for segment in self._holder(field.path).split("."):
                node = node.setdefault(segment, {})
        return _tree_to_ddl(tree)

    def columns(self, struct_col: str) -> list[Column]:
        """Extract one typed column per field from ``struct_col``, which must have type ``data_type()``."""
        return [
            expr(
                f"{_VARIANT_CAST_TEMPLATES[field.kind].format(self._variant(struct_col, field.path))} AS {quoted(name)}"
            )
            for name, field in self.fields.items()
        ]

    def _holder(self, path: str) -> str:
        """Return the shortest declared path that is ``path`` itself or one of its ancestors."""
        declared_paths = (field.path for field in self.fields.values())
        return min(
            (
                prefix
                for prefix in declared_paths
                if f"{path}.".startswith(f"{prefix}.")
            ),
            key=len,
        )

    def _variant(self, struct_col: str, path: str) -> str:
        base_path = self._holder(path)
        base_expr = ".".join(map(quoted, [struct_col, *base_path.split(".")]))
        return (
            base_expr
            if base_path == path
            else f"try_variant_get({base_expr}, '${path.removeprefix(base_path)}')"
        )


def _tree_to_ddl(tree: dict) -> str:
    fields_ddl = ",".join(
        f"{quoted(name)}:{_tree_to_ddl(subtree)}" for name, subtree in tree.items()
    )
    return f"struct<{fields_ddl}>" if tree else "variant"
