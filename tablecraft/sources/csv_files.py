"""Read and write CSV files with headers, using a dialect that round-trips every value."""

import re
from collections.abc import Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    from_json,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    to_json,
)
from pyspark.sql.types import (
    ArrayType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tablecraft.functions.columns import column
from tablecraft.operators.joins import lookup_join
from tablecraft.operators.ordering import with_running_totals
from tablecraft.session import run_concurrently, get_conf_bytes
from tablecraft.sources.csv_pieces import split_at_record_boundaries
from tablecraft.sources.files import (
    Locations,
    concatenate_files,
    list_data_files,
    find_first_existing,
    detect_line_separator,
    get_splittable_file_sizes,
    temporary_folder,
)
from tablecraft.sources.workspace import make_unique_path, stage

_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_WRITE_OPTIONS = {
    **_DIALECT,
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# An unquoted empty field is always read as null. Using a Unicode noncharacter as the null marker
# preserves quoted empty fields as empty strings.
_READ_OPTIONS = {**_DIALECT, "enforceSchema": "false", "nullValue": "\uffff"}


class CsvLayout(NamedTuple):
    """Layout options for a user-supplied CSV file.

    ``headers`` maps file headers to column names where they differ by more than case and whitespace.
    Set ``multiline`` to false if no fields span lines, to skip the record boundary scan on large files.
    """

    headers: Mapping[str, str] | None = None
    multiline: bool = True
    line_separator: str | None = None

    def column_of(self, header: str) -> str:
        """Return the mapped column name for a header, falling back to the normalized header."""
        return (self.headers or {}).get(header) or re.sub(
            r"\s+", "_", header.strip()
        ).lower()


def _get_nested_fields(schema: StructType) -> list[StructField]:
    return [
        field
        for field in schema
        if isinstance(field.dataType, (ArrayType, MapType, StructType))
    ]


def _serialize_nested_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            field.name: to_json(column(field.name))
            for field in _get_nested_fields(df.schema)
        }
    )


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write CSV part files to a new directory, serializing nested columns as JSON, and read the result back."""
    _serialize_nested_columns(df).write.options(**_WRITE_OPTIONS).partitionBy(
        *partition_by
    ).csv(path)
    return read_csv(df.sparkSession, path, df.schema, line_separator="\n")


def write_csv_file(df: DataFrame, path: str) -> None:
    """Write a single new CSV file, preserving row order. Part files are written in parallel, then concatenated."""
    spark = df.sparkSession
    with temporary_folder(spark, make_unique_path(spark, "csv-parts")) as temp_dir:
        header_dir = f"{temp_dir}/header"
        records_dir = f"{temp_dir}/records"
        _serialize_nested_columns(df).limit(0).write.options(**_WRITE_OPTIONS).csv(
            header_dir
        )
        _serialize_nested_columns(df).write.options(**_WRITE_OPTIONS).option(
            "header", False
        ).csv(records_dir)
        concatenate_files(
            spark,
            [
                *_list_sorted_part_files(spark, header_dir),
                *_list_sorted_part_files(spark, records_dir),
            ],
            path,
        )


def _list_sorted_part_files(spark: SparkSession, directory: str) -> list[str]:
    # Task and file numbers can both exceed their zero padding, so a lexicographic sort is not enough.
    names = sorted(
        list_data_files(spark, directory),
        key=lambda name: (int(name.split("-")[1]), len(name), name),
    )
    return [f"{directory}/{name}" for name in names]


def read_csv(
    spark: SparkSession,
    locations: Locations,
    schema: StructType | str | None = None,
    multiline: bool = True,
    line_separator: str | None = None,
    infer_types: bool = True,
) -> DataFrame:
    """Read CSV from the first existing path in ``locations``.

    If ``schema`` is given, the header must match it and nested columns are parsed from JSON. Otherwise,
    types are inferred in an extra pass, or all columns are strings if ``infer_types`` is false. Values
    that cannot be parsed as their column's type become null.

    Spark cannot split multiline CSV files, so use ``import_csv`` for very large files, or pass
    ``multiline=False`` if no fields span lines. Line endings are detected unless ``line_separator`` is set.
    """
    reader = spark.read.options(**_READ_OPTIONS, multiLine=multiline)
    if line_separator:
        reader = reader.option("lineSep", line_separator)
    path = find_first_existing(spark, locations)
    if schema is None:
        return reader.option("inferSchema", infer_types).csv(path)
    target_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    nested_cols = {
        field.name: from_json(column(field.name), field.dataType)
        for field in _get_nested_fields(target_schema)
    }
    flat_fields = [
        StructField(
            field.name, StringType() if field.name in nested_cols else field.dataType
        )
        for field in target_schema
    ]
    return reader.schema(StructType(flat_fields)).csv(path).withColumns(nested_cols)


def import_csv(
    spark: SparkSession,
    locations: Locations,
    schema: StructType,
    layout: CsvLayout,
    key: str,
    start_id: int = 1,
) -> DataFrame:
    """Parse a CSV file once into a staged table with ``schema``, matching columns by header in any order.

    Unknown columns are ignored and values that fail to cast become null. If the ``key`` column is missing,
    sequential IDs are assigned in file order from ``start_id``. Any other missing column raises ``ValueError``.
    """
    raw_df = read_csv(
        spark,
        locations,
        None,
        layout.multiline,
        layout.line_separator,
        infer_types=False,
    )
    source_cols = {layout.column_of(name): column(name) for name in raw_df.columns}
    if missing := [
        name for name in schema.names if name not in source_cols and name != key
    ]:
        raise ValueError(
            f"no header stands for {', '.join(missing)}; the file has {', '.join(raw_df.columns)}"
        )
    fields = [field for field in schema if field.name in source_cols]
    aliased_cols = [source_cols[field.name].alias(field.name) for field in fields]
    large_files = (
        _find_large_files(spark, find_first_existing(spark, locations))
        if layout.multiline
        else {}
    )
    unchunked_df = (
        raw_df.filter(~col("_metadata.file_path").isin(list(large_files.values())))
        if large_files
        else raw_df
    )
    with_position = _select_with_position(
        unchunked_df,
        aliased_cols,
        col("_metadata.file_path"),
        col("_metadata.file_block_start"),
    )
    # A small multiline file is parsed by a single task, so repartition to cast and write its records in parallel.
    if layout.multiline and key not in source_cols:
        with_position = with_position.repartition("_serial")
    readers = [
        partial(
            _read_chunks_with_position,
            spark,
            *paths,
            raw_df.schema,
            aliased_cols,
            layout,
        )
        for paths in large_files.items()
    ]
    with_position = reduce(
        DataFrame.union, run_concurrently(spark, readers), with_position
    )
    if key in source_cols:
        return stage(
            with_position.select(
                [_cast_cell(column(field.name), field) for field in fields]
            )
        )

    split_keys = ["_file", "_start"]
    staged_df = stage(
        with_position.select(
            *(_cast_cell(column(field.name), field) for field in fields),
            *split_keys,
            "_serial",
        )
    )
    split_stats = staged_df.groupBy(split_keys).agg(
        count("*").alias("size"), F.min("_serial").alias("first")
    )
    offsets = with_running_totals(split_stats, split_keys, ["size"]).selectExpr(
        *split_keys, "size_through - size - first AS _shift"
    )
    indexed_df = lookup_join(staged_df, offsets, split_keys).withColumn(
        key, expr(f"_serial + _shift + {start_id}")
    )
    return indexed_df.select(schema.names)


def _find_large_files(spark: SparkSession, location: str) -> dict[str, str]:
    """Find files too large for one task and too few to saturate the cluster; map each to ``_metadata.file_path``."""
    sizes = get_splittable_file_sizes(spark, location)
    bytes_per_task = sum(sizes.values()) / (2 * spark.sparkContext.defaultParallelism)
    threshold = max(
        get_conf_bytes(spark, "spark.sql.files.maxPartitionBytes"), bytes_per_task
    )
    large_paths = (path for path, size in sizes.items() if size > threshold)
    return {
        path: spark.read.text(path).select("_metadata.file_path").first()[0]
        for path in large_paths
    }


def _select_with_position(
    raw_df: DataFrame, cells: Sequence[Column], file_path: Column, split_start: Column
) -> DataFrame:
    # A task reads each input split sequentially, so the generated IDs are consecutive within a split.
    sequence_id = monotonically_increasing_id().alias("_serial")
    return raw_df.select(
        *cells,
        file_path.alias("_file"),
        split_start.cast("bigint").alias("_start"),
        sequence_id,
    )


def _read_chunks_with_position(
    spark: SparkSession,
    path: str,
    spelling: str,
    schema: StructType,
    cells: Sequence[Column],
    layout: CsvLayout,
) -> DataFrame:
    line_separator = layout.line_separator or detect_line_separator(spark, path)
    first_chunk, *remaining_chunks = split_at_record_boundaries(
        spark, path, line_separator
    )
    split_start = regexp_extract("_metadata.file_path", r"=(\d+)/[^/]*$", 1)

    def read_chunks(chunk_dirs: list[str], header: bool) -> DataFrame:
        reader = spark.read.options(**_READ_OPTIONS, multiLine=True).schema(schema)
        raw_df = reader.csv(chunk_dirs, header=header, lineSep=layout.line_separator)
        return _select_with_position(raw_df, cells, lit(spelling), split_start)

    first_df = read_chunks([first_chunk.folder], header=True)
    return (
        first_df.union(
            read_chunks([chunk.folder for chunk in remaining_chunks], header=False)
        )
        if remaining_chunks
        else first_df
    )


def _cast_cell(value: Column, field: StructField) -> Column:
    # Some tools write integers as "7.0" when the column contains nulls.
    normalized = (
        regexp_replace(value, r"\.0+\z", "")
        if isinstance(field.dataType, IntegralType)
        else value
    )
    return normalized.try_cast(field.dataType).alias(field.name)
