"""Lookup joins that adapt to lookup table size and join key skew."""

from collections.abc import Hashable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, lit, when
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from tablecraft.functions.columns import column, quoted
from tablecraft.sources.workspace import materialize_with_metrics

Keys = str | Sequence[str]

_SALT_COLUMN = "_salt"


def normalize_keys(keys: Keys) -> list[str]:
    """Convert a key name or a sequence of key names to a list."""
    return [keys] if isinstance(keys, str) else list(keys)


def estimate_row_bytes(schema: StructType) -> Column:
    """Build an expression that estimates each row's size in bytes in a join hash table."""
    size_terms = [str(16 + 8 * len(schema))]
    for field in schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_terms.append(f"zeroifnull(octet_length({quoted(field.name)}))")
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            size_terms.append(
                f"2L * zeroifnull(octet_length(to_json({quoted(field.name)})))"
            )
    return expr(" + ".join(size_terms))


def fits_broadcast(spark: SparkSession, size_in_bytes: int) -> bool:
    """Whether a measured size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return size_in_bytes <= spark._jconf.autoBroadcastJoinThreshold()


class Lookup:
    """A materialized lookup table with one row per join key and a measured size.

    By default, Spark shuffles the input before it discovers that an aggregate is small, and it cannot
    split a hot key when the other side comes directly from an aggregation. A lookup is broadcast if
    it is small enough; otherwise it uses a shuffle join with the input's hot keys salted.
    """

    def __init__(
        self,
        table: DataFrame,
        on: Keys,
        size_in_bytes: int,
        keys_like: DataFrame | None = None,
    ):
        self.table = table
        self.on = normalize_keys(on)
        self.size_in_bytes = size_in_bytes
        self.keys_like = keys_like

    @classmethod
    def of(
        cls, table: DataFrame, on: Keys, keys_like: DataFrame | None = None
    ) -> "Lookup":
        """Create a lookup by materializing ``table`` and estimating its size.

        ``keys_like`` is an optional DataFrame that is cheaper to scan for hot keys than the join input.
        """
        materialized_df, metrics = materialize_with_metrics(
            table, size=F.sum(estimate_row_bytes(table.schema))
        )
        return cls(materialized_df, on, metrics["size"] or 0, keys_like)

    def expecting(self, keys_like: DataFrame) -> "Lookup":
        """Return a copy of this lookup that detects hot keys from ``keys_like``."""
        return Lookup(self.table, self.on, self.size_in_bytes, keys_like)

    def attach(
        self, rows: DataFrame, how: str = "left", even_keys: bool = False
    ) -> DataFrame:
        """Join ``rows`` to the lookup table; ``how`` is left, inner, left_semi or left_anti.

        Set ``even_keys`` to skip hot key detection when the keys cannot be skewed. A streaming DataFrame
        cannot be scanned for hot keys, so it is salted only if they can be detected from ``keys_like``.
        """
        if fits_broadcast(rows.sparkSession, self.size_in_bytes):
            return rows.join(broadcast(self.table), self.on, how)
        if (
            even_keys
            or (rows if self.keys_like is None else self.keys_like).isStreaming
        ):
            return rows.join(self.table.hint("merge"), self.on, how)
        return salted_join(rows, self.table, self.on, how, self.keys_like)


def lookup_join(
    rows: DataFrame, table: DataFrame, on: Keys, how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a table with one row per key; see ``Lookup``."""
    return Lookup.of(table, on).attach(rows, how)


def build_partitioned_lookups(
    table: DataFrame, part: str, partition_values: Sequence[Hashable], on: Keys
) -> tuple[DataFrame, dict[Hashable, Lookup]]:
    """Materialize ``table`` once and return it with a separately sized lookup for each given value of ``part``."""
    row_bytes = estimate_row_bytes(table.drop(part).schema)
    size_exprs = {
        f"part_{index}": F.sum(when(column(part) == value, row_bytes))
        for index, value in enumerate(partition_values)
    }
    materialized_df, metrics = materialize_with_metrics(table, **size_exprs)
    lookups = {
        value: Lookup(
            materialized_df.filter(column(part) == value).drop(part),
            on,
            metrics[metric_name] or 0,
        )
        for metric_name, value in zip(size_exprs, partition_values)
    }
    return materialized_df, lookups


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: Keys,
    how: str = "left",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Perform a shuffle join, salting the hot keys of ``rows`` (including null) to spread them across tasks.

    A key is hot if it has more than one task's share of the rows, so there are fewer hot keys than
    tasks. Only the hot keys' rows in ``table`` are replicated. The salt is derived from the input
    partition ID, which is stable under retries and also separates identical rows.
    """
    on = normalize_keys(on)
    num_salts = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), 2)
    # Equal keys of different types hash differently, so cast both sides to the key types of ``rows``.
    typed_keys = [
        f"try_cast({quoted(key)} AS {rows.schema[key].dataType.simpleString()})"
        for key in on
    ]
    key_hash = f"xxhash64({', '.join(typed_keys)})"
    hot_hashes = _values_above_share(
        rows if keys_like is None else keys_like, expr(key_hash), num_salts
    )
    is_hot = (
        f"{key_hash} IN ({', '.join(map(str, hot_hashes))})" if hot_hashes else "false"
    )

    salted_df = rows.withColumn(
        _SALT_COLUMN, expr(f"IF({is_hot}, pmod(spark_partition_id(), {num_salts}), 0)")
    )
    replicated_df = table.withColumn(
        _SALT_COLUMN, expr(f"explode(sequence(0, IF({is_hot}, {num_salts - 1}, 0)))")
    )
    return salted_df.join(replicated_df.hint("merge"), [*on, _SALT_COLUMN], how).drop(
        _SALT_COLUMN
    )


def _values_above_share(df: DataFrame, value: Column, one_in: int) -> list:
    """Return the values that occur in more than ``1 / one_in`` of the rows; there are fewer than ``one_in``."""
    counts_df = df.groupBy(value.alias("value")).count()
    frequent_df = counts_df.filter(
        col("count") * one_in > counts_df.agg(F.sum("count")).scalar()
    )
    return sorted(row["value"] for row in frequent_df.collect())


def compute_set_containment(
    members_df: DataFrame, set_key: str, member_col: str, reference_df: DataFrame
) -> DataFrame:
    """Count how many distinct members of each set appear in ``reference_df`` (relational division).

    Returns ``set_key``, ``members``, ``members_found`` and ``all_found``.
    """
    reference_members_df = (
        reference_df.select(column(member_col))
        .distinct()
        .withColumn("_found", lit(True))
    )
    distinct_members_df = (
        members_df.select(column(set_key), column(member_col)).dropna().distinct()
    )
    return (
        lookup_join(distinct_members_df, reference_members_df, member_col)
        .groupBy(column(set_key))
        .agg(count("*").alias("members"), count("_found").alias("members_found"))
        .withColumn("all_found", col("members") == col("members_found"))
    )
