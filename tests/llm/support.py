"""Shared helpers for the corpus tests. All texts in these tests are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tests.support import assert_rows, make_df

# Column names that collide with the operators' intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "block",
    "row",
    "rest",
    "result",
    "digest",
    "key",
    "n_words",
    "repeats_0",
    "Overlap_0",
    "guess_0",
    "a.b c",
)


def random_words(seed: int, length: int, vocabulary: int = 100_000) -> list[str]:
    """Generate random words. Different seeds share no passage unless the vocabulary is tiny."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def text(*parts: Iterable[str]) -> str:
    return " ".join(word for part in parts for word in part)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a multi-partition documents DataFrame with sequential IDs starting at 0."""
    return make_documents_df(spark, enumerate(texts))


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, rows, "doc_id bigint, text string").repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def check_and_drop_conflicting_columns(df: DataFrame) -> DataFrame:
    """Assert that the conflicting columns are unchanged, then drop them."""
    assert {
        tuple(row)
        for row in df.select(*(f"`{name}`" for name in CONFLICTING_COLUMNS)).collect()
    } == {CONFLICTING_COLUMNS}
    return df.drop(*CONFLICTING_COLUMNS)


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Execute the DataFrame and return the total bytes shuffled by its physical plan."""

    def sum_exchange_bytes(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_exchange_bytes(node.plan())
        node_bytes = (
            node.metrics().apply("dataSize").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_bytes + sum(
            sum_exchange_bytes(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_exchange_bytes(df._jdf.queryExecution().executedPlan().executedPlan())


def run_sql(data_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as conn:
        for name in ("documents", "pages", "benchmark", "embeddings", "conversations"):
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        result = conn.sql(query)
        return result.columns, result.fetchall()


def assert_leading_columns_match_sql(
    result_df: DataFrame, data_dir: str, query: str
) -> None:
    """Assert that the leading columns of a job's output match the result of the DuckDB query."""
    columns, rows = run_sql(data_dir, query)
    assert result_df.columns[: len(columns)] == columns
    assert_rows(result_df.select(columns), rows)
