"""Shared test helpers."""

import math
import os
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from itertools import islice, takewhile
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablecraft import build_session
from tablecraft.sources.editions import Edition, Editions
from tablecraft.sources.tables import SCHEMAS

NAN = float("nan")

# Disable auto-broadcast joins and partition coalescing so small tables get the same query plans as large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def start_session(checkpoint_dir: Path) -> SparkSession:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session("local[*]", conf)
    spark.sparkContext.setLogLevel("ERROR")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(str(checkpoint_dir))
    return spark


def get_sample_data_dir(scale: str) -> str:
    base_dir = os.environ.get("TEST_DATA_DIR")
    if not base_dir:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return f"{base_dir}/{scale}"


def make_arrow_table(rows: Iterable, schema: str) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns omitted from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, rows: Iterable, schema: str) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def write_tables(data_dir: Path, **tables: Iterable) -> str:
    """Write every table as Parquet and return the data directory. Tables not provided are written empty.

    Parquet statistics are disabled because DuckDB infers from them that a column contains no NaN.
    """
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            data_dir / f"{name}.parquet",
            write_statistics=False,
        )
    return str(data_dir)


def run_sql(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{file_pattern}')"
            )
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def run_sql_to_pandas(data_dir: str, statement: str) -> pd.DataFrame:
    columns, rows = run_sql(data_dir, statement)
    return pd.DataFrame(rows, columns=columns)


def _plain(value):
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(_plain, value)) if isinstance(value, (list, tuple)) else value


def _sort_key(row: tuple):
    exact_keys = [repr(value) for value in row if not isinstance(value, (float, tuple))]
    nested_keys = [_sort_key(value) for value in row if isinstance(value, tuple)]
    return (
        exact_keys,
        [f"{value:.6g}" for value in row if isinstance(value, float)],
        nested_keys,
    )


def _same(actual, expected) -> bool:
    if isinstance(actual, tuple) and isinstance(expected, tuple):
        return len(actual) == len(expected) and all(map(_same, actual, expected))
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
    return actual == expected


def assert_rows(actual: DataFrame | Iterable, expected: DataFrame | Iterable) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats with a relative tolerance of 1e-9."""
    actual_rows, expected_rows = (
        sorted(
            map(_plain, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _same(
            actual_row, expected_row
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(df: DataFrame, data_dir: str, statement: str) -> None:
    columns, rows = run_sql(data_dir, statement)
    assert df.columns == columns
    assert_rows(df, rows)
    assert_scalable(get_physical_plan(df))


def assert_scalable(plan: str) -> None:
    """Assert that the plan has no Cartesian product, nested loop join or row-at-a-time Python UDF."""
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plan of every query run in the ``with`` block, including checkpoints and writes.

    The yielded list is populated when the block exits.
    """

    def iter_executions_newest_first() -> Iterator:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = spark._jsparkSession.sharedState().statusStore().executionsList()
        return (executions.apply(index) for index in reversed(range(executions.size())))

    plans = []
    last_id = next(
        (execution.executionId() for execution in iter_executions_newest_first()), -1
    )
    yield plans
    new_executions = takewhile(
        lambda execution: execution.executionId() > last_id,
        iter_executions_newest_first(),
    )
    plans += [execution.physicalPlanDescription() for execution in new_executions]


def collect_with_shuffle_loss(df: DataFrame, after_rows: int) -> list:
    """Collect ``df``, simulating the loss of all shuffle output after ``after_rows`` rows to force recomputation."""
    rows = df.toLocalIterator()
    first_rows = list(islice(rows, after_rows))
    spark_env = df.sparkSession._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    return [*first_rows, *rows]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def sum_shuffle_metric(df: DataFrame, metric: str = "shuffleRecordsWritten") -> int:
    """Run the query and sum a metric across all of its shuffles."""

    def sum_subtree(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_subtree(node.plan())
        node_value = (
            node.metrics().apply(metric).value() if node.nodeName() == "Exchange" else 0
        )
        return node_value + sum(
            sum_subtree(node.children().apply(index))
            for index in range(node.children().size())
        )

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan().executedPlan())


def get_current_version(spark: SparkSession, output_dir: Path, name: str) -> Edition:
    return Editions(spark, str(output_dir), name).current()


def parametrize_sql_jobs(sql_by_job: Mapping[Callable, str]):
    """Parametrize a test over each ``job`` and the SQL ``statement`` that computes its expected result."""
    return pytest.mark.parametrize(
        "job, statement", sql_by_job.items(), ids=[job.__name__ for job in sql_by_job]
    )
