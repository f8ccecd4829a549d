"""Column-wise scalers, each fitted in a single pass regardless of the number of columns.

Unlike MLlib's vector scalers, these preserve nulls, map constant columns to 0 and standardise using
the population standard deviation.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tablecraft.functions.columns import double_literal, nan_to_null, nan_to_null_sql
from tablecraft.functions.numbers import shifted_log

SCALING_AGGREGATES = ("min", "max", "avg", "stddev_pop")


def compute_column_statistics(
    df: DataFrame, columns: Sequence[str], aggregates: Sequence[str]
) -> dict[str, list]:
    """Compute the named SQL aggregates for each numeric column, ignoring null and NaN values."""
    agg_exprs = [
        "array("
        + ", ".join(f"{aggregate}({nan_to_null_sql(name)})" for aggregate in aggregates)
        + ")"
        for name in columns
    ]
    return dict(zip(columns, df.selectExpr(*agg_exprs).first())) if columns else {}


@dataclass(frozen=True)
class Scaler:
    """Scales each column as ``(x - offset) / scale``. ``scales`` maps column names to ``(offset, scale)``."""

    scales: Mapping[str, tuple[float, float]]

    @classmethod
    def min_max(cls, df: DataFrame, columns: Sequence[str]) -> "Scaler":
        """Fit a scaler that rescales each column of ``df`` to the range [0, 1]."""
        ranges = compute_column_statistics(df, columns, ["min", "max"])
        return cls(
            {
                name: (0.0, 0.0) if low == high else (low, high - low)
                for name, (low, high) in ranges.items()
            }
        )

    @classmethod
    def standard(cls, df: DataFrame, columns: Sequence[str]) -> "Scaler":
        """Fit a scaler that standardises each column of ``df`` to mean 0 and population standard deviation 1."""
        return cls.from_moments(
            compute_column_statistics(df, columns, SCALING_AGGREGATES)
        )

    @classmethod
    def from_moments(
        cls, column_stats: Mapping[str, Sequence[float | None]]
    ) -> "Scaler":
        """Build a standard scaler from ``compute_column_statistics`` results that start with ``SCALING_AGGREGATES``."""
        scales = {
            name: (0.0, 0.0) if low == high else (mean, stddev)
            for name, (low, high, mean, stddev, *_) in column_stats.items()
        }
        return cls(scales)

    def transform(self, df: DataFrame, output: str = "{}") -> DataFrame:
        """Add scaled columns named by the ``output`` template. By default, the input columns are replaced."""
        scaled_cols = {}
        for name, (offset, scale) in self.scales.items():
            value_sql = nan_to_null_sql(name)
            scaled_sql = (
                f"({value_sql} - {double_literal(offset)}) / {double_literal(scale)}"
            )
            scaled_cols[output.format(name)] = expr(
                scaled_sql if scale else f"IF({value_sql} IS NULL, NULL, 0D)"
            )
        return df.withColumns(scaled_cols)


def with_shifted_logs(
    df: DataFrame, columns: Sequence[str], output: str = "{}"
) -> DataFrame:
    """Apply ``ln(1 + x)`` to each column, first shifting any column with a negative minimum to be non-negative."""
    minima = compute_column_statistics(df, columns, ["min"])
    return df.withColumns(
        {
            output.format(name): shifted_log(nan_to_null(name), lit(low))
            for name, (low,) in minima.items()
        }
    )
