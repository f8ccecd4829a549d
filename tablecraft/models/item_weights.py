"""Ridge regression on the multi-hot encoded items of a high-cardinality array column.

Rows are passed to MLlib as sparse vectors, so the cost scales with the number of items they contain. The
vocabulary stays distributed; the driver holds only the solver state, about 200 bytes per item.
"""

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    avg,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    lit,
    monotonically_increasing_id,
    sort_array,
    stddev,
    zeroifnull,
)

from tablecraft.functions.columns import ColumnLike, column
from tablecraft.models.features import (
    FEATURES,
    LABEL,
    indicator_vector,
    repartition_for_training,
)
from tablecraft.operators.joins import Lookup, lookup_join
from tablecraft.operators.ordering import with_row_number
from tablecraft.sources.workspace import materialize, materialize_with_metrics

log = logging.getLogger(__name__)

MAX_ITERATIONS = 1000
# The weights of rare items barely affect the loss, so they need a very tight tolerance to converge.
TOLERANCE = 1e-12
# The solver broadcasts its weights on every iteration, which takes 800 MB at this limit.
MAX_ITEMS = 100_000_000


@dataclass(frozen=True)
class ItemWeights:
    """A model fitted on ``rows`` rows. ``table`` holds each ``item``, its row count (``rows``) and its ``weight``."""

    table: DataFrame
    intercept: float | None
    rows: int

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        items: ColumnLike,
        label: ColumnLike,
        penalty: float,
        tolerance: float = TOLERANCE,
    ) -> "ItemWeights":
        """Minimise the sum of squared errors plus ``penalty`` times the sum of squared weights.

        The intercept is not penalised and no scaling is applied. Items are deduplicated within each row, null
        items are ignored, and rows with no items are kept. Rows without a finite label are dropped; if none
        remain, the model has no weights and no intercept.
        """
        if penalty <= 0:
            raise ValueError(
                "without a positive penalty, the weights of rare items are not determined"
            )
        target = column(label).cast("double")
        labelled_df = df.filter(F.abs(target) < float("inf")).select(
            monotonically_increasing_id().alias("row"),
            _distinct_items(items).alias("items"),
            target.alias(LABEL),
        )
        train_df, stats = materialize_with_metrics(
            labelled_df, count=count("*"), mean=avg(LABEL), spread=stddev(LABEL)
        )
        exploded_df = train_df.select(
            "row", LABEL, explode_outer("items").alias("item")
        )
        item_counts_df = (
            exploded_df.filter("item IS NOT NULL")
            .groupBy("item")
            .agg(count("*").alias("rows"))
        )
        vocabulary = Lookup.of(
            with_row_number(item_counts_df, ["item"], "position"), "item"
        )
        vocab_size = vocabulary.table.count()
        if vocab_size > MAX_ITEMS:
            raise ValueError(
                f"there are {vocab_size} different items, and the solver takes at most {MAX_ITEMS}"
            )
        if not vocab_size or not stats["spread"]:
            return cls(
                vocabulary.table.selectExpr("item", "rows", "0D AS weight"),
                stats["mean"],
                stats["count"],
            )

        positions = sort_array(collect_list("position")).alias("positions")
        indexed_df = vocabulary.attach(exploded_df).groupBy("row", LABEL).agg(positions)
        columns = [indicator_vector(col("positions"), vocab_size, FEATURES), col(LABEL)]
        # Rescale the penalty: MLlib averages the errors and divides regParam by the label's standard deviation.
        mllib_model = LinearRegression(
            featuresCol=FEATURES,
            labelCol=LABEL,
            regParam=penalty * stats["spread"] / stats["count"],
            standardization=False,
            solver="l-bfgs",
            maxIter=MAX_ITERATIONS,
            tol=tolerance,
        ).fit(repartition_for_training(indexed_df, ["row"], stats["count"], columns))
        if mllib_model.summary.totalIterations >= MAX_ITERATIONS:
            log.warning(
                "the item weights have not converged in %d iterations", MAX_ITERATIONS
            )
        weights = pa.table(
            {
                "position": np.arange(1, vocab_size + 1),
                "weight": mllib_model.coefficients.toArray(),
            }
        )
        weights_df = vocabulary.table.join(
            df.sparkSession.createDataFrame(weights), "position"
        )
        return cls(
            materialize(weights_df.select("item", "rows", "weight")),
            mllib_model.intercept,
            stats["count"],
        )

    def predict(
        self, df: DataFrame, items: ColumnLike, key: str, output_col: str
    ) -> DataFrame:
        """Add a prediction column: the intercept plus the sum of the row's item weights.

        Unseen items contribute zero. ``key`` must uniquely identify a row.
        """
        exploded_df = df.select(
            column(key), explode(_distinct_items(items)).alias("item")
        )
        weighted_df = lookup_join(
            exploded_df, self.table.select("item", "weight"), "item", "inner"
        )
        totals_df = df.join(
            weighted_df.groupBy(column(key)).agg(F.sum("weight").alias("_weights")),
            key,
            "left",
        )
        return totals_df.withColumn(
            output_col, lit(self.intercept) + zeroifnull("_weights")
        ).drop("_weights")


def _distinct_items(items: ColumnLike) -> Column:
    return array_distinct(array_compact(column(items)))
