"""Update the conversion matrix from a cart stream that contains duplicates and late-arriving rows."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tablecraft.plans.cohorts.conversion import (
    deduplicate_paid_carts,
    aggregate_monthly_purchases,
)
from tablecraft.plans.cohorts.stored_matrix import CohortMatrixStore
from tablecraft.sources.workspace import materialize
from tablecraft.streaming.sinks import start


def start_cohort_stream(
    carts_df: DataFrame,
    matrix_store: CohortMatrixStore,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that merges each micro-batch's new paid carts into ``matrix_store``.

    A cart or its duplicate may arrive arbitrarily late, so there is no watermark. The state retains the ID
    of every paid cart, so large deployments should use the RocksDB state store.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The matrix store ignores a replayed batch, but it must still run to record its IDs in the deduplication state.
        matrix_store.merge(
            f"batch-{batch_id}", materialize(aggregate_monthly_purchases(batch_df))
        )

    return start(
        deduplicate_paid_carts(carts_df).writeStream.foreachBatch(merge_batch),
        checkpoint_dir,
        interval,
    )
