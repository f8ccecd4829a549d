"""Conversion of monthly sign-up cohorts: successful carts per registered user.

Conversion counts carts rather than buyers, so it can exceed 1. Tables keyed only by month have
low cardinality, so they are safe to broadcast and to rank without partitioning.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    first,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    month,
    rank,
    try_divide,
    when,
    zeroifnull,
)

from tablecraft.functions.dates import month_label, month_start
from tablecraft.operators.aggregates import distinct_sketch
from tablecraft.operators.joins import Lookup

MIN_COHORT_SIZE = 100
MATRIX_COLUMNS = ("reg_month", "purch_month", "users", "carts", "convers")


def filter_paid_carts(carts: DataFrame) -> DataFrame:
    """Return successful carts with a non-null purchase time and user, by month. Does not deduplicate."""
    return carts.filter(
        "cart_state = 'successful' AND purchased_at IS NOT NULL AND user_id IS NOT NULL"
    ).select(
        "id",
        "user_id",
        month_start("purchased_at").alias("purch_month"),
        month_start("loaded_at").alias("load_month"),
    )


def deduplicate_paid_carts(carts: DataFrame) -> DataFrame:
    """Return paid carts deduplicated by ``id``. Accepts a batch or streaming DataFrame."""
    return filter_paid_carts(carts).dropDuplicates(["id"])


def aggregate_monthly_purchases(distinct_carts: DataFrame) -> DataFrame:
    """Aggregate carts per user and month, so high-volume accounts do not skew downstream joins."""
    return distinct_carts.groupBy("user_id", "purch_month").agg(
        count("*").alias("carts"),
        count_if(col("load_month") > col("purch_month")).alias("late_carts"),
        F.max("load_month").alias("last_load_month"),
    )


def merge_purchase_aggregates(aggregates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge ``aggregate_monthly_purchases`` measures by ``keys``. Rows must cover disjoint sets of carts."""
    return aggregates.groupBy(*keys).agg(
        F.sum("carts").alias("carts"),
        F.sum("late_carts").alias("late_carts"),
        F.max("last_load_month").alias("last_load_month"),
    )


class Cohorts:
    """Users grouped by ``reg_month`` and any additional ``split_by`` columns."""

    def __init__(self, users: DataFrame, split_by: Sequence[str] = ()):
        self.keys = ["reg_month", *split_by]
        members = users.filter("created_at IS NOT NULL").withColumn(
            "reg_month", month_start("created_at")
        )
        self._members = Lookup.of(members.select("user_id", *self.keys), "user_id")

    def sizes(self) -> DataFrame:
        """Count the ``users`` in each cohort, including those with no purchases."""
        return self._members.table.groupBy(*self.keys).agg(count("*").alias("users"))

    def cells(self, purchases: DataFrame) -> DataFrame:
        """Roll up the output of ``aggregate_monthly_purchases`` by cohort and purchase month."""
        cohort_purchases = self._members.attach(purchases, "inner", even_keys=True)
        return merge_purchase_aggregates(cohort_purchases, [*self.keys, "purch_month"])

    def with_conversion(self, cart_counts: DataFrame) -> DataFrame:
        """Add cohort size (``users``) and conversion (``convers``) to per-cohort ``carts`` counts."""
        return cart_counts.join(broadcast(self.sizes()), self.keys).withColumn(
            "convers", expr("carts / users")
        )

    def matrix(self, carts: DataFrame) -> DataFrame:
        """Compute conversion for each cohort and month with at least one purchase."""
        return self.with_conversion(
            self.cells(aggregate_monthly_purchases(deduplicate_paid_carts(carts)))
        )

    def estimated_buyers(self, carts: DataFrame) -> DataFrame:
        """Estimate distinct buyers per cohort and month, with cohort totals under the month ``all``.

        Carts are deduplicated to one row per buyer and month before any join. The monthly HyperLogLog
        sketches are merged into cohort totals without a second pass over the data.
        """
        buyers = filter_paid_carts(carts).select("user_id", "purch_month").distinct()
        cohort_buyers = self._members.attach(buyers, "inner", even_keys=True)
        monthly_sketches = cohort_buyers.groupBy(*self.keys, "purch_month").agg(
            distinct_sketch("user_id").alias("buyers")
        )
        estimates = (
            monthly_sketches.withColumn(
                "purch_month", explode(array(month_label("purch_month"), lit("all")))
            )
            .groupBy(*self.keys, "purch_month")
            .agg(hll_sketch_estimate(hll_union_agg("buyers")).alias("buyers_estimate"))
        )
        joined = estimates.join(broadcast(self.sizes()), self.keys).withColumn(
            "reg_month", month_label("reg_month")
        )
        return joined.select(*self.keys, "purch_month", "users", "buyers_estimate")


def rank_by_first_month_conversion(
    matrix: DataFrame, min_cohort_size: int = MIN_COHORT_SIZE
) -> DataFrame:
    """Sort cohorts by conversion in their sign-up month, highest first."""
    return (
        matrix.filter(
            (col("purch_month") == col("reg_month")) & (col("users") >= min_cohort_size)
        )
        .select("reg_month", "users", "purch_month", "carts", "convers")
        .orderBy(desc("convers"), "reg_month")
    )


def rank_by_lifetime_conversion(
    matrix: DataFrame, min_cohort_size: int = MIN_COHORT_SIZE
) -> DataFrame:
    """Return each cohort's lifetime conversion and its rank (``place``) by that metric."""
    return (
        matrix.filter(col("users") >= min_cohort_size)
        .groupBy("reg_month", "users")
        .agg(F.sum("carts").alias("carts"))
        .withColumn("total_convers", col("carts") / col("users"))
        .withColumn("place", rank().over(Window.orderBy(desc("total_convers"))))
    )


def pivot_conversion(matrix: DataFrame) -> DataFrame:
    """Pivot conversion to one row per sign-up month and one column per purchase month. Empty cells are null."""
    labelled = matrix.withColumn("purch_month", month_label("purch_month"))
    return (
        labelled.groupBy("reg_month")
        .pivot("purch_month")
        .agg(first("convers"))
        .orderBy("reg_month")
    )


def compare_segments(segmented_users: DataFrame, carts: DataFrame) -> DataFrame:
    """Compare conversion of home-market users and all other users by sign-up and purchase month."""
    cohorts = Cohorts(segmented_users, split_by=["is_home"])
    segments = {"home": col("is_home"), "other": ~col("is_home")}

    def sum_by_segment(measure: str) -> list[Column]:
        return [
            F.sum(when(condition, col(measure)).otherwise(0)).alias(
                f"{segment}_{measure}"
            )
            for segment, condition in segments.items()
        ]

    sizes = cohorts.sizes().groupBy("reg_month").agg(*sum_by_segment("users"))
    cells = cohorts.cells(aggregate_monthly_purchases(deduplicate_paid_carts(carts)))
    counts = (
        cells.groupBy("reg_month", "purch_month")
        .agg(*sum_by_segment("carts"))
        .join(broadcast(sizes), "reg_month")
    )
    rates = counts.withColumns(
        {
            f"{segment}_convers": try_divide(f"{segment}_carts", f"{segment}_users")
            for segment in segments
        }
    )
    measure_columns = [
        f"{segment}_{measure}"
        for segment in segments
        for measure in ("users", "carts", "convers")
    ]
    return rates.select("reg_month", "purch_month", *measure_columns)


def compare_year_over_year(
    cohorts: Cohorts, carts: DataFrame, year: int, averaged_months: int = 6
) -> DataFrame:
    """Compare each monthly cohort of ``year`` with the same month's cohort in the previous year.

    Conversion counts purchases up to the end of the sign-up year, so both cohorts have equally long
    observation windows. ``mean_growth`` averages the ratio over the first ``averaged_months`` months.
    """
    cells = cohorts.cells(
        aggregate_monthly_purchases(
            deduplicate_paid_carts(carts).filter(F.year("purch_month") <= year)
        )
    )
    carts_to_year_end = cells.filter(
        F.year("purch_month") <= F.year("reg_month")
    ).select("reg_month", "carts")
    calendar = carts.sparkSession.range(1, 13, 1, 1).selectExpr(
        f"make_date({year}, id, 1) AS reg_month"
    )
    counts = carts_to_year_end.unionByName(
        cohorts.sizes(), allowMissingColumns=True
    ).unionByName(calendar, allowMissingColumns=True)

    def sum_for_year(measure: str, cohort_year: int) -> Column:
        return F.sum(when(F.year("reg_month") == cohort_year, col(measure)))

    def compute_conversion(cohort_year: int) -> Column:
        return try_divide(
            zeroifnull(sum_for_year("carts", cohort_year)),
            sum_for_year("users", cohort_year),
        ).alias(f"convers_{cohort_year}")

    early_growth = when(col("month_no") <= averaged_months, col("growth"))
    return (
        counts.groupBy(month("reg_month").alias("month_no"))
        .agg(compute_conversion(year - 1), compute_conversion(year))
        .withColumn("growth", try_divide(f"convers_{year}", f"convers_{year - 1}"))
        .withColumn("mean_growth", avg(early_growth).over(Window.partitionBy()))
    )
