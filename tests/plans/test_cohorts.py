import re
from datetime import date

import pytest

from tablecraft.plans.cohorts import jobs, sql
from tablecraft.plans.cohorts.periods import ShopTables
from tablecraft.sources.csv_files import read_csv
from tablecraft.sources.editions import Edition
from tablecraft.sources.tables import read_table
from tests import awkward_tables
from tests.awkward_tables import at
from tests.support import (
    assert_matches_sql,
    assert_rows,
    get_current_version,
    parametrize_sql_jobs,
    get_physical_plan,
    run_sql,
    write_tables,
)


@parametrize_sql_jobs(
    {
        jobs.user_segment: sql.USER_SEGMENT,
        jobs.segment_signal_counts: sql.SEGMENT_SIGNAL_COUNTS,
        jobs.user_ip_countries: sql.USER_IP_COUNTRIES,
        jobs.cohort_total_conversion: sql.COHORT_TOTAL_CONVERSION,
        jobs.cohort_matrix_export: sql.COHORT_MATRIX,
        jobs.cohort_period_report: sql.COHORT_PERIOD_REPORT,
        jobs.cohort_segment_compare: sql.COHORT_SEGMENT_COMPARE,
        jobs.cohort_year_over_year: sql.COHORT_YEAR_OVER_YEAR,
        jobs.cohort_matrix_refresh: sql.COHORT_MATRIX_WITH_LOADS,
        jobs.cohort_matrix_stream: sql.COHORT_MATRIX,
    }
)
def test_matches_sql(compare_with_sql, job, statement):
    compare_with_sql(job, statement)


def test_cohorts_are_sorted_by_conversion_descending(spark, sample_dir):
    _, expected = run_sql(sample_dir, sql.COHORT_CONVERSION)
    assert expected and jobs.cohort_conversion(spark, sample_dir).collect() == expected


def test_min_cohort_size_is_inclusive(spark, awkward_dir, as_if_large):
    january = date(2017, 1, 1)
    assert_rows(
        jobs.cohort_conversion(spark, awkward_dir, min_cohort_size=2),
        [(january, 2, january, 2, 1.0)],
    )


def test_approximate_buyer_counts_are_close_to_exact_counts(
    spark, sample_dir, awkward_dir
):
    for data_dir in (sample_dir, awkward_dir):
        exact = {
            row[:3]: row[3] for row in run_sql(data_dir, sql.EXACT_COHORT_BUYERS)[1]
        }
        estimates = {
            row[:3]: row[3]
            for row in jobs.cohort_buyers_approx(spark, data_dir).collect()
        }
        assert estimates == pytest.approx(exact, rel=0.05)


def test_second_export_overwrites_cells_and_pivot(
    spark, sample_dir, awkward_dir, tmp_path
):
    jobs.cohort_matrix_export(spark, sample_dir, str(tmp_path))
    cells = jobs.cohort_matrix_export(spark, awkward_dir, str(tmp_path))

    assert_rows(read_csv(spark, f"{tmp_path}/cohort_matrix/latest/cells"), cells)
    pivot = read_csv(spark, f"{tmp_path}/cohort_matrix/latest/pivot")
    unpivoted = [
        (row[0], month, row[month])
        for row in pivot.collect()
        for month in pivot.columns[1:]
        if row[month]
    ]
    assert_rows(
        unpivoted,
        [
            (row.reg_month, f"{row.purch_month:%Y-%m}", row.convers)
            for row in cells.collect()
        ],
    )


def test_period_report_prunes_month_partitions_of_catalog_tables(
    spark, sample_dir, tmp_path
):
    spark.sql(f"CREATE DATABASE period_shop LOCATION '{tmp_path}'")
    tables = ShopTables.store(spark, sample_dir, "period_shop").names
    assert_rows(
        spark.table(tables["carts"]).drop("purchase_month"),
        read_table(spark, sample_dir, "carts"),
    )
    # Corrupt all partitions outside 2017 so the query fails unless they are pruned.
    for file in tmp_path.glob("carts/*/*.parquet"):
        if "=2017-" not in file.parent.name:
            file.write_bytes(b"not Parquet")

    report = jobs.cohort_period_report(
        spark, None, periods={"2017": ["2017-01", "2017-12"]}, tables=tables
    )
    assert_matches_sql(
        report,
        sample_dir,
        f"FROM ({sql.COHORT_PERIOD_REPORT}) WHERE period_name = '2017'",
    )


def test_period_report_accepts_views_without_partition_columns(spark, awkward_dir):
    views = {
        table: f"own_{table}"
        for table in ("shop_users", "addresses", "geo_places", "ip_ranges", "carts")
    }
    for table, view in views.items():
        read_table(spark, awkward_dir, table).selectExpr(
            "1 AS extra", "*"
        ).createOrReplaceTempView(view)
    assert_matches_sql(
        jobs.cohort_period_report(spark, None, tables=views),
        awkward_dir,
        sql.COHORT_PERIOD_REPORT,
    )


def test_period_report_rejects_reversed_period_and_missing_tables(spark):
    with pytest.raises(ValueError, match="ends before it begins"):
        jobs.cohort_period_report(spark, None, periods={"odd": ["2018-02", "2018-01"]})
    with pytest.raises(ValueError, match="no table is named for shop_users, addresses"):
        jobs.cohort_period_report(spark, None, tables={"carts": "shop.carts"})


def test_incremental_refresh_matches_rebuild_after_failure_and_reruns(
    spark, awkward_dir, tmp_path, monkeypatch
):
    output_dir = str(tmp_path / "output")
    initial_carts = [cart for cart in awkward_tables.CARTS if cart[-1].year < 2019]
    initial_dir = write_tables(
        tmp_path / "earlier", **awkward_tables.TABLES | {"carts": initial_carts}
    )
    jobs.cohort_matrix_refresh(spark, initial_dir, output_dir)

    def fail_after_partial_write(version, name, df):
        df.limit(1).write.parquet(version.path(name))
        raise OSError("storage went away")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Edition, "write_table", fail_after_partial_write)
        jobs.cohort_matrix_refresh(spark, awkward_dir, output_dir)
    committed_df = get_current_version(
        spark, output_dir, "refreshed_cohort_matrix"
    ).read_table("matrix")
    assert_matches_sql(committed_df, initial_dir, sql.COHORT_MATRIX_WITH_LOADS)

    for _ in range(2):
        refreshed_df = jobs.cohort_matrix_refresh(spark, awkward_dir, output_dir)
        assert_matches_sql(refreshed_df, awkward_dir, sql.COHORT_MATRIX_WITH_LOADS)


def test_incremental_refresh_includes_carts_loaded_at_high_watermark(spark, tmp_path):
    users = [(1, "79001", None, at("2018-01-05"))]
    output_dir = str(tmp_path / "output")
    load_times = [
        "2018-03-01 10:00",
        "2018-03-01 10:00",
        "2018-03-01 10:00",
        "2018-03-01 11:00",
    ]
    carts = [
        (cart_id, 1, "successful", at("2018-02-01"), at(loaded_at))
        for cart_id, loaded_at in enumerate(load_times)
    ]
    for run, num_carts in enumerate([1, 2, 4, 4]):
        data_dir = write_tables(
            tmp_path / str(run), shop_users=users, carts=carts[:num_carts] + carts[:1]
        )
        expected_row = (
            date(2018, 1, 1),
            date(2018, 2, 1),
            1,
            num_carts,
            num_carts,
            date(2018, 3, 1),
            float(num_carts),
        )
        assert_rows(
            jobs.cohort_matrix_refresh(spark, data_dir, output_dir), [expected_row]
        )
    assert len(list((tmp_path / "output/refreshed_cohort_matrix").iterdir())) == 4


def test_carts_are_aggregated_before_shuffle(spark, awkward_dir, as_if_large):
    plan = get_physical_plan(jobs.cohort_buyers_approx(spark, awkward_dir))
    operators_above_scan = re.findall(
        "Exchange|HashAggregate", plan[: plan.index("cart_state")]
    )
    assert operators_above_scan[-2:] == ["Exchange", "HashAggregate"]
