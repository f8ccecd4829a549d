from functools import partial

import pytest

from tablecraft.session import run_concurrently, settings
from tests import awkward_tables, planted_tables
from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    assert_scalable,
    executed_plans,
    get_sample_data_dir,
    start_session,
    write_tables,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("checkpoints"))


@pytest.fixture(params=[{}, LARGE_DATA_CONF], ids=["small", "large"])
def any_size(request, spark):
    """Run a test twice: with the default config, and with one that forces the large-table code paths."""
    with settings(spark, request.param):
        yield


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(scope="session")
def sample_dir():
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_tables.TABLES)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def learnable_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("planted"), **planted_tables.TABLES)


@pytest.fixture
def compare_with_sql(spark, sample_dir, awkward_dir, empty_dir):
    """Return a helper that checks a job against its reference SQL on the sample, edge-case and empty tables."""

    def compare(job, reference_query):
        def check_dataset(data_dir):
            assert_matches_sql(job(spark, data_dir), data_dir, reference_query)

        with executed_plans(spark) as plans:
            run_concurrently(
                spark,
                [
                    partial(check_dataset, data_dir)
                    for data_dir in (awkward_dir, empty_dir, sample_dir)
                ],
            )
        assert len(plans) >= 3
        assert_scalable("".join(plans))

    return compare
