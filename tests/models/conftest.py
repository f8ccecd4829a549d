import pytest
from tests.models.support import FEATURES


@pytest.fixture(scope="package")
def houses(spark):
    """Return synthetic housing data where price is a noisy function of size and kind."""
    return spark.range(600).selectExpr(
        "id",
        "IF(id % 40 = 0, NULL, double(id % 23)) AS size",
        "IF(id % 50 = 0, NULL, string(id % 5)) AS kind",
        "double(NULL) AS never_known",
        "(10 + id % 23) * (1 + id % 5 * 7 % 5) * (1 + pmod(hash(id), 100) / 300) AS price",
    )


@pytest.fixture(scope="package")
def unseen(houses):
    return houses.filter("id >= 450")
