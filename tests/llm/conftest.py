import pytest

from gridcast.plans.workspace import prepare_workers


@pytest.fixture(scope="session", autouse=True)
def session(spark):
    prepare_workers(spark)
    return spark


@pytest.fixture
def documents(spark):
    """A table of (doc_id, text) with an extra column, from a list of texts."""

    def make(texts, extra="extra", value=1):
        return spark.createDataFrame(
            [(i, t, value) for i, t in enumerate(texts)], f"doc_id long, text string, {extra} long"
        ).repartition(3)

    return make
