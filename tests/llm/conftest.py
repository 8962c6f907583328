import pytest


@pytest.fixture(scope="session")
def table(spark):
    """Makes a small table from rows and a schema."""
    return lambda rows, schema: spark.createDataFrame(rows, schema)
