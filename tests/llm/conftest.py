"""Tables of small made-up rows."""

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import EXTRA, SCHEMA, documents


@pytest.fixture(scope="session")
def docs(spark):
    """The documents, with extra columns of clashing names."""
    df = spark.createDataFrame(documents(), SCHEMA).repartition(3)
    return df.withColumns({name: F.lit("extra") for name in EXTRA}).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
