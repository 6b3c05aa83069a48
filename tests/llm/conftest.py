import pytest
from pyspark.sql import DataFrame, SparkSession

from linewatch.llm.queries import read_table
from tests.llm.samples import EDGE_CASE_DOCUMENTS, make_documents


@pytest.fixture
def odd_docs(spark: SparkSession) -> DataFrame:
    return make_documents(spark, EDGE_CASE_DOCUMENTS)


@pytest.fixture
def no_docs(spark: SparkSession) -> DataFrame:
    return make_documents(spark, [])


@pytest.fixture(scope="session")
def corpus(spark: SparkSession, medium_dir: str) -> DataFrame:
    return read_table(spark, medium_dir, "documents")
