import pytest
from pyspark.sql import DataFrame, SparkSession

from recordnest.execution import materialize
from tests.llm.corpus import make_df, odd_documents, with_clashing_columns


@pytest.fixture(autouse=True)
def few_partitions(configure) -> None:
    configure("spark.sql.shuffle.partitions", 3)


@pytest.fixture(scope="session")
def odd_docs(spark: SparkSession) -> DataFrame:
    return materialize(
        with_clashing_columns(make_df(spark, odd_documents())).repartition(3),
        "odd-documents",
    )


@pytest.fixture(scope="session")
def no_docs(spark: SparkSession) -> DataFrame:
    return materialize(make_df(spark, []), "no-documents")
