"""Shared fixtures for the corpus operator tests."""

import pytest
from pyspark.sql import DataFrame

from skymart import settings
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, with_conflicting_columns


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory) -> DataFrame:
    """Edge cases: nulls in every column, empty and very long texts, duplicate rows and IDs, column name conflicts."""
    path = str(tmp_path_factory.mktemp("odd") / "documents.parquet")
    with_conflicting_columns(documents(spark, EDGE_CASE_DOCUMENTS)).coalesce(
        2
    ).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture
def no_docs(spark) -> DataFrame:
    return documents(spark, [])


@pytest.fixture
def large_data_plans(configure) -> None:
    """Disable broadcast joins and treat any key with more than two rows as skewed."""
    configure(settings.BROADCAST_BYTES, -1)
    configure(settings.GROUP_ROWS, 2)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
