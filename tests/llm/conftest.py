"""Document fixtures for the corpus operator tests."""

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_documents(plain_dir):
    """The rows of the sample corpus, as dictionaries."""
    return pq.read_table(f"{plain_dir}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def documents_of(spark):
    """Factory that builds a multi-partition DataFrame from (doc_id, text) pairs."""
    return lambda rows: spark.createDataFrame(
        list(rows), "doc_id long, text string"
    ).repartition(3)
