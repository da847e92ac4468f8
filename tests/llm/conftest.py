from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.support import settings


@pytest.fixture(autouse=True, scope="package")
def few_tasks_and_small_batches(spark: SparkSession) -> Iterator[None]:
    """Use few shuffle partitions to keep small jobs fast, and small Arrow batches so that groups span batches."""
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
        },
    ):
        yield
