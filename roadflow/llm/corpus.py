"""Read a text corpus stored as a directory of Parquet tables, for the built-in queries and the pipeline."""

from pyspark.sql import DataFrame, SparkSession

from roadflow.session import limit_arrow_batches


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of `documents`, `pages`, `labels`, `benchmark`, `conversations` or `embeddings`.

    Jobs start here, so this also applies `limit_arrow_batches`. Operators never modify the session configuration.
    """
    limit_arrow_batches(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
