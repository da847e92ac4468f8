"""Synthetic test data and helpers for the corpus operators."""

import random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import create_df, get_physical_plan, run_sql

DOCUMENT_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "ONE",
    "Ünïcödé İstanbul ΟΔΟΣ ǅ ß e\u0301 \U0001f600\U0001f600 漢字 \ufeff\x00\x1f end",
    "no\u00a0break\u2003space\u0085here\u2028too",
    "it's 12,345.6 -- we've <|endoftext|>seen<|startoftext|> <|ENDOFTEXT|> 'tis\\n $1",
]


def create_partitioned_df(rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from the rows, coalesced to two partitions."""
    return create_df(schema, rows).coalesce(2)


def documents(texts: list[str | None]) -> DataFrame:
    """Create a DataFrame of documents with sequential IDs starting at 0."""
    return create_partitioned_df(list(enumerate(texts)), DOCUMENT_SCHEMA)


def add_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add columns containing their own names, to test for name collisions with an operator's columns."""
    return df.select("*", *(lit(name).alias(name) for name in column_names))


def collect_sorted_by_id(df: DataFrame, id_column: str = "doc_id") -> list:
    """Collect all rows, sorted by `id_column` with nulls last."""
    return sorted(
        df.collect(), key=lambda row: (row[id_column] is None, row[id_column])
    )


def generate_words(rng: random.Random, n_words: int) -> list[str]:
    """Generate random lowercase words."""
    return [
        "".join(rng.choices("etaoinshrdlu", k=rng.randint(3, 8)))
        for _ in range(n_words)
    ]


def generate_prose(seed: int, n_words: int) -> str:
    return " ".join(generate_words(random.Random(seed), n_words))


def run_corpus_sql(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the corpus tables in `data_dir` and return the sorted rows."""
    return sorted(run_sql(data_dir, sql).fetchall())


def uses_python_worker(df: DataFrame) -> bool:
    """Return whether the physical plan sends rows to a Python worker."""
    return any(
        node in get_physical_plan(df) for node in ("EvalPython", "InPandas", "InArrow")
    )
