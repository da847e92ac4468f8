"""Initial table load from the bulk export."""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from roadflow import schemas
from roadflow.functions.text import as_integer
from roadflow.jobs.history import LIVE, backfill_history, open_history
from roadflow.jobs.links import LINKS_LAYOUT, build_links
from roadflow.operators.cleaning import OUTCOME_LOADED, label_outcomes
from roadflow.operators.shapes import STRAY_CHARACTER_LINKS
from roadflow.sources.export import read_export
from roadflow.sources.table import Layout, Table

QUARANTINE_LAYOUT = Layout(f"{schemas.EXPORT_SCHEMA}, outcome string")


class Storage(NamedTuple):
    """The three core tables maintained by the other jobs."""

    links: Table
    history: Table
    live: Table


def cold_start(
    spark: SparkSession,
    csv_path: str,
    root: str,
    trim_ids: Collection[int] = STRAY_CHARACTER_LINKS,
) -> Storage:
    """Create `links`, `history` and an empty `live` table under `root`.

    Links are loaded first to preserve referential integrity. Invalid links go to `rejected_links`, and
    their readings are quarantined. The job is idempotent: a rerun adds only missing data.
    """
    if not Table(spark, f"{root}/links", LINKS_LAYOUT).version:
        build_links(
            read_export(spark, csv_path),
            f"{root}/links",
            f"{root}/rejected_links",
            trim_ids,
        )
    links_table = Table(spark, f"{root}/links", LINKS_LAYOUT)
    backfill_history(spark, csv_path, f"{root}/history", links=links_table.read())
    storage = Storage(
        links_table,
        open_history(spark, f"{root}/history"),
        Table(spark, f"{root}/live", LIVE),
    )
    storage.live.create()
    return storage


def compute_link_coverage(storage: Storage) -> DataFrame:
    """Return each stored link with its reading count and first and last timestamps."""
    coverage_df = (
        storage.history.read()
        .groupBy("link_id")
        .agg(
            count("*").alias("n_readings"),
            F.min("measurement_date").alias("first_time"),
            F.max("measurement_date").alias("last_time"),
        )
    )
    links_df = storage.links.read().select("link_id", "borough", "distance")
    return links_df.join(coverage_df, "link_id", "left").fillna({"n_readings": 0})


def quarantine_export(export_df: DataFrame, target: str) -> DataFrame:
    """Quarantine raw rejected records with their outcome, and return counts of all records by link and outcome."""
    labelled_df = label_outcomes(export_df)
    Table(export_df.sparkSession, target, QUARANTINE_LAYOUT).replace(
        labelled_df.filter(col("outcome") != OUTCOME_LOADED)
    )
    return labelled_df.groupBy(as_integer("id").alias("link_id"), "outcome").agg(
        count("*").alias("n")
    )
