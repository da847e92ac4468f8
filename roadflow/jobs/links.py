"""Jobs that build and upsert the link table from raw geometry."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from roadflow.operators.integrity import audit_links, require_no_violations
from roadflow.operators.shapes import (
    STRAY_CHARACTER_LINKS,
    accepted,
    merge_links,
    rejected,
    vet_links,
)
from roadflow.schemas import LINK_SCHEMA
from roadflow.sources.scratch import materialize, scratch_scope
from roadflow.sources.table import Layout, Table

LINKS_LAYOUT = Layout(LINK_SCHEMA)
REJECTED_LINKS_LAYOUT = Layout(
    "link_id bigint, borough string, encoded_poly_line string, reason string"
)


def build_links(
    shapes: DataFrame,
    target: str,
    rejects: str,
    trim_ids: Collection[int] = STRAY_CHARACTER_LINKS,
) -> DataFrame:
    """Write one row per link with its repaired, decoded geometry and length, and return the stored rows.

    Invalid links are written to `rejects` with a rejection reason. Nothing is written if the table's
    constraints would be violated.
    """
    links_table = Table(shapes.sparkSession, target, LINKS_LAYOUT)
    with scratch_scope():
        candidates_df = materialize(vet_links(shapes, trim_ids))
        require_no_violations(audit_links(accepted(candidates_df)))
        _write_rejected_links(candidates_df, rejects)
        links_table.replace(accepted(candidates_df))
    return links_table.read()


def upsert_links(
    shapes: DataFrame,
    target: str,
    rejects: str,
    trim_ids: Collection[int] = STRAY_CHARACTER_LINKS,
) -> DataFrame:
    """Upsert newer geometry into the link table, and return its rows with the `action` taken on each.

    Existing links are never deleted because the history references them.
    """
    links_table = Table(shapes.sparkSession, target, LINKS_LAYOUT)
    existing_df = links_table.read()
    candidates_df = materialize(vet_links(shapes, trim_ids, existing_df))
    merged_df = materialize(merge_links(existing_df, accepted(candidates_df)))
    _write_rejected_links(candidates_df, rejects)
    links_table.replace(merged_df)
    return merged_df


def _write_rejected_links(candidates_df: DataFrame, path: str) -> None:
    Table(candidates_df.sparkSession, path, REJECTED_LINKS_LAYOUT).replace(
        rejected(candidates_df)
    )
