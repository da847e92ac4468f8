"""Parse and validate raw records into readings. The export, the feed and the live snapshots share these rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, struct

from roadflow.functions.text import as_integer, as_number, as_truncated_int, as_us_time
from roadflow.schemas import RECORD_FIELDS

# Source status codes. Other codes also occur; cleaning accepts them, but the catch-up load rejects them.
STATUS_GOOD = "0"
STATUS_FAILED = "-101"

OUTCOME_LOADED = "loaded"

# Maps each rejection reason to the predicate a typed record must satisfy. A null result fails the rule.
_VALIDATION_RULES = {
    "bad_id": "id IS NOT NULL",
    "no_status": "status IS NOT NULL",
    "sensor_failed": f"status <> '{STATUS_FAILED}'",
    "bad_speed": "speed > 0",
    "bad_travel_time": "travel_time > 0",
    "bad_time": "data_as_of IS NOT NULL",
}


def parse_export_time(export_df: DataFrame) -> DataFrame:
    """Parse the export's 12-hour timestamps so that its rows match the feed record schema."""
    return export_df.withColumn("data_as_of", as_us_time("data_as_of"))


def cast_readings(records: DataFrame) -> DataFrame:
    """Cast `id`, `speed` and `travel_time` to numeric types. Unparseable values become null."""
    return records.withColumns(
        {
            "id": as_integer("id"),
            "speed": as_number("speed"),
            "travel_time": as_truncated_int("travel_time"),
        }
    )


def is_valid() -> Column:
    """Return a predicate for whether a typed record passes all validation rules. Null means invalid."""
    return expr(" AND ".join(_VALIDATION_RULES.values()))


def filter_valid(typed_df: DataFrame) -> DataFrame:
    """Keep records with a link id, a timestamp, a non-failed status, and a positive speed and travel time."""
    # The generator blocks predicate pushdown, which would move the filter below the casts and parse each string twice.
    return typed_df.selectExpr("inline(array(struct(*)))").filter(is_valid())


def to_readings(typed_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the four reading columns plus `extra_columns`. `link_id` comes from `id`, never the export's `link_id`."""
    return typed_df.selectExpr(
        "id AS link_id",
        "speed",
        "travel_time",
        "data_as_of AS measurement_date",
        *extra_columns,
    )


def clean_records(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the valid readings from batch or streaming feed records, without deduplicating."""
    return to_readings(
        filter_valid(cast_readings(records.select(*RECORD_FIELDS, *extra_columns))),
        *extra_columns,
    )


def clean_export(export_df: DataFrame) -> DataFrame:
    """Return the valid readings from the bulk export."""
    return clean_records(parse_export_time(export_df))


def label_outcomes(export_df: DataFrame) -> DataFrame:
    """Add `outcome` to each otherwise unchanged export record: the first validation rule it fails, or "loaded"."""
    when_clauses = " ".join(
        f"WHEN ({rule}) IS NOT TRUE THEN '{reason}'"
        for reason, rule in _VALIDATION_RULES.items()
    )
    typed_df = cast_readings(
        parse_export_time(export_df.withColumn("original", struct("*")))
    )
    return typed_df.selectExpr(
        "original.*", f"CASE {when_clauses} ELSE '{OUTCOME_LOADED}' END AS outcome"
    )
