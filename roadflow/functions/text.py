"""Strict parsers for raw source strings. Each takes a column name and returns null for malformed input.

A plain cast is too lenient for sensor data: it accepts "NaN", "1d" and "0x1p3" as numbers and "2022" as
a timestamp. Values are therefore validated against a regex first.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    expr,
    from_json,
    lit,
    size,
    transform,
    when,
)

_INTEGER_PATTERN = r" *[+-]?\d+ *"
_NUMBER_PATTERN = r" *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *"
_ISO_TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?"
_US_TIMESTAMP_PATTERN = r"\d\d/\d\d/(?!0000)\d{4} (0\d|1[0-2]):[0-5]\d:[0-5]\d [AP]M"


def _when_matches_sql(column: str, pattern: str, value_sql: str) -> str:
    return rf"CASE WHEN {column} RLIKE r'\A{pattern}\z' THEN {value_sql} END"


def as_integer(column: str) -> Column:
    """Parse a 64-bit integer, allowing a sign, leading zeros and surrounding spaces."""
    return expr(
        _when_matches_sql(column, _INTEGER_PATTERN, f"try_cast({column} AS bigint)")
    )


def as_number(column: str) -> Column:
    """Parse a finite double with an optional decimal point and exponent."""
    cast_sql = f"try_cast({column} AS double)"
    finite_sql = f"CASE WHEN abs({cast_sql}) < double('Infinity') THEN {cast_sql} END"
    return expr(_when_matches_sql(column, _NUMBER_PATTERN, finite_sql))


def as_truncated_int(column: str) -> Column:
    """Parse a number and truncate it toward zero ("12.7" becomes 12); return null on 32-bit overflow."""
    return as_number(column).try_cast("int")


def as_iso_time(column: str) -> Column:
    """A real wall-clock time written like 2022-02-17T19:30, with optional seconds and fraction."""
    return expr(
        _when_matches_sql(
            column, _ISO_TIMESTAMP_PATTERN, f"try_cast({column} AS timestamp_ntz)"
        )
    )


def as_us_time(column: str) -> Column:
    """Parse a naive US-format timestamp such as 02/17/2022 07:30:00 PM.

    The export uses both 12 and 00 for the midnight and noon hours. No single datetime pattern accepts
    both, so the fields are extracted by position.
    """

    def build_field_sql(start: int, width: int = 2) -> str:
        return f"try_cast(substr({column}, {start}, {width}) AS int)"

    hour_sql = f"{build_field_sql(12)} % 12 + if(endswith({column}, 'PM'), 12, 0)"
    fields_sql = ", ".join(
        [
            build_field_sql(7, 4),
            build_field_sql(1),
            build_field_sql(4),
            hour_sql,
            build_field_sql(15),
            build_field_sql(18),
        ]
    )
    return expr(
        _when_matches_sql(
            column, _US_TIMESTAMP_PATTERN, f"try_make_timestamp_ntz({fields_sql})"
        )
    )


def parse_json_object(column: str, schema: str) -> Column:
    """Parse a string containing exactly one JSON object into a struct with the given schema.

    `from_json` ignores trailing content after the first object. Wrapping the string as the first
    element of a two-element array forces it to consume the entire input.
    """
    wrapped = concat(lit("["), column, lit(",{}]"))
    elements = from_json(
        wrapped, f"array<struct<{schema}>>", {"allowSingleQuotes": "false"}
    )
    return transform(
        array(elements), lambda parsed: when(size(parsed) == 2, parsed[0])
    )[0]


def title_case(column: str) -> Column:
    """Title-case each sequence of letters. Unlike `initcap`, this also capitalizes after a hyphen."""
    return expr(rf"""
        array_join(
            transform(
                regexp_extract_all({column}, r'\p{{L}}+|\P{{L}}+', 0),
                run -> concat(upper(left(run, 1)), lower(substr(run, 2)))
            ),
            ''
        )
    """)
