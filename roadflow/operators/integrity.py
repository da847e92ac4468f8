"""Checks for table constraints that Parquet does not enforce (not null, primary key, unique, length, foreign key).

Every audit returns one row per `rule_name` with its number of `violations`, which may be 0.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit

from roadflow.functions.text import as_integer
from roadflow.operators.cleaning import cast_readings
from roadflow.schemas import LINK_FIELDS, MAX_BOROUGH_LENGTH, MAX_POLYLINE_LENGTH

_LENGTH_RULES = {
    "borough_length": f"count_if(length(borough) > {MAX_BOROUGH_LENGTH})",
    "polyline_length": f"count_if(length(encoded_poly_line) > {MAX_POLYLINE_LENGTH})",
}


class IntegrityError(ValueError):
    """Raised when rows about to be written violate a table constraint."""


def union_audits(**audits: DataFrame) -> DataFrame:
    """Union audit results, using each keyword as the `table_name`."""
    labeled_audits = (
        audit.select(lit(name).alias("table_name"), "*")
        for name, audit in audits.items()
    )
    return reduce(DataFrame.unionByName, labeled_audits)


def audit_shapes(shapes: DataFrame) -> DataFrame:
    """Check raw geometry against the link table's constraints."""
    typed = shapes.withColumn("id", as_integer("id"))
    row_violations = _count_violations(
        typed,
        id_not_null="count_if(id IS NULL)",
        borough_not_null="count_if(borough IS NULL)",
        polyline_not_null="count_if(encoded_poly_line IS NULL)",
        **_LENGTH_RULES,
    )
    distinct_shapes = (
        typed.filter("id IS NOT NULL")
        .select("id", "borough", "encoded_poly_line")
        .distinct()
    )
    link_polylines = (
        distinct_shapes.filter("encoded_poly_line IS NOT NULL")
        .drop("borough")
        .distinct()
    )
    return row_violations.union(
        _count_duplicate_keys(distinct_shapes, "id", "primary_key")
    ).union(
        _count_duplicate_keys(link_polylines, "encoded_poly_line", "polyline_unique")
    )


def audit_feed(feed: DataFrame, links: DataFrame) -> DataFrame:
    """Check feed records of any status against the history table's constraints."""
    required_columns = {
        "id": "id",
        "speed": "speed",
        "travel_time": "travel_time",
        "time": "data_as_of",
    }
    null_counts = [
        expr(f"count_if({column} IS NULL) AS no_{name}")
        for name, column in required_columns.items()
    ]
    link_counts = (
        cast_readings(feed)
        .groupBy(col("id").alias("link_id"))
        .agg(count("*").alias("count"), *null_counts)
    )
    return _count_violations_with_foreign_key(
        link_counts,
        links,
        **{f"{name}_not_null": f"sum(no_{name})" for name in required_columns},
    )


def audit_readings(readings: DataFrame, links: DataFrame) -> DataFrame:
    """Check stored readings for duplicate ids and references to unknown links."""
    foreign_key_violations = _count_violations_with_foreign_key(
        readings.groupBy("link_id").count(), links
    )
    return _count_duplicate_keys(readings, "id_measurement", "primary_key").union(
        foreign_key_violations
    )


def audit_links(links: DataFrame) -> DataFrame:
    """Check the link table for constraint violations."""
    has_null_field = " OR ".join(f"{field} IS NULL" for field in LINK_FIELDS)
    return (
        _count_violations(
            links, not_null=f"count_if({has_null_field})", **_LENGTH_RULES
        )
        .union(_count_duplicate_keys(links, "link_id", "primary_key"))
        .union(_count_duplicate_keys(links, "encoded_poly_line", "polyline_unique"))
    )


def require_no_violations(audit: DataFrame) -> None:
    """Raise `IntegrityError` if the audit reports any violations."""
    violations = dict(audit.filter("violations > 0").collect())
    if violations:
        raise IntegrityError(f"violations by rule: {violations}")


def _count_violations(df: DataFrame, **rules: str) -> DataFrame:
    """Evaluate one SQL aggregate per rule in a single pass."""
    totals = df.selectExpr(
        *(f"zeroifnull({aggregate}) AS {name}" for name, aggregate in rules.items())
    )
    return totals.unpivot([], list(rules), "rule_name", "violations")


def _count_duplicate_keys(df: DataFrame, key_column: str, rule_name: str) -> DataFrame:
    return _count_violations(
        df.groupBy(key_column).count(), **{rule_name: "count_if(count > 1)"}
    )


def _count_violations_with_foreign_key(
    link_counts: DataFrame, links: DataFrame, **rules: str
) -> DataFrame:
    """Run `_count_violations` with a foreign key check. Takes one `count` row per link to avoid join skew."""
    known_links = links.selectExpr("link_id", "true AS is_known")
    orphan_count_sql = (
        "sum(count) FILTER (WHERE link_id IS NOT NULL AND is_known IS NULL)"
    )
    return _count_violations(
        link_counts.join(known_links, "link_id", "left"),
        **rules,
        foreign_key=orphan_count_sql,
    )
