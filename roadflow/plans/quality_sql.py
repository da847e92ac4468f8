"""DuckDB SQL for the data quality checks."""

from roadflow.plans.shared_sql import (
    EXPORT_CTE,
    FEED_CTE,
    IS_VALID,
    HIGH_WATER_MARKS_CTE,
    SNAPSHOTS_CTE,
    parse_integer_sql,
    build_query,
)

HIGH_WATER_MARKS = """
    SELECT link_id, count(measurement_date) AS n_readings, max(measurement_date) AS most_recent_date,
           date_sub('second', most_recent_date, TIMESTAMP '2022-02-17 08:30:00') AS seconds_behind
    FROM road_links LEFT JOIN speed_history USING (link_id) GROUP BY link_id
"""

REPORTING_GAPS = """
    SELECT *, date_sub('second', gap_start, gap_end) AS gap_seconds
    FROM (
        SELECT link_id, lag(measurement_date) OVER (PARTITION BY link_id ORDER BY measurement_date) AS gap_start,
               measurement_date AS gap_end
        FROM speed_history
    )
    WHERE gap_end > gap_start + INTERVAL 24 HOUR
"""

STUCK_SENSOR_RUNS = """
    SELECT link_id, first(id_measurement ORDER BY measurement_date, id_measurement) AS first_id,
           min(measurement_date) AS run_start, max(measurement_date) AS run_end, speed, count(*) AS n
    FROM (
        SELECT *, row_number() OVER (PARTITION BY link_id ORDER BY measurement_date, id_measurement)
                - row_number() OVER (PARTITION BY link_id, speed ORDER BY measurement_date, id_measurement) AS run
        FROM speed_history
    )
    GROUP BY link_id, speed, run HAVING n >= 12 AND run_end >= run_start + INTERVAL 2 HOUR
"""

TRAVEL_TIME_CONSISTENCY = """
    SELECT link_id, distance, count(*) AS n, median(miles) AS implied_miles,
           count(*) FILTER (round(miles / distance, 6) NOT BETWEEN 0.8 AND 1.25) AS n_inconsistent
    FROM (SELECT link_id, speed * travel_time / 3600 AS miles FROM speed_history) JOIN road_links USING (link_id)
    WHERE distance > 0 GROUP BY ALL
"""

_ORPHAN_FILTER = (
    "WHERE link_id IS NOT NULL AND link_id NOT IN (SELECT link_id FROM road_links)"
)
_VIOLATIONS = {
    ("link_shapes", "id_not_null"): "shapes WHERE id IS NULL",
    ("link_shapes", "borough_not_null"): "shapes WHERE borough IS NULL",
    ("link_shapes", "polyline_not_null"): "shapes WHERE polyline IS NULL",
    ("link_shapes", "borough_length"): "shapes WHERE length(borough) > 13",
    ("link_shapes", "polyline_length"): "shapes WHERE length(polyline) > 255",
    (
        "link_shapes",
        "primary_key",
    ): "(SELECT DISTINCT * FROM shapes) GROUP BY id HAVING count(id) > 1",
    ("link_shapes", "polyline_unique"): (
        "shapes WHERE polyline IS NOT NULL GROUP BY polyline HAVING count(DISTINCT id) > 1"
    ),
    ("feed_records", "id_not_null"): "typed_feed WHERE link_id IS NULL",
    ("feed_records", "speed_not_null"): "typed_feed WHERE speed IS NULL",
    ("feed_records", "travel_time_not_null"): "typed_feed WHERE travel_time IS NULL",
    ("feed_records", "time_not_null"): "typed_feed WHERE measurement_date IS NULL",
    ("feed_records", "foreign_key"): f"typed_feed {_ORPHAN_FILTER}",
    (
        "speed_history",
        "primary_key",
    ): "speed_history GROUP BY id_measurement HAVING count(*) > 1",
    ("speed_history", "foreign_key"): f"speed_history {_ORPHAN_FILTER}",
    (
        "live_readings",
        "primary_key",
    ): "live_readings GROUP BY id_measurement HAVING count(*) > 1",
    ("live_readings", "foreign_key"): f"live_readings {_ORPHAN_FILTER}",
}

INTEGRITY_AUDIT = build_query(
    FEED_CTE,
    f"shapes AS (SELECT {parse_integer_sql('id')} AS id, borough, encoded_poly_line AS polyline FROM link_shapes)",
    select=" UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{rule}' AS rule_name, count(*) AS violations FROM (SELECT 1 FROM {violation_sql})"
        for (table, rule), violation_sql in _VIOLATIONS.items()
    ),
)

EXPORT_QUARANTINE = build_query(
    EXPORT_CTE,
    select="""
    SELECT link_id,
           CASE WHEN link_id IS NULL THEN 'bad_id'
                WHEN status IS NULL THEN 'no_status'
                WHEN status = '-101' THEN 'sensor_failed'
                WHEN coalesce(speed, 0) <= 0 THEN 'bad_speed'
                WHEN coalesce(travel_time, 0) <= 0 THEN 'bad_travel_time'
                WHEN measurement_date IS NULL THEN 'bad_time'
                ELSE 'loaded' END AS outcome,
           count(*) AS n
    FROM typed_export GROUP BY ALL
    """,
)

RECONCILE_FEED_HISTORY = build_query(
    FEED_CTE,
    HIGH_WATER_MARKS_CTE,
    "stored AS (SELECT DISTINCT link_id, measurement_date, true AS found FROM speed_history)",
    select="""
    SELECT link_id, mark, count(*) AS n_valid, count(found) AS n_stored,
           count(*) FILTER (found IS NULL AND measurement_date < mark) AS n_missed,
           count(*) FILTER (mark IS NULL OR measurement_date > mark) AS n_pending
    FROM valid_feed LEFT JOIN stored USING (link_id, measurement_date) LEFT JOIN marks USING (link_id)
    GROUP BY ALL
    """,
)

SNAPSHOT_CHANGES = build_query(
    SNAPSHOTS_CTE,
    f"""
    polls AS (
        SELECT polled_at, count(*) AS n_lines, count(*) FILTER ({IS_VALID}) AS n_valid,
               coalesce(
                   list(DISTINCT concat_ws(' ', link_id, speed, travel_time, measurement_date)) FILTER ({IS_VALID}), []
               ) AS readings
        FROM typed_lines GROUP BY polled_at
    )
    """,
    "paired AS (SELECT *, coalesce(lag(readings) OVER (ORDER BY polled_at), []) AS earlier FROM polls)",
    select="""
    SELECT polled_at, n_lines, n_valid, len(readings) AS n_readings,
           len(list_distinct(readings || earlier)) - len(earlier) AS n_added,
           len(list_distinct(readings || earlier)) - len(readings) AS n_dropped
    FROM paired
    """,
)
