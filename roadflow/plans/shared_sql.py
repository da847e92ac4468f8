"""Shared DuckDB SQL fragments. Each input table is expected to be registered as a view of the same name."""


def parse_integer_sql(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+ *') THEN try_cast(trim({expr}) AS BIGINT) END"


def number(expr: str) -> str:
    cast_expr = f"try_cast(trim({expr}) AS DOUBLE)"
    pattern = " *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite({cast_expr}) THEN {cast_expr} END"


def parse_iso_timestamp_sql(expr: str) -> str:
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9]([.][0-9]+)?)?"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS TIMESTAMP) END"


def traffic(speed_expr: str) -> str:
    return f"""
        CASE WHEN round({speed_expr}, 6) < round(q1, 6) THEN 'Very heavy traffic'
             WHEN round({speed_expr}, 6) > round(q3, 6) THEN 'Fluid traffic'
             WHEN q1 IS NOT NULL THEN 'Heavy traffic' END
    """


def build_query(*ctes: str, select: str) -> str:
    """Build a query from common table expressions and a final SELECT."""
    return f"WITH RECURSIVE {', '.join(ctes)} {select}"


TYPED_FIELDS = f"""
    {parse_integer_sql("id")} AS link_id, {number("speed")} AS speed,
    try_cast(trunc({number("travel_time")}) AS INTEGER) AS travel_time, status
"""
IS_VALID = """
    link_id IS NOT NULL AND status <> '-101' AND speed > 0 AND travel_time > 0 AND measurement_date IS NOT NULL
"""
QUARTILES = """
    list_sort(list(speed))[ceil(count(*) / 4)::BIGINT] AS q1,
    list_sort(list(speed))[ceil(count(*) / 2)::BIGINT] AS q2,
    list_sort(list(speed))[ceil(3 * count(*) / 4)::BIGINT] AS q3
"""

FEED_CTE = f"""
    typed_feed AS (SELECT {TYPED_FIELDS}, data_as_of AS measurement_date, published_at FROM feed_records),
    valid_feed AS (SELECT * FROM typed_feed WHERE {IS_VALID})
"""
EXPORT_CTE = f"""
    typed_export AS (
        SELECT {TYPED_FIELDS},
               CASE WHEN regexp_full_match(data_as_of, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} ..:..:[0-5]. [AP]M')
                    THEN try_strptime(replace(data_as_of, ' 00:', ' 12:'), '%m/%d/%Y %I:%M:%S %p')
               END AS measurement_date
        FROM speed_export
    ),
    valid_export AS (SELECT * FROM typed_export WHERE {IS_VALID})
"""
SNAPSHOTS_CTE = f"""
    snapshot_fields AS (
        SELECT polled_at, line ->> 'id' AS id, line ->> 'speed' AS speed, line ->> 'status' AS status,
               line ->> 'travel_time' AS travel_time, line ->> 'data_as_of' AS data_as_of
        FROM (SELECT polled_at, CASE WHEN json_valid(line_text) THEN line_text END AS line FROM snapshot_lines)
    ),
    typed_lines AS (
        SELECT polled_at, {TYPED_FIELDS}, {parse_iso_timestamp_sql("data_as_of")} AS measurement_date FROM snapshot_fields
    ),
    valid_lines AS (SELECT * FROM typed_lines WHERE {IS_VALID})
"""
HIGH_WATER_MARKS_CTE = "marks AS (SELECT link_id, max(measurement_date) AS mark FROM speed_history GROUP BY link_id)"
HOURLY_CTE = """
    hourly AS (
        SELECT link_id, date_trunc('hour', measurement_date) AS ds, count(*) AS n, median(speed) AS y
        FROM speed_history GROUP BY ALL
    )
"""
FENCES_CTE = """
    explored AS (SELECT * FROM speed_history WHERE measurement_date > TIMESTAMP '2021-01-01'),
    fences AS (
        SELECT link_id, count(*) AS n, quantile_cont(speed, 0.25) AS q1, quantile_cont(speed, 0.75) AS q3,
               round(q1 - 1.5 * (q3 - q1), 6) AS lower_fence, round(q3 + 1.5 * (q3 - q1), 6) AS upper_fence
        FROM explored GROUP BY link_id
    )
"""
EVENTS_CTE = f"""
    games AS (
        SELECT unnest(json_extract(document, '$.payload.monthGroups[*].games[*]')) AS game
        FROM (SELECT CASE WHEN json_valid(body_text) THEN body_text END AS document FROM game_schedules)
    ),
    home_games AS (
        SELECT DISTINCT {parse_iso_timestamp_sql("(game ->> '$.profile.dateTimeEt')")} AS start
        FROM games WHERE (game ->> '$.homeTeam.profile.abbr') = 'NYK' AND start IS NOT NULL
    ),
    starts AS (SELECT if(minute(start) = 30, start - INTERVAL 30 MINUTE, start) AS ds FROM home_games),
    event_hours AS (SELECT DISTINCT unnest([ds, ds - INTERVAL 1 HOUR]) AS ds FROM starts)
"""
TRAILING_BASELINES_CTE = f"""
    trailing_baselines AS (
        SELECT link_id, date_trunc('hour', measurement_date) + to_days(days) AS ds, {QUARTILES}
        FROM (SELECT *, unnest([7, 14]) AS days FROM speed_history) GROUP BY 1, 2
    )
"""
