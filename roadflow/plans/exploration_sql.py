"""The exploration queries as DuckDB SQL."""

from roadflow.plans.shared_sql import EVENTS_CTE, FENCES_CTE, HOURLY_CTE, build_query

_INLIERS_CTE = f"""
    {FENCES_CTE},
    kept AS (
        SELECT id_measurement, link_id, speed, measurement_date FROM explored JOIN fences USING (link_id)
        WHERE speed > lower_fence AND speed < upper_fence
    )
"""

EXPLORED_READINGS = build_query(FENCES_CTE, select="SELECT * FROM explored")

READINGS_WITHOUT_OUTLIERS = build_query(_INLIERS_CTE, select="SELECT * FROM kept")

EXPLORE_HISTORY = build_query(
    _INLIERS_CTE,
    select="SELECT * FROM kept WHERE strftime(measurement_date, '%Y %B %H') = '2022 January 23'",
)

HISTORY_PAGES = build_query(
    _INLIERS_CTE,
    """
    placed AS (
        SELECT *, row_number() OVER newest_first - 1 AS place FROM kept
        WINDOW newest_first AS (PARTITION BY link_id ORDER BY measurement_date DESC, id_measurement DESC)
    )
    """,
    select="""
    SELECT link_id, place // 15 + 1 AS page, (place % 15 + 1)::INTEGER AS row_on_page,
           id_measurement, speed, measurement_date
    FROM placed
    """,
)

SPEED_HISTOGRAM = build_query(
    _INLIERS_CTE,
    select="SELECT link_id, floor(speed / 5) * 5 AS bin_start, count(*) AS n FROM kept GROUP BY ALL",
)

CALENDAR_FILTER_TOTALS = build_query(
    _INLIERS_CTE,
    "by_year AS (SELECT *, unnest(['*', year(measurement_date)::VARCHAR]) AS year_filter FROM kept)",
    "by_month AS (SELECT *, unnest(['*', monthname(measurement_date)]) AS month_filter FROM by_year)",
    "by_hour AS (SELECT *, unnest(['*', hour(measurement_date)::VARCHAR]) AS hour_filter FROM by_month)",
    select="""
    SELECT link_id, year_filter, month_filter, hour_filter, count(*) AS n,
           min(speed) AS speed_min, avg(speed) AS speed_mean, max(speed) AS speed_max
    FROM by_hour GROUP BY ALL
    """,
)

IQR_FENCES = build_query(
    FENCES_CTE,
    select="""
    SELECT fences.*, count(*) FILTER (speed <= lower_fence OR speed >= upper_fence) AS n_outliers
    FROM fences JOIN explored USING (link_id) GROUP BY ALL
    """,
)

HOURLY_MEDIAN = build_query(HOURLY_CTE, select="SELECT * FROM hourly")

WEEKEND_SPEED_PROFILE = build_query(
    HOURLY_CTE,
    select="""
    SELECT link_id, hour(ds)::INTEGER AS hour_of_day,
           count(*) FILTER (isodow(ds) < 6) AS n_workday, count(*) FILTER (isodow(ds) >= 6) AS n_weekend,
           avg(y) FILTER (isodow(ds) < 6) AS workday_speed, avg(y) FILTER (isodow(ds) >= 6) AS weekend_speed,
           weekend_speed / workday_speed AS speed_ratio
    FROM hourly GROUP BY 1, 2
    """,
)

EVENT_SPEED_IMPACT = build_query(
    HOURLY_CTE,
    EVENTS_CTE,
    "flagged AS (SELECT *, ds IN (SELECT ds FROM event_hours) AS is_event FROM hourly)",
    """
    compared AS (
        SELECT *, avg(y) FILTER (NOT is_event) OVER (PARTITION BY link_id, isodow(ds), hour(ds)) AS usual
        FROM flagged
    )
    """,
    select="""
    SELECT link_id, count(*) AS n_event_hours, avg(y) AS event_speed, avg(usual) AS usual_speed,
           event_speed / usual_speed AS speed_ratio
    FROM compared WHERE is_event AND usual IS NOT NULL GROUP BY link_id
    """,
)

LINK_SPEED_TREND = build_query(
    HOURLY_CTE,
    "timed AS (SELECT *, date_diff('hour', min(ds) OVER (PARTITION BY link_id), ds) AS t FROM hourly)",
    select="""
    SELECT link_id, count(*) AS n_hours, min(ds) AS first_ds, max(ds) AS last_ds,
           regr_intercept(y, t) AS start_speed, start_speed + regr_slope(y, t) * max(t) AS end_speed
    FROM timed GROUP BY link_id HAVING n_hours >= 2
    """,
)

WORKDAY_PROFILES = build_query(
    """
    medians AS (
        SELECT link_id, hour(measurement_date) AS hour_of_day, median(speed) AS speed
        FROM speed_history WHERE isodow(measurement_date) < 6 GROUP BY ALL
    ),
    relative AS (SELECT *, speed / avg(speed) OVER (PARTITION BY link_id) AS level FROM medians)
    """,
    select="SELECT link_id, list(level ORDER BY hour_of_day) AS profile FROM relative GROUP BY 1 HAVING count(*) = 24",
)

TRAVEL_TIME_RELIABILITY = build_query(
    """
    periods AS (
        SELECT link_id, (isodow(measurement_date) > 5)::INTEGER AS weekend,
               hour(measurement_date)::INTEGER AS hour_of_day, count(*) AS n, avg(travel_time) AS mean_seconds,
               list_sort(list(travel_time))[(95 * count(*) + 99) // 100] AS planning_seconds
        FROM speed_history GROUP BY ALL
    ),
    free_flow AS (
        SELECT link_id, list_sort(list(travel_time))[(15 * count(*) + 99) // 100] AS free_flow_seconds
        FROM speed_history GROUP BY link_id
    )
    """,
    select="""
    SELECT *, mean_seconds / free_flow_seconds AS travel_time_index,
           planning_seconds / free_flow_seconds AS planning_index
    FROM periods JOIN free_flow USING (link_id)
    """,
)
