"""DuckDB SQL that computes each streaming query's final output table from the full recorded input."""

from roadflow.plans.shared_sql import (
    FEED_CTE,
    FENCES_CTE,
    IS_VALID,
    HIGH_WATER_MARKS_CTE,
    QUARTILES,
    SNAPSHOTS_CTE,
    build_query,
    traffic,
)

_CLASSIFIED_CTE = f"""
    {SNAPSHOTS_CTE},
    baselines AS (
        SELECT polled_at, link_id, {QUARTILES}
        FROM (SELECT DISTINCT polled_at FROM snapshot_lines) JOIN speed_history
          ON isodow(measurement_date) = isodow(polled_at) AND hour(measurement_date) = hour(polled_at)
        WHERE measurement_date > polled_at::DATE - INTERVAL 14 DAY AND measurement_date <= polled_at
        GROUP BY 1, 2
    ),
    stats AS (
        SELECT polled_at, link_id, max(measurement_date) AS last_observation, min(speed) AS speed_min,
               avg(speed) AS speed_mean, median(speed) AS speed_median, max(speed) AS speed_max
        FROM valid_lines GROUP BY 1, 2
    ),
    rated AS (
        SELECT stats.*, {traffic("speed_median")} AS traffic FROM stats LEFT JOIN baselines USING (polled_at, link_id)
    )
"""

NEWEST_SNAPSHOT_READINGS = build_query(
    SNAPSHOTS_CTE,
    select="""
    SELECT link_id, speed, travel_time, measurement_date FROM valid_lines
    WHERE polled_at = (SELECT max(polled_at) FROM snapshot_lines)
    """,
)

STREAM_CATCH_UP = build_query(
    FEED_CTE,
    HIGH_WATER_MARKS_CTE,
    """
    eligible AS (
        SELECT link_id, speed, travel_time, measurement_date, time_bucket(INTERVAL 6 HOUR, published_at) AS round_start
        FROM valid_feed JOIN marks USING (link_id) JOIN road_links USING (link_id)
        WHERE status = '0' AND measurement_date > mark
    )
    """,
    select="""
    SELECT * FROM eligible this
    WHERE NOT EXISTS (
        SELECT 1 FROM eligible earlier
        WHERE earlier.link_id = this.link_id AND earlier.round_start < this.round_start
          AND earlier.measurement_date >= this.measurement_date
    )
    """,
)

STREAM_DISTINCT_READINGS = build_query(
    SNAPSHOTS_CTE,
    select="""
    SELECT link_id, speed, travel_time, measurement_date, min(polled_at) AS first_polled_at
    FROM valid_lines GROUP BY ALL
    """,
)

STREAM_CONGESTION = build_query(
    _CLASSIFIED_CTE,
    select="""
    SELECT polled_at, link_id, borough, rated.* EXCLUDE (polled_at, link_id)
    FROM rated JOIN road_links USING (link_id)
    """,
)

STREAM_CONGESTION_CHANGES = build_query(
    _CLASSIFIED_CTE,
    select="""
    SELECT link_id, polled_at,
           lag(traffic) OVER (PARTITION BY link_id ORDER BY polled_at) AS previous_traffic, traffic
    FROM rated WHERE traffic IS NOT NULL QUALIFY traffic <> previous_traffic
    """,
)

STREAM_HOURLY_MEDIAN = build_query(
    FEED_CTE,
    select="""
    SELECT link_id, date_trunc('hour', measurement_date) AS ds, count(*) AS n, median(speed) AS y
    FROM valid_feed GROUP BY ALL
    """,
)

STREAM_BOROUGH_WINDOWS = build_query(
    FEED_CTE,
    select="""
    SELECT borough, time_bucket(INTERVAL 30 MINUTE, measurement_date) + to_minutes(later) AS window_end,
           count(*) AS n, min(speed) AS speed_min, avg(speed) AS speed_mean, max(speed) AS speed_max
    FROM (SELECT *, unnest([30, 60, 90, 120]) AS later FROM valid_feed) JOIN road_links USING (link_id)
    GROUP BY ALL
    """,
)

STREAM_FEED_HEALTH = build_query(
    FEED_CTE,
    select=f"""
    SELECT date_trunc('hour', published_at) AS published_hour, count(*) AS n_records,
           count(*) FILTER (status = '-101') AS n_failed, count(*) FILTER ({IS_VALID}) AS n_valid,
           count(*) FILTER (published_at > measurement_date + INTERVAL 10 MINUTE) AS n_late,
           count(*) FILTER (published_at < measurement_date) AS n_ahead,
           min(measurement_date) AS first_time, max(measurement_date) AS last_time
    FROM typed_feed GROUP BY ALL
    """,
)

STREAM_OUTLIER_ALERTS = build_query(
    FEED_CTE,
    FENCES_CTE,
    select="""
    SELECT link_id, measurement_date, speed, if(speed <= lower_fence, 'low', 'high') AS side,
           if(side = 'low', lower_fence, upper_fence) AS fence
    FROM valid_feed JOIN fences USING (link_id) WHERE speed <= lower_fence OR speed >= upper_fence
    """,
)

STREAM_OUTAGE_SESSIONS = build_query(
    FEED_CTE,
    """
    failures AS (
        SELECT link_id, measurement_date AS failed_at,
               lag(measurement_date) OVER (PARTITION BY link_id ORDER BY measurement_date) AS previous
        FROM typed_feed WHERE link_id IS NOT NULL AND status = '-101' AND measurement_date IS NOT NULL
    ),
    numbered AS (
        SELECT *, count(*) FILTER (failed_at >= previous + INTERVAL 60 MINUTE)
                      OVER (PARTITION BY link_id ORDER BY failed_at) AS outage
        FROM failures
    )
    """,
    select="""
    SELECT link_id, min(failed_at) AS first_failure, max(failed_at) AS last_failure, count(*) AS n_failures
    FROM numbered GROUP BY link_id, outage
    """,
)
