"""DuckDB SQL for the batch loads. Generated ids are nondeterministic, so they are omitted from loaded readings."""

from roadflow.plans.congestion_sql import ENRICH_LIVE
from roadflow.plans.shared_sql import (
    EXPORT_CTE,
    FEED_CTE,
    HOURLY_CTE,
    HIGH_WATER_MARKS_CTE,
    QUARTILES,
    parse_integer_sql,
    build_query,
    traffic,
)

_PAGED_CTE = """
    paged AS (
        SELECT row_number() OVER (ORDER BY data_as_of, id, status, speed, travel_time) AS position,
               id, speed, travel_time, status, data_as_of
        FROM feed_records
    )
"""

EXPORT_FROM_CSV = "SELECT * FROM speed_export"

TYPED_EXPORT = build_query(
    EXPORT_CTE,
    select="SELECT link_id AS id, speed, travel_time, status, measurement_date AS data_as_of FROM typed_export",
)

CLEAN_FEED = build_query(
    FEED_CTE,
    select="SELECT link_id, speed, travel_time, measurement_date FROM valid_feed",
)

FEED_SUMMARY = """
    SELECT count(*) AS n_records, count(*) FILTER (status <> '-101') AS n_not_failed,
           min(data_as_of) AS first_time, max(data_as_of) AS last_time
    FROM feed_records
"""

NEW_FEED_RECORDS = build_query(
    HIGH_WATER_MARKS_CTE,
    select=f"""
    SELECT link_id, id, speed, travel_time, status, data_as_of
    FROM road_links LEFT JOIN marks USING (link_id) JOIN feed_records ON link_id = {parse_integer_sql("id")}
    WHERE data_as_of > coalesce(mark, '-infinity')
    """,
)

FEED_PAGE = build_query(
    _PAGED_CTE, select="SELECT * FROM paged ORDER BY position LIMIT 1000 OFFSET 1000"
)

BACKFILLED_READINGS = build_query(
    EXPORT_CTE,
    select="SELECT link_id, speed, travel_time, measurement_date FROM valid_export",
)

CAUGHT_UP_READINGS = build_query(
    FEED_CTE,
    HIGH_WATER_MARKS_CTE,
    select="""
    SELECT link_id, speed, travel_time, measurement_date
    FROM valid_feed JOIN marks USING (link_id) JOIN road_links USING (link_id)
    WHERE status = '0' AND measurement_date > mark
    """,
)

FIRST_LOAD_PAGES = build_query(
    _PAGED_CTE,
    select="""
    SELECT (position - 1) // 1000 + 1 AS page, count(*) AS n_records,
           count(*) FILTER (status <> '-101') AS n_not_failed,
           min(data_as_of) AS first_time, max(data_as_of) AS last_time
    FROM paged GROUP BY page
    """,
)

LAND_LIVE_SNAPSHOT = """
    SELECT id, speed, travel_time, status, data_as_of FROM feed_records
    WHERE published_at <= TIMESTAMP '2022-02-17 08:00:00'
      AND data_as_of > TIMESTAMP '2022-02-17 06:00:00' AND data_as_of <= TIMESTAMP '2022-02-17 08:00:00'
    ORDER BY data_as_of DESC, id, speed, travel_time, status LIMIT 50000
"""

LAND_CATCH_UP_FILES = build_query(
    HIGH_WATER_MARKS_CTE,
    select=f"""
    SELECT link_id, id, speed, travel_time, status, data_as_of
    FROM marks JOIN road_links USING (link_id) JOIN feed_records ON link_id = {parse_integer_sql("id")}
    WHERE status = '0' AND data_as_of > mark
    QUALIFY rank() OVER (PARTITION BY link_id ORDER BY data_as_of) <= 50000
    """,
)

MERGE_LATE_READINGS = build_query(
    FEED_CTE,
    """
    winners AS (
        SELECT link_id, speed, travel_time, measurement_date FROM valid_feed JOIN road_links USING (link_id)
        QUALIFY row_number() OVER (
            PARTITION BY link_id, measurement_date ORDER BY published_at DESC, speed DESC, travel_time DESC
        ) = 1
    )
    """,
    select="""
    SELECT if(id_measurement IS NULL, 'inserted', 'updated') AS action, id_measurement AS updated_id, winners.*
    FROM winners LEFT JOIN speed_history stored USING (link_id, measurement_date)
    WHERE id_measurement IS NULL OR stored.speed <> winners.speed OR stored.travel_time <> winners.travel_time
    """,
)

COMPACT_HISTORY = """
    SELECT measurement_date::DATE AS reading_day, count(*) AS n_before, count(kept_id) AS n_after,
           count(DISTINCT link_id) AS n_links, min(kept_id) AS min_id, max(kept_id) AS max_id
    FROM (
        SELECT *, if(row_number() OVER copies = 1, id_measurement, NULL) AS kept_id FROM speed_history
        WINDOW copies AS (PARTITION BY link_id, speed, travel_time, measurement_date ORDER BY id_measurement)
    )
    GROUP BY reading_day
"""

# The effect of store maintenance on each link's readings, assuming the link is in the store afterwards.
MAINTAINED_READINGS = build_query(
    FEED_CTE,
    """
    winners AS (
        SELECT link_id, measurement_date, speed AS new_speed, travel_time AS new_time FROM valid_feed
        QUALIFY row_number() OVER (
            PARTITION BY link_id, measurement_date ORDER BY published_at DESC, speed DESC, travel_time DESC
        ) = 1
    ),
    merged AS (
        SELECT link_id, measurement_date, coalesce(new_speed, speed) AS final_speed, coalesce(new_time, travel_time),
               count(id_measurement) AS n_before, count(*) AS n_merged,
               count(*) FILTER (new_speed <> speed OR new_time <> travel_time) AS n_updated
        FROM speed_history FULL JOIN winners USING (link_id, measurement_date) GROUP BY ALL
    )
    """,
    select="""
    SELECT link_id, sum(n_before) AS n_before, sum(n_merged - n_before) AS n_inserted, sum(n_updated) AS n_updated,
           sum(n_merged - 1) AS n_removed, count(*) AS n_after, avg(final_speed) AS speed_mean,
           max(measurement_date) AS last_time
    FROM merged GROUP BY link_id
    """,
)

REFRESH_HOURLY_MEDIANS = build_query(
    FEED_CTE,
    HOURLY_CTE,
    """
    combined AS (
        SELECT link_id, measurement_date, valid_feed.speed, true AS is_new
        FROM valid_feed SEMI JOIN road_links USING (link_id) ANTI JOIN speed_history USING (link_id, measurement_date)
        UNION ALL
        SELECT link_id, measurement_date, speed, false FROM speed_history
    ),
    refreshed AS (
        SELECT link_id, date_trunc('hour', measurement_date) AS ds, count(*) FILTER (is_new) AS n_new,
               count(*) AS n, median(speed) AS y
        FROM combined GROUP BY ALL
    )
    """,
    select="""
    SELECT link_id, ds, n_new, refreshed.n, hourly.y AS old_y, refreshed.y
    FROM refreshed LEFT JOIN hourly USING (link_id, ds) WHERE n_new > 0
    """,
)

# The database round trip must not change the result.
DATABASE_LIVE_EXCHANGE = ENRICH_LIVE

DATABASE_CATCH_UP_REPORT = build_query(
    FEED_CTE,
    HIGH_WATER_MARKS_CTE,
    f"""
    readings AS (
        SELECT link_id, speed, measurement_date, false AS is_new FROM speed_history
        UNION ALL
        SELECT link_id, speed, measurement_date, true FROM valid_feed JOIN marks USING (link_id)
        WHERE status = '0' AND measurement_date > mark
    ),
    progress AS (
        SELECT link_id, max(measurement_date) AS new_mark, count(*) FILTER (is_new) AS n_new FROM readings GROUP BY ALL
    ),
    baseline AS (
        SELECT link_id, count(*) AS n, {QUARTILES} FROM readings
        WHERE dayofweek(measurement_date) = 4 AND hour(measurement_date) = 8
          AND measurement_date > TIMESTAMP '2022-02-03' AND measurement_date <= TIMESTAMP '2022-02-17 08:30:00'
        GROUP BY link_id
    ),
    live AS (SELECT link_id, median(speed) AS speed_median FROM live_readings GROUP BY link_id)
    """,
    select=f"""
    SELECT link_id, borough, mark AS old_mark, new_mark, coalesce(n_new, 0) AS n_appended, coalesce(n, 0) AS n_baseline,
           q1, q3, speed_median, if(speed_median IS NULL, NULL, {traffic("speed_median")}) AS traffic
    FROM road_links LEFT JOIN marks USING (link_id) LEFT JOIN progress USING (link_id)
         LEFT JOIN baseline USING (link_id) LEFT JOIN live USING (link_id)
    QUALIFY link_id = min(link_id) OVER (PARTITION BY encoded_poly_line)
    """,
)
