"""The congestion queries as DuckDB SQL."""

from roadflow.plans.geometry_sql import CONNECTED_CORRIDORS
from roadflow.plans.shared_sql import (
    QUARTILES,
    TRAILING_BASELINES_CTE,
    build_query,
    traffic,
)

_SLOT_CTE = """
    slot AS (
        SELECT * FROM speed_history
        WHERE dayofweek(measurement_date) = 4 AND hour(measurement_date) = 8
          AND measurement_date <= TIMESTAMP '2022-02-17 08:30:00'
    )
"""
_LIVE_CTE = """
    live AS (
        SELECT link_id, max(measurement_date) AS last_observation, min(speed) AS speed_min,
               avg(speed) AS speed_mean, median(speed) AS speed_median, max(speed) AS speed_max
        FROM live_readings GROUP BY link_id
    )
"""
_STATUS_CTE = f"""
    {_SLOT_CTE}, {_LIVE_CTE},
    baseline AS (
        SELECT link_id, count(*) AS n, avg(speed) AS avg_speed, {QUARTILES}
        FROM slot WHERE measurement_date > TIMESTAMP '2022-02-03' GROUP BY link_id
    ),
    status AS (
        SELECT link_id, borough, live.* EXCLUDE (link_id), {traffic("speed_median")} AS traffic
        FROM live JOIN road_links USING (link_id) LEFT JOIN baseline USING (link_id)
    ),
    kmh AS (
        SELECT link_id, borough, last_observation, round_even(speed_min * 1.609344, 0) AS speed_min,
               round_even(speed_mean * 1.609344, 0) AS speed_mean,
               round_even(speed_median * 1.609344, 0) AS speed_median,
               round_even(speed_max * 1.609344, 0) AS speed_max, traffic
        FROM status
    )
"""
_SUMMARY_AGGREGATES = """
    count(link_id) AS n_links, min(speed_min) AS min_kmh, round_even(avg(speed_mean), 0) AS avg_kmh,
    max(speed_max) AS max_kmh
"""
_REPLAY_CTE = f"""
    {TRAILING_BASELINES_CTE},
    recent AS (
        SELECT link_id, date_trunc('hour', measurement_date) + to_hours(later) AS ds,
               count(*) AS n_recent, median(speed) AS speed_median
        FROM (SELECT *, unnest([0, 1, 2]) AS later FROM speed_history)
        WHERE measurement_date > ds - INTERVAL 2 HOUR AND measurement_date <= ds GROUP BY ALL
    ),
    replay AS (
        SELECT recent.*, q1, q3, {traffic("speed_median")} AS traffic
        FROM recent LEFT JOIN trailing_baselines USING (link_id, ds)
    )
"""

CONGESTION_REPORT = build_query(_STATUS_CTE, select="SELECT * FROM status")

ENRICH_LIVE = (
    "SELECT live_readings.*, borough FROM live_readings JOIN road_links USING (link_id)"
)

SAME_SLOT = build_query(
    _SLOT_CTE,
    select="SELECT * FROM slot WHERE measurement_date > TIMESTAMP '2022-02-03'",
)

SPEED_BASELINE = build_query(_STATUS_CTE, select="SELECT * FROM baseline")

CLASSIFY_CONGESTION = build_query(
    _STATUS_CTE,
    select=f"""
    SELECT live.*, coalesce(n, 0) AS n_baseline, q1, q3, {traffic("speed_median")} AS traffic
    FROM live LEFT JOIN baseline USING (link_id)
    """,
)

JAMMED_LINKS = build_query(
    _STATUS_CTE, select="SELECT * FROM kmh WHERE traffic = 'Very heavy traffic'"
)

CONGESTION_BY_LOOKBACK = build_query(
    _SLOT_CTE,
    _LIVE_CTE,
    f"""
    baseline AS (
        SELECT link_id, days_ago, count(*) AS n, {QUARTILES}
        FROM (SELECT *, unnest([7, 14, 21, 30, 60]) AS days_ago FROM slot)
        WHERE measurement_date > TIMESTAMP '2022-02-17' - to_days(days_ago) GROUP BY 1, 2
    )
    """,
    select=f"""
    SELECT link_id, days_ago, speed_median, coalesce(n, 0) AS n_baseline, q1, q3,
           {traffic("speed_median")} AS traffic
    FROM (SELECT *, unnest([7, 14, 21, 30, 60]) AS days_ago FROM live)
    LEFT JOIN baseline USING (link_id, days_ago)
    """,
)

WEEKLY_BASELINE = f"""
    SELECT link_id, dayofweek(measurement_date)::INTEGER AS weekday,
           hour(measurement_date)::INTEGER AS hour_of_day, count(*) AS n, avg(speed) AS avg_speed, {QUARTILES}
    FROM speed_history
    WHERE measurement_date > TIMESTAMP '2021-12-19' AND measurement_date <= TIMESTAMP '2022-02-17 08:30:00'
    GROUP BY 1, 2, 3
"""

NETWORK_SUMMARY = build_query(
    _STATUS_CTE,
    select=f"""
    SELECT {_SUMMARY_AGGREGATES}, max(last_observation) AS last_observation,
           first(link_id ORDER BY speed_min, link_id) AS slowest_link_id,
           first(borough ORDER BY speed_min, link_id) AS slowest_borough,
           first(link_id ORDER BY speed_max DESC, link_id) AS fastest_link_id,
           first(borough ORDER BY speed_max DESC, link_id) AS fastest_borough,
           first(link_id ORDER BY speed_min DESC, link_id) AS max_of_min_link_id
    FROM kmh
    """,
)

NETWORK_SUMMARY_BY_FILTER = build_query(
    _STATUS_CTE,
    """
    choices AS (
        SELECT borough_filter,
               unnest(['*', 'Very heavy traffic', 'Heavy traffic', 'Fluid traffic']) AS traffic_filter
        FROM (SELECT borough AS borough_filter FROM road_links UNION SELECT '*')
    )
    """,
    select=f"""
    SELECT borough_filter, traffic_filter, {_SUMMARY_AGGREGATES}
    FROM choices LEFT JOIN kmh ON borough_filter IN ('*', borough) AND traffic_filter IN ('*', traffic)
    GROUP BY 1, 2
    """,
)

TRAFFIC_MAP_LAYER = build_query(
    _STATUS_CTE,
    select="""
    SELECT link_id, points, traffic,
           CASE traffic WHEN 'Very heavy traffic' THEN 'rgb(244, 93, 1)'
                        WHEN 'Heavy traffic' THEN 'rgb(45, 125, 210)'
                        WHEN 'Fluid traffic' THEN 'rgb(151, 204, 4)' ELSE 'grey' END AS color,
           if(traffic IS NULL, 1.5, 3.5)::DOUBLE AS width, if(traffic IS NULL, 5, 10) AS size
    FROM road_links LEFT JOIN status USING (link_id)
    """,
)

CONGESTION_REPLAY = build_query(_REPLAY_CTE, select="SELECT * FROM replay")

CONGESTION_EPISODES = build_query(
    _REPLAY_CTE,
    """
    jammed AS (
        SELECT *, ds - to_hours(row_number() OVER (PARTITION BY link_id ORDER BY ds)) AS episode
        FROM replay WHERE traffic = 'Very heavy traffic'
    )
    """,
    select="""
    SELECT link_id, min(ds) AS first_ds, max(ds) AS last_ds, count(*) AS n_hours,
           min(speed_median) AS lowest_median
    FROM jammed GROUP BY link_id, episode
    """,
)

BOROUGH_CONGESTION_TIMELINE = build_query(
    _REPLAY_CTE,
    select="""
    SELECT borough, ds, count(*) FILTER (traffic = 'Very heavy traffic') AS n_very_heavy,
           count(*) FILTER (traffic = 'Heavy traffic') AS n_heavy,
           count(*) FILTER (traffic = 'Fluid traffic') AS n_fluid,
           count(*) FILTER (traffic IS NULL) AS n_unrated,
           sum(if(traffic = 'Very heavy traffic', distance, 0)) AS very_heavy_miles
    FROM replay JOIN road_links USING (link_id) GROUP BY 1, 2
    """,
)

WORST_LINKS_PER_BOROUGH = build_query(
    _REPLAY_CTE,
    """
    shares AS (
        SELECT link_id, count(traffic) AS n_rated, count(*) FILTER (traffic = 'Very heavy traffic') AS n_jammed,
               n_jammed / n_rated AS jammed_share
        FROM replay GROUP BY link_id HAVING n_rated >= 24
    )
    """,
    select="""
    SELECT borough, (row_number() OVER (PARTITION BY borough ORDER BY jammed_share DESC, link_id))::INTEGER AS place,
           shares.*
    FROM shares JOIN road_links USING (link_id) QUALIFY place <= 10
    """,
)

CORRIDOR_CONGESTION = build_query(
    _STATUS_CTE,
    select=f"""
    SELECT corridor_id, count(*) AS n_links, count(traffic) AS n_rated, sum(distance) AS corridor_miles,
           sum(if(traffic = 'Very heavy traffic', distance, 0)) AS very_heavy_miles,
           sum(if(traffic = 'Heavy traffic', distance, 0)) AS heavy_miles,
           sum(if(traffic = 'Fluid traffic', distance, 0)) AS fluid_miles,
           sum(if(traffic IS NULL, distance, 0)) AS unrated_miles
    FROM ({CONNECTED_CORRIDORS}) JOIN road_links USING (link_id) LEFT JOIN status USING (link_id) GROUP BY corridor_id
    """,
)

CONGESTION_SPREAD = build_query(
    _REPLAY_CTE,
    """
    rated AS (SELECT link_id, ds, traffic = 'Very heavy traffic' AS jammed FROM replay WHERE traffic IS NOT NULL),
    pairs AS (
        SELECT up.link_id AS upstream_id, down.link_id AS downstream_id FROM road_links up JOIN road_links down
        ON round(up.points[-1].latitude, 5) = round(down.points[1].latitude, 5)
           AND round(up.points[-1].longitude, 5) = round(down.points[1].longitude, 5) AND up.link_id <> down.link_id
    ),
    chances AS (
        SELECT pairs.*, ahead.jammed AS exposed, later.jammed::INTEGER AS followed
        FROM pairs
        JOIN rated own ON own.link_id = upstream_id AND NOT own.jammed
        JOIN rated ahead ON ahead.link_id = downstream_id AND ahead.ds = own.ds
        JOIN rated later ON later.link_id = upstream_id AND later.ds = own.ds + INTERVAL 1 HOUR
    )
    """,
    select="""
    SELECT upstream_id, downstream_id, count(*) FILTER (exposed) AS n_exposed, count(*) FILTER (NOT exposed) AS n_clear,
           avg(followed) FILTER (exposed) AS exposed_share, avg(followed) FILTER (NOT exposed) AS clear_share
    FROM pairs LEFT JOIN chances USING (upstream_id, downstream_id) GROUP BY 1, 2
    """,
)
