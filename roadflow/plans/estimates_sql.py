"""DuckDB SQL queries that return exact reference values for the approximate aggregations."""

SPEEDS_BY_SLOT = """
    SELECT link_id, dayofweek(measurement_date), hour(measurement_date), list(speed ORDER BY speed)
    FROM speed_history GROUP BY ALL
"""

SPEEDS_BY_LINK = """
    SELECT link_id, list(speed ORDER BY speed) FROM speed_history
    WHERE measurement_date > TIMESTAMP '2021-01-01' GROUP BY ALL
"""

SPEEDS_BY_LOOKBACK = """
    SELECT borough, hour(measurement_date), days_ago, list(speed ORDER BY speed)
    FROM (SELECT *, unnest([7, 14, 21, 30, 60]) AS days_ago FROM speed_history) JOIN road_links USING (link_id)
    WHERE DATE '2022-02-17' - measurement_date::DATE BETWEEN 1 AND days_ago GROUP BY ALL
"""

REPORTING_LINKS = """
    SELECT borough, measurement_date::DATE AS reading_day, count(*) AS n_readings,
           count(DISTINCT link_id) AS n_links, count(DISTINCT (link_id, hour(measurement_date))) AS n_link_hours
    FROM speed_history JOIN road_links USING (link_id) GROUP BY ALL
"""
