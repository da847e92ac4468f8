"""The forecast queries that involve no training, as DuckDB SQL."""

from roadflow.plans.shared_sql import (
    EVENTS_CTE,
    HOURLY_CTE,
    TRAILING_BASELINES_CTE,
    build_query,
    traffic,
)

_FLAG_COLUMNS = "(isodow(ds) >= 6)::INTEGER AS weekend, (ds IN (SELECT ds FROM event_hours))::INTEGER AS event"
_FORECAST_ACTUALS_CTE = f"{HOURLY_CTE}, pairs AS (SELECT forecast_archive.*, y FROM forecast_archive JOIN hourly USING (link_id, ds))"


def _build_forecast_cte(start_sql: str, end_sql: str) -> str:
    """Build the CTEs for each model's hourly forecast from `start_sql` to `end_sql`, capped at its horizon."""
    return f"""
        {EVENTS_CTE},
        grid AS (SELECT *, unnest(generate_series({start_sql}, {end_sql}, INTERVAL 1 HOUR)) AS ds FROM link_models),
        flagged AS (
            SELECT *, {_FLAG_COLUMNS}, date_diff('hour', train_start, ds) AS t FROM grid
            WHERE ds <= train_end + INTERVAL 360 HOUR
        ),
        forecast AS (
            SELECT *,
                   intercept + slope * t + weekend * weekend_effect + event * event_effect
                   + coalesce(list_sum([c.slope_change * greatest(0, t - c.start_hour) FOR c IN changepoints]), 0)
                   + coalesce(
                       list_sum([w.amplitude * cos(2 * pi() * (t - w.peak_hour) / w.period_hours) FOR w IN waves]), 0
                   ) AS yhat,
                   yhat - 1.2816 * sigma AS yhat_lower, yhat + 1.2816 * sigma AS yhat_upper
            FROM flagged
        )
    """


_FUTURE_FORECAST_CTE = _build_forecast_cte(
    "train_end + INTERVAL 1 HOUR", "train_end + INTERVAL 360 HOUR"
)

EVENT_HOURS = build_query(
    EVENTS_CTE,
    select="SELECT ds, ds IN (SELECT ds FROM starts) AS is_start FROM event_hours",
)

HOURLY_FEATURES = build_query(
    HOURLY_CTE, EVENTS_CTE, select=f"SELECT link_id, ds, y, {_FLAG_COLUMNS} FROM hourly"
)

PREDICT_SPEEDS = build_query(
    _FUTURE_FORECAST_CTE,
    select="SELECT link_id, ds, weekend, event, yhat, yhat_lower, yhat_upper FROM forecast",
)

FORECAST_TREND_UNCERTAINTY = build_query(
    _FUTURE_FORECAST_CTE,
    """
    widened AS (
        SELECT link_id, ds, yhat, date_diff('hour', train_end, ds)::INTEGER AS hours_ahead,
               len(changepoints) / greatest(date_diff('hour', train_start, train_end), 1) AS rate,
               coalesce(list_avg([abs(c.slope_change) FOR c IN changepoints]), 0) AS size,
               size * sqrt(2 * rate * hours_ahead ** 3 / 3) AS trend_sigma,
               1.2816 * sqrt(sigma ** 2 + trend_sigma ** 2) AS half_band
        FROM forecast
    )
    """,
    select="""
    SELECT link_id, ds, hours_ahead, trend_sigma, yhat,
           yhat - half_band AS yhat_lower, yhat + half_band AS yhat_upper
    FROM widened
    """,
)

FORECAST_REPORT = build_query(
    _build_forecast_cte(
        "greatest(train_start, TIMESTAMP '2022-02-17')", "TIMESTAMP '2022-02-18'"
    ),
    "recent AS (SELECT * FROM speed_history WHERE measurement_date > TIMESTAMP '2022-02-14')",
    select="""
    SELECT link_id, 'Forecast' AS series, ds, yhat AS value, yhat_lower AS lower, yhat_upper AS upper
    FROM forecast SEMI JOIN recent USING (link_id)
    UNION ALL
    SELECT link_id, 'All observations', measurement_date, speed, NULL, NULL FROM recent
    UNION ALL
    SELECT link_id, 'Real', date_trunc('hour', measurement_date), median(speed), NULL, NULL FROM recent GROUP BY 1, 3
    """,
)

LIVE_VERSUS_FORECAST = build_query(
    """
    live AS (
        SELECT link_id, date_trunc('hour', measurement_date) AS ds, median(speed) AS y FROM live_readings GROUP BY ALL
    )
    """,
    _build_forecast_cte(
        "greatest(train_start, (SELECT min(ds) FROM live))",
        "train_end + INTERVAL 360 HOUR",
    ),
    select="""
    SELECT link_id, ds, y, yhat,
           CASE WHEN round(y, 6) < round(yhat_lower, 6) THEN 'slower'
                WHEN round(y, 6) > round(yhat_upper, 6) THEN 'faster' ELSE 'expected' END AS verdict
    FROM live JOIN forecast USING (link_id, ds)
    """,
)

FORECAST_CONGESTION = build_query(
    _build_forecast_cte("TIMESTAMP '2022-02-17'", "TIMESTAMP '2022-02-17 23:00:00'"),
    TRAILING_BASELINES_CTE,
    select=f"""
    SELECT link_id, ds, yhat, {traffic("yhat")} AS traffic
    FROM forecast LEFT JOIN trailing_baselines USING (link_id, ds) WHERE ds > train_end
    """,
)

FORECAST_RMSE = build_query(
    _FORECAST_ACTUALS_CTE,
    select="SELECT link_id, issued_at, count(*) AS n, sqrt(avg((y - yhat) ** 2)) AS rmse FROM pairs GROUP BY ALL",
)

FORECAST_MDA = build_query(
    _FORECAST_ACTUALS_CTE,
    """
    steps AS (
        SELECT *, sign(round(y - lag(y) OVER issue, 6)) = sign(round(yhat - lag(yhat) OVER issue, 6)) AS hit
        FROM pairs WINDOW issue AS (PARTITION BY link_id, issued_at ORDER BY ds)
    )
    """,
    select="""
    SELECT link_id, issued_at, count(*) - 1 AS n_steps, count(*) FILTER (hit) / nullif(n_steps, 0) AS mda
    FROM steps GROUP BY 1, 2
    """,
)

FORECAST_ERROR_BY_HORIZON = build_query(
    _FORECAST_ACTUALS_CTE,
    select="""
    SELECT borough, date_diff('hour', issued_at, ds)::INTEGER AS hours_ahead, count(*) AS n,
           sqrt(avg((y - yhat) ** 2)) AS rmse, count(yhat_lower + yhat_upper) AS n_banded,
           count(*) FILTER (round(y, 6) BETWEEN round(yhat_lower, 6) AND round(yhat_upper, 6))
               / nullif(n_banded, 0) AS coverage
    FROM pairs JOIN road_links USING (link_id) GROUP BY 1, 2
    """,
)

SELECT_LINK_SEASONALITY = build_query(
    HOURLY_CTE,
    """
    candidates AS (
        SELECT *, ds < TIMESTAMP '2022-02-03' AS trains, unnest([1, 2, 3, 4]) AS place,
               unnest(['flat', 'daily', 'daily_weekend', 'weekly']) AS seasonality,
               unnest([0, hour(ds), hour(ds) + if(isodow(ds) >= 6, 24, 0), hour(ds) + 24 * isodow(ds)]) AS slot
        FROM hourly
    ),
    predicted AS (
        SELECT *, coalesce(
            avg(y) FILTER (trains) OVER (PARTITION BY link_id, place, slot),
            avg(y) FILTER (trains) OVER (PARTITION BY link_id, place)
        ) AS yhat
        FROM candidates
    )
    """,
    select="""
    SELECT link_id, count(*) FILTER (trains) AS n_train, count(*) FILTER (NOT trains) AS n_validation, seasonality,
           round(sqrt(avg((y - yhat) ** 2) FILTER (NOT trains)), 6) AS rmse
    FROM predicted GROUP BY link_id, place, seasonality HAVING n_train > 0 AND n_validation > 0
    QUALIFY row_number() OVER (PARTITION BY link_id ORDER BY rmse, place) = 1
    """,
)
