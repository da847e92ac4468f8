"""Spark DDL schemas for the records and tables that the library reads and writes.

Speeds are in miles per hour, travel times in seconds and distances in miles. Timestamps are local wall-clock values.
"""

# Raw record as published by the source. All fields are untrusted until cleaned.
RECORD_FIELDS = ("id", "speed", "travel_time", "status", "data_as_of")
RECORD_SCHEMA = "id string, speed string, travel_time string, status string, data_as_of timestamp_ntz"
FEED_SCHEMA = f"{RECORD_SCHEMA}, published_at timestamp_ntz"

# In the bulk export, "id" identifies the link, while "link_id" is the road operator's own code.
EXPORT_FIELDS = (
    *RECORD_FIELDS,
    "link_id",
    "link_points",
    "encoded_poly_line",
    "encoded_poly_line_lvls",
    "owner",
    "transcom_id",
    "borough",
    "link_name",
)
EXPORT_SCHEMA = ", ".join(f"{field} string" for field in EXPORT_FIELDS)

SNAPSHOT_LINES_SCHEMA = "polled_at timestamp_ntz, file_name string, line_text string"
SHAPES_SCHEMA = "id string, borough string, encoded_poly_line string"
SCHEDULES_SCHEMA = "fetched_at timestamp_ntz, body_text string"

READING_FIELDS = ("link_id", "speed", "travel_time", "measurement_date")
READING_SCHEMA = (
    "link_id bigint, speed double, travel_time int, measurement_date timestamp_ntz"
)
NUMBERED_READING_SCHEMA = f"id_measurement bigint, {READING_SCHEMA}"

POINTS_TYPE = "array<struct<latitude: double, longitude: double>>"
LINK_FIELDS = ("link_id", "borough", "points", "distance", "encoded_poly_line")
LINK_SCHEMA = f"link_id bigint, borough string, points {POINTS_TYPE}, distance double, encoded_poly_line string"

# Maximum string lengths that the link table accepts, in characters.
MAX_BOROUGH_LENGTH = 13
MAX_POLYLINE_LENGTH = 255

HOURLY_SCHEMA = "link_id bigint, ds timestamp_ntz, n bigint, y double"

MODEL_SCHEMA = """
    link_id bigint, train_start timestamp_ntz, train_end timestamp_ntz, intercept double, slope double,
    changepoints array<struct<start_hour: double, slope_change: double>>,
    waves array<struct<period_hours: double, amplitude: double, peak_hour: double>>,
    weekend_effect double, event_effect double, sigma double
"""
ISSUED_FORECAST_SCHEMA = """
    link_id bigint, issued_at timestamp_ntz, ds timestamp_ntz,
    yhat double, yhat_lower double, yhat_upper double
"""
