"""Event features from the local team's home games, which slow traffic in their start hour and the hour before."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, explode, zeroifnull

from roadflow.functions.clock import is_weekend
from roadflow.functions.text import as_iso_time, parse_json_object
from roadflow.scaling.lookup import Lookup

HOME_TEAM = "NYK"

# Partial schema with only the schedule fields used here.
_SCHEDULE_SCHEMA = """
    payload: struct<monthGroups: array<struct<games: array<struct<
        homeTeam: struct<profile: struct<abbr: string>>,
        profile: struct<dateTimeEt: string>
    >>>>>
"""


def home_games(schedules: DataFrame, team: str = HOME_TEAM) -> DataFrame:
    """Extract the `start` of a team's home games, keeping duplicates. Malformed documents and times are skipped."""
    return (
        schedules.select(
            parse_json_object("body_text", _SCHEDULE_SCHEMA).alias("document")
        )
        .select(explode("document.payload.monthGroups").alias("month"))
        .select(explode("month.games").alias("game"))
        .filter(col("game.homeTeam.profile.abbr") == team)
        .select(as_iso_time("game.profile.dateTimeEt").alias("start"))
        .dropna()
    )


def event_hours(games: DataFrame) -> DataFrame:
    """Return the distinct times `ds` affected by games: each start, flagged by `is_start`, and the hour before.

    Starts at half past are rounded down to the hour. Other starts are unchanged, so a game at a quarter
    past matches no hourly timestamp.
    """
    start_sql = "start - make_dt_interval(0, 0, if(minute(start) = 30, 30, 0))"
    return (
        games.selectExpr(
            f"stack(2, {start_sql}, true, {start_sql} - INTERVAL 1 HOUR, false) AS (ds, is_start)"
        )
        .groupBy("ds")
        .agg(bool_or("is_start").alias("is_start"))
    )


def flag_weekend(series: DataFrame) -> DataFrame:
    """Add `weekend`: 1 if `ds` is on a Saturday or Sunday, else 0."""
    return series.withColumn("weekend", is_weekend("ds").cast("int"))


def flag_events(series: DataFrame, events: DataFrame) -> DataFrame:
    """Add `event`: 1 if `ds` is one of the `event_hours`, else 0."""
    flagged = Lookup(events.selectExpr("ds", "1 AS event"), ["ds"]).join(series, "left")
    return flagged.select(*series.columns, zeroifnull("event").alias("event"))


def with_flags(series: DataFrame, events: DataFrame) -> DataFrame:
    """Add the `weekend` and `event` flags used by the forecast models."""
    return flag_events(flag_weekend(series), events)
