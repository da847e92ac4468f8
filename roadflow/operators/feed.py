"""Source feed queries: the trailing two-hour window, incremental reads and pagination."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, count, desc, expr, lit

from roadflow.functions.clock import to_epoch_hour, seconds_between, wall_time
from roadflow.functions.text import as_integer
from roadflow.operators.cleaning import STATUS_FAILED, STATUS_GOOD
from roadflow.scaling.lookup import Lookup
from roadflow.scaling.quantiles import count_values
from roadflow.scaling.ranking import rank_in_groups, rank_globally
from roadflow.schemas import RECORD_FIELDS
from roadflow.sources.scratch import materialize

# Length of the live snapshot window, and maximum number of records per source response.
LIVE_WINDOW_HOURS = 2
RESPONSE_ROW_LIMIT = 50_000

_PAGE_SORT_COLUMNS = ("data_as_of", "id", "status", "speed", "travel_time")


def filter_trailing_window(
    feed: DataFrame, as_of: datetime, hours: int = LIVE_WINDOW_HOURS
) -> DataFrame:
    """Return records published by `as_of` and measured in the window `(as_of - hours, as_of]`."""
    start = wall_time(as_of - timedelta(hours=hours))
    end = wall_time(as_of)
    measured_at = col("data_as_of")
    return feed.filter(
        (col("published_at") <= end) & (measured_at > start) & (measured_at <= end)
    )


def get_latest_records(feed: DataFrame, limit: int = RESPONSE_ROW_LIMIT) -> DataFrame:
    """Return the latest `limit` records, breaking ties on the raw string fields for a deterministic result."""
    tiebreakers = [
        asc_nulls_last(field) for field in ("id", "speed", "travel_time", "status")
    ]
    return (
        feed.select(*RECORD_FIELDS)
        .orderBy(desc("data_as_of"), *tiebreakers)
        .limit(limit)
    )


def compute_high_water_marks(history: DataFrame, links: DataFrame) -> DataFrame:
    """Compute each link's `n_readings` and high-water mark `most_recent_date`, which is null without history."""
    high_water_marks = history.groupBy("link_id").agg(
        count("*").alias("n_readings"),
        F.max("measurement_date").alias("most_recent_date"),
    )
    return (
        links.select("link_id")
        .join(high_water_marks, "link_id", "left")
        .fillna({"n_readings": 0})
    )


def with_seconds_behind(high_water_marks: DataFrame, as_of: datetime) -> DataFrame:
    """Add `seconds_behind`, the lag between each high-water mark and `as_of`."""
    return high_water_marks.withColumn(
        "seconds_behind", seconds_between(col("most_recent_date"), wall_time(as_of))
    )


def filter_new_records(
    feed: DataFrame,
    high_water_marks: DataFrame,
    status: str | None = STATUS_GOOD,
    include_new: bool = False,
    fields: Sequence[str] = RECORD_FIELDS,
) -> DataFrame:
    """Return raw records of known links measured strictly after the link's high-water mark, adding `link_id`.

    `status=None` accepts any status. Links without a high-water mark are skipped unless `include_new` is set,
    in which case all their timestamped records are returned.
    """
    if status is not None:
        feed = feed.filter(col("status") == status)
    records = feed.filter("data_as_of IS NOT NULL").withColumn(
        "link_id", as_integer("id")
    )
    joined = Lookup(
        materialize(high_water_marks.select("link_id", "most_recent_date"))
    ).join(records)
    is_new = coalesce(expr("data_as_of > most_recent_date"), lit(include_new))
    return joined.filter(is_new).select("link_id", *fields)


def flag_within_link_limit(
    records: DataFrame, cap: int = RESPONSE_ROW_LIMIT
) -> DataFrame:
    """Add `is_taken`, which is true for each link's `cap` oldest records, including ties at the cutoff.

    Selecting the oldest records with ties ensures that the next run, which resumes after the cutoff, skips nothing.
    """
    if cap < 1:
        raise ValueError(f"the cap must be at least 1; got {cap}")
    if records.groupBy("link_id").count().filter(col("count") > cap).isEmpty():
        return records.withColumn("is_taken", lit(True))
    ranked_times = rank_in_groups(
        count_values(records, ["link_id"], "data_as_of"),
        ["link_id"],
        ["data_as_of"],
        "copies",
    )
    cutoffs = ranked_times.filter(
        f"rank - copies < {cap} AND rank >= {cap}"
    ).selectExpr("link_id", "data_as_of AS cutoff")
    with_cutoffs = Lookup(materialize(cutoffs)).join(records, "left")
    return with_cutoffs.selectExpr(
        *records.columns, "cutoff IS NULL OR data_as_of <= cutoff AS is_taken"
    )


def summarize_feed(feed: DataFrame) -> DataFrame:
    """Return one row with the record count, non-failed count (regardless of speed) and time range."""
    return feed.selectExpr(*_build_summary_aggregates(weight="1L"))


def get_feed_page(feed: DataFrame, page_size: int, offset: int) -> DataFrame:
    """Return `page_size` records in time order after skipping `offset`, each with its 1-based `position`.

    Records are counted by hour first, so only the hours that overlap the page need sorting.
    """
    if page_size < 1 or offset < 0:
        raise ValueError(
            f"a page needs a positive size and an offset of 0 or more; got {page_size} and {offset}"
        )
    # Sort null timestamps last.
    hour = coalesce(to_epoch_hour("data_as_of"), lit(2**62))
    # The unpartitioned window sorts only one row per hour.
    hourly_counts = (
        feed.groupBy(hour.alias("hour"))
        .count()
        .withColumn("rank", F.sum("count").over(Window.orderBy("hour")))
    )
    overlapping_hours = hourly_counts.filter(
        f"rank > {offset} AND rank - count < {offset + page_size}"
    )
    first_hour, last_hour, n_before = overlapping_hours.selectExpr(
        "min(hour)", "max(hour)", "min(rank - count)"
    ).first()

    candidates = _rank_distinct_records(
        feed.filter(hour.between(first_hour, last_hour))
    )
    first_position = f"greatest(rank - copies, {offset}) + 1"
    last_position = f"least(rank, {offset + page_size})"
    page_records = candidates.withColumn("rank", col("rank") + (n_before or 0)).filter(
        f"{first_position} <= {last_position}"
    )
    return page_records.selectExpr(
        f"explode(sequence({first_position}, {last_position})) AS position",
        *RECORD_FIELDS,
    )


def summarize_pages(feed: DataFrame, page_size: int) -> DataFrame:
    """Paginate the feed in time order and return each page's record count, non-failed count and time range."""
    if page_size < 1:
        raise ValueError(f"a page needs a positive size; got {page_size}")
    page_numbers = (
        f"sequence((rank - copies) div {page_size} + 1, (rank - 1) div {page_size} + 1)"
    )
    copies_on_page = f"least(rank, page * {page_size}) - greatest(rank - copies, (page - 1) * {page_size})"
    paginated = _rank_distinct_records(feed).selectExpr(
        "*", f"explode({page_numbers}) AS page"
    )
    return paginated.groupBy("page").agg(
        *map(expr, _build_summary_aggregates(weight=copies_on_page))
    )


def _build_summary_aggregates(weight: str) -> list[str]:
    """Build SQL aggregates that count each row as `weight` records."""
    return [
        f"zeroifnull(sum({weight})) AS n_records",
        f"zeroifnull(sum({weight}) FILTER (WHERE status <> '{STATUS_FAILED}')) AS n_not_failed",
        "min(data_as_of) AS first_time",
        "max(data_as_of) AS last_time",
    ]


def _rank_distinct_records(feed: DataFrame) -> DataFrame:
    """Deduplicate records and add `copies` and `rank`. Heavy duplication would otherwise skew range partitioning."""
    deduplicated = feed.groupBy(*_PAGE_SORT_COLUMNS).agg(count("*").alias("copies"))
    return rank_globally(
        deduplicated, [asc_nulls_last(field) for field in _PAGE_SORT_COLUMNS], "copies"
    )
