"""Exploratory queries over link history with outliers removed."""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, floor, lit, xxhash64

from roadflow.operators.outliers import (
    build_fence_lookup,
    iqr_fences,
    remove_outliers,
    speed_counts,
)
from roadflow.operators.selection import ANY, MONTHS, filter_calendar, get_link_history
from roadflow.scaling.lookup import Lookup
from roadflow.scaling.ranking import top_n_per_group, rank_in_groups
from roadflow.sources.scratch import materialize

_OUTPUT_COLUMNS = ("id_measurement", "link_id", "speed", "measurement_date")


def explore_history(
    history: DataFrame,
    since: date,
    as_of: datetime,
    link_ids: Collection[int] | None = None,
    year: int | None = None,
    month: str | None = None,
    hour: int | None = None,
) -> DataFrame:
    """Return readings from `since` onward that match the calendar filters, excluding outliers.

    IQR fences are computed from all of a link's readings since that date, so the filters do not affect them.
    """
    readings = get_link_history(history, since, link_ids)
    filtered = filter_calendar(readings, as_of, year, month, hour).select(
        *_OUTPUT_COLUMNS
    )
    return remove_outliers(filtered, build_fence_lookup(speed_counts(readings)))


def history_pages(
    history: DataFrame,
    since: date,
    as_of: datetime,
    link_ids: Collection[int] | None = None,
    year: int | None = None,
    month: str | None = None,
    hour: int | None = None,
    page: int | None = None,
    page_size: int = 15,
) -> DataFrame:
    """Paginate the `explore_history` readings per link, newest first, with 1-based `page` and `row_on_page`.

    For a single `page`, each task emits only the readings that could rank on or before that page.
    """
    if page_size < 1 or page is not None and page < 1:
        raise ValueError(
            f"the page and its size must be at least 1; got {page} and {page_size}"
        )
    readings = get_link_history(history, since, link_ids)
    fences = materialize(iqr_fences(speed_counts(readings)))
    inliers = remove_outliers(
        filter_calendar(readings, as_of, year, month, hour).select(*_OUTPUT_COLUMNS),
        Lookup(fences),
    )
    newest_first = [desc("measurement_date"), desc("id_measurement")]
    if page is None:
        ranked = rank_in_groups(inliers, ["link_id"], newest_first, sizes=fences)
    else:
        ranked = top_n_per_group(inliers, ["link_id"], newest_first, page * page_size)
        ranked = ranked.filter(col("rank") > (page - 1) * page_size)
    return ranked.selectExpr(
        "link_id",
        f"(rank - 1) div {page_size} + 1 AS page",
        f"int((rank - 1) % {page_size} + 1) AS row_on_page",
        "id_measurement",
        "speed",
        "measurement_date",
    )


def compute_speed_histogram(readings: DataFrame, bin_width: float = 5.0) -> DataFrame:
    """Count each link's readings `n` in every non-empty speed bin `[bin_start, bin_start + bin_width)`."""
    if not bin_width > 0:
        raise ValueError(f"the bin width must be positive; got {bin_width}")
    bin_start = floor(col("speed") / bin_width) * float(bin_width)
    return readings.groupBy("link_id", bin_start.alias("bin_start")).agg(
        count("*").alias("n")
    )


def aggregate_calendar_cube(readings: DataFrame) -> DataFrame:
    """Aggregate each link's speeds for every combination of year, month and hour filters, with "*" as a wildcard.

    Readings are pre-aggregated by link, year, month and hour, so the cube's eightfold expansion applies to
    the aggregates instead of the raw readings.
    """
    time_column = "measurement_date"
    pre_aggregated = readings.groupBy(
        "link_id",
        F.year(time_column).alias("year"),
        F.month(time_column).alias("month"),
        F.hour(time_column).alias("hour"),
    ).agg(
        count("*").alias("n"),
        F.min("speed").alias("speed_min"),
        F.sum("speed").alias("speed_sum"),
        F.max("speed").alias("speed_max"),
    )
    return readings.sparkSession.sql(
        """
        SELECT link_id,
               coalesce(string(year), :any) AS year_filter,
               coalesce(try_element_at(split(:months, ' '), month), :any) AS month_filter,
               coalesce(string(hour), :any) AS hour_filter,
               sum(n) AS n,
               min(speed_min) AS speed_min,
               sum(speed_sum) / sum(n) AS speed_mean,
               max(speed_max) AS speed_max
        FROM {cells}
        GROUP BY link_id, CUBE(year, month, hour)
        """,
        args={"any": ANY, "months": " ".join(MONTHS)},
        cells=pre_aggregated,
    )


def sample_for_plot(readings: DataFrame, size: int = 500, seed: int = 0) -> DataFrame:
    """Return a uniform sample of at most `size` readings per link, independent of row order.

    The readings with the lowest id hashes are selected.
    """
    hash_order = [xxhash64("id_measurement", lit(seed)), "id_measurement"]
    return top_n_per_group(
        readings.select(*_OUTPUT_COLUMNS), ["link_id"], hash_order, size
    ).drop("rank")
