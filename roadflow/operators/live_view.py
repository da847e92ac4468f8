"""Summary metrics and a styled map layer for the live link status dashboard."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    count,
    explode,
    lit,
    rint,
    struct,
    when,
    zeroifnull,
)

from roadflow.functions.speeds import (
    FLUID,
    HEAVY,
    TRAFFIC_CLASSES,
    VERY_HEAVY,
    mph_to_rounded_kmh,
)
from roadflow.operators.congestion import SPEED_STATISTICS
from roadflow.operators.selection import ANY

# Colour, line width and marker size on the map.
CLASS_STYLES = {
    VERY_HEAVY: ("rgb(244, 93, 1)", 3.5, 10),
    HEAVY: ("rgb(45, 125, 210)", 3.5, 10),
    FLUID: ("rgb(151, 204, 4)", 3.5, 10),
}
UNRATED_STYLE = ("grey", 1.5, 5)


def filter_status(
    status: DataFrame, borough: str | None = None, traffic: str | None = None
) -> DataFrame:
    """Filter links by borough and traffic class. Pass None to skip either filter."""
    if traffic is not None and traffic not in TRAFFIC_CLASSES:
        raise ValueError(
            f"traffic must be one of {', '.join(TRAFFIC_CLASSES)}; got {traffic!r}"
        )
    for column, value in {"borough": borough, "traffic": traffic}.items():
        if value is not None:
            status = status.filter(col(column) == value)
    return status


def to_kmh(status: DataFrame) -> DataFrame:
    """Convert the speed statistics from mph to km/h, rounded to whole numbers."""
    return status.withColumns(
        {
            name: mph_to_rounded_kmh(col(name))
            for name in SPEED_STATISTICS
            if name in status.columns
        }
    )


def summarize_network(status: DataFrame) -> DataFrame:
    """Return one row with the minimum, average and maximum speed in km/h and the slowest and fastest links.

    Links are weighted equally in the average, and ties are broken by the lowest link ID. For empty input,
    the count is 0 and all other columns are null.
    """
    summary = to_kmh(status).selectExpr(
        "count(*) AS n_links",
        "rint(avg(speed_mean)) AS avg_kmh",
        "max(last_observation) AS last_observation",
        "min(struct(speed_min, link_id, borough)) AS slowest",
        "min(struct(-speed_max, link_id, borough, speed_max)) AS fastest",
        "min(struct(-speed_min, link_id)) AS highest_minimum",
    )
    return summary.selectExpr(
        "n_links",
        "slowest.speed_min AS min_kmh",
        "avg_kmh",
        "fastest.speed_max AS max_kmh",
        "last_observation",
        "slowest.link_id AS slowest_link_id",
        "slowest.borough AS slowest_borough",
        "fastest.link_id AS fastest_link_id",
        "fastest.borough AS fastest_borough",
        "highest_minimum.link_id AS max_of_min_link_id",
    )


def summarize_network_by_filter(status: DataFrame, links: DataFrame) -> DataFrame:
    """Summarize speeds for every borough and traffic class filter combination, including those with no links.

    Links are pre-aggregated by borough and class, then rolled up into each matching filter combination.
    """
    group_stats = (
        to_kmh(status)
        .groupBy("borough", "traffic")
        .agg(
            count("*").alias("n_links"),
            F.min("speed_min").alias("min_kmh"),
            F.sum("speed_mean").alias("total_kmh"),
            F.max("speed_max").alias("max_kmh"),
        )
    )
    boroughs = (
        links.select("borough")
        .distinct()
        .union(links.sparkSession.range(1).select(lit(ANY)))
    )
    placeholder_groups = boroughs.withColumn(
        "traffic", explode(lit(list(TRAFFIC_CLASSES)))
    )
    return (
        group_stats.unionByName(placeholder_groups, allowMissingColumns=True)
        .withColumn("borough_filter", _explode_matching_filters("borough"))
        .withColumn("traffic_filter", _explode_matching_filters("traffic"))
        .groupBy("borough_filter", "traffic_filter")
        .agg(
            zeroifnull(F.sum("n_links")).alias("n_links"),
            F.min("min_kmh").alias("min_kmh"),
            rint(F.sum("total_kmh") / F.sum("n_links")).alias("avg_kmh"),
            F.max("max_kmh").alias("max_kmh"),
        )
    )


def build_map_layer(
    links: DataFrame,
    status: DataFrame,
    borough: str | None = None,
    traffic: str | None = None,
) -> DataFrame:
    """Return each link's geometry styled by traffic class. Unclassified or filtered-out links are grey."""
    style = _build_style_struct(*UNRATED_STYLE)
    for traffic_class, class_style in CLASS_STYLES.items():
        style = when(
            col("traffic") == traffic_class, _build_style_struct(*class_style)
        ).otherwise(style)
    link_classes = filter_status(status, borough, traffic).select("link_id", "traffic")
    return (
        links.join(link_classes, "link_id", "left")
        .withColumn("style", style)
        .select("link_id", "points", "traffic", "style.*")
    )


def _explode_matching_filters(column: str) -> Column:
    return explode(array_distinct(array_compact(array(column, lit(ANY)))))


def _build_style_struct(color: str, width: float, size: int) -> Column:
    return struct(
        lit(color).alias("color"), lit(width).alias("width"), lit(size).alias("size")
    )
