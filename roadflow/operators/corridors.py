"""Network-level congestion: aggregation by corridor and propagation to upstream links."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor, lead, when

from roadflow.functions.clock import to_epoch_hour
from roadflow.functions.speeds import FLUID, HEAVY, VERY_HEAVY
from roadflow.operators.baselines import DEFAULT_LOOKBACK
from roadflow.operators.congestion import congestion_report
from roadflow.operators.network import connected_corridors, link_ends
from roadflow.scaling.lookup import salted_join
from roadflow.scaling.placement import repartition_if_large
from roadflow.sources.scratch import materialize

# Each link's hourly flags are packed into bitmasks, with one bit per hour of the block.
_BLOCK_HOURS = 64


def compute_corridor_congestion(
    history: DataFrame,
    live: DataFrame,
    links: DataFrame,
    as_of: datetime,
    days_ago: int = DEFAULT_LOOKBACK,
) -> DataFrame:
    """Compute each connected corridor's total and currently rated link counts, and its miles per congestion class."""
    traffic_classes = congestion_report(history, live, links, as_of, days_ago).select(
        "link_id", "traffic"
    )
    corridor_links = (
        connected_corridors(links)
        .select("link_id", "corridor_id")
        .join(links.select("link_id", "distance"), "link_id")
    )
    traffic = col("traffic")

    def sum_miles(condition: Column) -> Column:
        return F.sum(when(condition, col("distance")).otherwise(0.0))

    return (
        corridor_links.join(traffic_classes, "link_id", "left")
        .groupBy("corridor_id")
        .agg(
            count("*").alias("n_links"),
            count(traffic).alias("n_rated"),
            F.sum("distance").alias("corridor_miles"),
            sum_miles(traffic == VERY_HEAVY).alias("very_heavy_miles"),
            sum_miles(traffic == HEAVY).alias("heavy_miles"),
            sum_miles(traffic == FLUID).alias("fluid_miles"),
            sum_miles(traffic.isNull()).alias("unrated_miles"),
        )
    )


def congestion_spread(replay: DataFrame, links: DataFrame) -> DataFrame:
    """Compute the next-hour upstream jam rate for each pair of adjacent links, with and without a downstream jam.

    An hour counts if both links are rated, and the upstream link is not jammed and is rated again an hour later.
    Hours are compared as 64-bit masks, so each link pair joins only a few rows per week of history.
    """
    endpoints = link_ends(links)
    upstream = endpoints.selectExpr("link_id AS upstream_id", "target AS junction")
    downstream = endpoints.selectExpr("link_id AS downstream_id", "source AS junction")
    link_pairs = salted_join(upstream, downstream, ["junction"]).filter(
        "upstream_id <> downstream_id"
    )

    bitmasks = materialize(_build_hourly_bitmasks(replay))
    upstream_masks = bitmasks.selectExpr(
        "link_id AS upstream_id", "block", "open", "jams_next"
    ).join(upstream, "upstream_id")
    downstream_masks = bitmasks.selectExpr(
        "link_id AS downstream_id", "block", "jammed", "clear"
    ).join(downstream, "downstream_id")
    counts = (
        salted_join(upstream_masks, downstream_masks, ["junction", "block"])
        .groupBy("upstream_id", "downstream_id")
        .agg(
            expr("sum(bit_count(open & jammed)) AS n_exposed"),
            expr("sum(bit_count(open & clear)) AS n_clear"),
            expr("sum(bit_count(jams_next & jammed)) AS n_exposed_jams"),
            expr("sum(bit_count(jams_next & clear)) AS n_clear_jams"),
        )
    )
    return link_pairs.join(counts, ["upstream_id", "downstream_id"], "left").selectExpr(
        "upstream_id",
        "downstream_id",
        "zeroifnull(n_exposed) AS n_exposed",
        "zeroifnull(n_clear) AS n_clear",
        "try_divide(n_exposed_jams, n_exposed) AS exposed_share",
        "try_divide(n_clear_jams, n_clear) AS clear_share",
    )


def _build_hourly_bitmasks(replay: DataFrame) -> DataFrame:
    """Build bitmasks of the rated hours that are `jammed` or `clear`, per link and block.

    A clear hour is also `open` if the next hour is rated, and `jams_next` if the next hour is jammed.
    """
    hour = col("hour")
    is_jammed = col("is_jammed")
    link_window = Window.partitionBy("link_id").orderBy("hour")
    rated = replay.filter("traffic IS NOT NULL").select(
        "link_id",
        to_epoch_hour("ds").alias("hour"),
        (col("traffic") == VERY_HEAVY).alias("is_jammed"),
    )
    is_jammed_next = when(
        lead(hour).over(link_window) == hour + 1, lead(is_jammed).over(link_window)
    )
    conditions = {
        "jammed": "is_jammed",
        "clear": "NOT is_jammed",
        "open": "NOT is_jammed AND is_jammed_next IS NOT NULL",
        "jams_next": "NOT is_jammed AND is_jammed_next",
    }
    hour_bit = f"shiftleft(1L, int(pmod(hour, {_BLOCK_HOURS})))"
    return (
        repartition_if_large(rated, ["link_id"])
        .withColumn("is_jammed_next", is_jammed_next)
        .groupBy("link_id", floor(hour / _BLOCK_HOURS).alias("block"))
        .agg(
            *(
                expr(f"bit_or(if({condition}, {hour_bit}, 0L))").alias(name)
                for name, condition in conditions.items()
            )
        )
    )
