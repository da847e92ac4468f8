"""Cluster links by their workday speed profile, such as morning-peak or evening-peak roads."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_distinct, expr, lit, size

from roadflow.functions.clock import HOURS_PER_DAY, is_weekend
from roadflow.scaling.quantiles import MEDIAN, count_values, compute_stats_from_counts
from roadflow.sources.scratch import materialize

_PROFILES_PER_TASK = 250_000


def compute_workday_profiles(history: DataFrame) -> DataFrame:
    """Compute 24 hourly workday medians per link, normalized by their mean. Links missing an hour are dropped."""
    keys = ["link_id", "hour_of_day"]
    workdays = history.filter(~is_weekend("measurement_date")).withColumn(
        "hour_of_day", F.hour("measurement_date")
    )
    medians = compute_stats_from_counts(
        count_values(workdays, keys, "speed"), keys, "speed", speed=MEDIAN
    )
    return (
        medians.groupBy("link_id")
        .agg(
            expr("sort_array(collect_list(struct(hour_of_day, speed))) AS curve"),
            avg("speed").alias("mean"),
        )
        .filter(size("curve") == HOURS_PER_DAY)
        .selectExpr("link_id", "transform(curve, hour -> hour.speed / mean) AS profile")
    )


def cluster_profiles(
    profiles: DataFrame, n_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Add each profile's k-means `cluster_id`."""
    profiles = materialize(profiles)
    n_profiles, n_distinct = profiles.agg(count("*"), count_distinct("profile")).first()
    if min(n_clusters, n_distinct) < 2:
        return profiles.withColumn("cluster_id", lit(0))
    vectors = profiles.withColumn("features", array_to_vector("profile"))
    # Initial centroids are sampled by row position, so partitioning and sort order must be deterministic.
    sorted_vectors = vectors.repartition(
        4 + n_profiles // _PROFILES_PER_TASK, "link_id"
    ).sortWithinPartitions("link_id")
    model = KMeans(
        k=min(n_clusters, n_distinct),
        seed=seed,
        maxIter=100,
        predictionCol="cluster_id",
    ).fit(sorted_vectors)
    return model.transform(vectors).drop("features")


def compute_mean_profiles(clustered: DataFrame) -> DataFrame:
    """Compute each cluster's size and mean profile."""
    means_sql = ", ".join(f"avg(profile[{hour}])" for hour in range(HOURS_PER_DAY))
    return clustered.groupBy("cluster_id").agg(
        count("*").alias("n_links"), expr(f"array({means_sql}) AS profile")
    )
