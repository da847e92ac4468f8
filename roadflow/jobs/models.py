"""Jobs for model training, retraining, batch forecasting and link clustering."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from roadflow.operators import clustering, training
from roadflow.operators.events import with_flags
from roadflow.operators.forecasting import build_future_grid, predict
from roadflow.scaling.lookup import Lookup
from roadflow.sources.scratch import materialize, scratch_scope
from roadflow.sources.table import Layout, Table

MODELS_LAYOUT = Layout(training.TRAINED_MODEL_SCHEMA)
FORECASTS_LAYOUT = Layout("""
    link_id bigint, ds timestamp_ntz, weekend int, event int, yhat double, yhat_lower double, yhat_upper double
""")
CLUSTER_PROFILES_LAYOUT = Layout(
    "cluster_id int, n_links bigint, profile array<double>"
)


def import_models(models_df: DataFrame, table: Table) -> None:
    """Overwrite the model table with externally trained models, filling missing training metadata with nulls."""
    table.replace(
        models_df.unionByName(table.read().limit(0), allowMissingColumns=True)
    )


def train_models(
    history: DataFrame, events: DataFrame, cutoff: datetime, table: Table
) -> DataFrame:
    """Train a model per link on its readings before `cutoff`, and return the stored models."""
    with scratch_scope():
        table.replace(
            training.fit_models(
                with_flags(training.build_training_series(history, cutoff), events)
            )
        )
    return table.read()


def retrain_stale_models(
    history: DataFrame, events: DataFrame, cutoff: datetime, table: Table
) -> DataFrame:
    """Train models that are missing or near the end of their forecast horizon; return all models with their `action`.

    Readings for links with an up-to-date model are filtered out before any shuffle.
    """
    existing_df = table.read()
    up_to_date_links = Lookup(
        training.filter_current_models(existing_df, cutoff).select("link_id")
    )
    series_df = materialize(
        training.build_training_series(up_to_date_links.join(history, "anti"), cutoff)
    )
    actions_df = materialize(training.find_links_to_train(series_df, existing_df))
    if not actions_df.isEmpty():
        trained_df = training.fit_models(
            with_flags(series_df.join(actions_df, "link_id", "semi"), events)
        )
        table.replace(
            existing_df.join(actions_df, "link_id", "anti").unionByName(trained_df)
        )
    return (
        table.read()
        .join(actions_df, "link_id", "left")
        .withColumn("action", coalesce("action", lit("kept")))
    )


def store_forecasts(models_df: DataFrame, events: DataFrame, target: str) -> DataFrame:
    """Score each model over its full forecast horizon, and return the stored forecasts."""
    table = Table(models_df.sparkSession, target, FORECASTS_LAYOUT)
    table.replace(predict(build_future_grid(models_df), events))
    return table.read()


def cluster_links(history: DataFrame, target: str, n_clusters: int = 4) -> DataFrame:
    """Cluster links by workday speed profile, store each cluster's mean profile, and return the assignments."""
    clustered_df = clustering.cluster_profiles(
        clustering.compute_workday_profiles(history), n_clusters
    )
    Table(history.sparkSession, target, CLUSTER_PROFILES_LAYOUT).replace(
        clustering.compute_mean_profiles(clustered_df)
    )
    return clustered_df
