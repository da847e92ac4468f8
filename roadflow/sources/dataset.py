"""A folder of Parquet tables that describes one road network."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from roadflow import schemas


def _table(name: str, schema: str) -> cached_property:
    def read(dataset: "Dataset") -> DataFrame:
        # An explicit schema avoids a schema inference job.
        return dataset.spark.read.schema(schema).parquet(
            f"{dataset.folder}/{name}.parquet"
        )

    return cached_property(read)


class Dataset:
    """Lazily loads each table from `<folder>/<name>.parquet`, which may be a file or a folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    speed_history = _table("speed_history", schemas.NUMBERED_READING_SCHEMA)
    roadwork_history = _table("roadwork_history", schemas.NUMBERED_READING_SCHEMA)
    live_readings = _table("live_readings", schemas.NUMBERED_READING_SCHEMA)
    road_links = _table("road_links", schemas.LINK_SCHEMA)
    speed_export = _table("speed_export", schemas.EXPORT_SCHEMA)
    feed_records = _table("feed_records", schemas.FEED_SCHEMA)
    snapshot_lines = _table("snapshot_lines", schemas.SNAPSHOT_LINES_SCHEMA)
    link_shapes = _table("link_shapes", schemas.SHAPES_SCHEMA)
    game_schedules = _table("game_schedules", schemas.SCHEDULES_SCHEMA)
    link_models = _table("link_models", schemas.MODEL_SCHEMA)
    forecast_archive = _table("forecast_archive", schemas.ISSUED_FORECAST_SCHEMA)
