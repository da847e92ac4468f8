"""SparkSession configuration tuned for this workload."""

import re

from pyspark.sql import SparkSession

# Arrow batches for Python workers are copied several times off-heap, so batches of long strings must stay small.
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = str(4 * 2**20)

# Results do not depend on these settings or on the session time zone.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Capturing the Python call site of every column expression takes longer than running most small queries.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A stream runs the same few dozen stages every minute; these settings let it reuse their generated code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Make `add_distributed_sequence` re-read its input from shuffle files instead of caching it.
    "pandas_on_Spark.compute.default_index_cache": '"NONE"',
    _ARROW_BATCH_SETTING: _ARROW_BATCH_BYTES,
}


def build_session(
    app_name: str = "roadflow", overrides: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master, memory and partition counts are left to `spark-submit`."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SETTINGS | (overrides or {}))
        .getOrCreate()
    )


def limit_arrow_batches(spark: SparkSession) -> None:
    """Apply the Arrow batch size limit of `build_session` to an externally created session, unless it sets its own."""
    spark.conf.set(
        _ARROW_BATCH_SETTING,
        spark.conf.get(_ARROW_BATCH_SETTING, None) or _ARROW_BATCH_BYTES,
    )


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where all tasks share the driver's disk and memory."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None
