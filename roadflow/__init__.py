"""Road-sensor speed analytics on Apache Spark: ingestion, congestion classification, exploration and forecasting."""

__version__ = "0.1.0"
