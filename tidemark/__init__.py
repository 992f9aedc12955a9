"""tidemark: change-data-capture, bulk ingestion, tenant export and pipeline
monitoring expressed as Spark DataFrame and Structured Streaming jobs."""

__version__ = "0.1.0"
