"""lakeshore: lakehouse data jobs on Spark.

Incremental file and topic ingestion, data-quality rules, change data capture
with slowly changing dimensions, table history, layout jobs and two
bronze-silver-gold pipelines (retail sales and wearable health), written as
DataFrame, SQL and Structured Streaming code over Parquet tables.
"""

__all__ = ["session"]
