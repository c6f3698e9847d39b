"""Written intermediate tables: they cut lineage and survive the loss of any executor."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lakeshore.session import new_run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows of df, written once to the shared run folder and read back from there."""
    path = new_run_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
