"""Reading the input tables of a data folder.

A data folder holds one Parquet dataset per table, named `<table>.parquet`.
Only the columns a job selects are read: Parquet scans prune columns and push
filters down on their own.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The named input table of `data_dir`."""
    return spark.read.parquet(table_path(data_dir, name))
