"""History jobs on the invoice fact: time travel, restore, clones, expiry, soft delete.

The fact's history table applies one landed invoice file per version, in
landing order; version k holds the rows the k-th file won for its keys under
the fact's rules, committed at the file's landing time.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.operators.cdc import desc_nulls_lowest, latest
from lakeshore.operators.history import HistoryTable, null_safe_on, without_tombstones
from lakeshore.plans import retail
from lakeshore.session import configure, new_run_folder

HISTORY_PAYLOAD = ["quantity", "unit_price", "customer_id", "country"]
STATE_COLUMNS = ["invoice_no", "stock_code", "invoice_date", "quantity", "unit_price", "customer_id",
                 "country", "_version"]
DEFAULT_TIME = "2022-01-01T00:00:00Z"
RETENTION_SECONDS = 7 * 24 * 3600
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def file_versions(landed: DataFrame) -> DataFrame:
    """Version number of each landed file: its rank in (arrival, path) order.

    A file without a valid line has a version too, one that changes nothing.

    One row per file, so the window over all files sees metadata-sized input.
    """
    files = landed.select("_arrived_at", "_source_file").distinct()
    w = Window.orderBy("_arrived_at", "_source_file")
    return files.withColumn("_version", F.row_number().over(w).cast("bigint"))


def history_rows(landed: DataFrame, silver: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(change rows, version log) of the fact, one version per file."""
    versions = file_versions(landed)
    tagged = silver.join(versions, ["_arrived_at", "_source_file"])
    won = latest(tagged, retail.INVOICE_KEY + ["_version"], desc_nulls_lowest(retail.INVOICE_TIEBREAK))
    rows = won.select(*retail.INVOICE_KEY, *HISTORY_PAYLOAD, F.col("_arrived_at").alias("_committed_at"),
                      F.lit("upsert").alias("_op"), "_version")
    log = versions.select("_version", F.col("_arrived_at").alias("committed_at"),
                          F.col("_source_file").alias("source_file"))
    return rows, log


def build_history(spark: SparkSession, data_dir: str, name: str = "invoice_history") -> HistoryTable:
    configure(spark)
    layers = retail.batch_layers(spark, data_dir)
    h = HistoryTable(spark, new_run_folder(spark, name), retail.INVOICE_KEY, HISTORY_PAYLOAD)
    rows, log = history_rows(layers["invoice_bronze"], layers["invoice_silver"])
    h.append_versions(rows, log)
    return h


def default_version(h: HistoryTable) -> int:
    return math.ceil(h.latest_version() / 2)


def history_as_of_version(spark: SparkSession, data_dir: str, v: int | None = None) -> DataFrame:
    """The fact as it stood after version v (default: half the versions, rounded up)."""
    h = build_history(spark, data_dir)
    return h.as_of_version(default_version(h) if v is None else v)


def history_as_of_timestamp(spark: SparkSession, data_dir: str, t: str = DEFAULT_TIME) -> DataFrame:
    """The fact as it stood at time t (no rows before the first version)."""
    return build_history(spark, data_dir).as_of_timestamp(t)


def table_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version with commit time, source file and row change counts."""
    return build_history(spark, data_dir).history()


def invoice_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row-level change of the fact, version by version, from its feed table."""
    h = build_history(spark, data_dir)
    return h.publish_changes(os.path.join(h.path, "changes"))


def restore_version(spark: SparkSession, data_dir: str, v: int | None = None) -> DataFrame:
    """Append a version restoring version v; return the state after it."""
    h = build_history(spark, data_dir)
    v = default_version(h) if v is None else v
    n1 = h.restore(v)
    return h.as_of_version(n1)


def shallow_clone(spark: SparkSession, data_dir: str, v: int | None = None) -> DataFrame:
    """A clone view pinned at version v; it keeps its rows after later appends."""
    h = build_history(spark, data_dir)
    v = default_version(h) if v is None else v
    name = "invoices_clone_v" + str(v) + "_" + os.path.basename(h.path).replace("-", "_")
    h.clone_view(name, v)
    return spark.table(name)


def deep_clone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the current fact, schema, data and partitioning, into a new table."""
    configure(spark)
    run = new_run_folder(spark, "deep_clone")
    fact = retail.fact_table(spark, data_dir)
    source = os.path.join(run, "invoices")
    fact.write.partitionBy("invoice_year", "country").parquet(source)
    clone = os.path.join(run, "invoices_clone")
    copy_table(spark, source, clone, ["invoice_year", "country"])
    return (spark.read.parquet(clone)
            .select("invoice_no", "stock_code", "invoice_date", "quantity", "unit_price", "customer_id",
                    "country", "invoice_year"))


def copy_table(spark: SparkSession, source: str, target: str, partition_by: list[str]) -> None:
    """Independent copy of a partitioned Parquet table (new data files).

    A partitioned write sorts the rows of each task, which take many times the
    memory of the Parquet file they come from. With a file open for each
    partition that a task meets, rows are written as they are read.
    """
    df = spark.read.parquet(source)
    files = spark.conf.get(OPEN_FILES)
    spark.conf.set(OPEN_FILES, "128")
    try:
        df.select(*[c for c in df.columns if c not in partition_by], *partition_by) \
            .write.mode("errorifexists").partitionBy(*partition_by).parquet(target)
    finally:
        spark.conf.set(OPEN_FILES, files)


def expire_history(spark: SparkSession, data_dir: str, retention_seconds: int = RETENTION_SECONDS) -> DataFrame:
    """Expire versions before the horizon; list the readable versions."""
    h = build_history(spark, data_dir)
    h.expire(retention_seconds, os.path.join(h.path, "_staging_expire"))
    return h.log().select("_version", "committed_at")


def soft_delete(spark: SparkSession, data_dir: str, customers: list[int] | None = None) -> DataFrame:
    """Hide fact lines of the listed customers by tombstones, without rewriting data."""
    configure(spark)
    customers = [12346] if customers is None else customers
    run = new_run_folder(spark, "soft_delete")
    table = os.path.join(run, "invoices")
    tombs = os.path.join(run, "tombstones")
    retail.fact_table(spark, data_dir).write.partitionBy("invoice_year", "country").parquet(table)
    fact = spark.read.parquet(table)
    add_tombstones(fact.where(F.col("customer_id").isin(customers)), tombs, retail.INVOICE_KEY)
    visible = read_visible(spark, table, tombs, retail.INVOICE_KEY)
    return visible.select("invoice_no", "stock_code", "invoice_date", "customer_id", "quantity")


def add_tombstones(rows: DataFrame, tombstones: str, keys: list[str]) -> None:
    """Append the keys of `rows` to the tombstone table."""
    rows.select(*keys).withColumn("_deleted_at", F.current_timestamp()) \
        .write.mode("append").parquet(tombstones)


def read_visible(spark: SparkSession, table: str, tombstones: str, keys: list[str]) -> DataFrame:
    """A table as readers see it: rows with tombstoned keys are hidden."""
    t = spark.read.parquet(tombstones).select(*keys)
    return without_tombstones(spark.read.parquet(table), t, keys)


def purge_tombstoned(spark: SparkSession, table: str, tombstones: str, keys: list[str],
                     partition_by: list[str], staging: str) -> None:
    """Compaction step: rewrite only partitions holding hidden rows, without them."""
    from lakeshore.streaming.sink import partition_filter, publish_partitions, touched_partitions
    base = spark.read.parquet(table)
    t = spark.read.parquet(tombstones).select(*keys)
    hidden = base.join(t, null_safe_on(base, t, keys), "left_semi")
    touched = touched_partitions(hidden, partition_by)
    if not touched:
        return
    kept = without_tombstones(base.where(partition_filter(touched)), t, keys)
    publish_partitions(kept, table, staging, partition_by, touched, base.schema)
