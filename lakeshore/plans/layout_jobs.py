"""Layout jobs on the clean readings and the invoice fact.

Each job rewrites a table under a fresh run folder and returns the rewritten
table's rows, which must equal its input rows; the file layout is what
changes. `layout_report` lists the files of a rewritten table with their row
counts and value ranges, read from the data itself.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators import layout
from lakeshore.plans import health, retail
from lakeshore.session import configure, new_run_folder
from lakeshore.streaming import fs

READING_COLUMNS = ["device_id", "timestamp", "heart_rate"]
FACT_ROW_COLUMNS = ["invoice_no", "stock_code", "invoice_date", "quantity", "unit_price", "customer_id",
                    "country"]


def _readings(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """The clean readings table, written once under `run` and read back.

    Layout jobs rewrite a stored table; reading it back also keeps the
    rewrite's range sampling and value bounds from recomputing the readings.
    """
    configure(spark)
    readings = health.batch_layers(spark, data_dir)["readings"].select(*READING_COLUMNS)
    if run is None:
        return readings
    path = os.path.join(run, "clean_readings")
    readings.write.parquet(path)
    return spark.read.parquet(path)


def layout_report(spark: SparkSession, path: str, column: str) -> DataFrame:
    """Per data file: rows and the min and max of `column`."""
    return (spark.read.parquet(path).groupBy(F.col("_metadata.file_path").alias("file"))
            .agg(F.count(F.lit(1)).alias("rows"), F.min(column).alias("min"), F.max(column).alias("max")))


def even_file_rewrite(spark: SparkSession, data_dir: str, n: int = 24) -> DataFrame:
    """Clean readings rewritten as at most n files of near-equal row counts."""
    run = new_run_folder(spark, "even_files")
    path = os.path.join(run, "readings")
    layout.rewrite_even(_readings(spark, data_dir, run), path, n)
    return spark.read.parquet(path)


def hash_layout_by_device(spark: SparkSession, data_dir: str, n: int = 12) -> DataFrame:
    """Clean readings with every device's rows in exactly one of at most n files."""
    run = new_run_folder(spark, "hash_layout")
    path = os.path.join(run, "readings")
    layout.rewrite_hash(_readings(spark, data_dir, run), path, n, "device_id")
    return spark.read.parquet(path)


def range_layout_by_date(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The invoice fact in at most n files of disjoint invoice-date ranges."""
    configure(spark)
    run = new_run_folder(spark, "range_layout")
    source = os.path.join(run, "invoices_source")
    retail.fact_table(spark, data_dir).select(*FACT_ROW_COLUMNS).write.parquet(source)
    path = os.path.join(run, "invoices")
    layout.rewrite_range(spark.read.parquet(source), path, n, "invoice_date")
    return spark.read.parquet(path)


def small_file_fact(spark: SparkSession, data_dir: str, path: str, files_per_partition: int = 8) -> None:
    """The invoice fact written by a batch job as many small files per partition."""
    fact = retail.fact_table(spark, data_dir)
    (fact.repartition(files_per_partition * 8).write.partitionBy("invoice_year", "country").parquet(path))


def compact_small_files(spark: SparkSession, data_dir: str,
                        target_bytes: int = 128 * 1024 * 1024) -> DataFrame:
    """Compact a many-small-files fact into few files per partition near the target size."""
    configure(spark)
    run = new_run_folder(spark, "compaction")
    path = os.path.join(run, "invoices")
    small_file_fact(spark, data_dir, path)
    layout.compact(spark, path, ["invoice_year", "country"], os.path.join(run, "_staging"), target_bytes)
    return spark.read.parquet(path).select(*FACT_ROW_COLUMNS, "invoice_year")


def zorder_rewrite(spark: SparkSession, data_dir: str, n: int = 16) -> DataFrame:
    """Clean readings co-located by device and time in z-order across n files."""
    run = new_run_folder(spark, "zorder")
    path = os.path.join(run, "readings")
    layout.rewrite_zorder(_readings(spark, data_dir, run), path, ["device_id", "timestamp"], n)
    return spark.read.parquet(path)


def cluster_new_batches(spark: SparkSession, data_dir: str, batches: int = 3, n: int = 8) -> DataFrame:
    """Append readings in batches; each run clusters only the batches not yet clustered.

    A table is a set of `batch=<id>` folders plus a log of clustered batch
    ids. Appends land unclustered; the clustering job rewrites only folders
    missing from the log, in z-order of device and time, and records them.
    """
    run = new_run_folder(spark, "cluster_batches")
    readings = _readings(spark, data_dir, run)
    table = os.path.join(run, "readings")
    day = F.dayofmonth("timestamp")
    for b in range(batches):
        part = readings.where(F.pmod(day, F.lit(batches)) == b)
        part.write.mode("overwrite").parquet(f"{table}/batch={b}")
        cluster_pending(spark, table, ["device_id", "timestamp"], n)
    return spark.read.parquet(table).drop("batch")


def cluster_pending(spark: SparkSession, table: str, columns: list[str], n: int) -> list[int]:
    """Z-order every batch folder not yet clustered; return the batches done."""
    log = os.path.join(table, "_clustered")
    done = set(int(x) for x in (fs.read_text(spark, log) or "").split() if x)
    batches = sorted(int(d.split("=", 1)[1]) for d in fs.list_dirs(spark, table) if d.startswith("batch="))
    new = [b for b in batches if b not in done]
    for b in new:
        src = f"{table}/batch={b}"
        staged = f"{table}/_staging_cluster_{b}"
        layout.rewrite_zorder(spark.read.parquet(src), staged, columns, n)
        spark.read.parquet(staged).write.mode("overwrite").parquet(src)
        fs.delete_made(spark, staged)
        done.add(b)
        fs.write_text(spark, log, " ".join(str(x) for x in sorted(done)))
    return new


def bucketed_invoice_join(spark: SparkSession, data_dir: str, n: int = 16) -> DataFrame:
    """Fact and current customers bucketed by customer ID, joined without a shuffle."""
    configure(spark)
    run = new_run_folder(spark, "bucketed")
    suffix = os.path.basename(run).replace("-", "_")
    layers = retail.batch_layers(spark, data_dir)
    fact_name, cust_name = f"invoices_b_{suffix}", f"customers_b_{suffix}"
    layout.bucketed_table(layers["invoices"].select("invoice_no", "stock_code", "invoice_date", "customer_id"),
                          fact_name, os.path.join(run, "invoices"), "customer_id", n)
    layout.bucketed_table(retail.current_customers(layers["customers"]), cust_name,
                          os.path.join(run, "customers"), "customer_id", n)
    return bucketed_join(spark, fact_name, cust_name)


def bucketed_join(spark: SparkSession, fact_name: str, cust_name: str) -> DataFrame:
    f, c = spark.table(fact_name), spark.table(cust_name)
    return (f.join(c, "customer_id", "inner")
            .select("invoice_no", "stock_code", "invoice_date", "customer_id", "customer_name"))
