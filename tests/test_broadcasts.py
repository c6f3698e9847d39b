"""Rows that grow with the data are never sent whole to Spark's driver and to every task, however small their files look."""

import os

import pytest
from pyspark.sql import functions as F

from lakeshore.operators.keyed_table import KeyedTable
from lakeshore.plans.retail_analytics import late_invoice_files

LIMIT = "spark.sql.maxBroadcastTableSize"
NOTHING, ONE_SMALL_TABLE = "1m", "20m"      # a small hash table takes one memory page of 16 MB


@pytest.fixture
def limit(spark):
    before = spark.conf.get(LIMIT)
    yield lambda size: spark.conf.set(LIMIT, size)
    spark.conf.set(LIMIT, before)


def test_merges_broadcast_no_keys(spark, tmp_path, limit):
    limit(NOTHING)
    table = KeyedTable.create(spark, str(tmp_path / "t"), "k string, v int", ["k"])
    for v in (1, 2):
        table.merge(spark.range(v, v + 3).select(F.col("id").cast("string").alias("k"), F.lit(v).alias("v")))
    assert sorted(map(tuple, table.rows().collect())) == [("1", 1), ("2", 2), ("3", 2), ("4", 2)]


def test_late_lines_are_counted_before_they_meet_their_files(spark, tmp_path, limit):
    rows = spark.range(200_000).select(
        *[F.lit(x).alias(c) for c, x in {"InvoiceNo": "1", "StockCode": "A", "Description": "MUG", "Quantity": "1"}.items()],
        F.when(F.col("id") % 3 == 0, "01-01-2021 9.05").otherwise("04-01-2021 9.05").alias("InvoiceDate"),
        *[F.lit(x).alias(c) for c, x in {"UnitPrice": "1.5", "CustomerID": "7", "Country": "EIRE"}.items()],
        F.lit(None).cast("string").alias("Channel"), F.concat(F.lit("invoices_"), F.col("id") % 2).alias("source_file"),
        F.col("id").cast("int").alias("line_no"), F.timestamp_seconds(1609632000 + F.col("id") % 2).alias("arrived_at"))
    rows.write.parquet(str(tmp_path / "invoice_files.parquet"))
    rows.limit(1).selectExpr("CustomerID", "'Ann' AS CustomerName", "source_file", "line_no", "arrived_at").write.parquet(
        str(tmp_path / "customer_files.parquet"))
    limit(ONE_SMALL_TABLE)
    found = late_invoice_files(spark, str(tmp_path)).orderBy("source_file").drop("arrived_at").collect()
    assert list(map(tuple, found)) == [("invoices_0", 100_000, 0, None), ("invoices_1", 100_000, 33_333, 2)]
