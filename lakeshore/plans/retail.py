"""Retail sales pipeline: landed CSV rows -> bronze -> silver -> SCD tables -> gold.

Layers:

* bronze: every landed row, typed by the declared column types; text that
  does not fit is nulled and kept in `_rescued_data` with its file;
  `load_time` stamps the load, `_source_file` and `_arrived_at` name the file.
* silver: renamed columns, rows failing the quality rule dropped
  (`valid_customer`, `valid_invoice_and_qty`), invoice dates parsed day-first.
* customers: type 2 history of customer names, sequenced by file landing order.
* invoices: type 1 fact holding the latest version of each invoice line key.
* gold: daily sales per country and date.

The functions here are DataFrame -> DataFrame transforms shared by the batch
jobs and by the streaming pipeline in `lakeshore.streaming.retail_stream`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.text_types import (cents, day_first_date, line_amount_exact,
                                            type_landed)
from lakeshore.operators.cdc import desc_nulls_lowest, latest, scd2_versions
from lakeshore.session import configure
from lakeshore.sources.tables import read_table

# Declared column types of the landed files, in file column order.
CUSTOMER_SCHEMA = {"CustomerID": "INT", "CustomerName": "STRING"}
INVOICE_SCHEMA = {
    "InvoiceNo": "INT", "StockCode": "STRING", "Description": "STRING", "Quantity": "INT",
    "InvoiceDate": "STRING", "UnitPrice": "DOUBLE", "CustomerID": "INT", "Country": "STRING",
    "Channel": "STRING",
}

# Ingest type hints, as the ingest job is configured.
CUSTOMER_HINTS = "CustomerID int"
INVOICE_HINTS = "InvoiceNo int, Quantity int, UnitPrice double, CustomerID int"

# Line key of the invoice fact and the order that picks a key's winner:
# the latest file first, then the greatest payload (nulls lowest).
INVOICE_KEY = ["invoice_no", "stock_code", "invoice_date"]
FILE_SEQUENCE = ["_arrived_at", "_source_file"]
INVOICE_TIEBREAK = ["quantity", "unit_price", "description", "customer_id", "country"]

FACT_COLUMNS = ["invoice_no", "stock_code", "description", "quantity", "invoice_date",
                "unit_price", "customer_id", "country", "invoice_year", "invoice_month",
                "load_time", "_source_file"]


# ---------------------------------------------------------------- bronze

def bronze_from_landed(landed: DataFrame, schema: dict[str, str],
                       load_time: Column | None = None) -> DataFrame:
    """Type landed rows (text fields plus `source_file`, `arrived_at`)."""
    load_time = load_time if load_time is not None else F.current_timestamp()
    typed = type_landed(landed, schema, F.col("source_file"))
    return typed.select(*schema.keys(), "_rescued_data", load_time.alias("load_time"),
                        F.col("source_file").alias("_source_file"),
                        F.col("arrived_at").alias("_arrived_at"))


def customer_bronze(landed: DataFrame, load_time: Column | None = None) -> DataFrame:
    return bronze_from_landed(landed, CUSTOMER_SCHEMA, load_time)


def invoice_bronze(landed: DataFrame, load_time: Column | None = None) -> DataFrame:
    return bronze_from_landed(landed, INVOICE_SCHEMA, load_time)


# ---------------------------------------------------------------- silver

# Quality rules of the silver steps. A rule that evaluates to null fails.
VALID_CUSTOMER = "CustomerID IS NOT NULL"
VALID_INVOICE_AND_QTY = "InvoiceNo IS NOT NULL AND Quantity > 0"


def rule(condition: str) -> Column:
    return F.coalesce(F.expr(condition), F.lit(False))


def customer_silver(bronze: DataFrame) -> DataFrame:
    """Rename customer columns; drop rows failing `valid_customer`."""
    return (bronze.where(rule(VALID_CUSTOMER))
            .select(F.col("CustomerID").alias("customer_id"),
                    F.col("CustomerName").alias("customer_name"),
                    "load_time", "_source_file", "_arrived_at"))


def invoice_silver(bronze: DataFrame, valid: str = VALID_INVOICE_AND_QTY) -> DataFrame:
    """Rename invoice columns, parse the date; drop rows failing the rule `valid`."""
    d = day_first_date(F.col("InvoiceDate"))
    return (bronze.where(rule(valid))
            .select(F.col("InvoiceNo").alias("invoice_no"), F.col("StockCode").alias("stock_code"),
                    F.col("Description").alias("description"), F.col("Quantity").alias("quantity"),
                    d.alias("invoice_date"), F.col("UnitPrice").alias("unit_price"),
                    F.col("CustomerID").alias("customer_id"), F.col("Country").alias("country"),
                    F.year(d).alias("invoice_year"), F.month(d).alias("invoice_month"),
                    "load_time", "_source_file", "_arrived_at"))


# ---------------------------------------------------------------- CDC targets

def invoice_fact(silver: DataFrame) -> DataFrame:
    """Type 1 invoice fact: the winning row of each line key."""
    order = desc_nulls_lowest(FILE_SEQUENCE + INVOICE_TIEBREAK)
    return latest(silver, INVOICE_KEY, order).select(*FACT_COLUMNS)


def customer_changes(silver: DataFrame) -> DataFrame:
    """One change per (customer, file): the greatest name of that file (null lowest)."""
    return (silver.groupBy("customer_id", *FILE_SEQUENCE)
            .agg(F.max("customer_name").alias("customer_name"),
                 F.min("load_time").alias("load_time")))


def customer_dimension(silver: DataFrame) -> DataFrame:
    """Type 2 customer dimension: a new version whenever the name changes."""
    versions = scd2_versions(customer_changes(silver), "customer_id", FILE_SEQUENCE,
                             ["customer_name"], carry=["_source_file"], opened_at="load_time")
    return versions.select("customer_id", "customer_name",
                           F.col("_source_file").alias("source_file"), "valid_from", "valid_to")


def current_customers(dimension: DataFrame) -> DataFrame:
    return dimension.where(F.col("valid_to").isNull()).select("customer_id", "customer_name")


# ---------------------------------------------------------------- gold

def sales_total(quantity: str = "quantity", unit_price: str = "unit_price") -> Column:
    """Exact sum of quantity * price, rounded half-up to cents, as DOUBLE."""
    return cents(F.sum(line_amount_exact(F.col(quantity), F.col(unit_price)))).cast("double")


def daily_sales(fact: DataFrame, country: str = "United Kingdom", year: int = 2022) -> DataFrame:
    """Daily sales of one country and year (exact country match)."""
    return (fact.where((F.col("invoice_year") == year) & (F.col("country") == country))
            .groupBy("country", "invoice_year", "invoice_month", "invoice_date")
            .agg(sales_total().alias("total_sales")))


def daily_sales_all(fact: DataFrame) -> DataFrame:
    """Daily sales and line counts of every country and year."""
    return (fact.where(F.col("invoice_date").isNotNull())
            .groupBy("country", "invoice_year", "invoice_month", "invoice_date")
            .agg(sales_total().alias("total_sales"), F.count(F.lit(1)).alias("line_count")))


# ---------------------------------------------------------------- batch jobs

def landed(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_table(spark, data_dir, table)


def batch_layers(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """All retail layers computed in one batch over every landed file."""
    configure(spark)
    cb = customer_bronze(landed(spark, data_dir, "customer_files"))
    ib = invoice_bronze(landed(spark, data_dir, "invoice_files"))
    cs = customer_silver(cb)
    is_ = invoice_silver(ib)
    fact = invoice_fact(is_)
    dim = customer_dimension(cs)
    return {"customer_bronze": cb, "invoice_bronze": ib, "customer_silver": cs,
            "invoice_silver": is_, "invoices": fact, "customers": dim}


def fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch_layers(spark, data_dir)["invoices"]


def dimension_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch_layers(spark, data_dir)["customers"]


def retail_daily_sales(spark: SparkSession, data_dir: str, country: str = "United Kingdom",
                       year: int = 2022) -> DataFrame:
    """Gold daily sales for one country and year from the invoice fact.

    A line key's year comes from its date, which is part of the key, so the
    fact is computed from that year's silver rows only. The country is
    filtered after each key's winner is chosen, since a later file may move
    a line to another country.
    """
    silver = batch_layers(spark, data_dir)["invoice_silver"].where(F.col("invoice_year") == year)
    return daily_sales(invoice_fact(silver), country, year)


def retail_invoice_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch_layers(spark, data_dir)["invoice_silver"]


def retail_customer_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch_layers(spark, data_dir)["customer_silver"]


def retail_invoice_scd1(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact_table(spark, data_dir)


def retail_customer_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimension_table(spark, data_dir)
