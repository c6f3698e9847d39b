"""Analytical queries over the retail invoice fact and customer dimension.

Joins, aggregates, windows, arrays and reshaping, each written so that a hot
customer cannot pin the job to one task: aggregates are partial (combined on
the map side), per-customer sequences are bucketed by month, and joins with
the customer dimension aggregate the fact to one row per customer first
wherever the output allows it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.functions.text_types import cents, day_first_date, line_amount_exact
from lakeshore.operators.keyed_table import KeyedTable
from lakeshore.operators.windows import neighbours
from lakeshore.plans import retail
from lakeshore.plans.retail import INVOICE_KEY, current_customers, sales_total
from lakeshore.session import new_run_folder

# Countries compared side by side in the monthly pivot, with their columns.
PIVOT_COUNTRIES = {"United Kingdom": "uk", "Germany": "germany", "France": "france", "EIRE": "eire"}


def _layers(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return retail.batch_layers(spark, data_dir)


# ---------------------------------------------------------------- arrays

def customer_country_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct countries per customer (collect_set is combined map-side)."""
    fact = _layers(spark, data_dir)["invoices"]
    return (fact.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.array_sort(F.collect_set("country")).alias("countries"))
            .withColumn("n_countries", F.size("countries").cast("int")))


def purchases(fact: DataFrame) -> DataFrame:
    """Distinct (customer, invoice, date) of fact rows with both known."""
    return (fact.where(F.col("customer_id").isNotNull() & F.col("invoice_date").isNotNull())
            .select("customer_id", "invoice_no", "invoice_date").distinct())


def customer_baskets(fact: DataFrame) -> DataFrame:
    """Per purchase, its basket: the distinct stock codes sorted by code point."""
    return (fact.where(F.col("customer_id").isNotNull() & F.col("invoice_date").isNotNull())
            .groupBy("customer_id", "invoice_no", "invoice_date")
            .agg(F.array_sort(F.collect_set("stock_code")).alias("basket")))


def customer_basket_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested baskets per customer in purchase order, and their flattened form."""
    fact = _layers(spark, data_dir)["invoices"]
    b = customer_baskets(fact)
    ordered = F.array_sort(F.collect_list(F.struct("invoice_date", "invoice_no", "basket")))
    return (b.groupBy("customer_id").agg(ordered.alias("__p"))
            .select("customer_id",
                    F.transform("__p", lambda x: x["basket"]).alias("baskets"))
            .withColumn("all_codes", F.flatten("baskets")))


def basket_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each invoice's basket array expanded to one row per code with its position."""
    fact = _layers(spark, data_dir)["invoices"]
    baskets = (fact.where(F.col("invoice_no").isNotNull())
               .groupBy("invoice_no").agg(F.array_sort(F.collect_set("stock_code")).alias("basket")))
    return (baskets.select("invoice_no", F.posexplode("basket").alias("pos", "stock_code"))
            .withColumn("pos", (F.col("pos") + 1).cast("int")))


# ---------------------------------------------------------------- reshaping

def monthly_sales_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales with one column per listed country."""
    fact = _layers(spark, data_dir)["invoices"]
    listed = list(PIVOT_COUNTRIES)
    pivoted = (fact.where(F.col("invoice_date").isNotNull() & F.col("country").isin(listed))
               .groupBy("invoice_year", "invoice_month")
               .pivot("country", listed)
               .agg(sales_total()))
    return pivoted.select("invoice_year", "invoice_month",
                          *[F.col(f"`{c}`").alias(alias) for c, alias in PIVOT_COUNTRIES.items()])


def country_month_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales of every country in every month of the data's range, zero-filled.

    The month range comes from scalar subqueries, so each distinct country is
    expanded by its own `sequence` of months without a join of the two sets.
    """
    fact = (_layers(spark, data_dir)["invoices"]
            .where(F.col("invoice_date").isNotNull() & F.col("country").isNotNull()))
    first = fact.select(F.trunc(F.min("invoice_date"), "month")).scalar()
    last = fact.select(F.trunc(F.max("invoice_date"), "month")).scalar()
    grid = (fact.select("country").distinct()
            .select("country", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("m"))
            .select("country", F.year("m").alias("invoice_year"), F.month("m").alias("invoice_month")))
    sales = (fact.groupBy("country", "invoice_year", "invoice_month")
             .agg(F.sum(line_amount_exact(F.col("quantity"), F.col("unit_price"))).alias("__s")))
    return (grid.join(sales, ["country", "invoice_year", "invoice_month"], "left")
            .select("country", "invoice_year", "invoice_month",
                    F.coalesce(cents(F.col("__s")), F.lit(0).cast("decimal(18,2)"))
                    .cast("double").alias("total_sales")))


# ---------------------------------------------------------------- windows

def stock_sales_rank(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Top stock codes by quantity per country with row number, rank and dense rank."""
    fact = _layers(spark, data_dir)["invoices"]
    totals = (fact.where(F.col("country").isNotNull())
              .groupBy("country", "stock_code")
              .agg(F.sum("quantity").cast("bigint").alias("total_quantity")))
    by_total = Window.partitionBy("country").orderBy(F.col("total_quantity").desc())
    # ties by stock code ascending; a null code counts as the lowest value
    by_row = Window.partitionBy("country").orderBy(F.col("total_quantity").desc(),
                                                   F.col("stock_code").asc_nulls_first())
    ranked = (totals.withColumn("row_num", F.row_number().over(by_row))
              .withColumn("rnk", F.rank().over(by_total))
              .withColumn("dense_rnk", F.dense_rank().over(by_total)))
    return ranked.where(F.col("row_num") <= top)


def purchase_neighbours(fact: DataFrame) -> DataFrame:
    """Purchases with the previous and next purchase of the same customer."""
    return neighbours(purchases(fact), ["customer_id"], ["invoice_date", "invoice_no"],
                      bucket=F.trunc("invoice_date", "month"))


def customer_purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous and next purchase dates and days since the previous one."""
    n = purchase_neighbours(_layers(spark, data_dir)["invoices"])
    return n.select("customer_id", "invoice_no", "invoice_date",
                    F.col("prev.invoice_date").alias("prev_invoice_date"),
                    F.col("next.invoice_date").alias("next_invoice_date"),
                    F.datediff("invoice_date", F.col("prev.invoice_date")).alias("days_since_prev"))


def customer_first_last_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """First, second and last invoice numbers of each customer on all its purchases.

    Aggregates instead of a per-customer window: min/max of (date, invoice)
    give first and last; the min over purchases after the first gives the
    second. Each is a partial aggregate, so a hot customer stays parallel.
    """
    p = purchases(_layers(spark, data_dir)["invoices"])
    rec = F.struct("invoice_date", "invoice_no")
    ends = p.groupBy("customer_id").agg(F.min(rec).alias("__first"), F.max(rec).alias("__last"))
    second = (p.join(ends, "customer_id")
              .where(rec > F.col("__first"))
              .groupBy("customer_id").agg(F.min(rec).alias("__second")))
    summary = ends.join(second, "customer_id", "left")
    return (p.join(summary, "customer_id")
            .select("customer_id", "invoice_no", "invoice_date",
                    F.col("__first.invoice_no").alias("first_invoice_no"),
                    F.col("__second.invoice_no").alias("second_invoice_no"),
                    F.col("__last.invoice_no").alias("last_invoice_no")))


def sales_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-to-date running sales per country by day (exact decimal sums)."""
    daily = daily_sales_all_countries(spark, data_dir).where(F.col("country").isNotNull())
    w = (Window.partitionBy("country", "invoice_year").orderBy("invoice_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    amount = F.coalesce(F.col("total_sales").cast("decimal(18,2)"), F.lit(0).cast("decimal(18,2)"))
    return daily.select("country", "invoice_date", "total_sales",
                        F.sum(amount).over(w).cast("double").alias("ytd_sales"))


# ---------------------------------------------------------------- gold variants

def daily_sales_all_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the one-country gold table by daily sales and line counts of every country.

    The gold table first holds the narrower one-country result; one
    overwrite then replaces both its rows and its schema. The fact is computed once.
    """
    run = new_run_folder(spark, "daily_sales")
    wide, gold = os.path.join(run, "all_countries"), os.path.join(run, "daily_sales")
    retail.daily_sales_all(_layers(spark, data_dir)["invoices"]).write.parquet(wide)
    rows = spark.read.parquet(wide)
    rows.where("country = 'United Kingdom' AND invoice_year = 2022").drop("line_count").write.parquet(gold)
    rows.write.mode("overwrite").parquet(gold)
    return spark.read.parquet(gold)


LINE_COLUMNS = "invoice_no int, stock_code string, invoice_date date, quantity int, unit_price double"
LINE_AMOUNT = "CAST(round(CAST(quantity AS DECIMAL(12,0)) * CAST(unit_price AS DECIMAL(22,8)), 2) AS DECIMAL(18,2))"


def line_amount_table(spark: SparkSession, path: str) -> KeyedTable:
    """A new table of invoice lines that derives their exact amount on every write."""
    return KeyedTable.create(spark, path, LINE_COLUMNS, INVOICE_KEY, {"line_amount": LINE_AMOUNT})


def invoice_line_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact's lines, kept in a table with their exact amount."""
    fact = _layers(spark, data_dir)["invoices"]
    table = line_amount_table(spark, new_run_folder(spark, "line_amounts"))
    table.merge(fact.select("invoice_no", "stock_code", "invoice_date", "quantity", "unit_price"))
    return table.rows()


# ---------------------------------------------------------------- joins

def fact_lines_per_customer(fact: DataFrame) -> DataFrame:
    """Fact rows and exact sales per known customer (one row per customer)."""
    return (fact.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum(line_amount_exact(F.col("quantity"), F.col("unit_price"))).alias("__sales"),
                 F.min("invoice_date").alias("first_invoice_date")))


def invoice_star_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fact row with its customer's current name (left join on the dimension)."""
    layers = _layers(spark, data_dir)
    current = current_customers(layers["customers"])
    return (layers["invoices"].join(current, "customer_id", "left")
            .select("invoice_no", "stock_code", "invoice_date", "customer_id", "country", "customer_name"))


def identified_customer_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per customer present in the current dimension.

    The fact is reduced to one row per customer before the join, so a hot
    customer costs one row in the join instead of its share of all lines.
    """
    layers = _layers(spark, data_dir)
    per_customer = fact_lines_per_customer(layers["invoices"])
    current = current_customers(layers["customers"])
    return (per_customer.join(current, "customer_id", "inner")
            .select("customer_id", "customer_name", "lines",
                    cents(F.col("__sales")).cast("double").alias("total_sales")))


def customer_invoice_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers on either side of dimension and fact, with each side's presence."""
    layers = _layers(spark, data_dir)
    current = current_customers(layers["customers"]).select("customer_id", F.lit(True).alias("__dim"))
    lines = fact_lines_per_customer(layers["invoices"]).select("customer_id", "lines")
    both = current.join(lines, "customer_id", "full")
    return both.select("customer_id",
                       F.coalesce("__dim", F.lit(False)).alias("in_dimension"),
                       F.col("lines").isNotNull().alias("in_fact"),
                       F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"))


def orphan_invoice_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer IDs on invoices with no version at all in the dimension."""
    layers = _layers(spark, data_dir)
    known = layers["customers"].select("customer_id").distinct()
    return (fact_lines_per_customer(layers["invoices"])
            .join(known, "customer_id", "left_anti")
            .select("customer_id", "lines", "first_invoice_date"))


def late_invoice_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed invoice file: lines dated before the previous file landed.

    Such lines arrive a file later than their date suggests; counting them
    per file sizes how far back corrections reach. Files are ordered by
    (landing time, path); the first file has no late lines. The file list is
    one row per file, so its window sees metadata-sized input and it is the side
    to broadcast; the lines meet it as one count per file and date.
    """
    bronze = _layers(spark, data_dir)["invoice_bronze"]
    files = bronze.select("_arrived_at", "_source_file").distinct()
    order = Window.orderBy("_arrived_at", "_source_file")
    files = files.withColumn("__prev", F.to_date(F.lag("_arrived_at").over(order)))
    dated = (bronze.groupBy("_source_file", day_first_date(F.col("InvoiceDate")).alias("__d"))
             .agg(F.count(F.lit(1)).alias("__n")))
    late = F.col("__d") < F.col("__prev")
    return (dated.join(F.broadcast(files), "_source_file")
            .groupBy(F.col("_source_file").alias("source_file"), F.col("_arrived_at").alias("arrived_at"))
            .agg(F.sum("__n").alias("lines"),
                 F.sum(F.when(late, F.col("__n")).otherwise(0)).alias("late_lines"),
                 F.max(F.when(late, F.datediff("__prev", "__d"))).alias("max_days_late")))
