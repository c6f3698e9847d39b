"""Daily sales kept current from changed invoice lines, and the published figures that later files changed.

Each version of the invoice fact changes some lines. Their amounts before and
after say by how much the daily sales of their countries and dates move, so
neither the fact nor untouched days are read again. The daily sales are a
history table of their own, whose versions are those of the fact.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.functions.text_types import cents, line_amount_exact
from lakeshore.operators.cdc import null_safe_differs
from lakeshore.operators.history import ExpiredVersionError, HistoryTable, null_safe_on
from lakeshore.plans.history_jobs import build_history
from lakeshore.streaming import fs

DAY = ["country", "invoice_date"]
SUMS = ["amount", "priced_lines", "line_count"]


def daily_sales_table(spark: SparkSession, path: str) -> HistoryTable:
    """Daily sales per country and date: exact amount, lines with a price, lines, and the published total."""
    return HistoryTable(spark, path, DAY, [*SUMS, "total_sales"])


def day_changes(changes: DataFrame) -> DataFrame:
    """By how much each version moves the sums of a country and date, from changed invoice lines.

    A changed line leaves its old country and enters its new one. Undated lines
    count nowhere, and a null country is a country of its own.
    """
    def side(prefix: str, sign: int):
        amount = line_amount_exact(F.col(f"{prefix}quantity"), F.col(f"{prefix}unit_price"))
        return F.struct(F.lit(sign).alias("lines"), F.col(f"{prefix}country").alias("country"), (-amount if sign < 0 else amount).alias("amount"))

    after, before = F.when(F.col("change_type") != "delete", side("", 1)), F.when(F.col("change_type") != "insert", side("old_", -1))
    sides = changes.where("invoice_date is not null").select("_version", "committed_at", "invoice_date", F.explode(F.array(after, before)).alias("s"))
    return sides.where("s is not null").groupBy("_version", "committed_at", F.col("s.country").alias("country"), "invoice_date").agg(
        F.coalesce(F.sum("s.amount"), F.lit(0)).cast("decimal(38,8)").alias("amount"),
        F.sum(F.when(F.col("s.amount").isNotNull(), F.col("s.lines")).otherwise(0)).alias("priced_lines"), F.sum("s.lines").alias("line_count"))


def refresh_daily_sales(fact: HistoryTable, sales: HistoryTable) -> None:
    """Apply the versions of the fact that the daily sales lack; those they have change nothing."""
    done = sales.latest_version() if fs.exists(sales.spark, sales.log_path) else 0
    if fact.latest_version() <= done:
        return
    if 0 < done < fact.first_readable():
        raise ExpiredVersionError(f"the changes since version {done} are no longer kept")
    moves = day_changes(fact.changes(done))
    if done:
        known, touched = sales.as_of_version(done), moves.select(*DAY).distinct()
        known = known.join(touched, null_safe_on(known, touched, DAY), "left_semi")
        moves = moves.unionByName(known.select("_version", F.lit(None).cast("timestamp").alias("committed_at"), *DAY, *SUMS))
    so_far = Window.partitionBy(*DAY).orderBy("_version").rowsBetween(Window.unboundedPreceding, 0)
    sums = moves.select("_version", F.col("committed_at").alias("_committed_at"), *DAY, *(
        F.sum(c).over(so_far).cast(moves.schema[c].dataType).alias(c) for c in SUMS)).where(F.col("_version") > done)
    total = F.when(F.col("priced_lines") > 0, cents(F.col("amount")).cast("double"))
    sales.append_versions(sums.withColumn("total_sales", total).withColumn("_op", F.when(F.col("line_count") > 0, "upsert").otherwise("delete")),
                          fact.log().where(F.col("_version") > done))


def restatements(sales: HistoryTable) -> DataFrame:
    """Every published total or line count that a later version changed, from the table that keeps them."""
    feed = sales.publish_changes(os.path.join(sales.path, "changes")).withColumn("line_count", F.coalesce("line_count", F.lit(0)))
    figures = ["total_sales", "line_count"]
    differs = null_safe_differs([F.col(c) for c in figures], [F.col(f"old_{c}") for c in figures])
    return feed.where((F.col("change_type") != "insert") & differs).select(
        "_version", "committed_at", *DAY, *(x for c in figures for x in (f"old_{c}", c)))


def daily_sales_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Figures of the daily sales that a later invoice file changed, with their values before and after."""
    fact = build_history(spark, data_dir)
    sales = daily_sales_table(spark, os.path.join(fact.path, "daily_sales"))
    refresh_daily_sales(fact, sales)
    return restatements(sales)
