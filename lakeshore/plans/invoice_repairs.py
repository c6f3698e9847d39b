"""Repair misspelt prices and dates of landed invoice lines, and bring the invoice fact up to date.

The landed lines stay as they are. Only line keys that a repaired line had, or
gets, can change; they alone are computed again, and go into the fact's history
as one more version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators.history import HistoryTable, null_safe_on
from lakeshore.plans import retail
from lakeshore.plans.history_jobs import HISTORY_PAYLOAD, build_history

COMMA_PRICE = r"^([+-]?[0-9]+),([0-9]{1,2})\z"
YEAR_FIRST_DATE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2})\z"


def misspelt(landed: DataFrame) -> DataFrame:
    """Landed invoice lines with a decimal comma in the price or a year-first date."""
    return landed.where(F.col("UnitPrice").rlike(COMMA_PRICE) | F.col("InvoiceDate").rlike(YEAR_FIRST_DATE))


def respelt(landed: DataFrame) -> DataFrame:
    """Landed invoice lines with those prices and dates as the files should have them; impossible dates stay invalid."""
    return landed.withColumns({"UnitPrice": F.regexp_replace("UnitPrice", COMMA_PRICE, "$1.$2"),
                               "InvoiceDate": F.regexp_replace("InvoiceDate", YEAR_FIRST_DATE, "$3-$2-$1 $4.$5")})


def _lines(landed: DataFrame) -> DataFrame:
    return retail.invoice_silver(retail.invoice_bronze(landed))


def repair_fact(fact: HistoryTable, landed: DataFrame) -> int:
    """Append a version to the fact that holds the repaired lines, and return its number.

    Repairing again appends a version that changes nothing.
    """
    key, last = retail.INVOICE_KEY, fact.latest_version()
    bad = misspelt(landed)
    touched = _lines(bad).select(*key).unionByName(_lines(respelt(bad)).select(*key)).distinct()
    lines, old = _lines(respelt(landed)), fact.as_of_version(last)
    new = retail.invoice_fact(lines.join(touched, null_safe_on(lines, touched, key), "left_semi")).select(*key, *HISTORY_PAYLOAD)
    gone = old.join(touched, null_safe_on(old, touched, key), "left_semi").drop("_version")
    gone = gone.join(new, null_safe_on(gone, new, key), "left_anti")
    rows = new.withColumn("_op", F.lit("upsert")).unionByName(gone.withColumn("_op", F.lit("delete")))
    version, now = F.lit(last + 1).cast("bigint").alias("_version"), F.current_timestamp()
    fact.append_versions(rows.select("*", now.alias("_committed_at"), version),
                         fact.spark.range(1).select(version, now.alias("committed_at"), F.lit("REPAIR VALUES").alias("source_file")))
    return last + 1


def invoice_value_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of the invoice fact that the repair inserts, updates or deletes, with its values before and after."""
    fact = build_history(spark, data_dir)
    version = repair_fact(fact, retail.landed(spark, data_dir, "invoice_files"))
    return fact.changes(version - 1).drop("_version", "committed_at")
