"""Batch views of the ingest rules over the landed-file tables.

The landed tables hold the text of every landed CSV field with its file and
line. These jobs infer column types from all values, apply type hints, list
every value the ingest sets aside, and compare each file's schema with the
declared raw-table schema. All of them are single aggregate or projection
passes over the rows; nothing is collected but the per-column results.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions.text_types import blank_to_null, fits, type_landed
from lakeshore.plans import retail
from lakeshore.session import configure, new_run_folder
from lakeshore.sources.landing import apply_hints, inferred_type_column
from lakeshore.sources.tables import read_table
from lakeshore.streaming import fs

LANDED_META = ("source_file", "line_no", "arrived_at")
DATASETS = {"customers": ("customer_files", retail.CUSTOMER_HINTS),
            "invoices": ("invoice_files", retail.INVOICE_HINTS)}

# Declared column types of the raw invoice table.
INVOICE_TARGET = {"InvoiceNo": "INT", "StockCode": "STRING", "Description": "STRING", "Quantity": "INT",
                  "InvoiceDate": "STRING", "UnitPrice": "DOUBLE", "CustomerID": "INT", "Country": "STRING"}


def data_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in LANDED_META]


def inferred_types(landed: DataFrame) -> dict[str, str]:
    """Inferred type of every data column over all landed values (one pass)."""
    cols = data_columns(landed)
    row = landed.agg(*[inferred_type_column(blank_to_null(F.col(c))).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


def schema_rows(spark: SparkSession, dataset: str, types: dict[str, str]) -> DataFrame:
    rows = [(dataset, i + 1, c, t) for i, (c, t) in enumerate(types.items())]
    return spark.createDataFrame(rows, "dataset string, ordinal int, column_name string, data_type string")


def schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inferred column types of the customer and invoice files; stored for later runs."""
    configure(spark)
    store = new_run_folder(spark, "schemas")
    out = None
    for dataset, (table, _) in DATASETS.items():
        types = inferred_types(read_table(spark, data_dir, table))
        fs.write_text(spark, os.path.join(store, f"{dataset}.json"), json.dumps(list(types.items())))
        df = schema_rows(spark, dataset, types)
        out = df if out is None else out.unionByName(df)
    return out


def hinted_types(spark: SparkSession, data_dir: str, dataset: str, hints: str | None = None) -> dict[str, str]:
    table, default_hints = DATASETS[dataset]
    return apply_hints(inferred_types(read_table(spark, data_dir, table)),
                       default_hints if hints is None else hints)


def schema_hints_override(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inferred types with the ingest's type hints applied."""
    configure(spark)
    out = None
    for dataset in DATASETS:
        df = schema_rows(spark, dataset, hinted_types(spark, data_dir, dataset))
        out = df if out is None else out.unionByName(df)
    return out


def misfits(landed: DataFrame, dataset: str, types: dict[str, str]) -> DataFrame:
    """One row per non-empty field whose text does not fit its column's type."""
    checked = [c for c, t in types.items() if t != "STRING"]
    entries = [F.when(blank_to_null(F.col(c)).isNotNull() & ~fits(blank_to_null(F.col(c)), types[c]),
                      F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")))
               for c in checked]
    found = F.filter(F.array(*entries), lambda x: x.isNotNull()) if entries else F.array()
    return (landed.select(F.lit(dataset).alias("dataset"), "source_file", "line_no",
                          F.explode(found).alias("m"))
            .select("dataset", "source_file", "line_no", "m.column_name", "m.raw_value"))


def rescue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed value that does not fit its hinted type, with file and line."""
    configure(spark)
    out = None
    for dataset, (table, _) in DATASETS.items():
        df = misfits(read_table(spark, data_dir, table), dataset, hinted_types(spark, data_dir, dataset))
        out = df if out is None else out.unionByName(df)
    return out


def file_types(landed: DataFrame) -> DataFrame:
    """Per file and column: whether the file has the column and its inferred type.

    A column appears in a file when any of the file's rows has a value for it
    or it is one of the columns every file carries; its type is inferred from
    that file alone, and is null when the file holds only nulls there (which
    fits any type).
    """
    cols = data_columns(landed)
    aggs = []
    for c in cols:
        v = blank_to_null(F.col(c))
        aggs += [inferred_type_column(v).alias(f"{c}__t"), F.count(v).alias(f"{c}__n")]
    return landed.groupBy("source_file").agg(*aggs)


def schema_issues(landed: DataFrame, target: dict[str, str], optional: tuple[str, ...] = ("Channel",)) -> DataFrame:
    """Every (file, column) mismatch between landed files and the target schema.

    `optional` columns are present in a file only when some row has a value.
    """
    per_file = file_types(landed)
    cols = data_columns(landed)
    entries = []
    for c in dict.fromkeys(cols + list(target)):
        in_file = c in cols
        present = (F.col(f"{c}__n") > 0) if (in_file and c in optional) else F.lit(in_file)
        ftype = F.when(present & (F.col(f"{c}__n") > 0), F.col(f"{c}__t")) if in_file else F.lit(None).cast("string")
        ttype = F.lit(target.get(c)).cast("string")
        issue = (F.when(present & F.lit(c not in target), "extra")
                 .when(~present & F.lit(c in target), "missing")
                 .when(present & ftype.isNotNull() & (ftype != ttype) & ~_widens(ftype, ttype), "type"))
        shown_ftype = F.when(present, F.coalesce(ftype, F.lit("STRING")))
        entries.append(F.struct(F.lit(c).alias("column_name"), issue.alias("issue"),
                                shown_ftype.alias("file_type"), ttype.alias("target_type")))
    return (per_file.select("source_file", F.explode(F.array(*entries)).alias("e"))
            .where(F.col("e.issue").isNotNull())
            .select("source_file", "e.column_name", "e.issue", "e.file_type", "e.target_type"))


def _widens(file_type: Column, target_type: Column) -> Column:
    """INT values fit BIGINT and DOUBLE targets."""
    return (file_type == "INT") & target_type.isin("BIGINT", "DOUBLE")


def load_conforming(landed: DataFrame, target: dict[str, str], table: str, issues: str) -> None:
    """Append the rows of files that match the target schema to `table`, typed; the other files are refused.

    What is wrong with these goes to the table `issues`, which is written first.
    """
    spark = landed.sparkSession
    schema_issues(landed, target).write.mode("append").parquet(issues)
    refused = spark.read.parquet(issues).select("source_file").distinct()
    accepted = type_landed(landed.join(refused, "source_file", "left_anti"), target, F.col("source_file"))
    accepted.select(*target, F.col("source_file").alias("_source_file")).write.mode("append").parquet(table)


def schema_conformance_check(spark: SparkSession, data_dir: str, target: dict[str, str] | None = None) -> DataFrame:
    """Load the landed invoice files into a raw table; return why files were refused."""
    configure(spark)
    run = new_run_folder(spark, "conformance")
    landed = read_table(spark, data_dir, "invoice_files")
    load_conforming(landed, target or INVOICE_TARGET, f"{run}/invoice_raw", f"{run}/issues")
    return spark.read.parquet(f"{run}/issues")
