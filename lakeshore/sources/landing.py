"""Landed CSV files: reading, schema inference, type hints and conformance.

Files are read as text (every column a string, mapped by header name), then
typed by the rules of `lakeshore.functions.text_types`. A file's header
decides which columns it has, so files with a column added later, or with
columns in another order, are read correctly side by side.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lakeshore.functions.text_types import fits, type_from_flags
from lakeshore.streaming import fs

# Options of the landed CSV dialect: header line, double-quote quoting with
# doubled quotes inside fields, UTF-8.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8", "mode": "PERMISSIVE"}


def header_columns(line: str) -> list[str]:
    """Column names of a CSV header line."""
    return next(csv.reader(io.StringIO(line)))


def string_schema(columns: Sequence[str]) -> StructType:
    return StructType([StructField(c, StringType()) for c in columns])


def _plain_path() -> Column:
    """The file's path. The metadata hold it in URL form, where a plus sign stands for itself and so is kept from being decoded."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


# Up to so many files, opening each for its first line takes less time than a job.
FEW_FILES = 64


def headers(spark: SparkSession, paths: Sequence[str]) -> list[tuple[str, tuple[str, ...]]]:
    """(path, column names) of each CSV file that has a line, in the order of `paths`."""
    if len(paths) <= FEW_FILES:
        first = {path: fs.first_line(spark, path) for path in paths}
    else:
        first = _first_lines(spark, paths)
    return [(path, tuple(header_columns(first[path].lstrip("\ufeff")))) for path in paths if first.get(path)]


def _first_lines(spark: SparkSession, paths: Sequence[str]) -> dict[str, str]:
    """First line of each file, read by tasks from the first block of the file."""
    lines = spark.read.text(list(paths)).select(
        _plain_path().alias("path"), "value", F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line")).where("block = 0")
    return {r["path"]: r["header"] for r in lines.groupBy("path").agg(F.min_by("value", "line").alias("header")).collect()}


def read_csv_text(spark: SparkSession, paths: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Rows of CSV files sharing one header, every field as text.

    Adds `_file_path` and `_file_modification_time` from the file metadata.
    """
    df = spark.read.options(**CSV_OPTIONS).schema(string_schema(columns)).csv(list(paths))
    return df.selectExpr(*[f"nullif(`{c}`, '') AS `{c}`" for c in columns],
                         "url_decode(replace(_metadata.file_path, '+', '%2B')) AS _file_path",
                         "_metadata.file_modification_time AS _file_modification_time")


def infer_types(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Narrowest of INT, BIGINT, DOUBLE, STRING holding every non-null value.

    One aggregate pass over the data, combined map-side; a column with only
    nulls is STRING.
    """
    aggs = []
    for c in columns:
        col = F.col(f"`{c}`")
        aggs += [F.bool_and(fits(col, "INT")).alias(f"{c}\x00INT"),
                 F.bool_and(fits(col, "BIGINT")).alias(f"{c}\x00BIGINT"),
                 F.bool_and(fits(col, "DOUBLE")).alias(f"{c}\x00DOUBLE"),
                 F.count(col).alias(f"{c}\x00N")]
    row = df.agg(*aggs).first()
    out = {}
    for c in columns:
        n = row[f"{c}\x00N"]
        if not n:
            out[c] = "STRING"
        elif row[f"{c}\x00INT"]:
            out[c] = "INT"
        elif row[f"{c}\x00BIGINT"]:
            out[c] = "BIGINT"
        elif row[f"{c}\x00DOUBLE"]:
            out[c] = "DOUBLE"
        else:
            out[c] = "STRING"
    return out


def inferred_type_column(c: Column) -> Column:
    """The inferred type of one text column as an aggregate expression."""
    return type_from_flags(F.bool_and(fits(c, "INT")), F.bool_and(fits(c, "BIGINT")),
                           F.bool_and(fits(c, "DOUBLE")), F.count(c))


def parse_hints(text: str) -> list[tuple[str, str]]:
    """'name type, name type' -> [(name, TYPE)]."""
    out = []
    for part in text.split(","):
        part = part.strip()
        if not part:
            continue
        name, typ = part.split(None, 1)
        out.append((name.strip(), typ.strip().upper()))
    return out


def apply_hints(types: dict[str, str], hints: str) -> dict[str, str]:
    """Replace inferred types by hinted ones; names match case-insensitively.

    Hints naming no existing column are ignored; column order is kept.
    """
    by_lower = {name.lower(): t for name, t in parse_hints(hints)}
    return {c: by_lower.get(c.lower(), t) for c, t in types.items()}


TYPE_WIDENS_TO = {("INT", "BIGINT"), ("INT", "DOUBLE")}
