"""Layout jobs: how a table's rows are spread over files.

* even: round-robin into n files of near-equal row counts;
* hash: all rows of a key in exactly one of n files;
* range: files covering disjoint ranges of a column, so range filters skip files;
* z-order: files ordered by interleaved bits of several columns, so filters on
  any of them skip files (Parquet min/max statistics do the skipping);
* compaction: many small files of each partition rewritten as few files near a
  target size, one partition replaced at a time;
* bucketing: catalog tables hash-bucketed on a key, so joins on it need no shuffle.

All rewrites only move rows; tests compare the rows before and after.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from lakeshore.streaming import fs
from lakeshore.streaming.sink import partition_filter

Z_BITS = 16


def rewrite_even(df: DataFrame, path: str, n: int) -> None:
    """Round-robin rows into n files."""
    df.repartition(n).write.mode("overwrite").parquet(path)


def rewrite_hash(df: DataFrame, path: str, n: int, key: str) -> None:
    """Each key's rows in exactly one of at most n files."""
    df.repartition(n, key).write.mode("overwrite").parquet(path)


def rewrite_range(df: DataFrame, path: str, n: int, key: str) -> None:
    """At most n files holding disjoint ranges of `key`, sorted inside each file.

    Equal values always go to the same file; null values all go to the first.
    """
    df.repartitionByRange(n, F.col(key).asc_nulls_first()).sortWithinPartitions(key) \
        .write.mode("overwrite").parquet(path)


def scaled(df: DataFrame, column: str, bits: int = Z_BITS) -> Column:
    """`column` mapped linearly onto [0, 2^bits) using its min and max.

    Min and max are scalar subqueries, evaluated once per query.
    """
    v = F.col(column)
    if dict(df.dtypes)[column] in ("timestamp", "timestamp_ntz"):
        v = F.unix_micros(v)
    lo = df.select(F.min(v)).scalar()
    hi = df.select(F.max(v)).scalar()
    span = (hi - lo + F.lit(1)).cast("double")
    top = (1 << bits) - 1
    return F.least(F.floor((v - lo).cast("double") / span * (1 << bits)), F.lit(top)).cast("long")


def interleave(values: Sequence[Column], bits: int = Z_BITS) -> Column:
    """Morton code: bit b of value i goes to bit b * len(values) + i."""
    k = len(values)
    z = F.lit(0).cast("long")
    for b in range(bits):
        for i, v in enumerate(values):
            bit = F.shiftright(v, b).bitwiseAND(F.lit(1))
            z = z.bitwiseOR(F.shiftleft(bit, b * k + i))
    return z


def zorder(df: DataFrame, columns: Sequence[str], n: int) -> DataFrame:
    """Rows range-partitioned into n files by their z-order value, sorted inside."""
    z = interleave([F.coalesce(scaled(df, c), F.lit(0).cast("long")) for c in columns])
    return df.withColumn("__z", z).repartitionByRange(n, "__z").sortWithinPartitions("__z").drop("__z")


def rewrite_zorder(df: DataFrame, path: str, columns: Sequence[str], n: int) -> None:
    zorder(df, columns, n).write.mode("overwrite").parquet(path)


def column_ranges(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """One row per data file: its path, and the least and greatest value of each column, as `min_` and `max_` columns."""
    ends = [f(c).alias(f"{f.__name__}_{c}") for c in columns for f in (F.min, F.max)]
    return spark.read.parquet(path).groupBy(F.col("_metadata.file_path").alias("file")).agg(*ends)


def files_read(ranges: DataFrame, column: str, low, high) -> float:
    """Share of files that a filter on `column` from low to high has to read; the others' ranges lie outside."""
    overlaps = (F.col(f"min_{column}") <= F.lit(high)) & (F.col(f"max_{column}") >= F.lit(low))
    return ranges.agg(F.avg(F.coalesce(overlaps, F.lit(False)).cast("int"))).first()[0] or 0.0


def file_sizes(spark: SparkSession, path: str, partition_by: Sequence[str]) -> DataFrame:
    """One row per data file: its partition values, path and size in bytes."""
    df = spark.read.parquet(path)
    return (df.select(*partition_by, F.col("_metadata.file_path").alias("file"),
                      F.col("_metadata.file_size").alias("bytes"))
            .distinct())


def compact(spark: SparkSession, path: str, partition_by: Sequence[str], staging: str,
            target_bytes: int = 128 * 1024 * 1024) -> None:
    """Rewrite each partition's files as the fewest files not above ~1.25x the target.

    A partition needing k files gets its rows hashed into k groups, each
    written by its own task. Partitions are replaced one at a time by dynamic
    partition overwrite, so a reader sees a partition's old files or its new
    ones. A folder written by a streaming file sink is refused: its log lists
    its files and would go stale.
    """
    if fs.exists(spark, path.rstrip("/") + "/_spark_metadata"):
        raise ValueError("refusing to compact a folder owned by a streaming sink")
    df = spark.read.parquet(path)
    # Every file carries a footer, so summed small-file sizes overstate the
    # data. A least-squares line of file bytes against file rows separates
    # the per-row cost (slope) from the per-file overhead (intercept).
    per_file = (df.groupBy(*partition_by, F.col("_metadata.file_path").alias("file"))
                .agg(F.count(F.lit(1)).alias("rows"), F.max("_metadata.file_size").alias("bytes")))
    per_file = per_file.cache()
    fit = per_file.agg(F.covar_pop("rows", "bytes").alias("cov"), F.var_pop("rows").alias("var"),
                       F.sum("bytes").alias("b"), F.sum("rows").alias("r")).first()
    if fit["var"] and fit["cov"] and fit["cov"] > 0:
        per_row = fit["cov"] / fit["var"]
    else:
        per_row = fit["b"] / max(fit["r"], 1)
    small = F.col("bytes") < F.lit(target_bytes / 2)
    sizes = (per_file.groupBy(*partition_by)
             .agg((F.sum("rows") * F.lit(per_row)).alias("bytes"),
                  F.count(F.lit(1)).alias("files"), F.count(F.when(small, True)).alias("small_files")))
    plan = sizes.withColumn("__k", F.greatest(F.lit(1), F.ceil(F.col("bytes") / F.lit(target_bytes) / 1.25)
                                              .cast("int")))
    needs = plan.where((F.col("files") > F.col("__k")) | (F.col("small_files") > 1))
    parts = [r.asDict() for r in needs.select(*partition_by, "__k").collect()]
    if not parts:
        per_file.unpersist()
        return
    pschema = [df.schema[c] for c in partition_by]
    groups = [tuple(p[c] for c in partition_by) + (b,) for p in parts for b in range(p["__k"])]
    ids = spark.createDataFrame([g + (i,) for i, g in enumerate(groups)],
                                StructType(pschema + [StructField("__b", IntegerType()),
                                                      StructField("__g", IntegerType())]))
    k_of = spark.createDataFrame([tuple(p[c] for c in partition_by) + (p["__k"],) for p in parts],
                                 StructType(pschema + [StructField("__k", IntegerType())]))
    rows = df.where(partition_filter([{c: p[c] for c in partition_by} for p in parts]))
    with_k = rows.join(k_of, _null_safe(rows, k_of, partition_by)) \
        .select(rows["*"], k_of["__k"])
    with_b = with_k.withColumn("__b", F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]),
                                             F.col("__k")).cast("int"))
    chosen = with_b.join(ids, _null_safe(with_b, ids, list(partition_by) + ["__b"])) \
        .select(with_b["*"], ids["__g"])
    out = chosen.repartitionByRange(len(groups), "__g").drop("__k", "__b", "__g")
    out.select(*df.columns).write.mode("overwrite").partitionBy(*partition_by).parquet(staging)
    (spark.read.parquet(staging).select(*df.columns).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path))
    fs.delete_made(spark, staging)
    per_file.unpersist()


def _null_safe(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond


def bucketed_table(df: DataFrame, name: str, path: str, key: str, n: int) -> None:
    """Save `df` as a catalog table hash-bucketed on `key` into n buckets (<= n files)."""
    (df.repartition(n, key).write.mode("overwrite").bucketBy(n, key).sortBy(key)
     .option("path", path).format("parquet").saveAsTable(name))
