"""Idempotent table writes for micro-batches.

`foreachBatch` runs at least once per batch: after a failure Spark replays
the batch that was not committed to the checkpoint. Writers here make a
replay change nothing:

* Append-only tables write each batch into its own folder `batch=<id>`. A
  folder that holds a `_SUCCESS` marker is complete, and a replay skips it
  instead of rewriting it (rewriting would give a downstream file stream new
  file names, so it would read the rows twice).
* Keyed tables (SCD targets) are rebuilt per affected partition from the
  table's rows plus the batch, staged, then published by dynamic partition
  overwrite; the merge is idempotent, so a replay republishes the same rows.

Readers drop the `batch` folder column.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeshore.streaming import fs

# File streams skip files much older than the newest one unless told otherwise.
ANY_FILE_AGE = "36500d"
BATCH_COLUMN = "batch"


def batch_folder(table: str, batch_id: int) -> str:
    return f"{table}/{BATCH_COLUMN}={batch_id}"


def batch_written(spark: SparkSession, table: str, batch_id: int) -> bool:
    return fs.exists(spark, f"{batch_folder(table, batch_id)}/_SUCCESS")


def append_batch(df: DataFrame, table: str, batch_id: int, partition_by: Sequence[str] = ()) -> bool:
    """Append one micro-batch; return False when the batch was already written."""
    target = batch_folder(table, batch_id)
    if batch_written(df.sparkSession, table, batch_id):
        return False
    (rebalanced(df, partition_by).write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(*partition_by).parquet(target))
    return True


def rebalanced(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """`df` grouped by its partition values before a partitioned write.

    The rebalance hint keeps each partition value's rows together (one file
    per folder instead of one per task and folder) while adaptive execution
    still splits a partition value that holds too many rows.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def file_source(spark: SparkSession, table: str) -> tuple[str, str | None]:
    """Folder and file name pattern by which a stream finds the files of a table.

    File streams read folders only; a table that is one file is found in its
    folder by its name.
    """
    if fs.is_folder(spark, table):
        return table, None
    folder, name = table.rsplit("/", 1)
    return folder, fs.literal_pattern(name)


def has_rows(spark: SparkSession, table: str) -> bool:
    return any(d.startswith(f"{BATCH_COLUMN}=") for d in fs.list_dirs(spark, table))


def read_appended(spark: SparkSession, table: str, schema: StructType | str) -> DataFrame:
    """All rows of an append-only table (empty with `schema` when it has none)."""
    if not has_rows(spark, table):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table).drop(BATCH_COLUMN)


def stream_appended(spark: SparkSession, table: str, schema: StructType | str,
                    max_files: int | None = None) -> DataFrame:
    """Rows appended to a table since the reading stream's last checkpoint."""
    reader = spark.readStream.schema(schema).option("maxFileAge", ANY_FILE_AGE)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(table).drop(BATCH_COLUMN)


def read_keyed(spark: SparkSession, table: str, schema: StructType | str) -> DataFrame:
    """A keyed (partition-overwritten) table; empty when it does not exist yet."""
    if not fs.exists(spark, table):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table)


def publish_partitions(new_rows: DataFrame, table: str, staging: str, partition_by: Sequence[str],
                       touched: list[dict], schema: StructType) -> None:
    """Replace the `touched` partitions of `table` by `new_rows`.

    `new_rows` is staged first (the table cannot be overwritten by a query
    that reads it), then written with dynamic partition overwrite. Touched
    partitions that end up with no rows are removed, which a dynamic
    overwrite alone does not do.
    """
    spark = new_rows.sparkSession
    (rebalanced(new_rows, partition_by).write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(*partition_by).parquet(staging))
    staged = spark.read.schema(schema).parquet(staging)
    (rebalanced(staged.select(*[f.name for f in schema.fields]), partition_by).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(table))
    present = {tuple(r) for r in staged.select(*partition_by).distinct().collect()}
    for part in touched:
        values = tuple(part[c] for c in partition_by)
        if values not in present:
            fs.delete_made(spark, table + "/" + "/".join(
                f"{c}={_partition_text(part[c])}" for c in partition_by))
    fs.delete_made(spark, staging)


# Characters Spark escapes as %XX in partition folder names.
PATH_ESCAPED = set('"#%\'*/:=?\\\x7f{[]^')


def _partition_text(v) -> str:
    if v is None:
        return "__HIVE_DEFAULT_PARTITION__"
    return "".join(f"%{ord(ch):02X}" if ch in PATH_ESCAPED or ord(ch) < 0x20 else ch for ch in str(v))


def touched_partitions(rows: DataFrame, partition_by: Sequence[str]) -> list[dict]:
    """Distinct partition values of `rows` (a small list: one per partition)."""
    return [r.asDict() for r in rows.select(*partition_by).distinct().collect()]


def partition_filter(partitions: list[dict]):
    """A predicate matching rows of any listed partition (null-safe)."""
    cond = F.lit(False)
    for part in partitions:
        one = F.lit(True)
        for c, v in part.items():
            one = one & F.col(c).eqNullSafe(F.lit(v))
        cond = cond | one
    return cond


def rebuild_keys(events: DataFrame, events_schema: str, table: str, schema: str, batch_id: int, key: Sequence[str],
                 build: Callable[[DataFrame], DataFrame], buckets: int) -> DataFrame:
    """Keep a micro-batch's events, then rebuild the rows of their keys from all events of these keys.

    Events (in `<table>_events`) and rows lie in buckets of the key's first
    column, `_bucket` in both schemas; only those that the batch touches are
    read and written. `build` turns events into rows, key by key. Returns the keys.
    """
    spark, log = events.sparkSession, f"{table}_events"
    bucket = F.pmod(F.hash(key[0]), F.lit(buckets)).cast("int")
    append_batch(events.withColumn("_bucket", bucket), log, batch_id, ["_bucket"])
    keys = spark.read.schema(events_schema).parquet(batch_folder(log, batch_id)).select(*key, "_bucket").distinct()
    touched = touched_partitions(keys, ["_bucket"])
    keys = keys.drop("_bucket").hint("merge")     # as many as the batch has rows
    if not touched:
        return keys
    in_buckets = F.col("_bucket").isin([t["_bucket"] for t in touched])
    history = read_appended(spark, log, events_schema).where(in_buckets).drop("_bucket")
    rebuilt = build(history.join(keys, list(key), "left_semi")).withColumn("_bucket", bucket)
    kept = read_keyed(spark, table, schema).where(in_buckets).join(keys, list(key), "left_anti")
    struct = StructType.fromDDL(schema)
    publish_partitions(kept.unionByName(rebuilt.select(*struct.fieldNames())), table, f"{table}_staging_{batch_id}",
                       ["_bucket"], touched, struct)
    return keys


def materialize(df: DataFrame, table: str, checkpoint: str | None = None,
                partition_by: Sequence[str] = ()) -> None:
    """Store what a job returns as a table: incrementally for a stream, in full for a batch.

    A streaming DataFrame is appended by the file sink (exactly once, resumed
    from `checkpoint`) with an available-now trigger; a batch DataFrame
    replaces the table, staged first so the job may read the table it replaces.
    """
    spark = df.sparkSession
    if df.isStreaming:
        if checkpoint is None:
            raise ValueError("a streaming table needs a checkpoint location")
        q = (df.writeStream.format("parquet").partitionBy(*partition_by)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(table))
        q.awaitTermination()
        return
    staging = table.rstrip("/") + "_staging"
    static = {"partitionOverwriteMode": "static"}
    df.write.mode("overwrite").options(**static).partitionBy(*partition_by).parquet(staging)
    spark.read.parquet(staging).write.mode("overwrite").options(**static) \
        .partitionBy(*partition_by).parquet(table)
    fs.delete_made(spark, staging)
