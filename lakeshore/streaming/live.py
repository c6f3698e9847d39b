"""Live aggregate tables maintained by stateful streams.

* Per device and day: reading counts and maximum heart rate, in update mode.
  Each trigger emits only the groups that changed, and they are upserted into
  the target (only the touched date partitions are rewritten). The day is an
  event-time window without a watermark: readings count however late they
  arrive, at the price of one state row per device and day.
* Per country: line counts and quantities, in complete mode. The whole result
  (one row per country) is small and replaces the target each trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeshore.streaming import fs, sink

DEVICE_DAY_SCHEMA = "device_id bigint, readings bigint, max_heart_rate double, date date"
COUNTRY_SCHEMA = "country string, lines bigint, total_quantity bigint"


def device_daily_counts(readings: DataFrame) -> DataFrame:
    """Streaming aggregate of readings per device and UTC day."""
    return (readings
            .groupBy("device_id", F.window("timestamp", "1 day").alias("day"))
            .agg(F.count(F.lit(1)).alias("readings"), F.max("heart_rate").alias("max_heart_rate"))
            .select("device_id", "readings", "max_heart_rate", F.to_date("day.start").alias("date")))


def run_device_daily_counts(spark: SparkSession, readings_stream: DataFrame, target: str,
                            checkpoint: str) -> None:
    """Upsert changed (device, day) groups into `target` on every trigger."""
    schema = StructType.fromDDL(DEVICE_DAY_SCHEMA)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        touched = sink.touched_partitions(batch, ["date"])
        if not touched:
            return
        current = sink.read_keyed(spark, target, DEVICE_DAY_SCHEMA)
        kept = current.where(sink.partition_filter(touched)).join(batch, ["device_id", "date"], "left_anti")
        sink.publish_partitions(kept.unionByName(batch.select(*schema.fieldNames())), target,
                                f"{target}_staging/{batch_id}", ["date"], touched, schema)

    q = (device_daily_counts(readings_stream).writeStream.outputMode("update")
         .queryName("live_device_daily_counts").foreachBatch(upsert)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def country_line_counts(silver: DataFrame) -> DataFrame:
    return (silver.groupBy("country")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("bigint").alias("total_quantity")))


def run_country_line_counts(spark: SparkSession, silver_stream: DataFrame, target: str,
                            checkpoint: str) -> None:
    """Rewrite the whole country summary on every trigger (complete mode)."""

    def replace(batch: DataFrame, batch_id: int) -> None:
        staging = f"{target}_staging/{batch_id}"
        batch.write.mode("overwrite").parquet(staging)
        spark.read.schema(COUNTRY_SCHEMA).parquet(staging).write.mode("overwrite").parquet(target)
        fs.delete_made(spark, staging)

    q = (country_line_counts(silver_stream).writeStream.outputMode("complete")
         .queryName("live_country_line_counts").foreachBatch(replace)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
