"""Analytical queries over the wearable-health silver tables.

Per-device sequences (gaps, rolling averages) are bucketed by hour and
per-partition prefix scans by blocks of offsets, so the hot device that sends
a tenth of all readings is spread over many tasks. Aggregates are partial;
distinct counts and quantiles use mergeable sketches where an estimate is the
goal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.operators.joins import salted_join
from lakeshore.operators.windows import neighbours, running_max_before, trailing_window_agg
from lakeshore.plans import health
from lakeshore.sources.tables import read_table


def _layers(spark, data_dir):
    return health.batch_layers(spark, data_dir)


def device_daily_stats(readings: DataFrame) -> DataFrame:
    return (readings.withColumn("date", F.to_date("timestamp"))
            .groupBy("device_id", "date")
            .agg(F.count(F.lit(1)).alias("record_count"), F.min("heart_rate").alias("min_bpm"),
                 F.avg("heart_rate").alias("avg_bpm"), F.max("heart_rate").alias("max_bpm")))


def device_daily_bpm_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, min, mean and max heart rate per device and UTC day."""
    return device_daily_stats(_layers(spark, data_dir)["readings"])


def bpm_stats_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily device statistics as one row per metric (nulls kept)."""
    stats = device_daily_stats(_layers(spark, data_dir)["readings"])
    return stats.unpivot(["device_id", "date"], ["min_bpm", "avg_bpm", "max_bpm"], "metric", "value")


def rolling_bpm_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing five-minute count and mean heart rate on every reading."""
    r = _layers(spark, data_dir)["readings"]
    out = trailing_window_agg(r, ["device_id"], "timestamp", width_seconds=300,
                              bucket_seconds=3600, value="heart_rate")
    return out.select("device_id", "timestamp", "heart_rate", "rolling_count", "rolling_avg")


def device_offline_gaps(spark: SparkSession, data_dir: str, minutes: int = 30) -> DataFrame:
    """Consecutive readings of a device more than `minutes` apart."""
    r = _layers(spark, data_dir)["readings"].select("device_id", "timestamp")
    n = neighbours(r, ["device_id"], ["timestamp"], bucket=F.date_trunc("hour", "timestamp"))
    gap = health.minutes_between(F.col("timestamp"), F.col("next.timestamp"))
    return (n.where(F.col("next").isNotNull())
            .select("device_id", F.col("timestamp").alias("gap_start"),
                    F.col("next.timestamp").alias("gap_end"), gap.alias("gap_minutes"))
            .where(F.col("gap_minutes") > minutes))


def device_reading_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean reading counts of every registered device, zero for silent ones."""
    L = _layers(spark, data_dir)
    devices = L["owners"].select("device_id").distinct()
    counts = L["readings"].groupBy("device_id").agg(F.count(F.lit(1)).alias("readings"))
    return (devices.join(counts, "device_id", "left")
            .select("device_id", F.coalesce("readings", F.lit(0)).cast("bigint").alias("readings")))


def late_arrival_report(spark: SparkSession, data_dir: str, block: int = 1 << 16) -> DataFrame:
    """Per UTC date: records, records over an hour late, and the largest lag.

    A record's lag is the greatest record time seen earlier in its topic
    partition minus its own time (floored at 0): a prefix maximum by offset,
    computed in blocks of offsets.
    """
    rec = read_table(spark, data_dir, "bpm_topic").select("partition", "offset", "timestamp")
    pm = running_max_before(rec, ["partition"], "offset", "timestamp", block)
    lag = F.greatest(F.coalesce((F.unix_micros("max_before") - F.unix_micros("timestamp")) / 1e6, F.lit(0.0)),
                     F.lit(0.0))
    return (pm.withColumn("lag", lag).withColumn("date", F.to_date("timestamp"))
            .groupBy("date")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count(F.when(F.col("lag") > 3600, True)).alias("late_records"),
                 F.max("lag").alias("max_lag_seconds")))


def attributed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    L = _layers(spark, data_dir)
    return health.attribute_readings(L["readings"], L["owners"])


def reading_owner_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean reading with the user owning its device at that moment."""
    return attributed_readings(spark, data_dir)


def user_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings, workout minutes and gym minutes per user and UTC day."""
    L = _layers(spark, data_dir)
    att = health.attribute_readings(L["readings"], L["owners"])
    readings = (att.groupBy("user_id", F.to_date("timestamp").alias("date"))
                .agg(F.count(F.lit(1)).alias("readings")))
    sessions = health.workout_sessions(L["workout_records"])
    workout = (sessions.groupBy("user_id", F.to_date("start_time").alias("date"))
               .agg(F.sum(health.minutes_between(F.col("start_time"), F.col("stop_time"))).alias("workout_minutes")))
    owned = health.owned_visits(L["visits"], L["owners"]).where(F.col("user_id").isNotNull())
    gym = (owned.groupBy("user_id", F.to_date("login_time").alias("date"))
           .agg(F.sum(health.minutes_between(F.col("login_time"), F.col("logout_time"))).alias("gym_minutes")))
    allj = readings.join(workout, ["user_id", "date"], "full").join(gym, ["user_id", "date"], "full")
    out = allj.select("user_id", "date",
                      F.coalesce("readings", F.lit(0)).cast("bigint").alias("readings"),
                      F.coalesce("workout_minutes", F.lit(0.0)).alias("workout_minutes"),
                      F.coalesce("gym_minutes", F.lit(0.0)).alias("gym_minutes"))
    return out.where((F.col("readings") > 0) | (F.col("workout_minutes") != 0) | (F.col("gym_minutes") != 0))


def gym_hourly_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct devices present per gym and UTC hour, from closed visits."""
    v = _layers(spark, data_dir)["visits"].where(F.col("logout_time").isNotNull())
    last_hour = F.date_trunc("hour", F.col("logout_time") - F.expr("INTERVAL 1 MICROSECOND"))
    hours = F.sequence(F.date_trunc("hour", "login_time"), last_hour, F.expr("INTERVAL 1 HOUR"))
    present = v.select("gym", "mac_address", F.explode(hours).alias("hour_start")).distinct()
    return present.groupBy("gym", "hour_start").agg(F.count(F.lit(1)).alias("devices"))


def skew_report(spark: SparkSession, data_dir: str, factor: float = 5.0) -> DataFrame:
    """Devices with more than `factor` times the median device's readings."""
    r = _layers(spark, data_dir)["readings"]
    per_device = r.groupBy("device_id").agg(F.count(F.lit(1)).alias("rows"))
    median = per_device.select(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY rows)")).scalar()
    total = per_device.select(F.sum("rows")).scalar()
    return (per_device.where(F.col("rows") > F.lit(factor) * median)
            .select("device_id", "rows", (F.col("rows") / total).alias("share"),
                    (F.col("rows") / median).alias("ratio_to_median")))


def approx_daily_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct devices per UTC day (HyperLogLog++, about 1% error)."""
    r = _layers(spark, data_dir)["readings"]
    return (r.groupBy(F.to_date("timestamp").alias("date"))
            .agg(F.approx_count_distinct("device_id", rsd=0.01).alias("active_devices")))


def approx_bpm_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile heart rate per user and day."""
    att = attributed_readings(spark, data_dir)
    q = F.percentile_approx("heart_rate", [0.5, 0.9], 10000)
    return (att.groupBy("user_id", F.to_date("timestamp").alias("date"))
            .agg(F.count(F.lit(1)).alias("readings"), q.alias("__q"))
            .select("user_id", "date", "readings", F.col("__q")[0].alias("p50_bpm"),
                    F.col("__q")[1].alias("p90_bpm")))


def skewed_reading_device_join(spark: SparkSession, data_dir: str, salts: int = 16) -> DataFrame:
    """Every reading of a registered device tagged with the device's current MAC.

    The hot device's readings are salted over `salts` tasks; its single
    current-MAC row is copied once per salt.
    """
    L = _layers(spark, data_dir)
    current = L["owners"].where(F.col("valid_to").isNull()).select("device_id", "mac_address")
    j = salted_join(L["readings"], current, ["device_id"], "inner", salts=salts,
                    spread=F.xxhash64("device_id", "timestamp"))
    return j.select("device_id", "timestamp", "heart_rate", "mac_address")


def device_reassignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ownership intervals of devices that passed between users, with their readings.

    One row per interval of a device registered to more than one user: its
    owner, the previous owner (null for the first interval) and the clean
    readings taken in it. Only readings of reassigned devices enter the
    interval join, and counts are aggregated before they meet the intervals.
    """
    L = _layers(spark, data_dir)
    owners = L["owners"]
    w = Window.partitionBy("device_id").orderBy("valid_from")
    users = Window.partitionBy("device_id")
    intervals = (owners.withColumn("previous_user_id", F.lag("user_id").over(w))
                 .withColumn("__owners", F.size(F.collect_set("user_id").over(users)))
                 .where(F.col("__owners") > 1).drop("__owners"))
    moved = intervals.select("device_id").distinct()
    readings = L["readings"].join(moved, "device_id", "left_semi")
    iv = intervals.select(F.col("device_id").alias("__d"), F.col("valid_from").alias("__vf"),
                          F.col("valid_to").alias("__vt"))
    cond = ((F.col("device_id") == F.col("__d")) & (F.col("timestamp") >= F.col("__vf"))
            & (F.col("__vt").isNull() | (F.col("timestamp") < F.col("__vt"))))
    counts = (readings.join(iv, cond)
              .groupBy(F.col("__d").alias("device_id"), F.col("__vf").alias("valid_from"))
              .agg(F.count(F.lit(1)).alias("readings")))
    return (intervals.join(counts, ["device_id", "valid_from"], "left")
            .select("device_id", "valid_from", "valid_to", "user_id", "previous_user_id",
                    F.coalesce("readings", F.lit(0)).cast("bigint").alias("readings")))
