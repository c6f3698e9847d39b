"""Wearable-health pipeline: topic records -> silver facts -> gold summaries.

Silver:

* readings: valid heart-rate readings, one per (device, time), first offset wins.
* registrations: device ownership intervals, closed by the next registration.
* profiles: type 2 profile history from a change feed with deletes.
* gym visits: one row per visit with its latest state.
* workout sessions: start and stop events paired per session.

Gold: heart-rate statistics per workout session and day with the profile
valid at the session's start, and gym time against exercise time.

Interval matches (reading in ownership interval, reading in session, visit
overlapping session) are equi-joins on the entity plus a day bucket, followed
by the range condition. Buckets keep candidate pairs to the entities' own
intervals on that day, never all intervals of an entity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.operators.cdc import latest, scd2_with_deletes
from lakeshore.session import configure
from lakeshore.sources import topics
from lakeshore.sources.tables import read_table

MICROS_PER_MINUTE = 60_000_000


def minutes_between(start: Column, end: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_MINUTE


def days_covered(start: Column, end: Column) -> Column:
    """UTC dates touched by the half-open interval [start, end)."""
    last = F.to_date(end - F.expr("INTERVAL 1 MICROSECOND"))
    return F.sequence(F.to_date(start), F.greatest(F.to_date(start), last))


# ---------------------------------------------------------------- silver

def reading_validity(bpm_records: DataFrame) -> DataFrame:
    """Every bpm record with `json_ok`, `valid` and the typed reading fields."""
    d = topics.decode_all(bpm_records, topics.BPM_PAYLOAD)
    ts = topics.iso_utc(F.col("timestamp"))
    valid = (F.col("json_ok") & F.col("device_id").isNotNull() & ts.isNotNull()
             & F.coalesce(F.col("heart_rate") > 0, F.lit(False)))
    return d.select("topic", "partition", "offset", "key", "payload", "json_ok", "device_id",
                    ts.alias("timestamp"), "heart_rate", valid.alias("valid"))


def readings_valid(bpm_records: DataFrame) -> DataFrame:
    """Decoded readings that pass validation (device, time, positive rate)."""
    return reading_validity(bpm_records).where("valid").select("device_id", "timestamp", "heart_rate", "offset")


def clean_readings(bpm_records: DataFrame) -> DataFrame:
    """One reading per (device, time): the heart rate of the smallest offset."""
    return (readings_valid(bpm_records)
            .groupBy("device_id", "timestamp")
            .agg(F.min_by("heart_rate", "offset").alias("heart_rate")))


def ownership(registrations: DataFrame) -> DataFrame:
    """Device ownership intervals [valid_from, valid_to) from registrations."""
    d = registrations.distinct()
    mac = F.lower(F.trim(F.col("mac_address")))
    one = (d.groupBy("device_id", "registration_timestamp")
           .agg(F.max(F.struct("user_id", mac.alias("mac_address"))).alias("r")))
    w = Window.partitionBy("device_id").orderBy("registration_timestamp")
    return one.select("device_id", F.col("registration_timestamp").alias("valid_from"),
                      "r.user_id", "r.mac_address",
                      F.lead("registration_timestamp").over(w).alias("valid_to"))


PROFILE_FIELDS = ["name", "age", "sex", "city", "state"]


def profile_changes(profile_records: DataFrame) -> DataFrame:
    """Decoded profile changes with a user and a known type (new, update, delete)."""
    return (topics.decode(profile_records, topics.PROFILE_PAYLOAD)
            .where(F.col("user_id").isNotNull() & F.col("user_type").isin("new", "update", "delete"))
            .select("user_id", *PROFILE_FIELDS, "user_type", "record_time", "offset"))


def profile_history(changes: DataFrame) -> DataFrame:
    """Type 2 profile history from profile changes.

    In record order, a payload that repeats the open version changes nothing; a
    return to earlier values is a change like any other.
    """
    return scd2_with_deletes(changes, "user_id", ["record_time", "offset"], PROFILE_FIELDS, F.col("user_type") == "delete",
                             "record_time")


def profile_versions(profile_records: DataFrame) -> DataFrame:
    return profile_history(profile_changes(profile_records))


def gym_visits_records(gym_records: DataFrame) -> DataFrame:
    """Decoded gym records with a usable visit key (MAC lower-cased and trimmed)."""
    d = topics.decode(gym_records, topics.GYM_PAYLOAD)
    return (d.select(F.lower(F.trim("mac_address")).alias("mac_address"), "gym",
                     topics.iso_utc(F.col("login_time")).alias("login_time"),
                     topics.iso_utc(F.col("logout_time")).alias("logout_time"),
                     "record_time", "offset")
            .where(F.col("mac_address").isNotNull() & F.col("gym").isNotNull()
                   & F.col("login_time").isNotNull()))


def visit_states(visit_records: DataFrame) -> DataFrame:
    """One row per visit (mac, gym, login) with the latest record's logout."""
    last = latest(visit_records, ["mac_address", "gym", "login_time"],
                  [F.col("record_time").desc(), F.col("offset").desc()])
    return (last.where(F.col("logout_time").isNull() | (F.col("logout_time") > F.col("login_time")))
            .select("mac_address", "gym", "login_time", "logout_time"))


def gym_visits(gym_records: DataFrame) -> DataFrame:
    return visit_states(gym_visits_records(gym_records))


def workout_events(workout_records: DataFrame) -> DataFrame:
    d = topics.decode(workout_records, topics.WORKOUT_PAYLOAD)
    return (d.select("user_id", "workout_id", "session_id",
                     topics.iso_utc(F.col("timestamp")).alias("ts"), "action")
            .where(F.col("user_id").isNotNull() & F.col("workout_id").isNotNull()
                   & F.col("session_id").isNotNull() & F.col("ts").isNotNull()
                   & F.col("action").isin("start", "stop")))


def event_edges(events: DataFrame) -> DataFrame:
    """Earliest start and latest stop per (user, workout, session)."""
    return (events.groupBy("user_id", "workout_id", "session_id")
            .agg(F.min(F.when(F.col("action") == "start", F.col("ts"))).alias("start_time"),
                 F.max(F.when(F.col("action") == "stop", F.col("ts"))).alias("stop_time")))


def session_edges(workout_records: DataFrame) -> DataFrame:
    return event_edges(workout_events(workout_records))


def workout_sessions(workout_records: DataFrame) -> DataFrame:
    """Sessions [start_time, stop_time) having both events, stop after start."""
    return (session_edges(workout_records)
            .where(F.col("start_time").isNotNull() & F.col("stop_time").isNotNull()
                   & (F.col("stop_time") > F.col("start_time"))))


def open_sessions(workout_records: DataFrame) -> DataFrame:
    """Sessions with a start but no stop later than the earliest start."""
    e = session_edges(workout_records)
    return (e.where(F.col("start_time").isNotNull()
                    & (F.col("stop_time").isNull() | (F.col("stop_time") <= F.col("start_time"))))
            .select("user_id", "workout_id", "session_id", "start_time"))


# ---------------------------------------------------------------- interval matches

def attribute_readings(readings: DataFrame, owners: DataFrame) -> DataFrame:
    """Readings with the user owning the device at the reading's time.

    Equi-join on the device plus the interval condition; a device has few
    ownership intervals, and adaptive execution splits a hot device's share
    of readings across tasks.
    """
    o = owners.select("device_id", "valid_from", "valid_to", "user_id")
    cond = ((readings["device_id"] == o["device_id"]) & (readings["timestamp"] >= o["valid_from"])
            & (o["valid_to"].isNull() | (readings["timestamp"] < o["valid_to"])))
    return readings.join(o, cond, "inner").select(readings["device_id"], "timestamp", "heart_rate", "user_id")


def sessions_by_day(sessions: DataFrame) -> DataFrame:
    """Each session once per UTC date it touches (the join bucket)."""
    return sessions.withColumn("day", F.explode(days_covered(F.col("start_time"), F.col("stop_time"))))


def readings_in_sessions(attributed: DataFrame, sessions: DataFrame) -> DataFrame:
    """Attributed readings matched to the owner's sessions holding their time."""
    r = attributed.withColumn("date", F.to_date("timestamp"))
    s = sessions_by_day(sessions).select("user_id", "workout_id", "session_id", "start_time",
                                         "stop_time", F.col("day").alias("date"))
    return (r.join(s, ["user_id", "date"], "inner")
            .where((F.col("timestamp") >= F.col("start_time")) & (F.col("timestamp") < F.col("stop_time"))))


def profile_at(rows: DataFrame, versions: DataFrame, at: str) -> DataFrame:
    """Left-join the profile version valid at column `at` of each row."""
    v = versions.select(F.col("user_id").alias("__u"), F.col("valid_from").alias("__vf"),
                        F.col("valid_to").alias("__vt"), *PROFILE_FIELDS)
    cond = ((rows["user_id"] == v["__u"]) & (v["__vf"] <= rows[at])
            & (v["__vt"].isNull() | (rows[at] < v["__vt"])))
    return rows.join(v, cond, "left").drop("__u", "__vf", "__vt")


def workout_bpm_summary(readings: DataFrame, owners: DataFrame, sessions: DataFrame,
                        versions: DataFrame) -> DataFrame:
    """Heart-rate statistics per user, date and session, with the profile at start."""
    matched = readings_in_sessions(attribute_readings(readings, owners), sessions)
    stats = (matched.groupBy("user_id", "date", "workout_id", "session_id", "start_time")
             .agg(F.count(F.lit(1)).alias("record_count"), F.min("heart_rate").alias("min_bpm"),
                  F.avg("heart_rate").alias("avg_bpm"), F.max("heart_rate").alias("max_bpm")))
    with_profile = profile_at(stats, versions, "start_time")
    return with_profile.select("user_id", "date", "workout_id", "session_id", "age", "sex", "city",
                               "state", "record_count", "min_bpm", "avg_bpm", "max_bpm")


def owned_visits(visits: DataFrame, owners: DataFrame) -> DataFrame:
    """Closed visits with the user owning the device of that MAC at login (or null)."""
    closed = visits.where(F.col("logout_time").isNotNull())
    o = owners.where(F.col("mac_address").isNotNull()).select(
        F.col("mac_address").alias("__mac"), F.col("valid_from").alias("__vf"),
        F.col("valid_to").alias("__vt"), "user_id")
    cond = ((closed["mac_address"] == o["__mac"]) & (o["__vf"] <= closed["login_time"])
            & (o["__vt"].isNull() | (closed["login_time"] < o["__vt"])))
    return closed.join(o, cond, "left").drop("__mac", "__vf", "__vt")


def visit_session_overlaps(owned: DataFrame, sessions: DataFrame) -> DataFrame:
    """Minutes each visit overlaps each session of its owner (positive only)."""
    v = (owned.where(F.col("user_id").isNotNull())
         .withColumn("day", F.explode(days_covered(F.col("login_time"), F.col("logout_time")))))
    s = sessions_by_day(sessions).select("user_id", "workout_id", "session_id", "start_time",
                                         "stop_time", "day")
    pairs = (v.join(s, ["user_id", "day"], "inner")
             .where((F.col("start_time") < F.col("logout_time")) & (F.col("stop_time") > F.col("login_time")))
             .select("gym", "mac_address", "login_time", "logout_time", "user_id", "workout_id",
                     "session_id", "start_time", "stop_time")
             .distinct())
    return pairs.withColumn("overlap_minutes",
                            minutes_between(F.greatest("start_time", "login_time"),
                                            F.least("stop_time", "logout_time")))


def gym_summary(visits: DataFrame, owners: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per gym, MAC and login date: minutes in the gym and per-workout exercise minutes."""
    owned = owned_visits(visits, owners).withColumn("date", F.to_date("login_time"))
    in_gym = (owned.groupBy("gym", "mac_address", "date")
              .agg(F.sum(minutes_between(F.col("login_time"), F.col("logout_time"))).alias("minutes_in_gym")))
    exercise = (visit_session_overlaps(owned, sessions).withColumn("date", F.to_date("login_time"))
                .groupBy("gym", "mac_address", "date", F.col("workout_id").alias("workout"))
                .agg(F.sum("overlap_minutes").alias("minutes_exercising")))
    return (in_gym.join(exercise, ["gym", "mac_address", "date"], "left")
            .select("gym", "mac_address", "date", "workout", "minutes_in_gym",
                    F.coalesce("minutes_exercising", F.lit(0.0)).alias("minutes_exercising")))


# ---------------------------------------------------------------- batch jobs

def batch_layers(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Every silver table of the wearable pipeline in one batch."""
    configure(spark)
    bpm = read_table(spark, data_dir, "bpm_topic")
    return {
        "bpm_records": bpm,
        "readings": clean_readings(bpm),
        "owners": ownership(read_table(spark, data_dir, "device_registrations")),
        "profiles": profile_versions(read_table(spark, data_dir, "profile_topic")),
        "visits": gym_visits(read_table(spark, data_dir, "gym_topic")),
        "workout_records": read_table(spark, data_dir, "workout_topic"),
    }


def health_bpm_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch_layers(spark, data_dir)["readings"]


def health_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch_layers(spark, data_dir)["owners"].select(
        "device_id", "valid_from", "user_id", "mac_address", "valid_to")


def health_profiles_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch_layers(spark, data_dir)["profiles"]


def health_gym_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch_layers(spark, data_dir)["visits"]


def health_workout_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return workout_sessions(batch_layers(spark, data_dir)["workout_records"])


def open_workout_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_sessions(batch_layers(spark, data_dir)["workout_records"])


def health_workout_bpm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    L = batch_layers(spark, data_dir)
    return workout_bpm_summary(L["readings"], L["owners"], workout_sessions(L["workout_records"]),
                               L["profiles"])


def health_gym_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    L = batch_layers(spark, data_dir)
    return gym_summary(L["visits"], L["owners"], workout_sessions(L["workout_records"]))
