"""Operators on small hand-built rows, checked against brute-force Python versions."""

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from lakeshore.functions.text_types import day_first_date, fits, typed
from lakeshore.operators.cdc import latest, scd2_with_deletes
from lakeshore.operators.joins import salted_join
from lakeshore.operators.windows import neighbours, running_max_before, trailing_window_agg
from lakeshore.plans import health

T0 = dt.datetime(2026, 3, 1)


def readings_rows(seed: int, n: int = 400):
    """Random readings; device 1 is hot (about half the rows)."""
    rnd = random.Random(seed)
    rows, seen = [], set()
    while len(rows) < n:
        dev = 1 if rnd.random() < 0.5 else rnd.randint(2, 6)
        ts = T0 + dt.timedelta(seconds=rnd.randint(0, 3 * 3600))
        if (dev, ts) in seen:
            continue
        seen.add((dev, ts))
        rows.append((dev, ts, float(rnd.randint(40, 200))))
    return rows


def test_neighbours_equal_plain_lag_and_lead(spark):
    rows = readings_rows(1)
    df = spark.createDataFrame(rows, "device_id long, timestamp timestamp, heart_rate double")
    got = {(r["device_id"], r["timestamp"]): (r["prev"] and r["prev"]["timestamp"],
                                              r["next"] and r["next"]["timestamp"])
           for r in neighbours(df, ["device_id"], ["timestamp"], F.date_trunc("minute", "timestamp")).collect()}
    by_dev = {}
    for d, t, _ in rows:
        by_dev.setdefault(d, []).append(t)
    for d, ts in by_dev.items():
        ts.sort()
        for i, t in enumerate(ts):
            want = (ts[i - 1] if i else None, ts[i + 1] if i + 1 < len(ts) else None)
            assert got[(d, t)] == want


def test_trailing_window_equals_brute_force(spark):
    rows = readings_rows(2)
    df = spark.createDataFrame(rows, "device_id long, timestamp timestamp, heart_rate double")
    out = trailing_window_agg(df, ["device_id"], "timestamp", width_seconds=300, bucket_seconds=900,
                              value="heart_rate").collect()
    got = {(r["device_id"], r["timestamp"]): (r["rolling_count"], r["rolling_avg"]) for r in out}
    assert len(got) == len(rows)
    for d, t, _ in rows:
        window = [h for d2, t2, h in rows if d2 == d and t - dt.timedelta(seconds=300) < t2 <= t]
        n, avg = got[(d, t)]
        assert n == len(window)
        assert abs(avg - sum(window) / len(window)) < 1e-9


def test_prefix_max_equals_plain_window(spark):
    rnd = random.Random(3)
    rows = [(p, o, T0 + dt.timedelta(seconds=rnd.randint(0, 10_000))) for p in (0, 1) for o in range(150)]
    df = spark.createDataFrame(rows, "partition int, offset long, timestamp timestamp")
    got = {(r["partition"], r["offset"]): r["max_before"]
           for r in running_max_before(df, ["partition"], "offset", "timestamp", block=7).collect()}
    for p, o, _ in rows:
        earlier = [t for p2, o2, t in rows if p2 == p and o2 < o]
        assert got[(p, o)] == (max(earlier) if earlier else None)


def test_salted_join_equals_plain_join(spark):
    rows = readings_rows(4)
    big = spark.createDataFrame(rows, "device_id long, timestamp timestamp, heart_rate double")
    small = spark.createDataFrame([(1, "a"), (2, None), (3, "c"), (9, "z"), (None, "n")],
                                  "device_id long, mac string")
    for how in ("inner", "left"):
        salted = salted_join(big, small, ["device_id"], how, salts=4, min_share=0.2)
        plain = big.join(small, ["device_id"], how)
        cols = ["device_id", "timestamp", "heart_rate", "mac"]
        assert sorted(map(tuple, salted.select(*cols).collect()), key=repr) == \
            sorted(map(tuple, plain.select(*cols).collect()), key=repr)


def test_latest_keeps_one_row_per_key_with_null_keys(spark):
    df = spark.createDataFrame([(None, 1, "a"), (None, 2, "b"), (1, 5, "c"), (1, 3, "d"), (2, 1, "e")],
                               "k int, seq int, v string")
    got = sorted(map(tuple, latest(df, ["k"], [F.col("seq").desc()]).collect()), key=repr)
    assert got == sorted([(None, 2, "b"), (1, 5, "c"), (2, 1, "e")], key=repr)


def test_scd2_with_deletes(spark):
    # made-up change feed: a user created, unchanged update, change, delete,
    # a repeated delete, and a re-insert
    feed = [(1, 1, "new", "a"), (1, 2, "update", "a"), (1, 3, "update", "b"), (1, 4, "delete", None),
            (1, 5, "delete", None), (1, 6, "new", "b"), (2, 1, "update", "x")]
    df = spark.createDataFrame(feed, "k int, seq int, kind string, name string")
    out = scd2_with_deletes(df, "k", ["seq"], ["name"], F.col("kind") == "delete", "seq")
    got = sorted(map(tuple, out.select("k", "valid_from", "name", "valid_to").collect()), key=repr)
    assert got == sorted([(1, 1, "a", 3), (1, 3, "b", 4), (1, 6, "b", None), (2, 1, "x", None)], key=repr)


def test_profile_redelivery_and_reinsert(spark):
    # made-up profile records: a return to earlier values, a repeat of the open
    # version, and a re-insert after a delete with the original payload
    def rec(offset, ts, payload):
        return (b"7", json.dumps(payload).encode(), "user-profile", 0, offset, T0 + dt.timedelta(days=ts))
    a = {"user_id": 7, "name": "A", "age": 30, "sex": "F", "city": "X", "state": "S", "user_type": "new"}
    b = dict(a, name="B", user_type="update")
    records = [rec(1, 1, a), rec(2, 2, b), rec(3, 3, dict(a, user_type="update")), rec(4, 4, dict(a, user_type="update")),
               rec(5, 5, {"user_id": 7, "user_type": "delete"}), rec(6, 6, a), rec(7, 7, {"broken": 1}),
               (b"7", b'{"user_id": 7, "name"', "user-profile", 0, 8, T0)]
    df = spark.createDataFrame(records, "key binary, value binary, topic string, partition int, offset long, "
                                        "timestamp timestamp")
    got = sorted((r["valid_from"].day, r["name"], r["valid_to"] and r["valid_to"].day)
                 for r in health.profile_versions(df).collect())
    # day of month = 1 + offset day; the record of day 5 repeats the open version
    assert got == [(2, "A", 3), (3, "B", 4), (4, "A", 6), (7, "A", None)]


def test_text_typing_on_odd_values(spark):
    vals = ["12", "+5", "-7", "007", "1.5", "", " 5", "99999999999", "1,25", ".5", "5.", "1e3", "12x", None]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    c = F.when(F.col("v") != "", F.col("v"))
    rows = df.select("v", fits(c, "INT").alias("i"), typed(c, "INT").alias("ti"),
                     fits(c, "DOUBLE").alias("d"), typed(c, "DOUBLE").alias("td")).collect()
    got = {r["v"]: (r["i"], r["ti"], r["d"], r["td"]) for r in rows}
    assert got["12"] == (True, 12, True, 12.0)
    assert got["+5"][:2] == (True, 5)
    assert got["007"][:2] == (True, 7)
    assert got["1.5"] == (False, None, True, 1.5)
    assert got[""] == (True, None, True, None)
    assert got[None] == (True, None, True, None)
    assert got[" 5"] == (False, None, False, None)
    assert got["99999999999"][:2] == (False, None)
    assert got["1,25"] == (False, None, False, None)
    assert got[".5"][2:] == (True, 0.5)
    assert got["1e3"][2] is False
    assert got["12x"] == (False, None, False, None)


def test_day_first_dates_on_odd_text(spark):
    texts = {"6-1-2021 7.03": dt.date(2021, 1, 6), "06-01-2021 13.54": dt.date(2021, 1, 6),
             "31-12-2021 23.59": dt.date(2021, 12, 31), "30-02-2022 10.05": None, "N/A": None,
             "2021-01-03 08:01": None, "06-01-21 7.03": None, "1-1-2021 24.00": None, "": None}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r["t"]: r["d"] for r in df.select("t", day_first_date(F.col("t")).alias("d")).collect()}
    assert got == texts


def test_join_strategies_give_the_same_rows(spark):
    from lakeshore.operators.joins import join_with
    rows = readings_rows(5, n=100)
    big = spark.createDataFrame(rows, "device_id long, timestamp timestamp, heart_rate double")
    small = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "device_id long, mac string")
    want = sorted(map(tuple, big.join(small, "device_id").collect()), key=repr)
    for strategy, bound in (("broadcast", 10), ("broadcast", 1), ("merge", None), ("shuffle_hash", None)):
        got = join_with(big, small, "device_id", "inner", strategy, bound)
        assert sorted(map(tuple, got.collect()), key=repr) == want


def test_materialize_batch_and_stream(spark, tmp_path):
    from lakeshore.streaming.sink import materialize
    src = str(tmp_path / "src")
    spark.range(10).write.parquet(src)
    materialize(spark.read.parquet(src), str(tmp_path / "batch"))
    stream = spark.readStream.schema("id long").parquet(src)
    materialize(stream, str(tmp_path / "stream"), str(tmp_path / "ck"))
    materialize(stream, str(tmp_path / "stream"), str(tmp_path / "ck"))
    assert spark.read.parquet(str(tmp_path / "batch")).count() == 10
    assert spark.read.parquet(str(tmp_path / "stream")).count() == 10


def test_materialize_batch_replaces_every_partition(spark, tmp_path):
    from lakeshore.streaming.sink import materialize
    table = str(tmp_path / "t")
    materialize(spark.createDataFrame([(1, "a"), (2, "b")], "id int, p string"), table, partition_by=["p"])
    materialize(spark.createDataFrame([(3, "c")], "id int, p string"), table, partition_by=["p"])
    assert [tuple(r) for r in spark.read.parquet(table).collect()] == [(3, "c")]


def test_trailing_window_reads_its_rows_once(spark, tmp_path):
    path = str(tmp_path / "rows")
    spark.sql("select id % 3 as k, timestamp_seconds(id * 60) as t, cast(id as double) as v from range(200)").write.parquet(path)
    out = trailing_window_agg(spark.read.parquet(path), ["k"], "t", width_seconds=300, bucket_seconds=3600, value="v")
    assert out._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    assert out.count() == 200


def test_neighbours_compute_their_rows_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch
    rows = spark.range(100).selectExpr("id % 3 as k", "id as t").mapInPandas(counted, "k bigint, t bigint").distinct()
    out = neighbours(rows, ["k"], ["t"], bucket=F.floor(F.col("t") / 10))
    assert out.where("next.t = t + 3").count() == 97
    assert seen.value == 100
