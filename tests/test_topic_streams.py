"""Topic records are read strictly and whole: odd payloads, old files, tables of several files."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from lakeshore.plans import health
from lakeshore.sources import topics

RECORD = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
DAY = dt.datetime(2026, 3, 4, 10)


def records(spark, payloads):
    return spark.createDataFrame([(b"1", p.encode(), "bpm", 0, i, DAY) for i, p in enumerate(payloads)], RECORD)


def test_times_need_a_date(spark):
    df = spark.createDataFrame([("12:30",), ("2026-03-04T09:57:52.345Z",), ("2026",), (None,)], "t string")
    assert [r[0] is None for r in df.select(topics.iso_utc(F.col("t"))).collect()] == [True, False, True, True]


def test_payload_shape_is_checked_once(spark, capsys):
    """Filters on decoded fields don't repeat the checks of the payload's text."""
    empty = spark.createDataFrame([], RECORD)
    health.readings_valid(empty).explain()
    assert capsys.readouterr().out.count(r"^\s*\{") == 1
