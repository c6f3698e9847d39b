"""Wearable-health queries against reference SQL over the sf0.01 tables."""

import math

import pytest
from pyspark.sql import functions as F

from lakeshore.plans import health, health_analytics as ha, health_sql as sql
from tests.oracle import assert_matches


def test_late_arrival_blocks_do_not_change_the_result(spark, sf001):
    small = ha.late_arrival_report(spark, sf001, block=97)
    assert_matches(small, sf001, sql.LATE_ARRIVAL_REPORT_SQL)


def test_approx_daily_active_devices_within_five_percent(spark, sf001):
    readings = health.health_bpm_clean(spark, sf001)
    exact = {r["date"]: r["n"] for r in readings.groupBy(F.to_date("timestamp").alias("date"))
             .agg(F.countDistinct("device_id").alias("n")).collect()}
    approx = {r["date"]: r["active_devices"] for r in ha.approx_daily_active_devices(spark, sf001).collect()}
    assert set(exact) == set(approx)
    for d, n in exact.items():
        assert abs(approx[d] - n) <= max(1, round(0.05 * n))


def test_approx_quantiles_within_rank_tolerance(spark, sf001):
    att = ha.reading_owner_attribution(spark, sf001)
    groups = {(r["user_id"], r["date"]): sorted(r["v"]) for r in
              att.groupBy("user_id", F.to_date("timestamp").alias("date"))
              .agg(F.collect_list("heart_rate").alias("v")).collect()}
    out = ha.approx_bpm_quantiles(spark, sf001).collect()
    assert len(out) == len(groups)
    for r in out:
        vals = groups[(r["user_id"], r["date"])]
        n = len(vals)
        assert r["readings"] == n
        slack = math.ceil(0.01 * n)
        for q, got in ((0.5, r["p50_bpm"]), (0.9, r["p90_bpm"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert any(abs(k - target) <= slack for k in ranks), (q, got, target, n)
