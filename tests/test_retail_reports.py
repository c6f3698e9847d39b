"""Retail reports and the change feed against reference SQL, and their parts on small rows."""

import csv
import datetime as dt
import glob
import os
import random

import pytest
from lakeshore.operators.ranking import band_score, rows_above
from lakeshore.plans import (history_jobs, invoice_repairs, retail, retail_reports_sql as sql,
                             )
from tests.oracle import normalized


def test_scores_equal_plain_ranks(spark):
    chance = random.Random(4)
    values = [chance.choice([None, *range(9)]) for _ in range(83)] + [5] * 60
    df = spark.createDataFrame([(v,) for v in values], "v int").repartition(5)
    above = {v: sum(w is not None and (v is None or w > v) for w in values) for v in values}
    assert {r["v"]: r["above"] for r in rows_above(df, "v").collect()} == above
    scores = {r["v"]: r["s"] for r in df.select("v", band_score(df, "v").alias("s")).collect()}
    assert scores == {v: 5 - 5 * n // len(values) for v, n in above.items()}
    none = df.where("false")
    assert none.select(band_score(none, "v")).collect() == []


def apply(state, feed):
    for r in sorted(feed, key=lambda r: r["_version"]):
        if r["change_type"] == "delete":
            assert state.pop(r["k"]) == r["old_v"]
        else:
            assert (r["change_type"] == "update") == (r["k"] in state) and state.get(r["k"]) == r["old_v"]
            state[r["k"]] = r["v"]
    return state


def test_repairing_again_changes_nothing(spark, sf0001):
    fact, landed = history_jobs.build_history(spark, sf0001), retail.landed(spark, sf0001, "invoice_files")
    first = invoice_repairs.repair_fact(fact, landed)
    assert fact.changes(first - 1).count() > 0
    again = invoice_repairs.repair_fact(fact, landed)
    assert again == first + 1 and fact.changes(first).count() == 0
    want = retail.invoice_fact(retail.invoice_silver(retail.invoice_bronze(invoice_repairs.respelt(landed))))
    columns = retail.INVOICE_KEY + history_jobs.HISTORY_PAYLOAD
    assert normalized(fact.as_of_version(again).select(columns).collect()) == normalized(want.select(columns).collect())
