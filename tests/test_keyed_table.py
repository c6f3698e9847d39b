"""Keyed tables apply their rules on every write, and touch only the buckets of the keys written."""

import glob
import os
import random

import pytest

from lakeshore.operators.keyed_table import KeyedTable
from lakeshore.operators.quality import ConstraintViolation, SchemaMismatch
from lakeshore.plans import ingest_jobs, retail_analytics
from lakeshore.sources.tables import read_table

ITEMS = "id int, name string, quantity int, price double"


@pytest.fixture
def items(spark, tmp_path):
    return KeyedTable.create(spark, str(tmp_path / "items"), ITEMS, ["id"], {"amount": "quantity * price"}, {"positive": "quantity > 0"})


def found(table):
    return sorted(map(tuple, table.rows().collect()), key=repr)


def test_merge_derives_columns_again(spark, items):
    items.merge(spark.createDataFrame([(1, "a", 2, 1.5), (None, "b", 1, 4.0)], ITEMS))
    later = KeyedTable(spark, items.path)     # another job, which knows nothing of the rule
    later.merge(spark.createDataFrame([(1, "a", 4, 1.5), (2, None, 1, None)], ITEMS))
    assert found(items) == [(1, "a", 4, 1.5, 6.0), (2, None, 1, None, None), (None, "b", 1, 4.0, 4.0)]
    later.merge(spark.createDataFrame([(None, "b", 3, 4.0)], ITEMS))
    assert found(items)[-1] == (None, "b", 3, 4.0, 12.0)


def test_bad_writes_change_nothing(spark, items):
    items.merge(spark.createDataFrame([(1, "a", 2, 1.5)], ITEMS))
    before = found(items)
    with pytest.raises(ConstraintViolation):
        items.merge(spark.createDataFrame([(2, "b", 1, 1.0), (3, "c", 0, 1.0)], ITEMS))
    for other in ("id int, name string, quantity int", "id int, name string, quantity string, price double", ITEMS + ", more int"):
        with pytest.raises(SchemaMismatch):
            items.merge(spark.createDataFrame([], other))
    items.merge(spark.createDataFrame([], ITEMS))
    assert found(items) == before


def test_small_merges_touch_few_buckets(spark, tmp_path):
    table = KeyedTable.create(spark, str(tmp_path / "t"), "k int, v int", ["k"], bucket_rows=50)
    chance, want = random.Random(1), {}
    for step in range(4):
        rows = {chance.randrange(2000): step for _ in range(400)}
        table.merge(spark.createDataFrame(list(rows.items()), "k int, v int"))
        want |= rows
    assert dict(found(table)) == want
    assert len(want) / table.definition.buckets <= 100 and table.definition.buckets >= 8
    files = lambda: {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{table.path}/buckets-{table.definition.buckets}/*/*.parquet")}
    before = files()
    table.merge(spark.createDataFrame([(5, 9)], "k int, v int"))
    after = files()
    assert len({os.path.dirname(f) for f in set(before.items()) ^ set(after.items()) for f in [f[0]]}) == 1


def test_line_amounts_follow_later_merges(spark, sf0001, tmp_path):
    table = retail_analytics.line_amount_table(spark, str(tmp_path / "lines"))
    row = retail_analytics.invoice_line_amount(spark, sf0001).where("unit_price is not null").first().asDict()
    for quantity in (1, 3):
        line = {**row, "quantity": quantity, "unit_price": 2.345}
        del line["line_amount"]
        table.merge(spark.createDataFrame([tuple(line.values())], retail_analytics.LINE_COLUMNS))
    assert [str(r["line_amount"]) for r in table.rows().collect()] == ["7.04"]


def test_files_of_another_schema_are_refused(spark, sf0001, tmp_path):
    landed = read_table(spark, sf0001, "invoice_files")
    first, second, *_ = [r[0] for r in landed.groupBy("source_file").agg({"arrived_at": "min"}).orderBy("min(arrived_at)").select("source_file").collect()]
    good = landed.where(landed.source_file == first).where("InvoiceNo rlike '^[0-9]+$' and Quantity rlike '^-?[0-9]+$' and UnitPrice rlike '^[0-9.]+$' and CustomerID rlike '^[0-9]+$'")
    bad = landed.where(landed.source_file == second).limit(5)
    table, issues = str(tmp_path / "raw"), str(tmp_path / "issues")
    bad = bad.selectExpr(*["'12x' AS Quantity" if c == "Quantity" else c for c in landed.columns])
    ingest_jobs.load_conforming(good.unionByName(bad), ingest_jobs.INVOICE_TARGET, table, issues)
    assert {(r["source_file"], r["column_name"]) for r in spark.read.parquet(issues).collect() if r["issue"] == "type"} >= {(second, "Quantity")}
    loaded = spark.read.parquet(table)
    assert {r[0] for r in loaded.select("_source_file").distinct().collect()} == {first} and loaded.count() == good.count()
    assert dict(loaded.dtypes)["Quantity"] == "int"
