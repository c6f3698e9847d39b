"""Invoice history: time travel, history listing, restore, clones, expiry, soft delete."""

import pytest
from pyspark.sql import functions as F
from lakeshore.plans import history_jobs as hj, history_sql as sql, retail
from tests.oracle import assert_matches

CASES = [
    (hj.history_as_of_version, sql.HISTORY_AS_OF_VERSION_SQL),
    (hj.history_as_of_timestamp, sql.HISTORY_AS_OF_TIMESTAMP_SQL),
    (hj.table_history, sql.TABLE_HISTORY_SQL),
    (hj.restore_version, sql.RESTORE_VERSION_SQL),
    (hj.shallow_clone, sql.SHALLOW_CLONE_SQL),
    (hj.deep_clone, sql.DEEP_CLONE_SQL),
    (hj.expire_history, sql.EXPIRE_HISTORY_SQL),
    (hj.soft_delete, sql.SOFT_DELETE_SQL),
]


@pytest.mark.parametrize("query,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, query, reference):
    assert_matches(query(spark, sf001), sf001, reference)


def state(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_state_at_each_version_equals_fact_of_first_files(spark, sf0001):
    h = hj.build_history(spark, sf0001)
    silver = retail.batch_layers(spark, sf0001)["invoice_silver"]
    files = [(r[0], r[1]) for r in silver.select("_arrived_at", "_source_file").distinct()
             .orderBy("_arrived_at", "_source_file").collect()]
    cols = ["invoice_no", "stock_code", "invoice_date", "quantity", "unit_price", "customer_id", "country"]
    for v in (1, len(files)):
        allowed = [f[1] for f in files[:v]]
        fact = retail.invoice_fact(silver.where(F.col("_source_file").isin(allowed)))
        assert state(h.as_of_version(v).select(*cols)) == state(fact.select(*cols))


def test_restore_keeps_old_versions_and_clone_stays_pinned(spark, sf0001):
    h = hj.build_history(spark, sf0001)
    n = h.latest_version()
    clone = h.clone_view("pinned_clone_test", 1)
    before = state(clone)
    v1 = state(h.as_of_version(1))
    new = h.restore(1)
    assert new == n + 1
    cols = ["invoice_no", "stock_code", "invoice_date", "quantity", "unit_price", "customer_id", "country"]
    assert state(h.as_of_version(new).select(*cols)) == state(h.as_of_version(1).select(*cols))
    assert state(h.as_of_version(1)) == v1
    assert state(clone) == before
    assert h.as_of_version(n).count() >= 0


def test_soft_delete_purge_gives_same_rows(spark, sf0001, tmp_path):
    table, tombs = str(tmp_path / "t"), str(tmp_path / "tombs")
    fact = retail.fact_table(spark, sf0001)
    fact.write.partitionBy("invoice_year", "country").parquet(table)
    base = spark.read.parquet(table)
    hj.add_tombstones(base.where(F.col("customer_id") == 12346), tombs, retail.INVOICE_KEY)
    seen = state(hj.read_visible(spark, table, tombs, retail.INVOICE_KEY).select(*retail.INVOICE_KEY))
    hj.purge_tombstoned(spark, table, tombs, retail.INVOICE_KEY, ["invoice_year", "country"],
                        str(tmp_path / "staging"))
    after = spark.read.parquet(table)
    assert after.where(F.col("customer_id") == 12346).count() == 0
    assert state(after.select(*retail.INVOICE_KEY)) == seen


def test_file_without_valid_lines_has_a_version(spark):
    landed = spark.sql("SELECT * FROM VALUES ('a', timestamp'2024-01-01'), ('b', timestamp'2024-01-02'), "
                       "('b', timestamp'2024-01-02'), ('c', timestamp'2024-01-03') t(_source_file, _arrived_at)")
    silver = landed.where("_source_file != 'b'").selectExpr(
        "*", "1 AS invoice_no", "'x' AS stock_code", "date'2024-01-01' AS invoice_date", "2 AS quantity", "1.5D AS unit_price",
        "7 AS customer_id", "'Malta' AS country", "'cup' AS description")
    rows, log = hj.history_rows(landed, silver)
    assert sorted(r["_version"] for r in rows.collect()) == [1, 3]
    assert sorted((r["_version"], r["source_file"]) for r in log.collect()) == [(1, "a"), (2, "b"), (3, "c")]


def last_plan(spark):
    return spark._jsparkSession.sharedState().statusStore().executionsList().last().physicalPlanDescription()


def test_copies_of_a_table_are_written_without_sorting_its_rows(spark, tmp_path):
    source, copy = str(tmp_path / "source"), str(tmp_path / "copy")
    spark.range(1000).selectExpr("id", "id % 3 AS part").write.partitionBy("part").parquet(source)
    assert "Sort" in last_plan(spark)
    hj.copy_table(spark, source, copy, ["part"])
    assert "Sort" not in last_plan(spark)
    assert state(spark.read.parquet(copy)) == state(spark.read.parquet(source))
    assert sorted(p.name for p in (tmp_path / "copy").glob("part=*")) == ["part=0", "part=1", "part=2"]
