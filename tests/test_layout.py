"""Layout jobs keep the rows and produce the promised file layouts."""

import os

import pytest
from pyspark.sql import functions as F

from lakeshore.operators import layout
from lakeshore.plans import health, layout_jobs as lj, retail


def multiset(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


@pytest.fixture(scope="module")
def readings(spark, sf001):
    return health.batch_layers(spark, sf001)["readings"].select(*lj.READING_COLUMNS)


def files_of(df):
    return df.select(F.col("_metadata.file_path").alias("f"))


def test_even_rewrite(spark, sf001, readings):
    out = lj.even_file_rewrite(spark, sf001, n=24)
    assert multiset(out, lj.READING_COLUMNS) == multiset(readings, lj.READING_COLUMNS)
    counts = [r[1] for r in files_of(out).groupBy("f").count().collect()]
    assert len(counts) <= 24
    mean = sum(counts) / len(counts)
    assert all(0.9 * mean <= c <= 1.1 * mean for c in counts)


def test_hash_layout_one_file_per_device(spark, sf001, readings):
    out = lj.hash_layout_by_device(spark, sf001, n=12)
    assert multiset(out, lj.READING_COLUMNS) == multiset(readings, lj.READING_COLUMNS)
    per_device = out.groupBy("device_id").agg(F.countDistinct("_metadata.file_path").alias("n"))
    assert per_device.where("n != 1").count() == 0
    assert out.select("_metadata.file_path").distinct().count() <= 12


def test_range_layout_disjoint_dates(spark, sf001):
    out = lj.range_layout_by_date(spark, sf001, n=100)
    fact = retail.fact_table(spark, sf001)
    assert multiset(out, lj.FACT_ROW_COLUMNS) == multiset(fact, lj.FACT_ROW_COLUMNS)
    stats = (out.where("invoice_date is not null").groupBy("_metadata.file_path")
             .agg(F.min("invoice_date").alias("lo"), F.max("invoice_date").alias("hi"))
             .orderBy("lo").collect())
    assert len(stats) <= 100
    for a, b in zip(stats, stats[1:]):
        assert a["hi"] <= b["lo"]
    assert out.where("invoice_date is null").select("_metadata.file_path").distinct().count() <= 1


def test_compaction_keeps_rows_and_shrinks_files(spark, sf001, tmp_path):
    path = str(tmp_path / "fact")
    lj.small_file_fact(spark, sf001, path)
    before = spark.read.parquet(path)
    cols = lj.FACT_ROW_COLUMNS + ["invoice_year"]
    rows_before = multiset(before, cols)
    n_before = before.select("_metadata.file_path").distinct().count()
    target = 64 * 1024
    layout.compact(spark, path, ["invoice_year", "country"], str(tmp_path / "staging"), target)
    after = spark.read.parquet(path)
    assert multiset(after, cols) == rows_before
    sizes = layout.file_sizes(spark, path, ["invoice_year", "country"]).collect()
    assert len(sizes) < n_before
    per_part = {}
    for r in sizes:
        per_part.setdefault((r["invoice_year"], r["country"]), []).append(r["bytes"])
    for files in per_part.values():
        assert sum(1 for b in files if b < target / 2) <= 1
        assert all(b <= 1.25 * target * 1.1 for b in files)


def test_compaction_refuses_stream_sink_folder(spark, tmp_path):
    path = str(tmp_path / "sink")
    os.makedirs(path + "/_spark_metadata")
    with pytest.raises(ValueError):
        layout.compact(spark, path, ["p"], str(tmp_path / "s"))


def test_zorder_and_incremental_clustering_keep_rows(spark, sf001, readings):
    want = multiset(readings, lj.READING_COLUMNS)
    assert multiset(lj.zorder_rewrite(spark, sf001, n=8), lj.READING_COLUMNS) == want
    assert multiset(lj.cluster_new_batches(spark, sf001), lj.READING_COLUMNS) == want


def test_zorder_lets_filters_on_either_column_skip_files(spark, readings, tmp_path):
    plain, ordered = str(tmp_path / "plain"), str(tmp_path / "ordered")
    readings.repartition(16).write.parquet(plain)
    layout.rewrite_zorder(readings, ordered, ["device_id", "timestamp"], 16)
    device = readings.groupBy("device_id").count().orderBy("count", "device_id").first()["device_id"]
    noon = readings.agg(F.min("timestamp") + F.expr("INTERVAL 5 DAYS")).first()[0]
    for path, most in ((plain, 1.0), (ordered, 0.5)):
        ranges = layout.column_ranges(spark, path, ["device_id", "timestamp"])
        shares = [layout.files_read(ranges, "device_id", device, device), layout.files_read(ranges, "timestamp", noon, noon)]
        assert all(0 < share <= most for share in shares) and (path == ordered or shares == [1.0, 1.0])


def test_incremental_clustering_skips_clustered_batches(spark, readings, tmp_path):
    table = str(tmp_path / "t")
    readings.where("dayofmonth(timestamp) < 10").write.parquet(f"{table}/batch=0")
    assert lj.cluster_pending(spark, table, ["device_id", "timestamp"], 4) == [0]
    files0 = sorted(os.listdir(f"{table}/batch=0"))
    readings.where("dayofmonth(timestamp) >= 10").write.parquet(f"{table}/batch=1")
    assert lj.cluster_pending(spark, table, ["device_id", "timestamp"], 4) == [1]
    assert sorted(os.listdir(f"{table}/batch=0")) == files0


def test_bucketed_join_has_no_shuffle(spark, sf001):
    out = lj.bucketed_invoice_join(spark, sf001, n=16)
    out.collect()
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        names = [t.name for t in spark.catalog.listTables() if t.name.startswith("invoices_b_")]
        joined = lj.bucketed_join(spark, names[-1], names[-1].replace("invoices_b_", "customers_b_"))
        joined.collect()
        smj_plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in smj_plan and "Exchange" not in smj_plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    layers = retail.batch_layers(spark, sf001)
    plain = (layers["invoices"].join(retail.current_customers(layers["customers"]), "customer_id")
             .select("invoice_no", "stock_code", "invoice_date", "customer_id", "customer_name"))
    cols = ["invoice_no", "stock_code", "invoice_date", "customer_id", "customer_name"]
    assert multiset(out, cols) == multiset(plain, cols)
    for name in (t.name for t in spark.catalog.listTables() if t.name.endswith(names[-1][len("invoices_b_"):])):
        assert spark.table(name).select("_metadata.file_path").distinct().count() <= 16
