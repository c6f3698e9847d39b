"""Ranks over all rows of a table, without a window that brings them into one task.

Equal values are counted once, then dealt to tasks by range. Each task ranks
its own values, and a table with one row per task tells how many rows lie before
them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.session import new_run_folder


def rows_above(df: DataFrame, value: str) -> DataFrame:
    """Each distinct `value` with `above`, the number of rows that have a greater one; null counts as the least."""
    falling = F.col(value).desc_nulls_last()
    spark, folder = df.sparkSession, new_run_folder(df.sparkSession, "ranks")
    # written once: a second computation could draw other bounds between the tasks
    (df.groupBy(value).agg(F.count(F.lit(1)).alias("__rows")).repartitionByRange(falling)
     .withColumn("__part", F.spark_partition_id()).write.parquet(folder))
    counts = spark.read.parquet(folder)
    earlier = (Window.unboundedPreceding, -1)
    parts = counts.groupBy("__part").agg(F.sum("__rows").alias("__in_part"))
    parts = parts.select("__part", F.coalesce(F.sum("__in_part").over(Window.orderBy("__part").rowsBetween(*earlier)), F.lit(0)).alias("__before"))
    inside = F.coalesce(F.sum("__rows").over(Window.partitionBy("__part").orderBy(falling).rowsBetween(*earlier)), F.lit(0))
    return counts.withColumn("__inside", inside).join(parts, "__part").select(value, (F.col("__before") + F.col("__inside")).alias("above"))


def band_score(df: DataFrame, value: str, bands: int = 5) -> Column:
    """Score of `value` from 1 to `bands`: `bands` less the number of whole bands of rows that have a greater one.

    With 5 bands and no ties, the best fifth of the rows scores 5. Equal values
    score alike. The result is an expression over `value`, made of one bound per
    band, so the rows need no join.
    """
    rows = df.count()
    lost = F.expr(f"above * {bands} div {max(rows, 1)}")
    found = (rows_above(df, value).withColumn("score", (bands - lost).cast("int")).groupBy("score")
             .agg(F.min(value).alias("least"), F.max(F.col(value).isNull()).alias("nulls")).collect())
    score = F.lit(None).cast("int")
    for band in sorted(found, key=lambda r: r["score"]):
        if band["least"] is not None:
            score = F.when(F.col(value) >= F.lit(band["least"]), band["score"]).otherwise(score)
    for band in found:
        if band["nulls"]:
            score = F.when(F.col(value).isNull(), band["score"]).otherwise(score)
    return score
