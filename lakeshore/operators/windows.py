"""Ordered-neighbour and running operators that stay parallel under skew.

A plain `Window.partitionBy(key).orderBy(t)` puts every row of a key in one
task. When one key holds a large share of all rows (a hot device, a hot
customer) that task becomes the whole job. The operators here split each key
into buckets of its ordering value (an hour, a month, a block of offsets),
work inside each bucket, and stitch bucket edges together through a small
per-bucket summary table. Results equal the plain window exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def neighbours(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
               carry: Sequence[str] = ()) -> DataFrame:
    """Add `prev` and `next` structs (order columns plus `carry`) per row.

    Rows are ordered within each key by `order` (ascending, assumed unique per
    key). `bucket` must not decrease along that order; it bounds how many rows
    one window task sees. `prev`/`next` are null at the key's first/last row.
    """
    fields = list(order) + [c for c in carry if c not in order]
    rec = F.struct(*[F.col(c) for c in fields])
    # Rows are dealt to their buckets once, for the window and for the edges. The join
    # below drops null keys; dropping them first keeps the two uses of the rows alike.
    b = df.withColumn("__b", bucket)
    for c in (*keys, "__b"):
        b = b.where(F.col(c).isNotNull())
    b = b.repartition(*keys, "__b").withColumn("__rec", rec)
    w_in = Window.partitionBy(*keys, "__b").orderBy(*[F.col(c) for c in order])
    local = (b.withColumn("__prev_in", F.lag("__rec").over(w_in))
              .withColumn("__next_in", F.lead("__rec").over(w_in)))
    # One row per (key, bucket): its first and last record. Struct ordering
    # follows the order columns first, so min/max are the edge rows.
    edges = b.groupBy(*keys, "__b").agg(F.min("__rec").alias("__first"), F.max("__rec").alias("__last"))
    w_b = Window.partitionBy(*keys).orderBy("__b")
    edges = (edges.withColumn("__prev_b", F.lag("__last").over(w_b))
                  .withColumn("__next_b", F.lead("__first").over(w_b))
                  .select(*keys, "__b", "__prev_b", "__next_b"))
    joined = local.join(edges, on=[*keys, "__b"], how="inner")
    return (joined.withColumn("prev", F.coalesce("__prev_in", "__prev_b"))
                  .withColumn("next", F.coalesce("__next_in", "__next_b"))
                  .drop("__b", "__rec", "__prev_in", "__next_in", "__prev_b", "__next_b"))


def trailing_window_agg(df: DataFrame, keys: Sequence[str], ts: str, width_seconds: int,
                        bucket_seconds: int, value: str) -> DataFrame:
    """Count and mean of `value` over (ts - width, ts] of the same key, per row.

    Each row is placed in its time bucket; rows within `width` of the next
    bucket's start are copied into that bucket as context, so each bucket holds
    every row its own rows need. Requires width <= bucket.
    """
    if width_seconds > bucket_seconds:
        raise ValueError("window width must not exceed the bucket width")
    micros = F.unix_micros(F.col(ts))
    width, size = width_seconds * 1_000_000, bucket_seconds * 1_000_000
    own = F.floor(micros / size)
    # A row and its copy leave the same pass, as a union would compute `df` twice.
    in_next = micros > (own + 1) * size - width
    copies = F.when(in_next, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    allrows = (df.withColumn("__b", own).withColumn("__s", micros).withColumn("__ahead", F.explode(copies))
               .withColumn("__b", F.col("__b") + F.col("__ahead")))
    # Range frame on microseconds: (t - width, t]; frame bounds are inclusive.
    w = (Window.partitionBy(*keys, "__b").orderBy("__s")
         .rangeBetween(-(width - 1), 0))
    out = (allrows.withColumn("rolling_count", F.count(F.col(value)).over(w))
                  .withColumn("rolling_avg", F.avg(F.col(value)).over(w))
                  .where("__ahead = 0"))
    return out.drop("__b", "__ahead", "__s")


def running_max_before(df: DataFrame, keys: Sequence[str], order: str, value: str,
                       block: int) -> DataFrame:
    """Greatest `value` among rows of the same key earlier in `order` (a prefix max).

    `order` is a whole-number column; rows are split into blocks of `block`
    consecutive order values. Inside a block a window gives the running max;
    a small per-block table gives the max of all earlier blocks. The result
    column `max_before` is null for a key's first row.
    """
    blk = F.floor(F.col(order) / block)
    b = df.withColumn("__blk", blk)
    w_in = (Window.partitionBy(*keys, "__blk").orderBy(order)
            .rowsBetween(Window.unboundedPreceding, -1))
    local = b.withColumn("__in", F.max(value).over(w_in))
    per_block = b.groupBy(*keys, "__blk").agg(F.max(value).alias("__bmax"))
    w_b = Window.partitionBy(*keys).orderBy("__blk").rowsBetween(Window.unboundedPreceding, -1)
    per_block = per_block.withColumn("__before", F.max("__bmax").over(w_b)).drop("__bmax")
    joined = local.join(per_block, on=[*keys, "__blk"], how="inner")
    return (joined.withColumn("max_before", F.greatest("__in", "__before"))
                  .drop("__blk", "__in", "__before"))
