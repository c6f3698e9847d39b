"""Join strategies for skewed keys.

Spark picks broadcast, shuffle-hash or sort-merge joins by itself from size
estimates, and adaptive execution re-plans with real shuffle sizes (a side
under `spark.sql.adaptive.autoBroadcastJoinThreshold` becomes a broadcast,
an oversized partition is split). That size check is the only path by which
these jobs broadcast a table that grows with the data.

`salted_join` is the explicit remedy when one key holds a large share of the
rows: the hot keys are found with a partial aggregate, their rows on the large
side are spread over `salts` sub-keys by a hash of the row, and only the hot
keys' rows of the small side are copied once per salt.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hot_keys(df: DataFrame, keys: Sequence[str], min_share: float) -> DataFrame:
    """Keys holding at least `min_share` of all rows.

    At most 1 / min_share keys can qualify, so the result has a proven size
    bound and is safe to broadcast.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    total = df.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col("__n") >= F.lit(min_share) * total).select(*keys)


def salted_join(large: DataFrame, small: DataFrame, keys: Sequence[str], how: str = "inner",
                salts: int = 16, min_share: float = 0.01, spread: Column | None = None) -> DataFrame:
    """Equi-join `large` with `small` on `keys`, spreading hot keys over salts.

    `spread` is a deterministic per-row expression of the large side used to
    pick a salt (default: a hash of all its columns), so a retried task puts
    each row under the same salt. The result equals the plain join.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    hot = F.broadcast(hot_keys(large, keys, min_share).withColumn("__hot", F.lit(True)))
    spread = spread if spread is not None else F.xxhash64(*[F.col(c) for c in large.columns])
    big = (large.join(hot, list(keys), "left")
           .withColumn("__salt", F.when(F.col("__hot"), F.pmod(spread, F.lit(salts))).otherwise(F.lit(0)))
           .drop("__hot"))
    fan = F.when(F.col("__hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    sm = (small.join(hot, list(keys), "left")
          .withColumn("__salt", F.explode(fan)).drop("__hot"))
    return big.join(sm, [*keys, "__salt"], how).drop("__salt")


class BroadcastTooLarge(ValueError):
    """The side asked to be broadcast has more rows than its stated bound."""


def join_with(large: DataFrame, small: DataFrame, on, how: str = "inner", strategy: str = "auto",
              max_broadcast_rows: int | None = None) -> DataFrame:
    """Join with an explicit strategy: auto, broadcast, merge or shuffle_hash.

    `broadcast` needs `max_broadcast_rows`: the small side is counted first and
    the join falls back to Spark's own choice when it holds more rows, so a
    table that grows with the data is never broadcast blindly. `merge` and
    `shuffle_hash` are planner hints; `auto` leaves the choice to Spark and
    adaptive execution.
    """
    if strategy == "broadcast":
        if max_broadcast_rows is None:
            raise BroadcastTooLarge("a broadcast needs a row bound")
        if small.limit(max_broadcast_rows + 1).count() <= max_broadcast_rows:
            return large.join(F.broadcast(small), on, how)
        return large.join(small, on, how)
    if strategy in ("merge", "shuffle_hash"):
        return large.join(small.hint(strategy), on, how)
    if strategy == "auto":
        return large.join(small, on, how)
    raise ValueError(f"unknown join strategy {strategy}")
