"""Change data capture: latest row per key (SCD 1) and version history (SCD 2).

All operators are keyed window or aggregate steps, so Spark plans them as one
hash shuffle on the key followed by a sort within each key. Keys are compared
null-safely: a null key value is one group, as a window partition treats it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def latest(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per key under `order` (put the winner first).

    `order` is a list of sort expressions such as `F.col("seq").desc_nulls_last()`.
    Spark plans `row_number() == 1` as a window group limit, which also trims
    rows before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("__rn", F.row_number().over(w))
              .where(F.col("__rn") == 1).drop("__rn"))


def desc_nulls_lowest(names: Sequence[str]) -> list[Column]:
    """Descending order in which nulls count as the lowest value."""
    return [F.col(n).desc_nulls_last() for n in names]


def null_safe_differs(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """True when any pair differs, treating two nulls as equal."""
    out = F.lit(False)
    for a, b in zip(left, right):
        out = out | ~a.eqNullSafe(b)
    return out


def scd2_versions(changes: DataFrame, key: str, sequence: Sequence[str], tracked: Sequence[str],
                  carry: Sequence[str] = (), opened_at: str | None = None) -> DataFrame:
    """Versions of each key from sequenced upserts (type 2 history).

    `changes` holds at most one row per (key, sequence). Walking a key's rows in
    sequence order, a row opens a version when its tracked columns differ
    null-safely from the previous row; otherwise it changes nothing. Output:
    one row per version with the key, tracked and carried columns of the row
    that opened it, `valid_from` (its `opened_at` column, or the sequence's
    first column) and `valid_to` (the next version's `valid_from`, null for the
    current one).
    """
    opened_at = opened_at or sequence[0]
    w = Window.partitionBy(key).orderBy(*[F.col(s) for s in sequence])
    prev = [F.lag(F.col(t)).over(w) for t in tracked]
    first = F.row_number().over(w) == 1
    opens = first | null_safe_differs([F.col(t) for t in tracked], prev)
    versions = changes.withColumn("__opens", opens).where("__opens")
    return (versions
            .withColumn("valid_to", F.lead(F.col(opened_at)).over(w))
            .select(key, *tracked, *carry, F.col(opened_at).alias("valid_from"), "valid_to"))


def scd2_with_deletes(changes: DataFrame, key: str, sequence: Sequence[str], tracked: Sequence[str],
                      is_delete: Column, at: str) -> DataFrame:
    """Type 2 history from a feed of upserts and deletes.

    Per key in sequence order an upsert opens a version when no version is open
    or a tracked column differs null-safely from the open one; a delete closes
    the open version and is otherwise ignored. `valid_to` is the `at` value of
    the record that closed the version (a change or a delete), null if open.
    Deletes stay in the input, so a late record cannot revive a deleted key.
    """
    w = Window.partitionBy(key).orderBy(*[F.col(s) for s in sequence])
    flagged = changes.withColumn("__del", is_delete)
    prev_del = F.lag(F.col("__del")).over(w)
    prev_vals = [F.lag(F.col(t)).over(w) for t in tracked]
    nothing_open = prev_del.isNull() | prev_del
    opens = ~F.col("__del") & (nothing_open | null_safe_differs([F.col(t) for t in tracked], prev_vals))
    closes = F.col("__del") & ~nothing_open
    events = (flagged.withColumn("__open", opens).withColumn("__close", closes)
              .where(F.col("__open") | F.col("__close")))
    return (events.withColumn("valid_to", F.lead(F.col(at)).over(w))
            .where("__open")
            .select(key, F.col(at).alias("valid_from"), *tracked, "valid_to"))
