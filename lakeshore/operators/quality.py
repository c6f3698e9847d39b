"""Data-quality rules: expectations, constraints, generated columns, schema checks.

* An expectation keeps the rows where its condition is true; a null result
  fails. Kept and dropped counts are observed in the same pass that filters.
* Constraints (NOT NULL, CHECK) are counted in one aggregate pass; any
  violation rejects the whole write.
* Generated columns are derived by expression before every write.
* A write whose schema differs from the declared one fails before writing.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class ConstraintViolation(ValueError):
    """A write broke at least one constraint."""

    def __init__(self, counts: dict[str, int]):
        super().__init__(f"constraints violated: {counts}")
        self.counts = counts


class SchemaMismatch(ValueError):
    """A write's schema differs from the declared table schema."""


def holds(condition: str | Column) -> Column:
    """A rule result where null counts as failure."""
    c = F.expr(condition) if isinstance(condition, str) else condition
    return F.coalesce(c, F.lit(False))



def violation_counts(df: DataFrame, constraints: Mapping[str, str]) -> DataFrame:
    """(constraint_name, violations) for every constraint, in one pass."""
    aggs = [F.count_if(~holds(cond)).alias(f"c{i}") for i, cond in enumerate(constraints.values())]
    pairs = ", ".join(f"'{name}', c{i}" for i, name in enumerate(constraints))
    return (df.agg(*aggs)
            .selectExpr(f"stack({len(constraints)}, {pairs}) AS (constraint_name, violations)")
            .withColumn("violations", F.col("violations").cast("bigint")))


def enforce(df: DataFrame, constraints: Mapping[str, str]) -> DataFrame:
    """Return `df` when no constraint is broken; raise `ConstraintViolation` otherwise."""
    counts = {r["constraint_name"]: r["violations"] for r in violation_counts(df, constraints).collect()}
    if any(counts.values()):
        raise ConstraintViolation(counts)
    return df


def with_generated(df: DataFrame, generated: Mapping[str, str]) -> DataFrame:
    """Derive generated columns (name -> SQL expression) on every write."""
    return df.withColumns({c: F.expr(e) for c, e in generated.items()})


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """`df` in the declared column order, failing on any missing, extra or retyped column.

    `DataFrame.to` alone would silently drop extra columns and fill missing
    ones, so the schemas are compared first.
    """
    have = {f.name.lower(): f.dataType for f in df.schema.fields}
    want = {f.name.lower(): f.dataType for f in schema.fields}
    problems = [f"missing {c}" for c in want if c not in have]
    problems += [f"extra {c}" for c in have if c not in want]
    problems += [f"type {c}: {have[c].simpleString()} != {want[c].simpleString()}"
                 for c in want if c in have and have[c] != want[c]]
    if problems:
        raise SchemaMismatch("; ".join(problems))
    return df.to(schema)
