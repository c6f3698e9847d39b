"""Keyed tables that carry their own rules.

A keyed table has one row per key. Its definition is stored beside the data:
the schema that writes must have, generated columns, and constraints. Every
write goes through them, so that a merge that changes a quantity also changes the
amount derived from it, and a write of another schema changes nothing.

Rows lie in buckets of their key's hash. A merge reads and writes only the
buckets of its keys, and the number of buckets doubles as the table grows, so a
bucket stays about as large as it is.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from lakeshore.operators.history import null_safe_on
from lakeshore.operators.quality import conform, enforce, with_generated
from lakeshore.streaming import fs, sink

BUCKET = "_bucket"


@dataclass
class Definition:
    """What a keyed table is: columns are DDL, generated and constraints map names to SQL expressions."""

    columns: str
    keys: list[str]
    generated: dict[str, str] = field(default_factory=dict)
    constraints: dict[str, str] = field(default_factory=dict)
    bucket_rows: int = 1_000_000
    buckets: int = 1


class KeyedTable:
    """The keyed table at `path`, which must exist (see `create`)."""

    def __init__(self, spark: SparkSession, path: str):
        text = fs.read_text(spark, f"{path}/definition.json")
        if text is None:
            raise FileNotFoundError(f"no keyed table at {path}")
        self.spark, self.path, self.definition = spark, path, Definition(**json.loads(text))

    @classmethod
    def create(cls, spark: SparkSession, path: str, columns: str, keys: Sequence[str], generated: Mapping[str, str] | None = None,
               constraints: Mapping[str, str] | None = None, bucket_rows: int = 1_000_000) -> KeyedTable:
        """An empty table; one that exists already is an error."""
        if fs.exists(spark, f"{path}/definition.json"):
            raise FileExistsError(f"{path} is a keyed table already")
        cls._define(spark, path, Definition(columns, list(keys), dict(generated or {}), dict(constraints or {}), bucket_rows))
        return cls(spark, path)

    @staticmethod
    def _define(spark: SparkSession, path: str, definition: Definition) -> None:
        fs.write_text(spark, f"{path}/definition.json", json.dumps(asdict(definition), indent=1))

    def _data(self) -> str:
        return f"{self.path}/buckets-{self.definition.buckets}"

    def _schema(self) -> StructType:
        """Declared, then generated columns, then the bucket."""
        declared = StructType.fromDDL(self.definition.columns)
        full = with_generated(self.spark.createDataFrame([], declared), self.definition.generated)
        return StructType([*full.schema.fields]).add(BUCKET, IntegerType())

    def _bucket(self, buckets: int) -> Column:
        return F.pmod(F.xxhash64(*self.definition.keys), F.lit(buckets)).cast("int").alias(BUCKET)

    def rows(self) -> DataFrame:
        """All rows, declared columns first, then the generated ones."""
        return sink.read_keyed(self.spark, self._data(), self._schema()).drop(BUCKET)

    def merge(self, rows: DataFrame) -> None:
        """Insert rows with new keys and replace those with known ones; rows hold a key at most once.

        Keys compare null-safely. Raises SchemaMismatch if the columns or types
        are not the declared ones, and ConstraintViolation if a row breaks a
        constraint; the table then stays as it was. The same merge again changes nothing.
        """
        d = self.definition
        declared = StructType.fromDDL(d.columns)
        checked = with_generated(conform(rows, declared), d.generated)
        if d.constraints:
            enforce(checked, d.constraints)
        schema = self._schema()
        new = checked.withColumn(BUCKET, self._bucket(d.buckets))
        touched = sink.touched_partitions(new, [BUCKET])
        if not touched:
            return
        current = sink.read_keyed(self.spark, self._data(), schema).where(F.col(BUCKET).isin([t[BUCKET] for t in touched]))
        # A merge may bring as many rows as the table has, so its keys are never broadcast, however small their files look.
        kept = current.join(new.select(*d.keys).hint("merge"), null_safe_on(current, new, d.keys), "left_anti")
        sink.publish_partitions(kept.unionByName(new), self._data(), f"{self.path}/_staging", [BUCKET], touched, schema)
        self._grow()

    def _grow(self) -> None:
        """Deal the rows to more buckets once they hold twice as many as they should.

        The new buckets are complete before the definition names them; the old ones are left for a clean-up.
        """
        rows, buckets = self.rows().count(), self.definition.buckets     # counted from file footers
        while rows > 2 * buckets * self.definition.bucket_rows:
            buckets *= 2
        if buckets == self.definition.buckets:
            return
        dealt = self.rows().withColumn(BUCKET, self._bucket(buckets))
        sink.rebalanced(dealt, [BUCKET]).write.mode("overwrite").option("partitionOverwriteMode", "static") \
            .partitionBy(BUCKET).parquet(f"{self.path}/buckets-{buckets}")
        self.definition.buckets = buckets
        self._define(self.spark, self.path, self.definition)
