"""Idempotent bulk load of files into a table (COPY INTO).

The first load creates the table; each later load adds only files it has not
loaded before and merges new columns into the table's schema. Loaded files
are recorded in the load's checkpoint (a file stream run with an
available-now trigger), so repeating a load adds nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lakeshore.streaming.ingest import CsvIngest


def copy_into(spark: SparkSession, source_dir: str, table: str, hints: str = "",
              infer_types: bool = False, source_root: str | None = None) -> DataFrame:
    """Load new files of `source_dir` into `table`; return the whole table."""
    ingest = CsvIngest(spark, source_dir, table, os.path.join(table, "_copy_into"), hints=hints,
                       infer_types=infer_types, source_root=source_root, max_files_per_trigger=None,
                       name="copy_into")
    ingest.run("availableNow")
    return loaded(ingest)


def loaded(ingest: CsvIngest) -> DataFrame:
    """The table's file columns plus `_source_file` (no ingest bookkeeping)."""
    cols = list((ingest.stored_schema() or {}).keys())
    return ingest.raw().select(*[f"`{c}`" for c in cols], "_source_file")
