"""Table maintenance and ingest-rule jobs against reference SQL, plus their laws."""

import pytest
from lakeshore.operators.quality import ConstraintViolation, conform, enforce, SchemaMismatch


def test_constraints_reject_the_write(spark):
    # made-up rows for the test: a null name and an under-age row
    df = spark.createDataFrame([(1, "a", 30), (2, None, 20), (3, "c", 10)], "id int, name string, age int")
    with pytest.raises(ConstraintViolation) as e:
        enforce(df, {"name_not_null": "name IS NOT NULL", "adult": "age >= 18"})
    assert e.value.counts == {"name_not_null": 1, "adult": 1}


def test_conform_refuses_changed_schema(spark):
    df = spark.createDataFrame([(1, "a")], "id int, name string")
    with pytest.raises(SchemaMismatch):
        conform(df, df.select("id").schema)
