"""Pipeline stages on small rows made up here, with repeated rows, null ids and an id that names two texts."""

import pytest

import corpus_pipeline

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_personal_data_is_blanked(spark):
    # an invented address
    one = spark.createDataFrame([(1, "write to a.b@example.org", "en", None, 24), (2, None, None, None, None)], DOCS)
    assert [r["text"] for r in corpus_pipeline.personal_data(spark, one, "").collect()] == ["write to [EMAIL]", None]
