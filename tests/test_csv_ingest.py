"""Landed CSV files reach the raw table whole, whatever their folders are called."""

import os

from lakeshore.sources import landing


def test_headers_of_few_and_of_many_files_are_read_alike(spark, tmp_path, monkeypatch):
    texts = {"b +%20.csv": "﻿id,\"full, name\"\r\n1,Ada\r\n", "a.csv": "id\n", "empty.csv": "", "blank.csv": "\nid\n"}
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    paths = [f"file:{tmp_path}/{name}" for name in texts]
    few = landing.headers(spark, paths)
    monkeypatch.setattr(landing, "FEW_FILES", 0)
    assert landing.headers(spark, paths) == few == [(paths[0], ("id", "full, name")), (paths[1], ("id",))]
