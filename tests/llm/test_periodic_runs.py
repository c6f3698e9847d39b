"""Periodic runs equal those found by trying every period at every place."""

import random

import numpy as np

from lakeshore.llm import periodic_runs as pr


def all_runs(words):
    out, n = set(), len(words)
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            if j > i and length >= max(6, 4 * q):
                part = words[i:i + length]
                if all(part[p:] != part[:-p] for p in range(1, q)):
                    out.add((i, length, q))
            i = j + 1
    return sorted(out, key=lambda r: (r[0], r[2]))


def test_runs_equal_all_periods_tried():
    chance = random.Random(3)
    for _ in range(1500):
        words, kinds = [], chance.choice([1, 2, 3, 6])
        for _ in range(chance.randint(0, 6)):
            words += [chance.randrange(kinds) for _ in range(chance.randint(1, 9))] * chance.randint(1, 9)
        assert pr.periodic_runs(np.array(words, np.uint64)) == all_runs(words), words


def test_transform_is_exact():
    numbers = np.random.default_rng(1).integers(0, pr.PRIME, (3, 64)).astype(np.uint64)
    assert (pr.transform_back(pr.transform(numbers)) == numbers).all()


def test_long_texts():
    for words, run in ((np.zeros(300_000, np.uint64), (0, 300_000, 1)),
                       (np.arange(300_000, dtype=np.uint64) % np.uint64(70_001), (0, 300_000, 70_001))):
        assert pr.periodic_runs(words) == [run]


def test_texts_without_their_repetitions(spark):
    rows = [(1, "x \t" + "no no " * 4 + "y"), (2, None), (3, ""), (4, " \n"), (5, "é ü " * 5), (5, "é ü " * 5), (None, "a b")]
    docs = spark.createDataFrame([(i, t, "c") for i, t in rows], "doc_id long, text string, runs string")
    got = {(r["doc_id"], tuple(map(tuple, r["runs"])), r["collapsed"]) for r in pr.repetitions(docs).collect()}
    assert got == {(1, ((1, 8, 1),), "x no y"), (2, (), ""), (3, (), ""), (4, (), ""), (5, ((0, 10, 2),), "é ü"), (None, (), "a b")}
    assert pr.repetitions(docs.limit(0)).collect() == []
    top = pr.run_digests(docs.where("doc_id = 1")).first()
    assert tuple(top)[:6] == (1, 1, 1, 8, 1, 8000)
    assert tuple(pr.run_digests(docs.where("doc_id = 2")).first())[1:6] == (0, None, None, None, None)
