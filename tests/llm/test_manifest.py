"""Proofs of dataset rows equal a tree built step by step in plain Python."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lakeshore.llm import merkle

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def leaf(row, text):
    return digest(*map(field, (row["doc_id"], row["source"], row["lang"], row["n_chars"], text)))


def tree(nodes):
    """The root, and for each node its siblings (left, right) level by level."""
    steps, places, level = [[] for _ in nodes], list(range(len(nodes))), list(nodes)
    while len(level) > 1:
        for i, place in enumerate(places):
            first = place // 16 * 16
            steps[i].append((level[first:place], level[place + 1:first + 16]))
        level = [digest(*level[i:i + 16]) for i in range(0, len(level), 16)]
        places = [place // 16 for place in places]
    return level[0], steps


def expected(rows, received):
    groups = defaultdict(list)
    for row in rows:
        groups[row["source"]].append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    below = []
    for name in names:
        groups[name].sort(key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, leaf(r, r["text"])))
        below.append(tree([leaf(r, r["text"]) for r in groups[name]]))
    root, above = tree([subroot for subroot, _ in below])
    out = []
    for name, (subroot, steps), more in zip(names, below, above, strict=True):
        for row, own in zip(groups[name], steps, strict=True):
            folded = leaf(row, received(row["text"]))
            for left, right in own + more:
                folded = digest(*left, folded, *right)
            siblings = [x for left, right in own + more for x in left + right]
            out.append((row["doc_id"], leaf(row, row["text"]), subroot, root, digest(*siblings), folded, folded == root))
    return sorted(out, key=repr)


def check(docs):
    got = merkle.manifest(docs, F.translate("text", "É", "e"))
    assert sorted(map(tuple, got.collect()), key=repr) == expected(docs.collect(), lambda t: t and t.replace("É", "e"))


@pytest.mark.parametrize("sizes", [[1], [1, 1], [16, 1, 17], [257, 40, 2] + [1] * 15])
def test_proofs_equal_a_plain_tree(spark, sizes):
    rows = [(i * 7 % 1000, f"text É {i}" if i % 3 else None, "fr", None if k == 0 else f"s{k}", i)
            for k, n in enumerate(sizes) for i in range(n)]
    check(spark.createDataFrame(rows, DOCUMENT).repartition(5))


def test_odd_rows(spark):
    rows = [(None, None, None, None, None), (None, "É", None, "", 1), (3, "", "de", "ü", 0), (3, "", "de", "ü", 0), (3, "É", "de", "ü", 0)]
    check(spark.createDataFrame(rows, DOCUMENT))


def test_no_rows(spark):
    assert merkle.manifest(spark.createDataFrame([], DOCUMENT), F.col("text")).collect() == []


def test_other_columns_come_along(spark):
    rows = [(i, "a", digest(str(i)), i, i, "x") for i in range(20)]
    leaves = spark.createDataFrame(rows, "doc_id long, source string, leaf string, place long, tree long, members string")
    got = merkle.proofs(leaves)
    assert set(leaves.columns) <= set(got.columns)
    assert {(r["doc_id"], r["place"], r["tree"]) for r in got.collect()} == {(i, i, i) for i in range(20)}
