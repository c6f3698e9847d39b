"""Similarity join of documents by the Jaccard similarity of their word shingles.

Two similar sets must share one of their first few shingles in any common
order. Rare shingles come first here, so unlike documents hardly ever meet.
Where a document's first shingles are frequent all the same, its prefix is made
longer, and two documents then have to share correspondingly many shingles of
it before their full sets are compared.

Copies with equal sets are joined as one. Large groups of near copies are first
linked through one member per shingle, so that only documents still apart need
to be set against each other; no pair within a component is ever listed.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.components import connected_components
from lakeshore.llm.tables import stored
from lakeshore.llm.words import hashed_words, mixed, shingles

SKETCH_BITS = 22     # counters of the frequency sketch: 16 MB, whatever the corpus; they set the order, not the result
CHUNK_BITS = 14
MATCHES_A_DOUBLING = 8


def shingle_set(text: bytes, words: int) -> np.ndarray:
    """The distinct shingles of a text, A-Z lower-cased, in ascending order of their hash."""
    return np.unique(shingles(hashed_words(text.lower()), words))


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))


def _buckets(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)


def bucket_counts(rows: DataFrame, keys_of: Callable[[pa.Array], Iterable[np.ndarray]]) -> np.ndarray:
    """How many rows have a key in each of 2^SKETCH_BITS buckets: a table of fixed size, summed up by Spark.

    keys_of gives the 64-bit keys of batches of rows, each key once a row.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << SKETCH_BITS, np.uint32)
        for batch in batches:
            for keys in keys_of(batch.column(0)):
                counts[_buckets(keys)] += 1
        parts = counts.reshape(-1, 1 << CHUNK_BITS)
        used = np.flatnonzero(parts.any(axis=1))
        yield pa.RecordBatch.from_pydict({"chunk": used, "counts": [zlib.compress(parts[i].tobytes(), 1) for i in used]},
                                         pa.schema([("chunk", pa.int64()), ("counts", pa.binary())]))

    def add(parts: pa.Table) -> pa.Table:
        total = np.zeros(1 << CHUNK_BITS, np.uint64)
        for part in parts.column("counts"):
            total += np.frombuffer(zlib.decompress(part.as_py()), np.uint32)
        total = np.minimum(total, 2**32 - 1).astype(np.uint32)
        return pa.table({"chunk": parts.column("chunk")[:1], "counts": [zlib.compress(total.tobytes(), 1)]})

    out = np.zeros((1 << (SKETCH_BITS - CHUNK_BITS), 1 << CHUNK_BITS), np.uint32)
    kind = "chunk bigint, counts binary"
    for row in rows.mapInArrow(count, kind).groupBy("chunk").applyInArrow(add, kind).collect():
        out[row["chunk"]] = np.frombuffer(zlib.decompress(row["counts"]), np.uint32)
    return out.reshape(-1)


def _id_keys(ids: pa.Array) -> np.ndarray:
    return mixed(ids.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64))


def prefixes(docs: DataFrame, words: int, percent: int, frequencies: np.ndarray) -> DataFrame:
    """Per document: set size, two fingerprints of the set, and its prefix, rarest shingles first.

    Similar documents share at least one of the first entries of `prefix` (see
    _first). All of it is longer, the more so the more candidates the frequencies
    let expect, and there they must share correspondingly more.
    """
    load = float(frequencies.mean())
    usual = load + 4 * load ** 0.5 + 1
    signed = lambda x: x.view(np.int64)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                keys = shingle_set(text.as_py(), words)
                n = len(keys)
                first = n - -(-percent * n // 100) + 1 if n else 0   # as in _first
                counts = frequencies[_buckets(keys)]
                order = np.argsort(counts, kind="stable")
                expected = np.maximum(0, counts[order[:first]] - usual).sum()
                more = MATCHES_A_DOUBLING * int(np.log2(1 + expected))
                rows.append((doc_id, n, int(signed(keys.sum(dtype=np.uint64, keepdims=True))[0]),
                             int(signed(mixed(keys ^ np.uint64(n)).sum(dtype=np.uint64, keepdims=True))[0]),
                             signed(keys[order[:first + more]])))
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), kinds, strict=True)],
                                             names=["doc_id", "n", "key1", "key2", "prefix"])

    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64())]
    return _texts(docs).mapInArrow(cut, "doc_id bigint, n int, key1 bigint, key2 bigint, prefix array<bigint>")


def _first(percent: int) -> Column:
    """Length of the prefix in which similar sets share a shingle at least."""
    return (F.col("n") - F.ceil(percent * F.col("n") / 100) + 1).cast("int")


def _overlap(percent: int) -> Column:
    """Shingles that sets of n and m have in common at least, if they are similar."""
    return F.ceil(percent * (F.col("n") + F.col("m")) / (100 + percent))


def _may_be_similar(percent: int) -> Column:
    """Whether sizes, and the places of one shared shingle, leave room for enough others.

    As long as it is the first shared one, all before it are missing in the other set.
    """
    return (100 * F.least("n", "m") >= percent * F.greatest("n", "m")) & (
        F.least(F.col("n") - F.col("i"), F.col("m") - F.col("j")) >= _overlap(percent))


def _enough_in_prefixes(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b, n, m) that share as many shingles in their whole prefixes as similar sets must.

    Of the set whose prefix ends first in the common order, at most n - overlap
    shingles are missing in the other, so the rest of that prefix is shared.
    """
    x, y = (classes.select(F.col("rep.doc_id").alias(doc), F.col("rep.prefix").alias(name)) for doc, name in (("a", "x"), ("b", "y")))
    least = F.least(F.size("x") - F.col("n"), F.size("y") - F.col("m")) + _overlap(percent)
    return pairs.join(x, "a").join(y, "b").where(F.size(F.array_intersect("x", "y")) >= least).select("a", "b", "n", "m")


def _similar(pairs: DataFrame, classes: DataFrame, docs: DataFrame, words: int, percent: int, frequencies: np.ndarray) -> DataFrame:
    """The pairs (a, b, n, m) whose sets are similar enough, stored.

    Only documents whose prefixes share enough are read into sets.
    """
    pairs = stored(_enough_in_prefixes(pairs, classes, percent), "pairs")
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))
    wanted = bucket_counts(ids, lambda column: [_id_keys(column)]) > 0

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(wanted[_buckets(_id_keys(batch.column("doc_id")))]))
            sets = [shingle_set(text.as_py(), words) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([x.view(np.int64) for x in sets], pa.list_(pa.int64()))],
                                             names=["doc_id", "keys"])

    sets = stored(_texts(docs).where("doc_id is not null").mapInArrow(full_sets, "doc_id bigint, keys array<bigint>"), "sets")
    rows = pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("keys").alias("x")), "a").join(
        sets.select(F.col("doc_id").alias("b"), F.col("keys").alias("y")), "b")
    return stored(rows.where(F.size(F.array_intersect("x", "y")) >= _overlap(percent)).select("a", "b"), "links")


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id of every document of docs (doc_id, text).

    Documents whose sets of `words`-word shingles have a Jaccard similarity of
    `percent` or more are linked; component_id is the smallest doc_id reachable
    by links. A text of fewer words, but not none, is one shingle; null and empty
    texts have no shingles and no links. Repeated rows stay; rows without a
    doc_id stay too, with the component of their text.
    """
    frequencies = bucket_counts(_texts(docs).select("text"), lambda texts: (shingle_set(x.as_py(), words) for x in texts))
    cut = stored(prefixes(docs, words, percent, frequencies), "prefixes")
    same = ["n", "key1", "key2"]
    classes = stored(cut.where("n > 0 and doc_id is not null").groupBy(*same).agg(
        F.min(F.struct("doc_id", "prefix")).alias("rep")), "classes")
    entries = classes.select(F.col("rep.doc_id").alias("doc_id"), "n", F.posexplode(F.slice("rep.prefix", F.lit(1), _first(percent))).alias("i", "token"))
    shared = entries.groupBy("token").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).where("hub < last")
    lists = stored(entries.join(shared.select("token", "hub"), "token"), "shared-shingles")

    other = [F.col(x).alias(y) for x, y in (("token", "t"), ("doc_id", "b"), ("n", "m"), ("i", "j"))]
    pair = ["a", "b", "n", "m"]
    hubs = lists.where("doc_id = hub").select("token", F.col("doc_id").alias("a"), "n", "i")
    to_hubs = hubs.join(lists.where("doc_id != hub").select(*other), F.col("token") == F.col("t")).where(
        _may_be_similar(percent)).select(*pair).distinct()
    links = _similar(to_hubs, classes, docs, words, percent, frequencies)
    part = connected_components(links)

    parted = lists.join(part, F.col("doc_id") == F.col("node"), "left").withColumn("c", F.coalesce("component", "doc_id"))
    apart = parted.groupBy("token").agg(F.min("c").alias("least"), F.max("c").alias("most")).where("least < most")
    parted = stored(parted.join(apart.select("token"), "token", "left_semi").select("token", "doc_id", "n", "i", "c"), "open-lists")
    across = parted.withColumnRenamed("doc_id", "a").join(parted.select(*other, F.col("c").alias("d")), (
        F.col("token") == F.col("t")) & (F.col("a") < F.col("b")) & (F.col("c") != F.col("d")) & _may_be_similar(percent))
    links = links.unionByName(_similar(across.select(*pair).distinct(), classes, docs, words, percent, frequencies))
    groups = connected_components(links)

    named = classes.join(groups, F.col("rep.doc_id") == F.col("node"), "left").select(
        F.struct(*same).alias("set"), F.coalesce("component", "rep.doc_id").alias("component"))
    return cut.select("doc_id", "n", F.struct(*same).alias("of")).join(named, F.col("of") == F.col("set"), "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def document_near_copies(spark, data_dir: str) -> DataFrame:
    """Components of documents that share 85% of their four-word shingles."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), words=4, percent=85)
