"""Benchmark decontamination with a positional inverted index of the corpus.

The index is cut by documents: a segment holds the terms of about a million
words, each with the positions where it occurs, and is one row of a stored
table. Looking up a test passage starts at its rarest term in the segment and
intersects the position lists of the others, shifted by their place in the
passage; common terms are only ever looked up near what is left. No group of
equal words or passages meets in one task, whatever its share of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.tables import stored
from lakeshore.llm.words import hashed_words, word_bytes

WINDOW_WORDS = 10
SEGMENT_WORDS = 1 << 20
BLOCK_BYTES = 8_000_000  # test texts that one pass over the index looks up
NEAR_TERMS = 4           # rarest terms of a test text that must lie close together for a proximity match

_LOWER = bytes(range(256)).lower()
_TERM_BYTES = word_bytes(bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]))

INDEX = ("segment string, doc_ids array<bigint>, text_keys array<bigint>, n_words array<int>, "
         "terms binary, counts binary, steps binary")


def terms_of(text: bytes) -> np.ndarray:
    """Hashed words of a text: runs of digits, letters and all non-ASCII characters, A-Z lower-cased."""
    return hashed_words(text.translate(_LOWER), _TERM_BYTES)


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    made, rows, size = 0, [], 0

    def segment() -> pa.RecordBatch:
        words = np.concatenate([x[2] for x in rows])
        order = np.argsort(words, kind="stable").astype(np.int32)
        ordered = words[order]
        first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[:len(ordered)])
        counts = np.diff(np.append(first, len(ordered))).astype(np.int32)
        return pa.RecordBatch.from_pylist([{
            "segment": f"{TaskContext.get().partitionId()}-{made}", "doc_ids": [x[0] for x in rows],
            "text_keys": [x[1] for x in rows], "n_words": [len(x[2]) for x in rows], "terms": ordered[first].tobytes(),
            "counts": counts.tobytes(), "steps": np.diff(order, prepend=np.int32(0)).tobytes()}], schema)

    schema = pa.schema([("segment", pa.string()), ("doc_ids", pa.list_(pa.int64())), ("text_keys", pa.list_(pa.int64())),
                        ("n_words", pa.list_(pa.int32())), ("terms", pa.binary()), ("counts", pa.binary()),
                        ("steps", pa.binary())])
    for batch in batches:
        for doc_id, key, text in zip(*(batch.column(i) for i in range(3)), strict=True):
            words = terms_of(text.as_py())
            if rows and size + len(words) > SEGMENT_WORDS:
                yield segment()
                made, rows, size = made + 1, [], 0
            rows.append((doc_id.as_py(), key.as_py(), words))
            size += len(words)
    if rows:
        yield segment()


def positional_index(docs: DataFrame) -> DataFrame:
    """The stored index of docs (doc_id, text): a row per segment, a null text counting as an empty one."""
    text = F.coalesce("text", F.lit(""))
    return stored(docs.select("doc_id", F.xxhash64("text"), text.cast("binary")).mapInArrow(_segments, INDEX), "index")


@dataclass
class Passages:
    """Test texts as hashed terms, end to end, with the windows that count as an occurrence."""

    ids: list[str]
    words: np.ndarray      # all terms of all texts
    bounds: np.ndarray     # where each text starts, and the end
    starts: np.ndarray     # first term of each window
    sizes: np.ndarray      # words of each window
    owners: np.ndarray     # text of each window
    frequency: np.ndarray  # occurrences of each term in the whole corpus

    @classmethod
    def of(cls, items: list[tuple[str, bytes]], window: int) -> Passages:
        terms = [terms_of(text) for _, text in items]
        bounds = np.cumsum([0, *map(len, terms)])
        windows = [(bounds[i] + at, min(window, len(x)), i) for i, x in enumerate(terms)
                   for at in range(max(0, len(x) - window) + 1) if len(x)]
        starts, sizes, owners = np.array(windows, np.int64).reshape(-1, 3).T
        words = np.concatenate([*terms, np.zeros(0, np.uint64)])
        return cls([x for x, _ in items], words, bounds, starts, sizes, owners, np.zeros(len(words), np.int64))


class Segment:
    """One index row, opened for lookups."""

    def __init__(self, row: dict) -> None:
        self.ends = np.cumsum(row["n_words"])
        self.terms = np.frombuffer(row["terms"], np.uint64)
        self.counts = np.frombuffer(row["counts"], np.int32)
        self.firsts = np.cumsum(self.counts) - self.counts
        self.positions = np.cumsum(np.frombuffer(row["steps"], np.int32), dtype=np.int32)

    def lists(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each word, which position list it has and how long that is; 0 without one."""
        at = np.searchsorted(self.terms, words).clip(max=max(0, len(self.terms) - 1))
        return at, np.where(self.terms[at] == words, self.counts[at], 0) if len(self.terms) else np.zeros_like(at)

    def list_of(self, at: int) -> np.ndarray:
        return self.positions[self.firsts[at]:self.firsts[at] + self.counts[at]]

    def doc_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.ends, positions, side="right")

    def phrase(self, at: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Where the terms with position lists `at` stand one after another within one document."""
        order = np.argsort(counts, kind="stable")
        left = self.list_of(at[order[0]]) - order[0]
        for k in order[1:]:
            if not len(left):
                return left
            other = self.list_of(at[k])
            place = np.searchsorted(other, left + k).clip(max=len(other) - 1)
            left = left[other[place] == left + k]
        return left[self.doc_of(left) == self.doc_of(left + len(at) - 1)]

    def close_together(self, at: np.ndarray, counts: np.ndarray, reach: int) -> np.ndarray:
        """Documents where all terms lie within `reach` words of the rarest one."""
        order = np.argsort(counts, kind="stable")
        left = self.list_of(at[order[0]])
        docs = self.doc_of(left)
        for k in order[1:]:
            other = self.list_of(at[k])
            place = np.searchsorted(other, left)
            near = np.zeros(len(left), bool)
            for shift in (-1, 0):
                x = other[(place + shift).clip(0, len(other) - 1)]
                near |= (np.abs(x - left) <= reach) & (self.doc_of(x) == docs)
            left, docs = left[near], docs[near]
        return np.unique(docs)


def _matches(segment: Segment, passages: Passages) -> tuple[dict[int, list[tuple[int, int]]], dict[int, set], dict[int, set]]:
    """By document: spans of words in exact matches, the test texts matched, and those whose rare terms are close."""
    spans: dict[int, list[tuple[int, int]]] = {}
    exact: dict[int, set] = {}
    near: dict[int, set] = {}
    at, counts = segment.lists(passages.words)
    missing = np.append(0, np.cumsum(counts == 0))
    whole = missing[passages.starts + passages.sizes] == missing[passages.starts]
    for start, size, owner in zip(passages.starts[whole], passages.sizes[whole], passages.owners[whole], strict=True):
        found = segment.phrase(at[start:start + size], counts[start:start + size])
        for place, doc in zip(found.tolist(), segment.doc_of(found).tolist(), strict=True):
            spans.setdefault(doc, []).append((place, place + int(size)))
            exact.setdefault(doc, set()).add(passages.ids[owner])
    for owner, (start, end) in enumerate(zip(passages.bounds[:-1], passages.bounds[1:], strict=True)):
        _, unique = np.unique(passages.words[start:end], return_index=True)
        rare = start + unique[np.argsort(passages.frequency[start + unique], kind="stable")][:NEAR_TERMS]
        if len(rare) == NEAR_TERMS and counts[rare].min() > 0:
            for doc in segment.close_together(at[rare], counts[rare], int(end - start)).tolist():
                near.setdefault(doc, set()).add(passages.ids[owner])
    return spans, exact, near


def _merged(spans: list[tuple[int, int]]) -> list[dict]:
    out: list[dict] = []
    for start, end in sorted(spans):
        if out and start <= out[-1]["end"]:
            out[-1]["end"] = max(end, out[-1]["end"])
        else:
            out.append({"start": start, "end": end})
    return out


def _search(index: DataFrame, items: list[tuple[str, bytes]], window: int) -> DataFrame:
    """Matches of one block of test texts: a row per document that has any."""
    passages = Passages.of(items, window)

    def frequencies(batches):
        for batch in batches:
            for row in batch.to_pylist():
                terms, counts = np.frombuffer(row["terms"], np.uint64), np.frombuffer(row["counts"], np.int32)
                asked = np.isin(terms, passages.words)
                yield pa.RecordBatch.from_pydict({"term": terms[asked].view(np.int64), "n": counts[asked].astype(np.int64)})

    # at most one row for each term of the block
    sums = {row["term"]: row["n"] for row in index.select("terms", "counts").mapInArrow(
        frequencies, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).collect()}
    passages.frequency = np.array([sums.get(x, 0) for x in passages.words.view(np.int64).tolist()], np.int64)
    schema = pa.schema([("segment", pa.string()), ("no", pa.int32()),
                        ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                        ("items", pa.list_(pa.string())), ("near", pa.list_(pa.string()))])

    def matches(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                spans, exact, near = _matches(Segment(row), passages)
                yield pa.RecordBatch.from_pylist([
                    {"segment": row["segment"], "no": doc, "spans": _merged(spans.get(doc, [])),
                     "items": sorted(exact.get(doc, ())), "near": sorted(near.get(doc, set()) - exact.get(doc, set()))}
                    for doc in sorted(spans.keys() | near.keys())], schema)

    return index.select("segment", "n_words", "terms", "counts", "steps").mapInArrow(
        matches, "segment string, no int, spans array<struct<start:int,end:int>>, items array<string>, near array<string>")


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Per document of docs (doc_id, text): what it shares with benchmark (item_id, text).

    A window is `window` consecutive words of a test text, or all of it if it is
    shorter. n_hit counts the document's words inside any occurrence of one,
    items names the test texts with such windows, near_items those whose rarest
    terms lie close together without an exact match. Repeated rows stay, null
    texts have no words, a null item_id reads as an empty name. text_key is
    xxhash64 of the text and tells documents with equal or null ids apart.
    """
    index = positional_index(docs)
    named = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("id"),
                             F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    blocks = 1 + (named.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_BYTES
    found = None
    for block in range(blocks):  # each block of test texts has a bounded size and is set against all documents
        items = named.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).distinct().collect()
        part = _search(index, sorted((row["id"], bytes(row["text"])) for row in items), window)
        found = part if found is None else found.unionByName(part)
    names = lambda column: F.array_sort(F.array_distinct(F.flatten(F.collect_list(column)))).alias(column)
    found = found.groupBy("segment", "no").agg(F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
                                               names("items"), names("near"))
    hit = F.aggregate("spans", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), lambda a, x: F.struct(
        (a["n"] + F.greatest(x["end"] - F.greatest(x["start"], a["end"]), F.lit(0))).alias("n"),
        F.greatest(a["end"], x["end"]).alias("end")), lambda a: a["n"])
    rows = index.select("segment", F.posexplode(F.arrays_zip("doc_ids", "text_keys", "n_words")).alias("no", "doc"))
    none = F.array().cast("array<string>")
    return rows.join(found, ["segment", "no"], "left").select(
        F.col("doc.doc_ids").alias("doc_id"), F.col("doc.text_keys").alias("text_key"),
        F.col("doc.n_words").cast("long").alias("n_words"), F.coalesce(hit, F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", none).alias("items"), F.coalesce("near", none).alias("near_items"))


def document_contamination(spark, data_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    found = contamination(spark.read.parquet(f"{data_dir}/documents.parquet"),
                          spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), F.size("near_items").cast("long").alias("n_near_items"))
