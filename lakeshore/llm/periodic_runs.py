"""Periodic runs in texts: the same words over and over, four times or more.

A run with period q holds every word again q words later. To find all runs of
periods from B/2 to B, the text is cut into overlapping blocks of B words, and
the squared differences between a block and the words that follow it are summed
up for every distance at once, by a number-theoretic transform in whole numbers.
Where the sum is zero the block recurs; its nearest recurrence is the period of
the run that holds it, which is then followed to both ends. B doubles from 1 to
the longest possible period, so a text of n words takes n log² n steps at most.

Only where every word recurs within B words can a block do so as a whole; the
transform leaves out all else, which is nearly all of an ordinary text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.words import SPACED, hashed_words, pieces

LEAST_REPEATS, LEAST_WORDS = 4, 6
PRIME, ROOT = 998_244_353, 3   # 119 * 2^23 + 1 and a generator of its units
CELLS = 1 << 20                # numbers transformed at once: 8 MB
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"

_turns: dict[int, np.ndarray] = {}


def _turn(n: int) -> np.ndarray:
    """The first n/2 powers of an n-th root of unity."""
    if n not in _turns:
        powers = np.ones(n // 2, np.uint64)
        step, done = pow(ROOT, (PRIME - 1) // n, PRIME), 1
        while done < len(powers):
            powers[done:2 * done] = powers[:done] * np.uint64(pow(step, done, PRIME)) % PRIME
            done *= 2
        _turns[n] = powers
    return _turns[n]


def transform(rows: np.ndarray) -> np.ndarray:
    """The number-theoretic transform of each row, in bit-reversed order; the length is a power of two."""
    count, n = rows.shape
    size = n
    while size > 1:
        parts = rows.reshape(count, -1, 2, size // 2)
        low, high = parts[:, :, 0], parts[:, :, 1]
        rows = np.stack([(low + high) % PRIME, (low + PRIME - high) * _turn(size) % PRIME], axis=2)
        size //= 2
    return rows.reshape(count, n)


def transform_back(rows: np.ndarray) -> np.ndarray:
    """The inverse of transform."""
    count, n = rows.shape
    size = 2
    while size <= n:
        parts = rows.reshape(count, -1, 2, size // 2)
        turn = _turn(size)
        back = np.concatenate([turn[:1], PRIME - turn[:0:-1]])
        low, high = parts[:, :, 0], parts[:, :, 1] * back % PRIME
        rows = np.stack([(low + high) % PRIME, (low + PRIME - high) % PRIME], axis=2)
        size *= 2
    return rows.reshape(count, n) * np.uint64(pow(n, -1, PRIME)) % PRIME


def differences(words: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """For the block of `size` words at each start: the sum of squared differences at distances 0 to size, modulo PRIME.

    words are numbers below PRIME, with at least 2 * size more after the last start.
    """
    window = words[starts[:, None] + np.arange(2 * size)]
    block = np.zeros_like(window)
    block[:, -np.arange(size)] = window[:, :size]
    products = transform_back(transform(window) * transform(block) % PRIME)[:, :size + 1]
    squares = np.zeros((len(starts), 2 * size + 1), np.uint64)
    np.cumsum(window * window % PRIME, axis=1, out=squares[:, 1:])
    there = squares[:, size:] - squares[:, :size + 1]
    return (there + squares[:, size:size + 1] + 2 * (PRIME - products)) % PRIME


def nearest_recurrence(words: np.ndarray, starts: np.ndarray, size: int, n: int) -> np.ndarray:
    """The least distance from 1 to size at which each block of `size` words recurs within the first n words; else 0."""
    found = np.zeros(len(starts), np.int64)
    step = max(1, CELLS // (2 * size))
    for at in range(0, len(starts), step):
        part = starts[at:at + step]
        block, distance = np.nonzero(differences(words, part, size)[:, 1:] == 0)
        distance += 1
        while len(block):   # a sum may also be a multiple of PRIME, so the words are compared
            firsts = np.flatnonzero(np.r_[True, block[1:] != block[:-1]])
            b, d = block[firsts], distance[firsts]
            inside = part[b] + d + size <= n
            same = inside.copy()
            place = part[b[inside], None] + np.arange(size)
            same[inside] = (words[place] == words[place + d[inside, None]]).all(axis=1)
            found[at + b[same]] = d[same]
            rest = ~np.isin(block, b[same])
            rest[firsts] = False
            block, distance = block[rest], distance[rest]
    return found


def _equal_after(words: np.ndarray, at: int, period: int, n: int, chunk: int) -> int:
    """The first place from `at` on whose word differs from the one `period` words later, or where there is none."""
    while at + period < n:
        end = min(at + chunk, n - period)
        unlike = np.flatnonzero(words[at:end] != words[at + period:end + period])
        if len(unlike):
            return at + int(unlike[0])
        at, chunk = end, 2 * chunk
    return at


def _equal_before(words: np.ndarray, at: int, period: int, chunk: int) -> int:
    """The least place from which on, up to `at`, every word is equal to the one `period` words later."""
    while at > 0:
        start = max(0, at - chunk)
        unlike = np.flatnonzero(words[start:at] != words[start + period:at + period])
        if len(unlike):
            return start + int(unlike[-1]) + 1
        at, chunk = start, 2 * chunk
    return at


def periodic_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of a sequence of word hashes, by start, then period.

    A run is a stretch with smallest period q, at least LEAST_REPEATS times as
    long as q and LEAST_WORDS long, that can't be made longer at either end.
    """
    n = len(words)
    if n < LEAST_WORDS:
        return []
    order = np.argsort(words, kind="stable")
    ordered = words[order]
    again = np.full(n, n)
    same = ordered[1:] == ordered[:-1]
    again[order[:-1][same]] = (order[1:] - order[:-1])[same]
    runs, size, ranks = set(), 1, None
    while size // 2 < n // LEAST_REPEATS:
        stride = max(1, size // 2)
        far = np.concatenate([[-1], np.flatnonzero(again > size), [n]])
        near = np.flatnonzero(np.diff(far) > (LEAST_REPEATS - 1) * (size // 2 + 1))   # long enough for a run but its last period
        starts = np.concatenate([np.arange(-(-(far[i] + 1) // stride) * stride, far[i + 1] - size + 1, stride) for i in near]
                                ) if len(near) else near
        if runs and len(starts):   # blocks deep inside a run found before recur at its shorter period
            inside = np.zeros(n + 1, np.int64)
            for start, length, period in runs:
                inside[start] += 1
                inside[max(start, start + length - size - period + 1)] -= 1
            starts = starts[np.cumsum(inside)[starts] == 0]
        if len(starts):
            if ranks is None:
                ranks = np.empty(n, np.uint64)
                ranks[order] = np.cumsum(np.r_[1, ~same])
            padded = np.concatenate([ranks, np.zeros(2 * size, np.uint64)])
            periods = nearest_recurrence(padded, starts, size, n)
            new = 2 * periods > size
            by_period = np.lexsort((starts[new], periods[new]))
            at, q = starts[new][by_period], periods[new][by_period]
            apart = (q[1:] != q[:-1]) | (at[1:] - at[:-1] > size)
            firsts = np.flatnonzero(np.r_[True, apart]) if len(at) else at
            lasts = np.flatnonzero(np.r_[apart, True]) if len(at) else at
            for first, last in zip(firsts, lasts, strict=True):
                period = int(q[first])
                start = _equal_before(words, int(at[first]), period, size)
                end = _equal_after(words, int(at[last]) + size, period, n, size) + period
                if end - start >= max(LEAST_WORDS, LEAST_REPEATS * period):
                    runs.add((start, end - start, period))
        size *= 2
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _collapsed(text: bytes, n: int, runs: list[tuple[int, int, int]]) -> bytes:
    """The text's words joined by one space, without those that only repeat a run's first period."""
    edges = np.zeros(n + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    dropped, kept, at = np.cumsum(edges) > 0, [], 0
    for piece in pieces(text, SPACED):
        words = piece.split()
        if runs:
            words = [word for word, drop in zip(words, dropped[at:at + len(words)], strict=False) if not drop]
            at += len(piece.split())
        if words:
            kept.append(b" ".join(words))
    return b" ".join(kept)


def repetitions(docs: DataFrame) -> DataFrame:
    """doc_id, runs (start, length, period in words) and collapsed, the text without repetitions, of docs (doc_id, text).

    Words lie between ASCII white space. A null or empty text has no runs and
    an empty collapsed text. Repeated rows stay, each with its own result; other
    columns are left out.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.schema([("doc_id", batch_id), ("runs", pa.list_(pa.struct([(x, pa.int64()) for x in ("start", "length", "period")]))),
                           ("collapsed", pa.string())])
        for batch in batches:
            runs, texts = [], []
            for text in batch.column("text"):
                text = text.as_py()
                words = hashed_words(text)
                runs.append(periodic_runs(words))
                texts.append(_collapsed(text, len(words), runs[-1]).decode())
            found = [[dict(zip(("start", "length", "period"), run, strict=True)) for run in of] for of in runs]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, kinds.field("runs").type), pa.array(texts, pa.string())],
                                             schema=kinds)

    batch_id = pa.int64()
    texts = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(work, f"doc_id bigint, runs {RUNS}, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: the number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the smallest period.
    """
    found = repetitions(docs)
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("length"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    top = found.withColumn("top", longest)
    length = -F.col("top.length")
    return top.select("doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("top.start").alias("start"), length.alias("length"),
                      F.col("top.period").alias("period"), F.floor(1000 * length / F.col("top.period")).alias("exponent_milli"),
                      F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
