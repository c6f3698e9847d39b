"""License notices in texts.

Texts and notices are cut into overlapping windows of a few words, and each
window gets MinHash values of its word pairs. A text window that agrees with a
notice window in any band retrieves the notice, which then counts only if the
text around holds almost all of its word pairs, and each of those that set it
apart from other licenses' notices, such as name and version. A match that a
better one in the same place explains does not count. Bands have one value each and
there are BANDS of them: a window that holds a whole short notice has a Jaccard
similarity of at least 0.5 with it and is missed with a chance of 0.5^BANDS.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.decontamination import terms_of
from lakeshore.llm.words import mixed, shingles

WINDOW = 8
STRIDE = 2
BANDS = 14
MIN_CONTAINED = 0.9
CHUNK_WORDS = 1 << 17

#: License names and the notices that texts carry for them.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0",
                   "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"],
    "GPL-3.0": ["licensed under the GNU General Public License, version 3",
                "under the terms of the GNU General Public License as published by the Free Software Foundation, "
                "either version 3 of the License, or (at your option) any later version"],
    "LGPL-3.0": ["licensed under the GNU Lesser General Public License, version 3",
                 "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, "
                 "either version 3 of the License, or (at your option) any later version"],
    "LGPL-2.1": ["licensed under the GNU Lesser General Public License, version 2.1",
                 "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; "
                 "either version 2.1 of the License, or (at your option) any later version"],
    "AGPL-3.0": ["licensed under the GNU Affero General Public License, version 3",
                 "under the terms of the GNU Affero General Public License as published by the Free Software Foundation, "
                 "either version 3 of the License, or (at your option) any later version"],
    "GPL-2.0": ["licensed under the GNU General Public License, version 2",
                "under the terms of the GNU General Public License as published by the Free Software Foundation; "
                "either version 2 of the License, or (at your option) any later version"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0",
                     "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0",
                  "licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0",
                     "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
}

_SEEDS = np.random.default_rng(11).integers(1, 1 << 63, BANDS, np.uint64)


def band_values(pairs: np.ndarray, seed: np.uint64) -> np.ndarray:
    """The least hash of the word pairs in each window, for windows starting at every word."""
    least = mixed(pairs ^ seed)
    for step in (1, 2, 3):  # 1 + 1 + 2 + 3 pairs: those of WINDOW words
        least = np.minimum(least, np.append(least[step:], np.full(min(step, len(least)), least.max(initial=np.uint64(0)))))
    return least


class Notices:
    """Notices with the band values of their windows."""

    def __init__(self, notices: dict[str, list[str]]) -> None:
        self.items = [(name, terms_of(text.encode())) for name, texts in notices.items() for text in texts]
        self.pairs = [np.unique(shingles(terms, 2)) for _, terms in self.items]
        found = []
        for no, (_, terms) in enumerate(self.items):
            pairs = shingles(terms, 2)
            starts = range(0, max(1, len(terms) - WINDOW + 1), STRIDE)
            found += [(band, int(mixed(pairs[s:s + WINDOW - 1] ^ seed).min()), no, s)
                      for s in starts for band, seed in enumerate(_SEEDS)]
        found = np.array(found, np.uint64).reshape(-1, 4)
        self.keys = [found[found[:, 0] == band][:, 1:] for band in range(BANDS)]
        self.keys = [rows[np.argsort(rows[:, 0])] for rows in self.keys]
        self.sizes = np.array([len(terms) for _, terms in self.items])
        self.needed = np.ceil(MIN_CONTAINED * np.array([len(pairs) for pairs in self.pairs])).astype(np.int64)
        self.telling = [self._telling(no) for no in range(len(self.items))]
        self.any_pair = np.unique(np.concatenate(self.pairs))

    def _telling(self, no: int) -> np.ndarray:
        """The notice's word pairs that a similar notice of another license lacks."""
        own = self.pairs[no]
        lacking = [np.setdiff1d(own, pairs) for (name, _), pairs in zip(self.items, self.pairs, strict=True) if name != self.items[no][0]]
        return np.unique(np.concatenate([own[:0], *(x for x in lacking if 2 * len(x) <= len(own))]))

    def candidates(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Notices, and words where they would start, for windows that share a band value."""
        out = []
        for seed, rows in zip(_SEEDS, self.keys, strict=True):
            least = band_values(pairs, seed)[::STRIDE]
            first = np.searchsorted(rows[:, 0], least)
            windows = np.flatnonzero(rows[first.clip(max=len(rows) - 1), 0] == least)
            first = first[windows]
            times = np.searchsorted(rows[:, 0], least[windows], side="right") - first
            owner = np.repeat(first - np.cumsum(times) + times, times) + np.arange(times.sum())
            no, start = rows[owner, 1:].astype(np.int64).T
            out.append(np.stack([no, np.repeat(windows, times) * STRIDE - start]))
        return tuple(np.unique(np.concatenate(out, axis=1), axis=1))

    def verified(self, pairs: np.ndarray, no: int, start: int, end: int) -> tuple[int, int, np.ndarray] | None:
        """Span of words, within start..end, that holds enough of the notice's word pairs, if any, and these pairs."""
        hits = start + np.flatnonzero(np.isin(pairs[start:end - 1], self.pairs[no]))
        held = np.unique(pairs[hits])
        if len(held) < self.needed[no] or not np.isin(self.telling[no], held).all():
            return None
        return int(hits[0]), int(hits[-1]) + 2, held

    def best(self, found: dict[tuple[int, int, int], np.ndarray]) -> list[tuple[int, int, str]]:
        """The matches (first word, end, notice) of a text, without those that lie in a better one and hold no pair that it lacks."""
        kept: list[tuple[int, int, int]] = []
        for a, b, no in sorted(found, key=lambda x: (-len(found[x]) / len(self.pairs[x[2]]), -len(found[x]), x)):
            held = found[a, b, no]
            if not any(c <= a and b <= d and np.isin(held, self.pairs[other]).all() for c, d, other in kept):
                kept.append((a, b, no))
        return sorted({(a, b, self.items[no][0]) for a, b, no in kept})


def _scan(notices: Notices, texts: list[np.ndarray]) -> list[list[tuple[int, int, str]]]:
    """Per text: (first word, end, license) of each notice found."""
    bounds = np.cumsum([0, *map(len, texts)])
    out: list[dict] = [{} for _ in texts]
    if bounds[-1] > 1:
        pairs = shingles(np.concatenate(texts), 2)
        no, near = notices.candidates(pairs)
        size = notices.sizes[no]
        # a window may begin before the text that holds the notice
        doc = np.searchsorted(bounds, (near + size // 2).clip(0, bounds[-1] - 1), side="right") - 1
        start = np.maximum(bounds[doc], near - WINDOW)
        end = np.minimum(bounds[doc + 1], near + size + WINDOW).clip(min=start + 1)
        # most candidates share a frequent word pair only: too few pairs of any notice are around
        known = np.cumsum(np.append(0, np.isin(pairs, notices.any_pair)))
        for i in np.flatnonzero(known[end - 1] - known[start] >= notices.needed[no]):
            span = notices.verified(pairs, no[i], start[i], end[i])
            if span:
                first, last, held = span
                out[doc[i]][int(first - bounds[doc[i]]), int(last - bounds[doc[i]]), int(no[i])] = held
    return [notices.best(x) for x in out]


def license_notices(docs: DataFrame, notices: dict[str, list[str]] = NOTICES) -> DataFrame:
    """doc_id and notices (license, first_word, end_word) of every document of docs (doc_id, text).

    Words are runs of letters and digits. Null and empty texts have no notices;
    repeated rows stay.
    """
    kind = pa.list_(pa.struct([("license", pa.string()), ("first_word", pa.int64()), ("end_word", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Notices(notices)

        def found(ids: list, texts: list[np.ndarray]) -> pa.RecordBatch:
            rows = [[{"license": name, "first_word": a, "end_word": b} for a, b, name in x] for x in _scan(known, texts)]
            return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(rows, kind)], names=["doc_id", "notices"])

        for batch in batches:
            ids, texts, size = [], [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids.append(doc_id)
                texts.append(terms_of(text.as_py()))
                size += len(texts[-1])
                if size > CHUNK_WORDS:
                    yield found(ids, texts)
                    ids, texts, size = [], [], 0
            if ids:
                yield found(ids, texts)

    return docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text")).mapInArrow(
        scan, "doc_id bigint, notices array<struct<license:string,first_word:bigint,end_word:bigint>>")


def document_licenses(spark, data_dir: str) -> DataFrame:
    """The licenses named in every document, and where."""
    found = license_notices(spark.read.parquet(f"{data_dir}/documents.parquet"))
    names = F.array_sort(F.array_distinct(F.transform("notices", lambda x: x["license"])))
    return found.select("doc_id", F.size("notices").cast("long").alias("n_notices"), F.array_join(names, ",").alias("licenses"),
                        F.array_join(F.transform("notices", lambda x: F.concat_ws(
                            ":", x["license"], x["first_word"], x["end_word"])), ",").alias("spans"))
