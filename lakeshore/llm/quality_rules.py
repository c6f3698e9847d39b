"""Document quality rules: fixed limits plus divergence from how each language usually looks.

The reference of a language is measured on all its documents: the shares of
character classes, and of each word that makes up at least half a percent of
its words. A document is set against the reference of its language by
Jensen-Shannon distance; text that is shouted, listed, tagged with symbols or
repeats a few words lies far from it. Short documents are not judged this way,
as their histograms say too little.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.text_stats import CHAR_CLASSES, char_histogram, text_statistics
from lakeshore.llm.words import hashed_words

COMMON_SHARE = 0.005    # of a language's words; such a word has its own bin
CANDIDATE_SHARE = 0.002  # in one batch; every common word passes it somewhere
MIN_REFERENCE_WORDS = 2000  # languages with fewer words have no reference
MIN_WORDS = 40          # shorter documents are not set against a reference
MAX_CHAR_DISTANCE = 0.30
MAX_WORD_DISTANCE = 0.34


def _by_language(batches: Iterator[pa.RecordBatch], found: dict[str, np.ndarray] | None) -> Iterator[pa.RecordBatch]:
    """Counts of words and character classes per language and batch.

    Without `found` the words of at least CANDIDATE_SHARE in the batch are
    counted, else exactly the words given. Bins -1, -2, ... hold the character
    classes; the bin after them the number of words.
    """
    for batch in batches:
        langs = np.array([x or "" for x in batch.column("lang").to_pylist()], object)
        texts = batch.column("text")
        out: list[tuple[str, int, int]] = []
        for lang in sorted(set(langs)):
            rows = [texts[int(i)].as_py() or b"" for i in np.flatnonzero(langs == lang)]
            words = np.concatenate([hashed_words(text) for text in rows])
            keys, times = np.unique(words, return_counts=True)
            keep = times >= CANDIDATE_SHARE * len(words) if found is None else np.isin(keys, found.get(lang, []))
            out += zip([lang] * int(keep.sum()), keys[keep].view(np.int64).tolist(), times[keep].tolist(), strict=True)
            chars = sum(char_histogram(text) for text in rows)
            out += [(f"{lang}\n", i, int(n)) for i, n in enumerate([*chars, len(words)])]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out, strict=True)] or
                                         [pa.array([], t) for t in (pa.string(), pa.int64(), pa.int64())],
                                         names=["lang", "bin", "n"])


def language_references(docs: DataFrame) -> dict[str, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per language: shares of character classes, hashes of common words, and their shares.

    Languages are few and each has at most 1/COMMON_SHARE common words, so the
    result is small whatever the number of documents.
    """
    texts = docs.select("lang", F.coalesce("text", F.lit("")).cast("binary").alias("text"))

    def counts(found):
        table = texts.mapInArrow(lambda batches: _by_language(batches, found), "lang string, bin bigint, n bigint")
        sums = table.groupBy("lang", "bin").agg(F.sum("n").alias("n"))
        words = sums.where((F.col("bin") == len(CHAR_CLASSES)) & F.col("lang").endswith("\n"))
        large = words.where(F.col("n") >= MIN_REFERENCE_WORDS).select(
            F.expr("substring(lang, 1, length(lang) - 1)").alias("of"), F.col("n").alias("total"))
        kept = sums.join(large, F.regexp_replace("lang", "\n$", "") == F.col("of")).where(
            F.col("lang").endswith("\n") | (F.col("n") >= F.col("total") * (COMMON_SHARE if found else CANDIDATE_SHARE)))
        out: dict[str, dict[int, int]] = {}
        for row in kept.select("lang", "bin", "n").collect():
            out.setdefault(row["lang"], {})[row["bin"]] = row["n"]
        return out

    first = counts(None)
    exact = counts({lang: np.array(sorted(bins), np.int64).view(np.uint64)
                    for lang, bins in first.items() if not lang.endswith("\n")} or {"": np.array([], np.uint64)})
    out = {}
    for key in sorted(x for x in exact if x.endswith("\n")):
        lang, n = key[:-1], exact[key]
        chars = np.array([n[i] for i in range(len(CHAR_CLASSES))], float)
        words = sorted(exact.get(lang, {}).items(), key=lambda x: np.int64(x[0]).view(np.uint64))
        shares = np.array([times for _, times in words], float) / n[len(CHAR_CLASSES)]
        out[lang] = chars / chars.sum(), np.array([w for w, _ in words], np.int64).view(np.uint64), shares
    return out


def jensen_shannon(p: np.ndarray, q: np.ndarray) -> float:
    """Distance of two distributions: 0 when equal, 1 when they share nothing."""
    m = (p + q) / 2
    part = lambda a: float(np.sum(a[a > 0] * np.log2(a[a > 0] / m[a > 0])))
    return float(np.sqrt(max(0.0, (part(p) + part(q)) / 2)))


def distances(text: bytes, reference) -> tuple[float, float]:
    """Distance of a text's character classes and of its common words from a reference."""
    chars, common, shares = reference
    own = char_histogram(text)
    words = hashed_words(text)
    at = np.searchsorted(common, words).clip(max=max(0, len(common) - 1))
    hit = common[at] == words if len(common) else np.zeros(len(words), bool)
    times = np.bincount(at[hit], minlength=len(common)) / max(1, len(words))
    return (jensen_shannon(own / max(1, own.sum()), chars),
            jensen_shannon(np.append(times, 1 - times.sum()), np.append(shares, 1 - shares.sum())))


def with_divergence(docs: DataFrame, references: dict) -> DataFrame:
    """Add char_distance and word_distance: the least ones over the document's language,
    or over all languages where its own is null or has no reference. Null without any reference."""

    @F.arrow_udf("struct<char_distance:double,word_distance:double>")
    def measured(texts: pa.Array, langs: pa.Array) -> pa.Array:
        out = []
        for text, lang in zip(texts, langs.to_pylist(), strict=True):
            near = [references[lang]] if lang in references else references.values()
            out.append(min((distances(text.as_py(), x) for x in near), key=sum, default=(None, None)))
        return pa.StructArray.from_arrays([pa.array([x[i] for x in out], pa.float64()) for i in (0, 1)],
                                          names=["char_distance", "word_distance"])

    return docs.withColumn("divergence", measured(F.coalesce("text", F.lit("")).cast("binary"), "lang"))


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """One row per document (doc_id, text, lang): counts, distances, and whether it is kept.

    base_failed: under ten words, or over a fifth of the words repeated. Of the
    rest, documents of MIN_WORDS words or more are dropped if either distance
    from their language is above its limit. Null texts are empty ones; repeated
    rows stay as they are; an empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text", "lang")
    measured = with_divergence(docs, language_references(docs)).select(
        "doc_id", text_statistics(F.col("text")).alias("s"), "divergence.*")
    failed = (F.col("s.n_words") < 10) | (100 * F.col("s.n_repeat_words") > 20 * F.col("s.n_words"))
    far = (F.col("s.n_words") >= MIN_WORDS) & F.coalesce(
        (F.col("char_distance") > MAX_CHAR_DISTANCE) | (F.col("word_distance") > MAX_WORD_DISTANCE), F.lit(False))
    return measured.select("doc_id", "s.n_words", "s.word_chars", "s.n_symbols", "s.n_dup_lines", "s.n_repeat_words",
                           failed.alias("base_failed"), (~failed & ~far).alias("kept"), "char_distance", "word_distance")


def document_quality(spark, data_dir: str) -> DataFrame:
    """Quality counts and the keep verdict of every document."""
    return quality_verdicts(spark.read.parquet(f"{data_dir}/documents.parquet"))
