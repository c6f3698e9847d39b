"""Mixing sources to target shares by pivotal rounding of copy counts.

A source that should give 1.3 times its words takes every document once and a
fraction of 0.3 once more. Those fractions are settled pairwise: two documents
exchange words, in a random direction whose odds keep every document's expected
share, until one of them is in or out as a whole. The words taken never change
in an exchange, so a source ends on its target. Documents meet in small random
buckets; the one left open in each bucket goes on to the next level of a
reduction tree, until one is left per source, which is cut to the words that
are missing. All of it is DataFrame functions, and no task ever gathers more
than a bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.llm.tables import stored

BUCKET = 48
GAP = r"[\x20\x09-\x0D]+"
MAX_REPEATS = 2
TOTAL_SHARE = 1.5
CYCLED_WEIGHTS = (5, 2, 1)


def count_words(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    edges = text.rlike(f"^{GAP}").cast("int") + text.rlike(rf"[\x20\x09-\x0D]\z").cast("int")
    return F.when(F.length(text) > 0, F.size(F.split(text, GAP, -1)) - edges).otherwise(0).cast("long")


def target_words(sources: DataFrame, total_share: float, max_repeats: float) -> DataFrame:
    """Add `target` to sources (source_size, weight).

    total_share of all words is dealt by weight. A source stops at max_repeats
    times its size; what it can't take is dealt again among the others.
    """
    words, weight = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    cap, level, last = max_repeats * F.col("source_size"), 0.0, None
    full = lambda: cap <= F.col("weight") * level
    capped, rest = 0, weight
    while rest and level != last:
        last, level = level, (total_share * words - capped) / rest
        capped, rest = sources.agg(F.sum(F.when(full(), cap).otherwise(0.0)),
                                   F.sum(F.when(~full(), F.col("weight")))).first()
    return sources.withColumn("target", F.least(cap.cast("double"), F.col("weight") * F.lit(float(level)))
                              if rest else cap.cast("double"))


def _exchange(state: Column, other: Column) -> Column:
    """One exchange between the open document and the next: settles one, keeps the other open."""
    a, b = state["open"], other
    gain = F.least(a["size"] - a["part"], b["part"])
    loss = F.least(a["part"], b["size"] - b["part"])
    chance = F.pmod(F.xxhash64(a["doc_id"], b["doc_id"], a["size"], F.lit(11)), F.lit(1 << 40)) / float(1 << 40)
    up = chance * (gain + loss) < loss
    first_done = F.when(up, a["size"] - a["part"] <= b["part"]).otherwise(a["part"] <= b["size"] - b["part"])

    def doc(x: Column, part: Column) -> Column:
        return F.struct(x["doc_id"].alias("doc_id"), x["size"].alias("size"), x["copies"].alias("copies"),
                        part.cast("double").alias("part"))

    settled = F.when(first_done, doc(a, F.when(up, a["size"]).otherwise(0))).otherwise(
        doc(b, F.when(up, 0).otherwise(b["size"])))
    left = F.when(first_done, doc(b, b["part"] + F.when(up, a["part"] - a["size"]).otherwise(a["part"]))).otherwise(
        doc(a, a["part"] + F.when(up, b["part"]).otherwise(b["part"] - b["size"])))
    return F.struct(F.array_append(state["done"], settled).alias("done"), left.alias("open"))


def mixed(sizes: DataFrame, weights: DataFrame, total_share: float = TOTAL_SHARE,
          max_repeats: float = MAX_REPEATS) -> DataFrame:
    """How many words a mix takes of each document.

    sizes: doc_id, source, size. weights: source, weight; each source once, null
    included. Returns doc_id, source, size, source_size, target and taken. taken
    is a whole number of copies for all but at most one document of a source.
    Equal inputs give equal mixes, whatever their order. Empty documents are
    taken 0 times, and a source without words has target 0.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    sources = stored(totals.join(weights.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of"),
                     "mix-sources")
    sources = target_words(sources, total_share, max_repeats)
    most = sources.agg(F.max("docs")).first()[0] or 0
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    dealt = sizes.withColumnRenamed("source", "of").join(sources, F.col("of").eqNullSafe(F.col("source"))).drop("of").select(
        "source", "source_size", "target", F.ceil(F.col("docs") / BUCKET).alias("buckets"),
        F.struct("doc_id", "size", F.floor(rate).alias("copies"),
                 ((rate - F.floor(rate)) * F.col("size")).alias("part")).alias("doc"))
    of = ["source", "source_size", "target"]
    splits = F.col("doc.part") > 0
    settled = [dealt.where(~splits).select(*of, "doc")]
    left = dealt.where(splits).select(*of, "doc", F.pmod(F.xxhash64("doc.doc_id", F.lit(5)), "buckets").alias("bucket"))
    buckets = max(1, -(-most // BUCKET))
    while True:
        docs = F.sort_array(F.collect_list("doc"))
        level = stored(left.groupBy(*of, "bucket").agg(docs.alias("docs")).select(*of, "bucket", F.aggregate(
            F.slice("docs", 2, F.size("docs")),
            F.struct(F.slice("docs", 1, 0).alias("done"), F.col("docs")[0].alias("open")), _exchange).alias("state")), "mix-level")
        settled.append(level.select(*of, F.explode("state.done").alias("doc")))
        left = level.select(*of, F.col("state.open").alias("doc"), F.floor(F.col("bucket") / BUCKET).alias("bucket"))
        if buckets == 1:
            break
        buckets = -(-buckets // BUCKET)
    out = left.select(*of, "doc")
    for part in settled:
        out = out.unionByName(part)
    return out.select("doc.doc_id", "source", "doc.size", "source_size", "target",
                      (F.col("doc.copies") * F.col("doc.size") + F.round("doc.part")).cast("long").alias("taken"))


def cycled_weights(sizes: DataFrame, cycle: tuple[int, ...] = CYCLED_WEIGHTS) -> DataFrame:
    """Weights for the sources of sizes, in code-point order with null last, repeating the cycle."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sizes.select("source").distinct().select(
        "source", F.array(*map(F.lit, cycle))[place % len(cycle)].alias("weight"))


def document_sizes(docs: DataFrame) -> DataFrame:
    """doc_id, source and number of words of each document, stored, so that texts are read once."""
    return stored(docs.select("doc_id", "source", count_words(F.col("text")).alias("size")), "mix-sizes")


def document_mix(spark, data_dir: str) -> DataFrame:
    """The words that the standard mix takes of every document."""
    sizes = document_sizes(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return mixed(sizes, cycled_weights(sizes)).select("doc_id", "size", "source_size", "target", "taken")
