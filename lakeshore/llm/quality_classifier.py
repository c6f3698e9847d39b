"""Quality classifier: a sparse ensemble of rules over text statistics.

Shallow trees are grown on a bounded sample of labelled documents. Every path
from a root to a node is a rule, a conjunction of thresholds; an L1-penalised
logistic regression keeps the few rules that matter and weighs them. The result
compiles to one Spark column expression over the statistics, so scoring a
corpus needs no model object on the executors.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.text_stats import text_statistics

MAX_TRAINING_ROWS = 20_000
TREES, DEPTH = 16, 3
PENALTY = 0.002
ACCEPT_SCORE = 0.3

Condition = tuple[str, str, float]


def features(s: str) -> dict[str, Column]:
    """Shares and means that describe a text, from the struct of statistics named s."""
    n = {name: F.col(f"{s}.{name}").cast("double") for name in
         ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_distinct_words",
          "n_top_word", "n_stops", "n_lower", "n_upper", "n_digit", "n_stop", "n_symbol", "n_wide")}
    words, chars, lines = (F.greatest(n[x], F.lit(1.0)) for x in ("n_words", "word_chars", "n_lines"))
    return {
        "words": n["n_words"], "word_length": n["word_chars"] / words, "words_a_line": n["n_words"] / lines,
        "dup_lines": n["n_dup_lines"] / lines, "repeated": n["n_repeat_words"] / words,
        "distinct": n["n_distinct_words"] / words, "top_word": n["n_top_word"] / words,
        "sentence_ends": n["n_stops"] / words, "upper": n["n_upper"] / chars, "digits": n["n_digit"] / chars,
        "punctuation": n["n_stop"] / chars, "symbols": n["n_symbol"] / chars, "marks": n["n_symbols"] / words,
        "wide": n["n_wide"] / chars,
    }


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; each is a conjunction of (feature, "<=" or ">", threshold)."""

    intercept: float
    rules: tuple[tuple[float, tuple[Condition, ...]], ...]

    def score(self, columns: dict[str, Column]) -> Column:
        """Probability of label 1, as a column expression."""
        total = reduce(lambda a, b: a + b, [F.when(holds(rule, columns), F.lit(weight)).otherwise(0.0)
                                            for weight, rule in self.rules], F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def holds(rule: tuple[Condition, ...], columns: dict[str, Column]) -> Column:
    """Whether all conditions of a rule hold."""
    return reduce(lambda a, b: a & b, [columns[name] <= at if sign == "<=" else columns[name] > at
                                       for name, sign, at in rule])


def tree_paths(description: str, names: list[str]) -> set[tuple[Condition, ...]]:
    """The path to every node of a tree, read from the text form that Spark gives of it."""
    found, path = set(), []
    for line in description.splitlines():
        m = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if m:
            depth = len(m[1]) - base if path else 0
            base = len(m[1]) if not path else base
            path = [*path[:depth], (names[int(m[2])], m[3], float(m[4]))]
            found.add(tuple(sorted(path)))
    return found


def train(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> RuleModel:
    """Learn label `quality` (0 or 1) of `labels` from the texts of `docs`.

    At most about max_rows labelled documents are used, chosen by a hash of
    their id. Null labels are left out. If only one label occurs, or none, the
    model is a constant.
    """
    names = list(features("s"))
    labels = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", F.col("quality").cast("double"))
    share = max_rows / max(max_rows, labels.count())
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < share * 1_000_003)
    # max_rows bounds this side: 16 bytes a row
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "quality", text_statistics(F.col("text")).alias("s")).select("quality", *(
            x.alias(name) for name, x in features("s").items()))
    # the same rows in the same order on every run, as trees and weights depend on it; max_rows bounds the one partition
    rows = rows.repartition(1).sortWithinPartitions("quality", *names).repartition(4).cache()
    by_label = {row["quality"]: row["count"] for row in rows.groupBy("quality").count().collect()}
    if len(by_label) < 2:
        sure = float(sum(by_label.values()))
        return RuleModel(4.0 if 1.0 in by_label else -4.0 if sure else 0.0, ())
    forest = RandomForestClassifier(labelCol="quality", featuresCol="x", numTrees=TREES, maxDepth=DEPTH, seed=7,
                                    featureSubsetStrategy="onethird").fit(
        VectorAssembler(inputCols=names, outputCol="x").transform(rows))
    rules = sorted(set().union(*(tree_paths(tree.toDebugString, names) for tree in forest.trees)))
    columns = {name: F.col(name) for name in names}
    held = rows.select("quality", array_to_vector(F.array(
        *(holds(rule, columns).cast("double") for rule in rules))).alias("x"))
    lasso = LogisticRegression(labelCol="quality", featuresCol="x", regParam=PENALTY, elasticNetParam=1.0,
                               standardization=False, maxIter=60).fit(held)
    rows.unpersist()
    return RuleModel(lasso.intercept, tuple((float(w), rule) for w, rule in
                                            zip(lasso.coefficients, rules, strict=True) if w))


def scored(docs: DataFrame, model: RuleModel) -> DataFrame:
    """docs with `quality_score`, the model's probability of label 1; null texts count as empty."""
    return docs.withColumn("quality_statistics", text_statistics(F.col("text"))).withColumn(
        "quality_score", model.score(features("quality_statistics"))).drop("quality_statistics")


def held_out(doc_id: str = "doc_id") -> Column:
    """The fifth of all documents whose labels are never learnt from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def document_scores(spark, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labels that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = train(docs, labels.where(~held_out()))
    return scored(docs, model).select("doc_id", held_out().alias("held_out"), F.col("quality_score").alias("score"),
                                      (F.col("quality_score") >= ACCEPT_SCORE).cast("int").alias("predicted"))
