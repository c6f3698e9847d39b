"""A training corpus from raw documents, in five stages.

Each stage takes the documents that the one before it kept, written as Parquet
in between: low quality goes, one of each group of near copies stays, documents
with benchmark passages go, personal data is blanked, and sources are mixed to
their target shares. All stages but the last return the columns of the
documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm import mixing, quality_classifier
from lakeshore.llm.decontamination import contamination
from lakeshore.llm.ngram_join import similar_documents
from lakeshore.llm.pii import redacted
from lakeshore.llm.tables import stored
from lakeshore.session import new_run_folder


def _keyed(docs: DataFrame) -> DataFrame:
    """Add row_key: doc_id, or a large number made from id and text where it is null or names several texts."""
    content = F.xxhash64("text")
    shared = stored(docs.where("doc_id is not null").groupBy(F.col("doc_id").alias("shared_id")).agg(
        F.min(content).alias("least"), F.max(content).alias("most")).where("least != most").select("shared_id"), "shared-ids")
    made = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2) + F.lit(1 << 62)
    return docs.join(shared, F.col("doc_id") == F.col("shared_id"), "left").withColumn(
        "row_key", F.when(F.col("doc_id").isNull() | F.col("shared_id").isNotNull(), made).otherwise(F.col("doc_id"))).drop("shared_id")


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the classifier accepts, learnt from the labels that are not held out.

    A null text counts as an empty one, and repeated rows stay or go together.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~quality_classifier.held_out())
    model = quality_classifier.train(docs, labels)
    return quality_classifier.scored(docs, model).where(
        F.col("quality_score") >= quality_classifier.ACCEPT_SCORE).select(docs.columns)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies; of repeated rows, one."""
    keyed = _keyed(docs)
    found = similar_documents(keyed.select(F.col("row_key").alias("doc_id"), "text"), words=5, percent=80)
    copies = found.where("doc_id != component_id").select(F.col("doc_id").alias("row_key"))
    return keyed.join(copies, "row_key", "left_anti").dropDuplicates(["row_key"]).select(docs.columns)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents without a benchmark passage; null and empty texts have none."""
    found = contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).where("n_hit > 0")
    hit = found.select(F.col("doc_id").alias("hit_id"), "text_key").distinct()
    return docs.join(hit, docs["doc_id"].eqNullSafe(hit["hit_id"]) & (F.xxhash64(docs["text"]) == hit["text_key"]), "left_anti")


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind; null texts stay null."""
    return docs.withColumn("text", redacted(F.col("text"))).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row for each copy that the mix takes of a document, with `copy` counting from 1.

    Texts stay whole: where the mix takes a part of a document, as it may for
    one document of a source, that part is the chance of one more copy.
    Documents without words, null texts included, are left out.
    """
    keyed = _keyed(docs.select("doc_id", "text", "lang", "source"))
    sizes = mixing.document_sizes(keyed.select(F.col("row_key").alias("doc_id"), "source", "text"))
    share = F.max("taken") / F.max("size")
    chance = F.pmod(F.xxhash64("doc_id", F.lit(29)), F.lit(1 << 40)) / float(1 << 40)
    taken = mixing.mixed(sizes, mixing.cycled_weights(sizes)).where("taken > 0").groupBy("doc_id").agg(share.alias("share")).select(
        F.col("doc_id").alias("row_key"), (F.floor("share") + (chance < F.col("share") % 1).cast("int")).cast("int").alias("copies"))
    copies = keyed.join(taken.where("copies > 0"), "row_key").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return copies.select("doc_id", "text", "lang", "source", F.length("text").cast("long").alias("n_chars"), "copy")


STAGES = [
    ("quality classifier", quality),
    ("near copies", near_copies),
    ("benchmark decontamination", decontamination),
    ("personal data", personal_data),
    ("source mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each writes its result and the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_run_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage-{i}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
