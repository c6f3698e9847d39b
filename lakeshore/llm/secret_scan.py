"""Secret scans that never look at the same content twice.

Texts are addressed by the hash of their content. A ledger keeps, for every
content and version of the rules, the spans found in it; a scan reads only the
contents that the ledger lacks for the current rules, one copy of each, and the
findings are then joined back to every document that holds the content.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.spans import find_spans, let, spans_text, unmarked
from lakeshore.llm.tables import stored
from lakeshore.session import new_run_folder

LEDGER = "blob string, rules string, spans array<struct<kind:string,start:int,end:int,score:double>>"
NAMES = r"(?:password|passwd|secret|token|api_?key)"

#: kind: pattern and the fewest characters of the part that counts (a group of the pattern).
KINDS = {
    "assign": (rf"(?i){NAMES}[\"']?+\x20*+[:=]\x20*+[\"']?+([A-Za-z0-9+/_.=-]+)", 1, 12),
    "access": (r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
    "private_key": (r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----", 0, 0),
    "web_token": (r"\beyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}", 0, 0),
}
BASE_KINDS = ("assign", "access", "hex")
#: Changes with every rule, so that findings of other rules are never taken for those of these.
RULES_VERSION = sha256(repr(KINDS).encode()).hexdigest()[:16]


def secrets(text: Column) -> Column:
    """Spans of likely secrets (kind, start, end, score), by start, then by kind in the order of KINDS."""
    def score(pattern: str, group: int, least: int):
        return lambda match, near: F.when(F.length(F.regexp_extract(match, pattern, group)) >= least, 1.0)

    found = let(unmarked(text), lambda t: F.concat(*(find_spans(t, kind, rule[0], score(*rule)) for kind, rule in KINDS.items())))
    order = F.map_from_arrays(F.array(*map(F.lit, KINDS)), F.array(*map(F.lit, range(len(KINDS)))))
    keyed = F.transform(found, lambda x: F.struct(x["start"].alias("start"), order[x["kind"]].alias("no"), x.alias("span")))
    return F.transform(F.array_sort(keyed), lambda x: x["span"])


def scan(docs: DataFrame, ledger: str, rules: str = RULES_VERSION) -> DataFrame:
    """Scan docs (doc_id, text), add to the ledger what is new, and return doc_id, blob and spans.

    ledger is a folder that outlives the run; it may not exist yet. Repeated
    rows stay, a null text counts as an empty one.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    blob = F.sha2("text", 256).alias("blob")
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(ledger)
    known = spark.read.schema(LEDGER).parquet(ledger).where(F.col("rules") == rules)
    unseen = texts.select("doc_id", blob).groupBy("blob").agg(F.min("doc_id").alias("doc_id")).join(
        known, "blob", "left_anti")
    # of documents with the same id and text, each is read; the ledger takes one
    texts.select("doc_id", "text", blob).join(unseen.withColumnRenamed("blob", "new"), (
        texts["doc_id"].eqNullSafe(unseen["doc_id"])) & (F.col("blob") == F.col("new")), "left_semi").select(
        "blob", F.lit(rules).alias("rules"), secrets(F.col("text")).alias("spans")).write.mode("append").parquet(ledger)
    findings = spark.read.schema(LEDGER).parquet(ledger).where((F.col("rules") == rules) & (F.size("spans") > 0))
    # written first, so that Spark can split the documents of a frequent content in the join
    found = stored(findings.groupBy("blob").agg(F.first("spans").alias("spans")), "secret-findings")
    return texts.select("doc_id", blob).join(found, "blob", "left").select(
        "doc_id", "blob", F.coalesce("spans", F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>")).alias("spans"))


def document_secrets(spark, data_dir: str) -> DataFrame:
    """Secrets in every document: counts, a digest of the plain kinds, and all spans."""
    found = scan(spark.read.parquet(f"{data_dir}/documents.parquet"), new_run_folder(spark, "secret-ledger"))
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda x: x["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(spans_text(base), 256).alias("base_sha256"),
                        spans_text(F.col("spans")).alias("spans"))
