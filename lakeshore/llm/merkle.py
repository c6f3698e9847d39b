"""A manifest of a dataset that proves every single row: a Merkle tree with pointer-jumping proofs.

Leaves are hashes of rows. Within each group every 16 neighbours are hashed
into one node, again and again until one is left, and the groups' nodes are
hashed into one root in the same way. A row's proof is its siblings on the way
to the root: whoever holds the row, the proof and the root can tell whether the
row is unchanged.

No task walks up the tree. Each node first holds the siblings that its parent
needs, and a pointer to that parent. Then the table of nodes is joined with
itself: a node takes over the siblings that its ancestor holds and points to
where that one pointed, so the distance doubles with every join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeshore.llm.tables import stored

FAN = 16
STEP = "struct<left:string,right:string>"
#: The tree over the groups' own roots; groups count from 0.
TOP = -1


def hashed(*parts: Column) -> Column:
    """Lowercase hex SHA-256 of texts put together."""
    return F.sha2(F.concat(*parts), 256)


def field(value: Column) -> Column:
    """A value with its length in bytes in front, so that no two rows read alike; `-` for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def fold(leaf: Column, steps: Column) -> Column:
    """The root that a leaf and the siblings of its proof give."""
    return F.aggregate(steps, leaf, lambda digest, step: hashed(step["left"], digest, step["right"]))


def proof_text(steps: Column) -> Column:
    """All siblings of a proof, level by level, left to right."""
    return F.array_join(F.transform(steps, lambda step: F.concat(step["left"], step["right"])), "")


def numbered(leaves: DataFrame) -> DataFrame:
    """Add tree, the number of the leaf's source in order (null first), place, its number there by doc_id, and total, their count.

    Rows are dealt by range and sorted, which gives each its place in its
    partition. The places where partitions begin come from a table with one row
    for each source in each partition.
    """
    order = ["source", "doc_id", "leaf"]
    rows = stored(leaves.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()),
                  "leaves-in-order").withColumn("part", F.shiftright("at", 33))
    parts = rows.groupBy("part", "source").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    of_source, earlier = Window.partitionBy("source"), Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored(parts.select("part", "source", "first", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"),
                                F.sum("rows").over(of_source).alias("total")), "leaf-parts")
    begun = parts.where("before = 0")
    sums = begun.groupBy("part").agg(F.count("*").alias("sources")).select("part", F.coalesce(F.sum("sources").over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("sources_before"))
    trees = begun.join(sums, "part").select(F.col("source").alias("of"), (
        F.col("sources_before") + F.row_number().over(Window.partitionBy("part").orderBy("source")) - 1).alias("tree"))
    known = stored(parts.join(trees, F.col("source").eqNullSafe(F.col("of"))).select(
        F.col("part").alias("in_part"), F.col("source").alias("of"), "tree", (F.col("before") - F.col("first")).alias("shift"), "total"), "leaf-trees")
    return rows.join(known, (F.col("part") == F.col("in_part")) & F.col("source").eqNullSafe(F.col("of"))).withColumn(
        "place", F.col("at") + F.col("shift")).drop("at", "part", "in_part", "of", "shift")


def _families(nodes: DataFrame, *columns: str) -> DataFrame:
    """Each 16 neighbours of a tree, in order: tree, family (its number), total, members and their digest."""
    members = F.sort_array(F.collect_list(F.struct("place", "digest", *columns)))
    return nodes.groupBy("tree", F.floor(F.col("place") / FAN).alias("family"), "total").agg(members.alias("members")).withColumn(
        "digest", F.when(F.col("total") == 1, F.col("members")[0]["digest"]).otherwise(
            F.sha2(F.array_join("members.digest", ""), 256)))


def _step(members: Column, place: Column) -> Column:
    """The siblings before and after a member."""
    join = lambda test: F.array_join(F.transform(F.filter(members, test), lambda m: m["digest"]), "")
    return F.struct(join(lambda m: m["place"] < place).alias("left"), join(lambda m: m["place"] > place).alias("right"))


def _grown(nodes: DataFrame, total: int, level: int, links: list[DataFrame]) -> tuple[DataFrame, int]:
    """Hash nodes (tree, place, total, digest, node) until each tree has one left; adds each level's pointers to links.

    node is the node's key: the tree, level and place that it was made at.
    """
    roots = []
    while total > 1:
        roots.append(nodes.where("total = 1"))
        level += 1
        parent = F.struct("tree", F.lit(level).alias("level"), F.col("family").alias("place"))
        families = stored(_families(nodes.where("total > 1"), "node").withColumn("up", parent), "families")
        links.append(families.select(F.explode("members").alias("m"), "members", "up").select(
            "m.node", "up", F.array(_step(F.col("members"), F.col("m.place"))).alias("steps")))
        nodes = families.select("tree", F.col("family").alias("place"), F.ceil(F.col("total") / FAN).alias("total"), "digest", F.col("up").alias("node"))
        total = -(-total // FAN)
    return reduce(DataFrame.unionByName, roots, nodes), level


def _jumped(links: DataFrame, height: int) -> DataFrame:
    """Links (node, up, steps) with the steps up to the root.

    Nodes that point to the root are done, so no task has to bring them all together.
    """
    links, distance = stored(links, "pointers"), 1
    top = links.agg(F.max(F.struct("up.level", "up"))).first()[0]["up"]
    done = (F.col("up.tree") == top["tree"]) & (F.col("up.level") == top["level"])
    while distance < height:
        above = links.select(F.col("node").alias("at"), F.col("up").alias("next"), F.col("steps").alias("more"))
        links = stored(links.where(done).unionByName(links.where(~done).join(above, F.col("up") == F.col("at")).select(
            "node", F.col("next").alias("up"), F.concat("steps", "more").alias("steps"))), "pointers")
        distance *= 2
    return links


def proofs(leaves: DataFrame) -> DataFrame:
    """Add subroot (of the source), root and steps, the proof, to leaves (source, doc_id, leaf, and any others).

    steps holds, for each level on the way up, the siblings left and right of
    the node as texts of hex digests. Leaves are in order of source and doc_id,
    nulls first, then of leaf; repeated rows are leaves of their own. A source
    with one leaf has it as its subroot. No leaves give no rows. Columns named
    like those that are added are replaced.
    """
    carried = [c for c in leaves.columns if c not in ("source", "subroot", "root", "steps")]
    ranked = numbered(leaves.select("source", F.struct(*carried).alias("row"), "doc_id", "leaf"))
    runs = stored(_families(ranked.withColumnRenamed("leaf", "digest"), "source", "row"), "leaf-families")
    most, trees = runs.agg(F.max("total"), F.max("tree")).first()
    first = runs.select("tree", F.col("family").alias("place"), F.ceil(F.col("total") / FAN).alias("total"), "digest",
                        F.struct("tree", F.lit(1).alias("level"), F.col("family").alias("place")).alias("node"))
    links: list[DataFrame] = []
    subroots, height = _grown(first, -(-(most or 0) // FAN), 1, links)
    subroots = stored(subroots, "subroots")
    count = (trees + 1) if most else 0
    top, height = _grown(subroots.select(F.lit(TOP).cast("bigint").alias("tree"), F.col("tree").alias("place"), F.lit(count).cast("bigint").alias("total"),
                                         "digest", "node"), count, height, links)
    root = top.select("digest").first()
    if links:
        above = _jumped(reduce(DataFrame.unionByName, links), height)
        runs = runs.join(above.where("node.level = 1 and node.tree >= 0").select("node.tree", F.col("node.place").alias("family"), "steps"),
                         ["tree", "family"], "left")
    else:
        runs = runs.withColumn("steps", F.lit(None).cast(f"array<{STEP}>"))
    rest = F.coalesce("steps", F.array().cast(f"array<{STEP}>"))
    own = F.when(F.col("total") == 1, F.array().cast(f"array<{STEP}>")).otherwise(F.array(_step(F.col("members"), F.col("m.place"))))
    return runs.join(subroots.select(F.col("tree").alias("of"), F.col("digest").alias("subroot")), F.col("tree") == F.col("of")).select(
        F.explode("members").alias("m"), "members", "total", "subroot", rest.alias("rest")).select(
        "m.source", "m.row.*", "subroot", F.lit(root[0] if root else None).cast("string").alias("root"), F.concat(own, "rest").alias("steps"))


def document_leaf(text: Column) -> Column:
    """The digest of a row of the documents table with the given text."""
    return hashed(field(F.col("doc_id")), field(F.col("source")), field(F.col("lang")), field(F.col("n_chars")), field(text))


def manifest(docs: DataFrame, received: Column) -> DataFrame:
    """Proofs of all docs, each checked against its row as received.

    received is the text of each row as it arrived elsewhere; verified tells
    whether the row with that text still leads to the root.
    """
    leaf = document_leaf(F.col("text"))
    seen = document_leaf(F.col("received"))
    rows = docs.withColumn("received", received).select("doc_id", "source", leaf.alias("leaf"), F.when(
        ~F.col("received").eqNullSafe(F.col("text")), seen).alias("seen"))
    folded = proofs(stored(rows, "leaves")).withColumn("folded_root", fold(F.coalesce("seen", "leaf"), F.col("steps")))
    return folded.select("doc_id", "leaf", "subroot", "root", F.sha2(proof_text(F.col("steps")), 256).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
