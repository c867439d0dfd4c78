"""A manifest of digests that tells which documents of a corpus have changed.

Documents are the leaves of one tree per source, in the order of their ids, and the
sources' trees meet in one root.  Sixteen neighbours have one parent.  A row of the manifest
is a block of up to 4096 neighbouring leaves: every level of it is one string of hexadecimal
digests, so that parents are digests of fixed-width pieces of the level below, and the
siblings of a node are the pieces on both sides of it.  Blocks are the leaves of the next
trees, until one node is left.

All in Spark's own functions.  No task sees more than a block at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sharelens.llm.expressions import let
from sharelens.llm.storage import stored

#: Children of a node, levels in a block, and characters of a digest.
FAN, LEVELS, WIDTH = 16, 3, 64
BLOCK = FAN ** LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
SIBLINGS = "array<struct<before: binary, after: binary>>"


def digest(value: Column) -> Column:
    return F.sha2(value, 256).cast("binary")


def leaf_digest() -> Column:
    """Digest of a document: every field with its length in bytes before it, ``-`` for null."""
    texts = [F.col(f).cast("string") for f in FIELDS]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def numbered(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """Adds ``position``, from 0 within the group, and ``members`` of the group, without a window over whole groups."""
    part = F.shiftright("row", 33)
    rows = stored(rows.orderBy(group, *order).withColumn("row", F.monotonically_increasing_id()), "ordered").withColumn("part", part)
    parts = rows.groupBy(group, "part").agg(F.min("row").alias("start"), F.count("*").alias("n"))
    before = Window.partitionBy(group).orderBy("part")
    parts = parts.select(group, "part", (F.sum("n").over(before) - F.col("n") - F.col("start")).alias("shift"),
                         F.sum("n").over(Window.partitionBy(group)).alias("members"))
    return rows.join(parts, [group, "part"]).withColumn("position", F.col("row") + F.col("shift")).drop("row", "part", "shift")


def parents(level: Column) -> Column:
    """The level above: digests of pieces of sixteen digests each."""
    piece = FAN * WIDTH
    starts = F.sequence(F.lit(0), F.ceil(F.octet_length(level) / piece).cast("int") - 1)
    return F.array_join(F.transform(starts, lambda i: F.sha2(F.substring(level, i * piece + 1, F.lit(piece)), 256)), "").cast("binary")


def siblings(place: Column) -> Column:
    """What stands before and after a node and its ancestors within their sixteen, level by level in its block."""
    steps = []
    for k in range(LEVELS):
        node = F.floor(place / FAN ** k).cast("int")
        run = F.floor(node / FAN).cast("int") * FAN
        before = F.substring(F.col(f"level{k}"), run * WIDTH + 1, (node - run) * WIDTH)
        after = F.substring(F.col(f"level{k}"), (node + 1) * WIDTH + 1, (run + FAN - 1 - node) * WIDTH)
        steps.append(F.when(F.col(f"level{k + 1}").isNotNull(), F.struct(before.alias("before"), after.alias("after"))))
    return F.filter(F.array(*steps), lambda step: step.isNotNull())


def raise_trees(nodes: DataFrame) -> DataFrame:
    """Blocks of nodes (group, position, members, digest, id) with all their levels.

    ``path`` has the siblings from a block's top up to the top of its group, ``peak``.
    """
    blocks = nodes.groupBy("group", F.floor(F.col("position") / BLOCK).alias("block")) \
        .agg(F.first("members").alias("members"), F.sort_array(F.collect_list(F.struct("position", "digest", "id"))).alias("nodes")) \
        .select("group", "block", "members", F.col("nodes.id").alias("ids"),
                F.array_join(F.transform("nodes", lambda n: n["digest"].cast("string")), "").cast("binary").alias("level0"))
    for k in range(LEVELS):
        more = F.col("members") > FAN ** k
        blocks = blocks.withColumn(f"level{k + 1}", F.when(more, parents(F.col(f"level{k}"))))
    blocks = stored(blocks.withColumn("top", F.coalesce(*[f"level{k}" for k in range(LEVELS, -1, -1)])), "tree-blocks")
    if blocks.where(F.col("members") > BLOCK).isEmpty():
        return blocks.withColumn("path", F.array().cast(SIBLINGS)).withColumnRenamed("top", "peak")
    above = raise_trees(blocks.select("group", F.col("block").alias("position"), F.ceil(F.col("members") / BLOCK).alias("members"),
                                      F.col("top").alias("digest"), F.col("block").alias("id")))
    return blocks.drop("top").join(paths(above).withColumnRenamed("id", "block"), ["group", "block"])


def paths(blocks: DataFrame) -> DataFrame:
    """``group, id, path, peak`` of every node."""
    places = F.sequence(F.lit(0), F.size("ids") - 1)
    found = F.transform(places, lambda i: F.struct(F.get("ids", i).alias("id"), F.concat(siblings(i), F.col("path")).alias("path")))
    return blocks.select("group", "peak", F.inline(found))


def build_manifest(docs: DataFrame) -> DataFrame:
    """The manifest of a corpus: a row per block of documents.

    ``source, block, ids`` (of its documents, in order), ``level0`` to ``level3`` (digests of
    documents, of their parents and so on, as text), ``path`` (siblings of the block up to the
    root), ``subroot`` (of the source) and ``root``.  A level that a small source does not need is null.

    Null values have a digest of their own; null sources and ids come first.  Rows that share an
    id lie in the order of their digests.  Other columns than the five that are signed do not
    matter.  An empty corpus has an empty manifest.
    """
    # Sources as text that sorts null first and joins like any other value.
    group = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("-"))
    leaves = docs.select(group.alias("group"), F.col("doc_id").cast("long").alias("id"), leaf_digest().alias("digest"))
    trees = raise_trees(numbered(leaves, "group", "id", "digest"))
    tops = trees.where("block = 0").select(F.lit("").alias("group"), F.col("group").alias("id"), F.col("peak").alias("digest"))
    roots = paths(raise_trees(numbered(tops, "group", "id"))).select(F.col("id").alias("group"), F.col("path").alias("rest"), F.col("peak").alias("root"))
    return trees.join(roots, "group").select(
        F.when(F.col("group") != "-", F.expr("substring(group, 2)")).alias("source"), "block", "ids", *[f"level{k}" for k in range(LEVELS + 1)],
        F.concat("path", "rest").alias("path"), F.col("peak").cast("string").alias("subroot"), F.col("root").cast("string").alias("root"))


def verify_documents(manifest: DataFrame, docs: DataFrame) -> DataFrame:
    """Hold documents, as they are now, against a manifest: a row for every document of the manifest.

    ``doc_id, leaf, subroot, root`` (as signed), ``proof`` (siblings from the document up to
    the root, one after the other), ``folded_root`` (what the document of now and its proof
    lead to) and ``verified`` (whether that is the root).  A document that is gone has no
    folded root and is not verified.  Rows that share an id are matched in the order of their
    digests.  Documents that the manifest does not know are left out.
    """
    manifest = manifest.withColumn("source_key", F.coalesce(F.concat(F.lit("="), "source"), F.lit("-")))
    nth = F.row_number().over(Window.partitionBy("id").orderBy("order"))
    now = docs.select(F.col("doc_id").cast("long").alias("id"), leaf_digest().alias("order")).withColumn("nth", nth)
    known = manifest.select("source_key", "block", F.posexplode("ids").alias("place", "id")) \
        .withColumn("order", F.struct("source_key", "block", "place")).withColumn("nth", nth).drop("order")
    found = known.alias("k").join(now.alias("n"), F.expr("k.id <=> n.id and k.nth = n.nth"), "left") \
        .groupBy("source_key", "block").agg(F.sort_array(F.collect_list(F.struct("place", F.col("k.id").alias("id"), F.col("n.order").alias("now")))).alias("found"))

    def result(doc: Column) -> Column:
        def with_path(path: Column) -> Column:
            proof = F.aggregate(path, F.lit(b""), lambda all_, step: F.concat(all_, step["before"], step["after"]))
            folded = F.aggregate(path, doc["now"], lambda node, step: digest(F.concat(step["before"], node, step["after"])))
            leaf = F.substring(F.col("level0"), doc["place"] * WIDTH + 1, F.lit(WIDTH)).cast("string")
            return F.struct(doc["id"].alias("doc_id"), leaf.alias("leaf"), F.col("subroot"), F.col("root"),
                            proof.cast("string").alias("proof"), folded.cast("string").alias("folded_root"))
        return let(F.concat(siblings(doc["place"]), F.col("path")), with_path)

    return found.join(manifest, ["source_key", "block"]).select(F.inline(F.transform("found", result))) \
        .withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
