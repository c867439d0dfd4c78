"""A trie of conversations: which ones start alike, and how many tokens shared beginnings save.

A conversation is a path of turns, and each of its prefixes is known by one digest.  The
trie is kept compacted, as a table with a row for every place where conversations part or
end.  A row can be found by its handle, the prefix at the one depth on its edge that most
powers of two divide.  So the place where a new conversation leaves the trie is found with
as many joins as its length has binary digits, and only what follows that place is new.
Edges are expanded into single turns for the report alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharelens.llm.storage import stored

ROOT = b""
NODES = "key binary, depth int, above int, path array<binary>, sums array<bigint>"


def gather_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, turns``: a conversation's turns (role, text) in order.

    Null turn numbers come first; turns of one number are in the order of role and text.
    Null roles and texts are empty.  Rows without a conversation are left out.
    """
    turn = F.struct("turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    return conversations.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id")) \
        .agg(F.sort_array(F.collect_list(turn)).alias("turns")) \
        .select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def trace_paths(turns: DataFrame) -> DataFrame:
    """``conv_id, key, depth, path, sums``: digests of all prefixes (the last is the key), and the bytes of their texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths, sums = [], []
            for turns in batch.column("turns"):
                state, path, total = blake2b(digest_size=16), [], [0]
                for turn in turns.as_py():
                    role, text = turn["role"].encode(), turn["text"].encode()
                    state.update(b"%d:%d:" % (len(role), len(text)) + role + text)
                    path.append(state.digest())
                    total.append(total[-1] + len(text))
                paths.append(path)
                sums.append(total[1:])
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array([p[-1] if p else ROOT for p in paths], pa.binary()), pa.array(map(len, paths), pa.int32()),
                 pa.array(paths, pa.list_(pa.binary())), pa.array(sums, pa.list_(pa.int64()))], ["conv_id", "key", "depth", "path", "sums"])

    return turns.select("conv_id", "turns").mapInArrow(run, "conv_id long, key binary, depth int, path array<binary>, sums array<bigint>")


def prefix(path: Column | str, depth: Column) -> Column:
    """The key of a path's first ``depth`` turns; null beyond its end."""
    return F.when(depth == 0, F.lit(ROOT)).otherwise(F.get(path, depth - 1))


def total_bytes(depth: Column) -> Column:
    """Bytes of text in a path's first ``depth`` turns."""
    return F.when(depth > 0, F.get("sums", depth - 1)).otherwise(0)


def fattest(low: str, high: str) -> Column:
    """Of the numbers over ``low`` and up to ``high``, the one that the highest power of two divides."""
    return F.expr(f"{high} & shiftleft(-1, cast(floor(log2({low} ^ {high})) as int))")


def cut_edges(edges: DataFrame) -> DataFrame:
    """Nodes at all ``stops`` (depths, ascending) of a path below its depth ``above``."""
    def node(depth: Column, i: Column) -> Column:
        return F.struct(prefix("path", depth).alias("key"), depth.alias("depth"), F.when(i == 0, F.col("above")).otherwise(F.get("stops", i - 1)).alias("above"),
                        F.slice("path", F.lit(1), depth).alias("path"), F.slice("sums", F.lit(1), depth).alias("sums"))
    return edges.select(F.inline(F.transform("stops", node)))


def find_exits(trie: DataFrame, paths: DataFrame) -> DataFrame:
    """How many turns of each path the trie holds (``met``), and the node on whose edge it leaves (``exit``).

    A fat binary search: handles are looked up at the fattest depth of what is left.  A
    handle that is there leads on below its node, or into its edge if the path does not
    reach the node; one that is missing leaves the depths above it.
    """
    handles = trie.where("depth > 0").select(prefix("path", fattest("above", "depth")).alias("handle"),
                                             F.col("key").alias("node"), F.col("depth").alias("node_depth"), F.col("above").alias("node_above"))
    longest = paths.agg(F.max("depth")).first()[0] or 0
    found = paths.withColumn("low", F.lit(0)).withColumn("high", F.col("depth"))
    for _ in range(longest.bit_length()):
        found = found.withColumn("probe", F.when(F.col("low") < F.col("high"), fattest("low", "high")))
        reached = prefix("path", F.col("node_depth")) == F.col("node")
        found = found.withColumn("handle", F.when(F.col("probe").isNotNull(), prefix("path", F.col("probe")))).join(handles, "handle", "left") \
            .withColumn("new_low", F.when(F.col("node").isNull(), F.col("low")).when(reached, F.col("node_depth")).otherwise(F.col("node_above"))) \
            .withColumn("high", F.when(F.col("probe").isNull() | (F.col("node").isNotNull() & reached), F.col("high"))
                        .when(F.col("node").isNull(), F.col("probe") - 1).otherwise(F.col("node_above"))) \
            .withColumn("low", F.col("new_low")).select(*paths.columns, "low", "high")
    edges = trie.where("depth > 0").select(prefix("path", F.col("above") + 1).alias("next"), F.col("key").alias("exit"), F.col("path").alias("edge"))
    shared = F.size(F.array_intersect(F.expr("slice(edge, low + 1, size(edge))"), F.expr("slice(path, low + 1, size(path))")))
    return found.withColumn("next", prefix("path", F.col("low") + 1)).join(edges, "next", "left") \
        .select(*paths.columns, "exit", F.when(F.col("exit").isNull(), F.col("low")).otherwise(F.col("low") + shared).alias("met"))


def insert_paths(trie: DataFrame, paths: DataFrame) -> DataFrame:
    """The trie with a batch of paths (as of ``trace_paths``), of which it may hold some already."""
    found = stored(find_exits(trie, paths.dropDuplicates(["key"]).drop("conv_id")), "trie-exits")
    # Edges that paths leave, or on which they end, get a node there.
    cuts = found.where("exit is not null").groupBy(F.col("exit").alias("key")).agg(F.collect_set("met").alias("cuts"))
    old = cut_edges(trie.join(cuts, "key", "left").withColumn(
        "stops", F.array_sort(F.array_union(F.coalesce("cuts", F.array().cast("array<int>")), F.array("depth")))))

    # Of the new turns, those need a node after which paths part or end.
    tails = found.where("met < depth")
    turns = tails.select(F.col("key").alias("end"), F.explode(F.sequence(F.col("met") + 1, F.col("depth"))).alias("stop"), "path") \
        .select("end", "stop", prefix("path", F.col("stop")).alias("at"), prefix("path", F.col("stop") + 1).alias("next"))
    parting = turns.groupBy("at").agg(F.min("next").alias("least"), F.max("next").alias("most"), F.max(F.col("next").isNull()).alias("ends")) \
        .where("ends or least < most").select("at")
    stops = turns.join(parting, "at").groupBy(F.col("end").alias("key")).agg(F.array_sort(F.collect_list("stop")).alias("stops"))
    new = cut_edges(tails.withColumn("above", F.col("met")).join(stops, "key")).dropDuplicates(["key"])
    return stored(old.union(new), "trie")


def build_trie(paths: DataFrame, batches: int = 2) -> DataFrame:
    """The compacted trie of all paths: ``key, depth, above`` (depth of the parent), ``path, sums`` from the root on."""
    trie = paths.sparkSession.createDataFrame([(ROOT, 0, -1, [], [])], NODES)
    for batch in range(batches):
        trie = insert_paths(trie, paths.where(F.pmod(F.xxhash64("key"), F.lit(batches)) == batch))
    return trie


def count_ends(paths: DataFrame) -> DataFrame:
    """``key, n, least, ids_sha256`` of the conversations that end at a node; their ids stream by in order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, key = ["key", "n", "least", "ids_sha256"], None

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([n]), pa.array([least]), pa.array([state.hexdigest()])], names)

        for batch in batches:
            for now, conv_id in zip(batch.column("key").to_pylist(), batch.column("conv_id").to_pylist()):
                if now != key:
                    if key is not None:
                        yield row()
                    key, n, least, state = now, 0, conv_id, sha256()
                state.update(b"," * (n > 0) + b"%d" % conv_id)
                n += 1
        if key is not None:
            yield row()

    return paths.select("key", "conv_id").repartition("key").sortWithinPartitions("key", "conv_id") \
        .mapInArrow(run, "key binary, n long, least long, ids_sha256 string")


def sum_upwards(nodes: DataFrame, *sums: Column) -> DataFrame:
    """Aggregate a node's values over the whole subtree below it, itself included."""
    onwards = F.explode(F.concat(F.array(F.lit(ROOT)), "path"))
    return nodes.withColumn("key", onwards).groupBy("key").agg(*sums)


def describe_nodes(trie: DataFrame, paths: DataFrame) -> DataFrame:
    """A row for every distinct beginning of a conversation, from the empty one on.

    ``conv_id`` (smallest of the conversations that start so), ``depth``, ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves`` (beginnings in its subtree that nothing continues),
    ``saved_tokens`` (bytes of text in its subtree that need not be read again, as the first
    conversation has them) and ``ends_sha256`` (digest of the ids that end here, in order, with
    commas between them).  Without conversations there are no rows.
    """
    parent = F.when(F.col("above") >= 0, prefix("path", F.col("above")))
    children = trie.groupBy(parent.alias("key")).agg(F.count("*").alias("n_children"))
    nodes = stored(trie.join(count_ends(paths), "key", "left").join(children, "key", "left").fillna(0, ["n", "n_children"]), "trie-nodes")
    leaf = (F.col("n_children") == 0).cast("long")
    members = sum_upwards(nodes, F.sum("n").alias("n_convs"), F.min("least").alias("conv_id"), F.sum(leaf).alias("n_leaves"))
    nodes = stored(nodes.drop("n", "least").join(members.where("n_convs > 0"), "key"), "trie-members")
    edge = total_bytes(F.col("depth")) - total_bytes(F.col("above"))
    savings = sum_upwards(nodes, F.sum((F.col("n_convs") - 1) * edge).alias("saved"))
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = nodes.join(savings, "key").withColumn("parent", parent).join(parents, "parent", "left")

    # An edge's inner turns have all that its node has, but for the end.
    def turn(depth: Column) -> Column:
        last, first = depth == F.col("depth"), depth == F.col("above") + 1
        before = total_bytes(depth - 1) - total_bytes(F.col("above"))
        return F.struct(
            F.col("conv_id"), depth.cast("long").alias("depth"), F.when(first, F.col("parent_conv_id")).otherwise(F.col("conv_id")).alias("parent_conv_id"),
            F.col("n_convs"), F.when(last, F.col("n_children")).otherwise(1).cast("long").alias("n_children"), F.col("n_leaves"),
            (F.col("saved") - (F.col("n_convs") - 1) * before).alias("saved_tokens"),
            F.when(last & F.col("ids_sha256").isNotNull(), F.col("ids_sha256")).otherwise(sha256().hexdigest()).alias("ends_sha256"))

    return nodes.select(F.inline(F.transform(F.sequence(F.col("above") + 1, F.col("depth")), turn)))
