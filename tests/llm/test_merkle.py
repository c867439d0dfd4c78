from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from sharelens.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, level0 string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def climb(nodes):
    """Top of a list of digests, and the siblings of each on its way there."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = place // 16 * 16
            proofs[i] += nodes[run:place] + nodes[place + 1:run + 16]
        nodes, at = [digest(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)], [p // 16 for p in at]
    return nodes[0], proofs


def brute_force(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for source in sources:
        own = sorted((r[0] is not None, r[0] or 0, leaf(r)) for r in rows if r[1] == source)
        trees[source] = own, *climb([x[2] for x in own])
    root, upper = climb([trees[s][1] for s in sources])
    return sorted((x[1], x[2], trees[s][1], root, "".join(proof + upper[i]))
                  for i, s in enumerate(sources) for x, proof in zip(trees[s][0], trees[s][2]))


@pytest.mark.parametrize("block_levels", [1, 3])
def test_manifest_matches_brute_force_and_finds_changes(spark, monkeypatch, block_levels):
    monkeypatch.setattr(merkle, "LEVELS", block_levels)
    monkeypatch.setattr(merkle, "BLOCK", 16 ** block_levels)
    sizes = {None: 3, "": 1, "a": 17, "é": 300, "b": 16, "c": 257}
    rows = [(1000 * k + 7 * i, s, None if i % 5 else "de", i, None if i == 2 else f"text {i} é", "x")
            for k, (s, n) in enumerate(sizes.items()) for i in range(n)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    manifest = merkle.build_manifest(docs)
    changed = docs.where("doc_id <> 3007").withColumn("text", F.when(F.col("doc_id") % 3 == 0, F.upper("text")).otherwise(F.col("text")))
    found = merkle.verify_documents(manifest, changed).collect()
    assert sorted((r.doc_id, r.leaf, r.subroot, r.root, r.proof) for r in found) == brute_force(rows)
    texts = {r[0]: r[4] for r in rows}
    for r in found:
        assert r.verified == (r.doc_id != 3007 and (r.doc_id % 3 > 0 or texts[r.doc_id] is None))
        assert (r.folded_root == r.root) == r.verified or r.folded_root is None


def test_odd_rows(spark):
    rows = [(None, None, None, None, None, "x"), (5, "a", "de", 1, "", "x"), (5, "a", "de", 1, "", "y"), (5, "a", "de", 1, "other", "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = merkle.verify_documents(merkle.build_manifest(docs), docs).collect()
    assert sorted((r.doc_id or 0, r.leaf, r.subroot, r.root, r.proof) for r in found) == brute_force(rows)
    assert all(r.verified for r in found)
    assert merkle.build_manifest(docs.limit(0)).count() == 0
    alone = docs.limit(1)
    assert merkle.verify_documents(merkle.build_manifest(alone), alone).first().proof == ""
