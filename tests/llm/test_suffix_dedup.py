import random

import numpy as np

from sharelens.llm import suffix_dedup
from sharelens.llm.suffix_order import equal_prefixes


def test_suffixes_come_in_order_and_equal_ones_together():
    rng = np.random.default_rng(5)
    data = rng.choice(np.array([0, 97, 255], np.uint8), 4000)
    data[2500:3500] = data[500:1500]
    for length in (17, 24, 50):
        starts = rng.permutation(len(data) - length + 1)
        order, heads = equal_prefixes(data, starts, length)
        found = [data[s:s + length].tobytes() for s in starts[order]]
        assert found == sorted(found)
        assert heads.tolist() == [True] + [a != b for a, b in zip(found, found[1:])]


def brute_force(docs, length):
    """Stretches of every document, looked up in those of all smaller ids."""
    texts = {d: (t or "").encode() for d, t in docs}
    result = {}
    for d, text in texts.items():
        earlier = {o[i:i + length] for e, o in texts.items() if e < d for i in range(len(o) - length + 1)}
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - length + 1):
            if text[i:i + length] in earlier:
                gone[i:i + length] = True
        gone = gone[:-1]
        result[d] = (len(text), int(gone.sum()), int((np.diff(np.append(0, gone.astype(int))) == 1).sum()),
                     bytes(b for b, g in zip(text, gone) if not g))
    return result


def made_up_documents():
    """Made-up texts that share passages of all lengths around 50 bytes, some with long characters."""
    rng = random.Random(3)
    letters = "abcdeé漢 \n"
    passages = ["".join(rng.choices(letters, k=n)) for n in (20, 30, 45, 49, 50, 51, 80, 300)]
    docs = [(0, None), (1, ""), (2, "a" * 400), (3, "a" * 60), (7, passages[-1]), (9, passages[-1]), (11, "b" * 49)]
    for i in range(20, 90):
        parts = rng.choices(passages, k=3) + ["".join(rng.choices(letters, k=rng.randrange(60))) for _ in range(3)]
        rng.shuffle(parts)
        docs.append((i, "".join(parts)))
    rng.shuffle(docs)
    return docs


def removed(spark, docs):
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(5).withColumn("anchor", suffix_dedup.F.lit("x"))
    return {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in suffix_dedup.remove_repeated_bytes(df).collect()}


def test_repeated_bytes_match_brute_force(spark):
    docs = made_up_documents()
    assert removed(spark, docs) == brute_force(docs, 50)


def test_a_document_of_one_stretch_is_found_inside_longer_ones(spark):
    rng = random.Random(8)
    docs = []
    for i in range(0, 120, 3):
        text = "".join(rng.choices("abcdefghij ", k=150))
        docs += [(i, text), (i + 1, text[50:100]), (i + 2, "-" + text[20:70] + "-")]
    # Tables this small would end in one task, where all stretches meet whatever their keys.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert removed(spark, docs) == brute_force(docs, 50)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_crowded_anchors_are_dealt_out_by_stretch(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "CROWD", 2)
    docs = made_up_documents()
    assert removed(spark, docs) == brute_force(docs, 50)


def test_documents_without_id_repeated_rows_and_empty_tables(spark):
    text = "".join(map(chr, range(40, 120)))
    assert removed(spark, []) == {}
    rows = spark.createDataFrame([(None, text), (1, text), (1, text), (2, text)], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.n_removed) for r in suffix_dedup.remove_repeated_bytes(rows).collect())
    assert found == [(0, 0), (1, 0), (1, 0), (2, 80)]
