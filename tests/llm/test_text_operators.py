"""Corpus operators against plain Python versions, on small texts made up for the tests."""

import os
import random
import zlib

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from sharelens.llm import (decontaminate, fingerprints, licenses, line_dedup, near_dedup, packing, quality, repeats,
                           token_counts, token_store)
from sharelens.llm.tokens import tokenizer_file

SCHEMA = "doc_id long, text string, score string, band string, n_words string"


def words(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


BASE, OTHER = words(1, 160), words(2, 90)
TEXTS = {
    1: BASE, 2: BASE, 3: BASE.upper(), 4: None, 5: "", 6: " \n ", 7: "one", 8: "one", 9: OTHER + "\n" + BASE,
    10: BASE.replace(" ", "  ", 5) + " end", 11: "é" * 300 + " 🙂 <|endoftext|> x", 12: words(3, 30_000), 13: OTHER,
}


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, with columns whose names the operators use too."""
    return spark.createDataFrame([(i, t, "s", None, "w") for i, t in TEXTS.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def ids_of(name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in TEXTS.items()}


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def test_token_store_round_trip(spark, docs, empty, scratch):
    token_store.write_tokens(docs, tokenizer_file("word_bpe_49k.json"), f"{scratch}/a")
    start = 0
    got = {r.doc_id: (r.start, r.n_tokens, bytes(r.ids)) for r in token_store.read_tokens(spark, f"{scratch}/a").collect()}
    for doc, ids in sorted(ids_of("word_bpe_49k.json").items()):
        assert got.pop(doc) == (start, len(ids), as_bytes(ids))
        start += len(ids)
    assert not got
    assert [r.doc_id for r in token_store.read_tokens(spark, f"{scratch}/a", [7]).collect()] == [7]
    token_store.write_tokens(empty, tokenizer_file("word_bpe_49k.json"), f"{scratch}/b")
    assert token_store.read_tokens(spark, f"{scratch}/b").count() == 0


def test_token_counts(docs, empty):
    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    for row in token_counts.count_tokens(docs, tokenizer_file("piece_bpe_32k.model")).collect():
        text = TEXTS[row.doc_id] or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(model.encode(text)))
        assert row.over_limit == (row.n_tokens > 4096)
    assert token_counts.count_tokens(empty, tokenizer_file("piece_bpe_32k.model")).count() == 0


@pytest.mark.parametrize("limits", [packing.Limits(), packing.Limits(256, 3, 200)])
def test_packing_holds_every_token_once_within_the_limits(docs, empty, limits):
    want, sequences = ids_of("byte_bpe_50k.json"), {}
    rows = packing.pack_examples(docs, tokenizer_file("byte_bpe_50k.json"), limits=limits).collect()
    for row in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert bytes(row.ids) == as_bytes(want[row.doc_id][:row.length])
        want[row.doc_id] = want[row.doc_id][row.length:]
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length, row.loss_tokens))
    assert not any(want.values())
    for pieces in sequences.values():
        at = 0
        for offset, length, _ in sorted(pieces):
            assert offset == at
            at += length
        assert at <= limits.tokens and len(pieces) <= limits.segments and sum(p[2] for p in pieces) <= limits.loss
    assert packing.pack_examples(empty, tokenizer_file("byte_bpe_50k.json")).count() == 0


def test_prompts_bear_no_loss(spark):
    rows = spark.createDataFrame([(1, "answer", "a question"), (2, "yes", None)], "doc_id long, text string, ask string")
    got = packing.pack_examples(rows, tokenizer_file("byte_bpe_50k.json"), prompt="ask").groupBy("doc_id").agg(F.sum("loss_tokens"), F.max("doc_tokens"))
    assert {tuple(r) for r in got.collect()} == {(1, 2, 4), (2, 2, 2)}


def test_near_duplicates(docs, empty):
    got = {r.doc_id: (r.component_id, r.kept) for r in near_dedup.near_duplicates(docs).collect()}
    leader = {2: 1, 3: 1, 8: 7, 10: 1}
    assert got == {i: (leader.get(i, i), i not in leader) for i in TEXTS}
    assert near_dedup.near_duplicates(empty).count() == 0


def test_documents_without_an_id_outlast_near_dedup(spark):
    rows = spark.createDataFrame([(1, BASE), (2, BASE), (None, BASE), (None, OTHER)], "doc_id long, text string")
    left = corpus_pipeline.keep_one_of_each_group(spark, rows, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in left) == sorted([(0, BASE), (0, OTHER), (1, BASE)])


def test_components_of_a_chain(spark):
    from sharelens.operators.components import connected

    links = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.component for r in connected(links.union(links)).collect()} == {1}


def test_repeated_passages_are_removed(docs, empty):
    first, want = {}, {}
    for doc, text in TEXTS.items():
        found = (text or "").encode().split()
        gone = set()
        for i in range(len(found) - 49):
            if first.setdefault(tuple(found[i:i + 50]), doc) < doc:
                gone.update(range(i, i + 50))
        want[doc] = (len(found), len(gone), b" ".join(w for i, w in enumerate(found) if i not in gone).decode())
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in repeats.remove_repeats(docs).collect()} == want
    assert repeats.remove_repeats(empty).count() == 0


def test_repeated_lines(spark, empty):
    texts = ["A line that many share.\nown words of the first one", " A line that many share. \nOwn words of the first one", None, "", "ab\n\nab\nac", "A line that nobody shares."]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_lines, r.repeated) for r in line_dedup.repeated_lines(rows).collect()}
    assert got == {0: (2, []), 1: (2, [0, 1]), 2: (0, []), 3: (1, []), 4: (4, [2]), 5: (1, [])}
    left = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(rows).collect()}
    assert left == {0: texts[0], 2: None, 3: "", 4: "ab\n\nac", 5: texts[5]}
    assert line_dedup.repeated_lines(empty).count() == 0


def test_all_lines_one_edit_apart_are_linked(spark):
    """Every copy is one edit from the first line, and most are two from each other; one word, so that only characters count."""
    line, rng = words(21, 18).replace(" ", "-")[:81], random.Random(4)
    copies = [line[:i] + "#" + line[i + 1:] for i in rng.sample(range(81), 40)]
    copies += [line[:i] + "+" + line[i:] for i in (0, 20, 41, 81)] + [line[:i] + line[i + 1:] for i in (0, 20, 41, 80)]
    apart = [line[:i] + "##" + line[i + 2:] for i in (3, 33, 63)]
    rows = spark.createDataFrame(list(enumerate([line, *copies, *apart])), "doc_id long, text string")
    # Two replaced neighbours are one edit from a copy that has the first or second of them replaced.
    near = {i for i, a in enumerate(apart) if any(sum(x != y for x, y in zip(a, c)) == 1 for c in copies[:40])}
    got = {r.doc_id for r in line_dedup.repeated_lines(rows).collect() if r.repeated}
    assert got == set(range(1, len(copies) + 1)) | {len(copies) + 1 + i for i in near}


def edits_between(a, b):
    while a and b and a[0] == b[0]:
        a, b = a[1:], b[1:]
    while a and b and a[-1] == b[-1]:
        a, b = a[:-1], b[:-1]
    if min(len(a), len(b)) > 40:  # Both ends of what is left differ, so it takes two edits at least.
        return 2
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_edited_lines_match_brute_force(spark):
    """Crowds of lines with words or characters replaced, added and removed, short and long."""
    rng, lines = random.Random(8), []
    for size in (4, 9, 10, 11, 24, 150):
        base = words(size, size).split()
        for _ in range(36):
            found = list(base)
            for _ in range(rng.choice((1, 1, 2))):
                at = rng.randrange(len(found))
                found[at:at + 1] = rng.choice(([], ["new"], ["new" + str(at)], [found[at], "new"], [found[at][1:]], [found[at] + "x"], [""]))
            lines.append(" ".join(found).strip())
            if rng.random() < 0.2:  # A blank less joins two words.
                lines.append(lines[-1].replace(" ", "", 1))
    lines = list(dict.fromkeys(lines))
    group = list(range(len(lines)))
    for b, y in enumerate(lines):
        for a, x in enumerate(lines[:b]):
            if group[a] == group[b] or abs(len(x) - len(y)) > 12:
                continue
            by_word = min(x.count(" "), y.count(" ")) >= 9 and edits_between(x.split(" "), y.split(" ")) <= 1
            if by_word or min(len(x), len(y)) >= 20 and abs(len(x) - len(y)) <= 1 and edits_between(x, y) <= 1:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id for r in line_dedup.repeated_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")).collect() if r.repeated}
    assert len(set(group)) > 20 and got == {i for i, g in enumerate(group) if g != i}


def test_edited_copies_of_items_are_found(spark, empty):
    item = words(5, 40).split()
    edited = [w if i % 9 else "changed" for i, w in enumerate(item)]
    docs = spark.createDataFrame([(1, OTHER + " " + " ".join(edited) + " " + OTHER), (2, OTHER), (3, None), (4, " ".join(item).upper())], "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.score for r in decontaminate.find_leaks(docs, items).collect()}
    assert set(got) == {(1, 7), (4, 7)} and got[4, 7] == 1.0 and 0.5 < got[1, 7] < 1
    assert decontaminate.find_leaks(empty, items).count() == 0


def test_exact_copies_do_not_hide_edited_ones(spark):
    items = {i: words(100 + i, 40) for i in range(5)}
    edited = {i: " ".join(w if n % 5 else "changed" for n, w in enumerate(t.split(), 1)) for i, t in items.items()}
    docs = spark.createDataFrame([*items.items(), *((10 + i, OTHER + " " + t) for i, t in edited.items())], "doc_id long, text string")
    got = decontaminate.find_leaks(docs, spark.createDataFrame(list(items.items()), "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(i + d, i) for i in items for d in (0, 10)}


def test_fingerprints(docs, empty):
    got = {r.doc_id: r for r in fingerprints.compare_edits(docs).collect()}
    assert got[1].fingerprint == got[2].fingerprint != got[9].fingerprint
    assert got[4].fingerprint == got[5].fingerprint == "" and got[4].near_next == 1.0
    assert got[1].near_next == 1.0 and got[12].near_next < 0.05
    assert abs(got[12].near_edited - 0.75) < 0.12  # the next text is short, so little is added
    assert fingerprints.compare_edits(empty).count() == 0


def test_licenses_are_found_and_inherited(spark):
    files = spark.createDataFrame([
        (1, "a/LICENSE", "Released under the MIT License."), (2, "a/b/c/x.txt", "text"), (3, "a/b/own.txt", "Some.\nLicensed under the Apache License, Version 2.0."),
        (4, "z/x.txt", "text"), (5, None, None), (6, "a/y.txt", None)], "doc_id long, path string, text string")
    got = {r.doc_id: (r.license, r.found_in) for r in licenses.scan_licenses(files).collect()}
    assert got == {1: ("MIT", "a/LICENSE"), 2: ("MIT", "a/LICENSE"), 3: ("Apache-2.0", "a/b/own.txt"), 4: (None, None), 5: (None, None), 6: ("MIT", "a/LICENSE")}


def test_whole_licence_texts_and_headers(spark):
    """Standard texts under made-up owners."""
    full = dict(licenses.full_texts()[::-1])
    owned = {n: full[n].replace("<year>", "2019").replace("<owner>", "Example Works. All rights reserved.") for n in full}
    rows = [(f"{n}/LICENSE", t, n) for n, t in owned.items()] + [(f"{n}/sub/a.txt", "text", n) for n in owned]
    rows += [(f"src/{n}.py", "# Copyright 2020 Example Works\n# " + t.replace("\n", "\n# ") + "\nimport os\n", n) for n, t in licenses.HEADERS.items()]
    rows += [("src/a.c", "/*\n" + owned["BSD-3-Clause"] + "*/\nint a;", "BSD-3-Clause")]
    files = spark.createDataFrame([(i, p, t) for i, (p, t, _) in enumerate(rows)], "doc_id long, path string, text string")
    got = {r.path: r.license for r in licenses.scan_licenses(files).collect()}
    assert got == {p: n for p, _, n in rows}


def test_quality_on_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scored = quality.learn_rules(docs, labels.where(~held)).score(docs).join(labels.where(held), "doc_id")
    right = scored.agg(F.avg(((F.col("score") >= 0.3) == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert right > 0.95


def test_quality_without_two_classes(spark, docs):
    labels = spark.createDataFrame([(1, 1), (2, None)], "doc_id long, quality int")
    scores = {r.score for r in quality.learn_rules(docs, labels).score(docs).select("score").collect()}
    assert len(scores) == 1 and 0.9 < scores.pop() < 1
    assert quality.learn_rules(docs, labels.where("doc_id < 0")).bias == 0.0


def test_checksums_match_zlib(spark):
    assert spark.range(1).select(F.crc32(F.lit(as_bytes([1, 70_000])))).first()[0] == zlib.crc32(as_bytes([1, 70_000]))


def test_near_duplicates_in_a_crowd_of_edited_copies(spark):
    rng = random.Random(3)
    base = [f"w{i}" for i in range(120)]
    texts = []
    for n in range(250):
        words = list(base)
        for place in rng.sample(range(120), rng.randrange(1, 9)):
            words[place] = f"x{n}-{place}"
        texts.append(words)
        if n % 50 == 0:  # A copy that is close to this one only.
            texts.append(words[:60] + ["y"] + words[61:])
    sets = [{tuple(w[i:i + 4]) for i in range(len(w) - 3)} for w in texts]
    group = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs, size=4).collect()}
    assert len(set(group)) > 20 and got == dict(enumerate(group))
