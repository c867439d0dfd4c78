"""Groups of near-duplicate texts, by one-permutation MinHash and confirmed links.

Each text's shingle hashes are dealt to bins once; the smallest of a bin is its value,
and empty bins borrow from others by optimal densification.  Texts that agree on a
band of bins share a bucket.  A bucket gives one edge from each member to the
smallest id and one to the member sorted next to it by its other bins, so candidates
grow with the rows and not with the square of a group.  Every edge is confirmed on
the full shingle sets, and confirmed links are joined to components.

Texts of buckets that then still hold several components are searched once more, by
what they have in common beyond the rest of their group (see ``group_links``).
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharelens.llm.group_links import candidate_links
from sharelens.llm.rows import with_text_results
from sharelens.llm.text_words import mix, slices, split_words
from sharelens.operators.components import connected
from sharelens.session import materialize

BINS, ROWS = 128, 5
BANDS = BINS // ROWS
#: For each bin, the order in which it asks the others for a value.
ASKED = np.argsort(np.random.default_rng(11).random((BINS, BINS)), axis=1)


def distinct_shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text in ascending order, and the text of each."""
    hashes, bounds = split_words(texts, fold_case=True).shingles(size)
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    order = np.argsort(hashes, kind="stable")
    order = order[np.argsort(text[order], kind="stable")]
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], text[new]


def signatures(hashes: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """One value for each text and bin; texts without shingles keep zeros."""
    values = np.zeros((texts, BINS), np.uint64)
    full = np.zeros((texts, BINS), bool)
    place = (hashes >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64)
    least = np.ones(len(hashes), bool)
    least[1:] = (place[1:] != place[:-1]) | (text[1:] != text[:-1])
    values[text[least], place[least]] = hashes[least]
    full[text[least], place[least]] = True
    row, column = np.nonzero(~full & full.any(axis=1)[:, None])
    for turn in range(BINS):
        source = ASKED[column, turn]
        found = full[row, source]
        values[row[found], column[found]] = values[row[found], source[found]]
        row, column = row[~found], column[~found]
        if not len(row):
            break
    return values


def describe(texts: pa.Array, size: int) -> list:
    """Size and 128-bit digest of each shingle set, and its bands with a sort key each."""
    hashes, text = distinct_shingles(texts, size)
    n = len(texts)
    counts = np.bincount(text, minlength=n)
    ends = np.cumsum(counts)
    sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes + np.uint64(salt)))]) for salt in (1, 2)]
    digests = [(s[ends] - s[ends - counts]).view(np.int64) for s in sums]
    values = mix(signatures(hashes, text, n))
    bands, keys = np.zeros((2, n, BANDS), np.uint64)
    for band in range(BANDS):
        for row in range(ROWS):
            bands[:, band] = mix(bands[:, band] + values[:, band * ROWS + row] + np.uint64(band))
        for step in range(8):
            keys[:, band] = keys[:, band] << np.uint64(8) | values[:, ((band + 1) * ROWS + step) % BINS] >> np.uint64(56)
    offsets = pa.array(np.arange(n + 1, dtype=np.int32) * BANDS)
    lists = [pa.ListArray.from_arrays(offsets, pa.array(x.ravel().view(np.int64))) for x in (bands, keys)]
    return [counts, *digests, *lists]


def neighbours(members: DataFrame) -> DataFrame:
    """Pairs of members that follow each other in a bucket, sorted by the bins outside its band."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = np.zeros((3, 1), np.int64)
        known = False
        for batch in batches:
            rows = np.array([batch.column(n).to_numpy() for n in ("band", "doc_id", "n_shingles")])
            rows = np.hstack([last, rows]) if known else rows
            same = np.flatnonzero(rows[0, 1:] == rows[0, :-1])
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (rows[1, same], rows[2, same], rows[1, same + 1], rows[2, same + 1])],
                                             ["a", "size_a", "b", "size_b"])
            last, known = rows[:, -1:], True

    return members.select("band", "key", "doc_id", "n_shingles").repartitionByRange("band", "key", "doc_id") \
        .sortWithinPartitions("band", "key", "doc_id").mapInArrow(run, "a long, size_a long, b long, size_b long")


def candidates(sets: DataFrame, share: Fraction) -> DataFrame:
    """Distinct pairs a < b from shared buckets whose set sizes allow the likeness ``share``."""
    banded = sets.where("n_shingles > 0").select(
        "doc_id", "n_shingles", F.explode(F.arrays_zip("bands", "keys")).alias("x")) \
        .select("doc_id", "n_shingles", F.col("x.bands").alias("band"), F.col("x.keys").alias("key"))
    centres = banded.groupBy("band").agg(F.min(F.struct("doc_id", "n_shingles")).alias("c"), F.count("*").alias("n")).where("n > 1")
    members = materialize(banded.join(centres, "band").select("band", "key", "doc_id", "n_shingles", "c"))
    stars = members.select(F.col("c.doc_id").alias("a"), F.col("c.n_shingles").alias("size_a"), F.col("doc_id").alias("b"), F.col("n_shingles").alias("size_b"))
    sized = F.least("size_a", "size_b") * share.denominator >= F.greatest("size_a", "size_b") * share.numerator
    return stars.union(neighbours(members)).where(sized & (F.col("a") != F.col("b"))) \
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def confirm(pairs: DataFrame, docs: DataFrame, size: int, share: Fraction) -> DataFrame:
    """The pairs whose full shingle sets are as alike as ``share``."""
    texts = pairs.join(docs.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a") \
        .join(docs.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text_a"):
            (x, row_x), (y, row_y) = (distinct_shingles(part.column(c), size) for c in ("text_a", "text_b"))
            hashes, row = np.concatenate([x, y]), np.concatenate([row_x, row_y])
            order = np.lexsort((hashes, row))
            hashes, row = hashes[order], row[order]
            shared = (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])
            common = np.bincount(row[1:][shared], minlength=part.num_rows)
            union = np.bincount(row, minlength=part.num_rows) - common
            alike = (common * share.denominator >= union * share.numerator) & (union > 0)
            yield part.select(["a", "b"]).filter(pa.array(alike))

    return texts.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def links_between(sets: DataFrame, found: DataFrame, docs: DataFrame, size: int, share: Fraction) -> DataFrame:
    """Links between texts that share buckets but lie in different components of ``found``."""
    members = sets.where("n_shingles > 0").join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left") \
        .select("doc_id", F.coalesce("component", "doc_id").alias("component"), F.explode("bands").alias("band"))
    split = members.groupBy("band").agg(F.min("doc_id").alias("first"), F.min("component").alias("c"), F.max("component").alias("d")).where("c <> d")
    members = materialize(members.join(split.select("band", "first"), "band").select("first", "doc_id", "component").distinct())
    families = connected(members.select(F.col("first").alias("a"), F.col("doc_id").alias("b"))) \
        .select(F.col("node").alias("doc_id"), F.col("component").alias("family"))

    def shingles(texts: pa.Array) -> list:
        hashes, text = distinct_shingles(texts, size)
        ends = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=len(texts)))]).astype(np.int32)
        return [pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes.view(np.int64)))]

    asked = docs.join(members.select("doc_id", "component").distinct(), "doc_id").join(families, "doc_id")
    texts = materialize(with_text_results(asked, "text", "hashes array<long>", shingles))
    return confirm(candidate_links(texts, share), docs, size, share)


def near_duplicates(docs: DataFrame, size: int = 5, likeness: str = "0.8", text: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every document.

    Texts are linked if their sets of ``size``-word shingles (A-Z lower-cased; all words
    where there are fewer) have a Jaccard likeness of ``likeness`` or more.  A component
    is named by its smallest doc_id, which is kept.  Null, empty and blank texts link to
    nothing.  doc_id must be a unique integer.
    """
    share = Fraction(likeness)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text).alias("text"))
    sets = materialize(with_text_results(docs, "text", "n_shingles long, digest_a long, digest_b long, bands array<long>, keys array<long>",
                                         lambda texts: describe(texts, size)))
    # Equal sets are one member of their buckets.
    same = sets.where("n_shingles > 0").groupBy("digest_a", "digest_b", "n_shingles") \
        .agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    first = sets.join(same.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    links = confirm(candidates(first, share), docs, size, share)
    copies = sets.join(same.where("n > 1"), ["digest_a", "digest_b", "n_shingles"]).select(F.col("first").alias("a"), F.col("doc_id").alias("b"))
    found = connected(links.union(copies))
    more = materialize(links_between(first, found, docs, size, share))
    if not more.isEmpty():
        found = connected(more.union(found.select("component", "node")))
    return sets.select("doc_id", "n_shingles").join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left") \
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")) \
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
