"""Find passages of training documents that copy test items, edited copies included.

Word n-grams of the items are looked for in all documents.  Every passage is joined to
every item that it shares an n-gram with, and a Smith-Waterman alignment of the words
scores each pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharelens.llm.hash_filter import build_filter, may_hold
from sharelens.llm.storage import stored
from sharelens.llm.text_words import slices, split_words

#: Words in an n-gram, words kept around the found n-grams.
GRAM, MARGIN = 4, 30
MATCH, MISMATCH, GAP = 2, -1, -1


def item_grams(items: DataFrame) -> DataFrame:
    """Every n-gram of every item; an item of fewer words has one of them all."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            grams, bounds = split_words(part.column("text"), fold_case=True).shingles(GRAM)
            item = np.repeat(np.arange(part.num_rows), np.diff(bounds))
            yield pa.RecordBatch.from_arrays([part.column("item_id").take(pa.array(item)), pa.array(grams.view(np.int64))], ["item_id", "gram"])

    return items.mapInArrow(run, "item_id long, gram long").distinct()


def find_passages(docs: DataFrame, table) -> DataFrame:
    """Stretches of documents around n-grams that the items may hold, with those n-grams."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            words = split_words(part.column("text"), fold_case=True)
            grams, bounds = words.shingles(GRAM)
            at = np.flatnonzero(may_hold(table.value, grams))
            if not len(at):
                continue
            doc = np.searchsorted(bounds, at, "right") - 1
            word = words.bounds[doc] + at - bounds[doc]
            lead = np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (np.diff(word) > MARGIN)]))
            last = np.append(lead[1:], len(at)) - 1
            first_word = np.maximum(word[lead] - MARGIN, words.bounds[doc[lead]])
            last_word = np.minimum(word[last] + GRAM + MARGIN, words.bounds[doc[lead] + 1])
            texts = [words.data[a:b].tobytes() for a, b in zip(words.starts[first_word], words.ends[last_word - 1])]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(doc[lead])), pa.array(first_word - words.bounds[doc[lead]]), pa.array(texts, pa.binary()).cast(pa.string()),
                 pa.ListArray.from_arrays(pa.array(np.append(lead, len(at)).astype(np.int32)), pa.array(grams[at].view(np.int64)))],
                ["doc_id", "first_word", "passage", "grams"])

    return docs.mapInArrow(run, "doc_id long, first_word long, passage string, grams array<long>")


def align(item: np.ndarray, passage: np.ndarray) -> int:
    """Best Smith-Waterman score of two runs of word hashes."""
    steps = np.arange(len(passage)) * -GAP
    above, best = np.zeros(len(passage) + 1, np.int64), 0
    for word in item:
        row = np.maximum(above[:-1] + np.where(passage == word, MATCH, MISMATCH), above[1:] + GAP)
        row = np.maximum.accumulate(np.maximum(row, 0) + steps) - steps
        above = np.concatenate([[0], row])
        best = max(best, int(row.max(initial=0)))
    return best


def score_pairs(pairs: DataFrame, least: float) -> DataFrame:
    """Passages and items whose alignment scores ``least`` or more, as a share of the item's score with itself.

    No alignment scores higher than the share of the item's words that the passage has
    at all, so pairs where that is too small are not aligned.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "passage"):
            passages, items = (split_words(part.column(n), fold_case=True) for n in ("passage", "item"))
            rows, scores = [], []
            for row in range(part.num_rows):
                item = items.hashes[items.bounds[row]:items.bounds[row + 1]]
                found = passages.hashes[passages.bounds[row]:passages.bounds[row + 1]]
                if np.isin(item, found).sum() < least * len(item):
                    continue
                score = align(item, found) / (MATCH * max(len(item), 1))
                if score >= least:
                    rows.append(row)
                    scores.append(score)
            part = part.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([*(part.column(n) for n in ("doc_id", "item_id", "first_word", "passage")), pa.array(scores, pa.float64())],
                                             ["doc_id", "item_id", "first_word", "passage", "score"])

    return pairs.select("doc_id", "item_id", "first_word", "passage", "item") \
        .mapInArrow(run, "doc_id long, item_id long, first_word long, passage string, score double")


def find_leaks(docs: DataFrame, items: DataFrame, least: float = 0.5) -> DataFrame:
    """``doc_id, item_id, score, first_word, passage``: the best passage of each document for each item
    that it copies with a score of ``least`` or more.

    Words are parted by ASCII white space, with A-Z lower-cased.  Rows without an id,
    a text or words copy nothing; equal items are reported each.
    """
    spark = docs.sparkSession
    docs = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = items.where("item_id is not null and text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    grams = stored(item_grams(items), "item-grams")
    table = spark.sparkContext.broadcast(build_filter(grams, F.col("gram")))
    passages = stored(find_passages(docs, table), "passages")
    found = passages.select("doc_id", "first_word", F.explode("grams").alias("gram"))
    pairs = found.join(grams, "gram").select("doc_id", "first_word", "item_id").distinct()
    texts = pairs.join(passages.select("doc_id", "first_word", "passage"), ["doc_id", "first_word"]) \
        .join(items.withColumnRenamed("text", "item"), "item_id")
    best = F.max(F.struct("score", -F.col("first_word"), "passage"))
    return score_pairs(texts, least).groupBy("doc_id", "item_id").agg(best.alias("b")) \
        .select("doc_id", "item_id", "b.score", (-F.col("b.col2")).alias("first_word"), "b.passage")
