"""Remove long passages that earlier documents hold already.

A window of words is anchored at the smallest of the hashes of its shorter runs, so
equal windows have equal anchors.  Neighbouring windows with one anchor form a span.
Documents are joined on anchors; where whole spans are equal, they are repeats as
they stand, and only spans that share an anchor but differ are extended window by
window.  Overlapping repeats add up to maximal ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharelens.llm.hash_filter import build_filter, may_hold
from sharelens.llm.storage import stored
from sharelens.llm.text_words import Words, slices, span_hashes, split_words

#: Words in the runs that anchors are chosen from.
SEED = 20


def anchored_windows(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """First words of all windows, and the hash of each one's anchor."""
    starts = words.window_starts(window)
    if not len(starts):
        return starts, np.empty(0, np.uint64)
    firsts = np.arange(len(words.hashes) - SEED + 1)
    seeds = span_hashes(words.hashes, firsts, firsts + SEED)
    return starts, sliding_window_view(seeds, window - SEED + 1).min(axis=1)[starts]


def document_key(doc_ids: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """What the filter holds of an anchor in a document."""
    return anchors ^ doc_ids.astype(np.uint64)


def find_spans(docs: DataFrame, window: int) -> DataFrame:
    """Runs of windows that share an anchor, once per document and content, with every place they start."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            words = split_words(part.column("text"))
            starts, anchors = anchored_windows(words, window)
            if not len(starts):
                continue
            doc = np.searchsorted(words.bounds, starts, "right") - 1
            new = np.ones(len(starts), bool)
            new[1:] = (anchors[1:] != anchors[:-1]) | (doc[1:] != doc[:-1])
            at = np.flatnonzero(new)
            count = np.diff(np.append(at, len(starts)))
            spans = span_hashes(words.hashes, starts[at], starts[at] + count + window - 1)
            first, doc = starts[at] - words.bounds[doc[at]], doc[at]
            order = np.lexsort((first, spans, doc))
            repeat = np.ones(len(order), bool)
            repeat[1:] = (spans[order][1:] != spans[order][:-1]) | (doc[order][1:] != doc[order][:-1])
            lead = np.flatnonzero(repeat)
            firsts = pa.ListArray.from_arrays(pa.array(np.append(lead, len(order)).astype(np.int32)), pa.array(first[order].astype(np.int32)))
            lead = order[lead]
            ids = part.column("doc_id").to_numpy()[doc[lead]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(anchors[at][lead].view(np.int64)), pa.array(spans[lead].view(np.int64)),
                 pa.array((count[lead] + window - 1).astype(np.int32)), firsts],
                ["doc_id", "anchor", "span", "length", "firsts"])

    return docs.mapInArrow(run, "doc_id long, anchor long, span long, length int, firsts array<int>")


def find_windows(docs: DataFrame, window: int, wanted) -> DataFrame:
    """Single windows of the documents and anchors that the filter ``wanted`` holds."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            words = split_words(part.column("text"))
            starts, anchors = anchored_windows(words, window)
            doc = np.searchsorted(words.bounds, starts, "right") - 1
            ids = part.column("doc_id").to_numpy()[doc]
            use = may_hold(wanted.value, document_key(ids, anchors))
            starts, doc, ids = starts[use], doc[use], ids[use]
            if len(starts):
                hashes = span_hashes(words.hashes, starts, starts + window)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids), pa.array(hashes.view(np.int64)), pa.array((starts - words.bounds[doc]).astype(np.int32))],
                    ["doc_id", "span", "first"])

    return docs.mapInArrow(run, "doc_id long, span long, first int")


def drop_words(docs: DataFrame) -> DataFrame:
    """Apply ``firsts`` and ``lengths`` (runs of words to remove) to each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            counts, removed, kept = [], [], []
            for text, firsts, lengths in zip(*(part.column(n).to_pylist() for n in ("text", "firsts", "lengths"))):
                words = (text or "").encode().split()
                counts.append(len(words))
                if firsts:
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, firsts, 1)
                    np.add.at(change, np.add(firsts, lengths), -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_text"])

    return docs.mapInArrow(run, "doc_id long, n_words long, n_removed long, kept_text string")


def remove_repeats(docs: DataFrame, window: int = 50, text: str = "text") -> DataFrame:
    """``doc_id, n_words, n_removed, kept_text``: each text without the passages of ``window`` or more
    words that also stand in a document of smaller doc_id.

    Words are parted by ASCII white space and joined again by one space.  Null and
    empty texts have no words.  Equality is that of 64-bit hashes of whole windows.
    doc_id must be a unique integer.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text).alias("text"))
    spans = stored(find_spans(docs, window), "spans")
    contents = stored(spans.groupBy("anchor", "span").agg(F.min("doc_id").alias("least"), F.count("*").alias("n")), "contents")
    whole = spans.join(contents.where("n > 1"), ["anchor", "span"]).where("doc_id > least") \
        .select("doc_id", F.explode("firsts").alias("first"), "length")

    differing = contents.groupBy("anchor").agg(F.count("*").alias("kinds"), F.min("least").alias("low"), F.max("least").alias("high")) \
        .where("kinds > 1 and low < high").select("anchor")
    wanted = spark.sparkContext.broadcast(build_filter(contents.join(differing, "anchor"), F.col("anchor").bitwiseXOR(F.col("least"))))
    windows = stored(find_windows(docs, window, wanted), "windows")
    least = windows.groupBy("span").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    single = windows.join(least, "span").where("doc_id > low").select("doc_id", "first", F.lit(window).alias("length"))

    cuts = whole.union(single).groupBy("doc_id").agg(F.collect_list(F.struct("first", "length")).alias("cuts"))
    return drop_words(docs.join(cuts, "doc_id", "left").select(
        "doc_id", "text", F.col("cuts.first").alias("firsts"), F.col("cuts.length").alias("lengths")))
