"""Remove stretches of bytes that earlier documents hold already, found by sorting suffixes.

Sorting every suffix of a corpus would move each byte fifty times.  Equal stretches of
``length`` bytes have equal anchors (the smallest hash of their shorter runs), so only
suffixes that share an anchor are ever compared:

1. hashes of anchors are counted, to leave out those that stand in one place only;
2. neighbouring stretches with one anchor form a span; of equal spans, all but those in
   the first document are repeats as they stand;
3. where different spans share an anchor, their suffixes are sorted, and equal stretches
   come to lie side by side.

Anchors that more than ``CROWD`` different spans share are not sorted as one group: their
stretches are dealt out one by one, by their own hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sharelens.llm.hash_filter import build_filter, may_hold
from sharelens.llm.storage import stored
from sharelens.llm.suffix_order import equal_prefixes
from sharelens.llm.text_words import BYTE_VALUES, slices, span_hashes, text_bytes

#: Bytes in the runs that anchors are chosen from.
SEED = 20
#: Texts are worked on in slices of this many bytes, which stay in the processor's cache.
SLICE = 1 << 18
#: Different spans of an anchor that are sorted together at most.
CROWD = 50_000
#: Anchors that a task gathers before it passes them on, and bytes of spans sorted at once.
GATHERED, SORTED_BYTES = 1 << 21, 1 << 22


class Spans:
    """Runs of stretches that share an anchor, of a slice of texts."""

    def __init__(self, part: pa.RecordBatch, length: int):
        self.data, offsets = text_bytes(part.column("text"))
        self.values = BYTE_VALUES[self.data]
        none = np.empty(0, np.int64)
        self.doc, self.start, self.count, self.anchor, self.first = none, none, none, none.astype(np.uint64), none
        if len(self.data) < length:
            return
        seeds = np.arange(len(self.data) - SEED + 1)
        least, size, width = span_hashes(self.values, seeds, seeds + SEED), 1, length - SEED + 1
        while size < width:
            step = min(size, width - size)
            least = np.minimum(least[:-step], least[step:])
            size += step
        row = np.repeat(np.arange(part.num_rows), np.diff(offsets))
        whole = np.flatnonzero(row[:len(least)] == row[length - 1:])
        if not len(whole):
            return
        anchor, row = least[whole], row[whole]
        new = np.ones(len(whole), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])
        at = np.flatnonzero(new)
        self.start, self.count, self.anchor = whole[at], np.diff(np.append(at, len(whole))), anchor[at]
        self.doc, self.first = part.column("doc_id").to_numpy()[row[at]], self.start - offsets[row[at]]

    def keep(self, rows: np.ndarray) -> None:
        for name in ("doc", "start", "count", "anchor", "first"):
            setattr(self, name, getattr(self, name)[rows])


def signed(hashes: np.ndarray) -> pa.Array:
    return pa.array(hashes.view(np.int64))


def whole_keys(batches: Iterator[pa.RecordBatch], key: str, size: int) -> Iterator[pa.Table]:
    """Tables of about ``size`` bytes that hold all rows of their keys; the rows come sorted by key."""
    held, last = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        if held and sum(b.nbytes for b in held) >= size and keys[-1] != last:
            cut = int(np.argmax(keys != last))
            yield pa.Table.from_batches([*held, batch.slice(0, cut)]).combine_chunks()
            held, batch = [], batch.slice(cut)
        held.append(batch)
        last = keys[-1]
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def binary_column(table: pa.Table, name: str) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary column, and where each value starts and the last ends."""
    column = pa.concat_arrays(table.column(name).chunks).cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def shared_anchors(docs: DataFrame, length: int) -> DataFrame:
    """The upper 48 bits of all anchors that stand in more than one place, as ``anchor``.

    Tasks pass their anchors on sorted, as one row for all with the same upper 16 bits.
    """
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n = [], 0

        def flush() -> pa.RecordBatch:
            values, counts = np.unique(np.concatenate(found) >> np.uint64(16), return_counts=True)
            values = np.repeat(values, np.minimum(counts, 2))
            bucket = (values >> np.uint64(32)).astype(np.int32)
            at = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
            offsets = np.append(at, len(values)).astype(np.int32) * 4
            lower = pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(values.astype(np.uint32))])
            return pa.RecordBatch.from_arrays([pa.array(bucket[at]), lower], ["bucket", "lower"])

        for part in slices(batches, "text", SLICE):
            found.append(Spans(part, length).anchor)
            n += len(found[-1])
            if n >= GATHERED:
                yield flush()
                found, n = [], 0
        if n:
            yield flush()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_keys(batches, "bucket", SORTED_BYTES):
            lower, offsets = binary_column(rows, "lower")
            bucket = np.repeat(rows.column("bucket").to_numpy().astype(np.int64), np.diff(offsets) // 4)
            values = np.sort(bucket << 32 | lower.view(np.uint32))
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(values[1:][values[1:] == values[:-1]]))], ["anchor"])

    return docs.mapInArrow(gather, "bucket int, lower binary").repartition("bucket").sortWithinPartitions("bucket") \
        .mapInArrow(count, "anchor long")


def span_places(docs: DataFrame, length: int, shared) -> DataFrame:
    """Where the spans of shared anchors stand: ``anchor, span, doc_id, first, length, copy``.

    Of equal spans in one slice, all but those of its first document are known to be
    copies at once.  They have a random anchor, so that no task gets all of a common one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE):
            spans = Spans(part, length)
            spans.keep(may_hold(shared.value, spans.anchor >> np.uint64(16)))
            if not len(spans.start):
                continue
            size = spans.count + length - 1
            content = span_hashes(spans.values, spans.start, spans.start + size)
            order = np.lexsort((spans.doc, content))
            spans.keep(order)
            size, content = size[order], content[order]
            new = np.append(True, content[1:] != content[:-1])
            copy = spans.doc > spans.doc[new][np.cumsum(new) - 1]
            anchor = np.where(copy, content + spans.doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), spans.anchor)
            yield pa.RecordBatch.from_arrays(
                [signed(anchor), signed(content), pa.array(spans.doc), pa.array(spans.first.astype(np.int32)), pa.array(size.astype(np.int32)), pa.array(copy)],
                ["anchor", "span", "doc_id", "first", "length", "copy"])

    return docs.mapInArrow(run, "anchor long, span long, doc_id long, first int, length int, copy boolean")


def span_texts(docs: DataFrame, length: int, wanted, crowded) -> DataFrame:
    """Bytes of the spans whose anchor and document ``wanted`` holds; those of crowded anchors as single stretches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE):
            spans = Spans(part, length)
            spans.keep(may_hold(wanted.value, spans.anchor ^ spans.doc.astype(np.uint64)))
            if not len(spans.start):
                continue
            dealt = may_hold(crowded.value, spans.anchor)
            times = np.where(dealt, spans.count, 1)
            single = np.repeat(dealt, times)
            step = np.arange(len(single)) - np.repeat(np.cumsum(times) - times, times)
            spans.keep(np.repeat(np.arange(len(times)), times))
            start, size = spans.start + step, np.where(single, length, spans.count + length - 1)
            key = np.where(single, span_hashes(spans.values, start, start + length), spans.anchor)
            ends = np.cumsum(size)
            places = np.arange(ends[-1]) + np.repeat(start - ends + size, size)
            texts = pa.Array.from_buffers(pa.binary(), len(size), [
                None, pa.py_buffer(np.append(0, ends).astype(np.int32)), pa.py_buffer(spans.data[places])])
            yield pa.RecordBatch.from_arrays(
                [signed(key), texts, pa.array(spans.doc), pa.array((spans.first + step).astype(np.int32))], ["key", "bytes", "doc_id", "first"])

    return docs.mapInArrow(run, "key long, bytes binary, doc_id long, first int")


def repeated_stretches(texts: DataFrame, length: int) -> DataFrame:
    """Sort the suffixes of all texts with one key: runs of stretches that a smaller doc_id holds as well."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_keys(batches, "key", SORTED_BYTES):
            data, offsets = binary_column(rows, "bytes")
            count = np.diff(offsets) - length + 1
            row = np.repeat(np.arange(len(count)), count)
            step = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            doc = rows.column("doc_id").to_numpy()
            order, heads = equal_prefixes(data, offsets[row] + step, length)
            least = np.minimum.reduceat(doc[row[order]], np.flatnonzero(heads))[np.cumsum(heads) - 1]
            repeat = np.zeros(len(row) + 2, bool)
            repeat[order + 1] = doc[row[order]] > least
            inner = np.append(False, row[1:] == row[:-1])
            first = np.flatnonzero(repeat[1:-1] & ~(repeat[:-2] & inner))
            last = np.flatnonzero(repeat[1:-1] & ~(repeat[2:] & np.append(inner[1:], False)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc[row[first]]), pa.array((rows.column("first").to_numpy()[row[first]] + step[first]).astype(np.int32)),
                 pa.array((last - first + length).astype(np.int32))], ["doc_id", "first", "length"])

    return texts.repartition("key").sortWithinPartitions("key").mapInArrow(run, "doc_id long, first int, length int")


def drop_bytes(docs: DataFrame) -> DataFrame:
    """Apply ``firsts`` and ``lengths`` (stretches to remove) to each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            data, offsets = text_bytes(part.column("text"))
            removed, spans, kept = [], [], []
            for at, end, firsts, lengths in zip(offsets, offsets[1:], part.column("firsts"), part.column("lengths")):
                text = data[at:end]
                if not firsts.is_valid:
                    removed.append(0), spans.append(0), kept.append(text.tobytes())
                    continue
                firsts = firsts.values.to_numpy()
                change = np.bincount(firsts, minlength=len(text) + 1) - np.bincount(firsts + lengths.values.to_numpy(), minlength=len(text) + 1)
                gone = np.cumsum(change[:-1]) > 0
                removed.append(int(gone.sum()))
                spans.append(int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()))
                kept.append(text[~gone].tobytes())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(offsets)), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return docs.mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def remove_repeated_bytes(docs: DataFrame, length: int = 50, text: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept``: each text as UTF-8 without what earlier documents hold.

    A byte goes if it lies in a stretch of ``length`` bytes (over 20) that also starts in a
    document of smaller doc_id.  ``n_spans`` counts the maximal runs that go.  What is kept
    may cut through a character, so it is binary.  Null and empty texts have no bytes.
    Documents without an id are not compared and stay whole.  Rows that share a doc_id are
    taken for copies of one document, which never repeat each other.  Other columns are left out.
    Spans are told apart by 64-bit hashes; where they differ, the bytes themselves are compared.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text).alias("text"))
    named = docs.where("doc_id is not null and octet_length(text) >= " + str(length))
    shared = spark.sparkContext.broadcast(build_filter(shared_anchors(named, length), F.col("anchor")))

    places = span_places(named, length, shared).repartition("anchor")
    in_span, in_anchor = Window.partitionBy("anchor", "span").orderBy("doc_id"), Window.partitionBy("anchor")
    marked = places.withColumn("repeat", F.col("copy") | (F.first("doc_id").over(in_span) < F.col("doc_id"))) \
        .withColumn("kinds", F.sum((F.row_number().over(in_span) == 1).cast("int")).over(in_anchor)) \
        .withColumn("several", (F.col("kinds") > 1) & (F.min("doc_id").over(in_anchor) < F.max("doc_id").over(in_anchor)))
    marked = stored(marked.where("repeat or several").select("doc_id", "first", "length", "repeat", F.when(~F.col("repeat"), F.col("anchor")).alias("anchor"), "kinds"), "byte-spans")

    differing = marked.where("not repeat")
    wanted = spark.sparkContext.broadcast(build_filter(differing, F.col("anchor").bitwiseXOR(F.col("doc_id"))))
    crowded = spark.sparkContext.broadcast(build_filter(differing.where(F.col("kinds") > CROWD), F.col("anchor")))
    found = repeated_stretches(span_texts(named, length, wanted, crowded), length)

    cuts = marked.where("repeat").select("doc_id", "first", "length").union(found) \
        .groupBy("doc_id").agg(F.collect_list(F.struct("first", "length")).alias("cuts"))
    return drop_bytes(docs.join(cuts, "doc_id", "left").select(
        "doc_id", "text", F.col("cuts.first").alias("firsts"), F.col("cuts.length").alias("lengths")))
