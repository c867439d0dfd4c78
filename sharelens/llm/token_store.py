"""Token files: ids of every document, compressed one by one with a shared dictionary.

A store is a folder with two Parquet data sets.  ``dictionary`` has one row: the
zstandard dictionary, its hash and the bytes per id.  ``segments`` has one row per
run of documents in ascending doc_id order: their compressed ids joined together
(``payload``), with the index that finds each of them (``doc_ids``, ``counts``,
``ends``).  One short document is read by its own frame alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sharelens.llm.rows import id_range, with_text_results
from sharelens.llm.tokens import text_encoder

SEGMENT_BYTES = 1 << 20
SEGMENT = ("part int, dictionary_hash long, start_in_part long, n_tokens long, first_doc_id long, last_doc_id long, "
           "doc_ids array<long>, counts array<long>, ends array<long>, payload binary")


def train_dictionary(samples: list[bytes], size: int = 64 << 10) -> bytes:
    """A zstandard dictionary for serialized ids; the samples themselves where they are too few to train on."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return (b"".join(samples) or bytes(8))[:size].ljust(8, b"\0")


@lru_cache(maxsize=2)
def codec(dictionary: bytes) -> tuple[zstandard.ZstdCompressor, zstandard.ZstdDecompressor]:
    shared = zstandard.ZstdCompressionDict(dictionary)
    shared.precompute_compress(level=1)
    return (zstandard.ZstdCompressor(dict_data=shared, write_checksum=False),
            zstandard.ZstdDecompressor(dict_data=shared))


def dictionary_hash(dictionary: bytes) -> int:
    return zlib.crc32(dictionary)


def write_tokens(docs: DataFrame, tokenizer_file: str, folder: str, end: int = 1, text: str = "text",
                 sample_docs: int = 1000) -> None:
    """Encode every text (null: empty), append the id ``end`` and write the store to ``folder``.

    The dictionary is trained on at most ``sample_docs`` documents; it changes sizes
    only, never what is read back.  Rows without a doc_id are left out.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col(text).alias("text"))
    total = docs.count()
    some = docs.select("text").sample(min(1.0, 4 * sample_docs / max(total, 1)), seed=1).limit(sample_docs)
    encoder = text_encoder(definition)
    width = "<u2" if _largest_id(definition, end) < 1 << 16 else "<u4"
    dictionary = train_dictionary([encoder.gather([r.text], end)[0].astype(width).tobytes() for r in some.toLocalIterator()])
    mark = dictionary_hash(dictionary)
    spark.createDataFrame([(mark, bytearray(dictionary), int(width[-1]))], "dictionary_hash long, dictionary binary, width int") \
        .coalesce(1).write.parquet(f"{folder}/dictionary")

    shared = spark.sparkContext.broadcast((definition, dictionary))

    def compress(texts: pa.Array) -> list:
        ids, bounds = text_encoder(shared.value[0]).gather(texts.to_pylist(), end)
        data, step, write = ids.astype(width).tobytes(), int(width[-1]), codec(shared.value[1])[0].compress
        at = (bounds * step).tolist()
        return [np.diff(bounds), pa.array([write(data[a:b]) for a, b in zip(at, at[1:])], pa.binary())]

    frames = with_text_results(docs, "text", "n_tokens long, frame binary", compress)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # repartitionById places rows by this number itself, so parts are ranges of doc_id in order.
    dealt = frames.withColumn("part", id_range(docs, "doc_id", parts)).repartitionById(parts, "part").sortWithinPartitions("doc_id")

    kinds = to_arrow_schema(StructType.fromDDL(SEGMENT))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, rows, size = 0, [], 0

        def segment() -> pa.RecordBatch:
            ids, counts, frames, place = (list(x) for x in zip(*rows))
            ends = np.cumsum([len(f) for f in frames])
            values = (place[0], mark, start, sum(counts), ids[0], ids[-1], ids, counts, ends.tolist(), b"".join(frames))
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, kinds.types)], kinds.names)

        for batch in batches:
            for row in zip(*(batch.column(n).to_pylist() for n in ("doc_id", "n_tokens", "frame", "part"))):
                rows.append(row)
                size += len(row[2])
                if size >= SEGMENT_BYTES:
                    yield segment()
                    start, rows, size = start + sum(r[1] for r in rows), [], 0
        if rows:
            yield segment()

    dealt.mapInArrow(join, SEGMENT).write.parquet(f"{folder}/segments")


def _largest_id(definition: str, end: int) -> int:
    from tokenizers import Tokenizer

    return max(end, *Tokenizer.from_str(definition).get_vocab(with_added_tokens=True).values(), 0)


def read_tokens(spark: SparkSession, folder: str, doc_ids: list[int] | None = None) -> DataFrame:
    """Documents of a store: doc_id, start (ids of all documents before it), n_tokens, ids (little-endian, unsigned, 32 bits).

    With ``doc_ids`` only segments that can hold them are read, and only their frames decompressed.
    """
    segments = spark.read.parquet(f"{folder}/segments")
    stored = spark.read.parquet(f"{folder}/dictionary").first()
    shared = spark.sparkContext.broadcast((bytes(stored.dictionary), stored.dictionary_hash, stored.width))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = segments.groupBy("part").agg(F.sum("n_tokens").alias("n")) \
        .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))  # a row per part
    if doc_ids is not None:
        segments = segments.where(F.exists(F.array(*map(F.lit, doc_ids)), lambda d: d.between(F.col("first_doc_id"), F.col("last_doc_id"))))
    wanted = None if doc_ids is None else set(doc_ids)

    def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dictionary, mark, width = shared.value
        read = codec(dictionary)[1].decompress
        for batch in batches:
            for row in batch.to_pylist():
                if row["dictionary_hash"] != mark:
                    raise ValueError(f"segment of dictionary {row['dictionary_hash']}, store of {mark}")
                start, begin, out = row["part_start"] + row["start_in_part"], 0, []
                for doc, count, end in zip(row["doc_ids"], row["counts"], row["ends"]):
                    if wanted is None or doc in wanted:
                        ids = np.frombuffer(read(row["payload"][begin:end]), f"<u{width}").astype("<u4")
                        out.append((doc, start, count, ids.tobytes()))
                    start, begin = start + count, end
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out)], ["doc_id", "start", "n_tokens", "ids"])

    used = ["part_start", "start_in_part", "dictionary_hash", "doc_ids", "counts", "ends", "payload"]
    return segments.join(F.broadcast(starts), "part").select(*used) \
        .mapInArrow(decompress, "doc_id long, start long, n_tokens long, ids binary")
