"""Pack tokenized examples into training sequences of limited size.

A sequence is limited in tokens, in segments (pieces of examples) and in tokens
that bear loss.  It is filled by the example whose needs have the largest dot
product with the room left; where none fits whole, the longest is cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharelens.llm.text_words import slices
from sharelens.llm.tokens import text_encoder

#: Examples compared at a time, and text bytes packed together.
POOL = 1024
WINDOW_BYTES = 4 << 20


@dataclass(frozen=True)
class Limits:
    """Most tokens, segments and loss-bearing tokens of a sequence."""

    tokens: int = 2048
    segments: int = 512
    loss: int = 2048


def fill_sequences(tokens: np.ndarray, prompts: np.ndarray, limits: Limits) -> np.ndarray:
    """Rows (example, start, length, sequence, offset) that hold every token once.

    ``prompts`` says how many first tokens of each example bear no loss.  The last
    sequences are as long as a power of two where that saves padding.
    """
    left, done = tokens.astype(np.int64), np.zeros(len(tokens), np.int64)
    waiting = np.flatnonzero(left)
    pool, waiting = waiting[:POOL].copy(), iter(waiting[POOL:].tolist())
    total, sequence, pieces = int(left.sum()), 0, []
    weights = 1 / np.square(np.array([limits.tokens, limits.segments, limits.loss], float))
    while total:
        size = limits.tokens if total >= limits.tokens else 1 << (total.bit_length() - 1)
        room, segments, loss = size, limits.segments, limits.loss
        while room and segments and len(pool):
            need = left[pool]
            free = np.clip(prompts[pool] - done[pool], 0, need)
            fits = (need <= room) & (need - free <= loss)
            if fits.any():
                gain = need * (room * weights[0]) + segments * weights[1] + (need - free) * (loss * weights[2])
                at = int(np.argmax(np.where(fits, gain, -1)))
            else:
                at = int(np.argmax(np.minimum(free + loss, need)))
            length = int(min(need[at], room, free[at] + loss))
            if not length:
                break
            example = int(pool[at])
            pieces.append((example, int(done[example]), length, sequence, size - room))
            room, segments, loss = room - length, segments - 1, loss - max(0, length - int(free[at]))
            left[example] -= length
            done[example] += length
            total -= length
            if not left[example]:
                following = next(waiting, None)
                if following is None:
                    pool = np.delete(pool, at)
                else:
                    pool[at] = following
        sequence += 1
    return np.array(pieces, np.int64).reshape(-1, 5)


def pack_examples(docs: DataFrame, tokenizer_file: str, end: int = 1, limits: Limits = Limits(),
                  text: str = "text", prompt: str | None = None) -> DataFrame:
    """Pieces of every example, each in one sequence: doc_id, start, length, loss_tokens, doc_tokens, sequence_id, offset, ids.

    An example is its prompt (a column whose tokens bear no loss, if named), its text
    and the id ``end``; null counts as empty.  ``ids`` holds little-endian unsigned
    32-bit integers.  Each task packs what it reads, so nothing is shuffled and
    sequences are numbered by task; a task that runs again numbers them alike.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(definition.value)
        first = TaskContext.get().partitionId() << 36
        for part in slices(batches, "text", WINDOW_BYTES):
            ids, bounds = encoder.gather(part.column("text").to_pylist(), end)
            prompts = np.zeros(part.num_rows, np.int64)
            if prompt:
                asked, ends = encoder.gather(part.column("prompt").to_pylist())
                prompts = np.diff(ends)
                ids = np.insert(ids, np.repeat(bounds[:-1], prompts), asked)
                bounds = bounds + ends
            tokens = np.diff(bounds)
            example, start, length, sequence, offset = fill_sequences(tokens, prompts, limits).T
            begin = bounds[example] + start
            data = ids.astype("<u4").tobytes()
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id").take(pa.array(example)), pa.array(start), pa.array(length),
                pa.array(length - np.clip(prompts[example] - start, 0, length)), pa.array(tokens[example]),
                pa.array(first + sequence), pa.array(offset),
                pa.array([data[4 * a:4 * b] for a, b in zip(begin.tolist(), (begin + length).tolist())], pa.binary()),
            ], ["doc_id", "start", "length", "loss_tokens", "doc_tokens", "sequence_id", "offset", "ids"])
            first += int(sequence.max(initial=-1)) + 1

    given = docs.select("doc_id", F.col(text).alias("text"), *([F.col(prompt).alias("prompt")] if prompt else []))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return given.mapInArrow(run, f"doc_id {kind}, start long, length long, loss_tokens long, doc_tokens long, "
                                 "sequence_id long, offset long, ids binary")
