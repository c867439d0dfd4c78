"""Token counts of whole texts under a byte-pair sentencepiece model.

Words that are new to a worker are counted together: their symbols lie in one
ragged array, and every round merges each word's best-ranked adjacent pair, until
no word has one left.  The symbols that survive are its tokens.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharelens.llm.rows import with_text_results
from sharelens.llm.tokens import PieceTable

NONE = np.int32(2**31 - 1)
WORDS = re.compile(" +[^ ]*")


class PairRanks:
    """What two adjacent symbols merge into.  Symbols are numbered by rank, best first."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        normal = sorted((p for p in proto.pieces if p.type == p.NORMAL), key=lambda p: -p.score)
        ranks = {p.piece: i for i, p in enumerate(normal)}
        if proto.trainer_spec.model_type != proto.trainer_spec.BPE or proto.normalizer_spec.name != "identity" \
                or not proto.normalizer_spec.add_dummy_prefix or any("▁" in p.lstrip("▁") for p in ranks):
            raise ValueError("the model must be byte-pair encoding, without normalization, and keep words apart")
        self.known = len(ranks)
        symbols = dict(ranks)
        for char in sorted({c for p in ranks for c in p}):
            symbols.setdefault(char, len(symbols))
        self.of_char = np.full(0x110000, -1, np.int32)
        for char, number in symbols.items():
            if len(char) == 1:
                self.of_char[ord(char)] = number
        pairs = {}
        self.alone = np.zeros(len(symbols), bool)  # merging these can make a pair of better rank
        for piece, rank in ranks.items():
            for cut in range(1, len(piece)):
                left, right = symbols.get(piece[:cut]), symbols.get(piece[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
                    self.alone[[x for x in (left, right) if x > rank]] = True
        self.keys = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[k] for k in self.keys.tolist()], np.int32)

    def look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((self.keys[at] == keys) & (left >= 0) & (right >= 0), self.merged[at], NONE)

    def count(self, words: list[str]) -> np.ndarray:
        """Tokens of each word; a character without a token counts as its bytes."""
        chars = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
        symbol = self.of_char[chars]
        size = np.where((symbol >= 0) & (symbol < self.known), 1, 1 + (chars >= 0x80) + (chars >= 0x800) + (chars >= 0x10000))
        pair = np.full(len(symbol), NONE)
        same = np.flatnonzero(word[1:] == word[:-1])
        pair[same] = self.look_up(symbol[same], symbol[same + 1])
        counts = np.zeros(len(words), np.int64)
        while len(word):
            first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            lengths = np.diff(np.append(first, len(word)))
            best = np.repeat(np.minimum.reduceat(pair, first), lengths)
            over = best == NONE
            counts += np.bincount(word[over], size[over], len(words)).astype(np.int64)
            hit = np.flatnonzero((pair == best) & ~over)
            if not len(hit):
                break
            # Of overlapping equal pairs every other one merges, from the left.
            run = np.concatenate([[True], np.diff(hit) > 1])
            begin = np.maximum.accumulate(np.where(run, np.arange(len(hit)), 0))
            lead = np.concatenate([[True], word[hit[1:]] != word[hit[:-1]]])
            hit = hit[((np.arange(len(hit)) - begin) % 2 == 0) & (lead | ~self.alone[pair[hit]])]
            symbol[hit], size[hit] = pair[hit], 1
            over[hit + 1] = True
            before = hit - 1
            before = np.where((before >= 0) & over[before], before - 1, before)
            keep = np.flatnonzero(~over)
            place = np.cumsum(~over) - 1
            near = np.unique(np.concatenate([place[hit], place[before[before >= 0]]]))
            word, symbol, size, pair = word[keep], symbol[keep], size[keep], pair[keep]
            near = near[near >= 0]
            after = np.minimum(near + 1, len(word) - 1)
            pair[near] = np.where((after > near) & (word[after] == word[near]), self.look_up(symbol[near], symbol[after]), NONE)
        return counts


def blank_led_words(text: str) -> list[str]:
    """A text's words, each meant to follow one blank; further blanks lead the word."""
    text = text.replace("▁", " ")
    if "  " in text or text[0] == " ":
        return [word[1:] for word in WORDS.findall(" " + text)]
    return text.split(" ")


@lru_cache(maxsize=1)
def token_counter(model: bytes) -> PieceTable:
    """Counts per distinct word, which a Python worker keeps from task to task."""
    ranks = PairRanks(model)

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return ranks.count(["▁" + w.replace(" ", "▁") for w in words]), np.ones(len(words), np.int64)

    return PieceTable(blank_led_words, encode)


def count_tokens(docs: DataFrame, model_file: str, text: str = "text", limit: int = 4096) -> DataFrame:
    """Replace the text by n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens).

    Null and empty texts have no tokens.  Rows are kept as they are, repeats included.
    """
    with open(model_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def work(texts: pa.Array) -> list:
        table = token_counter(model.value)
        rows, bounds = table.look_up(texts.to_pylist())
        sums = np.concatenate([[0], np.cumsum(table.values[rows], dtype=np.int64)])
        return [np.diff(sums[bounds])]

    sized = docs.withColumn("n_bytes", F.coalesce(F.octet_length(text), F.lit(0)).cast("long"))
    return with_text_results(sized, text, "n_tokens long", work).withColumn("over_limit", F.col("n_tokens") > limit)
