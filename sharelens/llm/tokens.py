"""Token ids of whole texts, encoded once per distinct piece of text.

Most of a corpus is words that recur.  The tokenizers handled here never let a
token cross certain blanks, so a text is cut at those, each distinct piece is
encoded by the tokenizer once, and a text's ids are gathered from the pieces'.
Any other tokenizer gets whole texts.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import lru_cache, partial
from itertools import chain

import numpy as np

# The separators 1C to 1F are blanks to Python's \s but not to the tokenizers.
BLANK, OTHER = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
BLANK_RUNS = re.compile(f"{BLANK}+(?={BLANK}{OTHER})|{BLANK}?{OTHER}+|{BLANK}+")
# Texts without these may be cut before each blank, comma and full stop.
TANGLED = re.compile(r"\s\s|\0|\W[,.]|_")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def pieces_without_blanks(text: str) -> list[str]:
    """Pieces for tokenizers that drop white space and never read across it."""
    if not TANGLED.search(text):
        text = text.replace(",", " ,").replace(".", " .")
    return text.replace("\n", " ").replace("\t", " ").split(" ")


def pieces_with_leading_blank(text: str, special: re.Pattern) -> list[str]:
    """Pieces for byte-level tokenizers, which join a single blank to the word after it."""
    if TANGLED.search(text):
        return [piece for part in special.split(text) for piece in BLANK_RUNS.findall(part)]
    text = text.replace(",", "\0,").replace(".", "\0.")
    return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")


class _Numbers(dict):
    """Numbers pieces in order of appearance and remembers the new ones."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, piece):
        self.new.append(piece)
        number = self[piece] = len(self)
        return number


class PieceTable:
    """Values of distinct pieces, made in batches by ``encode`` and found again by number.

    ``encode`` takes new pieces and returns their values joined together and the
    count of values of each.  Beyond ``limit`` pieces the table starts afresh,
    so its memory is bounded.
    """

    def __init__(self, split: Callable[[str], list[str]], encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
                 limit: int = 1_000_000):
        self.split, self.encode, self.limit = split, encode, limit
        self._clear()

    def _clear(self) -> None:
        self.numbers = _Numbers()
        self.used = 0
        self.values = np.zeros(1 << 16, np.uint32)
        self.sizes = np.zeros(0, np.int64)
        self.begins = np.zeros(0, np.int64)

    def _learn(self) -> None:
        new, self.numbers.new = self.numbers.new, []
        values, sizes = self.encode(new)
        while self.used + len(values) > len(self.values):
            self.values = np.concatenate([self.values, np.zeros_like(self.values)])
        self.values[self.used:self.used + len(values)] = values
        self.begins = np.concatenate([self.begins, self.used + np.cumsum(sizes) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.used += len(values)

    def look_up(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of all texts' pieces, and the bounds of each text's."""
        if len(self.numbers) > self.limit:
            self._clear()
        found, counts = [], [0]
        for text in texts:
            pieces = self.split(text) if text else []
            found.extend(map(self.numbers.__getitem__, pieces))
            counts.append(len(pieces))
        if self.numbers.new:
            self._learn()
        return np.array(found, np.int64), np.cumsum(counts)

    def gather(self, texts: list[str | None], end: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Values of all texts joined together, each text followed by ``end`` if given, and their bounds."""
        rows, bounds = self.look_up(texts)
        sizes = self.sizes[rows]
        after = np.concatenate([[0], np.cumsum(sizes)])
        values = self.values[np.repeat(self.begins[rows] - after[:-1], sizes) + np.arange(after[-1])]
        bounds = after[bounds]
        if end is not None:
            values = np.insert(values, bounds[1:], end)
            bounds = bounds + np.arange(len(bounds))
        return values, bounds


@lru_cache(maxsize=2)
def text_encoder(definition: str) -> PieceTable:
    """Encoder for a tokenizer of the tokenizers library, given as its JSON text.

    A Python worker keeps it from task to task, with the pieces it has learnt.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)

    def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [x.ids for x in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter(chain.from_iterable(ids), np.uint32, int(sizes.sum())), sizes

    layout = json.loads(definition)
    before = layout.get("pre_tokenizer") or {}
    steps = before.get("pretokenizers", [before])
    plain = not any(x["lstrip"] or x["rstrip"] or x["single_word"] or re.search(r"\s", x["content"])
                    for x in layout["added_tokens"])
    pattern = (steps[0].get("pattern") or {}).get("Regex", "")
    if plain and steps[0].get("invert") and pattern.endswith(r"|[^\s\p{L}\p{N}]+") and " " not in pattern:
        return PieceTable(pieces_without_blanks, encode)
    if plain and not layout.get("normalizer") and steps[0].get("type") == "ByteLevel" and steps[0].get("use_regex") \
            and not steps[0].get("add_prefix_space"):
        special = re.compile("(" + "|".join(re.escape(x["content"]) for x in layout["added_tokens"]) + ")")
        return PieceTable(partial(pieces_with_leading_blank, special=special), encode)
    return PieceTable(lambda text: [text], encode, limit=1000)
