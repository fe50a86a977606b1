"""Byte-pair encoding of texts, and decoding of token ids.

Reads the JSON vocabulary of a word-level BPE tokenizer: texts are normalised
and lower-cased, split into words, and the last symbol of a word carries an
end-of-word mark.  A word's symbols form a doubly linked list; a priority queue
holds the merge rank of every neighbouring pair, and entries whose pair has gone
by the time they come up are skipped.  Tasks remember words they have encoded.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

VOCABULARY = "word_bpe_49k.json"
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
ID_BITS = 24
# These split a text for Python, but are no white space to the tokenizer.
SEPARATORS = regex.compile(r"[\x1c-\x1f]")
# Encoded words a task keeps, as written and without case and punctuation, and the longest word kept.
KNOWN_WORDS = 150_000
KNOWN_LENGTH = 64


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself where it is visible, else one from U+0100 on."""
    visible = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = iter(range(256, 512))
    return [chr(b if b in visible else next(others)) for b in range(256)]


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one named by ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


class Remembered(dict):
    """The results of a function of words.

    When there are too many, those not asked for since the last time are
    forgotten, so common words stay.
    """

    def __init__(self, function: Callable[[str], bytes]):
        super().__init__()
        self.function = function
        self.older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        found = self.older.get(word)
        if found is None:
            found = self.function(word)
        if len(word) <= KNOWN_LENGTH:
            if len(self) >= KNOWN_WORDS:
                self.older = dict(self)
                self.clear()
            self[word] = found
        return found


class BytePairs:
    """Encodes texts.  Token ids are kept as the bytes of 32-bit integers."""

    def __init__(self, file: str):
        rules = json.loads(file)
        model, added = rules["model"], rules["added_tokens"]
        ids = model["vocab"]
        end = model["end_of_word_suffix"]
        self.first = [ids[c] for c in byte_symbols()]
        self.last = [ids[c + end] for c in byte_symbols()]
        # A pair of ids is one number, and its rank gives the merged id.
        self.ranks = {ids[a] << ID_BITS | ids[b]: rank for rank, (a, b) in enumerate(model["merges"])}
        self.merged = [ids[a + b] for a, b in model["merges"]]
        self.special = {t["content"]: t["id"] for t in added}
        self.special_text = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.symbols = {**ids, **self.special}
        self.words = Remembered(self._word)
        self.stretches = Remembered(self._stretch)

    def _word(self, word: str) -> bytes:
        return array("i", self._merge(word.encode())).tobytes()

    def _stretch(self, stretch: str) -> bytes:
        """Encodes text without white space.  Capital sigma becomes the same letter wherever it stands."""
        plain = unicodedata.normalize("NFC", stretch).replace("Σ", "σ").lower()
        return b"".join(map(self.words.__getitem__, [plain] if plain.isalpha() else WORDS.findall(plain)))

    def _merge(self, word: bytes) -> list[int]:
        symbols = [self.first[b] for b in word]
        symbols[-1] = self.last[word[-1]]
        n, ranks = len(symbols), self.ranks
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        # An entry is a rank and a place as one number, so the leftmost pair of the lowest rank comes first.
        queue = []
        for at in range(n - 1):
            rank = ranks.get(symbols[at] << ID_BITS | symbols[at + 1])
            if rank is not None:
                queue.append(rank * n + at)
        heapify(queue)
        while queue:
            rank, at = divmod(heappop(queue), n)
            other = after[at]
            if other == n or symbols[at] < 0 or ranks.get(symbols[at] << ID_BITS | symbols[other]) != rank:
                continue
            symbols[at] = merged = self.merged[rank]
            symbols[other] = -1
            after[at] = right = after[other]
            left = before[at]
            if right < n:
                before[right] = at
                rank = ranks.get(merged << ID_BITS | symbols[right])
                if rank is not None:
                    heappush(queue, rank * n + at)
            if left >= 0:
                rank = ranks.get(symbols[left] << ID_BITS | merged)
                if rank is not None:
                    heappush(queue, rank * n + left)
        return [s for s in symbols if s >= 0]

    def encode(self, text: str | None) -> bytes:
        """The token ids of a whole text; names of special tokens in it become those tokens."""
        out = []
        for part in self.special_text.split(text or ""):
            if part in self.special:
                out.append(array("i", [self.special[part]]).tobytes())
            elif SEPARATORS.search(part):
                out.append(self._stretch(part))
            else:
                out.extend(map(self.stretches.__getitem__, part.split()))
        return b"".join(out)


def load_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The vocabulary file's content for ``encode`` and ``decode``; its size does not depend on the data."""
    with open(path or vocabulary_path(), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encode(text: Column, vocabulary: Broadcast) -> Column:
    """Token ids of a text column as ``array<int>``; null and blank texts give an empty array."""

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pairs = BytePairs(vocabulary.value)
        for texts in batches:
            found = [pairs.encode(text.as_py()) for text in texts]
            ends = np.cumsum([0, *map(len, found)]) // 4
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))

    return ids(text)


def decode(ids: Column, vocabulary: Broadcast) -> Column:
    """The vocabulary strings of a column of token ids, joined by single spaces; null gives an empty text."""

    @F.arrow_udf("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        symbols = BytePairs(vocabulary.value).symbols
        strings = [""] * (max(symbols.values()) + 1)
        for symbol, number in symbols.items():
            strings[number] = symbol
        table = pa.array(strings)
        for tokens in batches:
            tokens = pc.fill_null(tokens, pa.scalar([], tokens.type)) if tokens.null_count else tokens
            ends = tokens.offsets.to_numpy() - tokens.offsets[0].as_py()
            yield pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), table.take(tokens.flatten())), " ")

    return texts(ids)
