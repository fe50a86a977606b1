"""Token counts of texts under greedy longest-match word pieces.

A word is cut from the left into the longest pieces that the vocabulary holds.
Doing this naively reads letters again and again when a long piece almost fits.
Here the vocabulary is a trie in which every node has a failure link: the node to
go on from once the pieces that are certain by then have been taken off.  Their
number is stored with the link, so one pass over the letters gives the count and
no piece is ever built.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

VOCABULARY = "piece_bpe_32k.model"
WORD_START = "▁"
KNOWN_WORDS = 500_000
KNOWN_LENGTH = 64


class PieceCounter(dict):
    """Counts pieces; as a dictionary, it maps words to their number of pieces.

    A character that no piece starts with counts as one token per UTF-8 byte.
    """

    def __init__(self, pieces: Iterable[str]):
        super().__init__()
        known = {p for p in pieces if p}
        self.next: list[dict[str, int]] = [{}]
        taken = [0]
        for piece in sorted(known | {c for p in known for c in p}):
            node = 0
            for c in piece:
                if c not in self.next[node]:
                    self.next[node][c] = len(self.next)
                    self.next.append({})
                    taken.append(0)
                node = self.next[node][c]
            taken[node] = 1 if piece in known else len(piece.encode())
        self.link, self.popped = [0] * len(self.next), [0] * len(self.next)
        queue = deque([(0, c, child) for c, child in self.next[0].items()])
        while queue:
            parent, c, node = queue.popleft()
            if taken[node]:
                self.popped[node] = taken[node]
            else:
                at, count = self.link[parent], self.popped[parent]
                while c not in self.next[at]:
                    at, count = self.link[at], count + self.popped[at]
                self.link[node], self.popped[node] = self.next[at][c], count
            queue.extend((node, c, child) for c, child in self.next[node].items())

    def count_word(self, word: str) -> int:
        at = count = 0
        step, link, popped = self.next, self.link, self.popped
        for c in word:
            while c not in step[at] and at:
                count += popped[at]
                at = link[at]
            if c in step[at]:
                at = step[at][c]
            else:
                count += len(c.encode())
        while at:
            count += popped[at]
            at = link[at]
        return count

    def __missing__(self, word: str) -> int:
        count = self.count_word(WORD_START + word)
        if len(word) <= KNOWN_LENGTH:
            if len(self) >= KNOWN_WORDS:
                self.clear()
            self[word] = count
        return count

    def count(self, text: str | None) -> int:
        """Tokens of a whole text, whose words are split at white space and start with a mark."""
        return sum(map(self.__getitem__, (text or "").split()))


def load_pieces(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The pieces of a sentence-piece model file, by default that in ``TOKENIZER_DIR``."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    usable = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return spark.sparkContext.broadcast([model.id_to_piece(i) for i in usable])


def count_tokens(text: Column, pieces: Broadcast) -> Column:
    """The number of tokens of a text column; 0 for null and blank texts."""

    @F.pandas_udf("bigint")
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = PieceCounter(pieces.value)
        for texts in batches:
            yield pd.Series([counter.count(t) for t in texts], dtype="int64")

    return counts(text)
