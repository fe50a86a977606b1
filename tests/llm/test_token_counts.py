"""Token counts against plain greedy longest-match."""

from __future__ import annotations

import random

from odd_documents import ODD, documents
from pyspark.sql import functions as F

from cellgraph.llm import token_counts


def plain_count(word: str, pieces: set[str]) -> int:
    count = at = 0
    while at < len(word):
        length = next((n for n in range(len(word) - at, 0, -1) if word[at : at + n] in pieces), 0)
        count += 1 if length else len(word[at].encode())
        at += length or 1
    return count


def test_counts_equal_greedy_matching():
    random.seed(5)
    for _ in range(300):
        pieces = {"".join(random.choices("▁abc", k=random.randint(1, 5))) for _ in range(random.randint(1, 12))}
        counter = token_counts.PieceCounter(pieces)
        for _ in range(20):
            word = "".join(random.choices("abcé", k=random.randint(1, 14)))
            assert counter[word] == plain_count("▁" + word, pieces), (pieces, word)


def test_odd_rows(spark):
    pieces = token_counts.load_pieces(spark)
    rows = documents(spark, ODD).select("text", token_counts.count_tokens(F.col("text"), pieces).alias("n")).collect()
    known = set(pieces.value)
    assert [r.n for r in rows] == [sum(plain_count("▁" + w, known) for w in (r.text or "").split()) for r in rows]
