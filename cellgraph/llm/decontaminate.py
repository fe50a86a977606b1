"""Documents that contain items of a benchmark, found by approximate string matching.

An item may occur in a document with a few characters changed.  If it has at
most ``k`` errors and is cut into ``k + 1`` pieces, at least one piece is
untouched, so all pieces are searched at once for exact hits, and only the
stretch of text around a hit is compared with the whole item, by Myers'
bit-parallel edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HITS = "array<struct<item_id: bigint, distance: int>>"
# Characters of items searched in one pass over the documents.
BLOCK_CHARS = 4_000_000


def normalized(text: str | None) -> str:
    """Lower case, with every run of white space as one space."""
    return " ".join((text or "").lower().split())


@dataclass
class Item:
    item_id: int
    text: str
    errors: int


class Matcher:
    """Searches texts for a block of items."""

    def __init__(self, items: list[Item]):
        self.items = items
        self.masks: dict[int, dict[str, int]] = {}
        pieces: dict[str, list[tuple[int, int]]] = {}
        for number, item in enumerate(items):
            n = item.errors + 1
            edges = [len(item.text) * i // n for i in range(n + 1)]
            for start, end in zip(edges, edges[1:]):
                pieces.setdefault(item.text[start:end], []).append((number, end))
        self.pieces = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.pieces.add_word(piece, places)
        self.pieces.make_automaton()

    def _distance(self, number: int, text: str) -> int:
        """The fewest errors with which the item occurs anywhere in ``text``."""
        item = self.items[number]
        if item.text in text:
            return 0
        if number not in self.masks:
            masks: dict[str, int] = {}
            for i, c in enumerate(item.text):
                masks[c] = masks.get(c, 0) | 1 << i
            self.masks[number] = masks
        masks, full, last = self.masks[number], (1 << len(item.text)) - 1, 1 << (len(item.text) - 1)
        up, down, score = full, 0, len(item.text)
        best = score
        for c in text:
            same = masks.get(c, 0)
            level = (((same & up) + up) ^ up) | same
            rise, fall = down | (full & ~(level | up)), up & level
            score += bool(rise & last) - bool(fall & last)
            best = min(best, score)
            rise, fall = rise << 1 & full, fall << 1 & full
            kept = same | down
            up, down = fall | (full & ~(kept | rise)), rise & kept
        return best

    def search(self, text: str | None) -> list[tuple[int, int]]:
        """``(item_id, distance)`` of every item that the text contains within its error budget."""
        text = normalized(text)
        if not self.items or not text:
            return []
        spans: dict[int, list[list[int]]] = {}
        for at, places in self.pieces.iter(text):
            for number, end in places:
                item = self.items[number]
                start = at + 1 - end - item.errors
                stop = start + len(item.text) + 2 * item.errors
                own = spans.setdefault(number, [])
                if own and start <= own[-1][1]:
                    own[-1] = [min(start, own[-1][0]), max(stop, own[-1][1])]
                else:
                    own.append([start, stop])
        found = []
        for number, own in sorted(spans.items()):
            best = min(self._distance(number, text[max(0, start) : stop]) for start, stop in own)
            if best <= self.items[number].errors:
                found.append((self.items[number].item_id, best))
        return found


def item_blocks(
    benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text", error_rate: float = 0.05, least_chars: int = 20
) -> list[Broadcast]:
    """The benchmark's items in blocks of bounded size, each to be searched in one pass.

    An item of ``n`` characters may have ``error_rate * n`` errors, rounded
    down.  Items of fewer than ``least_chars`` characters are left out, null and blank ones
    among them, as any text may contain them by chance.
    """
    spark = benchmark.sparkSession
    items = benchmark.select(F.col(id_col).cast("bigint").alias("item_id"), F.col(text_col).alias("text")).where(F.length("text") > 0)
    blocks = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS)
    out = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).distinct().collect()
        texts = sorted({(r.item_id if r.item_id is not None else -1, normalized(r.text)) for r in rows})
        out.append(spark.sparkContext.broadcast([Item(i, t, int(error_rate * len(t))) for i, t in texts if len(t) >= least_chars]))
    return out


def benchmark_hits(text: Column, items: Broadcast) -> Column:
    """The items of one block that a text contains, with their least edit distance; an empty array if none.

    Case and white space are ignored.  Null and empty texts contain nothing; an
    item listed twice is found twice only under different ids, and items
    without an id are reported as -1.
    """

    @F.pandas_udf(HITS)
    def hits(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matcher = Matcher(items.value)
        for texts in batches:
            yield pd.Series([[{"item_id": i, "distance": d} for i, d in matcher.search(t)] for t in texts], dtype=object)

    return hits(text)


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, item_id, distance)`` for every benchmark item found in every row of ``docs``."""
    found = docs.select(F.col(id_col).alias("id")).limit(0).selectExpr(f"id AS `{id_col}`", "0L AS item_id", "0 AS distance")
    for items in item_blocks(benchmark):
        hits = docs.select(F.col(id_col).alias("id"), F.explode(benchmark_hits(F.col(text_col), items)).alias("hit"))
        found = found.unionByName(hits.select(F.col("id").alias(id_col), "hit.item_id", "hit.distance"))
    return found


def without_benchmark(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that contain no item of the benchmark, with the same columns."""
    for items in item_blocks(benchmark):
        docs = docs.where(F.size(benchmark_hits(F.col(text_col), items)) == 0)
    return docs
