"""Phrases of two and three words that occur together more often than their parts suggest.

Words are numbered by falling frequency, so the pairs that fill most of a text lie in
few tiles of the table of all pairs.  A task counts a dense tile in an array with one
cell for each pair, and the pairs of all sparse tiles by sorting them.  Frequent pairs
are numbered by frequency in turn, and counted with the word after them in the same way.

Numbers are sent to all tasks, so only the ``RANKED`` most frequent words and pairs have
one.  Phrases with other frequent words are counted by their text, and other pairs by
the numbers of their words.  Which words and pairs are frequent at all, tasks read from
bit maps of fixed size; those may let through too much, but never too little.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import groupby, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellgraph.session import Workspace

# Upper case turned to lower case, tabs to spaces, and all that ends a piece to a byte that no text holds.
BREAK = b"\xff"
FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz " + 10 * BREAK)
RANKED = 1 << 19
# Words on each side of a tile, as a power of two.  A tile is dense if a sixteenth of its cells could be filled.
SIDE = 11
SLOTS = 67_108_859
# Bytes of text, distinct words and phrases that a task holds at a time, and rows that it sends at a time.
PART, DISTINCT, HELD, SENT = 2 << 20, 1 << 18, 1 << 20, 1 << 16


def _word_runs(batches: Iterator[pa.RecordBatch], overlap: int) -> Iterator[tuple[str, list[bytes]]]:
    """Words in their order with ``BREAK`` between pieces, for one language and a few MB at a time.

    The last ``overlap`` words of a run come again in the next one.
    """
    for batch in batches:
        texts = defaultdict(list)
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            texts[lang].append(text.as_buffer())
        for lang, own in texts.items():
            parts = np.cumsum([text.size for text in own]) // PART
            for _, some in groupby(zip(parts.tolist(), own), key=lambda text: text[0]):
                data = BREAK.join(text for _, text in some).translate(FOLD).replace(BREAK, b" " + BREAK + b" ")
                at, words = 0, []
                while at < len(data):
                    end = data.find(b" ", at + PART)
                    end = len(data) if end < 0 else end
                    words = words[max(0, len(words) - overlap) :] + data[at:end].split()
                    at = end
                    yield lang, words


def _texts(lang: str, found: Counter) -> list[pa.Array]:
    """Columns with the language, the text and the count of phrases."""
    return [pa.array([lang]).take(pa.array(np.zeros(len(found), np.int8))), pa.array(found, pa.binary()).cast(pa.string()), pa.array(found.values(), pa.int64())]


def _slices(columns: list[pa.Array], names: list[str]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that are small for the receiver."""
    whole = pa.record_batch(columns, names=names)
    yield from (whole.slice(at, SENT) for at in range(0, whole.num_rows, SENT))


def word_counts(docs: DataFrame) -> DataFrame:
    """``(lang, phrase, f)``: how often every word occurs in each language."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = defaultdict(Counter)
        for lang, words in _word_runs(batches, 0):
            found[lang].update(words)
            if sum(map(len, found.values())) > DISTINCT:
                yield from given(found)
        yield from given(found)

    def given(found: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        for lang, words in found.items():
            del words[BREAK]
            yield from _slices(_texts(lang, words), ["lang", "phrase", "f"])
        found.clear()

    return docs.mapInArrow(rows, "lang string, phrase string, f long").groupBy("lang", "phrase").agg(F.sum("f").alias("f"))


def _most_frequent(counted: DataFrame, most: int) -> Column:
    """A condition that holds for up to ``most`` rows, all of them more frequent than the others."""
    size = F.floor(F.log2("f") * 64)
    rows, least = 0, 1 << 12
    for row in counted.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect():
        rows += row["count"]
        if rows > most:
            break
        least = row["size"]
    return size >= least


def _slots(numbers: Column) -> Column:
    return F.pmod(numbers, F.lit(SLOTS))


def _bit_map(slots: DataFrame) -> np.ndarray:
    """One bit for each number below ``SLOTS``, set for those in the column ``slot``."""
    found = slots.groupBy(F.shiftright("slot", 6).alias("at")).agg(F.expr("bit_or(shiftleft(1L, cast(slot % 64 as int)))").alias("bits")).toArrow()
    bits = np.zeros(SLOTS // 64 + 1, np.int64)
    bits[found.column("at").to_numpy()] = found.column("bits").to_numpy()
    return bits


def _marked(bits: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    slots = numbers % SLOTS
    return (bits[slots >> 6] >> (slots & 63)) & 1 == 1


def tally(left: np.ndarray, right: np.ndarray, ranked: int = RANKED) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of ranks below ``ranked``, and how often each occurs."""
    across = (ranked >> SIDE) + 1
    tile = (left >> SIDE) * across + (right >> SIDE)
    dense = np.flatnonzero(np.bincount(tile) >= 1 << (2 * SIDE - 4)) if len(tile) else []
    sparse, found = np.ones(len(tile), bool), []
    for number in dense:
        inside = tile == number
        cells = np.bincount(((left[inside] & ((1 << SIDE) - 1)) << SIDE) | (right[inside] & ((1 << SIDE) - 1)))
        cell = np.flatnonzero(cells)
        row, column = divmod(int(number), across)
        found.append((((row << SIDE) + (cell >> SIDE)), ((column << SIDE) + (cell & ((1 << SIDE) - 1))), cells[cell]))
        sparse &= ~inside
    pairs, counts = np.unique(left[sparse].astype(np.int64) * ranked + right[sparse], return_counts=True)
    found.append((pairs // ranked, pairs % ranked, counts))
    return tuple(np.concatenate(parts) for parts in zip(*found))


class Known:
    """What tasks have to know of single words and of pairs to count longer phrases."""

    def __init__(self, words: DataFrame, ranked: int = RANKED):
        """``words`` are the frequent words, of which up to ``ranked`` get a rank."""
        self.ranked = ranked
        top, ranks = _most_frequent(words, ranked), defaultdict(dict)
        self.words = words.where(top).orderBy(F.desc("f"), "lang", "phrase").select("lang", "phrase").toArrow()
        for rank, (lang, word) in enumerate(zip(self.words.column("lang").to_pylist(), self.words.column("phrase").cast(pa.binary()).to_pylist())):
            ranks[lang][word] = rank
        self.ranks = dict(ranks)
        number = F.shiftrightunsigned(F.xxhash64(F.concat("lang", F.lit("\n"), "phrase")), 1)
        self.other_words = _bit_map(words.where(~top).select(_slots(number).alias("slot")))
        self.any_other = bool(self.other_words.any())
        self.pairs = self.top_pairs = None

    def __getstate__(self) -> dict:
        # Tasks that count have no use for the words in their order.
        return self.__dict__ | {"words": None}

    def add_pairs(self, pairs: DataFrame) -> None:
        """``pairs`` are the frequent pairs of ranked words, by their number ``pair``."""
        self.pairs = _bit_map(pairs.select(_slots(F.col("pair")).alias("slot")))
        top = pairs.where(_most_frequent(pairs, self.ranked)).select("pair", "f").toArrow()
        by_count = np.argsort(-top.column("f").to_numpy(), kind="stable")
        self.top_pairs = top.column("pair").to_numpy()[by_count]
        self.sorted_pairs = np.argsort(self.top_pairs)

    def codes(self, lang: str, words: list[bytes]) -> np.ndarray:
        """The rank of every word, -1 for a rare word or a break, and -2 for one that may be frequent without a rank."""
        found = np.fromiter(map(self.ranks.get(lang, {}).get, words, repeat(-1)), np.int32, len(words))
        if self.any_other:
            start = lang.encode() + b"\n"
            unknown = [i for i in np.flatnonzero(found == -1) if words[i] != BREAK]
            numbers = np.array([xxhash.xxh64_intdigest(start + words[i], 42) >> 1 for i in unknown], np.int64)
            found[np.array(unknown, np.int64)[_marked(self.other_words, numbers)]] = -2
        return found

    def pair_ranks(self, pairs: np.ndarray) -> np.ndarray:
        """The rank of every pair, -1 for one without."""
        if not len(self.top_pairs):
            return np.full(len(pairs), -1)
        place = np.searchsorted(self.top_pairs, pairs, sorter=self.sorted_pairs)
        rank = self.sorted_pairs[np.minimum(place, len(self.top_pairs) - 1)]
        return np.where(self.top_pairs[rank] == pairs, rank, -1)


def _count_phrases(docs: DataFrame, known: Known, size: int) -> DataFrame:
    """``(number, lang, phrase, f)`` of phrases that can be frequent.

    Phrases of ranked words have a ``number``, made of the ranks; others have a ``lang`` and a text.
    """
    shared, ranked = docs.sparkSession.sparkContext.broadcast(known), known.ranked
    names = ["number", "lang", "phrase", "f"]

    def numbers(found: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        return _slices([pa.array(found), pa.nulls(len(found), pa.string()), pa.nulls(len(found), pa.string()), pa.array(counts)], names)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        left, right, single, spelled, held = [], [], [], defaultdict(Counter), 0
        for lang, words in _word_runs(batches, size - 1):
            codes = known.codes(lang, words)
            parts = np.stack([codes[i : len(codes) - size + 1 + i] for i in range(size)]) if len(codes) >= size else np.empty((size, 0), np.int32)
            for at in np.flatnonzero((parts != -1).all(axis=0) & (parts == -2).any(axis=0)):
                spelled[lang][b" ".join(words[at : at + size])] += 1
            parts = parts[:, (parts >= 0).all(axis=0)]
            if size == 3:
                first, second = (parts[i].astype(np.int64) * ranked + parts[i + 1] for i in range(2))
                frequent = _marked(known.pairs, first) & _marked(known.pairs, second)
                first, last = first[frequent], parts[2][frequent]
                rank = known.pair_ranks(first)
                single.append((first * ranked + last)[rank < 0])
                parts = np.stack((rank.astype(np.int32), last))[:, rank >= 0]
            left.append(parts[0])
            right.append(parts[1])
            held += parts.shape[1] + (len(single[-1]) if single else 0)
            if held > HELD or sum(map(len, spelled.values())) > DISTINCT:
                yield from given(left, right, single, spelled, known)
                left, right, single, spelled, held = [], [], [], defaultdict(Counter), 0
        if left:
            yield from given(left, right, single, spelled, known)

    def given(left, right, single, spelled, known) -> Iterator[pa.RecordBatch]:
        first, last, counts = tally(np.concatenate(left), np.concatenate(right), ranked)
        yield from numbers((known.top_pairs[first] if size == 3 else first) * ranked + last, counts)
        if single:
            yield from numbers(*np.unique(np.concatenate(single), return_counts=True))
        for lang, found in spelled.items():
            yield from _slices([pa.nulls(len(found), pa.int64()), *_texts(lang, found)], names)

    found = docs.mapInArrow(rows, "number long, lang string, phrase string, f long")
    return found.groupBy("number", "lang", "phrase").agg(F.sum("f").alias("f"))


def _spelled(found: DataFrame, known: Known, size: int) -> DataFrame:
    """``(lang, phrase, f)`` of counted phrases, with numbers turned back into text."""
    shared, ranked = found.sparkSession.sparkContext.broadcast(known.words), known.ranked

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs, words = shared.value.column("lang").combine_chunks(), shared.value.column("phrase").combine_chunks()
        for batch in batches:
            numbers = batch.column("number").to_numpy()
            ranks = [pa.array(numbers // ranked**i % ranked) for i in range(size - 1, -1, -1)]
            phrase = pc.binary_join_element_wise(*(words.take(r) for r in ranks), " ")
            yield pa.record_batch([langs.take(ranks[0]), phrase, batch.column("f")], names=["lang", "phrase", "f"])

    numbered = found.where("number is not null").select("number", "f").mapInArrow(rows, "lang string, phrase string, f long")
    return numbered.unionByName(found.where("number is null").drop("number"))


def association(a: Column, left: Column, right: Column) -> Column:
    """floor(1000000 * a * a / (left * right)), exact for counts up to 10^15."""
    a, left, right = (c.cast("decimal(19,0)") for c in (a, left, right))
    return F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), left * right)


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = 10, covered: int = 50, ranked: int = RANKED) -> DataFrame:
    """``(lang, phrase, a, l, r, n, score)`` of the phrases of two and three words, each language on its own.

    ``a`` is how often a phrase occurs, at least ``least`` times, ``n`` the number of words
    of the language.  A phrase is scored by its weakest cut into a left and a right
    part that occur ``l`` and ``r`` times: ``association``.  A phrase is left out if a longer one
    holds it and occurs at least ``covered`` percent as often.

    Words are lower-cased for A to Z and end at spaces and tabs; phrases don't pass
    ``.,;:!?`` or a line end.  Null texts are empty, a null language is ``und``, repeated
    rows count as often as they occur, and very long texts are read in parts.  Other
    columns are ignored.  An empty table gives an empty result.  ``ranked`` changes the
    work, not the result.
    """
    work = Workspace(docs.sparkSession, "phrases")
    texts = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.coalesce(text_col, F.lit("")).alias("text"))
    words = work.keep(word_counts(texts), "words")
    frequent = work.keep(words.where(F.col("f") >= least), "frequent-words")
    known = Known(frequent, ranked)
    found = work.keep(_count_phrases(texts, known, 2).where(F.col("f") >= least), "numbered-pairs")
    known.add_pairs(found.where("number is not null").select(F.col("number").alias("pair"), "f"))
    pairs = work.keep(_spelled(found, known, 2), "pairs")
    triples = work.keep(_spelled(_count_phrases(texts, known, 3).where(F.col("f") >= least), known, 3), "triples")

    inner = F.array(F.substring_index("phrase", " ", 2), F.substring_index("phrase", " ", -2))
    within = triples.select("lang", F.explode(inner).alias("phrase"), "f").groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    alone = pairs.join(within, ["lang", "phrase"], "left").where(F.coalesce(F.col("longer") * 100 < F.col("f") * covered, F.lit(True))).drop("longer")
    parts = F.split("phrase", " ")
    cuts = alone.unionByName(triples).withColumnRenamed("f", "a").withColumn("cut", F.explode(F.sequence(F.lit(1), F.size(parts) - 1)))
    cuts = cuts.withColumns({"left": F.array_join(F.slice(parts, 1, F.col("cut")), " "), "right": F.array_join(F.slice(parts, F.col("cut") + 1, F.size(parts)), " ")})
    single = frequent.unionByName(pairs)
    scored = (
        cuts.join(single.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l")), ["lang", "left"])
        .join(single.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r")), ["lang", "right"])
        .withColumn("score", association(F.col("a"), F.col("l"), F.col("r")))
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest"))
    )
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    return work.keep(scored.join(totals, "lang").select("lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score"), "scored")


def best_phrases(found: DataFrame, most: int) -> DataFrame:
    """The ``most`` phrases of each language with the highest scores, with their ``rank`` from 1.

    Equal scores are ordered by falling ``a``, then by phrase.  Phrases are first counted by
    ranges of scores, so that only those near the top are sorted.
    """
    found = found.withColumn("range", F.floor(F.log2(F.col("score") + 1) * 64))
    higher = Window.partitionBy("lang").orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    ranges = found.groupBy("lang", "range").count().withColumn("higher", F.coalesce(F.sum("count").over(higher), F.lit(0)))
    near = found.join(ranges.where(F.col("higher") < most).select("lang", "range"), ["lang", "range"])
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return near.drop("range").withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= most)
