"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has 64 bits: each is the majority vote of that bit
over the hashes of the document's word shingles, so small edits flip few bits.
Documents whose fingerprints differ in at most ``max_bits`` bits are linked,
and linked documents form a group.

Finding the links needs no comparison of all pairs.  The fingerprint is split
into ``max_bits + 2`` blocks; by the pigeonhole principle two fingerprints
within the distance agree on at least two whole blocks, so they meet in a join
on one of the block pairs, where the exact distance is verified.  Equal
fingerprints are collapsed first.  Some block pairs are shared by very many
fingerprints, such as those of thousands of edited copies of one page.  There
the join would compare all pairs, so members of crowded blocks are linked
through fingerprints halfway between them instead: two fingerprints lie within
``max_bits`` exactly if some value lies within half of it from both.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellgraph.operators.components import component_labels
from cellgraph.session import Workspace

BITS = 64
SEED = 42
VOTE_ROWS = 1 << 16
# Blocks shared by more fingerprints than this are linked through halfway values.
CROWDED = 64


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of a text as an unsigned 64-bit number; 0 when it has no word.

    ASCII letters are lower-cased and words are split at ASCII white space.  A
    text with fewer words than a shingle counts as one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = max(1, len(words) - shingle_words + 1)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[:shingles]
    joined = b" ".join(words)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[s:e], SEED) for s, e in zip(starts.tolist(), ends[-shingles:].tolist())), np.uint64, shingles
    )
    votes = np.zeros(BITS, np.int64)
    for at in range(0, shingles, VOTE_ROWS):
        part = hashes[at : at + VOTE_ROWS].astype(">u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > shingles).tobytes(), "big")


def fingerprints(text: Column, shingle_words: int = 3) -> Column:
    """The fingerprint of a text column as a signed ``bigint`` with the same 64 bits."""

    @F.pandas_udf("bigint")
    def simhash(texts: pd.Series) -> pd.Series:
        values = np.fromiter((fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(values.view(np.int64))

    return simhash(text)


def fingerprint_hex(value: Column) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _block_masks(max_bits: int) -> list[int]:
    """One mask for each pair of the ``max_bits + 2`` blocks."""
    edges = np.linspace(0, BITS, max_bits + 3).astype(int).tolist()
    blocks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [_signed(a | b) for a, b in combinations(blocks, 2)]


def _nearby(radius: int) -> list[tuple[int, int]]:
    """``(bits to flip, how many)`` for every value within ``radius``."""
    return [
        (_signed(sum(1 << b for b in bits)), n) for n in range(radius + 1) for bits in combinations(range(BITS), n)
    ]


def _halfway_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links that connect the same fingerprints as all links within ``max_bits`` do.

    Every value is reached by a bounded number of fingerprints, whatever the
    size of the table.  All that reach it lie within ``max_bits`` of the anchor,
    which is at most half that distance (rounded down) away from it.
    """
    low, high = max_bits // 2, -(-max_bits // 2)
    flips = F.array(*(F.struct(F.lit(m).cast("bigint").alias("flip"), F.lit(n).alias("away")) for m, n in _nearby(high)))
    reached = prints.select("fp", F.explode(flips).alias("to")).select(
        F.col("fp").bitwiseXOR(F.col("to.flip")).alias("value"), "fp", F.col("to.away").alias("away")
    )
    return (
        reached.groupBy("value")
        .agg(F.min(F.when(F.col("away") <= low, F.col("fp"))).alias("src"), F.collect_set("fp").alias("fps"))
        .where(F.col("src").isNotNull() & (F.size("fps") > 1))
        .select("src", F.explode("fps").alias("dst"))
        .where("src <> dst")
        .distinct()
    )


def fingerprint_links(prints: DataFrame, work: Workspace, max_bits: int = 2, crowded: int = CROWDED) -> DataFrame:
    """``(src, dst)`` links that join the fingerprints ``fp`` within ``max_bits`` of each other.

    ``prints`` holds distinct fingerprints.  Outside crowded blocks every close
    pair is returned; within them, enough links to connect the same groups.
    """
    blocks = F.array(
        *(
            F.struct(F.lit(i).alias("pair"), F.col("fp").bitwiseAND(F.lit(m).cast("bigint")).alias("bits"))
            for i, m in enumerate(_block_masks(max_bits))
        )
    )
    keyed = prints.select("fp", F.explode(blocks).alias("block")).select("fp", "block.pair", "block.bits")
    shared = work.keep(keyed.groupBy("pair", "bits").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "blocks")
    # Written out, so that a crowded block is split over tasks and nothing later meets in it.
    members = work.keep(keyed.join(shared, ["pair", "bits"]), "members")
    few = members.where(F.col("n") <= crowded)
    pairs = (
        few.select("pair", "bits", F.col("fp").alias("src"))
        .join(few.select("pair", "bits", F.col("fp").alias("dst")), ["pair", "bits"])
        .where((F.col("src") < F.col("dst")) & (F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= max_bits))
        .select("src", "dst")
        .distinct()
    )
    return pairs.unionByName(_halfway_links(members.where(F.col("n") > crowded).select("fp").distinct(), max_bits))


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, max_bits: int, work: Workspace) -> tuple[DataFrame, DataFrame]:
    """``(id, fp)`` of every row, and ``(fp, first)`` with the first row of the fingerprint's group.

    ``first`` holds ``unnamed, id, text_hash``: rows with an id come before
    others, then the smallest id, then the smallest hash of the text.
    """
    text = F.col(text_col)
    marked = work.keep(
        docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"), fingerprints(text, shingle_words).alias("fp")), "marked"
    )
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_hash"))
    prints = work.keep(marked.groupBy("fp").agg(first.alias("first")), "prints")
    labels = component_labels(fingerprint_links(prints.select("fp"), work, max_bits), work)
    named = prints.join(labels, prints["fp"] == labels["vertex"], "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("component")
    )
    named = work.keep(named, "named")
    smallest = work.keep(named.groupBy("component").agg(F.min("first").alias("first")), "smallest")
    return marked.select("id", "fp"), work.keep(named.select("fp", "component").join(smallest, "component").select("fp", "first"), "groups")


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_bits: int = 2,
) -> DataFrame:
    """``(id, fingerprint, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest id in the document's group, its own if the
    group has no other.  Other columns of ``docs`` are ignored, so their names
    cannot clash.  Null and wordless texts have fingerprint 0 and group
    together; repeated rows come back as often as they went in; rows without an
    id join groups but never name them, so a group of such rows alone has a null
    ``component_id``.  An empty table gives an empty result.
    """
    marked, groups = _grouped(docs, id_col, text_col, shingle_words, max_bits, Workspace(docs.sparkSession, "simhash"))
    return marked.join(groups, "fp").select(F.col("id").alias(id_col), F.col("fp").alias("fingerprint"), F.col("first.id").alias("component_id"))


def first_of_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """One row of each group of near-duplicates in ``docs``, that with the smallest id, columns unchanged.

    Rows without an id are kept only if no row of their group has one.  Rows that
    share an id but not a group are documents of their own.
    """
    _, groups = _grouped(docs, id_col, text_col, shingle_words, max_bits, Workspace(docs.sparkSession, "first"))

    def keys(row_id: Column, text_hash: Column) -> dict[str, Column]:
        return {"unnamed": row_id.isNull(), "id": F.coalesce(row_id.cast("string"), F.lit("")), "text_hash": text_hash}

    # Only ids and hashes are joined to the texts, so whole groups never meet in one task.
    first = groups.select(*(c.alias(k) for k, c in keys(F.col("first.id"), F.col("first.text_hash")).items())).distinct()
    rows = docs.select(F.struct(*docs.columns).alias("doc"), *(c.alias(k) for k, c in keys(F.col(id_col), F.xxhash64(text_col)).items()))
    return rows.join(first, [*first.columns], "left_semi").dropDuplicates(first.columns).select("doc.*")
