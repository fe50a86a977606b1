"""Language identification with hyperdimensional profiles.

Every letter has a random vector of plus and minus ones.  Three letters in a row
are bound into one vector by shifting each letter's vector by its place and
multiplying; such products are nearly orthogonal to each other.  The sum over a
text is its profile, the sum over the texts of a language is the language's
prototype, and a text gets the language whose prototype has the highest cosine
with its profile.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
DIMENSIONS = 512
# Letters are numbered by their code point modulo this, after 0 for everything else.
LETTERS = 101
SYMBOLS = LETTERS + 1
SCALE = 1 << 20
CHARS_AT_ONCE = 1_000_000
NO_LETTER = re.compile(r"[\W\d_]")


@cache
def _symbols() -> np.ndarray:
    """The number of every code point: 0 if it is no letter, else that of its lower-case form."""
    return np.fromiter((1 + ord(c.lower()[0]) % LETTERS if (c := chr(i)).isalpha() else 0 for i in range(0x110000)), np.uint8, 0x110000)


@cache
def _letter_vectors() -> np.ndarray:
    return np.random.default_rng(11).choice(np.array([-1, 1], np.float32), (SYMBOLS, DIMENSIONS))


def _bound(codes: np.ndarray) -> np.ndarray:
    """The vectors of three-letter codes."""
    letters = _letter_vectors()
    first, rest = np.divmod(codes, SYMBOLS * SYMBOLS)
    second, third = np.divmod(rest, SYMBOLS)
    return np.roll(letters, 2, axis=1)[first] * np.roll(letters, 1, axis=1)[second] * letters[third]


def _pieces(text: str) -> Iterator[str]:
    """A text in bounded pieces, cut where no letter stands so that no three letters are lost."""
    at = 0
    while len(text) - at > CHARS_AT_ONCE:
        gap = NO_LETTER.search(text, at + CHARS_AT_ONCE)
        end = gap.start() if gap else len(text)
        yield text[at:end]
        at = end
    yield text[at:]


def _groups(texts: list[str | None]) -> Iterator[tuple[list[int], list[str]]]:
    """Pieces with the numbers of their texts, in groups of bounded size."""
    owners: list[int] = []
    pieces: list[str] = []
    size = 0
    for i, text in enumerate(texts):
        for piece in _pieces(text or ""):
            owners.append(i)
            pieces.append(piece)
            size += len(piece)
            if size > CHARS_AT_ONCE:
                yield owners, pieces
                owners, pieces, size = [], [], 0
    if pieces:
        yield owners, pieces


def profiles(texts: list[str | None]) -> np.ndarray:
    """One profile per text, of length 1, or all zero where a text has no letter."""
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    for owners, pieces in _groups(texts):
        symbols = _symbols()[np.frombuffer((" ".join(pieces) + " ").encode("utf-32-le", "surrogatepass"), np.uint32)]
        owner = np.repeat(np.arange(len(pieces)), [len(p) + 1 for p in pieces])
        middle = np.flatnonzero(symbols)
        if not len(middle):
            continue
        padded = np.concatenate([[0], symbols, [0]]).astype(np.int32)
        codes = (padded[middle] * SYMBOLS + padded[middle + 1]) * SYMBOLS + padded[middle + 2]
        found = np.flatnonzero(np.bincount(codes, minlength=SYMBOLS**3))
        column = np.zeros(SYMBOLS**3, np.int32)
        column[found] = np.arange(len(found))
        cells = owner[middle] * len(found) + column[codes]
        counts = np.bincount(cells, minlength=len(pieces) * len(found)).reshape(len(pieces), -1)
        np.add.at(out, owners, counts.astype(np.float32) @ _bound(found))
    lengths = np.linalg.norm(out, axis=1, keepdims=True)
    return np.divide(out, lengths, out=out, where=lengths > 0)


def language_prototypes(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, np.ndarray]:
    """The prototype of every language among ``docs``, learnt from all of their texts.

    Rows without a language are left out.  Each task sends one sum per language,
    in whole numbers, so the result does not depend on how rows are spread.
    """

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            vectors = np.rint(profiles(batch["text"].tolist()) * SCALE).astype(np.int64)
            for lang, rows in batch.groupby("lang").indices.items():
                total[lang] = total.get(lang, 0) + vectors[rows].sum(axis=0)
        for lang, vector in total.items():
            yield pd.DataFrame({"lang": lang, "place": np.arange(DIMENSIONS), "value": vector})

    parts = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("lang IS NOT NULL")
    found: dict[str, np.ndarray] = {}
    for row in parts.mapInPandas(sums, "lang string, place int, value long").groupBy("lang", "place").agg(F.sum("value").alias("value")).collect():
        found.setdefault(row.lang, np.zeros(DIMENSIONS, np.float32))[row.place] = row.value
    return {lang: v / max(np.linalg.norm(v), 1.0) for lang, v in sorted(found.items())}


def identify_language(text: Column, prototypes: Broadcast) -> Column:
    """``lang`` and ``score`` of a text column, as a struct.

    ``score`` is the cosine with the best prototype, at least 0.  Ties go to the
    language first in the alphabet.  Null texts, texts without a letter and all
    texts when no language was learnt give ``und`` with score 0.
    """

    @F.pandas_udf("lang string, score double")
    def identified(texts: pd.Series) -> pd.DataFrame:
        names = np.array([*prototypes.value, UNKNOWN], object)
        vectors = profiles(texts.tolist())
        known = np.array([*prototypes.value.values()], np.float32).reshape(-1, DIMENSIONS)
        cosines = np.column_stack([vectors @ known.T, np.full(len(vectors), -2.0)])
        best = np.where(vectors.any(axis=1), cosines.argmax(axis=1), len(names) - 1)
        scores = np.clip(np.take_along_axis(cosines, best[:, None], axis=1)[:, 0], 0, 1)
        return pd.DataFrame({"lang": names[best], "score": scores.astype("float64")})

    return identified(text)
