"""Small tables with awkward rows, shared by the tests of the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id long, text string, lang string, source string, fp long, component string, id string, row string"
PROSE = "the quick brown fox jumps over the lazy dog while nine old sailors count the waves of a calm grey sea and sing until dawn breaks"


def documents(spark: SparkSession, texts: list[tuple[int | None, str | None]], lang: str | None = "en", source: str | None = "a") -> DataFrame:
    """Rows of documents, with columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, lang, source, 1, "x", "y", "z") for i, t in texts], DOCUMENTS)


# Null and empty texts, a null id, a repeated row, an id with two texts and a long text.
ODD = [(1, None), (2, ""), (3, " \n\t "), (None, PROSE), (4, PROSE), (4, PROSE), (5, "é ß Σ 漢字 ​ 😀"), (5, "other"), (6, (PROSE + " ") * 3000)]
