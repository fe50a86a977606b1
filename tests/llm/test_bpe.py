"""Token ids and decoded texts against the tokenizers library."""

from __future__ import annotations

import tokenizers
from odd_documents import ODD, documents
from pyspark.sql import functions as F

from cellgraph.llm import bpe

TEXTS = [
    "It's 2024 — she'll've PAID 1,234.50 €!",
    "<|startoftext|>a<|endoftext|> b <|endoftext",
    "ΟΔΟΣ ΣΑΣ ǅ İstanbul ſ K",
    "é ñ 가 \x1c\x1f \x85 \xa0  x",
    "aaaaaaaaaaaaaaaaaaaaaaaabbbbbbbbbbbb" * 40,
    "👩‍👩‍👧 ok\x00zero",
]


def test_ids_and_texts_equal_the_library(spark):
    library = tokenizers.Tokenizer.from_file(bpe.vocabulary_path())
    library.no_truncation()
    library.no_padding()
    docs = documents(spark, ODD + list(enumerate(TEXTS, 10)))
    vocabulary = bpe.load_vocabulary(spark)
    encoded = docs.select("text", bpe.encode(F.col("text"), vocabulary).alias("ids"))
    rows = encoded.withColumn("decoded", bpe.decode(F.col("ids"), vocabulary)).collect()
    assert len(rows) == len(ODD) + len(TEXTS)
    for row in rows:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.ids == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_empty_table(spark):
    docs = documents(spark, [])
    assert docs.select(bpe.encode(F.col("text"), bpe.load_vocabulary(spark))).collect() == []
