"""The whole corpus pipeline over a small folder of tables."""

from __future__ import annotations

import corpus_pipeline
from odd_documents import ODD, PROSE, documents

LEAK = "which of these rivers flows north through a desert before it meets the sea in a wide green delta"


def write(spark, folder: str, docs) -> None:
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, LEAK)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(4, 0)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_stages_take_out_what_they_should(spark, workdir):
    other = " ".join(reversed(PROSE.split()))
    write(spark, workdir, documents(spark, ODD + [(20, f"{other} {LEAK}"), (21, other), (22, other)]))
    assert [r.doc_id for r in corpus_pipeline.run(spark, workdir).orderBy("doc_id").collect()] == [4, 21]


def test_empty_tables(spark, workdir):
    write(spark, workdir, documents(spark, []))
    assert corpus_pipeline.run(spark, workdir).collect() == []
