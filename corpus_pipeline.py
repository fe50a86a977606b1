"""Turns raw documents into token ids for training, in stages that each write a table.

Toxic documents, documents of low quality, near-duplicates and documents that
contain benchmark items are taken out; the rest is tokenized.  Every stage but
the last returns rows of ``documents`` with their columns unchanged, and reads
only what the stage before it has kept.  Each stage accepts empty tables, null
and empty texts, repeated rows and extra columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgraph.llm import bpe, decontaminate, quality, simhash, toxicity
from cellgraph.session import Workspace
from cellgraph.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity stays below the threshold of their language."""
    model = toxicity.fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    score = toxicity.toxicity_score(F.col("text"), spark.sparkContext.broadcast(model))
    scored = docs.select(F.struct(*docs.columns).alias("doc"), score.alias("score"))
    return scored.where(~toxicity.is_toxic(F.col("score"), F.col("doc.lang"), model)).select("doc.*")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules and come from a source that does."""
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near-duplicates, that with the smallest id.

    Repeated rows of it count once.  Rows without an id can't be named, so they
    are kept unless their group has a row with one.
    """
    return simhash.first_of_groups(docs, shingle_words=3, max_bits=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item, nor one with a few characters changed."""
    return decontaminate.without_benchmark(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id, lang, source, token_ids, decoded`` of every document.

    ``decoded`` joins the vocabulary's strings for the ids, with its marks at the ends of words.
    """
    vocabulary = bpe.load_vocabulary(spark)
    encoded = docs.select("doc_id", "lang", "source", bpe.encode(F.col("text"), vocabulary).alias("token_ids"))
    return encoded.withColumn("decoded", bpe.decode(F.col("token_ids"), vocabulary))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table of a folder; every stage's result is written before the next begins."""
    docs, work = read_table(spark, sf_dir, "documents"), Workspace(spark, "corpus")
    for name, stage in STAGES:
        docs = work.keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
