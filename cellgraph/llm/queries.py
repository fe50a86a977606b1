"""The operators applied to a folder of tables, one function per result.

The folder holds ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id,
toxic), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html),
``conversations`` (conv_id, turn, role, text) and ``embeddings`` (vec_id,
embedding), one Parquet table each.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgraph.llm import bpe, chat, clustering, decontaminate, language, phrases, quality, sharding, simhash, token_counts, toxicity, vector_search, warc
from cellgraph.sources.tables import read_table


def _fold(folds: int) -> Column:
    """A document's fold for held-out tests, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archives every page and reads all records back, with size and SHA-1 digest of each payload."""
    index = warc.write_archives(read_table(spark, root, "pages"))
    stored = F.col("payload").isNotNull()
    return warc.read_archives(index).select(
        F.col("record_id").alias("page_id"),
        F.when(stored, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("bigint").alias("payload_bytes"),
        F.when(stored, F.sha1("payload")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        "refers_to",
        "url",
    )


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Encodes every document and decodes it again, with digests of the ids and of the decoded text."""
    vocabulary = bpe.load_vocabulary(spark)
    encoded = read_table(spark, root, "documents").select("doc_id", bpe.encode(F.col("text"), vocabulary).alias("ids"))
    return encoded.select("doc_id", "ids", bpe.decode(F.col("ids"), vocabulary).alias("decoded")).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def formatted_conversations(spark: SparkSession, root: str) -> DataFrame:
    """Every turn with its repaired role and its part of the chat text."""
    return chat.format_conversations(read_table(spark, root, "conversations"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its fingerprint and the smallest id in its group of near-duplicates."""
    groups = simhash.near_duplicates(read_table(spark, root, "documents"), shingle_words=3, max_bits=2)
    return groups.withColumn("fingerprint", simhash.fingerprint_hex(F.col("fingerprint")))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity; a fifth of the ids never takes part in training."""
    docs, held_out = read_table(spark, root, "documents"), _fold(5) == 0
    model = toxicity.fit_toxicity(docs, read_table(spark, root, "labels").where(~held_out))
    score = toxicity.toxicity_score(F.col("text"), spark.sparkContext.broadcast(model))
    return docs.select("doc_id", held_out.alias("held_out"), score.alias("score"), "lang").select(
        "doc_id",
        "held_out",
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        toxicity.is_toxic(F.col("score"), F.col("lang"), model).alias("over_language_threshold"),
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's language; a quarter of the ids never takes part in training."""
    docs, held_out = read_table(spark, root, "documents"), _fold(4) == 2
    prototypes = spark.sparkContext.broadcast(language.language_prototypes(docs.where(~held_out)))
    found = docs.select("doc_id", held_out.alias("held_out"), language.identify_language(F.col("text"), prototypes).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found in a document, with the number of characters that differ."""
    return decontaminate.contaminated(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Every document's number of word-piece tokens."""
    pieces = token_counts.load_pieces(spark)
    return read_table(spark, root, "documents").select("doc_id", token_counts.count_tokens(F.col("text"), pieces).alias("n_tokens"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's measures, and whether it and its source pass the quality rules."""
    return quality.quality_verdicts(read_table(spark, root, "documents"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in one of 40 shards of nearly equal size in bytes."""
    docs = read_table(spark, root, "documents").select(
        "doc_id",
        "text",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("bigint").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
    )
    return sharding.shard_rows(docs, F.col("size"), shards=40).select(
        "row.doc_id",
        "row.size",
        "row.text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding's cluster out of 40, its squared distance to the centroid, and the sums of these distances."""
    members, centroids = clustering.cluster_vectors(read_table(spark, root, "embeddings"), clusters=40, rounds=5, width=64)
    sums = dict(members.groupBy("cluster").agg(F.sum("distance")).collect())
    rows = [(c, sums[c], sum(sums.values()), hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest()) for c in sums]
    about = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return members.join(F.broadcast(about), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def vector_matches(spark: SparkSession, root: str) -> DataFrame:
    """The 5 embeddings with the highest inner product for every embedding whose id is divisible by 50."""
    found = vector_search.best_matches(read_table(spark, root, "embeddings"), F.col("id") % 50 == 0, k=5)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")


def top_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 phrases of each language whose words occur together most exclusively."""
    found = phrases.collocations(read_table(spark, root, "documents"), least=10, covered=50)
    return phrases.best_phrases(found, 2000).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
