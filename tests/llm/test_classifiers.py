"""Language and toxicity classifiers on texts they have not seen."""

from __future__ import annotations

import random

from odd_documents import ODD, documents
from pyspark.sql import functions as F

from cellgraph.llm import language, toxicity

# Made-up languages: words are strings of syllables.
SYLLABLES = {"xa": ["ka", "to", "mi", "ru"], "xb": ["schr", "eng", "olf", "ung"], "xc": ["ção", "elle", "iz", "ou"]}


def prose(lang: str, words: int) -> str:
    return " ".join("".join(random.choices(SYLLABLES[lang], k=random.randint(1, 4))) for _ in range(words))


def test_language_of_unseen_texts(spark):
    random.seed(4)
    rows = [(i, lang, prose(lang, 30)) for i in range(300) for lang in SYLLABLES]
    docs = spark.createDataFrame(rows, "doc_id int, lang string, text string")
    model = spark.sparkContext.broadcast(language.language_prototypes(docs.where("doc_id >= 100")))
    found = docs.where("doc_id < 100").select("lang", language.identify_language(F.col("text"), model).alias("found")).collect()
    assert sum(r.lang == r.found.lang for r in found) >= 0.98 * len(found)


def test_language_of_odd_rows(spark):
    docs = documents(spark, ODD)
    for learnt in (docs, docs.limit(0)):
        model = spark.sparkContext.broadcast(language.language_prototypes(learnt))
        rows = docs.select("text", language.identify_language(F.col("text"), model).alias("found")).collect()
        assert [r.found.lang for r in rows] == ["en" if model.value and any(map(str.isalpha, r.text or "")) else "und" for r in rows]
        assert all(0 <= r.found.score <= 1 for r in rows)


def test_toxicity_of_unseen_texts(spark):
    random.seed(6)
    # The insults are invented for the test; inflected forms share their first letters.
    insults = ["zorbgrak" + end for end in ("", "en", "um", "ish", "ette")] + ["plimfek"]
    texts = []
    for i in range(900):
        words = prose(random.choice([*SYLLABLES]), random.randint(5, 60)).split()
        if i % 4 == 0:
            words.insert(random.randrange(len(words)), random.choice(insults))
        texts.append((i, " ".join(words)))
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(900)] + [(None, 1), (5, None)], "doc_id int, toxic int")
    model = toxicity.fit_toxicity(docs, labels.where("doc_id >= 300"))
    score = toxicity.toxicity_score(F.col("text"), spark.sparkContext.broadcast(model))
    found = docs.where("doc_id < 300").select("doc_id", toxicity.is_toxic(score, F.col("lang"), model).alias("toxic")).collect()
    assert sum(r.toxic == (r.doc_id % 4 == 0) for r in found) >= 0.95 * len(found)
    odd = documents(spark, ODD).select(score.alias("score")).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score <= 1 for r in odd)


def test_toxicity_keeps_the_share_of_each_class(spark):
    random.seed(8)
    # A tenth of the documents are toxic. All of these and a quarter of the others hold a word invented for the test.
    texts = [(i, f"{prose('xa', 12)} {'vroltig ' if i % 10 == 0 or i % 4 == 1 else ''}{prose('xa', 12)}") for i in range(4000)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(1000, 4000)], "doc_id int, toxic int")
    for rows_per_class in (3000, 250):
        model = toxicity.fit_toxicity(docs, labels, rows_per_class=rows_per_class)
        score = toxicity.toxicity_score(F.col("text"), spark.sparkContext.broadcast(model))
        found = docs.where("doc_id < 1000 AND text LIKE '%vroltig%'").select(score.alias("score"), toxicity.is_toxic(score, F.col("lang"), model).alias("toxic")).collect()
        # Of the documents with the word, 2 in 7 are toxic, so it is no reason to reject one.
        assert sum(r.toxic for r in found) <= 0.2 * len(found)
        assert sum(r.score for r in found) <= 0.4 * len(found)


def test_languages_get_their_own_thresholds(spark):
    random.seed(10)
    # The word is invented for the test.  Most documents with it are toxic in one language, and few in the other;
    # the texts don't tell which is which.
    shares, rows = {"xa": 0.9, "xb": 0.35}, []
    for i in range(1200):
        lang, marked = "xa" if i % 2 else "xb", i % 4 < 2
        text = f"{prose('xa', 20)} {'vroltig ' * marked}{prose('xa', 10)}"
        rows.append((i, text, lang, int(marked and random.random() < shares[lang])))
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string, toxic int")
    model = toxicity.fit_toxicity(docs, docs.select("doc_id", "toxic"))
    assert set(model.thresholds) == set(shares) and model.thresholds["xa"] < model.thresholds["xb"]


def test_long_documents_are_learnt_from(spark):
    docs = documents(spark, [(i, "a " * (200_000 if i % 2 else 5)) for i in range(20)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(20)], "doc_id int, toxic int")
    assert toxicity.labelled_sample(docs, labels, "doc_id", "toxic", 100, 10**8).count() == 20
    some = toxicity.labelled_sample(docs, labels, "doc_id", "toxic", 100, 10**6).collect()
    assert sum(r.label for r in some) == 3 and {r.weight for r in some if r.label} == {10 / 3}


def test_every_labelled_document_is_learnt_from(spark):
    random.seed(12)
    # Both insults are invented for the test.  The second one stands only in the documents whose ids come last by their hash.
    ids = [r.id for r in spark.range(5000).orderBy(F.xxhash64("id"), "id").collect()]
    toxic = [(i, f"{prose('xa', 4)} {'plimfek' if at < 4000 else 'vroltig'} {prose('xa', 3)}") for at, i in enumerate(ids)]
    docs = documents(spark, toxic + [(i, prose("xa", 8)) for i in range(5000, 10000)])
    model = toxicity.fit_toxicity(docs, docs.select("doc_id", (F.col("doc_id") < 5000).cast("int").alias("toxic")))
    unseen = documents(spark, [(i, f"{prose('xa', 4)} {('vroltig', 'mika')[i % 2]} {prose('xa', 3)}") for i in range(100)])
    found = unseen.select("doc_id", toxicity.toxicity_score(F.col("text"), spark.sparkContext.broadcast(model)).alias("score")).collect()
    assert sum((r.score >= 0.5) == (r.doc_id % 2 == 0) for r in found) >= 95


def test_toxicity_without_labels(spark):
    docs = documents(spark, ODD)
    model = toxicity.fit_toxicity(docs, spark.createDataFrame([], "doc_id int, toxic int"))
    score = toxicity.toxicity_score(F.col("text"), spark.sparkContext.broadcast(model))
    assert all(abs(r.score - 0.5) < 0.3 for r in docs.select(score.alias("score")).collect())
