"""Phrases against plain counts of every sequence of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from odd_documents import ODD, documents
from pyspark.sql import functions as F

from cellgraph.llm import phrases, queries


def plain_collocations(texts: list[str | None], least: int, covered: int) -> dict[str, tuple]:
    f: Counter = Counter()
    for text in texts:
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            f.update(tuple(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    found = {}
    common = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
    for phrase, a in common.items():
        if len(phrase) == 2 and any(phrase in (p[:2], p[1:]) and 100 * b >= covered * a for p, b in common.items() if len(p) == 3):
            continue
        cuts = [(10**6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase))]
        score, k = min(cuts)
        found[" ".join(phrase)] = (a, f[phrase[:k]], f[phrase[k:]], sum(n for p, n in f.items() if len(p) == 1), score)
    return found


def made_up(seed: int) -> list[str]:
    random.seed(seed)
    words = ["Der", "a", "b", "c\x1c", "ñ", "d", "e", "New", "York", "city", "x", "\x00", "|"]
    marks = [" ", " ", " ", "\t", "  ", " ", ". ", ", ", "\n", "\r\n"]
    return ["".join(random.choice(words) + random.choice(marks) for _ in range(random.choice([0, 1, 2, 200]))) + " New York city" for _ in range(60)]


@pytest.mark.parametrize("ranked", [phrases.RANKED, 8, 1])
def test_counts_and_scores_equal_plain_ones(spark, ranked):
    texts = {"en": made_up(1) + [t for _, t in ODD], "und": made_up(2)}
    rows = documents(spark, list(enumerate(texts["en"]))).union(documents(spark, list(enumerate(texts["und"])), lang=None))
    found = phrases.collocations(rows.repartition(3), least=10, covered=50, ranked=ranked).collect()
    got = {lang: {r.phrase: (r.a, r.l, r.r, r.n, r.score) for r in found if r.lang == lang} for lang in texts}
    assert got == {lang: plain_collocations(some, 10, 50) for lang, some in texts.items()}


def test_dense_and_sparse_tiles():
    rng = np.random.default_rng(5)
    left = np.concatenate((rng.integers(0, 600, 400_000), rng.integers(0, phrases.RANKED, 5000)))
    right = np.concatenate((rng.integers(2048, 2600, 400_000), rng.integers(0, phrases.RANKED, 5000)))
    assert dict(zip(zip(*map(np.ndarray.tolist, phrases.tally(left, right)[:2])), phrases.tally(left, right)[2].tolist())) == Counter(zip(left.tolist(), right.tolist()))


def test_scores_beyond_64_bits(spark):
    a, left, right = 3 * 10**14 + 7, 4 * 10**14 + 1, 5 * 10**14 + 3
    row = spark.createDataFrame([(a, left, right)], "a long, l long, r long").select(phrases.association(F.col("a"), F.col("l"), F.col("r")))
    assert row.first()[0] == 10**6 * a * a // (left * right)


def test_long_runs_are_read_in_parts(spark, workdir):
    text = "one two three four " * 400_000
    documents(spark, [(1, text)]).write.parquet(f"{workdir}/documents.parquet")
    got = {r.phrase: (r.a, r.l, r.r, r.n, r.score) for r in queries.top_phrases(spark, workdir).collect()}
    assert got == plain_collocations([text], 10, 50)
    assert phrases.collocations(documents(spark, [])).collect() == []


def test_best_phrases(spark):
    random.seed(7)
    rows = [(lang, f"p{i}", random.randint(10, 15), random.choice([0, 5, 999_990, 10**6])) for lang in ("en", "de") for i in range(300)]
    found = phrases.best_phrases(spark.createDataFrame(rows, "lang string, phrase string, a long, score long"), 40).collect()
    for lang in ("en", "de"):
        want = sorted((-score, -a, phrase) for own, phrase, a, score in rows if own == lang)[:40]
        assert [(-r.score, -r.a, r.phrase) for r in sorted(found, key=lambda r: r["rank"]) if r.lang == lang] == want
