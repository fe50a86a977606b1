"""Results over a folder of tables, against plain Python over the same few rows.

All texts and labels are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import xxhash
from odd_documents import ODD, PROSE, documents

from cellgraph.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BIG = 2**60 + 1


def words_of(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def test_fingerprints_and_groups(spark, workdir):
    rows = [row for row in ODD if row[0] is not None] + [(BIG, "A b"), (BIG + 2, "a  B"), (BIG + 4, "a b c d"), (BIG + 6, PROSE.upper())]
    documents(spark, rows).write.parquet(f"{workdir}/documents.parquet")

    def fingerprint(text):
        words = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64(" ".join(run).encode(), seed=42).intdigest() for run in runs]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    prints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    group = {doc_id: doc_id for doc_id, _ in rows}
    for _ in rows:
        for a, x in prints:
            for b, y in prints:
                if (x ^ y).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    found = queries.near_duplicate_groups(spark, workdir).collect()
    want = Counter((doc_id, f"{value:016x}", group[doc_id]) for doc_id, value in prints)
    assert Counter((r.doc_id, r.fingerprint, r.component_id) for r in found) == want


def test_quality_measures(spark, workdir):
    lines = "one two\nthree | #\n\none two\n \n one two\none two"
    rows = [*ODD, (7, lines), (8, " ".join(PROSE.split()[:12] * 2)), (9, "a b c d e f g h " * 3 + PROSE)]
    documents(spark, rows).write.parquet(f"{workdir}/documents.parquet")

    def measures(doc_id, text):
        words, split = words_of(text), (text or "").split("\n")
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        often = {window for window, n in Counter(windows).items() if n > 1}
        repeated = len({i + j for i, window in enumerate(windows) if window in often for j in range(8)})
        doubled = sum(bool(words_of(line)) and line in split[:i] for i, line in enumerate(split))
        failed = len(words) < 20 or 100 * repeated > 30 * len(words)
        return doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), doubled, repeated, failed

    found = queries.document_quality(spark, workdir).collect()
    got = Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in found)
    assert got == Counter(measures(*row) for row in rows)
    assert not any(r.kept and r.base_failed for r in found)


def test_archived_pages(spark, workdir):
    long = "<p>é</p>" * 200
    pages = [(BIG, "u", long), (BIG + 2, "v", long), (3, None, None), (4, "w", "short"), (5, "x", "short"), (6, "y", long + "!")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{workdir}/pages.parquet")
    found = queries.archived_pages(spark, workdir).collect()

    def want(page_id, html):
        payload = (html or "").encode()
        first = BIG + 2 if html == long else page_id
        kind = ("response", None) if first == page_id else ("revisit", first)
        return page_id, len(payload), hashlib.sha1(payload).hexdigest(), *kind

    got = {(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found}
    assert len(found) == len(pages) and got == {want(page_id, html) for page_id, _, html in pages}


def test_held_out_labels_are_never_learnt(spark, workdir):
    """Held-out labels and languages are wrong in a second copy of the tables; no result may change."""
    random.seed(3)
    spoken = {"xa": ["kato", "miru", "toka", "ruka"], "xb": ["schrolf", "engung", "olfeng", "ungschr"]}

    def fold(doc_id, folds):
        return zlib.crc32(str(doc_id).encode()) % folds

    docs = []
    for doc_id in range(240):
        lang = random.choice(["xa", "xb"])
        docs.append((doc_id, " ".join(random.choices(spoken[lang] + ["zorbgrak"] * (doc_id % 3 == 0), k=12)), lang, int(doc_id % 3 == 0)))
    seen = []
    for name, wrong in (("right", False), ("wrong", True)):
        rows = [(i, text, "zz" if wrong and fold(i, 4) == 2 else lang) for i, text, lang, _ in docs]
        labels = [(i, 1 - toxic if wrong and fold(i, 5) == 0 else toxic) for i, _, _, toxic in docs]
        spark.createDataFrame(rows, "doc_id long, text string, lang string").coalesce(1).write.parquet(f"{workdir}/{name}/documents.parquet")
        spark.createDataFrame(labels, "doc_id long, toxic int").coalesce(1).write.parquet(f"{workdir}/{name}/labels.parquet")
        languages = {r.doc_id: (r.held_out, r.lang_pred) for r in queries.document_languages(spark, f"{workdir}/{name}").collect()}
        assert all(languages[i] == (fold(i, 4) == 2, lang) for i, _, lang, _ in docs)
        seen.append({r.doc_id: r for r in queries.toxicity_scores(spark, f"{workdir}/{name}").collect()})
    for i, *_ in docs:
        right, wrong = seen[0][i], seen[1][i]
        assert right.held_out == (fold(i, 5) == 0) and right.predicted == int(right.score >= 0.5)
        assert abs(right.score - wrong.score) < 1e-6
