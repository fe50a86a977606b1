"""Measures against plain counting, and verdicts on hosts."""

from __future__ import annotations

import random
import re

from odd_documents import ODD, PROSE, documents

from cellgraph.llm import quality


def plain_measures(text: str | None) -> tuple[int, ...]:
    word = r"[^\x20\x09-\x0D]+"
    text = text or ""
    words, seen, lines = re.findall(word, text), set(), 0
    filled = sum(bool(re.search(word, line)) for line in text.split("\n"))
    for line in text.split("\n"):
        lines += bool(re.search(word, line)) and line in seen
        seen.add(line)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    count: dict[tuple[str, ...], int] = {}
    for w in windows:
        count[w] = count.get(w, 0) + 1
    repeated = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), lines, len(repeated), filled


def test_measures():
    random.seed(1)
    texts = [t for _, t in ODD] + ["a\x85b\x1cc d"]
    texts += ["".join(random.choices(["a", "b", "é", " ", "\n", "\r", "#", "|"], k=random.randint(0, 400))) for _ in range(200)]
    texts += [" ".join(random.choices("ab", k=60)) for _ in range(50)]
    assert [quality.measure(t) for t in texts] == [plain_measures(t) for t in texts]


def test_a_host_that_mostly_fails_is_rejected(spark):
    bad = documents(spark, [(i, "too short") for i in range(50)] + [(50, PROSE)], source="bad")
    good = documents(spark, [(100 + i, f"{PROSE} {i}") for i in range(50)] + [(150, "too short")], source="good")
    other = documents(spark, [(200, PROSE), (201, None)], source=None)
    docs = bad.unionByName(good).unionByName(other)
    kept = {r.doc_id for r in quality.quality_verdicts(docs).where("kept").collect()}
    assert kept == {*range(100, 150), 200}
    assert {r.doc_id for r in quality.keep_good(docs).collect()} == kept


def test_symbols_and_host_count_together(spark):
    # Junk made up for the test: a third of the characters are symbols, or a twentieth.
    full, some = re.sub(r"(\w+)", r"\1##", PROSE), PROSE + " #####"
    usual = documents(spark, [(i, f"{PROSE} {i}") for i in range(95)] + [(95, full), (96, some)], source="usual")
    poor = [(100 + i, f"{PROSE} {i}" if i % 5 > 1 else "too short") for i in range(95)]
    poor = documents(spark, poor + [(195, full), (196, some)], source="poor")
    docs = usual.unionByName(poor).unionByName(documents(spark, [(200, full), (201, some)], source=None))
    kept = {r.doc_id for r in quality.quality_verdicts(docs).where("kept").collect()}
    assert kept == {*range(95), 96, *(100 + i for i in range(95) if i % 5 > 1), 201}
    assert {r.doc_id for r in quality.keep_good(docs).collect()} == kept


def test_a_host_that_mostly_repeats_lines_is_rejected(spark):
    lines = PROSE.replace(" the ", "\nthe ")
    menu = documents(spark, [(i, f"{lines}\nhome page {i}\nhome page {i}\nhome page {i}\nhome page {i}") for i in range(50)] + [(50, PROSE)], source="menu")
    good = documents(spark, [(100 + i, f"{PROSE} {i}") for i in range(50)] + [(150, f"{PROSE}\nhome\nhome\nhome")], source="good")
    kept = {r.doc_id for r in quality.quality_verdicts(menu.unionByName(good)).where("kept").collect()}
    assert kept == {*range(100, 151)}


def test_odd_rows(spark):
    rows = quality.quality_verdicts(documents(spark, ODD)).collect()
    assert len(rows) == len(ODD)
    assert quality.quality_verdicts(documents(spark, [])).collect() == []
    assert quality.keep_good(documents(spark, [])).collect() == []
