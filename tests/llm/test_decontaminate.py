"""Benchmark items found with errors, against a plain edit-distance table."""

from __future__ import annotations

import random

from odd_documents import ODD, PROSE, documents

from cellgraph.llm import decontaminate

ITEM = "why do tides rise twice a day although the moon passes overhead only once, and where are they highest"


def plain_distance(item: str, text: str) -> int:
    """Fewest edits that turn some part of ``text`` into ``item``."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        before, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (a != b)))
    return min(row)


def test_distances():
    random.seed(2)
    for _ in range(150):
        item = "".join(random.choices("abcd ", k=40)).strip() + "x"
        item, edited = decontaminate.normalized(item), list(decontaminate.normalized(item))
        for _ in range(random.randint(0, 6)):
            edited[random.randrange(len(edited))] = random.choice(["", "q", "ab"])
        text = decontaminate.normalized("".join(random.choices("abcd", k=30)) + "".join(edited) + "".join(random.choices("abcd", k=30)))
        want = plain_distance(item, text)
        got = decontaminate.Matcher([decontaminate.Item(1, item, 4)]).search(text)
        assert got == ([(1, want)] if want <= 4 else []), (item, text)


def test_documents_with_items_go(spark):
    items = spark.createDataFrame([(1, ITEM), (2, None), (3, " "), (None, "an item without an id is searched as well")], "item_id long, text string")
    leak = PROSE + "\n" + ITEM.upper().replace("TIDES", "TIDE5") + "\n" + PROSE
    docs = documents(spark, ODD + [(10, leak), (11, ITEM[:50])])
    assert [tuple(r) for r in decontaminate.contaminated(docs, items).collect()] == [(10, 1, 1)]
    kept = decontaminate.without_benchmark(docs, items)
    assert kept.columns == docs.columns and sorted(str(r.doc_id) for r in kept.collect()) == sorted(str(i) for i, _ in ODD + [(11, "")])
    assert decontaminate.without_benchmark(docs, items.limit(0)).count() == docs.count()
    assert decontaminate.contaminated(docs.limit(0), items).collect() == []
