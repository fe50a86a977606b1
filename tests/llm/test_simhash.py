"""Fingerprints and groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest
import xxhash
from odd_documents import ODD, PROSE, documents

from cellgraph.llm import simhash
from cellgraph.operators.components import component_labels
from cellgraph.session import Workspace


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: list[int], max_bits: int) -> list[int]:
    """For each fingerprint, the number of the first one that it is linked to."""
    group = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= max_bits and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_documents_equal_comparison_of_all_pairs(spark):
    random.seed(3)
    words = PROSE.split()
    texts = [(100 + i, " ".join(random.choices(words, k=random.choice([1, 2, 3, 40])))) for i in range(60)]
    texts += [(200 + i, (PROSE + " ") * 20 + random.choice(words)) for i in range(30)]
    rows = sorted((r for r in ODD + texts if r[0] is not None), key=lambda r: r[0])
    prints = [plain_fingerprint(t) for _, t in rows]
    want = sorted((i, p, rows[g][0]) for (i, _), p, g in zip(rows, prints, plain_groups(prints, 2)))
    got = simhash.near_duplicates(documents(spark, rows[::-1])).collect()
    assert sorted((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in got) == want


@pytest.mark.parametrize("max_bits", [1, 2, 3])
def test_crowded_blocks_lose_no_link(spark, max_bits):
    random.seed(max_bits)
    prints = {random.getrandbits(64) for _ in range(30)}
    for _ in range(3):
        centre = random.getrandbits(64)
        prints |= {centre ^ sum(1 << b for b in random.sample(range(12), random.randint(0, 5))) for _ in range(60)}
    prints = sorted(prints)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    work = Workspace(spark, "test")
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in signed], "fp long"), work, max_bits, crowded=8)
    found = {r.vertex: r.component for r in component_labels(links, work).collect()}
    pairs = [(found.get(p, p), g) for p, g in zip(signed, plain_groups(prints, max_bits))]
    assert len(set(pairs)) == len({a for a, _ in pairs}) == len({b for _, b in pairs})


def test_one_document_of_each_group_stays(spark):
    kept = simhash.first_of_groups(documents(spark, ODD))
    assert kept.columns == documents(spark, []).columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4, 5, 5]
    assert simhash.near_duplicates(documents(spark, [])).collect() == []
    alone = simhash.first_of_groups(documents(spark, [(None, PROSE)])).collect()
    assert len(alone) == 1 and alone[0].text == PROSE
