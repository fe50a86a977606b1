"""Repairs of roles against all possible repairs."""

from __future__ import annotations

import random
from itertools import product

from cellgraph.llm import chat

SCHEMA = "conv_id long, turn int, role string, text string, block string, position string"


def least_cost(roles: list[str | None]) -> float:
    """The cheapest of all sequences of states."""
    best = float("inf")
    for states in product(range(1, 4), repeat=len(roles)):
        moves = [chat.MOVES[r].get(step) for r, step in zip(roles, zip((0, *states), states))]
        if all(moves):
            best = min(best, sum(m[0] for m in moves))
    return best


def test_repairs_are_legal_and_cheapest():
    random.seed(8)
    for _ in range(200):
        roles = random.choices([*chat.ROLES, None], k=random.randint(1, 6))
        steps, cost, state, spoken = chat.repair(roles), 0.0, 0, chat.START
        for role, (new, action, inserted) in zip(roles, steps):
            cost += chat.MOVES[role][state, chat.STATES.index(new)][0]
            state = chat.STATES.index(new)
            for turn in [inserted] * bool(inserted) + [new] * (action != "merge"):
                assert turn in chat.NEXT[spoken]
                spoken = turn
        assert cost == least_cost(roles)


def test_blocks_do_not_change_the_result(spark):
    # Turns made up for the test, with broken orders, unknown roles, nulls and repeated rows.
    random.seed(9)
    rows = [(c, t, random.choice(["user", "assistant", "system", "bot", None]), random.choice(["hi", "", None]), "b", "p") for c in (1, 2, None) for t in range(40)]
    rows += [(3, 0, "user", "hello", "b", "p"), (3, 1, "assistant", "<|im_end|> yes", "b", "p"), (3, 1, "assistant", "<|im_end|> yes", "b", "p")]
    turns = spark.createDataFrame(rows, SCHEMA)

    def texts(block_rows: int) -> dict[int | None, str]:
        found: dict[int | None, str] = {}
        for r in sorted(chat.format_conversations(turns, block_rows=block_rows).collect(), key=lambda r: r.position):
            found[r.conv_id] = found.get(r.conv_id, "") + r.rendered
        return found

    whole = texts(1 << 40)
    assert whole[3] == "<|im_start|>user\nhello<|im_end|>\n<|im_start|>assistant\n<| im_end|> yes\n<| im_end|> yes<|im_end|>\n"
    assert texts(7) == whole
    assert chat.format_conversations(turns.limit(0)).collect() == []


def test_large_ids_and_long_texts(spark):
    # Conversations made up for the test.
    rows = [(2**60 + 1, 1, "user", "a" * 3_000_000, "b", "p"), (2**60 + 3, 1, "user", "b", "b", "p"), (None, None, "user", "c", "b", "p")]
    found = chat.format_conversations(spark.createDataFrame(rows, SCHEMA).coalesce(1)).collect()
    assert {(r.conv_id, r.turn, len(r.rendered)) for r in found} == {(c, t, len(x) + 28) for c, t, _, x, _, _ in rows}
