"""Repair of speaker roles in conversations, and rendering with a chat template.

A chat model expects an optional system turn, then user and assistant turns in
alternation, starting with the user.  Where a conversation breaks this, the
cheapest repair is chosen among merging a turn into the one before, giving it
another role and inserting an empty turn.  The legal sequences form an automaton
whose state is the role of the last turn, so the cheapest repair is found by
dynamic programming over its states.

A conversation need not fit into one task.  Turns are sorted once and cut into
blocks of bounded size.  What a block costs from any state to any other is a small
table, and a conversation that spans several blocks is solved over these tables
first, which fixes the states at its block borders.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellgraph.session import Workspace

START = "start"
ROLES = ("system", "user", "assistant")
STATES = (START, *ROLES)
NEXT = {START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
MERGE, INSERT, RELABEL, NAME = 1.0, 2.0, 3.0, 0.5
BLOCK_ROWS = 4096
OPEN, CLOSE = "<|im_start|>{}\n", "<|im_end|>\n"


def _moves(role: str | None) -> dict[tuple[int, int], tuple[float, str, str | None]]:
    """For a turn of this role: the cheapest way from state to state, as ``(cost, action, inserted role)``.

    A turn without a known role can take any for a small cost.
    """
    found: dict[tuple[int, int], tuple[float, str, str | None]] = {}
    for i, before in enumerate(STATES):
        for j, after in enumerate(STATES[1:], 1):
            change = 0.0 if after == role else RELABEL if role in ROLES else NAME
            options = [(change, "keep" if after == role else "relabel", None)] if after in NEXT[before] else []
            if after == before:
                options.append((MERGE + change, "merge", None))
            options += [(INSERT + change, "insert", between) for between in NEXT[before] if after in NEXT[between]]
            if options:
                found[i, j] = min(options, key=lambda o: o[0])
    return found


MOVES = {role: _moves(role) for role in (*ROLES, None)}
COSTS = {role: np.array([[m[i, j][0] if (i, j) in m else np.inf for j in range(4)] for i in range(4)]) for role, m in MOVES.items()}


def _role(value) -> str | None:
    value = value.strip().lower() if isinstance(value, str) else None
    return value if value in ROLES else None


def transfer_costs(roles: list[str | None]) -> np.ndarray:
    """The least cost of repairing these turns, from each state before them to each state after."""
    total = np.where(np.eye(4, dtype=bool), 0.0, np.inf)
    for role in roles:
        total = (total[:, :, None] + COSTS[role][None]).min(axis=1)
    return total


def repair(roles: list[str | None], first: int = 0, last: int | None = None) -> list[tuple[str, str, str | None]]:
    """``(new role, action, role of an empty turn inserted before)`` for each turn, at least total cost.

    ``first`` and ``last`` fix the states before and after the turns.  Of equally
    cheap repairs, the one whose states come first in ``STATES`` is taken.
    """
    costs = np.where(np.arange(4) == first, 0.0, np.inf)
    came: list[np.ndarray] = []
    for role in roles:
        step = costs[:, None] + COSTS[role]
        came.append(step.argmin(axis=0))
        costs = step.min(axis=0)
    state = int(costs.argmin()) if last is None else last
    out = []
    for role, before in zip(reversed(roles), reversed(came)):
        _, action, inserted = MOVES[role][int(before[state]), state]
        out.append((STATES[state], action, inserted))
        state = int(before[state])
    return out[::-1]


def _plain(text) -> str:
    """A turn's text, in which the template's own marks cannot be mistaken for such."""
    return text.replace("<|im_", "<| im_") if isinstance(text, str) else ""


def render(turns: list[tuple[str, str, str | None]], texts: list, opened: bool, ends: bool) -> list[str]:
    """The part of the rendered conversation that each repaired turn adds."""
    out = []
    for (role, action, inserted), text in zip(turns, texts):
        if action == "merge":
            out.append("\n" + _plain(text))
        else:
            empty = OPEN.format(inserted) + CLOSE if inserted else ""
            out.append((CLOSE if opened else "") + empty + OPEN.format(role) + _plain(text))
        opened = True
    if out and ends:
        out[-1] += CLOSE
    return out


def _border_states(tables: pd.DataFrame) -> pd.DataFrame:
    """The states at the block borders of one conversation, from the cost table of each of its blocks."""
    tables = tables.sort_values("block")
    costs = [np.array(c, float).reshape(4, 4) for c in tables["costs"]]
    reached, came = np.where(np.arange(4) == 0, 0.0, np.inf), []
    for table in costs:
        came.append((reached[:, None] + table).argmin(axis=0))
        reached = (reached[:, None] + table).min(axis=0)
    states = [int(reached.argmin())]
    for before in reversed(came):
        states.append(int(before[states[-1]]))
    states.reverse()
    return pd.DataFrame(
        {"conv": tables["conv"], "block": tables["block"], "first": states[:-1], "last": states[1:], "ends": [False] * (len(costs) - 1) + [True]}
    )


def format_conversations(
    conversations: DataFrame,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """``(conv_id, position, turn, role, new_role, action, rendered)``, one row per turn.

    The ``rendered`` strings of a conversation, joined in order of ``position``,
    are its chat text.  Turns are ordered by turn number, then role and text, with
    nulls first; repeated rows are turns like any other.  Unknown and null roles
    take the cheapest one, null texts are empty, and rows without a conversation
    id form one conversation.  Other columns are ignored.  An empty table gives an
    empty result.
    """
    work = Workspace(conversations.sparkSession, "chat")
    # Ids and turn numbers are text inside the tasks, as pandas would round large numbers beside a null.
    turns = conversations.select(
        F.coalesce(F.col(id_col).cast("bigint").cast("string"), F.lit("")).alias("conv"), F.col(turn_col).cast("bigint").alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text")
    ).withColumn("tie", F.monotonically_increasing_id())
    order = ["conv", "turn", "role", "text", "tie"]
    ordered = turns.repartitionByRange(*order).sortWithinPartitions(*order).drop("tie").withColumn("turn", F.col("turn").cast("string"))
    # Row numbers rise within and across the sorted partitions, so they keep the order.
    placed = work.keep(ordered.withColumn("position", F.monotonically_increasing_id()), "turns")
    placed = placed.withColumn("block", F.floor(F.col("position") / block_rows))

    def tables(batch: pd.DataFrame) -> pd.DataFrame:
        rows = [
            (conv, batch["block"].iloc[0], transfer_costs([_role(r) for r in part["role"]]).ravel())
            for conv, part in batch.sort_values("position").groupby("conv", sort=False)
        ]
        return pd.DataFrame(rows, columns=["conv", "block", "costs"])

    pieces = placed.groupBy("conv", "block").agg(F.count(F.lit(1)).alias("n"))
    several = pieces.groupBy("conv").agg(F.count(F.lit(1)).alias("blocks")).where("blocks > 1")
    split = work.keep(several.select("conv"), "split")
    within = placed.select("conv", "block", "position", "role").join(split, "conv", "left_semi")
    costs = within.groupBy("block").applyInPandas(lambda batch: tables(batch), "conv string, block long, costs array<double>")
    borders = work.keep(costs.groupBy("conv").applyInPandas(_border_states, "conv string, block long, first int, last int, ends boolean"), "borders")

    def repaired(batch: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        fixed = {b.conv: b for b in known.itertuples()}
        out = []
        for conv, part in batch.sort_values("position").groupby("conv", sort=False):
            border = fixed.get(conv)
            first, last, ends = (border.first, border.last, border.ends) if border else (0, None, True)
            steps = repair([_role(r) for r in part["role"]], first, last)
            new = pd.DataFrame(steps, columns=["new_role", "action", "inserted"], index=part.index)
            out.append(part.assign(new_role=new["new_role"], action=new["action"], rendered=render(steps, part["text"].tolist(), first != 0, ends)))
        return pd.concat(out) if out else batch.assign(new_role="", action="", rendered="")

    schema = "conv string, position long, turn string, role string, new_role string, action string, rendered string"
    columns = [c.split()[0] for c in schema.split(", ")]
    done = placed.groupBy("block").cogroup(borders.groupBy("block")).applyInPandas(lambda a, b: repaired(a, b)[columns], schema)
    return done.withColumns({"conv": F.expr("nullif(conv, '')").cast("bigint"), "turn": F.col("turn").cast("bigint")}).withColumnRenamed("conv", id_col)
