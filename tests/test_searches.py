"""Graphs that are searched within tasks, each from a part of its sources, on made-up graphs."""

from __future__ import annotations

import numpy as np
import pytest

from cellgraph.operators import blocks
from cellgraph.operators.components import connected_components
from graphs import many_graphs_df


def results(df):
    return {tuple(row)[:-1]: row.score for row in df.collect()}


def test_components_of_a_long_chain_take_no_more_jobs(spark, monkeypatch):
    """Labelled in one task, a chain takes as few jobs as a pair does; contracted, it gets the same labels."""
    jobs, context = {}, spark.sparkContext
    graphs = {n: many_graphs_df(spark, {"chain": [(i + 1, i) for i in range(n)]}) for n in (1, 200)}
    for n, edges in graphs.items():
        context.setJobGroup(f"chain of {n}", "components of a chain")
        try:
            assert {row.component for row in connected_components(edges).collect()} == {0}
            jobs[n] = len(context.statusTracker().getJobIdsForGroup(f"chain of {n}"))
        finally:
            context.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[200] == jobs[1]
    monkeypatch.setattr(blocks, "MOST_ROWS", 10)
    assert {row.component for row in connected_components(graphs[200]).collect()} == {0}
