"""Iterative operators over blocks of vertices."""

from __future__ import annotations

import numpy as np
import pytest

from cellgraph.operators import blocks
from cellgraph.operators.betweenness import k_betweenness
from cellgraph.operators.eigenvector import eigenvector_report
from cellgraph.operators.pagerank import pagerank
from cellgraph.operators.triangles import triangle_count
from graphs import SMALL_GRAPH, edges_df, many_graphs_df


def test_scores_do_not_depend_on_the_blocks(spark, monkeypatch):
    """Graphs within one block give the same as graphs spread over many, some of which hold no vertex of theirs."""
    random = np.random.default_rng(5)
    pairs = [tuple(map(int, p)) for p in random.integers(0, 60, (150, 2))]
    graphs = many_graphs_df(spark, {"random": pairs, "small": SMALL_GRAPH, "pair": [(1, 2), (2, 1)], "chain": [(1, 2), (2, 3)]})

    def results():
        scores, report = eigenvector_report(graphs)
        found = {(name, r.snapshot, r.vertex): r.score for name, df in (("e", scores), ("p", pagerank(graphs, tol=0.01))) for r in df.collect()}
        return found, {r.snapshot: (r.n_vertices, r.iterations, r.converged, round(r.eigenvalue, 9)) for r in report.collect()}

    found, ends = results()
    monkeypatch.setattr(blocks, "SPREAD", 2)
    monkeypatch.setattr(blocks, "LEAST_ROWS", 20)
    monkeypatch.setattr(blocks, "MOST_ROWS", 50)
    assert results() == (pytest.approx(found, abs=1e-9), ends)


def test_many_updates_take_few_jobs(spark):
    """A long chain does not converge, so all 100 updates are made."""
    edges = edges_df(spark, [(i, i + 1) for i in range(150)]).persist()
    context = spark.sparkContext
    context.setJobGroup("updates", "eigenvector centrality of a chain")
    try:
        _, report = eigenvector_report(edges)
        assert report.first().iterations == 100
        assert len(context.statusTracker().getJobIdsForGroup("updates")) < 100
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)


def test_updates_of_graphs_that_fit_into_a_block_need_no_jobs(spark):
    edges = edges_df(spark, [(i, i + 1) for i in range(150)]).persist()
    context, jobs = spark.sparkContext, {}
    for most in (5, 100):
        context.setJobGroup(f"at most {most}", "eigenvector centrality of a chain")
        try:
            _, report = eigenvector_report(edges, max_iter=most)
            assert report.first().iterations == most
            jobs[most] = len(context.statusTracker().getJobIdsForGroup(f"at most {most}"))
        finally:
            context.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[100] <= jobs[5]


def test_parallel_edges_count_as_one_arc_with_their_sum(spark, monkeypatch):
    """Merged within the task, before it, or not at all as the graph is spread: all give the same."""
    pairs = [(1, 2)] * 5 + [(1, 3), (2, 1), (3, 1), (3, 1), (3, 3)]
    graphs = many_graphs_df(spark, {"parallel": pairs})

    def results():
        found = pagerank(graphs, tol=1e-6), eigenvector_report(graphs, directed=False)[0]
        return [{row.vertex: row.score for row in df.collect()} for df in found]

    whole = results()
    for most in (8, 3):
        monkeypatch.setattr(blocks, "MOST_ROWS", most)
        assert results() == [pytest.approx(found, abs=1e-9) for found in whole]


def test_small_graphs_are_written_in_few_parts(spark):
    """The number of parts follows the size of the scores, not the number of shuffle partitions."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        graphs = many_graphs_df(spark, {"small": SMALL_GRAPH, "pair": [(1, 2), (2, 1)]})
        assert pagerank(graphs).rdd.getNumPartitions() < 16
        assert eigenvector_report(graphs)[0].rdd.getNumPartitions() < 16
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.mark.parametrize("scores", [k_betweenness, triangle_count])
def test_small_graphs_take_few_tasks(spark, scores):
    """No stage has a task for each shuffle partition."""
    edges = many_graphs_df(spark, {"small": SMALL_GRAPH, "pair": [(1, 2), (2, 1)]})
    before, context, name = spark.conf.get("spark.sql.shuffle.partitions"), spark.sparkContext, f"tasks of {scores.__name__}"
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    context.setJobGroup(name, name)
    try:
        scores(edges).collect()
        status = context.statusTracker()
        stages = {stage for job in status.getJobIdsForGroup(name) for stage in status.getJobInfo(job).stageIds}
        assert max(info.numTasks for info in map(status.getStageInfo, stages) if info and info.numCompletedTasks) < 64
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        spark.conf.set("spark.sql.shuffle.partitions", before)
