"""Graph operators on small hand-made graphs with known answers."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellgraph.operators import arcs, per_graph
from cellgraph.operators import graph as G
from cellgraph.operators.betweenness import k_betweenness
from cellgraph.operators.components import connected_components
from cellgraph.operators.eigenvector import eigenvector_report
from cellgraph.operators.pagerank import pagerank
from cellgraph.operators.triangles import triangle_count, triangle_totals
from cellgraph.plans.centrality import split_betweenness_scores
from graphs import SMALL_GRAPH, edges_df, many_graphs_df


def by_vertex(df, col="score", digits=6):
    return {r.vertex: round(r[col], digits) for r in df.collect()}


@pytest.fixture(scope="module")
def small(spark):
    return edges_df(spark, SMALL_GRAPH)


def test_pagerank_small_graph(small):
    want = {1: 1.843049, 2: 1.851920, 3: 1.072565, 4: 0.741192, 5: 1.043841,
            6: 0.729051, 7: 0.904711, 8: 0.285499, 9: 0.528173}
    got = by_vertex(pagerank(small))
    assert got == pytest.approx(want, abs=1e-6)
    assert sum(got.values()) == pytest.approx(9.0, abs=1e-6)


def test_transition_weights(small):
    rows = G.transition_weights(small).collect()
    for r in rows:
        expected = 1.0 if (r.src, r.dst) in [(6, 7), (8, 9)] else 0.5
        assert r.weight == pytest.approx(expected)


def _power_iteration(pairs, weights, n_updates, directed=True):
    """Brute-force reference of the damped power iteration on a dense matrix."""
    verts = sorted({v for p in pairs for v in p})
    idx = {v: i for i, v in enumerate(verts)}
    a = np.zeros((len(verts), len(verts)))
    for (u, v), w in zip(pairs, weights):
        a[idx[u], idx[v]] += w
        if not directed:
            a[idx[v], idx[u]] += w
    x = np.ones(len(verts)) / np.sqrt(len(verts))
    for _ in range(n_updates):
        y = a.T @ x
        ny = np.linalg.norm(y)
        z = x + (y / ny if ny > 0 else 0)
        x = z / np.linalg.norm(z)
    return {v: x[idx[v]] for v in verts}


@pytest.mark.parametrize("weight,directed", [(None, True), ("edge_id", True), (None, False)])
def test_eigenvector_matches_dense_iteration(small, weight, directed):
    scores, report = eigenvector_report(small, weight=weight, directed=directed, tol=0.0, max_iter=12)
    weights = [1.0] * len(SMALL_GRAPH) if weight is None else [float(i + 1) for i in range(len(SMALL_GRAPH))]
    want = _power_iteration(SMALL_GRAPH, weights, 12, directed)
    got = by_vertex(scores, digits=12)
    for v, x in want.items():
        assert got[v] == pytest.approx(x, abs=1e-9)
    r = report.first()
    assert r.iterations == 12 and not r.converged


def test_eigenvector_degenerate_graphs_are_independent(spark):
    graphs = {
        "loop": [(1, 1)],
        "cycle": [(1, 2), (2, 3), (3, 4), (4, 1)],
        "hub": [(0, 1), (1, 0), (0, 2), (2, 0), (0, 3), (3, 0), (0, 4), (4, 0)],
        "chain": [(1, 2), (2, 3)],
    }
    together, _ = eigenvector_report(many_graphs_df(spark, graphs))
    rows = {(r.snapshot, r.vertex): r.score for r in together.collect()}
    assert rows[("loop", 1)] == pytest.approx(1.0)
    assert all(rows[("cycle", v)] == pytest.approx(0.5) for v in range(1, 5))
    assert rows[("hub", 0)] == pytest.approx(0.707107, abs=1e-6)
    assert rows[("hub", 3)] == pytest.approx(0.353553, abs=1e-6)
    assert rows[("chain", 3)] == pytest.approx(1.0, abs=1e-5)
    alone, _ = eigenvector_report(many_graphs_df(spark, {"hub": graphs["hub"]}))
    for r in alone.collect():
        assert rows[("hub", r.vertex)] == pytest.approx(r.score, abs=1e-12)


@pytest.mark.parametrize(
    "k,directed,want",
    [
        (1, False, [0, 0, 0, 0, 0, 0, 0, 0, 0]),
        (2, False, [0.5, 0, 0.5, 2, 1, 1, 0, 0, 0]),
        (3, False, [1, 0, 1, 5, 4, 2, 0, 0, 0]),
        (None, False, [2, 0, 2, 9, 8, 5, 0, 0, 0]),
        (2, True, [2, 1, 1, 1, 1, 1, 0, 0, 0]),
        (3, True, [3, 3, 3, 3, 3, 2, 0, 0, 0]),
    ],
)
def test_k_betweenness(small, k, directed, want):
    got = by_vertex(k_betweenness(small, k=k, directed=directed))
    assert [got[v] for v in range(1, 10)] == pytest.approx(want)


def test_splits_and_split_betweenness(small):
    splits = {r.edge_id: r.split for r in G.with_splits(small).collect()}
    assert [splits[i] for i in range(1, 13)] == [17, 11, 8, 16, 0, 0, 2, 8, 9, 14, 0, 1]
    got = {r.vertex: (round(r.score, 6), r.n_splits) for r in split_betweenness_scores(small).collect()}
    assert [got[v][1] for v in range(1, 10)] == [5, 4, 3, 2, 3, 2, 1, 1, 1]
    assert [got[v][0] for v in range(1, 10)] == [0, 0, 0, 0.5, 0, 0, 0, 0, 0]


def test_triangles(small):
    got = by_vertex(triangle_count(small), "triangles")
    assert [got[v] for v in range(1, 10)] == [2, 1, 2, 1, 0, 0, 0, 0, 0]
    assert triangle_totals(small).first().n_triangles == 2


def test_components_small_and_long_chain(spark, small):
    got = by_vertex(connected_components(small), "component")
    assert [got[v] for v in range(1, 10)] == [1, 1, 1, 1, 1, 1, 1, 8, 8]
    chain = [(i + 1, i) for i in range(1, 400)]
    labels = connected_components(many_graphs_df(spark, {"chain": chain, "loop": [(7, 7)]}))
    counts = {(r.snapshot, r.component): r["count"] for r in labels.groupBy("snapshot", "component").count().collect()}
    assert counts == {("chain", 1): 400, ("loop", 7): 1}


def test_empty_graph_gives_empty_results(spark):
    empty = edges_df(spark, [])
    assert pagerank(empty).count() == 0
    assert k_betweenness(empty).count() == 0
    assert triangle_count(empty).count() == 0
    assert connected_components(empty).count() == 0


def _dense_run(pairs, tol=1e-6, max_iter=100):
    """Brute-force reference of the stopping rule: returns (scores, iterations, converged, eigenvalue)."""
    verts = sorted({v for p in pairs for v in p})
    idx = {v: i for i, v in enumerate(verts)}
    a = np.zeros((len(verts), len(verts)))
    for u, v in pairs:
        a[idx[u], idx[v]] += 1.0
    x = np.ones(len(verts)) / np.sqrt(len(verts))
    updates, prev = 0, None
    while True:
        y = a.T @ x
        ny = np.linalg.norm(y)
        converged = prev is not None and np.max(np.abs(x - prev)) <= tol
        if converged or updates >= max_iter:
            return {v: x[idx[v]] for v in verts}, updates, converged, ny
        z = x + (y / ny if ny > 0 else 0)
        prev, x = x, z / np.linalg.norm(z)
        updates += 1


def test_eigenvector_on_real_snapshots_matches_dense_run(spark, small_tables):
    from cellgraph.plans.positions import snapshot_edges

    edges = snapshot_edges(spark, small_tables)
    scores, report = eigenvector_report(edges)
    pairs = {}
    for r in edges.collect():
        pairs.setdefault(r.snapshot, []).append((r.src, r.dst))
    got = {(r.snapshot, r.vertex): r.score for r in scores.collect()}
    rep = {r.snapshot: r for r in report.collect()}
    assert set(rep) == set(pairs)
    for snap, ps in pairs.items():
        want, iterations, converged, eig = _dense_run(ps)
        assert rep[snap].iterations == iterations and rep[snap].converged == converged
        assert rep[snap].eigenvalue == pytest.approx(eig, abs=1e-6)
        for v, x in want.items():
            assert got[(snap, v)] == pytest.approx(x, abs=1e-6)


def test_source_batches_leave_betweenness_unchanged(small):
    whole = by_vertex(k_betweenness(small, k=3, directed=False))
    batched = by_vertex(k_betweenness(small, k=3, directed=False, source_batches=3))
    assert batched == pytest.approx(whole)


def test_hubs_are_cut_without_changing_scores(spark, monkeypatch):
    """One vertex holds half of all edges."""
    pairs = [(1, i) for i in range(2, 42)] + [(i, i + 1) for i in range(2, 41)] + [(41, 1)]
    edges = edges_df(spark, pairs)

    def scores():
        found = [pagerank(edges, tol=0.05), eigenvector_report(edges, max_iter=3)[0], k_betweenness(edges, k=2), k_betweenness(edges, k=2, directed=True)]
        return [by_vertex(df, digits=9) for df in found]

    whole = scores()
    monkeypatch.setattr(arcs, "MOST_ARCS", 5)
    assert scores() == [pytest.approx(w, abs=1e-8) for w in whole]
    own = arcs.Arcs(edges.select("snapshot", F.col("src").alias("vertex"), "dst"), ["snapshot"])
    sizes = own.table.groupBy("vertex", "chunk").count().where("vertex = 1").collect()
    assert len(sizes) > 4 and max(r["count"] for r in sizes) < 15
    own.release()


def test_scores_do_not_depend_on_the_number_and_size_of_graphs(spark, monkeypatch):
    """Values of whole graphs stay in Spark, and large graphs are spread over buckets."""
    graphs = many_graphs_df(spark, {"small": SMALL_GRAPH, "loop": [(1, 1)], "chain": [(1, 2), (2, 3)]})

    def results():
        scores, report = eigenvector_report(graphs, max_iter=9)
        found = {(name, r.snapshot, r.vertex): r.score for name, df in (("eigenvector", scores), ("pagerank", pagerank(graphs, tol=0.05))) for r in df.collect()}
        ends = {r.snapshot: (r.n_vertices, r.iterations, r.converged, round(r.eigenvalue, 9)) for r in report.collect()}
        return found, ends

    found, ends = results()
    assert ends["loop"] == (1, 1, True, 1.0) and ends["small"][:3] == (9, 9, False)
    monkeypatch.setattr(per_graph, "FEW_GRAPHS", 0)
    monkeypatch.setattr(per_graph, "MOST_VERTICES", 2)
    assert results() == (pytest.approx(found, abs=1e-9), ends)
    vertices = G.graph_vertices(graphs, ["snapshot"])
    buckets = {r.snapshot: r.buckets for r in per_graph.PerGraph(vertices, ["snapshot"]).large.collect()}
    assert buckets == {"small": 5, "chain": 2}
