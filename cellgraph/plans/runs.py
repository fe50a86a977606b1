"""Resumable metric runs over position files.

A run lists the position files in name order (optionally only the first ``n``)
and leaves out the results that its store has as done with the same parameters.  The lines of
all other files are validated once, for all metrics: invalid ones go to the
quarantine, the rest become edges.

Snapshots are then scored in groups of bounded size, and every group is stored and
recorded before the next one begins.  Betweenness is computed for each split of
a snapshot's edges on its own, in such groups too, and averaged once all splits are stored.
So a run that was stopped at any point loses one group at most.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgraph.functions.splits import DEFAULT_SEED, DEFAULT_SPLITS
from cellgraph.operators import graph as G
from cellgraph.operators.betweenness import k_betweenness
from cellgraph.operators.components import connected_components
from cellgraph.operators.eigenvector import eigenvector_report
from cellgraph.operators.iterate import union_all
from cellgraph.operators.pagerank import pagerank
from cellgraph.operators.stats import score_stats
from cellgraph.operators.triangles import triangle_count
from cellgraph.plans.results import place_summary, read_summary_csv, write_summary_csv
from cellgraph.plans.store import BEGUN, ResultStore, Unit, params_text
from cellgraph.session import Workspace, scratch_folder, small_table
from cellgraph.sources import folders, tables
from cellgraph.sources import positions as P

PAGERANK = "pageRank"
EIGEN = "eigen"
BETWEENNESS = "betweenness"
TRIANGLES = "triangleCounting"
COMPONENTS = "connectedComponents"
ALL_METRICS = [PAGERANK, EIGEN, BETWEENNESS, TRIANGLES, COMPONENTS]
CENTRALITIES = [EIGEN, PAGERANK, BETWEENNESS]

# Edges that are scored together before their results are stored.
GROUP_EDGES = 2_000_000_000


@dataclass
class RunSettings:
    tol: float = 1e-4
    k: int = 3
    n_splits: int = DEFAULT_SPLITS
    seed: int = DEFAULT_SEED
    eigen_tol: float = 1e-6
    eigen_max_iter: int = 100
    group_edges: int = GROUP_EDGES

    def params(self, metric: str) -> str:
        if metric == PAGERANK:
            return params_text(tol=self.tol)
        if metric == EIGEN:
            return params_text(tol=self.eigen_tol, max_iter=self.eigen_max_iter)
        if metric == BETWEENNESS:
            return params_text(k=self.k, n=self.n_splits, seed=self.seed)
        return params_text()


def _groups(units: list[Unit], size: Callable[[Unit], float], most: float) -> Iterator[list[Unit]]:
    """The units in their order, in groups of up to ``most`` in size; a larger unit is a group of its own."""
    group, held = [], 0.0
    for unit in units:
        if group and held + size(unit) > most:
            yield group
            group, held = [], 0.0
        group.append(unit)
        held += size(unit)
    if group:
        yield group


def _edges_of(edges: DataFrame, units: list[Unit]) -> DataFrame:
    return edges.where(F.col("snapshot").isin([snapshot for snapshot, _ in units]))


def _score(store: ResultStore, metric: str, settings: RunSettings, units: list[Unit], edges: DataFrame) -> None:
    """Computes and stores one metric for a group of snapshots."""
    edges, attr, value = _edges_of(edges, units), "edge_id", "score"
    out = edges
    if metric == PAGERANK:
        scores, out, attr = pagerank(edges, tol=settings.tol), G.transition_weights(edges), "weight"
    elif metric == EIGEN:
        scores, report = eigenvector_report(edges, tol=settings.eigen_tol, max_iter=settings.eigen_max_iter)
        store.add_report(report)
    elif metric == BETWEENNESS:
        splits = store.split_scores(metric, [(snapshot, j) for snapshot, _ in units for j in range(settings.n_splits)])
        merged = splits.groupBy("snapshot", "vertex").agg((F.sum("score") / F.count(F.lit(1))).alias("score"))
        every = G.graph_vertices(edges).join(merged, ["snapshot", "vertex"], "full")
        scores = every.select("snapshot", "vertex", F.coalesce("score", F.lit(0.0)).alias("score"))
    elif metric == TRIANGLES:
        scores, value = triangle_count(edges), "triangles"
    elif metric == COMPONENTS:
        scores, value = connected_components(edges), "component"
    else:
        raise ValueError(f"unknown metric {metric}")
    store.write(metric, settings.params(metric), units, scores, value, out, attr)


def _score_splits(store: ResultStore, settings: RunSettings, units: list[Unit], edges: DataFrame) -> None:
    """Computes and stores betweenness for a group of splits."""
    chosen = F.broadcast(small_table(edges.sparkSession, units, "snapshot string, split int"))
    own = G.with_splits(_edges_of(edges, units), settings.n_splits, settings.seed).join(chosen, ["snapshot", "split"], "left_semi")
    scores = k_betweenness(own, k=settings.k, keys=G.SNAPSHOT_SPLIT, directed=False)
    store.write(BETWEENNESS, settings.params(BETWEENNESS), units, scores, "score", own, "edge_id")


def run_metrics(
    spark: SparkSession,
    lines: DataFrame,
    store_root: str,
    metrics: list[str],
    settings: RunSettings | None = None,
    limit: int | None = None,
) -> ResultStore:
    """Computes and stores ``metrics`` for every position file that is not done yet.

    ``lines`` has ``file_name, line_no, line``; ``limit`` takes only the first files in name order.
    """
    settings, store = settings or RunSettings(), ResultStore(spark, store_root)
    names = sorted(row.file_name for row in lines.select("file_name").distinct().collect())[:limit]
    done = {metric: store.done(metric, settings.params(metric)) for metric in metrics}
    todo = {metric: [(name, None) for name in names if (name, None) not in done[metric]] for metric in metrics}
    unfinished = sorted({name for units in todo.values() for name, _ in units})
    if not unfinished:
        return store

    work = Workspace(spark, "run")
    checked = work.keep(P.checked_lines(lines.where(F.col("file_name").isin(unfinished))), "checked")
    store.add_quarantine(unfinished, checked.where("reason IS NOT NULL").select("snapshot", "line_no", "reason", "field", "line"))
    edges = G.position_edges(checked.where("reason IS NULL"))
    held = dict(edges.groupBy("snapshot").count().collect())
    for metric in metrics:
        if metric == BETWEENNESS:
            splits = [(name, j) for name, _ in todo[metric] for j in range(settings.n_splits) if (name, j) not in done[metric]]
            for group in _groups(splits, lambda unit: held.get(unit[0], 0) / settings.n_splits, settings.group_edges):
                _score_splits(store, settings, group, edges)
        for group in _groups(todo[metric], lambda unit: held.get(unit[0], 0), settings.group_edges):
            _score(store, metric, settings, group, edges)
    work.drop("checked")
    return store


def rescore(spark: SparkSession, lines: DataFrame, store_root: str, metric: str, settings: RunSettings) -> None:
    """Computes a metric for every position file in ``lines`` and replaces what the store has of it."""
    names = [(row.file_name, None) for row in lines.select("file_name").distinct().collect()]
    if names:
        ResultStore(spark, store_root).record(metric, settings.params(metric), names, BEGUN)
        run_metrics(spark, lines, store_root, [metric], settings)


def stored_scores(store: ResultStore, metric: str, settings: RunSettings | None = None) -> DataFrame:
    """``snapshot, vertex, score`` of every result that is done with these settings."""
    return store.scores(metric, (settings or RunSettings()).params(metric)).drop("computed")


def _long_table(store: ResultStore, metrics: list[str], settings: RunSettings) -> DataFrame:
    """``metric, snapshot, vertex, score, computed`` of all results."""
    return union_all([store.scores(m, settings.params(m)).select(F.lit(m).alias("metric"), "*") for m in metrics])


def _single(spark: SparkSession, root: str, store_root: str | None, limit: int | None, metric: str, **settings) -> DataFrame:
    store_root, chosen = store_root or scratch_folder(spark, f"{metric}-run"), RunSettings(**settings)
    store = run_metrics(spark, tables.position_lines(spark, root), store_root, [metric], chosen, limit)
    return stored_scores(store, metric, chosen)


def pagerank_run(spark: SparkSession, root: str, store_root: str | None = None, limit: int | None = None, tol: float = 1e-4) -> DataFrame:
    """Stores PageRank for every position file not yet done; returns all stored scores."""
    return _single(spark, root, store_root, limit, PAGERANK, tol=tol)


def eigenvector_run(spark: SparkSession, root: str, store_root: str | None = None, limit: int | None = None) -> DataFrame:
    """Stores eigenvector centrality and its convergence report for every position file not yet done."""
    return _single(spark, root, store_root, limit, EIGEN)


def betweenness_run(spark: SparkSession, root: str, store_root: str | None = None, limit: int | None = None, k: int = 3) -> DataFrame:
    """Stores betweenness within ``k`` hops, averaged over edge splits, for every position file not yet done."""
    return _single(spark, root, store_root, limit, BETWEENNESS, k=k)


def triangle_count_run(spark: SparkSession, root: str, store_root: str | None = None, limit: int | None = None) -> DataFrame:
    """Stores triangle counts per place for every position file not yet done."""
    return _single(spark, root, store_root, limit, TRIANGLES).select("snapshot", "vertex", F.col("score").cast("bigint").alias("triangles"))


def connected_components_run(spark: SparkSession, root: str, store_root: str | None = None, limit: int | None = None) -> DataFrame:
    """Stores component labels for every position file not yet done."""
    return _single(spark, root, store_root, limit, COMPONENTS).select("snapshot", "vertex", F.col("score").cast("bigint").alias("component"))


def metrics_run(
    spark: SparkSession, root: str, store_root: str | None = None, limit: int | None = None, k: int = 3, tol: float = 1e-4
) -> DataFrame:
    """Runs all five metrics in one job; returns ``metric, snapshot, vertex, score``."""
    store_root, settings = store_root or scratch_folder(spark, "metrics-run"), RunSettings(k=k, tol=tol)
    store = run_metrics(spark, tables.position_lines(spark, root), store_root, ALL_METRICS, settings, limit)
    return _long_table(store, ALL_METRICS, settings).drop("computed")


def resume_store(spark: SparkSession, lines: DataFrame, store_root: str, settings: RunSettings | None = None) -> DataFrame:
    """Completes a store that earlier runs left half done, also one without a manifest.

    Results and betweenness splits with both folders complete are kept as they are.
    All others are computed for the position files in ``lines``; broken folders are moved aside.
    Returns ``metric, snapshot, vertex, score, computed``, where ``computed`` is false for results that were kept.
    """
    settings, store = settings or RunSettings(), ResultStore(spark, store_root)
    for metric in ALL_METRICS:
        store.take_over(metric, settings.params(metric))
    run_metrics(spark, lines, store_root, ALL_METRICS, settings)
    return _long_table(store, ALL_METRICS, settings)


def ingest_position_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes all 16 typed fields partitioned by snapshot and quarantines invalid lines.

    Each rerun replaces both tables.  Returns the written table's keys and ids.
    """
    out = out or scratch_folder(spark, "positions")
    lines = tables.position_lines(spark, root)
    P.parse_positions(lines).write.mode("overwrite").partitionBy("snapshot").parquet(f"{out}/positions")
    P.position_errors(lines).write.mode("overwrite").partitionBy("snapshot").parquet(f"{out}/quarantine")
    written = spark.read.schema(P.POSITION_SCHEMA).parquet(f"{out}/positions")
    return written.select("snapshot", "line_no", "id", "taxi_id", "vertex", "lagged_vertex")


def summarise_run(spark: SparkSession, lines: DataFrame, out: str, settings: RunSettings | None = None, limit: int | None = None) -> DataFrame:
    """Scores every snapshot by three centralities and summarises each place over time.

    Results are stored under ``<out>/store``, and the places as CSV under ``<out>/summary.csv``.
    The summary is built from the stored files alone.
    """
    settings = settings or RunSettings()
    store = run_metrics(spark, lines, f"{out}/store", CENTRALITIES, settings, limit)
    write_summary_csv(place_summary(score_stats(_long_table(store, CENTRALITIES, settings))), f"{out}/summary.csv")
    return read_summary_csv(spark, f"{out}/summary.csv")


def centrality_summary_from_positions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The place summary of all position lines of a folder of tables."""
    return summarise_run(spark, tables.position_lines(spark, root), out or scratch_folder(spark, "summary"))


def folder_run(spark: SparkSession, positions: str, out: str, k: int = 3, tol: float = 1e-4, limit: int | None = None) -> DataFrame:
    """The place summary of a folder of position files, or of its first ``limit`` files in name order.

    A rerun with the same ``out`` computes only what is missing, or all anew for another ``k`` or ``tol``.
    """
    return summarise_run(spark, folders.numbered_lines(spark, positions), out, RunSettings(k=k, tol=tol), limit)
