"""Jobs compared with their reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from cellgraph.plans import centrality, fixes, positions, results
from compare import assert_same

CASES = {
    "parse_position_lines": (positions.parse_position_lines, positions.PARSE_POSITION_LINES_SQL),
    "position_line_errors": (positions.position_line_errors, positions.POSITION_LINE_ERRORS_SQL),
    "strict_position_check": (positions.strict_position_check, positions.STRICT_POSITION_CHECK_SQL),
    "list_snapshots": (positions.list_snapshots, positions.LIST_SNAPSHOTS_SQL),
    "position_edges": (positions.position_edges, positions.POSITION_EDGES_SQL),
    "graph_vertices": (positions.graph_vertices, positions.GRAPH_VERTICES_SQL),
    "graph_sizes": (positions.graph_sizes, positions.GRAPH_SIZES_SQL),
    "edge_splits": (positions.edge_splits, positions.EDGE_SPLITS_SQL),
    "split_graph_sizes": (positions.split_graph_sizes, positions.SPLIT_GRAPH_SIZES_SQL),
    "sample_split_edges": (positions.sample_split_edges, positions.SAMPLE_SPLIT_EDGES_SQL),
    "transition_weights": (positions.transition_weights, positions.TRANSITION_WEIGHTS_SQL),
    "cell_centers": (positions.cell_centers, positions.CELL_CENTERS_SQL),
    "cell_centers_wrapped": (positions.cell_centers_wrapped, positions.CELL_CENTERS_WRAPPED_SQL),
    "snap_fixes_to_grid": (fixes.snap_fixes_to_grid, fixes.SNAP_FIXES_TO_GRID_SQL),
    "fix_cells_by_zone": (fixes.fix_cells_by_zone, fixes.FIX_CELLS_BY_ZONE_SQL),
    "lag_cells": (fixes.lag_cells, fixes.LAG_CELLS_SQL),
    "trajectory_edges": (fixes.trajectory_edges, fixes.TRAJECTORY_EDGES_SQL),
    "fixes_to_position_files": (fixes.fixes_to_position_files, fixes.FIXES_TO_POSITION_FILES_SQL),
    "parse_score_lines": (results.parse_score_lines, results.PARSE_SCORE_LINES_SQL),
    "score_history": (results.score_history, results.SCORE_HISTORY_SQL),
    "first_snapshots": (results.first_snapshots, results.FIRST_SNAPSHOTS_SQL),
    "score_stats": (results.score_stats, results.SCORE_STATS_SQL),
    "merge_metric_stats": (results.merge_metric_stats, results.MERGE_METRIC_STATS_SQL),
    "centrality_summary": (results.centrality_summary, results.CENTRALITY_SUMMARY_SQL),
    "most_central_places": (results.most_central_places, results.MOST_CENTRAL_PLACES_SQL),
    "merge_split_partials": (results.merge_split_partials, results.MERGE_SPLIT_PARTIALS_SQL),
    "pending_snapshots": (results.pending_snapshots, results.PENDING_SNAPSHOTS_SQL),
    "pending_splits": (results.pending_splits, results.PENDING_SPLITS_SQL),
    "incomplete_outputs": (results.incomplete_outputs, results.INCOMPLETE_OUTPUTS_SQL),
    "eigenvector_report_history": (results.eigenvector_report_history, results.EIGENVECTOR_REPORT_HISTORY_SQL),
    "metric_rank_agreement": (results.metric_rank_agreement, results.METRIC_RANK_AGREEMENT_SQL),
    "place_map_layers": (results.place_map_layers, results.PLACE_MAP_LAYERS_SQL),
    "triangle_count": (centrality.triangle_count, centrality.TRIANGLE_COUNT_SQL),
    "triangle_totals": (centrality.triangle_totals, centrality.TRIANGLE_TOTALS_SQL),
    "connected_components": (centrality.connected_components, centrality.CONNECTED_COMPONENTS_SQL),
    "pagerank": (centrality.pagerank, centrality.PAGERANK_SQL),
    "k_betweenness_undirected": (centrality.k_betweenness_undirected, centrality.K3_BETWEENNESS_UNDIRECTED_SQL),
    "split_betweenness": (centrality.split_betweenness, centrality.SPLIT_BETWEENNESS_SQL),
    "split_betweenness_quality": (centrality.split_betweenness_quality, centrality.SPLIT_BETWEENNESS_QUALITY_SQL),
    "betweenness_source_batches": (centrality.betweenness_source_batches, centrality.BETWEENNESS_SOURCE_BATCHES_SQL),
    "k_betweenness_directed": (centrality.k_betweenness_directed, centrality.K3_BETWEENNESS_DIRECTED_SQL),
    "split_betweenness_directed": (centrality.split_betweenness_directed, centrality.SPLIT_BETWEENNESS_DIRECTED_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, tables, name):
    job, sql = CASES[name]
    assert_same(job(spark, tables), sql, tables)
