"""Place centrality from vehicle GPS traces, as Spark DataFrame jobs.

GPS fixes are snapped to a grid of cells; consecutive fixes of a trajectory
become directed edges between cells, one graph per snapshot (position file).
Every graph operator works on many graphs at once: rows carry a graph key
(``snapshot``, or ``snapshot`` and ``split``) and every shuffle is on that key
plus a vertex, so one huge graph spreads over the cluster as well as many
small ones do.

Subpackages:

- ``functions``: Column expressions (grid snapping, number validation, seeded
  splits, tuple text).
- ``sources``: readers and parsers for position lines, score files and raw
  fixes.
- ``operators``: graph construction and the graph algorithms (PageRank,
  eigenvector centrality, bounded-hop betweenness, triangles, components),
  trajectories and score statistics.
- ``plans``: complete jobs over a folder of tables: resumable metric runs, the
  result store, the place summary.
- ``streaming``: Structured Streaming versions of ingest, edge building and
  per-file PageRank.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
