"""Centrality and structure jobs over every snapshot graph of a folder's position lines."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgraph.functions.grid import CITY_FINE
from cellgraph.operators import graph as G
from cellgraph.operators.betweenness import betweenness_by_batch, k_betweenness, whole_scores
from cellgraph.operators.components import component_sizes as _component_sizes
from cellgraph.operators.components import connected_components as _components
from cellgraph.operators.eigenvector import eigenvector_report
from cellgraph.operators.pagerank import pagerank as _pagerank
from cellgraph.operators.stats import top_per_group
from cellgraph.operators.tree_folding import exact_betweenness
from cellgraph.operators.triangles import triangle_count as _triangles
from cellgraph.operators.triangles import triangle_totals as _triangle_totals
from cellgraph.plans.positions import snapshot_edges
from cellgraph.session import scratch_folder
from cellgraph.sources import positions as P
from cellgraph.sources import tables

# Scores closer than this count as equal.
SAME_SCORE = 1e-9


def _edges(spark: SparkSession, root: str, forward: bool = False) -> DataFrame:
    return snapshot_edges(spark, root, forward).persist(StorageLevel.MEMORY_AND_DISK)


def split_betweenness_scores(edges: DataFrame, k: int = 3, directed: bool = False, n: int = 20, seed: int = 12) -> DataFrame:
    """Betweenness averaged over the seeded edge splits of each snapshot.

    Each ``(snapshot, split)`` is its own graph; ``n_splits`` counts the split
    graphs holding a vertex, and ``score`` is the mean over those, not over
    ``n``.  Every vertex of the full graph lies in at least one split graph.
    """
    per_split = k_betweenness(G.with_splits(edges, n, seed), k=k, keys=G.SNAPSHOT_SPLIT, directed=directed)
    return per_split.groupBy("snapshot", "vertex").agg(
        F.avg("score").alias("score"), F.count(F.lit(1)).cast("int").alias("n_splits")
    )


def pagerank(spark: SparkSession, root: str) -> DataFrame:
    return _pagerank(_edges(spark, root), tol=1e-4, reset=0.15)


def pagerank_forward(spark: SparkSession, root: str) -> DataFrame:
    return _pagerank(_edges(spark, root, forward=True), tol=1e-4, reset=0.15)


def eigenvector_centrality(spark: SparkSession, root: str) -> DataFrame:
    scores, _ = eigenvector_report(_edges(spark, root))
    return scores


def eigenvector_weighted_by_id(spark: SparkSession, root: str) -> DataFrame:
    scores, _ = eigenvector_report(_edges(spark, root), weight="edge_id")
    return scores


def eigenvector_undirected(spark: SparkSession, root: str) -> DataFrame:
    scores, _ = eigenvector_report(_edges(spark, root), directed=False)
    return scores


def eigenvector_convergence(spark: SparkSession, root: str) -> DataFrame:
    _, report = eigenvector_report(_edges(spark, root))
    return report


def k_betweenness_undirected(spark: SparkSession, root: str) -> DataFrame:
    return k_betweenness(_edges(spark, root), k=3, directed=False)


def k_betweenness_directed(spark: SparkSession, root: str) -> DataFrame:
    return k_betweenness(_edges(spark, root), k=3, directed=True)


def betweenness_exact(spark: SparkSession, root: str) -> DataFrame:
    """Betweenness without a hop limit."""
    return exact_betweenness(_edges(spark, root))


def split_betweenness(spark: SparkSession, root: str) -> DataFrame:
    return split_betweenness_scores(_edges(spark, root), k=3, directed=False)


def split_betweenness_directed(spark: SparkSession, root: str) -> DataFrame:
    return split_betweenness_scores(_edges(spark, root), k=3, directed=True)


def score_comparison(whole: DataFrame, split: DataFrame) -> DataFrame:
    """Per snapshot, how far the ``score`` of ``split`` departs from that of ``whole``.

    ``n_missed`` counts vertices that only ``whole`` scores above 0.  The
    correlation is null where either side scores all vertices the same.
    """
    both = whole.select("snapshot", "vertex", F.col("score").alias("whole")).join(
        split.select("snapshot", "vertex", F.col("score").alias("split")), ["snapshot", "vertex"]
    )
    per = both.groupBy("snapshot").agg(
        F.count(F.lit(1)).alias("n_vertices"),
        F.sum("whole").alias("whole_total"),
        F.sum("split").alias("split_total"),
        F.count_if((F.col("whole") > 0) & (F.col("split") == 0)).alias("n_missed"),
        F.least(F.max("whole") - F.min("whole"), F.max("split") - F.min("split")).alias("range"),
        F.covar_pop("whole", "split").alias("covariance"),
        (F.stddev_pop("whole") * F.stddev_pop("split")).alias("spread"),
    )
    correlation = F.when(F.col("range") >= SAME_SCORE, F.col("covariance") / F.col("spread"))
    return per.select("snapshot", "n_vertices", "whole_total", "split_total", "n_missed", correlation.alias("correlation"))


def split_betweenness_quality(spark: SparkSession, root: str) -> DataFrame:
    """How far betweenness averaged over edge splits departs from that of the whole graph, per snapshot."""
    edges = _edges(spark, root)
    return score_comparison(k_betweenness(edges, k=3), split_betweenness_scores(edges, k=3))


def betweenness_source_batches(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Three-hop betweenness in 20 batches of source places, checked against the scores computed at once.

    Vertices whose two scores differ are written to ``out``, by default a new
    folder under the checkpoint folder, with both scores.
    """
    edges = _edges(spark, root)
    shares = betweenness_by_batch(edges, k=3, source_batches=20)
    summed = whole_scores(shares, G.graph_vertices(edges)).withColumnRenamed("score", "batched")
    at_once = k_betweenness(edges, k=3)
    differ = F.abs(F.col("batched") - F.col("score")) > SAME_SCORE * F.greatest(F.lit(1.0), "score")
    at_once.join(summed, ["snapshot", "vertex"]).where(differ).write.mode("overwrite").parquet(
        out or f"{scratch_folder(spark, 'batch-check')}/differences"
    )
    return shares.select("snapshot", "batch", "vertex", "score")


def sample_split_betweenness(spark: SparkSession, root: str) -> DataFrame:
    """Three-hop betweenness on split 0 of the first position file's edges."""
    lines = tables.position_lines(spark, root)
    first = P.first_snapshots(lines.select("file_name"), 1)
    chosen = lines.join(first, lines["file_name"] == first["snapshot"], "left_semi")
    edges = G.position_edges(P.parse_positions(chosen))
    sample = G.sample_split(edges, split=0)
    return k_betweenness(sample, k=3, directed=False).select("vertex", "score")


def triangle_count(spark: SparkSession, root: str) -> DataFrame:
    return _triangles(_edges(spark, root))


def triangle_totals(spark: SparkSession, root: str) -> DataFrame:
    return _triangle_totals(_edges(spark, root))


def connected_components(spark: SparkSession, root: str) -> DataFrame:
    return _components(_edges(spark, root))


def component_sizes(spark: SparkSession, root: str) -> DataFrame:
    edges = _edges(spark, root)
    return _component_sizes(edges, _components(edges))


def largest_component_share(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot: component count, vertex count, and the largest component's label, size and share."""
    edges = _edges(spark, root)
    sizes = _component_sizes(edges, _components(edges))
    per = sizes.groupBy("snapshot").agg(
        F.count(F.lit(1)).alias("n_components"),
        F.sum("n_vertices").alias("n_vertices"),
        F.max_by(F.struct("component", "n_vertices"), F.struct("n_vertices", -F.col("component"))).alias("_top"),
    )
    return per.select(
        "snapshot",
        "n_components",
        F.col("n_vertices").cast("bigint").alias("n_vertices"),
        F.col("_top.component").alias("largest_component"),
        F.col("_top.n_vertices").alias("largest_size"),
        (F.col("_top.n_vertices") / F.col("n_vertices")).alias("share"),
    )


def snapshot_top_places(spark: SparkSession, root: str) -> DataFrame:
    """The ten highest PageRank places of each snapshot, with cell centres."""
    scores = _pagerank(_edges(spark, root), tol=1e-4, reset=0.15)
    top = top_per_group(scores, ["snapshot"], [F.col("score").desc(), F.col("vertex").asc()], n=10)
    return top.select(
        "snapshot",
        "rank",
        "vertex",
        "score",
        CITY_FINE.center_lon("vertex").alias("lon"),
        CITY_FINE.center_lat("vertex").alias("lat"),
    )


# Reference SQL (DuckDB, tables as views under their names) stating what some
# of the jobs above return, used by the tests to check them on real tables.
def _with_edges(body: str) -> str:
    from cellgraph.plans.positions import VALID_POSITIONS_SQL

    return VALID_POSITIONS_SQL + body


TRIANGLE_COUNT_SQL = _with_edges("""
, simple AS (SELECT DISTINCT snapshot, least(src, dst) AS a, greatest(src, dst) AS b FROM edges WHERE src <> dst)
, triangles AS (
    SELECT e1.snapshot, e1.a, e1.b, e2.b AS c
    FROM simple e1 JOIN simple e2 ON e1.snapshot = e2.snapshot AND e1.b = e2.a
    JOIN simple e3 ON e3.snapshot = e1.snapshot AND e3.a = e1.a AND e3.b = e2.b
)
, per_vertex AS (
    SELECT snapshot, v AS vertex, count(*) AS n FROM (
        SELECT snapshot, a AS v FROM triangles UNION ALL SELECT snapshot, b FROM triangles
        UNION ALL SELECT snapshot, c FROM triangles
    ) GROUP BY 1, 2
)
SELECT v.snapshot, v.vertex, coalesce(p.n, 0) AS triangles
FROM vertices v LEFT JOIN per_vertex p USING (snapshot, vertex)
""")

TRIANGLE_TOTALS_SQL = TRIANGLE_COUNT_SQL.rsplit("SELECT v.snapshot", 1)[0] + """
SELECT g.snapshot, coalesce(t.n, 0) AS n_triangles
FROM (SELECT DISTINCT snapshot FROM edges) g
LEFT JOIN (SELECT snapshot, count(*) AS n FROM triangles GROUP BY 1) t USING (snapshot)
"""

CONNECTED_COMPONENTS_SQL = _with_edges("""
, links AS (SELECT snapshot, src AS a, dst AS b FROM edges UNION SELECT snapshot, dst, src FROM edges)
, reach AS (
    WITH RECURSIVE r(snapshot, vertex, root) AS (
        SELECT snapshot, vertex, vertex FROM vertices
        UNION
        SELECT r.snapshot, l.b, r.root FROM r JOIN links l ON l.snapshot = r.snapshot AND l.a = r.vertex
    )
    SELECT * FROM r
)
SELECT snapshot, vertex, min(root) AS component FROM reach GROUP BY snapshot, vertex
""")

PAGERANK_SQL = _with_edges("""
, weights AS (
    SELECT snapshot, src, dst, count(*) / any_value(outdeg) AS w FROM (
        SELECT snapshot, src, dst, count(*) OVER (PARTITION BY snapshot, src) AS outdeg FROM edges
    ) GROUP BY snapshot, src, dst
)
, deltas AS (
    WITH RECURSIVE d(snapshot, vertex, delta, round) AS (
        SELECT snapshot, vertex, 0.15::DOUBLE, 0 FROM vertices
        UNION ALL
        SELECT d.snapshot, w.dst, 0.85 * sum(d.delta * w.w), any_value(d.round) + 1
        FROM d JOIN weights w ON w.snapshot = d.snapshot AND w.src = d.vertex
        WHERE d.delta > 1e-4
        GROUP BY d.snapshot, w.dst
    )
    SELECT * FROM d
)
, ranks AS (SELECT snapshot, vertex, sum(delta) AS rank FROM deltas GROUP BY 1, 2)
SELECT snapshot, vertex, rank * count(*) OVER (PARTITION BY snapshot) / sum(rank) OVER (PARTITION BY snapshot) AS score
FROM ranks
""")

K3_BETWEENNESS_UNDIRECTED_SQL = _with_edges("""
, arcs AS (
    SELECT DISTINCT snapshot, src AS a, dst AS b FROM edges WHERE src <> dst
    UNION SELECT DISTINCT snapshot, dst, src FROM edges WHERE src <> dst
)
, paths AS (
    SELECT snapshot, a AS s, b AS t, 1 AS len, NULL::BIGINT AS x, NULL::BIGINT AS y FROM arcs
    UNION ALL
    SELECT e1.snapshot, e1.a, e2.b, 2, e1.b, NULL FROM arcs e1
    JOIN arcs e2 ON e2.snapshot = e1.snapshot AND e2.a = e1.b WHERE e2.b <> e1.a
    UNION ALL
    SELECT e1.snapshot, e1.a, e3.b, 3, e1.b, e2.b FROM arcs e1
    JOIN arcs e2 ON e2.snapshot = e1.snapshot AND e2.a = e1.b
    JOIN arcs e3 ON e3.snapshot = e1.snapshot AND e3.a = e2.b
    WHERE e2.b <> e1.a AND e3.b <> e1.a AND e3.b <> e1.b
)
, dist AS (SELECT snapshot, s, t, min(len) AS d FROM paths WHERE s < t GROUP BY 1, 2, 3)
, shortest AS (
    SELECT p.* FROM paths p JOIN dist USING (snapshot, s, t) WHERE p.len = dist.d
)
, sigma AS (SELECT snapshot, s, t, count(*) AS n FROM shortest GROUP BY 1, 2, 3)
, through AS (
    SELECT snapshot, s, t, v, count(*) AS n FROM (
        SELECT snapshot, s, t, x AS v FROM shortest WHERE x IS NOT NULL
        UNION ALL SELECT snapshot, s, t, y FROM shortest WHERE y IS NOT NULL
    ) GROUP BY 1, 2, 3, 4
)
, scores AS (
    SELECT th.snapshot, th.v AS vertex, sum(th.n / sg.n) AS score
    FROM through th JOIN sigma sg USING (snapshot, s, t) GROUP BY 1, 2
)
SELECT v.snapshot, v.vertex, coalesce(sc.score, 0.0) AS score
FROM vertices v LEFT JOIN scores sc USING (snapshot, vertex)
""")

SPLIT_BETWEENNESS_SQL = _with_edges("""
, split_edges AS (
    SELECT snapshot, src, dst,
        CAST(('0x' || substr(md5('12:' || CAST(edge_id AS VARCHAR)), 1, 8))::BIGINT % 20 AS INTEGER) AS split
    FROM edges
)
, split_vertices AS (
    SELECT DISTINCT snapshot, split, src AS vertex FROM split_edges
    UNION SELECT DISTINCT snapshot, split, dst FROM split_edges
)
, arcs AS (
    SELECT DISTINCT snapshot, split, src AS a, dst AS b FROM split_edges WHERE src <> dst
    UNION SELECT DISTINCT snapshot, split, dst, src FROM split_edges WHERE src <> dst
)
, paths AS (
    SELECT snapshot, split, a AS s, b AS t, 1 AS len, NULL::BIGINT AS x, NULL::BIGINT AS y FROM arcs
    UNION ALL
    SELECT e1.snapshot, e1.split, e1.a, e2.b, 2, e1.b, NULL FROM arcs e1
    JOIN arcs e2 ON e2.snapshot = e1.snapshot AND e2.split = e1.split AND e2.a = e1.b WHERE e2.b <> e1.a
    UNION ALL
    SELECT e1.snapshot, e1.split, e1.a, e3.b, 3, e1.b, e2.b FROM arcs e1
    JOIN arcs e2 ON e2.snapshot = e1.snapshot AND e2.split = e1.split AND e2.a = e1.b
    JOIN arcs e3 ON e3.snapshot = e1.snapshot AND e3.split = e1.split AND e3.a = e2.b
    WHERE e2.b <> e1.a AND e3.b <> e1.a AND e3.b <> e1.b
)
, dist AS (SELECT snapshot, split, s, t, min(len) AS d FROM paths WHERE s < t GROUP BY 1, 2, 3, 4)
, shortest AS (SELECT p.* FROM paths p JOIN dist USING (snapshot, split, s, t) WHERE p.len = dist.d)
, sigma AS (SELECT snapshot, split, s, t, count(*) AS n FROM shortest GROUP BY 1, 2, 3, 4)
, through AS (
    SELECT snapshot, split, s, t, v, count(*) AS n FROM (
        SELECT snapshot, split, s, t, x AS v FROM shortest WHERE x IS NOT NULL
        UNION ALL SELECT snapshot, split, s, t, y FROM shortest WHERE y IS NOT NULL
    ) GROUP BY 1, 2, 3, 4, 5
)
, split_scores AS (
    SELECT th.snapshot, th.split, th.v AS vertex, sum(th.n / sg.n) AS score
    FROM through th JOIN sigma sg USING (snapshot, split, s, t) GROUP BY 1, 2, 3
)
, per_split AS (
    SELECT v.snapshot, v.split, v.vertex, coalesce(sc.score, 0.0) AS score
    FROM split_vertices v LEFT JOIN split_scores sc USING (snapshot, split, vertex)
)
SELECT snapshot, vertex, avg(score) AS score, CAST(count(*) AS INTEGER) AS n_splits
FROM per_split GROUP BY snapshot, vertex
""")

K3_BETWEENNESS_DIRECTED_SQL = (
    K3_BETWEENNESS_UNDIRECTED_SQL.replace(
        """    SELECT DISTINCT snapshot, src AS a, dst AS b FROM edges WHERE src <> dst
    UNION SELECT DISTINCT snapshot, dst, src FROM edges WHERE src <> dst""",
        """    SELECT DISTINCT snapshot, src AS a, dst AS b FROM edges WHERE src <> dst""",
    ).replace("FROM paths WHERE s < t GROUP BY", "FROM paths WHERE s <> t GROUP BY")
)

SPLIT_BETWEENNESS_DIRECTED_SQL = (
    SPLIT_BETWEENNESS_SQL.replace(
        """    SELECT DISTINCT snapshot, split, src AS a, dst AS b FROM split_edges WHERE src <> dst
    UNION SELECT DISTINCT snapshot, split, dst, src FROM split_edges WHERE src <> dst""",
        """    SELECT DISTINCT snapshot, split, src AS a, dst AS b FROM split_edges WHERE src <> dst""",
    ).replace("FROM paths WHERE s < t GROUP BY", "FROM paths WHERE s <> t GROUP BY")
)

SPLIT_BETWEENNESS_QUALITY_SQL = f"""
WITH on_whole AS ({K3_BETWEENNESS_UNDIRECTED_SQL}), on_splits AS ({SPLIT_BETWEENNESS_SQL}), both_scores AS (
    SELECT snapshot, on_whole.score AS whole, on_splits.score AS split FROM on_whole JOIN on_splits USING (snapshot, vertex)
)
SELECT snapshot, count(*) AS n_vertices, sum(whole) AS whole_total, sum(split) AS split_total,
    count(*) FILTER (whole > 0 AND split = 0) AS n_missed,
    CASE WHEN max(whole) - min(whole) >= 1e-9 AND max(split) - min(split) >= 1e-9 THEN corr(whole, split) END AS correlation
FROM both_scores GROUP BY snapshot
"""

BETWEENNESS_SOURCE_BATCHES_SQL = (
    K3_BETWEENNESS_UNDIRECTED_SQL.split(", scores AS (")[0].replace("FROM paths WHERE s < t GROUP BY", "FROM paths WHERE s <> t GROUP BY")
    + """
SELECT th.snapshot, CAST(('0x' || substr(md5('12:' || CAST(s AS VARCHAR)), 1, 8))::BIGINT % 20 AS INTEGER) AS batch,
    th.v AS vertex, sum(th.n / sg.n) / 2 AS score
FROM through th JOIN sigma sg USING (snapshot, s, t) GROUP BY 1, 2, 3
"""
)
