"""Jobs over a stored result store: history, statistics, the place summary and resume checks.

The store is given as two tables: ``score_lines`` (the lines of the stored
files) and ``result_files`` (the listing).  Only committed files count, so an
attempt left under ``_temporary`` by a stopped write is never read.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgraph.functions.grid import CITY_FINE, UNITS_PER_DEGREE, degree_units, floor_div
from cellgraph.operators.graph import graph_vertices
from cellgraph.operators.stats import SUMMARY_METRICS, centred_ranks, score_stats as _score_stats, side_by_side, top_per_group
from cellgraph.plans.positions import snapshot_edges
from cellgraph.session import Workspace, scratch_folder
from cellgraph.sources import scores as S
from cellgraph.sources import tables

SUMMARY_COLUMNS = ["vertex", "ei_mean", "ei_sd", "pr_mean", "pr_sd", "bt_mean", "bt_sd", "lon", "lat"]


def _history(spark: SparkSession, root: str, metrics=S.METRICS) -> DataFrame:
    return S.score_history(tables.score_lines(spark, root), tables.result_files(spark, root), metrics)


def parse_score_lines(spark: SparkSession, root: str) -> DataFrame:
    return S.parse_score_lines(tables.score_lines(spark, root))


def score_history(spark: SparkSession, root: str) -> DataFrame:
    return _history(spark, root)


def first_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return S.first_committed(tables.result_files(spark, root), 16)


def score_matrix(spark: SparkSession, root: str, metric: str = "pageRank", n: int = 16) -> DataFrame:
    """One row per vertex, one column ``sNN`` per snapshot ordinal of the metric's first ``n``."""
    firsts = S.first_committed(tables.result_files(spark, root), n, [metric])
    history = _history(spark, root, [metric]).join(firsts, ["metric", "snapshot"])
    names = [f"s{i:02d}" for i in range(1, n + 1)]
    labelled = history.withColumn("col", F.format_string("s%02d", F.col("ordinal")))
    return labelled.groupBy("vertex").pivot("col", names).agg(F.first("score"))


def score_stats(spark: SparkSession, root: str) -> DataFrame:
    history = _history(spark, root, [m for m, _ in SUMMARY_METRICS])
    return _score_stats(history)


def merge_metric_stats(spark: SparkSession, root: str) -> DataFrame:
    return side_by_side(score_stats(spark, root))


def with_centres(df: DataFrame, wrap_last_column: bool = False) -> DataFrame:
    return df.withColumns(
        {
            "lon": CITY_FINE.center_lon("vertex", wrap_last_column=wrap_last_column),
            "lat": CITY_FINE.center_lat("vertex"),
        }
    )


def place_summary(stats: DataFrame, wrap_last_column: bool = False) -> DataFrame:
    """Summary rows ordered by vertex: three metrics' means and deviations with cell centres."""
    return with_centres(side_by_side(stats), wrap_last_column).select(*SUMMARY_COLUMNS).orderBy("vertex")


SUMMARY_SCHEMA = (
    "vertex bigint, ei_mean double, ei_sd double, pr_mean double, pr_sd double, bt_mean double, bt_sd double, lon double, lat double"
)
SUMMARY_HEADER = ",".join(SUMMARY_COLUMNS)


def write_summary_csv(summary: DataFrame, path: str) -> None:
    """Writes one CSV table with a header row and empty fields for nulls.

    Rows are range partitioned by vertex, so the part files, joined in name
    order, are one CSV file: only the first begins with the header.
    """
    fields = F.to_csv(F.struct(*SUMMARY_COLUMNS), {"nullValue": "", "emptyValue": ""})
    rows = summary.select(F.lit(1).alias("place"), "vertex", fields.alias("line"))
    header = summary.sparkSession.range(1).select(F.lit(0).alias("place"), F.lit(None).cast("bigint").alias("vertex"), F.lit(SUMMARY_HEADER).alias("line"))
    header.unionByName(rows).orderBy("place", "vertex").select("line").write.mode("overwrite").text(path)


def read_summary_csv(spark: SparkSession, path: str) -> DataFrame:
    rows = spark.read.text(path).where(F.col("value") != SUMMARY_HEADER)
    return rows.select(F.from_csv("value", SUMMARY_SCHEMA, {"nullValue": ""}).alias("row")).select("row.*").orderBy("vertex")


def _saved(summary: DataFrame, out: str | None) -> DataFrame:
    """The summary as read back from the CSV at ``out``, by default in a new folder under the checkpoint folder."""
    spark = summary.sparkSession
    path = out or f"{scratch_folder(spark, 'summary')}/summary.csv"
    write_summary_csv(summary, path)
    return read_summary_csv(spark, path)


def centrality_summary(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The place summary over all committed snapshots, saved as CSV."""
    return _saved(place_summary(score_stats(spark, root)), out)


def reference_mode_stats(spark: SparkSession, root: str, n: int = 16, bt_limit: int = 6) -> DataFrame:
    """Statistics under the compatibility rules of the place summary.

    Each metric uses its first ``n`` committed snapshots; betweenness
    statistics use only ordinals up to ``bt_limit``, but a vertex seen only in
    later betweenness files keeps a row (with null statistics).
    """
    metrics = [m for m, _ in SUMMARY_METRICS]
    firsts = S.first_committed(tables.result_files(spark, root), n, metrics)
    history = _history(spark, root, metrics).join(firsts, ["metric", "snapshot"])
    masked = history.withColumn(
        "score",
        F.when((F.col("metric") != "betweenness") | (F.col("ordinal") <= bt_limit), F.col("score")).otherwise(
            F.lit(float("nan"))
        ),
    )
    return _score_stats(masked)


def centrality_summary_reference_mode(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The place summary under the compatibility rules, saved as CSV."""
    return _saved(place_summary(reference_mode_stats(spark, root), wrap_last_column=True), out)


def most_central_places(spark: SparkSession, root: str) -> DataFrame:
    """Per metric, the ten vertices with the highest mean score over time."""
    stats = score_stats(spark, root).where(F.col("mean").isNotNull())
    top = top_per_group(stats, ["metric"], [F.col("mean").desc(), F.col("vertex").asc()], n=10)
    return with_centres(top).select("metric", "rank", "vertex", "n", "mean", "sd", "lon", "lat")


def eigenvector_report_history(spark: SparkSession, root: str) -> DataFrame:
    """How every stored eigenvector run ended for each of its snapshots, from its last progress report.

    An eigenvalue near 0, or a run that has not converged, marks scores that
    carry no meaning.
    """
    reports = tables.eigen_updates(spark, root)
    last = reports.groupBy("run_id", "snapshot").agg(
        F.max_by(F.struct("n_vertices", "update_no", "change", "tol", "norm", "written_at"), "update_no").alias("last")
    )
    settled = ~F.isnan("last.change") & (F.col("last.change") <= F.col("last.tol"))
    return last.select(
        "run_id",
        "snapshot",
        "last.n_vertices",
        F.col("last.update_no").alias("iterations"),
        F.coalesce(settled, F.lit(False)).alias("converged"),
        F.col("last.norm").alias("eigenvalue"),
        F.col("last.written_at").alias("finished_at"),
    )


def rank_agreement(history: DataFrame) -> DataFrame:
    """Spearman's rank correlation of each two centralities, per snapshot, over the vertices that both score.

    ``history`` holds ``metric, snapshot, vertex, score``.  The correlation is
    null where either metric gives all those vertices the same score.
    """
    names = ["betweenness", "eigen", "pageRank"]
    one = F.max(F.col("score") + F.lit(0.0))
    scored = history.where(~F.isnan("score")).groupBy("snapshot", "vertex").pivot("metric", names).agg(one)
    pairs = F.array(
        *(
            F.struct(F.lit(a).alias("metric_a"), F.lit(b).alias("metric_b"), F.col(a).alias("a"), F.col(b).alias("b"))
            for a, b in combinations(names, 2)
        )
    )
    key = ["snapshot", "metric_a", "metric_b"]
    # Vertices with the same two scores, such as two zeros, are counted together from here on.
    both = (
        scored.select("snapshot", F.explode(pairs).alias("pair"))
        .select("snapshot", "pair.*")
        .where("a is not null and b is not null")
    )
    both = Workspace(history.sparkSession, "agreement").keep(both, "pairs")
    counted = both.groupBy(*key, "a", "b").agg(F.count(F.lit(1)).alias("n"))
    ranked = counted.join(centred_ranks(both, key, "a", "rank_a"), [*key, "a"]).join(centred_ranks(both, key, "b", "rank_b"), [*key, "b"])
    a, b, n = (F.col(c).cast("double") for c in ("rank_a", "rank_b", "n"))
    sums = ranked.groupBy(*key).agg(
        F.sum("n").alias("n_vertices"), F.sum(n * a * b).alias("ab"), F.sum(n * a * a).alias("aa"), F.sum(n * b * b).alias("bb")
    )
    spread = F.sqrt("aa") * F.sqrt("bb")
    return sums.select(*key, "n_vertices", F.when(spread > 0, F.col("ab") / spread).alias("agreement"))


def metric_rank_agreement(spark: SparkSession, root: str) -> DataFrame:
    """How well the stored centralities of each snapshot agree on which places are central."""
    return rank_agreement(_history(spark, root, [m for m, _ in SUMMARY_METRICS]))


MAP_TILE_UNITS = UNITS_PER_DEGREE // 100


def place_map_layers(spark: SparkSession, root: str) -> DataFrame:
    """The most central place in every map cell, for each grid in ``grid_zones`` as one zoom level.

    Places are matched to grids by the tile of 0.01 degrees they lie in, and to
    cells by whole 1e-12 degree units, so none is moved over a cell's edge.
    """
    places = merge_metric_stats(spark, root).select(
        "ei_mean", "pr_mean", "bt_mean", CITY_FINE.center_lon_units("vertex").alias("lon_u"), CITY_FINE.center_lat_units("vertex").alias("lat_u")
    )
    zones = tables.grid_zones(spark, root).select(
        "zone_id", "west", "south", "step", *(degree_units(c).alias(f"{c}_u") for c in ("west", "south", "east", "north", "step"))
    )

    def tile(units: str) -> Column:
        return floor_div(F.col(units), F.lit(MAP_TILE_UNITS))

    tiled = zones.withColumn("tile_x", F.explode(F.sequence(tile("west_u"), tile("east_u")))).withColumn(
        "tile_y", F.explode(F.sequence(tile("south_u"), tile("north_u")))
    )
    held = places.withColumns({"tile_x": tile("lon_u"), "tile_y": tile("lat_u")}).join(tiled, ["tile_x", "tile_y"]).where(
        "lon_u >= west_u and lon_u < east_u and lat_u >= south_u and lat_u < north_u"
    )
    step = F.col("step_u")
    cells = held.withColumns(
        {
            "col0": floor_div(F.col("lon_u") - F.col("west_u"), step),
            "row0": floor_div(F.col("lat_u") - F.col("south_u"), step),
            "n_cols": floor_div(F.col("east_u") - F.col("west_u") + step - F.lit(1), step),
        }
    )
    layers = cells.groupBy("zone_id", "west", "south", "step", "n_cols", "col0", "row0").agg(
        F.count(F.lit(1)).alias("n_places"), *(F.max(f"{m}_mean").alias(f"{m}_max") for m in ("ei", "pr", "bt"))
    )
    return layers.select(
        "zone_id",
        (F.col("row0") * F.col("n_cols") + F.col("col0") + F.lit(1)).alias("cell"),
        "n_places",
        "ei_max",
        "pr_max",
        "bt_max",
        (F.col("west") + (F.col("col0") + F.lit(0.5)) * F.col("step")).alias("lon"),
        (F.col("south") + (F.col("row0") + F.lit(0.5)) * F.col("step")).alias("lat"),
    )


def merged_split_partials(lines: DataFrame, listing: DataFrame, n_splits: int = S.N_SPLITS) -> DataFrame:
    """``snapshot, vertex, score_sum, n_splits, score`` for snapshots whose splits are all stored."""
    complete = (
        listing.where(F.col("path").rlike(r"^tmp/[^/]+_v_[0-9]+/part-00000$"))
        .select(
            F.regexp_extract("path", r"^tmp/([^/]+)_v_([0-9]+)/part-00000$", 1).alias("snapshot"),
            F.regexp_extract("path", r"^tmp/([^/]+)_v_([0-9]+)/part-00000$", 2).cast("int").alias("split"),
        )
        .where((F.col("split") >= 0) & (F.col("split") < n_splits))
        .groupBy("snapshot")
        .agg(F.countDistinct("split").alias("_n"))
        .where(F.col("_n") == n_splits)
        .select("snapshot")
    )
    parsed = S.parse_score_lines(lines.where(F.col("path").rlike(r"^tmp/[^/]+_v_[0-9]+/part-00000$")))
    parts = parsed.where(F.col("split").isNotNull()).join(complete, "snapshot", "left_semi")
    return parts.groupBy("snapshot", "vertex").agg(
        F.sum("score").alias("score_sum"),
        F.count(F.lit(1)).cast("int").alias("n_splits"),
    ).withColumn("score", F.col("score_sum") / F.col("n_splits"))


def merge_split_partials(spark: SparkSession, root: str) -> DataFrame:
    return merged_split_partials(tables.score_lines(spark, root), tables.result_files(spark, root))


def attach_split_scores(spark: SparkSession, root: str) -> DataFrame:
    """Merged split scores on the full snapshot graph; unscored vertices get 0."""
    merged = merge_split_partials(spark, root).select("snapshot", "vertex", "score")
    vertices = graph_vertices(snapshot_edges(spark, root)).join(
        merged.select("snapshot").distinct(), "snapshot", "left_semi"
    ).withColumn("in_graph", F.lit(True))
    joined = vertices.join(merged, ["snapshot", "vertex"], "full")
    return joined.select(
        "snapshot",
        "vertex",
        F.coalesce("score", F.lit(0.0)).alias("score"),
        F.coalesce("in_graph", F.lit(False)).alias("in_graph"),
    )


def _done_outputs(listing: DataFrame) -> DataFrame:
    """``metric, snapshot`` with any listed path in its final vertex or edge directory."""
    entries = S.directory_entries(listing)
    return entries.where(F.col("split_text").isNull()).select("metric", "snapshot").distinct()


def pending_snapshots_of(lines: DataFrame, listing: DataFrame, metrics=S.METRICS) -> DataFrame:
    """``metric, snapshot`` pairs whose outputs do not exist yet, by the existence test of the runs."""
    snaps = lines.select(F.col("file_name").alias("snapshot")).distinct()
    pairs = snaps.select(F.explode(F.array(*[F.lit(m) for m in metrics])).alias("metric"), "snapshot")
    return pairs.join(_done_outputs(listing), ["metric", "snapshot"], "left_anti")


def pending_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return pending_snapshots_of(tables.position_lines(spark, root), tables.result_files(spark, root))


def pending_splits(spark: SparkSession, root: str, n_splits: int = S.N_SPLITS) -> DataFrame:
    """``snapshot, split`` of pending betweenness snapshots whose split outputs do not exist."""
    listing = tables.result_files(spark, root)
    pending = pending_snapshots_of(tables.position_lines(spark, root), listing, [S.SPLIT_METRIC]).select("snapshot")
    pairs = pending.select("snapshot", F.explode(F.sequence(F.lit(0), F.lit(n_splits - 1))).alias("split"))
    done = (
        S.directory_entries(listing)
        .where(F.col("split_text").isNotNull())
        .select("snapshot", F.col("split_text"))
        .distinct()
    )
    keyed = pairs.withColumn("split_text", F.col("split").cast("string"))
    return keyed.join(done, ["snapshot", "split_text"], "left_anti").select("snapshot", F.col("split").cast("int"))


def incomplete_outputs(spark: SparkSession, root: str) -> DataFrame:
    """Outputs with an existing directory that is not complete on both sides."""
    entries = S.directory_entries(tables.result_files(spark, root))
    flags = entries.groupBy("metric", "snapshot", "split_text").agg(
        (
            F.max((F.col("side") == "v") & (F.col("rest") == "part-00000"))
            & F.max((F.col("side") == "v") & (F.col("rest") == "_SUCCESS"))
        ).alias("vertex_complete"),
        (
            F.max((F.col("side") == "e") & (F.col("rest") == "part-00000"))
            & F.max((F.col("side") == "e") & (F.col("rest") == "_SUCCESS"))
        ).alias("edge_complete"),
    )
    return flags.where(~(F.col("vertex_complete") & F.col("edge_complete"))).select(
        "metric", "snapshot", F.col("split_text").cast("int").alias("split"), "vertex_complete", "edge_complete"
    )


# Reference SQL (DuckDB, tables as views under their names) stating what the
# jobs above return, used by the tests to check them on real tables.
PARSED_SCORES_SQL = r"""
WITH files AS (
    SELECT path, line_no, line,
        regexp_matches(path, '^results/[^/]+/[^/]+_v/part-[0-9]+$') AS is_final,
        regexp_matches(path, '^tmp/[^/]+_v_[0-9]+/part-[0-9]+$') AS is_split
    FROM score_lines
), fields AS (
    SELECT path, is_final,
        CASE WHEN is_final THEN regexp_extract(path, '^results/([^/]+)/([^/]+)_v/part-[0-9]+$', 1) ELSE 'betweenness' END AS metric,
        CASE WHEN is_final THEN regexp_extract(path, '^results/([^/]+)/([^/]+)_v/part-[0-9]+$', 2)
             ELSE regexp_extract(path, '^tmp/([^/]+)_v_([0-9]+)/part-[0-9]+$', 1) END AS snapshot,
        CASE WHEN is_final THEN NULL ELSE CAST(regexp_extract(path, '^tmp/([^/]+)_v_([0-9]+)/part-[0-9]+$', 2) AS INTEGER) END AS split,
        string_split(replace(replace(line, '(', ''), ')', ''), ',') AS f
    FROM files WHERE is_final OR is_split
), parsed AS (
    SELECT path, metric, snapshot, split, CAST(f[1] AS BIGINT) AS vertex, CAST(f[2] AS DOUBLE) AS score
    FROM fields
    WHERE len(f) = 2
      AND regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
      AND regexp_full_match(f[2], '-?([0-9]+([.][0-9]+)?([eE]-?[0-9]+)?|NaN|Infinity)')
      AND TRY_CAST(f[2] AS DOUBLE) IS NOT NULL
), committed AS (
    SELECT path, regexp_extract(path, '^results/([^/]+)/([^/]+)_v/part-00000$', 1) AS metric,
        regexp_extract(path, '^results/([^/]+)/([^/]+)_v/part-00000$', 2) AS snapshot
    FROM result_files WHERE regexp_matches(path, '^results/[^/]+/[^/]+_v/part-00000$')
      AND regexp_extract(path, '^results/([^/]+)/([^/]+)_v/part-00000$', 1)
          IN ('eigen', 'pageRank', 'betweenness', 'triangleCounting', 'connectedComponents')
), history AS (
    SELECT metric, snapshot, vertex, score FROM parsed WHERE path IN (SELECT path FROM committed)
), stats AS (
    SELECT metric, vertex,
        count(CASE WHEN NOT isnan(score) THEN score END) AS n,
        avg(CASE WHEN NOT isnan(score) THEN score END) AS mean,
        stddev_samp(CASE WHEN NOT isnan(score) THEN score END) AS sd
    FROM history WHERE metric IN ('eigen', 'pageRank', 'betweenness') GROUP BY metric, vertex
), side_by_side AS (
    SELECT vertex,
        max(CASE WHEN metric = 'eigen' THEN mean END) AS ei_mean, max(CASE WHEN metric = 'eigen' THEN sd END) AS ei_sd,
        max(CASE WHEN metric = 'pageRank' THEN mean END) AS pr_mean, max(CASE WHEN metric = 'pageRank' THEN sd END) AS pr_sd,
        max(CASE WHEN metric = 'betweenness' THEN mean END) AS bt_mean, max(CASE WHEN metric = 'betweenness' THEN sd END) AS bt_sd
    FROM stats GROUP BY vertex
)
"""

PARSE_SCORE_LINES_SQL = PARSED_SCORES_SQL + "SELECT * FROM parsed"

SCORE_HISTORY_SQL = PARSED_SCORES_SQL + "SELECT * FROM history"

FIRST_SNAPSHOTS_SQL = PARSED_SCORES_SQL + """
SELECT metric, snapshot, ordinal FROM (
    SELECT metric, snapshot, CAST(row_number() OVER (PARTITION BY metric ORDER BY snapshot) AS INTEGER) AS ordinal
    FROM (SELECT DISTINCT metric, snapshot FROM committed)
) WHERE ordinal <= 16
"""

SCORE_STATS_SQL = PARSED_SCORES_SQL + "SELECT * FROM stats"

MERGE_METRIC_STATS_SQL = PARSED_SCORES_SQL + "SELECT * FROM side_by_side"

CENTRALITY_SUMMARY_SQL = PARSED_SCORES_SQL + """
SELECT *,
    22.82 + (CAST(((vertex - 1) % 180000 + 180000) % 180000 + 1 AS DOUBLE) - 0.5) * 1e-6 AS lon,
    40.49 + (CAST(ceil(vertex / 180000.0) AS DOUBLE) - 0.5) * 1e-6 AS lat
FROM side_by_side ORDER BY vertex
"""

MOST_CENTRAL_PLACES_SQL = PARSED_SCORES_SQL + """
SELECT metric, rank, vertex, n, mean, sd,
    22.82 + (CAST(((vertex - 1) % 180000 + 180000) % 180000 + 1 AS DOUBLE) - 0.5) * 1e-6 AS lon,
    40.49 + (CAST(ceil(vertex / 180000.0) AS DOUBLE) - 0.5) * 1e-6 AS lat
FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY metric ORDER BY mean DESC, vertex) AS INTEGER) AS rank
    FROM stats WHERE mean IS NOT NULL
) WHERE rank <= 10
"""

MERGE_SPLIT_PARTIALS_SQL = PARSED_SCORES_SQL + """
, complete AS (
    SELECT regexp_extract(path, '^tmp/([^/]+)_v_([0-9]+)/part-00000$', 1) AS snapshot
    FROM result_files WHERE regexp_matches(path, '^tmp/[^/]+_v_[0-9]+/part-00000$')
      AND CAST(regexp_extract(path, '^tmp/([^/]+)_v_([0-9]+)/part-00000$', 2) AS INTEGER) BETWEEN 0 AND 19
    GROUP BY 1
    HAVING count(DISTINCT CAST(regexp_extract(path, '^tmp/([^/]+)_v_([0-9]+)/part-00000$', 2) AS INTEGER)) = 20
)
SELECT snapshot, vertex, sum(score) AS score_sum, CAST(count(*) AS INTEGER) AS n_splits, sum(score) / count(*) AS score
FROM parsed
WHERE split IS NOT NULL AND regexp_matches(path, '^tmp/[^/]+_v_[0-9]+/part-00000$')
  AND snapshot IN (SELECT snapshot FROM complete)
GROUP BY snapshot, vertex
"""

DIRECTORY_ENTRIES_SQL = r"""
WITH entries AS (
    SELECT
        CASE WHEN regexp_matches(path, '^results/([^/]+)/([^/]+)_(v|e)/(.*)$')
             THEN regexp_extract(path, '^results/([^/]+)/([^/]+)_(v|e)/(.*)$', 1) ELSE 'betweenness' END AS metric,
        CASE WHEN regexp_matches(path, '^results/([^/]+)/([^/]+)_(v|e)/(.*)$')
             THEN regexp_extract(path, '^results/([^/]+)/([^/]+)_(v|e)/(.*)$', 2)
             ELSE regexp_extract(path, '^tmp/([^/]+)_(v|e)_([0-9]+)/(.*)$', 1) END AS snapshot,
        CASE WHEN regexp_matches(path, '^results/([^/]+)/([^/]+)_(v|e)/(.*)$') THEN NULL
             ELSE regexp_extract(path, '^tmp/([^/]+)_(v|e)_([0-9]+)/(.*)$', 3) END AS split_text,
        CASE WHEN regexp_matches(path, '^results/([^/]+)/([^/]+)_(v|e)/(.*)$')
             THEN regexp_extract(path, '^results/([^/]+)/([^/]+)_(v|e)/(.*)$', 3)
             ELSE regexp_extract(path, '^tmp/([^/]+)_(v|e)_([0-9]+)/(.*)$', 2) END AS side,
        CASE WHEN regexp_matches(path, '^results/([^/]+)/([^/]+)_(v|e)/(.*)$')
             THEN regexp_extract(path, '^results/([^/]+)/([^/]+)_(v|e)/(.*)$', 4)
             ELSE regexp_extract(path, '^tmp/([^/]+)_(v|e)_([0-9]+)/(.*)$', 4) END AS rest
    FROM result_files
    WHERE regexp_matches(path, '^results/([^/]+)/([^/]+)_(v|e)/(.*)$') OR regexp_matches(path, '^tmp/([^/]+)_(v|e)_([0-9]+)/(.*)$')
), snapshots AS (
    SELECT DISTINCT file_name AS snapshot FROM position_lines
), pending AS (
    SELECT m.metric, s.snapshot
    FROM snapshots s, (VALUES ('eigen'), ('pageRank'), ('betweenness'), ('triangleCounting'), ('connectedComponents')) m(metric)
    WHERE NOT EXISTS (SELECT 1 FROM entries e WHERE e.split_text IS NULL AND e.metric = m.metric AND e.snapshot = s.snapshot)
)
"""

PENDING_SNAPSHOTS_SQL = DIRECTORY_ENTRIES_SQL + "SELECT metric, snapshot FROM pending"

PENDING_SPLITS_SQL = DIRECTORY_ENTRIES_SQL + """
SELECT p.snapshot, CAST(j.split AS INTEGER) AS split
FROM pending p, range(20) j(split)
WHERE p.metric = 'betweenness'
  AND NOT EXISTS (SELECT 1 FROM entries e WHERE e.split_text = CAST(j.split AS VARCHAR) AND e.snapshot = p.snapshot)
"""

INCOMPLETE_OUTPUTS_SQL = DIRECTORY_ENTRIES_SQL + """
SELECT metric, snapshot, CAST(split_text AS INTEGER) AS split, vertex_complete, edge_complete FROM (
    SELECT metric, snapshot, split_text,
        bool_or(side = 'v' AND rest = 'part-00000') AND bool_or(side = 'v' AND rest = '_SUCCESS') AS vertex_complete,
        bool_or(side = 'e' AND rest = 'part-00000') AND bool_or(side = 'e' AND rest = '_SUCCESS') AS edge_complete
    FROM entries GROUP BY metric, snapshot, split_text
) WHERE NOT (vertex_complete AND edge_complete)
"""

EIGENVECTOR_REPORT_HISTORY_SQL = """
SELECT run_id, snapshot, n_vertices, update_no AS iterations,
    change IS NOT NULL AND NOT isnan(change) AND change <= tol AS converged, norm AS eigenvalue, written_at AS finished_at
FROM (SELECT DISTINCT * FROM eigen_updates)
QUALIFY row_number() OVER (PARTITION BY run_id, snapshot ORDER BY update_no DESC) = 1
"""

METRIC_RANK_AGREEMENT_SQL = PARSED_SCORES_SQL + """
, pairs AS (
    SELECT a.snapshot, a.metric AS metric_a, b.metric AS metric_b, a.score + 0.0 AS a, b.score + 0.0 AS b
    FROM history a JOIN history b ON a.snapshot = b.snapshot AND a.vertex = b.vertex AND a.metric < b.metric
    WHERE NOT isnan(a.score) AND NOT isnan(b.score)
      AND a.metric IN ('betweenness', 'eigen', 'pageRank') AND b.metric IN ('betweenness', 'eigen', 'pageRank')
), ranked AS (
    SELECT snapshot, metric_a, metric_b,
        rank() OVER (PARTITION BY snapshot, metric_a, metric_b ORDER BY a)
            + (count(*) OVER (PARTITION BY snapshot, metric_a, metric_b, a) - 1) / 2.0 AS rank_a,
        rank() OVER (PARTITION BY snapshot, metric_a, metric_b ORDER BY b)
            + (count(*) OVER (PARTITION BY snapshot, metric_a, metric_b, b) - 1) / 2.0 AS rank_b
    FROM pairs
)
SELECT snapshot, metric_a, metric_b, count(*) AS n_vertices,
    CASE WHEN min(rank_a) < max(rank_a) AND min(rank_b) < max(rank_b) THEN corr(rank_a, rank_b) END AS agreement
FROM ranked GROUP BY ALL
"""

PLACE_MAP_LAYERS_SQL = PARSED_SCORES_SQL + """
, centres AS (
    SELECT ei_mean, pr_mean, bt_mean,
        22820000000000 + ((vertex - 1) % 180000) * 1000000 + 500000 AS lon_u,
        40490000000000 + ((vertex - 1) // 180000) * 1000000 + 500000 AS lat_u
    FROM side_by_side
), zones AS (
    SELECT zone_id, west, south, step,
        CAST(CAST(west AS DECIMAL(38, 12)) * 1000000000000 AS BIGINT) AS west_u,
        CAST(CAST(south AS DECIMAL(38, 12)) * 1000000000000 AS BIGINT) AS south_u,
        CAST(CAST(east AS DECIMAL(38, 12)) * 1000000000000 AS BIGINT) AS east_u,
        CAST(CAST(north AS DECIMAL(38, 12)) * 1000000000000 AS BIGINT) AS north_u,
        CAST(CAST(step AS DECIMAL(38, 12)) * 1000000000000 AS BIGINT) AS step_u
    FROM grid_zones
), placed AS (
    SELECT *, (lon_u - west_u) // step_u AS col0, (lat_u - south_u) // step_u AS row0
    FROM centres JOIN zones ON lon_u >= west_u AND lon_u < east_u AND lat_u >= south_u AND lat_u < north_u
)
SELECT zone_id, row0 * ((east_u - west_u + step_u - 1) // step_u) + col0 + 1 AS cell, count(*) AS n_places,
    max(ei_mean) AS ei_max, max(pr_mean) AS pr_max, max(bt_mean) AS bt_max,
    any_value(west + (col0 + 0.5) * step) AS lon, any_value(south + (row0 + 0.5) * step) AS lat
FROM placed GROUP BY zone_id, cell
"""
