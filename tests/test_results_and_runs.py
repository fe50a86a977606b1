"""Stored results: history, statistics, summary, resume checks, and resumable runs."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from cellgraph.plans import results, runs
from cellgraph.plans.positions import snapshot_edges
from cellgraph.operators.components import connected_components
from cellgraph.operators.triangles import triangle_count
from cellgraph.sources import positions as P

METRICS = ["eigen", "pageRank", "betweenness"]


def _store_tables(spark, folder, scores, extra_paths=()):
    """Writes made-up score_lines and result_files tables for (metric, snapshot, vertex, score) rows."""
    lines, listing = [], set(extra_paths)
    for i, (metric, snap, vertex, score) in enumerate(scores):
        path = f"results/{metric}/{snap}_v/part-00000"
        lines.append((path, i, f"({vertex},{score})"))
        listing.add(path)
        listing.add(f"results/{metric}/{snap}_v/_SUCCESS")
    t = dt.datetime(2024, 6, 1)
    spark.createDataFrame(lines, "path string, line_no bigint, line string").write.parquet(
        os.path.join(folder, "score_lines.parquet"))
    spark.createDataFrame([(p, t) for p in sorted(listing)], "path string, modified_at timestamp_ntz").write.parquet(
        os.path.join(folder, "result_files.parquet"))


@pytest.fixture(scope="module")
def history_folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("history"))
    rows = []
    for metric in METRICS:
        rows += [(metric, f"s{i:02d}", 1, float(i)) for i in range(1, 17)]
        rows += [(metric, "s01", 2, 1.0), (metric, "s02", 2, 3.0), (metric, "s03", 3, 5.0), (metric, "s07", 4, 4.0)]
    rows += [("pageRank", "s05", 5, 2.0), ("eigen", "s17", 6, "NaN")]
    _store_tables(spark, folder, rows, extra_paths=["results/eigen/s18_v/_temporary/0/part-00000"])
    return folder


def test_summary_over_all_snapshots(spark, history_folder):
    got = {r.vertex: r for r in results.centrality_summary(spark, history_folder).collect()}
    assert set(got) == {1, 2, 3, 4, 5, 6}
    assert got[1].pr_mean == pytest.approx(8.5) and got[1].pr_sd == pytest.approx(4.760952, abs=1e-6)
    assert got[2].bt_mean == pytest.approx(2.0) and got[2].bt_sd == pytest.approx(1.414214, abs=1e-6)
    assert got[3].ei_mean == pytest.approx(5.0) and got[3].ei_sd is None
    assert got[5].pr_mean == pytest.approx(2.0) and got[5].ei_mean is None and got[5].bt_mean is None
    assert got[6].ei_mean is None
    assert got[1].lon == pytest.approx(22.8200005) and got[1].lat == pytest.approx(40.4900005)


def test_reference_mode_limits_betweenness(spark, history_folder):
    got = {r.vertex: r for r in results.centrality_summary_reference_mode(spark, history_folder).collect()}
    assert got[1].bt_mean == pytest.approx(3.5) and got[1].bt_sd == pytest.approx(1.870829, abs=1e-6)
    assert got[1].pr_mean == pytest.approx(8.5)
    assert got[4].bt_mean is None and got[4].pr_mean == pytest.approx(4.0)
    assert 6 not in got


def test_summary_csv_round_trip(spark, history_folder, workdir):
    out = os.path.join(workdir, "summary.csv")
    written = {r.vertex: tuple(r) for r in results.centrality_summary(spark, history_folder, out).collect()}
    direct = {r.vertex: tuple(r) for r in results.centrality_summary(spark, history_folder).collect()}
    assert written == direct
    text = "".join(open(os.path.join(out, f)).read() for f in sorted(os.listdir(out)) if f.startswith("part-"))
    header = "vertex,ei_mean,ei_sd,pr_mean,pr_sd,bt_mean,bt_sd,lon,lat\n"
    assert text.startswith(header) and text.count("vertex") == 1
    assert ",," in text


def test_score_matrix_and_first_snapshots(spark, history_folder):
    firsts = results.first_snapshots(spark, history_folder)
    eigen = [r.snapshot for r in firsts.where("metric = 'eigen'").orderBy("ordinal").collect()]
    assert eigen == [f"s{i:02d}" for i in range(1, 17)]
    m = {r.vertex: r for r in results.score_matrix(spark, history_folder).collect()}
    assert m[1].s16 == 16.0 and m[2].s02 == 3.0 and m[2].s03 is None


def test_incomplete_and_pending(spark, workdir):
    t = dt.datetime(2024, 6, 1)
    paths = [
        "results/pageRank/a_v/part-00000", "results/pageRank/a_v/_SUCCESS",
        "results/pageRank/a_e/part-00000", "results/pageRank/a_e/_SUCCESS",
        "results/pageRank/b_v/_temporary/0/part-00000",
        "results/eigen/a_v/part-00000", "results/eigen/a_v/_SUCCESS",
        "tmp/a_v_1/part-00000", "tmp/a_v_1/_SUCCESS", "tmp/a_e_12/part-00000",
    ]
    spark.createDataFrame([(p, t) for p in paths], "path string, modified_at timestamp_ntz").write.parquet(
        os.path.join(workdir, "result_files.parquet"))
    spark.createDataFrame([("a", 1, "x"), ("b", 1, "x"), ("c", 1, "x")], "file_name string, line_no bigint, line string"
                          ).write.parquet(os.path.join(workdir, "position_lines.parquet"))
    inc = {(r.metric, r.snapshot, r.split): (r.vertex_complete, r.edge_complete)
           for r in results.incomplete_outputs(spark, workdir).collect()}
    assert inc == {("pageRank", "b", None): (False, False), ("eigen", "a", None): (True, False),
                   ("betweenness", "a", 1): (True, False), ("betweenness", "a", 12): (False, False)}
    pend = {(r.metric, r.snapshot) for r in results.pending_snapshots(spark, workdir).collect()}
    assert ("pageRank", "a") not in pend and ("pageRank", "b") not in pend and ("pageRank", "c") in pend
    splits = {(r.snapshot, r.split) for r in results.pending_splits(spark, workdir).collect()}
    assert ("a", 1) not in splits and ("a", 12) not in splits and ("a", 2) in splits and len(splits) == 3 * 20 - 2


def test_written_position_files_parse_in_full(spark, small_tables, workdir):
    from cellgraph.plans import fixes

    out = os.path.join(workdir, "positions")
    rows = fixes.fixes_to_position_files(spark, small_tables, out)
    lines = fixes.read_position_files(spark, out)
    assert P.position_errors(lines).count() == 0
    parsed = fixes.parse_written_position_files(spark, out)
    assert parsed.count() == rows.count() == lines.count()
    back = {(r.id, r.vertex, r.lagged_vertex) for r in parsed.collect()}
    assert back == {(r.id, r.vertex, r.lagged_vertex) for r in rows.collect()}
    report = spark.read.parquet(os.path.join(out, "dropped_fixes"))
    assert set(report.columns) == {"source_file", "n_kept", "n_without_coordinates", "n_outside_box"}
