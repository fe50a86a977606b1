"""Runs over position files: their store, stops and reruns, and folders of text files."""

from __future__ import annotations

import os
import random

import pytest

from cellgraph.operators.components import connected_components
from cellgraph.operators.graph import position_edges
from cellgraph.operators.pagerank import pagerank
from cellgraph.operators.triangles import triangle_count
from cellgraph.plans import centrality, results, runs
from cellgraph.plans.positions import snapshot_edges
from cellgraph.sources import folders
from cellgraph.sources import positions as P
from cellgraph.sources import tables as T

LINE = "{0},1,1,t,22.9,40.6,,1,1,t,,1,é,{1},,{2}"


@pytest.fixture(scope="module")
def lines(spark):
    """Three made-up position files, one without any valid line."""
    random.seed(2)
    rows = [(f"day {d}+.csv", i, LINE.format(i, random.randint(1, 12), random.randint(1, 12))) for d in (1, 2) for i in range(60)]
    rows += [("day 1+.csv", 60, ""), ("day 1+.csv", 61, LINE.format("NA", 1, 2)), ("day 3.csv", 0, "ID,Vertex")]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def scores(df, value="score") -> dict:
    return {(r.snapshot, r.vertex): round(float(r[value]), 9) for r in df.collect()}


def edges_of(lines):
    return position_edges(P.parse_positions(lines))


def test_store_layout_and_reading_back(spark, lines, workdir):
    store = runs.run_metrics(spark, lines, workdir, [runs.PAGERANK, runs.TRIANGLES])
    assert sorted(os.listdir(f"{workdir}/results/pageRank")) == [f"day {d}_{side}" for d in ("1+.csv", "2+.csv", "3.csv") for side in "ev"]
    assert {"part-00000", "_SUCCESS"} <= set(os.listdir(f"{workdir}/results/pageRank/day 1+.csv_v"))
    want = scores(pagerank(edges_of(lines)))
    assert scores(runs.stored_scores(store, runs.PAGERANK)) == want
    history = results.score_history(spark, workdir)
    assert scores(history.where("metric = 'pageRank'")) == want
    assert scores(history.where("metric = 'triangleCounting'")) == scores(triangle_count(edges_of(lines)), "triangles")
    assert results.incomplete_outputs(spark, workdir).collect() == []
    edge = open(f"{workdir}/results/triangleCounting/day 2+.csv_e/part-00000").readline()
    assert edge.startswith("Edge(") and len(edge.split(",")) == 3
    assert {(r.snapshot, r.line_no, r.reason) for r in store.quarantine().collect()} == {
        ("day 1+.csv", 60, "too_few_fields"), ("day 1+.csv", 61, "bad_number"), ("day 3.csv", 0, "too_few_fields")
    }


def test_stopped_run_loses_one_group(spark, lines, workdir, monkeypatch):
    settings, written, write = runs.RunSettings(group_edges=60, n_splits=3), [], runs.ResultStore.write

    def stopping(self, metric, params, units, *rest):
        if len(written) == 3:
            raise InterruptedError
        write(self, metric, params, units, *rest)
        written.append(units)

    monkeypatch.setattr(runs.ResultStore, "write", stopping)
    metrics = [runs.COMPONENTS, runs.BETWEENNESS]
    with pytest.raises(InterruptedError):
        runs.run_metrics(spark, lines, workdir, metrics, settings)
    first = list(written)
    written.clear()
    monkeypatch.setattr(runs.ResultStore, "write", lambda self, metric, params, units, *rest: (written.append(units), write(self, metric, params, units, *rest)))
    store = runs.run_metrics(spark, lines, workdir, metrics, settings)
    done = [unit for group in first + written for unit in group]
    assert len(first) == 3 and first[2][0][1] is not None
    assert len([u for u in done if u[1] is not None]) == 9 == len({u for u in done if u[1] is not None})
    assert scores(runs.stored_scores(store, runs.COMPONENTS)) == scores(connected_components(edges_of(lines)), "component")
    want = scores(centrality.split_betweenness_scores(edges_of(lines), n=3))
    assert scores(runs.stored_scores(store, runs.BETWEENNESS, settings)) == want
    written.clear()
    runs.run_metrics(spark, lines, workdir, metrics, settings)
    assert written == []


def test_stop_between_the_two_folders_is_mended(spark, lines, workdir, monkeypatch):
    rename = folders.rename

    def failing(files, source, target):
        if str(target).endswith("day 2+.csv_e"):
            raise OSError("made up for the test")
        rename(files, source, target)

    monkeypatch.setattr(folders, "rename", failing)
    with pytest.raises(OSError):
        runs.run_metrics(spark, lines, workdir, [runs.COMPONENTS])
    broken = {(r.snapshot, r.vertex_complete, r.edge_complete) for r in results.incomplete_outputs(spark, workdir).collect()}
    assert broken == {("day 2+.csv", True, False)}
    monkeypatch.setattr(folders, "rename", rename)
    store = runs.run_metrics(spark, lines, workdir, [runs.COMPONENTS])
    assert results.incomplete_outputs(spark, workdir).collect() == []
    assert scores(runs.stored_scores(store, runs.COMPONENTS)) == scores(connected_components(edges_of(lines)), "component")


def test_other_parameters_take_nothing_over(spark, lines, workdir):
    runs.run_metrics(spark, lines, workdir, [runs.PAGERANK], runs.RunSettings(tol=0.1))
    store = runs.run_metrics(spark, lines, workdir, [runs.PAGERANK], runs.RunSettings(tol=0.001))
    assert scores(runs.stored_scores(store, runs.PAGERANK, runs.RunSettings(tol=0.001))) == scores(pagerank(edges_of(lines), tol=0.001))
    assert runs.stored_scores(store, runs.PAGERANK, runs.RunSettings(tol=0.1)).collect() == []


def test_lines_are_numbered_across_blocks(spark, workdir):
    texts = {"a b.csv": [f"é{i}" * (i % 40) for i in range(3000)], "empty.csv": [], "one+.csv": ["x"]}
    for name, own in texts.items():
        with open(f"{workdir}/{name}", "w") as file:
            file.writelines(line + "\n" for line in own)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        found = folders.numbered_lines(spark, workdir).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    got = sorted((r.file_name, r.line_no, r.line) for r in found)
    assert got == sorted((name, i, line) for name, own in texts.items() for i, line in enumerate(own, 1))


def test_summary_of_a_folder_equals_that_of_its_lines(spark, lines, workdir):
    os.mkdir(f"{workdir}/in")
    for row in lines.orderBy("file_name", "line_no").collect():
        with open(f"{workdir}/in/{row.file_name}", "a") as file:
            file.write(row.line + "\n")
    found = [tuple(r) for r in runs.folder_run(spark, f"{workdir}/in", f"{workdir}/out").collect()]
    want = [tuple(r) for r in runs.summarise_run(spark, lines, f"{workdir}/table").collect()]
    assert len(found) == 12 == len(want)
    assert [x for row in found for x in row] == pytest.approx([x for row in want for x in row], abs=1e-6)


def test_results_of_real_tables(spark, tables, workdir):
    given = T.position_lines(spark, tables)
    runs.run_metrics(spark, given, workdir, [runs.TRIANGLES], limit=4)
    store = runs.run_metrics(spark, given, workdir, [runs.TRIANGLES])
    assert scores(runs.stored_scores(store, runs.TRIANGLES)) == scores(triangle_count(snapshot_edges(spark, tables)), "triangles")
    assert store.quarantine().count() == P.position_errors(given).count()


def test_half_done_store_is_completed(spark, lines, workdir, monkeypatch):
    """Of the first file all of a made-up result is there, of the second only the vertices."""
    monkeypatch.setattr(runs, "ALL_METRICS", [runs.PAGERANK, runs.TRIANGLES])
    folder = f"{workdir}/results/pageRank"
    for name, line in (("day 1+.csv_v", "(7,0.25)\n"), ("day 1+.csv_e", "Edge(7,7,0.5)\n"), ("day 2+.csv_v", "(7,0.25)\n")):
        os.makedirs(f"{folder}/{name}")
        for file, text in (("part-00000", line), ("_SUCCESS", "")):
            with open(f"{folder}/{name}/{file}", "w") as out:
                out.write(text)

    found = runs.resume_store(spark, lines, workdir, runs.RunSettings(tol=0.05)).collect()
    got = {(r.metric, r.snapshot, r.vertex): (round(r.score, 9), r.computed) for r in found}
    want = {("pageRank", "day 1+.csv", 7): (0.25, False)}
    ranks, triangles = scores(pagerank(edges_of(lines), tol=0.05)), scores(triangle_count(edges_of(lines)), "triangles")
    want |= {("pageRank", *key): (score, True) for key, score in ranks.items() if key[0] == "day 2+.csv"}
    want |= {("triangleCounting", *key): (score, True) for key, score in triangles.items()}
    assert got == want
    assert open(f"{folder}/day 1+.csv_v/part-00000").read() == "(7,0.25)\n"
    assert results.incomplete_outputs(spark, workdir).collect() == []
