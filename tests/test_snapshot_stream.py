"""Position files that arrive in pieces."""

from __future__ import annotations

from cellgraph.operators.pagerank import pagerank
from cellgraph.streaming import positions as stream
from graphs import edges_df

SETTINGS = stream.RunSettings(tol=0.05)
PAIRS = [(1, 2), (2, 3), (3, 1), (3, 4), (4, 1)]


def land(spark, folder: str, first: int, pairs, total: int | None = None) -> None:
    """Lands made-up lines for ``pairs``, and the end row of the file if ``total`` is given."""
    rows = [("vertices_1.csv", first + i, f"{first + i},1,1,t,22.9,40.6,,1,1,t,,1,,{b},,{a}", None) for i, (a, b) in enumerate(pairs)]
    if total is not None:
        rows.append(("vertices_1.csv", None, None, total))
    spark.createDataFrame(rows, stream.LINE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_file_is_scored_once_and_only_when_complete(spark, workdir):
    landing, store, checkpoint = (f"{workdir}/{name}" for name in ("landing", "store", "checkpoint"))

    def want(pairs):
        found = pagerank(edges_df(spark, [(b, a) for a, b in pairs]), tol=SETTINGS.tol)
        return {r.vertex: round(r.score, 9) for r in found.collect()}

    def scores_after(*arrival):
        land(spark, landing, *arrival)
        stream.start_snapshot_pagerank(spark, landing, store, checkpoint, settings=SETTINGS).awaitTermination()
        return {r.vertex: round(r.score, 9) for r in stream.streamed_scores(spark, store, SETTINGS).collect()}

    assert scores_after(0, PAIRS[:2], 4) == {}
    assert scores_after(2, PAIRS[2:4]) == want(PAIRS[:4])

    entries = spark.read.parquet(f"{store}/manifest").count()
    rows = spark.read.schema(stream.LINE_SCHEMA).parquet(landing)
    # The last batch again, as after a stop before it was marked as done.
    stream.pagerank_batch(store, SETTINGS)(rows.where("line_no >= 2"), 1)
    assert spark.read.parquet(f"{store}/manifest").count() == entries

    assert scores_after(4, PAIRS[4:], 5) == want(PAIRS)
