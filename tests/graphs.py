"""Small hand-made graphs shared by the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

EDGE_SCHEMA = "snapshot string, src bigint, dst bigint, edge_id bigint"

# A graph with a parallel edge, a reciprocal pair, a loop, two sinks, two
# triangles and two components; edge ids 1 to 12 in this order.
SMALL_GRAPH = [(1, 2), (1, 2), (2, 3), (3, 1), (3, 4), (4, 1), (4, 5), (5, 5), (5, 6), (6, 7), (8, 9), (2, 1)]


def edges_df(spark: SparkSession, pairs, snapshot: str = "g") -> DataFrame:
    rows = [(snapshot, s, d, i + 1) for i, (s, d) in enumerate(pairs)]
    return spark.createDataFrame(rows, EDGE_SCHEMA)


def many_graphs_df(spark: SparkSession, graphs: dict[str, list[tuple[int, int]]]) -> DataFrame:
    rows = []
    for name, pairs in graphs.items():
        rows += [(name, s, d, i + 1) for i, (s, d) in enumerate(pairs)]
    return spark.createDataFrame(rows, EDGE_SCHEMA)
