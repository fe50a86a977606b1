"""Rounds of an iterative graph operator over blocks of vertices, for many graphs at once.

The vertices of all graphs are dealt into blocks of bounded size, and each block keeps its
vertices and their outgoing arcs as arrays, cached by Spark.  In a round, every block takes in
what its vertices were sent, works out new values and sends them along its arcs.  What goes to
one vertex is summed before the shuffle.  So a round is one stage of small tasks that moves at
most one number for each arc, and several rounds run in one job.

A graph that is too large for one block is spread over several.  Values of whole graphs, such as
norms, are summed by its blocks, which send their parts to each other.  A block that holds only
complete graphs has nothing to exchange, so it does all of its rounds in one task.  Graphs that fit
into a block are therefore grouped and not laid out at all (``complete_graphs``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellgraph.operators.iterate import union_all
from cellgraph.operators.per_graph import PerGraph
from cellgraph.session import Workspace, checkpoint_root

# Vertices for each block of a graph that is spread over several.
SPREAD = 10_000
# Vertices and arcs of a block: at least so many if that leaves a core idle, and about so many at most.
# A graph with more than the most is spread.
LEAST_ROWS, MOST_ROWS = 20_000, 2_000_000
# Rounds in one job; the values are written to the checkpoint folder after each job.
ROUNDS = 10


@dataclass
class Block:
    """Vertices of one block, sorted by graph.  ``starts`` has the first vertex of each graph."""

    number: int
    blocks: int
    vertex: np.ndarray
    starts: np.ndarray
    graph: np.ndarray
    n_vertices: np.ndarray
    first: np.ndarray
    spread: np.ndarray

    def each(self, values: np.ndarray) -> np.ndarray:
        """Values of graphs, repeated for their vertices."""
        return np.repeat(values, np.diff(self.starts, append=len(self.vertex)))

    @property
    def complete(self) -> bool:
        """Whether all graphs of this block lie in it as a whole."""
        return bool((self.spread == 1).all())

    def share(self, chosen: np.ndarray, values: np.ndarray) -> Iterator[tuple[int, Mail]]:
        """Sends a row of ``values`` for each of the ``chosen`` graphs to all blocks that hold it."""
        of = np.repeat(np.flatnonzero(chosen), self.spread[chosen])
        ends = np.cumsum(self.spread[chosen])
        to = (self.first[of] + np.arange(len(of)) - np.repeat(ends - self.spread[chosen], self.spread[chosen])) % self.blocks
        for block in np.unique(to):
            here = of[to == block]
            yield int(block), Mail(shared=(self.graph[here], values[here]))


@dataclass
class Arcs:
    """Arcs from the vertices of one block, sorted by where they lead."""

    source: np.ndarray
    weight: np.ndarray
    starts: np.ndarray
    block: np.ndarray
    place: np.ndarray

    def carry(self, values: np.ndarray) -> Iterator[tuple[int, Mail]]:
        sums = np.add.reduceat(values[self.source] * self.weight, self.starts)
        some = np.flatnonzero(sums)
        cuts = np.flatnonzero(np.diff(self.block[some])) + 1
        for part in np.split(some, cuts):
            if len(part):
                yield int(self.block[part[0]]), Mail(sums=(self.place[part], sums[part]))


@dataclass
class Mail:
    """What a block is sent: its own state of the round before, sums for its vertices, or shares of its graphs' values."""

    state: object = None
    sums: tuple | None = None
    shared: tuple | None = None


@dataclass
class Inbox:
    """All that a block was sent in a round.  ``state`` is None in the first one."""

    received: np.ndarray
    state: object = None
    shared: list = field(default_factory=list)

    def take(self, mail: Mail) -> None:
        if mail.state is not None:
            self.state = mail.state
        if mail.sums is not None:
            place, sums = mail.sums
            self.received[place] += sums
        if mail.shared is not None:
            self.shared.append(mail.shared)


# Takes a block and its inbox; returns its new state, the values that its vertices send or None, and more mail.
Step = Callable[[Block, Inbox], tuple[object, np.ndarray | None, Iterator[tuple[int, Mail]]]]


def _same(block: int) -> int:
    return block


def _round(step: Step):
    def advance(records: Iterator) -> Iterator[tuple[int, Mail]]:
        """The records of a block come in this order: the block, its mail, its arcs."""
        for number, block in records:
            if isinstance(block, Mail):  # a share of a graph's values, in a block that holds none of its vertices
                continue
            if block.complete:
                yield number, Mail(state=_all_rounds(step, block, records))
                return
            inbox, sent, done = Inbox(np.zeros(len(block.vertex))), None, False
            for _, record in chain(records, [(number, None)]):
                if isinstance(record, Mail):
                    inbox.take(record)
                    continue
                if not done:
                    state, sent, more = step(block, inbox)
                    yield number, Mail(state=state)
                    yield from more
                    done = True
                if record is not None and sent is not None:
                    yield from record.carry(sent)

    return advance


def _all_rounds(step: Step, block: Block, records: Iterator) -> object:
    """The state of a block with complete graphs once its vertices send nothing more."""
    inbox, arcs = Inbox(np.zeros(len(block.vertex))), []
    for _, record in records:
        if isinstance(record, Mail):
            inbox.take(record)
        else:
            arcs.append(record)
    while True:
        state, sent, more = step(block, inbox)
        if sent is None:
            return state
        inbox = Inbox(np.zeros(len(block.vertex)), state)
        for _, mail in chain(more, *(part.carry(sent) for part in arcs)):
            inbox.take(mail)


def _by_block(batches: Iterator[pa.RecordBatch], most: float) -> Iterator[dict[str, np.ndarray]]:
    """Rows sorted by ``block`` as arrays, each with rows of one block and, unless one batch has more, up to ``most`` of them."""
    held: list[pa.RecordBatch] = []

    def joined() -> dict[str, np.ndarray]:
        table = pa.Table.from_batches(held)
        return {name: table[name].to_numpy() for name in table.column_names}

    for batch in batches:
        block = batch["block"].to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1), len(block)]
        for start, end in zip(cuts, cuts[1:]):
            if start == end:
                continue
            if held and (held[0]["block"][0].as_py() != block[start] or sum(map(len, held)) + end - start > most):
                yield joined()
                held = []
            held.append(batch.slice(start, end - start))
    if held:
        yield joined()


def by_size(arcs: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame | None]:
    """The arcs of graphs that fit into a block, and those of larger graphs, None if there are none.

    The list of larger graphs is sent to all tasks; it has one row for each ``MOST_ROWS`` arcs at most.
    """
    large = arcs.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_arcs")).where(F.col("n_arcs") > MOST_ROWS).select(*keys)
    if large.isEmpty():
        return arcs, None
    return arcs.join(F.broadcast(large), list(keys), "left_anti"), arcs.join(F.broadcast(large), list(keys), "left_semi")


def map_graphs(rows: DataFrame, keys: Sequence[str], solve: Callable[[pa.Table], dict[str, np.ndarray]], columns: str) -> DataFrame:
    """``*keys`` and the ``columns`` that ``solve`` finds from all rows of a graph."""

    def solved(key: tuple[pa.Scalar, ...], own: pa.Table) -> pa.Table:
        found = solve(own)
        return pa.table({**{name: pa.repeat(value, len(found["vertex"])) for name, value in zip(keys, key)}, **found})

    types = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in rows.select(*keys).schema)
    return rows.groupBy(*keys).applyInArrow(solved, f"{types}, {columns}")


def complete_graphs(
    arcs: DataFrame, keys: Sequence[str], step: Step, values: Callable[[Block, object], dict[str, np.ndarray]], columns: str, shares: bool = False
) -> DataFrame:
    """``*keys`` and the ``columns`` that ``values`` gives for every vertex, after all rounds of graphs that fit into a block.

    ``arcs`` has ``*keys, src, dst, w``; parallel arcs count as one with the sum of their weights.  With
    ``shares``, weights are divided by the sum over all arcs from the same vertex.
    """

    def solve(rows: pa.Table) -> dict[str, np.ndarray]:
        ends = np.concatenate([rows["src"].to_numpy(), rows["dst"].to_numpy()])
        vertex, place = np.unique(ends, return_inverse=True)
        source, to = np.split(place, 2)
        order = np.argsort(to * len(vertex) + source)
        source, to, weight = source[order], to[order], rows["w"].to_numpy()[order]
        distinct = np.flatnonzero((np.diff(source, prepend=-1) != 0) | (np.diff(to, prepend=-1) != 0))
        source, to, weight = source[distinct], to[distinct], np.add.reduceat(weight, distinct)
        if shares:
            weight = weight / np.bincount(source, weight, len(vertex))[source]
        starts = np.flatnonzero(np.diff(to, prepend=-1))
        none, one = np.zeros(1, np.int64), np.ones(1, np.int64)
        block = Block(0, 1, vertex, none, none, one * len(vertex), none, one)
        led = Arcs(source, weight, starts, np.zeros(len(starts), np.int32), to[starts])
        return values(block, _all_rounds(step, block, iter([(0, led)])))

    return map_graphs(arcs, keys, solve, columns)


def solve_by_size(
    rows: DataFrame,
    keys: Sequence[str],
    merge: Callable[[DataFrame], DataFrame],
    complete: Callable[[DataFrame], DataFrame],
    spread: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """The results of all graphs: of ``complete`` for those that fit into a block, of ``spread`` for larger ones.

    Most graphs fit as they are, so their ``rows`` are grouped once.  Only in the others ``merge`` first makes one arc
    of parallel ones.  Results are written out, in as many parts as their size asks for.
    """
    work = Workspace(rows.sparkSession, "graphs")
    small, large = by_size(rows, keys)
    found = [work.keep(complete(small), "complete")]
    if large is not None:
        small, large = by_size(work.keep(merge(large), "merged"), keys)
        found.append(work.keep(complete(small), "merged-complete"))
        if large is not None:
            found.append(spread(large))
        work.drop("merged")
    return union_all(found)


PACKED = "block int, " + ", ".join(f"a{i} binary" for i in range(6))


def _row(block: int, *arrays: np.ndarray) -> pa.RecordBatch:
    data = [a.tobytes() for a in arrays] + [b""] * (6 - len(arrays))
    return pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), *(pa.array([d], pa.binary()) for d in data)], ["block", *(f"a{i}" for i in range(6))])


def _pack_vertices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in _by_block(batches, np.inf):
        starts = np.flatnonzero(np.diff(rows["graph"], prepend=rows["graph"][0] - 1))
        yield _row(rows["block"][0], rows["vertex"], starts, *(rows[c][starts] for c in ("graph", "n_vertices", "first", "spread")))


def _pack_arcs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in _by_block(batches, MOST_ROWS):
        to, place = rows["to_block"], rows["to_place"]
        starts = np.flatnonzero(np.concatenate([[True], (np.diff(to) != 0) | (np.diff(place) != 0)]))
        yield _row(rows["block"][0], rows["place"], rows["w"], starts, to[starts], place[starts])


class GraphBlocks:
    """Graphs laid out in blocks.  ``arcs`` has ``*keys, src, dst, w``, and ``vertices`` all ends of arcs, as ``*keys, vertex``."""

    def __init__(self, vertices: DataFrame, arcs: DataFrame, keys: Sequence[str]):
        self.keys, self.spark = list(keys), vertices.sparkSession
        checkpoint_root(self.spark)
        context = self.spark.sparkContext
        vertices, arcs = (df.persist(StorageLevel.MEMORY_AND_DISK) for df in (vertices, arcs))
        sizes = PerGraph(vertices, self.keys)
        n_arcs = arcs.groupBy(*self.keys).agg(F.count(F.lit(1)).alias("n_arcs"))
        n_rows = (F.col("n_vertices") + F.coalesce("n_arcs", F.lit(0))).alias("n_rows")
        graphs = sizes.keep(sizes.sizes.join(n_arcs, self.keys, "left").select(*self.keys, "n_vertices", n_rows))
        rows, largest = graphs.agg(F.coalesce(F.sum("n_rows"), F.lit(0)), F.coalesce(F.max("n_rows"), F.lit(0))).first()
        self.blocks = max(min(context.defaultParallelism, -(-rows // LEAST_ROWS)), -(-rows // MOST_ROWS), 1)
        self.rounds = ROUNDS if largest > MOST_ROWS else 1

        pieces = F.greatest(F.ceil(F.col("n_vertices") / SPREAD), F.ceil(F.col("n_rows") / MOST_ROWS))
        spread = F.when(F.col("n_rows") <= MOST_ROWS, 1).otherwise(F.least(pieces, F.lit(self.blocks))).cast("bigint")
        # Few graphs are dealt out by size, so that blocks are even; of many, a hash puts about as much into each.
        dealt = F.row_number().over(Window.orderBy(F.desc("n_rows"), *self.keys)) if sizes.few else F.xxhash64(*self.keys)
        first = F.pmod(dealt, F.lit(self.blocks)).cast("bigint")
        numbered = graphs.select(*self.keys, "n_vertices", F.monotonically_increasing_id().alias("graph"), first.alias("first"), spread.alias("spread"))
        self.graphs = sizes.keep(numbered)
        block = F.pmod(F.col("first") + F.pmod(F.xxhash64("vertex"), F.col("spread")), F.lit(self.blocks)).cast("int")
        place = (F.row_number().over(Window.partitionBy("block").orderBy("graph", "vertex")) - 1).alias("place")
        placed = sizes.join(vertices, self.graphs).withColumn("block", block).select("*", place).persist(StorageLevel.MEMORY_AND_DISK)

        own = placed.select("block", F.col("vertex").cast("bigint"), "graph", "n_vertices", "first", "spread", "place")
        here = placed.select(*self.keys, F.col("vertex").alias("src"), "block", "place")
        there = placed.select(*self.keys, F.col("vertex").alias("dst"), F.col("block").alias("to_block"), F.col("place").alias("to_place"))
        led = arcs.join(here, [*self.keys, "src"]).join(there, [*self.keys, "dst"]).select("block", "place", "to_block", "to_place", "w")
        self.vertices = self._dealt(own, ["place"], _pack_vertices, self._block())
        self.arcs = self._dealt(led, ["to_block", "to_place"], _pack_arcs, self._arcs())
        self.vertices.count(), self.arcs.count()
        for df in (vertices, arcs, placed):
            df.unpersist()

    def _block(self):
        blocks = self.blocks
        return lambda row: Block(row[0], blocks, *(np.frombuffer(a, np.int64) for a in row[1:7]))

    @staticmethod
    def _arcs():
        types = (np.int32, np.float64, np.int64, np.int32, np.int32)
        return lambda row: Arcs(*(np.frombuffer(a, t) for a, t in zip(row[1:], types)))

    def _dealt(self, rows: DataFrame, order: list[str], pack, build):
        packed = rows.repartition(self.blocks, "block").sortWithinPartitions("block", *order).mapInArrow(pack, PACKED)
        return packed.rdd.map(lambda row: (row[0], build(row))).partitionBy(self.blocks, _same).persist(StorageLevel.MEMORY_AND_DISK)

    def run(self, step: Step, going: Callable[[object], bool]) -> RDD:
        """Runs rounds until no block's state is ``going``; returns the last state of all blocks."""
        mail, held = None, None
        while held is None or held.filter(lambda record: record[1].state is not None and going(record[1].state)).take(1):
            for _ in range(self.rounds):
                records = self.vertices if mail is None else self.vertices.union(mail)
                records = records.union(self.arcs).partitionBy(self.blocks, _same)
                mail = records.mapPartitions(_round(step)).partitionBy(self.blocks, _same)
            mail.persist(StorageLevel.MEMORY_AND_DISK)
            mail.checkpoint()
            mail.count()
            if held is not None:
                held.unpersist()
            held = mail

        return held

    def table(self, last: RDD, values: Callable[[Block, object], dict[str, np.ndarray]], columns: str) -> DataFrame:
        """``*keys, n_vertices`` and the ``columns`` that ``values`` gives for each block, as arrays with the ``graph`` of each row."""

        def found(records: Iterator) -> Iterator[tuple[bytes]]:
            for _, block in records:
                if isinstance(block, Mail):
                    continue
                (state,) = (record.state for _, record in records if record.state is not None)
                batch = pa.RecordBatch.from_pydict(values(block, state))
                with pa.BufferOutputStream() as out:
                    with pa.ipc.new_stream(out, batch.schema) as writer:
                        writer.write_batch(batch)
                    yield (out.getvalue().to_pybytes(),)

        def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for data in batch["data"]:
                    yield from pa.ipc.open_stream(data.as_buffer())

        packed = self.vertices.union(last).partitionBy(self.blocks, _same).mapPartitions(found)
        rows = self.spark.createDataFrame(packed, "data binary").mapInArrow(unpack, f"graph bigint, {columns}")
        return rows.join(self.graphs.select(*self.keys, "graph", "n_vertices"), "graph").drop("graph")

    def release(self) -> None:
        self.vertices.unpersist()
        self.arcs.unpersist()
