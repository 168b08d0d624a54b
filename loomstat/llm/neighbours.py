"""Approximate nearest neighbours with one pruned search graph per shard.

Distinct vectors are dealt at random over shards of bounded size.  In a shard, points join the graph
in batches: a greedy search for each new point proposes neighbours, and pruning keeps an edge only if
no kept neighbour is clearly closer to the candidate than the point itself, so edges lead in diverse
directions.  Queries search every shard's graph with a beam, and the shards' answers are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomstat.session import run_dir

SHARD_VECTORS = 8192
QUERY_BLOCK = 32768  # queries that share one copy of a shard's graph
SEARCHED_AT_ONCE = 2048
DEGREE, BUILD_BEAM, SEARCH_BEAM = 32, 48, 128
RELAXED = 1.2  # a candidate may be this much closer to a kept neighbour before it is dropped
BATCH = 512


class Graph:
    """A directed graph over the rows of ``vectors``; -1 stands for a missing edge."""

    def __init__(self, vectors: np.ndarray, edges: np.ndarray | None = None):
        self.vectors = vectors
        self.squares = np.einsum("ij,ij->i", vectors, vectors)
        self.edges = np.full((len(vectors), DEGREE), -1, np.int32) if edges is None else edges

    @classmethod
    def build(cls, vectors: np.ndarray) -> Graph:
        """Rows must come in random order; the search starts at row 0."""
        graph, done = cls(vectors), min(len(vectors), 1)
        while done < len(vectors):
            new = np.arange(done, min(len(vectors), done + min(BATCH, max(16, done))))
            # Within a batch, points don't see each other yet: the first batches compare all directly.
            found = (np.tile(np.arange(new[-1] + 1), (len(new), 1)) if new[-1] < 2 * BUILD_BEAM
                     else graph.search(vectors[new], BUILD_BEAM)[0])
            graph.edges[new] = kept = graph.pruned(new, found)
            row, column = np.nonzero(kept >= 0)
            graph.add_back(kept[row, column], new[row])
            done = int(new[-1]) + 1
        return graph

    def distances(self, points: np.ndarray, squares: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Squared distances from each point to its row of ``others``; infinite for missing ones."""
        dots = np.matmul(self.vectors[others], points[:, :, None])[:, :, 0]
        return np.where(others >= 0, np.maximum(0, squares[:, None] + self.squares[others] - 2 * dots), np.inf)

    def search(self, points: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest nodes met by a greedy search from node 0, nearest first, with squared distances."""
        squares = np.einsum("ij,ij->i", points, points)
        nodes = np.full((len(points), beam), -1, np.int32)
        nodes[:, 0] = 0
        far = self.distances(points, squares, nodes)
        waiting = nodes >= 0
        rows = np.arange(len(points))
        while len(rows := rows[waiting[rows].any(1)]):
            at = waiting[rows].argmax(1)
            near = self.edges[nodes[rows, at]]
            waiting[rows, at] = False
            known = (near[:, :, None] == nodes[rows][:, None, :]).any(2)
            near = np.where(known, -1, near)
            merged = np.hstack([far[rows], self.distances(points[rows], squares[rows], near)])
            order = np.argsort(merged, axis=1, kind="stable")[:, :beam]
            far[rows] = np.take_along_axis(merged, order, 1)
            nodes[rows] = np.take_along_axis(np.hstack([nodes[rows], near]), order, 1)
            waiting[rows] = np.take_along_axis(np.hstack([waiting[rows], near >= 0]), order, 1)
        return nodes, far

    def pruned(self, points: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """At most DEGREE of each point's candidates, nearest first, without those near a kept one."""
        candidates = np.where(candidates == points[:, None], -1, candidates)
        own = self.distances(self.vectors[points], self.squares[points], candidates)
        order = np.argsort(own, axis=1, kind="stable")
        own, candidates = np.take_along_axis(own, order, 1), np.take_along_axis(candidates, order, 1)
        kept, rows = np.full((len(points), DEGREE), -1, np.int32), np.arange(len(points))
        open_ = np.isfinite(own)
        for place in range(DEGREE):
            at = open_.argmax(1)
            chosen = np.where(open_[rows, at], candidates[rows, at], -1)
            if (chosen < 0).all():
                break
            kept[:, place] = chosen
            between = self.distances(self.vectors[chosen], self.squares[chosen], candidates)
            open_ &= (RELAXED ** 2 * between > own) | (chosen < 0)[:, None]
            open_[rows, at] = False
        return kept

    def add_back(self, at: np.ndarray, new: np.ndarray) -> None:
        """Let the chosen neighbours know the new points, pruning where there are too many edges."""
        order = np.argsort(at, kind="stable")
        at, new = at[order], new[order]
        nodes, first, count = np.unique(at, return_index=True, return_counts=True)
        place = np.arange(len(at)) - np.repeat(first, count)
        for start in range(0, int(count.max()) if len(at) else 0, DEGREE):
            part = (place >= start) & (place < start + DEGREE)
            own = np.flatnonzero(count > start)
            more = np.full((len(nodes), DEGREE), -1, np.int32)
            more[np.repeat(np.arange(len(nodes)), count)[part], place[part] - start] = new[part]
            self.edges[nodes[own]] = self.pruned(nodes[own], np.hstack([self.edges[nodes[own]], more[own]]))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1).astype(np.float32)


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, and not only zeros."""
    return F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(
        vector, lambda x: x != 0)


def nearest_neighbours(df: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id",
                       vector_col: str = "embedding", shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """The ``k`` rows of ``df`` found nearest to each row of ``queries``: (query_id, rank, <id>, score).

    Both frames have an id and an array of floats.  ``score`` is the Euclidean distance in double
    precision; equal ones are ranked by id.  A row is never its own neighbour.  Vectors that are null,
    zero, of another length than most usable ones, or hold a null or non-finite component take no part, nor
    do null ids.  Equal vectors are one node of the graph, however many rows share them.
    """
    spark = df.sparkSession

    def clean(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<float>").alias("vector"))
        return rows.where(F.col("id").isNotNull() & usable(F.col("vector")))

    length = F.size("vector").alias("length")
    usual = clean(df).groupBy(length).count().orderBy(F.desc("count"), F.desc("length")).first()
    fits = F.size("vector") == (usual["length"] if usual else 0)

    # Of equal vectors, a query can need the k + 1 smallest ids at most: itself and k others.
    by_id = Window.partitionBy("vector").orderBy("id")
    nodes_path, graph_path = run_dir(spark, "vectors"), run_dir(spark, "graphs")
    (clean(df).where(fits).distinct().withColumn("place", F.row_number().over(by_id)).where(F.col("place") <= k + 1)
     .groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids")).write.parquet(nodes_path))
    nodes = spark.read.parquet(nodes_path)
    shards = max(1, -(-nodes.count() // shard_vectors))

    def build(table: pa.Table) -> pa.Table:
        table = table.take(np.random.default_rng(0).permutation(np.argsort([ids[0].as_py() for ids in table["ids"]])))
        graph = Graph.build(matrix(table["vector"]))
        return pa.table({"shard": table["shard"], "ids": table["ids"], "vector": table["vector"],
                         "edges": pa.array(list(graph.edges), pa.list_(pa.int32())), "node": np.arange(len(table))})

    shard = F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int").alias("shard")
    (nodes.select(shard, "ids", "vector").groupBy("shard").applyInArrow(
        build, "shard int, ids array<long>, vector array<float>, edges array<int>, node long").write.parquet(graph_path))

    asked = clean(queries).where(fits).distinct()
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = spark.read.parquet(graph_path).withColumn("block", every(blocks))
    right = asked.select("id", "vector", block, every(shards).alias("shard"))

    def answers_of(graph: Graph, ids: list[list[int]], query_rows: pa.Table) -> pa.Table:
        found: list[tuple[int, int, float]] = []
        points = matrix(query_rows["vector"])
        met, _ = graph.search(points, max(SEARCH_BEAM, 2 * k))
        for query, point, row in zip(query_rows["id"].to_pylist(), points.astype(np.float64), met):
            row = row[row >= 0]
            exact = np.sqrt(((graph.vectors[row].astype(np.float64) - point) ** 2).sum(1))
            best = np.argsort(exact, kind="stable")[:k + 1]
            last = exact[best[-1]]
            near = sorted((float(exact[i]), other) for i in np.flatnonzero(exact <= last)
                          for other in ids[row[i]] if other != query)
            found += [(query, other, score) for score, other in near[:k]]
        return pa.table(list(zip(*found)) or [[], [], []], schema=found_schema)

    found_schema = pa.schema([("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.float64())])

    def search(graph_rows: pa.Table, query_rows: pa.Table) -> pa.Table:
        if not len(graph_rows) or not len(query_rows):
            return found_schema.empty_table()
        graph_rows = graph_rows.sort_by("node")
        graph = Graph(matrix(graph_rows["vector"]), matrix(graph_rows["edges"]).astype(np.int32))
        ids = graph_rows["ids"].to_pylist()
        return pa.concat_tables(answers_of(graph, ids, query_rows.slice(start, SEARCHED_AT_ONCE))
                                for start in range(0, len(query_rows), SEARCHED_AT_ONCE))

    answers = left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block")).applyInArrow(
        search, "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return answers.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")
