"""Nearest vectors by inner product, with one navigable small-world graph per shard.

Equal vectors are indexed once and stand for all their ids, so a vector that
many rows share neither crowds the graph nor hides smaller ids.  The distinct
vectors are dealt to shards of bounded size, each of vectors whose lengths
differ by a factor of two at most: beside much longer ones, the others could
not be told apart.  Each shard has a
layered graph, stored as flat arrays of neighbour numbers; every query searches
every shard, and the best of all shards are merged.

A largest inner product becomes a nearest neighbour by one more dimension that
brings all vectors of a shard to the same length.  Scores are computed in
double precision on the original vectors.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import saved_table

SHARD_VECTORS = 8192
QUERY_BLOCK = 2048
LINKS = 16
BUILD_WIDTH = 64
SEARCH_WIDTH = 96
LAYER_SHARE = 16
ROWS_AT_ONCE = 256
EXPANDED_AT_ONCE = 4


class Graph:
    """A layered neighbour graph over rows of unit length.

    The lowest layer holds every row, each higher one the first sixteenth of
    ``order`` in the one below.  A layer is a flat array of neighbour numbers,
    one stretch for each row, -1 where a row has fewer.
    """

    def __init__(self, vectors: np.ndarray, order: np.ndarray, layers: list[np.ndarray]):
        self.vectors = vectors
        self.order = order
        self.layers = layers

    @classmethod
    def build(cls, vectors: np.ndarray) -> Graph:
        """Adds rows in growing batches; each row finds neighbours in the graph so far and in its own batch."""
        n = len(vectors)
        graph = cls(vectors, np.random.default_rng(n).permutation(n), [np.full((n, 2 * LINKS), -1, np.int32)])
        while graph.members(len(graph.layers)) > LAYER_SHARE:
            graph.layers.append(np.full((n, LINKS), -1, np.int32))
        done = 0
        while done < n:
            new = graph.order[done : done + min(max(done, LAYER_SHARE), ROWS_AT_ONCE)]
            graph._insert(new, done)
            done += len(new)
        return graph

    def members(self, level: int) -> int:
        """How many rows of ``order``, from its start, a layer holds."""
        return -(-len(self.vectors) // LAYER_SHARE**level)

    def _insert(self, new: np.ndarray, done: int) -> None:
        start = np.full((len(new), 1), self.order[0])
        for level in range(len(self.layers) - 1, -1, -1):
            own = new[: max(0, self.members(level) - done)]
            near = np.full((len(new), 0), -1, np.int64)
            if done:
                near = self._walk(self.vectors[new], start, self.layers[level], BUILD_WIDTH if len(own) else EXPANDED_AT_ONCE)
                start = near[:, :EXPANDED_AT_ONCE]
            if len(own):
                self._link(own, np.concatenate([near[: len(own)], np.broadcast_to(own, (len(own), len(own)))], 1), self.layers[level])

    def _link(self, rows: np.ndarray, candidates: np.ndarray, links: np.ndarray) -> None:
        """Links each row with spread-out neighbours among its candidates, both ways."""
        chosen = self._spread_out(rows, candidates, LINKS)
        links[rows, : chosen.shape[1]] = chosen
        row, column = np.nonzero(chosen >= 0)
        target, source = chosen[row, column], rows[row]
        by_target = np.argsort(target, kind="stable")
        target, source = target[by_target], source[by_target]
        nodes, first, count = np.unique(target, return_index=True, return_counts=True)
        back = np.full((len(nodes), count.max(initial=0)), -1, np.int64)
        back[np.repeat(np.arange(len(nodes)), count), np.arange(len(target)) - np.repeat(first, count)] = source
        known = (back[:, :, None] == links[nodes][:, None, :]).any(2)
        together = np.concatenate([links[nodes], np.where(known, -1, back)], 1)
        kept = self._spread_out(nodes, together, links.shape[1])
        links[nodes] = -1
        links[nodes, : kept.shape[1]] = kept

    def _spread_out(self, rows: np.ndarray, candidates: np.ndarray, most: int) -> np.ndarray:
        """For each row up to ``most`` candidates: first those nearer to the row than to any chosen before them, then the nearest."""
        near = np.einsum("rd,rcd->rc", self.vectors[rows], self.vectors[candidates])
        near[(candidates < 0) | (candidates == rows[:, None])] = -np.inf
        order = np.argsort(-near, axis=1)[:, : 3 * LINKS]
        near, candidates = np.take_along_axis(near, order, 1), np.take_along_axis(candidates, order, 1)
        own = self.vectors[candidates]
        between = own @ own.transpose(0, 2, 1)
        taken = np.zeros(near.shape, bool)
        for k in range(near.shape[1]):
            rival = np.where(taken[:, :k], between[:, k, :k], -np.inf).max(1, initial=-np.inf)
            taken[:, k] = (near[:, k] > rival) & (taken.sum(1) < most)
        first = np.argsort(~taken, axis=1, kind="stable")[:, :most]
        return np.where(np.take_along_axis(near, first, 1) > -np.inf, np.take_along_axis(candidates, first, 1), -1)

    def _walk(self, queries: np.ndarray, start: np.ndarray, links: np.ndarray, width: int) -> np.ndarray:
        """Best-first search of one layer for many queries in step: the best ``width`` rows met, nearest first, then -1."""
        n = len(queries)
        # The last column takes the -1 of missing neighbours.
        met = np.zeros((n, len(self.vectors) + 1), bool)
        mark = np.zeros((n, len(self.vectors) + 1), np.int32)
        best = np.full((n, width), -1, np.int64)
        score = np.full((n, width), -np.inf, np.float32)
        open_ = np.zeros((n, width), bool)
        active, found = np.arange(n), start
        while len(active):
            row = np.broadcast_to(active[:, None], found.shape)
            turn = np.broadcast_to(np.arange(found.shape[1], dtype=np.int32), found.shape)
            mark[row, found] = turn
            new = (found >= 0) & ~met[row, found] & (mark[row, found] == turn)
            met[row[new], found[new]] = True
            value = np.full(found.shape, -np.inf, np.float32)
            at, _ = np.nonzero(new)
            value[new] = np.einsum("kd,kd->k", queries[active[at]], self.vectors[found[new]])
            every = np.concatenate([score[active], value], 1)
            order = np.argsort(-every, axis=1)[:, :width]
            score[active] = np.take_along_axis(every, order, 1)
            best[active] = np.take_along_axis(np.concatenate([best[active], np.where(new, found, -1)], 1), order, 1)
            open_[active] = np.take_along_axis(np.concatenate([open_[active], new], 1), order, 1)
            active = active[open_[active].any(1)]
            place = np.argsort(~open_[active], axis=1, kind="stable")[:, :EXPANDED_AT_ONCE]
            chosen = np.where(np.take_along_axis(open_[active], place, 1), np.take_along_axis(best[active], place, 1), -1)
            open_[active[:, None], place] = False
            found = np.where(chosen[:, :, None] >= 0, links[chosen], -1).reshape(len(active), chosen.shape[1] * links.shape[1])
        return best

    def search(self, queries: np.ndarray, width: int = SEARCH_WIDTH) -> np.ndarray:
        """For each query the numbers of the nearest rows found, nearest first, then -1."""
        start = np.full((len(queries), 1), self.order[0])
        for links in self.layers[:0:-1]:
            start = self._walk(queries, start, links, EXPANDED_AT_ONCE)
        return self._walk(queries, start, self.layers[0], width)


def leveled(vectors: np.ndarray) -> np.ndarray:
    """Rows brought to length 1 by their common largest length and one more dimension."""
    scaled = vectors / np.abs(vectors).max()
    scaled /= np.sqrt((scaled**2).sum(1).max())
    rest = np.sqrt(np.maximum(0, 1 - (scaled**2).sum(1, keepdims=True)))
    return np.concatenate([scaled, rest], 1).astype(np.float32)


def index_shard(rows: pd.DataFrame) -> pd.DataFrame:
    graph = Graph.build(leveled(np.stack(rows["vector"]).astype(np.float64)))
    return pd.DataFrame(
        {
            "dimension": rows["dimension"].iloc[:1].to_numpy(),
            "shard": rows["shard"].iloc[:1].to_numpy(),
            "vectors": [np.stack(rows["vector"]).astype("<f8").tobytes()],
            "ids": [[list(x) for x in rows["ids"]]],
            "entry": [graph.order.astype("<i4").tobytes()],
            "neighbours": [[layer.astype("<i4").tobytes() for layer in graph.layers]],
        }
    )


def search_shard(index: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The best ``k`` ids of one shard for each query."""
    out: list[tuple[int, int, float]] = []
    if len(index) and len(queries):
        shard = index.iloc[0]
        vectors = np.frombuffer(shard["vectors"], "<f8").reshape(-1, shard["dimension"])
        layers = [np.frombuffer(x, "<i4").reshape(len(vectors), -1) for x in shard["neighbours"]]
        graph = Graph(leveled(vectors), np.frombuffer(shard["entry"], "<i4"), layers)
        wanted = np.stack(queries["vector"]).astype(np.float64)
        flat = (wanted / np.abs(wanted).max(1, keepdims=True)).astype(np.float32)
        flat = np.concatenate([flat, np.zeros((len(flat), 1), np.float32)], 1)
        for at in range(0, len(flat), ROWS_AT_ONCE):
            for q, near in enumerate(graph.search(flat[at : at + ROWS_AT_ONCE], max(SEARCH_WIDTH, 2 * k)), at):
                near = near[near >= 0]
                scores = vectors[near] @ wanted[q]
                pairs = sorted((-s, i) for s, node in zip(scores.tolist(), near.tolist()) for i in shard["ids"][node])
                out += [(queries["query"].iloc[q], i, -s) for s, i in pairs[:k]]
    return pd.DataFrame(out, columns=["query", "vec_id", "score"])


def length_class(vector: Column, largest: Column) -> Column:
    """The power of two next to a vector's length, so that rounding does not part vectors of length 1.

    ``largest`` is the vector's largest absolute value, as a column of its own:
    an expression would be computed again for every element.
    """
    squares = F.aggregate(vector, F.lit(0.0), lambda total, x: total + (x / largest) * (x / largest))
    return F.round(F.log2(largest) + F.log2(squares) / 2).cast("long")


def nearest_vectors(rows: DataFrame, is_query: Column, k: int = 20, id: str = "vec_id", vector: str = "embedding", shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query row the ``k`` other rows of largest inner product found.

    Ties go to the smaller id.  Vectors that are null, empty or zero, or hold
    nulls or non-finite numbers, take no part, nor do rows without id.  Only
    vectors of one dimension are compared.  ``is_query`` is a condition on ``rows``.
    """
    value = F.col(vector).cast("array<double>")
    sound = F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)) & F.exists(value, lambda x: x != 0)
    valid = rows.where(F.col(id).isNotNull() & sound).select(F.col(id).cast("long").alias("vec_id"), value.alias("vector"), is_query.alias("is_query"))
    first = Window.partitionBy("vector").orderBy("vec_id")
    nodes = valid.select("vec_id", "vector").withColumn("place", F.row_number().over(first)).where(F.col("place") <= k + 1)
    nodes = nodes.groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
    nodes = nodes.withColumn("largest", F.array_max(F.transform("vector", F.abs)))
    nodes = nodes.select(F.col("ids")[0].alias("query"), "vector", "ids", F.size("vector").alias("dimension"), length_class(F.col("vector"), F.col("largest")).alias("length_class"))
    classed = saved_table(nodes, "distinct-vectors")
    nodes = classed.drop("length_class")
    # A double has some two thousand powers of two, so this table is always small.
    sizes = classed.groupBy("dimension", "length_class").agg(F.ceil(F.count(F.lit(1)) / shard_vectors).alias("n_shards"))
    dealt = classed.join(F.broadcast(sizes), ["dimension", "length_class"])
    dealt = dealt.withColumn("shard", F.col("length_class") * (1 << 32) + F.pmod(F.xxhash64("query"), "n_shards")).drop("length_class", "n_shards")
    graphs = dealt.groupBy("dimension", "shard").applyInPandas(
        index_shard, "dimension int, shard long, vectors binary, ids array<array<long>>, entry binary, neighbours array<binary>"
    )
    graphs = saved_table(graphs, "vector-graphs")

    asked = saved_table(valid.where("is_query").join(nodes.select("query", "vector"), "vector").select("vec_id", "query"), "vector-queries")
    wanted = nodes.join(asked.select("query").distinct(), "query", "left_semi").select("query", "vector", "dimension")
    n_blocks = -(-asked.count() // QUERY_BLOCK) or 1
    wanted = wanted.withColumn("block", F.pmod(F.xxhash64("query", F.lit(1)), F.lit(n_blocks)).cast("int"))
    places = graphs.select("dimension", "shard").toDF("dimension", "place")
    searched = (
        graphs.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
        .groupBy("dimension", "shard", "block")
        .cogroup(wanted.join(places, "dimension").groupBy("dimension", "place", "block"))
        .applyInPandas(lambda g, q: search_shard(g, q, k + 1), "query long, vec_id long, score double")
    )
    order = [F.col("score").desc(), F.col("vec_id")]
    best = searched.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order))).where(F.col("rank") <= k + 1).drop("rank")
    found = asked.withColumnRenamed("vec_id", "query_id").join(best, "query").where(F.col("query_id") != F.col("vec_id"))
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
