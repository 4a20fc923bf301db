"""Exact top-k search by inner product over an impact-ordered index.

Candidates and queries are dealt to blocks by the hash of their id, and every pair of a
candidate block and a query block is one group, so each task holds two bounded blocks.  Inside
a group the index keeps, for each dimension, the candidates by quantised value in segments.  A
query takes the segments of all dimensions in descending impact, that is by the most that one
can add to a score, and adds each segment's least share to its members' running scores.  What
is still open bounds every final score from above.  The query stops only when that bound proves
that no more than a few candidates can be among the best; those are scored exactly.

Vectors that are null, empty or hold a null or non-finite component, and rows without id, take no
part; vectors are compared with those of equal length only.  An id counts once: if it has
several rows, the best score counts, and no row with the query's id is its candidate.  Ties go
to the smaller id.  An empty table gives an empty result.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

NEIGHBOURS = 10
QUERY_EVERY = 100
SCALE = 1024
CANDIDATE_BLOCK = 16_384
QUERY_BLOCK = 1_024
LEVELS = 32
#: Segments taken between two checks of the bound.
STRIDE = 96


class ImpactIndex:
    """Posting segments of one block: ``vectors`` is a matrix of integers, a row per candidate."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        n, dims = vectors.shape
        low = vectors.min(0)
        level = (vectors - low) * LEVELS // (vectors.max(0) - low + 1)
        self.order = np.argsort(level, axis=0, kind="stable").T
        sizes = np.array([np.bincount(level[:, d], minlength=LEVELS) for d in range(dims)])
        ends = np.cumsum(sizes, axis=1)
        self.dim, at = np.nonzero(sizes)
        self.start, self.end = (ends - sizes)[self.dim, at], ends[self.dim, at]
        flat = np.take_along_axis(vectors, self.order.T, 0).T.reshape(-1)
        heads = self.dim * n + self.start
        self.least, self.most = np.minimum.reduceat(flat, heads), np.maximum.reduceat(flat, heads)
        self.floor, self.roof = low, vectors.max(0)

    def possible(self, query: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
        """Candidates among which the ``k`` best of those ``allowed`` certainly are."""
        weight = query[self.dim]
        base = np.where(query > 0, self.floor, self.roof) * query
        ends = np.stack([weight * self.least, weight * self.most]) - base[self.dim]
        lower, upper = ends.min(0), ends.max(0)
        order = np.argsort(-upper, kind="stable")
        scores = np.zeros(len(self.vectors), np.int64)
        width = np.zeros(len(query), np.int64)
        members = np.flatnonzero(allowed)
        for begin in range(0, len(order), STRIDE):
            taken = order[begin:begin + STRIDE]
            ids = np.concatenate([self.order[self.dim[s], self.start[s]:self.end[s]] for s in taken])
            scores += np.bincount(ids, np.repeat(lower[taken], self.end[taken] - self.start[taken]),
                                  len(scores)).astype(np.int64)
            np.maximum.at(width, self.dim[taken], (upper - lower)[taken])
            ahead = np.zeros(len(query), np.int64)
            np.maximum.at(ahead, self.dim[order[begin + STRIDE:]], upper[order[begin + STRIDE:]])
            if len(members) > k:
                own = scores[members]
                bar = np.partition(own, len(own) - k)[len(own) - k]
                members = members[own + np.maximum(width, ahead).sum() >= bar]
            if len(members) <= max(4 * k, len(scores) // 64):
                break
        return members


def _search(k: int, key: tuple, candidates: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
    """The ``k`` best candidates of one block for each query of one block."""
    found = [pd.DataFrame({"query_id": pd.Series(dtype="int64"), "vec_id": pd.Series(dtype="int64"),
                           "score": pd.Series(dtype="int64")})]
    if len(candidates) and len(queries):
        ids, vectors = candidates["vec_id"].to_numpy(), np.stack(candidates["vector"].to_numpy()).astype(np.int64)
        index = ImpactIndex(vectors)
        surplus = len(ids) - len(np.unique(ids))
        for query_id, query in zip(queries["vec_id"], queries["vector"], strict=True):
            members = index.possible(query.astype(np.int64), ids != query_id, k + surplus)
            scores = vectors[members] @ query
            order = np.lexsort((ids[members], -scores))
            _, first = np.unique(ids[members][order], return_index=True)
            best = order[np.sort(first)[:k]]
            found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[members][best], "score": scores[best]}))
    return pd.concat(found)


def nearest_vectors(candidates: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` best candidates of each query: ``query_id, rank, vec_id, score``.

    Both tables hold ``vec_id`` (long) and ``vector`` (array of long).
    """
    def dealt(table: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return table.select(
            "vec_id", "vector", F.size("vector").alias("dims"),
            F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other))

    across = -(-max(1, candidates.count()) // CANDIDATE_BLOCK)
    down = -(-max(1, queries.count()) // QUERY_BLOCK)
    keys = ["dims", "candidate_block", "query_block"]
    found = (dealt(candidates, "candidate_block", across, "query_block", down).groupBy(*keys)
             .cogroup(dealt(queries, "query_block", down, "candidate_block", across).groupBy(*keys))
             .applyInPandas(partial(_search, k), "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def integer_vectors(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``vector``: each component times ``scale``, rounded down; usable rows only."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return (embeddings.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & usable)
            .select(F.col("vec_id").cast("long").alias("vec_id"),
                    F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector")))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest rows of ``embeddings`` for every hundredth id."""
    vectors = integer_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
