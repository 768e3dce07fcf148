"""Exact top-k search by inner product, with a uniform threshold in three phases.

A vector's score is the sum of its scores on a few slices of the dimensions.
First, every task lists its best entries on each slice; the k-th best of all
their totals can't exceed a query's true k-th best. That cutoff goes to all
tasks. A total that reaches it needs at least one slice score of an equal share
of it, so only entries with such a score are collected. Last, their totals are
resolved exactly and the best k are ranked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from devicetrends.session import settled

#: Queries that are asked at once, about; their vectors and cutoffs go to every task.
QUERY_BLOCK = 4096
#: Candidates that are scored at once in a task.
ROWS = 2048
SLICES = 2
FOUND = "query_id long, vec_id long, score double"


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """The ``k`` candidates with the highest inner product for every query.

    ``vectors`` and ``queries`` have an integer id and an array of numbers.
    Rows with a null id, and vectors that are null, empty or hold a null or
    non-finite number, take no part. A query never finds a row with its own id,
    and only vectors of its own length. Returns ``(query_id, rank, vec_id,
    score)``: ranks from 1, ties to the smaller id, fewer than ``k`` rows where
    there are fewer candidates. Repeated candidates rank separately; of queries
    that repeat an id, the greatest vector is asked. Scores are exact as long as
    sums of products are exact in double precision, as for moderate integers.
    """
    vectors, queries = (
        df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
        .where("id is not null and size(vector) > 0")
        .where(~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
        for df in (vectors, queries)
    )
    queries = settled(queries.groupBy("id").agg(F.max("vector").alias("vector")))
    blocks = -(-queries.count() // QUERY_BLOCK)
    found = vectors.sparkSession.createDataFrame([], FOUND)
    for i in range(blocks):
        block = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == i)
        for (length,) in block.select(F.size("vector")).distinct().collect():
            asked = block.where(F.size("vector") == length).toPandas()
            found = found.union(_search(vectors.where(F.size("vector") == length), asked, k))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _search(vectors: DataFrame, asked, k: int) -> DataFrame:
    """Entries that include the best ``k`` of every query in one block of queries."""
    ids, matrix = asked["id"].to_numpy(), np.stack(asked["vector"].to_numpy())
    context = vectors.sparkSession.sparkContext
    block = context.broadcast((ids, np.array_split(matrix, min(SLICES, matrix.shape[1]), axis=1)))

    def local_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, slices = block.value
        best = np.full((len(ids), k), -np.inf)
        owners = np.full((len(ids), k), -1)
        for own, parts in _scored(batches, ids, slices):
            total = sum(parts)
            n = min(k, len(own))
            listed = np.concatenate([np.argpartition(-p, n - 1, axis=1)[:, :n] for p in parts], axis=1)
            listed.sort(axis=1)
            score = np.take_along_axis(total, listed, axis=1)
            score[:, 1:][listed[:, 1:] == listed[:, :-1]] = -np.inf  # on the lists of several slices
            score, owner = np.concatenate([best, score], axis=1), np.concatenate([owners, own[listed]], axis=1)
            keep = np.argsort(-score, axis=1, kind="stable")[:, :k]
            best, owners = np.take_along_axis(score, keep, axis=1), np.take_along_axis(owner, keep, axis=1)
        yield _entries(ids, np.isfinite(best), owners, best)

    order = Window.partitionBy("query_id").orderBy(F.desc("score"))
    lists = vectors.mapInArrow(local_lists, FOUND).withColumn("n", F.row_number().over(order))
    cutoffs = dict(lists.where(F.col("n") == k).select("query_id", "score").collect())
    cutoff = context.broadcast(np.array([cutoffs.get(i, -np.inf) for i in ids.tolist()]))

    def sufficient(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, slices = block.value
        least = cutoff.value[:, None]
        share = least / len(slices) - 1e-9 * np.abs(np.where(np.isfinite(least), least, 0))
        for own, parts in _scored(batches, ids, slices):
            query, row = np.nonzero(np.logical_or.reduce([p >= share for p in parts]))
            total = sum(p[query, row] for p in parts)
            keep = (total >= least[query, 0]) & np.isfinite(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[query[keep]]), pa.array(own[row[keep]]), pa.array(total[keep])], ["query_id", "vec_id", "score"]
            )

    return settled(vectors.mapInArrow(sufficient, FOUND))


def _scored(batches: Iterator[pa.RecordBatch], ids: np.ndarray, slices: list[np.ndarray]) -> Iterator[tuple]:
    """Blocks of candidates with every query's score on each slice; a query's own row scores minus infinity."""
    ends = np.cumsum([0, *(s.shape[1] for s in slices)])
    for batch in batches:
        for start in range(0, len(batch), ROWS):
            rows = batch.slice(start, ROWS)
            own = rows.column(0).to_numpy()
            matrix = rows.column(1).flatten().to_numpy().reshape(len(own), -1)
            parts = [s @ matrix[:, a:b].T for s, a, b in zip(slices, ends, ends[1:])]
            itself = ids[:, None] == own
            for part in parts:
                part[itself] = -np.inf
            yield own, parts


def _entries(ids: np.ndarray, keep: np.ndarray, owners: np.ndarray, scores: np.ndarray) -> pa.RecordBatch:
    query, place = np.nonzero(keep)
    columns = [ids[query], owners[query, place], scores[query, place]]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])
