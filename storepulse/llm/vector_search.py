"""Exact top-k search by inner product over a columnar layout, by branch and bound.

Vectors are turned into integers, ``floor(scale * x)``, so scores are exact.
Candidates are stored one dimension after the other, so each query reads the
dimensions in its own order, those in which it is largest first. It adds up products
for a few dimensions at a time; the Cauchy-Schwarz inequality on the dimensions still
to come bounds what a candidate can reach, and candidates that cannot reach the k-th
best score known so far are gone before the next dimensions are read.

Queries are cut into blocks of bounded size and meet the candidates block by
block; each pair of blocks passes on at most k rows for each query.

Edge cases: vectors that are null, empty or hold null, NaN or infinite
components take no part; vectors of different lengths are not compared; repeated
rows count once; ties go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storepulse.session import materialize
from storepulse.sources import tables

SCALE = 1024
TOP = 10
DIMENSIONS_AT_ONCE = 16
QUERY_BLOCK = 512
CANDIDATE_BLOCK = 8192
_EXACT = float(1 << 53)


def integer_vectors(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """Distinct usable rows ``(vec_id, vector)`` with integer components."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return (embeddings.where("vec_id is not null and size(embedding) > 0").where(usable)
            .select("vec_id", vector.alias("vector")).distinct())


def _blocks(vectors: DataFrame, rows: int, prefix: str) -> DataFrame:
    """Vectors packed into rows of at most ``rows`` vectors of one length each, dimension after dimension."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("vector")
            ids = batch.column("vec_id").to_numpy(zero_copy_only=False)
            lengths = np.diff(lists.offsets.to_numpy())
            flat = lists.flatten().to_numpy(zero_copy_only=False)
            first = lists.offsets.to_numpy()[:-1] - lists.offsets.to_numpy()[0]
            for width in np.unique(lengths):
                same = np.flatnonzero(lengths == width)
                for at in range(0, len(same), rows):
                    part = same[at:at + rows]
                    block = flat[first[part][None, :] + np.arange(width)[:, None]]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([int(width)], pa.int32()), pa.array([ids[part].astype(np.int64).tobytes()], pa.binary()),
                         pa.array([np.ascontiguousarray(block, np.int64).tobytes()], pa.binary())],
                        [f"{prefix}_width", f"{prefix}_ids", f"{prefix}_data"])

    return vectors.select("vec_id", "vector").mapInArrow(
        pack, f"{prefix}_width int, {prefix}_ids binary, {prefix}_data binary")


def best_of_query(query: np.ndarray, block: np.ndarray, squares: np.ndarray, mass: np.ndarray,
                  top: int) -> tuple[np.ndarray, np.ndarray, int]:
    """The ``top`` highest products of ``query`` with the candidates of a block, and all that tie with the last.

    ``block`` and ``squares`` hold one row for each dimension, ``mass`` the sum of a
    candidate's squares. Returns the candidates' positions, their scores, and how many
    components of candidates were read.
    """
    order = np.argsort(-np.abs(query), kind="stable")
    weight = np.append(np.cumsum((query[order].astype(float) ** 2)[::-1])[::-1], 0)
    n = block.shape[1]
    alive, partial, seen, since, read, enough = None, np.zeros(n, block.dtype), np.zeros(n), 0, 0, None
    for at in range(0, len(query), DIMENSIONS_AT_ONCE):
        now = order[at:at + DIMENSIONS_AT_ONCE]
        partial += query[now] @ (block[now] if alive is None else block[now[:, None], alive])
        read += len(now) * len(partial)
        upto = at + len(now)
        if upto == len(query) or len(partial) <= 4 * top or weight[upto] > weight[0] / 8:
            continue  # nothing to gain from a bound yet
        past = order[since:upto]
        seen += np.ones(len(past)) @ (squares[past] if alive is None else squares[past[:, None], alive])
        since = upto
        if enough is None:
            # The whole scores of the most promising candidates tell what the others have to reach.
            leading = np.argpartition(-partial, 2 * top)[:2 * top]
            enough = float(np.partition(query @ block[:, leading], -top)[-top])
            read += len(query) * len(leading)
        whole = mass if alive is None else mass[alive]
        rest = np.sqrt(weight[upto] * (np.maximum(whole - seen, 0) + 1e-12 * whole)) * (1 + 1e-9)
        keep = np.flatnonzero(partial + rest >= enough - 1 - 1e-12 * abs(enough))
        alive, partial, seen = keep if alive is None else alive[keep], partial[keep], seen[keep]
    best = np.flatnonzero(partial >= np.partition(partial, -top)[-top]) if len(partial) > top else np.arange(len(partial))
    return best if alive is None else alive[best], partial[best], read


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, block: np.ndarray, ids: np.ndarray,
                  top: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its ``top`` best candidates in the block, another row than itself.

    ``queries`` and ``block`` hold one row for each dimension. Yields the query's
    position, the candidates' positions and their scores.
    """
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(block).max(initial=0)) * len(block)
    kind = np.float64 if largest < _EXACT else np.int64
    asked, block = queries.T.astype(kind), block.astype(kind)
    squares = block.astype(float) ** 2
    mass = squares.sum(0)
    for i, own in enumerate(query_ids):
        # The query's own rows may be among the best, so as many more are looked for.
        at, score, _ = best_of_query(asked[i], block, squares, mass, top + int((ids == own).sum()))
        at, score = at[ids[at] != own], score[ids[at] != own]
        order = np.lexsort((ids[at], -score))[:top]
        yield i, at[order], score[order].astype(np.int64)


def nearest(vectors: DataFrame, is_query: Column, top: int = TOP) -> DataFrame:
    """The ``top`` highest inner products of each query with all other rows of ``vectors``.

    ``vectors`` comes from ``integer_vectors``; ``is_query`` is a condition on
    ``vec_id``. Returns ``query_id, rank, vec_id, score``.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                width = row["q_width"]
                if width != row["c_width"]:
                    continue
                query_ids, ids = np.frombuffer(row["q_ids"], np.int64), np.frombuffer(row["c_ids"], np.int64)
                queries = np.frombuffer(row["q_data"], np.int64).reshape(width, -1)
                block = np.frombuffer(row["c_data"], np.int64).reshape(width, -1)
                found = [(np.full(len(at), query_ids[i]), np.full(len(at), i), ids[at], score)
                         for i, at, score in best_in_block(queries, query_ids, block, ids, top)]
                if found:
                    columns = [np.concatenate(x) for x in zip(*found)]
                    yield pa.RecordBatch.from_arrays([pa.array(columns[0]), pa.array(columns[2]), pa.array(columns[3])],
                                                     ["query_id", "vec_id", "score"])

    vectors = materialize(vectors, "integer-vectors")
    asked = vectors.where(is_query)
    asked = asked.repartition(1 + asked.count() // (8 * QUERY_BLOCK))  # so that blocks are full
    queries = materialize(_blocks(asked, QUERY_BLOCK, "q"), "query-blocks")
    # Blocks of queries against blocks of candidates: few rows on either side, spread over all tasks.
    pairs = _blocks(vectors, CANDIDATE_BLOCK, "c").crossJoin(queries)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs.mapInArrow(search, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 nearest other vectors for every hundredth vector of ``embeddings``."""
    vectors = integer_vectors(tables.load(spark, tables_dir, "embeddings"))
    return nearest(vectors, F.col("vec_id") % 100 == 0)
