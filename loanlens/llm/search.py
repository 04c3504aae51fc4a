"""Exact search for the largest inner products, with pivot distances ruling candidates out.

The distances from every vector to a set of pivots are kept beside it. By the
triangle inequality the largest difference of two vectors' distances to a pivot
is a lower bound on the distance between them, and so an upper bound on their
inner product. Candidates with the same nearest pivot share a bound. They are
evaluated in the order of these bounds, until no other can enter the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

PIVOTS = 24
PIVOT_SAMPLE = 2048
BLOCK_ROWS = 8192
QUERY_ROWS = 1024
GROUP_ROWS = 128


def grid_vectors(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """(vec_id, vector): every component as floor(scale * x), leaving out vectors that are null or not finite throughout."""
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (embeddings.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & fine)
            .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector")))


def choose_pivots(vectors: np.ndarray, n: int) -> np.ndarray:
    """Vectors that lie far from one another, found one by one."""
    chosen, far = [0], np.full(len(vectors), np.inf)
    while len(chosen) < min(n, len(vectors)):
        far = np.minimum(far, ((vectors - vectors[chosen[-1]]) ** 2).sum(axis=1))
        chosen.append(int(far.argmax()))
    return vectors[chosen]


def blocks(vectors: DataFrame, rows: int, pivots: np.ndarray) -> DataFrame:
    """Vectors in blocks of about ``rows``: (block, ids, vectors, distances), the arrays as bytes."""
    n = max(1, -(-vectors.count() // rows))

    def block(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        found = np.stack(table.column("vector").to_numpy())
        away = np.sqrt(((found[:, None, :] - pivots[None]) ** 2).sum(axis=2)) if len(found) * pivots.size < 1 << 24 else np.stack(
            [np.sqrt(((found - p) ** 2).sum(axis=1)) for p in pivots], axis=1)
        order = np.lexsort((away.min(axis=1), away.argmin(axis=1)))  # neighbours share their nearest pivot
        found, away = found[order], away[order]
        return pa.table({"block": [key[0].as_py()], "ids": [table.column("vec_id").to_numpy()[order].tobytes()],
                         "vectors": [found.tobytes()], "distances": [away.tobytes()]})

    return (vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(n)))
            .groupBy("block").applyInArrow(block, "block bigint, ids binary, vectors binary, distances binary"))


def best_in_block(query: np.ndarray, near: np.ndarray, query_id: int, ids: np.ndarray, vectors: np.ndarray,
                  groups: tuple[np.ndarray, ...], k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the best ``k`` candidates of one block, ties to the smaller id.

    ``groups`` holds for each run of ``GROUP_ROWS`` candidates the least and the
    greatest distance to each pivot, and the greatest squared length.
    """
    least, greatest, squares = groups
    apart = np.maximum(np.maximum(near - greatest, least - near).max(axis=1), 0)
    # a little slack, so that rounding never rules out a tie
    bound = (query @ query + squares - apart ** 2) / 2 + 1e-6 * (1 + squares)
    best_ids, best, floor = np.zeros(0, dtype=np.int64), np.zeros(0), -np.inf
    for group in np.argsort(-bound, kind="stable").tolist():
        if bound[group] < floor:
            break
        part = slice(group * GROUP_ROWS, (group + 1) * GROUP_ROWS)
        scores = vectors[part] @ query
        good = np.flatnonzero((scores >= floor) & (ids[part] != query_id))
        if len(good):
            best_ids, best = np.concatenate([best_ids, ids[part][good]]), np.concatenate([best, scores[good]])
            top = np.lexsort((best_ids, -best))[:k]
            best_ids, best = best_ids[top], best[top]
            floor = best[-1] if len(best) == k else -np.inf
    return best_ids, best


def top_k(queries: DataFrame, candidates: DataFrame, k: int, n_pivots: int = PIVOTS) -> DataFrame:
    """The ``k`` candidates with the largest inner product for each query: (query_id, rank, vec_id, score).

    Both tables hold (vec_id, vector) with whole numbers as components, all of
    the same length, as :func:`grid_vectors` gives them. A query's own vec_id is
    no candidate; ties go to the smaller vec_id. Queries meet candidates in
    blocks. Pivots come from a sample of ``PIVOT_SAMPLE`` candidates and affect
    only the speed. Without candidates the result is empty.
    """
    sample = candidates.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOT_SAMPLE).toArrow()
    width = len(sample.column("vector")[0]) if sample.num_rows else 0
    pivots = choose_pivots(np.stack(sample.column("vector").to_numpy()), n_pivots) if width else np.zeros((1, 1))
    asked = blocks(queries, QUERY_ROWS, pivots).select(*(F.col(c).alias(f"q_{c}") for c in ("block", "ids", "vectors", "distances")))
    query_blocks = max(1, -(-queries.count() // QUERY_ROWS))
    # every block of candidates goes to every block of queries
    sent = blocks(candidates, BLOCK_ROWS, pivots).withColumn("q_block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(query_blocks - 1).cast("bigint"))))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            load = lambda name, n: np.frombuffer(row[name], dtype=np.float64).reshape(-1, n)
            ids, query_ids = np.frombuffer(row["ids"], dtype=np.int64), np.frombuffer(row["q_ids"], dtype=np.int64)
            vectors, asked_for = load("vectors", width), load("q_vectors", width)
            distances, near = load("distances", len(pivots)), load("q_distances", len(pivots))
            starts = np.arange(0, len(ids), GROUP_ROWS)
            groups = (np.minimum.reduceat(distances, starts), np.maximum.reduceat(distances, starts),
                      np.maximum.reduceat((vectors ** 2).sum(axis=1), starts))
            found = [best_in_block(q, d, i, ids, vectors, groups, k) for q, d, i in zip(asked_for, near, query_ids.tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(query_ids, [len(f[0]) for f in found])), pa.array(np.concatenate([f[0] for f in found])),
                 pa.array(np.concatenate([f[1] for f in found]).astype(np.int64))], names=["query_id", "vec_id", "score"])

    met = (sent.join(asked, "q_block").drop("q_block", "block").repartition(F.xxhash64("ids", "q_ids"))
           .mapInArrow(compare, "query_id bigint, vec_id bigint, score bigint"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return met.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
