"""Exact search for the largest inner products, by groups of equally long vectors.

Queries and candidates are dealt over blocks of bounded size, and every block
of queries meets every block of candidates.  Inside a task the candidates are
sorted by length and cut into buckets, longest first.  A query's worst result
so far, divided by its own length and a bucket's greatest, is the least cosine
that could still matter there:

* above 1, the bucket is skipped, and so are all later ones;
* a high one makes single coordinates telling: a candidate's share of the
  query's largest coordinate must lie near the query's own;
* otherwise the candidates long enough for it are taken.

What remains is verified by full products of whole numbers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partylink.llm.vectors import best_ranked, first_copies, matrix, same_width, usable

QUERIES_IN_BLOCK = 2_048
CANDIDATES_IN_BLOCK = 16_384
BUCKET = 1_024
# Least cosine from which coordinates prune better than lengths.
TELLING = 0.8
LONG = 2**63 - 1


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; beyond 64 bits the nearest number that fits."""
    if not len(a) or not len(b):
        return np.zeros((len(a), len(b)), np.int64)
    if np.linalg.norm(a, axis=1).max() * np.linalg.norm(b, axis=1).max() < 2**52:
        return np.rint(a @ b.T).astype(np.int64)
    exact = np.array([[int(x) for x in row] for row in a], object) @ np.array([[int(x) for x in row] for row in b], object).T
    return np.clip(exact, -LONG - 1, LONG).astype(np.int64)


def search_block(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best vectors for each query, filled up with id -1."""
    lengths = np.linalg.norm(vectors, axis=1)
    order = np.argsort(-lengths, kind="stable")
    vectors, ids, lengths = vectors[order], ids[order], lengths[order]
    own = np.linalg.norm(queries, axis=1)
    best_ids = np.full((len(queries), k), -1, np.int64)
    best = np.full((len(queries), k), -LONG - 1, np.int64)
    focus = np.abs(queries).argmax(axis=1)

    def keep(rows: np.ndarray, found_ids: np.ndarray, scores: np.ndarray) -> None:
        all_ids = np.hstack([best_ids[rows], np.broadcast_to(found_ids, scores.shape)])
        scores = np.hstack([best[rows], scores])
        # Best first and ties to smaller ids; free places come last.  ~x falls as x grows, without overflow.
        top = np.lexsort((all_ids, all_ids < 0, ~scores), axis=1)[:, :k]
        best_ids[rows], best[rows] = np.take_along_axis(all_ids, top, 1), np.take_along_axis(scores, top, 1)

    for start in range(0, len(vectors), BUCKET):
        part, part_ids, part_lengths = (x[start:start + BUCKET] for x in (vectors, ids, lengths))
        worst = np.where(best_ids[:, -1] >= 0, best[:, -1].astype(float), -np.inf)
        most = own * part_lengths[0]
        # A hair less than the exact cosine, so rounding never drops a tie.
        least = np.where(most > 0, worst / np.where(most > 0, most, 1) - 1e-9, np.where(worst > 0, 2.0, -1.0))
        telling = (least >= TELLING) & (least <= 1)
        rows = np.flatnonzero(least < TELLING)
        if len(rows):
            with np.errstate(divide="ignore", invalid="ignore"):
                needed = np.nanmin(np.where(worst[rows] > 0, worst[rows] / own[rows], 0.0)) * (1 - 1e-9)
            count = len(part) if needed <= 0 else int(np.searchsorted(-part_lengths, -needed, "right"))
            if count:
                keep(rows, part_ids[:count], products(queries[rows], part[:count]))
        for r in np.flatnonzero(telling):
            angle = np.arccos(np.clip(least[r], -1, 1))
            mine = np.arccos(np.clip(queries[r, focus[r]] / own[r], -1, 1))
            share = np.clip(part[:, focus[r]] / np.maximum(part_lengths, 1e-300), -1, 1)
            near = np.flatnonzero(np.abs(np.arccos(share) - mine) <= angle + 1e-6)
            if len(near):
                keep(np.array([r]), part_ids[near], products(queries[r:r + 1], part[near]))
        if (least > 1).all():
            break
    return best_ids, best


def largest_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: float = 256,
                     id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` largest inner products with other rows.

    Components are ``floor(scale * x)``.  ``is_query`` is a condition on
    ``id``.  Ties go to the smaller id.  Vectors that are null or hold null or
    non-finite components take no part; shorter vectors count as filled up
    with zeros, and rows sharing an id count once.  Ids must not be negative.
    """
    whole = usable(vectors, id_col, vector_col).withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))
    queries, candidates = whole.where(is_query), first_copies(whole, k + 1)
    query_blocks = max(1, -(-queries.count() // QUERIES_IN_BLOCK))
    blocks = max(1, -(-whole.count() // CANDIDATES_IN_BLOCK))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = queries.withColumn("q", F.pmod(F.xxhash64("id"), F.lit(query_blocks)).cast("int")).withColumn("c", every(blocks))
    right = candidates.withColumn("c", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn("q", every(query_blocks))

    def search(a: pa.Table, b: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not len(a) or not len(b):
            return pa.table([pa.array([], pa.int64())] * 3, names)
        query_ids = a.column("id").to_numpy()
        queries, vectors = same_width(matrix(a.column("vector"), float), matrix(b.column("vector"), float))
        # One more than asked for, as a query finds itself.
        ids, scores = search_block(queries, vectors, b.column("id").to_numpy(), k + 1)
        found = (ids >= 0) & (ids != query_ids[:, None])
        return pa.table([np.repeat(query_ids, found.sum(axis=1)), ids[found], scores[found]], names)

    found = left.groupBy("q", "c").cogroup(right.groupBy("q", "c")).applyInArrow(
        search, "query_id bigint, vec_id bigint, score bigint")
    return best_ranked(found, k)
