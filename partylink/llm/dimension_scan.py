"""Approximate nearest neighbours by cosine, leaving most candidates after a few dimensions.

Vectors are scaled to length 1 and turned by a random rotation, so that any
few coordinates are a fair sample of a distance.  Centres learned from a
bounded sample divide them into lists, and a query scans the lists with the
nearest centres.  A scan reads the coordinates in blocks of columns: after
each block, candidates whose distance so far already exceeds what a distance
as good as the worst result would show, by a hypothesis test, are abandoned.
The survivors' cosines are computed from the original vectors.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partylink.llm.vectors import best_ranked, first_copies, matrix, same_width, usable

# Vectors that the centres are learned from; every vector is indexed.
SAMPLE = 20_000
MOST_LISTS = 1_024
# Share of the lists that a query scans.
PROBED = 0.7
COLUMNS = 16
# Strictness of the test: larger values abandon fewer good candidates.
EPSILON = 2.1
LIST_ROWS = 16_384


class Lists:
    """Rotation and list centres."""

    def __init__(self, sample: np.ndarray, total: int, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.width = sample.shape[1]
        self.rotation = np.linalg.qr(rng.normal(size=(self.width, self.width)))[0]
        points = self.turn(sample)
        count = int(min(MOST_LISTS, max(1, np.sqrt(total) / 2), len(points)))
        self.centres = points[rng.choice(len(points), count, replace=False)]
        for _ in range(8):
            nearest = (points @ self.centres.T).argmax(axis=1)
            for i in range(count):
                if (nearest == i).any():
                    centre = points[nearest == i].sum(axis=0)
                    self.centres[i] = centre / max(np.linalg.norm(centre), 1e-12)

    def turn(self, vectors: np.ndarray) -> np.ndarray:
        """Rotated vectors of length 1; coordinates beyond the sample's width are left out here."""
        vectors = same_width(vectors, np.zeros((1, self.width)))[0][:, :self.width]
        vectors = vectors / np.maximum(np.abs(vectors).max(axis=1, keepdims=True), 1e-300)
        return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)) @ self.rotation

    def nearest(self, vectors: np.ndarray, count: int) -> np.ndarray:
        return np.argsort(-(self.turn(vectors) @ self.centres.T), axis=1, kind="stable")[:, :count]


def scan(query: np.ndarray, columns: list[np.ndarray], k: int) -> np.ndarray:
    """Candidates that may be among the ``k`` nearest, tested after each block of columns."""
    size, total = len(columns[0]), len(query)
    # The worst of k candidates is a bound that real results can only improve.
    first = np.arange(min(size, 4 * k))
    known = sum(((c[first] - query[i * COLUMNS:i * COLUMNS + c.shape[1]]) ** 2).sum(axis=1) for i, c in enumerate(columns))
    bound = np.partition(known, k - 1)[k - 1] if len(known) >= k else np.inf
    alive, partial, read = np.arange(size), np.zeros(size), 0
    for i, column in enumerate(columns):
        partial = partial + ((column[alive] - query[i * COLUMNS:i * COLUMNS + column.shape[1]]) ** 2).sum(axis=1)
        read += column.shape[1]
        slack = 1e-9 if read == total else EPSILON / np.sqrt(read)
        near = partial * total / read <= bound * (1 + slack) ** 2 + 1e-9
        alive, partial = alive[near], partial[near]
        if len(alive) > k and read < total:
            # Finish the most promising ones now, which tightens the bound for the rest.
            some = alive[np.argpartition(partial, k - 1)[:k]]
            full = sum(((c[some] - query[j * COLUMNS:j * COLUMNS + c.shape[1]]) ** 2).sum(axis=1) for j, c in enumerate(columns))
            bound = min(bound, full.max())
    return alive


def cosines(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Cosine of a query with each vector, in double precision, whatever their lengths."""
    query = query / np.abs(query).max()
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (vectors * query).sum(axis=1) / (np.sqrt((vectors * vectors).sum(axis=1)) * np.sqrt((query * query).sum()))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, probed: float = PROBED,
                       id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` nearest rows found, by cosine.

    ``is_query`` is a condition on ``id``.  Ties go to the smaller id.
    Vectors that are null or zero or hold null or non-finite components take
    no part; shorter vectors count as filled up with zeros, and rows sharing
    an id count once.
    """
    rows = usable(vectors, id_col, vector_col).where(F.exists("vector", lambda x: x != 0))
    total = rows.count()
    share = min(1.0, SAMPLE / max(total, 1))
    # Copies are sampled together and count once, or they would take up many of the centres.
    some = rows.where(F.pmod(F.xxhash64("vector"), F.lit(1 << 20)) < int(share * (1 << 20)))
    sample = some.select("vector").distinct().limit(2 * SAMPLE).toArrow()
    if not len(sample):
        sample = rows.select("vector").limit(SAMPLE).toArrow()
    lists = Lists(matrix(sample.column("vector"), float), total) if len(sample) else None
    probes = max(1, math.ceil(probed * len(lists.centres))) if lists else 0
    parts = max(1, -(-total // LIST_ROWS))

    def assign(count: int):
        def run(batches):
            for batch in batches:
                if len(batch):
                    near = lists.nearest(matrix(pa.chunked_array([batch.column("vector")]), float), count)
                    yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near.tolist(), pa.list_(pa.int32()))],
                                                     ["id", "vector", "lists"])
        return run

    schema = "id bigint, vector array<double>, lists array<int>"
    own = first_copies(rows, k + 1).mapInArrow(assign(1), schema).select("id", "vector", F.col("lists")[0].alias("list"))
    # A list that grew long, however alike its vectors are, is scanned in parts.
    sizes = own.groupBy("list").agg(F.ceil(F.count("*") / LIST_ROWS).cast("int").alias("parts"))
    parts = {r["list"]: r["parts"] for r in sizes.where("parts > 1").collect()}
    of = F.coalesce(F.create_map(*[F.lit(x) for pair in parts.items() for x in pair])[F.col("list")], F.lit(1)) if parts else F.lit(1)
    own = own.withColumn("part", F.pmod(F.xxhash64("id"), of).cast("int"))
    asked = rows.where(is_query).mapInArrow(assign(probes), schema).select("id", "vector", F.explode("lists").alias("list"))
    asked = asked.withColumn("part", F.explode(F.sequence(F.lit(0), of - 1)))

    def search(a: pa.Table, b: pa.Table) -> pa.Table:
        out = []
        if len(a) and len(b):
            queries, candidates = same_width(matrix(a.column("vector"), float), matrix(b.column("vector"), float))
            turned, query_ids, ids = lists.turn(candidates), a.column("id").to_pylist(), b.column("id").to_numpy()
            columns = [np.ascontiguousarray(turned[:, i:i + COLUMNS]) for i in range(0, turned.shape[1], COLUMNS)]
            for query_id, query, point in zip(query_ids, queries, lists.turn(queries)):
                alive = scan(point, columns, k + 1)
                alive = alive[ids[alive] != query_id]
                scores = cosines(query, candidates[alive])
                top = np.lexsort((ids[alive], -scores))[:k]
                out += zip([query_id] * len(top), ids[alive[top]].tolist(), scores[top].tolist())
        return pa.table([pa.array(x, t) for x, t in zip(zip(*out) if out else [[]] * 3, (
            pa.int64(), pa.int64(), pa.float64()))], ["query_id", "vec_id", "score"])

    found = asked.groupBy("list", "part").cogroup(own.groupBy("list", "part")).applyInArrow(
        search, "query_id bigint, vec_id bigint, score double")
    return best_ranked(found, k)
