"""Mine hard negatives for contrastive training with exact scores from a residue number system.

Anchors and rows are dealt over blocks of bounded size, and every block of
anchors meets every block of rows.  Scores are inner products of whole numbers.
Inside a task the components are reduced modulo several small primes, so that
each product of matrices is exact in 32-bit floats; Chinese remaindering then
gives the exact signed scores.  A first pass finds each anchor's positives, a
second one the best rows of other labels whose score lies in the window that
each positive sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partylink.llm.vectors import matrix, same_width

ANCHORS_IN_BLOCK = 8_192
ROWS_IN_BLOCK = 32_768
# Anchors and rows multiplied at once inside a task.
TILE = 1_024
# Components summed up in one float; whole numbers up to EXACT are exact there.
COLUMNS = 1_024
EXACT = 1 << 24
LONG = 2**63 - 1


def moduli(width: int, bound: int) -> list[int]:
    """Odd primes for exact products of ``width`` components, together above ``2 * bound``, greatest first."""
    n = min(4_096, 2 * int((EXACT / min(max(width, 1), COLUMNS)) ** 0.5))
    found, product = [], 1
    while product <= 2 * bound or not found:
        n -= 1
        if n % 2 and all(n % d for d in range(3, int(n**0.5) + 1, 2)):
            found.append(n)
            product *= n
    return found


def centred(x: np.ndarray, prime: int) -> np.ndarray:
    """Remainders between ``-prime / 2`` and ``prime / 2``."""
    rest = x % prime
    return np.where(rest > prime // 2, rest - prime, rest)


class Residues:
    """Components of the vectors of a block modulo several primes, as 32-bit floats."""

    def __init__(self, vectors: np.ndarray, primes: list[int]):
        # fmod is exact for doubles of any size.
        self.parts = [centred(np.fmod(vectors, p), p).astype(np.float32) for p in primes]


def exact_products(a: Residues, b: Residues, primes: list[int], rows: slice, columns: slice) -> np.ndarray:
    """Exact inner products of a tile; beyond 64 bits the nearest number that fits."""
    modulus = 1
    for p in primes:
        modulus *= p
    wide = modulus > LONG
    total, weight = None, 1
    for p, x, y in zip(primes, a.parts, b.parts):
        # Each digit tells what is still missing from the remainder at this prime.
        part = sum(np.rint(x[rows, c:c + COLUMNS] @ y[columns, c:c + COLUMNS].T).astype(np.int64)
                   for c in range(0, max(x.shape[1], 1), COLUMNS)).astype(object if wide else np.int64)
        digit = part if total is None else (part - total) % p * pow(weight % p, -1, p)
        digit = centred(digit, p)
        total = digit if total is None else total + digit * weight
        weight *= p
    return np.clip(total, -LONG - 1, LONG).astype(np.int64) if wide else total


def best_in_rows(scores: np.ndarray, fits: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """``(row, column)`` of the ``k`` highest fitting scores of each row, ties to smaller ids."""
    masked = np.where(fits, scores, -LONG - 1)
    if masked.shape[1] > k:
        fits = fits & (masked >= np.partition(masked, -k, axis=1)[:, -k, None])
    row, column = np.nonzero(fits)
    order = np.lexsort((ids[column], ~scores[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < k], column[place < k]


def tiles(anchors: pa.Table, rows: pa.Table) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """Exact scores of all anchors against all rows, a tile at a time."""
    a, b = same_width(matrix(anchors.column("vector"), float), matrix(rows.column("vector"), float))
    bound = a.shape[1] * int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0))
    primes = moduli(a.shape[1], bound)
    left, right = Residues(a, primes), Residues(b, primes)
    for i in range(0, len(a), TILE):
        for j in range(0, len(b), TILE):
            part = slice(i, i + TILE), slice(j, j + TILE)
            yield *part, exact_products(left, right, primes, *part)


def gathered(found: list[tuple], names: list[str], k: int) -> pa.Table:
    """The ``k`` best of all tiles for each group; the last two columns are id and score, those before name the group."""
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, np.int64)] * len(names)
    *group, ids, scores = columns
    order = np.lexsort((ids, ~scores, *group))
    columns = [c[order] for c in columns]
    first = np.insert(np.any([c[1:] != c[:-1] for c in columns[:-2]], axis=0), 0, True)[:len(order)]
    place = np.arange(len(order)) - np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))
    return pa.table([pa.array(c[place < k], pa.int64()) for c in columns], names)


def usable_rows(vectors: DataFrame, scale: float, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """``id, label, vector`` in whole numbers, one row per id, without nulls and non-finite components."""
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    known = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite)
    one = known.groupBy("id").agg(F.min(F.struct("vector", "label")).alias("row"))
    whole = F.transform("row.vector", lambda x: F.floor(x * scale).cast("double"))
    # Labels of any type are compared by a number, as they only need to be equal or not.
    return one.select("id", F.xxhash64("row.label").alias("label"), whole.alias("vector"))


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   window: tuple[int, int] = (30, 90), scale: float = 256, id_col: str = "vec_id",
                   vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    A score is the inner product of two rows' components ``floor(scale * x)``,
    a whole number.  ``is_anchor`` is a condition on ``id``.  An anchor's
    positives are the ``positives`` other rows of its label that score highest.
    For each of them come the ``negatives`` highest rows of other labels whose
    score is between ``window`` per cent of the positive's.  Ties go to the
    smaller id, and fewer come where fewer exist.

    Rows whose id, label or vector is null or holds a null or non-finite
    component take no part.  Rows sharing an id count once.  Shorter vectors
    count as filled up with zeros.  Scores beyond 64 bits count as the nearest
    number that fits.  Other columns are not read.
    """
    rows = usable_rows(vectors, scale, id_col, vector_col, label_col)
    anchors = rows.where(is_anchor)
    anchor_blocks = max(1, -(-anchors.count() // ANCHORS_IN_BLOCK))
    blocks = max(1, -(-rows.count() // ROWS_IN_BLOCK))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def dealt(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        # New names for the columns let a table meet a part of itself.
        return df.toDF(*df.columns).withColumn(
            own, F.pmod(F.xxhash64("id"), F.lit(own_blocks)).cast("int")).withColumn(other, every(other_blocks))

    def meet(left: DataFrame, search, schema: str) -> DataFrame:
        left = dealt(left, "a", anchor_blocks, "b", blocks)
        right = dealt(rows, "b", blocks, "a", anchor_blocks)
        return left.groupBy("a", "b").cogroup(right.groupBy("a", "b")).applyInArrow(search, schema)

    def near(a: pa.Table, b: pa.Table) -> pa.Table:
        names, found = ["anchor_id", "positive_id", "positive_score"], []
        if not len(a) or not len(b):
            return gathered(found, names, positives)
        own, ids = a.column("id").to_numpy(), b.column("id").to_numpy()
        label, labels = a.column("label").to_numpy(), b.column("label").to_numpy()
        for i, j, scores in tiles(a, b):
            fits = (label[i, None] == labels[None, j]) & (own[i, None] != ids[None, j])
            row, column = best_in_rows(scores, fits, ids[j], positives)
            found.append((own[i][row], ids[j][column], scores[row, column]))
        return gathered(found, names, positives)

    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    chosen = (
        meet(anchors, near, "anchor_id bigint, positive_id bigint, positive_score bigint")
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= positives)
        .groupBy(F.col("anchor_id").alias("id"))
        .agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    )

    def far(a: pa.Table, b: pa.Table) -> pa.Table:
        names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
        found = []
        if not len(a) or not len(b):
            return gathered(found, names, negatives)
        own, ids = a.column("id").to_numpy(), b.column("id").to_numpy()
        label, labels = a.column("label").to_numpy(), b.column("label").to_numpy()
        # One line per anchor and place among its positives; a missing one has an empty window.
        mates = np.zeros((len(a), positives, 2), np.int64)
        low, high = np.full((len(a), positives), LONG), np.full((len(a), positives), -LONG - 1)
        for i, pairs in enumerate(a.column("positives").to_pylist()):
            for j, pair in enumerate(pairs):
                score = pair["positive_score"]
                mates[i, j] = pair["positive_id"], score
                low[i, j], high[i, j] = -(-window[0] * score // 100), window[1] * score // 100
        for i, j, scores in tiles(a, b):
            other = label[i, None] != labels[None, j]
            for place in range(positives):
                fits = other & (scores >= low[i, place, None]) & (scores <= high[i, place, None])
                row, column = best_in_rows(scores, fits, ids[j], negatives)
                found.append((own[i][row], *mates[i][row, place].T, ids[j][column], scores[row, column]))
        return gathered(found, names, negatives)

    found = meet(anchors.join(chosen, "id"), far, "anchor_id bigint, positive_id bigint, positive_score bigint, "
                                                  "negative_id bigint, negative_score bigint")
    hardest = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return found.withColumn("rank", F.row_number().over(hardest)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
