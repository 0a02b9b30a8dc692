"""Best-fit packing of documents into training sequences of several permitted lengths.

Documents longer than the longest sequence fill whole sequences first; the
rest of each is packed.  Pieces are dealt over shards of bounded size by a
hash, and each shard is packed in one task, longest piece first:

* a piece goes into the open sequence whose free space it fills best;
* if none has room, a new one opens.  For each permitted length the largest
  pieces still waiting are laid into it in turn, and the length with the
  least cost per filled position wins;
* in the end every sequence shrinks to the shortest permitted length that
  holds its contents.

A shard of a hundred thousand pieces leaves as little padding as packing all
pieces together, and no task sees more.
"""

from __future__ import annotations

from bisect import bisect_left

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LENGTHS = (2048, 4096, 8192, 16384, 32768)
# Cost of a sequence of n positions: n * (1 + n / ATTENTION), as attention grows with the square.
ATTENTION = 1 << 20
SHARD_PIECES = 100_000


class FreeSpace:
    """Numbered entries by a size, with the nearest size found by bit arithmetic."""

    def __init__(self, most: int):
        self.at: list[list[int]] = [[] for _ in range(most + 1)]
        self.sizes = 0

    def add(self, size: int, entry: int) -> None:
        self.at[size].append(entry)
        self.sizes |= 1 << size

    def take(self, size: int) -> int:
        entry = self.at[size].pop()
        if not self.at[size]:
            self.sizes ^= 1 << size
        return entry

    def at_least(self, size: int) -> int | None:
        above = self.sizes >> size
        return size + (above & -above).bit_length() - 1 if above else None


def pack(pieces: list[int], lengths: tuple[int, ...] = LENGTHS) -> tuple[list[tuple[int, int]], list[int]]:
    """``(sequence, offset)`` of each piece, and the length of each sequence.

    Pieces must be at least 1 and at most the longest permitted length.
    """
    lengths = tuple(sorted(lengths))
    waiting = [0] * (lengths[-1] + 1)
    for size in pieces:
        waiting[size] += 1
    sizes = sum(1 << n for n, count in enumerate(waiting) if count)
    free, filled, places = FreeSpace(lengths[-1]), [], [(0, 0)] * len(pieces)

    def cost(length: int, first: int) -> float:
        """Cost per position that the first piece and the largest waiting ones fill."""
        room, held, left = length - first, {}, sizes
        while room > 0 and (below := left & ((2 << room) - 1)):
            size = below.bit_length() - 1
            times = min(room // size, waiting[size] - held.get(size, 0))
            held[size] = times
            room -= size * times
            left &= (1 << size) - 1
        return length * (1 + length / ATTENTION) / (length - room)

    for i in sorted(range(len(pieces)), key=lambda i: -pieces[i]):
        size = pieces[i]
        waiting[size] -= 1
        if not waiting[size]:
            sizes ^= 1 << size
        room = free.at_least(size)
        if room is None:
            room = min(lengths[bisect_left(lengths, size):], key=lambda length: cost(length, size))
            filled.append([room, 0])
            sequence = len(filled) - 1
        else:
            sequence = free.take(room)
        places[i] = sequence, filled[sequence][1]
        filled[sequence][1] += size
        if room > size:
            free.add(room - size, sequence)
    return places, [lengths[bisect_left(lengths, used)] for _, used in filled]


def pack_documents(docs: DataFrame, length: Column, id_col: str = "doc_id",
                   lengths: tuple[int, ...] = LENGTHS, shard_pieces: int = SHARD_PIECES) -> DataFrame:
    """``id, start, length, sequence_id, sequence_length, position``: where each part of a document goes.

    ``length`` gives a document's size in the unit of ``lengths``; null and
    negative sizes count as 0, and documents of size 0 take no place, so they
    have no row.  ``start`` is where the part begins in its document and
    ``position`` where it lies in its sequence.  Repeated rows are packed each
    on their own, and ids may be null.
    """
    most = max(lengths)
    rows = docs.select(F.col(id_col).alias("id"), F.greatest(F.coalesce(length, F.lit(0)), F.lit(0)).cast("bigint").alias("size"))
    whole = F.floor(F.col("size") / most).cast("bigint")
    full = rows.where(F.col("size") >= most).select("id", F.explode(F.sequence(F.lit(0).cast("bigint"), whole - 1)).alias("k")).select(
        "id", (F.col("k") * most).alias("start"), F.lit(most).cast("bigint").alias("length"),
        # Each row fills a sequence of its own, whatever its id.
        F.concat_ws("-", F.lit("full"), F.monotonically_increasing_id()).alias("sequence_id"), F.lit(most).alias("sequence_length"),
        F.lit(0).cast("bigint").alias("position"))
    rest = rows.select("id", (whole * most).alias("start"), (F.col("size") % most).alias("length")).where("length > 0")
    shards = max(1, -(-rest.count() // shard_pieces))

    def run(group: pa.Table) -> pa.Table:
        # In a fixed order, so that a task that runs again gives the same result.
        group = group.sort_by([("length", "descending"), ("id", "ascending"), ("start", "ascending")])
        places, sizes = pack(group.column("length").to_pylist(), lengths)
        shard = group.column("shard")[0].as_py()
        return pa.table([
            group.column("id"), group.column("start"), group.column("length"),
            pa.array([f"{shard}-{s}" for s, _ in places], pa.string()), pa.array([sizes[s] for s, _ in places], pa.int32()),
            pa.array([at for _, at in places], pa.int64())],
            ["id", "start", "length", "sequence_id", "sequence_length", "position"])

    key = rows.schema["id"].dataType.simpleString()
    packed = rest.withColumn("shard", F.pmod(F.xxhash64("id", "start", "length"), F.lit(shards))).groupBy("shard").applyInArrow(
        run, f"id {key}, start bigint, length bigint, sequence_id string, sequence_length int, position bigint")
    return full.unionByName(packed).withColumnRenamed("id", id_col)


def text_bytes(text_col: str = "text") -> Column:
    """Size of a text for a model that reads UTF-8 bytes, with one end mark per document."""
    return F.coalesce(F.octet_length(text_col), F.lit(0)) + 1
