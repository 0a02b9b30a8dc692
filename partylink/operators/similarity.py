"""Edit-distance join of two name sets without comparing every pair.

Segment filtering (Li, Deng, Wang and Feng, "PASS-JOIN: A Partition-based
Method for Similarity Joins", PVLDB 5(3), 2011), with two segments a key: cut
a right string of length ``L`` into ``t + 2`` segments.  A left string within
``t`` edits contains at least two of them unchanged, each shifted by no more
than the edits made before it.  So every right name emits a key for each two of
its segments (six for ``t = 2``) and every left name emits the substrings that
could be those two in a right name of each length ``L`` within ``t`` of its own
(at most 42 keys for ``t = 2``).  An equi-join on the keys finds every pair
within ``t`` edits; ``levenshtein(a, b, t)`` then removes the false ones.  Two
segments hold half of a name.  One of three would give fewer keys, but far more
names share it, and the false pairs grow with the square of the lists.

Segments are equally long unless ``tail`` makes the last one longer.  Names of
organisations end in common words (``... trading``), and two equal segments
would often hold nothing else; with most of the name in one segment, every key
also holds a piece of its telling start.

The join is an ordinary hash or sort-merge equi-join that Spark plans and
shuffles on the key.  Keys shared by very many names of either side (a long
common prefix, a frequent word) are split into a grid: a hot key's right names
are dealt over its columns and its left probes over its rows, each repeated
along the other direction, so no single task has to verify a hot key's pairs
alone.
"""

from __future__ import annotations

from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partylink.operators.expand import unbroadcast
from partylink.session import work_folder

DEFAULT_THRESHOLD = 2
# Names of one side per key above which a key is split over several tasks.
DEFAULT_HOT_KEY_ROWS = 20000
# One name in so many is looked at to find those keys.
SAMPLED = 16


def shuffle_width(spark) -> int:
    """Number of partitions for CPU-heavy shuffles: the session's shuffle setting."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _bounds(length: Column, i: Column | int, parts: int, tail: int = 1) -> tuple[Column, Column]:
    """Start and end of segment ``i``; the last is ``tail`` times as long as the others."""
    at = lambda n: F.floor(length * n / (parts - 1 + tail)).cast("int")
    return at(i), F.when(F.lit(i) == parts - 1, length).otherwise(at(i + 1))


def probe_shapes(threshold: int, exact: bool = True, shorter_only: bool = False) -> list[tuple[int, int, int, int, int]]:
    """The ``(length difference, first segment, second segment, their shifts)`` probes a left name tries.

    ``length difference`` is the left length minus the right length.  Two
    unchanged segments can always be chosen so that before, between and after
    them lie no more edits than segments, so no part changes its length by
    more than that.  The approximate set leaves out names that gained (or lost)
    characters in two of these parts, which misses only pairs two or more edits
    apart.  ``shorter_only`` keeps the probes against right names at least as
    long as the left name, which is enough when both sides hold the same names.
    """
    up_to = lambda n: range(-n, n + 1)
    shapes = []
    for i, j in combinations(range(threshold + 2), 2):
        for before, between, after in product(up_to(i), up_to(j - i - 1), up_to(threshold + 1 - j)):
            difference = before + between + after
            changed = [c for c in (before, between, after) if c]
            if shorter_only and difference > 0:
                continue
            if not exact and len(changed) > 1 and (min(changed) > 0 or max(changed) < 0):
                continue
            shapes.append((difference, i, j, before, before + between))
    return shapes


def right_segment_keys(names: DataFrame, col: str, threshold: int, tail: int = 1) -> DataFrame:
    """``(name, L, i, seg)``: each two of a name's ``threshold + 2`` segments; ``i`` tells which."""
    parts = threshold + 2
    length = F.length(col)

    def segment(i: int) -> Column:
        start, end = _bounds(length, i, parts, tail)
        return F.col(col).substr(start + 1, end - start)

    segments = [F.struct(F.lit(i * parts + j).alias("i"), F.concat(segment(i), segment(j)).alias("seg"))
                for i, j in combinations(range(parts), 2)]
    return names.select(
        F.col(col).alias("name"), length.alias("L"), F.explode(F.array(*segments)).alias("k")
    ).select("name", "L", "k.i", "k.seg")


def left_probe_keys(names: DataFrame, col: str, threshold: int, exact: bool = True,
                    shorter_only: bool = False, tail: int = 1) -> DataFrame:
    """``(name, L, i, seg)``: every two substrings of a name that may equal two right segments.

    The probe shapes are a literal array exploded per name, so the key
    arithmetic below is plain column expressions inside whole-stage codegen.
    A name with repeated characters may emit the same key twice; the final
    de-duplication of pairs absorbs that.
    """
    parts = threshold + 2
    fields = ["dl", "i", "j", "di", "dj"]
    shapes = F.array(*[F.struct(*[F.lit(v).alias(f) for f, v in zip(fields, shape)])
                       for shape in probe_shapes(threshold, exact, shorter_only)])
    probes = names.select(F.col(col).alias("name"), F.length(col).alias("M"), F.explode(shapes).alias("s"))
    probes = probes.select("name", "M", "s.*", (F.col("M") - F.col("s.dl")).alias("L")).where("L >= 0")
    (a, a_end), (b, b_end) = (_bounds(F.col("L"), F.col(c), parts, tail) for c in ("i", "j"))
    probes = probes.withColumns({"a": a + F.col("di"), "a_size": a_end - a, "b": b + F.col("dj"), "b_size": b_end - b})
    return probes.where("a >= 0 AND a + a_size <= b AND b + b_size <= M").select(
        "name", "L", (F.col("i") * parts + F.col("j")).alias("i"),
        F.concat(F.col("name").substr(F.col("a") + 1, F.col("a_size")), F.col("name").substr(F.col("b") + 1, F.col("b_size"))).alias("seg"))


KEY = ["L", "i", "seg"]


CELL = ["grid_row", "grid_col"]


def _hot_keys(right: DataFrame, left: DataFrame | None, keys, probes, hot_key_rows: int, width: int) -> DataFrame | None:
    """Keys held by more than about ``hot_key_rows`` names of a side, with the size of their grid, or None.

    ``keys`` and ``probes`` make the keys of a side's names (column ``n``).
    They are counted on one name in ``SAMPLED``: the table decides only how
    work is split, never which pairs are compared.  A key has
    ``probes / hot_key_rows`` grid rows and ``right names / hot_key_rows``
    columns, rounded up; without ``left`` one row.  The table is written, so
    that Spark knows its true size and broadcasts it only below the session's
    limit.
    """
    sampled = F.pmod(F.xxhash64("n", F.lit(2)), F.lit(SAMPLED)) == 0
    both = keys(right.where(sampled).distinct()).select(*KEY, F.lit(0).alias("lefts"), F.lit(1).alias("rights"))
    if left is not None:
        both = both.unionByName(probes(left.where(sampled).distinct()).select(*KEY, F.lit(1).alias("lefts"), F.lit(0).alias("rights")))
    size = lambda c: F.greatest(F.ceil(F.col(c) * SAMPLED / hot_key_rows), F.lit(1)).cast("int")
    hot = (
        both.groupBy(*KEY).agg(F.sum("lefts").alias("lefts"), F.sum("rights").alias("rights"))
        .where(F.greatest("lefts", "rights") * SAMPLED > hot_key_rows)
        .select(*KEY, size("lefts").alias("grid_rows"), size("rights").alias("grid_cols"),
                F.explode(F.sequence(F.lit(0), F.lit(width - 1))).alias("slot"))
    )
    folder = work_folder(right.sparkSession, "hot_keys")
    hot.write.parquet(folder)
    hot = right.sparkSession.read.schema(hot.schema).parquet(folder)
    return None if hot.isEmpty() else hot


def _place(keys: DataFrame, hot: DataFrame | None, width: int, own: str, other: str) -> DataFrame:
    """Give each key row its place in the ``own`` direction of the grid and repeat it along the ``other``.

    The grid sizes are joined on the key and a slot, a hash of the name, so
    where Spark doesn't broadcast them a hot key's rows still meet them in
    ``width`` tasks.
    """
    if hot is None:
        return keys.withColumns({own: F.lit(0), other: F.lit(0)})
    slot = F.pmod(F.xxhash64("name"), F.lit(width)).cast("int")
    # Another seed than the slot's, so that the places of one slot's names differ.
    place = F.pmod(F.xxhash64("name", F.lit(1)), F.coalesce(f"{own}s", F.lit(1))).cast("int")
    return (
        keys.withColumn("slot", slot).join(hot, [*KEY, "slot"], "left")
        .withColumn(own, place)
        .withColumn(other, F.explode(F.sequence(F.lit(0), F.coalesce(F.col(f"{other}s") - 1, F.lit(0)))))
        .drop("slot", "grid_rows", "grid_cols")
    )


def _distinct_names(names: DataFrame, col: str, width: int) -> DataFrame:
    return (names.select(F.col(col).alias("n")).where(F.col("n").isNotNull())
            .repartition(width, "n").distinct())


class SegmentIndex:
    """Segment keys of one name set, hash-partitioned by key, for probing again and again.

    Building it once and persisting it lets a stream of small name sets
    (new list entries, say) be matched against a large static list without
    recomputing the large side's keys for every micro-batch.  Where the
    probing names are known beforehand, ``known`` (column ``n``) lets the index
    split keys that many of them share.  ``tail`` is the length of a name's last
    segment, in lengths of the others.
    """

    def __init__(self, names: DataFrame, col: str = "name", threshold: int = DEFAULT_THRESHOLD,
                 hot_key_rows: int | None = DEFAULT_HOT_KEY_ROWS, width: int | None = None,
                 known: DataFrame | None = None, exact: bool = True, self_join: bool = False, tail: int = 1):
        self.threshold, self.exact, self.self_join, self.tail = threshold, exact, self_join, tail
        self.width = width or shuffle_width(names.sparkSession)
        all_names = names.select(F.col(col).alias("n")).where(F.col("n").isNotNull())
        segments = lambda found: right_segment_keys(found, "n", threshold, tail)
        self.hot = _hot_keys(all_names, known, segments, self.probe_keys, hot_key_rows, self.width) if hot_key_rows else None
        keys = _place(segments(_distinct_names(all_names, "n", self.width)), self.hot, self.width, "grid_col", "grid_row")
        self.keys = keys.withColumnRenamed("name", "right_name").repartition(self.width, *KEY, *CELL)
        if known is not None:
            # As many names probe as are indexed; a few new ones may still be broadcast to an index kept for them.
            self.keys = unbroadcast(self.keys)

    def probe_keys(self, names: DataFrame) -> DataFrame:
        return left_probe_keys(names, "n", self.threshold, self.exact, shorter_only=self.self_join, tail=self.tail)

    def persist(self) -> SegmentIndex:
        self.keys = self.keys.persist()
        return self

    def probe(self, names: DataFrame, col: str = "name") -> DataFrame:
        """Pairs ``left_name, right_name, distance`` of probing names against the index."""
        probes = self.probe_keys(_distinct_names(names, col, self.width))
        lkeys = _place(probes, self.hot, self.width, "grid_row", "grid_col")
        lkeys = lkeys.withColumnRenamed("name", "left_name").repartition(self.width, *KEY, *CELL)
        pairs = lkeys.join(self.keys, KEY + CELL).select("left_name", "right_name")
        if self.self_join:
            # Each unordered pair is probed from its shorter name; names of
            # equal length meet twice, so keep one orientation of those.
            same = F.length("left_name") == F.length("right_name")
            pairs = pairs.where(~same | (F.col("left_name") <= F.col("right_name")))
        pairs = (
            pairs.withColumn("distance", F.levenshtein("left_name", "right_name", self.threshold))
            .where(F.col("distance") >= 0)
            .distinct()
        )
        if self.self_join:
            # A union with the swapped pairs would compare all names a second time.
            swapped = F.struct(F.col("right_name").alias("left_name"), F.col("left_name").alias("right_name"))
            both = F.array_distinct(F.array(F.struct("left_name", "right_name"), swapped))
            pairs = pairs.select(F.explode(both).alias("pair"), "distance").select("pair.*", "distance")
        return pairs


def edit_distance_pairs(
    left: DataFrame,
    right: DataFrame,
    left_col: str = "name",
    right_col: str = "name",
    threshold: int = DEFAULT_THRESHOLD,
    hot_key_rows: int | None = DEFAULT_HOT_KEY_ROWS,
    exact: bool = True,
    self_join: bool = False,
    tail: int = 1,
) -> DataFrame:
    """All distinct pairs of a left and a right string within ``threshold`` edits.

    Returns ``left_name, right_name, distance``.  Null strings never pair; an
    empty string pairs with every string of up to ``threshold`` characters.
    Distances count Unicode characters.  With ``exact=False`` fewer probes
    are tried and a few distance-``threshold`` pairs may be missed; pairs
    returned are always correct.  With ``self_join=True`` the two inputs
    hold the same names, so each unordered pair is probed from its shorter
    name, verified once and returned in both orientations.  ``tail`` changes
    only which names are compared: a longer last segment suits names that end
    in common words.

    Verifying candidates is CPU work on few bytes, so the join is sized by
    the configured shuffle width rather than by bytes: an explicit partition
    count is kept by adaptive execution, and both sides share it, so the
    join reads them without another exchange.
    """
    known = left.select(F.col(left_col).alias("n")).where(F.col("n").isNotNull())
    index = SegmentIndex(right, right_col, threshold, hot_key_rows, known=known, exact=exact, self_join=self_join, tail=tail)
    return index.probe(known, "n")
