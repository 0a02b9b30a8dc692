"""Near-duplicate documents by b-bit MinHash, confirmed on whole shingle sets.

A document's set holds its distinct runs of ``words`` words.  Documents with
equal sets are one node from the start, so exact copies cost nothing more.

1. Each node gets MinHash minima.  Bands of ``BAND_ROWS`` minima are bucket
   keys, enough of them that a pair at the threshold shares a bucket but for
   one case in a million.  Of every minimum the low ``BITS`` bits are packed
   into a signature.
2. Every member of a bucket is paired with the bucket's first member only.
   Counting equal bits estimates the similarity (corrected for bits that agree
   by chance), which drops most false pairs; the others are confirmed on the
   two full texts.  Confirmed links are joined into components.
3. Buckets that still hold several components are compared in blocks of
   bounded size.  Signatures tell which members may link two components; the
   full sets of those are compared exactly inside a task, which reports only
   links that join components, never all pairs of a group.

Intermediate tables go to the cluster's checkpoint folder, so a lost
executor costs no more than the step at hand.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partylink.llm.texts import CACHE_WORDS, LONG_WORD, slices
from partylink.operators.components import connected_components
from partylink.session import work_folder

WORDS = 5
PERCENT = 80
BAND_ROWS = 5
MISSED = 1e-6
BITS = 2
# Standard deviations by which an estimate may fall short before a pair is dropped unconfirmed.
MARGIN = 6
# Shingles of a bucket's members that meet in one task, from either of two blocks.
BLOCK = 1_000_000
MIX = np.random.default_rng(11).integers(1 << 63, size=64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def bands_for(percent: int) -> int:
    """Bands that leave at most ``MISSED`` of the pairs at the threshold without a common bucket."""
    return math.ceil(math.log(MISSED) / math.log1p(-((percent / 100) ** BAND_ROWS)))


class WordHashes(dict):
    """64-bit hashes of words, remembered up to a bound."""

    def __missing__(self, word: bytes) -> int:
        h = xxhash.xxh3_64_intdigest(word)
        if len(word) <= LONG_WORD:
            if len(self) >= CACHE_WORDS:
                self.clear()
            self[word] = h
        return h


_hashes = WordHashes()


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words; a shorter text is one run, one without words none."""
    found = text.encode().lower().split() if text else []
    hashes = np.fromiter(map(_hashes.__getitem__, found), np.uint64, len(found))
    size = min(words, len(found))
    if not size:
        return hashes
    runs = sum(hashes[i:len(found) - size + 1 + i] * MIX[i + size] for i in range(size))
    return np.unique(runs ^ (runs >> np.uint64(31)))


class Sketcher:
    """MinHash minima of shingle sets, as bucket keys and packed low bits."""

    def __init__(self, percent: int):
        self.bands = bands_for(percent)
        self.size = self.bands * BAND_ROWS
        rng = np.random.default_rng(7)
        self.factor = rng.integers(1 << 31, size=(self.size, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
        self.offset = rng.integers(1 << 32, size=(self.size, 1), dtype=np.uint32)

    def minima(self, hashes: np.ndarray) -> np.ndarray:
        narrow = ((hashes * MIX[60]) >> np.uint64(32)).astype(np.uint32)
        return reduce(np.minimum, ((narrow[i:i + 2048] * self.factor + self.offset).min(axis=1)
                                   for i in range(0, len(narrow), 2048)))

    def keys(self, minima: np.ndarray) -> np.ndarray:
        """One bucket key per band."""
        rows = minima.reshape(self.bands, BAND_ROWS).astype(np.uint64)
        mixed = ((rows + np.uint64(1)) * MIX[20:20 + BAND_ROWS]).sum(axis=1) + np.arange(self.bands, dtype=np.uint64)
        mixed = (mixed ^ (mixed >> np.uint64(29))) * MIX[40]
        return (mixed ^ (mixed >> np.uint64(32))).view(np.int64)

    def signature(self, minima: np.ndarray) -> np.ndarray:
        """The low bits, one plane after another, in 64-bit words."""
        planes = np.zeros((BITS, 64 * math.ceil(self.size / 64)), np.uint8)
        for bit in range(BITS):
            planes[bit, :self.size] = (minima >> np.uint32(bit)) & np.uint32(1)
        return np.packbits(planes, axis=1).reshape(-1).view(np.int64)


def least_equal(percent: int) -> int:
    """Equal low-bit groups that a pair at the threshold has but for the rarest cases."""
    size, chance = bands_for(percent) * BAND_ROWS, 0.5 ** BITS
    expected = chance + (1 - chance) * percent / 100
    return math.floor(size * expected - MARGIN * math.sqrt(size * expected * (1 - expected)))


def equal_groups(a: str, b: str, size: int) -> Column:
    """Number of minima whose low bits agree, from two signature columns."""
    words = math.ceil(size / 64)
    differ = [reduce(lambda x, y: x.bitwiseOR(y), (F.col(a)[p * words + w].bitwiseXOR(F.col(b)[p * words + w])
                                                   for p in range(BITS))) for w in range(words)]
    return F.lit(size) - sum(F.bit_count(d) for d in differ)


def _sketches(docs: DataFrame, words: int, percent: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketcher = Sketcher(percent)
        for batch in batches:
            for part in slices(batch, "text"):
                sizes, nodes, keys, signatures = [], [], [], []
                for text in part.column("text").to_pylist():
                    found = shingles(text, words)
                    sizes.append(len(found))
                    minima = sketcher.minima(found) if len(found) else None
                    nodes.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
                    keys.append(sketcher.keys(minima) if len(found) else None)
                    signatures.append(sketcher.signature(minima) if len(found) else None)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc"), part.column("row"), part.column("text_hash"), pa.array(sizes, pa.int64()),
                     pa.array(nodes, pa.binary()), pa.array(keys, pa.list_(pa.int64())),
                     pa.array(signatures, pa.list_(pa.int64()))],
                    ["doc", "row", "text_hash", "n", "node", "keys", "bits"])

    key = docs.schema["doc"].dataType.simpleString()
    return docs.select("doc", "row", "text_hash", "text").mapInArrow(
        run, f"doc {key}, row bigint, text_hash bigint, n bigint, node binary, keys array<bigint>, bits array<bigint>")


def _rank() -> Column:
    """What orders the rows of a group: the smallest id comes first, null ids last, and row numbers break ties."""
    return F.struct(F.col("doc").isNull().alias("no_id"), "doc", "row")


class NearDuplicates:
    """One run over one set of documents; ``components`` is the entry point below."""

    def __init__(self, docs: DataFrame, words: int, percent: int):
        self.spark, self.words, self.percent = docs.sparkSession, words, percent
        self.size = bands_for(percent) * BAND_ROWS
        self.folder, self.tables = work_folder(self.spark, "near_duplicates"), 0
        self.docs = docs
        self.sketches = self.stage(_sketches(docs, words, percent))
        # One node per distinct set, with the first row that has it.
        self.nodes = self.stage(self.sketches.where("n > 0").groupBy("node").agg(
            F.min(F.struct(_rank().alias("rank"), "text_hash", "n", "bits", "keys")).alias("_")).select(
                "node", "_.rank.doc", "_.rank.row", "_.text_hash", "_.n", "_.bits", "_.keys"))

    def stage(self, df: DataFrame) -> DataFrame:
        """Write a table to the shared folder and read it back; Spark then knows its size."""
        self.tables += 1
        path = f"{self.folder}/{self.tables}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def confirm(self, pairs: DataFrame) -> DataFrame:
        """The pairs ``a, b`` of nodes whose full sets are similar enough."""
        words, percent = self.words, self.percent

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            last, first = None, None
            for batch in batches:
                keep = []
                for a, text_a, text_b in zip(*(batch.column(c).to_pylist() for c in ("a", "text_a", "text_b"))):
                    if a != last:  # rows come sorted by a
                        last, first = a, shingles(text_a, words)
                    second = shingles(text_b, words)
                    common = len(np.intersect1d(first, second, assume_unique=True))
                    keep.append(100 * common >= percent * (len(first) + len(second) - common))
                yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

        texts = self.texts
        return self.stage(
            pairs.select("a", "b").join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
            .join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
            .select("a", "text_a", "b", "text_b").mapInArrow(run, "a binary, b binary"))

    def likely(self, pairs: DataFrame) -> DataFrame:
        """Pairs of nodes that their sizes and signatures don't rule out."""
        for side in "ab":
            pairs = pairs.join(self.nodes.select(F.col("node").alias(side), F.col("n").alias(f"n_{side}"),
                                                 F.col("bits").alias(f"bits_{side}")), side)
        return pairs.where(
            (100 * F.least("n_a", "n_b") >= self.percent * F.greatest("n_a", "n_b"))
            & (equal_groups("bits_a", "bits_b", self.size) >= least_equal(self.percent))).select("a", "b")

    def components(self) -> DataFrame:
        """``doc, row, n, component, kept``, a row per document."""
        spread = self.nodes.select("node", "n", F.explode("keys").alias("key"))
        shared = spread.groupBy("key").agg(
            F.min("node").alias("first"), F.max("node").alias("last"),
            F.ceil(F.sum("n") / BLOCK).cast("int").alias("blocks")).where("first < last").drop("last")
        members = self.stage(spread.drop("n").join(shared, "key"))
        star = self.stage(self.likely(
            members.where("node != first").select(F.col("first").alias("a"), F.col("node").alias("b")).distinct()))
        wanted = self.nodes.select("node", F.col("doc").alias("of_doc"), F.col("text_hash").alias("of_hash")).join(
            members.select("node").distinct(), "node")
        self.texts = self.stage(
            self.docs.join(wanted, (F.col("text_hash") == F.col("of_hash")) & F.col("doc").eqNullSafe(F.col("of_doc")))
            .dropDuplicates(["node"]).select("node", "text"))
        links = self.confirm(star)
        labels = connected_components(links, "a", "b")
        more = self.stage(self.between_components(members, labels))
        if not more.isEmpty():
            labels = connected_components(links.unionByName(more), "a", "b")
        named = self.nodes.select("node", "doc", "row").join(labels, "node", "left").withColumn(
            "label", F.coalesce("label", "node"))
        first = named.groupBy("label").agg(F.min(_rank()).alias("first"))
        by_node = named.join(first, "label").select(
            "node", F.col("first.doc").alias("component"), F.col("first.row").alias("kept_row"))
        return self.sketches.select("doc", "row", "n", "node").join(by_node, "node", "left").select(
            "doc", "row", "n", F.coalesce("component", "doc").alias("component"),
            (F.col("kept_row").isNull() | (F.col("row") == F.col("kept_row"))).alias("kept"))

    def between_components(self, members: DataFrame, labels: DataFrame) -> DataFrame:
        """Confirmed links ``a, b`` inside buckets that join two components."""
        named = members.select("key", "node", "blocks").join(labels, "node", "left").withColumn(
            "label", F.coalesce("label", "node"))
        mixed = named.groupBy("key").agg(F.min("label").alias("x"), F.max("label").alias("y")).where("x < y")
        last = F.col("blocks") - 1
        rows = (named.join(mixed.select("key"), "key")
                .join(self.nodes.select("node", "n", "bits"), "node")
                .withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
                .withColumn("other", F.explode(F.sequence(F.lit(0), last)))
                .select("key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                        "node", "label", "n", "bits"))
        size, least, words, percent = self.size, least_equal(self.percent), self.words, self.percent

        def may_link(group: pa.Table) -> pa.Table:
            _, label = np.unique(np.array(group.column("label").to_pylist(), object), return_inverse=True)
            n = group.column("n").to_numpy()
            bits = np.array(group.column("bits").to_pylist(), np.int64).reshape(len(n), BITS, -1)
            likely = np.zeros(len(n), bool)
            for r in range(len(n)):
                differ = np.bitwise_or.reduce(bits ^ bits[r], axis=1).view(np.uint64)
                likely[r] = ((label != label[r]) & (size - np.bitwise_count(differ).sum(axis=1, dtype=int) >= least)
                             & (100 * np.minimum(n, n[r]) >= percent * np.maximum(n, n[r]))).any()
            return group.select(["key", "i", "j", "node", "label"]).filter(pa.array(likely))

        def link(group: pa.Table) -> pa.Table:
            _, label = np.unique(np.array(group.column("label").to_pylist(), object), return_inverse=True)
            sets = [shingles(t, words) for t in group.column("text").to_pylist()]
            found = joining_links(sets, label, percent)
            nodes = group.column("node").to_pylist()
            return pa.table([pa.array([nodes[x[i]] for x in found], pa.binary()) for i in (0, 1)], ["a", "b"])

        likely = self.stage(rows.groupBy("key", "i", "j").applyInArrow(
            may_link, "key bigint, i int, j int, node binary, label binary"))
        return (likely.join(self.texts, "node").groupBy("key", "i", "j")
                .applyInArrow(link, "a binary, b binary").distinct())


def joining_links(sets: list[np.ndarray], label: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Pairs of similar enough sets that join all groups which any such pair joins.

    ``label`` numbers the groups known so far.  Common elements are counted
    exactly, for one set against all others at a time.
    """
    sizes = np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, value = np.unique(np.concatenate(sets), return_inverse=True)
    by_value = owner[np.argsort(value, kind="stable")]
    ends = np.cumsum(np.bincount(value))
    starts = ends - np.bincount(value)
    offsets = np.cumsum(sizes) - sizes
    label, largest, out = label.copy(), np.bincount(label).argmax(), []
    # A link into the largest group is found from its other end.
    for r in np.flatnonzero(label != largest):
        mine = value[offsets[r]:offsets[r] + sizes[r]]
        counts = ends[mine] - starts[mine]
        at = np.arange(counts.sum()) + np.repeat(starts[mine] - np.cumsum(counts) + counts, counts)
        common = np.bincount(by_value[at], minlength=len(sets))
        for other in np.flatnonzero(100 * common >= percent * (sizes + sizes[r] - common)):
            if label[other] != label[r]:
                label[label == label[other]] = label[r]
                out.append((int(r), int(other)))
    return out


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = WORDS, percent: int = PERCENT, key_col: str | None = None) -> DataFrame:
    """``id, n_shingles, component_id, kept``: groups of documents linked by similar shingle sets.

    Two documents are linked if their common shingles make up at least
    ``percent`` per cent of all their shingles.  ``component_id`` is the
    smallest id that links lead to, the document's own included, and ``kept``
    marks one row with that id.  A document without words has no shingles and
    stays alone.  There is one row per row of ``docs``: repeated rows are copies
    of each other, and a null id is never kept if its group has another.
    ``component_id`` is null only for groups in which no row has an id.
    ``key_col`` names a column of whole numbers that tell the rows apart; it
    decides between rows with equal ids and is added to the result.
    Only upper-case A-Z is folded, and words end at ASCII white space.
    """
    rows = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"),
                       F.xxhash64(F.col(text_col)).alias("text_hash"),
                       (F.col(key_col) if key_col else F.monotonically_increasing_id()).alias("row"))
    found = NearDuplicates(rows, words, percent).components()
    return found.select(F.col("doc").alias(id_col), F.col("n").alias("n_shingles"),
                        F.col("component").alias("component_id"), "kept",
                        *([F.col("row").alias(key_col)] if key_col else []))
