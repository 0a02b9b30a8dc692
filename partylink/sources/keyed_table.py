"""A table keyed by id that is merged into, bucket by bucket, and never rewritten as a whole.

Rows are dealt over a fixed number of buckets by a hash of their id.  A merge
writes new versions of the buckets it changes into a folder of its own, and then
one small commit file that names the current folder of every bucket.  Readers
follow the latest commit, so they see all of a merge or nothing.  A merge that
stops halfway leaves files that no commit names; nothing has to be repaired or
removed, and running it again completes it.

Each row carries an order, and a merge keeps the row of each id that is highest in
it.  So rows may arrive in any order, and merging the same rows again changes
nothing and writes nothing.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BUCKETS = 64


class KeyedTable:
    """The table at ``path`` with rows of ``schema``, one per ``key``, the highest in ``order``.

    ``buckets`` counts only when the table is created.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: str, order: list[str], buckets: int = BUCKETS):
        self.spark, self.path, self.schema, self.key, self.order = spark, path.rstrip("/"), schema, key, order
        self.buckets = buckets
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._fs = self._hadoop.Path(self.path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _commits(self) -> list[int]:
        folder = self._hadoop.Path(f"{self.path}/commits")
        if not self._fs.exists(folder):
            return []
        return sorted(int(f.getPath().getName()) for f in self._fs.listStatus(folder) if f.getPath().getName().isdigit())

    def state(self) -> tuple[int, dict[str, str | None]]:
        """Number of the latest commit and the folder of each bucket; 0 and empty buckets before the first."""
        numbers = self._commits()
        if not numbers:
            return 0, {str(b): None for b in range(self.buckets)}
        text = self.spark.read.text(f"{self.path}/commits/{numbers[-1]}", wholetext=True).first()[0]
        return numbers[-1], json.loads(text)

    def _commit(self, number: int, folders: dict[str, str | None]) -> None:
        # A rename makes the whole file appear at once, and fails if another merge was first.
        draft = self._hadoop.Path(f"{self.path}/commits/_{uuid.uuid4().hex}")
        out = self._fs.create(draft, False)
        out.write(json.dumps(folders).encode())
        out.close()
        target = self._hadoop.Path(f"{self.path}/commits/{number}")
        if self._fs.exists(target) or not self._fs.rename(draft, target):
            raise RuntimeError(f"another merge into {self.path} came first; run this one again")

    def _read(self, folders: list[str | None]) -> DataFrame:
        known = [f"{self.path}/{f}" for f in folders if f]
        reader = self.spark.read.schema(self.schema)
        return reader.parquet(*known) if known else self.spark.createDataFrame([], self.schema)

    def read(self) -> DataFrame:
        """All current rows."""
        return self._read(list(self.state()[1].values()))

    def _bucket(self, count: int) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(count)).cast("int")

    def merge(self, rows: DataFrame) -> int:
        """Merge ``rows``, which may repeat ids, and return how many buckets got a new version."""
        number, folders = self.state()
        columns, order = self.schema.fieldNames(), F.struct(*self.order)
        rest = [c for c in columns if c != self.key and c not in self.order]

        def highest(df: DataFrame) -> DataFrame:
            best = df.groupBy(self.key).agg(F.max(F.struct(*self.order, *rest)).alias("row"))
            return best.select(self.key, "row.*").select(*columns)

        # What comes in is compared with the buckets it falls into; only newer rows count as a change.
        incoming = f"{self.path}/incoming/{uuid.uuid4().hex}"
        highest(rows).withColumn("bucket", self._bucket(len(folders))).write.parquet(incoming)
        staged = self.spark.read.parquet(incoming)
        touched = [str(r.bucket) for r in staged.select("bucket").distinct().collect()]
        current = self._read([folders[b] for b in touched])
        known = current.select(F.col(self.key).alias("_key"), order.alias("_order"))
        newer = staged.join(known, F.col(self.key) == F.col("_key"), "left").where(
            F.col("_key").isNull() | (order > F.col("_order"))).select(*columns, "bucket")
        changed = [str(r.bucket) for r in newer.select("bucket").distinct().collect()]
        if not changed:
            return 0
        version = f"versions/{uuid.uuid4().hex}"
        merged = highest(self._read([folders[b] for b in changed]).unionByName(newer.select(*columns)))
        merged.withColumn("bucket", self._bucket(len(folders))).repartition("bucket").write.partitionBy("bucket").parquet(
            f"{self.path}/{version}")
        self._commit(number + 1, folders | {b: f"{version}/bucket={b}" for b in changed})
        return len(changed)
