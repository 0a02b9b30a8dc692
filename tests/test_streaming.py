"""Streaming jobs: equal to their batch counterparts, and restarts neither repeat nor skip."""

import os
import shutil

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from partylink import jobs
from partylink.sources.keyed_table import KeyedTable
from partylink.sources.schema import LIST_UPDATE


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def split_feed(spark, root, folder, parts=3):
    """Copy the change feed into several files, as if delivered over time (repeats included)."""
    feed = spark.read.schema(LIST_UPDATE).parquet(f"{root}/list_updates.parquet")
    chunks = feed.withColumn("_p", F.pmod(F.xxhash64("update_id", "received_at"), F.lit(parts)))
    paths = []
    for p in range(parts):
        path = os.path.join(folder, f"part{p}")
        chunks.where(F.col("_p") == p).drop("_p").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_a_merge_rewrites_only_the_buckets_it_changes(spark, scratch):
    schema = StructType.fromDDL("id bigint, version int, text string")
    table = KeyedTable(spark, os.path.join(scratch, "table"), schema, "id", ["version"], buckets=16)
    table.merge(spark.createDataFrame([(i, 1, "old") for i in range(200)], schema))
    number, before = table.state()
    assert table.merge(spark.createDataFrame([(7, 3, "new"), (7, 2, "late"), (8, 0, "older")], schema)) == 1
    after = table.state()[1]
    assert sum(before[b] != after[b] for b in before) == 1
    assert {r.id: r.text for r in table.read().collect()} == {i: "new" if i == 7 else "old" for i in range(200)}
    # A merge that stopped before its commit leaves the table as it was, and can run again.
    table._commit, commit = lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")), table._commit
    change = spark.createDataFrame([(9, 2, "later")], schema)
    with pytest.raises(RuntimeError):
        table.merge(change)
    assert table.read().where("text = 'later'").count() == 0
    table._commit = commit
    assert table.merge(change) == 1 and table.read().count() == 200
