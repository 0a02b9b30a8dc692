"""Connected components of an undirected graph held as an edge DataFrame.

Min-label propagation with pointer jumping: every node starts with the
smallest of itself and its neighbours; each round a node takes the
smallest label among its neighbours, then jumps to its label's label.
Labels only decrease and stay inside the component, so the loop stops when
a round changes nothing; pointer jumping makes long chains converge in a
logarithmic number of rounds instead of one round per hop.

Each round is a join and a partially aggregated ``min``, so a node with a
huge degree is combined map-side.  The labels are written to the
cluster's checkpoint folder every round, which cuts the lineage so a lost
executor recomputes one round, not the whole loop.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partylink.session import work_folder


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node, label``: every node of an edge, labelled by the smallest node of its component.

    Nodes may be of any orderable type (numbers, strings, structs); "smallest"
    follows Spark's ordering of that type.
    """
    folder, tables = work_folder(edges.sparkSession, "components"), count()

    def written(df: DataFrame) -> DataFrame:
        # A table's size is read from its files; after checkpoint() the estimate would be squared in every round.
        path = f"{folder}/{next(tables)}"
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    both = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).unionByName(
        edges.select(F.col(dst).alias("a"), F.col(src).alias("b")))
    both = written(both.where(F.col("a").isNotNull() & F.col("b").isNotNull()).distinct())

    labels = written(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("_m")).select(
        "node", F.least("node", "_m").alias("label")))

    while True:
        # Propagate: the smallest label among a node's neighbours.
        spread = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(
            F.col("a").alias("node")).agg(F.min("label").alias("_n"))
        step = labels.join(spread, "node").select("node", F.least("label", "_n").alias("label"))
        # Jump: take the label of the label.
        jumped = step.alias("s").join(step.alias("t"), F.col("s.label") == F.col("t.node")).select(
            F.col("s.node").alias("node"), F.least(F.col("s.label"), F.col("t.label")).alias("label"))
        new = written(jumped)
        changed = new.alias("n").join(labels.alias("o"), "node").where(
            F.col("n.label") != F.col("o.label")).limit(1).count()
        labels = new
        if changed == 0:
            return labels


def component_sizes(labels: DataFrame) -> DataFrame:
    """Add ``size``: the number of nodes sharing each node's label.

    Nodes are counted and joined by label and a hash of the node, so a giant
    component is spread over as many tasks as a shuffle has.
    """
    width = int(labels.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = labels.withColumn("slot", F.pmod(F.xxhash64("node"), F.lit(width)).cast("int"))
    # At most one entry per slot is gathered for a label.
    sizes = (dealt.groupBy("label", "slot").count()
             .groupBy("label").agg(F.sum("count").alias("size"), F.collect_list("slot").alias("slots"))
             .select("label", "size", F.explode("slots").alias("slot")))
    return dealt.join(sizes, ["label", "slot"]).select("node", "label", "size")
