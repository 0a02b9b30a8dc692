"""Read the party lists and side tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from partylink.sources.schema import TABLE_SCHEMAS


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``{root}/{name}.parquet`` with its declared schema when one exists.

    Nullability in the declared schema documents the promises of the data;
    Parquet readers keep the file's own nullability, so nothing is enforced
    here.
    """
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")
