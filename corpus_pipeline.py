"""Prepare a document corpus for training: quality, language, near duplicates, then packing into sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partylink.llm.language_id import identify_languages, learn_languages, with_known
from partylink.llm.near_duplicates import near_duplicates
from partylink.llm.packing import pack_documents, text_bytes
from partylink.llm.site_quality import good_rows
from partylink.session import work_folder

# A text that no language explains better than this isn't kept.
LEAST_CERTAIN = 0.5


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return good_rows(docs, labels)


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters, those in no known language and those whose language stays unclear."""
    folder = work_folder(spark, "known_languages")
    # A judgement depends on the text alone, so it's written with the text's hash and not with another copy of the document.
    text = {"a": F.xxhash64("text"), "b": F.xxhash64("text", F.lit(1))}
    found = identify_languages(docs, learn_languages(docs), row=F.struct("lang", *[c.alias(k) for k, c in text.items()]))
    found.write.parquet(folder)
    judged = with_known(spark.read.parquet(folder))
    rejected = judged.where(~F.col("known") | (F.col("score") < LEAST_CERTAIN)).select("row.a", "row.b").distinct()
    return docs.select(F.struct("*").alias("row"), *[c.alias(k) for k, c in text.items()]).join(
        rejected, ["a", "b"], "left_anti").select("row.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, whatever ids its rows have."""
    folder = work_folder(spark, "distinct_documents")
    # Row numbers are written, so that they stay the same in every later read.
    docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("key")).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    found = near_duplicates(rows.select("key", "row.doc_id", "row.text"), key_col="key")
    found.where("NOT kept").select("key").write.parquet(f"{folder}/dropped")
    return rows.join(spark.read.parquet(f"{folder}/dropped"), "key", "left_anti").select("row.*")


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the documents into training sequences."""
    return pack_documents(docs, text_bytes())


STAGES = [
    ("quality classifier", good_documents),
    ("language ID", known_languages),
    ("near duplicates", distinct_documents),
    ("best-fit packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each on the written result of the one before."""
    folder = work_folder(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
