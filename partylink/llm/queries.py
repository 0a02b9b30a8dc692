"""Queries over a folder of Parquet tables, each a function of ``(spark, root)``."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from partylink.llm.chat_trees import chat_sequences, read_conversations
from partylink.llm.dimension_scan import nearest_neighbours
from partylink.llm.hard_negatives import hard_negatives
from partylink.llm.language_id import held_out, identify_languages, learn_languages
from partylink.llm.near_duplicates import near_duplicates
from partylink.llm.norm_search import largest_products
from partylink.llm.packing import pack_documents, text_bytes
from partylink.llm.periodic_runs import periodic_runs
from partylink.llm.piece_counts import count_pieces
from partylink.llm.site_quality import judge_quality
from partylink.llm.trie_bpe import encoding_digests
from partylink.llm.url_filter import judge_urls
from partylink.llm.warc import archive_pages
from partylink.session import work_folder


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Number of unigram pieces of every document."""
    return count_pieces(read(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of the labelled ones."""
    docs = read(spark, root, "documents")
    model = learn_languages(docs.where(~held_out()))
    found = identify_languages(docs, model, row=F.struct("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out")))
    return found.select("row.*", "lang_pred", "score")


def document_encodings(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return encoding_digests(read(spark, root, "documents"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents linked by three-word shingles at a similarity of 0.85, with the one to keep of each group."""
    return near_duplicates(read(spark, root, "documents"), words=3, percent=85)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in training sequences of 2 to 32 thousand bytes."""
    return pack_documents(read(spark, root, "documents"), text_bytes())


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, from its text and the record of its source."""
    found = judge_quality(read(spark, root, "documents"), read(spark, root, "labels"), row=F.struct("doc_id"))
    return found.select("row.doc_id", "evidence", "site_score", "score", "kept")


def largest_inner_products(spark: SparkSession, root: str) -> DataFrame:
    """For every 50th vector, the five others with the largest inner product."""
    return largest_products(read(spark, root, "embeddings"), F.col("id") % 50 == 0)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """For every 50th vector, the five nearest others found by cosine."""
    return nearest_neighbours(read(spark, root, "embeddings"), F.col("id") % 50 == 0)


# Host, start of the path, verdict.
URL_RULES = """VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
    ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow') AS rules(host, path, verdict)"""


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The verdict of the URL rules on every page."""
    return judge_urls(read(spark, root, "pages"), spark.sql(f"SELECT * FROM {URL_RULES}"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page written to a WARC archive, found through the capture index and read back."""
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return archive_pages(read(spark, root, "pages"), work_folder(spark, "warc"), date, payloads=False).drop("payload")


def chat_digests(turns: DataFrame) -> DataFrame:
    """What training sequences hold of every conversation: all its turns, and the text a model learns from."""
    def text(parts: Column) -> Column:
        return F.array_join(parts, "")

    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read_conversations(chat_sequences(turns)).select(
        F.col("id").alias("conv_id"), F.array_size("turns").cast("bigint").alias("n_turns"),
        F.sha2(text(lines), 256).alias("turns_sha256"),
        F.length(text(F.col("learned"))).cast("bigint").alias("loss_chars"),
        F.sha2(text(F.col("learned")), 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))


def anchored_negatives(vectors: DataFrame) -> DataFrame:
    """For every 100th vector and its nearest of the same label, the hardest ones of other labels."""
    return hard_negatives(vectors, F.col("id") % 100 == 0)


def repetition_digests(docs: DataFrame) -> DataFrame:
    """Number of periodic runs of every document, its longest run, and digests of all runs and of the shortened text."""
    longest = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("longest"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = periodic_runs(docs).withColumn("top", longest)
    return found.select(
        "doc_id", F.array_size("runs").cast("bigint").alias("n_runs"), "top.start", (-F.col("top.longest")).alias("length"),
        "top.period", F.expr("-1000 * top.longest div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
