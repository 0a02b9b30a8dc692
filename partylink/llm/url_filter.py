"""Allow and block lists for URLs: a blocked Bloom filter in front of an exact hash join.

A rule names a host and the start of a path; it fits that host and all its
subdomains.  Each URL therefore has one candidate for every ending of its host
at a dot and every length that paths of rules have.  A Bloom filter of the
listed keys, one 64-bit block per key with ``BITS_SET`` bits, sorts out most
candidates; what passes is joined with the rules, which removes false hits.
Of the rules that fit, the longest decides.

Everything is DataFrame expressions.  The filter has a fixed number of blocks,
so its size doesn't grow with the list; a longer list only lets more false
candidates through to the join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCKS = 1 << 14
BITS_SET = 4
ALLOW, BLOCK = "allow", "block"


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case; empty without ``://``."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _hash(key: Column) -> Column:
    return F.xxhash64(key)


def _block(key: Column) -> Column:
    return F.pmod(_hash(key), F.lit(BLOCKS)).cast("int")


def _mask(key: Column) -> Column:
    """The key's bits within its block, from other parts of its hash than the block number."""
    bits = [F.call_function("shiftleft", F.lit(1).cast("bigint"),
                            F.shiftrightunsigned(_hash(key), 20 + 6 * i).bitwiseAND(63).cast("int"))
            for i in range(BITS_SET)]
    return reduce(lambda a, b: a.bitwiseOR(b), bits)


def _filter(keys: DataFrame) -> Column:
    """The filter's ``BLOCKS`` words as a constant array."""
    words = keys.groupBy(_block(F.col("key")).alias("block")).agg(F.bit_or(_mask(F.col("key"))).alias("word"))
    spread = keys.sparkSession.range(BLOCKS).join(words, F.col("id") == F.col("block"), "left").agg(
        F.array_sort(F.collect_list(F.struct("id", F.coalesce("word", F.lit(0).cast("bigint")).alias("word")))).alias("words"))
    text = spread.select(F.concat_ws(",", F.transform("words", lambda w: w["word"].cast("string")))).first()[0]
    return F.split(F.lit(text), ",").cast("array<bigint>")


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               default: str = ALLOW) -> DataFrame:
    """``id, host, path, rule, verdict``: the rule that decides on each URL, and its verdict.

    ``rules`` has ``host``, ``path`` and ``verdict``; rows with a null among
    them are no rules, and of rules for one host and path the strictest
    counts.  URLs that no rule fits get ``default`` and a null rule, as do
    null URLs and those without ``://``.  There is one row per row of ``pages``.
    """
    rules = rules.select(lower_ascii(F.col("host")).alias("rule_host"), F.col("path").alias("rule_path"), "verdict").dropna()
    rules = rules.groupBy("rule_host", "rule_path").agg(F.max("verdict").alias("listed")).withColumn(
        "key", F.concat("rule_host", F.lit("\n"), "rule_path"))
    words = _filter(rules.select("key"))
    # No more than the longest path has characters.
    sizes = F.lit(sorted(r[0] for r in rules.select(F.length("rule_path")).distinct().collect())).cast("array<int>")

    # The row number keeps pages apart that have the same id, or none.
    urls = pages.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    labels = F.split("host", r"\.")
    endings = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.transform(F.filter(sizes, lambda n: n <= F.length("path")), lambda n: F.substring(F.col("path"), F.lit(1), n))
    keys = F.flatten(F.transform(endings, lambda host: F.transform(starts, lambda path: F.concat(host, F.lit("\n"), path))))
    passing = F.filter(keys, lambda k: F.element_at(words, _block(k) + 1).bitwiseAND(_mask(k)) == _mask(k))

    hits = urls.select("row", "id", "host", "path", F.explode_outer(passing).alias("key")).join(rules, "key", "left")
    best = F.max(F.when(F.col("listed").isNotNull(), F.struct(
        (F.length("rule_host") + F.length("rule_path")).alias("size"), F.length("rule_host").alias("host_size"),
        F.concat("rule_host", "rule_path").alias("rule"), F.col("listed"))))
    return hits.groupBy("row", "id", "host", "path").agg(best.alias("best")).select(
        F.col("id").alias(id_col), "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.listed", F.lit(default)).alias("verdict"))
