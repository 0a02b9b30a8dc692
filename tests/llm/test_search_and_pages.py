"""Vector search, URL rules and WARC archives on small rows that the tests build."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from partylink.llm.dimension_scan import nearest_neighbours
from partylink.llm.norm_search import largest_products
from partylink.llm.url_filter import judge_urls
from partylink.llm.warc import archive_pages

PAGES = "page_id long, url string, html string, host string, key string"


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(6)
    rows = [(i, (rng.normal(size=16) * rng.choice([0.1, 1, 30])).tolist()) for i in range(1500)]
    rows += [(i, rows[0][1]) for i in range(1500, 1540)]  # copies, so ids decide
    rows += [(2000, None), (2001, [None] * 16), (2002, [math.nan] * 16), (2003, [math.inf] * 16), (2004, [0.0] * 16)]
    return rows, spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, score string")


def expected(rows, products, zero):
    ids = np.array([i for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v) and (zero or any(v))])
    known = dict(rows)
    matrix = np.array([known[i] for i in ids])
    for i in ids[ids % 20 == 0]:
        scores = products(matrix, np.array(known[i]))
        yield int(i), [(int(ids[j]), scores[j]) for j in np.lexsort((ids, -scores)) if ids[j] != i][:5]


def by_query(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: r["rank"]):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
    return out


def test_largest_products_equal_all_products(vectors):
    rows, df = vectors
    products = lambda m, q: (np.floor(m * 256) @ np.floor(q * 256)).astype(np.int64)
    assert by_query(largest_products(df, F.col("id") % 20 == 0)) == dict(expected(rows, products, True))
    assert largest_products(df.limit(0), F.col("id") % 20 == 0).count() == 0


def test_nearest_neighbours_find_nine_in_ten(vectors):
    rows, df = vectors
    cosine = lambda m, q: np.round(m @ q / np.linalg.norm(m, axis=1) / np.linalg.norm(q), 12)
    got = by_query(nearest_neighbours(df, F.col("id") % 20 == 0))
    want = dict(expected(rows, cosine, False))
    assert got.keys() == want.keys()
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits >= 0.9 * sum(map(len, want.values()))
    assert [i for i, _ in got[0]] == [1500, 1501, 1502, 1503, 1504]
    assert nearest_neighbours(df.limit(0), F.col("id") % 20 == 0).count() == 0


def test_longest_url_rule_wins(spark):
    rules = spark.createDataFrame([("net", "/", "block"), ("a.net", "/en/", "allow"), ("b.org", "", "block"), (None, "/", "block")],
                                  "host string, path string, verdict string")
    cases = {"http://A.NET/en/x?y": ("a.net/en/", "allow"), "http://c.a.net/en": ("net/", "block"), "http://net": (None, "allow"),
             "http://xb.org/": (None, "allow"), "s://b.org#/": ("b.org", "block"), "b.org/": (None, "allow"), None: (None, "allow"),
             "": (None, "allow"), "http://é.net/\n": ("net/", "block")}
    pages = spark.createDataFrame([(i, url, None, "x", "y") for i, url in enumerate(cases)], PAGES)
    got = {r.page_id: (r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert got == dict(enumerate(cases.values()))
    assert judge_urls(pages.limit(0), rules).count() == 0
    repeated = pages.where("page_id < 2").withColumn("page_id", F.lit(None).cast("long"))
    assert judge_urls(repeated.union(repeated), rules).count() == 4  # every page is judged
    assert judge_urls(pages, rules.limit(0)).where("verdict = 'allow'").count() == len(cases)


def test_archives_round_trip(spark, scratch):
    html = ["<p>é</p>", None, "", "<p>é</p>", "x" * 300_000, "\r\n\r\n", "<p>é</p>"]
    urls = ["http://a.b/x y", None, "", "http://a.b/x y", "http://é.com/\n", "http://b.a/", "odd"]
    pages = spark.createDataFrame([(i, u, h, "x", "y") for i, (u, h) in enumerate(zip(urls, html))], PAGES)
    got = {r.page_id: r for r in archive_pages(pages, scratch + "/a", "2026-01-01T00:00:00Z").collect()}
    assert len(got) == len(html)
    for i, text in enumerate(html):
        last = max(j for j, other in enumerate(html) if (other or "") == (text or ""))
        assert (got[i].record_type, got[i].refers_to) == (("response", None) if i == last else ("revisit", last))
        assert got[i].payload_bytes == len((text or "").encode())
        assert got[last].payload == (text or "").encode() and got[i].payload_digest == got[last].payload_digest
    assert archive_pages(pages.limit(0), scratch + "/b", "2026-01-01T00:00:00Z").count() == 0


def test_large_payloads_come_in_several_batches(spark, scratch, monkeypatch):
    monkeypatch.setattr("partylink.llm.warc.BATCH_BYTES", 1_000)
    sizes = [0, 400, 700, 5_000, 1, 2, 999, 1_000]
    pages = spark.createDataFrame([(i, "http://a.b/", "x" * n, "x", "y") for i, n in enumerate(sizes)], PAGES)
    found = archive_pages(pages, scratch + "/a", "2026-01-01T00:00:00Z")
    assert {r.page_id: len(r.payload) for r in found.collect()} == dict(enumerate(sizes))
    assert found.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    found = archive_pages(pages, scratch + "/b", "2026-01-01T00:00:00Z", payloads=False)
    assert {(r.page_id, r.payload_bytes, r.payload) for r in found.collect()} == {(i, n, None) for i, n in enumerate(sizes)}


def test_repeated_pages_and_pages_without_id_are_all_found(spark, scratch):
    counts = {1: 1_999, 2: 2, 3: 4_500, 4: 1, None: 3}
    pages = spark.createDataFrame([(i, "http://a.b/", f"page {i}", "x", "y") for i, n in counts.items() for _ in range(n)], PAGES)
    found = archive_pages(pages.coalesce(1), scratch + "/a", "2026-01-01T00:00:00Z")
    assert {(r.page_id, r.payload.decode()): r["count"] for r in found.groupBy("page_id", "payload").count().collect()} == {
        (i, f"page {i}"): n for i, n in counts.items()}


def test_scores_beyond_exact_floats_keep_their_order():
    from partylink.llm.norm_search import search_block

    vectors = np.array([[2.0**27, 1.0], [2.0**27, 2.0], [2.0**27, 3.0], [0.0, 0.0]])
    ids, scores = search_block(np.array([[2.0**27, 1.0]]), vectors, np.arange(4), 3)
    assert ids.tolist() == [[2, 1, 0]] and scores[0, 0] == 2**54 + 3
