"""The queries over stored tables, against plain Python over the same rows."""

import base64
import hashlib
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest

from partylink.llm import queries
from tests.conftest import data_root

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def small():
    return data_root("sf0.001")


def rows_of(spark, root, table):
    return spark.read.parquet(f"{root}/{table}.parquet").collect()


def vectors_of(spark, root):
    """Ids and vectors of the rows without null or non-finite components."""
    rows = [r for r in rows_of(spark, root, "embeddings") if r.embedding and None not in r.embedding and np.isfinite(r.embedding).all()]
    return [r.vec_id for r in rows], np.array([r.embedding for r in rows], float)


def best_five(ids, scores, query):
    others = [(-s, i) for s, i in zip(scores, ids) if i != query]
    return [(i, -s) for s, i in sorted(others)[:5]]


def by_query(found):
    out = defaultdict(list)
    for r in sorted(found.collect(), key=lambda r: (r.query_id, r.rank)):
        assert r.rank == len(out[r.query_id]) + 1
        out[r.query_id].append((r.vec_id, r.score))
    return out


def test_largest_inner_products(spark, small):
    ids, vectors = vectors_of(spark, small)
    whole = np.floor(256 * vectors).astype(np.int64)
    assert by_query(queries.largest_inner_products(spark, small)) == {
        q: best_five(ids, (whole @ whole[i]).tolist(), q) for i, q in enumerate(ids) if q % 50 == 0}


def test_nearest_vectors(spark, small):
    ids, vectors = vectors_of(spark, small)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    got, hits, wanted = by_query(queries.nearest_vectors(spark, small)), 0, 0
    assert set(got) == {q for q in ids if q % 50 == 0}
    for query, found in got.items():
        cosines = dict(zip(ids, (unit @ unit[ids.index(query)]).tolist()))
        assert all(score == pytest.approx(cosines[i], abs=1e-12) for i, score in found)
        best = {i for i, _ in best_five(ids, cosines.values(), query)}
        hits, wanted = hits + len(best & {i for i, _ in found}), wanted + len(best)
    assert hits >= 0.9 * wanted


def test_archived_pages(spark, small):
    pages = {r.page_id: (r.html or "").encode() for r in rows_of(spark, small, "pages")}
    last = {}
    for page_id in sorted(pages):
        last[pages[page_id]] = page_id
    expected = {(i, len(x), base64.b32encode(hashlib.sha1(x).digest()).decode(), "response" if last[x] == i else "revisit",
                 None if last[x] == i else last[x]) for i, x in pages.items()}
    got = queries.archived_pages(spark, small).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()
    assert len(got) == len(pages) and set(map(tuple, got)) == expected


def test_url_verdicts(spark, small):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
    expected = {}
    for r in rows_of(spark, small, "pages"):
        found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", r.url or "")
        host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
        fit = [(len(h), len(p), h + p, v) for h, p, v in rules if ("." + host).endswith("." + h) and path.startswith(p)]
        expected[r.page_id] = (host, path, *(max(fit)[2:] if fit else (None, "allow")))
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in queries.url_verdicts(spark, small).collect()}
    assert got == expected


def test_near_duplicate_documents(spark, small):
    sets = {}
    for r in rows_of(spark, small, "documents"):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), r.text or ""))
        sets[r.doc_id] = {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()
    label = {i: i for i in sets}

    def top(i):
        while label[i] != i:
            i = label[i]
        return i

    holders = defaultdict(list)
    for i in sorted(sets):
        common = defaultdict(int)
        for shingle in sets[i]:
            for j in holders[shingle]:
                common[j] += 1
            holders[shingle].append(i)
        for j, n in common.items():
            if 100 * n >= 85 * (len(sets[i]) + len(sets[j]) - n):
                a, b = sorted((top(i), top(j)))
                label[b] = a
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in queries.near_duplicate_documents(spark, small).collect()}
    assert got == {i: (len(x), top(i), top(i) == i) for i, x in sets.items()}


def test_document_languages(spark, small):
    docs = {r.doc_id: r for r in rows_of(spark, small, "documents")}
    got = {r.doc_id: r for r in queries.document_languages(spark, small).collect()}
    assert got.keys() == docs.keys()
    learned = {r.lang for r in docs.values() if zlib.crc32(str(r.doc_id).encode()) % 3 != 1}
    right = []
    for i, r in got.items():
        assert r.held_out == (zlib.crc32(str(i).encode()) % 3 == 1) and 0 <= r.score <= 1
        assert r.lang_pred in learned or r.lang_pred == "und"
        if r.held_out and docs[i].lang and any(map(str.isalpha, docs[i].text or "")):
            right.append(r.lang_pred == docs[i].lang)
    assert sum(right) >= 0.9 * len(right)
