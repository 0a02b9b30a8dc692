"""Periodic runs against a direct comparison of all places and periods."""

import random

import pytest

from partylink.llm.periodic_runs import LEAST_WORDS, periodic_runs


def expected(words: list[str]) -> tuple[list[tuple], str]:
    found, n = {}, len(words)
    for period in range(1, n // 2 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(LEAST_WORDS, 2 * period):
                found.setdefault((start, end - start + period), period)
            start = end + 1
    runs = sorted((start, length, period) for (start, length), period in found.items())
    repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
    return runs, " ".join(w for i, w in enumerate(words) if i not in repeated)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    made = [None, "", " \t\n", "a " * 12, "a " * 11, "a b " * 6 + "a", "one two three", "x\u00a0y\u2003z " * 12]
    for _ in range(300):
        words = [f"w{rng.randrange(rng.choice([1, 2, 3, 50]))}" for _ in range(rng.choice([12, 30, 90, 300]))]
        if rng.random() < 0.6:  # repeat a stretch to the end
            start, period = rng.randrange(len(words)), rng.randint(1, 40)
            words = [w if i < start else words[min(start + (i - start) % period, len(words) - 1)] for i, w in enumerate(words)]
        made.append(rng.choice([" ", "\n", "\t \r\n"]).join(words))
    made.append(" ".join(["again and again"] * 20_000))
    return made


def test_runs_equal_a_direct_comparison(spark, texts):
    # Ids repeat, one is null, and other columns carry the names of the result.
    rows = [(None if i == 3 else i // 2, t, "x", i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, collapsed string, runs int")
    got = periodic_runs(docs).collect()
    assert len(got) == len(rows)
    found = sorted((-1 if r.doc_id is None else r.doc_id, r.collapsed, [tuple(x) for x in r.runs]) for r in got)
    want = []
    for i, text, *_ in rows[:-1]:
        words = (text or "").translate(dict.fromkeys(range(9, 14), " ")).split(" ")
        runs, rest = expected([w for w in words if w])
        want.append((-1 if i is None else i, rest, runs))
    want.append((rows[-1][0], "again and again", [(0, 60_000, 3)]))
    assert found == sorted(want)


def test_no_documents(spark):
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
