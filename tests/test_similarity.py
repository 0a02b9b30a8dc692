"""The segment-filtered name join must return exactly the all-pairs result."""

import itertools

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import pytest

from partylink.operators.similarity import (
    CELL,
    KEY,
    SegmentIndex,
    _place,
    edit_distance_pairs,
    probe_shapes,
    right_segment_keys,
)
from partylink.plans.organizations import NAME_TAIL


def levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def brute(left, right, t):
    out = set()
    for a, b in itertools.product(set(left), set(right)):
        if a is None or b is None:
            continue
        d = levenshtein(a, b)
        if d <= t:
            out.add((a, b, d))
    return out


def joined(spark, left, right, t=2, **kw):
    ldf = spark.createDataFrame([(x,) for x in left], "name string")
    rdf = spark.createDataFrame([(x,) for x in right], "name string")
    rows = edit_distance_pairs(ldf, rdf, threshold=t, **kw).collect()
    assert len(rows) == len({(r.left_name, r.right_name) for r in rows}), "repeated pairs"
    return {(r.left_name, r.right_name, r.distance) for r in rows}


def test_probe_count_for_two_edits():
    assert len(probe_shapes(2)) == 42


def test_exhaustive_short_strings(spark):
    # Every string over a three-letter alphabet up to length 5, plus the empty string.
    words = [""] + ["".join(p) for n in range(1, 6) for p in itertools.product("abc", repeat=n)]
    assert joined(spark, words, words) == brute(words, words, 2)


def test_long_last_segment_loses_no_pair(spark):
    words = [""] + ["".join(p) for n in range(1, 6) for p in itertools.product("abc", repeat=n)]
    assert joined(spark, words, words, tail=5) == brute(words, words, 2)
    assert joined(spark, words, words, tail=5, self_join=True) == brute(words, words, 2)


def test_common_last_words_make_no_key_of_their_own(spark):
    names = spark.createDataFrame([(f"{a}{b}{a}{c} trading",) for a, b, c in itertools.product("bdfgklmnprst", "aeiou", "aeiou")], "n string")
    largest = lambda tail: right_segment_keys(names, "n", 2, tail).groupBy(*KEY).count().agg({"count": "max"}).first()[0]
    assert largest(1) == 300
    assert largest(NAME_TAIL) == 60  # one of five letters before the common word is part of the key


def test_edge_cases(spark):
    left = ["ana torvik", "milo brandt", "oren kask", "kora", "rené", "", "ab", None, "x", "a\tb", "zz"]
    right = ["ana torvik", "mila brand", "oren kaskade", "kiro", "rene", "q", "a b", None, "abcdef", "ba"]
    got = joined(spark, left, right)
    assert got == brute(left, right, 2)
    assert ("milo brandt", "mila brand", 2) in got
    assert ("rené", "rene", 1) in got
    assert ("", "q", 1) in got
    assert not any(a == "oren kask" for a, _, _ in got)


def test_hot_keys_are_split_without_losing_pairs(spark):
    # Many names sharing their first segment; a tiny hot-key threshold forces salting.
    left = [f"mohammed al {i:03d}" for i in range(40)] + ["mohammed al"]
    right = [f"mohammed al {i:03d}" for i in range(0, 40, 3)] + [f"mohammed al {i:02d}x" for i in range(10)]
    assert joined(spark, left, right, hot_key_rows=2) == brute(left, right, 2)


@pytest.mark.parametrize("many_left", [True, False])
def test_no_task_gets_a_whole_hot_key(spark, many_left):
    # Every name starts with the same segment; one side has 400 of them, the other three.
    many = [f"harbour lights {i:03d} trade" for i in range(400)]
    few = many[::150]
    left, right = (many, few) if many_left else (few, many)
    frames = [spark.createDataFrame([(x,) for x in names], "n string") for names in (left, right)]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        index = SegmentIndex(frames[1], "n", hot_key_rows=20, known=frames[0])
        placed = _place(index.probe_keys(frames[0]), index.hot, index.width, "grid_row", "grid_col")
        for keys in (placed, index.keys):
            assert keys.groupBy(*KEY, *CELL).count().agg({"count": "max"}).first()[0] <= 60
        got = {(r.left_name, r.right_name, r.distance) for r in index.probe(frames[0], "n").collect()}
        assert got == brute(left, right, 2)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_thresholds_zero_to_three(spark):
    words = ["abcd", "abdc", "abc", "bcd", "xbcd", "abcde", "", "a", "dcba", "aabbcc"]
    for t in range(4):
        assert joined(spark, words, words, t=t) == brute(words, words, t)


def test_self_join_returns_both_orientations(spark):
    words = [""] + ["".join(p) for n in range(1, 6) for p in itertools.product("abc", repeat=n)]
    assert joined(spark, words, words, self_join=True) == brute(words, words, 2)
    odd = ["rené", "rene", "ré", "a\tb", "ab", "", "x", "xyzzy", "xyzy"]
    assert joined(spark, odd, odd, self_join=True, hot_key_rows=1) == brute(odd, odd, 2)


def test_self_join_compares_names_once(spark):
    names = spark.createDataFrame([("ana torvik",), ("ana torvic",)], "name string")
    pairs = edit_distance_pairs(names, names, self_join=True)
    assert pairs._jdf.queryExecution().optimizedPlan().toString().count("Join Inner") == 1


def test_approximate_returns_only_true_pairs(spark):
    words = [""] + ["".join(p) for n in range(1, 5) for p in itertools.product("ab", repeat=n)]
    exact = brute(words, words, 2)
    approx = joined(spark, words, words, exact=False)
    assert approx <= exact
    assert {p for p in exact if p[2] <= 1} <= approx


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(st.text(alphabet="abé \t", max_size=7), max_size=12),
    st.lists(st.text(alphabet="abé \t", max_size=7), max_size=12),
)
def test_property_equals_all_pairs(spark, left, right):
    assert joined(spark, left, right) == brute(left, right, 2)
