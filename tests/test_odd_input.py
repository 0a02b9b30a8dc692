"""Ids, moments and lines that are written in unusual but valid ways."""

import pytest

from partylink.functions.text import numeric_id
from partylink.operators.components import connected_components


def test_signed_ids_and_64_bit_limits(spark):
    cases = {"-5": -5, "+5": 5, " 007 ": 7, "5\n": None, "5 5": None, "": None, "x5": None,
             "9223372036854775807": 2**63 - 1, "9223372036854775808": None, "-9223372036854775808": -2**63}
    rows = spark.createDataFrame([(k,) for k in cases], "id string").select("id", numeric_id("id").alias("n")).collect()
    assert {r.id: r.n for r in rows} == cases


def test_long_chain_is_one_component(spark):
    n = 60
    order = [(i * 23) % n for i in range(n)]  # a chain whose neighbours lie far apart
    edges = spark.createDataFrame(list(zip(order, order[1:])), "src long, dst long")
    assert connected_components(edges).select("label").distinct().collect() == [(0,)]
