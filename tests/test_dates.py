"""Birth-date strings to intervals, with ANSI mode on and off."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from partylink.functions.dates import date_test, with_left_interval, with_right_interval

D = dt.date

LEFT_CASES = [
    ("31/12/1979", D(1979, 12, 31), D(1979, 12, 31)),
    ("00/00/1923", D(1923, 1, 1), D(1923, 12, 31)),
    ("00/02/1960", D(1960, 2, 1), D(1960, 2, 29)),
    ("31/02/1950", D(1950, 2, 1), D(1950, 2, 28)),
    ("15/00/1950", D(1950, 1, 1), D(1950, 12, 31)),
    ("1/2/1950", D(1950, 1, 1), D(1950, 12, 31)),
    ("01/2/1950", D(1950, 1, 1), D(1950, 12, 31)),
    ("unknown", None, None),
    ("", None, None),
    (None, None, None),
    ("12/03/19500", None, None),
]

RIGHT_CASES = [
    ("1924", False, D(1924, 1, 1), D(1924, 12, 31)),
    ("apr 1961", False, D(1961, 4, 1), D(1961, 4, 30)),
    ("01 apr 1950", False, D(1950, 4, 1), D(1950, 4, 1)),
    ("circa 1934", True, D(1933, 7, 1), D(1935, 6, 30)),
    ("circa feb 2001", True, D(2000, 12, 1), D(2001, 4, 28)),
    ("circa 07 jul 1966", True, D(1966, 6, 22), D(1966, 7, 22)),
    ("1929 to 1930", False, D(1929, 1, 1), D(1930, 12, 31)),
    ("mar 1962 to feb 1963", False, D(1962, 3, 1), D(1963, 2, 28)),
    ("01 dec 1952 to 31 dec 1952", False, D(1952, 12, 1), D(1952, 12, 31)),
    ("circa 1950 to 1952", True, D(1949, 7, 1), D(1953, 6, 30)),
    ("1950 to unknown", False, D(1950, 1, 1), D(1950, 12, 31)),
    ("unknown to 1950", False, None, D(1950, 12, 31)),
    ("unknown", False, None, None),
    ("31 feb 1950", False, D(1950, 1, 1), D(1950, 12, 31)),
    ("xyz 1950", False, D(1950, 1, 1), D(1950, 12, 31)),
    (None, None, None, None),
]


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", before)


def test_left_intervals(spark, ansi):
    df = spark.createDataFrame([(c[0],) for c in LEFT_CASES], "dob string")
    got = {r.dob: (r.min_dob, r.max_dob) for r in with_left_interval(df).collect()}
    for dob, lo, hi in LEFT_CASES:
        assert got[dob] == (lo, hi), dob


def test_right_intervals(spark, ansi):
    df = spark.createDataFrame([(c[0],) for c in RIGHT_CASES], "dob string")
    got = {r.dob: (r.circa, r.min_dob, r.max_dob) for r in with_right_interval(df).collect()}
    for dob, circa, lo, hi in RIGHT_CASES:
        assert got[dob] == (circa, lo, hi), dob


def test_date_test_is_endpoint_containment(spark):
    rows = [
        # left interval, right interval, expected
        (D(1960, 6, 15), D(1960, 6, 15), D(1960, 1, 1), D(1960, 12, 31), True),
        (D(1960, 1, 1), D(1960, 12, 31), D(1960, 6, 15), D(1960, 6, 15), False),
        (D(1960, 1, 1), D(1960, 12, 31), D(1960, 1, 1), D(1960, 1, 1), True),
        (None, D(1960, 12, 31), D(1960, 12, 31), D(1961, 1, 1), True),
        (None, None, D(1960, 1, 1), D(1960, 1, 1), False),
        (D(1960, 1, 1), D(1960, 1, 1), None, D(1961, 1, 1), False),
    ]
    df = spark.createDataFrame(rows, "a date, b date, c date, d date, want boolean")
    test = date_test(F.struct(F.col("a").alias("min"), F.col("b").alias("max")),
                     F.struct(F.col("c").alias("min"), F.col("d").alias("max")))
    for r in df.select(test.alias("got"), "want").collect():
        assert r.got == r.want


def test_true_overlap_passes_a_right_day_inside_a_left_year(spark):
    import datetime as dt

    from partylink.plans.dates import compatible

    d = dt.date
    rows = [
        # left year, right day inside it: only true overlap passes
        (1, d(1980, 1, 1), d(1980, 12, 31), d(1980, 6, 15), d(1980, 6, 15)),
        # left day inside a right year: both pass
        (2, d(1980, 6, 15), d(1980, 6, 15), d(1980, 1, 1), d(1980, 12, 31)),
        # disjoint: neither passes
        (3, d(1980, 1, 1), d(1980, 12, 31), d(1982, 1, 1), d(1982, 12, 31)),
        # unparsed left date: neither passes
        (4, None, None, d(1980, 1, 1), d(1980, 12, 31)),
    ]
    df = spark.createDataFrame(rows, "k int, uk_min_dob date, uk_max_dob date, ofac_min_dob date, ofac_max_dob date")
    plain = {r.k for r in df.where(compatible(None, None)).collect()}
    overlap = {r.k for r in df.where(compatible(None, None, true_overlap=True)).collect()}
    assert plain == {2}
    assert overlap == {1, 2}


def test_text_after_a_date_is_refused(spark):
    rows = [("05/06/1950\n", None), ("00/06/1950\n", None), ("05/06/1950", D(1950, 6, 5)), ("x\ny/06/1950", D(1950, 6, 1))]
    left = with_left_interval(spark.createDataFrame(rows, "dob string, want date")).collect()
    assert all(r.min_dob == r.want for r in left)
    rows = [("05 jun 1950\n", None), ("jun 1950\n", None), ("1950\n", None), ("1950", D(1950, 1, 1)), ("1949 to 1950\n", D(1949, 1, 1))]
    right = {r.dob: r for r in with_right_interval(spark.createDataFrame(rows, "dob string, want date")).collect()}
    assert all(r.min_dob == r.want for r in right.values())
    assert right["1949 to 1950\n"].max_dob == D(1949, 12, 31)
