"""Birth-date tables: per-person intervals for both lists, the date test and profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partylink.functions.dates import date_test, with_left_interval, with_right_interval
from partylink.functions.text import norm
from partylink.operators.expand import INDIVIDUAL, of_type


def _dob_rows(parties: DataFrame) -> DataFrame:
    """One row per reported date of a person (repeats and null elements kept)."""
    return (
        of_type(parties, INDIVIDUAL)
        .select("id", F.explode("reported_dates_of_birth").alias("_d"))
        .select("id", norm("_d").alias("dob"))
    )


def left_birth_date_intervals(left: DataFrame) -> DataFrame:
    """``id, dob, min_dob, max_dob`` for left-list people (numeric ``dd/MM/yyyy`` dates)."""
    return (
        with_left_interval(_dob_rows(left)).select("id", "dob", "min_dob", "max_dob")
    )


def right_birth_date_intervals(right: DataFrame) -> DataFrame:
    """``id, dob, circa, min_dob, max_dob`` for right-list people (text dates, circa, spans)."""
    return (
        with_right_interval(_dob_rows(right)).select("id", "dob", "circa", "min_dob", "max_dob")
    )


def spans_compatible(left: Column, right: Column, true_overlap: bool = False) -> Column:
    """The person date test over two structs with ``min_dob, max_dob``.

    By default a left interval passes when one of its ends lies inside the
    right interval.  With ``true_overlap`` any overlap passes, so a right
    interval lying inside a left one (a day inside a year) also passes.
    """
    if true_overlap:
        return (left["min_dob"] <= right["max_dob"]) & (right["min_dob"] <= left["max_dob"])
    return date_test(*(F.struct(x["min_dob"].alias("min"), x["max_dob"].alias("max")) for x in (left, right)))


def compatible(left_dates: DataFrame, right_dates: DataFrame, true_overlap: bool = False) -> Column:
    """The same test over joined ``uk_``/``ofac_`` interval columns."""
    return spans_compatible(*(F.struct(F.col(f"{p}_min_dob").alias("min_dob"), F.col(f"{p}_max_dob").alias("max_dob"))
                              for p in ("uk", "ofac")), true_overlap)


def prefixed(dates: DataFrame, prefix: str) -> DataFrame:
    return dates.select(
        F.col("id").alias(f"{prefix}_id"), F.col("dob").alias(f"{prefix}_dob"),
        F.col("min_dob").alias(f"{prefix}_min_dob"), F.col("max_dob").alias(f"{prefix}_max_dob"),
    )


def unparsed_birth_dates(left: DataFrame, right: DataFrame) -> DataFrame:
    """Reported dates that give no usable interval start; they can never pass the date test."""
    lrows = left_birth_date_intervals(left).where(F.col("min_dob").isNull()).select(
        F.lit("left").alias("list"), "id", "dob")
    rrows = right_birth_date_intervals(right).where(F.col("min_dob").isNull()).select(
        F.lit("right").alias("list"), "id", "dob")
    return lrows.unionByName(rrows).distinct()


def birth_date_format_profile(left: DataFrame, right: DataFrame) -> DataFrame:
    """Per list and string length: how many date strings, and the smallest and largest.

    Exact repeated records are removed first.  A person whose array is null
    or empty contributes one null string, which forms the null-length group.
    """
    def side(parties: DataFrame, name: str) -> DataFrame:
        people = of_type(parties, INDIVIDUAL).select("raw_id", "reported_dates_of_birth").distinct()
        strings = people.select(F.explode_outer("reported_dates_of_birth").alias("_d")).select(
            norm("_d").alias("dob"))
        return (
            strings.groupBy(F.length("dob").alias("length"))
            .agg(F.count("*").alias("strings"), F.min("dob").alias("min_dob"), F.max("dob").alias("max_dob"))
            .select(F.lit(name).alias("list"), "length", "strings", "min_dob", "max_dob")
        )

    return side(left, "left").unionByName(side(right, "right"))
