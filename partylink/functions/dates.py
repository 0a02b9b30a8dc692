"""Reported birth dates as closed date intervals.

A reported birth date is often partial ("00/00/1960", "apr 1961", "1924"),
approximate ("circa 1934") or a span ("1929 to 1930").  Each is turned into
the closed interval of days it allows, so two lists can be compared by
interval tests.  Everything is built from built-in expressions that give
null (never an error) on bad input, with ANSI mode on or off.

Left dates are numeric ``dd/MM/yyyy`` with ``00`` for an unknown day or
month.  Right dates are ``dd mon yyyy``, ``mon yyyy`` or a trailing year,
optionally prefixed ``circa``, or a span ``A to B``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partylink.functions.text import col_of

# Padding of a circa date by precision: days for a day, months for a month or a year.
CIRCA_DAY_DAYS = 15
CIRCA_MONTH_MONTHS = 2
CIRCA_YEAR_MONTHS = 6

SPAN_SEPARATOR = " to "
CIRCA_PREFIX = "circa"


def _iso_date(year: Column, month: Column, day: Column) -> Column:
    """A real calendar date from text parts, or null (never an error)."""
    return F.try_to_date(F.concat(year, F.lit("-"), month, F.lit("-"), day), "yyyy-MM-dd")


def _interval(lo: Column, hi: Column) -> Column:
    return F.struct(lo.alias("min"), hi.alias("max"))


def _year_end(start: Column) -> Column:
    return F.date_sub(F.add_months(start, 12), 1)


def left_interval(dob: Column | str) -> Column:
    """Interval of a normalised left date; a struct ``(min, max)`` of dates.

    A real ``dd/MM/yyyy`` day gives that day; else a real ``MM/yyyy`` after
    the first slash gives that month; else a four-digit year after the
    second slash gives that year; otherwise both bounds are null.
    """
    s = col_of(dob)
    day = F.when(
        s.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"),
        _iso_date(F.substring(s, 7, 4), F.substring(s, 4, 2), F.substring(s, 1, 2)),
    )
    after_first = F.regexp_extract(s, r"(?s)^[^/]*/(.*)\z", 1)
    month = F.when(
        after_first.rlike(r"^[0-9]{2}/[0-9]{4}\z"),
        _iso_date(F.substring(after_first, 4, 4), F.substring(after_first, 1, 2), F.lit("01")),
    )
    after_second = F.regexp_extract(s, r"(?s)^[^/]*/[^/]*/(.*)\z", 1)
    year = F.when(after_second.rlike(r"^[0-9]{4}\z"), _iso_date(after_second, F.lit("01"), F.lit("01")))
    return (
        F.when(day.isNotNull(), _interval(day, day))
        .when(month.isNotNull(), _interval(month, F.last_day(month)))
        .when(year.isNotNull(), _interval(year, _year_end(year)))
        .otherwise(_interval(F.lit(None).cast("date"), F.lit(None).cast("date")))
    )


_DAY = r"^[0-9]{2} [a-z]{3} [0-9]{4}\z"
_MONTH = r"^[a-z]{3} [0-9]{4}\z"
_YEAR = r"([0-9]{4})\z"


def _parse_part(part: Column) -> Column:
    """The three readings of one part of a right date: ``struct(day, month, year)``.

    Month abbreviations are read by Spark's date parser (English, any case);
    the shape guards keep it from reading one-digit days or longer years.
    """
    day = F.when(part.rlike(_DAY), F.try_to_date(part, "dd MMM yyyy"))
    month = F.when(part.rlike(_MONTH), F.try_to_date(F.concat(F.lit("01 "), part), "dd MMM yyyy"))
    year = F.try_to_date(F.regexp_extract(part, _YEAR, 1), "yyyy")
    return F.struct(day.alias("day"), month.alias("month"), year.alias("year"))


def _part_interval(parsed: Column, circa: Column) -> Column:
    """Interval of one parsed part: the first reading that exists, padded when circa."""
    day, month, year = parsed.getField("day"), parsed.getField("month"), parsed.getField("year")
    pad_days = F.when(circa, F.lit(CIRCA_DAY_DAYS)).otherwise(F.lit(0))
    pad_month = F.when(circa, F.lit(CIRCA_MONTH_MONTHS)).otherwise(F.lit(0))
    pad_year = F.when(circa, F.lit(CIRCA_YEAR_MONTHS)).otherwise(F.lit(0))
    return (
        F.when(day.isNotNull(), _interval(F.date_sub(day, pad_days), F.date_add(day, pad_days)))
        .when(
            month.isNotNull(),
            _interval(F.add_months(month, -pad_month), F.add_months(F.last_day(month), pad_month)),
        )
        .when(
            year.isNotNull(),
            _interval(F.add_months(year, -pad_year), F.add_months(_year_end(year), pad_year)),
        )
    )


def right_circa(dob: Column | str) -> Column:
    return col_of(dob).startswith(CIRCA_PREFIX)


def with_right_interval(df: DataFrame, dob: str = "dob", circa: str = "circa",
                        lo: str = "min_dob", hi: str = "max_dob") -> DataFrame:
    """Add ``circa`` and the interval bounds of a normalised right date column.

    A span uses its first two parts: the start of the first through the end
    of the second, or of the first when the second does not parse.  Outside
    a span the ``circa `` prefix is removed before parsing; inside a span it
    stays, so only a trailing year can be read from that part.  The work is
    staged over a few projections so that each regular expression runs once.
    """
    s = F.col(dob)
    is_span = s.contains(SPAN_SEPARATOR)
    pieces = F.split(s, SPAN_SEPARATOR)
    staged = df.withColumns({
        circa: right_circa(s),
        "_p1": F.when(is_span, F.get(pieces, 0)).otherwise(F.replace(s, F.lit(CIRCA_PREFIX + " "), F.lit(""))),
        "_p2": F.when(is_span, F.get(pieces, 1)),
    })
    staged = staged.withColumns({"_r1": _parse_part(F.col("_p1")), "_r2": _parse_part(F.col("_p2"))})
    staged = staged.withColumns({
        "_i1": _part_interval(F.col("_r1"), F.col(circa)),
        "_i2": _part_interval(F.col("_r2"), F.col(circa)),
    })
    return staged.withColumns({
        lo: F.col("_i1.min"),
        hi: F.coalesce(F.col("_i2.max"), F.col("_i1.max")),
    }).drop("_p1", "_p2", "_r1", "_r2", "_i1", "_i2")


def with_left_interval(df: DataFrame, dob: str = "dob", lo: str = "min_dob", hi: str = "max_dob") -> DataFrame:
    """Add the interval bounds of a normalised left date column."""
    return df.withColumn("_li", left_interval(dob)).withColumns(
        {lo: F.col("_li.min"), hi: F.col("_li.max")}).drop("_li")


def date_test(left: Column, right: Column) -> Column:
    """A left interval endpoint lies within the right interval, bounds inclusive.

    This is not a true overlap test: a right interval strictly inside the
    left one does not pass.  Null bounds never pass.
    """
    lo, hi = right.getField("min"), right.getField("max")
    return F.coalesce(
        left.getField("min").between(lo, hi) | left.getField("max").between(lo, hi),
        F.lit(False),
    )
