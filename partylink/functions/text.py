"""Text normalisation and id parsing as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A left id is a base-10 integer once its outer spaces are gone.
_NUMERIC_ID = r"\A[+-]?[0-9]+\z"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm(c: Column | str) -> Column:
    """Remove outer U+0020 spaces and lower-case.

    Tabs, non-breaking spaces and punctuation are kept on purpose: they are
    part of the name as written and cost edits in the name join.
    """
    return F.lower(F.trim(col_of(c)))


def numeric_id(c: Column | str) -> Column:
    """Parse publisher id text into a 64-bit number, or null when not numeric.

    Outer spaces are removed; a sign and leading zeros are allowed; anything with
    letters, a prefix, inner spaces or a value beyond 64 bits gives null.
    Works the same with ANSI mode on or off.
    """
    text = F.trim(col_of(c).cast("string"))
    return F.when(text.rlike(_NUMERIC_ID), text.try_cast("bigint"))


def split_tokens(c: Column | str, sep: str = ",") -> Column:
    """Split on a separator and remove outer spaces from each piece."""
    return F.transform(F.split(col_of(c), sep), lambda x: F.trim(x))


# Letters, combining marks and digits of any script.
_WORD_CHARACTERS = r"\p{L}\p{M}\p{Nd}"


def words(c: Column | str) -> Column:
    """Longest runs of letters, combining marks and digits; case, punctuation and white space don't matter."""
    return F.regexp_extract_all(F.lower(col_of(c)), F.lit(f"[{_WORD_CHARACTERS}]+"), F.lit(0))


def bare(c: Column | str) -> Column:
    """Only the letters, combining marks and digits of a text in lower case, or null if it has none."""
    return F.nullif(F.regexp_replace(F.lower(col_of(c)), f"[^{_WORD_CHARACTERS}]+", ""), F.lit(""))
