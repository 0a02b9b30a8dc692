"""Pair scores as Column expressions.  Lower distances and higher overlaps are better."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from partylink.functions.text import col_of, split_tokens


def edit_distance(a: Column | str, b: Column | str) -> Column:
    """Levenshtein distance in Unicode characters (insert, delete, substitute cost 1)."""
    return F.levenshtein(col_of(a), col_of(b))


def missing_as_one(a: Column | str, b: Column | str) -> Column:
    """Uncapped edit distance, or 1 when either side is null.

    A missing value ties with a one-edit typo; an empty string is a value
    and scores the other side's length.
    """
    return F.coalesce(edit_distance(a, b), F.lit(1))


def token_overlap(a: Column | str, b: Column | str, sep: str = ",") -> Column:
    """Number of distinct comma-separated pieces present on both sides, or -1 if either is null."""
    a, b = col_of(a), col_of(b)
    shared = F.array_size(F.array_intersect(split_tokens(a, sep), split_tokens(b, sep)))
    return F.when(a.isNull() | b.isNull(), F.lit(-1)).otherwise(shared)
