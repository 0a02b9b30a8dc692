"""The person job: link people of the right list to the left list.

Flow: keep records typed exactly ``Individual`` -> one row per record and
name, carrying birthplace and nationalities -> join names within two edits
-> keep pairs of people of whom some two birth-date intervals pass the date
test -> expand nationalities -> score name distance, day gap and shared
birthplace and nationality tokens -> keep the best left person for each
right one.

People without a parseable birth date never match.  Names carry the birth
dates of their person, so dates are tested as soon as two names meet and only
what passes is expanded.  The best match is one partial aggregation per right
id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partylink.functions.scores import token_overlap
from partylink.functions.text import norm
from partylink.operators.expand import INDIVIDUAL, name_entries, nationality_entries, of_type, unbroadcast
from partylink.operators.ranking import best_per_group
from partylink.operators.similarity import DEFAULT_HOT_KEY_ROWS, DEFAULT_THRESHOLD, edit_distance_pairs
from partylink.plans.dates import (
    compatible,
    left_birth_date_intervals,
    prefixed,
    right_birth_date_intervals,
    spans_compatible,
)

CANDIDATE_COLUMNS = [
    "ofac_id", "uk_id", "ofac_name", "uk_name",
    "ofac_place_of_birth", "uk_place_of_birth", "ofac_nationality", "uk_nationality",
]
MATCH_COLUMNS = [
    "uk_id", "ofac_id", "uk_name", "ofac_name", "uk_dob", "ofac_dob",
    "uk_place_of_birth", "ofac_place_of_birth", "uk_nationality", "ofac_nationality",
    "name_distance", "dob_distance", "place_of_birth_overlap", "nationality_overlap", "rank",
]
BEST_FIRST = [
    "name_distance", "dob_distance", "neg_pob", "neg_nat", "uk_min_dob", "uk_id", "uk_name", "ofac_name",
    "uk_dob", "ofac_dob", "uk_place_of_birth", "ofac_place_of_birth", "uk_nationality", "ofac_nationality",
]
OVERLAPS = ["place_of_birth_overlap", "nationality_overlap"]


def named_rows(parties: DataFrame, prefix: str) -> DataFrame:
    """``{prefix}_id, {prefix}_name, {prefix}_place_of_birth, nationalities`` per record and name."""
    return (
        of_type(parties, INDIVIDUAL)
        .select(
            F.col("id").alias(f"{prefix}_id"),
            F.explode(name_entries()).alias("_a"),
            norm("place_of_birth").alias(f"{prefix}_place_of_birth"),
            nationality_entries().alias(f"{prefix}_nationalities"),
        )
        .select(f"{prefix}_id", F.col("_a.alias_value").alias(f"{prefix}_name"),
                f"{prefix}_place_of_birth", f"{prefix}_nationalities")
        .where(F.col(f"{prefix}_name").isNotNull())
    )


def candidate_rows(left: DataFrame, right: DataFrame, threshold: int = DEFAULT_THRESHOLD,
                   hot_key_rows: int = DEFAULT_HOT_KEY_ROWS, pairs: DataFrame | None = None) -> DataFrame:
    """Candidate rows with their name distance, possibly repeated.

    ``pairs`` (``uk_name, ofac_name, name_distance``) may be given when the
    name pairs were found another way, e.g. against a persisted index.
    """
    lrows = named_rows(left, "uk")
    rrows = named_rows(right, "ofac")
    if pairs is None:
        pairs = name_pairs(lrows, rrows, threshold, hot_key_rows)
        lrows, rrows = unbroadcast(lrows), unbroadcast(rrows)
    return with_nationalities(pairs.join(lrows, "uk_name").join(rrows, "ofac_name")).select(
        *CANDIDATE_COLUMNS, "name_distance")


def name_pairs(lrows: DataFrame, rrows: DataFrame, threshold: int = DEFAULT_THRESHOLD,
               hot_key_rows: int = DEFAULT_HOT_KEY_ROWS) -> DataFrame:
    """``uk_name, ofac_name, name_distance`` of the close names."""
    return edit_distance_pairs(lrows, rrows, "uk_name", "ofac_name", threshold, hot_key_rows).select(
        F.col("left_name").alias("uk_name"), F.col("right_name").alias("ofac_name"),
        F.col("distance").alias("name_distance"),
    )


def with_nationalities(rows: DataFrame) -> DataFrame:
    """A row for every combination of the two people's nationalities."""
    return (rows.select("*", F.explode("uk_nationalities").alias("uk_nationality"))
            .select("*", F.explode("ofac_nationalities").alias("ofac_nationality"))
            .drop("uk_nationalities", "ofac_nationalities"))


def with_dates(rows: DataFrame, dates: DataFrame, prefix: str) -> DataFrame:
    """Add ``{prefix}_dates``, the person's distinct birth-date intervals; people without a reported date go."""
    known = dates.groupBy(F.col("id").alias(f"{prefix}_id")).agg(
        F.collect_set(F.struct("dob", "min_dob", "max_dob")).alias(f"{prefix}_dates"))
    return unbroadcast(rows.join(unbroadcast(known), f"{prefix}_id"))


def dated_rows(left: DataFrame, right: DataFrame, threshold: int = DEFAULT_THRESHOLD,
               hot_key_rows: int = DEFAULT_HOT_KEY_ROWS, true_overlap: bool = False) -> DataFrame:
    """Rows of two close names whose people have birth dates that pass the date test.

    ``dates`` holds every passing combination ``dob_distance, uk_min_dob,
    uk_dob, ofac_dob``.  Nationalities are still arrays.
    """
    lrows, rrows = named_rows(left, "uk"), named_rows(right, "ofac")
    met = (name_pairs(lrows, rrows, threshold, hot_key_rows)
           .join(with_dates(lrows, left_birth_date_intervals(left), "uk"), "uk_name")
           .join(with_dates(rrows, right_birth_date_intervals(right), "ofac"), "ofac_name"))

    def combined(u, o):
        return F.struct(F.abs(F.datediff(u["min_dob"], o["min_dob"])).alias("dob_distance"), u["min_dob"].alias("uk_min_dob"),
                        u["dob"].alias("uk_dob"), o["dob"].alias("ofac_dob"))

    passing = F.flatten(F.transform("uk_dates", lambda u: F.transform(
        F.filter("ofac_dates", lambda o: spans_compatible(u, o, true_overlap)), lambda o: combined(u, o))))
    return (met.where(F.exists("uk_dates", lambda u: F.exists("ofac_dates", lambda o: spans_compatible(u, o, true_overlap))))
            .withColumn("dates", passing).drop("uk_dates", "ofac_dates"))


def person_candidates(left: DataFrame, right: DataFrame, **kw) -> DataFrame:
    """Distinct person pairs whose names or aliases are within two edits."""
    return candidate_rows(left, right, **kw).select(*CANDIDATE_COLUMNS).distinct()


def with_scores(candidates: DataFrame) -> DataFrame:
    cols = {
        "place_of_birth_overlap": token_overlap("uk_place_of_birth", "ofac_place_of_birth"),
        "nationality_overlap": token_overlap("uk_nationality", "ofac_nationality"),
    }
    if "name_distance" not in candidates.columns:
        cols = {"name_distance": F.levenshtein("uk_name", "ofac_name"), **cols}
    return candidates.withColumns(cols)


def person_pair_scores(left: DataFrame, right: DataFrame, **kw) -> DataFrame:
    scored = with_scores(person_candidates(left, right, **kw))
    return scored.select(*CANDIDATE_COLUMNS, "name_distance", "place_of_birth_overlap", "nationality_overlap")


def date_pairs(id_pairs: DataFrame, left_dates: DataFrame, right_dates: DataFrame,
               true_overlap: bool = False) -> DataFrame:
    """Every passing (left interval, right interval) of each ``uk_id, ofac_id`` pair.

    Returns ``uk_id, ofac_id, uk_dob, ofac_dob, uk_min_dob, dob_distance``.
    Null ids never join.
    """
    return (
        id_pairs.join(prefixed(left_dates, "uk"), "uk_id")
        .join(prefixed(right_dates, "ofac"), "ofac_id")
        .where(compatible(left_dates, right_dates, true_overlap))
        .select(
            "uk_id", "ofac_id", "uk_dob", "ofac_dob", "uk_min_dob",
            F.abs(F.datediff("uk_min_dob", "ofac_min_dob")).alias("dob_distance"),
        )
    )


def person_date_compatible_pairs(left: DataFrame, right: DataFrame, **kw) -> DataFrame:
    """Every passing combination of birth dates of two people with close names."""
    return (dated_rows(left, right, **kw).select("uk_id", "ofac_id", F.explode("dates").alias("date"))
            .select("uk_id", "ofac_id", "date.uk_dob", "date.ofac_dob", "date.dob_distance").distinct())


def scored_matches(left: DataFrame, right: DataFrame, threshold: int = DEFAULT_THRESHOLD,
                   hot_key_rows: int = DEFAULT_HOT_KEY_ROWS, true_overlap: bool = False) -> DataFrame:
    """The best row of every date-compatible candidate pair."""
    rows = scored_rows(left, right, threshold, hot_key_rows, true_overlap)
    return best_per_group(rows, ["uk_id", "ofac_id"], [c for c in BEST_FIRST if c != "uk_id"], OVERLAPS)


def scored_rows(left: DataFrame, right: DataFrame, threshold: int = DEFAULT_THRESHOLD,
                hot_key_rows: int = DEFAULT_HOT_KEY_ROWS, true_overlap: bool = False) -> DataFrame:
    """Date-compatible candidates with their scores, several rows a pair; the best dates don't depend on the names."""
    rows = dated_rows(left, right, threshold, hot_key_rows, true_overlap).withColumn("date", F.array_min("dates")).drop("dates")
    return with_scores(with_nationalities(rows).select("*", "date.*").drop("date")).withColumns({
        "neg_pob": -F.col("place_of_birth_overlap"),
        "neg_nat": -F.col("nationality_overlap"),
    })


def best_matches(scored: DataFrame) -> DataFrame:
    best = best_per_group(scored, ["ofac_id"], BEST_FIRST, OVERLAPS)
    return best.withColumn("rank", F.lit(1)).select(*MATCH_COLUMNS)


def match_persons(left: DataFrame, right: DataFrame, threshold: int = DEFAULT_THRESHOLD,
                  hot_key_rows: int = DEFAULT_HOT_KEY_ROWS, true_overlap: bool = False) -> DataFrame:
    """For each right-list person, the best left-list person with a close name and compatible birth date.

    ``true_overlap`` selects the symmetric interval-overlap date test (see
    :func:`partylink.plans.dates.compatible`).
    """
    return best_matches(scored_rows(left, right, threshold, hot_key_rows, true_overlap))
