"""The organisation job: link organisations of the right list to the left list.

Flow: keep records typed exactly ``Entity`` -> one row per record and name,
carrying the record's addresses -> join names within two edits (segment
filtering, no all-pairs comparison) -> expand the two records' addresses
and keep pairs whose countries are within two edits or missing -> score
name, country, address and postal code by edit distance -> keep the best
left organisation for each right one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partylink.functions.scores import missing_as_one
from partylink.operators.expand import ENTITY, address_entries, name_entries, of_type, unbroadcast
from partylink.operators.ranking import best_per_group
from partylink.operators.similarity import DEFAULT_HOT_KEY_ROWS, DEFAULT_THRESHOLD, edit_distance_pairs

# Organisations' names end in common words, so their last segment is so many times as long as the others.
NAME_TAIL = 5
CANDIDATE_COLUMNS = [
    "ofac_id", "uk_id", "ofac_name", "uk_name",
    "ofac_address_country", "uk_address_country",
    "ofac_address_value", "uk_address_value",
    "ofac_address_postal_code", "uk_address_postal_code",
]
SCORE_COLUMNS = [
    "name_distance", "address_country_distance", "address_value_distance", "address_postal_code_distance",
]
MATCH_COLUMNS = [
    "uk_id", "ofac_id", "uk_name", "ofac_name",
    "uk_address_country", "ofac_address_country",
    "uk_address_value", "ofac_address_value",
    "uk_address_postal_code", "ofac_address_postal_code",
    *SCORE_COLUMNS, "rank",
]


def named_rows(parties: DataFrame, prefix: str, kind: str = ENTITY) -> DataFrame:
    """``{prefix}_id, {prefix}_name, addresses``: one row per record and non-null name."""
    return (
        of_type(parties, kind)
        .select(F.col("id").alias(f"{prefix}_id"), F.explode(name_entries()).alias("_a"),
                address_entries().alias(f"{prefix}_addresses"))
        .select(f"{prefix}_id", F.col("_a.alias_value").alias(f"{prefix}_name"), f"{prefix}_addresses")
        .where(F.col(f"{prefix}_name").isNotNull())
    )


def country_gate(threshold: int = DEFAULT_THRESHOLD):
    """Countries within ``threshold`` edits, or either side missing."""
    return missing_as_one("uk_address_country", "ofac_address_country") <= threshold


def candidate_rows(left: DataFrame, right: DataFrame, threshold: int = DEFAULT_THRESHOLD,
                   hot_key_rows: int = DEFAULT_HOT_KEY_ROWS, pairs: DataFrame | None = None) -> DataFrame:
    """Candidate rows with their name distance, possibly repeated.

    ``pairs`` (``uk_name, ofac_name, name_distance``) may be given when the
    name pairs were found another way, e.g. against a persisted index.
    """
    lrows = named_rows(left, "uk")
    rrows = named_rows(right, "ofac")
    if pairs is None:
        pairs = edit_distance_pairs(lrows, rrows, "uk_name", "ofac_name", threshold, hot_key_rows, tail=NAME_TAIL).select(
            F.col("left_name").alias("uk_name"), F.col("right_name").alias("ofac_name"),
            F.col("distance").alias("name_distance"),
        )
        lrows, rrows = unbroadcast(lrows), unbroadcast(rrows)
    joined = pairs.join(lrows, "uk_name").join(rrows, "ofac_name")
    addr = ["address_country", "address_value", "address_postal_code"]
    return (
        joined.select("*", F.explode("uk_addresses").alias("_ua"))
        .select("*", F.explode("ofac_addresses").alias("_oa"))
        .select(
            "ofac_id", "uk_id", "ofac_name", "uk_name",
            *[F.col(f"_{s}a.{a}").alias(f"{p}_{a}") for a in addr for s, p in (("o", "ofac"), ("u", "uk"))],
            "name_distance",
        )
        .where(country_gate(threshold))
    )


def organization_candidates(left: DataFrame, right: DataFrame, threshold: int = DEFAULT_THRESHOLD,
                            hot_key_rows: int = DEFAULT_HOT_KEY_ROWS) -> DataFrame:
    """Distinct organisation pairs whose names are close and whose countries are close or missing."""
    return candidate_rows(left, right, threshold, hot_key_rows).select(*CANDIDATE_COLUMNS).distinct()


def with_scores(candidates: DataFrame) -> DataFrame:
    """Add the four distances; address fields score 1 when either side is missing."""
    cols = {
        "address_country_distance": missing_as_one("uk_address_country", "ofac_address_country"),
        "address_value_distance": missing_as_one("uk_address_value", "ofac_address_value"),
        "address_postal_code_distance": missing_as_one("uk_address_postal_code", "ofac_address_postal_code"),
    }
    if "name_distance" not in candidates.columns:
        cols = {"name_distance": F.levenshtein("uk_name", "ofac_name"), **cols}
    return candidates.withColumns(cols)


def organization_pair_scores(left: DataFrame, right: DataFrame, **kw) -> DataFrame:
    scored = with_scores(organization_candidates(left, right, **kw))
    return scored.select(*CANDIDATE_COLUMNS, *SCORE_COLUMNS)


def best_matches(scored: DataFrame) -> DataFrame:
    """Best left candidate per right id: smallest distances, then smallest uk_id, then the rest."""
    rest = [c for c in MATCH_COLUMNS if c not in ("uk_id", "ofac_id", "rank", *SCORE_COLUMNS)]
    best = best_per_group(scored, ["ofac_id"], [*SCORE_COLUMNS, "uk_id", *rest])
    return best.withColumn("rank", F.lit(1)).select(*MATCH_COLUMNS)


def match_organizations(left: DataFrame, right: DataFrame, threshold: int = DEFAULT_THRESHOLD,
                        hot_key_rows: int = DEFAULT_HOT_KEY_ROWS) -> DataFrame:
    """For each right-list organisation, the single best left-list organisation."""
    return best_matches(with_scores(candidate_rows(left, right, threshold, hot_key_rows)))
