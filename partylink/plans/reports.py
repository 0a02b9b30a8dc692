"""Reports over the matching jobs' output and over the lists themselves.

Each function takes DataFrames (party lists with ids, match outputs,
candidate pairs) and returns a DataFrame; the callers in
:mod:`partylink.jobs` compute each match output once and share it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partylink.functions.text import norm
from partylink.operators.assignment import best_assignment
from partylink.operators.conflicts import conflicts
from partylink.operators.expand import ENTITY, INDIVIDUAL, address_entries, name_entries, of_type, unbroadcast
from partylink.operators.ranking import best_per_group, top_k_per_group
from partylink.operators.similarity import DEFAULT_THRESHOLD

ORGANIZATIONS = "organizations"
PERSONS = "persons"


def tag(df: DataFrame, job: str) -> DataFrame:
    return df.select(F.lit(job).alias("job"), "*")


# ------------------------------------------------------------ match outputs

def match_counts(org_matches: DataFrame, person_matches: DataFrame) -> DataFrame:
    """Number of final matches per job; a job without matches counts 0."""
    return org_matches.agg(F.count("*").alias("matches")).select(
        F.lit(ORGANIZATIONS).alias("job"), "matches"
    ).unionByName(
        person_matches.agg(F.count("*").alias("matches")).select(F.lit(PERSONS).alias("job"), "matches")
    )


def matches_by_name_distance(org_matches: DataFrame, person_matches: DataFrame) -> DataFrame:
    both = tag(org_matches.select("uk_id", "name_distance"), ORGANIZATIONS).unionByName(
        tag(person_matches.select("uk_id", "name_distance"), PERSONS))
    return both.groupBy("job", "name_distance").agg(
        F.count("*").alias("matches"), F.countDistinct("uk_id").alias("distinct_left"))


def short_name_matches(org_matches: DataFrame, person_matches: DataFrame, max_length: int = 4) -> DataFrame:
    """Final matches whose shorter matched name has at most ``max_length`` characters.

    Two edits are half of a four-letter name, so such matches often link
    unrelated parties; analysts review them before trusting the link.
    """
    cols = ["uk_id", "ofac_id", "uk_name", "ofac_name", "name_distance"]
    both = tag(org_matches.select(*cols), ORGANIZATIONS).unionByName(
        tag(person_matches.select(*cols), PERSONS))
    shorter = F.least(F.length("uk_name"), F.length("ofac_name"))
    return both.where(shorter <= max_length).select("*", shorter.alias("shorter_name_length"))


def review_sample_by_distance(org_matches: DataFrame, person_matches: DataFrame, per_stratum: int = 20,
                              seed: int = 0) -> DataFrame:
    """A repeatable sample of up to ``per_stratum`` final matches per job and name distance.

    Matches are ordered within their stratum by a seeded hash of the pair,
    so every match is equally likely to be drawn, the same seed draws the
    same sample, and rarer distances are not crowded out by exact-name
    matches.  ``sample_rank`` numbers the drawn matches of a stratum.
    """
    cols = ["uk_id", "ofac_id", "uk_name", "ofac_name", "name_distance"]
    both = tag(org_matches.select(*cols), ORGANIZATIONS).unionByName(
        tag(person_matches.select(*cols), PERSONS))
    keyed = both.withColumn("sample_key", F.xxhash64(F.lit(seed), "uk_id", "ofac_id"))
    drawn = top_k_per_group(keyed, ["job", "name_distance"], ["sample_key", "ofac_id", "uk_id"],
                            per_stratum, rank_col="sample_rank")
    return drawn.select("job", "name_distance", "sample_rank", "uk_id", "ofac_id", "uk_name", "ofac_name")


def conflicts_by_left(matches: DataFrame) -> DataFrame:
    """Left ids matched to several right ids (null left ids form one group)."""
    return conflicts(matches, "uk_id", "ofac_id", "dup_count", "dup_ofac_ids")


def conflicts_after_dedup(org_matches: DataFrame, person_matches: DataFrame, right_groups: DataFrame) -> DataFrame:
    """Left ids still matched to several right parties once right-list duplicates are collapsed.

    ``right_groups`` (``id, group_id``) names each right id's within-list
    duplicate group; an id in no group stands for itself.  A left id
    matched to two logical duplicates on the right is therefore no longer
    reported, while real conflicts remain.  ``dup_right_parties`` lists
    the distinct group ids.
    """
    groups = right_groups.select(F.col("id").alias("ofac_id"), "group_id")

    def one(matches: DataFrame, job: str) -> DataFrame:
        rows = matches.select("uk_id", "ofac_id").join(groups, "ofac_id", "left").select(
            "uk_id", F.coalesce("group_id", "ofac_id").alias("right_party"))
        return tag(conflicts(rows, "uk_id", "right_party", "dup_count", "dup_right_parties"), job)

    return one(org_matches, ORGANIZATIONS).unionByName(one(person_matches, PERSONS))


def conflicts_by_right(matches: DataFrame) -> DataFrame:
    """Right ids matched to several left ids; empty while one row per right id is kept."""
    return conflicts(matches, "ofac_id", "uk_id", "dup_count", "dup_uk_ids")


def ambiguous_right_candidates(org_pairs: DataFrame, person_pairs: DataFrame) -> DataFrame:
    """Right ids whose surviving candidates point at two or more left ids."""
    def one(pairs: DataFrame, job: str) -> DataFrame:
        c = conflicts(pairs.select("uk_id", "ofac_id"), "ofac_id", "uk_id", "candidates", "uk_ids")
        return tag(c, job)

    return one(org_pairs, ORGANIZATIONS).unionByName(one(person_pairs, PERSONS))


def conflict_drilldown(org_matches: DataFrame, person_matches: DataFrame, right: DataFrame) -> DataFrame:
    """Every match row of a left id matched to several right ids, with the right record's raw name."""
    right_names = right.groupBy(F.col("id").alias("ofac_id")).agg(F.min("name").alias("right_name"))

    def one(matches: DataFrame, job: str) -> DataFrame:
        ids = conflicts_by_left(matches).select(F.col("uk_id").alias("_cid"))
        rows = matches.join(ids, matches["uk_id"].eqNullSafe(ids["_cid"]), "left_semi")
        return tag(rows.select("uk_id", "ofac_id", "uk_name", "ofac_name", "name_distance"), job)

    rows = one(org_matches, ORGANIZATIONS).unionByName(one(person_matches, PERSONS))
    return rows.join(unbroadcast(right_names), "ofac_id", "left").select(
        "job", "uk_id", "ofac_id", "uk_name", "ofac_name", "name_distance", "right_name")


def organization_matches_missing_country(org_matches: DataFrame) -> DataFrame:
    l_null = F.col("uk_address_country").isNull()
    r_null = F.col("ofac_address_country").isNull()
    side = (F.when(l_null & r_null, "both").when(l_null, "left").when(r_null, "right").otherwise("neither"))
    return org_matches.groupBy(side.alias("side")).agg(F.count("*").alias("matches"))


def matches_by_country(org_matches: DataFrame) -> DataFrame:
    return org_matches.groupBy(F.col("ofac_address_country").alias("country")).agg(
        F.count("*").alias("matches"), F.countDistinct("uk_id").alias("distinct_left"))


def unmatched_right_parties(right: DataFrame, org_matches: DataFrame, person_matches: DataFrame) -> DataFrame:
    """Right organisations and people that found no left match."""
    def one(kind: str, matches: DataFrame) -> DataFrame:
        matched = matches.select(F.col("ofac_id").alias("id"))
        return of_type(right, kind).join(matched, "id", "left_anti").select("id", "type", "name")

    rows = one(ENTITY, org_matches).unionByName(one(INDIVIDUAL, person_matches))
    return rows.groupBy("id", "type").agg(F.min("name").alias("name"))


def unmatched_left_parties(left: DataFrame, org_matches: DataFrame, person_matches: DataFrame) -> DataFrame:
    """Left organisations and people no right party was matched to; non-numeric ids always listed."""
    def one(kind: str, matches: DataFrame) -> DataFrame:
        matched = matches.where(F.col("uk_id").isNotNull()).select(F.col("uk_id").alias("id")).distinct()
        return of_type(left, kind).join(matched, "id", "left_anti").select("raw_id", "id", "type")

    return one(ENTITY, org_matches).unionByName(one(INDIVIDUAL, person_matches)).distinct()


def mutual_best(scored: DataFrame, chosen: DataFrame, order: list[str]) -> DataFrame:
    """Pairs that are the chosen row for their right id and also the best row for their left id.

    ``order`` lists the score keys; the swapped ranking breaks remaining
    ties by the smallest right id.  Null left ids are never kept.
    """
    by_left = best_per_group(scored.where(F.col("uk_id").isNotNull()), ["uk_id"], [*order, "ofac_id"])
    return chosen.where(F.col("uk_id").isNotNull()).join(
        by_left.select("uk_id", "ofac_id"), ["uk_id", "ofac_id"], "left_semi")


# -------------------------------------------------------- identity numbers

def id_number_links(left_numbers: DataFrame, right_numbers: DataFrame) -> DataFrame:
    """Left/right id pairs that carry the same non-empty identity number."""
    lv = left_numbers.where(F.col("id").isNotNull() & (F.col("id_number_value") != "")).select(
        F.col("id").alias("uk_id"), "id_number_value").distinct()
    rv = right_numbers.where(F.col("id").isNotNull() & (F.col("id_number_value") != "")).select(
        F.col("id").alias("ofac_id"), "id_number_value").distinct()
    return lv.join(unbroadcast(rv), "id_number_value").select("uk_id", "ofac_id", "id_number_value")


def matches_with_shared_id_numbers(org_matches: DataFrame, person_matches: DataFrame,
                                   links: DataFrame) -> DataFrame:
    both = tag(org_matches.select("uk_id", "ofac_id"), ORGANIZATIONS).unionByName(
        tag(person_matches.select("uk_id", "ofac_id"), PERSONS))
    return both.join(links, ["uk_id", "ofac_id"]).groupBy("job", "ofac_id", "uk_id").agg(
        F.countDistinct("id_number_value").alias("shared")).select("job", "uk_id", "ofac_id", "shared")


# ------------------------------------------------------------ list profiles

def name_rows_raw(parties: DataFrame) -> DataFrame:
    """``list, raw_id, alias_value``: names keyed by the id as stored."""
    return parties.select("list", "raw_id", F.explode(name_entries()).alias("_a")).select(
        "list", "raw_id", F.col("_a.alias_value").alias("alias_value"))


def common_name_tokens(parties: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` name words per list by number of parties using them.

    The top-k is a ``row_number`` filter, which Spark runs as a partial
    group limit before the shuffle, so no task sorts a whole list's words.
    """
    words = (
        name_rows_raw(parties).where(F.col("alias_value").isNotNull())
        .select("list", "raw_id", F.explode(F.split("alias_value", " ")).alias("word"))
        .where(F.col("word") != "")
    )
    counts = words.groupBy("list", "word").agg(F.countDistinct("raw_id").alias("parties"))
    w = Window.partitionBy("list").orderBy(F.desc("parties"), F.asc("word"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("list", "word", "parties", F.col("rank").cast("int").alias("rank"))
    )


def country_party_counts(parties: DataFrame) -> DataFrame:
    rows = parties.select("list", "raw_id", F.explode(address_entries()).alias("_d")).select(
        "list", "raw_id", F.col("_d.address_country").alias("country"))
    return rows.groupBy("list", "country").agg(F.countDistinct("raw_id").alias("parties"))


def party_type_counts(parties: DataFrame) -> DataFrame:
    return parties.groupBy("list", "type").agg(F.countDistinct("raw_id").alias("parties"))


def party_completeness_profile(parties: DataFrame) -> DataFrame:
    """Null and empty counts of key fields per list and raw type, after removing repeated rows."""
    records = parties.dropDuplicates(["list", "raw_id"])

    def n(cond):
        return F.count(F.when(cond, 1))

    return records.groupBy("list", "type").agg(
        F.count("*").alias("records"),
        n(F.col("name").isNull()).alias("null_name"),
        n(F.trim("name") == "").alias("empty_name"),
        n(F.col("aliases").isNull()).alias("null_aliases"),
        n(F.array_size("aliases") == 0).alias("empty_aliases"),
        n(F.col("addresses").isNull()).alias("null_addresses"),
        n(F.col("reported_dates_of_birth").isNull()).alias("null_dates"),
        n(F.array_size("reported_dates_of_birth") == 0).alias("empty_dates"),
        n(F.col("nationality").isNull()).alias("null_nationality"),
        n(F.array_size("nationality") == 0).alias("empty_nationality"),
    )


def approx_distinct_names_per_country(parties: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct names per list and address country (HyperLogLog++ sketches).

    The sketches merge map-side, so a country holding a large share of all
    parties costs one sketch per task rather than a distinct-value shuffle.
    """
    rows = (
        parties.select("list", F.array_distinct(F.transform(address_entries(), lambda a: a.getField(
            "address_country"))).alias("_c"), name_entries().alias("_n"))
        .select("list", F.explode("_c").alias("country"), "_n")
        .select("list", "country", F.explode("_n").alias("_a"))
        .select("list", "country", F.col("_a.alias_value").alias("alias_value"))
        .where(F.col("alias_value").isNotNull())
    )
    return rows.groupBy("list", "country").agg(
        F.approx_count_distinct("alias_value", rsd).cast("double").alias("distinct_names"))


def hot_country_filter(parties: DataFrame, country: str) -> DataFrame:
    """Records with at least one address whose normalised country is ``country``."""
    target = country.strip(" ").lower()
    return parties.where(F.exists("addresses", lambda a: norm(a.getField("country")) == F.lit(target)))


def one_to_one_assignment(org_scored: DataFrame, person_scored: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """``job, uk_id, ofac_id, name_distance, next_distance``: links that use no party of either list twice.

    The inputs are the candidates that the jobs rank.  Together the links have the
    largest margin below the limit of name distances and, among such choices, the
    smallest ``next_distance``, the measure that each job looks at next: the
    distance of countries or the gap between birth dates.
    """
    def pairs(job: str, scored: DataFrame, following: str) -> DataFrame:
        known = scored.where("uk_id IS NOT NULL AND ofac_id IS NOT NULL").withColumnRenamed(following, "next_distance")
        return tag(best_per_group(known, ["uk_id", "ofac_id"], ["name_distance", "next_distance"]), job)

    found = pairs(ORGANIZATIONS, org_scored, "address_country_distance").unionByName(pairs(PERSONS, person_scored, "dob_distance"))
    # The distances travel as gain and cost, so the candidates are made only once.
    chosen = best_assignment(found.select(
        F.col("job").alias("scope"), F.col("uk_id").alias("a"), F.col("ofac_id").alias("b"),
        (threshold + 1 - F.col("name_distance")).alias("gain"), F.col("next_distance").alias("cost")))
    return chosen.select(F.col("scope").alias("job"), F.col("a").alias("uk_id"), F.col("b").alias("ofac_id"),
                         (threshold + 1 - F.col("gain")).alias("name_distance"), F.col("cost").alias("next_distance"))
