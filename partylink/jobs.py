"""Table-level jobs: each reads the tables of one folder and returns a DataFrame.

Every function takes ``(spark, root)`` where ``root`` is a folder holding
the Parquet tables ``left_parties``, ``right_parties``, ``list_updates``,
``match_reviews`` and ``raw_list_lines``.  Results are lazy DataFrames;
nothing is collected to the driver.  The DataFrame-level building blocks
live in :mod:`partylink.plans` and :mod:`partylink.operators`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partylink.operators import expand
from partylink.functions.text import numeric_id
from partylink.operators.expand import LEFT, RIGHT, with_ids
from partylink.plans import dates as date_plans
from partylink.plans import duplicates, facts, field_changes, missed, reports, reviews, updates, word_links
from partylink.plans import organizations as orgs
from partylink.plans import persons
from partylink.sources import jsonl
from partylink.sources.tables import read_table


def _left(spark: SparkSession, root: str) -> DataFrame:
    return with_ids(read_table(spark, root, "left_parties"), LEFT)


def _right(spark: SparkSession, root: str) -> DataFrame:
    return with_ids(read_table(spark, root, "right_parties"), RIGHT)


def _both(spark: SparkSession, root: str) -> DataFrame:
    return _left(spark, root).unionByName(_right(spark, root))


# ---------------------------------------------------------------- expansion

def left_id_normalization(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw left id with its 64-bit number, flagged when not numeric."""
    return (
        read_table(spark, root, "left_parties").select(F.col("id").alias("raw_id")).distinct()
        .withColumn("id", numeric_id("raw_id"))
        .withColumn("valid", F.col("id").isNotNull())
    )


def party_names(spark: SparkSession, root: str) -> DataFrame:
    return expand.party_names(_both(spark, root))


def party_addresses(spark: SparkSession, root: str) -> DataFrame:
    return expand.party_addresses(_both(spark, root))


def party_id_numbers(spark: SparkSession, root: str) -> DataFrame:
    return expand.party_id_numbers(_both(spark, root))


def party_nationalities(spark: SparkSession, root: str) -> DataFrame:
    return expand.party_nationalities(_both(spark, root))


def birth_date_strings(spark: SparkSession, root: str) -> DataFrame:
    return expand.birth_date_strings(_both(spark, root))


def flat_organizations(spark: SparkSession, root: str) -> DataFrame:
    return expand.flat_organizations(_both(spark, root))


def flat_persons(spark: SparkSession, root: str) -> DataFrame:
    return expand.flat_persons(_both(spark, root))


# -------------------------------------------------------------------- dates

def left_birth_date_intervals(spark: SparkSession, root: str) -> DataFrame:
    return date_plans.left_birth_date_intervals(_left(spark, root))


def right_birth_date_intervals(spark: SparkSession, root: str) -> DataFrame:
    return date_plans.right_birth_date_intervals(_right(spark, root))


def unparsed_birth_dates(spark: SparkSession, root: str) -> DataFrame:
    return date_plans.unparsed_birth_dates(_left(spark, root), _right(spark, root))


def birth_date_format_profile(spark: SparkSession, root: str) -> DataFrame:
    return date_plans.birth_date_format_profile(_left(spark, root), _right(spark, root))


# ----------------------------------------------------------- name matching

def match_reordered_names(spark: SparkSession, root: str) -> DataFrame:
    """Links between names that hold the same words in another order."""
    return word_links.match_reordered_names(_left(spark, root), _right(spark, root))


def match_by_rare_words(spark: SparkSession, root: str) -> DataFrame:
    """Links between names that share their telling words."""
    return word_links.match_by_rare_words(_left(spark, root), _right(spark, root))


def name_pairs_within_two(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct left/right name pair within two edits, all record types."""
    from partylink.operators.similarity import edit_distance_pairs

    lnames = expand.party_names(_left(spark, root))
    rnames = expand.party_names(_right(spark, root))
    return edit_distance_pairs(lnames, rnames, "alias_value", "alias_value").select(
        F.col("left_name").alias("uk_name"), F.col("right_name").alias("ofac_name"),
        F.col("distance").alias("name_distance"),
    )


def organization_candidates(spark: SparkSession, root: str) -> DataFrame:
    return orgs.organization_candidates(_left(spark, root), _right(spark, root))


def organization_pair_scores(spark: SparkSession, root: str) -> DataFrame:
    return orgs.organization_pair_scores(_left(spark, root), _right(spark, root))


def match_organizations(spark: SparkSession, root: str) -> DataFrame:
    return orgs.match_organizations(_left(spark, root), _right(spark, root))


def person_candidates(spark: SparkSession, root: str) -> DataFrame:
    return persons.person_candidates(_left(spark, root), _right(spark, root))


def person_pair_scores(spark: SparkSession, root: str) -> DataFrame:
    return persons.person_pair_scores(_left(spark, root), _right(spark, root))


def person_date_compatible_pairs(spark: SparkSession, root: str) -> DataFrame:
    return persons.person_date_compatible_pairs(_left(spark, root), _right(spark, root))


def match_persons(spark: SparkSession, root: str) -> DataFrame:
    return persons.match_persons(_left(spark, root), _right(spark, root))


def person_matches_true_overlap(spark: SparkSession, root: str) -> DataFrame:
    return persons.match_persons(_left(spark, root), _right(spark, root), true_overlap=True)


# ------------------------------------------------------- match job reports

def _org_matches(spark: SparkSession, root: str) -> DataFrame:
    return orgs.match_organizations(_left(spark, root), _right(spark, root))


def _person_matches(spark: SparkSession, root: str) -> DataFrame:
    return persons.match_persons(_left(spark, root), _right(spark, root))


def _org_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Distinct ``uk_id, ofac_id`` of organisation candidates."""
    return orgs.candidate_rows(_left(spark, root), _right(spark, root)).select("uk_id", "ofac_id").distinct()


def _person_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Distinct ``uk_id, ofac_id`` of person candidates."""
    return persons.candidate_rows(_left(spark, root), _right(spark, root)).select("uk_id", "ofac_id").distinct()


def _person_dated_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Distinct ``uk_id, ofac_id`` of person candidates that pass the birth-date test."""
    return persons.dated_rows(_left(spark, root), _right(spark, root)).select("uk_id", "ofac_id").distinct()


def match_counts(spark: SparkSession, root: str) -> DataFrame:
    # A right party has a match if any of its candidates survives, so none need be ranked.
    return reports.match_counts(_org_pairs(spark, root).select("ofac_id").distinct(),
                                _person_dated_pairs(spark, root).select("ofac_id").distinct())


def review_sample_by_distance(spark: SparkSession, root: str) -> DataFrame:
    return reports.review_sample_by_distance(_org_matches(spark, root), _person_matches(spark, root))


def short_name_matches(spark: SparkSession, root: str) -> DataFrame:
    return reports.short_name_matches(_org_matches(spark, root), _person_matches(spark, root))


def matches_by_name_distance(spark: SparkSession, root: str) -> DataFrame:
    return reports.matches_by_name_distance(_org_matches(spark, root), _person_matches(spark, root))


def organization_conflicts_by_left(spark: SparkSession, root: str) -> DataFrame:
    return reports.conflicts_by_left(_org_matches(spark, root))


def organization_conflicts_by_right(spark: SparkSession, root: str) -> DataFrame:
    return reports.conflicts_by_right(_org_matches(spark, root))


def person_conflicts_by_left(spark: SparkSession, root: str) -> DataFrame:
    return reports.conflicts_by_left(_person_matches(spark, root))


def person_conflicts_by_right(spark: SparkSession, root: str) -> DataFrame:
    return reports.conflicts_by_right(_person_matches(spark, root))


def ambiguous_right_candidates(spark: SparkSession, root: str) -> DataFrame:
    return reports.ambiguous_right_candidates(_org_pairs(spark, root), _person_dated_pairs(spark, root))


def conflict_drilldown(spark: SparkSession, root: str) -> DataFrame:
    return reports.conflict_drilldown(_org_matches(spark, root), _person_matches(spark, root),
                                      _right(spark, root))


def organization_matches_missing_country(spark: SparkSession, root: str) -> DataFrame:
    return reports.organization_matches_missing_country(_org_matches(spark, root))


def matches_by_country(spark: SparkSession, root: str) -> DataFrame:
    return reports.matches_by_country(_org_matches(spark, root))


def unmatched_right_parties(spark: SparkSession, root: str) -> DataFrame:
    return reports.unmatched_right_parties(_right(spark, root), _org_matches(spark, root),
                                           _person_matches(spark, root))


def unmatched_left_parties(spark: SparkSession, root: str) -> DataFrame:
    return reports.unmatched_left_parties(_left(spark, root), _org_matches(spark, root),
                                          _person_matches(spark, root))


def mutual_best_matches(spark: SparkSession, root: str) -> DataFrame:
    left, right = _left(spark, root), _right(spark, root)
    org_scored = orgs.with_scores(orgs.candidate_rows(left, right))
    org_chosen = orgs.best_matches(org_scored)
    org_keep = reports.mutual_best(org_scored, org_chosen, orgs.SCORE_COLUMNS)
    person_scored = persons.scored_matches(left, right)
    person_chosen = persons.best_matches(person_scored)
    person_keep = reports.mutual_best(
        person_scored, person_chosen, ["name_distance", "dob_distance", "neg_pob", "neg_nat", "uk_min_dob"])
    cols = ["uk_id", "ofac_id", "name_distance"]
    return reports.tag(org_keep.select(*cols), reports.ORGANIZATIONS).unionByName(
        reports.tag(person_keep.select(*cols), reports.PERSONS))


def one_to_one_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Links of both jobs in which no party of either list occurs twice."""
    left, right = _left(spark, root), _right(spark, root)
    return reports.one_to_one_assignment(orgs.with_scores(orgs.candidate_rows(left, right)), persons.scored_matches(left, right))


def match_undated_persons(spark: SparkSession, root: str) -> DataFrame:
    """Links of people whom a missing birth date keeps from matching."""
    return missed.match_undated_persons(_left(spark, root), _right(spark, root))


def match_by_other_facts(spark: SparkSession, root: str) -> DataFrame:
    """Links of unmatched parties by identity numbers, addresses, or birth day and place."""
    return missed.match_by_other_facts(_left(spark, root), _right(spark, root), _org_matches(spark, root), _person_matches(spark, root))


def match_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """What each side of a final match knows that the other lacks."""
    return facts.match_enrichment(_org_matches(spark, root), _person_matches(spark, root), _left(spark, root), _right(spark, root))


def nationality_term_links(spark: SparkSession, root: str) -> DataFrame:
    """Which nationality words of the two lists stand for each other, learned from matched people."""
    return facts.nationality_term_links(_person_matches(spark, root), _left(spark, root), _right(spark, root))


def id_number_links(spark: SparkSession, root: str) -> DataFrame:
    return reports.id_number_links(expand.party_id_numbers(_left(spark, root)),
                                   expand.party_id_numbers(_right(spark, root)))


def matches_with_shared_id_numbers(spark: SparkSession, root: str) -> DataFrame:
    return reports.matches_with_shared_id_numbers(
        _org_matches(spark, root), _person_matches(spark, root), id_number_links(spark, root))


# ----------------------------------------------------------- list profiles

def common_name_tokens(spark: SparkSession, root: str) -> DataFrame:
    return reports.common_name_tokens(_both(spark, root))


def country_party_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.country_party_counts(_both(spark, root))


def party_type_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.party_type_counts(_both(spark, root))


def party_completeness_profile(spark: SparkSession, root: str) -> DataFrame:
    return reports.party_completeness_profile(_both(spark, root))


def approx_distinct_names_per_country(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_distinct_names_per_country(_both(spark, root))


def hot_country_name_pairs(spark: SparkSession, root: str, country: str = "meridia") -> DataFrame:
    """The organisation name join restricted to parties with an address in one country."""
    target = country.strip(" ").lower()
    rows = orgs.candidate_rows(reports.hot_country_filter(_left(spark, root), target),
                               reports.hot_country_filter(_right(spark, root), target))
    return rows.where((F.col("uk_address_country") == target) & (F.col("ofac_address_country") == target)).select(
        "uk_id", "ofac_id", "uk_name", "ofac_name", "name_distance").distinct()


def approximate_name_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Name pairs within two edits from the reduced probe set: fewer keys, a few distance-2 pairs missed."""
    from partylink.operators.similarity import edit_distance_pairs

    lnames = expand.party_names(_left(spark, root))
    rnames = expand.party_names(_right(spark, root))
    return edit_distance_pairs(lnames, rnames, "alias_value", "alias_value", exact=False).select(
        F.col("left_name").alias("uk_name"), F.col("right_name").alias("ofac_name"),
        F.col("distance").alias("name_distance"),
    )


# ------------------------------------------------------------------ reviews

def _reviews(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "match_reviews")


def latest_review_verdicts(spark: SparkSession, root: str) -> DataFrame:
    return reviews.latest_review_verdicts(_reviews(spark, root))


def reviewer_disagreements(spark: SparkSession, root: str) -> DataFrame:
    return reviews.reviewer_disagreements(_reviews(spark, root))


def lookup_reviewed_parties(spark: SparkSession, root: str) -> DataFrame:
    return reviews.lookup_reviewed_parties(_left(spark, root), _right(spark, root), _reviews(spark, root))


def matches_after_review(spark: SparkSession, root: str) -> DataFrame:
    """Final links of both jobs under analysts' verdicts."""
    left, right = _left(spark, root), _right(spark, root)
    return reviews.matches_after_review(
        left, right, latest_review_verdicts(spark, root), orgs.with_scores(orgs.candidate_rows(left, right)),
        persons.scored_matches(left, right))


def missed_match_reasons(spark: SparkSession, root: str) -> DataFrame:
    """The test that lost each pair which analysts confirmed but no job linked."""
    matches = _org_matches(spark, root).select("uk_id", "ofac_id").unionByName(_person_matches(spark, root).select("uk_id", "ofac_id"))
    return missed.missed_match_reasons(_left(spark, root), _right(spark, root), latest_review_verdicts(spark, root), matches)


def outdated_review_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts on right-list records that have changed or gone since."""
    return field_changes.outdated_review_verdicts(
        read_table(spark, root, "right_parties"), _clean_updates(spark, root), latest_review_verdicts(spark, root))


def match_precision_by_distance(spark: SparkSession, root: str) -> DataFrame:
    return reviews.match_precision_by_distance(_org_matches(spark, root), _person_matches(spark, root),
                                               latest_review_verdicts(spark, root))


def matcher_review_confusion(spark: SparkSession, root: str) -> DataFrame:
    return reviews.matcher_review_confusion(
        _left(spark, root), _right(spark, root), latest_review_verdicts(spark, root),
        _org_matches(spark, root), _org_pairs(spark, root),
        _person_matches(spark, root), _person_pairs(spark, root))


def review_queue(spark: SparkSession, root: str) -> DataFrame:
    return reviews.review_queue(_org_matches(spark, root), _person_matches(spark, root),
                                latest_review_verdicts(spark, root))


# ------------------------------------------------------------- change feed

def distinct_list_updates(spark: SparkSession, root: str) -> DataFrame:
    return updates.distinct_list_updates(read_table(spark, root, "list_updates")).select(
        "update_id", "party_id", "change", "published_at", "received_at")


def _clean_updates(spark: SparkSession, root: str) -> DataFrame:
    return updates.distinct_list_updates(read_table(spark, root, "list_updates"))


def late_list_updates(spark: SparkSession, root: str, allowance_seconds: int = 7 * 86400) -> DataFrame:
    return updates.late_list_updates(_clean_updates(spark, root), allowance_seconds)


def party_change_history(spark: SparkSession, root: str) -> DataFrame:
    return updates.party_change_history(_clean_updates(spark, root))


def party_field_changes(spark: SparkSession, root: str) -> DataFrame:
    """The fields of a right-list party that each notice really changed."""
    return field_changes.party_field_changes(read_table(spark, root, "right_parties"), _clean_updates(spark, root))


def _current_records(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return updates.apply_updates(read_table(spark, root, "right_parties"), _clean_updates(spark, root), as_of)


def current_right_list(spark: SparkSession, root: str) -> DataFrame:
    return _current_records(spark, root).select("id", "type", "name", "updated_at")


def right_list_as_of(spark: SparkSession, root: str, as_of: str = "2026-07-01 00:00:00") -> DataFrame:
    return _current_records(spark, root, as_of).select("id", "type", "name", "updated_at")


def list_changes_summary(spark: SparkSession, root: str) -> DataFrame:
    return updates.list_changes_summary(read_table(spark, root, "right_parties"), _current_records(spark, root))


def _matches_on(spark: SparkSession, root: str, right: DataFrame) -> DataFrame:
    left = _left(spark, root)
    o = orgs.match_organizations(left, right).select("uk_id", "ofac_id", "name_distance")
    p = persons.match_persons(left, right).select("uk_id", "ofac_id", "name_distance")
    return reports.tag(o, reports.ORGANIZATIONS).unionByName(reports.tag(p, reports.PERSONS))


def matches_on_current_list(spark: SparkSession, root: str) -> DataFrame:
    return _matches_on(spark, root, with_ids(_current_records(spark, root), RIGHT))


def match_changes_after_updates(spark: SparkSession, root: str) -> DataFrame:
    old = _matches_on(spark, root, _right(spark, root))
    new = matches_on_current_list(spark, root)
    return updates.match_changes(old, new)


# --------------------------------------------------------------- duplicates

def right_list_duplicates(spark: SparkSession, root: str) -> DataFrame:
    right = _right(spark, root)
    return duplicates.within_list_duplicates(right, date_plans.right_birth_date_intervals(right))


def left_list_duplicates(spark: SparkSession, root: str) -> DataFrame:
    left = _left(spark, root)
    return duplicates.within_list_duplicates(left, date_plans.left_birth_date_intervals(left))


def duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    return duplicates.duplicate_groups(right_list_duplicates(spark, root))


def conflicts_after_dedup(spark: SparkSession, root: str) -> DataFrame:
    return reports.conflicts_after_dedup(_org_matches(spark, root), _person_matches(spark, root),
                                         duplicate_groups(spark, root))


def _cluster_links(spark: SparkSession, root: str) -> DataFrame:
    matches = _org_matches(spark, root).select("uk_id", "ofac_id").unionByName(
        _person_matches(spark, root).select("uk_id", "ofac_id"))
    return duplicates.cluster_links(matches, left_list_duplicates(spark, root), right_list_duplicates(spark, root))


def cross_list_clusters(spark: SparkSession, root: str) -> DataFrame:
    return duplicates.cross_list_clusters(_cluster_links(spark, root))


def cluster_bridges(spark: SparkSession, root: str) -> DataFrame:
    """Matches and duplicates that alone hold a cluster of parties together: the likeliest false ones."""
    return duplicates.cluster_bridges(_cluster_links(spark, root))


def consolidated_party_records(spark: SparkSession, root: str) -> DataFrame:
    return duplicates.consolidated_party_records(
        cross_list_clusters(spark, root), _left(spark, root), _right(spark, root))


# --------------------------------------------------------- delivered lines

def load_list_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each delivered JSON line, validated against the declared schema of its list."""
    return jsonl.load_list_lines(read_table(spark, root, "raw_list_lines"))


def line_file_summary(spark: SparkSession, root: str) -> DataFrame:
    return jsonl.line_file_summary(jsonl.validate_lines(read_table(spark, root, "raw_list_lines")))


# ------------------------------------------------------------------ models

def learned_match_probability(spark: SparkSession, root: str) -> DataFrame:
    from partylink.plans import learning

    return learning.learned_match_probability(
        _left(spark, root), _right(spark, root), id_number_links(spark, root), latest_review_verdicts(spark, root))


def unsupervised_match_weights(spark: SparkSession, root: str) -> DataFrame:
    from partylink.plans import learning

    features = learning.pair_features(_left(spark, root), _right(spark, root), id_number_links(spark, root))
    return learning.unsupervised_match_weights(spark, features)
