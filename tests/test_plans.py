"""Plan shape and output checks that hold for any data size."""

import gzip
import json
import os
import random

import pytest
from pyspark.sql import functions as F

from partylink import jobs
from partylink.plans import organizations as orgs


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["match_organizations", "match_persons", "name_pairs_within_two",
                                  "right_list_duplicates", "id_number_links"])
def test_no_all_pairs_or_python_in_plan(spark, root, name):
    text = plan_text(getattr(jobs, name)(spark, root))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text, f"{name} plans {bad}"


def test_scan_prunes_columns(spark, root):
    df = jobs.party_type_counts(spark, root)
    df.collect()
    text = plan_text(df)
    assert "aliases" not in text.split("ReadSchema")[1].split("\n")[0]


def test_same_output_under_any_partitioning(spark, root):
    left, right = jobs._left(spark, root), jobs._right(spark, root)
    a = sorted(map(tuple, orgs.match_organizations(left, right).collect()), key=str)
    b = sorted(map(tuple, orgs.match_organizations(left.repartition(7), right.repartition(3)).collect()), key=str)
    assert a == b


def test_approximate_pairs_recall(spark, root):
    exact = jobs.name_pairs_within_two(spark, root).persist()
    approx = jobs.approximate_name_pairs(spark, root).persist()
    assert approx.subtract(exact).count() == 0
    assert approx.count() == approx.select("uk_name", "ofac_name").distinct().count()
    assert approx.count() >= 0.95 * exact.count()
    close = exact.where("name_distance <= 1")
    assert approx.where("name_distance <= 1").count() >= 0.95 * close.count()


def test_approx_distinct_names_accuracy(spark, root):
    from partylink.operators import expand
    from partylink.plans.reports import approx_distinct_names_per_country

    both = jobs._both(spark, root)
    est = approx_distinct_names_per_country(both)
    rows = both.select("list", F.array_distinct(F.transform(expand.address_entries(),
                       lambda a: a.getField("address_country"))).alias("c"), expand.name_entries().alias("n"))
    exact = (rows.select("list", F.explode("c").alias("country"), "n")
             .select("list", "country", F.explode("n").alias("a"))
             .where(F.col("a.alias_value").isNotNull())
             .groupBy("list", "country").agg(F.countDistinct("a.alias_value").alias("exact")))
    cond = [exact["list"] == est["list"], exact["country"].eqNullSafe(est["country"])]
    joined = exact.join(est, cond, "full").select("exact", "distinct_names").collect()
    assert len(joined) == est.count()
    for r in joined:
        assert r.exact is not None and r.distinct_names is not None
        if r.exact >= 1000:
            assert abs(r.distinct_names - r.exact) <= 0.05 * r.exact
        else:
            assert abs(r.distinct_names - r.exact) <= 50


@pytest.mark.parametrize("job", ["organization_candidates", "match_organizations", "person_candidates", "match_persons", "match_counts", "right_list_duplicates", "matches_with_shared_id_numbers", "match_by_other_facts", "match_enrichment"])
def test_expanded_rows_are_not_broadcast(spark, root, job):
    # These small files expand to more than their size tells, and a broadcast passes through the driver.
    assert "Broadcast" not in plan_text(getattr(jobs, job)(spark, root))


def test_parties_with_notices_are_not_broadcast(spark, root):
    # Their number grows with the list, and each use of the current list would broadcast them once more.
    assert "Broadcast" not in plan_text(jobs.matches_on_current_list(spark, root))


def test_names_of_confirmed_parties_are_not_broadcast(spark, root):
    assert "LeftOuter, BuildRight" not in plan_text(jobs.missed_match_reasons(spark, root))
