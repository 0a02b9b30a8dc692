"""Top-k per group against a brute-force sort, and the stratified review sample."""

import os
import random

from pyspark.sql import functions as F

from partylink import jobs
from partylink.operators.ranking import top_k_per_group


def _brute_top_k(rows, k):
    groups = {}
    for g, a, b in rows:
        groups.setdefault(g, []).append((a, b))
    out = set()
    for g, vals in groups.items():
        vals.sort(key=lambda v: ((v[0] is not None, v[0]), v[1]))
        for rank, (a, b) in enumerate(vals[:k], start=1):
            out.add((g, a, b, rank))
    return out


def test_top_k_per_group_equals_sorting_each_group(spark):
    rng = random.Random(7)
    rows = []
    # One hot group holding most rows, a null group, a group of one, and
    # null order values; b is unique so the order is total.
    for b in range(3000):
        g = "hot" if b < 2200 else rng.choice(["a", "b", None])
        a = None if rng.random() < 0.05 else rng.randint(0, 50)
        rows.append((g, a, b))
    rows.append(("single", 3, 99999))
    df = spark.createDataFrame(rows, "g string, a int, b int").repartition(4)
    for k in (1, 5, 40):
        for buckets in (1, 3, 16):
            got = {tuple(r) for r in top_k_per_group(df, ["g"], ["a", "b"], k, buckets=buckets)
                   .select("g", "a", "b", "rank").collect()}
            assert got == _brute_top_k(rows, k), (k, buckets)


def test_review_sample_draws_per_stratum_and_repeats(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    sample = jobs.review_sample_by_distance(spark, root)
    got = {tuple(r) for r in sample.collect()}
    again = {tuple(r) for r in jobs.review_sample_by_distance(spark, root).collect()}
    assert got == again

    orgs = jobs.match_organizations(spark, root).select(F.lit("organizations").alias("job"), "*")
    persons = jobs.match_persons(spark, root).select(F.lit("persons").alias("job"), "*")
    cols = ["job", "name_distance", "uk_id", "ofac_id", "uk_name", "ofac_name"]
    every = (orgs.select(*cols).unionByName(persons.select(*cols))
             .withColumn("sample_key", F.xxhash64(F.lit(0), "uk_id", "ofac_id")).collect())
    strata = {}
    for r in every:
        strata.setdefault((r.job, r.name_distance), []).append(r)
    expected = set()
    for (job, dist), members in strata.items():
        members.sort(key=lambda r: (r.sample_key, r.ofac_id, (r.uk_id is not None, r.uk_id)))
        for rank, r in enumerate(members[:20], start=1):
            expected.add((job, dist, rank, r.uk_id, r.ofac_id, r.uk_name, r.ofac_name))
    assert got == expected
    assert len(strata) > 1
