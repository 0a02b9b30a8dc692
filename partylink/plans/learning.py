"""Match models: supervised probabilities from analyst verdicts, unsupervised weights by EM.

Both work on one row of comparison features per candidate pair, built by
Spark aggregations over the candidate rows of the two matching jobs.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partylink.plans import organizations as orgs
from partylink.plans import persons
from partylink.plans.dates import left_birth_date_intervals, right_birth_date_intervals
from partylink.plans.reports import ORGANIZATIONS, PERSONS
from partylink.plans.reviews import MATCH, NO_MATCH

PAIR = ["job", "uk_id", "ofac_id"]
# Day gap used for pairs without any compatible birth-date combination.
NO_DATE_DAYS = 36500
FEATURES = [
    "name_distance", "exact_name", "short_name", "country_distance", "address_distance",
    "postal_distance", "has_date", "dob_gap", "pob_overlap", "nat_overlap", "shared_numbers",
]
# Share of labelled pairs kept out of training, chosen by a hash of the pair.
HOLDOUT_BUCKETS = 5
TRAIN_ROWS_PER_PARTITION = 100_000


def pair_features(left: DataFrame, right: DataFrame, links: DataFrame) -> DataFrame:
    """One row per job and candidate pair with numeric comparison features."""
    org = (
        orgs.with_scores(orgs.candidate_rows(left, right))
        .groupBy("uk_id", "ofac_id")
        .agg(F.min("name_distance").alias("name_distance"),
             F.min(F.length("uk_name")).alias("_len"),
             F.min("address_country_distance").alias("country_distance"),
             F.min("address_value_distance").alias("address_distance"),
             F.min("address_postal_code_distance").alias("postal_distance"))
        .select(F.lit(ORGANIZATIONS).alias("job"), "*")
    )
    prows = persons.with_scores(persons.candidate_rows(left, right))
    pagg = prows.groupBy("uk_id", "ofac_id").agg(
        F.min("name_distance").alias("name_distance"), F.min(F.length("uk_name")).alias("_len"),
        F.max("place_of_birth_overlap").alias("pob_overlap"), F.max("nationality_overlap").alias("nat_overlap"))
    dates = persons.date_pairs(pagg.select("uk_id", "ofac_id"), left_birth_date_intervals(left),
                               right_birth_date_intervals(right)).groupBy("uk_id", "ofac_id").agg(
        F.min("dob_distance").alias("_gap"))
    per = pagg.join(dates, ["uk_id", "ofac_id"], "left").select(F.lit(PERSONS).alias("job"), "*")
    both = org.unionByName(per, allowMissingColumns=True)
    shared = links.groupBy("uk_id", "ofac_id").agg(F.countDistinct("id_number_value").alias("shared_numbers"))
    both = both.join(shared, ["uk_id", "ofac_id"], "left")
    return both.select(
        *PAIR,
        F.col("name_distance").cast("double").alias("name_distance"),
        (F.col("name_distance") == 0).cast("double").alias("exact_name"),
        (F.col("_len") <= 6).cast("double").alias("short_name"),
        F.log1p(F.coalesce("country_distance", F.lit(0))).alias("country_distance"),
        F.log1p(F.coalesce("address_distance", F.lit(0))).alias("address_distance"),
        F.log1p(F.coalesce("postal_distance", F.lit(0))).alias("postal_distance"),
        F.col("_gap").isNotNull().cast("double").alias("has_date"),
        F.log1p(F.coalesce("_gap", F.lit(NO_DATE_DAYS))).alias("dob_gap"),
        F.coalesce("pob_overlap", F.lit(-1)).cast("double").alias("pob_overlap"),
        F.coalesce("nat_overlap", F.lit(-1)).cast("double").alias("nat_overlap"),
        F.log1p(F.coalesce("shared_numbers", F.lit(0))).alias("shared_numbers"),
    )


def labelled(features: DataFrame, latest: DataFrame) -> DataFrame:
    """Features of reviewed candidate pairs with ``label`` (1 match, 0 no match) and a hold-out flag."""
    labels = latest.where(F.col("verdict").isin(MATCH, NO_MATCH)).select(
        F.col("left_id").alias("uk_id"), F.col("right_id").alias("ofac_id"),
        (F.col("verdict") == MATCH).cast("double").alias("label"))
    rows = features.join(labels, ["uk_id", "ofac_id"])
    return rows.withColumn("holdout", F.pmod(F.xxhash64(*PAIR), F.lit(HOLDOUT_BUCKETS)) == 0)


def fit_and_score(features: DataFrame, training: DataFrame) -> DataFrame:
    """Fit one logistic regression per job on ``training`` and score every pair of ``features``."""
    out = None
    for job in (ORGANIZATIONS, PERSONS):
        # A job that nobody reviewed yet learns from the other one's verdicts.
        own = training.where(F.col("job") == job)
        train = training if own.isEmpty() else own
        pipeline = Pipeline(stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01,
                               elasticNetParam=0.0, maxIter=50, standardization=True),
        ])
        model = pipeline.fit(train)
        scored = model.transform(features.where(F.col("job") == job)).select(
            *PAIR, vector_to_array("probability").getItem(1).alias("match_probability"))
        out = scored if out is None else out.unionByName(scored)
    return out


def learned_match_probability(left: DataFrame, right: DataFrame, links: DataFrame, latest: DataFrame) -> DataFrame:
    """Probability that each candidate pair is the same party, learned from analyst verdicts.

    Reviewed pairs whose hash falls in the hold-out bucket are not used for
    training, so they can measure the model.  The same input and settings
    give the same probabilities.
    """
    features = pair_features(left, right, links).persist()
    train = labelled(features, latest).where(~F.col("holdout"))
    # Verdicts are made by analysts, so there are few of them: each
    # optimiser round is one small job, and its cost is per partition.
    rows = train.count()
    if not rows:
        raise ValueError("no reviewed candidate pair to learn from")
    # A shuffle keeps the join above it as wide as the candidate pairs are.
    train = train.repartition(1 + rows // TRAIN_ROWS_PER_PARTITION).persist()
    return fit_and_score(features, train)


# ------------------------------------------------------- unsupervised weights

# Per job: each comparison's level expression and its levels, best agreement first.
def comparisons() -> dict[str, dict[str, tuple]]:
    name = (F.when(F.col("name_distance") == 0, "exact").when(F.col("name_distance") == 1, "one_edit")
            .otherwise("two_edits"), ["exact", "one_edit", "two_edits"])
    return {
        ORGANIZATIONS: {
            "name": name,
            "country": (F.when(F.col("country_distance") == 0, "exact").otherwise("close_or_missing"),
                        ["exact", "close_or_missing"]),
            "address": (F.when(F.col("address_distance") == 0, "exact")
                        .when(F.col("address_distance") <= math.log1p(5), "close").otherwise("far"),
                        ["exact", "close", "far"]),
        },
        PERSONS: {
            "name": name,
            "date": (F.when(F.col("has_date") == 0, "incompatible").when(F.col("dob_gap") == 0, "same_start")
                     .otherwise("compatible"), ["same_start", "compatible", "incompatible"]),
            "birthplace": (F.when(F.col("pob_overlap") < 0, "missing").when(F.col("pob_overlap") > 0, "shared")
                           .otherwise("none_shared"), ["shared", "missing", "none_shared"]),
            "nationality": (F.when(F.col("nat_overlap") < 0, "missing").when(F.col("nat_overlap") > 0, "shared")
                            .otherwise("none_shared"), ["shared", "missing", "none_shared"]),
        },
    }


# The estimate is done when no probability moves by more than this in a round.
EM_TOLERANCE = 1e-7


def _em(patterns: list[tuple[tuple[str, ...], int]], levels: list[list[str]], tolerance: float = EM_TOLERANCE):
    """Fellegi-Sunter EM over pattern counts: returns (prior, m, u) with per-field level probabilities.

    ``levels`` lists each field's levels, best agreement first.  EM cannot
    tell the two classes apart by itself, so the solution is oriented
    afterwards: the class that agrees more on the best levels is the match
    class.
    """
    n_fields = len(levels)
    m = [{lv: (0.8 if j == 0 else 0.2 / max(len(ls) - 1, 1)) for j, lv in enumerate(ls)} for ls in levels]
    u = [{lv: (0.2 if j == 0 else 0.8 / max(len(ls) - 1, 1)) for j, lv in enumerate(ls)} for ls in levels]
    prior = 0.5
    total = sum(c for _, c in patterns)
    moved = math.inf
    while moved > tolerance:
        before = [prior, *(p for side in (m, u) for field in side for p in field.values())]
        resp = []
        for p, c in patterns:
            pm, pu = prior, 1.0 - prior
            for i, lv in enumerate(p):
                pm *= m[i][lv]
                pu *= u[i][lv]
            w = pm / (pm + pu) if pm + pu > 0 else 0.0
            resp.append((p, c, w))
        matched = sum(c * w for _, c, w in resp)
        prior = min(max(matched / total, 1e-6), 1 - 1e-6)
        for i in range(n_fields):
            for lv in levels[i]:
                mm = sum(c * w for p, c, w in resp if p[i] == lv)
                uu = sum(c * (1 - w) for p, c, w in resp if p[i] == lv)
                m[i][lv] = max(mm / max(matched, 1e-12), 1e-6)
                u[i][lv] = max(uu / max(total - matched, 1e-12), 1e-6)
        after = [prior, *(p for side in (m, u) for field in side for p in field.values())]
        moved = max(abs(a - b) for a, b in zip(after, before))
    if sum(math.log(m[i][ls[0]] / u[i][ls[0]]) for i, ls in enumerate(levels)) < 0:
        m, u, prior = u, m, 1.0 - prior
    return prior, m, u


def unsupervised_match_weights(spark: SparkSession, features: DataFrame) -> DataFrame:
    """Per job, comparison and agreement level: m and u probabilities and the match weight.

    The candidate pairs are reduced by Spark to counts per comparison
    pattern; the number of patterns is the product of the level counts (at
    most 3*3*3*3 here), independent of the data size, so only that small
    table reaches the driver, where the expectation-maximisation rounds run.
    """
    rows = []
    for job, comps in comparisons().items():
        names = list(comps)
        counts = (features.where(F.col("job") == job)
                  .groupBy(*[expr.alias(n) for n, (expr, _) in comps.items()]).count().collect())
        patterns = [(tuple(r[n] for n in names), r["count"]) for r in counts]
        if not patterns:
            continue
        levels = [comps[n][1] for n in names]
        prior, m, u = _em(patterns, levels)
        for i, name in enumerate(names):
            for lv in levels[i]:
                pairs = sum(c for p, c in patterns if p[i] == lv)
                rows.append((job, name, lv, float(m[i][lv]), float(u[i][lv]),
                             float(math.log2(m[i][lv] / u[i][lv])), int(pairs), float(prior)))
    schema = ("job string, comparison string, level string, m_probability double, u_probability double, "
              "match_weight double, pairs bigint, match_prior double")
    return spark.createDataFrame(rows, schema)
