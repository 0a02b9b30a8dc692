"""Match models: held-out quality of the learned probability, and sane unsupervised weights."""

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from partylink import jobs
from partylink.plans import learning
from tests.conftest import data_root


@pytest.fixture(scope="module")
def big_root():
    return data_root("sf0.1")


def test_learned_probability_auc_and_determinism(spark, big_root):
    probs = jobs.learned_match_probability(spark, big_root).persist()
    assert probs.count() == probs.select(*learning.PAIR).distinct().count()
    assert probs.where((F.col("match_probability") < 0) | (F.col("match_probability") > 1)).count() == 0
    features = learning.pair_features(jobs._left(spark, big_root), jobs._right(spark, big_root),
                                      jobs.id_number_links(spark, big_root))
    held_out = learning.labelled(features, jobs.latest_review_verdicts(spark, big_root)).where("holdout")
    scored = held_out.join(probs, learning.PAIR)
    auc = BinaryClassificationEvaluator(rawPredictionCol="match_probability", labelCol="label").evaluate(scored)
    assert auc >= 0.8
    again = jobs.learned_match_probability(spark, big_root)
    diff = probs.alias("a").join(again.alias("b"), learning.PAIR).where(
        F.abs(F.col("a.match_probability") - F.col("b.match_probability")) > 1e-9)
    assert diff.count() == 0


def test_unsupervised_weights_favour_agreement(spark, root):
    w = {(r.job, r.comparison, r.level): r.match_weight for r in jobs.unsupervised_match_weights(spark, root).collect()}
    assert w[("organizations", "name", "exact")] > w[("organizations", "name", "two_edits")]
    assert w[("persons", "name", "exact")] > w[("persons", "name", "two_edits")]
