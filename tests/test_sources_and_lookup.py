"""JSON Lines reading, stage views, lookups and invariance to ANSI mode."""

import gzip
import json
import os
from partylink.operators.expand import LEFT, RIGHT, with_ids
from partylink.plans import organizations as orgs


def test_same_matches_with_ansi_off(spark, root):
    left = with_ids(spark.read.parquet(f"{root}/left_parties.parquet"), LEFT)
    right = with_ids(spark.read.parquet(f"{root}/right_parties.parquet"), RIGHT)
    on = sorted(map(tuple, orgs.match_organizations(left, right).collect()), key=str)
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        off = sorted(map(tuple, orgs.match_organizations(left, right).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
    assert on == off
