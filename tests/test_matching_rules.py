"""Matching rules of the two jobs on small invented lists."""

from partylink.plans import organizations as orgs
from partylink.plans import persons
from partylink.plans.reports import conflicts_by_left, conflicts_by_right
from tests.parties import address, lists, party


def org_match(spark, left_rows, right_rows):
    left, right = lists(spark, left_rows, right_rows)
    return {r.ofac_id: r for r in orgs.match_organizations(left, right).collect()}


def test_case_padding_and_threshold(spark):
    got = org_match(
        spark,
        [party(" 1", "ana torvik"), party(" 2", "milo brandt"), party(" 3", "oren kask"), party(" 4", "kora")],
        [party(10, " ANA TORVIK"), party(20, "mila brand"), party(30, "oren kaskade"), party(40, "kiro")],
    )
    assert got[10].uk_id == 1 and got[10].name_distance == 0
    assert got[20].uk_id == 2 and got[20].name_distance == 2
    assert 30 not in got
    assert got[40].uk_id == 4 and got[40].name_distance == 2


def test_aliases_null_aliases_and_types(spark):
    got = org_match(
        spark,
        [party(" 1", "ana torvik"), party(" 2", "bela voss"), party(" 3", "ship one", type="Vessel")],
        [party(10, "unrelated co", aliases=["ana torvik"]), party(20, "bela voss", aliases=None),
         party(30, "ship one", type="Vessel")],
    )
    assert got[10].uk_id == 1 and got[10].ofac_name == "ana torvik"
    assert 20 not in got
    assert 30 not in got


def test_country_gate_and_address_scores(spark):
    got = org_match(
        spark,
        [party(" 1", "alpha co", addresses=[address("chile")]),
         party(" 2", "beta co", addresses=[address("iran")]),
         party(" 3", "gamma co", addresses=[address("chile")]),
         party(" 4", "delta co", addresses=[address("norway", "")]),
         party(" 5", "eps co", addresses=[address("tarnland", "4 mill road, tarn")])],
        [party(10, "alpha co", addresses=[address(None)]),
         party(20, "beta co", addresses=[address("iraq")]),
         party(30, "gamma co", addresses=[address("norway")]),
         party(40, "delta co", addresses=[address("norway", ", , , , ")]),
         party(50, "eps co", addresses=[address("tarnland", "4 mill road, , , tarn,"), address("tarnland", None)])],
    )
    assert got[10].address_country_distance == 1
    assert got[20].address_country_distance == 1
    assert 30 not in got
    assert got[40].address_value_distance == 7
    assert got[50].ofac_address_value is None and got[50].address_value_distance == 1


def test_one_match_per_right_id_and_tie_break(spark):
    left, right = lists(
        spark,
        [party(" 7", "twin co"), party(" 3", "twin co"), party("x9", "twin co")],
        [party(10, "twin co"), party(11, "twin co")],
    )
    matches = orgs.match_organizations(left, right)
    rows = {r.ofac_id: r.uk_id for r in matches.collect()}
    assert rows == {10: None, 11: None}
    assert conflicts_by_right(matches).count() == 0
    conflict = conflicts_by_left(matches).collect()
    assert [(r.uk_id, r.dup_count, r.dup_ofac_ids) for r in conflict] == [(None, 2, [10, 11])]


def person_match(spark, left_rows, right_rows):
    left, right = lists(spark, left_rows, right_rows)
    return {r.ofac_id: r for r in persons.match_persons(left, right).collect()}


def test_person_date_rules(spark):
    p = dict(type="Individual")
    got = person_match(
        spark,
        [party(" 1", "ana a", dates=["15/06/1960"], **p), party(" 2", "bea b", dates=["00/00/1960"], **p),
         party(" 3", "cai c", dates=["00/00/1960"], **p), party(" 4", "dan d", dates=["00/00/1934"], **p),
         party(" 5", "eve e", dates=["15/06/1960"], **p)],
        [party(10, "ana a", dates=["1960"], **p), party(20, "bea b", dates=["15 jun 1960"], **p),
         party(30, "cai c", dates=["01 jan 1960"], **p), party(40, "dan d", dates=["circa 1934"], **p),
         party(50, "eve e", dates=None, **p)],
    )
    assert got[10].dob_distance == 166
    assert 20 not in got
    assert got[30].dob_distance == 0
    assert got[40].dob_distance == 184
    assert 50 not in got


def test_person_overlaps(spark):
    p = dict(type="Individual", dates=["01/01/1970"])
    rp = dict(type="Individual", dates=["01 jan 1970"])
    got = person_match(
        spark,
        [party(" 1", "ana a", place_of_birth="tarn, norway", nationality=["norwegian"], **p),
         party(" 2", "bea b", place_of_birth="tarn", **p)],
        [party(10, "ana a", place_of_birth="norway,tarn", nationality=["norway"], **rp),
         party(20, "bea b", place_of_birth=None, **rp)],
    )
    assert got[10].place_of_birth_overlap == 2 and got[10].nationality_overlap == 0
    assert got[20].place_of_birth_overlap == -1 and got[20].nationality_overlap == -1


def test_repeated_rows_change_nothing(spark):
    rows_l = [party(" 1", "ana torvik", addresses=[address("chile", "1 road")])]
    rows_r = [party(10, "ana torvik", addresses=[address("chile", "1 road")])]
    once = org_match(spark, rows_l, rows_r)
    twice = org_match(spark, rows_l * 2, rows_r * 3)
    assert once == twice
