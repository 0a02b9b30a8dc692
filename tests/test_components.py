"""Connected components against a union-find on the driver, over small invented graphs."""

import random

from partylink.operators.components import component_sizes, connected_components


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_components_match_union_find(spark):
    rnd = random.Random(7)
    edges = [(rnd.randrange(300), rnd.randrange(300)) for _ in range(250)]
    edges += [(i, i + 1) for i in range(400, 460)]  # a long chain
    edges += [(1000, 1000)]  # a self loop
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r.node: (r.label, r.size) for r in component_sizes(connected_components(df)).collect()}
    want = union_find(edges)
    sizes = {}
    for v in want.values():
        sizes[v] = sizes.get(v, 0) + 1
    assert {k: (v, sizes[v]) for k, v in want.items()} == got


def test_struct_nodes(spark):
    edges = [(("left", 5), ("right", 1)), (("right", 1), ("right", 2)), (("left", 9), ("right", 3))]
    df = spark.createDataFrame(edges, "src struct<list:string,id:bigint>, dst struct<list:string,id:bigint>")
    got = {tuple(r.node): tuple(r.label) for r in connected_components(df).collect()}
    assert got[("right", 2)] == ("left", 5)
    assert got[("right", 3)] == ("left", 9)


def test_conflicts_after_dedup_equals_union_find(spark):
    import os

    from partylink import jobs

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    parent = {}

    def find(x):
        while parent.get(x, x) != x:
            x = parent[x]
        return x

    for r in jobs.right_list_duplicates(spark, root).collect():
        a, b = find(r.id_a), find(r.id_b)
        if a != b:
            parent[max(a, b)] = min(a, b)

    expected = set()
    for job, fn in (("organizations", jobs.match_organizations), ("persons", jobs.match_persons)):
        parties = {}
        for r in fn(spark, root).select("uk_id", "ofac_id").collect():
            if r.ofac_id is not None:
                parties.setdefault(r.uk_id, set()).add(find(r.ofac_id))
        for uk, ps in parties.items():
            if len(ps) > 1:
                expected.add((job, uk, len(ps), tuple(sorted(ps))))

    got = {(r.job, r.uk_id, r.dup_count, tuple(r.dup_right_parties))
           for r in jobs.conflicts_after_dedup(spark, root).collect()}
    assert got == expected
    before = jobs.person_conflicts_by_left(spark, root).count() + jobs.organization_conflicts_by_left(spark, root).count()
    assert len(got) <= before
