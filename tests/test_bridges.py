"""Bridges against taking out every edge in turn, over small invented graphs."""

import random


def side(edges, start):
    """Nodes that the edges lead to from ``start``."""
    near, seen, waiting = {}, {start}, [start]
    for a, b in edges:
        near.setdefault(a, []).append(b)
        near.setdefault(b, []).append(a)
    while waiting:
        for other in near.get(waiting.pop(), []):
            if other not in seen:
                seen.add(other)
                waiting.append(other)
    return seen


def expected(edges):
    edges = {(min(e), max(e)) for e in edges if None not in e and e[0] != e[1]}
    found = set()
    for a, b in edges:
        rest = side(edges - {(a, b)}, a)
        if b not in rest:
            found.add((a, b, len(rest), len(side(edges - {(a, b)}, b))))
    return found


def test_cluster_bridges_hold_clusters_of_stored_lists_together(spark, root):
    from partylink import jobs

    edges = [(("left", r.uk_id), ("right", r.ofac_id)) for job in (jobs.match_organizations, jobs.match_persons)
             for r in job(spark, root).collect() if r.uk_id is not None]
    for name, job in (("left", jobs.left_list_duplicates), ("right", jobs.right_list_duplicates)):
        edges += [((name, r.id_a), (name, r.id_b)) for r in job(spark, root).collect()]
    got = jobs.cluster_bridges(spark, root).collect()
    assert {((r.list_a, r.id_a), (r.list_b, r.id_b), r.size_a, r.size_b) for r in got} == {
        x for x in expected(edges) if x[2] + x[3] > 2}
    assert got
