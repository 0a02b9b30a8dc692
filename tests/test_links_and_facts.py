"""Word links, facts of matches, reviewed matches and field changes against plain Python over the small tables."""

import math
import re
from collections import Counter, defaultdict

import pytest

from partylink import jobs
from tests.conftest import data_root

KINDS = {"organizations": "Entity", "persons": "Individual"}


@pytest.fixture(scope="module")
def small():
    return data_root("sf0.001")


@pytest.fixture(scope="module")
def read(spark, small):
    known = {}

    def rows(name):
        if name not in known:
            known[name] = getattr(jobs, name)(spark, small).collect()
        return known[name]

    return rows


def word_list(text):
    # No test name holds digits or marks outside these classes.
    return re.findall(r"[^\W_]+", text.lower())


@pytest.fixture(scope="module")
def names(spark, small, read):
    kinds = {}
    for side, table in (("left", jobs._left), ("right", jobs._right)):
        kinds |= {(side, r.id): r.type for r in table(spark, small).select("id", "type").collect()}
    out = defaultdict(set)
    for r in read("party_names"):
        if r.alias_value is not None and r.id is not None:
            out[r.list, kinds[r.list, r.id], r.id].add(r.alias_value)
    return out


@pytest.fixture(scope="module")
def passes(read):
    """Whether two parties pass the job's second test."""
    countries = defaultdict(set)
    for r in read("party_addresses"):
        countries[r.list, r.id].add(r.address_country)
    spans = defaultdict(list)
    for side in ("left", "right"):
        for r in read(f"{side}_birth_date_intervals"):
            spans[side, r.id].append((r.min_dob, r.max_dob))

    def test(job, a, b):
        if job == "organizations":
            return any(x is None or y is None or distance(x, y) <= 2 for x in countries["left", a] for y in countries["right", b])
        return any(lo and hi and any(d and lo <= d <= hi for d in ends)
                   for ends in spans["left", a] for lo, hi in spans["right", b])

    return test


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def by_side(names, kind):
    return [{i: n for (side, k, i), n in names.items() if side == s and k == kind} for s in ("left", "right")]


def candidates(read):
    found = {("organizations", r.uk_id, r.ofac_id) for r in read("organization_candidates")}
    return found | {("persons", r.uk_id, r.ofac_id) for r in read("person_candidates")}


def test_reordered_names(names, passes, read):
    known, want = candidates(read), set()
    for job, kind in KINDS.items():
        left, right = by_side(names, kind)
        at = defaultdict(list)
        for i, found in right.items():
            for n in found:
                at[tuple(sorted(word_list(n)))].append((i, n))
        pairs = defaultdict(list)
        for i, found in left.items():
            for n in found:
                for j, m in at.get(tuple(sorted(word_list(n))), []) if word_list(n) else []:
                    pairs[i, j].append((n, m))
        want |= {(job, *pair, *min(agreeing)) for pair, agreeing in pairs.items()
                 if (job, *pair) not in known and passes(job, *pair)}
    assert set(map(tuple, read("match_reordered_names"))) == want


def test_rare_words(names, passes, read):
    known, want = candidates(read), {}
    for job, kind in KINDS.items():
        left, right = by_side(names, kind)
        every = {n for side in (left, right) for found in side.values() for n in found if word_list(n)}
        held = Counter(w for n in every for w in set(word_list(n)))
        weight = {w: math.log(len(every) / n) for w, n in held.items()}
        sets = {n: set(word_list(n)) for n in every}
        total = {n: sum(map(weight.get, s)) for n, s in sets.items()}
        for i, mine in left.items():
            for j, theirs in right.items():
                best = 0
                for n in mine & every:
                    for m in theirs & every:
                        common = sum(map(weight.get, sets[n] & sets[m]))
                        if common:
                            best = max(best, common / (total[n] + total[m] - common))
                if best >= 0.7 and passes(job, i, j):
                    want[job, i, j] = (round(best, 9), (job, i, j) in known)
    assert {tuple(r)[:3]: (round(r.similarity, 9), r.known) for r in read("match_by_rare_words")} == want


def test_reviewed_matches_without_and_with_reviews(spark, small, read):
    jobs_pairs = {("organizations", r.ofac_id): r.uk_id for r in read("match_organizations")}
    jobs_pairs |= {("persons", r.ofac_id): r.uk_id for r in read("match_persons")}
    verdicts = {(r.left_id, r.right_id): r for r in read("latest_review_verdicts")}
    got = {(r.job, r.ofac_id): (r.uk_id, r.basis) for r in read("matches_after_review")}
    reviewed = {right for _, right in verdicts}
    assert {k: v[0] for k, v in got.items() if k[1] not in reviewed} == {k: v for k, v in jobs_pairs.items() if k[1] not in reviewed}
    for (job, right), (left, basis) in got.items():
        verdict = verdicts.get((left, right))
        assert verdict is None or verdict.verdict != "no_match"
        assert (basis == "confirmed") == (verdict is not None and verdict.verdict == "match")
    for key, left in jobs_pairs.items():
        verdict = verdicts.get((left, key[1]))
        if verdict is None or verdict.verdict != "no_match":
            assert key in got


def test_enrichment_of_written_facts(spark, small, read):
    fields = {"name": ("party_names", "alias_value"), "id_number": ("party_id_numbers", "id_number_value"),
              "address": ("party_addresses", "address_value")}
    facts = defaultdict(dict)
    for field, (table, column) in fields.items():
        for r in read(table):
            fact = "".join(word_list(r[column] or ""))
            if fact:
                known = facts[r.list, r.id, field]
                known[fact] = min(known.get(fact, r[column]), r[column])
    want = set()
    for job, table in (("organizations", "match_organizations"), ("persons", "match_persons")):
        for m in read(table):
            for field in fields if m.uk_id is not None else []:
                mine, theirs = facts["left", m.uk_id, field], facts["right", m.ofac_id, field]
                want |= {(job, m.uk_id, m.ofac_id, field, "left", mine[f]) for f in mine.keys() - theirs.keys()}
                want |= {(job, m.uk_id, m.ofac_id, field, "right", theirs[f]) for f in theirs.keys() - mine.keys()}
    spans = {side: defaultdict(set) for side in ("left", "right")}
    for side, known in spans.items():
        for r in read(f"{side}_birth_date_intervals"):
            if r.min_dob and r.max_dob:
                known[r.id].add((r.dob, r.min_dob, r.max_dob))
    for m in read("match_persons"):
        both = spans["left"][m.uk_id], spans["right"][m.ofac_id]
        for side, mine, theirs in (("left", *both), ("right", *both[::-1])):
            want |= {("persons", m.uk_id, m.ofac_id, "birth_date", side, dob) for dob, lo, hi in mine
                     if not any(lo <= b and a <= hi for _, a, b in theirs)}
    got = list(map(tuple, read("match_enrichment")))
    assert len(got) == len(set(got)) and set(got) == want


def test_nationality_terms(read):
    terms = defaultdict(set)
    for r in read("party_nationalities"):
        if r.nationality:
            terms[r.list, r.id].add(r.nationality)
    links, totals = Counter(), Counter()
    for m in read("match_persons"):
        mine, theirs = terms["left", m.uk_id], terms["right", m.ofac_id]
        if mine and theirs:
            totals.update(mine)
            links.update((a, b) for a in mine for b in theirs)
    best = {a: min((-n, b) for (x, b), n in links.items() if x == a)[1] for a in totals}
    assert {tuple(r) for r in read("nationality_term_links")} == {
        (a, b, n, n / totals[a], best[a] == b) for (a, b), n in links.items()}


def elements(value):
    """The distinct elements of a field, or None."""
    if value is None or isinstance(value, str):
        return None if value is None else {value.strip(" ").lower()}
    clean = lambda x: None if x is None else x.strip(" ").lower()
    return {tuple(map(clean, e)) if isinstance(e, tuple) else clean(e) for e in value}


@pytest.fixture(scope="module")
def spans(read):
    """Birth-date intervals with both ends, by list and id."""
    found = defaultdict(set)
    for side in ("left", "right"):
        for r in read(f"{side}_birth_date_intervals"):
            if r.min_dob and r.max_dob:
                found[side, r.id].add((r.min_dob, r.max_dob))
    return found


def test_one_to_one_assignment(read, passes):
    links = read("one_to_one_assignment")
    for side in ("uk_id", "ofac_id"):
        assert len({(r.job, r[side]) for r in links}) == len(links)
    weights = {}
    for job, table in (("organizations", "organization_pair_scores"), ("persons", "person_pair_scores")):
        for r in read(table):
            if r.uk_id is not None and (job == "organizations" or passes(job, r.uk_id, r.ofac_id)):
                key = job, r.uk_id, r.ofac_id
                weights[key] = min(weights.get(key, 3), r.name_distance)
    assert all(weights[r.job, r.uk_id, r.ofac_id] == r.name_distance for r in links)
    # Pairs whose parties occur in no other pair are always chosen.
    lefts, rights = Counter((j, a) for j, a, _ in weights), Counter((j, b) for j, _, b in weights)
    alone = {k for k in weights if lefts[k[0], k[1]] == rights[k[0], k[2]] == 1}
    assert alone and alone <= {(r.job, r.uk_id, r.ofac_id) for r in links}
    # No pair is left whose two parties are both free.
    used = {(r.job, "left", r.uk_id) for r in links} | {(r.job, "right", r.ofac_id) for r in links}
    assert all((j, "left", a) in used or (j, "right", b) in used for j, a, b in weights)


def test_undated_persons(read, spans):
    matched, best = {r.ofac_id for r in read("match_persons")}, {}
    for r in read("person_pair_scores"):
        missing = [side for side, i in (("left", r.uk_id), ("right", r.ofac_id)) if not spans[side, i]]
        if r.uk_id is not None and missing and r.ofac_id not in matched:
            row = (r.name_distance, -r.place_of_birth_overlap, -r.nationality_overlap, r.uk_id, r.uk_name, r.ofac_name,
                   "both" if len(missing) == 2 else missing[0])
            best[r.ofac_id] = min(best.get(r.ofac_id, row), row)
    want = {(left, i, a, b, d, -pob, -nat, side) for i, (d, pob, nat, left, a, b, side) in best.items()}
    assert set(map(tuple, read("match_undated_persons"))) == want and want


def test_reasons_of_missed_matches(spark, small, read, names, passes, spans):
    kinds = {"left": {}, "right": {}}
    for side, table in (("left", jobs._left), ("right", jobs._right)):
        kinds[side] = {r.id: r.type for r in table(spark, small).select("id", "type").collect()}
    linked = {(r.uk_id, r.ofac_id) for job in KINDS for r in read(f"match_{job}")}
    want = set()
    for r in read("latest_review_verdicts"):
        a, b = r.left_id, r.right_id
        if r.verdict != "match" or (a, b) in linked:
            continue
        near = None
        job = {kind: job for job, kind in KINDS.items()}.get(kinds["left"].get(a))
        if a not in kinds["left"] or b not in kinds["right"]:
            reason = "unlisted"
        elif job is None or kinds["right"][b] != KINDS[job]:
            reason = "type"
        elif not names["left", KINDS[job], a] or not names["right", KINDS[job], b]:
            reason = "no_name"
        else:
            near = min(distance(x, y) for x in names["left", KINDS[job], a] for y in names["right", KINDS[job], b])
            if near > 2:
                reason = "name"
            elif job == "persons" and not (spans["left", a] and spans["right", b]):
                reason = "no_birth_date"
            elif not passes(job, a, b):
                reason = "birth_date" if job == "persons" else "country"
            else:
                reason = "outranked"
        want.add((a, b, reason, near))
    assert set(map(tuple, read("missed_match_reasons"))) == want and want


def test_links_by_other_facts(spark, small, read, spans):
    facts, parties = defaultdict(set), {}
    for side, table in (("left", jobs._left), ("right", jobs._right)):
        for r in table(spark, small).collect():
            parties[side, r.id] = r
            place = "".join(word_list(r.place_of_birth or ""))
            if place and r.type == "Individual":
                facts[side, r.id] |= {("birth", place, lo) for lo, hi in spans[side, r.id] if lo == hi}
    for field, table, column in (("id_number", "party_id_numbers", "id_number_value"), ("address", "party_addresses", "address_value")):
        for r in read(table):
            fact = "".join(word_list(r[column] or ""))
            if fact:
                facts[r.list, r.id].add((field, fact))

    def called(party):
        found = [party.name, *(a.value for a in party.aliases or [] if a)]
        return {n.strip(" ").lower() for n in found if n is not None}

    holders = defaultdict(set)
    for (side, i), known in facts.items():
        for fact in known if side == "left" and i is not None else []:
            holders[fact].add(i)
    matched, want = {r.ofac_id for job in KINDS for r in read(f"match_{job}")}, set()
    for (side, i), party in parties.items():
        job = {kind: job for job, kind in KINDS.items()}.get(party.type)
        if side == "left" or job is None or i in matched:
            continue
        options = []
        for left in {x for fact in facts[side, i] for x in holders[fact]}:
            if parties["left", left].type == party.type:
                shared = sorted({f[0] for f in facts["left", left] & facts[side, i]})
                near = min((distance(x, y) for x in called(parties["left", left]) for y in called(party)), default=None)
                options.append((-len(shared), near is None, near or 0, left, tuple(shared), near))
        if options:
            *_, left, shared, near = min(options)
            want.add((job, left, i, shared, near))
    got = {(r.job, r.uk_id, r.ofac_id, tuple(r.shared), r.name_distance) for r in read("match_by_other_facts")}
    assert got == want and want
