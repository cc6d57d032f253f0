"""Probable duplicate people against a comparison of every pair."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest

from cohortflow.operators.duplicates import linked_groups, merge_duplicate_people, probable_duplicates
from cohortflow.sources.tables import load_table
from tests.random_tables import write_random_tables
from tests.tables import frame

CODES = ("001", "002", "003", "004")


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def brute_force(registrations, appointments, holds):
    people = []
    for r in registrations:
        name = "".join((r.full_name or "").lower().split())
        people.append((r.person_id, r.birth_date, name, (r.email or "").lower().strip(), "".join(c for c in r.phone or "" if c in "0123456789")))
    counts = [Counter(p[i] for p in people) for i in (3, 4)]
    born = defaultdict(list)
    for p in people:
        born[p[1]].append(p)
    near = defaultdict(set)
    for day, same in born.items():
        for a in same:
            for b in same:
                contact = any(a[i] and a[i] == b[i] and counts[i - 3][a[i]] <= 10 for i in (3, 4))
                if day and a[0] != b[0] and contact and a[2] and b[2] and edits(a[2], b[2]) <= 2:
                    near[a[0]].add(b[0])
    attended = defaultdict(set)
    for r in appointments:
        if r.req_code in CODES and r.result_code == "ATT":
            attended[r.person_id].add(r.req_code)
    own = Counter(h.person_id for h in holds if h.hold_code == "99")
    out = {}
    for person in near:
        group, new = set(), {person}
        while new:
            group |= new
            new = {q for p in new for q in near[p]} - group
        codes = sorted(set().union(*[attended[p] for p in group]))
        out[person] = (min(group), codes, own[person] if len(codes) == 4 else 0)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "random"])
def test_groups_match_a_comparison_of_every_pair(spark, data_root, tmp_path, folder):
    location = os.path.join(data_root, folder)
    if folder == "random":
        location = str(tmp_path)
        write_random_tables(location, 21, people=150)
    tables = [load_table(spark, location, name) for name in ("registrations", "appointments", "holds")]
    want = brute_force(*[t.collect() for t in tables])
    found = merge_duplicate_people(*tables).collect()
    assert {r.person_id: (r.group_id, r.attended, r.releasable) for r in found} == want and len(found) == len(want) > 0


def test_planted_spellings_are_found(spark):
    """Made-up people, each registered again with a name typed differently."""
    names = [f"Person {chr(97 + n % 26)}{n:04} of Town" for n in range(300)]
    typos = [lambda s: s.upper(), lambda s: s[1:], lambda s: s.replace("o", "0", 1), lambda s: s + " x", lambda s: f"  {s}".replace(" ", "\t"), lambda s: s[:3] + s[4:-1]]
    rows = []
    for n, name in enumerate(names):
        person = {"birth_date": dt.date(2007, 1, 1 + n % 28), "email": f"p{n}@example.org", "phone": None}
        rows += [person | {"person_id": n, "full_name": name}, person | {"person_id": 1000 + n, "full_name": typos[n % 6](name)}]
    found = {(r.a, r.b) for r in probable_duplicates(frame(spark, "registrations", rows)).collect()}
    assert found == {(n, 1000 + n) for n in range(300)}


def test_long_chains_are_one_group(spark):
    links = spark.createDataFrame([(n, n + 1) for n in range(60)] + [(100, 101)], "a long, b long")
    groups = {r.person_id: r.group_id for r in linked_groups(links).collect()}
    assert groups == {n: 0 for n in range(61)} | {100: 100, 101: 100}
