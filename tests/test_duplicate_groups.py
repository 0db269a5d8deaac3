"""Duplicate patient groups against a brute-force union-find."""

import datetime as dt

import pandas as pd

from wardbook.plans.patients import duplicate_patient_groups
from wardbook.sources.model import Model, schema_of


def _union_find(people):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_key = {}
    for p in people:
        if p["voided"]:
            continue
        keys = []
        for i in p["identifiers"] or []:
            if i["identifier_type"] == "National ID" and not i["voided"] and (i["identifier"] or "").strip():
                keys.append("nid:" + i["identifier"].strip())
        live_names = [n for n in (p["names"] or []) if not n["voided"]]
        pref = [n for n in live_names if n["preferred"]]
        n = (pref or live_names or [None])[0]
        if n and p["birthdate"] is not None:
            g, f = (n["given_name"] or "").strip().lower(), (n["family_name"] or "").strip().lower()
            if g and f:
                keys.append(f"nb:{g} {f}|{p['birthdate']}")
        for k in keys:
            by_key.setdefault(k, []).append(p["person_id"])
    for members in by_key.values():
        for x in members:
            union(members[0], x)
    nodes = {x for ms in by_key.values() for x in ms}
    groups = {}
    for x in nodes:
        groups.setdefault(find(x), []).append(x)
    return {(x, min(ms), len(ms)) for ms in groups.values() if len(ms) >= 2 for x in ms}


def _person(pid, names=(), ids=(), birth=None, voided=False):
    # Made-up people for the test.
    return {
        "person_id": pid,
        "uuid": f"u{pid}",
        "gender": "F",
        "birthdate": birth,
        "birthdate_estimated": False,
        "dead": False,
        "death_date": None,
        "date_created": dt.datetime(2022, 1, 1),
        "voided": voided,
        "names": [
            {"given_name": g, "middle_name": None, "family_name": f, "preferred": p, "voided": v} for g, f, p, v in names
        ],
        "addresses": [],
        "identifiers": [
            {"identifier": i, "identifier_type": "National ID", "preferred": False, "voided": v} for i, v in ids
        ],
        "attributes": [],
    }


def test_groups_on_small_rows(spark):
    b = dt.date(1990, 5, 1)
    rows = [
        _person(1, [("Ann", "Lee", True, False)], [("N1", False)], b),
        _person(2, [(" ann ", "LEE", True, False)], [], b),  # same match name and birthdate as 1
        _person(3, [("Bob", "Ray", True, False)], [("N1 ", False)]),  # shares a national id with 1
        _person(4, [("Cy", "Day", True, False)], [("N9", False)]),
        _person(5, [("Cy", "Day", True, False)], [("N9", True)]),  # voided id: no link; no birthdate
        _person(6, [("Dee", None, True, False)], [], b),  # no family name: no name key
        _person(7, [("Dee", None, True, False)], [], b),
        _person(8, [("Eve", "Fox", True, False)], [("N7", False)], voided=True),  # voided person
        _person(9, [("Gil", "Ho", True, False)], [("N7", False)]),
        _person(10, [("Ann", "Lee", False, True), ("Ivy", "Jo", True, False)], [("N3", False)], b),
        _person(11, [("Ivy", "Jo", True, False)], [], b),
        _person(12, [], [("N3", False)]),  # chain: 12 - 10 - 11
    ]
    person = spark.createDataFrame(rows, schema_of("person"))
    got = {tuple(r) for r in duplicate_patient_groups(Model.of(spark, person=person)).collect()}
    assert got == _union_find(rows)
    assert {g for _, g, _ in got} == {1, 10}


def test_groups_on_sample_tables(spark, sf001):
    m = Model(spark, sf001)
    got = {tuple(r) for r in duplicate_patient_groups(m).collect()}
    people = [r.asDict(recursive=True) for r in m.person.collect()]
    assert got == _union_find(people)
    assert pd.Series([g for _, g, _ in got]).nunique() >= 1
