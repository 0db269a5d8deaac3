"""Whole-record jobs, surveillance, registers and planning on hand-made rows. All people and records are made up for the tests."""

import datetime as dt

import pytest

from test_fixtures import concept
from test_report_rules import D, model
from wardbook.plans import audits, billing, chart, orders, pivots, programs, records, surveillance, visits
from wardbook.sources.model import TABLES

DIAGNOSIS_FORM = [
    concept(1, "Visit Diagnoses", members=[2, 3, 4]), concept(2, "Coded Diagnosis"), concept(3, "Diagnosis Certainty"), concept(4, "Diagnosis Status"),
    concept(5, "Confirmed"), concept(6, "Ruled Out Diagnosis"), concept(10, "Measles", "Diagnosis"), concept(11, "Mumps", "Diagnosis"),
    concept(20, "Weight", datatype="Numeric"), concept(21, "Remarks", datatype="Text"), concept(22, "Vitals", members=[20, 21]),
]


def person(i, nid=None, name=None, birth=None, **more):
    ids = [{"identifier": nid, "identifier_type": "National ID", "voided": False}] if nid else []
    names = [{"given_name": name[0], "family_name": name[1], "preferred": True, "voided": False}] if name else []
    row = {"person_id": i, "voided": False, "names": names, "identifiers": ids, "addresses": [], "attributes": [], "birthdate": birth}
    return row | more


def diagnosis(group, patient, day, disease=10, certainty=5, status=None, encounter=1):
    """The observations of one filled diagnosis form."""
    base = {"person_id": patient, "encounter_id": encounter, "obs_datetime": day, "date_created": day, "voided": False}
    rows = [dict(base, obs_id=group, concept_id=1), dict(base, obs_id=group + 1, concept_id=2, obs_group_id=group, value_coded=disease)]
    rows.append(dict(base, obs_id=group + 2, concept_id=3, obs_group_id=group, value_coded=certainty))
    if status:
        rows.append(dict(base, obs_id=group + 3, concept_id=4, obs_group_id=group, value_coded=status))
    return rows


def stored(m, folder):
    for t in TABLES:
        m.table(t).write.parquet(f"{folder}/{t}.parquet")
    return str(folder)


def values(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_duplicates_hand_their_rows_to_the_survivor(spark, tmp_path, monkeypatch):
    birth = dt.date(1990, 1, 1)
    people = [person(1, "A"), person(2, " A ", ("Ana", "Li"), birth), person(3, None, (" ana", "LI"), birth), person(4, "B"), person(5, "A", voided=True)]
    m = model(
        spark,
        person=people,
        visit=[{"visit_id": i, "patient_id": p, "voided": i == 12} for i, p in ((10, 1), (11, 2), (12, 3), (13, 3), (14, 4), (15, 5))],
        obs=[{"obs_id": 7, "person_id": 3, "voided": False}] * 2,
    )
    location, dest = stored(m, tmp_path / "in"), str(tmp_path / "out")
    write = records.write_once

    def stops_early(df, table_dir, version, **more):
        if table_dir.endswith("/published"):
            raise RuntimeError("stopped")
        return write(df, table_dir, version, **more)

    monkeypatch.setattr(records, "write_once", stops_early)
    with pytest.raises(RuntimeError):
        records.merge_patient_records(spark, location, dest)
    with pytest.raises(FileNotFoundError):
        records.merged_model(spark, location, dest)
    monkeypatch.setattr(records, "write_once", write)

    report = records.merge_patient_records(spark, location, dest)
    assert values(report, "person_id", "survivor_id", "visits", "observations", "orders") == [(2, 1, 1, 0, 0), (3, 1, 2, 2, 0)]
    merged = records.merged_model(spark, location, dest)
    assert values(merged.visit, "visit_id", "patient_id", "voided") == [(10, 1, False), (11, 1, False), (12, 1, True), (13, 1, False), (14, 4, False), (15, 5, False)]
    assert values(merged.obs, "person_id") == [(1,), (1,)]
    files = merged.visit.inputFiles()
    assert values(records.merge_patient_records(spark, location, dest), "person_id") == [(2,), (3,)]
    assert records.merged_model(spark, location, dest).visit.inputFiles() == files


def test_extract_shows_no_rare_profile(spark, tmp_path):
    place = lambda d: [{"county_district": d, "voided": False}]
    people = [person(i, birth=dt.date(1980, 5, 1), gender="f", addresses=place(" North ")) for i in (1, 2, 3)]
    people += [person(i, birth=dt.date(1985, 5, 1), gender="M", addresses=place(d)) for i, d in ((4, "North"), (5, "South"), (6, "East"))]
    people += [person(7, gender="M"), person(8, birth=dt.date(1980, 5, 1), gender="F", addresses=place("North"), voided=True)]
    obs = [row for i in range(1, 9) for row in diagnosis(100 * i, i, D(2024, 1, 1), disease=10 + i % 2)]
    location = stored(model(spark, person=people, obs=obs, concept=DIAGNOSIS_FORM), tmp_path / "in")
    extract = lambda secret: records.deidentified_extract(spark, location, secret, k=3, dest=str(tmp_path / "out"))

    got = extract("first").collect()
    profiles = {}
    for r in got:
        profiles.setdefault((r.gender, r.age_band, r.district), []).append(r.diagnoses)
    assert {p: len(rows) for p, rows in profiles.items()} == {("F", "40-49", "North"): 3, ("M", "30-39", None): 3}
    assert sorted(profiles["F", "40-49", "North"]) == [["Measles"], ["Mumps"], ["Mumps"]]
    assert tuple(records.extract_report(spark, location, str(tmp_path / "out")).first()) == (7, 6, 1)
    names = {r.pseudonym for r in got}
    assert len(names) == 6 and {r.pseudonym for r in extract("first").collect()} == names
    assert not names & {r.pseudonym for r in extract("second").collect()}


def test_weeks_without_cases_count_as_zero(spark):
    monday, obs, group = D(2024, 1, 1), [], 0
    for week, patients in {0: 4, 3: 1, 4: 3, 5: 3}.items():
        for p in range(patients):
            group += 10
            obs += diagnosis(group, p, monday + dt.timedelta(days=7 * week + 6)) * 2
    obs += diagnosis(900, 50, D(2024, 2, 4), status=6) + diagnosis(910, 51, D(2024, 2, 4), certainty=6)
    m = model(spark, concept=DIAGNOSIS_FORM, obs=obs)
    alerts = lambda **p: values(surveillance.outbreak_alerts(m, "2024-01-08", "2024-02-05", **p), "week_start", "diagnosis", "cases", "expected", "threshold")
    assert alerts(weeks=3) == [(dt.date(2024, 1, 29), "Measles", 3, 1 / 3, 1.276142)]
    assert alerts(weeks=4) == []
    assert alerts(weeks=3, min_cases=4) == []


def test_contact_hours_count_once(spark):
    stay = lambda i, bed, p, a, b: {"bed_assignment_id": i, "bed_id": bed, "patient_id": p, "date_started": a, "date_stopped": b, "voided": False}
    stays = [
        stay(1, 1, 1, D(2024, 1, 1), D(2024, 1, 20)), stay(2, 2, 2, D(2024, 1, 10), D(2024, 1, 12)), stay(3, 1, 2, D(2024, 1, 11), D(2024, 1, 13)),
        stay(4, 2, 2, D(2024, 1, 18), None), stay(5, 3, 3, D(2024, 1, 1), D(2024, 1, 30)), stay(6, 2, 4, D(2024, 1, 20), D(2024, 1, 25)),
    ]
    beds = [{"bed_id": b, "ward": w} for b, w in ((1, "A"), (2, "A"), (3, "B"))]
    obs = diagnosis(10, 1, D(2024, 1, 2)) + diagnosis(20, 3, D(2024, 1, 2), status=6)
    m = model(spark, concept=DIAGNOSIS_FORM, obs=obs, bed=beds, bed_stay=stays)
    got = surveillance.ward_contacts(m, ["measles "], "2024-01-01", "2024-01-31").collect()
    assert [tuple(r) for r in got] == [(1, 2, "A", D(2024, 1, 10), D(2024, 1, 20), 24.0 * 5)]


def test_shared_time_of_many_stays_counts_once(spark):
    stay = lambda i, patient, a, b: {"bed_assignment_id": i, "bed_id": 1, "patient_id": patient, "date_started": D(2024, 1, a), "date_stopped": D(2024, 1, b), "voided": False}
    stays = [stay(1, 1, 1, 10), stay(2, 1, 5, 20), stay(3, 1, 25, 28), stay(4, 2, 8, 12), stay(5, 2, 9, 11), stay(6, 2, 12, 15), stay(7, 2, 18, 26), stay(8, 3, 20, 25)]
    obs = diagnosis(10, 1, D(2024, 1, 6)) + diagnosis(20, 1, D(2024, 1, 26))
    m = model(spark, concept=DIAGNOSIS_FORM, obs=obs, bed=[{"bed_id": 1, "ward": "A"}], bed_stay=stays)
    got = surveillance.ward_contacts(m, ["Measles"], "2024-01-01", "2024-01-31").collect()
    assert [tuple(r) for r in got] == [(1, 2, "A", D(2024, 1, 8), D(2024, 1, 26), 24.0 * 10)]


def test_forms_are_read_through_live_parents(spark):
    base = {"person_id": 1, "encounter_id": 5, "obs_datetime": D(2024, 3, 1), "date_created": D(2024, 3, 1), "voided": False}
    obs = [
        dict(base, obs_id=1, concept_id=22), dict(base, obs_id=2, concept_id=20, obs_group_id=1, value_numeric=61.5),
        dict(base, obs_id=6, concept_id=21, obs_group_id=1, value_text="b"), dict(base, obs_id=7, concept_id=21, obs_group_id=1, value_text="a"),
        dict(base, obs_id=8, concept_id=21, obs_group_id=1, value_text="b"), dict(base, obs_id=9, concept_id=1, obs_group_id=1),
        dict(base, obs_id=10, concept_id=2, obs_group_id=9, value_coded=10), dict(base, obs_id=11, concept_id=1, obs_group_id=1, voided=True),
        dict(base, obs_id=12, concept_id=3, obs_group_id=11, value_coded=5), dict(base, obs_id=20, concept_id=22), dict(base, obs_id=21, concept_id=20),
    ]
    m = model(
        spark, concept=DIAGNOSIS_FORM, obs=obs + obs[:3], person=[person(1, birth=dt.date(2000, 3, 2), gender="m")],
        encounter=[{"encounter_id": 5, "visit_id": 8, "provider_name": "Dr X", "voided": False}], visit=[{"visit_id": 8, "visit_type": "OPD", "voided": False}],
    )
    got = {r.obs_id: r for r in chart.concept_set_forms(m, "2024-03-01", "2024-03-01").collect()}
    assert {i: r.answers for i, r in got.items()} == {1: {"Weight": "61.5", "Remarks": "b, a", "Coded Diagnosis": "Measles"}, 20: {}}
    assert tuple(got[1])[1:9] == ("Vitals", D(2024, 3, 1), 1, "M", 23, 8, "OPD", "Dr X")
    assert chart.concept_set_forms(m, "2024-03-01", "2024-03-01", ["visit diagnoses"]).count() == 0


def test_orders_and_bills_are_compared_both_ways(spark):
    order = lambda i, voided=False, action="NEW", before=None: {"order_id": i, "uuid": f"U{i}", "order_type": "Lab Order", "order_action": action, "voided": voided,
                                                              "previous_order_id": before, "date_created": D(2024, 1, 1)}
    line = lambda ref, qty: {"external_order_id": ref, "qty_invoiced": qty}
    erp = lambda i, state, *lines: {"erp_order_id": i, "state": state, "order_lines": list(lines)}
    sold = erp(1, "sale", line(" u1 ", 1.0), line("u4", 2.0), line("U4", None), line("x", 0.0), line(None, 5.0), line(" ", 5.0))
    m = model(
        spark,
        clinical_order=[order(1), order(2), order(3), order(4, voided=True), order(5, voided=True), order(6, action="DISCONTINUE", before=3)],
        erp_order=[sold, sold, erp(2, "cancel", line("u2", 1.0))],
    )
    got = billing.reconcile_orders_with_billing(m)
    assert values(got, "order_uuid", "order_id", "finding", "lines", "qty_invoiced") == [
        ("u2", 2, "not_billed", 0, 0.0), ("u4", 4, "voided_but_invoiced", 2, 2.0), ("x", None, "unknown_order", 1, 0.0)
    ]


def test_patients_stand_on_every_list_of_those_who_saw_them(spark):
    seen = lambda i, visit, who, at, name="Dr": {"encounter_id": i, "visit_id": visit, "provider_id": who, "provider_name": name, "encounter_datetime": at, "voided": False}
    visit = lambda i, stop=None, kind="OPD": {"visit_id": i, "patient_id": 1, "visit_type": kind, "date_started": D(2024, 1, 1), "date_stopped": stop, "voided": False}
    m = model(
        spark, person=[person(1)], visit=[visit(1), visit(2, kind="IPD"), visit(3, stop=D(2024, 1, 2))],
        encounter=[seen(1, 1, 7, D(2024, 1, 1)), seen(2, 1, 7, D(2024, 1, 1), "Dr New"), seen(3, 1, 8, D(2024, 1, 1)), seen(4, 2, 7, D(2024, 1, 1)), seen(5, 1, None, D(2024, 1, 1)), seen(6, 3, 7, D(2024, 1, 1))],
    )
    names = lambda **p: values(visits.active_patients_by_provider(m, **p), "provider_id", "visit_id", "provider_name")
    assert names() == [(7, 1, "Dr New"), (7, 2, "Dr"), (8, 1, "Dr")]
    assert names(provider_id=7, visit_types=["opd"]) == [(7, 1, "Dr New")]


def test_register_numbers_run_through_the_year(spark):
    visit = lambda i, p, at, kind="OPD": {"visit_id": i, "patient_id": p, "visit_type": kind, "date_started": at, "voided": False}
    rows = [visit(5, 1, D(2023, 12, 31)), visit(4, 1, D(2024, 1, 1, 8)), visit(3, 2, D(2024, 1, 1, 8)), visit(2, 1, D(2024, 6, 1)), visit(1, 1, D(2024, 3, 1), "IPD")]
    obs = diagnosis(10, 1, D(2024, 1, 1)) + diagnosis(20, 1, D(2024, 1, 1), disease=11, status=6)
    order = {"order_id": 1, "encounter_id": 1, "order_type": "Drug Order", "order_action": "NEW", "voided": False}
    m = model(
        spark, person=[person(1, birth=dt.date(2000, 1, 1), gender="f")], visit=rows, obs=obs, concept=DIAGNOSIS_FORM,
        encounter=[{"encounter_id": 1, "visit_id": 4, "voided": False}],
        clinical_order=[dict(order, drug_order={"drug": d}) for d in (" Zinc", "Aspirin", "", None)] + [dict(order, order_action="DISCONTINUE", drug_order={"drug": "Old"})],
    )
    got = visits.outpatient_register(m)
    assert values(got, "register_year", "serial", "visit_id", "attendance") == [(2023, 1, 5, "new"), (2024, 1, 3, "new"), (2024, 2, 4, "new"), (2024, 3, 2, "repeat")]
    assert values(got.where("visit_id = 4"), "gender", "age_years", "diagnoses", "drugs") == [("F", 24, ["Measles"], ["Aspirin", "Zinc"])]


def test_pivot_totals_count_each_patient_once(spark):
    enrolled = lambda p, name, done=None: {"patient_id": p, "program": name, "date_enrolled": D(2024, 1, 1), "date_completed": done, "voided": False}
    m = model(
        spark, person=[person(1, gender="f"), person(2), person(3, gender="M", voided=True)],
        patient_program=[enrolled(1, "TB"), enrolled(1, "HIV"), enrolled(2, "TB"), enrolled(3, "TB"), enrolled(2, "HIV", D(2024, 1, 5))],
    )
    got = {(r.row_group, r.column_group): r.patients for r in pivots.programme_pivot(m, "2024-02-01", "2024-02-29").collect()}
    assert got == {("F", "TB"): 1, ("F", "HIV"): 1, ("UNKNOWN", "TB"): 1, ("F", "Total"): 1, ("UNKNOWN", "Total"): 1, ("Total", "TB"): 2, ("Total", "HIV"): 1, ("Total", "Total"): 2}


def test_retention_months_follow_the_enrolment_date(spark):
    enrolled = lambda i, at, done=None, met=(): {"patient_program_id": i, "program": "TB", "date_enrolled": at, "date_completed": done, "episode_encounter_ids": list(met), "voided": False}
    m = model(
        spark,
        patient_program=[enrolled(1, D(2024, 1, 31), met=[1, 2, 9]), enrolled(2, D(2024, 1, 1), done=D(2024, 2, 15))],
        encounter=[{"encounter_id": i, "encounter_datetime": at, "voided": False} for i, at in ((1, D(2024, 2, 28)), (2, D(2024, 2, 29)))],
    )
    got = values(programs.program_retention(m, "2024-04-01"), "month_number", "under_care", "seen", "retention")
    assert got == [(0, 2, 1, 0.5), (1, 1, 1, 1.0)]


def test_replaced_orders_stop_the_day_before(spark):
    order = lambda i, a, action="NEW", before=None, end=None, per_day=2.0: {
        "order_id": i, "patient_id": 1, "order_type": "Drug Order", "order_action": action, "previous_order_id": before, "date_activated": a,
        "auto_expire_date": end, "voided": False, "drug_order": {"drug": " Zinc ", "frequency_per_day": per_day}}
    m = model(spark, clinical_order=[order(1, D(2024, 1, 30)), order(2, D(2024, 2, 2), "REVISE", 1, dt.date(2024, 2, 3), 1.0), order(3, D(2024, 2, 9), per_day=0.0), order(4, D(2024, 2, 9), end=dt.date(2024, 2, 8))])
    assert values(orders.medicine_demand(m, "2024-12-31"), "drug", "month", "doses", "patients") == [("Zinc", dt.date(2024, 1, 1), 4.0, 1), ("Zinc", dt.date(2024, 2, 1), 4.0, 1)]


def test_regimens_of_a_patient_with_most_orders(spark):
    order = lambda i, p, a, days: {"order_id": i, "patient_id": p, "order_type": "Drug Order", "order_action": "NEW", "date_activated": a, "auto_expire_date": (a + dt.timedelta(days=days)).date(),
                                   "voided": False, "drug_order": {"drug": "Zinc"}}
    many = [order(i, 1, D(2024, 1, 1) + dt.timedelta(days=i % 40 + (20 if i % 40 > 19 else 0)), 3) for i in range(400)]
    m = model(spark, clinical_order=many + [order(900, 2, D(2024, 1, 1), 1)])
    got = values(orders.merge_continuous_regimens(m), "patient_id", "regimen_start", "regimen_end", "orders")
    assert got == [(1, dt.date(2024, 1, 1), dt.date(2024, 1, 23), 200), (1, dt.date(2024, 2, 10), dt.date(2024, 3, 3), 200), (2, dt.date(2024, 1, 1), dt.date(2024, 1, 2), 1)]


def test_slots_don_t_follow_the_session_zone(spark):
    utc = lambda *t: dt.datetime(*t, tzinfo=dt.timezone.utc)
    slot = lambda i, a, b, kind="Virtual": {"appointment_id": i, "kind": kind, "status": "Scheduled", "start_time": a, "end_time": b}
    rows = [slot(1, utc(2024, 3, 31, 1, 30), utc(2024, 3, 31, 2, 15)), slot(2, utc(2024, 3, 1, 20), None), slot(3, utc(2024, 3, 31, 1), utc(2024, 3, 31, 2), "Walk-in")]
    got = []
    for zone in ("UTC", "America/New_York", "Europe/Berlin"):
        m = model(spark, appointment=rows)
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            got.append(values(audits.appointment_slots(m, "2024-03-31 00:00:00", "Asia/Thimphu"), "appointment_id", "when", "local_date", "slot", "joinable"))
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got[0] == got[1] == got[2] == [
        (1, "upcoming", dt.date(2024, 3, 31), "07:30 - 08:15", True), (2, "past", dt.date(2024, 3, 2), "02:00", False), (3, "upcoming", dt.date(2024, 3, 31), "07:00 - 08:00", False)
    ]
