"""Every option of the configurable reports changes their rows. All people and records are made up for the tests."""

import datetime as dt

import pytest

from test_fixtures import concept
from test_records_and_registers import values
from test_report_rules import D, model
from wardbook.operators.scope import Scope, scoped_obs
from wardbook.plans import catalog

START, END = "2024-03-01", "2024-03-31"
DAY = D(2024, 3, 10)


@pytest.fixture(scope="module")
def m(spark):
    attr = lambda name, value: {"name": name, "value_reference": value, "voided": False}
    person = {
        "person_id": 1, "voided": False, "gender": "f", "birthdate": dt.date(1990, 3, 11),
        "names": [{"given_name": "Ana", "family_name": "Li", "voided": False}], "addresses": [{"city_village": "Thimphu", "voided": False}],
        "identifiers": [{"identifier": "H1", "identifier_type": "Hospital number", "voided": False}],
        "attributes": [{"attribute_type": "Education", "value": "none", "voided": False}],
    }
    visit = lambda i, kind, a, b=None: {"visit_id": i, "patient_id": i, "visit_type": kind, "date_started": a, "date_stopped": b, "location": "Main", "voided": False,
                                        "attributes": [attr("Visit Status", kind)]}
    enc = lambda i, at=DAY, place="Ward A": {"encounter_id": i, "visit_id": i, "patient_id": i, "encounter_datetime": at, "date_created": at, "location": place,
                                             "provider_id": 9, "provider_name": "Dr X", "voided": False}
    obs = lambda i, who, q, at=DAY, **v: {"obs_id": i, "person_id": who, "encounter_id": who, "concept_id": q, "obs_datetime": at, "date_created": at, "voided": False} | v
    return model(
        spark,
        person=[person, dict(person, person_id=2, gender="M", attributes=[], addresses=[])],
        visit=[visit(1, "OPD", D(2024, 3, 10), D(2024, 4, 2)), visit(2, "IPD", D(2024, 2, 1))],
        encounter=[enc(1), enc(2, D(2024, 4, 1), "Ward B"), dict(enc(3), visit_id=2, encounter_type="ADMISSION", encounter_datetime=D(2024, 2, 1)),
                   dict(enc(4), visit_id=2, encounter_type="DISCHARGE")],
        concept=[concept(1, "Weight", "Vital", "Numeric", short="Wt"), concept(2, "Smoker", "History", "Coded"), concept(3, "True", "Answer"), concept(4, "Vitals", members=[1]),
                 concept(5, "Due date", "History", "Datetime")],
        obs=[
            obs(1, 1, 1, value_numeric=15.0), obs(2, 1, 2, value_coded=3), obs(3, 2, 1, value_numeric=50.0), obs(4, 2, 1, D(2024, 1, 1), value_numeric=120.0),
            obs(5, 1, 4), obs(6, 1, 5, obs_group_id=5, value_datetime=D(2024, 3, 20)), obs(7, 2, 5, value_datetime=D(2024, 3, 21)),
        ],
        patient_program=[{"patient_program_id": 1, "patient_id": 2, "program": "TB", "date_enrolled": D(2023, 1, 1), "episode_encounter_ids": [2], "voided": False,
                          "states": [], "attributes": [{"name": "Number", "value": "7"}]}],
        clinical_order=[{"order_id": i, "patient_id": i, "encounter_id": i, "concept_id": i, "order_type": "Lab Order", "order_action": "NEW", "accession_number": f"A{i}",
                         "date_created": DAY, "voided": False} for i in (1, 2)],
        lab_result=[{"result_id": i, "accession_number": f"A{i}", "patient_identifier": "H1", "test_name": t, "value": v, "abnormal": True, "last_updated": DAY}
                    for i, t, v in ((1, "Hb", "12"), (2, "MCH", "Positive"))],
    )


def report(m, kind, **config):
    return catalog.run_report(m, {"type": kind, "config": config}, START, END)


@pytest.mark.parametrize("scope, found", [
    (Scope(), {1, 2, 3, 5, 6, 7}), (Scope(visit_types=["opd"]), {1, 2, 5, 6}), (Scope(locations=["ward b "]), {3, 7}), (Scope(programs=["tb"]), {3, 7}), (Scope(closed_only=True), {1, 2, 5, 6}),
    (Scope(date_field="encounter"), {1, 2, 5, 6}), (Scope(date_field="visit_start"), {1, 2, 5, 6}), (Scope(date_field="visit_stop"), set()),
])
def test_scope(m, scope, found):
    assert {r.obs_id for r in scoped_obs(m, START, END, scope).collect()} == found


@pytest.mark.parametrize("config, found", [
    ({}, {1, 2, 3, 6, 7}), ({"conceptValuesToFilter": ["0..20", "100..", "True"]}, {1, 2}), ({"conceptValuesToFilter": ["50"]}, {3}),
    ({"conceptClassesToFilter": ["vital"]}, {1, 3}), ({"conceptNamesToFilter": ["wt"], "visitTypesToFilter": ["IPD"]}, {3}),
])
def test_observation_filters(m, config, found):
    assert {r.obs_id for r in report(m, "observations", **config).where("value is not null").collect()} == found


def test_line_list_columns(m):
    row = report(
        m, "observations", conceptNamesToFilter=["Weight"], visitTypesToFilter=["OPD"], patientAttributes=["education"], patientAddresses=["city_village", "address3"],
        visitAttributes=["Visit Status"], showVisitInfo=True, showProvider=True, conceptNameDisplayFormat="shortNamePreferred", excludeColumns=["address3"], forDataAnalysis=False,
    ).first().asDict()
    assert row == {
        "concept_name": "Wt", "obs_datetime": DAY, "value": "15", "Visit Status": "OPD", "visit_type": "OPD", "visit_location": "Main", "date_started": DAY, "date_stopped": D(2024, 4, 2),
        "provider_name": "Dr X", "patient_identifier": "H1", "patient_name": "Ana Li", "gender": "F", "education": "none", "city_village": "Thimphu", "age_years": 33,
    }
    wide = report(m, "observations", encounterPerRow=True, visitTypesToFilter=["OPD"]).collect()
    assert [r["values"] for r in wide] == [{"Weight": "15", "Smoker": "True", "Due date": "2024-03-20 00:00:00"}]


def test_counts_of_closed_visits_and_named_age_groups(m):
    counted = lambda **c: values(report(m, "obsCount", conceptNames=["Weight"], **c), "age_band", "gender", "obs_count")
    assert counted(ageGroupName="All Ages") == [("All Ages", "F", 1), ("All Ages", "M", 1)]
    assert counted(countOnlyClosedVisits="true") == [("15-49", "F", 1)]


def test_inpatients_by_discharge_with_chosen_values(m):
    assert report(m, "ipdPatients").count() == 0
    row = report(m, "ipdPatients", filterBy="Date of Discharge", conceptNames=["Weight", "Smoker"]).first()
    assert (row.visit_id, row.discharged_at, row["values"]) == (2, DAY, {"Weight": "50"})


def test_laboratory_filters(m):
    orders = lambda **c: {r.order_id for r in report(m, "labOrders", **c).collect()}
    assert orders() == {1, 2} and orders(conceptNamesToFilter=["Weight"]) == {1} and orders(programsToFilter=["TB"]) == {2}
    assert orders(conceptValuesToFilter=["10..100"]) == {1} and orders(conceptValuesToFilter=["positive"]) == {2}
    assert "ordered_at" not in report(m, "labOrders", showOrderDateTime=False).columns
    assert values(report(m, "PatientsWithLabtestResults", conceptNames=["mch"]), "results", "tests") == [(1, 1)]
    assert values(report(m, "PatientsWithLabtestResults"), "results", "tests") == [(2, 2)]


def test_dates_on_a_template_and_values_of_a_programme(m):
    assert {r.person_id for r in report(m, "DateConceptValuesPatientsList", conceptNames=["Due date"]).collect()} == {1, 2}
    assert {r.person_id for r in report(m, "DateConceptValuesPatientsList", conceptNames=["Due date"], templateName="Vitals").collect()} == {1}
    latest = lambda **c: values(catalog.run_report(m, {"type": "obsCannedReport", "config": {"enrolledProgram": "TB", **c}}, "2024-01-01", "2024-01-31"), "value_numeric")
    assert latest(conceptNames=["Weight"]) == [(120.0,)]
    assert latest(conceptNames=["Weight"], visitIndependentConcept=["WEIGHT"]) == [(50.0,)]


def test_pivots_by_gender(m):
    pivot = lambda kind, rows, columns, **c: {
        r[0]: (r.cells, r.total) for r in report(m, "aggregation", report={"type": kind, "config": c}, rowGroups=[rows], columnGroups=columns, distinctGroups=["Patient Id"]).collect()}
    assert pivot("programs", "Gender", ["Program name"]) == {"M": ({"TB": 1}, 1), "Total": ({"TB": 1}, 1)}
    assert pivot("labOrders", "Test Name", ["Gender"])["Total"] == ({"F": 1, "M": 1}, 2)
    assert pivot("visits", "Gender", ["Visit Status"], visitAttributes=["Visit Status"]) == {"F": ({"OPD": 1}, 1), "Total": ({"OPD": 1}, 1)}
