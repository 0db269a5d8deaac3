"""Plan checks: no Python evaluation, no Cartesian product of facts, date filters reach the scan."""

import inspect

import pytest

from wardbook import jobs
from wardbook.plans import catalog, readmission
from wardbook.sources.model import Model

# Jobs that write or stream as part of running; their plans are checked through their parts elsewhere.
WRITING = {
    "ingest_emr_extracts", "quarantine_invalid_obs", "upsert_obs_changes", "stream_obs_daily_counts",
    "stream_inpatient_movements", "export_report_files", "duplicate_patient_groups", "readmission_risk_scores",
}
JOBS = sorted(
    name
    for name, fn in vars(jobs).items()
    if inspect.isfunction(fn)
    and not name.startswith("_")
    and list(inspect.signature(fn).parameters) == ["spark", "location"]
    and name not in WRITING
)


def plan_text(df):
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("name", JOBS)
def test_plan_stays_in_the_jvm_without_cartesian_products(spark, sf001, name):
    plan = plan_text(getattr(jobs, name)(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "FlatMapGroupsInPandas"):
        assert node not in plan, f"{name} plans {node}"


def test_period_filters_are_pushed_to_the_scan(spark, sf001):
    plan = plan_text(jobs.visit_counts(spark, sf001))
    assert "PushedFilters: [IsNotNull(date_started), GreaterThanOrEqual(date_started" in plan
    plan = plan_text(jobs.daily_census(spark, sf001))
    assert "GreaterThanOrEqual(obs_datetime" in plan and "LessThan(obs_datetime" in plan


def test_only_needed_columns_are_read(spark, sf001):
    plan = plan_text(jobs.ipd_opd_visit_counts(spark, sf001))
    assert "ReadSchema: struct<visit_type:string,date_started:timestamp_ntz,voided:boolean>" in plan


def test_large_tables_run_past_the_encounters_of_stays(spark, sf001):
    m = Model(spark, sf001)
    plan = plan_text(readmission.stay_features(m, readmission.index_stays(m)))
    tree = plan[: plan.index("(1) ")]
    assert tree.count("ShuffledHashJoin Inner BuildRight") == 3


def test_pairs_of_patients_on_a_ward_are_not_shuffled(spark, sf001):
    plan = plan_text(jobs.ward_contacts(spark, sf001))
    assert "hashpartitioning(" in plan and "hashpartitioning(case_patient_id" not in plan


# One entry per catalog report type, as the report list writes them.
ENTRIES = {
    "visits": {"visitTypesToFilter": ["OPD"], "patientAttributes": ["Phone number"], "visitAttributes": ["Visit Status"]},
    "visitReport": {"personAttributes": ["Phone number"], "visitAttributes": ["Visit Status"]},
    "observations": {"conceptNamesToFilter": ["Pulse"], "conceptValuesToFilter": ["0..60", "100.."]},
    "obsCount": {"conceptNames": ["Weight category"], "visitTypes": ["OPD"], "countOncePerPatient": "true"},
    "diagnosisCount": {"visitTypes": ["IPD"]},
    "TestCount": {},
    "IpdOpdVisitCount": {},
    "NumericConceptValuesCount": {"conceptNames": ["Haemoglobin"], "countOncePerPatient": "false"},
    "ObsCountByConceptClass": {"conceptClassNames": ["Radiology", "Question"]},
    "ObsValueCount": {"conceptNames": ["Posture", "Weight"]},
    "DateConceptValuesPatientsList": {"conceptNames": ["Date of surgery"]},
    "PatientsWithLabtestResults": {"testOutcome": ["abnormal"]},
    "ipdPatients": {},
    "programStateCount": {"programName": "Diabetes"},
    "PatientProgramReport": {"programName": "Hypertension"},
    "programStateTransitionReport": {"programName": "Diabetes"},
    "OrderFulfillmentReport": {"orderTypes": ["Lab Order"]},
    "PatientReport": {},
    "obsCannedReport": {"enrolledProgram": "Diabetes", "conceptNames": ["Weight"], "showObsOnlyForProgramDuration": "true"},
    "DrugOrder": {},
    "programs": {"programNamesToFilter": ["Diabetes"], "showAllStates": True},
    "labOrders": {"showReferredOutTests": True},
    "forms": {"formNamesToFilter": ["Immunization record"]},
    "formBuilder": {"formNamesToFilter": ["Eye examination form"]},
    "obsTemplate": {"templateName": "Referral Form"},
}


def test_every_catalog_type_has_an_entry_here():
    assert set(ENTRIES) == set(catalog.REPORT_TYPES)


@pytest.mark.parametrize("kind", sorted(ENTRIES))
def test_catalog_entry_runs(spark, sf001, kind):
    m = Model(spark, sf001)
    df = catalog.run_report(m, {"type": kind, "config": ENTRIES[kind]}, "2022-01-01", "2024-12-31")
    assert df.count() > 0


def test_pivot_and_bundle(spark, sf001):
    m = Model(spark, sf001)
    spec = {"type": "aggregation", "config": {"report": {"type": "programs", "config": {"showAllStates": True}},
                                              "rowGroups": ["Program"], "columnGroups": ["State"],
                                              "distinctGroups": ["Patient Id"]}}
    rows = {r.program_name: r for r in catalog.run_report(m, spec, "2022-01-01", "2024-12-31").collect()}
    assert "Total" in rows and rows["Total"].total >= max(r.total for k, r in rows.items() if k != "Total")
    bundle = catalog.run_report(m, {"type": "concatenated", "config": {"reports": [
        {"name": "a", "type": "TestCount"}, {"name": "b", "type": "IpdOpdVisitCount"}]}}, "2024-03-01", "2024-03-31")
    assert {r.report for r in bundle.collect()} == {"a", "b"}
