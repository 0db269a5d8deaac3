"""Rules that the sample tables rarely exercise. All rows are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from test_fixtures import frame
from wardbook.functions.columns import completed_months, shortest_decimal
from wardbook.plans import catalog, curation, inpatient, lab, orders, registers
from wardbook.plans.readmission import stay_features
from wardbook.sources.model import TABLES, Model

D = dt.datetime


def model(spark, **rows):
    return Model.of(spark, **{t: frame(spark, t, rows.get(t, [])) for t in TABLES})


def test_decimals_have_no_exponent(spark):
    values = [0.0005, 12345678.5, 36.6, 72.0, -0.00025, 1e-30, None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v double")
    shown = [r.s for r in df.select("i", shortest_decimal(F.col("v")).alias("s")).orderBy("i").collect()]
    assert shown == ["0.0005", "12345678.5", "36.6", "72", "-0.00025", "1.0E-30", None]


def test_month_is_complete_on_the_same_day_only(spark):
    pairs = [("2024-01-31", "2024-02-29", 0), ("2024-01-31", "2024-03-31", 2), ("2023-12-15", "2024-01-15", 1), ("2024-01-15", "2024-01-14", -1)]
    df = spark.createDataFrame(pairs, "a string, b string, n int")
    got = df.select(completed_months(F.to_date("a"), F.to_date("b")).alias("m"), "n").collect()
    assert all(r.m == r.n for r in got)


def test_any_live_hospital_number_finds_the_patient(spark):
    ids = [{"identifier": x, "identifier_type": "Hospital number", "voided": v} for x, v in (("H1", False), ("h2 ", False), ("H3", True))]
    result = {"test_name": "Hb", "last_updated": D(2024, 3, 1), "abnormal": True}
    m = model(
        spark,
        person=[{"person_id": 7, "voided": False, "identifiers": ids}],
        lab_result=[dict(result, result_id=k, patient_identifier=f"H{k}") for k in (1, 2, 3)],
    )
    found = {r.patient_identifier: r.person_id for r in lab.patients_with_lab_results(m, "2024-03-01", "2024-03-31").collect()}
    assert found == {"H1": 7, "H2": 7, "H3": None}


def test_overlapping_lost_tags_count_once(spark):
    lost = [{"tag": "Lost", "date_created": D(2024, 3, a), "date_stopped": D(2024, 3, b)} for a, b in ((1, 11), (6, 16))]
    m = model(spark, bed=[{"bed_id": 1, "ward": "A", "tags": lost}, {"bed_id": 2, "ward": "A", "tags": []}])
    assert inpatient.bed_occupancy_series(m, "2024-03-01", "2024-03-01").first().capacity_days == 2 * 31 - 15
    assert inpatient.ward_occupancy(m, "2024-03-01", "2024-03-01").first().capacity_days == 2 * 31 - 15


def test_orders_without_a_drug_name_are_active(spark):
    m = model(
        spark,
        visit=[{"visit_id": 1, "patient_id": 1, "voided": False, "date_started": D(2024, 3, 1), "date_stopped": D(2024, 3, 2)}],
        encounter=[{"encounter_id": 1, "visit_id": 1, "patient_id": 1, "encounter_type": "ADMISSION", "voided": False}],
        clinical_order=[{"order_id": 1, "patient_id": 1, "encounter_id": 1, "order_type": "Drug Order", "order_action": "NEW",
                         "voided": False, "date_activated": D(2024, 3, 1), "auto_expire_date": D(2024, 3, 2)}],
    )
    assert {r.status for r in orders.treatment_chart(m).collect()} == {"active"}


def test_features_leave_out_a_later_stop(spark):
    stays = spark.createDataFrame(
        [(1, 1, D(2024, 1, 1), D(2024, 3, 1)), (2, 1, D(2024, 1, 10), D(2024, 1, 20)), (3, 1, D(2024, 2, 1), D(2024, 2, 3))],
        "visit_id long, patient_id long, date_started timestamp_ntz, date_stopped timestamp_ntz",
    )
    since = {r.visit_id: r.days_since_last_stop for r in stay_features(model(spark), stays).collect()}
    assert since == {1: 3650.0, 2: 3650.0, 3: 12.0}


def test_reports_with_maps_can_be_exported(spark, tmp_path):
    df = spark.range(2).select("id", F.create_map(F.lit("a"), F.col("id")).alias("cells"))
    for fmt in ("parquet", "json", "csv"):
        assert spark.read.option("header", True).format(fmt).load(catalog.export_report(df, str(tmp_path), fmt)).count() == 2


def test_quarantine_follows_late_encounters(spark, tmp_path):
    def write(table, rows):
        frame(spark, table, rows).write.mode("overwrite").parquet(f"{tmp_path}/{table}.parquet")

    def reasons():
        return [r.reason for r in curation.quarantine_invalid_obs(spark, str(tmp_path), f"{tmp_path}/curated").collect()]

    write("obs", [{"obs_id": 1, "person_id": 1, "encounter_id": 5, "concept_id": 2, "voided": False}])
    write("concept", [{"concept_id": 2, "datatype": "Text"}])
    write("encounter", [])
    assert reasons() == ["unknown_encounter"]
    write("encounter", [{"encounter_id": 5, "patient_id": 1, "voided": False}])
    assert reasons() == []


def test_treatment_view_shows_other_active_drugs(spark):
    """Drugs of the newest visit, then those of older visits that still run; no tests or procedures."""
    order = {"patient_id": 7, "order_type": "Drug Order", "order_action": "NEW", "voided": False}
    drug = lambda k, name, day, end=None: dict(order, order_id=k, encounter_id=k, drug_order={"drug": name}, date_activated=day, date_stopped=end)
    m = model(
        spark,
        visit=[{"visit_id": k, "patient_id": 7, "date_started": D(2024, k, 1), "voided": False} for k in (1, 2, 3)],
        encounter=[{"encounter_id": k, "visit_id": min(k, 3), "patient_id": 7, "voided": False} for k in (1, 2, 3, 4)],
        clinical_order=[
            drug(1, "Ended", D(2024, 1, 1), D(2024, 1, 9)),
            drug(2, "Runs on", D(2024, 2, 1)),
            drug(3, "New", D(2024, 3, 1), D(2024, 3, 5)),
            drug(4, "New", D(2024, 3, 6), D(2024, 3, 9)),
            dict(order, order_id=5, encounter_id=2, order_type="Lab Order", date_activated=D(2024, 2, 1)),
        ],
    )
    got = {(r.section, r.visit_id, r["item"], r.orders) for r in orders.treatment_sections(m, "2024-06-01", n_visits=1).collect()}
    assert got == {("visit", 3, "New", 2), ("other", None, "Runs on", 1)}


def test_eye_diseases_count_under_any_question(spark):
    name = lambda text: [{"name": text, "concept_name_type": "FULLY_SPECIFIED", "locale": "en", "locale_preferred": True, "voided": False}]
    m = model(
        spark,
        concept=[
            {"concept_id": 1, "names": name("Diseases of the Eye"), "set_members": [2]},
            {"concept_id": 2, "names": name("Cataract")},
            {"concept_id": 3, "names": name("Coded Diagnosis")},
            {"concept_id": 4, "names": name("Malaria")},
        ],
        obs=[{"obs_id": k, "concept_id": 3, "value_coded": v, "obs_datetime": D(2024, 3, 2), "voided": False} for k, v in ((1, 2), (2, 4))],
    )
    got = [(r.block, r.purpose, r["count"]) for r in registers.eye_clinic_summary(m, "2024-03-01", "2024-03-31").collect()]
    assert sorted(got) == [(2, "Total examined", 0), (5, "Cataract", 1)]
