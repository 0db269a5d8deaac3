"""Runnable jobs: each takes ``(spark, location)`` and returns the report ``DataFrame``.

``location`` is a folder holding one Parquet extract per table. Every job
reads the whole tables it needs and applies the hospital's standard
parameters below; call the functions in ``wardbook.plans`` directly to pass
other parameters.

The ``*_SQL`` constants are the same reports written as plain SQL over the
raw tables (DuckDB dialect), with the standard parameters bound; the test
suite checks each job against its SQL.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from wardbook.plans import (
    audits,
    billing,
    catalog,
    chart,
    curation,
    inpatient,
    lab,
    morbidity,
    observations,
    orders,
    patients,
    pivots,
    programs,
    readmission,
    records,
    registers,
    surveillance,
    visits,
)
from wardbook.sources.model import Model
from wardbook.streaming import feeds

# Standard report parameters: a three-year reporting period, one report month
# and the date that stands for "now" in open intervals.
REPORT_START = "2022-01-01"
REPORT_END = "2024-12-31"
REPORT_MONTH = "2024-03-01"
AS_OF = "2025-01-01"
PERIOD = {"start": REPORT_START, "end": REPORT_END}


def _model(spark: SparkSession, location: str) -> Model:
    return Model(spark, location)


# --- visits -----------------------------------------------------------------


def visit_counts(spark: SparkSession, location: str) -> DataFrame:
    return visits.visit_counts(_model(spark, location), REPORT_START, REPORT_END)


VISIT_COUNTS_SQL = visits.VISIT_COUNTS_SQL.format(**PERIOD)


def ipd_opd_visit_counts(spark: SparkSession, location: str) -> DataFrame:
    return visits.ipd_opd_visit_counts(_model(spark, location), REPORT_START, REPORT_END)


IPD_OPD_VISIT_COUNTS_SQL = visits.IPD_OPD_VISIT_COUNTS_SQL.format(**PERIOD)


def visits_by_residency(spark: SparkSession, location: str) -> DataFrame:
    return visits.visits_by_residency(_model(spark, location), REPORT_START, REPORT_END)


VISITS_BY_RESIDENCY_SQL = visits.VISITS_BY_RESIDENCY_SQL.format(**PERIOD)


def admissions_by_residency(spark: SparkSession, location: str) -> DataFrame:
    return visits.admissions_by_residency(_model(spark, location), REPORT_START, REPORT_END)


ADMISSIONS_BY_RESIDENCY_SQL = visits.ADMISSIONS_BY_RESIDENCY_SQL.format(**PERIOD)


def visit_type_gender_pivot(spark: SparkSession, location: str) -> DataFrame:
    return visits.visit_type_gender_pivot(_model(spark, location), REPORT_START, REPORT_END)


VISIT_TYPE_GENDER_PIVOT_SQL = visits.VISIT_TYPE_GENDER_PIVOT_SQL.format(**PERIOD)


def last_n_visits(spark: SparkSession, location: str) -> DataFrame:
    return visits.last_n_visits(_model(spark, location), n=5)


LAST_N_VISITS_SQL = visits.LAST_N_VISITS_SQL


def active_patients(spark: SparkSession, location: str) -> DataFrame:
    return visits.active_patients(_model(spark, location))


ACTIVE_PATIENTS_SQL = visits.ACTIVE_PATIENTS_SQL


LINE_LIST_VISIT_TYPES = ("OPD", "IPD", "Emergency")
LINE_LIST_PERSON_ATTRIBUTES = ("Phone number", "Clinic number")
LINE_LIST_VISIT_ATTRIBUTES = ("Visit Status", "Admission Status")


def visit_line_list(spark: SparkSession, location: str) -> DataFrame:
    return visits.visit_line_list(
        _model(spark, location),
        REPORT_START,
        REPORT_END,
        visit_types=LINE_LIST_VISIT_TYPES,
        person_attributes=LINE_LIST_PERSON_ATTRIBUTES,
        visit_attributes=LINE_LIST_VISIT_ATTRIBUTES,
    )


VISIT_LINE_LIST_SQL = visits.visit_line_list_sql(
    REPORT_START, REPORT_END, LINE_LIST_VISIT_TYPES, LINE_LIST_PERSON_ATTRIBUTES, LINE_LIST_VISIT_ATTRIBUTES
)


def approx_distinct_patients_by_month(spark: SparkSession, location: str) -> DataFrame:
    return visits.approx_distinct_patients_by_month(_model(spark, location))


APPROX_DISTINCT_PATIENTS_BY_MONTH_SQL = visits.APPROX_DISTINCT_PATIENTS_BY_MONTH_SQL


# --- inpatient --------------------------------------------------------------

INPATIENT_PARAMS = {**PERIOD, "as_of": AS_OF + " 00:00:00", "as_of_date": AS_OF}


def daily_census(spark: SparkSession, location: str) -> DataFrame:
    return inpatient.daily_census(_model(spark, location), REPORT_START, REPORT_END)


DAILY_CENSUS_SQL = inpatient.DAILY_CENSUS_SQL.format(**PERIOD)


def discharge_timing(spark: SparkSession, location: str) -> DataFrame:
    return inpatient.discharge_timing(_model(spark, location), REPORT_START, REPORT_END, cutoff="11:00:00")


DISCHARGE_TIMING_SQL = inpatient.DISCHARGE_TIMING_SQL.format(**PERIOD)


def length_of_stay(spark: SparkSession, location: str) -> DataFrame:
    return inpatient.length_of_stay(_model(spark, location), REPORT_START, REPORT_END, as_of=AS_OF + " 00:00:00")


LENGTH_OF_STAY_SQL = inpatient.LENGTH_OF_STAY_SQL.format(**INPATIENT_PARAMS)


def bed_occupancy(spark: SparkSession, location: str) -> DataFrame:
    return inpatient.bed_occupancy(_model(spark, location), REPORT_START, REPORT_END, as_of=AS_OF + " 00:00:00")


BED_OCCUPANCY_SQL = inpatient.BED_OCCUPANCY_SQL.format(**INPATIENT_PARAMS, days=1095)


def bed_occupancy_series(spark: SparkSession, location: str) -> DataFrame:
    return inpatient.bed_occupancy_series(_model(spark, location), "2022-01-01", "2024-12-01", as_of=AS_OF)


BED_OCCUPANCY_SERIES_SQL = inpatient.BED_OCCUPANCY_SERIES_SQL.format(
    first="2022-01-01", last_excl="2025-01-01", as_of=AS_OF + " 00:00:00"
)


def active_inpatients_per_day(spark: SparkSession, location: str) -> DataFrame:
    return inpatient.active_inpatients_per_day(_model(spark, location), REPORT_START, REPORT_END, as_of=AS_OF)


ACTIVE_INPATIENTS_PER_DAY_SQL = inpatient.ACTIVE_INPATIENTS_PER_DAY_SQL.format(**INPATIENT_PARAMS)


def ipd_patient_list(spark: SparkSession, location: str) -> DataFrame:
    return inpatient.ipd_patient_list(_model(spark, location), REPORT_START, REPORT_END)


IPD_PATIENT_LIST_SQL = inpatient.IPD_PATIENT_LIST_SQL.format(**PERIOD)


# --- morbidity --------------------------------------------------------------

_VISIT_FILTER_ALL = {"visit_filter": ""}
_VISIT_FILTER_OPD = {"visit_filter": "AND lower(trim(v.visit_type)) = 'opd'"}

# Diagnoses listed in the under-five register: respiratory and stomach
# conditions, road traffic accidents, and names the dictionary may lack.
UNDER_FIVE_DIAGNOSES = (
    "A00 Acute inflammation of respiratory tract",
    "A01 Chronic inflammation of respiratory tract",
    "A02 Infection of respiratory tract",
    "A03 Obstruction of respiratory tract",
    "A04 Injury of respiratory tract",
    "A05 Ulcer of respiratory tract",
    "A06 Lesion of respiratory tract",
    "A07 Insufficiency of respiratory tract",
    "A08 Disorder of respiratory tract",
    "A09 Fever of respiratory tract",
    "A10 Pain of respiratory tract",
    "A11 Swelling of respiratory tract",
    "B00 Acute inflammation of stomach",
    "B01 Chronic inflammation of stomach",
    "B02 Infection of stomach",
    "B03 Obstruction of stomach",
    "B04 Injury of stomach",
    "B05 Ulcer of stomach",
    "B06 Lesion of stomach",
    "B07 Insufficiency of stomach",
    "B08 Disorder of stomach",
    "B09 Fever of stomach",
    "B10 Pain of stomach",
    "B11 Swelling of stomach",
    "Road Traffic Accident",
    "Measles",
)


def confirmed_diagnoses(spark: SparkSession, location: str) -> DataFrame:
    return morbidity.confirmed_diagnoses(_model(spark, location))


CONFIRMED_DIAGNOSES_SQL = morbidity.CONFIRMED_DIAGNOSES_SQL


def diagnosis_list(spark: SparkSession, location: str) -> DataFrame:
    return morbidity.diagnosis_list(_model(spark, location))


DIAGNOSIS_LIST_SQL = morbidity.DIAGNOSIS_LIST_SQL


def diagnosis_counts(spark: SparkSession, location: str) -> DataFrame:
    return morbidity.diagnosis_counts(_model(spark, location), REPORT_START, REPORT_END, visit_types=())


DIAGNOSIS_COUNTS_SQL = morbidity.DIAGNOSIS_COUNTS_SQL.format(**PERIOD, **_VISIT_FILTER_ALL)


def morbidity_deaths(spark: SparkSession, location: str) -> DataFrame:
    return morbidity.morbidity_deaths(_model(spark, location), REPORT_START, REPORT_END, visit_type="OPD")


MORBIDITY_DEATHS_SQL = morbidity.MORBIDITY_DEATHS_SQL.format(**PERIOD, **_VISIT_FILTER_OPD)


def morbidity_referrals(spark: SparkSession, location: str) -> DataFrame:
    return morbidity.morbidity_referrals(_model(spark, location), REPORT_START, REPORT_END, visit_type="OPD")


MORBIDITY_REFERRALS_SQL = morbidity.MORBIDITY_REFERRALS_SQL.format(**PERIOD, **_VISIT_FILTER_OPD)


def under_five_morbidity(spark: SparkSession, location: str) -> DataFrame:
    return morbidity.under_five_morbidity(_model(spark, location), REPORT_MONTH, UNDER_FIVE_DIAGNOSES)


UNDER_FIVE_MORBIDITY_SQL = morbidity.under_five_sql(REPORT_MONTH, UNDER_FIVE_DIAGNOSES)


def deliveries_by_age(spark: SparkSession, location: str) -> DataFrame:
    return morbidity.deliveries_by_age(_model(spark, location), REPORT_START, REPORT_END)


DELIVERIES_BY_AGE_SQL = morbidity.DELIVERIES_BY_AGE_SQL.format(**PERIOD)


def child_welfare_tally(spark: SparkSession, location: str) -> DataFrame:
    return morbidity.child_welfare_tally(_model(spark, location), REPORT_START, REPORT_END)


CHILD_WELFARE_TALLY_SQL = morbidity.coded_tally_sql(morbidity.CHILD_WELFARE_PAIRS).format(**PERIOD)


def injury_tally(spark: SparkSession, location: str) -> DataFrame:
    return morbidity.injury_tally(_model(spark, location), REPORT_START, REPORT_END)


INJURY_TALLY_SQL = morbidity.coded_tally_sql(morbidity.INJURY_PAIRS).format(**PERIOD)


# --- orders and medication --------------------------------------------------

FULFILLMENT_ORDER_TYPES = ("Lab Order", "Radiology Order", "USG Order")


def active_orders(spark: SparkSession, location: str) -> DataFrame:
    return orders.active_order_list(_model(spark, location), "Radiology Order", new_only=True)


ACTIVE_ORDERS_SQL = orders.ACTIVE_ORDERS_SQL


def daily_order_patients(spark: SparkSession, location: str) -> DataFrame:
    return orders.daily_order_patients(_model(spark, location), REPORT_START, REPORT_END, "Radiology Order")


DAILY_ORDER_PATIENTS_SQL = orders.DAILY_ORDER_PATIENTS_SQL.format(**PERIOD)


def xray_orders_by_part(spark: SparkSession, location: str) -> DataFrame:
    return orders.xray_orders_by_part(_model(spark, location), REPORT_START, REPORT_END)


XRAY_ORDERS_BY_PART_SQL = orders.XRAY_ORDERS_BY_PART_SQL.format(**PERIOD)


def xray_film_usage(spark: SparkSession, location: str) -> DataFrame:
    return orders.xray_film_usage(_model(spark, location), REPORT_START, REPORT_END)


XRAY_FILM_USAGE_SQL = orders.XRAY_FILM_USAGE_SQL.format(**PERIOD)


def ultrasound_cases(spark: SparkSession, location: str) -> DataFrame:
    return orders.ultrasound_cases(_model(spark, location), REPORT_START, REPORT_END)


ULTRASOUND_CASES_SQL = orders.ULTRASOUND_CASES_SQL.format(**PERIOD)


def drug_order_list(spark: SparkSession, location: str) -> DataFrame:
    return orders.drug_order_list(_model(spark, location), REPORT_START, REPORT_END)


DRUG_ORDER_LIST_SQL = orders.DRUG_ORDER_LIST_SQL.format(**PERIOD)


def order_fulfillment(spark: SparkSession, location: str) -> DataFrame:
    return orders.order_fulfillment(_model(spark, location), REPORT_START, REPORT_END, FULFILLMENT_ORDER_TYPES)


ORDER_FULFILLMENT_SQL = orders.ORDER_FULFILLMENT_SQL.format(
    **PERIOD, types=", ".join(f"'{t.lower()}'" for t in FULFILLMENT_ORDER_TYPES)
)


def active_drugs_on_date(spark: SparkSession, location: str) -> DataFrame:
    return orders.active_drugs_on_date(_model(spark, location), "2024-06-30")


ACTIVE_DRUGS_ON_DATE_SQL = orders.ACTIVE_DRUGS_ON_DATE_SQL.format(as_of="2024-06-30")


def chronic_treatment_chart(spark: SparkSession, location: str) -> DataFrame:
    return orders.chronic_treatment_chart(_model(spark, location))


CHRONIC_TREATMENT_CHART_SQL = orders.CHRONIC_TREATMENT_CHART_SQL


def merge_continuous_regimens(spark: SparkSession, location: str) -> DataFrame:
    return orders.merge_continuous_regimens(_model(spark, location))


MERGE_CONTINUOUS_REGIMENS_SQL = orders.MERGE_CONTINUOUS_REGIMENS_SQL


def fill_drug_defaults(spark: SparkSession, location: str) -> DataFrame:
    return orders.fill_drug_defaults(_model(spark, location))


FILL_DRUG_DEFAULTS_SQL = orders.fill_drug_defaults_sql()


def treatment_chart(spark: SparkSession, location: str) -> DataFrame:
    return orders.treatment_chart(_model(spark, location), as_of=AS_OF)


TREATMENT_CHART_SQL = orders.TREATMENT_CHART_SQL.format(
    as_of=AS_OF, weekday_freqs=", ".join(f"'{f}'" for f in orders.WEEKDAY_FREQUENCIES)
)


def flatten_visit_orders(spark: SparkSession, location: str) -> DataFrame:
    return orders.flatten_visit_orders(_model(spark, location))


FLATTEN_VISIT_ORDERS_SQL = orders.FLATTEN_VISIT_ORDERS_SQL


# --- laboratory -------------------------------------------------------------


def lab_test_counts(spark: SparkSession, location: str) -> DataFrame:
    return lab.lab_test_counts(_model(spark, location), REPORT_START, REPORT_END)


LAB_TEST_COUNTS_SQL = lab.LAB_TEST_COUNTS_SQL.format(**PERIOD)


def patients_with_lab_results(spark: SparkSession, location: str) -> DataFrame:
    return lab.patients_with_lab_results(_model(spark, location), REPORT_START, REPORT_END, outcome="abnormal")


PATIENTS_WITH_LAB_RESULTS_SQL = lab.PATIENTS_WITH_LAB_RESULTS_SQL.format(**PERIOD)


def lab_order_results(spark: SparkSession, location: str) -> DataFrame:
    return lab.lab_order_results(_model(spark, location), REPORT_START, REPORT_END, referred_only=False)


LAB_ORDER_RESULTS_SQL = lab.LAB_ORDER_RESULTS_SQL.format(**PERIOD)


def lab_history(spark: SparkSession, location: str) -> DataFrame:
    return lab.lab_history(_model(spark, location), n=1)


LAB_HISTORY_SQL = lab.LAB_HISTORY_SQL.format(n=1)


# --- programmes -------------------------------------------------------------

PROGRAM = "Diabetes"
PROGRAM_PARAMS = {**PERIOD, "program": PROGRAM}
LATEST_VALUE_PROGRAM = "Hypertension"
LATEST_VALUE_CONCEPTS = ("Systolic blood pressure", "Diastolic blood pressure", "Weight")


def program_state_counts(spark: SparkSession, location: str) -> DataFrame:
    return programs.program_state_counts(_model(spark, location), REPORT_START, REPORT_END, PROGRAM)


PROGRAM_STATE_COUNTS_SQL = programs.PROGRAM_STATE_COUNTS_SQL.format(**PROGRAM_PARAMS)


def program_current_state(spark: SparkSession, location: str) -> DataFrame:
    return programs.program_current_state(_model(spark, location), REPORT_START, REPORT_END, PROGRAM)


PROGRAM_CURRENT_STATE_SQL = programs.PROGRAM_CURRENT_STATE_SQL.format(**PROGRAM_PARAMS)


def program_state_transitions(spark: SparkSession, location: str) -> DataFrame:
    return programs.program_state_transitions(_model(spark, location), REPORT_START, REPORT_END, PROGRAM)


PROGRAM_STATE_TRANSITIONS_SQL = programs.PROGRAM_STATE_TRANSITIONS_SQL.format(**PROGRAM_PARAMS)


def program_enrolments(spark: SparkSession, location: str) -> DataFrame:
    return programs.program_enrolments(_model(spark, location), REPORT_START, REPORT_END, programs=(), all_states=False)


PROGRAM_ENROLMENTS_SQL = programs.PROGRAM_ENROLMENTS_SQL.format(**PERIOD)


def enrolled_latest_values(spark: SparkSession, location: str) -> DataFrame:
    return programs.enrolled_latest_values(
        _model(spark, location), LATEST_VALUE_PROGRAM, LATEST_VALUE_CONCEPTS, within_enrolment=False
    )


ENROLLED_LATEST_VALUES_SQL = programs.ENROLLED_LATEST_VALUES_SQL.format(
    program=LATEST_VALUE_PROGRAM, listed_rows=", ".join(f"('{c}')" for c in LATEST_VALUE_CONCEPTS)
)


def audit_program_attributes(spark: SparkSession, location: str) -> DataFrame:
    return programs.audit_program_attributes(_model(spark, location), required=("Registration number",), excluded=())


AUDIT_PROGRAM_ATTRIBUTES_SQL = programs.AUDIT_PROGRAM_ATTRIBUTES_SQL


# --- patients and dictionary ------------------------------------------------

DATE_VALUE_CONCEPTS = ("Date of surgery", "Delivery date and time")
EXPANDED_SET = "Radiology"


def patient_dimension(spark: SparkSession, location: str) -> DataFrame:
    return patients.patient_dimension(_model(spark, location), as_of=AS_OF)


PATIENT_DIMENSION_SQL = patients.PATIENT_DIMENSION_SQL.format(as_of=AS_OF)


def concept_dimension(spark: SparkSession, location: str) -> DataFrame:
    return patients.concept_dimension(_model(spark, location))


CONCEPT_DIMENSION_SQL = patients.CONCEPT_DIMENSION_SQL


def expand_concept_set(spark: SparkSession, location: str) -> DataFrame:
    return patients.expand_concept_set(_model(spark, location), EXPANDED_SET)


EXPAND_CONCEPT_SET_SQL = patients.EXPAND_CONCEPT_SET_SQL.format(set_name=EXPANDED_SET)


def registered_patients(spark: SparkSession, location: str) -> DataFrame:
    return patients.registered_patients(_model(spark, location), REPORT_START, REPORT_END)


REGISTERED_PATIENTS_SQL = patients.REGISTERED_PATIENTS_SQL.format(**PERIOD)


def date_value_patients(spark: SparkSession, location: str) -> DataFrame:
    return patients.date_value_patients(_model(spark, location), REPORT_START, REPORT_END, DATE_VALUE_CONCEPTS)


DATE_VALUE_PATIENTS_SQL = patients.DATE_VALUE_PATIENTS_SQL.format(
    **PERIOD, concept_keys=", ".join(f"'{c.lower()}'" for c in DATE_VALUE_CONCEPTS)
)


def duplicate_patient_groups(spark: SparkSession, location: str) -> DataFrame:
    return patients.duplicate_patient_groups(_model(spark, location))


# --- observations -------------------------------------------------------------

LINE_LIST_CONCEPTS = ("Pulse", "Posture", "Consultation Note", "Vaccination date")
COUNTED_CONCEPTS = ("Weight category", "Breastfeeding", "Pulse")
HISTOGRAM_CONCEPTS = ("Pulse", "Systolic blood pressure")
COUNTED_CLASSES = ("Question", "ConvSet")
FREQUENCY_CONCEPTS = ("Posture", "Weight category", "Temperature", "Vaccination date", "Referral reason")
WIDE_CONCEPTS = ("Pulse", "Systolic blood pressure", "Diastolic blood pressure", "Posture", "Temperature")
CHART_CONCEPTS = ("Weight", "Height", "Pulse")
TREND_CONCEPTS = ("Weight", "Pulse")
CHART_VISITS = 3


def _obs_params(concepts):
    return {**PERIOD, "listed_rows": observations.listed_rows(concepts)}


def observation_line_list(spark: SparkSession, location: str) -> DataFrame:
    return observations.observation_line_list(_model(spark, location), REPORT_START, REPORT_END, LINE_LIST_CONCEPTS)


OBSERVATION_LINE_LIST_SQL = observations.OBSERVATION_LINE_LIST_SQL.format(**_obs_params(LINE_LIST_CONCEPTS))


def obs_counts_by_age_gender(spark: SparkSession, location: str) -> DataFrame:
    return observations.obs_counts_by_age_gender(_model(spark, location), REPORT_START, REPORT_END, COUNTED_CONCEPTS)


OBS_COUNTS_BY_AGE_GENDER_SQL = observations.OBS_COUNTS_BY_AGE_GENDER_SQL.format(
    **_obs_params(COUNTED_CONCEPTS), age_band=observations.age_band_sql()
)


def numeric_value_histogram(spark: SparkSession, location: str) -> DataFrame:
    return observations.numeric_value_histogram(_model(spark, location), REPORT_START, REPORT_END, HISTOGRAM_CONCEPTS)


NUMERIC_VALUE_HISTOGRAM_SQL = observations.NUMERIC_VALUE_HISTOGRAM_SQL.format(
    **_obs_params(HISTOGRAM_CONCEPTS), age_band=observations.age_band_sql(), value_band=observations.value_band_sql()
)


def obs_count_by_class(spark: SparkSession, location: str) -> DataFrame:
    return observations.obs_count_by_class(_model(spark, location), REPORT_START, REPORT_END, COUNTED_CLASSES)


OBS_COUNT_BY_CLASS_SQL = observations.OBS_COUNT_BY_CLASS_SQL.format(
    **_obs_params(("x",)), classes=", ".join(f"'{c.lower()}'" for c in COUNTED_CLASSES)
)


def obs_value_frequency(spark: SparkSession, location: str) -> DataFrame:
    return observations.obs_value_frequency(_model(spark, location), REPORT_START, REPORT_END, FREQUENCY_CONCEPTS)


OBS_VALUE_FREQUENCY_SQL = observations.OBS_VALUE_FREQUENCY_SQL.format(**_obs_params(FREQUENCY_CONCEPTS))


def encounter_obs_wide(spark: SparkSession, location: str) -> DataFrame:
    return observations.encounter_obs_wide(_model(spark, location), WIDE_CONCEPTS)


ENCOUNTER_OBS_WIDE_SQL = observations.ENCOUNTER_OBS_WIDE_SQL.format(**_obs_params(WIDE_CONCEPTS))


def notes_mentioning_phrases(spark: SparkSession, location: str) -> DataFrame:
    return observations.notes_mentioning_phrases(_model(spark, location), REPORT_START, REPORT_END)


NOTES_MENTIONING_PHRASES_SQL = observations.NOTES_MENTIONING_PHRASES_SQL.format(**_obs_params(("x",)))


def numeric_obs_quantiles(spark: SparkSession, location: str) -> DataFrame:
    return observations.numeric_obs_quantiles(_model(spark, location))


NUMERIC_OBS_QUANTILES_SQL = observations.NUMERIC_OBS_QUANTILES_SQL.format(**_obs_params(("x",)))


def obs_root_groups(spark: SparkSession, location: str) -> DataFrame:
    return observations.obs_root_groups(_model(spark, location))


OBS_ROOT_GROUPS_SQL = observations.OBS_ROOT_GROUPS_SQL


def latest_disposition(spark: SparkSession, location: str) -> DataFrame:
    return observations.latest_disposition(_model(spark, location))


LATEST_DISPOSITION_SQL = observations.LATEST_DISPOSITION_SQL.format(**_obs_params(("x",)))


def latest_vaccinations(spark: SparkSession, location: str) -> DataFrame:
    return observations.latest_vaccinations(_model(spark, location))


LATEST_VACCINATIONS_SQL = observations.LATEST_VACCINATIONS_SQL.format(**_obs_params(("x",)))


def vaccination_history(spark: SparkSession, location: str) -> DataFrame:
    return observations.vaccination_history(_model(spark, location))


VACCINATION_HISTORY_SQL = observations.VACCINATION_HISTORY_SQL.format(**_obs_params(("x",)))


def audit_posture_recording(spark: SparkSession, location: str) -> DataFrame:
    return observations.audit_posture_recording(_model(spark, location))


AUDIT_POSTURE_RECORDING_SQL = observations.AUDIT_POSTURE_RECORDING_SQL.format(**_obs_params(("x",)))


def latest_obs_per_patient(spark: SparkSession, location: str) -> DataFrame:
    return observations.latest_obs_per_patient(_model(spark, location), CHART_CONCEPTS, "latest", CHART_VISITS)


LATEST_OBS_PER_PATIENT_SQL = observations.LATEST_OBS_PER_PATIENT_SQL.format(
    **_obs_params(CHART_CONCEPTS), n_visits=CHART_VISITS
)


def obs_trend(spark: SparkSession, location: str) -> DataFrame:
    return observations.obs_trend(_model(spark, location), TREND_CONCEPTS, None)


OBS_TREND_SQL = observations.OBS_TREND_SQL.format(**_obs_params(TREND_CONCEPTS))


def order_history(spark: SparkSession, location: str) -> DataFrame:
    return observations.order_history(_model(spark, location), "Lab Order", CHART_VISITS)


ORDER_HISTORY_SQL = observations.ORDER_HISTORY_SQL.format(order_type="lab order", n_visits=CHART_VISITS)


# --- billing ------------------------------------------------------------------


def read_erp_documents(spark: SparkSession, location: str) -> DataFrame:
    return billing.read_erp_documents(_model(spark, location))


READ_ERP_DOCUMENTS_SQL = billing.READ_ERP_DOCUMENTS_SQL


def tag_order_lines(spark: SparkSession, location: str) -> DataFrame:
    return billing.tag_order_lines(_model(spark, location))


TAG_ORDER_LINES_SQL = billing.TAG_ORDER_LINES_SQL


def tag_invoice_lines(spark: SparkSession, location: str) -> DataFrame:
    return billing.tag_invoice_lines(_model(spark, location), AS_OF)


TAG_INVOICE_LINES_SQL = billing.TAG_INVOICE_LINES_SQL.format(as_of=AS_OF)


def approve_billing_lines(spark: SparkSession, location: str) -> DataFrame:
    return billing.approve_billing_lines(_model(spark, location), AS_OF)


APPROVE_BILLING_LINES_SQL = billing.APPROVE_BILLING_LINES_SQL.format(as_of=AS_OF)


def billing_status_by_visit(spark: SparkSession, location: str) -> DataFrame:
    return billing.billing_status_by_visit(_model(spark, location), AS_OF)


BILLING_STATUS_BY_VISIT_SQL = billing.BILLING_STATUS_BY_VISIT_SQL.format(as_of=AS_OF)


# --- curation and streams -------------------------------------------------------
# These jobs write curated tables under the session's curated folder
# (``wardbook.curated.dir``, else the checkpoint folder) and return what they wrote.


def ingest_emr_extracts(spark: SparkSession, location: str) -> DataFrame:
    return curation.ingest_emr_extracts(spark, location)


INGEST_EMR_EXTRACTS_SQL = curation.INGEST_EMR_EXTRACTS_SQL


def quarantine_invalid_obs(spark: SparkSession, location: str) -> DataFrame:
    return curation.quarantine_invalid_obs(spark, location)


QUARANTINE_INVALID_OBS_SQL = curation.QUARANTINE_INVALID_OBS_SQL


def upsert_obs_changes(spark: SparkSession, location: str) -> DataFrame:
    return curation.upsert_obs_changes(spark, location)


UPSERT_OBS_CHANGES_SQL = curation.UPSERT_OBS_CHANGES_SQL


def stream_obs_daily_counts(spark: SparkSession, location: str) -> DataFrame:
    return feeds.stream_obs_daily_counts(spark, location)


STREAM_OBS_DAILY_COUNTS_SQL = feeds.STREAM_OBS_DAILY_COUNTS_SQL


def stream_inpatient_movements(spark: SparkSession, location: str) -> DataFrame:
    return feeds.stream_inpatient_movements(spark, location)


STREAM_INPATIENT_MOVEMENTS_SQL = feeds.STREAM_INPATIENT_MOVEMENTS_SQL


# --- patient chart panels ---------------------------------------------------------

FLOWSHEET_CONCEPTS = ("Pulse", "Systolic blood pressure", "Diastolic blood pressure", "Temperature", "Weight")
FORM_NAMES = ("Vitals", "Diabetes follow up form", "Hypertension follow up form")
TEMPLATE = "Immunization record"


def growth_percentiles(spark: SparkSession, location: str) -> DataFrame:
    return chart.growth_percentiles(_model(spark, location), "Weight")


GROWTH_PERCENTILES_SQL = chart.GROWTH_PERCENTILES_SQL


def form_line_list(spark: SparkSession, location: str) -> DataFrame:
    return chart.form_line_list(_model(spark, location), REPORT_START, REPORT_END, FORM_NAMES)


FORM_LINE_LIST_SQL = chart.FORM_LINE_LIST_SQL.format(
    **PERIOD, forms=", ".join(f"'{f.lower()}'" for f in FORM_NAMES)
)


def obs_template_rows(spark: SparkSession, location: str) -> DataFrame:
    return chart.obs_template_rows(_model(spark, location), REPORT_START, REPORT_END, TEMPLATE)


OBS_TEMPLATE_ROWS_SQL = chart.OBS_TEMPLATE_ROWS_SQL.format(
    template=TEMPLATE,
    instance_filter=f"AND obs_datetime >= TIMESTAMP '{REPORT_START}' AND obs_datetime < TIMESTAMP '{REPORT_END}' + INTERVAL 1 DAY",
)
FLOWSHEET_GROUP_BY = "Vaccine"
FLOWSHEET_SIBLINGS = ("Vaccine sequence", "Vaccination date", "Vaccine lot number")


def obs_to_obs_flowsheet(spark: SparkSession, location: str) -> DataFrame:
    return chart.obs_to_obs_flowsheet(_model(spark, location), TEMPLATE, FLOWSHEET_GROUP_BY, FLOWSHEET_SIBLINGS)


OBS_TO_OBS_FLOWSHEET_SQL = chart.OBS_TO_OBS_FLOWSHEET_SQL.format(
    template=TEMPLATE, instance_filter="", group_by=FLOWSHEET_GROUP_BY,
    listed_rows=", ".join(f"('{c}')" for c in FLOWSHEET_SIBLINGS),
)


def obs_flowsheet(spark: SparkSession, location: str) -> DataFrame:
    return chart.obs_flowsheet(_model(spark, location), FLOWSHEET_CONCEPTS, n_visits=CHART_VISITS)


OBS_FLOWSHEET_SQL = chart.OBS_FLOWSHEET_SQL.format(
    n_visits=CHART_VISITS, concept_keys=", ".join(f"'{c.lower()}'" for c in FLOWSHEET_CONCEPTS)
)


def patient_history(spark: SparkSession, location: str) -> DataFrame:
    return chart.patient_history(_model(spark, location), n_visits=5)


PATIENT_HISTORY_SQL = chart.PATIENT_HISTORY_SQL.format(n_visits=5)


def discharge_summary(spark: SparkSession, location: str) -> DataFrame:
    return chart.discharge_summary(_model(spark, location))


DISCHARGE_SUMMARY_SQL = chart.DISCHARGE_SUMMARY_SQL.format()


# --- registers --------------------------------------------------------------------


def indoor_activity(spark: SparkSession, location: str) -> DataFrame:
    return registers.indoor_activity(_model(spark, location), REPORT_START, REPORT_END, as_of=AS_OF + " 00:00:00")


INDOOR_ACTIVITY_SQL = registers.INDOOR_ACTIVITY_SQL.format(**PERIOD, as_of=AS_OF + " 00:00:00")


def eye_clinic_summary(spark: SparkSession, location: str) -> DataFrame:
    return registers.eye_clinic_summary(_model(spark, location), REPORT_START, REPORT_END)


EYE_CLINIC_SUMMARY_SQL = registers.EYE_CLINIC_SUMMARY_SQL.format(**PERIOD)


def ncd_summary(spark: SparkSession, location: str) -> DataFrame:
    return registers.ncd_summary(_model(spark, location), REPORT_START, REPORT_END)


NCD_SUMMARY_SQL = registers.NCD_SUMMARY_SQL.format(**PERIOD)


def child_welfare_register(spark: SparkSession, location: str) -> DataFrame:
    return registers.child_welfare_register(_model(spark, location))


CHILD_WELFARE_REGISTER_SQL = registers.child_welfare_register_sql()


def admission_worklist(spark: SparkSession, location: str) -> DataFrame:
    return registers.admission_worklist(_model(spark, location))


ADMISSION_WORKLIST_SQL = registers.ADMISSION_WORKLIST_SQL


# --- medication sections, audits, risk ------------------------------------------------


def treatment_sections(spark: SparkSession, location: str) -> DataFrame:
    return orders.treatment_sections(_model(spark, location), as_of=AS_OF, other_active=True)


TREATMENT_SECTIONS_SQL = orders.TREATMENT_SECTIONS_SQL.format(as_of=AS_OF)


def audit_form_visit_types(spark: SparkSession, location: str) -> DataFrame:
    return audits.audit_form_visit_types(_model(spark, location))


AUDIT_FORM_VISIT_TYPES_SQL = audits.audit_form_visit_types_sql()


def readmission_risk_scores(spark: SparkSession, location: str) -> DataFrame:
    return readmission.readmission_risk_scores(_model(spark, location), cutoff="2024-07-01", score_until="2024-11-30")


# --- catalog, user SQL, bundles and exports -----------------------------------------

CATALOG_ENTRY = {
    "type": "aggregation",
    "config": {
        "report": {"type": "labOrders", "config": {}},
        "rowGroups": ["Test Name"],
        "columnGroups": ["Abnormal"],
        "distinctGroups": ["Patient Id"],
    },
}
MONTH_START, MONTH_END = "2024-03-01", "2024-03-31"
BUNDLE = (
    {"name": "Visit totals", "type": "IpdOpdVisitCount"},
    {"name": "Laboratory", "type": "TestCount"},
    {"name": "OPD morbidity", "type": "diagnosisCount", "config": {"visitTypes": ["OPD"]}},
    {"name": "Diabetes states", "type": "programStateCount", "config": {"programName": "Diabetes"}},
)
USER_REPORT_TEXT = """
SELECT v.visit_type, count(*) AS visits, count(DISTINCT v.patient_id) AS patients
FROM visit v
WHERE NOT v.voided AND CAST(v.date_started AS DATE) BETWEEN :start AND :end
GROUP BY v.visit_type
"""


def run_catalog_report(spark: SparkSession, location: str) -> DataFrame:
    return catalog.run_report(_model(spark, location), CATALOG_ENTRY, REPORT_START, REPORT_END)


RUN_CATALOG_REPORT_SQL = catalog.LAB_PIVOT_SQL.format(**PERIOD)


def run_user_sql_report(spark: SparkSession, location: str) -> DataFrame:
    return catalog.sql_report(_model(spark, location), USER_REPORT_TEXT, REPORT_START, REPORT_END)


RUN_USER_SQL_REPORT_SQL = USER_REPORT_TEXT.replace(":start", f"DATE '{REPORT_START}'").replace(":end", f"DATE '{REPORT_END}'")


def monthly_report_bundle(spark: SparkSession, location: str) -> DataFrame:
    return catalog.concatenated(_model(spark, location), BUNDLE, MONTH_START, MONTH_END)


def export_report_files(spark: SparkSession, location: str) -> DataFrame:
    report = visit_counts(spark, location)
    folder = f"{curation.source_scope(spark, location)}/exports/visit_counts"
    written = catalog.export_report(report, folder, fmt="csv")
    return spark.read.option("header", True).csv(written)


# --- whole records, surveillance and planning ------------------------------------


def merge_patient_records(spark: SparkSession, location: str) -> DataFrame:
    return records.merge_patient_records(spark, location)


MERGE_PATIENT_RECORDS_SQL = records.MERGE_PATIENT_RECORDS_SQL


def deidentified_extract(spark: SparkSession, location: str) -> DataFrame:
    """The secret is ``wardbook.pseudonym.secret``; without one, every run gives other pseudonyms."""
    secret = spark.conf.get("wardbook.pseudonym.secret", None) or secrets.token_hex(32)
    return records.deidentified_extract(spark, location, secret)


def reconcile_orders_with_billing(spark: SparkSession, location: str) -> DataFrame:
    return billing.reconcile_orders_with_billing(_model(spark, location))


RECONCILE_ORDERS_WITH_BILLING_SQL = billing.RECONCILE_ORDERS_WITH_BILLING_SQL


def outbreak_alerts(spark: SparkSession, location: str) -> DataFrame:
    return surveillance.outbreak_alerts(_model(spark, location), REPORT_START, REPORT_END)


OUTBREAK_ALERTS_SQL = surveillance.OUTBREAK_ALERTS_SQL.format(**PERIOD, weeks=8, min_cases=3)

INFECTIOUS_DIAGNOSES = ("A02 Infection of respiratory tract", "B02 Infection of stomach")


def ward_contacts(spark: SparkSession, location: str) -> DataFrame:
    return surveillance.ward_contacts(_model(spark, location), INFECTIOUS_DIAGNOSES, REPORT_START, REPORT_END)


WARD_CONTACTS_SQL = surveillance.WARD_CONTACTS_SQL.format(
    **PERIOD, as_of=AS_OF + " 00:00:00", diagnoses=", ".join(f"'{d.lower()}'" for d in INFECTIOUS_DIAGNOSES)
)


def concept_set_forms(spark: SparkSession, location: str) -> DataFrame:
    return chart.concept_set_forms(_model(spark, location), REPORT_START, REPORT_END)


CONCEPT_SET_FORMS_SQL = chart.CONCEPT_SET_FORMS_SQL.format(**PERIOD)


def active_patients_by_provider(spark: SparkSession, location: str) -> DataFrame:
    return visits.active_patients_by_provider(_model(spark, location))


ACTIVE_PATIENTS_BY_PROVIDER_SQL = visits.ACTIVE_PATIENTS_BY_PROVIDER_SQL


def outpatient_register(spark: SparkSession, location: str) -> DataFrame:
    return visits.outpatient_register(_model(spark, location))


OUTPATIENT_REGISTER_SQL = visits.OUTPATIENT_REGISTER_SQL


def catalog_patient_pivots(spark: SparkSession, location: str) -> DataFrame:
    return pivots.catalog_patient_pivots(_model(spark, location), REPORT_START, REPORT_END)


CATALOG_PATIENT_PIVOTS_SQL = pivots.CATALOG_PATIENT_PIVOTS_SQL.format(**PERIOD)


def program_retention(spark: SparkSession, location: str) -> DataFrame:
    return programs.program_retention(_model(spark, location), AS_OF)


PROGRAM_RETENTION_SQL = programs.PROGRAM_RETENTION_SQL.format(as_of=AS_OF)


def medicine_demand(spark: SparkSession, location: str) -> DataFrame:
    return orders.medicine_demand(_model(spark, location), REPORT_END)


MEDICINE_DEMAND_SQL = orders.MEDICINE_DEMAND_SQL.format(as_of=REPORT_END)


def appointment_slots(spark: SparkSession, location: str) -> DataFrame:
    """Slots as the clinic's own clocks show them, at the start of December 2024."""
    return audits.appointment_slots(_model(spark, location), "2024-12-01 00:00:00", zone="Asia/Thimphu")


# --- reports added by this library ------------------------------------------------


def ward_occupancy(spark: SparkSession, location: str) -> DataFrame:
    return inpatient.ward_occupancy(_model(spark, location), "2022-01-01", "2024-12-01", as_of=AS_OF)


WARD_OCCUPANCY_SQL = inpatient.WARD_OCCUPANCY_SQL.format(
    first="2022-01-01", last_excl="2025-01-01", as_of=AS_OF + " 00:00:00"
)


def lab_turnaround_times(spark: SparkSession, location: str) -> DataFrame:
    return lab.lab_turnaround_times(_model(spark, location), REPORT_START, REPORT_END)


EXPORT_REPORT_FILES_SQL = (
    "SELECT CAST(visit AS VARCHAR) AS visit, CAST(visit_count AS VARCHAR) AS visit_count, "
    "CAST(ordering AS VARCHAR) AS ordering FROM (" + VISIT_COUNTS_SQL + ")"
)



def _as_text_sql(name: str, sql: str, columns: tuple[str, ...]) -> str:
    cols = ", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in columns)
    return f"SELECT '{name}' AS report, {cols} FROM ({sql})"


_MONTH = {"start": MONTH_START, "end": MONTH_END}
MONTHLY_REPORT_BUNDLE_SQL = " UNION ALL BY NAME ".join(
    [
        _as_text_sql("Visit totals", visits.IPD_OPD_VISIT_COUNTS_SQL.format(**_MONTH), ("ipd_visits", "opd_visits")),
        _as_text_sql(
            "Laboratory", lab.LAB_TEST_COUNTS_SQL.format(**_MONTH),
            ("test_section", "test_name", "total", "positive", "negative"),
        ),
        _as_text_sql(
            "OPD morbidity", morbidity.DIAGNOSIS_COUNTS_SQL.format(**_MONTH, **_VISIT_FILTER_OPD),
            ("diagnosis", "gender", "diagnosis_count"),
        ),
        _as_text_sql(
            "Diabetes states", programs.PROGRAM_STATE_COUNTS_SQL.format(**_MONTH, program="Diabetes"), ("state", "patients")
        ),
    ]
)
