"""Patient pivots of the report catalogue: how many patients of each gender had what, in one long table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.functions.columns import DateLike, date_lit, first_live, in_period, is_one_of, live, norm, norm_text, shortest_decimal
from wardbook.operators.concepts import full_names, lookup_concepts
from wardbook.sources.model import Model

BLOOD_PRESSURE = ("Systolic blood pressure", "Diastolic blood pressure")


def _genders(m: Model) -> DataFrame:
    return m.person.where(live()).select("person_id", F.coalesce(F.upper("gender"), F.lit("UNKNOWN")).alias("gender"))


def _patients(report: str, rows: DataFrame, row_group: Column, column_group: Column) -> DataFrame:
    cells = rows.select(row_group.alias("row_group"), column_group.alias("column_group"), "person_id").where("row_group is not null and column_group is not null")
    counted = cells.groupBy("row_group", "column_group").agg(F.count_distinct("person_id").alias("patients"))
    return counted.select(F.lit(report).alias("report"), "row_group", "column_group", "patients")


def blood_pressure_pivot(m: Model, start: DateLike, end: DateLike) -> DataFrame:
    """Gender by blood pressure reading, from inpatient visits."""
    readings = lookup_concepts(m.concept, BLOOD_PRESSURE, "reading").select("concept_id", "reading")
    inpatient = m.visit.where(live() & is_one_of("visit_type", ["IPD"])).select("visit_id")
    encounters = m.encounter.where(live()).join(inpatient, "visit_id", "left_semi").select("encounter_id")
    obs = (
        m.obs.where(live() & in_period("obs_datetime", start, end) & F.col("value_numeric").isNotNull())
        .join(readings, "concept_id")
        .join(encounters, "encounter_id", "left_semi")
        .join(_genders(m), "person_id")
    )
    return _patients("blood_pressure", obs, F.col("gender"), F.concat_ws(" ", "reading", shortest_decimal(F.col("value_numeric"))))


def visit_status_pivot(m: Model, start: DateLike, end: DateLike) -> DataFrame:
    """Gender by visit status, from outpatient and pharmacy visits that ended in the period."""
    status = first_live(F.col("attributes"), lambda a: norm(a["name"]) == norm_text("Visit Status"))["value_reference"]
    visits = m.visit.where(live() & is_one_of("visit_type", ["OPD", "Pharmacy"]) & in_period("date_stopped", start, end))
    visits = visits.select(F.col("patient_id").alias("person_id"), status.alias("status")).join(_genders(m), "person_id")
    return _patients("visits", visits, F.col("gender"), F.col("status"))


def programme_pivot(m: Model, start: DateLike, end: DateLike) -> DataFrame:
    """Gender by programme, from enrolments open in the period, with totals that count each patient once."""
    begun = F.to_date("date_enrolled") <= date_lit(end)
    open_ = F.col("date_completed").isNull() | (F.to_date("date_completed") >= date_lit(start))
    enrolled = m.patient_program.where(live() & begun & open_).select(F.col("patient_id").alias("person_id"), "program").join(_genders(m), "person_id")
    both = lambda c: F.explode(F.array(F.col(c), F.lit("Total")))
    cells = enrolled.distinct().select("person_id", "program", both("gender").alias("row_group")).withColumn("column_group", both("program"))
    return _patients("programmes", cells, F.col("row_group"), F.col("column_group"))


def lab_test_pivot(m: Model, start: DateLike, end: DateLike) -> DataFrame:
    """Laboratory test by gender, from new orders of the period."""
    orders = m.clinical_order.where(live() & is_one_of("order_type", ["Lab Order"]) & is_one_of("order_action", ["NEW"]) & in_period("date_created", start, end))
    orders = orders.select(F.col("patient_id").alias("person_id"), "concept_id").join(full_names(m.concept, "concept_id", "test"), "concept_id")
    return _patients("lab_tests", orders.join(_genders(m), "person_id"), F.col("test"), F.col("gender"))


def catalog_patient_pivots(m: Model, start: DateLike, end: DateLike) -> DataFrame:
    """All four pivots of a period: report, row_group, column_group and distinct patients."""
    return reduce(DataFrame.unionByName, [pivot(m, start, end) for pivot in (blood_pressure_pivot, visit_status_pivot, programme_pivot, lab_test_pivot)])


CATALOG_PATIENT_PIVOTS_SQL = """
WITH g AS (SELECT person_id AS pid, coalesce(upper(gender), 'UNKNOWN') AS gender FROM person WHERE NOT voided),
n AS (SELECT c.concept_id, lower(trim(u.name)) AS k FROM concept c, unnest(c.names) AS t(u) WHERE NOT coalesce(u.voided, false)),
full_name AS (SELECT c.concept_id, min(u.name) AS name FROM concept c, unnest(c.names) AS t(u)
  WHERE u.concept_name_type = 'FULLY_SPECIFIED' AND u.locale = 'en' AND NOT coalesce(u.voided, false) GROUP BY 1),
bp AS (SELECT gender AS r, CASE n.k WHEN 'systolic blood pressure' THEN 'Systolic' ELSE 'Diastolic' END || ' blood pressure ' ||
    regexp_replace(CAST(o.value_numeric AS VARCHAR), '\\.0$', '') AS c, pid
  FROM obs o JOIN n ON n.concept_id = o.concept_id AND n.k IN ('systolic blood pressure', 'diastolic blood pressure') JOIN g ON pid = o.person_id
  JOIN encounter e ON e.encounter_id = o.encounter_id AND NOT e.voided JOIN visit v ON v.visit_id = e.visit_id AND NOT v.voided AND lower(trim(v.visit_type)) = 'ipd'
  WHERE NOT o.voided AND o.value_numeric IS NOT NULL AND o.obs_datetime >= TIMESTAMP '{start}' AND o.obs_datetime < TIMESTAMP '{end}' + INTERVAL 1 DAY),
vs AS (SELECT gender AS r, list_filter(v.attributes, lambda a: lower(trim(a.name)) = 'visit status' AND NOT coalesce(a.voided, false))[1].value_reference AS c, pid
  FROM visit v JOIN g ON pid = v.patient_id WHERE NOT v.voided AND lower(trim(v.visit_type)) IN ('opd', 'pharmacy')
    AND v.date_stopped >= TIMESTAMP '{start}' AND v.date_stopped < TIMESTAMP '{end}' + INTERVAL 1 DAY),
pr AS (SELECT gender, program, pid FROM patient_program p JOIN g ON pid = p.patient_id WHERE NOT p.voided
    AND p.date_enrolled < TIMESTAMP '{end}' + INTERVAL 1 DAY AND (p.date_completed IS NULL OR p.date_completed >= TIMESTAMP '{start}')),
lt AS (SELECT f.name AS r, gender AS c, pid FROM clinical_order o JOIN g ON pid = o.patient_id JOIN full_name f USING (concept_id)
  WHERE NOT o.voided AND o.order_type = 'Lab Order' AND o.order_action = 'NEW' AND o.date_created >= TIMESTAMP '{start}' AND o.date_created < TIMESTAMP '{end}' + INTERVAL 1 DAY)
SELECT 'blood_pressure' AS report, r AS row_group, c AS column_group, count(DISTINCT pid) AS patients FROM bp GROUP BY ALL
UNION ALL SELECT 'visits', r, c, count(DISTINCT pid) FROM vs WHERE c IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'programmes', coalesce(gender, 'Total'), coalesce(program, 'Total'), count(DISTINCT pid) FROM pr GROUP BY CUBE (gender, program)
UNION ALL SELECT 'lab_tests', r, c, count(DISTINCT pid) FROM lt GROUP BY ALL
"""
