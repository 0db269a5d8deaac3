"""Infection control: weekly disease alerts and contacts on the wards."""

from __future__ import annotations

import datetime as dt
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardbook.functions.columns import DateLike, date_lit, in_period, iso, live, ts_lit
from wardbook.operators import obs_tree
from wardbook.operators.concepts import lookup_concepts
from wardbook.sources.model import Model

_FIRST_MONDAY = "1970-01-05"


def _week(day) -> Column:
    """Number of the week (Monday to Sunday) that a date lies in."""
    return F.floor(F.datediff(day, date_lit(_FIRST_MONDAY)) / 7).cast("bigint")


def outbreak_alerts(m: Model, start: DateLike, end: DateLike, weeks: int = 8, min_cases: int = 3) -> DataFrame:
    """Weeks in which a diagnosis was confirmed in clearly more patients than in the ``weeks`` before.

    Expected is the mean of the preceding weeks, the threshold two population
    standard deviations above it. Weeks without a case have no row: the window
    spans week numbers, so they add nothing to its sums but count in the divisor.
    Only weeks that begin in the period are reported; the history they are held
    against is read from before it.
    """
    earliest = dt.date.fromisoformat(iso(start)) - dt.timedelta(weeks=weeks)
    latest = dt.date.fromisoformat(iso(end)) + dt.timedelta(days=6)
    cases = (
        obs_tree.confirmed_diagnoses(m, earliest, latest)
        .groupBy("diagnosis_id", "diagnosis", _week(F.to_date("obs_datetime")).alias("week"))
        .agg(F.count_distinct("person_id").alias("cases"))
    )
    before = Window.partitionBy("diagnosis_id").orderBy("week").rangeBetween(-weeks, -1)
    total = F.coalesce(F.sum("cases").over(before), F.lit(0))
    squares = F.coalesce(F.sum(F.col("cases") * F.col("cases")).over(before), F.lit(0))
    week_start = F.date_add(date_lit(_FIRST_MONDAY), (7 * F.col("week")).cast("int"))
    return (
        cases.withColumns({"total": total, "squares": squares, "week_start": week_start})
        .withColumn("expected", F.col("total") / weeks)
        .withColumn("threshold", F.round(F.col("expected") + 2 * F.sqrt(weeks * F.col("squares") - F.col("total") * F.col("total")) / weeks, 6))
        .where(F.col("week_start").between(date_lit(start), date_lit(end)) & (F.col("cases") >= min_cases) & (F.col("cases") > F.col("threshold")))
        .select("diagnosis_id", "week_start", "diagnosis", "cases", "expected", "threshold")
    )


OUTBREAK_ALERTS_SQL = """
WITH n AS (SELECT c.concept_id, lower(trim(u.name)) AS k FROM concept c, unnest(c.names) AS t(u) WHERE NOT coalesce(u.voided, false)),
full_name AS (SELECT c.concept_id, min(u.name) AS diagnosis FROM concept c, unnest(c.names) AS t(u)
  WHERE u.concept_name_type = 'FULLY_SPECIFIED' AND u.locale = 'en' AND NOT coalesce(u.voided, false) GROUP BY 1),
o AS (SELECT * FROM obs WHERE NOT voided),
answered AS (SELECT DISTINCT o.obs_group_id, q.k AS question, a.k AS answer FROM o JOIN n q USING (concept_id) JOIN n a ON a.concept_id = o.value_coded),
dx AS (SELECT DISTINCT o.person_id, o.value_coded AS diagnosis_id, CAST(date_trunc('week', o.obs_datetime) AS DATE) AS w FROM o
  WHERE o.concept_id IN (SELECT concept_id FROM n WHERE k = 'coded diagnosis')
    AND o.value_coded IN (SELECT concept_id FROM concept WHERE class_name = 'Diagnosis')
    AND o.obs_group_id IN (SELECT obs_id FROM o JOIN n USING (concept_id) WHERE k = 'visit diagnoses')
    AND o.obs_group_id IN (SELECT obs_group_id FROM answered WHERE question = 'diagnosis certainty' AND answer = 'confirmed')
    AND NOT EXISTS (SELECT 1 FROM answered x WHERE x.obs_group_id = o.obs_group_id
      AND ((question = 'diagnosis status' AND answer = 'ruled out diagnosis') OR (question = 'diagnosis revised' AND answer = 'true')))),
cases AS (SELECT diagnosis_id, w, count(*) AS cases FROM dx GROUP BY ALL),
series AS (SELECT c.*, coalesce(p.cases, 0) AS earlier FROM cases c, generate_series(1, {weeks}) AS g(k)
  LEFT JOIN cases p ON p.diagnosis_id = c.diagnosis_id AND p.w = c.w - CAST(7 * k AS INTEGER))
SELECT diagnosis_id, w AS week_start, diagnosis, cases, avg(earlier) AS expected,
  round(avg(earlier) + 2 * stddev_pop(earlier), 6) AS threshold
FROM series LEFT JOIN full_name ON concept_id = diagnosis_id WHERE w BETWEEN DATE '{start}' AND DATE '{end}' AND cases >= {min_cases}
GROUP BY ALL HAVING cases > round(avg(earlier) + 2 * stddev_pop(earlier), 6)
"""


def _case_dates(m: Model, diagnoses: Sequence[str], start: DateLike, end: DateLike) -> DataFrame:
    """(patient_id, diagnosed_at) of live coded diagnoses of the listed concepts whose group doesn't rule them out."""
    question = lookup_concepts(m.concept, ["Coded Diagnosis"]).select("concept_id")
    listed = lookup_concepts(m.concept, diagnoses).select(F.col("concept_id").alias("value_coded"))
    ruled_out = lookup_concepts(m.concept, ["Ruled Out Diagnosis"]).select(F.col("concept_id").alias("value_coded"))
    groups = m.obs.where(live() & F.col("obs_group_id").isNotNull()).join(ruled_out, "value_coded", "left_semi").select("obs_group_id")
    found = m.obs.where(live() & in_period("obs_datetime", start, end)).join(question, "concept_id", "left_semi").join(listed, "value_coded", "left_semi")
    return found.join(groups, "obs_group_id", "left_anti").select(F.col("person_id").alias("patient_id"), F.col("obs_datetime").alias("diagnosed_at")).distinct()


def _time_in_wards(stays: DataFrame) -> DataFrame:
    """(patient_id, ward, times, week): all times of a patient in a ward, one row for each week they touch; no two of them overlap."""
    earlier = Window.partitionBy("patient_id", "ward").orderBy("a", "b").rowsBetween(Window.unboundedPreceding, -1)
    apart = stays.withColumn("a", F.greatest("a", F.max("b").over(earlier))).where("a < b")
    weeks = F.transform("times", lambda t: F.sequence(_week(F.to_date(t["a"])), _week(F.to_date(t["b"]))))
    return (
        apart.groupBy("patient_id", "ward")
        .agg(F.collect_list(F.struct("a", "b")).alias("times"))
        .withColumn("week", F.explode(F.array_distinct(F.flatten(weeks))))
    )


def ward_contacts(m: Model, diagnoses: Sequence[str], start: DateLike, end: DateLike, as_of: str = "2025-01-01 00:00:00") -> DataFrame:
    """Patients who lay in the same ward at the same time as a patient with one of ``diagnoses``, and for how long.

    Patients meet within one ward and week, each with all their times in that
    ward. Two that share several weeks are paired only in the week of their
    first contact, so every pair leaves the join as a finished row: the pairs,
    far more than the stays in a crowded ward, are never shuffled or sorted.
    """
    stays = (
        m.bed_stay.where(live())
        .join(m.bed.select("bed_id", "ward"), "bed_id")
        .select("patient_id", "ward", F.col("date_started").alias("a"), F.coalesce("date_stopped", ts_lit(as_of)).alias("b"))
        .where("a < b and ward is not null")
    )
    dates = _case_dates(m, diagnoses, start, end)
    cases = stays.join(dates, (stays.patient_id == dates.patient_id) & F.col("diagnosed_at").between(F.col("a"), F.col("b")), "left_semi")
    case = _time_in_wards(cases).select("ward", "week", F.col("patient_id").alias("case_patient_id"), F.col("times").alias("case_times"))
    overlap = lambda s, t: F.struct(F.greatest(s["a"], t["a"]).alias("a"), F.least(s["b"], t["b"]).alias("b"))
    overlaps = F.flatten(F.transform("case_times", lambda s: F.transform("times", lambda t: overlap(s, t))))
    length = lambda total, o: total + F.timestamp_diff("MICROSECOND", o["a"], o["b"])
    return (
        _time_in_wards(stays)
        .join(case, ["ward", "week"])
        .where("patient_id <> case_patient_id")
        .withColumn("together", F.filter(overlaps, lambda o: o["a"] < o["b"]))
        .where(F.col("week") == _week(F.to_date(F.array_min("together")["a"])))
        .select(
            "case_patient_id",
            F.col("patient_id").alias("contact_patient_id"),
            "ward",
            F.array_min("together")["a"].alias("first_contact"),
            F.array_max("together.b").alias("last_contact"),
            (F.aggregate("together", F.lit(0).cast("bigint"), length) / 3.6e9).alias("hours"),
        )
    )


WARD_CONTACTS_SQL = """
WITH n AS (SELECT c.concept_id, lower(trim(u.name)) AS k FROM concept c, unnest(c.names) AS t(u) WHERE NOT coalesce(u.voided, false)),
stays AS (SELECT s.bed_assignment_id AS id, s.patient_id AS p, b.ward, s.date_started AS a, coalesce(s.date_stopped, TIMESTAMP '{as_of}') AS b
          FROM bed_stay s JOIN bed b USING (bed_id) WHERE NOT s.voided),
cases AS (SELECT * FROM stays s WHERE EXISTS (SELECT 1 FROM obs o WHERE NOT o.voided AND o.person_id = s.p AND o.obs_datetime BETWEEN s.a AND s.b
  AND o.obs_datetime >= TIMESTAMP '{start}' AND o.obs_datetime < TIMESTAMP '{end}' + INTERVAL 1 DAY
  AND o.concept_id IN (SELECT concept_id FROM n WHERE k = 'coded diagnosis') AND o.value_coded IN (SELECT concept_id FROM n WHERE k IN ({diagnoses}))
  AND coalesce(o.obs_group_id, -1) NOT IN (SELECT obs_group_id FROM obs WHERE NOT voided AND obs_group_id IS NOT NULL
    AND value_coded IN (SELECT concept_id FROM n WHERE k = 'ruled out diagnosis')))),
x AS (SELECT c.p AS cp, s.p AS op, c.ward, greatest(c.a, s.a) AS a, least(c.b, s.b) AS b FROM cases c JOIN stays s ON s.ward = c.ward AND s.p <> c.p
      WHERE greatest(c.a, s.a) < least(c.b, s.b)),
y AS (SELECT *, greatest(a, max(b) OVER (PARTITION BY cp, op, ward ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS f FROM x)
SELECT cp AS case_patient_id, op AS contact_patient_id, ward, min(a) AS first_contact, max(b) AS last_contact,
  sum(greatest(0, epoch_us(b) - epoch_us(f))) / 3.6e9 AS hours
FROM y GROUP BY ALL
"""
