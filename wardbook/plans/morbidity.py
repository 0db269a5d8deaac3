"""Morbidity reports built on the diagnosis tree and on coded observation tallies."""

from __future__ import annotations

import datetime as dt
from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions.columns import (
    DateLike,
    completed_years,
    date_lit,
    in_period,
    iso,
    live,
    norm,
    norm_text,
    ts_lit,
)
from wardbook.operators import obs_tree
from wardbook.operators.concepts import concept_names, lookup_concepts, names_frame
from wardbook.sources.model import Model

DAY_COLUMNS = [f"day_{d}" for d in range(1, 32)]


def _diagnoses_on_visits(m: Model, start: DateLike, end: DateLike, visit_types: Sequence[str]) -> DataFrame:
    """Confirmed diagnoses dated in the period whose encounter belongs to a live visit of the types."""
    dx = obs_tree.confirmed_diagnoses(m, start, end)
    visits = m.visit.where(live())
    if visit_types:
        visits = visits.where(norm("visit_type").isin([norm_text(t) for t in visit_types]))
    enc_visit = m.encounter.select("encounter_id", "visit_id").join(visits.select("visit_id"), "visit_id", "left_semi")
    return dx.join(enc_visit.select("encounter_id"), "encounter_id", "left_semi")


def confirmed_diagnoses(m: Model) -> DataFrame:
    """Every confirmed, not ruled-out, not revised diagnosis in the observation tree."""
    return obs_tree.confirmed_diagnoses(m)


def diagnosis_list(m: Model) -> DataFrame:
    """Every recorded diagnosis with its certainty, order, ruled-out status and revision flag."""
    return obs_tree.diagnosis_list(m)


def diagnosis_counts(m: Model, start: DateLike, end: DateLike, visit_types: Sequence[str] = ()) -> DataFrame:
    """Confirmed diagnoses in the period by diagnosis and upper-cased gender."""
    dx = _diagnoses_on_visits(m, start, end, visit_types)
    people = m.person.select("person_id", F.upper("gender").alias("gender"))
    return (
        dx.join(people, "person_id", "left")
        .groupBy("diagnosis", "gender")
        .agg(F.count_distinct("obs_id").alias("diagnosis_count"))
    )


def morbidity_deaths(m: Model, start: DateLike, end: DateLike, visit_type: str = "OPD") -> DataFrame:
    """Per confirmed diagnosis on visits of one type: distinct patients flagged dead (any death date)."""
    dx = _diagnoses_on_visits(m, start, end, [visit_type])
    dead = m.person.where(F.col("dead")).select("person_id", F.lit(True).alias("is_dead"))
    return (
        dx.join(dead, "person_id", "left")
        .groupBy("diagnosis")
        .agg(F.count_distinct(F.when(F.col("is_dead"), F.col("person_id"))).alias("dead_patients"))
    )


def morbidity_referrals(m: Model, start: DateLike, end: DateLike, visit_type: str = "OPD") -> DataFrame:
    """Per confirmed diagnosis: distinct patients also referred in, and referred out, on such visits."""
    dx = _diagnoses_on_visits(m, start, end, [visit_type])
    visits = m.visit.where(live() & (norm("visit_type") == norm_text(visit_type))).select("visit_id")
    enc = m.encounter.select("encounter_id", "visit_id").join(visits, "visit_id", "left_semi").select("encounter_id")
    forms = lookup_concepts(m.concept, ["Refer In Details", "Referral Form"]).select("concept_id", "listed")
    referred = (
        m.obs.where(live() & in_period("obs_datetime", start, end))
        .select("person_id", "encounter_id", "concept_id")
        .join(forms, "concept_id")
        .join(enc, "encounter_id", "left_semi")
        .groupBy("person_id")
        .agg(
            F.bool_or(F.col("listed") == "Refer In Details").alias("ref_in"),
            F.bool_or(F.col("listed") == "Referral Form").alias("ref_out"),
        )
    )
    return (
        dx.join(referred, "person_id", "left")
        .groupBy("diagnosis")
        .agg(
            F.count_distinct(F.when(F.col("ref_in"), F.col("person_id"))).alias("referred_in"),
            F.count_distinct(F.when(F.col("ref_out"), F.col("person_id"))).alias("referred_out"),
        )
    )


def under_five_morbidity(m: Model, month: DateLike, diagnoses: Sequence[str], legacy: bool = False) -> DataFrame:
    """Monthly register of listed diagnoses among children under five, per day of the month.

    Every listed name found in the dictionary has a row, with zeros when no
    child had it; a ``Total`` row sums every column. With ``legacy`` the
    earlier register's figures are reproduced: the age test filters nothing,
    voided obs count, and the month's last day ends at its first instant.
    """
    first = dt.date.fromisoformat(iso(month)).replace(day=1)
    last = (first.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)
    spark = m.spark
    listed = names_frame(spark, diagnoses, "diagnosis")
    found = F.broadcast(concept_names(m.concept).join(F.broadcast(listed), "name_key"))
    coded = lookup_concepts(m.concept, ["Coded Diagnosis"]).select("concept_id")
    young = m.person.where(
        F.col("birthdate").isNotNull() & (completed_years(F.col("birthdate"), date_lit(first)) < 5)
    ).select("person_id")
    if legacy:
        dated = (F.col("obs_datetime") >= ts_lit(first.isoformat())) & (F.col("obs_datetime") <= ts_lit(last.isoformat()))
        chosen = m.obs.where(dated).join(coded, "concept_id", "left_semi")
    else:
        chosen = (
            m.obs.where(live() & in_period("obs_datetime", first, last))
            .join(coded, "concept_id", "left_semi")
            .join(young, "person_id", "left_semi")
        )
    obs = (
        chosen
        .select("obs_id", "value_coded", F.dayofmonth("obs_datetime").alias("day"))
        .distinct()
    )
    per_day = (
        obs.join(found.select(F.col("concept_id").alias("value_coded"), "diagnosis", "position"), "value_coded")
        .groupBy("diagnosis", "position")
        .pivot("day", list(range(1, 32)))
        .agg(F.count(F.lit(1)))
    )
    rows = (
        found.select("diagnosis", "position")
        .distinct()
        .join(per_day, ["diagnosis", "position"], "left")
        .select(
            "diagnosis",
            "position",
            *[F.coalesce(F.col(str(d)), F.lit(0)).cast("bigint").alias(f"day_{d}") for d in range(1, 32)],
        )
        .withColumn("total", sum((F.col(c) for c in DAY_COLUMNS), F.lit(0)).cast("bigint"))
    )
    total = rows.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in DAY_COLUMNS + ["total"]]
    ).select(F.lit("Total").alias("diagnosis"), F.lit(len(diagnoses) + 1).alias("position"), *DAY_COLUMNS, "total")
    return rows.unionByName(total).orderBy("position").drop("position")


# Age bands of the deliveries report, in days of age at the record (inclusive).
DELIVERY_BANDS = (("y15_19", 5114, 6940), ("y20_24", 6941, 8766), ("y25_49", 8767, 17897))


def deliveries_by_age(m: Model, start: DateLike, end: DateLike) -> DataFrame:
    """Post-partum records of women in the period by age band in days; no row when there are none."""
    record = lookup_concepts(m.concept, ["Immediate post partum record"]).select("concept_id")
    women = m.person.where(F.upper("gender") == "F").select("person_id", "birthdate")
    rows = (
        m.obs.where(live() & in_period("obs_datetime", start, end))
        .join(record, "concept_id", "left_semi")
        .join(women, "person_id")
        .select("obs_id", F.datediff(F.to_date("obs_datetime"), F.col("birthdate")).alias("age_days"))
        .where(F.col("age_days") < 17898)
    )
    counts = rows.agg(
        F.count(F.lit(1)).alias("n"),
        *[
            F.count_distinct(F.when(F.col("age_days").between(lo, hi), F.col("obs_id"))).alias(label)
            for label, lo, hi in DELIVERY_BANDS
        ],
    )
    return counts.where(F.col("n") > 0).select(
        F.lit("Number of deliveries").alias("label"), *[F.col(b[0]).cast("bigint") for b in DELIVERY_BANDS]
    )


# Question/answer pairs of the child welfare tally, in report order.
CHILD_WELFARE_PAIRS = (
    ("Visit kind", "New Visit"),
    ("Visit kind", "Re-Visit"),
    ("Weight category", "Underweight"),
    ("Weight category", "Overweight"),
    ("Height category", "Stunted"),
    ("Breastfeeding", "Exclusive breastfeeding"),
    ("Breastfeeding", "Partial breastfeeding"),
    ("Breastfeeding", "No breastfeeding"),
)
INJURY_PAIRS = (("Injury cause", "Road Traffic Accident"),) + CHILD_WELFARE_PAIRS


def coded_tally(m: Model, start: DateLike, end: DateLike, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Live obs in the period per listed (question, answer) pair; no row for a zero.

    One scan of obs joined to a broadcast spec of the pairs, instead of one
    scan per indicator.
    """
    spark = m.spark
    spec = spark.createDataFrame(
        [(i + 1, norm_text(q), norm_text(a), a) for i, (q, a) in enumerate(pairs)],
        "ordering int, q_key string, a_key string, label string",
    )
    names = concept_names(m.concept)
    spec_ids = F.broadcast(
        spec.join(names.select(F.col("concept_id").alias("q_id"), F.col("name_key").alias("q_key")), "q_key")
        .join(names.select(F.col("concept_id").alias("a_id"), F.col("name_key").alias("a_key")), "a_key")
        .select("q_id", "a_id", "label", "ordering")
        .distinct()
    )
    obs = m.obs.where(live() & in_period("obs_datetime", start, end)).select("obs_id", "concept_id", "value_coded")
    return (
        obs.join(spec_ids, (obs.concept_id == spec_ids.q_id) & (obs.value_coded == spec_ids.a_id))
        .groupBy("label", "ordering")
        .agg(F.count_distinct("obs_id").alias("obs_count"))
        .select("label", "obs_count", F.col("ordering").cast("int"))
    )


def child_welfare_tally(m: Model, start: DateLike, end: DateLike) -> DataFrame:
    """Child-welfare tally: new and repeat visits, under- and overweight, stunting and breastfeeding answers."""
    return coded_tally(m, start, end, CHILD_WELFARE_PAIRS)


def injury_tally(m: Model, start: DateLike, end: DateLike) -> DataFrame:
    """The child-welfare tally with road traffic accidents as its first line."""
    return coded_tally(m, start, end, INJURY_PAIRS)


# --- SQL statements of the same reports ---------------------------------------

_PERIOD = "{col} >= TIMESTAMP '{start}' AND {col} < TIMESTAMP '{end}' + INTERVAL 1 DAY"

CONFIRMED_SQL_CTE = """
ckeys AS (SELECT DISTINCT concept_id, lower(trim(u.name)) AS k FROM concept, unnest(names) AS t(u)
          WHERE NOT coalesce(u.voided, false)),
cdim AS (SELECT c.concept_id, c.class_name,
           (SELECT first(u.name ORDER BY NOT coalesce(u.locale_preferred, false), u.name)
            FROM unnest(c.names) AS t(u)
            WHERE u.concept_name_type = 'FULLY_SPECIFIED' AND u.locale = 'en' AND NOT coalesce(u.voided, false)) AS full_name
         FROM concept c),
lo AS (SELECT DISTINCT * FROM obs WHERE NOT voided),
grp AS (SELECT obs_id FROM lo WHERE concept_id IN (SELECT concept_id FROM ckeys WHERE k = 'visit diagnoses')),
kid AS (SELECT o.obs_group_id, q.k AS q, a.k AS a, o.obs_id, d.full_name AS answer_name
        FROM lo o JOIN ckeys q ON q.concept_id = o.concept_id
        LEFT JOIN ckeys a ON a.concept_id = o.value_coded
        LEFT JOIN cdim d ON d.concept_id = o.value_coded
        WHERE q.k IN ('diagnosis certainty', 'diagnosis status', 'diagnosis revised', 'diagnosis order')),
dx_all AS (
  SELECT o.obs_id, o.person_id, o.encounter_id, o.obs_datetime, o.value_coded AS diagnosis_id, d.full_name AS diagnosis,
         d.class_name,
         EXISTS (SELECT 1 FROM kid WHERE kid.obs_group_id = o.obs_group_id AND q = 'diagnosis certainty' AND a = 'confirmed') AS confirmed,
         EXISTS (SELECT 1 FROM kid WHERE kid.obs_group_id = o.obs_group_id AND q = 'diagnosis status' AND a = 'ruled out diagnosis') AS ruled_out,
         EXISTS (SELECT 1 FROM kid WHERE kid.obs_group_id = o.obs_group_id AND q = 'diagnosis revised' AND a = 'true') AS revised,
         (SELECT first(answer_name ORDER BY kid.obs_id DESC) FROM kid WHERE kid.obs_group_id = o.obs_group_id AND q = 'diagnosis certainty') AS certainty,
         (SELECT first(answer_name ORDER BY kid.obs_id DESC) FROM kid WHERE kid.obs_group_id = o.obs_group_id AND q = 'diagnosis order') AS diagnosis_order
  FROM lo o LEFT JOIN cdim d ON d.concept_id = o.value_coded
  WHERE o.concept_id IN (SELECT concept_id FROM ckeys WHERE k = 'coded diagnosis')
    AND o.obs_group_id IN (SELECT obs_id FROM grp)),
cdx AS (SELECT obs_id, person_id, encounter_id, obs_datetime, diagnosis_id, diagnosis FROM dx_all
        WHERE class_name = 'Diagnosis' AND confirmed AND NOT ruled_out AND NOT revised)
"""

CONFIRMED_DIAGNOSES_SQL = "WITH " + CONFIRMED_SQL_CTE + "SELECT * FROM cdx"

DIAGNOSIS_LIST_SQL = (
    "WITH "
    + CONFIRMED_SQL_CTE
    + """SELECT obs_id, person_id, encounter_id, obs_datetime, diagnosis, certainty, diagnosis_order, ruled_out, revised
FROM dx_all"""
)

_VISIT_DX = (
    """, vdx AS (
  SELECT cdx.* FROM cdx
  WHERE """
    + _PERIOD.replace("{col}", "cdx.obs_datetime")
    + """
    AND cdx.encounter_id IN (SELECT e.encounter_id FROM encounter e JOIN visit v ON v.visit_id = e.visit_id
                             WHERE NOT v.voided {visit_filter}))
"""
)

DIAGNOSIS_COUNTS_SQL = (
    "WITH "
    + CONFIRMED_SQL_CTE
    + _VISIT_DX
    + """SELECT vdx.diagnosis, upper(p.gender) AS gender, count(DISTINCT vdx.obs_id) AS diagnosis_count
FROM vdx LEFT JOIN person p ON p.person_id = vdx.person_id GROUP BY ALL"""
)

MORBIDITY_DEATHS_SQL = (
    "WITH "
    + CONFIRMED_SQL_CTE
    + _VISIT_DX
    + """SELECT vdx.diagnosis, count(DISTINCT CASE WHEN p.dead THEN vdx.person_id END) AS dead_patients
FROM vdx LEFT JOIN person p ON p.person_id = vdx.person_id GROUP BY ALL"""
)

MORBIDITY_REFERRALS_SQL = (
    "WITH "
    + CONFIRMED_SQL_CTE
    + _VISIT_DX
    + """, ref AS (
  SELECT o.person_id, k.k FROM obs o JOIN ckeys k ON k.concept_id = o.concept_id
  WHERE NOT o.voided AND k.k IN ('refer in details', 'referral form') AND """
    + _PERIOD.replace("{col}", "o.obs_datetime")
    + """
    AND o.encounter_id IN (SELECT e.encounter_id FROM encounter e JOIN visit v ON v.visit_id = e.visit_id
                           WHERE NOT v.voided {visit_filter}))
SELECT diagnosis,
  count(DISTINCT CASE WHEN person_id IN (SELECT person_id FROM ref WHERE k = 'refer in details') THEN person_id END) AS referred_in,
  count(DISTINCT CASE WHEN person_id IN (SELECT person_id FROM ref WHERE k = 'referral form') THEN person_id END) AS referred_out
FROM vdx GROUP BY diagnosis"""
)

UNDER_FIVE_MORBIDITY_SQL = (
    """
WITH ckeys AS (SELECT DISTINCT concept_id, lower(trim(u.name)) AS k FROM concept, unnest(names) AS t(u)
               WHERE NOT coalesce(u.voided, false)),
listed AS (SELECT * FROM (VALUES {listed_rows}) AS t(position, diagnosis)),
found AS (SELECT DISTINCT l.position, l.diagnosis, c.concept_id FROM listed l JOIN ckeys c ON c.k = lower(trim(l.diagnosis))),
o AS (SELECT DISTINCT o.obs_id, o.value_coded, extract(day FROM o.obs_datetime) AS d
      FROM obs o JOIN person p ON p.person_id = o.person_id
      WHERE NOT o.voided AND o.obs_datetime >= TIMESTAMP '{first}' AND o.obs_datetime < TIMESTAMP '{next_first}'
        AND o.concept_id IN (SELECT concept_id FROM ckeys WHERE k = 'coded diagnosis')
        AND p.birthdate IS NOT NULL
        AND floor(((year(DATE '{first}') * 10000 + month(DATE '{first}') * 100 + day(DATE '{first}'))
             - (year(p.birthdate) * 10000 + month(p.birthdate) * 100 + day(p.birthdate))) / 10000) < 5),
r AS (SELECT f.position, f.diagnosis, {day_cols}, count(o.obs_id) AS total
      FROM (SELECT DISTINCT position, diagnosis FROM found) f
      LEFT JOIN found f2 ON f2.position = f.position
      LEFT JOIN o ON o.value_coded = f2.concept_id
      GROUP BY f.position, f.diagnosis)
SELECT diagnosis, {day_names}, total FROM r
UNION ALL
SELECT 'Total', {day_sums}, coalesce(sum(total), 0) FROM r
"""
)


def under_five_sql(month: str, diagnoses: Sequence[str]) -> str:
    first = dt.date.fromisoformat(month).replace(day=1)
    next_first = (first.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    listed = ", ".join(f"({i + 1}, '{d.replace(chr(39), chr(39) * 2)}')" for i, d in enumerate(diagnoses))
    return UNDER_FIVE_MORBIDITY_SQL.format(
        listed_rows=listed,
        first=first.isoformat(),
        next_first=next_first.isoformat(),
        day_cols=", ".join(f"count(o.obs_id) FILTER (WHERE o.d = {d}) AS day_{d}" for d in range(1, 32)),
        day_names=", ".join(DAY_COLUMNS),
        day_sums=", ".join(f"coalesce(sum(day_{d}), 0)" for d in range(1, 32)),
    )


DELIVERIES_BY_AGE_SQL = (
    """
WITH ckeys AS (SELECT DISTINCT concept_id, lower(trim(u.name)) AS k FROM concept, unnest(names) AS t(u)
               WHERE NOT coalesce(u.voided, false)),
r AS (SELECT o.obs_id, date_diff('day', p.birthdate, CAST(o.obs_datetime AS DATE)) AS age
      FROM obs o JOIN person p ON p.person_id = o.person_id
      WHERE NOT o.voided AND upper(p.gender) = 'F' AND """
    + _PERIOD.replace("{col}", "o.obs_datetime")
    + """
        AND o.concept_id IN (SELECT concept_id FROM ckeys WHERE k = 'immediate post partum record')),
r2 AS (SELECT * FROM r WHERE age < 17898)
SELECT 'Number of deliveries' AS label,
  count(DISTINCT obs_id) FILTER (WHERE age BETWEEN 5114 AND 6940) AS y15_19,
  count(DISTINCT obs_id) FILTER (WHERE age BETWEEN 6941 AND 8766) AS y20_24,
  count(DISTINCT obs_id) FILTER (WHERE age BETWEEN 8767 AND 17897) AS y25_49
FROM r2 HAVING count(*) > 0
"""
)

CODED_TALLY_SQL = (
    """
WITH ckeys AS (SELECT DISTINCT concept_id, lower(trim(u.name)) AS k FROM concept, unnest(names) AS t(u)
               WHERE NOT coalesce(u.voided, false)),
spec AS (SELECT * FROM (VALUES {pairs}) AS t(ordering, q, a)),
ids AS (SELECT DISTINCT s.ordering, s.a AS label, q.concept_id AS q_id, a.concept_id AS a_id
        FROM spec s JOIN ckeys q ON q.k = lower(trim(s.q)) JOIN ckeys a ON a.k = lower(trim(s.a)))
SELECT ids.label, count(DISTINCT o.obs_id) AS obs_count, CAST(ids.ordering AS INTEGER) AS ordering
FROM obs o JOIN ids ON o.concept_id = ids.q_id AND o.value_coded = ids.a_id
WHERE NOT o.voided AND """
    + _PERIOD.replace("{col}", "o.obs_datetime")
    + """
GROUP BY ids.label, ids.ordering
"""
)


def coded_tally_sql(pairs: Sequence[tuple[str, str]]) -> str:
    rows = ", ".join(f"({i + 1}, '{q}', '{a}')" for i, (q, a) in enumerate(pairs))
    return CODED_TALLY_SQL.replace("{pairs}", rows)
