"""Visit reports: counts by type, residency cross-tabs, pivots and visit lists."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.functions.columns import (
    DateLike,
    completed_years,
    first_live,
    hospital_number,
    in_period,
    is_one_of,
    iso,
    live,
    norm,
    norm_text,
)
from wardbook.operators.concepts import full_names, lookup_concepts, role_lookup
from wardbook.operators.reporting import running_sum
from wardbook.sources.model import Model

# Display order of visit types in the visit count report; any other type ranks 7.
VISIT_TYPE_ORDER = {"OPD": 0, "Dental": 1, "NCD": 2, "Eye": 3, "ENT": 4, "Lab": 5, "Emergency": 6}
OTHER_VISIT_RANK, TOTAL_OPD_RANK, IPD_RANK = 7, 8, 9


def _rank_of(col):
    ranks = F.create_map(*[x for k, v in VISIT_TYPE_ORDER.items() for x in (F.lit(k), F.lit(v))])
    return (
        F.when(col == "IPD", F.lit(IPD_RANK))
        .otherwise(F.coalesce(F.try_element_at(ranks, col), F.lit(OTHER_VISIT_RANK)))
        .cast("int")
    )


def visit_counts(m: Model, start: DateLike, end: DateLike) -> DataFrame:
    """Live visits started in the period per visit type, in the hospital's display order.

    ``OPD`` is shown as ``General OPD``; a ``Total OPD`` row counts every
    visit that is not ``IPD`` and is present even when the period is empty.
    The per-type aggregate is computed once; the total is derived from it.
    """
    per_type = (
        m.visit.where(live() & in_period("date_started", start, end))
        .groupBy("visit_type")
        .agg(F.count(F.lit(1)).alias("visit_count"))
    )
    rows = per_type.select(
        F.when(F.col("visit_type") == "OPD", F.lit("General OPD")).otherwise(F.col("visit_type")).alias("visit"),
        "visit_count",
        _rank_of(F.col("visit_type")).alias("ordering"),
    )
    total = per_type.agg(
        F.coalesce(F.sum(F.when(F.col("visit_type") != "IPD", F.col("visit_count"))), F.lit(0))
        .cast("bigint")
        .alias("visit_count")
    ).select(F.lit("Total OPD").alias("visit"), "visit_count", F.lit(TOTAL_OPD_RANK).alias("ordering"))
    return rows.unionByName(total).orderBy("ordering", "visit")


VISIT_COUNTS_SQL = """
WITH v AS (
  SELECT visit_type, count(*) AS n FROM visit
  WHERE NOT voided AND date_started >= TIMESTAMP '{start}' AND date_started < TIMESTAMP '{end}' + INTERVAL 1 DAY
  GROUP BY visit_type)
SELECT CASE WHEN visit_type = 'OPD' THEN 'General OPD' ELSE visit_type END AS visit,
       n AS visit_count,
       CASE visit_type WHEN 'OPD' THEN 0 WHEN 'Dental' THEN 1 WHEN 'NCD' THEN 2 WHEN 'Eye' THEN 3
         WHEN 'ENT' THEN 4 WHEN 'Lab' THEN 5 WHEN 'Emergency' THEN 6 WHEN 'IPD' THEN 9 ELSE 7 END AS ordering
FROM v
UNION ALL
SELECT 'Total OPD', coalesce(sum(n) FILTER (WHERE visit_type <> 'IPD'), 0), 8 FROM v
"""


def ipd_opd_visit_counts(m: Model, start: DateLike, end: DateLike) -> DataFrame:
    """One row: live visits started in the period that are inpatient, and all others."""
    ipd = norm("visit_type") == "ipd"
    return m.visit.where(live() & in_period("date_started", start, end)).agg(
        F.count_if(ipd).alias("ipd_visits"), F.count_if(~ipd).alias("opd_visits")
    )


IPD_OPD_VISIT_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE lower(trim(visit_type)) = 'ipd') AS ipd_visits,
       count(*) FILTER (WHERE lower(trim(visit_type)) <> 'ipd') AS opd_visits
FROM visit
WHERE NOT voided AND date_started >= TIMESTAMP '{start}' AND date_started < TIMESTAMP '{end}' + INTERVAL 1 DAY
"""

# Residency answers of the residency cross-tabs, with their output columns.
RESIDENCY_COLUMNS = {
    "Citizen": "citizen",
    "Resident foreigner": "resident_foreigner",
    "Non-resident foreigner": "non_resident_foreigner",
}


def patient_residency(m: Model) -> DataFrame:
    """(person_id, residency) for persons whose first live residency value is a listed answer.

    The attribute holds a concept id as text; blank, non-numeric and unknown
    values give no row.
    """
    answers = lookup_concepts(m.concept, list(RESIDENCY_COLUMNS)).select(
        F.col("concept_id").alias("residency_id"),
        F.create_map(*[x for k, v in RESIDENCY_COLUMNS.items() for x in (F.lit(norm_text(k)), F.lit(v))])[
            norm(F.col("listed"))
        ].alias("residency"),
    )
    value = first_live(F.col("attributes"), lambda a: a["attribute_type"] == "Residency category")["value"]
    people = m.person.select(
        "person_id", "voided", F.trim(value).try_cast("bigint").alias("residency_id")
    ).where(F.col("residency_id").isNotNull())
    return people.join(answers, "residency_id").select("person_id", "residency", "voided")


def _residency_pivot(counted: DataFrame, distinct_patients: bool) -> DataFrame:
    agg = F.count_distinct("patient_id") if distinct_patients else F.count(F.lit(1))
    return (
        counted.groupBy("visit_type")
        .pivot("residency", list(RESIDENCY_COLUMNS.values()))
        .agg(agg)
        .select("visit_type", *[F.col(c).cast("bigint") for c in RESIDENCY_COLUMNS.values()])
    )


def visits_by_residency(m: Model, start: DateLike, end: DateLike) -> DataFrame:
    """Live visits of live persons started in the period, by visit type and residency.

    Cells with no visits are null; only visit types with a counted visit appear.
    """
    res = patient_residency(m).where(live()).drop("voided")
    visits = m.visit.where(live() & in_period("date_started", start, end)).select("patient_id", "visit_type")
    counted = visits.join(res.withColumnRenamed("person_id", "patient_id"), "patient_id")
    return _residency_pivot(counted, distinct_patients=False)


_RESIDENCY_SQL = """
res AS (
  SELECT p.person_id, p.voided, CASE lower(trim(n.name))
      WHEN 'citizen' THEN 'citizen' WHEN 'resident foreigner' THEN 'resident_foreigner'
      WHEN 'non-resident foreigner' THEN 'non_resident_foreigner' END AS residency
  FROM (SELECT person_id, voided,
          TRY_CAST(trim(list_filter(attributes, lambda a: a.attribute_type = 'Residency category' AND NOT coalesce(a.voided, false))[1].value) AS BIGINT) AS rid
        FROM person) p
  JOIN (SELECT DISTINCT concept_id, u.name FROM concept, unnest(names) AS t(u)
        WHERE NOT coalesce(u.voided, false)
          AND lower(trim(u.name)) IN ('citizen', 'resident foreigner', 'non-resident foreigner')) n
    ON n.concept_id = p.rid)
"""

VISITS_BY_RESIDENCY_SQL = (
    "WITH "
    + _RESIDENCY_SQL
    + """
SELECT v.visit_type,
  nullif(count(*) FILTER (WHERE residency = 'citizen'), 0) AS citizen,
  nullif(count(*) FILTER (WHERE residency = 'resident_foreigner'), 0) AS resident_foreigner,
  nullif(count(*) FILTER (WHERE residency = 'non_resident_foreigner'), 0) AS non_resident_foreigner
FROM visit v JOIN res ON res.person_id = v.patient_id AND NOT res.voided
WHERE NOT v.voided AND v.date_started >= TIMESTAMP '{start}' AND v.date_started < TIMESTAMP '{end}' + INTERVAL 1 DAY
GROUP BY v.visit_type
"""
)


def admissions_by_residency(m: Model, start: DateLike, end: DateLike) -> DataFrame:
    """Distinct admitted patients per visit type and residency.

    A patient counts when a live visit started in the period holds a live
    ``ADMISSION`` encounter. Only visit types with a counted patient appear.
    """
    admitted = (
        m.encounter.where(live() & (norm("encounter_type") == "admission"))
        .select("visit_id")
        .distinct()
    )
    visits = (
        m.visit.where(live() & in_period("date_started", start, end))
        .select("visit_id", "patient_id", "visit_type")
        .join(admitted, "visit_id", "left_semi")
    )
    res = patient_residency(m).drop("voided").withColumnRenamed("person_id", "patient_id")
    return _residency_pivot(visits.join(res, "patient_id"), distinct_patients=True)


ADMISSIONS_BY_RESIDENCY_SQL = (
    "WITH "
    + _RESIDENCY_SQL
    + """
, adm AS (
  SELECT DISTINCT v.visit_id, v.patient_id, v.visit_type FROM visit v
  WHERE NOT v.voided AND v.date_started >= TIMESTAMP '{start}' AND v.date_started < TIMESTAMP '{end}' + INTERVAL 1 DAY
    AND EXISTS (SELECT 1 FROM encounter e WHERE e.visit_id = v.visit_id AND NOT e.voided
                AND lower(trim(e.encounter_type)) = 'admission'))
SELECT a.visit_type,
  nullif(count(DISTINCT a.patient_id) FILTER (WHERE residency = 'citizen'), 0) AS citizen,
  nullif(count(DISTINCT a.patient_id) FILTER (WHERE residency = 'resident_foreigner'), 0) AS resident_foreigner,
  nullif(count(DISTINCT a.patient_id) FILTER (WHERE residency = 'non_resident_foreigner'), 0) AS non_resident_foreigner
FROM adm a JOIN res ON res.person_id = a.patient_id
GROUP BY a.visit_type
"""
)

GENDER_COLUMNS = ("M", "F", "O", "UNKNOWN")


def visit_type_gender_pivot(m: Model, start: DateLike, end: DateLike) -> DataFrame:
    """Distinct patients by visit type and gender, with margins from base rows.

    The margins are grouping sets over the (visit type, gender, patient)
    base rows, so a patient seen under two types counts once in the total.
    Cells with no patients are 0.
    """
    gender = F.coalesce(F.upper(F.col("gender")), F.lit("UNKNOWN"))
    base = (
        m.visit.where(live() & in_period("date_started", start, end))
        .select("patient_id", "visit_type")
        .join(m.person.select(F.col("person_id").alias("patient_id"), gender.alias("gender")), "patient_id", "left")
        .withColumn("gender", F.coalesce("gender", F.lit("UNKNOWN")))
        .distinct()
    )
    cells = base.cube("visit_type", "gender").agg(
        F.grouping("visit_type").alias("gv"),
        F.grouping("gender").alias("gg"),
        F.count_distinct("patient_id").alias("patients"),
    )
    labelled = cells.select(
        F.when(F.col("gv") == 1, F.lit("Total")).otherwise(F.col("visit_type")).alias("visit_type"),
        F.when(F.col("gg") == 1, F.lit("total")).otherwise(F.lower("gender")).alias("col"),
        "patients",
    )
    cols = [g.lower() for g in GENDER_COLUMNS] + ["total"]
    pivot = labelled.groupBy("visit_type").pivot("col", cols).agg(F.first("patients"))
    return pivot.select("visit_type", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


VISIT_TYPE_GENDER_PIVOT_SQL = """
WITH base AS (
  SELECT DISTINCT v.patient_id, v.visit_type, coalesce(upper(p.gender), 'UNKNOWN') AS gender
  FROM visit v LEFT JOIN person p ON p.person_id = v.patient_id
  WHERE NOT v.voided AND v.date_started >= TIMESTAMP '{start}' AND v.date_started < TIMESTAMP '{end}' + INTERVAL 1 DAY),
rows_ AS (SELECT visit_type AS k, * FROM base UNION ALL SELECT 'Total' AS k, * FROM base)
SELECT k AS visit_type,
  count(DISTINCT patient_id) FILTER (WHERE gender = 'M') AS m,
  count(DISTINCT patient_id) FILTER (WHERE gender = 'F') AS f,
  count(DISTINCT patient_id) FILTER (WHERE gender = 'O') AS o,
  count(DISTINCT patient_id) FILTER (WHERE gender = 'UNKNOWN') AS unknown,
  count(DISTINCT patient_id) AS total
FROM rows_ GROUP BY k
"""


def last_n_visits(m: Model, n: int = 5) -> DataFrame:
    """Each patient's newest ``n`` live visits, ranked from 1 (newest)."""
    w = Window.partitionBy("patient_id").orderBy(F.col("date_started").desc(), F.col("visit_id").desc())
    return (
        m.visit.where(live())
        .select("patient_id", "visit_id", "visit_type", "date_started", "date_stopped")
        .withColumn("visit_rank", F.row_number().over(w))
        .where(F.col("visit_rank") <= n)
    )


LAST_N_VISITS_SQL = """
SELECT * FROM (
  SELECT patient_id, visit_id, visit_type, date_started, date_stopped,
         CAST(row_number() OVER (PARTITION BY patient_id ORDER BY date_started DESC, visit_id DESC) AS INTEGER) AS visit_rank
  FROM visit WHERE NOT voided) WHERE visit_rank <= 5
"""


def active_patients(m: Model, location: str | None = None) -> DataFrame:
    """Live visits of live persons that are still open, optionally at one location."""
    v = m.visit.where(live() & F.col("date_stopped").isNull())
    if location is not None:
        v = v.where(F.lower("location") == location.lower())
    people = m.person.where(live()).select(F.col("person_id").alias("patient_id"))
    return v.join(people, "patient_id", "left_semi").select(
        "visit_id", "patient_id", "visit_type", "location", "date_started"
    )


ACTIVE_PATIENTS_SQL = """
SELECT v.visit_id, v.patient_id, v.visit_type, v.location, v.date_started
FROM visit v WHERE NOT v.voided AND v.date_stopped IS NULL
  AND EXISTS (SELECT 1 FROM person p WHERE p.person_id = v.patient_id AND NOT p.voided)
"""


def visit_line_list(
    m: Model,
    start: DateLike,
    end: DateLike,
    visit_types: Sequence[str] = (),
    date_field: str = "start",
    person_attributes: Sequence[str] = (),
    visit_attributes: Sequence[str] = (),
) -> DataFrame:
    """One row per live visit in the period with identity and chosen attributes.

    ``attrs`` maps each listed attribute name to the value of the first live
    person or visit attribute of that name; names without a value are absent.
    """
    col = "date_started" if date_field == "start" else "date_stopped"
    v = m.visit.where(live() & in_period(col, start, end))
    if visit_types:
        v = v.where(is_one_of("visit_type", visit_types))

    def attr_entries(attrs, names, key, value):
        entries = [
            F.struct(
                F.lit(name).alias("k"),
                first_live(attrs, lambda a, name=name: a[key] == name)[value].alias("v"),
            )
            for name in names
        ]
        return entries

    people = m.person.select(
        F.col("person_id").alias("patient_id"),
        hospital_number(F.col("identifiers"), trim=False).alias("hospital_number"),
        F.array(*attr_entries(F.col("attributes"), person_attributes, "attribute_type", "value")).alias("p_attrs")
        if person_attributes
        else F.array().cast("array<struct<k:string,v:string>>").alias("p_attrs"),
    )
    visit_entries = (
        F.array(*attr_entries(F.col("attributes"), visit_attributes, "name", "value_reference"))
        if visit_attributes
        else F.array().cast("array<struct<k:string,v:string>>")
    )
    joined = v.select(
        "visit_id", "patient_id", "visit_type", "date_started", "date_stopped", visit_entries.alias("v_attrs")
    ).join(people, "patient_id", "left")
    entries = F.filter(F.concat("p_attrs", "v_attrs"), lambda e: e["v"].isNotNull())
    # A name listed for both person and visit keeps the person's value.
    dedup = F.aggregate(
        entries,
        F.array().cast("array<struct<k:string,v:string>>"),
        lambda acc, e: F.when(F.exists(acc, lambda a: a["k"] == e["k"]), acc).otherwise(
            F.concat(acc, F.array(e))
        ),
    )
    return joined.select(
        "visit_id",
        "patient_id",
        "hospital_number",
        "visit_type",
        "date_started",
        "date_stopped",
        F.map_from_entries(dedup).alias("attrs"),
    )


def approx_distinct_patients_by_month(m: Model, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct patients per (month, visit type) over the whole visit history.

    HyperLogLog++ sketches are merged map-side, so a hot visit type or a
    prolific patient never concentrates rows in one task.
    """
    return (
        m.visit.where(live())
        .groupBy(F.trunc("date_started", "month").alias("month"), "visit_type")
        .agg(F.approx_count_distinct("patient_id", rsd=relative_error).cast("double").alias("patients"))
    )


APPROX_DISTINCT_PATIENTS_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', date_started) AS DATE) AS month, visit_type,
       CAST(count(DISTINCT patient_id) AS DOUBLE) AS patients
FROM visit WHERE NOT voided GROUP BY ALL
"""


def visit_line_list_sql(
    start: DateLike, end: DateLike, visit_types: Sequence[str], person_attributes: Sequence[str],
    visit_attributes: Sequence[str],
) -> str:
    """The visit line list (visits dated by start) as SQL over the raw tables (DuckDB dialect)."""
    def entry(name: str, source: str, key: str, value: str) -> str:
        return (
            f"{{'k': '{name}', 'v': list_filter({source}, lambda a: a.{key} = '{name}' "
            f"AND NOT coalesce(a.voided, false))[1].{value}}}"
        )

    entries = [entry(n, "p.attributes", "attribute_type", "value") for n in person_attributes] + [
        entry(n, "v.attributes", "name", "value_reference") for n in visit_attributes
    ]
    types = ", ".join(f"'{t.lower()}'" for t in visit_types)
    return f"""
SELECT v.visit_id, v.patient_id,
  list_filter(p.identifiers, lambda i: i.identifier_type = 'Hospital number' AND NOT coalesce(i.voided, false))[1].identifier AS hospital_number,
  v.visit_type, v.date_started, v.date_stopped,
  map_from_entries(list_transform(
    list_filter([{", ".join(entries)}], lambda e, i: e.v IS NOT NULL
      AND NOT list_contains(list_transform(list_slice([{", ".join(entries)}], 1, i - 1), lambda x: CASE WHEN x.v IS NOT NULL THEN x.k END), e.k)),
    lambda e: {{'key': e.k, 'value': e.v}})) AS attrs
FROM visit v LEFT JOIN person p ON p.person_id = v.patient_id
WHERE NOT v.voided AND lower(trim(v.visit_type)) IN ({types})
  AND v.date_started >= TIMESTAMP '{iso(start)}' AND v.date_started < TIMESTAMP '{iso(end)}' + INTERVAL 1 DAY
"""


def active_patients_by_provider(m: Model, provider_id: int | None = None, visit_types: Sequence[str] = ()) -> DataFrame:
    """Each clinician's own list: open visits of live patients in which they recorded an encounter.

    The visit shows under the provider's name and time of their latest encounter in it.
    """
    v = m.visit.where(live() & F.col("date_stopped").isNull())
    if visit_types:
        v = v.where(is_one_of("visit_type", visit_types))
    people = m.person.where(live()).select(F.col("person_id").alias("patient_id"))
    seen = m.encounter.where(live() & F.col("provider_id").isNotNull() & F.col("visit_id").isNotNull())
    if provider_id is not None:
        seen = seen.where(F.col("provider_id") == provider_id)
    v = v.join(people, "patient_id", "left_semi").select("visit_id", "patient_id", "visit_type", "location", "date_started")
    last = (
        seen.join(v.select("visit_id"), "visit_id", "left_semi")
        .groupBy("provider_id", "visit_id")
        .agg(F.max(F.struct("encounter_datetime", "encounter_id", "provider_name")).alias("e"))
    )
    return last.join(v, "visit_id").select(
        "provider_id", "visit_id", F.col("e.provider_name").alias("provider_name"), "patient_id", "visit_type", "location",
        "date_started", F.col("e.encounter_datetime").alias("last_seen"),
    )


ACTIVE_PATIENTS_BY_PROVIDER_SQL = """
SELECT e.provider_id, v.visit_id, e.provider_name, v.patient_id, v.visit_type, v.location, v.date_started, e.encounter_datetime AS last_seen
FROM visit v JOIN encounter e ON e.visit_id = v.visit_id AND NOT e.voided AND e.provider_id IS NOT NULL
WHERE NOT v.voided AND v.date_stopped IS NULL AND v.patient_id IN (SELECT person_id FROM person WHERE NOT voided)
QUALIFY row_number() OVER (PARTITION BY e.provider_id, v.visit_id ORDER BY e.encounter_datetime DESC, e.encounter_id DESC) = 1
"""


def outpatient_register(m: Model, visit_types: Sequence[str] = ("OPD",)) -> DataFrame:
    """The register books: every outpatient visit with its serial number of the year, attendance, diagnoses and drugs.

    Serial numbers run through a whole year. They are counted hour by hour and
    carried over by adding up the hours before, so no task sorts a year.
    """
    v = m.visit.where(live() & is_one_of("visit_type", visit_types)).select(
        "visit_id", F.year("date_started").alias("register_year"), "patient_id", "date_started"
    )
    first = Window.partitionBy("patient_id", "register_year").orderBy("date_started", "visit_id")
    v = v.withColumn("attendance", F.when(F.row_number().over(first) == 1, "new").otherwise("repeat"))
    v = running_sum(v, F.lit(1), ["date_started", "visit_id"], F.date_trunc("hour", "date_started"), "serial", within=["register_year"])

    people = m.person.where(live()).select(F.col("person_id").alias("patient_id"), F.upper("gender").alias("gender"), "birthdate")
    encounters = m.encounter.where(live()).join(v.select("visit_id"), "visit_id", "left_semi").select("encounter_id", "visit_id")
    roles = role_lookup(m.concept, {"Coded Diagnosis": "coded", "Diagnosis Status": "status"})
    ruled_out = lookup_concepts(m.concept, ["Ruled Out Diagnosis"]).select(F.col("concept_id").alias("value_coded"))
    answers = m.obs.where(live() & F.col("value_coded").isNotNull()).join(roles, "concept_id").select("encounter_id", "obs_group_id", "role", "value_coded")
    refuted = answers.where("role = 'status' and obs_group_id is not null").join(ruled_out, "value_coded", "left_semi").select("obs_group_id")
    names = full_names(m.concept, "value_coded", "name")
    found = answers.where("role = 'coded'").join(refuted, "obs_group_id", "left_anti").join(names, "value_coded").select("encounter_id", F.lit("diagnosis").alias("kind"), "name")
    drugs = m.clinical_order.where(live() & is_one_of("order_type", ["Drug Order"]) & (F.upper(F.trim("order_action")) != "DISCONTINUE")).select(
        "encounter_id", F.lit("drug").alias("kind"), F.trim("drug_order.drug").alias("name")
    )
    given = encounters.join(found.unionByName(drugs).where("trim(name) <> ''"), "encounter_id")
    listed = lambda kind: F.array_sort(F.collect_set(F.when(F.col("kind") == kind, F.col("name"))))
    given = given.groupBy("visit_id").agg(listed("diagnosis").alias("diagnoses"), listed("drug").alias("drugs"))
    none = F.array().cast("array<string>")
    return v.join(people, "patient_id", "left").join(given, "visit_id", "left").select(
        "visit_id", "register_year", "serial", "patient_id", "date_started", "attendance", "gender",
        completed_years(F.col("birthdate"), F.col("date_started")).alias("age_years"),
        F.coalesce("diagnoses", none).alias("diagnoses"), F.coalesce("drugs", none).alias("drugs"),
    )


OUTPATIENT_REGISTER_SQL = """
WITH n AS (SELECT c.concept_id, lower(trim(u.name)) AS k FROM concept c, unnest(c.names) AS t(u) WHERE NOT coalesce(u.voided, false)),
full_name AS (SELECT c.concept_id, min(u.name) AS name FROM concept c, unnest(c.names) AS t(u)
  WHERE u.concept_name_type = 'FULLY_SPECIFIED' AND u.locale = 'en' AND NOT coalesce(u.voided, false) GROUP BY 1),
v AS (SELECT visit_id, CAST(year(date_started) AS INTEGER) AS register_year, patient_id, date_started FROM visit WHERE NOT voided AND lower(trim(visit_type)) = 'opd'),
dx AS (SELECT e.visit_id, list_sort(list(DISTINCT f.name)) AS l FROM obs o JOIN encounter e ON e.encounter_id = o.encounter_id AND NOT e.voided
  JOIN full_name f ON f.concept_id = o.value_coded WHERE NOT o.voided AND trim(f.name) <> '' AND o.concept_id IN (SELECT concept_id FROM n WHERE k = 'coded diagnosis')
  AND NOT EXISTS (SELECT 1 FROM obs s WHERE NOT s.voided AND s.obs_group_id = o.obs_group_id AND s.concept_id IN (SELECT concept_id FROM n WHERE k = 'diagnosis status')
    AND s.value_coded IN (SELECT concept_id FROM n WHERE k = 'ruled out diagnosis')) GROUP BY 1),
rx AS (SELECT e.visit_id, list_sort(list(DISTINCT trim(o.drug_order.drug))) AS l FROM clinical_order o JOIN encounter e ON e.encounter_id = o.encounter_id AND NOT e.voided
  WHERE NOT o.voided AND o.order_type = 'Drug Order' AND o.order_action <> 'DISCONTINUE' AND trim(o.drug_order.drug) <> '' GROUP BY 1)
SELECT v.visit_id, register_year, row_number() OVER (PARTITION BY register_year ORDER BY date_started, v.visit_id) AS serial, patient_id, date_started,
  CASE WHEN row_number() OVER (PARTITION BY register_year, patient_id ORDER BY date_started, v.visit_id) = 1 THEN 'new' ELSE 'repeat' END AS attendance,
  upper(p.gender) AS gender, CAST(floor((year(date_started) * 10000 + month(date_started) * 100 + day(date_started)
    - year(birthdate) * 10000 - month(birthdate) * 100 - day(birthdate)) / 10000) AS INTEGER) AS age_years,
  coalesce(dx.l, []) AS diagnoses, coalesce(rx.l, []) AS drugs
FROM v LEFT JOIN person p ON p.person_id = v.patient_id AND NOT p.voided LEFT JOIN dx USING (visit_id) LEFT JOIN rx USING (visit_id)
"""
