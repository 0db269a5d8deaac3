"""Patient-chart panels computed for the whole population at once.

What a clinician's dashboard shows for one patient (growth chart, form
tables, flowsheets, history, discharge summary) is built here as one
distributed job over every patient. Values that would become a dynamic set
of columns are returned as ``map<string,string>`` (concept name to value),
so the schema never depends on the data.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions.columns import DateLike, completed_months, completed_years, live, norm, shortest_decimal, ts_text
from wardbook.operators import obs_tree
from wardbook.operators.concepts import concept_dimension, full_names, lookup_concepts
from wardbook.operators.order_log import drug_orders
from wardbook.operators.reporting import concat_distinct
from wardbook.operators.scope import EVERYTHING, Scope, scoped_obs
from wardbook.plans.observations import last_visits
from wardbook.sources.model import Model


def _valued(m: Model, obs: DataFrame) -> DataFrame:
    """Obs with ``concept`` (full name) and ``value`` as display text."""
    answers = F.broadcast(
        concept_dimension(m.concept).select(F.col("concept_id").alias("value_coded"), F.col("full_name").alias("answer"))
    )
    value = F.coalesce(
        F.col("answer"), shortest_decimal(F.col("value_numeric")), F.col("value_text"), ts_text(F.col("value_datetime"))
    )
    return (
        obs.join(answers, "value_coded", "left")
        .join(full_names(m.concept), "concept_id", "left")
        .withColumn("value", value)
    )


def _latest_map(rows: DataFrame, keys: Sequence[str], name_col: str = "concept") -> DataFrame:
    """Per group, a map from name to the value of its latest obs (ties: greater obs_id)."""
    named = rows.where(F.col(name_col).isNotNull())
    per_name = named.groupBy(*keys, name_col).agg(F.max(F.struct("obs_datetime", "obs_id", "value")).alias("o"))
    return per_name.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col(name_col), F.col("o.value")))).alias("values"),
        F.max("o.obs_datetime").alias("recorded_at"),
    )


# Percentile bands of the growth chart, from the lowest.
GROWTH_BANDS = ("below 3rd", "3rd-15th", "15th-50th", "50th-85th", "85th-97th", "above 97th")


def growth_percentiles(
    m: Model, concept: str = "Weight", n_visits: int | None = None, adult_months: int = 216
) -> DataFrame:
    """Each child's weight placed against the growth curve for gender and age, with its band.

    Age is whole months from birth, or days / 30 within the first month;
    the curve row used is the one for that age. Both sides get a discrete
    age key, so the lookup is an equi-join. Older children's weights, past
    the end of the curve, have no percentiles and no band.
    """
    age = F.col("age_months")
    key = F.when(age < 1, F.concat(F.lit("d"), F.round(age * 30).cast("int"))).otherwise(F.concat(F.lit("m"), F.floor(age).cast("int")))
    curve_keyed = F.broadcast(m.growth_reference.select(F.upper("gender").alias("gender"), key.alias("age_key"), "p3", "p15", "p50", "p85", "p97"))
    wanted = lookup_concepts(m.concept, [concept]).select("concept_id")
    obs = m.obs.where(live() & F.col("value_numeric").isNotNull()).join(wanted, "concept_id", "left_semi")
    if n_visits is not None:
        visits = last_visits(m, n_visits).withColumnRenamed("patient_id", "person_id")
        obs = obs.join(m.encounter.select("encounter_id", "visit_id"), "encounter_id").join(
            visits, ["visit_id", "person_id"], "left_semi"
        )
    people = m.person.where(live() & F.col("birthdate").isNotNull()).select(
        "person_id", F.upper("gender").alias("gender"), "birthdate"
    )
    day = F.to_date("obs_datetime")
    months = completed_months(F.col("birthdate"), day)
    days = F.datediff(day, F.col("birthdate"))
    aged = (
        obs.select("obs_id", "person_id", "obs_datetime", F.col("value_numeric").alias("weight"))
        .distinct()
        .join(people, "person_id")
        .withColumn("months", months)
        .where((F.col("months") >= 0) & (F.col("months") < adult_months))
        .withColumn(
            "age_months",
            F.when(F.col("months") < 1, F.round(days / 30.0, 3)).otherwise(F.col("months").cast("double")),
        )
        .withColumn(
            "age_key",
            F.when(F.col("months") < 1, F.concat(F.lit("d"), F.least(days, F.lit(29)).cast("string"))).otherwise(
                F.concat(F.lit("m"), F.col("months").cast("string"))
            ),
        )
    )
    w = F.col("weight")
    band = (
        F.when(w < F.col("p3"), GROWTH_BANDS[0])
        .when(w < F.col("p15"), GROWTH_BANDS[1])
        .when(w < F.col("p50"), GROWTH_BANDS[2])
        .when(w < F.col("p85"), GROWTH_BANDS[3])
        .when(w <= F.col("p97"), GROWTH_BANDS[4])
        .when(w > F.col("p97"), GROWTH_BANDS[5])
    )
    return aged.join(curve_keyed, ["gender", "age_key"], "left").select(
        "person_id", "obs_id", "obs_datetime", "gender", "age_months", "weight", "p3", "p15", "p50", "p85", "p97",
        band.alias("band"),
    )


def form_line_list(
    m: Model, start: DateLike, end: DateLike, form_names: Sequence[str] = (), scope: Scope = EVERYTHING
) -> DataFrame:
    """One row per filled form (encounter and form name) in the period, its questions as a map."""
    o = scoped_obs(m, start, end, scope).where(F.col("form_name").isNotNull())
    if form_names:
        o = o.where(norm("form_name").isin([f.strip().lower() for f in form_names]))
    rows = _valued(m, o).where(F.col("value").isNotNull())
    forms = _latest_map(rows, ["encounter_id", "person_id", "form_name"])
    return forms.join(m.encounter.select("encounter_id", "visit_id"), "encounter_id", "left").select(
        "encounter_id", "person_id", "visit_id", "form_name", F.col("recorded_at").alias("filled_at"), "values"
    )


def _template_leaves(
    m: Model, template: str, start: DateLike | None = None, end: DateLike | None = None, scope: Scope = EVERYTHING
) -> DataFrame:
    """Live obs below each live instance of a template concept (up to three levels), with the instance id.

    With a period, only instances recorded in it are expanded.
    """
    record = lookup_concepts(m.concept, [template]).select("concept_id")
    recorded = m.obs.where(live()) if start is None else scoped_obs(m, start, end, scope)
    instances = (
        recorded
        .join(record, "concept_id", "left_semi")
        .select(F.col("obs_id").alias("root_id"), F.col("obs_id").alias("instance_id"), F.col("person_id").alias("instance_person"),
                F.col("encounter_id").alias("instance_encounter"), F.col("obs_datetime").alias("instance_at"))
        .distinct()
    )
    return obs_tree.below(m, instances)


def obs_template_rows(m: Model, start: DateLike, end: DateLike, template: str, scope: Scope = EVERYTHING) -> DataFrame:
    """One row per template instance recorded in the period, its leaf values as a map."""
    leaves = _valued(m, _template_leaves(m, template, start, end, scope)).where(F.col("value").isNotNull())
    return _latest_map(leaves, ["instance_id", "instance_person", "instance_encounter", "instance_at"]).select(
        F.col("instance_id").alias("obs_id"),
        F.col("instance_person").alias("person_id"),
        F.col("instance_encounter").alias("encounter_id"),
        F.col("instance_at").alias("obs_datetime"),
        "values",
    )


def obs_to_obs_flowsheet(m: Model, template: str, group_by_concept: str, concepts: Sequence[str]) -> DataFrame:
    """Rows keyed by one child obs's value, with the listed sibling obs as a map.

    For each instance of ``template``: ``key`` is the value of its
    ``group_by_concept`` child; ``values`` maps each listed sibling concept
    to its latest value in the same instance.
    """
    leaves = _valued(m, _template_leaves(m, template)).where(F.col("value").isNotNull())
    key_ids = lookup_concepts(m.concept, [group_by_concept]).select("concept_id").withColumn("is_key", F.lit(True))
    listed = lookup_concepts(m.concept, concepts, "listed").select("concept_id", "listed")
    marked = leaves.join(key_ids, "concept_id", "left").join(listed, "concept_id", "left")
    keys = (
        marked.where(F.col("is_key"))
        .groupBy("instance_id")
        .agg(F.max(F.struct("obs_id", "value"))["value"].alias("key"))
    )
    siblings = _latest_map(
        marked.where(F.col("listed").isNotNull()), ["instance_id", "instance_person"], name_col="listed"
    )
    return keys.join(siblings, "instance_id", "left").select(
        F.col("instance_person").alias("person_id"), F.col("instance_id").alias("obs_group_id"), "key", "values"
    )


def obs_flowsheet(
    m: Model, concepts: Sequence[str], n_visits: int = 3, group_by: str = "encounter"
) -> DataFrame:
    """Per patient, encounters (or visits) of their last visits by concepts: obs, drugs and lab values.

    ``values`` maps each listed concept name to its latest value in the
    group; drug orders add ``drug: <name>`` entries with the dose, and lab
    results reached through the group's orders add ``lab: <test>`` entries.
    """
    visits = last_visits(m, n_visits)
    enc = m.encounter.where(live()).select("encounter_id", "visit_id", "encounter_datetime").join(visits, "visit_id")
    key = "encounter_id" if group_by == "encounter" else "visit_id"
    wanted = lookup_concepts(m.concept, concepts).select("concept_id")
    obs = _valued(
        m, m.obs.where(live()).join(wanted, "concept_id", "left_semi").join(enc.select("encounter_id", "visit_id", "patient_id"), "encounter_id")
    ).where(F.col("value").isNotNull())
    obs_rows = obs.select(F.col("patient_id"), F.col(key).alias("group_id"), "concept", "obs_datetime", "obs_id", "value")
    drugs = drug_orders(m).join(enc.select("encounter_id", "visit_id"), "encounter_id").select(
        "patient_id",
        F.col(key).alias("group_id"),
        F.concat(F.lit("drug: "), F.col("drug")).alias("concept"),
        F.col("date_activated").alias("obs_datetime"),
        F.col("order_id").alias("obs_id"),
        F.coalesce(shortest_decimal(F.col("dose")), F.lit("")).alias("value"),
    )
    labs = (
        m.clinical_order.where(live() & F.col("accession_number").isNotNull())
        .select("encounter_id", "accession_number")
        .join(enc.select("encounter_id", "visit_id", "patient_id"), "encounter_id")
        .join(m.lab_result.select("accession_number", "result_id", "test_name", "value", "last_updated"), "accession_number")
        .select(
            "patient_id",
            F.col(key).alias("group_id"),
            F.concat(F.lit("lab: "), F.col("test_name")).alias("concept"),
            F.col("last_updated").alias("obs_datetime"),
            F.col("result_id").alias("obs_id"),
            "value",
        )
    )
    grid = _latest_map(obs_rows.unionByName(drugs).unionByName(labs), ["patient_id", "group_id"])
    return grid.select(F.col("patient_id").alias("person_id"), F.lit(group_by).alias("group_by"), "group_id",
                       F.col("recorded_at").alias("last_recorded"), "values")


def patient_history(m: Model, n_visits: int = 5) -> DataFrame:
    """The chart's history panels in one long table: recent visits, forms, programmes, conditions, admissions.

    One row per entry: person_id, kind, item, started, stopped, detail.
    """
    visits = m.visit.where(live()).join(last_visits(m, n_visits), ["visit_id", "patient_id"], "left_semi")
    v = visits.select(
        F.col("patient_id").alias("person_id"), F.lit("visit").alias("kind"), F.col("visit_type").alias("item"),
        F.col("date_started").alias("started"), F.col("date_stopped").alias("stopped"),
        F.col("visit_id").cast("string").alias("detail"),
    )
    enc = m.encounter.where(live()).select("encounter_id", "visit_id").join(visits.select("visit_id"), "visit_id")
    forms = (
        m.obs.where(live() & F.col("form_name").isNotNull())
        .join(enc, "encounter_id")
        .groupBy("person_id", "form_name", "encounter_id")
        .agg(F.min("obs_datetime").alias("started"))
        .select(
            "person_id", F.lit("form").alias("kind"), F.col("form_name").alias("item"), "started",
            F.lit(None).cast("timestamp_ntz").alias("stopped"), F.col("encounter_id").cast("string").alias("detail"),
        )
    )
    programs = m.patient_program.where(live()).select(
        F.col("patient_id").alias("person_id"), F.lit("programme").alias("kind"), F.col("program").alias("item"),
        F.col("date_enrolled").alias("started"), F.col("date_completed").alias("stopped"),
        F.col("outcome").alias("detail"),
    )
    conditions = (
        obs_tree.confirmed_diagnoses(m)
        .groupBy("person_id", "diagnosis")
        .agg(F.min("obs_datetime").alias("started"), F.max("obs_datetime").alias("last_seen"))
        .select(
            "person_id", F.lit("condition").alias("kind"), F.col("diagnosis").alias("item"), "started",
            F.lit(None).cast("timestamp_ntz").alias("stopped"),
            F.date_format("last_seen", "yyyy-MM-dd").alias("detail"),
        )
    )
    etype = norm("encounter_type")
    admissions = (
        m.encounter.where(live() & etype.isin("admission", "discharge") & F.col("visit_id").isNotNull())
        .groupBy(F.col("patient_id").alias("person_id"), "visit_id")
        .agg(
            F.min(F.when(etype == "admission", F.col("encounter_datetime"))).alias("started"),
            F.max(F.when(etype == "discharge", F.col("encounter_datetime"))).alias("stopped"),
        )
        .where(F.col("started").isNotNull())
        .select(
            "person_id", F.lit("admission").alias("kind"), F.lit("Admission").alias("item"), "started", "stopped",
            F.col("visit_id").cast("string").alias("detail"),
        )
    )
    return v.unionByName(forms).unionByName(programs).unionByName(conditions).unionByName(admissions)


def discharge_summary(m: Model) -> DataFrame:
    """One row per admission: first and last weight, diagnoses, notes, lab results, drugs and advice.

    Every part is aggregated per visit on its own fact table (one pass each)
    and the parts are joined on visit_id; lists are sorted and bounded by
    what one stay recorded.
    """
    etype = norm("encounter_type")
    enc = m.encounter.where(live()).select("encounter_id", "visit_id", "encounter_datetime", etype.alias("etype"))
    stays = (
        enc.where(F.col("etype").isin("admission", "discharge") & F.col("visit_id").isNotNull())
        .groupBy("visit_id")
        .agg(
            F.min(F.when(F.col("etype") == "admission", F.col("encounter_datetime"))).alias("admitted_at"),
            F.max(F.when(F.col("etype") == "discharge", F.col("encounter_datetime"))).alias("discharged_at"),
        )
        .where(F.col("admitted_at").isNotNull())
        .join(m.visit.where(live()).select("visit_id", "patient_id"), "visit_id")
    )
    in_visit = enc.select("encounter_id", "visit_id")
    roles = lookup_concepts(m.concept, ["Weight", "Consultation Note", "Disposition Note"], "role").select(
        "concept_id", "role"
    )
    obs = m.obs.where(live()).join(roles, "concept_id").join(in_visit, "encounter_id")
    weights = (
        obs.where((F.col("role") == "Weight") & F.col("value_numeric").isNotNull())
        .groupBy("visit_id")
        .agg(
            F.min(F.struct("obs_datetime", "obs_id", "value_numeric"))["value_numeric"].alias("first_weight"),
            F.max(F.struct("obs_datetime", "obs_id", "value_numeric"))["value_numeric"].alias("last_weight"),
        )
    )
    notes = (
        obs.where(F.col("role").isin("Consultation Note", "Disposition Note") & F.col("value_text").isNotNull())
        .groupBy("visit_id")
        .agg(
            F.transform(
                F.array_sort(F.collect_set(F.when(F.col("role") == "Consultation Note", F.struct("obs_datetime", "obs_id", "value_text")))),
                lambda x: x["value_text"],
            ).alias("notes"),
            F.max(F.when(F.col("role") == "Disposition Note", F.struct("obs_datetime", "obs_id", "value_text")))["value_text"].alias("advice"),
        )
    )
    diagnoses = (
        obs_tree.confirmed_diagnoses(m)
        .join(in_visit, "encounter_id")
        .groupBy("visit_id")
        .agg(F.array_sort(F.collect_set("diagnosis")).alias("diagnoses"))
    )
    drugs = (
        drug_orders(m)
        .join(in_visit, "encounter_id")
        .groupBy("visit_id")
        .agg(F.array_sort(F.collect_set("drug")).alias("drugs"))
    )
    labs = (
        m.clinical_order.where(live() & F.col("accession_number").isNotNull())
        .select("encounter_id", "accession_number")
        .join(in_visit, "encounter_id")
        .join(m.lab_result.select("accession_number", "result_id", "test_name", "value", "abnormal"), "accession_number")
        .groupBy("visit_id")
        .agg(
            F.array_sort(F.collect_set(F.struct("test_name", "result_id", "value", "abnormal"))).alias("labs")
        )
    )
    return (
        stays.join(weights, "visit_id", "left")
        .join(diagnoses, "visit_id", "left")
        .join(notes, "visit_id", "left")
        .join(labs, "visit_id", "left")
        .join(drugs, "visit_id", "left")
        .select(
            "visit_id", "patient_id", "admitted_at", "discharged_at", "first_weight", "last_weight",
            F.coalesce("diagnoses", F.array().cast("array<string>")).alias("diagnoses"),
            F.coalesce("notes", F.array().cast("array<string>")).alias("notes"),
            "labs",
            F.coalesce("drugs", F.array().cast("array<string>")).alias("drugs"),
            "advice",
        )
    )


_VALUE_SQL = (
    "coalesce(a.full_name, CASE WHEN o.value_numeric IS NULL THEN NULL WHEN o.value_numeric = floor(o.value_numeric) "
    "AND abs(o.value_numeric) < 1e15 THEN CAST(CAST(o.value_numeric AS BIGINT) AS VARCHAR) "
    "ELSE CAST(o.value_numeric AS VARCHAR) END, o.value_text, strftime(o.value_datetime, '%Y-%m-%d %H:%M:%S'))"
)
_CDIM_SQL = """cdim AS (SELECT c.concept_id,
           (SELECT first(u.name ORDER BY NOT coalesce(u.locale_preferred, false), u.name) FROM unnest(c.names) AS t(u)
            WHERE u.concept_name_type = 'FULLY_SPECIFIED' AND u.locale = 'en' AND NOT coalesce(u.voided, false)) AS full_name
         FROM concept c)"""

FORM_LINE_LIST_SQL = (
    "WITH " + _CDIM_SQL + """,
r AS (SELECT o.encounter_id, o.person_id, o.form_name, n.full_name AS concept, o.obs_datetime, o.obs_id, """ + _VALUE_SQL + """ AS value
      FROM (SELECT DISTINCT * FROM obs) o LEFT JOIN cdim a ON a.concept_id = o.value_coded
      LEFT JOIN cdim n ON n.concept_id = o.concept_id
      WHERE NOT o.voided AND o.form_name IS NOT NULL AND lower(trim(o.form_name)) IN ({forms})
        AND o.obs_datetime >= TIMESTAMP '{start}' AND o.obs_datetime < TIMESTAMP '{end}' + INTERVAL 1 DAY),
v AS (SELECT * FROM r WHERE value IS NOT NULL AND concept IS NOT NULL),
top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY encounter_id, person_id, form_name, concept
                                            ORDER BY obs_datetime DESC, obs_id DESC) AS rn FROM v) WHERE rn = 1)
SELECT t.encounter_id, t.person_id, e.visit_id, t.form_name, max(t.obs_datetime) AS filled_at,
       map_from_entries(list({{'key': t.concept, 'value': t.value}})) AS "values"
FROM top t LEFT JOIN encounter e ON e.encounter_id = t.encounter_id
GROUP BY t.encounter_id, t.person_id, e.visit_id, t.form_name
"""
)

GROWTH_PERCENTILES_SQL = """
WITH curve AS (SELECT upper(gender) AS gender, p3, p15, p50, p85, p97,
                      CASE WHEN age_months < 1 THEN 'd' || CAST(round(age_months * 30) AS INTEGER) ELSE 'm' || CAST(floor(age_months) AS INTEGER) END AS age_key
               FROM growth_reference),
ck AS (SELECT DISTINCT concept_id FROM concept, unnest(names) AS t(u) WHERE NOT coalesce(u.voided, false) AND lower(trim(u.name)) = 'weight'),
w AS (SELECT DISTINCT o.obs_id, o.person_id, o.obs_datetime, o.value_numeric AS weight FROM obs o
      WHERE NOT o.voided AND o.value_numeric IS NOT NULL AND o.concept_id IN (SELECT concept_id FROM ck)),
a AS (SELECT w.*, upper(p.gender) AS gender, p.birthdate,
             CAST(12 * (year(w.obs_datetime) - year(p.birthdate)) + month(w.obs_datetime) - month(p.birthdate)
                  - CASE WHEN day(w.obs_datetime) < day(p.birthdate) THEN 1 ELSE 0 END AS INTEGER) AS months,
             date_diff('day', p.birthdate, CAST(w.obs_datetime AS DATE)) AS days
      FROM w JOIN person p ON p.person_id = w.person_id AND NOT p.voided AND p.birthdate IS NOT NULL)
SELECT a.person_id, a.obs_id, a.obs_datetime, a.gender,
       CASE WHEN months < 1 THEN round(days / 30.0, 3) ELSE CAST(months AS DOUBLE) END AS age_months,
       a.weight, c.p3, c.p15, c.p50, c.p85, c.p97,
       CASE WHEN a.weight < c.p3 THEN 'below 3rd' WHEN a.weight < c.p15 THEN '3rd-15th' WHEN a.weight < c.p50 THEN '15th-50th'
            WHEN a.weight < c.p85 THEN '50th-85th' WHEN a.weight <= c.p97 THEN '85th-97th' WHEN a.weight > c.p97 THEN 'above 97th' END AS band
FROM a LEFT JOIN curve c ON c.gender = a.gender
  AND c.age_key = CASE WHEN months < 1 THEN 'd' || least(days, 29) ELSE 'm' || months END
WHERE months >= 0 AND months < 216
"""

PATIENT_HISTORY_SQL = (
    """
WITH lv AS (SELECT * FROM (SELECT v.*, row_number() OVER (PARTITION BY patient_id ORDER BY date_started DESC, visit_id DESC) AS r
                           FROM visit v WHERE NOT voided) WHERE r <= {n_visits}),
ck AS (SELECT DISTINCT concept_id, lower(trim(u.name)) AS k FROM concept, unnest(names) AS t(u) WHERE NOT coalesce(u.voided, false)),
""" + _CDIM_SQL + """,
dcls AS (SELECT c.concept_id, c.class_name FROM concept c),
lo AS (SELECT DISTINCT o.*, k.k FROM obs o LEFT JOIN ck k ON k.concept_id = o.concept_id WHERE NOT o.voided),
dx AS (SELECT DISTINCT o.obs_id, o.person_id, o.obs_datetime, d.full_name AS diagnosis
       FROM lo o JOIN lo g ON g.obs_id = o.obs_group_id AND g.k = 'visit diagnoses'
       JOIN cdim d ON d.concept_id = o.value_coded JOIN dcls dc ON dc.concept_id = o.value_coded AND dc.class_name = 'Diagnosis'
       WHERE o.k = 'coded diagnosis'
         AND EXISTS (SELECT 1 FROM lo c JOIN ck a ON a.concept_id = c.value_coded
                     WHERE c.obs_group_id = g.obs_id AND c.k = 'diagnosis certainty' AND a.k = 'confirmed')
         AND NOT EXISTS (SELECT 1 FROM lo c JOIN ck a ON a.concept_id = c.value_coded
                         WHERE c.obs_group_id = g.obs_id AND ((c.k = 'diagnosis status' AND a.k = 'ruled out diagnosis')
                                                            OR (c.k = 'diagnosis revised' AND a.k = 'true'))))
SELECT patient_id AS person_id, 'visit' AS kind, visit_type AS item, date_started AS started, date_stopped AS stopped,
       CAST(visit_id AS VARCHAR) AS detail FROM lv
UNION ALL
SELECT o.person_id, 'form', o.form_name, min(o.obs_datetime), CAST(NULL AS TIMESTAMP), CAST(o.encounter_id AS VARCHAR)
FROM lo o JOIN encounter e ON e.encounter_id = o.encounter_id AND NOT e.voided JOIN lv ON lv.visit_id = e.visit_id
WHERE o.form_name IS NOT NULL GROUP BY o.person_id, o.form_name, o.encounter_id
UNION ALL
SELECT patient_id, 'programme', program, date_enrolled, date_completed, outcome FROM patient_program WHERE NOT voided
UNION ALL
SELECT person_id, 'condition', diagnosis, min(obs_datetime), CAST(NULL AS TIMESTAMP), strftime(max(obs_datetime), '%Y-%m-%d')
FROM dx GROUP BY person_id, diagnosis
UNION ALL
SELECT person_id, 'admission', 'Admission', started, stopped, CAST(visit_id AS VARCHAR) FROM (
  SELECT patient_id AS person_id, visit_id,
         min(encounter_datetime) FILTER (WHERE lower(trim(encounter_type)) = 'admission') AS started,
         max(encounter_datetime) FILTER (WHERE lower(trim(encounter_type)) = 'discharge') AS stopped
  FROM encounter WHERE NOT voided AND lower(trim(encounter_type)) IN ('admission', 'discharge') AND visit_id IS NOT NULL
  GROUP BY patient_id, visit_id) WHERE started IS NOT NULL
"""
)

_TEMPLATE_SQL = (
    """ck AS (SELECT DISTINCT concept_id, lower(trim(u.name)) AS k FROM concept, unnest(names) AS t(u) WHERE NOT coalesce(u.voided, false)),
""" + _CDIM_SQL + """,
lo AS (SELECT DISTINCT * FROM obs WHERE NOT voided),
inst AS (SELECT DISTINCT obs_id AS instance_id, person_id AS instance_person, encounter_id AS instance_encounter,
                obs_datetime AS instance_at FROM lo
         WHERE concept_id IN (SELECT concept_id FROM ck WHERE k = lower('{template}')) {instance_filter}),
ch AS (SELECT DISTINCT obs_id, obs_group_id FROM lo WHERE obs_group_id IS NOT NULL),
l1 AS (SELECT i.instance_id, c.obs_id FROM inst i JOIN ch c ON c.obs_group_id = i.instance_id),
l2 AS (SELECT l1.instance_id, c.obs_id FROM l1 JOIN ch c ON c.obs_group_id = l1.obs_id),
l3 AS (SELECT l2.instance_id, c.obs_id FROM l2 JOIN ch c ON c.obs_group_id = l2.obs_id),
below AS (SELECT * FROM l1 UNION SELECT * FROM l2 UNION SELECT * FROM l3),
leaves AS (SELECT i.*, o.obs_id, o.obs_datetime, o.concept_id, n.full_name AS concept, """ + _VALUE_SQL + """ AS value
           FROM below b JOIN inst i ON i.instance_id = b.instance_id JOIN lo o ON o.obs_id = b.obs_id
           LEFT JOIN cdim a ON a.concept_id = o.value_coded LEFT JOIN cdim n ON n.concept_id = o.concept_id)
"""
)

OBS_TEMPLATE_ROWS_SQL = (
    "WITH " + _TEMPLATE_SQL + """,
top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY instance_id, concept ORDER BY obs_datetime DESC, obs_id DESC) AS rn
                       FROM leaves WHERE value IS NOT NULL AND concept IS NOT NULL) WHERE rn = 1)
SELECT instance_id AS obs_id, instance_person AS person_id, instance_encounter AS encounter_id, instance_at AS obs_datetime,
       map_from_entries(list({{'key': concept, 'value': value}})) AS "values"
FROM top GROUP BY ALL
"""
)

OBS_TO_OBS_FLOWSHEET_SQL = (
    "WITH " + _TEMPLATE_SQL + """,
v AS (SELECT * FROM leaves WHERE value IS NOT NULL),
keys AS (SELECT instance_id, first(value ORDER BY obs_id DESC) AS key FROM v
         WHERE concept_id IN (SELECT concept_id FROM ck WHERE k = lower('{group_by}')) GROUP BY instance_id),
listed AS (SELECT * FROM (VALUES {listed_rows}) AS t(listed)),
lc AS (SELECT DISTINCT ck.concept_id, l.listed FROM ck JOIN listed l ON ck.k = lower(trim(l.listed))),
sib AS (SELECT * FROM (SELECT v.instance_id, v.instance_person, lc.listed, v.value,
                              row_number() OVER (PARTITION BY v.instance_id, lc.listed ORDER BY v.obs_datetime DESC, v.obs_id DESC) AS rn
                       FROM v JOIN lc ON lc.concept_id = v.concept_id) WHERE rn = 1),
maps AS (SELECT instance_id, instance_person, map_from_entries(list({{'key': listed, 'value': value}})) AS "values"
         FROM sib GROUP BY ALL)
SELECT m.instance_person AS person_id, k.instance_id AS obs_group_id, k.key, m."values"
FROM keys k LEFT JOIN maps m ON m.instance_id = k.instance_id
"""
)

OBS_FLOWSHEET_SQL = (
    "WITH " + _CDIM_SQL + """,
ck AS (SELECT DISTINCT concept_id, lower(trim(u.name)) AS k FROM concept, unnest(names) AS t(u) WHERE NOT coalesce(u.voided, false)),
lv AS (SELECT visit_id, patient_id FROM (SELECT visit_id, patient_id,
         row_number() OVER (PARTITION BY patient_id ORDER BY date_started DESC, visit_id DESC) AS r
       FROM visit WHERE NOT voided) WHERE r <= {n_visits}),
enc AS (SELECT e.encounter_id, e.visit_id, lv.patient_id FROM encounter e JOIN lv ON lv.visit_id = e.visit_id WHERE NOT e.voided),
disc AS (SELECT previous_order_id AS order_id, min(CAST(date_created AS DATE)) AS d FROM clinical_order
         WHERE NOT voided AND upper(trim(order_action)) = 'DISCONTINUE' AND previous_order_id IS NOT NULL GROUP BY 1),
o1 AS (SELECT enc.patient_id, enc.encounter_id AS group_id, n.full_name AS concept, o.obs_datetime, o.obs_id, """ + _VALUE_SQL + """ AS value
       FROM (SELECT DISTINCT * FROM obs) o JOIN enc ON enc.encounter_id = o.encounter_id
       LEFT JOIN cdim a ON a.concept_id = o.value_coded LEFT JOIN cdim n ON n.concept_id = o.concept_id
       WHERE NOT o.voided AND o.concept_id IN (SELECT concept_id FROM ck WHERE k IN ({concept_keys}))),
o2 AS (SELECT o.patient_id, o.encounter_id AS group_id, 'drug: ' || o.drug_order.drug AS concept, o.date_activated AS obs_datetime,
              o.order_id AS obs_id,
              coalesce(CASE WHEN o.drug_order.dose IS NULL THEN NULL WHEN o.drug_order.dose = floor(o.drug_order.dose)
                       AND abs(o.drug_order.dose) < 1e15 THEN CAST(CAST(o.drug_order.dose AS BIGINT) AS VARCHAR)
                       ELSE CAST(o.drug_order.dose AS VARCHAR) END, '') AS value
       FROM clinical_order o JOIN enc ON enc.encounter_id = o.encounter_id
       WHERE NOT o.voided AND lower(trim(o.order_type)) = 'drug order' AND upper(trim(o.order_action)) = 'NEW'),
o3 AS (SELECT enc.patient_id, enc.encounter_id AS group_id, 'lab: ' || r.test_name AS concept, r.last_updated AS obs_datetime,
              r.result_id AS obs_id, r.value
       FROM clinical_order o JOIN enc ON enc.encounter_id = o.encounter_id
       JOIN lab_result r ON r.accession_number = o.accession_number
       WHERE NOT o.voided AND o.accession_number IS NOT NULL),
u AS (SELECT * FROM o1 WHERE value IS NOT NULL UNION ALL SELECT * FROM o2 UNION ALL SELECT * FROM o3),
top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY patient_id, group_id, concept ORDER BY obs_datetime DESC, obs_id DESC) AS rn
                       FROM u WHERE concept IS NOT NULL) WHERE rn = 1)
SELECT patient_id AS person_id, 'encounter' AS group_by, group_id, max(obs_datetime) AS last_recorded,
       map_from_entries(list({{'key': concept, 'value': value}})) AS "values"
FROM top GROUP BY patient_id, group_id
"""
)

DISCHARGE_SUMMARY_SQL = (
    "WITH " + _CDIM_SQL + """,
ck AS (SELECT DISTINCT concept_id, lower(trim(u.name)) AS k FROM concept, unnest(names) AS t(u) WHERE NOT coalesce(u.voided, false)),
e AS (SELECT encounter_id, visit_id, encounter_datetime, lower(trim(encounter_type)) AS et FROM encounter WHERE NOT voided),
stays AS (SELECT s.*, v.patient_id FROM (
            SELECT visit_id, min(encounter_datetime) FILTER (WHERE et = 'admission') AS admitted_at,
                   max(encounter_datetime) FILTER (WHERE et = 'discharge') AS discharged_at
            FROM e WHERE et IN ('admission', 'discharge') AND visit_id IS NOT NULL GROUP BY visit_id) s
          JOIN visit v ON v.visit_id = s.visit_id AND NOT v.voided WHERE s.admitted_at IS NOT NULL),
lo AS (SELECT DISTINCT o.*, k.k, e.visit_id FROM obs o JOIN ck k ON k.concept_id = o.concept_id
       JOIN e ON e.encounter_id = o.encounter_id WHERE NOT o.voided),
w AS (SELECT visit_id, first(value_numeric ORDER BY obs_datetime, obs_id) AS first_weight,
             first(value_numeric ORDER BY obs_datetime DESC, obs_id DESC) AS last_weight
      FROM lo WHERE k = 'weight' AND value_numeric IS NOT NULL GROUP BY visit_id),
nt AS (SELECT visit_id,
         list(value_text ORDER BY obs_datetime, obs_id) FILTER (WHERE k = 'consultation note') AS notes,
         first(value_text ORDER BY obs_datetime DESC, obs_id DESC) FILTER (WHERE k = 'disposition note') AS advice
       FROM lo WHERE k IN ('consultation note', 'disposition note') AND value_text IS NOT NULL GROUP BY visit_id),
dx AS (SELECT o.visit_id, list(DISTINCT d.full_name ORDER BY d.full_name) AS diagnoses
       FROM lo o JOIN lo g ON g.obs_id = o.obs_group_id AND g.k = 'visit diagnoses'
       JOIN cdim d ON d.concept_id = o.value_coded
       JOIN concept dc ON dc.concept_id = o.value_coded AND dc.class_name = 'Diagnosis'
       WHERE o.k = 'coded diagnosis'
         AND EXISTS (SELECT 1 FROM lo c JOIN ck a ON a.concept_id = c.value_coded
                     WHERE c.obs_group_id = g.obs_id AND c.k = 'diagnosis certainty' AND a.k = 'confirmed')
         AND NOT EXISTS (SELECT 1 FROM lo c JOIN ck a ON a.concept_id = c.value_coded
                         WHERE c.obs_group_id = g.obs_id AND ((c.k = 'diagnosis status' AND a.k = 'ruled out diagnosis')
                                                            OR (c.k = 'diagnosis revised' AND a.k = 'true')))
       GROUP BY o.visit_id),
dr AS (SELECT e.visit_id, list(DISTINCT o.drug_order.drug ORDER BY o.drug_order.drug) AS drugs
       FROM clinical_order o JOIN e ON e.encounter_id = o.encounter_id
       WHERE NOT o.voided AND lower(trim(o.order_type)) = 'drug order' AND upper(trim(o.order_action)) = 'NEW'
         AND o.drug_order.drug IS NOT NULL
       GROUP BY e.visit_id),
lb AS (SELECT visit_id, list(DISTINCT {{'test_name': test_name, 'result_id': result_id, 'value': value, 'abnormal': abnormal}}
                             ORDER BY {{'test_name': test_name, 'result_id': result_id, 'value': value, 'abnormal': abnormal}}) AS labs
       FROM (SELECT DISTINCT e.visit_id, r.test_name, r.result_id, r.value, r.abnormal FROM clinical_order o
             JOIN e ON e.encounter_id = o.encounter_id JOIN lab_result r ON r.accession_number = o.accession_number
             WHERE NOT o.voided AND o.accession_number IS NOT NULL) GROUP BY visit_id)
SELECT s.visit_id, s.patient_id, s.admitted_at, s.discharged_at, w.first_weight, w.last_weight,
       coalesce(dx.diagnoses, []) AS diagnoses, coalesce(nt.notes, []) AS notes, lb.labs, coalesce(dr.drugs, []) AS drugs,
       nt.advice
FROM stays s LEFT JOIN w ON w.visit_id = s.visit_id LEFT JOIN dx ON dx.visit_id = s.visit_id
LEFT JOIN nt ON nt.visit_id = s.visit_id LEFT JOIN lb ON lb.visit_id = s.visit_id LEFT JOIN dr ON dr.visit_id = s.visit_id
"""
)


def concept_set_forms(
    m: Model, start: DateLike, end: DateLike, forms: Sequence[str] = (), scope: Scope = EVERYTHING, short_names: bool = False
) -> DataFrame:
    """Line list of the forms filled in a period, each read through its observation tree.

    A form is a top-level observation of a listed concept, or of any concept with
    members when none is listed. ``answers`` maps each question below it to its
    distinct values, in the order they were recorded. Once the answers are
    dealt out by form, all further grouping stays where the form is.
    """
    if forms:
        listed = lookup_concepts(m.concept, forms).select("concept_id")
    else:
        listed = m.concept.where(F.size("set_members") > 0).select("concept_id")
    filled = (
        scoped_obs(m, start, end, scope)
        .where(F.col("obs_group_id").isNull())
        .join(F.broadcast(listed), "concept_id", "left_semi")
        .select("obs_id", "concept_id", "obs_datetime", "person_id", "encounter_id")
        .dropDuplicates(["obs_id"])
    )
    answers = F.broadcast(concept_dimension(m.concept).select(F.col("concept_id").alias("value_coded"), F.col("full_name").alias("answer")))
    value = F.coalesce(shortest_decimal(F.col("value_numeric")), "answer", "value_text", ts_text(F.col("value_datetime")))
    rows = (
        obs_tree.below(m, filled.select(F.col("obs_id").alias("root_id")))
        .join(answers, "value_coded", "left")
        .join(full_names(m.concept, "concept_id", "question", short_names), "concept_id")
        .select("root_id", "question", value.alias("value"), "obs_id")
        .where("question is not null and value is not null")
        .repartition("root_id")
    )
    in_order = concat_distinct(F.col("value"), F.col("obs_id"), ", ")
    found = (
        rows.groupBy("root_id", "question").agg(in_order.alias("value"))
        .groupBy("root_id").agg(F.map_from_entries(F.collect_list(F.struct("question", "value"))).alias("answers"))
        .withColumnRenamed("root_id", "obs_id")
    )
    people = m.person.select("person_id", F.upper("gender").alias("gender"), "birthdate")
    visits = m.encounter.select("encounter_id", "visit_id", "provider_name").join(m.visit.select("visit_id", "visit_type"), "visit_id", "left")
    return (
        filled.join(full_names(m.concept, "concept_id", "form"), "concept_id", "left")
        .join(people, "person_id", "left")
        .join(visits, "encounter_id", "left")
        .join(found, "obs_id", "left")
        .select(
            "obs_id", "form", "obs_datetime", "person_id", "gender", completed_years(F.col("birthdate"), F.col("obs_datetime")).alias("age_years"),
            "visit_id", "visit_type", "provider_name", F.coalesce("answers", F.create_map().cast("map<string,string>")).alias("answers"),
        )
    )


CONCEPT_SET_FORMS_SQL = """
WITH full_name AS (SELECT c.concept_id, min(u.name) AS name FROM concept c, unnest(c.names) AS t(u)
  WHERE u.concept_name_type = 'FULLY_SPECIFIED' AND u.locale = 'en' AND NOT coalesce(u.voided, false) GROUP BY 1),
o AS (SELECT DISTINCT obs_id, person_id, encounter_id, concept_id, obs_group_id, obs_datetime, value_coded, value_numeric, value_text, value_datetime FROM obs WHERE NOT voided),
f AS (SELECT * FROM o WHERE obs_group_id IS NULL AND obs_datetime >= TIMESTAMP '{start}' AND obs_datetime < TIMESTAMP '{end}' + INTERVAL 1 DAY
  AND concept_id IN (SELECT concept_id FROM concept WHERE len(set_members) > 0)),
l1 AS (SELECT f.obs_id AS root, o.* FROM f JOIN o ON o.obs_group_id = f.obs_id),
l2 AS (SELECT l1.root, o.* FROM l1 JOIN o ON o.obs_group_id = l1.obs_id),
l3 AS (SELECT l2.root, o.* FROM l2 JOIN o ON o.obs_group_id = l2.obs_id),
v AS (SELECT x.root, q.name AS question, x.obs_id, coalesce(regexp_replace(CAST(x.value_numeric AS VARCHAR), '\\.0$', ''), a.name, x.value_text,
    strftime(x.value_datetime, '%Y-%m-%d %H:%M:%S')) AS value
  FROM (SELECT * FROM l1 UNION ALL SELECT * FROM l2 UNION ALL SELECT * FROM l3) x JOIN full_name q ON q.concept_id = x.concept_id LEFT JOIN full_name a ON a.concept_id = x.value_coded),
d AS (SELECT root, question, value, min(obs_id) AS first_id FROM v WHERE value IS NOT NULL GROUP BY ALL),
j AS (SELECT root, question, string_agg(value, ', ' ORDER BY first_id) AS value FROM d GROUP BY ALL),
m AS (SELECT root, map_from_entries(list((question, value))) AS answers FROM j GROUP BY root)
SELECT f.obs_id, n.name AS form, f.obs_datetime, f.person_id, upper(p.gender) AS gender,
  CAST(floor((year(f.obs_datetime) * 10000 + month(f.obs_datetime) * 100 + day(f.obs_datetime) - year(birthdate) * 10000 - month(birthdate) * 100 - day(birthdate)) / 10000) AS INTEGER) AS age_years,
  e.visit_id, vi.visit_type, e.provider_name, coalesce(m.answers, MAP {{}}) AS answers
FROM f LEFT JOIN full_name n ON n.concept_id = f.concept_id LEFT JOIN person p ON p.person_id = f.person_id LEFT JOIN encounter e ON e.encounter_id = f.encounter_id
LEFT JOIN visit vi ON vi.visit_id = e.visit_id LEFT JOIN m ON m.root = f.obs_id
"""
