"""Multi-measure monthly registers: indoor activity, eye clinic, chronic disease, child welfare, admissions.

Each measure is one aggregate over one fact table; measures are put side by
side with a union and one global aggregate (no cross joins) and, where the
register is a list of lines, unpivoted with ``stack``.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.functions.columns import (
    DateLike,
    first_live,
    full_name,
    hospital_number,
    in_period,
    iso,
    live,
    next_day,
    norm,
    shortest_decimal,
    ts_lit,
    ts_text,
)
from wardbook.operators import obs_tree
from wardbook.operators.combine import side_by_side
from wardbook.operators.concepts import concept_dimension, concept_names, lookup_concepts, role_lookup, set_bridge
from wardbook.plans.inpatient import stays_in_period, typed_encounters
from wardbook.sources.model import Model

# Lines of the indoor activity register, in report order.
INDOOR_LINES = (
    ("admissions", "Admissions"),
    ("refer_in", "Referred in"),
    ("refer_out", "Referred out"),
    ("deliveries", "Deliveries"),
    ("deaths", "Deaths"),
    ("emergencies", "Emergencies"),
    ("obstetric", "Obstetric admissions"),
    ("tetanus", "Tetanus injections"),
    ("patient_days", "Patient days"),
    ("surgeries", "Surgeries"),
    ("abortions", "Abortions"),
    ("absconded", "Absconded"),
)
PREGNANCY_SET = "Pregnancy, childbirth and the puerperium"
ABORTION = "O00 Abortions"
TETANUS_PHRASES = ("INJ. TD", "INJ TD")


def _stack(row: DataFrame, lines: Sequence[tuple[str, str]], value_name: str = "count") -> DataFrame:
    expr = ", ".join(f"{i + 1}, '{label}', CAST({col} AS BIGINT)" for i, (col, label) in enumerate(lines))
    return row.selectExpr(f"stack({len(lines)}, {expr}) AS (number, label, {value_name})")


def indoor_activity(m: Model, start: DateLike, end: DateLike, as_of: str = "2025-01-01 00:00:00") -> DataFrame:
    """Twelve-line monthly inpatient activity report: (number, label, count)."""
    e = typed_encounters(m)
    admitted_ever = e.where(live() & (F.col("etype") == "admission")).select(F.col("patient_id").alias("person_id")).distinct()
    moved_ever = (
        e.where(live() & F.col("etype").isin("admission", "discharge"))
        .select(F.col("patient_id").alias("person_id"))
        .distinct()
    )
    undone = (F.col("etype") == "discharge") & F.col("voided") & (F.col("reason") == "undo discharge")
    admissions = e.agg(
        (
            F.count_if(live() & (F.col("etype") == "admission") & in_period("encounter_datetime", start, end))
            + F.count_if(undone & in_period("date_voided", start, end))
        ).alias("admissions")
    )
    roles = role_lookup(
        m.concept,
        {
            "Refer In Details": "refer_in",
            "Referral Form": "refer_out",
            "Immediate post partum record": "delivery",
            "Consultation Note": "note",
            "Date of surgery": "surgery",
            "Absconded date and time": "absconded",
        },
    )
    in_p = in_period("obs_datetime", start, end)
    # One pass over the obs of the six questions: copies dropped by obs_id,
    # the patient's admission history and sex attached, then plain counts.
    women = m.person.where(F.upper("gender") == "F").select("person_id", "birthdate", F.lit(True).alias("is_woman"))
    obs = (
        m.obs.where(live())
        .join(roles, "concept_id")
        .where(in_p | in_period("value_datetime", start, end))
        .dropDuplicates(["obs_id"])
        .join(admitted_ever.withColumn("admitted", F.lit(True)), "person_id", "left")
        .join(moved_ever.withColumn("moved", F.lit(True)), "person_id", "left")
        .join(women, "person_id", "left")
    )
    role = F.col("role")
    counts = obs.agg(
        F.count_if((role == "refer_in") & in_p & F.coalesce("admitted", F.lit(False))).alias("refer_in"),
        F.count_if((role == "refer_out") & in_p & F.coalesce("moved", F.lit(False))).alias("refer_out"),
        F.count_if(
            (role == "delivery") & in_p & F.coalesce("is_woman", F.lit(False))
            & (F.datediff(F.to_date("obs_datetime"), F.col("birthdate")) < 17898)
        ).alias("deliveries"),
        F.count_if((role == "surgery") & in_period("value_datetime", start, end)).alias("surgeries"),
        F.count_if((role == "absconded") & (in_period("value_datetime", start, end) | in_p)).alias("absconded"),
    )
    deaths = (
        m.person.where(F.col("dead") & in_period("death_date", start, end))
        .select("person_id")
        .join(moved_ever, "person_id", "left_semi")
        .agg(F.count_distinct("person_id").alias("deaths"))
    )
    emergencies = m.visit.where(
        live() & (norm("visit_type") == "emergency") & in_period("date_started", start, end)
    ).agg(F.count_distinct("visit_id").alias("emergencies"))
    admitted_visits = (
        e.where(live() & (F.col("etype") == "admission") & in_period("encounter_datetime", start, end))
        .select("visit_id")
        .distinct()
    )
    pregnancy = concept_names(m.concept).where(F.col("name_key") == PREGNANCY_SET.lower()).select(
        F.col("concept_id").alias("set_id")
    )
    pregnancy_answers = set_bridge(m.concept).join(F.broadcast(pregnancy), "set_id", "left_semi").select(
        F.col("member_id").alias("diagnosis_id")
    )
    abortion = lookup_concepts(m.concept, [ABORTION]).select(F.col("concept_id").alias("diagnosis_id"))
    dx = (
        obs_tree.confirmed_diagnoses(m)
        .join(m.encounter.select("encounter_id", "visit_id"), "encounter_id")
        .join(admitted_visits, "visit_id", "left_semi")
    )
    obstetric = dx.join(F.broadcast(pregnancy_answers), "diagnosis_id", "left_semi").agg(
        F.count_distinct("person_id", "visit_id").alias("obstetric")
    )
    abortions = dx.join(F.broadcast(abortion), "diagnosis_id", "left_semi").agg(
        F.count_distinct("person_id", "visit_id").alias("abortions")
    )
    text = F.upper("value_text")
    mentions = F.lit(False)
    for p in TETANUS_PHRASES:
        mentions = mentions | (F.instr(text, p) > 0)
    tetanus = (
        obs.where((role == "note") & in_p & mentions)
        .join(m.encounter.select("encounter_id", "visit_id"), "encounter_id", "left")
        .agg(F.count_distinct("person_id", F.coalesce("visit_id", F.lit(-1))).alias("tetanus"))
    )
    patient_days = stays_in_period(m, start, end, as_of).agg(F.coalesce(F.sum("days"), F.lit(0)).alias("patient_days"))
    row = side_by_side(admissions, counts, deaths, emergencies, obstetric, tetanus, patient_days, abortions)
    return _stack(row, INDOOR_LINES).select(F.col("number").cast("int"), "label", "count")


# Blocks of the eye clinic report: (block, title, question, answers counted separately).
EYE_QUESTIONS = {
    "Eye visit purpose": "purpose",
    "Eye treatment acceptance": "pmt",
    "Medical certificate": "certificate",
    "Eye admitted or referred": "disposition",
    "Eye minor surgery": "surgery",
    "Eye diagnosis": "diagnosis",
}
EYE_DISEASES_SET = "Diseases of the Eye"


def eye_clinic_summary(m: Model, start: DateLike, end: DateLike) -> DataFrame:
    """Eye clinic report in five blocks of (purpose, count).

    1 new and follow-up visits (follow-ups include treatment-acceptance
    forms); 2 total examined (block 1 plus medical certificates); 3 admitted
    or referred out; 4 minor surgeries; 5 eye diseases (answers in the
    eye-disease set, whatever question they answer). Counts are distinct live obs in the period.
    """
    roles = role_lookup(m.concept, EYE_QUESTIONS)
    names = F.broadcast(
        concept_dimension(m.concept).select(F.col("concept_id").alias("value_coded"), F.col("full_name").alias("answer"))
    )
    eye_set = concept_names(m.concept).where(F.col("name_key") == EYE_DISEASES_SET.lower()).select(F.col("concept_id").alias("set_id"))
    diseases = set_bridge(m.concept).join(F.broadcast(eye_set), "set_id", "left_semi").select(
        F.col("member_id").alias("value_coded"), F.lit(True).alias("eye_disease")
    ).distinct()
    o = (
        m.obs.where(live() & in_period("obs_datetime", start, end))
        .join(roles, "concept_id", "left")
        .join(F.broadcast(diseases), "value_coded", "left")
        .where("role is not null or eye_disease")
        .join(names, "value_coded", "left")
    )
    purpose = F.lower(F.trim("answer"))

    def entry(block: int, title: str, label):
        label = F.lit(label) if isinstance(label, str) else label
        return F.struct(F.lit(block).alias("b"), F.lit(title).alias("t"), label.alias("p"))

    line = (
        F.when((F.col("role") == "purpose") & (purpose == "new"), entry(1, "New visits", "New"))
        .when((F.col("role") == "purpose") & (purpose == "followup"), entry(1, "New visits", "Followup"))
        .when(F.col("role") == "pmt", entry(1, "New visits", "Followup"))
        .when(F.col("role") == "disposition", entry(3, "Admitted or referred", F.col("answer")))
        .when(F.col("role") == "surgery", entry(4, "Minor surgeries", F.col("answer")))
        .when(F.col("eye_disease"), entry(5, "Eye diseases", F.col("answer")))
    )
    lines = o.select("obs_id", "role", line.alias("l")).where(F.col("l").isNotNull())
    blocks = lines.groupBy(
        F.col("l.b").alias("block"), F.col("l.t").alias("block_name"), F.col("l.p").alias("purpose")
    ).agg(F.count_distinct("obs_id").alias("count"))
    examined = o.where(
        ((F.col("role") == "purpose") & purpose.isin("new", "followup")) | F.col("role").isin("pmt", "certificate")
    ).agg(F.count_distinct("obs_id").alias("count")).select(
        F.lit(2).alias("block"), F.lit("Total examined").alias("block_name"), F.lit("Total examined").alias("purpose"),
        "count",
    )
    return blocks.unionByName(examined).select(
        F.col("block").cast("int"), "block_name", "purpose", F.col("count").cast("bigint")
    )


# Chronic disease programmes and their follow-up forms.
NCD_PROGRAMS = {"diabetes": ("Diabetes", "Diabetes follow up form"), "hypertension": ("Hypertension", "Hypertension follow up form")}


def ncd_summary(m: Model, start: DateLike, end: DateLike, legacy: bool = False) -> DataFrame:
    """Diabetes and hypertension programme summary in one row.

    Patients: live enrolments begun by the period end and still open or
    completed in the period; new cases: enrolments begun in the period;
    follow-ups: encounters of a live enrolment's episode holding the
    programme's follow-up form in the period, by gender; both diseases:
    hypertension follow-ups of patients with a diabetes follow-up in the
    period; consultations: follow-ups plus new cases.

    With ``legacy`` the earlier register's figures are reproduced: enrolments
    completed after the period are left out of the patients, and voided
    follow-up obs are counted.
    """
    enrol = m.patient_program.where(live()).withColumn("key", F.lower("program"))
    active = (F.col("date_enrolled") < ts_lit(next_day(end))) & (
        F.col("date_completed").isNull() | (F.col("date_completed") >= ts_lit(iso(start)))
    )
    if legacy:
        active = (F.col("date_enrolled") < ts_lit(next_day(end))) & (
            F.col("date_completed").isNull() | in_period("date_completed", start, end)
        )
    counts = []
    for k, (program, _) in NCD_PROGRAMS.items():
        p = enrol.where(F.col("key") == program.lower())
        counts.append(
            p.agg(
                F.count_distinct(F.when(active, F.col("patient_id"))).alias(f"{k}_patients"),
                F.count_distinct(F.when(in_period("date_enrolled", start, end), F.col("patient_program_id"))).alias(
                    f"{k}_new"
                ),
            )
        )
    episode = enrol.where(F.col("key").isin([p.lower() for p, _ in NCD_PROGRAMS.values()])).select(
        "key", F.explode("episode_encounter_ids").alias("encounter_id")
    ).distinct()
    forms = {f.lower(): k for k, (_, f) in NCD_PROGRAMS.items()}
    filled = (
        m.obs.where(
            (F.lit(legacy) | live()) & in_period("obs_datetime", start, end) & F.lower("form_name").isin(list(forms))
        )
        .select("encounter_id", "person_id", F.lower("form_name").alias("form"))
        .distinct()
        .join(episode, "encounter_id")
        .where(
            F.create_map(*[x for f, k in forms.items() for x in (F.lit(f), F.lit(NCD_PROGRAMS[k][0].lower()))])[F.col("form")]
            == F.col("key")
        )
        .join(m.person.select("person_id", F.upper("gender").alias("gender")), "person_id", "left")
    )
    diabetic = filled.where(F.col("key") == "diabetes").select("person_id").distinct().withColumn("has_diabetes", F.lit(True))
    fu = filled.join(diabetic, "person_id", "left").agg(
        *[
            F.count_distinct(F.when((F.col("key") == k) & (F.col("gender") == g), F.col("encounter_id"))).alias(
                f"{k}_followups_{g.lower()}"
            )
            for k in NCD_PROGRAMS
            for g in ("M", "F")
        ],
        F.count_distinct(F.when((F.col("key") == "hypertension") & F.col("has_diabetes"), F.col("encounter_id"))).alias(
            "both_diseases"
        ),
        F.count_distinct("key", "encounter_id").alias("followups"),
    )
    row = side_by_side(*counts, fu)
    cols = [
        "diabetes_patients", "hypertension_patients", "diabetes_new", "hypertension_new",
        "diabetes_followups_m", "diabetes_followups_f", "hypertension_followups_m", "hypertension_followups_f",
        "both_diseases",
    ]
    return row.select(
        *[F.col(c).cast("bigint") for c in cols],
        (F.col("followups") + F.col("diabetes_new") + F.col("hypertension_new")).cast("bigint").alias("consultations"),
    )


# Register columns of the child welfare register: concept name and output column.
CHILD_REGISTER_CONCEPTS = (
    ("Visit kind", "visit_kind"),
    ("Weight", "weight"),
    ("Weight category", "weight_category"),
    ("Height", "height"),
    ("Height category", "height_category"),
    ("Arm circumference", "arm_circumference"),
    ("Breastfeeding", "breastfeeding"),
    ("Vitamin A given", "vitamin_a"),
    ("Deworming given", "deworming"),
    ("Micronutrients given", "micronutrients"),
)
CHILD_REGISTER_ATTRIBUTES = (
    ("Clinic number", "clinic_number"),
    ("Birth notification number", "birth_notification_number"),
    ("Phone number", "phone_number"),
)


def child_welfare_register(m: Model) -> DataFrame:
    """One register row per child (a person with a clinic number), values from the latest visit.

    Each of the ten values comes from the latest encounter of the child's
    latest visit that recorded it; coded values show the answer's name.
    """
    attrs = [
        first_live(F.col("attributes"), lambda a, n=name: a["attribute_type"] == n)["value"].alias(col)
        for name, col in CHILD_REGISTER_ATTRIBUTES
    ]
    children = (
        m.person.where(live())
        .select("person_id", *attrs, full_name(F.col("names")).alias("full_name"), "gender", "birthdate")
        .where(F.col("clinic_number").isNotNull())
    )
    w = Window.partitionBy("patient_id").orderBy(F.col("date_started").desc(), F.col("visit_id").desc())
    latest_visit = (
        m.visit.where(live())
        .select("visit_id", "patient_id", "date_started", F.row_number().over(w).alias("r"))
        .where(F.col("r") == 1)
        .select("visit_id", F.col("patient_id").alias("person_id"), F.col("date_started").alias("visit_date"))
    )
    wanted = lookup_concepts(m.concept, [c for c, _ in CHILD_REGISTER_CONCEPTS], "listed").select("concept_id", "listed")
    answers = F.broadcast(
        concept_dimension(m.concept).select(F.col("concept_id").alias("value_coded"), F.col("full_name").alias("answer"))
    )
    value = F.coalesce(F.col("answer"), shortest_decimal(F.col("value_numeric")), F.col("value_text"), ts_text(F.col("value_datetime")))
    enc = m.encounter.where(live()).select("encounter_id", "visit_id", "encounter_datetime")
    obs = (
        m.obs.where(live())
        .join(wanted, "concept_id")
        .join(enc, "encounter_id")
        .join(latest_visit.select("visit_id", "person_id"), ["visit_id", "person_id"], "left_semi")
        .join(answers, "value_coded", "left")
        .select("person_id", "listed", "encounter_datetime", "obs_datetime", "obs_id", value.alias("value"))
    )
    values = obs.groupBy("person_id").agg(
        *[
            F.max(F.when(F.col("listed") == name, F.struct("encounter_datetime", "obs_datetime", "obs_id", "value")))[
                "value"
            ].alias(col)
            for name, col in CHILD_REGISTER_CONCEPTS
        ]
    )
    return (
        children.join(latest_visit, "person_id", "left")
        .join(values, "person_id", "left")
        .select(
            "person_id", *[c for _, c in CHILD_REGISTER_ATTRIBUTES], "full_name", "gender", "birthdate",
            F.col("visit_id").alias("latest_visit_id"), F.col("visit_date").alias("latest_visit_date"),
            *[c for _, c in CHILD_REGISTER_CONCEPTS],
        )
    )


def admission_worklist(m: Model) -> DataFrame:
    """Patients with an admit disposition and admitted visits, with note, provider, bed and ward.

    The latest live ``Admit Patient`` disposition of each patient (with its
    sibling note and the encounter's provider) is full-joined by patient to
    their live visits marked ``Admitted`` and the bed of their latest bed
    stay in that visit. Sorted by ward.
    """
    roles = role_lookup(m.concept, {"Disposition": "disposition", "Disposition Note": "note"})
    admit = lookup_concepts(m.concept, ["Admit Patient"]).select(F.col("concept_id").alias("value_coded"))
    o = m.obs.where(live()).join(roles, "concept_id")
    dispositions = (
        o.where(F.col("role") == "disposition")
        .join(admit, "value_coded", "left_semi")
        .groupBy(F.col("person_id").alias("patient_id"))
        .agg(F.max(F.struct("obs_datetime", "obs_id", "obs_group_id", "encounter_id")).alias("d"))
        .select("patient_id", F.col("d.obs_datetime").alias("disposition_at"), F.col("d.obs_group_id").alias("obs_group_id"),
                F.col("d.encounter_id").alias("encounter_id"))
    )
    notes = (
        o.where((F.col("role") == "note") & F.col("obs_group_id").isNotNull())
        .groupBy("obs_group_id")
        .agg(F.max(F.struct("obs_id", "value_text"))["value_text"].alias("disposition_note"))
    )
    providers = m.encounter.select("encounter_id", F.col("provider_name").alias("provider"))
    disp = dispositions.join(notes, "obs_group_id", "left").join(providers, "encounter_id", "left").drop(
        "obs_group_id", "encounter_id"
    )
    admitted_status = F.exists(
        "attributes",
        lambda a: (a["name"] == "Admission Status") & (a["value_reference"] == "Admitted") & ~F.coalesce(a["voided"], F.lit(False)),
    )
    visits = m.visit.where(live() & admitted_status).select("visit_id", "patient_id", F.col("date_started").alias("visit_start"))
    stays = (
        m.bed_stay.where(live())
        .join(m.encounter.select("encounter_id", "visit_id"), "encounter_id")
        .groupBy("visit_id")
        .agg(F.max(F.struct("date_started", "bed_assignment_id", "bed_id"))["bed_id"].alias("bed_id"))
    )
    beds = F.broadcast(m.bed.select("bed_id", "bed_number", "ward"))
    admitted = visits.join(stays, "visit_id", "left").join(beds, "bed_id", "left").drop("bed_id")
    people = m.person.select(
        F.col("person_id").alias("patient_id"),
        hospital_number(F.col("identifiers"), trim=False).alias("hospital_number"),
        full_name(F.col("names")).alias("full_name"),
    )
    return (
        disp.join(admitted, "patient_id", "full")
        .join(people, "patient_id", "left")
        .select(
            "patient_id", "hospital_number", "full_name", "disposition_at", "disposition_note", "provider",
            "visit_id", "visit_start", "bed_number", "ward",
        )
        .orderBy(F.col("ward").asc_nulls_last(), "patient_id")
    )


# --- SQL statements of the same registers -------------------------------------------

_P = "{col} >= TIMESTAMP '{start}' AND {col} < TIMESTAMP '{end}' + INTERVAL 1 DAY"


def _p(col: str) -> str:
    return _P.replace("{col}", col)


_KEYS_SQL = """ckeys AS (SELECT DISTINCT concept_id, lower(trim(u.name)) AS k FROM concept, unnest(names) AS t(u)
          WHERE NOT coalesce(u.voided, false)),
cdim AS (SELECT c.concept_id, c.class_name,
           (SELECT first(u.name ORDER BY NOT coalesce(u.locale_preferred, false), u.name) FROM unnest(c.names) AS t(u)
            WHERE u.concept_name_type = 'FULLY_SPECIFIED' AND u.locale = 'en' AND NOT coalesce(u.voided, false)) AS full_name
         FROM concept c)"""

INDOOR_ACTIVITY_SQL = (
    "WITH " + _KEYS_SQL + """,
e AS (SELECT *, lower(trim(encounter_type)) AS et, lower(trim(void_reason)) AS rs FROM encounter),
admitted AS (SELECT DISTINCT patient_id FROM e WHERE NOT voided AND et = 'admission'),
moved AS (SELECT DISTINCT patient_id FROM e WHERE NOT voided AND et IN ('admission', 'discharge')),
lo AS (SELECT DISTINCT o.*, k.k FROM obs o JOIN ckeys k ON k.concept_id = o.concept_id WHERE NOT o.voided),
vd AS (SELECT DISTINCT visit_id FROM e WHERE NOT voided AND et = 'admission' AND """ + _p("encounter_datetime") + """),
dx AS (SELECT DISTINCT o.person_id, en.visit_id, o.value_coded
       FROM lo o JOIN lo g ON g.obs_id = o.obs_group_id AND g.k = 'visit diagnoses'
       JOIN cdim d ON d.concept_id = o.value_coded AND d.class_name = 'Diagnosis'
       JOIN encounter en ON en.encounter_id = o.encounter_id
       WHERE o.k = 'coded diagnosis' AND en.visit_id IN (SELECT visit_id FROM vd)
         AND EXISTS (SELECT 1 FROM lo c JOIN ckeys a ON a.concept_id = c.value_coded
                     WHERE c.obs_group_id = g.obs_id AND c.k = 'diagnosis certainty' AND a.k = 'confirmed')
         AND NOT EXISTS (SELECT 1 FROM lo c JOIN ckeys a ON a.concept_id = c.value_coded
                         WHERE c.obs_group_id = g.obs_id AND ((c.k = 'diagnosis status' AND a.k = 'ruled out diagnosis')
                                                            OR (c.k = 'diagnosis revised' AND a.k = 'true')))),
preg AS (SELECT DISTINCT m AS concept_id FROM concept c, unnest(c.set_members) AS t(m)
         WHERE c.concept_id IN (SELECT concept_id FROM ckeys WHERE k = 'pregnancy, childbirth and the puerperium')),
stays AS (SELECT sum(CASE WHEN date_stopped IS NOT NULL AND CAST(date_stopped AS DATE) = CAST(date_started AS DATE) THEN 1
                  ELSE date_diff('day', CAST(date_started AS DATE), CAST(coalesce(date_stopped, TIMESTAMP '{as_of}') AS DATE)) END) AS d
          FROM bed_stay WHERE NOT voided AND """ + _p("date_started") + """),
m AS (SELECT
  (SELECT count(*) FROM e WHERE NOT voided AND et = 'admission' AND """ + _p("encounter_datetime") + """)
   + (SELECT count(*) FROM e WHERE et = 'discharge' AND voided AND rs = 'undo discharge' AND """ + _p("date_voided") + """) AS admissions,
  (SELECT count(DISTINCT obs_id) FROM lo WHERE k = 'refer in details' AND """ + _p("obs_datetime") + """
     AND person_id IN (SELECT patient_id FROM admitted)) AS refer_in,
  (SELECT count(DISTINCT obs_id) FROM lo WHERE k = 'referral form' AND """ + _p("obs_datetime") + """
     AND person_id IN (SELECT patient_id FROM moved)) AS refer_out,
  (SELECT count(DISTINCT lo.obs_id) FROM lo JOIN person p ON p.person_id = lo.person_id
   WHERE lo.k = 'immediate post partum record' AND """ + _p("lo.obs_datetime") + """ AND upper(p.gender) = 'F'
     AND date_diff('day', p.birthdate, CAST(lo.obs_datetime AS DATE)) < 17898) AS deliveries,
  (SELECT count(DISTINCT person_id) FROM person WHERE dead AND """ + _p("death_date") + """
     AND person_id IN (SELECT patient_id FROM moved)) AS deaths,
  (SELECT count(DISTINCT visit_id) FROM visit WHERE NOT voided AND lower(trim(visit_type)) = 'emergency'
     AND """ + _p("date_started") + """) AS emergencies,
  (SELECT count(*) FROM (SELECT DISTINCT person_id, visit_id FROM dx WHERE value_coded IN (SELECT concept_id FROM preg))) AS obstetric,
  (SELECT count(*) FROM (SELECT DISTINCT lo.person_id, coalesce(en.visit_id, -1) FROM lo
     LEFT JOIN encounter en ON en.encounter_id = lo.encounter_id
     WHERE lo.k = 'consultation note' AND """ + _p("lo.obs_datetime") + """
       AND (instr(upper(lo.value_text), 'INJ. TD') > 0 OR instr(upper(lo.value_text), 'INJ TD') > 0))) AS tetanus,
  (SELECT coalesce(d, 0) FROM stays) AS patient_days,
  (SELECT count(DISTINCT obs_id) FROM lo WHERE k = 'date of surgery' AND """ + _p("value_datetime") + """) AS surgeries,
  (SELECT count(*) FROM (SELECT DISTINCT person_id, visit_id FROM dx
     WHERE value_coded IN (SELECT concept_id FROM ckeys WHERE k = 'o00 abortions'))) AS abortions,
  (SELECT count(DISTINCT obs_id) FROM lo WHERE k = 'absconded date and time'
     AND ((""" + _p("value_datetime") + """) OR (""" + _p("obs_datetime") + """))) AS absconded)
SELECT * FROM (VALUES (1, 'Admissions'), (2, 'Referred in'), (3, 'Referred out'), (4, 'Deliveries'), (5, 'Deaths'),
  (6, 'Emergencies'), (7, 'Obstetric admissions'), (8, 'Tetanus injections'), (9, 'Patient days'), (10, 'Surgeries'),
  (11, 'Abortions'), (12, 'Absconded')) AS l(number, label),
LATERAL (SELECT CASE l.number WHEN 1 THEN admissions WHEN 2 THEN refer_in WHEN 3 THEN refer_out WHEN 4 THEN deliveries
  WHEN 5 THEN deaths WHEN 6 THEN emergencies WHEN 7 THEN obstetric WHEN 8 THEN tetanus WHEN 9 THEN patient_days
  WHEN 10 THEN surgeries WHEN 11 THEN abortions ELSE absconded END AS count FROM m)
"""
)

NCD_SUMMARY_SQL = (
    """
WITH en AS (SELECT *, lower(program) AS key FROM patient_program WHERE NOT voided),
ep AS (SELECT DISTINCT key, unnest(episode_encounter_ids) AS encounter_id FROM en WHERE key IN ('diabetes', 'hypertension')),
f AS (SELECT DISTINCT o.encounter_id, o.person_id, lower(o.form_name) AS form FROM obs o
      WHERE NOT o.voided AND """ + _p("o.obs_datetime") + """
        AND lower(o.form_name) IN ('diabetes follow up form', 'hypertension follow up form')),
fu AS (SELECT f.*, ep.key, upper(p.gender) AS gender FROM f JOIN ep ON ep.encounter_id = f.encounter_id
         AND ep.key = CASE f.form WHEN 'diabetes follow up form' THEN 'diabetes' ELSE 'hypertension' END
       LEFT JOIN person p ON p.person_id = f.person_id),
act AS (SELECT * FROM en WHERE date_enrolled < TIMESTAMP '{end}' + INTERVAL 1 DAY
          AND (date_completed IS NULL OR date_completed >= TIMESTAMP '{start}')),
n AS (SELECT * FROM en WHERE """ + _p("date_enrolled") + """)
SELECT
  (SELECT count(DISTINCT patient_id) FROM act WHERE key = 'diabetes') AS diabetes_patients,
  (SELECT count(DISTINCT patient_id) FROM act WHERE key = 'hypertension') AS hypertension_patients,
  (SELECT count(DISTINCT patient_program_id) FROM n WHERE key = 'diabetes') AS diabetes_new,
  (SELECT count(DISTINCT patient_program_id) FROM n WHERE key = 'hypertension') AS hypertension_new,
  (SELECT count(DISTINCT encounter_id) FROM fu WHERE key = 'diabetes' AND gender = 'M') AS diabetes_followups_m,
  (SELECT count(DISTINCT encounter_id) FROM fu WHERE key = 'diabetes' AND gender = 'F') AS diabetes_followups_f,
  (SELECT count(DISTINCT encounter_id) FROM fu WHERE key = 'hypertension' AND gender = 'M') AS hypertension_followups_m,
  (SELECT count(DISTINCT encounter_id) FROM fu WHERE key = 'hypertension' AND gender = 'F') AS hypertension_followups_f,
  (SELECT count(DISTINCT encounter_id) FROM fu WHERE key = 'hypertension'
     AND person_id IN (SELECT person_id FROM fu WHERE key = 'diabetes')) AS both_diseases,
  (SELECT count(*) FROM (SELECT DISTINCT key, encounter_id FROM fu))
   + (SELECT count(DISTINCT patient_program_id) FROM n WHERE key = 'diabetes')
   + (SELECT count(DISTINCT patient_program_id) FROM n WHERE key = 'hypertension') AS consultations
"""
)

EYE_CLINIC_SUMMARY_SQL = (
    "WITH " + _KEYS_SQL + """,
eye AS (SELECT DISTINCT m AS concept_id FROM concept c, unnest(c.set_members) AS t(m)
        WHERE c.concept_id IN (SELECT concept_id FROM ckeys WHERE k = 'diseases of the eye')),
questions AS (SELECT * FROM ckeys WHERE k IN ('eye visit purpose', 'eye treatment acceptance', 'medical certificate',
                                              'eye admitted or referred', 'eye minor surgery', 'eye diagnosis')),
lo AS (SELECT DISTINCT o.obs_id, q.k AS q, a.full_name AS answer, lower(trim(a.full_name)) AS ak, o.value_coded
       FROM obs o LEFT JOIN questions q ON q.concept_id = o.concept_id LEFT JOIN cdim a ON a.concept_id = o.value_coded
       WHERE NOT o.voided AND """ + _p("o.obs_datetime") + """
         AND (q.k IS NOT NULL OR o.value_coded IN (SELECT concept_id FROM eye))),
lines AS (
  SELECT obs_id, CASE WHEN q = 'eye visit purpose' AND ak = 'new' THEN 1
                      WHEN q = 'eye visit purpose' AND ak = 'followup' THEN 1
                      WHEN q = 'eye treatment acceptance' THEN 1
                      WHEN q = 'eye admitted or referred' THEN 3
                      WHEN q = 'eye minor surgery' THEN 4
                      WHEN value_coded IN (SELECT concept_id FROM eye) THEN 5 END AS block,
         CASE WHEN q = 'eye visit purpose' AND ak = 'new' THEN 'New'
              WHEN q = 'eye visit purpose' AND ak = 'followup' THEN 'Followup'
              WHEN q = 'eye treatment acceptance' THEN 'Followup'
              ELSE answer END AS purpose
  FROM lo)
SELECT CAST(block AS INTEGER) AS block,
       CASE block WHEN 1 THEN 'New visits' WHEN 3 THEN 'Admitted or referred' WHEN 4 THEN 'Minor surgeries'
                  ELSE 'Eye diseases' END AS block_name,
       purpose, count(DISTINCT obs_id) AS count
FROM lines WHERE block IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 2, 'Total examined', 'Total examined', count(DISTINCT obs_id) FROM lo
WHERE (q = 'eye visit purpose' AND ak IN ('new', 'followup')) OR q IN ('eye treatment acceptance', 'medical certificate')
"""
)

CHILD_WELFARE_REGISTER_SQL = (
    "WITH " + _KEYS_SQL + """,
listed AS (SELECT * FROM (VALUES {concept_rows}) AS t(listed, col)),
lc AS (SELECT DISTINCT k.concept_id, l.col FROM ckeys k JOIN listed l ON k.k = lower(trim(l.listed))),
kids AS (SELECT person_id, names, gender, birthdate,
           list_filter(attributes, lambda a: a.attribute_type = 'Clinic number' AND NOT coalesce(a.voided, false))[1].value AS clinic_number,
           list_filter(attributes, lambda a: a.attribute_type = 'Birth notification number' AND NOT coalesce(a.voided, false))[1].value AS birth_notification_number,
           list_filter(attributes, lambda a: a.attribute_type = 'Phone number' AND NOT coalesce(a.voided, false))[1].value AS phone_number,
           coalesce(list_filter(names, lambda n: NOT coalesce(n.voided, false) AND coalesce(n.preferred, false))[1],
                    list_filter(names, lambda n: NOT coalesce(n.voided, false))[1]) AS nm
         FROM person WHERE NOT voided),
lv AS (SELECT * FROM (SELECT visit_id, patient_id, date_started,
         row_number() OVER (PARTITION BY patient_id ORDER BY date_started DESC, visit_id DESC) AS r
       FROM visit WHERE NOT voided) WHERE r = 1),
vals AS (SELECT o.person_id, lc.col,
           coalesce(a.full_name, CASE WHEN o.value_numeric IS NULL THEN NULL WHEN o.value_numeric = floor(o.value_numeric)
                    AND abs(o.value_numeric) < 1e15 THEN CAST(CAST(o.value_numeric AS BIGINT) AS VARCHAR)
                    ELSE CAST(o.value_numeric AS VARCHAR) END,
                    o.value_text, strftime(o.value_datetime, '%Y-%m-%d %H:%M:%S')) AS value,
           row_number() OVER (PARTITION BY o.person_id, lc.col
                              ORDER BY e.encounter_datetime DESC, o.obs_datetime DESC, o.obs_id DESC) AS r
         FROM (SELECT DISTINCT * FROM obs WHERE NOT voided) o JOIN lc ON lc.concept_id = o.concept_id
         JOIN encounter e ON e.encounter_id = o.encounter_id AND NOT e.voided
         JOIN lv ON lv.visit_id = e.visit_id AND lv.patient_id = o.person_id
         LEFT JOIN cdim a ON a.concept_id = o.value_coded)
SELECT k.person_id, k.clinic_number, k.birth_notification_number, k.phone_number,
  nullif(concat_ws(' ', nullif(trim(k.nm.given_name), ''), nullif(trim(k.nm.middle_name), ''), nullif(trim(k.nm.family_name), '')), '') AS full_name,
  k.gender, k.birthdate, lv.visit_id AS latest_visit_id, lv.date_started AS latest_visit_date,
  {value_cols}
FROM kids k LEFT JOIN lv ON lv.patient_id = k.person_id
WHERE k.clinic_number IS NOT NULL
"""
)


def child_welfare_register_sql() -> str:
    rows = ", ".join(f"('{n}', '{c}')" for n, c in CHILD_REGISTER_CONCEPTS)
    cols = ",\n  ".join(
        f"(SELECT value FROM vals WHERE vals.person_id = k.person_id AND vals.col = '{c}' AND vals.r = 1) AS {c}"
        for _, c in CHILD_REGISTER_CONCEPTS
    )
    return CHILD_WELFARE_REGISTER_SQL.replace("{concept_rows}", rows).replace("{value_cols}", cols)

ADMISSION_WORKLIST_SQL = (
    "WITH " + _KEYS_SQL + """,
lo AS (SELECT DISTINCT o.*, k.k FROM obs o JOIN ckeys k ON k.concept_id = o.concept_id
       WHERE NOT o.voided AND k.k IN ('disposition', 'disposition note')),
d AS (SELECT * FROM (SELECT lo.person_id AS patient_id, lo.obs_datetime AS disposition_at, lo.obs_group_id, lo.encounter_id,
                            row_number() OVER (PARTITION BY lo.person_id ORDER BY lo.obs_datetime DESC, lo.obs_id DESC) AS rn
                     FROM lo WHERE lo.k = 'disposition'
                       AND lo.value_coded IN (SELECT concept_id FROM ckeys WHERE k = 'admit patient')) WHERE rn = 1),
nt AS (SELECT obs_group_id, first(value_text ORDER BY obs_id DESC) AS note FROM lo
       WHERE k = 'disposition note' AND obs_group_id IS NOT NULL GROUP BY obs_group_id),
disp AS (SELECT d.patient_id, d.disposition_at, nt.note AS disposition_note, e.provider_name AS provider
         FROM d LEFT JOIN nt ON nt.obs_group_id = d.obs_group_id LEFT JOIN encounter e ON e.encounter_id = d.encounter_id),
v AS (SELECT visit_id, patient_id, date_started AS visit_start FROM visit
      WHERE NOT voided AND list_bool_or(list_transform(attributes, lambda a: a.name = 'Admission Status'
                                         AND a.value_reference = 'Admitted' AND NOT coalesce(a.voided, false)))),
st AS (SELECT visit_id, arg_max(bed_id, (date_started, bed_assignment_id)) AS bed_id FROM (
         SELECT e.visit_id, s.bed_id, s.date_started, s.bed_assignment_id FROM bed_stay s
         JOIN encounter e ON e.encounter_id = s.encounter_id WHERE NOT s.voided) GROUP BY visit_id),
adm AS (SELECT v.*, b.bed_number, b.ward FROM v LEFT JOIN st ON st.visit_id = v.visit_id LEFT JOIN bed b ON b.bed_id = st.bed_id),
j AS (SELECT coalesce(disp.patient_id, adm.patient_id) AS patient_id, disp.disposition_at, disp.disposition_note,
             disp.provider, adm.visit_id, adm.visit_start, adm.bed_number, adm.ward
      FROM disp FULL JOIN adm ON adm.patient_id = disp.patient_id),
p AS (SELECT person_id,
        list_filter(identifiers, lambda i: i.identifier_type = 'Hospital number' AND NOT coalesce(i.voided, false))[1].identifier AS hn,
        coalesce(list_filter(names, lambda n: NOT coalesce(n.voided, false) AND coalesce(n.preferred, false))[1],
                 list_filter(names, lambda n: NOT coalesce(n.voided, false))[1]) AS nm FROM person)
SELECT j.patient_id, p.hn AS hospital_number,
  nullif(concat_ws(' ', nullif(trim(p.nm.given_name), ''), nullif(trim(p.nm.middle_name), ''), nullif(trim(p.nm.family_name), '')), '') AS full_name,
  j.disposition_at, j.disposition_note, j.provider, j.visit_id, j.visit_start, j.bed_number, j.ward
FROM j LEFT JOIN p ON p.person_id = j.patient_id
"""
)
