"""Programme enrolment reports: states, transitions, current state, attributes and latest values.

Each enrolment carries its states as an array, so ordering, picking the
current state and pairing consecutive states are per-row array expressions:
no shuffle is needed until the final count.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.functions.columns import DateLike, date_lit, in_period, iso, live, next_day, ts_lit
from wardbook.operators.concepts import lookup_concepts
from wardbook.sources.model import Model


def ordered_states(states: Column) -> Column:
    """Non-voided states ordered by start date, ties by list position."""
    indexed = F.transform(
        states,
        lambda s, i: F.struct(
            s["start_date"].alias("start_date"),
            i.alias("pos"),
            s["state"].alias("state"),
            s["end_date"].alias("end_date"),
            s["voided"].alias("voided"),
        ),
    )
    kept = F.filter(indexed, lambda s: ~F.coalesce(s["voided"], F.lit(False)))
    return F.array_sort(kept)


def enrolments(m: Model, programs: Sequence[str] = ()) -> DataFrame:
    """Live enrolments (of the listed programmes, ignoring case) with ordered states."""
    p = m.patient_program.where(live())
    if programs:
        p = p.where(F.lower("program").isin([x.lower() for x in programs]))
    return p.withColumn("ordered", ordered_states(F.col("states")))


def _active_in(start: DateLike, end: DateLike) -> Column:
    return (F.col("date_enrolled") < ts_lit(next_day(end))) & (
        F.col("date_completed").isNull() | (F.col("date_completed") >= ts_lit(iso(start)))
    )


def program_state_counts(m: Model, start: DateLike, end: DateLike, program: str) -> DataFrame:
    """Distinct patients per state among states overlapping the period."""
    s = enrolments(m, [program]).select("patient_id", F.explode("ordered").alias("s"))
    overlap = (F.col("s.start_date") <= date_lit(end)) & (
        F.col("s.end_date").isNull() | (F.col("s.end_date") >= date_lit(start))
    )
    return s.where(overlap).groupBy(F.col("s.state").alias("state")).agg(
        F.count_distinct("patient_id").alias("patients")
    )


def program_current_state(m: Model, start: DateLike, end: DateLike, program: str) -> DataFrame:
    """Enrolments active in the period with their last state."""
    e = enrolments(m, [program]).where(_active_in(start, end))
    last = F.get(F.col("ordered"), F.size("ordered") - 1)
    return e.select(
        "patient_program_id",
        "patient_id",
        "date_enrolled",
        "date_completed",
        last["state"].alias("state"),
        last["start_date"].alias("state_start"),
    )


def program_state_transitions(m: Model, start: DateLike, end: DateLike, program: str) -> DataFrame:
    """Transitions (previous state to state) whose new state started in the period."""
    e = enrolments(m, [program]).select(
        F.explode(
            F.transform(
                "ordered",
                lambda s, i: F.struct(
                    F.when(i > 0, F.get(F.col("ordered"), i - 1)["state"]).alias("from_state"),
                    s["state"].alias("to_state"),
                    s["start_date"].alias("start_date"),
                ),
            )
        ).alias("t")
    )
    return (
        e.where((F.col("t.start_date") >= date_lit(start)) & (F.col("t.start_date") <= date_lit(end)))
        .groupBy(F.col("t.from_state").alias("from_state"), F.col("t.to_state").alias("to_state"))
        .agg(F.count(F.lit(1)).alias("transitions"))
    )


def _attrs_map(attributes: Column) -> Column:
    """Attribute name to the value of its first entry of that name."""
    keyed = F.filter(
        F.transform(attributes, lambda a: F.struct(a["name"].alias("k"), a["value"].alias("v"))),
        lambda a: a["k"].isNotNull(),
    )
    firsts = F.aggregate(
        keyed,
        F.array().cast("array<struct<k:string,v:string>>"),
        lambda acc, a: F.when(F.exists(acc, lambda x: x["k"] == a["k"]), acc).otherwise(F.concat(acc, F.array(a))),
    )
    return F.map_from_entries(firsts)


def program_enrolments(
    m: Model, start: DateLike, end: DateLike, programs: Sequence[str] = (), all_states: bool = False
) -> DataFrame:
    """Enrolments active in the period with attributes and every state or the current one."""
    e = enrolments(m, programs).where(_active_in(start, end))
    base = [
        "patient_program_id",
        "patient_id",
        "program",
        "date_enrolled",
        "date_completed",
        "outcome",
    ]
    if all_states:
        rows = e.select(*base, "attributes", F.explode_outer("ordered").alias("s"))
    else:
        rows = e.select(*base, "attributes", F.get(F.col("ordered"), F.size("ordered") - 1).alias("s"))
    return rows.select(
        *base,
        F.col("s.state").alias("state"),
        F.col("s.start_date").alias("state_start"),
        F.col("s.end_date").alias("state_end"),
        _attrs_map(F.col("attributes")).alias("attrs"),
    )


def audit_program_attributes(
    m: Model, required: Sequence[str] = ("Registration number",), excluded: Sequence[str] = ()
) -> DataFrame:
    """Enrolments missing a required attribute value, or holding an excluded attribute.

    Names compare ignoring case and outer spaces; the rule list is a
    parameter, so each rule is one array test per enrolment row.
    """
    e = m.patient_program.where(live()).select("patient_program_id", "attributes")

    def entries(name: str) -> Column:
        key = name.strip().lower()
        return F.filter(F.col("attributes"), lambda a: F.lower(F.trim(a["name"])) == key)

    checks = [
        (name, "missing_required", ~F.exists(entries(name), lambda a: F.trim(F.coalesce(a["value"], F.lit(""))) != ""))
        for name in required
    ] + [(name, "excluded_present", F.size(entries(name)) > 0) for name in excluded]
    flags = F.array(
        *[
            F.when(cond, F.struct(F.lit(name).alias("attribute"), F.lit(issue).alias("issue")))
            for name, issue, cond in checks
        ]
    ) if checks else F.array().cast("array<struct<attribute:string,issue:string>>")
    return (
        e.select("patient_program_id", F.explode(F.filter(flags, lambda x: x.isNotNull())).alias("f"))
        .select("patient_program_id", F.col("f.attribute").alias("attribute"), F.col("f.issue").alias("issue"))
    )


def enrolled_latest_values(
    m: Model,
    program: str,
    concepts: Sequence[str],
    as_of: str = "2025-01-01 00:00:00",
    within_enrolment: bool = False,
    period: tuple[DateLike, DateLike] | None = None,
) -> DataFrame:
    """Latest value of each listed concept for every enrolment of a programme, optionally only from a period.

    Only the observations of enrolled patients are grouped. Without the
    enrolment window the latest obs per (person, concept) is found first and
    then joined to enrolments; with it, the patient's obs of the listed
    concepts are matched to each enrolment's window.
    """
    e = enrolments(m, [program]).select("patient_program_id", "patient_id", "date_enrolled", "date_completed")
    wanted = lookup_concepts(m.concept, concepts, "concept").select("concept_id", "concept")
    obs = m.obs.where(live())
    if period is not None:
        obs = obs.where(in_period("obs_datetime", *period))
    o = (
        obs.join(wanted, "concept_id")
        .join(e.select(F.col("patient_id").alias("person_id")), "person_id", "left_semi")
        .select(
            F.col("person_id").alias("patient_id"),
            "concept",
            "obs_id",
            "obs_datetime",
            "value_numeric",
            "value_coded",
            "value_text",
        )
    )
    latest = F.max(F.struct("obs_datetime", "obs_id", "value_numeric", "value_coded", "value_text")).alias("o")
    if within_enrolment:
        end = F.coalesce(F.col("date_completed"), ts_lit(as_of))
        picked = (
            e.join(o, "patient_id")
            .where((F.col("obs_datetime") >= F.col("date_enrolled")) & (F.col("obs_datetime") <= end))
            .groupBy("patient_program_id", "patient_id", "concept")
            .agg(latest)
        )
    else:
        per_person = o.groupBy("patient_id", "concept").agg(latest)
        picked = e.select("patient_program_id", "patient_id").join(per_person, "patient_id")
    return picked.select(
        "patient_program_id",
        "concept",
        "patient_id",
        F.col("o.obs_id").alias("obs_id"),
        F.col("o.obs_datetime").alias("obs_datetime"),
        F.col("o.value_numeric").alias("value_numeric"),
        F.col("o.value_coded").alias("value_coded"),
        F.col("o.value_text").alias("value_text"),
    )


# --- SQL statements of the same reports ---------------------------------------

_ENROL_SQL = """
en AS (SELECT p.*, list_sort(list_filter(list_transform(p.states, lambda s, i: {{'start_date': s.start_date, 'pos': i,
            'state': s.state, 'end_date': s.end_date, 'voided': s.voided}}), lambda s: NOT coalesce(s.voided, false))) AS ordered
       FROM patient_program p WHERE NOT p.voided AND lower(p.program) = lower('{program}'))
"""
_ACTIVE_SQL = (
    "date_enrolled < TIMESTAMP '{end}' + INTERVAL 1 DAY AND (date_completed IS NULL OR date_completed >= TIMESTAMP '{start}')"
)

PROGRAM_STATE_COUNTS_SQL = (
    "WITH "
    + _ENROL_SQL
    + """, s AS (SELECT patient_id, unnest(ordered) AS s FROM en)
SELECT s.state AS state, count(DISTINCT patient_id) AS patients FROM s
WHERE s.start_date <= DATE '{end}' AND (s.end_date IS NULL OR s.end_date >= DATE '{start}')
GROUP BY 1"""
)

PROGRAM_CURRENT_STATE_SQL = (
    "WITH "
    + _ENROL_SQL
    + """SELECT patient_program_id, patient_id, date_enrolled, date_completed,
  ordered[len(ordered)].state AS state, ordered[len(ordered)].start_date AS state_start
FROM en WHERE """
    + _ACTIVE_SQL
)

PROGRAM_STATE_TRANSITIONS_SQL = (
    "WITH "
    + _ENROL_SQL
    + """, t AS (SELECT CASE WHEN i > 1 THEN ordered[i - 1].state END AS from_state, ordered[i].state AS to_state,
                ordered[i].start_date AS sd
         FROM en, range(1, len(ordered) + 1) AS r(i))
SELECT from_state, to_state, count(*) AS transitions FROM t
WHERE sd >= DATE '{start}' AND sd <= DATE '{end}' GROUP BY ALL"""
)

AUDIT_PROGRAM_ATTRIBUTES_SQL = """
SELECT patient_program_id, 'Registration number' AS attribute, 'missing_required' AS issue
FROM patient_program
WHERE NOT voided AND NOT coalesce(list_bool_or(list_transform(attributes,
  lambda a: lower(trim(a.name)) = 'registration number' AND trim(coalesce(a.value, '')) <> '')), false)
"""

_ALL_ENROL_SQL = _ENROL_SQL.replace(" AND lower(p.program) = lower('{program}')", "")

PROGRAM_ENROLMENTS_SQL = (
    "WITH "
    + _ALL_ENROL_SQL
    + """SELECT patient_program_id, patient_id, program, date_enrolled, date_completed, outcome,
  ordered[len(ordered)].state AS state, ordered[len(ordered)].start_date AS state_start,
  ordered[len(ordered)].end_date AS state_end,
  map_from_entries(list_transform(list_filter(list_transform(attributes, lambda a, i: {{'k': a.name, 'v': a.value, 'i': i}}),
      lambda e: e.k IS NOT NULL AND NOT list_contains(list_transform(attributes[1:e.i - 1], lambda x: x.name), e.k)),
    lambda e: {{'key': e.k, 'value': e.v}})) AS attrs
FROM en WHERE """
    + _ACTIVE_SQL
)

ENROLLED_LATEST_VALUES_SQL = (
    "WITH "
    + _ENROL_SQL
    + """, listed AS (SELECT * FROM (VALUES {listed_rows}) AS t(concept)),
ck AS (SELECT DISTINCT c.concept_id, l.concept FROM concept c, unnest(c.names) AS t(u), listed l
       WHERE NOT coalesce(u.voided, false) AND lower(trim(u.name)) = lower(trim(l.concept))),
o AS (SELECT DISTINCT o.person_id, ck.concept, o.obs_id, o.obs_datetime, o.value_numeric, o.value_coded, o.value_text
      FROM obs o JOIN ck ON ck.concept_id = o.concept_id WHERE NOT o.voided),
r AS (SELECT *, row_number() OVER (PARTITION BY person_id, concept ORDER BY obs_datetime DESC, obs_id DESC) AS rn FROM o)
SELECT en.patient_program_id, r.concept, en.patient_id, r.obs_id, r.obs_datetime, r.value_numeric, r.value_coded, r.value_text
FROM en JOIN r ON r.person_id = en.patient_id AND r.rn = 1"""
)


def program_retention(m: Model, as_of: DateLike = "2025-01-01") -> DataFrame:
    """Of each programme's monthly enrolment cohorts, how many enrolments are still seen in each month after enrolment.

    Months are counted from each enrolment's own date. Only months that are over
    by ``as_of``, and in which the enrolment was still open, count.
    """
    day = F.to_date("date_enrolled")
    month = lambda n: F.add_months("enrolled", n)
    last = F.least(date_lit(as_of), F.coalesce(F.to_date("date_completed"), date_lit(as_of)))
    apart = lambda a, b: 12 * (F.year(b) - F.year(a)) + F.month(b) - F.month(a)
    enrolled = m.patient_program.where(live() & F.col("date_enrolled").isNotNull()).select(
        "patient_program_id", "program", day.alias("enrolled"), last.alias("last"), "episode_encounter_ids"
    )
    due = (
        enrolled.where("last > enrolled")
        .select("patient_program_id", "program", "enrolled", "last", F.explode(F.sequence(F.lit(0), apart(F.col("enrolled"), F.col("last")))).alias("month_number"))
        .where(month(F.col("month_number") + 1) <= F.col("last"))
    )
    met = m.encounter.where(live()).select(F.col("encounter_id"), F.to_date("encounter_datetime").alias("met"))
    number = apart(F.col("enrolled"), F.col("met"))
    seen = (
        enrolled.select("patient_program_id", "enrolled", F.explode("episode_encounter_ids").alias("encounter_id"))
        .join(met, "encounter_id")
        .select("patient_program_id", (number - (F.col("met") < month(number)).cast("int")).alias("month_number"), F.lit(1).alias("seen"))
        .distinct()
    )
    return (
        due.join(seen, ["patient_program_id", "month_number"], "left")
        .groupBy("program", F.trunc("enrolled", "month").alias("cohort_month"), "month_number")
        .agg(F.count("*").alias("under_care"), F.count("seen").alias("seen"))
        .withColumn("retention", F.col("seen") / F.col("under_care"))
    )


PROGRAM_RETENTION_SQL = """
WITH e AS (SELECT patient_program_id AS id, program, CAST(date_enrolled AS DATE) AS d, date_completed, episode_encounter_ids AS ids FROM patient_program WHERE NOT voided),
due AS (SELECT e.*, CAST(n AS INTEGER) AS n, CAST(d + to_months(CAST(n AS INTEGER)) AS DATE) AS a, CAST(d + to_months(CAST(n + 1 AS INTEGER)) AS DATE) AS b
        FROM e, generate_series(0, 400) AS g(n) WHERE d + to_months(CAST(n + 1 AS INTEGER)) <= DATE '{as_of}'
          AND (date_completed IS NULL OR date_completed >= d + to_months(CAST(n + 1 AS INTEGER)))),
met AS (SELECT e.id, CAST(c.encounter_datetime AS DATE) AS t FROM e, unnest(e.ids) AS u(x) JOIN encounter c ON c.encounter_id = x AND NOT c.voided),
s AS (SELECT due.*, EXISTS (SELECT 1 FROM met WHERE met.id = due.id AND met.t >= a AND met.t < b) AS seen FROM due)
SELECT program, CAST(date_trunc('month', d) AS DATE) AS cohort_month, n AS month_number, count(*) AS under_care,
  count(*) FILTER (seen) AS seen, count(*) FILTER (seen) / count(*) AS retention
FROM s GROUP BY ALL
"""
