"""Observation line lists, counts, histograms, widened rows and chart panels."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardbook.functions.columns import (
    DateLike,
    completed_years,
    in_period,
    live,
    shortest_decimal,
    ts_text,
)
from wardbook.operators import obs_tree
from wardbook.operators.concepts import concept_dimension, full_names, lookup_concepts, role_lookup
from wardbook.operators.scope import EVERYTHING, Scope, matches_value, of_concepts, scoped_obs
from wardbook.sources.model import Model

Band = tuple[str, float, float]

# Default age bands of the observation counts, in completed years (inclusive).
DEFAULT_AGE_BANDS: tuple[Band, ...] = (("0-4", 0, 4), ("5-14", 5, 14), ("15-49", 15, 49), ("50-200", 50, 200))


def _answer_names(m: Model) -> DataFrame:
    return F.broadcast(
        concept_dimension(m.concept).select(F.col("concept_id").alias("value_coded"), F.col("full_name").alias("answer"))
    )


def _with_answer(m: Model, obs: DataFrame) -> DataFrame:
    return obs.join(_answer_names(m), "value_coded", "left")


def _band(value: Column, bands: Sequence[Band], high_inclusive: bool) -> Column:
    """Label of the first band holding the value; null when none does."""
    out = None
    for label, low, high in bands:
        inside = (value >= low) & ((value <= high) if high_inclusive else (value < high))
        out = F.when(inside, F.lit(label)) if out is None else out.when(inside, F.lit(label))
    return out if out is not None else F.lit(None).cast("string")


def _visits_of(m: Model) -> DataFrame:
    return m.encounter.select("encounter_id", "visit_id")


def observation_rows(
    m: Model, start: DateLike, end: DateLike, concepts: Sequence[str] = (), values: Sequence[str] = (), classes: Sequence[str] = (),
    scope: Scope = EVERYTHING, short_names: bool = False,
) -> DataFrame:
    """One row per live obs of the period within ``scope``, with its encounter, visit, question and value as text.

    ``values`` are numeric ranges or texts, of which a value must match one. Empty
    lists restrict nothing. ``short_names`` shows a question by its short name where it has one.
    """
    o = of_concepts(scoped_obs(m, start, end, scope), m.concept, concepts, classes)
    o = _with_answer(m, o.dropDuplicates(["obs_id"]))
    value = F.coalesce(
        shortest_decimal(F.col("value_numeric")), F.col("answer"), F.col("value_text"), ts_text(F.col("value_datetime"))
    )
    o = o.withColumn("value", value)
    if values:
        o = o.where(matches_value(F.col("value_numeric"), F.col("value"), values))
    return (
        o.join(_visits_of(m), "encounter_id", "left")
        .join(full_names(m.concept, short=short_names), "concept_id", "left")
        .select("obs_id", "person_id", "encounter_id", "visit_id", "concept", "obs_datetime", "value")
    )


def observation_line_list(
    m: Model, start: DateLike, end: DateLike, concepts: Sequence[str], ranges: Sequence[str] = (), scope: Scope = EVERYTHING
) -> DataFrame:
    """One row per live obs of the listed concepts in the period, optionally within numeric ranges."""
    return observation_rows(m, start, end, concepts, ranges, scope=scope).drop("encounter_id")


def one_row_per_encounter(rows: DataFrame) -> DataFrame:
    """Observation rows folded into one row per encounter; ``values`` maps each question to its latest value."""
    latest = rows.where("concept is not null and value is not null").groupBy("encounter_id", "concept").agg(F.max(F.struct("obs_datetime", "obs_id", "value", "person_id", "visit_id")).alias("o"))
    return latest.groupBy("encounter_id").agg(
        F.max("o.person_id").alias("person_id"), F.max("o.visit_id").alias("visit_id"), F.max("o.obs_datetime").alias("obs_datetime"),
        F.map_from_entries(F.collect_list(F.struct("concept", "o.value"))).alias("values"),
    )


def obs_counts_by_age_gender(
    m: Model,
    start: DateLike,
    end: DateLike,
    concepts: Sequence[str],
    age_bands: Sequence[Band] = DEFAULT_AGE_BANDS,
    visit_types: Sequence[str] = (),
    once_per_patient: bool = False,
    closed_only: bool = False,
) -> DataFrame:
    """Obs of the listed concepts in the period by answer, age band and gender, on live visits, or only on those that ended."""
    visits = m.visit.where(live())
    if visit_types:
        visits = visits.where(F.lower(F.trim("visit_type")).isin([t.strip().lower() for t in visit_types]))
    if closed_only:
        visits = visits.where(F.col("date_stopped").isNotNull())
    enc = _visits_of(m).join(visits.select("visit_id"), "visit_id", "left_semi").select("encounter_id")
    o = of_concepts(scoped_obs(m, start, end), m.concept, concepts).join(enc, "encounter_id", "left_semi")
    o = _with_answer(m, o)
    people = m.person.select("person_id", "birthdate", F.upper("gender").alias("gender"))
    age = completed_years(F.col("birthdate"), F.to_date("obs_datetime"))
    rows = o.join(people, "person_id", "left").join(full_names(m.concept), "concept_id", "left").select(
        "obs_id",
        "person_id",
        "concept",
        F.coalesce(F.col("answer"), shortest_decimal(F.col("value_numeric")), F.col("value_text")).alias("answer"),
        _band(age, age_bands, high_inclusive=True).alias("age_band"),
        "gender",
    )
    counted = F.count_distinct("person_id") if once_per_patient else F.count_distinct("obs_id")
    return rows.groupBy("concept", "answer", "age_band", "gender").agg(counted.alias("obs_count"))


# Default value bands of the numeric histogram (low inclusive, high exclusive).
DEFAULT_VALUE_BANDS: tuple[Band, ...] = (("below 60", -1e9, 60), ("60-99", 60, 100), ("100-139", 100, 140), ("140 and above", 140, 1e9))


def numeric_value_histogram(
    m: Model,
    start: DateLike,
    end: DateLike,
    concepts: Sequence[str],
    value_bands: Sequence[Band] = DEFAULT_VALUE_BANDS,
    age_bands: Sequence[Band] = DEFAULT_AGE_BANDS,
    once_per_patient: bool = False,
) -> DataFrame:
    """Histogram of numeric values by value band and age band for the listed concepts."""
    o = of_concepts(scoped_obs(m, start, end).where(F.col("value_numeric").isNotNull()), m.concept, concepts)
    people = m.person.select("person_id", "birthdate")
    age = completed_years(F.col("birthdate"), F.to_date("obs_datetime"))
    rows = o.join(people, "person_id", "left").join(full_names(m.concept), "concept_id", "left").select(
        "obs_id",
        "person_id",
        "concept",
        _band(F.col("value_numeric"), value_bands, high_inclusive=False).alias("value_band"),
        _band(age, age_bands, high_inclusive=True).alias("age_band"),
    )
    counted = F.count_distinct("person_id") if once_per_patient else F.count_distinct("obs_id")
    return rows.groupBy("concept", "value_band", "age_band").agg(counted.alias("obs_count"))


def obs_count_by_class(m: Model, start: DateLike, end: DateLike, classes: Sequence[str]) -> DataFrame:
    """Live obs in the period for every concept of the listed classes (ignoring case)."""
    dim = F.broadcast(
        concept_dimension(m.concept)
        .where(F.lower("class_name").isin([c.lower() for c in classes]))
        .select("concept_id", F.col("full_name").alias("concept"), "class_name")
    )
    return (
        m.obs.where(live() & in_period("obs_datetime", start, end))
        .select("obs_id", "concept_id")
        .join(dim, "concept_id")
        .groupBy("concept_id", "concept", "class_name")
        .agg(F.count_distinct("obs_id").alias("obs_count"))
    )


def obs_value_frequency(m: Model, start: DateLike, end: DateLike, concepts: Sequence[str]) -> DataFrame:
    """How often each value of the listed concepts was recorded in the period."""
    o = _with_answer(m, of_concepts(scoped_obs(m, start, end), m.concept, concepts))
    value = F.coalesce(
        F.col("answer"),
        shortest_decimal(F.col("value_numeric")),
        F.date_format("value_datetime", "yyyy-MM-dd"),
        F.trim("value_text"),
    )
    return (
        o.join(full_names(m.concept), "concept_id", "left")
        .select("obs_id", "concept", value.alias("value"))
        .where(F.col("value").isNotNull())
        .groupBy("concept", "value")
        .agg(F.count_distinct("obs_id").alias("obs_count"))
    )


def encounter_obs_wide(m: Model, concepts: Sequence[str]) -> DataFrame:
    """One row per encounter with the listed concepts' latest values as a name-to-value map."""
    wanted = lookup_concepts(m.concept, concepts, "listed").select("concept_id", "listed")
    o = _with_answer(m, m.obs.where(live()).join(wanted, "concept_id"))
    value = F.coalesce(
        F.col("answer"), shortest_decimal(F.col("value_numeric")), F.col("value_text"), ts_text(F.col("value_datetime"))
    )
    per_concept = o.groupBy("encounter_id", "listed").agg(
        F.max(F.struct("obs_datetime", "obs_id", "person_id", value.alias("value"))).alias("o")
    )
    return per_concept.groupBy("encounter_id").agg(
        F.max(F.struct(F.col("o.obs_datetime"), F.col("o.obs_id"), F.col("o.person_id")))["person_id"].alias(
            "person_id"
        ),
        F.map_from_entries(F.collect_list(F.struct("listed", F.col("o.value")))).alias("values"),
    )


# Phrases that mark a tetanus injection in consultation notes.
TETANUS_PHRASES = ("INJ. TD", "INJ TD")


def notes_mentioning_phrases(
    m: Model, start: DateLike, end: DateLike, phrases: Sequence[str] = TETANUS_PHRASES
) -> DataFrame:
    """Consultation notes in the period that mention any phrase, ignoring case; first phrase wins."""
    note = lookup_concepts(m.concept, ["Consultation Note"]).select("concept_id")
    text = F.upper("value_text")
    matched = None
    for p in phrases:
        cond = F.instr(text, p.upper()) > 0
        matched = F.when(cond, F.lit(p)) if matched is None else matched.when(cond, F.lit(p))
    return (
        m.obs.where(live() & in_period("obs_datetime", start, end))
        .join(note, "concept_id", "left_semi")
        .select("obs_id", "person_id", "encounter_id", "obs_datetime", matched.alias("matched"))
        .where(F.col("matched").isNotNull())
        .dropDuplicates(["obs_id"])
    )


def numeric_obs_quantiles(m: Model, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of every numeric concept.

    Repeated rows are dropped by obs_id first; the quantile sketches are then
    merged map-side, so the hot pulse concept does not land in one task.
    """
    o = m.obs.where(live() & F.col("value_numeric").isNotNull()).select("obs_id", "concept_id", "value_numeric")
    o = o.dropDuplicates(["obs_id"])
    q = o.groupBy("concept_id").agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.percentile_approx("value_numeric", [0.5, 0.9], accuracy).alias("q"),
    )
    return q.join(full_names(m.concept), "concept_id", "left").select(
        "concept_id", "concept", "n_obs", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )


def obs_root_groups(m: Model) -> DataFrame:
    """Every grouped obs resolved to the top of its form group, at most three levels up."""
    return obs_tree.obs_root_groups(m)


def latest_disposition(m: Model) -> DataFrame:
    """Each person's latest disposition with its note and visit."""
    roles = role_lookup(m.concept, {"Disposition": "disposition", "Disposition Note": "note"})
    o = m.obs.where(live()).join(roles, "concept_id")
    latest = (
        _with_answer(m, o.where(F.col("role") == "disposition"))
        .groupBy("person_id")
        .agg(F.max(F.struct("obs_datetime", "obs_id", "encounter_id", "obs_group_id", "answer")).alias("d"))
        .select(
            "person_id",
            F.col("d.encounter_id").alias("encounter_id"),
            F.col("d.obs_datetime").alias("obs_datetime"),
            F.col("d.answer").alias("disposition"),
            F.col("d.obs_group_id").alias("obs_group_id"),
        )
    )
    notes = (
        o.where((F.col("role") == "note") & F.col("obs_group_id").isNotNull())
        .groupBy("obs_group_id")
        .agg(F.max(F.struct("obs_id", "value_text")).alias("n"))
        .select("obs_group_id", F.col("n.value_text").alias("note"))
    )
    return (
        latest.join(notes, "obs_group_id", "left")
        .join(_visits_of(m), "encounter_id", "left")
        .select("person_id", "encounter_id", "visit_id", "obs_datetime", "disposition", "note")
    )


# Child questions of an immunization record and their output fields.
IMMUNIZATION_FIELDS = {
    "Vaccine": "vaccine",
    "Vaccine sequence": "sequence",
    "Vaccination date": "given",
    "Vaccine manufacturer": "manufacturer",
    "Vaccine lot number": "lot_number",
    "Vaccine expiry date": "expiry",
}


def immunizations(m: Model) -> DataFrame:
    """One row per live immunization record with its child values (greatest obs_id per child)."""
    record = lookup_concepts(m.concept, ["Immunization record"]).select("concept_id")
    records = (
        m.obs.where(live())
        .join(record, "concept_id", "left_semi")
        .select("obs_id", "person_id")
        .distinct()
    )
    roles = role_lookup(m.concept, IMMUNIZATION_FIELDS, col="field")
    kids = _with_answer(m, m.obs.where(live() & F.col("obs_group_id").isNotNull()).join(roles, "concept_id"))

    def pick(field: str, value: Column) -> Column:
        return F.max(F.when(F.col("field") == field, F.struct("obs_id", value.alias("v"))))["v"].alias(field)

    values = kids.groupBy(F.col("obs_group_id").alias("obs_id")).agg(
        pick("vaccine", F.col("answer")),
        pick("sequence", F.col("value_numeric").cast("int")),
        pick("given", F.to_date("value_datetime")),
        pick("manufacturer", F.col("value_text")),
        pick("lot_number", F.col("value_text")),
        pick("expiry", F.to_date("value_datetime")),
    )
    return records.join(values, "obs_id").where(F.col("vaccine").isNotNull())


def latest_vaccinations(m: Model) -> DataFrame:
    """Highest dose per person and vaccine, labelled as a dose number or a booster."""
    best = immunizations(m).groupBy("person_id", "vaccine").agg(
        F.max(F.struct("sequence", "given", "obs_id")).alias("b")
    )
    seq = F.col("b.sequence")
    label = F.when(seq < 10, seq.cast("string")).when(seq > 10, F.concat(F.lit("Booster "), (seq - 10).cast("string")))
    return best.select(
        "person_id", "vaccine", seq.alias("sequence"), F.col("b.given").alias("given"), label.alias("dose_label")
    )


def vaccination_history(m: Model) -> DataFrame:
    """Every dose per person and vaccine, highest dose first, with maker, lot and expiry."""
    doses = immunizations(m).groupBy("person_id", "vaccine").agg(
        F.sort_array(
            F.collect_list(
                F.struct("sequence", "given", "obs_id", "manufacturer", "lot_number", "expiry")
            ),
            asc=False,
        ).alias("d")
    )
    return doses.select(
        "person_id",
        "vaccine",
        F.transform(
            "d",
            lambda x: F.struct(
                x["sequence"].alias("sequence"),
                x["given"].alias("given"),
                x["manufacturer"].alias("manufacturer"),
                x["lot_number"].alias("lot_number"),
                x["expiry"].alias("expiry"),
            ),
        ).alias("doses"),
    )


def audit_posture_recording(m: Model) -> DataFrame:
    """Encounters that recorded posture although no blood pressure reading enabled that field.

    Posture is enabled by a systolic or diastolic reading that is present and
    not zero; the rule is evaluated per encounter in one aggregation.
    """
    roles = role_lookup(
        m.concept,
        {"Posture": "posture", "Systolic blood pressure": "bp", "Diastolic blood pressure": "bp"},
    )
    per_enc = (
        m.obs.where(live())
        .join(roles, "concept_id")
        .groupBy("encounter_id")
        .agg(
            F.bool_or((F.col("role") == "bp") & F.col("value_numeric").isNotNull() & (F.col("value_numeric") != 0))
            .alias("enabled"),
            F.min(F.when(F.col("role") == "posture", F.col("person_id"))).alias("person_id"),
            F.count_distinct(F.when(F.col("role") == "posture", F.col("obs_id"))).alias("posture_obs"),
        )
    )
    return per_enc.where((F.col("posture_obs") > 0) & ~F.coalesce("enabled", F.lit(False))).select(
        "encounter_id", "person_id", "posture_obs"
    )


def last_visits(m: Model, n: int | None) -> DataFrame:
    """(visit_id, patient_id) of each patient's ``n`` newest live visits (all when ``n`` is None)."""
    v = m.visit.where(live()).select("visit_id", "patient_id", "date_started")
    if n is None:
        return v.select("visit_id", "patient_id")
    w = Window.partitionBy("patient_id").orderBy(F.col("date_started").desc(), F.col("visit_id").desc())
    return v.withColumn("r", F.row_number().over(w)).where(F.col("r") <= n).select("visit_id", "patient_id")


def _obs_in_last_visits(m: Model, obs: DataFrame, n_visits: int | None) -> DataFrame:
    if n_visits is None:
        return obs
    visits = last_visits(m, n_visits).withColumnRenamed("patient_id", "person_id")
    return obs.join(_visits_of(m), "encounter_id").join(visits, ["visit_id", "person_id"], "left_semi")


def latest_obs_per_patient(
    m: Model, concepts: Sequence[str], scope: str = "latest", n_visits: int | None = None
) -> DataFrame:
    """Latest, initial or all values per patient and listed concept, by time and then obs_id, optionally from the last visits."""
    wanted = lookup_concepts(m.concept, concepts, "concept").select("concept_id", "concept")
    o = _obs_in_last_visits(m, m.obs.where(live()).join(wanted, "concept_id"), n_visits)
    cols = ["obs_id", "obs_datetime", "value_numeric", "value_coded", "value_text", "value_datetime"]
    if scope == "all":
        return o.select("person_id", "concept", *cols).distinct()
    agg = F.max if scope == "latest" else F.min
    return (
        o.groupBy("person_id", "concept")
        .agg(agg(F.struct("obs_datetime", *(c for c in cols if c != "obs_datetime"))).alias("o"))
        .select("person_id", "concept", *[F.col(f"o.{c}").alias(c) for c in cols])
    )


def obs_trend(m: Model, concepts: Sequence[str], n_visits: int | None = None) -> DataFrame:
    """Time-ordered numeric series per patient and listed concept, for trend charts."""
    wanted = lookup_concepts(m.concept, concepts, "concept").select("concept_id", "concept")
    o = m.obs.where(live() & F.col("value_numeric").isNotNull()).join(wanted, "concept_id")
    o = _obs_in_last_visits(m, o, n_visits).select("person_id", "concept", "obs_id", "obs_datetime", "value_numeric")
    return (
        o.distinct()
        .groupBy("person_id", "concept")
        .agg(F.array_sort(F.collect_list(F.struct("obs_datetime", "obs_id", "value_numeric"))).alias("s"))
        .select(
            "person_id",
            "concept",
            F.transform(
                "s", lambda x: F.struct(x["obs_datetime"].alias("obs_datetime"), x["value_numeric"].alias("value"))
            ).alias("series"),
        )
    )


def order_history(m: Model, order_type: str = "Lab Order", n_visits: int = 3) -> DataFrame:
    """Recent orders of one type from each patient's last visits, with the obs reporting on them."""
    visits = last_visits(m, n_visits)
    enc = m.encounter.where(live()).select("encounter_id", "visit_id")
    orders = (
        m.clinical_order.where(
            live()
            & (F.lower(F.trim("order_type")) == order_type.strip().lower())
            & (F.upper(F.trim("order_action")) == "NEW")
        )
        .select("order_id", "patient_id", "encounter_id", "concept_id", "date_created")
        .join(enc, "encounter_id")
        .join(visits, ["visit_id", "patient_id"])
    )
    results = (
        m.obs.where(live() & F.col("order_id").isNotNull())
        .select(
            "order_id",
            F.col("obs_id").alias("result_obs_id"),
            F.col("value_numeric").alias("result_numeric"),
            F.col("value_coded").alias("result_coded"),
            F.col("value_text").alias("result_text"),
        )
        .distinct()
    )
    return orders.join(results, "order_id", "left").select(
        "patient_id",
        "visit_id",
        "order_id",
        "concept_id",
        "date_created",
        "result_obs_id",
        "result_numeric",
        "result_coded",
        "result_text",
    )


# --- SQL statements of the same reports ---------------------------------------

_OBS_SQL_CTE = """
ckeys AS (SELECT DISTINCT concept_id, lower(trim(u.name)) AS k FROM concept, unnest(names) AS t(u)
          WHERE NOT coalesce(u.voided, false)),
cdim AS (SELECT c.concept_id, c.class_name,
           (SELECT first(u.name ORDER BY NOT coalesce(u.locale_preferred, false), u.name) FROM unnest(c.names) AS t(u)
            WHERE u.concept_name_type = 'FULLY_SPECIFIED' AND u.locale = 'en' AND NOT coalesce(u.voided, false)) AS full_name
         FROM concept c),
listed AS (SELECT * FROM (VALUES {listed_rows}) AS t(pos, listed)),
lc AS (SELECT DISTINCT k.concept_id, l.listed, l.pos FROM ckeys k JOIN listed l ON k.k = lower(trim(l.listed))),
lo AS (SELECT DISTINCT o.*, a.full_name AS answer FROM obs o LEFT JOIN cdim a ON a.concept_id = o.value_coded
       WHERE NOT o.voided)
"""


def _dec(col: str) -> str:
    return (
        f"CASE WHEN {col} IS NULL THEN NULL WHEN {col} = floor({col}) AND abs({col}) < 1e15 "
        f"THEN CAST(CAST({col} AS BIGINT) AS VARCHAR) ELSE CAST({col} AS VARCHAR) END"
    )


_IN_PERIOD = "o.obs_datetime >= TIMESTAMP '{start}' AND o.obs_datetime < TIMESTAMP '{end}' + INTERVAL 1 DAY"


def _age_band_sql(age: str, bands: Sequence[Band], high_inclusive: bool) -> str:
    op = "<=" if high_inclusive else "<"
    whens = " ".join(f"WHEN {age} >= {lo} AND {age} {op} {hi} THEN '{label}'" for label, lo, hi in bands)
    return f"CASE {whens} END"


_YEARS_SQL = (
    "floor(((year(CAST(o.obs_datetime AS DATE)) * 10000 + month(CAST(o.obs_datetime AS DATE)) * 100 + day(CAST(o.obs_datetime AS DATE)))"
    " - (year(p.birthdate) * 10000 + month(p.birthdate) * 100 + day(p.birthdate))) / 10000)"
)


def listed_rows(names: Sequence[str]) -> str:
    return ", ".join(f"({i + 1}, '{n.replace(chr(39), chr(39) * 2)}')" for i, n in enumerate(names))


OBSERVATION_LINE_LIST_SQL = (
    "WITH "
    + _OBS_SQL_CTE
    + """SELECT DISTINCT o.obs_id, o.person_id, e.visit_id, d.full_name AS concept, o.obs_datetime,
  coalesce("""
    + _dec("o.value_numeric")
    + """, o.answer, o.value_text, strftime(o.value_datetime, '%Y-%m-%d %H:%M:%S')) AS value
FROM lo o LEFT JOIN encounter e ON e.encounter_id = o.encounter_id LEFT JOIN cdim d ON d.concept_id = o.concept_id
WHERE o.concept_id IN (SELECT concept_id FROM lc) AND """
    + _IN_PERIOD
)

OBS_COUNTS_BY_AGE_GENDER_SQL = (
    "WITH "
    + _OBS_SQL_CTE
    + """, r AS (
  SELECT o.obs_id, o.person_id, d.full_name AS concept, coalesce(o.answer, """
    + _dec("o.value_numeric")
    + """, o.value_text) AS answer,
         {age_band} AS age_band, upper(p.gender) AS gender
  FROM lo o LEFT JOIN person p ON p.person_id = o.person_id LEFT JOIN cdim d ON d.concept_id = o.concept_id
  WHERE o.concept_id IN (SELECT concept_id FROM lc) AND """
    + _IN_PERIOD
    + """
    AND o.encounter_id IN (SELECT e.encounter_id FROM encounter e JOIN visit v ON v.visit_id = e.visit_id WHERE NOT v.voided))
SELECT concept, answer, age_band, gender, count(DISTINCT obs_id) AS obs_count FROM r GROUP BY ALL"""
)

NUMERIC_VALUE_HISTOGRAM_SQL = (
    "WITH "
    + _OBS_SQL_CTE
    + """, r AS (
  SELECT o.obs_id, d.full_name AS concept, {value_band} AS value_band, {age_band} AS age_band
  FROM lo o LEFT JOIN person p ON p.person_id = o.person_id LEFT JOIN cdim d ON d.concept_id = o.concept_id
  WHERE o.concept_id IN (SELECT concept_id FROM lc) AND o.value_numeric IS NOT NULL AND """
    + _IN_PERIOD
    + """)
SELECT concept, value_band, age_band, count(DISTINCT obs_id) AS obs_count FROM r GROUP BY ALL"""
)

OBS_COUNT_BY_CLASS_SQL = (
    "WITH "
    + _OBS_SQL_CTE
    + """SELECT d.concept_id, d.full_name AS concept, d.class_name, count(DISTINCT o.obs_id) AS obs_count
FROM lo o JOIN cdim d ON d.concept_id = o.concept_id
WHERE lower(d.class_name) IN ({classes}) AND """
    + _IN_PERIOD
    + " GROUP BY ALL"
)

OBS_VALUE_FREQUENCY_SQL = (
    "WITH "
    + _OBS_SQL_CTE
    + """, r AS (SELECT o.obs_id, d.full_name AS concept,
    coalesce(o.answer, """
    + _dec("o.value_numeric")
    + """, strftime(o.value_datetime, '%Y-%m-%d'), trim(o.value_text)) AS value
  FROM lo o LEFT JOIN cdim d ON d.concept_id = o.concept_id
  WHERE o.concept_id IN (SELECT concept_id FROM lc) AND """
    + _IN_PERIOD
    + """)
SELECT concept, value, count(DISTINCT obs_id) AS obs_count FROM r WHERE value IS NOT NULL GROUP BY ALL"""
)

ENCOUNTER_OBS_WIDE_SQL = (
    "WITH "
    + _OBS_SQL_CTE
    + """, r AS (SELECT o.encounter_id, lc.listed, o.person_id, o.obs_datetime, o.obs_id,
    coalesce(o.answer, """
    + _dec("o.value_numeric")
    + """, o.value_text, strftime(o.value_datetime, '%Y-%m-%d %H:%M:%S')) AS value,
    row_number() OVER (PARTITION BY o.encounter_id, lc.listed ORDER BY o.obs_datetime DESC, o.obs_id DESC) AS rn
  FROM lo o JOIN lc ON lc.concept_id = o.concept_id),
top AS (SELECT * FROM r WHERE rn = 1)
SELECT encounter_id, first(person_id ORDER BY obs_datetime DESC, obs_id DESC) AS person_id,
       map_from_entries(list({{'key': listed, 'value': value}})) AS "values"
FROM top GROUP BY encounter_id"""
)

NOTES_MENTIONING_PHRASES_SQL = (
    "WITH "
    + _OBS_SQL_CTE
    + """SELECT DISTINCT o.obs_id, o.person_id, o.encounter_id, o.obs_datetime,
  CASE WHEN instr(upper(o.value_text), 'INJ. TD') > 0 THEN 'INJ. TD' WHEN instr(upper(o.value_text), 'INJ TD') > 0 THEN 'INJ TD' END AS matched
FROM lo o WHERE o.concept_id IN (SELECT concept_id FROM ckeys WHERE k = 'consultation note') AND """
    + _IN_PERIOD
    + """ AND (instr(upper(o.value_text), 'INJ. TD') > 0 OR instr(upper(o.value_text), 'INJ TD') > 0)"""
)

NUMERIC_OBS_QUANTILES_SQL = (
    "WITH "
    + _OBS_SQL_CTE
    + """SELECT o.concept_id, d.full_name AS concept, count(DISTINCT o.obs_id) AS n_obs,
  quantile_cont(o.value_numeric, 0.5) AS p50, quantile_cont(o.value_numeric, 0.9) AS p90
FROM lo o LEFT JOIN cdim d ON d.concept_id = o.concept_id WHERE o.value_numeric IS NOT NULL GROUP BY ALL"""
)

OBS_ROOT_GROUPS_SQL = """
WITH n AS (SELECT DISTINCT obs_id, obs_group_id FROM obs),
s1 AS (SELECT a.obs_id, p.obs_id AS r1, p.obs_group_id AS u1 FROM n a LEFT JOIN n p ON p.obs_id = a.obs_group_id
       WHERE a.obs_group_id IS NOT NULL),
s2 AS (SELECT s1.*, p.obs_id AS r2, p.obs_group_id AS u2 FROM s1 LEFT JOIN n p ON p.obs_id = s1.u1 AND s1.r1 IS NOT NULL),
s3 AS (SELECT s2.*, p.obs_id AS r3, p.obs_group_id AS u3 FROM s2 LEFT JOIN n p ON p.obs_id = s2.u2 AND s2.r2 IS NOT NULL)
SELECT obs_id,
  CASE WHEN r3 IS NOT NULL THEN r3 WHEN r2 IS NOT NULL THEN r2 WHEN r1 IS NOT NULL THEN r1 ELSE obs_id END AS root_id,
  CAST(CASE WHEN r3 IS NOT NULL THEN 3 WHEN r2 IS NOT NULL THEN 2 WHEN r1 IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS depth,
  CASE WHEN r3 IS NOT NULL THEN u3 IS NULL WHEN r2 IS NOT NULL THEN u2 IS NULL WHEN r1 IS NOT NULL THEN u1 IS NULL
       ELSE false END AS complete
FROM s3
"""

LATEST_DISPOSITION_SQL = (
    "WITH "
    + _OBS_SQL_CTE
    + """, d AS (SELECT * FROM (SELECT o.*, row_number() OVER (PARTITION BY o.person_id ORDER BY o.obs_datetime DESC, o.obs_id DESC) AS rn
             FROM lo o WHERE o.concept_id IN (SELECT concept_id FROM ckeys WHERE k = 'disposition')) WHERE rn = 1),
nt AS (SELECT obs_group_id, first(value_text ORDER BY obs_id DESC) AS note FROM lo
       WHERE concept_id IN (SELECT concept_id FROM ckeys WHERE k = 'disposition note') AND obs_group_id IS NOT NULL
       GROUP BY obs_group_id)
SELECT d.person_id, d.encounter_id, e.visit_id, d.obs_datetime, d.answer AS disposition, nt.note
FROM d LEFT JOIN nt ON nt.obs_group_id = d.obs_group_id LEFT JOIN encounter e ON e.encounter_id = d.encounter_id"""
)

_IMMUNIZATION_SQL = (
    _OBS_SQL_CTE
    + """, rec AS (SELECT DISTINCT obs_id, person_id FROM lo
        WHERE concept_id IN (SELECT concept_id FROM ckeys WHERE k = 'immunization record')),
kid AS (SELECT o.obs_group_id, k.k, o.obs_id, o.answer, o.value_numeric, o.value_text, o.value_datetime FROM lo o
        JOIN ckeys k ON k.concept_id = o.concept_id
        WHERE k.k IN ('vaccine', 'vaccine sequence', 'vaccination date', 'vaccine manufacturer', 'vaccine lot number',
                      'vaccine expiry date') AND o.obs_group_id IS NOT NULL),
imm AS (SELECT rec.obs_id, rec.person_id,
   (SELECT first(answer ORDER BY obs_id DESC) FROM kid WHERE kid.obs_group_id = rec.obs_id AND k = 'vaccine') AS vaccine,
   (SELECT first(CAST(value_numeric AS INTEGER) ORDER BY obs_id DESC) FROM kid WHERE kid.obs_group_id = rec.obs_id AND k = 'vaccine sequence') AS sequence,
   (SELECT first(CAST(value_datetime AS DATE) ORDER BY obs_id DESC) FROM kid WHERE kid.obs_group_id = rec.obs_id AND k = 'vaccination date') AS given,
   (SELECT first(value_text ORDER BY obs_id DESC) FROM kid WHERE kid.obs_group_id = rec.obs_id AND k = 'vaccine manufacturer') AS manufacturer,
   (SELECT first(value_text ORDER BY obs_id DESC) FROM kid WHERE kid.obs_group_id = rec.obs_id AND k = 'vaccine lot number') AS lot_number,
   (SELECT first(CAST(value_datetime AS DATE) ORDER BY obs_id DESC) FROM kid WHERE kid.obs_group_id = rec.obs_id AND k = 'vaccine expiry date') AS expiry
  FROM rec),
imv AS (SELECT * FROM imm WHERE vaccine IS NOT NULL)
"""
)

LATEST_VACCINATIONS_SQL = (
    "WITH "
    + _IMMUNIZATION_SQL
    + """, b AS (SELECT *, row_number() OVER (PARTITION BY person_id, vaccine
               ORDER BY sequence DESC NULLS LAST, given DESC NULLS LAST, obs_id DESC) AS rn FROM imv)
SELECT person_id, vaccine, sequence, given,
  CASE WHEN sequence < 10 THEN CAST(sequence AS VARCHAR) WHEN sequence > 10 THEN 'Booster ' || CAST(sequence - 10 AS VARCHAR) END AS dose_label
FROM b WHERE rn = 1"""
)

VACCINATION_HISTORY_SQL = (
    "WITH "
    + _IMMUNIZATION_SQL
    + """SELECT person_id, vaccine,
  list({{'sequence': sequence, 'given': given, 'manufacturer': manufacturer, 'lot_number': lot_number, 'expiry': expiry}}
       ORDER BY sequence DESC NULLS LAST, given DESC NULLS LAST, obs_id DESC) AS doses
FROM imv GROUP BY person_id, vaccine"""
)

AUDIT_POSTURE_RECORDING_SQL = (
    "WITH "
    + _OBS_SQL_CTE
    + """, r AS (SELECT o.*, k.k FROM lo o JOIN (SELECT DISTINCT concept_id, k FROM ckeys
           WHERE k IN ('posture', 'systolic blood pressure', 'diastolic blood pressure')) k ON k.concept_id = o.concept_id),
g AS (SELECT encounter_id,
        bool_or(k <> 'posture' AND value_numeric IS NOT NULL AND value_numeric <> 0) AS enabled,
        min(person_id) FILTER (WHERE k = 'posture') AS person_id,
        count(DISTINCT obs_id) FILTER (WHERE k = 'posture') AS posture_obs
      FROM r GROUP BY encounter_id)
SELECT encounter_id, person_id, posture_obs FROM g WHERE posture_obs > 0 AND NOT coalesce(enabled, false)"""
)

_LAST_VISITS_SQL = """
lv AS (SELECT visit_id, patient_id FROM (SELECT visit_id, patient_id,
         row_number() OVER (PARTITION BY patient_id ORDER BY date_started DESC, visit_id DESC) AS r
       FROM visit WHERE NOT voided) WHERE r <= {n_visits})
"""

LATEST_OBS_PER_PATIENT_SQL = (
    "WITH "
    + _OBS_SQL_CTE
    + ", "
    + _LAST_VISITS_SQL
    + """, r AS (SELECT o.person_id, lc.listed AS concept, o.obs_id, o.obs_datetime, o.value_numeric, o.value_coded,
                o.value_text, o.value_datetime,
                row_number() OVER (PARTITION BY o.person_id, lc.listed ORDER BY o.obs_datetime DESC, o.obs_id DESC) AS rn
         FROM lo o JOIN lc ON lc.concept_id = o.concept_id JOIN encounter e ON e.encounter_id = o.encounter_id
         JOIN lv ON lv.visit_id = e.visit_id AND lv.patient_id = o.person_id)
SELECT person_id, concept, obs_id, obs_datetime, value_numeric, value_coded, value_text, value_datetime FROM r WHERE rn = 1"""
)

OBS_TREND_SQL = (
    "WITH "
    + _OBS_SQL_CTE
    + """, r AS (SELECT DISTINCT o.person_id, lc.listed AS concept, o.obs_id, o.obs_datetime, o.value_numeric
         FROM lo o JOIN lc ON lc.concept_id = o.concept_id WHERE o.value_numeric IS NOT NULL)
SELECT person_id, concept, list({{'obs_datetime': obs_datetime, 'value': value_numeric}} ORDER BY obs_datetime, obs_id) AS series
FROM r GROUP BY person_id, concept"""
)

ORDER_HISTORY_SQL = (
    "WITH "
    + _LAST_VISITS_SQL
    + """, od AS (SELECT o.patient_id, e.visit_id, o.order_id, o.concept_id, o.date_created
       FROM clinical_order o JOIN encounter e ON e.encounter_id = o.encounter_id AND NOT e.voided
       JOIN lv ON lv.visit_id = e.visit_id AND lv.patient_id = o.patient_id
       WHERE NOT o.voided AND lower(trim(o.order_type)) = '{order_type}' AND upper(trim(o.order_action)) = 'NEW'),
res AS (SELECT DISTINCT order_id, obs_id, value_numeric, value_coded, value_text FROM obs
        WHERE NOT voided AND order_id IS NOT NULL)
SELECT od.patient_id, od.visit_id, od.order_id, od.concept_id, od.date_created, res.obs_id AS result_obs_id,
  res.value_numeric AS result_numeric, res.value_coded AS result_coded, res.value_text AS result_text
FROM od LEFT JOIN res ON res.order_id = od.order_id"""
)


def age_band_sql(bands: Sequence[Band] = DEFAULT_AGE_BANDS) -> str:
    return _age_band_sql(_YEARS_SQL, bands, True)


def value_band_sql(bands: Sequence[Band] = DEFAULT_VALUE_BANDS) -> str:
    return _age_band_sql("o.value_numeric", bands, False)
