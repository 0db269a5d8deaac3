"""Data-quality audits of where forms are filled, and the appointment list."""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions.columns import live, ts_lit
from wardbook.sources.model import Model

# Visit types each form may be filled on; an empty list allows every type.
FORM_VISIT_TYPES: Mapping[str, Sequence[str]] = {
    "Vitals": (),
    "Diabetes follow up form": ("NCD", "OPD"),
    "Hypertension follow up form": ("NCD", "OPD"),
    "Tuberculosis follow up form": ("NCD", "OPD"),
    "Antenatal form": ("OPD", "IPD"),
    "Child welfare form": ("OPD",),
    "Immunization form": ("OPD",),
    "Eye examination form": ("Eye",),
}


def audit_form_visit_types(m: Model, rules: Mapping[str, Sequence[str]] = FORM_VISIT_TYPES) -> DataFrame:
    """Forms filled on a visit type outside the form's allowed types.

    The rule table is broadcast; one row per (encounter, form) that broke its
    rule: encounter_id, visit_id, person_id, form_name, visit_type, obs (the
    number of live obs of that form in the encounter). Forms without a rule,
    and rules with an empty list, allow every visit type.
    """
    spark = m.spark
    allowed = spark.createDataFrame(
        [(f.strip().lower(), [t.strip().lower() for t in types]) for f, types in rules.items() if types],
        "form_key string, allowed array<string>",
    )
    filled = (
        m.obs.where(live() & F.col("form_name").isNotNull())
        .groupBy("encounter_id", "form_name")
        .agg(F.min("person_id").alias("person_id"), F.count_distinct("obs_id").alias("obs"))
        .withColumn("form_key", F.lower(F.trim("form_name")))
    )
    visits = m.encounter.select("encounter_id", "visit_id").join(
        m.visit.where(live()).select("visit_id", "visit_type"), "visit_id"
    )
    return (
        filled.join(F.broadcast(allowed), "form_key")
        .join(visits, "encounter_id")
        .where(~F.array_contains("allowed", F.lower(F.trim("visit_type"))))
        .select("encounter_id", "visit_id", "person_id", "form_name", "visit_type", "obs")
    )


def appointment_slots(m: Model, as_of: str, zone: str = "UTC") -> DataFrame:
    """Upcoming and past appointments with local date and time slot, and which can be joined.

    Slots are shown in ``zone``; ``as_of`` is a time in UTC. A virtual appointment
    that is ``Scheduled`` and not yet over can be joined; one without an end is
    over once it has begun. The session's own time zone plays no part.
    """
    utc = lambda c: F.timestamp_add("MICROSECOND", F.unix_micros(c), ts_lit("1970-01-01"))
    local = lambda c: F.convert_timezone(F.lit("UTC"), F.lit(zone), utc(F.col(c))).cast("string")
    now = ts_lit(as_of)
    return m.appointment.select(
        "appointment_id",
        "patient_id",
        "service",
        "kind",
        "status",
        F.when(utc(F.col("start_time")) >= now, "upcoming").otherwise("past").alias("when"),
        F.substring(local("start_time"), 1, 10).cast("date").alias("local_date"),
        F.concat_ws(" - ", F.substring(local("start_time"), 12, 5), F.substring(local("end_time"), 12, 5)).alias("slot"),
        ((F.col("kind") == "Virtual") & (F.col("status") == "Scheduled") & (utc(F.coalesce("end_time", "start_time")) >= now)).alias("joinable"),
    )


def audit_form_visit_types_sql(rules: Mapping[str, Sequence[str]] = FORM_VISIT_TYPES) -> str:
    """The same audit as SQL over the raw tables (DuckDB dialect)."""
    values = ", ".join(
        f"('{f.strip().lower()}', [{', '.join(repr(t.strip().lower()) for t in types)}])"
        for f, types in rules.items()
        if types
    )
    return f"""
WITH rules AS (SELECT * FROM (VALUES {values}) AS t(form_key, allowed)),
filled AS (SELECT encounter_id, form_name, min(person_id) AS person_id, count(DISTINCT obs_id) AS obs
           FROM obs WHERE NOT voided AND form_name IS NOT NULL GROUP BY encounter_id, form_name)
SELECT f.encounter_id, v.visit_id, f.person_id, f.form_name, v.visit_type, f.obs
FROM filled f JOIN rules r ON r.form_key = lower(trim(f.form_name))
JOIN encounter e ON e.encounter_id = f.encounter_id JOIN visit v ON v.visit_id = e.visit_id AND NOT v.voided
WHERE NOT list_contains(r.allowed, lower(trim(v.visit_type)))
"""
