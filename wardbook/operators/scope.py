"""Filters and columns that all report types share.

A report's configuration narrows its rows by concept, visit type, place or
programme and dates them by one of several events; an empty list restricts
nothing. Line lists can show who the patient is, which visit a row belongs to
and who recorded it.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.functions.columns import DateLike, completed_years, first_live, full_name, hospital_number, in_period, is_one_of, live, norm, norm_text
from wardbook.operators.concepts import lookup_concepts
from wardbook.sources.model import Model

# Events that a period can be matched against.
DATE_FIELDS = ("obs", "encounter", "visit_start", "visit_stop")


@dataclass(frozen=True)
class Scope:
    """Which observations a report takes, besides their concepts. Empty lists restrict nothing."""

    visit_types: Sequence[str] = ()
    locations: Sequence[str] = ()
    programs: Sequence[str] = ()
    closed_only: bool = False
    date_field: str = "obs"


EVERYTHING = Scope()


def scoped_obs(m: Model, start: DateLike, end: DateLike, scope: Scope = EVERYTHING) -> DataFrame:
    """Live observations dated in the period and within ``scope``.

    They are dated by themselves, by the day their encounter was entered, or by
    the start or stop of their visit. Tables that the scope doesn't ask about aren't read.
    """
    if scope.date_field not in DATE_FIELDS:
        raise ValueError(f"date_field must be one of {DATE_FIELDS}, not {scope.date_field!r}")
    obs = m.obs.where(live())
    if scope.date_field == "obs":
        obs = obs.where(in_period("obs_datetime", start, end))
    if scope.programs:
        episodes = m.patient_program.where(live() & is_one_of("program", scope.programs)).select(F.explode("episode_encounter_ids").alias("encounter_id"))
        obs = obs.join(episodes, "encounter_id", "left_semi")
    by_visit = bool(scope.visit_types or scope.closed_only or scope.date_field.startswith("visit"))
    if not (by_visit or scope.locations or scope.date_field == "encounter"):
        return obs
    encounters = m.encounter.where(live())
    if scope.locations:
        encounters = encounters.where(is_one_of("location", scope.locations))
    if scope.date_field == "encounter":
        encounters = encounters.where(in_period("date_created", start, end))
    if by_visit:
        v = m.visit.where(live())
        if scope.visit_types:
            v = v.where(is_one_of("visit_type", scope.visit_types))
        if scope.closed_only:
            v = v.where(F.col("date_stopped").isNotNull())
        if scope.date_field.startswith("visit"):
            v = v.where(in_period("date_started" if scope.date_field == "visit_start" else "date_stopped", start, end))
        encounters = encounters.join(v.select("visit_id"), "visit_id", "left_semi")
    return obs.join(encounters.select("encounter_id"), "encounter_id", "left_semi")


def of_concepts(obs: DataFrame, concept: DataFrame, names: Sequence[str] = (), classes: Sequence[str] = ()) -> DataFrame:
    """``obs`` whose concept has one of the names and one of the classes; an empty list restricts nothing."""
    if names:
        obs = obs.join(lookup_concepts(concept, names).select("concept_id"), "concept_id", "left_semi")
    if classes:
        obs = obs.join(F.broadcast(concept.where(is_one_of("class_name", classes)).select("concept_id")), "concept_id", "left_semi")
    return obs


def matches_value(number: Column, text: Column, wanted: Sequence[str]) -> Column:
    """True when a value is in any wanted range (``0..20``, ``100..``, ``..5``), equals a number, or reads as a wanted text."""
    found = F.lit(False)
    for spec in wanted:
        low, dots, high = spec.partition("..")
        try:
            a = float(low) if low.strip() else None
            b = float(high) if high.strip() else None
        except ValueError:
            found = found | F.coalesce(norm(text) == norm_text(spec), F.lit(False))
            continue
        inside = number.isNotNull()
        if a is not None:
            inside = inside & (number >= a if dots else number == a)
        if b is not None:
            inside = inside & (number <= b)
        found = found | inside
    return found


def with_patient(m: Model, df: DataFrame, key: str, at: Column, attributes: Sequence[str] = (), address: Sequence[str] = ()) -> DataFrame:
    """``df`` with who the patient ``key`` is: hospital number, name, gender, age at ``at``, and the listed attributes and address parts.

    Each attribute and address part becomes a column of that name; unknown ones are null, and columns that ``df`` already has stay.
    """
    first = first_live(F.col("addresses"))
    parts = {f.name for f in m.person.schema["addresses"].dataType.elementType.fields}
    found = {
        "patient_identifier": hospital_number(F.col("identifiers")),
        "patient_name": full_name(F.col("names")),
        "gender": F.upper("gender"),
        "__birthdate": F.col("birthdate"),
        **{a: first[a] if a in parts else F.lit(None).cast("string") for a in address},
        **{a: first_live(F.col("attributes"), lambda x, a=a: norm(x["attribute_type"]) == norm_text(a))["value"] for a in attributes},
    }
    taken = {c.lower() for c in df.columns}
    found = {name: value for name, value in found.items() if name.lower() not in taken}
    people = m.person.select(F.col("person_id").alias("__person"), *[v.alias(k) for k, v in found.items()])
    age = [] if "age_years" in taken else [completed_years(F.col("__birthdate"), at).alias("age_years")]
    shown = [f"`{c}`" for c in found if c != "__birthdate"]
    return df.join(people, F.col(key) == F.col("__person"), "left").select(*[f"`{c}`" for c in df.columns], *shown, *age)


def with_visit(m: Model, df: DataFrame, attributes: Sequence[str] = (), details: bool = False) -> DataFrame:
    """``df``, which has a ``visit_id``, with the listed visit attributes and, on request, the visit's type, place, start and stop."""
    found = {a: first_live(F.col("attributes"), lambda x, a=a: norm(x["name"]) == norm_text(a))["value_reference"] for a in attributes}
    if details:
        found |= {"visit_type": F.col("visit_type"), "visit_location": F.col("location"), "date_started": F.col("date_started"), "date_stopped": F.col("date_stopped")}
    taken = {c.lower() for c in df.columns}
    found = {name: value for name, value in found.items() if name.lower() not in taken}
    if not found:
        return df
    visits = m.visit.select("visit_id", *[v.alias(k) for k, v in found.items()])
    return df.join(visits, "visit_id", "left").select(*[f"`{c}`" for c in [*df.columns, *found]])
