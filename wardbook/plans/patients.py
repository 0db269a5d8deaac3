"""Patient and concept dimensions, registrations and duplicate-record groups."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions.columns import (
    DateLike,
    completed_years,
    date_lit,
    first_live,
    full_name,
    hospital_number,
    in_period,
    live,
)
from wardbook.operators import concepts as concept_ops
from wardbook.operators.components import connected_components
from wardbook.operators.obs_tree import below
from wardbook.sources.model import Model


def patient_dimension(m: Model, as_of: DateLike = "2025-01-01") -> DataFrame:
    """One row per live patient, never multiplied by extra names, addresses or identifiers.

    Every child list is reduced inside the row (preferred or first live
    entry), so the only join is the broadcast concept lookup of residency.
    """
    names = F.broadcast(
        concept_ops.concept_dimension(m.concept).select(F.col("concept_id").alias("rid"), F.col("full_name").alias("residency"))
    )
    residency_value = first_live(F.col("attributes"), lambda a: a["attribute_type"] == "Residency category")["value"]
    people = m.person.where(live()).select(
        "person_id",
        full_name(F.col("names")).alias("full_name"),
        F.upper("gender").alias("gender"),
        hospital_number(F.col("identifiers"), trim=True).alias("hospital_number"),
        first_live(F.col("addresses"))["city_village"].alias("city"),
        F.trim(residency_value).try_cast("bigint").alias("rid"),
        completed_years(F.col("birthdate"), date_lit(as_of)).alias("age_years"),
    )
    return people.join(names, "rid", "left").select(
        "person_id", "full_name", "gender", "hospital_number", "city", "residency", "age_years"
    )


_PERSON_SQL = """
pp AS (SELECT *,
         coalesce(list_filter(names, lambda n: NOT coalesce(n.voided, false) AND coalesce(n.preferred, false))[1],
                  list_filter(names, lambda n: NOT coalesce(n.voided, false))[1]) AS nm,
         list_filter(identifiers, lambda i: i.identifier_type = 'Hospital number' AND NOT coalesce(i.voided, false))[1].identifier AS hn
       FROM person)
"""
_FULL_NAME_SQL = (
    "nullif(concat_ws(' ', nullif(trim(nm.given_name), ''), nullif(trim(nm.middle_name), ''), "
    "nullif(trim(nm.family_name), '')), '')"
)

PATIENT_DIMENSION_SQL = (
    "WITH "
    + _PERSON_SQL
    + """, cdim AS (SELECT c.concept_id,
           (SELECT first(u.name ORDER BY NOT coalesce(u.locale_preferred, false), u.name) FROM unnest(c.names) AS t(u)
            WHERE u.concept_name_type = 'FULLY_SPECIFIED' AND u.locale = 'en' AND NOT coalesce(u.voided, false)) AS full_name
         FROM concept c)
SELECT person_id, """
    + _FULL_NAME_SQL
    + """ AS full_name, upper(gender) AS gender, trim(hn) AS hospital_number,
  list_filter(addresses, lambda a: NOT coalesce(a.voided, false))[1].city_village AS city,
  d.full_name AS residency,
  CAST(floor(((year(DATE '{as_of}') * 10000 + month(DATE '{as_of}') * 100 + day(DATE '{as_of}'))
        - (year(birthdate) * 10000 + month(birthdate) * 100 + day(birthdate))) / 10000) AS INTEGER) AS age_years
FROM pp LEFT JOIN cdim d ON d.concept_id = TRY_CAST(trim(list_filter(attributes,
  lambda a: a.attribute_type = 'Residency category' AND NOT coalesce(a.voided, false))[1].value) AS BIGINT)
WHERE NOT voided
"""
)


def concept_dimension(m: Model) -> DataFrame:
    """One row per concept with full name, short name, class and set size."""
    return concept_ops.concept_dimension(m.concept)


CONCEPT_DIMENSION_SQL = """
SELECT c.concept_id,
  (SELECT first(u.name ORDER BY NOT coalesce(u.locale_preferred, false), u.name) FROM unnest(c.names) AS t(u)
   WHERE u.concept_name_type = 'FULLY_SPECIFIED' AND u.locale = 'en' AND NOT coalesce(u.voided, false)) AS full_name,
  (SELECT first(u.name ORDER BY NOT coalesce(u.locale_preferred, false), u.name) FROM unnest(c.names) AS t(u)
   WHERE u.concept_name_type = 'SHORT' AND u.locale = 'en' AND NOT coalesce(u.voided, false)) AS short_name,
  c.class_name, c.retired, CAST(len(list_distinct(coalesce(c.set_members, []))) AS INTEGER) AS member_count
FROM concept c
"""


def expand_concept_set(m: Model, set_name: str) -> DataFrame:
    """Direct members of a named concept set with their names and classes."""
    return concept_ops.expand_concept_set(m.concept, set_name)


EXPAND_CONCEPT_SET_SQL = """
WITH cdim AS (SELECT c.concept_id, c.class_name,
  (SELECT first(u.name ORDER BY NOT coalesce(u.locale_preferred, false), u.name) FROM unnest(c.names) AS t(u)
   WHERE u.concept_name_type = 'FULLY_SPECIFIED' AND u.locale = 'en' AND NOT coalesce(u.voided, false)) AS full_name
  FROM concept c),
sets AS (SELECT DISTINCT c.concept_id AS set_id, m AS member_id
         FROM concept c, unnest(list_distinct(c.set_members)) AS t(m)
         WHERE c.concept_id IN (SELECT concept_id FROM concept, unnest(names) AS t(u)
                                WHERE NOT coalesce(u.voided, false) AND lower(trim(u.name)) = lower(trim('{set_name}'))))
SELECT s.set_id, s.member_id, d.full_name AS member_name, d.class_name AS member_class
FROM sets s LEFT JOIN cdim d ON d.concept_id = s.member_id
"""


def registered_patients(m: Model, start: DateLike, end: DateLike) -> DataFrame:
    """Live persons registered in the period with their identity details."""
    return m.person.where(live() & in_period("date_created", start, end)).select(
        "person_id",
        hospital_number(F.col("identifiers"), trim=True).alias("hospital_number"),
        full_name(F.col("names")).alias("full_name"),
        F.upper("gender").alias("gender"),
        "birthdate",
        "date_created",
    )


REGISTERED_PATIENTS_SQL = (
    "WITH "
    + _PERSON_SQL
    + "SELECT person_id, trim(hn) AS hospital_number, "
    + _FULL_NAME_SQL
    + """ AS full_name, upper(gender) AS gender, birthdate, date_created
FROM pp WHERE NOT voided AND date_created >= TIMESTAMP '{start}' AND date_created < TIMESTAMP '{end}' + INTERVAL 1 DAY
"""
)


def date_value_patients(m: Model, start: DateLike, end: DateLike, concepts: Sequence[str], template: str | None = None) -> DataFrame:
    """Live patients whose date-valued obs of the listed concepts falls in the period, optionally only those filled in on a template."""
    wanted = concept_ops.lookup_concepts(m.concept, concepts).select("concept_id")
    names = concept_ops.full_names(m.concept)
    people = m.person.where(live()).select(
        "person_id", hospital_number(F.col("identifiers"), trim=False).alias("hospital_number")
    )
    dated = m.obs.where(live() & in_period("value_datetime", start, end))
    if template is not None:
        forms = m.obs.where(live()).join(concept_ops.lookup_concepts(m.concept, [template]).select("concept_id"), "concept_id", "left_semi")
        dated = dated.join(below(m, forms.select(F.col("obs_id").alias("root_id"))).select("obs_id"), "obs_id", "left_semi")
    return (
        dated.join(wanted, "concept_id", "left_semi")
        .select("person_id", "concept_id", F.to_date("value_datetime").alias("value_date"))
        .distinct()
        .join(names, "concept_id")
        .join(people, "person_id")
        .select("person_id", "concept", "value_date", "hospital_number")
        .distinct()
    )


DATE_VALUE_PATIENTS_SQL = (
    "WITH "
    + _PERSON_SQL
    + """, cdim AS (SELECT c.concept_id,
  (SELECT first(u.name ORDER BY NOT coalesce(u.locale_preferred, false), u.name) FROM unnest(c.names) AS t(u)
   WHERE u.concept_name_type = 'FULLY_SPECIFIED' AND u.locale = 'en' AND NOT coalesce(u.voided, false)) AS full_name
  FROM concept c),
ck AS (SELECT DISTINCT concept_id FROM concept, unnest(names) AS t(u)
       WHERE NOT coalesce(u.voided, false) AND lower(trim(u.name)) IN ({concept_keys}))
SELECT DISTINCT o.person_id, d.full_name AS concept, CAST(o.value_datetime AS DATE) AS value_date, pp.hn AS hospital_number
FROM obs o JOIN pp ON pp.person_id = o.person_id AND NOT pp.voided JOIN cdim d ON d.concept_id = o.concept_id
WHERE NOT o.voided AND o.concept_id IN (SELECT concept_id FROM ck)
  AND o.value_datetime >= TIMESTAMP '{start}' AND o.value_datetime < TIMESTAMP '{end}' + INTERVAL 1 DAY
"""
)


def _match_name(names):
    n = F.coalesce(
        F.get(F.filter(names, lambda x: ~F.coalesce(x["voided"], F.lit(False)) & F.coalesce(x["preferred"], F.lit(False))), 0),
        F.get(F.filter(names, lambda x: ~F.coalesce(x["voided"], F.lit(False))), 0),
    )
    given, family = F.lower(F.trim(n["given_name"])), F.lower(F.trim(n["family_name"]))
    return F.when((given != "") & (family != ""), F.concat_ws(" ", given, family))


def duplicate_patient_groups(m: Model) -> DataFrame:
    """Groups of live person records that belong to one patient.

    Records are linked through a shared live National ID (trimmed) or an
    identical match name and birthdate. Each shared value becomes a key node
    linked to its records, never to every other record holding it, and the
    groups are the connected components of that record-key graph.
    """
    people = m.person.where(live())
    nid_links = people.select(
        "person_id",
        F.explode(
            F.transform(
                F.filter(
                    "identifiers",
                    lambda i: (i["identifier_type"] == "National ID")
                    & ~F.coalesce(i["voided"], F.lit(False))
                    & (F.trim(F.coalesce(i["identifier"], F.lit(""))) != ""),
                ),
                lambda i: F.concat(F.lit("nid:"), F.trim(i["identifier"])),
            )
        ).alias("key"),
    )
    name_links = people.select(
        "person_id",
        F.concat(F.lit("nb:"), _match_name(F.col("names")), F.lit("|"), F.col("birthdate").cast("string")).alias(
            "key"
        ),
    ).where(F.col("key").isNotNull())
    links = nid_links.unionByName(name_links).distinct()
    groups = connected_components(links, "person_id", "key")
    sized = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sized.where(F.col("group_size") >= 2), "group_id").select("person_id", "group_id", "group_size")
