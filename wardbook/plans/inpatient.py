"""Inpatient reports: census, discharges, bed stays, occupancy and admission lists."""

from __future__ import annotations

import datetime as dt
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.functions.columns import (
    DateLike,
    date_lit,
    first_live,
    full_name,
    hospital_number,
    in_period,
    iso,
    live,
    norm,
    shortest_decimal,
    ts_lit,
)
from wardbook.operators.combine import side_by_side
from wardbook.operators.concepts import concept_dimension, full_names, lookup_concepts, role_lookup
from wardbook.plans.orders import merge_intervals
from wardbook.sources.model import Model


def typed_encounters(m: Model) -> DataFrame:
    """Encounters with their type and void reason normalised for comparison."""
    return m.encounter.select(
        "encounter_id",
        "visit_id",
        "patient_id",
        "encounter_datetime",
        "voided",
        "date_voided",
        norm("encounter_type").alias("etype"),
        norm("void_reason").alias("reason"),
        "location",
        "provider_id",
        "provider_name",
    )


def _undone(col_type="etype") -> Column:
    return (F.col(col_type) == "discharge") & F.col("voided") & (F.col("reason") == "undo discharge")


def daily_census(m: Model, start: DateLike, end: DateLike) -> DataFrame:
    """One-row inpatient census for a period.

    ``previous`` counts admissions before the start that no later discharge
    of the patient closed before the start; it is computed from each
    patient's last discharge before the start, an equi-join rather than a
    theta join over all pairs of a patient's encounters. An undone discharge
    counts again as an admission on the day it was undone.
    """
    e = typed_encounters(m)
    before = F.col("encounter_datetime") < ts_lit(iso(start))
    adm_live = e.where(live() & (F.col("etype") == "admission"))
    last_discharge = (
        e.where(live() & (F.col("etype") == "discharge") & before)
        .groupBy("patient_id")
        .agg(F.max("encounter_datetime").alias("last_discharge"))
    )
    previous = (
        adm_live.where(before)
        .join(last_discharge, "patient_id", "left")
        .where(F.col("last_discharge").isNull() | (F.col("last_discharge") <= F.col("encounter_datetime")))
        .agg(F.count(F.lit(1)).alias("previous"))
    )
    in_p = in_period("encounter_datetime", start, end)
    movements = e.agg(
        (
            F.count_if(live() & (F.col("etype") == "admission") & in_p)
            + F.count_if(_undone() & in_period("date_voided", start, end))
        ).alias("admissions"),
        F.count_if((F.col("etype") == "discharge") & in_p & (live() | _undone())).alias("discharges"),
    )
    admitted = adm_live.select(F.col("patient_id").alias("person_id")).distinct()
    moved = (
        e.where(live() & F.col("etype").isin("admission", "discharge"))
        .select(F.col("patient_id").alias("person_id"))
        .distinct()
    )
    roles = role_lookup(m.concept, {"Refer In Details": "refer_in", "Referral Form": "refer_out"})
    obs = (
        m.obs.where(live() & in_period("obs_datetime", start, end))
        .select("obs_id", "person_id", "concept_id")
        .join(roles, "concept_id")
    )
    refer_in = (
        obs.where(F.col("role") == "refer_in")
        .join(admitted, "person_id", "left_semi")
        .agg(F.count_distinct("obs_id").alias("refer_in"))
    )
    refer_out = (
        obs.where(F.col("role") == "refer_out")
        .join(moved, "person_id", "left_semi")
        .agg(F.count_distinct("obs_id").alias("refer_out"))
    )
    deaths = (
        m.person.where(F.col("dead") & in_period("death_date", start, end))
        .select("person_id")
        .join(moved, "person_id", "left_semi")
        .agg(F.count_distinct("person_id").alias("deaths"))
    )
    row = side_by_side(previous, movements, refer_in, refer_out, deaths)
    cols = ["previous", "admissions", "discharges", "refer_in", "refer_out", "deaths"]
    return row.select(
        *[F.col(c).cast("bigint").alias(c) for c in cols],
        (F.col("previous") + F.col("admissions") - F.col("discharges")).cast("bigint").alias("total"),
    )


_PERIOD_SQL = "{col} >= TIMESTAMP '{start}' AND {col} < TIMESTAMP '{end}' + INTERVAL 1 DAY"


def _p(col: str) -> str:
    return _PERIOD_SQL.replace("{col}", col)


_CONCEPT_KEYS_SQL = """
ckeys AS (SELECT DISTINCT concept_id, lower(trim(u.name)) AS k FROM concept, unnest(names) AS t(u)
          WHERE NOT coalesce(u.voided, false))
"""

DAILY_CENSUS_SQL = (
    "WITH "
    + _CONCEPT_KEYS_SQL
    + """,
e AS (SELECT *, lower(trim(encounter_type)) AS et, lower(trim(void_reason)) AS rs FROM encounter),
prev AS (
  SELECT count(*) AS previous FROM e a
  WHERE NOT a.voided AND a.et = 'admission' AND a.encounter_datetime < TIMESTAMP '{start}'
    AND NOT EXISTS (SELECT 1 FROM e d WHERE d.patient_id = a.patient_id AND NOT d.voided AND d.et = 'discharge'
                    AND d.encounter_datetime > a.encounter_datetime AND d.encounter_datetime < TIMESTAMP '{start}')),
mv AS (
  SELECT count(*) FILTER (WHERE NOT voided AND et = 'admission' AND """
    + _p("encounter_datetime")
    + """)
       + count(*) FILTER (WHERE et = 'discharge' AND voided AND rs = 'undo discharge' AND """
    + _p("date_voided")
    + """) AS admissions,
         count(*) FILTER (WHERE et = 'discharge' AND """
    + _p("encounter_datetime")
    + """ AND (NOT voided OR rs = 'undo discharge')) AS discharges
  FROM e),
admitted AS (SELECT DISTINCT patient_id FROM e WHERE NOT voided AND et = 'admission'),
moved AS (SELECT DISTINCT patient_id FROM e WHERE NOT voided AND et IN ('admission', 'discharge')),
ri AS (SELECT count(DISTINCT o.obs_id) AS refer_in FROM obs o
       WHERE NOT o.voided AND """
    + _p("o.obs_datetime")
    + """
         AND o.concept_id IN (SELECT concept_id FROM ckeys WHERE k = 'refer in details')
         AND o.person_id IN (SELECT patient_id FROM admitted)),
ro AS (SELECT count(DISTINCT o.obs_id) AS refer_out FROM obs o
       WHERE NOT o.voided AND """
    + _p("o.obs_datetime")
    + """
         AND o.concept_id IN (SELECT concept_id FROM ckeys WHERE k = 'referral form')
         AND o.person_id IN (SELECT patient_id FROM moved)),
de AS (SELECT count(DISTINCT person_id) AS deaths FROM person
       WHERE dead AND """
    + _p("death_date")
    + """ AND person_id IN (SELECT patient_id FROM moved))
SELECT previous, admissions, discharges, refer_in, refer_out, deaths, previous + admissions - discharges AS total
FROM prev, mv, ri, ro, de
"""
)


def discharge_timing(m: Model, start: DateLike, end: DateLike, cutoff: str = "11:00:00") -> DataFrame:
    """Discharges (live or undone) in the period strictly before and strictly after a time of day."""
    h, mi, s = (int(x) for x in (cutoff.split(":") + ["0", "0"])[:3])
    e = typed_encounters(m).where(
        (F.col("etype") == "discharge") & in_period("encounter_datetime", start, end) & (live() | _undone())
    )
    ts = F.col("encounter_datetime")
    cut = F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.lit(h), F.lit(mi), F.lit(s))
    return e.agg(F.count_if(ts < cut).alias("before_cutoff"), F.count_if(ts > cut).alias("after_cutoff"))


DISCHARGE_TIMING_SQL = (
    """
SELECT count(*) FILTER (WHERE CAST(encounter_datetime AS TIME) < TIME '11:00:00') AS before_cutoff,
       count(*) FILTER (WHERE CAST(encounter_datetime AS TIME) > TIME '11:00:00') AS after_cutoff
FROM encounter
WHERE lower(trim(encounter_type)) = 'discharge' AND """
    + _p("encounter_datetime")
    + """
  AND (NOT voided OR lower(trim(void_reason)) = 'undo discharge')
"""
)


def _stay_days(as_of: str) -> Column:
    """Length of one bed stay in days: 1 when it starts and stops on one date."""
    start = F.to_date("date_started")
    stop = F.to_date(F.coalesce(F.col("date_stopped"), ts_lit(as_of)))
    same_day = F.col("date_stopped").isNotNull() & (F.to_date("date_stopped") == start)
    return F.when(same_day, F.lit(1)).otherwise(F.datediff(stop, start)).cast("bigint")


def stays_in_period(m: Model, start: DateLike, end: DateLike, as_of: str) -> DataFrame:
    """Live bed stays starting in the period, one row per (patient, start time)."""
    return (
        m.bed_stay.where(live() & in_period("date_started", start, end))
        .groupBy("patient_id", "date_started")
        .agg(
            F.sum(_stay_days(as_of)).alias("days"),
            F.when(F.count_if(F.col("date_stopped").isNull()) > 0, None)
            .otherwise(F.max("date_stopped"))
            .alias("date_stopped"),
        )
    )


def length_of_stay(m: Model, start: DateLike, end: DateLike, as_of: str = "2025-01-01 00:00:00") -> DataFrame:
    """Bed stays begun in the period with patient details and days in bed.

    Patient details come from one row per person (first live identifier,
    preferred name, first address), so a second name or address never
    multiplies a stay.
    """
    stays = stays_in_period(m, start, end, as_of)
    dim = concept_dimension(m.concept).select(F.col("concept_id").alias("rid"), F.col("full_name").alias("rname"))
    residency_value = first_live(F.col("attributes"), lambda a: a["attribute_type"] == "Residency category")["value"]
    people = (
        m.person.select(
            F.col("person_id").alias("patient_id"),
            hospital_number(F.col("identifiers"), trim=False).alias("hospital_number"),
            full_name(F.col("names"), middle=False).alias("full_name"),
            F.floor(F.datediff(F.to_date(ts_lit(as_of)), F.col("birthdate")) / 365).cast("bigint").alias("age_years"),
            "gender",
            F.trim(residency_value).try_cast("bigint").alias("rid"),
            first_live(F.col("addresses"))["address1"].alias("address"),
        )
        .join(F.broadcast(dim), "rid", "left")
        .select(
            "patient_id",
            "hospital_number",
            "full_name",
            "age_years",
            "gender",
            F.coalesce("rname", F.lit("B")).alias("residency"),
            "address",
        )
    )
    return stays.join(people, "patient_id", "left").select(
        "patient_id",
        "date_started",
        "date_stopped",
        "days",
        "hospital_number",
        "full_name",
        "age_years",
        "gender",
        "residency",
        "address",
    )


_STAYS_SQL = (
    """
stays AS (
  SELECT patient_id, date_started,
         sum(CASE WHEN date_stopped IS NOT NULL AND CAST(date_stopped AS DATE) = CAST(date_started AS DATE) THEN 1
                  ELSE date_diff('day', CAST(date_started AS DATE), CAST(coalesce(date_stopped, TIMESTAMP '{as_of}') AS DATE)) END) AS days,
         CASE WHEN count(*) FILTER (WHERE date_stopped IS NULL) > 0 THEN NULL ELSE max(date_stopped) END AS date_stopped
  FROM bed_stay WHERE NOT voided AND """
    + _p("date_started")
    + """
  GROUP BY patient_id, date_started)
"""
)

_NAME_SQL = """
trim(concat_ws(' ', nullif(trim(nm.given_name), ''), nullif(trim(nm.family_name), '')))
"""

LENGTH_OF_STAY_SQL = (
    "WITH "
    + _STAYS_SQL
    + """,
cdim AS (SELECT concept_id, first(u.name ORDER BY NOT coalesce(u.locale_preferred, false), u.name) AS full_name
         FROM concept, unnest(names) AS t(u)
         WHERE u.concept_name_type = 'FULLY_SPECIFIED' AND u.locale = 'en' AND NOT coalesce(u.voided, false)
         GROUP BY concept_id),
p AS (
  SELECT person_id, gender, birthdate,
         list_filter(identifiers, lambda i: i.identifier_type = 'Hospital number' AND NOT coalesce(i.voided, false))[1].identifier AS hospital_number,
         coalesce(list_filter(names, lambda n: NOT coalesce(n.voided, false) AND coalesce(n.preferred, false))[1],
                  list_filter(names, lambda n: NOT coalesce(n.voided, false))[1]) AS nm,
         TRY_CAST(trim(list_filter(attributes, lambda a: a.attribute_type = 'Residency category' AND NOT coalesce(a.voided, false))[1].value) AS BIGINT) AS rid,
         list_filter(addresses, lambda a: NOT coalesce(a.voided, false))[1].address1 AS address
  FROM person)
SELECT s.patient_id, s.date_started, s.date_stopped, s.days, p.hospital_number,
       nullif("""
    + _NAME_SQL
    + """, '') AS full_name,
       CAST(floor(date_diff('day', p.birthdate, DATE '{as_of_date}') / 365) AS BIGINT) AS age_years,
       p.gender, coalesce(c.full_name, 'B') AS residency, p.address
FROM stays s LEFT JOIN p ON p.person_id = s.patient_id LEFT JOIN cdim c ON c.concept_id = p.rid
"""
)


def bed_occupancy(m: Model, start: DateLike, end: DateLike, as_of: str = "2025-01-01 00:00:00") -> DataFrame:
    """The hospital's occupancy rate: stay days of stays begun in the period over days x beds.

    Stays are neither clipped to the period nor carried into it; the
    exact day-by-day measure is :func:`bed_occupancy_series`.
    """
    d0, d1 = dt.date.fromisoformat(iso(start)), dt.date.fromisoformat(iso(end))
    days = max((d1 - d0).days, 1) if d1 != d0 else 1
    stays = stays_in_period(m, start, end, as_of).select(F.col("days").alias("stay_days"))
    beds = m.bed.select(F.lit(1).alias("bed"))
    parts = stays.unionByName(beds, allowMissingColumns=True).agg(
        F.sum("stay_days").alias("stay_days"), F.sum("bed").alias("beds")
    )
    return parts.select(
        F.try_divide(100.0 * F.col("stay_days"), F.lit(days) * F.col("beds")).cast("double").alias("occupancy_rate")
    )


BED_OCCUPANCY_SQL = (
    "WITH "
    + _STAYS_SQL
    + """
SELECT 100.0 * (SELECT sum(days) FROM stays) / ({days} * nullif((SELECT count(*) FROM bed), 0)) AS occupancy_rate
"""
)


def _month_spine(m: Model, first_month: DateLike, last_month: DateLike) -> DataFrame:
    a, b = iso(first_month)[:7] + "-01", iso(last_month)[:7] + "-01"
    return m.spark.sql(
        f"SELECT explode(sequence(DATE'{a}', DATE'{b}', INTERVAL 1 MONTH)) AS month"
    ).where(F.lit(a <= b))


def _overlap_by_month(intervals: DataFrame, lo: Column, hi: Column, first: str, last_excl: str) -> DataFrame:
    """Days of each half-open date interval [lo, hi) falling in each month it touches.

    The interval is clipped to the report range first, so an open interval
    explodes into at most the months of the range.
    """
    a = F.greatest(lo, date_lit(first))
    b = F.least(hi, date_lit(last_excl))
    clipped = intervals.select(a.alias("a"), b.alias("b")).where(F.col("a") < F.col("b"))
    months = clipped.select(
        "a",
        "b",
        F.explode(
            F.sequence(F.trunc("a", "month"), F.trunc(F.date_sub("b", 1), "month"), F.expr("INTERVAL 1 MONTH"))
        ).alias("month"),
    )
    return months.select(
        "month",
        F.datediff(F.least("b", F.add_months("month", 1)), F.greatest("a", "month")).alias("days"),
    )


def _lost_periods(m: Model, *keys: str) -> DataFrame:
    """Half-open [lo, hi) periods in which a bed is tagged ``Lost``; overlapping tags of one bed are one period."""
    tags = m.bed.select(*keys, F.explode("tags").alias("t")).where(F.col("t.tag") == "Lost").select(
        *keys,
        F.to_date("t.date_created").alias("start_date"),
        F.date_sub(F.to_date("t.date_stopped"), 1).alias("end_date"),
    )
    return merge_intervals(tags, keys).select(
        *keys,
        F.col("island_start").alias("lo"),
        F.coalesce(F.date_add("island_end", 1), date_lit("9999-12-31")).alias("hi"),
    )


def bed_occupancy_series(
    m: Model,
    first_month: DateLike,
    last_month: DateLike,
    as_of: DateLike = "2025-01-01",
    visit_type: str = "Hospital",
) -> DataFrame:
    """Monthly occupied patient-days over available bed-days.

    A live visit of the type occupies each date from its start date up to,
    not including, its stop date (``as_of`` while open). Capacity on a date
    is the bed count less beds under a ``Lost`` tag that day. Each interval
    is split into the months it touches, so no day-by-day spine of all
    visits and no single-partition running sum is needed.
    """
    first = iso(first_month)[:7] + "-01"
    last_excl = (dt.date.fromisoformat(iso(last_month)[:7] + "-01").replace(day=28) + dt.timedelta(days=4)).replace(
        day=1
    ).isoformat()
    spine = _month_spine(m, first_month, last_month)
    visits = m.visit.where(live() & (norm("visit_type") == visit_type.strip().lower()))
    occupied = (
        _overlap_by_month(
            visits,
            F.to_date("date_started"),
            F.to_date(F.coalesce(F.col("date_stopped"), ts_lit(iso(as_of)))),
            first,
            last_excl,
        )
        .groupBy("month")
        .agg(F.sum("days").alias("occupied_days"))
    )
    lost = (
        _overlap_by_month(_lost_periods(m, "bed_id"), F.col("lo"), F.col("hi"), first, last_excl)
        .groupBy("month")
        .agg(F.sum("days").alias("lost_days"))
    )
    bed_days = (
        _overlap_by_month(m.bed, date_lit(first), date_lit(last_excl), first, last_excl)
        .groupBy("month")
        .agg(F.sum("days").alias("bed_days"))
    )
    out = (
        spine.join(occupied, "month", "left")
        .join(lost, "month", "left")
        .join(bed_days, "month", "left")
        .select(
            "month",
            F.coalesce("occupied_days", F.lit(0)).cast("bigint").alias("occupied_days"),
            (F.coalesce("bed_days", F.lit(0)) - F.coalesce("lost_days", F.lit(0))).cast("bigint").alias("capacity_days"),
        )
    )
    return out.select(
        "*",
        F.when(F.col("capacity_days") != 0, 100.0 * F.col("occupied_days") / F.col("capacity_days"))
        .cast("double")
        .alias("occupancy_pct"),
    )


BED_OCCUPANCY_SERIES_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS d FROM generate_series(DATE '{first}', DATE '{last_excl}' - INTERVAL 1 DAY, INTERVAL 1 DAY) AS t(d)),
v AS (SELECT CAST(date_started AS DATE) AS a, CAST(coalesce(date_stopped, TIMESTAMP '{as_of}') AS DATE) AS b
      FROM visit WHERE NOT voided AND lower(trim(visit_type)) = 'hospital'),
occ AS (SELECT d, (SELECT count(*) FROM v WHERE v.a <= d AND d < v.b) AS n FROM days),
lost AS (SELECT bed_id, CAST(t.tag.date_created AS DATE) AS a, CAST(t.tag.date_stopped AS DATE) AS b
         FROM (SELECT bed_id, unnest(tags) AS tag FROM bed) t WHERE t.tag.tag = 'Lost'),
cap AS (SELECT d, (SELECT count(*) FROM bed) - (SELECT count(DISTINCT bed_id) FROM lost WHERE lost.a <= d AND (lost.b IS NULL OR d < lost.b)) AS c
        FROM days)
SELECT CAST(date_trunc('month', occ.d) AS DATE) AS month, sum(n) AS occupied_days, sum(c) AS capacity_days,
       CASE WHEN sum(c) <> 0 THEN 100.0 * sum(n) / sum(c) END AS occupancy_pct
FROM occ JOIN cap ON occ.d = cap.d GROUP BY 1
"""


def active_inpatients_per_day(m: Model, start: DateLike, end: DateLike, as_of: DateLike = "2025-01-01") -> DataFrame:
    """Distinct patients in a bed on each date of the period, zeros included.

    Each live stay covers its start date up to, not including, its exit date.
    Stays are clipped to the period before they are spread over dates, and
    the (patient, day) pairs are de-duplicated on both keys, so neither a
    long open stay nor a patient with many stays concentrates in one task.
    """
    a = F.greatest(F.to_date("date_started"), date_lit(start))
    b = F.least(F.date_sub(F.to_date(F.coalesce(F.col("date_stopped"), ts_lit(iso(as_of)))), 1), date_lit(end))
    covered = (
        m.bed_stay.where(live())
        .select("patient_id", a.alias("a"), b.alias("b"))
        .where(F.col("a") <= F.col("b"))
        .select("patient_id", F.explode(F.sequence("a", "b")).alias("day"))
        .distinct()
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("inpatients"))
    )
    spine = m.spark.sql(
        f"SELECT explode(sequence(DATE'{iso(start)}', DATE'{iso(end)}')) AS day"
    ).where(F.lit(iso(start) <= iso(end)))
    return spine.join(covered, "day", "left").select(
        "day", F.coalesce("inpatients", F.lit(0)).cast("bigint").alias("inpatients")
    )


ACTIVE_INPATIENTS_PER_DAY_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS d FROM generate_series(DATE '{start}', DATE '{end}', INTERVAL 1 DAY) AS t(d)),
s AS (SELECT patient_id, CAST(date_started AS DATE) AS a, CAST(coalesce(date_stopped, TIMESTAMP '{as_of}') AS DATE) AS b
      FROM bed_stay WHERE NOT voided)
SELECT d AS day, (SELECT count(DISTINCT patient_id) FROM s WHERE s.a <= d AND d < s.b) AS inpatients FROM days
"""


def _admissions(m: Model, start: DateLike, end: DateLike, filter_by: str) -> DataFrame:
    """(visit_id, patient_id, admitted_at, discharged_at) of live visits with an admission, or a discharge, in the period."""
    if filter_by not in ("admission", "discharge"):
        raise ValueError(f"filter_by must be 'admission' or 'discharge', not {filter_by!r}")
    e = typed_encounters(m).where(live() & F.col("visit_id").isNotNull() & F.col("etype").isin("admission", "discharge"))
    at = F.col("encounter_datetime")
    per_visit = e.groupBy("visit_id").agg(
        F.min(F.when(F.col("etype") == "admission", at)).alias("admitted_at"),
        F.max(F.when(F.col("etype") == "discharge", at)).alias("discharged_at"),
        F.count_if((F.col("etype") == filter_by) & in_period("encounter_datetime", start, end)).alias("n"),
    )
    per_visit = per_visit.where((F.col("n") > 0) & F.col("admitted_at").isNotNull())
    return m.visit.where(live()).select("visit_id", "patient_id").join(per_visit.drop("n"), "visit_id")


def _latest_in_visits(m: Model, visits: DataFrame, concepts: Sequence[str]) -> DataFrame:
    """(visit_id, listed, o) with the latest obs of each listed concept in the given visits; other visits' obs aren't grouped."""
    wanted = lookup_concepts(m.concept, concepts).select("concept_id", "listed")
    encounters = m.encounter.select("encounter_id", "visit_id").join(visits.select("visit_id"), "visit_id", "left_semi")
    obs = m.obs.where(live()).join(wanted, "concept_id").join(encounters, "encounter_id")
    return obs.groupBy("visit_id", "listed").agg(F.max(F.struct("obs_datetime", "obs_id", "value_numeric", "value_coded", "value_text")).alias("o"))


def ipd_patient_list(m: Model, start: DateLike, end: DateLike, filter_by: str = "admission") -> DataFrame:
    """Admissions in the period, or those discharged in it, with both times and the visit's latest weight."""
    visits = _admissions(m, start, end, filter_by)
    weights = _latest_in_visits(m, visits, ["Weight"]).select("visit_id", F.col("o.value_numeric").alias("latest_weight"))
    return visits.join(weights, "visit_id", "left")


def ipd_patient_values(m: Model, start: DateLike, end: DateLike, concepts: Sequence[str], filter_by: str = "admission") -> DataFrame:
    """The same admissions with ``values``: each listed concept's latest value in the visit."""
    visits = _admissions(m, start, end, filter_by)
    answers = full_names(m.concept, "code", "answer")
    found = _latest_in_visits(m, visits, concepts).withColumn("code", F.col("o.value_coded")).join(answers, "code", "left")
    value = F.coalesce(shortest_decimal(F.col("o.value_numeric")), "answer", "o.value_text")
    maps = found.groupBy("visit_id").agg(F.map_from_entries(F.collect_list(F.struct("listed", value.alias("value")))).alias("values"))
    return visits.join(maps, "visit_id", "left").withColumn("values", F.coalesce("values", F.create_map().cast("map<string,string>")))


IPD_PATIENT_LIST_SQL = (
    "WITH "
    + _CONCEPT_KEYS_SQL
    + """,
e AS (SELECT *, lower(trim(encounter_type)) AS et FROM encounter WHERE visit_id IS NOT NULL),
pv AS (SELECT visit_id,
         min(encounter_datetime) FILTER (WHERE NOT voided AND et = 'admission') AS admitted_at,
         max(encounter_datetime) FILTER (WHERE NOT voided AND et = 'discharge') AS discharged_at,
         count(*) FILTER (WHERE NOT voided AND et = 'admission' AND """
    + _p("encounter_datetime")
    + """) AS n
       FROM e GROUP BY visit_id),
w AS (SELECT e.visit_id, first(o.value_numeric ORDER BY o.obs_datetime DESC, o.obs_id DESC) AS latest_weight
      FROM obs o JOIN e ON e.encounter_id = o.encounter_id
      WHERE NOT o.voided AND o.concept_id IN (SELECT concept_id FROM ckeys WHERE k = 'weight')
      GROUP BY e.visit_id)
SELECT v.visit_id, v.patient_id, pv.admitted_at, pv.discharged_at, w.latest_weight
FROM visit v JOIN pv ON pv.visit_id = v.visit_id AND pv.n > 0 LEFT JOIN w ON w.visit_id = v.visit_id
WHERE NOT v.voided
"""
)


def ward_occupancy(
    m: Model, first_month: DateLike, last_month: DateLike, as_of: DateLike = "2025-01-01"
) -> DataFrame:
    """Monthly bed-days used per ward from bed stays, against the ward's available bed-days.

    A live bed stay occupies its bed from its start date up to, not
    including, its stop date (``as_of`` while open). Capacity is the ward's
    beds times the days of the month, less days its beds spent under a
    ``Lost`` tag. Intervals are split by month as in :func:`bed_occupancy_series`.
    """
    first = iso(first_month)[:7] + "-01"
    last_excl = (dt.date.fromisoformat(iso(last_month)[:7] + "-01").replace(day=28) + dt.timedelta(days=4)).replace(
        day=1
    ).isoformat()
    wards = F.broadcast(m.bed.select("bed_id", "ward"))
    stays = m.bed_stay.where(live()).join(wards, "bed_id")

    def by_ward(frame: DataFrame, lo: Column, hi: Column, name: str) -> DataFrame:
        a = F.greatest(lo, date_lit(first))
        b = F.least(hi, date_lit(last_excl))
        clipped = frame.select("ward", a.alias("a"), b.alias("b")).where(F.col("a") < F.col("b"))
        months = clipped.select(
            "ward", "a", "b",
            F.explode(F.sequence(F.trunc("a", "month"), F.trunc(F.date_sub("b", 1), "month"), F.expr("INTERVAL 1 MONTH"))).alias("month"),
        )
        return months.groupBy("ward", "month").agg(
            F.sum(F.datediff(F.least("b", F.add_months("month", 1)), F.greatest("a", "month"))).alias(name)
        )

    occupied = by_ward(
        stays, F.to_date("date_started"), F.to_date(F.coalesce(F.col("date_stopped"), ts_lit(iso(as_of)))), "occupied_days"
    )
    beds = by_ward(m.bed, date_lit(first), date_lit(last_excl), "bed_days")
    lost = by_ward(_lost_periods(m, "bed_id", "ward"), F.col("lo"), F.col("hi"), "lost_days")
    return (
        beds.join(occupied, ["ward", "month"], "left")
        .join(lost, ["ward", "month"], "left")
        .select(
            "ward",
            "month",
            F.coalesce("occupied_days", F.lit(0)).cast("bigint").alias("occupied_days"),
            (F.col("bed_days") - F.coalesce("lost_days", F.lit(0))).cast("bigint").alias("capacity_days"),
        )
        .withColumn(
            "occupancy_pct",
            F.when(F.col("capacity_days") != 0, 100.0 * F.col("occupied_days") / F.col("capacity_days")).cast("double"),
        )
    )


WARD_OCCUPANCY_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS d FROM generate_series(DATE '{first}', DATE '{last_excl}' - INTERVAL 1 DAY, INTERVAL 1 DAY) AS t(d)),
s AS (SELECT b.ward, CAST(s.date_started AS DATE) AS a, CAST(coalesce(s.date_stopped, TIMESTAMP '{as_of}') AS DATE) AS z
      FROM bed_stay s JOIN bed b ON b.bed_id = s.bed_id WHERE NOT s.voided),
lost AS (SELECT bed_id, ward, CAST(t.tag.date_created AS DATE) AS a, CAST(t.tag.date_stopped AS DATE) AS z
         FROM (SELECT bed_id, ward, unnest(tags) AS tag FROM bed) t WHERE t.tag.tag = 'Lost'),
wards AS (SELECT ward, count(*) AS beds FROM bed GROUP BY ward),
grid AS (SELECT w.ward, w.beds, days.d FROM wards w, days)
SELECT g.ward, CAST(date_trunc('month', g.d) AS DATE) AS month,
  sum((SELECT count(*) FROM s WHERE s.ward = g.ward AND s.a <= g.d AND g.d < s.z)) AS occupied_days,
  sum(g.beds - (SELECT count(DISTINCT l.bed_id) FROM lost l WHERE l.ward = g.ward AND l.a <= g.d AND (l.z IS NULL OR g.d < l.z))) AS capacity_days,
  CASE WHEN sum(g.beds - (SELECT count(DISTINCT l.bed_id) FROM lost l WHERE l.ward = g.ward AND l.a <= g.d AND (l.z IS NULL OR g.d < l.z))) <> 0
       THEN 100.0 * sum((SELECT count(*) FROM s WHERE s.ward = g.ward AND s.a <= g.d AND g.d < s.z))
            / sum(g.beds - (SELECT count(DISTINCT l.bed_id) FROM lost l WHERE l.ward = g.ward AND l.a <= g.d AND (l.z IS NULL OR g.d < l.z))) END AS occupancy_pct
FROM grid g GROUP BY 1, 2
"""
