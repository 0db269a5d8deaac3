"""Order reports: imaging counts, drug order lists, fulfilment and medication charts."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardbook.functions.columns import (
    DateLike,
    date_lit,
    in_period,
    is_one_of,
    live,
    norm,
    norm_text,
)
from wardbook.operators.concepts import (
    concept_dimension,
    concept_names,
    lookup_concepts,
    set_bridge,
)
from wardbook.operators.order_log import ORDER_LOG_SQL_CTE, active_orders, active_sql, discontinued, drug_orders
from wardbook.plans.visits import last_n_visits
from wardbook.sources.model import Model

DAY_COLUMNS = [f"day_{d}" for d in range(1, 32)]


def active_order_list(m: Model, order_type: str = "Radiology Order", new_only: bool = True) -> DataFrame:
    """Live orders of one type that no discontinue row cancels, columns as stored."""
    return active_orders(m, order_type, new_only).select(
        "order_id", "patient_id", "encounter_id", "concept_id", "order_action", "date_created"
    )


def daily_order_patients(m: Model, start: DateLike, end: DateLike, order_type: str = "Radiology Order") -> DataFrame:
    """Distinct patients with an active order per date, summed by day of month; one row.

    No row when the period holds no such order.
    """
    per_date = (
        active_orders(m, order_type)
        .where(in_period("date_created", start, end))
        .select("patient_id", F.to_date("date_created").alias("d"))
        .distinct()
        .groupBy("d")
        .agg(F.count(F.lit(1)).alias("patients"))
    )
    dom = F.dayofmonth("d")
    return (
        per_date.agg(
            F.count(F.lit(1)).alias("dates"),
            *[F.coalesce(F.sum(F.when(dom == d, F.col("patients"))), F.lit(0)).cast("bigint").alias(f"day_{d}")
              for d in range(1, 32)],
        )
        .where(F.col("dates") > 0)
        .select(*DAY_COLUMNS)
    )


# Body-part sets of the X-ray report in display order; any other set ranks 13.
XRAY_PART_ORDER = (
    "Chest",
    "Upper Extremeties",
    "Lower Extremeties",
    "Abdomen",
    "Spine",
    "PNS",
    "Skull",
    "Pelvis",
    "KUB",
    "Neck",
    "Facial Bone",
    "Hip Joints",
)


def xray_orders_by_part(m: Model, start: DateLike, end: DateLike) -> DataFrame:
    """Active X-ray orders in the period per body-part set, in display order, with a total.

    An order counts once in every set listing its concept (an order in two
    sets counts twice), except the umbrella set ``Radiology``.
    """
    dim = concept_dimension(m.concept)
    radiology = concept_names(m.concept).where(F.col("name_key") == "radiology").select("concept_id")
    sets = (
        set_bridge(m.concept)
        .join(F.broadcast(radiology.withColumnRenamed("concept_id", "set_id")), "set_id", "left_anti")
        .join(F.broadcast(dim.select(F.col("concept_id").alias("set_id"), F.col("full_name").alias("set_name"))), "set_id")
    )
    orders = active_orders(m, "Radiology Order").where(in_period("date_created", start, end))
    per_set = (
        orders.select("order_id", F.col("concept_id").alias("member_id"))
        .join(F.broadcast(sets), "member_id")
        .groupBy("set_id", "set_name")
        .agg(F.count_distinct("order_id").alias("orders"))
    )
    ranks = F.create_map(*[x for i, n in enumerate(XRAY_PART_ORDER) for x in (F.lit(norm_text(n)), F.lit(i + 1))])
    rows = per_set.select(
        F.when(F.col("set_name") == "Chest", F.lit("Chest/Lungs")).otherwise(F.col("set_name")).alias("part"),
        F.col("orders").cast("bigint"),
        F.coalesce(F.try_element_at(ranks, norm("set_name")), F.lit(13)).cast("int").alias("ordering"),
    )
    total = per_set.agg(F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("orders")).select(
        F.lit("Total").alias("part"), "orders", F.lit(14).alias("ordering")
    )
    return rows.unionByName(total)


# Film sizes of the X-ray film report, in display order.
FILM_SIZES = ("14''X17''", "12''X15''", "10''X12''")


def xray_film_usage(m: Model, start: DateLike, end: DateLike) -> DataFrame:
    """X-ray films used in the period (by record date) per size, with a total row."""
    question = lookup_concepts(m.concept, ["X-ray film size"]).select("concept_id")
    sizes = lookup_concepts(m.concept, FILM_SIZES, "film_size").select(
        F.col("concept_id").alias("value_coded"), "film_size", "position"
    )
    films = (
        m.obs.where(live() & in_period("date_created", start, end))
        .join(question, "concept_id", "left_semi")
        .select("obs_id", "value_coded")
        .join(sizes, "value_coded")
        .groupBy("film_size", "position")
        .agg(F.count_distinct("obs_id").alias("films"))
    )
    rows = films.select("film_size", F.col("films").cast("bigint"), F.col("position").cast("int").alias("ordering"))
    total = films.agg(F.coalesce(F.sum("films"), F.lit(0)).cast("bigint").alias("films")).select(
        F.lit("Total").alias("film_size"), "films", F.lit(4).alias("ordering")
    )
    return rows.unionByName(total)


def ultrasound_cases(m: Model, start: DateLike, end: DateLike, legacy: bool = False) -> DataFrame:
    """Active ultrasound orders per member of the ``USG`` set: emergency, other and total.

    Every member has a row, zeros included, plus a grand ``Total`` row.
    Only ``NEW`` orders count; with ``legacy`` every live order action does,
    as the earlier monthly ultrasound register counted them.
    """
    dim = concept_dimension(m.concept)
    usg = concept_names(m.concept).where(F.col("name_key") == "usg").select(F.col("concept_id").alias("set_id"))
    members = (
        set_bridge(m.concept)
        .join(F.broadcast(usg), "set_id", "left_semi")
        .select(F.col("member_id").alias("concept_id"))
        .distinct()
        .join(F.broadcast(dim), "concept_id")
        .select("concept_id", F.coalesce("short_name", "full_name").alias("test"))
    )
    visit_type = (
        m.encounter.select("encounter_id", "visit_id")
        .join(m.visit.select("visit_id", "visit_type"), "visit_id")
        .select("encounter_id", (norm("visit_type") == "emergency").alias("is_emergency"))
    )
    orders = (
        active_orders(m, "USG Order", new_only=not legacy)
        .where(in_period("date_created", start, end))
        .select("order_id", "concept_id", "encounter_id")
        .join(visit_type, "encounter_id", "left")
    )
    counts = orders.groupBy("concept_id").agg(
        F.count_distinct(F.when(F.col("is_emergency"), F.col("order_id"))).alias("emergency"),
        F.count_distinct(F.when(~F.coalesce("is_emergency", F.lit(False)), F.col("order_id"))).alias("non_emergency"),
    )
    rows = F.broadcast(members).join(counts, "concept_id", "left").select(
        "test",
        F.coalesce("non_emergency", F.lit(0)).cast("bigint").alias("non_emergency"),
        F.coalesce("emergency", F.lit(0)).cast("bigint").alias("emergency"),
    ).withColumn("total", (F.col("non_emergency") + F.col("emergency")).cast("bigint"))
    total = rows.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("non_emergency", "emergency", "total")]
    ).select(F.lit("Total").alias("test"), "non_emergency", "emergency", "total")
    return rows.unionByName(total)


def drug_order_list(m: Model, start: DateLike, end: DateLike) -> DataFrame:
    """Live NEW drug orders activated in the period with dose, frequency, route and dates."""
    o = m.clinical_order.where(
        live()
        & (norm("order_type") == "drug order")
        & (F.upper(F.trim("order_action")) == "NEW")
        & in_period("date_activated", start, end)
    )
    cancelled = discontinued(m).select("order_id", F.lit(True).alias("discontinued"))
    return o.join(cancelled, "order_id", "left").select(
        "order_id",
        "patient_id",
        F.col("drug_order.drug").alias("drug"),
        F.col("drug_order.dose").alias("dose"),
        F.col("drug_order.dose_units").alias("dose_units"),
        F.col("drug_order.frequency").alias("frequency"),
        F.col("drug_order.route").alias("route"),
        F.col("drug_order.duration").alias("duration"),
        F.col("drug_order.duration_units").alias("duration_units"),
        "date_activated",
        "auto_expire_date",
        "date_stopped",
        F.coalesce("discontinued", F.lit(False)).alias("discontinued"),
    )


def order_fulfillment(m: Model, start: DateLike, end: DateLike, order_types: Sequence[str]) -> DataFrame:
    """Live NEW orders of the listed types created in the period, and whether an obs fulfils each."""
    o = m.clinical_order.where(
        live()
        & is_one_of("order_type", order_types)
        & (F.upper(F.trim("order_action")) == "NEW")
        & in_period("date_created", start, end)
    )
    fulfilled = (
        m.obs.where(live() & F.col("order_id").isNotNull())
        .select("order_id")
        .distinct()
        .withColumn("fulfilled", F.lit(True))
    )
    return o.join(fulfilled, "order_id", "left").select(
        "order_id",
        "patient_id",
        "order_type",
        "concept_id",
        "date_created",
        F.coalesce("fulfilled", F.lit(False)).alias("fulfilled"),
    )


def _drug_filter(df: DataFrame, drugs: Sequence[str]) -> DataFrame:
    if drugs:
        return df.where(F.lower("drug").isin([d.lower() for d in drugs]))
    return df


def active_drugs_on_date(m: Model, as_of: DateLike, drugs: Sequence[str] = ()) -> DataFrame:
    """Drug orders active on a date: started on or before it and not ended before it."""
    d = date_lit(as_of)
    o = _drug_filter(drug_orders(m), drugs)
    return o.where((F.col("start_date") <= d) & (F.col("end_date").isNull() | (d <= F.col("end_date")))).select(
        "order_id", "patient_id", "drug", "start_date", "end_date"
    )


def chronic_treatment_chart(m: Model, drugs: Sequence[str] = ()) -> DataFrame:
    """Dose of each drug at every date on which a patient's regimen changed.

    A patient's change dates are the start and end dates of their orders.
    Each (patient, drug) dose level is a step function built from +dose /
    -dose events; its constant segments are matched to the change dates
    they contain with a range join bucketed by (patient, month), so a date
    is compared only with the segments open in its month, never with every
    segment of the patient.
    """
    o = _drug_filter(drug_orders(m), drugs).select("patient_id", "drug", "dose", "start_date", "end_date")
    o = o.where(F.col("start_date").isNotNull())
    # An order ending before it starts covers no date; its dates still mark changes.
    covering_orders = o.where(F.col("end_date").isNull() | (F.col("end_date") >= F.col("start_date")))
    dates = (
        o.select("patient_id", F.explode(F.array("start_date", "end_date")).alias("change_date"))
        .where(F.col("change_date").isNotNull())
        .distinct()
    )
    last_date = dates.groupBy("patient_id").agg(F.max("change_date").alias("last_date"))
    events = covering_orders.select(
        "patient_id", "drug", F.col("start_date").alias("at"), F.coalesce("dose", F.lit(0.0)).alias("dd"),
        F.lit(1).alias("dn"),
    ).unionByName(
        covering_orders.where(F.col("end_date").isNotNull()).select(
            "patient_id", "drug", F.col("end_date").alias("at"), (-F.coalesce("dose", F.lit(0.0))).alias("dd"),
            F.lit(-1).alias("dn"),
        )
    )
    steps = events.groupBy("patient_id", "drug", "at").agg(F.sum("dd").alias("dd"), F.sum("dn").alias("dn"))
    w = Window.partitionBy("patient_id", "drug").orderBy("at")
    segments = (
        steps.select(
            "patient_id",
            "drug",
            "at",
            F.sum("dd").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("dose"),
            F.sum("dn").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("covering"),
            F.lead("at").over(w).alias("next_at"),
        )
        .where(F.col("covering") > 0)
        .join(last_date, "patient_id")
        .withColumn("seg_end", F.coalesce(F.date_sub("next_at", 1), F.col("last_date")))
        .where(F.col("at") <= F.col("seg_end"))
    )
    by_month = segments.select(
        "patient_id",
        "drug",
        "dose",
        "at",
        "seg_end",
        F.explode(F.sequence(F.trunc("at", "month"), F.trunc("seg_end", "month"), F.expr("INTERVAL 1 MONTH"))).alias(
            "month"
        ),
    )
    dated = dates.withColumn("month", F.trunc("change_date", "month"))
    return (
        by_month.join(dated, ["patient_id", "month"])
        .where((F.col("change_date") >= F.col("at")) & (F.col("change_date") <= F.col("seg_end")))
        .select("patient_id", "change_date", "drug", F.round("dose", 9).alias("dose"))
    )


def merge_continuous_regimens(m: Model) -> DataFrame:
    """Merge back-to-back and overlapping drug orders of a patient and drug into regimens.

    Gaps and islands: an order starts a new regimen when it begins more than
    one day after the latest end of the orders before it; an open order
    keeps the regimen open.
    """
    return merge_intervals(drug_orders(m), ["patient_id", "drug"]).select(
        "patient_id",
        "drug",
        F.col("island_start").alias("regimen_start"),
        F.col("island_end").alias("regimen_end"),
        "orders",
    )


# Dose unit and route defaults by drug form ('-': no default).
DRUG_FORM_DEFAULTS = {
    "Ayurvedic": ("Teaspoon", "Oral"),
    "Capsule": ("Capsule(s)", "Oral"),
    "Cream": ("-", "Topical"),
    "Drops": ("Drop", "Topical"),
    "Food Supplement": ("Unit(s)", "Oral"),
    "Gel": ("-", "Topical"),
    "Granule": ("Unit(s)", "Oral"),
    "Inhaler": ("Puff(s)", "Inhalation"),
    "Injection": ("mg", "Intravenous"),
    "Jelly": ("-", "Topical"),
    "Liquid": ("ml", "Oral"),
    "Lotion": ("-", "Topical"),
    "Ointment": ("-", "Topical"),
    "Pessary": ("Unit(s)", "Per Vaginal"),
    "Powder": ("mg", "Topical"),
    "Solution": ("ml", "Topical"),
    "Spray": ("Puff(s)", "Nasal"),
    "Syrup": ("ml", "Oral"),
    "Tablet": ("Tablet(s)", "Oral"),
}
DEFAULT_INSTRUCTIONS = "As directed"


def _duration_unit(f: Column) -> Column:
    """Duration unit from doses per day: (1/7, 5] days, (1/30, 1/7] weeks, up to 1/30 months."""
    return (
        F.when((f * 7 > 1) & (f <= 5), F.lit("Day(s)"))
        .when((f * 30 > 1) & (f * 7 <= 1), F.lit("Week(s)"))
        .when(f * 30 <= 1, F.lit("Month(s)"))
        .otherwise(F.lit("Day(s)"))
    )


def fill_drug_defaults(m: Model) -> DataFrame:
    """Fill missing dose units, routes, duration units and instructions from the medication defaults."""
    spark = m.spark
    defaults = F.broadcast(
        spark.createDataFrame(
            [(form, None if u == "-" else u, None if r == "-" else r) for form, (u, r) in DRUG_FORM_DEFAULTS.items()],
            "drug_form string, default_units string, default_route string",
        )
    )
    o = m.clinical_order.where(F.col("drug_order").isNotNull()).select(
        "order_id",
        F.col("drug_order.drug_form").alias("drug_form"),
        F.col("drug_order.dose_units").alias("dose_units"),
        F.col("drug_order.route").alias("route"),
        F.col("drug_order.duration_units").alias("duration_units"),
        F.col("drug_order.instructions").alias("instructions"),
        F.col("drug_order.frequency_per_day").alias("f"),
    )
    return o.join(defaults, "drug_form", "left").select(
        "order_id",
        "drug_form",
        F.coalesce("dose_units", "default_units").alias("dose_units"),
        F.coalesce("route", "default_route").alias("route"),
        F.coalesce(F.col("duration_units"), _duration_unit(F.col("f"))).alias("duration_units"),
        F.coalesce("instructions", F.lit(DEFAULT_INSTRUCTIONS)).alias("instructions"),
    )


# Frequencies that apply on the listed weekdays only.
WEEKDAY_FREQUENCIES = ("Monday, Thursday", "Monday,Wednesday, Friday")


def treatment_chart(
    m: Model, as_of: DateLike = "2025-01-01", weekday_frequencies: Sequence[str] = WEEKDAY_FREQUENCIES
) -> DataFrame:
    """Per admitted visit, day and drug: ``active``, ``stopped`` or ``inactive``.

    Each order is spread over the days of its visit on which it applies
    (weekday-only frequencies on their listed days), so work follows the
    orders; a day appears when at least one drug applies on it, and then
    every drug of the visit has a row for it.
    """
    admissions = (
        m.encounter.where(live() & (norm("encounter_type") == "admission")).select("visit_id").distinct()
    )
    visits = (
        m.visit.where(live())
        .join(admissions, "visit_id", "left_semi")
        .select(
            "visit_id",
            F.to_date("date_started").alias("v_start"),
            F.coalesce(F.to_date("date_stopped"), date_lit(as_of)).alias("v_end"),
        )
    )
    enc = m.encounter.where(live()).select("encounter_id", "visit_id")
    orders = drug_orders(m).join(enc, "encounter_id").join(visits, "visit_id")
    lo = F.greatest("start_date", "v_start")
    hi = F.least(F.coalesce("end_date", "v_end"), "v_end")
    days = orders.select(
        "visit_id",
        "drug",
        "frequency",
        F.to_date("date_stopped").alias("stop_day"),
        F.explode(F.sequence(lo, hi)).alias("day"),
    ).where(lo <= hi)
    weekday_only = F.col("frequency").isin(list(weekday_frequencies))
    listed_days = F.transform(F.split("frequency", ","), lambda x: F.trim(x))
    applying = days.where(~F.coalesce(weekday_only, F.lit(False)) | F.array_contains(listed_days, F.date_format("day", "EEEE")))
    status = applying.groupBy("visit_id", "day", "drug").agg(
        F.bool_and(F.coalesce(F.col("stop_day") == F.col("day"), F.lit(False))).alias("all_stopped")
    )
    chart_days = status.select("visit_id", "day").distinct()
    visit_drugs = orders.select("visit_id", "drug").distinct()
    cells = chart_days.join(visit_drugs, "visit_id").alias("c")
    same_cell = (
        (F.col("c.visit_id") == F.col("s.visit_id"))
        & (F.col("c.day") == F.col("s.day"))
        & F.col("c.drug").eqNullSafe(F.col("s.drug"))  # orders without a drug name are one line
    )
    return (
        cells.join(status.alias("s"), same_cell, "left")
        .select(
            "c.visit_id",
            "c.day",
            "c.drug",
            F.when(F.col("all_stopped").isNull(), F.lit("inactive"))
            .when(F.col("all_stopped"), F.lit("stopped"))
            .otherwise(F.lit("active"))
            .alias("status"),
        )
    )


def flatten_visit_orders(m: Model) -> DataFrame:
    """One (visit, order) row per live order whose encounter and visit are live."""
    visits = m.visit.where(live()).select(
        "visit_id", F.col("uuid").alias("visit_uuid"), F.col("date_started").alias("visit_start"),
        F.col("date_stopped").alias("visit_stop"),
    )
    enc = m.encounter.where(live() & F.col("visit_id").isNotNull()).select("encounter_id", "visit_id")
    return (
        m.clinical_order.where(live())
        .select("encounter_id", F.col("uuid").alias("order_uuid"))
        .join(enc, "encounter_id")
        .join(visits, "visit_id")
        .select("visit_uuid", "order_uuid", "visit_start", "visit_stop")
    )


# --- SQL statements of the same reports ---------------------------------------


_PERIOD = "{col} >= TIMESTAMP '{start}' AND {col} < TIMESTAMP '{end}' + INTERVAL 1 DAY"


def _p(col: str) -> str:
    return _PERIOD.replace("{col}", col)


_CKEYS = """ckeys AS (SELECT DISTINCT concept_id, lower(trim(u.name)) AS k FROM concept, unnest(names) AS t(u)
          WHERE NOT coalesce(u.voided, false)),
cdim AS (SELECT c.concept_id, c.class_name,
           (SELECT first(u.name ORDER BY NOT coalesce(u.locale_preferred, false), u.name) FROM unnest(c.names) AS t(u)
            WHERE u.concept_name_type = 'FULLY_SPECIFIED' AND u.locale = 'en' AND NOT coalesce(u.voided, false)) AS full_name,
           (SELECT first(u.name ORDER BY NOT coalesce(u.locale_preferred, false), u.name) FROM unnest(c.names) AS t(u)
            WHERE u.concept_name_type = 'SHORT' AND u.locale = 'en' AND NOT coalesce(u.voided, false)) AS short_name
         FROM concept c)"""

ACTIVE_ORDERS_SQL = (
    "WITH " + ORDER_LOG_SQL_CTE + "," + active_sql("radiology order")
    + "SELECT order_id, patient_id, encounter_id, concept_id, order_action, date_created FROM act"
)

DAILY_ORDER_PATIENTS_SQL = (
    "WITH " + ORDER_LOG_SQL_CTE + "," + active_sql("radiology order")
    + """, pd AS (SELECT CAST(date_created AS DATE) AS d, count(DISTINCT patient_id) AS n FROM act
       WHERE """ + _p("date_created") + """ GROUP BY 1)
SELECT """ + ", ".join(f"coalesce(sum(n) FILTER (WHERE day(d) = {d}), 0) AS day_{d}" for d in range(1, 32))
    + " FROM pd HAVING count(*) > 0"
)

XRAY_ORDERS_BY_PART_SQL = (
    "WITH " + ORDER_LOG_SQL_CTE + "," + active_sql("radiology order") + "," + _CKEYS
    + """, sets AS (SELECT DISTINCT c.concept_id AS set_id, m AS member_id FROM concept c, unnest(c.set_members) AS t(m)
         WHERE c.concept_id NOT IN (SELECT concept_id FROM ckeys WHERE k = 'radiology')),
ps AS (SELECT s.set_id, d.full_name AS set_name, count(DISTINCT a.order_id) AS orders
       FROM act a JOIN sets s ON s.member_id = a.concept_id JOIN cdim d ON d.concept_id = s.set_id
       WHERE """ + _p("a.date_created") + """ GROUP BY 1, 2)
SELECT CASE WHEN set_name = 'Chest' THEN 'Chest/Lungs' ELSE set_name END AS part, orders,
       CAST(coalesce(list_position(['chest', 'upper extremeties', 'lower extremeties', 'abdomen', 'spine', 'pns',
         'skull', 'pelvis', 'kub', 'neck', 'facial bone', 'hip joints'], lower(trim(set_name))), 13) AS INTEGER) AS ordering
FROM ps
UNION ALL SELECT 'Total', coalesce(sum(orders), 0), 14 FROM ps"""
)

XRAY_FILM_USAGE_SQL = (
    "WITH " + _CKEYS + """,
sizes AS (SELECT * FROM (VALUES """ + ", ".join("(%d, '%s')" % (i + 1, f.replace("'", "''")) for i, f in enumerate(FILM_SIZES)) + """) AS t(ordering, film_size)),
f AS (SELECT s.film_size, s.ordering, count(DISTINCT o.obs_id) AS films
      FROM obs o JOIN ckeys a ON a.concept_id = o.value_coded JOIN sizes s ON lower(trim(s.film_size)) = a.k
      WHERE NOT o.voided AND """ + _p("o.date_created") + """
        AND o.concept_id IN (SELECT concept_id FROM ckeys WHERE k = 'x-ray film size')
      GROUP BY 1, 2)
SELECT film_size, films, CAST(ordering AS INTEGER) AS ordering FROM f
UNION ALL SELECT 'Total', coalesce(sum(films), 0), 4 FROM f"""
)

ULTRASOUND_CASES_SQL = (
    "WITH " + ORDER_LOG_SQL_CTE + "," + active_sql("usg order") + "," + _CKEYS
    + """, mem AS (SELECT DISTINCT m AS concept_id FROM concept c, unnest(c.set_members) AS t(m)
        WHERE c.concept_id IN (SELECT concept_id FROM ckeys WHERE k = 'usg')),
o AS (SELECT a.order_id, a.concept_id, coalesce(lower(trim(v.visit_type)) = 'emergency', false) AS em
      FROM act a LEFT JOIN encounter e ON e.encounter_id = a.encounter_id LEFT JOIN visit v ON v.visit_id = e.visit_id
      WHERE """ + _p("a.date_created") + """),
r AS (SELECT coalesce(d.short_name, d.full_name) AS test,
        count(DISTINCT o.order_id) FILTER (WHERE NOT o.em) AS non_emergency,
        count(DISTINCT o.order_id) FILTER (WHERE o.em) AS emergency
      FROM mem JOIN cdim d ON d.concept_id = mem.concept_id LEFT JOIN o ON o.concept_id = mem.concept_id
      GROUP BY mem.concept_id, 1)
SELECT test, non_emergency, emergency, non_emergency + emergency AS total FROM r
UNION ALL SELECT 'Total', coalesce(sum(non_emergency), 0), coalesce(sum(emergency), 0),
  coalesce(sum(non_emergency + emergency), 0) FROM r"""
)

DRUG_ORDER_LIST_SQL = (
    "WITH " + ORDER_LOG_SQL_CTE + """
SELECT o.order_id, o.patient_id, o.drug_order.drug AS drug, o.drug_order.dose AS dose,
       o.drug_order.dose_units AS dose_units, o.drug_order.frequency AS frequency, o.drug_order.route AS route,
       o.drug_order.duration AS duration, o.drug_order.duration_units AS duration_units,
       o.date_activated, o.auto_expire_date, o.date_stopped, o.order_id IN (SELECT order_id FROM disc) AS discontinued
FROM clinical_order o
WHERE NOT o.voided AND lower(trim(o.order_type)) = 'drug order' AND upper(trim(o.order_action)) = 'NEW'
  AND """ + _p("o.date_activated")
)

ORDER_FULFILLMENT_SQL = (
    """SELECT o.order_id, o.patient_id, o.order_type, o.concept_id, o.date_created,
       EXISTS (SELECT 1 FROM obs b WHERE NOT b.voided AND b.order_id = o.order_id) AS fulfilled
FROM clinical_order o
WHERE NOT o.voided AND lower(trim(o.order_type)) IN ({types}) AND upper(trim(o.order_action)) = 'NEW'
  AND """ + _p("o.date_created")
)

ACTIVE_DRUGS_ON_DATE_SQL = (
    "WITH " + ORDER_LOG_SQL_CTE + """
SELECT order_id, patient_id, drug, start_date, end_date FROM drugs
WHERE start_date <= DATE '{as_of}' AND (end_date IS NULL OR DATE '{as_of}' <= end_date)"""
)

CHRONIC_TREATMENT_CHART_SQL = (
    "WITH " + ORDER_LOG_SQL_CTE + """,
d AS (SELECT * FROM drugs WHERE start_date IS NOT NULL),
ch AS (SELECT DISTINCT patient_id, start_date AS change_date FROM d
       UNION SELECT DISTINCT patient_id, end_date FROM d WHERE end_date IS NOT NULL)
SELECT ch.patient_id, ch.change_date, d.drug, round(sum(coalesce(d.dose, 0)), 9) AS dose
FROM ch JOIN d ON d.patient_id = ch.patient_id AND d.start_date <= ch.change_date
  AND (d.end_date IS NULL OR ch.change_date < d.end_date)
GROUP BY ALL"""
)

MERGE_CONTINUOUS_REGIMENS_SQL = (
    "WITH " + ORDER_LOG_SQL_CTE + """,
d AS (SELECT order_id, patient_id, drug, start_date, coalesce(end_date, DATE '9999-12-31') AS e FROM drugs
      WHERE start_date IS NOT NULL),
w AS (SELECT *, max(e) OVER (PARTITION BY patient_id, drug ORDER BY start_date, order_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pe FROM d),
b AS (SELECT *, sum(CASE WHEN pe IS NULL OR start_date > pe + INTERVAL 1 DAY THEN 1 ELSE 0 END)
                  OVER (PARTITION BY patient_id, drug ORDER BY start_date, order_id ROWS UNBOUNDED PRECEDING) AS g FROM w)
SELECT patient_id, drug, min(start_date) AS regimen_start,
       CASE WHEN max(e) = DATE '9999-12-31' THEN NULL ELSE max(e) END AS regimen_end, count(*) AS orders
FROM b GROUP BY patient_id, drug, g"""
)

FILL_DRUG_DEFAULTS_SQL = """
WITH defaults AS (SELECT * FROM (VALUES {default_rows}) AS t(drug_form, u, r))
SELECT o.order_id, o.drug_order.drug_form AS drug_form,
       coalesce(o.drug_order.dose_units, d.u) AS dose_units,
       coalesce(o.drug_order.route, d.r) AS route,
       coalesce(o.drug_order.duration_units,
         CASE WHEN o.drug_order.frequency_per_day * 7 > 1 AND o.drug_order.frequency_per_day <= 5 THEN 'Day(s)'
              WHEN o.drug_order.frequency_per_day * 30 > 1 AND o.drug_order.frequency_per_day * 7 <= 1 THEN 'Week(s)'
              WHEN o.drug_order.frequency_per_day * 30 <= 1 THEN 'Month(s)' ELSE 'Day(s)' END) AS duration_units,
       coalesce(o.drug_order.instructions, 'As directed') AS instructions
FROM clinical_order o LEFT JOIN defaults d ON d.drug_form = o.drug_order.drug_form
WHERE o.drug_order IS NOT NULL
"""


def fill_drug_defaults_sql() -> str:
    def q(v):
        return "NULL" if v == "-" else "'" + v + "'"

    rows = ", ".join(f"('{f}', {q(u)}, {q(r)})" for f, (u, r) in DRUG_FORM_DEFAULTS.items())
    return FILL_DRUG_DEFAULTS_SQL.replace("{default_rows}", rows)


TREATMENT_CHART_SQL = (
    "WITH " + ORDER_LOG_SQL_CTE + """,
vis AS (SELECT v.visit_id, CAST(v.date_started AS DATE) AS vs, coalesce(CAST(v.date_stopped AS DATE), DATE '{as_of}') AS ve
        FROM visit v WHERE NOT v.voided AND EXISTS (SELECT 1 FROM encounter e WHERE e.visit_id = v.visit_id
          AND NOT e.voided AND lower(trim(e.encounter_type)) = 'admission')),
od AS (SELECT e.visit_id, d.* FROM drugs d JOIN encounter e ON e.encounter_id = d.encounter_id AND NOT e.voided
       WHERE e.visit_id IN (SELECT visit_id FROM vis)),
days AS (SELECT vis.visit_id, CAST(g AS DATE) AS day FROM vis, generate_series(vis.vs, vis.ve, INTERVAL 1 DAY) AS t(g)),
ap AS (SELECT days.visit_id, days.day, od.drug, CAST(od.date_stopped AS DATE) = days.day AS st
       FROM days JOIN od ON od.visit_id = days.visit_id AND od.start_date <= days.day
         AND (od.end_date IS NULL OR days.day <= od.end_date)
       WHERE od.frequency IS NULL OR od.frequency NOT IN ({weekday_freqs})
          OR list_contains(list_transform(string_split(od.frequency, ','), lambda x: trim(x)), dayname(days.day))),
st AS (SELECT visit_id, day, drug, bool_and(coalesce(st, false)) AS all_st FROM ap GROUP BY ALL),
vd AS (SELECT DISTINCT visit_id, drug FROM od)
SELECT cd.visit_id, cd.day, vd.drug,
  CASE WHEN st.all_st IS NULL THEN 'inactive' WHEN st.all_st THEN 'stopped' ELSE 'active' END AS status
FROM (SELECT DISTINCT visit_id, day FROM st) cd JOIN vd ON vd.visit_id = cd.visit_id
LEFT JOIN st ON st.visit_id = cd.visit_id AND st.day = cd.day AND st.drug IS NOT DISTINCT FROM vd.drug"""
)

FLATTEN_VISIT_ORDERS_SQL = """
SELECT v.uuid AS visit_uuid, o.uuid AS order_uuid, v.date_started AS visit_start, v.date_stopped AS visit_stop
FROM clinical_order o JOIN encounter e ON e.encounter_id = o.encounter_id AND NOT e.voided
JOIN visit v ON v.visit_id = e.visit_id AND NOT v.voided
WHERE NOT o.voided
"""


def merge_intervals(o: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Gaps-and-islands merge of [start_date, end_date] intervals within ``keys``.

    An interval joins the island of those before it when it starts at most
    one day after their latest end; an open interval (null end) keeps the
    island open. Returns keys, island_start, island_end (null when open) and
    the number of intervals merged.

    Intervals with a common start are merged first, map-side and spread by start.
    What is put in order per key is then one row a day at most, even for a key
    that holds a third of all intervals.
    """
    far = date_lit("9999-12-31")
    starts = o.where(F.col("start_date").isNotNull()).groupBy(*keys, "start_date").agg(
        F.max(F.coalesce("end_date", far)).alias("end_key"), F.count(F.lit(1)).alias("orders")
    )
    w = Window.partitionBy(*keys).orderBy("start_date")
    prev_end = F.max("end_key").over(w.rowsBetween(Window.unboundedPreceding, -1))
    marked = starts.withColumn(
        "brk", F.when(prev_end.isNull() | (F.col("start_date") > F.date_add(prev_end, 1)), 1).otherwise(0)
    ).withColumn("island", F.sum("brk").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return marked.groupBy(*keys, "island").agg(
        F.min("start_date").alias("island_start"),
        F.max("end_key").alias("end_key"),
        F.sum("orders").alias("orders"),
    ).select(
        *keys,
        "island_start",
        F.when(F.col("end_key") == far, None).otherwise(F.col("end_key")).alias("island_end"),
        "orders",
    )


def treatment_sections(
    m: Model,
    as_of: DateLike = "2025-01-01",
    other_active: bool = True,
    program: str | None = None,
    n_visits: int = 10,
) -> DataFrame:
    """Drug orders of each patient's newest ``n_visits`` visits, plus their other active drug orders.

    Orders of one visit and drug that run back to back are one line of the
    section ``visit``. With ``other_active``, drug orders from elsewhere that
    run on the day ``as_of`` follow in the section ``other``, merged in the
    same way. With ``program``, only orders that started inside one of the
    patient's enrolments in it are kept, and there is no section ``other``.
    """
    recent = last_n_visits(m, n_visits).select("visit_id", F.col("visit_id").alias("visit_key")).distinct()
    drugs = drug_orders(m).join(m.encounter.select("encounter_id", "visit_id"), "encounter_id", "left").join(recent, "visit_id", "left")
    day = date_lit(as_of)
    if program is not None:
        windows = m.patient_program.where(live() & (F.lower("program") == program.lower())).select(
            "patient_id",
            F.to_date("date_enrolled").alias("w_start"),
            F.coalesce(F.to_date("date_completed"), day).alias("w_end"),
        )
        drugs = drugs.join(windows, "patient_id").where(
            (F.col("start_date") >= F.col("w_start")) & (F.col("start_date") <= F.col("w_end"))
        ).dropDuplicates(["order_id"])
    listed = F.col("visit_key").isNotNull()
    if other_active and program is None:
        listed = listed | ((F.col("start_date") <= day) & (F.col("end_date").isNull() | (F.col("end_date") >= day)))
    merged = merge_intervals(drugs.where(listed), ["patient_id", "visit_key", "drug"])
    return merged.select(
        "patient_id",
        F.when(F.col("visit_key").isNull(), "other").otherwise("visit").alias("section"),
        F.col("visit_key").alias("visit_id"),
        F.col("drug").alias("item"),
        F.col("island_start").alias("start_date"),
        F.col("island_end").alias("end_date"),
        "orders",
    )


TREATMENT_SECTIONS_SQL = (
    "WITH " + ORDER_LOG_SQL_CTE + """,
recent AS (SELECT DISTINCT visit_id FROM (
             SELECT visit_id, row_number() OVER (PARTITION BY patient_id ORDER BY date_started DESC, visit_id DESC) AS r
             FROM visit WHERE NOT voided) WHERE r <= 10),
d AS (SELECT d.order_id, d.patient_id, r.visit_id, d.drug, d.start_date, coalesce(d.end_date, DATE '9999-12-31') AS e
      FROM drugs d LEFT JOIN encounter e ON e.encounter_id = d.encounter_id LEFT JOIN recent r ON r.visit_id = e.visit_id
      WHERE d.start_date IS NOT NULL
        AND (r.visit_id IS NOT NULL
             OR (d.start_date <= DATE '{as_of}' AND coalesce(d.end_date, DATE '9999-12-31') >= DATE '{as_of}'))),
w AS (SELECT *, max(e) OVER (PARTITION BY patient_id, visit_id, drug ORDER BY start_date, order_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pe FROM d),
b AS (SELECT *, sum(CASE WHEN pe IS NULL OR start_date > pe + INTERVAL 1 DAY THEN 1 ELSE 0 END)
                  OVER (PARTITION BY patient_id, visit_id, drug ORDER BY start_date, order_id ROWS UNBOUNDED PRECEDING) AS g FROM w)
SELECT patient_id, CASE WHEN visit_id IS NULL THEN 'other' ELSE 'visit' END AS section, visit_id, drug AS item,
       min(start_date) AS start_date, CASE WHEN max(e) = DATE '9999-12-31' THEN NULL ELSE max(e) END AS end_date,
       count(*) AS orders
FROM b GROUP BY patient_id, visit_id, drug, g
"""
)


def medicine_demand(m: Model, as_of: DateLike = "2024-12-31") -> DataFrame:
    """Doses of each medicine that patients were due to take in each month, from all drug orders.

    An order lasts until it expires, is stopped or is replaced, or until
    ``as_of``. It is split into its months, not into its days.
    """
    orders = m.clinical_order.where(live())
    action = F.upper(F.trim("order_action"))
    replaced = (
        orders.where(action.isin("DISCONTINUE", "REVISE") & F.col("previous_order_id").isNotNull())
        .groupBy(F.col("previous_order_id").alias("order_id"))
        .agg(F.date_sub(F.min(F.to_date("date_activated")), 1).alias("replaced"))
    )
    drug, per_day = F.trim("drug_order.drug"), F.col("drug_order.frequency_per_day")
    taken = (
        orders.where((norm("order_type") == "drug order") & action.isin("NEW", "REVISE") & (drug != "") & (per_day > 0))
        .join(replaced, "order_id", "left")
        .select(
            "patient_id", drug.alias("drug"), per_day.alias("per_day"), F.to_date("date_activated").alias("first"),
            F.coalesce(F.least("auto_expire_date", F.to_date("date_stopped"), "replaced"), date_lit(as_of)).alias("last"),
        )
        .where("first <= last")
        .withColumn("month", F.explode(F.sequence(F.trunc("first", "month"), F.trunc("last", "month"), F.make_ym_interval(F.lit(0), F.lit(1)))))
    )
    days = F.datediff(F.least("last", F.last_day("month")), F.greatest("first", "month")) + 1
    return taken.groupBy("drug", "month").agg(F.sum(F.col("per_day") * days).alias("doses"), F.count_distinct("patient_id").alias("patients"))


MEDICINE_DEMAND_SQL = """
WITH o AS (SELECT * FROM clinical_order WHERE NOT voided),
r AS (SELECT previous_order_id AS order_id, min(CAST(date_activated AS DATE)) - 1 AS d FROM o
      WHERE order_action IN ('DISCONTINUE', 'REVISE') AND previous_order_id IS NOT NULL GROUP BY 1),
x AS (SELECT patient_id, trim(drug_order.drug) AS drug, drug_order.frequency_per_day AS f, CAST(date_activated AS DATE) AS a,
        coalesce(least(auto_expire_date, CAST(date_stopped AS DATE), r.d), DATE '{as_of}') AS b
      FROM o LEFT JOIN r USING (order_id) WHERE order_type = 'Drug Order' AND order_action IN ('NEW', 'REVISE')
        AND trim(drug_order.drug) <> '' AND drug_order.frequency_per_day > 0),
d AS (SELECT patient_id, drug, f, CAST(date_trunc('month', g) AS DATE) AS month FROM x, generate_series(a, b, INTERVAL 1 DAY) AS t(g))
SELECT drug, month, sum(f) AS doses, count(DISTINCT patient_id) AS patients FROM d GROUP BY ALL
"""
