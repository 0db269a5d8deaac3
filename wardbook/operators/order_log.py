"""The clinical order log: active orders and drug-order intervals.

A ``DISCONTINUE`` row cancels the order named in its ``previous_order_id``.
Cancellation is an anti-join against the distinct cancelled ids, so a
discontinue row that lost its pointer (null) cancels nothing, unlike SQL's
``NOT IN`` over a list holding a null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions.columns import live, norm
from wardbook.sources.model import Model


def discontinued(m: Model) -> DataFrame:
    """(order_id, discontinued_on): orders a live DISCONTINUE row names, with its earliest date."""
    return (
        m.clinical_order.where(
            live() & (F.upper(F.trim("order_action")) == "DISCONTINUE") & F.col("previous_order_id").isNotNull()
        )
        .groupBy(F.col("previous_order_id").alias("order_id"))
        .agg(F.min(F.to_date("date_created")).alias("discontinued_on"))
    )


def active_orders(m: Model, order_type: str, new_only: bool = True) -> DataFrame:
    """Live orders of one type (ignoring case) that no live discontinue row cancels."""
    o = m.clinical_order.where(live() & (norm("order_type") == order_type.strip().lower()))
    if new_only:
        o = o.where(F.upper(F.trim("order_action")) == "NEW")
    return o.join(discontinued(m).select("order_id"), "order_id", "left_anti")


def drug_orders(m: Model) -> DataFrame:
    """Live NEW drug orders with their date interval.

    ``start_date`` is the activation date; ``end_date`` the earliest of the
    stop date, the auto-expiry date and the date of a discontinue row naming
    the order; null while open.
    """
    o = m.clinical_order.where(
        live() & (norm("order_type") == "drug order") & (F.upper(F.trim("order_action")) == "NEW")
    )
    return o.join(discontinued(m), "order_id", "left").select(
        "order_id",
        "patient_id",
        "encounter_id",
        "concept_id",
        F.col("drug_order.drug").alias("drug"),
        F.col("drug_order.dose").alias("dose"),
        F.col("drug_order.frequency").alias("frequency"),
        "date_activated",
        "date_stopped",
        "auto_expire_date",
        F.to_date("date_activated").alias("start_date"),
        F.least(F.to_date("date_stopped"), F.col("auto_expire_date"), F.col("discontinued_on")).alias("end_date"),
    )


ORDER_LOG_SQL_CTE = """
disc AS (SELECT previous_order_id AS order_id, min(CAST(date_created AS DATE)) AS discontinued_on
         FROM clinical_order WHERE NOT voided AND upper(trim(order_action)) = 'DISCONTINUE'
           AND previous_order_id IS NOT NULL GROUP BY 1),
drugs AS (SELECT o.order_id, o.patient_id, o.encounter_id, o.concept_id, o.drug_order.drug AS drug,
                 o.drug_order.dose AS dose, o.drug_order.frequency AS frequency,
                 o.date_activated, o.date_stopped, o.auto_expire_date,
                 CAST(o.date_activated AS DATE) AS start_date,
                 least(CAST(o.date_stopped AS DATE), o.auto_expire_date, d.discontinued_on) AS end_date
          FROM clinical_order o LEFT JOIN disc d ON d.order_id = o.order_id
          WHERE NOT o.voided AND lower(trim(o.order_type)) = 'drug order' AND upper(trim(o.order_action)) = 'NEW')
"""


def active_sql(order_type: str) -> str:
    """SQL CTE ``act`` of active NEW orders of a type."""
    return f"""
act AS (SELECT * FROM clinical_order o
        WHERE NOT o.voided AND lower(trim(o.order_type)) = '{order_type.lower()}' AND upper(trim(o.order_action)) = 'NEW'
          AND o.order_id NOT IN (SELECT order_id FROM disc))
"""
