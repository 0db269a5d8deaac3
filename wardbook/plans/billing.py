"""Billing reconciliation: ERP order and invoice lines, tags, approval rules and visit status.

The ERP exports are nested documents (an order or invoice with a list of
lines). They are flattened with ``explode`` and tagged with column
expressions; approval rules are array predicates evaluated per line. The
whole population is processed in one plan, keyed by partner and visit.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.functions.columns import DateLike, date_lit, live
from wardbook.operators.order_log import discontinued
from wardbook.plans.orders import flatten_visit_orders
from wardbook.sources.model import Model

Rules = Sequence[Sequence[str]]

# Default rules: drop fully invoiced order lines; approve invoice lines that are paid or not overdue.
DEFAULT_RETIRE_RULES: Rules = (("ORDER", "FULLY_INVOICED"),)
DEFAULT_APPROVE_RULES: Rules = (("INVOICE", "PAID"), ("INVOICE", "NOT_OVERDUE"))


def erp_orders(m: Model) -> DataFrame:
    """Sale orders with repeated export rows collapsed."""
    return m.erp_order.dropDuplicates(["erp_order_id"])


def customer_invoices(m: Model) -> DataFrame:
    return m.erp_invoice.where(F.col("type") == "out_invoice")


def read_erp_documents(m: Model) -> DataFrame:
    """One row per line of every sale order and customer invoice, with the fields billing needs."""
    orders = erp_orders(m).select(
        F.lit("ORDER").alias("doc_kind"),
        F.col("name").alias("document"),
        "partner_uuid",
        F.col("date_order").alias("doc_date"),
        F.col("state").alias("doc_state"),
        F.explode("order_lines").alias("l"),
    ).select(
        "doc_kind",
        "document",
        "partner_uuid",
        "doc_date",
        "doc_state",
        F.col("l.line_id").alias("line_id"),
        F.col("l.display_name").alias("display_name"),
        F.col("l.qty_invoiced").alias("qty_invoiced"),
        F.col("l.qty_to_invoice").alias("qty_to_invoice"),
        F.lit(None).cast("string").alias("origin"),
        F.col("l.external_order_id").alias("external_order_id"),
    )
    invoices = customer_invoices(m).select(
        F.lit("INVOICE").alias("doc_kind"),
        F.col("number").alias("document"),
        "partner_uuid",
        F.col("date").cast("timestamp_ntz").alias("doc_date"),
        F.col("state").alias("doc_state"),
        F.explode("invoice_lines").alias("l"),
    ).select(
        "doc_kind",
        "document",
        "partner_uuid",
        "doc_date",
        "doc_state",
        F.col("l.line_id").alias("line_id"),
        F.col("l.display_name").alias("display_name"),
        F.lit(None).cast("double").alias("qty_invoiced"),
        F.lit(None).cast("double").alias("qty_to_invoice"),
        F.col("l.origin").alias("origin"),
        F.lit(None).cast("string").alias("external_order_id"),
    )
    return orders.unionByName(invoices)


def _order_line_tags() -> Column:
    inv, todo = F.col("l.qty_invoiced"), F.col("l.qty_to_invoice")
    status = (
        F.when(inv == 0, F.lit("NON_INVOICED"))
        .when((inv > 0) & (todo > 0), F.lit("PARTIALLY_INVOICED"))
        .when(todo <= 0, F.lit("FULLY_INVOICED"))
    )
    return F.array_compact(F.array(F.lit("ORDER"), status))


def tag_order_lines(m: Model) -> DataFrame:
    """Every sale-order line tagged not, partly or fully invoiced."""
    return (
        erp_orders(m)
        .select("name", "date_order", "partner_uuid", F.explode("order_lines").alias("l"))
        .select(
            F.col("l.line_id").alias("line_id"),
            F.col("name").alias("document"),
            F.col("date_order").alias("doc_date"),
            "partner_uuid",
            F.col("l.external_order_id").alias("external_order_id"),
            F.col("l.display_name").alias("display_name"),
            _order_line_tags().alias("tags"),
        )
    )


def _order_refs(m: Model) -> DataFrame:
    """Order-level external id per order name; with several orders of one name the last id wins."""
    return (
        erp_orders(m)
        .groupBy(F.col("name").alias("origin"))
        .agg(F.max_by("external_order_id", "erp_order_id").alias("order_ref"))
    )


def tag_invoice_lines(m: Model, as_of: DateLike, legacy: bool = False) -> DataFrame:
    """Customer-invoice lines tagged paid or not, overdue or not, linked to their clinical order.

    An invoice is overdue when its due date is before ``as_of``. With
    ``legacy`` the earlier billing panel's test is reproduced instead: the
    due date's day of month at or after ``as_of``'s day of month (a missing
    due date reads as the 1st).
    """
    if legacy:
        overdue = F.coalesce(F.dayofmonth("date_due"), F.lit(1)) >= F.dayofmonth(date_lit(as_of))
    else:
        overdue = F.col("date_due").isNotNull() & (F.col("date_due") < date_lit(as_of))
    lines = customer_invoices(m).select(
        "number", "date", "partner_uuid", "state", "date_due", F.explode("invoice_lines").alias("l")
    )
    return lines.join(_order_refs(m), F.col("l.origin") == F.col("origin"), "left").select(
        F.col("l.line_id").alias("line_id"),
        F.col("number").alias("document"),
        F.col("date").alias("doc_date"),
        "partner_uuid",
        F.col("l.display_name").alias("display_name"),
        F.coalesce("order_ref", F.lit("")).alias("external_order_id"),
        F.array(
            F.lit("INVOICE"),
            F.when(F.col("state") == "paid", F.lit("PAID")).otherwise(F.lit("NOT_PAID")),
            F.when(overdue, F.lit("OVERDUE")).otherwise(F.lit("NOT_OVERDUE")),
        ).alias("tags"),
    )


def matches_any(tags: Column, rules: Rules) -> Column:
    """True when every tag of some rule is among the line's tags."""
    if not rules:
        return F.lit(False)
    literal = F.array(*[F.array(*[F.lit(t) for t in rule]) for rule in rules])
    return F.exists(literal, lambda rule: F.forall(rule, lambda t: F.array_contains(tags, t)))


def approve_billing_lines(
    m: Model,
    as_of: DateLike,
    retire_rules: Rules = DEFAULT_RETIRE_RULES,
    approve_rules: Rules = DEFAULT_APPROVE_RULES,
    legacy: bool = False,
) -> DataFrame:
    """Tagged order and invoice lines, retired lines dropped, each marked approved or not."""
    orders = tag_order_lines(m).select(
        F.lit("ORDER").alias("kind"), "line_id", "partner_uuid", F.col("external_order_id").alias("order_ref"), "tags"
    )
    invoices = tag_invoice_lines(m, as_of, legacy).select(
        F.lit("INVOICE").alias("kind"), "line_id", "partner_uuid", F.col("external_order_id").alias("order_ref"), "tags"
    )
    lines = orders.unionByName(invoices)
    return lines.where(~matches_any(F.col("tags"), retire_rules)).withColumn(
        "approved", matches_any(F.col("tags"), approve_rules)
    )


def billing_status_by_visit(
    m: Model,
    as_of: DateLike,
    retire_rules: Rules = DEFAULT_RETIRE_RULES,
    approve_rules: Rules = DEFAULT_APPROVE_RULES,
    legacy: bool = False,
) -> DataFrame:
    """Per partner and visit: billing lines attached through their clinical order, and approval.

    A line whose order belongs to no live visit goes to ``no-visit``. A visit
    is approved only when all its lines are.
    """
    lines = approve_billing_lines(m, as_of, retire_rules, approve_rules, legacy)
    visits = flatten_visit_orders(m).withColumnRenamed("order_uuid", "order_ref")
    return (
        lines.join(visits, "order_ref", "left")
        .select(
            "partner_uuid",
            F.coalesce("visit_uuid", F.lit("no-visit")).alias("visit_uuid"),
            "visit_start",
            "visit_stop",
            "approved",
        )
        .groupBy("partner_uuid", "visit_uuid")
        .agg(
            F.max("visit_start").alias("visit_start"),
            F.max("visit_stop").alias("visit_stop"),
            F.count(F.lit(1)).alias("lines"),
            F.bool_and("approved").alias("approved"),
        )
    )


# --- SQL statements of the same reports ---------------------------------------

_ORDERS_SQL = "eo AS (SELECT DISTINCT ON (erp_order_id) * FROM erp_order ORDER BY erp_order_id)"

READ_ERP_DOCUMENTS_SQL = (
    "WITH "
    + _ORDERS_SQL
    + """
SELECT 'ORDER' AS doc_kind, name AS document, partner_uuid, date_order AS doc_date, state AS doc_state,
       l.line_id, l.display_name, l.qty_invoiced, l.qty_to_invoice, CAST(NULL AS VARCHAR) AS origin,
       l.external_order_id
FROM (SELECT *, unnest(order_lines) AS l FROM eo)
UNION ALL
SELECT 'INVOICE', number, partner_uuid, CAST(date AS TIMESTAMP), state, l.line_id, l.display_name, NULL, NULL,
       l.origin, NULL
FROM (SELECT *, unnest(invoice_lines) AS l FROM erp_invoice WHERE type = 'out_invoice')
"""
)

_ORDER_TAGS_SQL = """
list_filter(['ORDER', CASE WHEN l.qty_invoiced = 0 THEN 'NON_INVOICED'
                      WHEN l.qty_invoiced > 0 AND l.qty_to_invoice > 0 THEN 'PARTIALLY_INVOICED'
                      WHEN l.qty_to_invoice <= 0 THEN 'FULLY_INVOICED' END], lambda t: t IS NOT NULL)
"""

TAG_ORDER_LINES_SQL = (
    "WITH "
    + _ORDERS_SQL
    + """
SELECT l.line_id, name AS document, date_order AS doc_date, partner_uuid, l.external_order_id, l.display_name,
       """
    + _ORDER_TAGS_SQL
    + """ AS tags
FROM (SELECT *, unnest(order_lines) AS l FROM eo)
"""
)

_INVOICE_SQL = (
    _ORDERS_SQL
    + """,
refs AS (SELECT name AS origin, arg_max(external_order_id, erp_order_id) AS order_ref FROM eo GROUP BY name),
il AS (SELECT l.line_id, number AS document, date AS doc_date, partner_uuid, l.display_name,
              coalesce(refs.order_ref, '') AS external_order_id,
              ['INVOICE', CASE WHEN state = 'paid' THEN 'PAID' ELSE 'NOT_PAID' END,
               CASE WHEN date_due IS NOT NULL AND date_due < DATE '{as_of}' THEN 'OVERDUE' ELSE 'NOT_OVERDUE' END] AS tags
       FROM (SELECT *, unnest(invoice_lines) AS l FROM erp_invoice WHERE type = 'out_invoice') i
       LEFT JOIN refs ON refs.origin = i.l.origin)
"""
)

TAG_INVOICE_LINES_SQL = "WITH " + _INVOICE_SQL + "SELECT * FROM il"

_APPROVE_SQL = (
    _INVOICE_SQL
    + """,
ol AS (SELECT l.line_id, partner_uuid, l.external_order_id AS order_ref, """
    + _ORDER_TAGS_SQL
    + """ AS tags
       FROM (SELECT *, unnest(order_lines) AS l FROM eo)),
lines AS (SELECT 'ORDER' AS kind, line_id, partner_uuid, order_ref, tags FROM ol
          UNION ALL SELECT 'INVOICE', line_id, partner_uuid, external_order_id, tags FROM il),
ap AS (SELECT *, (list_has_all(tags, ['INVOICE', 'PAID']) OR list_has_all(tags, ['INVOICE', 'NOT_OVERDUE'])) AS approved
       FROM lines WHERE NOT list_has_all(tags, ['ORDER', 'FULLY_INVOICED']))
"""
)

APPROVE_BILLING_LINES_SQL = "WITH " + _APPROVE_SQL + "SELECT * FROM ap"

BILLING_STATUS_BY_VISIT_SQL = (
    "WITH "
    + _APPROVE_SQL
    + """,
vo AS (SELECT v.uuid AS visit_uuid, o.uuid AS order_uuid, v.date_started AS visit_start, v.date_stopped AS visit_stop
       FROM clinical_order o JOIN encounter e ON e.encounter_id = o.encounter_id AND NOT e.voided
       JOIN visit v ON v.visit_id = e.visit_id AND NOT v.voided WHERE NOT o.voided)
SELECT ap.partner_uuid, coalesce(vo.visit_uuid, 'no-visit') AS visit_uuid, max(vo.visit_start) AS visit_start,
       max(vo.visit_stop) AS visit_stop, count(*) AS lines, bool_and(ap.approved) AS approved
FROM ap LEFT JOIN vo ON vo.order_uuid = ap.order_ref
GROUP BY ap.partner_uuid, coalesce(vo.visit_uuid, 'no-visit')
"""
)


def reconcile_orders_with_billing(m: Model) -> DataFrame:
    """Findings of comparing clinical orders with ERP sale orders in both directions.

    ``not_billed``: a live new order that no line names and no discontinue row cancels;
    ``voided_but_invoiced``: a voided order with an invoiced quantity; ``unknown_order``:
    a reference that no clinical order has. Lines without a reference are set
    aside first and the others summed per reference, so the one join meets each
    reference once, however many lines name it.
    """
    reference = lambda c: F.lower(F.trim(c))
    billed = (
        erp_orders(m)
        .where("state <> 'cancel'")
        .select(F.explode("order_lines").alias("l"))
        .select(reference(F.col("l.external_order_id")).alias("order_uuid"), F.coalesce("l.qty_invoiced", F.lit(0.0)).alias("qty"))
        .where("order_uuid <> ''")
        .groupBy("order_uuid")
        .agg(F.count("*").alias("lines"), F.sum("qty").alias("qty_invoiced"))
    )
    cancelled = discontinued(m).select("order_id", F.lit(True).alias("cancelled"))
    orders = (
        m.clinical_order.select(reference(F.col("uuid")).alias("order_uuid"), "order_id", "patient_id", "order_type", "order_action", live().alias("live"))
        .join(cancelled, "order_id", "left")
    )
    unnamed = F.col("lines").isNull()
    finding = (
        F.when(F.col("order_id").isNull(), "unknown_order")
        .when(F.col("live") & unnamed & (F.upper(F.trim("order_action")) == "NEW") & F.col("cancelled").isNull(), "not_billed")
        .when(~F.col("live") & (F.col("qty_invoiced") > 0), "voided_but_invoiced")
    )
    return (
        orders.join(billed, "order_uuid", "full")
        .withColumn("finding", finding)
        .where("finding is not null")
        .select(
            "order_uuid", "order_id", "patient_id", "order_type", "finding",
            F.coalesce("lines", F.lit(0)).alias("lines"), F.coalesce("qty_invoiced", F.lit(0.0)).alias("qty_invoiced"),
        )
    )


RECONCILE_ORDERS_WITH_BILLING_SQL = """
WITH e AS (SELECT erp_order_id, any_value(order_lines) AS ls FROM erp_order WHERE state <> 'cancel' GROUP BY 1),
l AS (SELECT lower(trim(u.external_order_id)) AS ref, coalesce(u.qty_invoiced, 0) AS q FROM e, unnest(e.ls) AS t(u)),
r AS (SELECT ref, count(*) AS n, sum(q) AS q FROM l WHERE ref <> '' GROUP BY 1),
o AS (SELECT lower(trim(uuid)) AS ref, * FROM clinical_order)
SELECT o.ref AS order_uuid, order_id, patient_id, order_type, 'not_billed' AS finding, 0 AS lines, 0.0 AS qty_invoiced
FROM o WHERE NOT voided AND order_action = 'NEW' AND ref NOT IN (SELECT ref FROM r)
  AND NOT EXISTS (SELECT 1 FROM clinical_order d WHERE d.previous_order_id = o.order_id AND d.order_action = 'DISCONTINUE' AND NOT d.voided)
UNION ALL
SELECT o.ref, order_id, patient_id, order_type, 'voided_but_invoiced', r.n, r.q FROM o JOIN r ON r.ref = o.ref WHERE voided AND r.q > 0
UNION ALL
SELECT ref, NULL, NULL, NULL, 'unknown_order', n, q FROM r WHERE ref NOT IN (SELECT ref FROM o)
"""
