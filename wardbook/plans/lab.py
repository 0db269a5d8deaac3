"""Laboratory reports over the lab system's own result export."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.functions.columns import DateLike, clean_identifier, in_period, is_one_of, live, norm
from wardbook.operators.concepts import concept_dimension
from wardbook.operators.scope import matches_value, of_concepts
from wardbook.sources.model import Model


def lab_test_counts(m: Model, start: DateLike, end: DateLike) -> DataFrame:
    """Workload per section and active test, zeros included.

    ``positive`` counts results with ``abnormal = false`` and ``negative``
    those with ``abnormal = true``: the hospital's own, inverted reading,
    kept on purpose so the figures match its registers. Both are null
    unless the test reports dictionary (``D``) results.
    """
    lr = m.lab_result
    counted = in_period("last_updated", start, end) & (F.trim(F.coalesce("value", F.lit(""))) != "")
    per_test = lr.groupBy("test_section", "test_name").agg(
        F.bool_or(F.upper(F.regexp_replace("test_active", r"\s", "")) == "Y").alias("active"),
        F.bool_or(F.col("result_type") == "D").alias("dictionary"),
        F.count_distinct(F.when(counted, F.col("result_id"))).alias("total"),
        F.count_distinct(F.when(counted & (F.col("abnormal") == F.lit(False)), F.col("result_id"))).alias("pos"),
        F.count_distinct(F.when(counted & (F.col("abnormal") == F.lit(True)), F.col("result_id"))).alias("neg"),
    )
    return per_test.where("active").select(
        "test_section",
        "test_name",
        F.col("total").cast("bigint"),
        F.when(F.col("dictionary"), F.col("pos")).cast("bigint").alias("positive"),
        F.when(F.col("dictionary"), F.col("neg")).cast("bigint").alias("negative"),
    )


LAB_TEST_COUNTS_SQL = """
WITH c AS (SELECT *, last_updated >= TIMESTAMP '{start}' AND last_updated < TIMESTAMP '{end}' + INTERVAL 1 DAY
                     AND trim(coalesce(value, '')) <> '' AS counted FROM lab_result)
SELECT test_section, test_name,
       count(DISTINCT result_id) FILTER (WHERE counted) AS total,
       CASE WHEN bool_or(result_type = 'D') THEN count(DISTINCT result_id) FILTER (WHERE counted AND abnormal = false) END AS positive,
       CASE WHEN bool_or(result_type = 'D') THEN count(DISTINCT result_id) FILTER (WHERE counted AND abnormal = true) END AS negative
FROM c GROUP BY test_section, test_name
HAVING bool_or(upper(regexp_replace(test_active, '\\s', '', 'g')) = 'Y')
"""


def patients_with_lab_results(m: Model, start: DateLike, end: DateLike, outcome: str = "abnormal", tests: Sequence[str] = ()) -> DataFrame:
    """Patients with normal, abnormal or any (normal or abnormal) results in the period, optionally of the listed tests."""
    r = m.lab_result.where(in_period("last_updated", start, end))
    if tests:
        r = r.where(is_one_of("test_name", tests))
    if outcome == "abnormal":
        r = r.where(F.col("abnormal") == F.lit(True))
    elif outcome == "normal":
        r = r.where(F.col("abnormal") == F.lit(False))
    else:
        r = r.where(F.col("abnormal").isNotNull())
    per_id = r.groupBy(clean_identifier(F.col("patient_identifier")).alias("patient_identifier")).agg(
        F.count_distinct("result_id").alias("results"), F.count_distinct("test_name").alias("tests")
    )
    numbers = F.filter(
        "identifiers", lambda i: ~F.coalesce(i["voided"], F.lit(False)) & (i["identifier_type"] == "Hospital number")
    )
    people = (
        m.person.where(live())
        .select("person_id", F.explode(numbers).alias("i"))
        .select("person_id", clean_identifier(F.col("i.identifier")).alias("patient_identifier"))
        .where(F.col("patient_identifier").isNotNull())
        .groupBy("patient_identifier")
        .agg(F.min("person_id").alias("person_id"))
    )
    return per_id.join(people, "patient_identifier", "left").select(
        "patient_identifier", "person_id", "results", "tests"
    )


PATIENTS_WITH_LAB_RESULTS_SQL = """
WITH r AS (SELECT upper(trim(patient_identifier)) AS pid, result_id, test_name FROM lab_result
           WHERE last_updated >= TIMESTAMP '{start}' AND last_updated < TIMESTAMP '{end}' + INTERVAL 1 DAY
             AND abnormal = true),
p AS (SELECT upper(trim(i.identifier)) AS pid, min(person_id) AS person_id
      FROM (SELECT person_id, unnest(identifiers) AS i FROM person WHERE NOT voided)
      WHERE i.identifier_type = 'Hospital number' AND NOT coalesce(i.voided, false) GROUP BY 1)
SELECT r.pid AS patient_identifier, p.person_id, count(DISTINCT r.result_id) AS results, count(DISTINCT r.test_name) AS tests
FROM r LEFT JOIN p ON p.pid = r.pid GROUP BY r.pid, p.person_id
"""


def lab_order_results(
    m: Model, start: DateLike, end: DateLike, referred_only: bool = False, tests: Sequence[str] = (), values: Sequence[str] = ()
) -> DataFrame:
    """Lab orders of the period paired with their results from the lab system.

    ``tests`` names ordered tests and ``values`` ranges or texts, of which a result must match one.
    """
    names = F.broadcast(
        concept_dimension(m.concept).select("concept_id", F.col("full_name").alias("test"))
    )
    orders = m.clinical_order.where(
        live()
        & (norm("order_type") == "lab order")
        & (F.upper(F.trim("order_action")) == "NEW")
        & in_period("date_created", start, end)
    ).select("order_id", "patient_id", "concept_id", "accession_number", F.col("date_created").alias("ordered_at"))
    orders = of_concepts(orders, m.concept, tests)
    results = m.lab_result.select("accession_number", "result_id", "value", "abnormal", "referred_out")
    if referred_only:
        paired = orders.join(results.where(F.col("referred_out")), "accession_number")
    else:
        paired = orders.join(results, "accession_number", "left")
    if values:
        paired = paired.where(matches_value(F.trim("value").try_cast("double"), F.col("value"), values))
    return paired.join(names, "concept_id", "left").select(
        "order_id", "patient_id", "test", "ordered_at", "result_id", "value", "abnormal", "referred_out"
    )


LAB_ORDER_RESULTS_SQL = """
WITH cdim AS (SELECT c.concept_id,
           (SELECT first(u.name ORDER BY NOT coalesce(u.locale_preferred, false), u.name) FROM unnest(c.names) AS t(u)
            WHERE u.concept_name_type = 'FULLY_SPECIFIED' AND u.locale = 'en' AND NOT coalesce(u.voided, false)) AS full_name
         FROM concept c)
SELECT o.order_id, o.patient_id, d.full_name AS test, o.date_created AS ordered_at, r.result_id, r.value, r.abnormal,
       r.referred_out
FROM clinical_order o LEFT JOIN lab_result r ON r.accession_number = o.accession_number
LEFT JOIN cdim d ON d.concept_id = o.concept_id
WHERE NOT o.voided AND lower(trim(o.order_type)) = 'lab order' AND upper(trim(o.order_action)) = 'NEW'
  AND o.date_created >= TIMESTAMP '{start}' AND o.date_created < TIMESTAMP '{end}' + INTERVAL 1 DAY
"""


def lab_history(m: Model, n: int = 1) -> DataFrame:
    """Each patient's results from their first and last ``n`` accessions.

    Accessions are ranked per patient by their earliest result time (ties by
    accession number); the rank filter is applied per patient partition
    before any result rows are joined back.
    """
    r = m.lab_result.withColumn("pid", clean_identifier(F.col("patient_identifier")))
    acc = r.groupBy("pid", "accession_number").agg(F.min("last_updated").alias("first_at"))
    up = Window.partitionBy("pid").orderBy(F.col("first_at").asc(), F.col("accession_number").asc())
    down = Window.partitionBy("pid").orderBy(F.col("first_at").desc(), F.col("accession_number").desc())
    # Each side is a plain rank filter, which Spark cuts to the top n per patient
    # before the shuffle, so a patient with very many accessions stays cheap.
    initial = acc.withColumn("r", F.dense_rank().over(up)).where(F.col("r") <= n).select(
        "pid", "accession_number", F.lit(True).alias("is_initial")
    )
    latest = acc.withColumn("r", F.dense_rank().over(down)).where(F.col("r") <= n).select(
        "pid", "accession_number", F.lit(True).alias("is_latest")
    )
    ranked = initial.join(latest, ["pid", "accession_number"], "full").select(
        "pid",
        "accession_number",
        F.coalesce("is_initial", F.lit(False)).alias("is_initial"),
        F.coalesce("is_latest", F.lit(False)).alias("is_latest"),
    )
    which = (
        F.when(F.col("is_initial") & F.col("is_latest"), F.lit("both"))
        .when(F.col("is_initial"), F.lit("initial"))
        .otherwise(F.lit("latest"))
    )
    return r.join(ranked, ["pid", "accession_number"]).select(
        F.col("pid").alias("patient_identifier"),
        "accession_number",
        "result_id",
        "test_name",
        "value",
        "abnormal",
        "last_updated",
        which.alias("which"),
    )


LAB_HISTORY_SQL = """
WITH r AS (SELECT *, upper(trim(patient_identifier)) AS pid FROM lab_result),
a AS (SELECT pid, accession_number, min(last_updated) AS f FROM r GROUP BY ALL),
k AS (SELECT *, dense_rank() OVER (PARTITION BY pid ORDER BY f, accession_number) AS ro,
              dense_rank() OVER (PARTITION BY pid ORDER BY f DESC, accession_number DESC) AS rn FROM a)
SELECT r.pid AS patient_identifier, r.accession_number, r.result_id, r.test_name, r.value, r.abnormal, r.last_updated,
       CASE WHEN ro <= {n} AND rn <= {n} THEN 'both' WHEN ro <= {n} THEN 'initial' ELSE 'latest' END AS which
FROM r JOIN k ON k.pid = r.pid AND k.accession_number IS NOT DISTINCT FROM r.accession_number
WHERE ro <= {n} OR rn <= {n}
"""


def lab_turnaround_times(m: Model, start: DateLike, end: DateLike, accuracy: int = 10000) -> DataFrame:
    """Hours from a lab order to its results, per section and test, for orders placed in the period.

    Each result of a live NEW lab order is paired with the order through the
    accession number; the turnaround is from the order's creation to the
    result's last update. Per (test_section, test_name): results, and the
    estimated median and 90th percentile in hours (sketches merged
    map-side, so a busy test does not crowd one task).
    """
    orders = m.clinical_order.where(
        live()
        & (norm("order_type") == "lab order")
        & (F.upper(F.trim("order_action")) == "NEW")
        & in_period("date_created", start, end)
        & F.col("accession_number").isNotNull()
    ).select("accession_number", F.col("date_created").alias("ordered_at"))
    results = m.lab_result.select("result_id", "accession_number", "test_section", "test_name", "last_updated")
    hours = F.timestamp_diff("MICROSECOND", F.col("ordered_at"), F.col("last_updated")) / 3.6e9
    paired = orders.join(results, "accession_number").select("result_id", "test_section", "test_name", hours.alias("hours"))
    return paired.groupBy("test_section", "test_name").agg(
        F.count_distinct("result_id").alias("results"),
        F.percentile_approx("hours", [0.5, 0.9], accuracy).alias("q"),
    ).select("test_section", "test_name", "results", F.col("q")[0].alias("median_hours"), F.col("q")[1].alias("p90_hours"))
