"""Properties: extra names or addresses never multiply rows; input order never changes a result."""

from pyspark.sql import functions as F

from oracle import canon
from wardbook.plans import inpatient, patients, visits
from wardbook.sources.model import TABLES, Model


def rows(df):
    return sorted((tuple(canon(v) for v in r) for r in df.collect()), key=repr)


def test_second_names_and_addresses_change_no_count(spark, sf001):
    base = Model(spark, sf001)
    # Every person gets an extra, non-preferred live name and a second address, both made up for the test.
    extra_name = F.struct(
        F.lit("Zed").alias("given_name"), F.lit(None).cast("string").alias("middle_name"),
        F.lit("Extra").alias("family_name"), F.lit(False).alias("preferred"), F.lit(False).alias("voided"),
    )
    extra_address = F.struct(
        F.lit("Second street").alias("address1"), F.lit(None).cast("string").alias("address2"),
        F.lit("Elsewhere").alias("city_village"), F.lit(None).cast("string").alias("county_district"),
        F.lit(None).cast("string").alias("postal_code"), F.lit(False).alias("voided"),
    )
    person = base.person.withColumn("names", F.concat("names", F.array(extra_name))).withColumn(
        "addresses", F.concat("addresses", F.array(extra_address))
    )
    frames = {t: base.table(t) for t in TABLES}
    frames["person"] = person
    widened = Model.of(spark, **frames)
    assert patients.patient_dimension(widened).count() == patients.patient_dimension(base).count()
    assert rows(inpatient.length_of_stay(widened, "2022-01-01", "2024-12-31").select("patient_id", "days")) == rows(
        inpatient.length_of_stay(base, "2022-01-01", "2024-12-31").select("patient_id", "days")
    )
    assert rows(visits.visits_by_residency(widened, "2022-01-01", "2024-12-31")) == rows(
        visits.visits_by_residency(base, "2022-01-01", "2024-12-31")
    )


def test_input_order_is_irrelevant(spark, sf001):
    base = Model(spark, sf001)
    shuffled = Model.of(spark, **{t: base.table(t).orderBy(F.rand(7)).repartition(5) for t in TABLES})
    for report in (
        lambda m: inpatient.daily_census(m, "2022-01-01", "2024-12-31"),
        lambda m: visits.visit_counts(m, "2022-01-01", "2024-12-31"),
        lambda m: inpatient.active_inpatients_per_day(m, "2023-01-01", "2023-03-31"),
    ):
        assert rows(report(shuffled)) == rows(report(base))


def test_census_total_balances(spark, sf001):
    (r,) = inpatient.daily_census(Model(spark, sf001), "2023-01-01", "2023-06-30").collect()
    assert r.total == r.previous + r.admissions - r.discharges
