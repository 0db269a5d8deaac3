"""Patient records as a whole: folding duplicates into one, and extracts without identities."""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardbook.functions.columns import DateLike, blank_to_null, completed_years, date_lit, first_live, iso, live
from wardbook.operators.concepts import full_names, lookup_concepts
from wardbook.plans.curation import source_scope
from wardbook.plans.patients import duplicate_patient_groups
from wardbook.sources.curated import content_hash, finished_attempt, latest_version, write_once
from wardbook.sources.model import Model, schema_of

# The tables that belong to a patient: their key and what the report calls their rows.
PATIENT_TABLES = {
    "visit": ("patient_id", "visits"),
    "encounter": ("patient_id", "encounters"),
    "obs": ("person_id", "observations"),
    "clinical_order": ("patient_id", "orders"),
    "bed_stay": ("patient_id", "bed_stays"),
    "patient_program": ("patient_id", "enrolments"),
    "appointment": ("patient_id", "appointments"),
}


def merged_ids(m: Model) -> DataFrame:
    """(person_id, survivor_id) for every record that another one stands for: the smallest id of its duplicate group."""
    return duplicate_patient_groups(m).where("person_id <> group_id").select("person_id", F.col("group_id").alias("survivor_id"))


def with_survivors(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """``rows`` with merged ids in ``key`` replaced by their survivor's; every row and every other value stays."""
    known = ids.select(F.col("person_id").alias("__merged"), "survivor_id")
    moved = rows.join(known, F.col(key) == F.col("__merged"), "left")
    return moved.withColumn(key, F.coalesce("survivor_id", key)).select(*rows.columns)


def rows_moved(m: Model, ids: DataFrame) -> DataFrame:
    """One row per merged record: its survivor and how many rows of each table change hands."""
    keys = [m.table(t).select(F.col(key).alias("person_id"), F.lit(name).alias("what")) for t, (key, name) in PATIENT_TABLES.items()]
    counted = reduce(DataFrame.unionByName, keys).join(ids, "person_id", "left_semi").groupBy("person_id")
    names = [name for _, name in PATIENT_TABLES.values()]
    counted = counted.agg(*[F.count(F.when(F.col("what") == n, 1)).alias(n) for n in names])
    return ids.join(counted, "person_id", "left").select("person_id", "survivor_id", *[F.coalesce(n, F.lit(0)).alias(n) for n in names])


def _version(*parts: str) -> str:
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


def merge_patient_records(spark: SparkSession, location: str, dest: str | None = None) -> DataFrame:
    """Give the visits, encounters, orders and other rows of duplicate records to the record that stays.

    Copies of the seven tables are written under one version, named after the
    content that they are made from. The report, which also is the table from merged
    to surviving ids, is written last and makes the version valid: a run that stops
    before leaves nothing half merged for readers, and the next run goes on
    from the tables already finished. :func:`merged_model` reads the result.
    """
    dest = dest or f"{source_scope(spark, location)}/merged"
    m = Model(spark, location)
    with ThreadPoolExecutor(max_workers=4) as pool:
        version = _version(*pool.map(lambda t: content_hash(m.table(t)), ["person", *PATIENT_TABLES]))
        published = finished_attempt(spark, f"{dest}/published/version={version}")
        if not published:
            ids = spark.read.parquet(write_once(merged_ids(m), f"{dest}/survivors", version))
            write = lambda t: write_once(with_survivors(m.table(t), ids, PATIENT_TABLES[t][0]), f"{dest}/{t}", version)
            list(pool.map(write, PATIENT_TABLES))
            published = write_once(rows_moved(m, ids), f"{dest}/published", version)
    return spark.read.parquet(published)


def merged_model(spark: SparkSession, location: str, dest: str | None = None) -> Model:
    """The location's tables with the patients' own tables taken from the newest valid merge."""
    dest = dest or f"{source_scope(spark, location)}/merged"
    published = latest_version(spark, f"{dest}/published")
    if published is None:
        raise FileNotFoundError(f"no finished merge under {dest}")
    version = published.split("version=", 1)[1].split("/", 1)[0]
    m = Model(spark, location)
    for t in PATIENT_TABLES:
        m.frames[t] = spark.read.schema(schema_of(t)).parquet(finished_attempt(spark, f"{dest}/{t}/version={version}"))
    return m


MERGE_PATIENT_RECORDS_SQL = """
WITH RECURSIVE p AS (SELECT *, coalesce(list_filter(names, lambda n: NOT coalesce(n.voided, false) AND coalesce(n.preferred, false))[1],
    list_filter(names, lambda n: NOT coalesce(n.voided, false))[1]) AS nm FROM person WHERE NOT voided),
keys AS (SELECT DISTINCT person_id, 'n' || trim(i.identifier) AS k FROM p, unnest(p.identifiers) AS t(i)
    WHERE i.identifier_type = 'National ID' AND NOT coalesce(i.voided, false) AND trim(i.identifier) <> ''
  UNION SELECT person_id, 'b' || lower(trim(nm.given_name)) || ' ' || lower(trim(nm.family_name)) || birthdate FROM p
    WHERE trim(nm.given_name) <> '' AND trim(nm.family_name) <> '' AND birthdate IS NOT NULL),
links AS (SELECT DISTINCT a.person_id AS a, b.person_id AS b FROM keys a JOIN keys b USING (k) WHERE a.person_id <> b.person_id),
reach AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON l.a = r.b),
ids AS (SELECT a AS person_id, min(b) AS survivor_id FROM reach GROUP BY a HAVING min(b) < a)
SELECT person_id, survivor_id, """ + ", ".join(
    f"(SELECT count(*) FROM {t} WHERE {t}.{key} = ids.person_id) AS {name}" for t, (key, name) in PATIENT_TABLES.items()
) + " FROM ids"


def patient_profiles(m: Model, k: int, as_of: DateLike) -> DataFrame:
    """Live patients with a named diagnosis, each with a profile of gender, age band and district that at least ``k`` share, or none.

    Rare districts are blanked first. ``released`` tells whether the profile is then
    common enough. Counting works on the distinct profiles, so a profile held by a third of all patients is one row.
    """
    coded = lookup_concepts(m.concept, ["Coded Diagnosis"]).select("concept_id")
    names = full_names(m.concept, "value_coded", "name").where("name is not null")
    diagnoses = (
        m.obs.where(live()).join(coded, "concept_id", "left_semi").join(names, "value_coded")
        .groupBy("person_id").agg(F.array_sort(F.collect_set("name")).alias("diagnoses"))
    )
    years = F.greatest(completed_years(F.col("birthdate"), date_lit(as_of)), F.lit(0))
    tens = F.floor(years / 10) * 10
    band = F.when(years >= 90, "90+").when(years.isNotNull(), F.concat_ws("-", tens, tens + 9))
    people = (
        m.person.where(live())
        .select("person_id", F.upper("gender").alias("gender"), F.when(F.col("birthdate").isNotNull(), band).alias("age_band"),
                blank_to_null(first_live(F.col("addresses"))["county_district"]).alias("district"))
        .join(diagnoses, "person_id")
    )
    profile = ["gender", "age_band", "district"]
    shown = F.when(F.col("n") >= k, F.col("district"))
    alike = Window.partitionBy("gender", "age_band", "shown")
    profiles = (
        people.groupBy(*profile).agg(F.count("*").alias("n")).withColumn("shown", shown)
        .select(*[F.col(c).alias(f"of_{c}") for c in profile], "shown", (F.sum("n").over(alike) >= k).alias("released"))
    )
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in profile])
    return people.join(profiles, same).select("person_id", "gender", "age_band", F.col("shown").alias("district"), "diagnoses", "released")


def pseudonym_of(secret: str):
    """Keyed hash of an id. The secret travels with the function, so that it doesn't show in query plans and event logs."""

    @F.pandas_udf("string")
    def pseudonym(ids: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in ids:
            yield batch.map(lambda i: hmac.new(secret.encode(), str(i).encode(), hashlib.sha256).hexdigest())

    return pseudonym


def deidentified_extract(
    spark: SparkSession, location: str, secret: str, k: int = 5, as_of: DateLike = "2025-01-01", dest: str | None = None
) -> DataFrame:
    """Write and return a research extract: pseudonym, profile and diagnoses of each patient whose profile at least ``k`` share.

    The same secret gives the same pseudonyms; without it they can't be worked
    out from the tables. Rows are stored by pseudonym, so their order tells
    nothing either. :func:`extract_report` tells how many patients were left out.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret")
    dest = dest or f"{source_scope(spark, location)}/research"
    m = Model(spark, location)
    keyed = hmac.new(secret.encode(), b"extract", hashlib.sha256).hexdigest()
    version = _version(keyed, str(k), iso(as_of), *[content_hash(m.table(t)) for t in ("person", "obs", "concept")])
    rows = patient_profiles(m, k, as_of)
    extract = (
        rows.where("released")
        .select(pseudonym_of(secret)(F.col("person_id")).alias("pseudonym"), "gender", "age_band", "district", "diagnoses")
        .repartition("pseudonym").sortWithinPartitions("pseudonym")
    )
    written = write_once(extract, f"{dest}/extract", version)
    counts = rows.agg(F.count("*").alias("patients"), F.count(F.when(F.col("released"), 1)).alias("released"), F.count(F.when(~F.col("released"), 1)).alias("left_out"))
    write_once(counts, f"{dest}/report", version)
    return spark.read.parquet(written)


def extract_report(spark: SparkSession, location: str, dest: str | None = None) -> DataFrame:
    """(patients, released, left_out) of the newest extract."""
    return spark.read.parquet(latest_version(spark, f"{dest or source_scope(spark, location) + '/research'}/report"))
