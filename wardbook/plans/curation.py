"""Curation jobs: ingest raw extracts, quarantine invalid observations, merge observation changes.

Every job writes through :mod:`wardbook.sources.curated`, so a second run,
or a run resumed after a stop, finds its finished output and writes nothing
twice; nothing is ever deleted.
"""

from __future__ import annotations

import hashlib
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardbook.sources.curated import content_hash, curated_root, finished_attempt, last_finished, write_once
from wardbook.sources.model import TABLES, Model, read_table, schema_of, table_path


# The extracts of the record, laboratory and billing systems. Bookings and reference curves arrive ready to use.
INGESTED = tuple(t for t in TABLES if t not in ("appointment", "growth_reference"))


class SchemaMismatch(ValueError):
    """An extract's stored columns do not have the declared types."""


def _types(schema: StructType) -> dict[str, str]:
    return {f.name: f.dataType.simpleString() for f in schema.fields}


def check_schema(spark: SparkSession, location: str, table: str) -> None:
    """Fail when a stored column's type differs from the declared one (or a column is missing)."""
    stored = _types(spark.read.parquet(table_path(spark, location, table)).schema)
    declared = _types(schema_of(table))
    bad = {c: (t, stored.get(c)) for c, t in declared.items() if stored.get(c) != t}
    if bad:
        raise SchemaMismatch(f"{table}: declared vs stored types differ: {bad}")


def source_scope(spark: SparkSession, location: str) -> str:
    """Curated folder for one source location, so different sources never mix."""
    place = location if "://" in location else os.path.abspath(location)
    tag = hashlib.sha1(place.encode()).hexdigest()[:12]
    return f"{curated_root(spark)}/source={tag}"


def ingest_emr_extracts(
    spark: SparkSession, location: str, dest: str | None = None, parallel_tables: int = 4
) -> DataFrame:
    """Read every extract with its declared schema, drop exact repeat rows, write curated tables.

    All schemas are checked before anything is written, so a mistyped column
    fails the run without a partial set of tables. Returns one row per table:
    rows read, rows written (read back from the curated table) and repeats.
    """
    dest = dest or source_scope(spark, location)
    for t in INGESTED:
        check_schema(spark, location, t)

    def curate(t: str) -> tuple[str, int, int, int]:
        raw = read_table(spark, location, t)
        version = content_hash(raw)
        rows_in = int(version.split("-", 1)[0])
        written = write_once(raw.distinct(), f"{dest}/{t}", version)
        rows_out = spark.read.schema(schema_of(t)).parquet(written).count()
        return t, rows_in, rows_out, rows_in - rows_out

    # Tables are independent: their jobs run side by side on the cluster.
    with ThreadPoolExecutor(max_workers=parallel_tables) as pool:
        report = list(pool.map(curate, INGESTED))
    return spark.createDataFrame(report, "table_name string, rows_in bigint, rows_out bigint, repeats bigint")


INGEST_EMR_EXTRACTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows_in, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS rows_out, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeats"
    for t in INGESTED
)

# Question datatypes and the value slot each one fills.
VALUE_SLOTS = {"Numeric": "value_numeric", "Coded": "value_coded", "Text": "value_text", "Datetime": "value_datetime"}


def validate_obs(m: Model) -> DataFrame:
    """Every obs row with the first reason it is invalid (null when valid).

    Reasons in order: unknown_concept, unknown_encounter, person_mismatch,
    value_type (the question's datatype slot is empty while another slot is
    filled). Rows with no value at all are valid.
    """
    concepts = F.broadcast(m.concept.select("concept_id", "datatype", F.lit(True).alias("known_concept")))
    encounters = m.encounter.select(
        "encounter_id", F.col("patient_id").alias("enc_patient"), F.lit(True).alias("known_encounter")
    )
    o = m.obs.join(concepts, "concept_id", "left").join(encounters, "encounter_id", "left")
    slots = [F.col(c).isNotNull() for c in VALUE_SLOTS.values()]
    any_filled = slots[0] | slots[1] | slots[2] | slots[3]
    wrong_slot = F.lit(False)
    for datatype, slot in VALUE_SLOTS.items():
        wrong_slot = wrong_slot | ((F.col("datatype") == datatype) & F.col(slot).isNull() & any_filled)
    reason = (
        F.when(F.col("known_concept").isNull(), F.lit("unknown_concept"))
        .when(F.col("known_encounter").isNull(), F.lit("unknown_encounter"))
        .when(F.col("enc_patient") != F.col("person_id"), F.lit("person_mismatch"))
        .when(wrong_slot, F.lit("value_type"))
    )
    return o.select(*m.obs.columns, reason.alias("reason"))


def quarantine_invalid_obs(spark: SparkSession, location: str, dest: str | None = None) -> DataFrame:
    """Split obs into a curated table of valid rows and a quarantine table of invalid rows with reasons.

    Returns the quarantined (obs_id, reason) pairs, one per obs_id.
    """
    dest = dest or source_scope(spark, location)
    m = Model(spark, location)
    # The reasons also depend on encounters and concepts, which may arrive after the obs.
    inputs = (m.obs, m.encounter.select("encounter_id", "patient_id"), m.concept.select("concept_id", "datatype"))
    version = "-".join(content_hash(t) for t in inputs)
    checked = validate_obs(m)
    write_once(checked.where(F.col("reason").isNull()).drop("reason"), f"{dest}/obs_valid", version)
    quarantined = write_once(checked.where(F.col("reason").isNotNull()), f"{dest}/obs_quarantine", version)
    return spark.read.parquet(quarantined).select("obs_id", "reason").distinct()


QUARANTINE_INVALID_OBS_SQL = """
SELECT * FROM (SELECT DISTINCT o.obs_id,
  CASE WHEN c.concept_id IS NULL THEN 'unknown_concept'
       WHEN e.encounter_id IS NULL THEN 'unknown_encounter'
       WHEN e.patient_id <> o.person_id THEN 'person_mismatch'
       WHEN (o.value_numeric IS NOT NULL OR o.value_coded IS NOT NULL OR o.value_text IS NOT NULL OR o.value_datetime IS NOT NULL)
        AND ((c.datatype = 'Numeric' AND o.value_numeric IS NULL) OR (c.datatype = 'Coded' AND o.value_coded IS NULL)
          OR (c.datatype = 'Text' AND o.value_text IS NULL) OR (c.datatype = 'Datetime' AND o.value_datetime IS NULL))
       THEN 'value_type' END AS reason
FROM obs o LEFT JOIN concept c ON c.concept_id = o.concept_id LEFT JOIN encounter e ON e.encounter_id = o.encounter_id)
WHERE reason IS NOT NULL
"""


def merge_changes(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Keep, per obs_id, the version with the greatest date_created.

    Versions sharing obs_id and date_created are equal, so the tie-break on
    the remaining columns only makes the pick deterministic. Merging is
    associative and commutative, so any batching of the same records gives
    the same table.
    """
    cols = batch.columns
    rows = batch if current is None else current.select(*cols).unionByName(batch)
    rest = [c for c in cols if c not in ("obs_id", "date_created")]
    latest = rows.groupBy("obs_id").agg(F.max(F.struct("date_created", *rest)).alias("v"))
    return latest.select("obs_id", *[F.col(f"v.{c}").alias(c) for c in cols if c != "obs_id"]).select(*cols)


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("obs_id"), F.lit(buckets)).cast("int")


def _read_buckets(spark: SparkSession, folders: list[str]) -> DataFrame:
    schema = schema_of("obs")
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def upsert_obs_changes(
    spark: SparkSession, location: str, dest: str | None = None, batch: DataFrame | None = None, buckets: int = 32
) -> DataFrame:
    """Merge a batch of obs change records (the whole obs extract by default) into the curated table.

    The table lies in ``buckets`` parts by obs_id; choose as many as make parts of a
    few hundred megabytes. A batch rewrites only the parts that it has records
    for. A numbered manifest then says which folder holds each part, which
    switches readers over at once; the other parts keep their files. The number
    of parts is fixed by the first batch.

    Merging keeps the newest version of each record, so a run that stopped
    midway can be repeated. A batch already merged is recognised by its
    content and changes nothing.
    """
    dest = dest or source_scope(spark, location)
    manifests, parts, merged = (f"{dest}/obs_merged/{x}" for x in ("manifests", "parts", "batches"))
    batch = batch if batch is not None else read_table(spark, location, "obs")
    batch_hash = content_hash(batch)
    try:
        current = last_finished(spark, manifests)
        number = int(current.split("version=", 1)[1].split("/", 1)[0])
        folders = {r.bucket: r.folder for r in spark.read.parquet(current).collect()}
        buckets = len(folders)
    except FileNotFoundError:
        number, folders = 0, dict.fromkeys(range(buckets), "")
    if number and finished_attempt(spark, f"{merged}/version={batch_hash}"):
        return _read_buckets(spark, [f for f in folders.values() if f])

    touched = [r.bucket for r in batch.select(_bucket(buckets).alias("bucket")).distinct().collect()]
    before = _read_buckets(spark, [folders[b] for b in touched if folders[b]])
    rows = merge_changes(before, batch).withColumn("bucket", _bucket(buckets)).repartition(max(1, len(touched)), "bucket")
    written = write_once(rows, parts, f"{number + 1:09d}-{batch_hash}", partition_by=["bucket"])
    folders |= {b: f"{written}/bucket={b}" for b in touched}
    manifest = spark.createDataFrame(sorted(folders.items()), "bucket int, folder string").coalesce(1)
    write_once(manifest, manifests, f"{number + 1:09d}")
    write_once(spark.createDataFrame([(batch_hash,)], "batch string"), merged, batch_hash)
    return _read_buckets(spark, [f for f in folders.values() if f])


UPSERT_OBS_CHANGES_SQL = """
SELECT obs_id, person_id, encounter_id, concept_id, obs_group_id, obs_datetime, date_created, value_coded,
       value_numeric, value_text, value_datetime, order_id, form_name, voided
FROM (SELECT DISTINCT * FROM obs)
QUALIFY row_number() OVER (PARTITION BY obs_id ORDER BY date_created DESC) = 1
"""
