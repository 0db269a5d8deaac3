"""Declared schemas of the hospital extracts and a lazy loader for them.

Every job reads the raw extracts through :class:`Model`, which applies the
declared schema on read. Columns the query never touches are pruned by
Catalyst and never leave the Parquet scan, so declaring the full schema costs
nothing; it only guarantees that a column of the wrong type fails the read.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Declared schema of every extract, in Spark DDL.
SCHEMAS: dict[str, str] = {
    "concept": (
        "concept_id BIGINT, class_name STRING, datatype STRING, retired BOOLEAN, "
        "names ARRAY<STRUCT<name: STRING, concept_name_type: STRING, locale: STRING, "
        "locale_preferred: BOOLEAN, voided: BOOLEAN>>, set_members ARRAY<BIGINT>"
    ),
    "bed": (
        "bed_id BIGINT, bed_number STRING, room STRING, ward STRING, ward_location_id BIGINT, "
        "tags ARRAY<STRUCT<tag: STRING, date_created: TIMESTAMP_NTZ, date_stopped: TIMESTAMP_NTZ>>"
    ),
    "person": (
        "person_id BIGINT, uuid STRING, gender STRING, birthdate DATE, birthdate_estimated BOOLEAN, "
        "dead BOOLEAN, death_date TIMESTAMP_NTZ, date_created TIMESTAMP_NTZ, voided BOOLEAN, "
        "names ARRAY<STRUCT<given_name: STRING, middle_name: STRING, family_name: STRING, "
        "preferred: BOOLEAN, voided: BOOLEAN>>, "
        "addresses ARRAY<STRUCT<address1: STRING, address2: STRING, city_village: STRING, "
        "county_district: STRING, postal_code: STRING, voided: BOOLEAN>>, "
        "identifiers ARRAY<STRUCT<identifier: STRING, identifier_type: STRING, preferred: BOOLEAN, "
        "voided: BOOLEAN>>, "
        "attributes ARRAY<STRUCT<attribute_type: STRING, value: STRING, voided: BOOLEAN>>"
    ),
    "visit": (
        "visit_id BIGINT, uuid STRING, patient_id BIGINT, visit_type STRING, "
        "date_started TIMESTAMP_NTZ, date_stopped TIMESTAMP_NTZ, location STRING, voided BOOLEAN, "
        "attributes ARRAY<STRUCT<name: STRING, value_reference: STRING, voided: BOOLEAN>>"
    ),
    "encounter": (
        "encounter_id BIGINT, visit_id BIGINT, patient_id BIGINT, encounter_type STRING, "
        "encounter_datetime TIMESTAMP_NTZ, date_created TIMESTAMP_NTZ, voided BOOLEAN, "
        "date_voided TIMESTAMP_NTZ, void_reason STRING, location STRING, provider_id BIGINT, "
        "provider_name STRING"
    ),
    "obs": (
        "obs_id BIGINT, person_id BIGINT, encounter_id BIGINT, concept_id BIGINT, obs_group_id BIGINT, "
        "obs_datetime TIMESTAMP_NTZ, date_created TIMESTAMP_NTZ, value_coded BIGINT, "
        "value_numeric DOUBLE, value_text STRING, value_datetime TIMESTAMP_NTZ, order_id BIGINT, "
        "form_name STRING, voided BOOLEAN"
    ),
    "clinical_order": (
        "order_id BIGINT, uuid STRING, patient_id BIGINT, encounter_id BIGINT, concept_id BIGINT, "
        "order_type STRING, order_action STRING, previous_order_id BIGINT, urgency STRING, "
        "care_setting STRING, accession_number STRING, date_created TIMESTAMP_NTZ, "
        "date_activated TIMESTAMP_NTZ, auto_expire_date DATE, date_stopped TIMESTAMP_NTZ, voided BOOLEAN, "
        "drug_order STRUCT<drug: STRING, drug_form: STRING, dose: DOUBLE, dose_units: STRING, "
        "route: STRING, frequency: STRING, frequency_per_day: DOUBLE, duration: BIGINT, "
        "duration_units: STRING, as_needed: BOOLEAN, instructions: STRING>"
    ),
    "bed_stay": (
        "bed_assignment_id BIGINT, bed_id BIGINT, patient_id BIGINT, encounter_id BIGINT, "
        "date_started TIMESTAMP_NTZ, date_stopped TIMESTAMP_NTZ, voided BOOLEAN"
    ),
    "lab_result": (
        "result_id BIGINT, analysis_id BIGINT, accession_number STRING, patient_identifier STRING, "
        "test_name STRING, test_section STRING, test_active STRING, result_type STRING, value STRING, "
        "abnormal BOOLEAN, referred_out BOOLEAN, last_updated TIMESTAMP_NTZ"
    ),
    "patient_program": (
        "patient_program_id BIGINT, patient_id BIGINT, program STRING, date_enrolled TIMESTAMP_NTZ, "
        "date_completed TIMESTAMP_NTZ, outcome STRING, voided BOOLEAN, "
        "states ARRAY<STRUCT<state: STRING, start_date: DATE, end_date: DATE, voided: BOOLEAN>>, "
        "episode_encounter_ids ARRAY<BIGINT>, attributes ARRAY<STRUCT<name: STRING, value: STRING>>"
    ),
    "erp_order": (
        "erp_order_id BIGINT, name STRING, date_order TIMESTAMP_NTZ, partner_uuid STRING, state STRING, "
        "external_order_id STRING, order_lines ARRAY<STRUCT<line_id: BIGINT, display_name: STRING, "
        "qty_invoiced: DOUBLE, qty_to_invoice: DOUBLE, external_order_id: STRING>>"
    ),
    "erp_invoice": (
        "erp_invoice_id BIGINT, number STRING, type STRING, state STRING, date DATE, date_due DATE, "
        "partner_uuid STRING, invoice_lines ARRAY<STRUCT<line_id: BIGINT, display_name: STRING, "
        "origin: STRING>>"
    ),
    "appointment": (
        "appointment_id BIGINT, patient_id BIGINT, service STRING, kind STRING, status STRING, "
        "start_time TIMESTAMP, end_time TIMESTAMP"
    ),
    "growth_reference": (
        "growth_reference_id BIGINT, gender STRING, age_months DOUBLE, p3 DOUBLE, p15 DOUBLE, p50 DOUBLE, "
        "p85 DOUBLE, p97 DOUBLE"
    ),
}

TABLES: tuple[str, ...] = tuple(SCHEMAS)


def schema_of(table: str) -> StructType:
    """The declared schema of one extract as a ``StructType``."""
    return StructType.fromDDL(SCHEMAS[table])


def table_path(spark: SparkSession, location: str, table: str, fmt: str = "parquet") -> str:
    """Where an extract lives: ``<location>/<table>.parquet``, a file or a folder of parts, or the folder ``<location>/<table>``.

    Spark's own file systems are asked, so any store that Spark can read works.
    """
    named = os.path.join(location, f"{table}.{fmt}")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(named)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)
    return named if found else os.path.join(location, table)


def read_table(spark: SparkSession, location: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read one extract with its declared schema.

    ``fmt`` is ``parquet`` (``<table>.parquet`` or a folder ``<table>``) or
    ``json`` (JSON-lines exports such as the ERP's REST dumps, in
    ``<table>.json`` or a folder ``<table>``); fields the schema does not
    declare are ignored and missing ones read as null.
    """
    reader = spark.read.schema(schema_of(table))
    return reader.format(fmt).load(table_path(spark, location, table, fmt))


@dataclass
class Model:
    """The hospital tables of one location, read lazily with declared schemas.

    ``Model(spark, path).obs`` is a ``DataFrame`` over ``path/obs.parquet``;
    nothing is read until an action runs. ``formats`` names tables exported
    in another format (``{"erp_order": "json"}``). Tables can also be supplied
    directly (``Model.of(spark, visit=df, ...)``), which is how tests and the
    streaming jobs hand in their own frames.
    """

    spark: SparkSession
    location: str | None = None
    frames: dict[str, DataFrame] = field(default_factory=dict)
    formats: dict[str, str] = field(default_factory=dict)

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> "Model":
        return cls(spark, None, dict(frames))

    def table(self, name: str) -> DataFrame:
        if name not in self.frames:
            if self.location is None:
                raise KeyError(f"table {name!r} was not supplied")
            self.frames[name] = read_table(self.spark, self.location, name, self.formats.get(name, "parquet"))
        return self.frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)
