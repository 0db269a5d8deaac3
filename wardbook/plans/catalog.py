"""The report catalog: run any entry (type plus options) for a period, pivot it, bundle it, export it.

A catalog entry is ``{"type": ..., "config": {...}}``, as the hospital's
report list writes it. Each type maps to one DataFrame function of this
library; ``aggregation`` pivots another entry's rows and ``concatenated``
runs several entries together. User SQL reports run on Spark SQL over the
tables registered as views, with the period bound as named parameters.
"""

from __future__ import annotations

import datetime as dt
from typing import Any, Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from wardbook.plans import (
    chart,
    inpatient,
    lab,
    morbidity,
    observations,
    orders,
    patients,
    programs,
    visits,
)
from wardbook.functions.columns import is_one_of, live
from wardbook.operators.combine import stack
from wardbook.operators.scope import Scope, with_patient, with_visit
from wardbook.sources.curated import content_hash, write_once
from wardbook.sources.model import TABLES, Model

Spec = Mapping[str, Any]


def _as_bool(value: Any) -> bool:
    return str(value).strip().lower() == "true" if isinstance(value, str) else bool(value)


# How report configurations name the event that dates a row.
DATED_BY = {
    "obsdate": "obs", "obsrecording": "obs", "encountercreatedate": "encounter",
    "visitstartdate": "visit_start", "start": "visit_start", "visitstopdate": "visit_stop", "stop": "visit_stop",
}

# Named age groups and value ranges of the counting reports; a site adds its own.
AGE_GROUPS: dict[str, Sequence[observations.Band]] = {"All Ages": (("All Ages", 0, 200),)}
RANGE_GROUPS: dict[str, Sequence[observations.Band]] = {"Haemoglobin": (("below 7", -1e9, 7), ("7-11", 7, 12), ("12 and above", 12, 1e9))}


def _dated_by(c: Mapping, default: str) -> str:
    name = str(c.get("applyDateRangeFor") or default).replace(" ", "").lower()
    if name not in DATED_BY:
        raise ValueError(f"applyDateRangeFor {c['applyDateRangeFor']!r} is not one of {sorted(DATED_BY)}")
    return DATED_BY[name]


def _scope(c: Mapping) -> Scope:
    """A configuration's filters. Places are matched by name, since the tables carry no location tags."""
    return Scope(
        visit_types=c.get("visitTypesToFilter", ()), locations=c.get("locationTagsToFilter", ()), programs=c.get("programsToFilter", ()),
        date_field=_dated_by(c, "obsDate"),
    )


def _short_names(c: Mapping) -> bool:
    return str(c.get("conceptNameDisplayFormat", "")).lower() == "shortnamepreferred"


def _line_list(m: Model, df: DataFrame, c: Mapping, at: str | None = None) -> DataFrame:
    """``df`` with the patient, address, visit and provider columns that its configuration asks for.

    Ages are as of the column ``at``, or today. ``forDataAnalysis`` set to false leaves out the id columns.
    """
    if "visit_id" in df.columns:
        df = with_visit(m, df, c.get("visitAttributes", ()), _as_bool(c.get("showVisitInfo", False)))
    if _as_bool(c.get("showProvider", False)) and "encounter_id" in df.columns and "provider_name" not in df.columns:
        df = df.join(m.encounter.select("encounter_id", "provider_name"), "encounter_id", "left")
    key = "person_id" if "person_id" in df.columns else "patient_id"
    df = with_patient(
        m, df, key, F.col(at) if at else F.current_date(), [*c.get("patientAttributes", ()), *c.get("personAttributes", ())],
        [*c.get("patientAddresses", ()), *c.get("addressAttributes", ())],
    )
    hidden = {x.lower() for x in c.get("excludeColumns", ())}
    if not _as_bool(c.get("forDataAnalysis", True)):
        hidden |= {x for x in df.columns if x.endswith("_id")}
    return df.select(*[f"`{x}`" for x in df.columns if x.lower() not in hidden])


def _visits(m: Model, start, end, c: Mapping) -> DataFrame:
    field = "stop" if _dated_by(c, "visitStartDate") == "visit_stop" else "start"
    rows = visits.visit_line_list(m, start, end, visit_types=c.get("visitTypesToFilter", ()), date_field=field)
    return _line_list(m, rows.drop("attrs", "hospital_number"), c, "date_started")


def _observations(m: Model, start, end, c: Mapping) -> DataFrame:
    rows = observations.observation_rows(
        m, start, end, c.get("conceptNamesToFilter", ()), c.get("conceptValuesToFilter", ()), c.get("conceptClassesToFilter", ()),
        _scope(c), _short_names(c),
    ).withColumnRenamed("concept", "concept_name")
    if _as_bool(c.get("encounterPerRow", False)):
        rows = observations.one_row_per_encounter(rows.withColumnRenamed("concept_name", "concept"))
    return _line_list(m, rows, c, "obs_datetime")


def _obs_count(m: Model, start, end, c: Mapping) -> DataFrame:
    return observations.obs_counts_by_age_gender(
        m, start, end, c.get("conceptNames", ()), AGE_GROUPS.get(c.get("ageGroupName", ""), observations.DEFAULT_AGE_BANDS),
        visit_types=c.get("visitTypes", ()), once_per_patient=_as_bool(c.get("countOncePerPatient", False)),
        closed_only=_as_bool(c.get("countOnlyClosedVisits", False)),
    )


def _numeric_counts(m: Model, start, end, c: Mapping) -> DataFrame:
    return observations.numeric_value_histogram(
        m, start, end, c.get("conceptNames", ()), RANGE_GROUPS.get(c.get("rangeGroupName", ""), observations.DEFAULT_VALUE_BANDS),
        AGE_GROUPS.get(c.get("ageGroupName", ""), observations.DEFAULT_AGE_BANDS), _as_bool(c.get("countOncePerPatient", False)),
    )


def _forms(m: Model, start, end, c: Mapping) -> DataFrame:
    return _line_list(m, chart.concept_set_forms(m, start, end, c.get("formNamesToFilter", ()), _scope(c), _short_names(c)), c, "obs_datetime")


def _form_builder(m: Model, start, end, c: Mapping) -> DataFrame:
    return _line_list(m, chart.form_line_list(m, start, end, c.get("formNamesToFilter", ()), _scope(c)), c, "filled_at")


def _templates(m: Model, start, end, c: Mapping) -> DataFrame:
    return _line_list(m, chart.obs_template_rows(m, start, end, c["templateName"], _scope(c)), c, "obs_datetime")


def _tested_patients(m: Model, start, end, c: Mapping) -> DataFrame:
    outcomes = {x.lower() for x in c.get("testOutcome") or ()}
    return lab.patients_with_lab_results(m, start, end, outcomes.pop() if len(outcomes) == 1 else "any", c.get("conceptNames", ()))


def _inpatients(m: Model, start, end, c: Mapping) -> DataFrame:
    by = "discharge" if "discharge" in str(c.get("filterBy", "")).lower() else "admission"
    if c.get("conceptNames"):
        return _line_list(m, inpatient.ipd_patient_values(m, start, end, c["conceptNames"], by), c, "admitted_at")
    return _line_list(m, inpatient.ipd_patient_list(m, start, end, by), c, "admitted_at")


def _enrolled_values(m: Model, start, end, c: Mapping) -> DataFrame:
    """Latest values of a programme's patients: from the period, but from any time for visit-independent concepts."""
    anytime = {x.strip().lower() for x in c.get("visitIndependentConcept", ())}
    dated = [x for x in c.get("conceptNames", ()) if x.strip().lower() not in anytime]
    within = _as_bool(c.get("showObsOnlyForProgramDuration", False))
    latest = lambda names, period: programs.enrolled_latest_values(m, c["enrolledProgram"], names, within_enrolment=within, period=period)
    rows = latest(dated, (start, end)).unionByName(latest(list(c.get("visitIndependentConcept", ())), None))
    return _line_list(m, rows, c, "obs_datetime")


def _programs(m: Model, start, end, c: Mapping) -> DataFrame:
    rows = programs.program_enrolments(
        m, start, end, programs=c.get("programNamesToFilter", ()), all_states=_as_bool(c.get("showAllStates", False))
    ).withColumnRenamed("program", "program_name")
    for name in c.get("programAttributes", ()):
        rows = rows.withColumn(name, F.try_element_at("attrs", F.lit(name)))
    return _line_list(m, rows, c, "date_enrolled")


def _lab_orders(m: Model, start, end, c: Mapping) -> DataFrame:
    rows = lab.lab_order_results(
        m, start, end, _as_bool(c.get("showReferredOutTests", False)), c.get("conceptNamesToFilter", ()), c.get("conceptValuesToFilter", ())
    ).withColumnRenamed("test", "test_name")
    encounters = m.encounter.select("encounter_id", "visit_id")
    if any(c.get(x) for x in ("visitAttributes", "showVisitInfo", "showProvider", "programsToFilter")):
        rows = rows.join(m.clinical_order.select("order_id", "encounter_id"), "order_id").join(encounters, "encounter_id", "left")
    if c.get("programsToFilter"):
        episodes = m.patient_program.where(live() & is_one_of("program", c["programsToFilter"]))
        rows = rows.join(episodes.select(F.explode("episode_encounter_ids").alias("encounter_id")), "encounter_id", "left_semi")
    rows = _line_list(m, rows, c, "ordered_at")
    return rows if _as_bool(c.get("showOrderDateTime", True)) else rows.drop("ordered_at")


# Report types of the catalog and the functions that compute them.
REPORT_TYPES: dict[str, Callable[[Model, Any, Any, Mapping], DataFrame]] = {
    "visits": _visits,
    "visitReport": _visits,
    "observations": _observations,
    "obsCount": _obs_count,
    "diagnosisCount": lambda m, s, e, c: morbidity.diagnosis_counts(m, s, e, c.get("visitTypes", ())),
    "TestCount": lambda m, s, e, c: lab.lab_test_counts(m, s, e),
    "IpdOpdVisitCount": lambda m, s, e, c: visits.ipd_opd_visit_counts(m, s, e),
    "NumericConceptValuesCount": _numeric_counts,
    "ObsCountByConceptClass": lambda m, s, e, c: observations.obs_count_by_class(m, s, e, c.get("conceptClassNames", ())),
    "ObsValueCount": lambda m, s, e, c: observations.obs_value_frequency(m, s, e, c.get("conceptNames", ())),
    "DateConceptValuesPatientsList": lambda m, s, e, c: patients.date_value_patients(m, s, e, c.get("conceptNames", ()), c.get("templateName")),
    "PatientsWithLabtestResults": _tested_patients,
    "ipdPatients": _inpatients,
    "programStateCount": lambda m, s, e, c: programs.program_state_counts(m, s, e, c["programName"]),
    "PatientProgramReport": lambda m, s, e, c: programs.program_current_state(m, s, e, c["programName"]),
    "programStateTransitionReport": lambda m, s, e, c: programs.program_state_transitions(m, s, e, c["programName"]),
    "OrderFulfillmentReport": lambda m, s, e, c: orders.order_fulfillment(m, s, e, c.get("orderTypes", ())),
    "PatientReport": lambda m, s, e, c: patients.registered_patients(m, s, e),
    "obsCannedReport": _enrolled_values,
    "DrugOrder": lambda m, s, e, c: orders.drug_order_list(m, s, e),
    "programs": _programs,
    "labOrders": _lab_orders,
    "forms": _forms,
    "formBuilder": _form_builder,
    "obsTemplate": _templates,
}


def _heading(df: DataFrame, name: str) -> str:
    """A column of ``df`` matching a heading ignoring case, spaces and underscores; ``Program`` also finds ``program_name``."""
    plain = lambda x: x.lower().replace(" ", "").replace("_", "")
    for wanted in (plain(name), plain(name) + "name"):
        for c in df.columns:
            if plain(c) == wanted:
                return c
    raise KeyError(f"no column for heading {name!r} in {df.columns}")


def aggregation(
    df: DataFrame, rows: Sequence[str], columns: Sequence[str], distinct: Sequence[str] = (),
    total_row: bool = True, total_column: bool = True,
) -> DataFrame:
    """Distinct-count pivot of a report's rows, with margins computed from the base rows.

    One output row per row-group value (plus ``Total``); ``cells`` maps each
    column-group value to its count and ``total`` counts the whole row, so
    distinct totals are exact rather than sums of cells.
    """
    r = [_heading(df, x) for x in rows]
    c = [_heading(df, x) for x in columns]
    d = [_heading(df, x) for x in distinct]
    base = df.select(
        *[F.coalesce(F.col(f"`{x}`").cast("string"), F.lit("")).alias(f"r{i}") for i, x in enumerate(r)],
        F.concat_ws(" / ", *[F.coalesce(F.col(f"`{x}`").cast("string"), F.lit("")) for x in c]).alias("col"),
        F.concat_ws("|", *[F.col(f"`{x}`").cast("string") for x in d]).alias("unit") if d else F.monotonically_increasing_id().cast("string").alias("unit"),
    )
    rkeys = [f"r{i}" for i in range(len(r))]
    counted = base.cube(*rkeys, "col").agg(
        F.count_distinct("unit").alias("n"), *[F.grouping(k).alias(f"g_{k}") for k in rkeys + ["col"]]
    )
    all_rows = F.lit(True)
    for k in rkeys:
        all_rows = all_rows & (F.col(f"g_{k}") == 1)
    none_rows = F.lit(True)
    for k in rkeys:
        none_rows = none_rows & (F.col(f"g_{k}") == 0)
    kept = counted.where(none_rows | (all_rows if total_row else F.lit(False)))
    labelled = kept.select(
        *[F.when(all_rows, F.lit("Total" if i == 0 else "")).otherwise(F.col(k)).alias(x) for i, (k, x) in enumerate(zip(rkeys, r))],
        "col", "n", F.col("g_col").alias("gc"),
    )
    cells = labelled.groupBy(*r).agg(
        F.map_from_entries(F.collect_list(F.when(F.col("gc") == 0, F.struct("col", "n")))).alias("cells"),
        F.max(F.when(F.col("gc") == 1, F.col("n"))).alias("total"),
    )
    return cells if total_column else cells.drop("total")


def run_report(m: Model, spec: Spec, start, end) -> DataFrame:
    """Run one catalog entry for the period and return its table."""
    kind, config = spec["type"], spec.get("config", {})
    if kind == "aggregation":
        inner = run_report(m, config["report"], start, end)
        return aggregation(
            inner, config.get("rowGroups", ()), config.get("columnGroups", ()), config.get("distinctGroups", ()),
            _as_bool(config.get("showTotalRow", True)), _as_bool(config.get("showTotalColumn", True)),
        )
    if kind == "concatenated":
        return concatenated(m, config["reports"], start, end)
    if kind in ("MRSGeneric", "ElisGeneric"):
        return sql_report(m, config["sql"], start, end)
    if kind not in REPORT_TYPES:
        raise ValueError(f"unknown report type {kind!r}")
    return REPORT_TYPES[kind](m, start, end, config)


def _as_text(df: DataFrame) -> DataFrame:
    """Every column as text (nested values as JSON), so differing reports stack into one table."""
    out = []
    for f in df.schema.fields:
        col = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (ArrayType, MapType, StructType)):
            out.append(F.to_json(col).alias(f.name))
        else:
            out.append(col.cast("string").alias(f.name))
    return df.select(*out)


def concatenated(m: Model, reports: Sequence[Spec], start, end) -> DataFrame:
    """Several catalog entries for one period, stacked with aligned columns and a ``report`` column."""
    parts = [
        _as_text(run_report(m, r, start, end)).withColumn("report", F.lit(r.get("name", r["type"])))
        for r in reports
    ]
    out = stack(*parts)
    return out.select("report", *[c for c in out.columns if c != "report"])


def register_views(m: Model) -> None:
    """Make every table visible to Spark SQL under its own name."""
    for t in TABLES:
        m.table(t).createOrReplaceTempView(t)


def sql_report(m: Model, sql: str, start, end) -> DataFrame:
    """A user's SQL report over the tables, with ``:start`` and ``:end`` bound as dates."""
    register_views(m)
    return m.spark.sql(
        sql, args={"start": dt.date.fromisoformat(str(start)[:10]), "end": dt.date.fromisoformat(str(end)[:10])}
    )


def export_report(df: DataFrame, folder: str, fmt: str = "parquet", version: str | None = None) -> str:
    """Write a finished report for download as Parquet, CSV (nested values as JSON) or JSON.

    The write is write-once: the same report content lands in one finished
    folder however often the export is repeated. Returns that folder.
    """
    out = _as_text(df) if fmt == "csv" else df
    return write_once(out, f"{folder}/format={fmt}", version or content_hash(_as_text(df)), fmt=fmt)


LAB_PIVOT_SQL = """
WITH cdim AS (SELECT c.concept_id,
           (SELECT first(u.name ORDER BY NOT coalesce(u.locale_preferred, false), u.name) FROM unnest(c.names) AS t(u)
            WHERE u.concept_name_type = 'FULLY_SPECIFIED' AND u.locale = 'en' AND NOT coalesce(u.voided, false)) AS full_name
         FROM concept c),
base AS (SELECT coalesce(d.full_name, '') AS r0, coalesce(CAST(r.abnormal AS VARCHAR), '') AS col,
                CAST(o.patient_id AS VARCHAR) AS unit
         FROM clinical_order o LEFT JOIN lab_result r ON r.accession_number = o.accession_number
         LEFT JOIN cdim d ON d.concept_id = o.concept_id
         WHERE NOT o.voided AND lower(trim(o.order_type)) = 'lab order' AND upper(trim(o.order_action)) = 'NEW'
           AND o.date_created >= TIMESTAMP '{start}' AND o.date_created < TIMESTAMP '{end}' + INTERVAL 1 DAY),
cells AS (SELECT r0 AS test_name, map_from_entries(list({{'key': col, 'value': n}})) AS cells
          FROM (SELECT r0, col, count(DISTINCT unit) AS n FROM base GROUP BY r0, col) GROUP BY r0
          UNION ALL
          SELECT 'Total', map_from_entries(list({{'key': col, 'value': n}}))
          FROM (SELECT col, count(DISTINCT unit) AS n FROM base GROUP BY col)),
totals AS (SELECT r0 AS test_name, count(DISTINCT unit) AS total FROM base GROUP BY r0
           UNION ALL SELECT 'Total', count(DISTINCT unit) FROM base)
SELECT c.test_name, c.cells, t.total FROM cells c JOIN totals t ON t.test_name = c.test_name
"""
