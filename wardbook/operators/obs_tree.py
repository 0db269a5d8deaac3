"""The observation tree: form groups, their children and the diagnoses recorded in them.

A group parent and its children share ``obs_group_id``; every operator here
aggregates children by their parent id (a uniform, high-cardinality key) and
joins back on it, so no task ever holds more than one form's rows per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions.columns import DateLike, in_period, live
from wardbook.operators.concepts import concept_dimension, role_lookup
from wardbook.sources.model import Model

# Questions and answers of the diagnosis form.
DIAGNOSIS_QUESTIONS = {
    "Visit Diagnoses": "group",
    "Coded Diagnosis": "coded",
    "Diagnosis Certainty": "certainty",
    "Diagnosis order": "order",
    "Diagnosis Status": "status",
    "Diagnosis Revised": "revised",
}
DIAGNOSIS_ANSWERS = {"Confirmed": "confirmed", "Ruled Out Diagnosis": "ruled_out", "True": "true"}


def live_obs(m: Model) -> DataFrame:
    """Live observations, one row per obs_id (exact repeat rows collapse)."""
    return m.obs.where(live())


def diagnosis_entries(m: Model, start: DateLike | None = None, end: DateLike | None = None) -> DataFrame:
    """Every live coded diagnosis inside a live diagnosis group, with its sibling answers.

    With a period, only diagnoses dated in it: they are found first, and of the
    other answers only those in their groups are grouped at all.

    Columns: obs_id, person_id, encounter_id, obs_datetime, obs_group_id,
    diagnosis_id, diagnosis (full name), diagnosis_class, certainty,
    diagnosis_order (answer names, greatest obs_id wins), confirmed,
    ruled_out, revised (booleans over live siblings).

    The group parent and its children are brought together by one
    aggregation keyed by the group id (the parent's own id, the children's
    ``obs_group_id``): a single shuffle, with each group's rows in one place.
    """
    roles = role_lookup(m.concept, DIAGNOSIS_QUESTIONS)
    answers = role_lookup(m.concept, DIAGNOSIS_ANSWERS, col="answer").withColumnRenamed("concept_id", "value_coded")
    names = F.broadcast(
        concept_dimension(m.concept).select(
            F.col("concept_id").alias("value_coded"), F.col("full_name").alias("answer_name"), "class_name"
        )
    )
    o = (
        live_obs(m)
        .select("obs_id", "person_id", "encounter_id", "obs_datetime", "obs_group_id", "concept_id", "value_coded")
        .join(roles, "concept_id")
        .join(answers, "value_coded", "left")
        .join(names, "value_coded", "left")
    )
    role = F.col("role")
    group_id = F.when(role == "group", F.col("obs_id")).otherwise(F.col("obs_group_id"))
    coded = F.struct(
        "obs_id", "person_id", "encounter_id", "obs_datetime",
        F.col("value_coded").alias("diagnosis_id"), F.col("answer_name").alias("diagnosis"),
        F.col("class_name").alias("diagnosis_class"),
    )
    o = o.where(group_id.isNotNull()).withColumn("obs_group_id", group_id)
    if start is not None:
        coded_concepts = roles.where(role == "coded").select("concept_id")
        dated = m.obs.where(live() & in_period("obs_datetime", start, end) & F.col("obs_group_id").isNotNull())
        wanted = dated.join(F.broadcast(coded_concepts), "concept_id", "left_semi").select("obs_group_id")
        o = o.where((role != "coded") | in_period("obs_datetime", start, end)).join(wanted, "obs_group_id", "left_semi")
    groups = (
        o.groupBy("obs_group_id")
        .agg(
            F.bool_or(role == "group").alias("has_group"),
            F.max(F.when(role == "certainty", F.struct("obs_id", "answer_name")))["answer_name"].alias("certainty"),
            F.max(F.when(role == "order", F.struct("obs_id", "answer_name")))["answer_name"].alias("diagnosis_order"),
            F.bool_or((role == "certainty") & (F.col("answer") == "confirmed")).alias("confirmed"),
            F.bool_or((role == "status") & (F.col("answer") == "ruled_out")).alias("ruled_out"),
            F.bool_or((role == "revised") & (F.col("answer") == "true")).alias("revised"),
            F.collect_set(F.when(role == "coded", coded)).alias("coded"),
        )
        .where(F.col("has_group"))
    )
    return groups.select(
        "obs_group_id", "certainty", "diagnosis_order", "confirmed", "ruled_out", "revised",
        F.explode("coded").alias("d"),
    ).select(
        "d.obs_id", "d.person_id", "d.encounter_id", "d.obs_datetime", "obs_group_id", "d.diagnosis_id",
        "d.diagnosis", "d.diagnosis_class", "certainty", "diagnosis_order",
        F.coalesce("confirmed", F.lit(False)).alias("confirmed"),
        F.coalesce("ruled_out", F.lit(False)).alias("ruled_out"),
        F.coalesce("revised", F.lit(False)).alias("revised"),
    )


def confirmed_diagnoses(m: Model, start: DateLike | None = None, end: DateLike | None = None) -> DataFrame:
    """Confirmed, not ruled-out, not revised diagnoses answered by a Diagnosis-class concept, optionally of a period."""
    return diagnosis_entries(m, start, end).where(
        (F.col("diagnosis_class") == "Diagnosis") & F.col("confirmed") & ~F.col("ruled_out") & ~F.col("revised")
    ).select("obs_id", "person_id", "encounter_id", "obs_datetime", "diagnosis_id", "diagnosis")


def diagnosis_list(m: Model) -> DataFrame:
    """Every recorded diagnosis with certainty, order, ruled-out status and revision flag."""
    return diagnosis_entries(m).select(
        "obs_id",
        "person_id",
        "encounter_id",
        "obs_datetime",
        "diagnosis",
        "certainty",
        "diagnosis_order",
        "ruled_out",
        "revised",
    )


def obs_root_groups(m: Model, max_depth: int = 3) -> DataFrame:
    """Resolve every grouped obs to the top of its form group, at most ``max_depth`` steps up.

    All walks stay in one frame and each step is one join with the parents, so
    the plan grows by one join per level. A walk stops at a row without a
    parent, or whose parent row is missing; ``complete`` tells the first case
    from the others. Walks that reached a top have no parent to look for; their
    own id spreads them over the tasks, so that they don't meet as one null key.
    """
    parents = (
        m.obs.groupBy("obs_id").agg(F.max("obs_group_id").alias("parent_up"))
        .select(F.col("obs_id").alias("parent"), "parent_up", F.lit(0).cast("bigint").alias("spread"))
    )
    walk = (
        m.obs.where(F.col("obs_group_id").isNotNull())
        .groupBy("obs_id")
        .agg(F.max("obs_group_id").alias("up"))
        .select("obs_id", F.col("obs_id").alias("root_id"), "up", F.lit(0).alias("depth"))
    )
    for _ in range(max_depth):
        aimed = walk.withColumns({"parent": F.col("up"), "spread": F.when(F.col("up").isNull(), F.col("obs_id")).otherwise(0)})
        found = F.col("climbed")
        walk = aimed.join(parents.withColumn("climbed", F.lit(True)), ["parent", "spread"], "left").select(
            "obs_id",
            F.when(found, F.col("up")).otherwise(F.col("root_id")).alias("root_id"),
            F.when(found, F.col("parent_up")).otherwise(F.col("up")).alias("up"),
            F.when(found, F.col("depth") + 1).otherwise(F.col("depth")).alias("depth"),
        )
    return walk.select("obs_id", "root_id", F.col("depth").cast("int").alias("depth"), F.col("up").isNull().alias("complete"))


# What the values of an observation are read from.
VALUE_COLUMNS = ("concept_id", "obs_datetime", "value_coded", "value_numeric", "value_text", "value_datetime")


def below(m: Model, roots: DataFrame, max_depth: int = 3) -> DataFrame:
    """Every live obs up to ``max_depth`` levels below the given roots, reached through live parents.

    ``roots`` has ``root_id`` and any columns of its own, which come along with
    each obs found (``obs_id`` and its value columns), so nothing is joined back
    afterwards. The walk goes down from the roots only: each level joins the
    grouped obs onto the rows just found, so the work follows the forms asked for.
    """
    children = m.obs.where(live() & F.col("obs_group_id").isNotNull()).select("obs_id", "obs_group_id", *VALUE_COLUMNS)
    above = roots.withColumn("node", F.col("root_id"))
    out = None
    for _ in range(max_depth):
        found = children.join(above, F.col("obs_group_id") == F.col("node")).select(*roots.columns, "obs_id", *VALUE_COLUMNS)
        out = found if out is None else out.unionByName(found)
        above = found.select(*roots.columns, F.col("obs_id").alias("node"))
    return out.dropDuplicates(["root_id", "obs_id"])
