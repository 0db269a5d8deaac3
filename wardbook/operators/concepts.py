"""The coded concept dictionary: names, classes and sets.

The dictionary is a fixed-size table (a few hundred concepts per site, not
growing with patients), so every frame derived from it is broadcast onto the
fact tables; facts are never shuffled on concept alone.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.columns import norm, norm_text


def _best_name(names: Column, name_type: str, locale: str = "en") -> Column:
    """Non-voided name of a type and locale: locale-preferred first, then the smallest."""
    kept = F.filter(
        names,
        lambda n: (n["concept_name_type"] == name_type)
        & (n["locale"] == locale)
        & ~F.coalesce(n["voided"], F.lit(False)),
    )
    ranked = F.transform(
        kept,
        lambda n: F.struct(
            (~F.coalesce(n["locale_preferred"], F.lit(False))).alias("not_preferred"),
            n["name"].alias("name"),
        ),
    )
    return F.array_min(ranked)["name"]


def concept_dimension(concept: DataFrame, locale: str = "en") -> DataFrame:
    """One row per concept with its full name, short name, class and set size.

    Retired concepts are kept, so facts that point at them still resolve.
    """
    return concept.select(
        "concept_id",
        _best_name(F.col("names"), "FULLY_SPECIFIED", locale).alias("full_name"),
        _best_name(F.col("names"), "SHORT", locale).alias("short_name"),
        "class_name",
        "retired",
        F.size(F.array_distinct(F.coalesce("set_members", F.array().cast("array<bigint>"))))
        .cast("int")
        .alias("member_count"),
    )


def concept_names(concept: DataFrame) -> DataFrame:
    """Every non-voided name of every concept, normalised: (concept_id, name_key)."""
    return (
        concept.select("concept_id", F.explode("names").alias("n"))
        .where(~F.coalesce(F.col("n.voided"), F.lit(False)))
        .select("concept_id", norm(F.col("n.name")).alias("name_key"))
        .distinct()
    )


def names_frame(spark: SparkSession, names: Sequence[str], label: str = "listed") -> DataFrame:
    """A small frame of parameter names with their position (1-based) and lookup key."""
    rows = [(i + 1, n, norm_text(n)) for i, n in enumerate(names)]
    return spark.createDataFrame(rows, f"position int, {label} string, name_key string")


def lookup_concepts(concept: DataFrame, names: Sequence[str], label: str = "listed") -> DataFrame:
    """Concepts found by any non-voided name, ignoring case and outer spaces.

    Returns (concept_id, <label>, position) where ``label`` is the name as
    listed and ``position`` its place in the list; broadcast-ready.
    """
    spark = concept.sparkSession
    wanted = names_frame(spark, names, label)
    return F.broadcast(
        concept_names(concept)
        .join(F.broadcast(wanted), "name_key")
        .select("concept_id", label, "position")
        .distinct()
    )


def role_lookup(concept: DataFrame, roles: dict[str, str], col: str = "role") -> DataFrame:
    """Map concept ids to role labels: ``{"Coded Diagnosis": "coded", ...}``.

    A concept holding several listed names gets one row per role.
    """
    spark = concept.sparkSession
    rows = [(norm_text(name), role) for name, role in roles.items()]
    wanted = spark.createDataFrame(rows, f"name_key string, {col} string")
    return F.broadcast(
        concept_names(concept).join(F.broadcast(wanted), "name_key").select("concept_id", col).distinct()
    )


def full_names(concept: DataFrame, id_col: str = "concept_id", name_col: str = "concept", short: bool = False) -> DataFrame:
    """(id, full name) pairs for joining names onto facts; broadcast. With ``short``, short names where there are any."""
    dim = concept_dimension(concept)
    name = F.coalesce("short_name", "full_name") if short else F.col("full_name")
    return F.broadcast(dim.select(F.col("concept_id").alias(id_col), name.alias(name_col)))


def expand_concept_set(concept: DataFrame, set_name: str) -> DataFrame:
    """Direct members of every concept named ``set_name``, with their names and classes."""
    key = norm_text(set_name)
    sets = (
        concept_names(concept)
        .where(F.col("name_key") == key)
        .select(F.col("concept_id").alias("set_id"))
        .distinct()
        .join(concept.select(F.col("concept_id").alias("set_id"), "set_members"), "set_id")
        .select("set_id", F.explode(F.array_distinct("set_members")).alias("member_id"))
    )
    dim = concept_dimension(concept).select(
        F.col("concept_id").alias("member_id"),
        F.col("full_name").alias("member_name"),
        F.col("class_name").alias("member_class"),
    )
    return F.broadcast(sets).join(F.broadcast(dim), "member_id", "left").select(
        "set_id", "member_id", "member_name", "member_class"
    )


def set_bridge(concept: DataFrame) -> DataFrame:
    """(set_id, member_id) for every set in the dictionary, one level."""
    return concept.select(
        F.col("concept_id").alias("set_id"), F.explode(F.array_distinct("set_members")).alias("member_id")
    )
