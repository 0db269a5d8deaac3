"""Thirty-day readmission risk: features from past inpatient stays, a logistic model, scores.

Index stays are live visits with a live admission encounter and a stop
date. A stay's label is whether the same patient starts another index stay
after its stop and at most 30 days later. Labels come from a range join
bucketed by (patient, month), so a stay meets only the stay starts of the
months its 30-day horizon touches.
Features use only what is dated at or before the stay's stop; the model is
Spark ML's logistic regression, trained where labels are fully observed
before the cutoff.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.functions.columns import DateLike, date_lit, iso, live, norm
from wardbook.operators import obs_tree
from wardbook.operators.order_log import drug_orders
from wardbook.session import checkpoint_dir
from wardbook.sources.model import Model

FEATURES = (
    "prior_stays",
    "prior_stays_365",
    "days_since_last_stop",
    "length_of_stay",
    "age_years",
    "is_female",
    "diagnoses",
    "drug_orders",
    "obs_recorded",
)
HORIZON_DAYS = 30


def index_stays(m: Model) -> DataFrame:
    admitted = m.encounter.where(live() & (norm("encounter_type") == "admission")).select("visit_id").distinct()
    return (
        m.visit.where(live() & F.col("date_stopped").isNotNull())
        .join(admitted, "visit_id", "left_semi")
        .select("visit_id", "patient_id", "date_started", "date_stopped")
    )


def stay_labels(stays: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """(visit_id, readmitted): another stay of the patient starts in (stop, stop + horizon].

    A range join bucketed by (patient, month): each stay's horizon is spread
    over the at most two months it touches and meets only the stay starts of
    those months, so a patient with very many stays is never paired
    stay-by-stay.
    """
    horizon_end = F.col("date_stopped") + F.expr(f"INTERVAL {horizon_days} DAYS")
    windows = stays.select(
        "visit_id",
        "patient_id",
        "date_stopped",
        horizon_end.alias("horizon_end"),
        F.explode(
            F.sequence(
                F.trunc(F.to_date("date_stopped"), "month"),
                F.trunc(F.to_date(horizon_end), "month"),
                F.expr("INTERVAL 1 MONTH"),
            )
        ).alias("month"),
    )
    starts = stays.select(
        "patient_id", F.col("date_started").alias("next_start"), F.trunc(F.to_date("date_started"), "month").alias("month")
    )
    hits = (
        windows.join(starts, ["patient_id", "month"])
        .where((F.col("next_start") > F.col("date_stopped")) & (F.col("next_start") <= F.col("horizon_end")))
        .select("visit_id")
        .distinct()
        .withColumn("hit", F.lit(True))
    )
    return stays.select("visit_id").join(hits, "visit_id", "left").select(
        "visit_id", F.coalesce("hit", F.lit(False)).alias("readmitted")
    )


def stay_features(m: Model, stays: DataFrame) -> DataFrame:
    """Features of each stay from data dated at or before its stop."""
    w = Window.partitionBy("patient_id").orderBy("date_started", "visit_id")
    history = stays.select(
        "visit_id",
        "patient_id",
        "date_started",
        "date_stopped",
        F.count(F.lit(1)).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("prior_stays"),
        F.lag("date_stopped").over(w).alias("prev_stop"),
    )
    # A stay begun earlier can end later than this one; its stop is then not yet known.
    history = history.withColumn("prev_stop", F.when(F.col("prev_stop") <= F.col("date_stopped"), F.col("prev_stop")))
    w365 = (
        Window.partitionBy("patient_id")
        .orderBy(F.unix_date(F.to_date("date_started")))
        .rangeBetween(-365, -1)
    )
    history = history.withColumn("prior_stays_365", F.count(F.lit(1)).over(w365))
    # The encounters of stays, few among all, come first and are held as a hash table:
    # the large tables run past it and only rows of stays are sorted or grouped.
    in_stay = (
        m.encounter.where(live())
        .select("encounter_id", "visit_id")
        .join(stays.select("visit_id", F.col("date_stopped").alias("stay_stop")), "visit_id")
        .hint("shuffle_hash")
    )
    dx = (
        obs_tree.confirmed_diagnoses(m)
        .join(in_stay, "encounter_id")
        .where(F.col("obs_datetime") <= F.col("stay_stop"))
        .groupBy("visit_id")
        .agg(F.count_distinct("diagnosis_id").alias("diagnoses"))
    )
    drugs = (
        drug_orders(m)
        .join(in_stay, "encounter_id")
        .where(F.col("date_activated") <= F.col("stay_stop"))
        .groupBy("visit_id")
        .agg(F.count(F.lit(1)).alias("drug_orders"))
    )
    obs = (
        m.obs.where(live())
        .select("obs_id", "encounter_id", "obs_datetime")
        .join(in_stay, "encounter_id")
        .where(F.col("obs_datetime") <= F.col("stay_stop"))
        .groupBy("visit_id")
        .agg(F.count_distinct("obs_id").alias("obs_recorded"))
    )
    people = m.person.select(
        F.col("person_id").alias("patient_id"), "birthdate", (F.upper("gender") == "F").cast("double").alias("is_female")
    )
    return (
        history.join(dx, "visit_id", "left")
        .join(drugs, "visit_id", "left")
        .join(obs, "visit_id", "left")
        .join(people, "patient_id", "left")
        .select(
            "visit_id",
            "patient_id",
            "date_stopped",
            F.col("prior_stays").cast("double"),
            F.col("prior_stays_365").cast("double"),
            F.coalesce(F.datediff("date_started", "prev_stop").cast("double"), F.lit(3650.0)).alias("days_since_last_stop"),
            F.datediff("date_stopped", "date_started").cast("double").alias("length_of_stay"),
            F.coalesce(F.datediff(F.to_date("date_stopped"), "birthdate") / 365.25, F.lit(40.0)).alias("age_years"),
            F.coalesce("is_female", F.lit(0.0)).alias("is_female"),
            F.coalesce("diagnoses", F.lit(0)).cast("double").alias("diagnoses"),
            F.coalesce("drug_orders", F.lit(0)).cast("double").alias("drug_orders"),
            F.coalesce("obs_recorded", F.lit(0)).cast("double").alias("obs_recorded"),
        )
    )


def readmission_risk_scores(
    m: Model, cutoff: DateLike = "2024-07-01", score_until: DateLike = "2024-11-30"
) -> DataFrame:
    """Score stays stopped from the cutoff to ``score_until`` for 30-day readmission risk."""
    checkpoint_dir(m.spark)
    stays = index_stays(m)
    # Features feed the scaler, the model and the scoring pass; compute them once.
    data = stay_features(m, stays).join(stay_labels(stays), "visit_id").checkpoint()
    train_until = (dt.date.fromisoformat(iso(cutoff)) - dt.timedelta(days=HORIZON_DAYS)).isoformat()
    stop_day = F.to_date("date_stopped")
    train = data.where(stop_day < date_lit(train_until)).withColumn("label", F.col("readmitted").cast("double"))
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    ).fit(train)
    scoring = data.where((stop_day >= date_lit(cutoff)) & (stop_day <= date_lit(score_until)))
    return model.transform(scoring).select(
        "visit_id", "patient_id", vector_to_array("probability")[1].alias("score")
    )
