"""Streaming jobs over the obs and encounter feeds (Structured Streaming).

Each feed is read with the declared schema as a file stream, so new extract
files in the folder are picked up as they land, in any order. Counts are kept
in the stream's state and every micro-batch writes the whole (small) result
table as a new write-once version named by its batch id. The checkpoint folder
records which files each batch took, so a restarted stream resumes where it
stopped; replaying a batch finds its version already written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.columns import norm
from wardbook.plans.curation import source_scope
from wardbook.sources.curated import last_finished, write_once
from wardbook.sources.model import schema_of, table_path


def feed(spark: SparkSession, location: str, table: str, files_per_batch: int = 1000) -> DataFrame:
    """A table's extract files read as a stream, at most ``files_per_batch`` files per micro-batch.

    The path is the one the batch reader uses, a single file or a folder of parts.
    """
    folder, name = table_path(spark, location, table).rsplit("/", 1)
    # A brace pattern lets the file source take a single file as well as a folder.
    return spark.readStream.schema(schema_of(table)).option("maxFilesPerTrigger", files_per_batch).parquet(f"{folder}/{{{name}}}")


def obs_daily_counts(stream: DataFrame) -> DataFrame:
    """Distinct live obs per (obs_date, concept_id), equal to the same count over the whole table.

    Rows may arrive in any order and however late. The ids counted so far stay
    in the stream's state without a time limit, spread over the shuffle
    partitions, so a repeated row is recognised whenever it comes.
    """
    return (
        stream.where("not voided and obs_id is not null")
        .select("obs_id", F.to_date("obs_datetime").alias("obs_date"), "concept_id")
        .dropDuplicates()
        .groupBy("obs_date", "concept_id")
        .agg(F.count(F.lit(1)).alias("n_obs"))
    )


def inpatient_movements(stream: DataFrame) -> DataFrame:
    """Daily admissions, discharges and undone discharges from the encounter feed."""
    etype, reason = norm("encounter_type"), norm("void_reason")
    admission = ~F.col("voided") & (etype == "admission")
    discharge = ~F.col("voided") & (etype == "discharge")
    undone = F.col("voided") & (etype == "discharge") & (reason == "undo discharge")
    return (
        stream.where(admission | discharge | undone)
        .groupBy(F.to_date("encounter_datetime").alias("day"))
        .agg(
            F.count_if(admission).alias("admissions"),
            F.count_if(discharge).alias("discharges"),
            F.count_if(undone).alias("undone_discharges"),
        )
    )


def run_to_table(result: DataFrame, name: str, scope: str) -> str:
    """Run a streaming aggregate over everything available, keeping each batch's full result.

    Returns the folder of the newest written result.
    """
    out_dir = f"{scope}/streams/{name}/out"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_once(batch, out_dir, f"{batch_id:012d}")

    query = (
        result.writeStream.outputMode("complete")
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{scope}/streams/{name}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return last_finished(result.sparkSession, out_dir)


def stream_obs_daily_counts(spark: SparkSession, location: str, scope: str | None = None) -> DataFrame:
    """Per-day live obs counts by concept, kept current from the obs feed."""
    scope = scope or source_scope(spark, location)
    done = run_to_table(obs_daily_counts(feed(spark, location, "obs")), "obs_counts_by_day", scope)
    return spark.read.parquet(done).select("obs_date", "concept_id", "n_obs")


def stream_inpatient_movements(spark: SparkSession, location: str, scope: str | None = None) -> DataFrame:
    """Daily admission, discharge and undone-discharge counts, kept current from the encounter feed."""
    scope = scope or source_scope(spark, location)
    done = run_to_table(inpatient_movements(feed(spark, location, "encounter")), "inpatient_movements", scope)
    return spark.read.parquet(done).select("day", "admissions", "discharges", "undone_discharges")


STREAM_OBS_DAILY_COUNTS_SQL = """
SELECT CAST(obs_datetime AS DATE) AS obs_date, concept_id, count(DISTINCT obs_id) AS n_obs
FROM obs WHERE NOT voided GROUP BY ALL
"""

STREAM_INPATIENT_MOVEMENTS_SQL = """
WITH e AS (SELECT *, lower(trim(encounter_type)) AS et, lower(trim(void_reason)) AS rs FROM encounter)
SELECT CAST(encounter_datetime AS DATE) AS day,
  count(*) FILTER (WHERE NOT voided AND et = 'admission') AS admissions,
  count(*) FILTER (WHERE NOT voided AND et = 'discharge') AS discharges,
  count(*) FILTER (WHERE voided AND et = 'discharge' AND rs = 'undo discharge') AS undone_discharges
FROM e WHERE (NOT voided AND et IN ('admission', 'discharge')) OR (voided AND et = 'discharge' AND rs = 'undo discharge')
GROUP BY 1
"""
