"""Curated writes and streams: idempotent re-runs, resumed streams, schema checks."""

import os

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duck
from wardbook.plans import curation
from wardbook.sources.model import read_table
from wardbook.streaming import feeds


def _finished_attempts(folder):
    found = []
    for root, dirs, files in os.walk(folder):
        if "_SUCCESS" in files:
            found.append(root)
    return found


def test_ingest_twice_writes_each_table_once(spark, sf001, tmp_path):
    dest = str(tmp_path / "curated")
    first = {r.table_name: r for r in curation.ingest_emr_extracts(spark, sf001, dest).collect()}
    second = {r.table_name: r for r in curation.ingest_emr_extracts(spark, sf001, dest).collect()}
    assert first == second
    assert first["obs"].repeats > 0
    for t in first:
        assert len(_finished_attempts(os.path.join(dest, t))) == 1, t


def test_ingest_fails_on_a_mistyped_column(spark, sf001, tmp_path):
    src = tmp_path / "src"
    read_table(spark, sf001, "concept").write.parquet(str(src / "concept.parquet"))
    # A bed extract whose bed_number arrives as a number instead of text.
    read_table(spark, sf001, "bed").withColumn("bed_number", F.lit(1)).write.parquet(str(src / "bed.parquet"))
    with pytest.raises(curation.SchemaMismatch):
        curation.check_schema(spark, str(src), "bed")
    with pytest.raises(Exception):
        curation.ingest_emr_extracts(spark, str(src), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_upsert_in_batches_matches_one_merge(spark, sf001, tmp_path):
    obs = read_table(spark, sf001, "obs")
    cut1, cut2 = "2022-06-01", "2023-09-01"
    batches = [
        obs.where(F.col("date_created") < cut1),
        obs.where((F.col("date_created") >= cut1) & (F.col("date_created") < cut2)),
        obs.where(F.col("date_created") >= cut2),
    ]
    dest = str(tmp_path / "merged")
    for b in reversed(batches):
        merged = curation.upsert_obs_changes(spark, sf001, dest, batch=b)
    assert_same(merged, duck(sf001), curation.UPSERT_OBS_CHANGES_SQL)
    again = curation.upsert_obs_changes(spark, sf001, dest, batch=batches[1])
    assert sorted(again.inputFiles()) == sorted(merged.inputFiles())


def test_upsert_rewrites_only_touched_parts(spark, sf001, tmp_path, monkeypatch):
    obs, dest = read_table(spark, sf001, "obs").limit(500), str(tmp_path / "merged")
    files = lambda df: {f.split("/obs_merged/parts/", 1)[1] for f in df.inputFiles()}
    first = curation.upsert_obs_changes(spark, sf001, dest, batch=obs, buckets=8)
    newest = obs.groupBy("obs_id").agg(F.max("date_created").alias("at")).orderBy("obs_id").first()
    change = obs.where(F.col("obs_id") == newest.obs_id).limit(1).withColumns({"date_created": F.lit("2030-01-01").cast("timestamp_ntz"), "voided": F.lit(True)})

    write = curation.write_once

    def stops_early(df, table_dir, version, **more):
        if table_dir.endswith("/manifests"):
            raise RuntimeError("stopped")
        return write(df, table_dir, version, **more)

    monkeypatch.setattr(curation, "write_once", stops_early)
    with pytest.raises(RuntimeError):
        curation.upsert_obs_changes(spark, sf001, dest, batch=change)
    assert files(curation.upsert_obs_changes(spark, sf001, dest, batch=obs)) == files(first)
    monkeypatch.setattr(curation, "write_once", write)

    after = curation.upsert_obs_changes(spark, sf001, dest, batch=change)
    assert len(files(first) - files(after)) == 1 and len(files(first) & files(after)) == 7
    assert after.count() == first.count()
    assert [r.voided for r in after.where(F.col("obs_id") == newest.obs_id).collect()] == [True]


def test_obs_stream_resumes_without_double_counting(spark, sf001, tmp_path):
    obs = read_table(spark, sf001, "obs")
    src = tmp_path / "feed"
    cuts = ["2022-01-01", "2023-01-01", "2024-01-01"]
    bounds = [None] + cuts + [None]
    for i in range(len(bounds) - 1):
        part = obs
        if bounds[i]:
            part = part.where(F.col("date_created") >= bounds[i])
        if bounds[i + 1]:
            part = part.where(F.col("date_created") < bounds[i + 1])
        part.coalesce(1).write.parquet(str(src / "obs" / f"part{i}"))
    scope = str(tmp_path / "scope")
    loc = str(src)
    # The stream source takes files directly inside the folder.
    for i in range(len(bounds) - 1):
        for f in os.listdir(src / "obs" / f"part{i}"):
            if f.endswith(".parquet"):
                os.rename(src / "obs" / f"part{i}" / f, src / "obs" / f"{i}-{f}")
    first = feeds.stream_obs_daily_counts(spark, loc, scope)
    assert_same(first, duck(sf001), feeds.STREAM_OBS_DAILY_COUNTS_SQL)
    rerun = feeds.stream_obs_daily_counts(spark, loc, scope)
    assert_same(rerun, duck(sf001), feeds.STREAM_OBS_DAILY_COUNTS_SQL)
    # A late file repeating rows already seen changes nothing.
    obs.where(F.col("date_created") >= cuts[-1]).coalesce(1).write.parquet(str(tmp_path / "late"))
    for f in os.listdir(tmp_path / "late"):
        if f.endswith(".parquet"):
            os.rename(tmp_path / "late" / f, src / "obs" / f"9-{f}")
    after = feeds.stream_obs_daily_counts(spark, loc, scope)
    assert_same(after, duck(sf001), feeds.STREAM_OBS_DAILY_COUNTS_SQL)


def test_encounter_stream_matches_table(spark, sf001, tmp_path):
    got = feeds.stream_inpatient_movements(spark, sf001, str(tmp_path / "scope"))
    assert_same(got, duck(sf001), feeds.STREAM_INPATIENT_MOVEMENTS_SQL)


def test_encounter_stream_counts_late_files_once(spark, sf001, tmp_path):
    enc = read_table(spark, sf001, "encounter")
    src = tmp_path / "feed"
    early = enc.where(F.col("date_created") < "2023-01-01")
    late = enc.where(F.col("date_created") >= "2023-01-01")
    early.coalesce(1).write.parquet(str(tmp_path / "early"))
    for f in os.listdir(tmp_path / "early"):
        if f.endswith(".parquet"):
            os.makedirs(src / "encounter", exist_ok=True)
            os.rename(tmp_path / "early" / f, src / "encounter" / f"0-{f}")
    scope = str(tmp_path / "scope")
    partial = {r.day: r.admissions for r in feeds.stream_inpatient_movements(spark, str(src), scope).collect()}
    late.coalesce(1).write.parquet(str(tmp_path / "late"))
    for f in os.listdir(tmp_path / "late"):
        if f.endswith(".parquet"):
            os.rename(tmp_path / "late" / f, src / "encounter" / f"1-{f}")
    full = feeds.stream_inpatient_movements(spark, str(src), scope)
    assert_same(full, duck(sf001), feeds.STREAM_INPATIENT_MOVEMENTS_SQL)
    assert sum(partial.values()) <= sum(r.admissions for r in full.collect())


def test_obs_stream_takes_parts_in_any_order(spark, sf001, tmp_path):
    """Parts of a folder ``obs.parquet`` come newest first, partly after a restart, and none is lost."""
    obs = read_table(spark, sf001, "obs")
    cuts = ["0001-01-01", "2022-07-01", "2023-07-01", "2024-04-01", "9999-01-01"]
    folder, scope = tmp_path / "feed" / "obs.parquet", str(tmp_path / "scope")
    os.makedirs(folder)
    for i, (low, high) in reversed(list(enumerate(zip(cuts, cuts[1:])))):
        part = obs.where((F.col("date_created") >= low) & (F.col("date_created") < high))
        part.coalesce(1).write.parquet(str(tmp_path / f"part{i}"))
        for f in os.listdir(tmp_path / f"part{i}"):
            if f.endswith(".parquet"):
                os.rename(tmp_path / f"part{i}" / f, folder / f"{9 - i}-{f}")
        if i in (2, 0):
            got = feeds.stream_obs_daily_counts(spark, str(tmp_path / "feed"), scope)
    assert_same(got, duck(sf001), feeds.STREAM_OBS_DAILY_COUNTS_SQL)
