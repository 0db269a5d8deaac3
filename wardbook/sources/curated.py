"""Write-once curated tables: restartable, idempotent writes without deleting anything.

A curated table is a folder of versions, ``<table>/version=<content hash>``,
and each version of attempts, ``attempt=<id>``. A version is named by a hash
of the content it holds, so writing the same content again finds the
finished version and writes nothing. Spark's commit protocol leaves a
``_SUCCESS`` marker only on a finished attempt; an attempt cut short by a
lost driver is never read and never removed, and the next run starts a new
attempt. Readers take the newest finished version.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.session import checkpoint_dir


def curated_root(spark: SparkSession) -> str:
    """Where curated tables live: ``wardbook.curated.dir``, else under the checkpoint folder."""
    configured = spark.conf.get("wardbook.curated.dir", None)
    return configured or os.path.join(checkpoint_dir(spark), "curated")


def content_hash(df: DataFrame) -> str:
    """Order-free fingerprint of a frame's rows (count and sum of row hashes)."""
    row_hash: Column = F.xxhash64(*[F.col(c) for c in df.columns])
    r = df.agg(F.count(F.lit(1)).alias("n"), F.sum(row_hash.cast("decimal(38,0)")).alias("h")).collect()[0]
    return f"{r['n']}-{int(r['h'] or 0) & ((1 << 64) - 1):016x}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def _children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory())


def finished_attempt(spark: SparkSession, version_dir: str) -> str | None:
    for name in _children(spark, version_dir):
        candidate = f"{version_dir}/{name}"
        if name.startswith("attempt=") and _exists(spark, f"{candidate}/_SUCCESS"):
            return candidate
    return None


def write_once(
    df: DataFrame, table_dir: str, version: str, partition_by: list[str] | None = None, fmt: str = "parquet"
) -> str:
    """Write ``df`` as version ``version`` of a table unless that version is already finished.

    ``fmt`` is ``parquet``, ``csv`` (with a header) or ``json``. Returns the
    folder of the finished attempt.
    """
    spark = df.sparkSession
    version_dir = f"{table_dir}/version={version}"
    done = finished_attempt(spark, version_dir)
    if done:
        return done
    target = f"{version_dir}/attempt={uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", True).csv(target)
    elif fmt == "json":
        writer.json(target)
    else:
        writer.parquet(target)
    return target


def latest_version(spark: SparkSession, table_dir: str, order: list[str] | None = None) -> str | None:
    """Folder of the newest finished version (by the order given, else by folder time)."""
    versions = [v for v in _children(spark, table_dir) if v.startswith("version=")]
    finished = [(v, finished_attempt(spark, f"{table_dir}/{v}")) for v in versions]
    finished = [(v, a) for v, a in finished if a]
    if not finished:
        return None
    if order:
        rank = {v: i for i, v in enumerate(order)}
        finished.sort(key=lambda va: rank.get(va[0].split("=", 1)[1], -1))
        return finished[-1][1]
    fs, _ = _fs(spark, table_dir)
    jvm = spark.sparkContext._jvm
    finished.sort(key=lambda va: fs.getFileStatus(jvm.org.apache.hadoop.fs.Path(va[1] + "/_SUCCESS")).getModificationTime())
    return finished[-1][1]


def last_finished(spark: SparkSession, table_dir: str) -> str:
    """Folder of the finished version whose name comes last, for versions named by a running number."""
    for name in reversed(_children(spark, table_dir)):
        done = finished_attempt(spark, f"{table_dir}/{name}")
        if done:
            return done
    raise FileNotFoundError(f"no finished version under {table_dir}")
