"""Stored tables leave no shuffle files, and dropping rows moves no texts."""

import time

from pyspark.sql import functions as F

from wardbook.llm.storage import stored, without_places


def shuffle_files(spark) -> set[str]:
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}


def test_a_stored_table_leaves_no_shuffle_files(spark):
    before = shuffle_files(spark)
    counts = spark.range(1000).groupBy((F.col("id") % 10).alias("digit")).count()
    table = stored(counts, "counts")
    until = time.time() + 10
    while shuffle_files(spark) - before and time.time() < until:
        time.sleep(0.1)
    assert not shuffle_files(spark) - before
    assert sorted(r["count"] for r in table.collect()) == [100] * 10
    assert counts.count() == 10


def test_rows_are_dropped_by_place_without_a_shuffle(spark):
    rows = spark.range(300).select(F.col("id").alias("place"), F.concat(F.lit("text "), "id").alias("text"))
    dropped = [0, 1, 62, 63, 64, 64, 127, 191, 299]
    left = without_places(rows, spark.createDataFrame([(i,) for i in dropped], "place long"))
    assert left.columns == ["place", "text"]
    assert [r.place for r in left.collect()] == [i for i in range(300) if i not in dropped]
    assert without_places(rows, rows.limit(0).select("place")).count() == 300
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "hashpartitioning" not in left.select("*")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
