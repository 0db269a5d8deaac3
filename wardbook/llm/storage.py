"""Intermediate tables in the cluster's shared checkpoint folder.

A written table is read again instead of being computed again, also after an
executor is lost. Every call takes a folder of its own. Tables that only lead
to others are removed once those are written, and so are the shuffle files
that a table was written from.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardbook.session import checkpoint_dir


# Most rows of a table that is sent to every task.
BROADCAST_ROWS = 4_000_000
_TIDY_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# The folders made within each open ``passing_tables`` block, the innermost last.
_PASSING: ContextVar[tuple[list[str], ...]] = ContextVar("passing", default=())


def fresh_folder(spark: SparkSession, kind: str) -> str:
    return f"{checkpoint_dir(spark).rstrip('/')}/corpus-{kind}-{uuid.uuid4().hex}"


@contextmanager
def passing_tables(spark: SparkSession):
    """Removes the tables stored within the block at its end, but for those stored with ``outlast``.

    Nothing that still reads a removed table may leave the block.
    """
    made: list[str] = []
    outer = _PASSING.set((*_PASSING.get(), made))
    try:
        yield
    finally:
        _PASSING.reset(outer)
        for folder in made:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def _tidy_shuffles(spark: SparkSession):
    """Has Spark remove the shuffle files of each query within the block as soon as it ends, not when the driver collects its garbage."""
    before = spark.conf.get(_TIDY_SHUFFLES, None)
    spark.conf.set(_TIDY_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_TIDY_SHUFFLES)
        else:
            spark.conf.set(_TIDY_SHUFFLES, before)


def stored(df: DataFrame, kind: str, outlast: bool = False) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read back; ``outlast`` keeps it beyond the innermost ``passing_tables`` block."""
    path = fresh_folder(df.sparkSession, kind)
    blocks = _PASSING.get()[: -1 if outlast else None]
    if blocks:
        blocks[-1].append(path)
    with _tidy_shuffles(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered_rows(docs: DataFrame, place: str = "place") -> DataFrame:
    """``docs`` with each row's own number from 0, the same however often the rows are read.

    Rows that come straight from files are numbered in the order they were
    written in: file names hold the number of the task that wrote them and of
    the file within the task. Any other rows are stored first.
    """
    try:
        docs.select("_metadata.file_path")
    except AnalysisException:
        docs = stored(docs, "rows")
    path, name = F.col("_metadata.file_path"), F.col("_metadata.file_name")
    number = lambda pattern: F.regexp_extract("__name", pattern, 1).try_cast("long")
    order = Window.orderBy(number(r"^part-(\d+)"), number(r"-c(\d+)\."), "__file")
    files = docs.groupBy(path.alias("__file"), name.alias("__name")).count()
    before = files.select("__file", (F.sum("count").over(order) - F.col("count")).alias("__before"))
    rows = docs.select("*", path.alias("__file"), F.col("_metadata.row_index").alias("__row"))
    return rows.join(F.broadcast(before), "__file").select(*docs.columns, (F.col("__before") + F.col("__row")).alias(place))


def without_places(rows: DataFrame, dropped: DataFrame, place: str = "place", kind: str = "dropped") -> DataFrame:
    """The numbered ``rows`` but for those whose ``place`` is in ``dropped``, which is stored under the name ``kind``.

    Each row of the table of dropped places marks them among 64 that follow each
    other. Up to ``BROADCAST_ROWS`` of these go to every task, so that the rows
    with their texts are not shuffled.
    """
    span, bit = F.shiftright(place, 6), F.col(place).bitwiseAND(63)
    marks = dropped.groupBy(span.alias("__span")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit.cast("int"))).alias("__marks"))
    marks = stored(marks, kind, outlast=True)
    if marks.count() <= BROADCAST_ROWS:
        marks = F.broadcast(marks)
    found = rows.withColumn("__span", span).join(marks, "__span", "left")
    return found.where(F.coalesce(F.getbit("__marks", bit.cast("int")), F.lit(0)) == 0).select(*rows.columns)


def in_written_order(docs: DataFrame, place: str = "place") -> DataFrame:
    """``docs``, just read from Parquet, in the order its rows were written in, with each row's ``place`` in it from 0.

    Spark takes files by size when it reads a table, so a sorted table does not come back in order.
    """
    return numbered_rows(docs, place).orderBy(place)
