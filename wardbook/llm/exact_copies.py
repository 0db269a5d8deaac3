"""Exact duplicates by merging sorted runs of text digests in a tree.

Every stored partition of the corpus becomes a run: its distinct digests in
order, each with the row to keep and the number of rows. Runs then meet in
rounds. In a round, ``fan`` partitions swap parts of their runs, so that each
leaves with its own slice of the digests and merges what the others held of
it. After as many rounds as the partition count has digits in base ``fan``,
every digest stands in one place.

A text with a million copies is one line of each run, so no task sees more
than ``fan`` lines of it in a round. The answer goes back the same way: first to
the runs that hold the digest, then from each run to its own rows.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from wardbook.llm import wordscan as scan
from wardbook.llm.storage import stored

_ROW_BITS = 33
_SAME = ["digest", "size"]


def _digest(batches):
    """Digest and length of each text with A-Z in lower case, beside the batch's other columns."""
    for batch in batches:
        for low, data, offsets in scan.slices(batch.column("__text")):
            text = memoryview(scan.LOWER[data])
            digests = [hashlib.sha256(text[s:e]).digest() for s, e in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            part = batch.slice(low, len(digests))
            sizes = pa.array(offsets[1:] - offsets[:-1])
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(digests, pa.binary()), sizes], names=[*batch.schema.names[:-1], *_SAME])


def _digit(number: Column, place: int, fan: int) -> Column:
    return F.floor(number / F.lit(fan**place)) % fan


def merge_runs(runs: DataFrame, count: int, fan: int) -> DataFrame:
    """(digest, size, best, n) of the whole corpus from the (run, digest, size, best, n) of ``count`` runs numbered from 0."""
    slice_of = F.conv(F.substring(F.hex("digest"), 1, 8), 16, 10).cast("long")
    place = 0
    while fan**place < count:
        moved = F.col("run") + (_digit(slice_of, place, fan) - _digit(F.col("run"), place, fan)) * fan**place
        runs = runs.withColumn("run", moved.cast("long")).groupBy("run", *_SAME).agg(F.max("best").alias("best"), F.sum("n").alias("n"))
        place += 1
    return runs.select(*_SAME, "best", "n")


def mark_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", keep: str = "largest", fan: int = 8) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``keep_key``, ``copies``, ``kept`` and ``digest``.

    Texts are copies when they are equal after A-Z became lower case. Of each
    group the row with the ``largest`` or ``smallest`` key (a number) is kept, and
    ``keep_key`` is its key; ``copies`` counts the group. Of rows that also share
    the key, one is kept. A row without a key is kept only where no copy has
    one. Null texts count as empty. ``digest`` is the SHA-256 of the lower-case
    text; groups also agree in length. An empty table gives an empty result.
    """
    if keep not in ("largest", "smallest"):
        raise ValueError(f"keep must be 'largest' or 'smallest', not {keep!r}")
    plain = docs.select(F.col(key).alias("key"), F.monotonically_increasing_id().alias("at"), F.col(text).alias("__text"))
    fields = [*plain.schema.fields[:-1], StructField("digest", BinaryType()), StructField("size", LongType())]
    rows = stored(plain.mapInArrow(_digest, StructType(fields)), "digests").withColumn("run", F.shiftright("at", _ROW_BITS))

    rank = F.col("key") if keep == "largest" else -F.col("key")
    runs = rows.groupBy("run", *_SAME).agg(F.max(F.struct(rank.alias("rank"), -F.col("at"), "key", "at")).alias("best"), F.count("*").alias("n"))
    last = rows.agg(F.max("run")).first()[0]
    groups = merge_runs(runs, (last or 0) + 1, fan).where("n > 1")

    answers = runs.select("run", *_SAME).join(groups, _SAME).select("run", *_SAME, F.col("best.key").alias("keep_key"), F.col("best.at").alias("keep_at"), F.col("n").alias("copies"))
    alone = F.col("copies").isNull()
    return rows.join(answers, ["run", *_SAME], "left").select(
        F.col("key").alias(key),
        F.when(alone, F.col("key")).otherwise(F.col("keep_key")).alias("keep_key"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("copies"),
        (alone | (F.col("at") == F.col("keep_at"))).alias("kept"),
        "digest",
    )
