"""Uniformly shuffled shards of exact sizes.

A random permutation of all rows, cut into equal shards, sends a random number
of rows from each stored partition to each shard. Those numbers form a matrix
with fixed row and column sums, drawn here from the hypergeometric law before
any row moves. Each partition then deals its rows out in random order by its
own line of the matrix, and each receiving block orders its rows at random
again. The result is a uniform shuffle with one exchange and exact sizes.

Tasks draw their own line of the matrix by halving the range of partitions
over and over with seeds fixed for each half, so nobody holds the matrix. Large
shards are made of several blocks, so no task orders more than ``BLOCK_ROWS``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from wardbook.llm.storage import stored

BLOCK_ROWS = 200_000
_PART_BITS = 33


def _draw(rng: np.random.Generator, good: np.ndarray, bad: np.ndarray, taken: np.ndarray) -> np.ndarray:
    """How many of ``taken`` rows drawn without replacement are good.

    Beyond the library's range of a billion rows the normal law stands in,
    which there differs from the exact one by less than a row in a million.
    """
    small = good + bad < 10**9
    out = np.zeros(len(good), np.int64)
    out[small] = rng.hypergeometric(good[small], bad[small], taken[small])
    if not small.all():
        g, b, t = (x[~small].astype(float) for x in (good, bad, taken))
        n = g + b
        drawn = np.rint(rng.normal(t * g / n, np.sqrt(t * g * b * (n - t) / n**2 / (n - 1)))).astype(np.int64)
        out[~small] = np.clip(drawn, np.maximum(0, taken - bad)[~small], np.minimum(good, taken)[~small])
    return out


def draw_counts(rng: np.random.Generator, room: np.ndarray, taken: int) -> np.ndarray:
    """Splits ``taken`` rows, drawn without replacement, over blocks with ``room`` rows each."""
    levels = [room]
    while len(levels[-1]) > 1:
        last = levels[-1]
        levels.append(np.append(last, 0).reshape(-1, 2).sum(1) if len(last) % 2 else last.reshape(-1, 2).sum(1))
    counts = np.array([taken])
    for level in reversed(levels[:-1]):
        pairs = (np.append(level, 0) if len(level) % 2 else level).reshape(-1, 2)
        left = _draw(rng, pairs[:, 0], pairs[:, 1], counts)
        counts = np.stack([left, counts - left], axis=1).ravel()[: len(level)]
    return counts


def matrix_line(sizes: np.ndarray, room: np.ndarray, part: int, seed: int) -> np.ndarray:
    """Rows that partition ``part`` sends to each block."""
    low, high = 0, len(sizes)
    while high - low > 1:
        middle = (low + high) // 2
        left = draw_counts(np.random.default_rng([seed, low, high]), room, int(sizes[low:middle].sum()))
        if part < middle:
            high, room = middle, left
        else:
            low, room = middle, room - left
    return room


def _even(total: int, parts: int) -> np.ndarray:
    return total // parts + (np.arange(parts) < total % parts)


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """``df`` with ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 within its shard).

    Shard sizes differ by at most one row and every order of the rows is
    equally likely. Repeated rows and nulls count as rows like any other; an
    empty table stays empty. The rows are written once to the shared folder,
    which fixes what each partition holds.
    """
    fixed = stored(df.withColumn("__at", F.monotonically_increasing_id()), "shuffle")
    part = F.shiftright("__at", _PART_BITS)
    counted = {r.part: r["count"] for r in fixed.groupBy(part.alias("part")).count().collect()}
    parts = {p: i for i, p in enumerate(sorted(counted))}
    sizes = np.array([counted[p] for p in parts], np.int64)
    total = int(sizes.sum())
    per_shard = max(1, -(-total // (shards * BLOCK_ROWS)))
    room = np.concatenate([_even(int(n), per_shard) for n in _even(total, shards)])
    before = (np.cumsum(room.reshape(shards, -1), axis=1) - room.reshape(shards, -1)).ravel()

    def deal(batches):
        known = {}
        for batch in batches:
            at = batch.column("__at").to_numpy()
            owner, place = at >> _PART_BITS, at & ((1 << _PART_BITS) - 1)
            block, order = np.zeros(len(at), np.int32), np.zeros(len(at), np.int64)
            for p in np.unique(owner).tolist():
                if p not in known:
                    line = matrix_line(sizes, room, parts[p], seed)
                    rng = np.random.default_rng([seed, p])
                    known = {p: (rng.permutation(np.repeat(np.arange(len(room), dtype=np.int32), line)), rng.integers(0, 2**63, counted[p]))}
                mine = owner == p
                block[mine], order[mine] = known[p][0][place[mine]], known[p][1][place[mine]]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(block), pa.array(order)], names=[*batch.schema.names, "__block", "__order"])

    dealt = fixed.mapInArrow(deal, StructType([*fixed.schema.fields, StructField("__block", IntegerType()), StructField("__order", LongType())]))
    starts = F.lit(before.tolist() or [0])
    return (
        dealt.withColumn("__row", F.row_number().over(Window.partitionBy("__block").orderBy("__order", "__at")))
        .withColumn("shard", F.floor(F.col("__block") / per_shard).cast("int"))
        .withColumn("slot", F.element_at(starts, F.col("__block") + 1).cast("long") + F.col("__row") - 1)
        .select(*df.columns, "shard", "slot")
    )
