"""How text filters overlap: what each removes, in every order of applying them.

A text is read once, byte by byte, by a finite-state transducer. Its tables give,
for the state (within a word or between words) and the byte, the next state and
what to count: a word's begin or end, a code point, a capital, a listed symbol.
The word spans go into a hash table that compares bytes before it calls two words
equal, which counts the distinct words. Whether a text repeats an earlier one is
found by its digest over the whole table.

What a filter removes after others depends only on which filters a text fails, so
texts are counted by their failures, and all orders are worked out from these
few counts.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.llm import wordscan as scan

FILTERS = "ABCDE"
SYMBOLS = "#$%&*|"
LONG_WORD = 64

BEGINS, ENDS, CHARACTER, CAPITAL, SYMBOL = 1, 2, 4, 8, 16
BETWEEN, WITHIN = 0, 1


def transducer(symbols: str = SYMBOLS) -> tuple[np.ndarray, np.ndarray]:
    """(next state by byte, outputs by state and byte) of the scan.

    The byte alone decides the next state, so a whole run of bytes can be looked up at once.
    """
    byte = np.arange(256)
    state = np.where(scan.SPACE, BETWEEN, WITHIN).astype(np.uint8)
    common = np.where((byte & 0xC0) != 0x80, CHARACTER, 0) | np.where((byte >= 65) & (byte <= 90), CAPITAL, 0)
    common |= np.where(np.isin(byte, list(symbols.encode("ascii"))), SYMBOL, 0)
    outputs = np.stack([common | np.where(state == WITHIN, BEGINS, 0), common | np.where(state == BETWEEN, ENDS, 0)])
    return state, outputs.astype(np.uint8)


def _chunks(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.lib.stride_tricks.as_strided(padded[:8].view("<u8"), (len(data) + 1,), (1,))


_LOW_BYTES = np.array([(1 << (8 * k)) - 1 for k in range(9)], np.uint64)


def _chunk(chunks: np.ndarray, start: np.ndarray, length: np.ndarray, k: int) -> np.ndarray:
    """Bytes 8k to 8k + 7 of each span, zero past its end."""
    return chunks[start + 8 * k] & _LOW_BYTES[np.minimum(length - 8 * k, 8)]


class SpanTable:
    """An open hash table over byte spans. Spans are equal when they lie in the same row and hold the same bytes."""

    def __init__(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, row: np.ndarray):
        self.data, self.start, self.length, self.row = data, start, end - start, row
        self.chunks = _chunks(data)
        self.hash = self._hashes()

    def _hashes(self) -> np.ndarray:
        out = scan.mix(self.row.astype(np.uint64) + (self.length.astype(np.uint64) << np.uint64(32)))
        open_ = np.arange(len(out))
        for k in range(LONG_WORD // 8):
            open_ = open_[self.length[open_] > 8 * k]
            out[open_] = scan.mix(out[open_] ^ _chunk(self.chunks, self.start[open_], self.length[open_], k))
        for i in open_[self.length[open_] > LONG_WORD].tolist():
            out[i] ^= np.uint64(hash(self.data[self.start[i] : self.start[i] + self.length[i]].tobytes()) & (2**64 - 1))
        return out

    def equal(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        same = (self.hash[a] == self.hash[b]) & (self.row[a] == self.row[b]) & (self.length[a] == self.length[b])
        open_ = np.flatnonzero(same)
        for k in range(LONG_WORD // 8):
            open_ = open_[self.length[a[open_]] > 8 * k]
            length = self.length[a[open_]]
            good = _chunk(self.chunks, self.start[a[open_]], length, k) == _chunk(self.chunks, self.start[b[open_]], length, k)
            same[open_[~good]] = False
            open_ = open_[good]
        for i in open_[self.length[a[open_]] > LONG_WORD].tolist():
            x, y, n = self.start[a[i]], self.start[b[i]], self.length[a[i]]
            same[i] = np.array_equal(self.data[x : x + n], self.data[y : y + n])
        return same

    def insert_all(self) -> np.ndarray:
        """Inserts every span and marks those that found no equal one in the table."""
        count = len(self.start)
        size = 1 << max(1, (2 * count).bit_length())
        slots = np.full(size, -1, np.int64)
        new = np.zeros(count, bool)
        open_, at = np.arange(count), (self.hash & np.uint64(size - 1)).astype(np.int64)
        while len(open_):
            free = slots[at] < 0
            slots[at[free]] = open_[free]
            holder = slots[at]
            mine = holder == open_
            new[open_[mine]] = True
            rest = ~mine
            rest[rest] = ~self.equal(open_[rest], holder[rest])
            open_, at = open_[rest], (at[rest] + 1) & (size - 1)
        return new


def measure(data: np.ndarray, offsets: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> dict[str, np.ndarray]:
    """Words, distinct words, code points, capitals and symbols of each text of a slice."""
    next_state, outputs = tables
    before = np.zeros(len(data), np.uint8)
    before[1:] = next_state[data[:-1]]
    firsts = offsets[:-1][np.diff(offsets) > 0]
    open_end = np.zeros(len(data) + 1, bool)
    open_end[firsts] = before[firsts] == WITHIN
    before[firsts] = BETWEEN
    out = outputs.ravel()[before.astype(np.int64) * 256 + data]
    open_end[len(data)] = bool(len(data)) and next_state[data[-1]] == WITHIN
    start = np.flatnonzero(out & BEGINS)
    open_end[:-1] |= (out & ENDS) > 0
    end = np.flatnonzero(open_end)
    row = np.searchsorted(offsets, start, side="right") - 1
    new = SpanTable(data, start, end, row).insert_all() if len(start) else np.zeros(0, bool)
    count = len(offsets) - 1
    sums = {name: scan.row_sums((out & bit) > 0, offsets) for name, bit in (("n_chars", CHARACTER), ("n_capitals", CAPITAL), ("n_symbols", SYMBOL))}
    return {"n_words": np.bincount(row, minlength=count), "n_distinct": np.bincount(row[new], minlength=count), **sums}


MEASURES = ("n_words", "n_distinct", "n_chars", "n_capitals", "n_symbols")


def _scan(symbols: str):
    def run(batches):
        tables = transducer(symbols)
        for batch in batches:
            for low, data, offsets in scan.slices(batch.column("__text")):
                found = measure(data, offsets, tables)
                part = batch.slice(low, len(offsets) - 1)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *(pa.array(found[m].astype(np.int64)) for m in MEASURES)], names=[*batch.schema.names[:-1], *MEASURES])

    return run


def failure_counts(docs: DataFrame, labels: DataFrame, min_words: int = 100, distinct_percent: int = 80, capital_percent: int = 10, symbols: str = SYMBOLS) -> DataFrame:
    """(part, fails, good, toxic, n): texts by language, by the filters they fail (bit k for the k-th) and by their labels.

    The filters: fewer than ``min_words`` words; too small a share of distinct
    words; too large a share of capitals; any of ``symbols``; the same text under a
    smaller ``doc_id``. A row without a ``doc_id`` neither repeats another nor is
    repeated, and has no labels. A text labelled more than once is good, or toxic,
    when any of its labels says so.
    """
    text = F.coalesce("text", F.lit(""))
    digest = F.unhex(F.sha2(text.cast("binary"), 256))
    plan = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), digest.alias("digest"), text.alias("__text"))
    counts = ", ".join(f"{m} long" for m in MEASURES)
    measured = plan.mapInArrow(_scan(symbols), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, part string, digest binary, {counts}")
    own = {
        "A": F.col("n_words") < min_words,
        "B": 100 * F.col("n_distinct") < distinct_percent * F.col("n_words"),
        "C": 100 * F.col("n_capitals") > capital_percent * F.col("n_chars"),
        "D": F.col("n_symbols") > 0,
    }
    fails = sum((F.when(failed, 1 << FILTERS.index(name)).otherwise(0) for name, failed in own.items()), F.lit(0))

    # Rows without an id match no label; their digest spreads them over the join's tasks.
    spread = F.when(F.col("doc_id").isNull(), F.xxhash64("digest")).otherwise(0)
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(*[F.max(F.coalesce(F.col(c) == 1, F.lit(False))).alias(m) for c, m in (("quality", "good"), ("toxic", "toxic"))])
    rows = measured.select("doc_id", "part", "digest", fails.alias("fails"), spread.alias("spread")).join(marks.withColumn("spread", F.lit(0).cast("long")), ["doc_id", "spread"], "left")

    kind = ["part", "fails", F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic")]
    each = rows.groupBy("digest", *kind, "doc_id").agg(F.count("*").alias("n"))
    first = F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n")))
    alike = each.groupBy("digest", "part", "fails", "good", "toxic").agg(
        first.alias("first"), F.sum("n").alias("n"), F.sum(F.when(F.col("doc_id").isNull(), F.col("n")).otherwise(0)).alias("nameless")
    )
    least = F.min("first.doc_id").over(Window.partitionBy("digest"))
    fresh = F.col("nameless") + F.when(F.col("first.doc_id") == least, F.col("first.n")).otherwise(0)
    again = F.struct(F.col("fails").bitwiseOR(1 << FILTERS.index("E")).alias("fails"), (F.col("n") - F.col("fresh")).alias("n"))
    both = F.explode(F.array(F.struct("fails", F.col("fresh").alias("n")), again)).alias("x")
    return alike.withColumn("fresh", fresh).select("part", "good", "toxic", both).groupBy("part", "x.fails", "good", "toxic").agg(F.sum("x.n").alias("n"))


def all_orders(counts: DataFrame) -> DataFrame:
    """For each part, order of the filters and step: texts kept and removed, and why, from the counts of ``failure_counts``.

    ``redundant`` texts fail the step's filter but an earlier one took them;
    ``unique_fails`` fail no other filter. ``shapley`` is what the filter removes, summed over all orders.
    """
    numbers = range(len(FILTERS))
    orders = F.lit([list(p) for p in permutations(numbers)])
    steps = counts.select("*", F.explode(orders).alias("order")).select("*", F.posexplode("order").alias("at", "filter"))
    bits = lambda order: F.aggregate(order, F.lit(0), lambda acc, k: acc.bitwiseOR(F.call_function("shiftleft", F.lit(1), k)))
    steps = steps.withColumns({"earlier": bits(F.slice("order", F.lit(1), F.col("at"))), "bit": F.call_function("shiftleft", F.lit(1), F.col("filter"))})

    passed = F.col("fails").bitwiseAND(F.col("earlier")) == 0
    failed = F.col("fails").bitwiseAND(F.col("bit")) != 0
    count = lambda which: F.sum(F.when(which, F.col("n")).otherwise(0)).cast("long")
    # Of the orders, each filter that a text fails comes first among them equally often.
    turns = F.lit(len(list(permutations(numbers)))) / F.bit_count("fails")
    name = F.array_join(F.transform("order", lambda k: F.substring(F.lit(FILTERS), k + 1, F.lit(1))), "")
    return steps.groupBy("part", name.alias("filter_order"), (F.col("at") + 1).alias("step")).agg(
        count(passed & ~failed).alias("kept"),
        count(passed & failed).alias("removed"),
        count(~passed & failed).alias("redundant"),
        count(F.col("fails") == F.col("bit")).alias("unique_fails"),
        count(passed & failed & F.col("good")).alias("good_lost"),
        count(passed & failed & F.col("toxic")).alias("toxic_lost"),
        F.sum(F.when(failed, F.col("n") * turns.cast("long")).otherwise(0)).cast("long").alias("shapley"),
    )


def audit_filters(docs: DataFrame, labels: DataFrame, **limits) -> DataFrame:
    """All orders of the five filters over ``docs``; ``limits`` as in ``failure_counts``. An empty table gives an empty result."""
    return all_orders(failure_counts(docs, labels, **limits))
