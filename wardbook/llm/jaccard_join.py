"""Similarity join of texts on word n-grams.

Two texts link when their sets of distinct word n-grams have a Jaccard
similarity of at least a threshold. The join never compares all pairs:

* equal n-gram sets are one node, so exact copies cost one row;
* every n-gram gets a place in one order that all texts share, rare ones
  first. Rarity comes from a fixed-size table of counts over all texts, so
  passages that many texts share stand last;
* texts that link must share an n-gram within a short prefix of that order,
  so only prefixes are shuffled. Length, position and suffix bounds drop most
  candidates before any set is read;
* links are needed only until the groups are known. First each text is held
  against two texts of like length that share many prefix n-grams with it: the
  one with the fewest rarer n-grams, which in a group of near copies is the one
  nearest to all, and the next smaller one. This joins large groups by about as
  many pairs as texts. Then every remaining candidate pair between different
  groups is verified, each once.

The groups are exact: no bucket is capped and no pair is sampled.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.llm import wordscan as scan
from wardbook.llm.storage import stored
from wardbook.operators.components import graph_components

CELLS = 1 << 24
PIECE = 1 << 16
BINS = 128


def ngram_sets(texts, size: int):
    """Sorted distinct n-gram hashes of each text; with fewer words, the whole sequence is one n-gram."""
    for _, data, offsets in scan.slices(texts):
        data = scan.LOWER[data]
        w = scan.words(data, offsets)
        h = scan.hashes(data, w.start, w.end)
        grams = scan.windows(h, size)
        for low, high in zip(w.first[:-1], w.first[1:]):
            if high - low >= size:
                yield np.unique(grams[low : high - size + 1])
            elif high > low:
                short = scan.windows(h[low:high], int(high - low))
                yield scan.mix(short + np.uint64(high - low))
            else:
                yield np.zeros(0, dtype=np.uint64)


def _signature(grams: np.ndarray) -> int:
    if not len(grams):
        return 0
    with np.errstate(over="ignore"):
        return int(scan.mix(np.array([(scan.mix(grams + np.uint64(7)) * np.uint64(3)).sum() + np.uint64(len(grams))], dtype=np.uint64)).view(np.int64)[0])


def _profiles(id_column: str, size: int):
    """One row per text (set size, signature, spread over hash ranges), and the partition's n-gram counts in pieces."""

    def run(batches):
        counts = np.zeros(CELLS, dtype=np.uint16)
        for batch in batches:
            n, sig, spread = [], [], []
            for g in ngram_sets(batch.column("text"), size):
                n.append(len(g))
                sig.append(_signature(g))
                spread.append(np.bincount((g >> np.uint64(57)).astype(np.int64), minlength=BINS).astype(np.int32))
                cells = (g & np.uint64(CELLS - 1)).astype(np.int64)
                counts[cells] = np.maximum(counts[cells], counts[cells] + np.uint16(1))
            k = len(n)
            spread = pa.ListArray.from_arrays(pa.array(np.arange(k + 1, dtype=np.int32) * BINS), pa.array(np.concatenate(spread or [np.zeros(0, np.int32)])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_column), pa.array(n, pa.int64()), pa.array(sig, pa.int64()), spread, pa.nulls(k, pa.int32()), pa.nulls(k, pa.binary())],
                names=["id", "n", "sig", "spread", "piece", "counts"],
            )
        pieces = [p for p in range(CELLS // PIECE) if counts[p * PIECE : (p + 1) * PIECE].any()]
        k = len(pieces)
        packed = [zlib.compress(counts[p * PIECE : (p + 1) * PIECE].tobytes(), 1) for p in pieces]
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(k, pa.int64()), pa.nulls(k, pa.int64()), pa.nulls(k, pa.int64()), pa.nulls(k, pa.list_(pa.int32())), pa.array(pieces, pa.int32()), pa.array(packed, pa.binary())],
            names=["id", "n", "sig", "spread", "piece", "counts"],
        )

    return run


def _merged(pieces: DataFrame, usual: float) -> np.ndarray:
    """The partitions' count tables added up: 0 up to the ``usual`` count, then one step for each doubling.

    There are always ``CELLS`` small numbers, however many texts there are, so
    all pieces are collected at once and not by a job for each partition.
    """

    def add(key, frame):
        total = sum(np.frombuffer(zlib.decompress(x), dtype=np.uint16).astype(np.float64) for x in frame["counts"])
        steps = np.ceil(np.log2(np.maximum(total, usual) / usual)).astype(np.uint8)
        return pd.DataFrame({"piece": [key[0]], "counts": [steps.tobytes()]})

    out = np.zeros(CELLS, dtype=np.uint8)
    for row in pieces.groupBy("piece").applyInPandas(add, "piece int, counts binary").collect():
        out[row.piece * PIECE : (row.piece + 1) * PIECE] = np.frombuffer(row.counts, dtype=np.uint8)
    return out


def _usual(n_grams: int) -> float:
    """A count that n-grams reach by sharing a cell with others alone, but hardly exceed."""
    mean = n_grams / CELLS
    return mean + 6 * mean**0.5 + 4


def _prefixes(size: int, percent: int, classes):
    """(key, sig, n, place) for every prefix n-gram of every text."""

    def run(batches):
        table = classes.value
        for batch in batches:
            seen, parts = set(), []
            for g in ngram_sets(batch.column("text"), size):
                n, sig = len(g), _signature(g)
                if not n or (n, sig) in seen:
                    continue
                seen.add((n, sig))
                keys = np.sort(table[(g & np.uint64(CELLS - 1)).astype(np.int64)].astype(np.uint64) << np.uint64(58) | g >> np.uint64(6))
                keys = keys[: n - (percent * n + 99) // 100 + 1]
                parts.append((keys, sig, n))
            lengths = [len(k) for k, _, _ in parts]
            total = sum(lengths)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([k for k, _, _ in parts]).view(np.int64) if parts else np.zeros(0, np.int64)),
                    pa.array(np.repeat(np.array([s for _, s, _ in parts], dtype=np.int64), lengths)),
                    pa.array(np.repeat(np.array([n for _, _, n in parts], dtype=np.int32), lengths)),
                    pa.array((np.arange(total) - np.repeat(np.cumsum([0, *lengths[:-1]])[: len(parts)], lengths)).astype(np.int32)),
                ],
                names=["key", "sig", "n", "place"],
            )

    return run


def _wanted_sets(size: int, wanted):
    """(sig, n, grams) of the texts whose signature falls in a wanted cell."""

    def run(batches):
        table = wanted.value
        for batch in batches:
            rows = {}
            for g in ngram_sets(batch.column("text"), size):
                sig = _signature(g)
                if len(g) and table[sig & (CELLS - 1)]:
                    rows[sig, len(g)] = g.tobytes()
            yield pa.RecordBatch.from_arrays(
                [pa.array([s for s, _ in rows], pa.int64()), pa.array([n for _, n in rows], pa.int32()), pa.array(list(rows.values()), pa.binary())],
                names=["sig", "n", "grams"],
            )

    return run


def _cells(batches):
    """Which cells the signatures of a partition fall in, in pieces."""
    hit = np.zeros(CELLS, dtype=np.uint16)
    for batch in batches:
        hit[batch.column("sig").to_numpy(zero_copy_only=False) & (CELLS - 1)] = 1
    pieces = [p for p in range(CELLS // PIECE) if hit[p * PIECE : (p + 1) * PIECE].any()]
    yield pa.RecordBatch.from_arrays(
        [pa.array(pieces, pa.int32()), pa.array([zlib.compress(hit[p * PIECE : (p + 1) * PIECE].tobytes(), 1) for p in pieces], pa.binary())],
        names=["piece", "counts"],
    )


def _overlaps(percent: int):
    def run(batches):
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("grams_a"), batch.column("grams_b")):
                x, y = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                both = len(x) + len(y) - len(np.union1d(x, y))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def similar_groups(docs: DataFrame, id_column: str = "doc_id", size: int = 5, percent: int = 80) -> DataFrame:
    """One row per text: (id, n_ngrams, group_id).

    Words are runs of anything but ASCII white space, with A-Z in lower case;
    a text's set holds its distinct ``size``-word n-grams, or the whole
    sequence if it has fewer words. Texts link when
    100 * intersection >= ``percent`` * union; group_id is the smallest id
    reachable by links. Null and empty texts have an empty set and link with
    nothing. Repeated rows give repeated results; rows that share an id but
    not a text each keep their own group.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).cast("long").alias("id"), "text")
    rows = stored(texts.mapInArrow(_profiles("id", size), "id long, n long, sig long, spread array<int>, piece int, counts binary"), "profiles")
    members = rows.where("piece is null").select("id", "n", "sig", "spread")
    rarity = spark.sparkContext.broadcast(_merged(rows.where("piece is not null").select("piece", "counts"), _usual(members.agg(F.sum("n")).first()[0] or 0)))

    postings = texts.mapInArrow(_prefixes(size, percent, rarity), "key long, sig long, n int, place int")
    same = Window.partitionBy("key")
    text = F.struct("sig", "n")
    shared = (
        postings.withColumn("smaller", F.lag(text).over(same.orderBy("n", "sig")))
        .withColumns({"hub": F.min_by(text, F.struct("place", "sig")).over(same), "first": F.min("sig").over(same), "last": F.max("sig").over(same)})
        .where("first <> last")
        .drop("first", "last")
    )
    shared = stored(shared, "postings")
    rarity.destroy()

    near = (
        shared.select(F.col("sig").alias("a"), "n", F.posexplode(F.array("hub", "smaller")).alias("kind", "other"))
        .where(F.col("a") != F.col("other.sig"))
        .where(100 * F.least("n", "other.n") >= percent * F.greatest("n", "other.n"))
        .groupBy("a", "kind", F.col("other.sig").alias("b"))
        .agg(F.count("*").alias("common"))
        .groupBy("a", "kind")
        .agg(F.max_by("b", F.struct("common", "b")).alias("b"))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )
    held = stored(near, "pairs")
    links = stored(_verified(held, members, texts, size, percent), "links")
    groups = graph_components(links, "a", "b")

    placed = shared.select("key", "sig", "n", "place").join(groups.withColumnRenamed("node", "sig"), "sig", "left").withColumn("group_id", F.coalesce("group_id", "sig"))
    split = placed.groupBy("key").agg(F.min("group_id").alias("low"), F.max("group_id").alias("high")).where("low <> high").select("key")
    open_postings = stored(placed.join(split, "key"), "open")
    left = open_postings.select("key", F.struct("sig", "n", "place").alias("x"), F.col("group_id").alias("gx"))
    right = open_postings.select("key", F.struct("sig", "n", "place").alias("y"), F.col("group_id").alias("gy"))
    rest = (
        left.join(right, "key")
        .where("gx <> gy and x.sig < y.sig")
        .where(_may_link(F.col("x"), F.col("y"), percent))
        .select(F.col("x.sig").alias("a"), F.col("y.sig").alias("b"))
        .distinct()
        .join(held, ["a", "b"], "left_anti")
    )
    more = _verified(stored(rest, "pairs"), members, texts, size, percent)
    of = lambda side: groups.select(F.col("node").alias(side), F.col("group_id").alias(f"g{side}"))
    between = more.join(of("a"), "a", "left").join(of("b"), "b", "left").select(F.coalesce("ga", "a").alias("a"), F.coalesce("gb", "b").alias("b"))
    merged = graph_components(between, "a", "b").select(F.col("node").alias("inner"), F.col("group_id").alias("outer"))

    named = (
        members.select("id", "n", "sig")
        .join(groups.withColumnRenamed("node", "sig"), "sig", "left")
        .withColumn("inner", F.coalesce("group_id", "sig"))
        .join(merged, "inner", "left")
        .withColumn("group", F.coalesce("outer", "inner"))
    )
    lowest = named.where("n > 0").groupBy("group").agg(F.min("id").alias("lowest"))
    return named.join(lowest, "group", "left").select(
        F.col("id").alias(id_column),
        F.col("n").alias("n_ngrams"),
        F.when(F.col("n") > 0, F.col("lowest")).otherwise(F.col("id")).alias("group_id"),
    )


def _may_link(x, y, percent: int):
    """Whether two sets that first meet at these places of the shared order can still reach the threshold.

    Length: the smaller set must be at least ``percent`` of the larger.
    Position: what follows in both sets bounds the intersection.
    """
    nx, ny = x["n"], y["n"]
    most = F.least(nx - x["place"], ny - y["place"])
    return (100 * F.least(nx, ny) >= percent * F.greatest(nx, ny)) & ((100 + percent) * most >= percent * (nx + ny))


def _verified(pairs: DataFrame, members: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose sets reach the threshold.

    How the two sets spread over equal ranges of hashes bounds their
    intersection first. Sets are made anew only for texts still in a pair:
    a fixed-size table of signature cells says which, and a false hit merely
    makes a set that no pair asks for.
    """
    spreads = members.groupBy("sig").agg(F.first("n").alias("n"), F.first("spread").alias("spread"))
    bounded = (
        pairs.join(spreads.select(F.col("sig").alias("a"), F.col("n").alias("n_a"), F.col("spread").alias("s_a")), "a")
        .join(spreads.select(F.col("sig").alias("b"), F.col("n").alias("n_b"), F.col("spread").alias("s_b")), "b")
        .withColumn("most", F.aggregate(F.zip_with("s_a", "s_b", lambda x, y: F.least(x, y)), F.lit(0), lambda t, x: t + x))
        .where((100 + percent) * F.col("most") >= percent * (F.col("n_a") + F.col("n_b")))
        .select("a", "b")
    )
    bounded = stored(bounded, "bounded")
    asked = bounded.select(F.explode(F.array("a", "b")).alias("sig"))
    wanted = texts.sparkSession.sparkContext.broadcast(_merged(asked.mapInArrow(_cells, "piece int, counts binary"), 0.5) > 0)
    sets = texts.mapInArrow(_wanted_sets(size, wanted), "sig long, n int, grams binary")
    sets = stored(sets.join(asked.distinct(), "sig", "left_semi").dropDuplicates(["sig"]), "sets")
    wanted.destroy()
    return (
        bounded.join(sets.select(F.col("sig").alias("a"), F.col("grams").alias("grams_a")), "a")
        .join(sets.select(F.col("sig").alias("b"), F.col("grams").alias("grams_b")), "b")
        .mapInArrow(_overlaps(percent), "a long, b long")
    )
