"""Quality by perplexity under an interpolated modified Kneser-Ney model of words in trusted text.

All n-grams of all trusted texts are counted in tables sharded by n-gram. The
log probability of a text is a sum over its n-grams: each that the model holds
adds its ``gain``, the difference between its own probability and that of
falling back to a shorter one. So a text's score is a join of its n-grams with
the table of gains and a sum by text, however large the table grows.

Most words of any text belong to few n-grams. Every task holds the gains of the
``COMMON`` most frequent ones and a bit map of the rest, which tells n-grams
that the model can't hold; only the others travel to the join.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.llm import wordscan as scan
from wardbook.llm.storage import numbered_rows, passing_tables, stored, without_places

BITS = 20
VOCABULARY = (1 << BITS) - 4
COMMON = 2_000_000
MAP_BITS = 26
LONGEST = 32
BROADCAST_IDS = 4_000_000
START, END, UNKNOWN = 1, 2, 3
_ID = (1 << BITS) - 1


def _most_common(counts: DataFrame, most: int) -> DataFrame:
    """Rows with the highest ``n``, from 2 up: whole steps of a sixteenth of a doubling, ``most`` rows at the utmost."""
    level, usable = F.floor(16 * F.log2("n")), counts.where("n > 1")
    total, lowest = 0, None
    for r in sorted(usable.groupBy(level.alias("level")).count().collect(), reverse=True):
        total += r["count"]
        if total > most:
            break
        lowest = r.level
    return usable.where(level >= lowest if lowest is not None else F.lit(False))


def _counts(found: np.ndarray, name: str):
    keys, n = np.unique(found, return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], names=[name, "n"])


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all lower-case words, and how many each text has; runs longer than ``LONGEST`` bytes are cut into words of that length."""
    w = scan.words(data, offsets)
    pieces = -(-(w.end - w.start) // LONGEST)
    start = np.repeat(w.start, pieces) + LONGEST * (np.arange(int(pieces.sum())) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    return scan.hashes(scan.LOWER[data], start, np.minimum(start + LONGEST, np.repeat(w.end, pieces))), scan.row_sums(pieces, w.first)


def _count_words(batches):
    for batch in batches:
        for _, data, offsets in scan.slices(batch.column("text")):
            yield _counts(_words(data, offsets)[0], "word")


def _find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Place of each wanted value in the sorted keys, or -1."""
    if not len(keys):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


def _sequence(data: np.ndarray, offsets: np.ndarray, words: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word numbers of all texts that have words, each between order - 1 START marks and an END; each number's row, and its place in its text."""
    hashes, size = _words(data, offsets)
    size = np.where(size > 0, size + order, 0)
    row = np.repeat(np.arange(len(size)), size)
    place = np.arange(len(row)) - (np.cumsum(size) - size)[row]
    out = np.full(len(row), START, np.int64)
    last = place == size[row] - 1
    out[(place >= order - 1) & ~last] = _find(words, hashes) + UNKNOWN + 1
    out[last] = END
    return out, row, place


def _grams(sequence: np.ndarray, size: int) -> np.ndarray:
    """The n-gram that ends at each place, its last word in the lowest bits; the first ones reach before the sequence and are not whole."""
    out = sequence.copy()
    for k in range(1, size):
        out[k:] |= sequence[:-k] << (BITS * k)
    return out


def _discounts(counts: DataFrame) -> list[float]:
    """The three discounts of one order, from how many n-grams occur once to four times."""
    n1, n2, n3, n4 = counts.agg(*[F.count(F.when(F.col("n") == k, 1)) for k in (1, 2, 3, 4)]).first()
    y = n1 / max(1, n1 + 2 * n2)
    ratio = lambda a, b: a / b if b else 0.0
    return [min(max(k - (k + 1) * y * ratio(above, at), 0.1 * k), float(k)) for k, at, above in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]


def train(trusted: DataFrame, order: int = 2, least: int = 2) -> tuple[np.ndarray, DataFrame, float]:
    """The model of all trusted texts: hashes of its words, its table (gram, n, gain), and the log probability of a word without any gain.

    The vocabulary holds the most frequent lower-case words, ``VOCABULARY`` at
    the utmost. All others, and those found once, count as one unknown word,
    whose probability is spread evenly over them.
    Longest n-grams found less than ``least`` times are counted but have no
    gain, so that a trusted text gets no credit for what only it holds.
    ``order`` is 2 or 3.
    """
    with passing_tables(trusted.sparkSession):
        return _trained(trusted, order, least)


def _trained(trusted: DataFrame, order: int, least: int) -> tuple[np.ndarray, DataFrame, float]:
    spark = trusted.sparkSession
    counted = stored(trusted.select("text").mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")
    words = np.sort(_most_common(counted, VOCABULARY).select("word").toArrow()["word"].to_numpy().view(np.uint64))
    others = max(1, counted.count() - len(words))
    shared = spark.sparkContext.broadcast(words)

    def count(batches):
        for batch in batches:
            for _, data, offsets in scan.slices(batch.column("text")):
                sequence, _, place = _sequence(data, offsets, shared.value, order)
                yield _counts(_grams(sequence, order)[place >= order - 1], "gram")

    top = trusted.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    tables = [stored(top, "ngrams")]
    shared.destroy()
    for k in range(order - 1, 0, -1):
        shorter = F.col("gram").bitwiseAND((1 << (BITS * k)) - 1)
        tables.insert(0, stored(tables[0].groupBy(shorter.alias("gram")).agg(F.count("*").alias("n")), "ngrams"))

    floor, lower, gains = -np.log(len(words) + 2), None, []
    for k, table in enumerate(tables, start=1):
        d = _discounts(table)
        off = F.when(F.col("n") == 1, d[0]).when(F.col("n") == 2, d[1]).otherwise(d[2])
        context = F.shiftright("gram", BITS)
        left = (F.sum(off) / F.sum("n")).alias("left")
        if k == 1:
            total, spare = table.agg(F.sum("n"), left).first()
            if not total:
                return words, spark.createDataFrame([], "gram long, n long, gain double"), floor
            floor += np.log(spare)
            lower = table.select("gram", "n", ((F.col("n") - off) / total + np.exp(floor)).alias("p"))
            spelled = F.when(F.col("gram") == UNKNOWN, np.log(others)).otherwise(0.0)
            gains.append(lower.select("gram", "n", (F.log("p") - floor - spelled).alias("gain")))
            continue
        contexts = table.groupBy(context.alias("context")).agg(left, F.sum("n").alias("total"))
        gains.append(contexts.select(F.col("context").alias("gram"), F.lit(0).cast("long").alias("n"), F.log("left").alias("gain")))
        held = table.where(F.col("n") >= (least if k == order else 1))
        shorter = F.col("gram").bitwiseAND((1 << (BITS * (k - 1))) - 1)
        held = held.withColumns({"context": context, "shorter": shorter, "own": F.col("n") - off}).join(contexts, "context")
        held = held.join(lower.select(F.col("gram").alias("shorter"), F.col("p").alias("below")), "shorter")
        held = held.withColumn("p", F.col("own") / F.col("total") + F.col("left") * F.col("below"))
        lower = held.select("gram", "n", "p", (F.log("p") - F.log("left") - F.log("below")).alias("gain"))
        if k < order:
            lower = stored(lower, "order")
            gains.append(lower.select("gram", "n", "gain"))
    every = gains[0]
    for part in gains[1:]:
        every = every.unionByName(part)
    every = every.groupBy("gram").agg(F.max("n").alias("n"), F.sum("gain").alias("gain"))
    # The longest n-grams are nobody's context, so they have one gain each.
    every = every.unionByName(lower.select("gram", "n", "gain"))
    return words, stored(every, "gains", outlast=True), floor


def _spot(grams: np.ndarray) -> np.ndarray:
    return scan.mix(grams.view(np.uint64)) >> np.uint64(64 - MAP_BITS)


def _mark(batches):
    for batch in batches:
        spot = np.unique(_spot(batch.column("gram").to_numpy()))
        at, first = np.unique(spot >> np.uint64(6), return_index=True)
        if len(at):
            bits = np.bitwise_or.reduceat(np.uint64(1) << (spot & np.uint64(63)), first)
            yield pa.RecordBatch.from_arrays([pa.array(at.view(np.int64)), pa.array(bits.view(np.int64))], names=["at", "bits"])


def _bit_map(grams: DataFrame) -> np.ndarray:
    """2^MAP_BITS bits, of which each n-gram sets one."""
    found = grams.select("gram").mapInArrow(_mark, "at long, bits long").groupBy("at").agg(F.bit_or("bits").alias("bits")).toArrow()
    out = np.zeros(1 << (MAP_BITS - 6), np.uint64)
    out[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return out


def log_probabilities(rows: DataFrame, key: str, model: tuple[np.ndarray, DataFrame, float], order: int = 2) -> DataFrame:
    """(key, n_tokens, log_p) of every row's whole text; n_tokens counts its words and its end, and is 0 without words."""
    words, gains, floor = model
    single = gains.where(F.col("gram") <= _ID).select("gram", "gain").toArrow()
    alone = np.zeros(len(words) + UNKNOWN + 1)
    alone[single["gram"].to_numpy()] = single["gain"].to_numpy()
    longer = gains.where(F.col("gram") > _ID)
    common = _most_common(longer, COMMON).select("gram", "gain").toArrow().sort_by("gram")
    bits = _bit_map(longer)
    shared = rows.sparkSession.sparkContext.broadcast((words, alone, common["gram"].to_numpy(), common["gain"].to_numpy(), bits))

    def score(batches):
        words, alone, grams, gain, bits = shared.value
        for batch in batches:
            for low, data, offsets in scan.slices(batch.column("text")):
                count = len(offsets) - 1
                sequence, row, place = _sequence(data, offsets, words, order)
                whole = place >= order - 2
                total = np.bincount(row[whole], alone[sequence[whole]], count)
                tokens = np.bincount(row[place >= order - 1], minlength=count)
                rest, owner = [], []
                for k in range(2, order + 1):
                    whole = place >= (order - 1 if k == order else order - 2)
                    found, of = _grams(sequence, k)[whole], row[whole]
                    at = _find(grams, found)
                    total += np.bincount(of[at >= 0], gain[at[at >= 0]], count)
                    found, of = found[at < 0], of[at < 0]
                    spot = _spot(found)
                    maybe = (bits[spot >> np.uint64(6)] >> (spot & np.uint64(63))) & np.uint64(1) > 0
                    rest.append(found[maybe])
                    owner.append(of[maybe])
                rest, owner = np.concatenate(rest), np.concatenate(owner)
                by_text = np.argsort(owner, kind="stable")
                ends = np.searchsorted(owner[by_text], np.arange(count + 1)).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(rest[by_text]))
                columns = [batch.column(key).slice(low, count), pa.array(tokens), pa.array(total + floor * tokens), lists]
                yield pa.RecordBatch.from_arrays(columns, names=[key, "n_tokens", "log_p", "rest"])

    begun = stored(rows.select(key, "text").mapInArrow(score, f"{key} long, n_tokens long, log_p double, rest array<long>"), "scores")
    shared.destroy()
    travelled = begun.select(key, F.explode("rest").alias("gram")).join(longer.select("gram", "gain"), "gram")
    added = travelled.groupBy(key).agg(F.sum("gain").alias("added"))
    return begun.join(added, key, "left").select(key, "n_tokens", (F.col("log_p") + F.coalesce("added", F.lit(0.0))).alias("log_p"))


def _judged(rows: DataFrame, labels: DataFrame, quantile: float, slack: float, steady: int) -> DataFrame:
    """(place, perplexity, threshold, kept) of rows that have a ``place`` of their own."""
    ids = stored(labels.where("quality = 1 and doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id")).distinct(), "trusted")
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    with passing_tables(rows.sparkSession):
        scored = log_probabilities(rows, "place", train(rows.join(ids, "doc_id", "left_semi")))
        trusted = rows.join(ids, "doc_id", "left_semi").select("place", F.lit(True).alias("trusted"))
        scored = stored(rows.select("place", "lang").join(scored, "place").join(trusted, "place", "left"), "scored", outlast=True)
    usual = scored.where("trusted").agg(F.sum("log_p") / F.sum("n_tokens")).first()[0]
    mean = (F.col("log_p") + F.lit(steady * (usual or 0.0))) / (F.col("n_tokens") + steady)
    scored = scored.withColumn("perplexity", F.when(F.col("n_tokens") > 0, F.exp(-mean)))
    lines = scored.where("trusted and lang is not null and perplexity is not null").groupBy("lang")
    known = {r.lang: r.threshold for r in lines.agg((slack * F.percentile_approx("perplexity", quantile, 10_000)).alias("threshold")).collect()}
    own = F.create_map(*[F.lit(x) for pair in known.items() for x in pair])[F.col("lang")] if known else F.lit(None)
    scored = scored.withColumn("threshold", F.coalesce(own, F.lit(max(known.values(), default=None))).cast("double"))
    return scored.select("place", "perplexity", "threshold", F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True)).alias("kept"))


def judge(docs: DataFrame, labels: DataFrame, quantile: float = 0.998, slack: float = 1.05, steady: int = 30) -> DataFrame:
    """(doc_id, lang, perplexity, threshold, kept), one row per text, with the perplexity per word.

    Trusted texts are those that ``labels`` gives quality 1. A language's
    threshold is the ``quantile`` of its trusted texts' perplexities times
    ``slack``, which spares the oddest trusted texts; a language without
    trusted texts, or a missing one, takes the highest threshold of all.
    ``steady`` words as likely as those of trusted texts are added to each
    text, so that a few odd words don't decide on a short one. Texts without
    words have no perplexity and are kept, as is everything when no text is
    trusted. Rows are judged one by one, also those that share an id or have none.
    """
    rows = numbered_rows(docs.select("doc_id", "lang", "text"))
    return rows.select("place", "doc_id", "lang").join(_judged(rows, labels, quantile, slack, steady), "place").drop("place")


def keep_fluent(docs: DataFrame, labels: DataFrame, quantile: float = 0.998, slack: float = 1.05, steady: int = 30) -> DataFrame:
    """The rows of ``docs`` whose text ``judge`` keeps, with all their columns."""
    rows = numbered_rows(docs, "__place")
    with passing_tables(docs.sparkSession):
        found = _judged(rows.select("doc_id", "lang", "text", F.col("__place").alias("place")), labels, quantile, slack, steady)
        return without_places(rows, found.where("not kept").select(F.col("place").alias("__place")), "__place").select(*docs.columns)
