"""Weak supervision of text quality.

Rules look at simple measures of a text and each votes good, bad, or
abstains. No labels are needed: expectation-maximisation over the votes of
the whole corpus estimates how often each rule votes which way on good and on
bad texts, and with that every text's probability of being good. Texts with
equal votes share one probability, so the estimation runs on counts of vote
patterns, of which there are at most three to the power of the number of rules.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.llm import wordscan as scan
from wardbook.llm.storage import stored

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_letters", "n_bangs", "n_stops", "n_bare", "n_marked")

_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_UPPER = (np.arange(256) >= 65) & (np.arange(256) <= 90)
_LETTER = _UPPER | ((np.arange(256) >= 97) & (np.arange(256) <= 122))
_SPOKEN = _LETTER | (np.arange(256) >= 128) | ((np.arange(256) >= 48) & (np.arange(256) <= 57))
_LEADS = (np.arange(256) & 0xC0) != 0x80


def _duplicates(keys: np.ndarray, rows: np.ndarray, later_only: bool) -> np.ndarray:
    """Marks keys that occur twice or more in their row; with ``later_only``, all but each key's first."""
    keyed = scan.mix(keys + scan.mix(rows.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keyed, kind="stable")
    ranked = keyed[order]
    same = ranked[1:] == ranked[:-1]
    out = np.zeros(len(keys), dtype=bool)
    out[order[1:][same]] = True
    if not later_only:
        out[order[:-1][same]] = True
    return out


def _measure_slice(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    count = len(offsets) - 1
    w = scan.words(data, offsets)
    h = scan.hashes(data, w.start, w.end)
    triples = scan.windows(h, 3)
    inside = w.row[: len(triples)] == w.row[2:]
    repeated = np.zeros(len(triples), dtype=bool)
    repeated[inside] = _duplicates(triples[inside], w.row[: len(triples)][inside], later_only=False)
    covered = np.zeros(len(h), dtype=bool)
    for k in range(3):
        covered[k : k + len(repeated)] |= repeated

    line_start, line_end = scan.runs(data != 0x0A, offsets)
    line_row = np.searchsorted(offsets, line_start, side="right") - 1
    has_word = np.searchsorted(w.start, line_end) > np.searchsorted(w.start, line_start)
    lines, rows = scan.hashes(data, line_start, line_end)[has_word], line_row[has_word]
    repeats = _duplicates(lines, rows, later_only=True)

    within = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[np.stack([w.start, w.end])], axis=0)[0]
    bare, marked = within(_SPOKEN[data]) == 0, within(_SYMBOL[data]) > 0

    per_word = lambda flags: np.bincount(w.row[flags], minlength=count)
    return [
        np.diff(w.first),
        scan.row_sums(_LEADS[data] & ~scan.SPACE[data], offsets),
        scan.row_sums(_SYMBOL[data], offsets),
        np.bincount(rows[repeats], minlength=count),
        per_word(covered),
        np.bincount(rows, minlength=count),
        scan.row_sums(_UPPER[data], offsets),
        scan.row_sums(_LETTER[data], offsets),
        scan.row_sums(data == 0x21, offsets),
        scan.row_sums(data == 0x2E, offsets),
        per_word(bare),
        per_word(marked),
    ]


def _measure(batches):
    for batch in batches:
        parts = [_measure_slice(data, offsets) for _, data, offsets in scan.slices(batch.column("text"))]
        columns = [np.concatenate(x).astype(np.int64) for x in zip(*parts)] if parts else [np.zeros(0, np.int64)] * len(MEASURES)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns)], names=["doc_id", *MEASURES])


def text_measures(docs: DataFrame) -> DataFrame:
    """doc_id and, over the whole text, counts of words, of code points in words, symbols, lines equal to an
    earlier line, words in repeated three-word windows, lines with a word, ASCII capitals and letters,
    exclamation marks, full stops, and words without a letter or digit, and words
    with a symbol. A null text counts as empty."""
    return docs.select("doc_id", "text").mapInArrow(_measure, "doc_id long, " + ", ".join(f"{m} long" for m in MEASURES))


def _rule(bad, good):
    return F.when(bad, 0).when(good, 1).otherwise(2)


def votes() -> dict:
    """Each rule's vote on a text: 0 bad, 1 good, 2 abstains."""
    share = lambda a, b: F.col(a) / F.greatest(F.col(b), F.lit(1))
    return {
        "repetition": _rule(share("n_repeat_words", "n_words") > 0.3, share("n_repeat_words", "n_words") < 0.15),
        "repeated_lines": _rule(share("n_dup_lines", "n_lines") > 0.25, (F.col("n_lines") >= 3) & (F.col("n_dup_lines") == 0)),
        "symbols": _rule(share("n_symbols", "n_words") > 0.1, share("n_symbols", "n_words") < 0.03),
        "bare_words": _rule(share("n_bare", "n_words") > 0.15, share("n_bare", "n_words") < 0.03),
        "marked_words": _rule(share("n_marked", "n_words") > 0.08, share("n_marked", "n_words") < 0.02),
        "word_length": _rule(~share("word_chars", "n_words").between(2.5, 12), share("word_chars", "n_words").between(3.5, 9)),
        "capitals": _rule(share("n_upper", "n_letters") > 0.5, share("n_upper", "n_letters") < 0.2),
        "exclamations": _rule(share("n_bangs", "n_words") > 0.2, share("n_bangs", "n_words") < 0.05),
        "sentences": _rule((F.col("n_words") >= 50) & (share("n_stops", "n_words") < 0.005), share("n_stops", "n_words").between(0.02, 0.4)),
    }


def estimate(patterns: np.ndarray, counts: np.ndarray, belief: float = 0.05, rounds: int = 500) -> tuple[np.ndarray, np.ndarray]:
    """Probability of "good" for each vote pattern, and each rule's accuracy, by expectation-maximisation.

    Votes count as independent given the text's quality, and a rule may err
    more often on bad texts than on good ones. The start, and a weight of
    ``belief`` of the corpus throughout, is that one text in five is bad, that
    a rule passes half of the bad texts and that it passes 95 in 100 good ones;
    this keeps "good" and "bad" from changing places.
    """
    bad, good = patterns == 0, patterns == 1
    if not len(counts):
        return np.zeros(0), np.zeros(patterns.shape[1])
    own = belief * counts.sum()
    start, passes = np.array([0.2, 0.8]), np.array([[0.5], [0.95]])
    prior, says_good, p = start, np.repeat(passes, patterns.shape[1], axis=1), np.full(len(counts), -1.0)
    for _ in range(rounds):
        score = np.log(prior)[:, None] + np.log(says_good) @ good.T + np.log(1 - says_good) @ bad.T
        new = 1 / (1 + np.exp(np.clip(score[0] - score[1], -500, 500)))
        moved, p = np.abs(new - p).max(), new
        if moved < 1e-9:
            break
        weight = np.stack([counts * (1 - p), counts * p])
        prior = (weight.sum(1) + own * start) / (counts.sum() + own)
        says_good = (weight @ good + own * passes) / (weight @ (good | bad) + own)
    return p, prior[1] * says_good[1] + prior[0] * (1 - says_good[0])


def score_quality(docs: DataFrame, measures: DataFrame | None = None) -> DataFrame:
    """Every text's measures, its votes and ``p_good``, the probability that it is a good text.

    One row per input row, also for null and empty texts; an empty table gives an empty result.
    """
    rules = votes()
    cast = (text_measures(docs) if measures is None else measures).withColumns(rules)
    cast = stored(cast, "votes")
    counted = cast.groupBy(*rules).count().collect()
    patterns = np.array([[r[k] for k in rules] for r in counted], dtype=np.int64).reshape(-1, len(rules))
    p, _ = estimate(patterns, np.array([r["count"] for r in counted], dtype=float))
    table = docs.sparkSession.createDataFrame(
        [(*map(int, row), float(x)) for row, x in zip(patterns, p)], ", ".join(f"{k} int" for k in rules) + ", p_good double"
    )
    return cast.join(F.broadcast(table), list(rules))
