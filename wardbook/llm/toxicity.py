"""Toxicity by the nearest labelled examples, with the examples as evidence.

Texts are compared by the cosine of their TF-IDF vectors over every term of the
examples. The examples stand in posting lists, one for each term, cut into
blocks; for each term and block the index knows the largest weight, which
bounds the similarity of every example in the block. The few hundred commonest
terms, which occur in almost every block, also stand in one table, so that many
texts are held against them in one product. With those scores known, the bounds
of all rarer terms rule out most blocks, and the result stays exact.

Two things speak for or against a text: the votes of its neighbours, and how
much more often each of its terms stands in toxic examples than in clean ones.
The latter finds the few telling words of a long text whose neighbours are
chosen by its subject. A logistic curve fitted on the examples, each scored
without its own label, makes a probability of both.

Only the number of examples is bounded, so every task holds the whole index.
How common a term is gets counted over all texts.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.llm import wordscan as scan
from wardbook.llm.bpe import gather

BLOCK = 64
BUCKETS = 200
COMMON = 500
TOGETHER = 64

_TERM = np.isin(np.arange(256), np.r_[97:123, 48:58, 128:256])


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every run of letters and digits, A-Z in lower case."""
    low = scan.LOWER[data]
    start, end = scan.runs(_TERM[low], offsets)
    return scan.hashes(low, start, end).view(np.int64), np.searchsorted(offsets, start, side="right") - 1


def _known_terms(texts, vocabulary: np.ndarray):
    """(row, term number, count) for the vocabulary's terms in each text; ``vocabulary`` is sorted."""
    for first, data, offsets in scan.slices(texts):
        terms, rows = _terms(data, offsets)
        at = np.minimum(np.searchsorted(vocabulary, terms), max(0, len(vocabulary) - 1))
        hit = vocabulary[at] == terms if len(vocabulary) else np.zeros(len(terms), bool)
        keys, counts = np.unique((rows[hit] + first) * max(1, len(vocabulary)) + at[hit], return_counts=True)
        yield keys // max(1, len(vocabulary)), keys % max(1, len(vocabulary)), counts


def _bags(batches):
    """(doc_id, toxic, term, n) for every term of each text."""
    for batch in batches:
        for first, data, offsets in scan.slices(batch.column("text")):
            terms, rows = _terms(data, offsets)
            order = np.lexsort([terms, rows])
            terms, rows = terms[order], rows[order]
            head = np.flatnonzero((np.diff(terms, prepend=0) != 0) | (np.diff(rows, prepend=-1) != 0))
            of = pa.array(rows[head] + first)
            columns = [batch.column("doc_id").take(of), batch.column("toxic").take(of), pa.array(terms[head]), pa.array(np.diff(head, append=len(terms)))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "toxic", "term", "n"])


class Index(NamedTuple):
    """Posting lists by term with their block bounds, how each term leans, and what votes and terms mean.

    Term t has the runs ``first[t]`` to ``first[t + 1]``, one for each block that
    it occurs in; run r has the postings ``begin[r]`` to ``begin[r + 1]``.
    """

    vocabulary: np.ndarray
    idf: np.ndarray
    lean: np.ndarray
    first: np.ndarray
    block: np.ndarray
    bound: np.ndarray
    begin: np.ndarray
    place: np.ndarray
    weight: np.ndarray
    ids: np.ndarray
    votes: np.ndarray
    curve: np.ndarray
    usual: float


def post(terms: np.ndarray, places: np.ndarray, weights: np.ndarray, size: int) -> dict[str, np.ndarray]:
    """Posting lists of ``size`` terms, with the bounds of their blocks."""
    order = np.lexsort([places, terms])
    terms, places, weights = terms[order], places[order], weights[order]
    block = places // BLOCK
    head = np.flatnonzero((np.diff(terms, prepend=-1) != 0) | (np.diff(block, prepend=-1) != 0))
    return {
        "first": np.searchsorted(terms[head], np.arange(size + 1)),
        "block": block[head],
        "bound": np.maximum.reduceat(weights, head) if len(head) else weights,
        "begin": np.append(head, len(terms)),
        "place": places,
        "weight": weights,
    }


def unit_weights(index: Index, text: np.ndarray, terms: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """TF-IDF weights of the terms of ``size`` texts, each text's scaled to length 1."""
    raw = (1 + np.log(counts)) * index.idf[terms]
    return raw / np.maximum(np.sqrt(np.bincount(text, raw**2, minlength=size)), 1e-300)[text]


class Examples(NamedTuple):
    """The index as a search reads it: the commonest terms as rows of one table, ``row_of`` (-1: not among them), and posting lists for all others."""

    index: Index
    table: np.ndarray
    row_of: np.ndarray


def open_index(index: Index) -> Examples:
    """Lays out the terms with the longest posting lists as a table of all examples' weights."""
    length = np.diff(index.begin[index.first])
    common = np.sort(np.argsort(-length, kind="stable")[:COMMON])
    row_of = np.full(len(length), -1)
    row_of[common] = np.arange(len(common))
    table = np.zeros((len(common), -(-max(1, len(index.ids)) // BLOCK) * BLOCK))
    at = gather(index.begin[index.first[common]], length[common])
    table[np.repeat(np.arange(len(common)), length[common]), index.place[at]] = index.weight[at]
    return Examples(index, table, row_of)


def nearest(examples: Examples, text: np.ndarray, term: np.ndarray, query: np.ndarray, count: int, k: int, skip: np.ndarray | None = None):
    """(text, place, score) of the ``k`` examples of highest cosine to each of ``count`` texts, nearest first, ties to the smaller place; only those above 0.

    ``query`` holds the weights of each text's terms, texts in order; ``skip`` an example per text to leave out.

    One product gives what the common terms add to every score. The rarer terms'
    bounds, on top of the best such score in a block, then tell which blocks may
    still hold a near example; only their postings are read.
    """
    index, found = examples.index, []
    for low in range(0, count, TOGETHER):
        size = min(TOGETHER, count - low)
        mine = slice(*np.searchsorted(text, [low, low + size]))
        t, terms, q = text[mine] - low, term[mine], query[mine]
        row = examples.row_of[terms]
        common = row >= 0
        dense = np.zeros((size, len(examples.table)))
        dense[t[common], row[common]] = q[common]
        scores = dense @ examples.table
        width = scores.shape[1]
        enough = np.partition(scores, width - k, axis=1)[:, width - k] if width > k else np.zeros(size)
        if skip is not None and width > k:
            enough = np.partition(scores, width - k - 1, axis=1)[:, width - k - 1] if width > k + 1 else np.zeros(size)

        t, terms, q = t[~common], terms[~common], q[~common]
        length = index.first[terms + 1] - index.first[terms]
        run, of, share = gather(index.first[terms], length), np.repeat(t, length), np.repeat(q, length)
        cell = of * (width // BLOCK) + index.block[run]
        most = scores.reshape(size, -1, BLOCK).max(axis=2).ravel() + np.bincount(cell, share * index.bound[run], minlength=size * (width // BLOCK))
        open_ = most[cell] >= enough[of] - 1e-9
        run, of, share = run[open_], of[open_], share[open_]
        length = index.begin[run + 1] - index.begin[run]
        at = gather(index.begin[run], length)
        scores += np.bincount(np.repeat(of, length) * width + index.place[at], np.repeat(share, length) * index.weight[at], minlength=size * width).reshape(size, width)

        if skip is not None:
            scores[np.arange(size), skip[low : low + size]] = 0
        last = np.partition(scores, width - k, axis=1)[:, width - k] if width > k else np.zeros(size)
        t, place = np.nonzero((scores > 0) & (scores >= last[:, None] - 1e-9))
        score = scores[t, place]
        order = np.lexsort([place, -np.round(score, 12), t])
        t, place, score = t[order], place[order], score[order]
        near = np.arange(len(t)) - np.searchsorted(t, t) < k
        found.append((t[near] + low, place[near], score[near]))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))


def _lean(toxic, clean, all_toxic, all_clean):
    """Cubed log-odds of a term's share among toxic against clean examples; cubes let a few telling terms outweigh many that lean by chance."""
    part = all_toxic / np.maximum(1, all_toxic + all_clean)
    one = (toxic + 0.5 * part + 1e-3) / (all_toxic + 0.5)
    other = (clean + 0.5 * (1 - part) + 1e-3) / (all_clean + 0.5)
    return np.log(one / other) ** 3


def _vote(index: Index, text: np.ndarray, places: np.ndarray, scores: np.ndarray, size: int) -> np.ndarray:
    """Each text's weighted share of toxic votes as log-odds against the usual share; one usual vote keeps it finite."""
    w = scores**2
    p = (np.bincount(text, w * index.votes[places], minlength=size) + index.usual) / (np.bincount(text, w, minlength=size) + 1)
    return np.log(p / (1 - p))


def _fit(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Slopes and shift of a logistic curve, by Newton's method with a little ridge."""
    design = np.column_stack([x, np.ones(len(x))])
    beta = np.zeros(design.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        gradient = design.T @ (weight * (y - p)) - 1e-2 * beta
        hessian = (design * (weight * p * (1 - p))[:, None]).T @ design + 1e-2 * np.eye(len(beta))
        step = np.linalg.solve(hessian, gradient)
        beta = beta + np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return beta


def choose_examples(known: DataFrame, examples: int) -> DataFrame:
    """The ``examples`` rows of each label with the smallest hashes of their id, ranked within buckets first so that no task sorts all labels."""
    spot = F.xxhash64("doc_id")
    rows = known.withColumn("__bucket", F.pmod(F.hash("doc_id"), F.lit(BUCKETS)))
    for keys in (["toxic", "__bucket"], ["toxic"]):
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(spot, "doc_id"))
        rows = rows.withColumn("__rank", rank).where(F.col("__rank") <= examples).drop("__rank")
    return rows.select("doc_id", "toxic")


def build_index(docs: DataFrame, labels: DataFrame, examples: int = 3000, k: int = 25) -> Index:
    """Learns from every term of at most ``examples`` texts of each label, chosen by a hash of their id."""
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    totals = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    chosen = choose_examples(known, examples)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]).checkpoint()
    sizes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    usual = min(max(totals.get(1, 0) / max(1, sum(totals.values())), 1e-3), 1 - 1e-3)

    bags = sample.mapInArrow(_bags, "doc_id long, toxic int, term long, n long").toArrow()
    doc, label, term, count = (bags.column(c).to_numpy() for c in ("doc_id", "toxic", "term", "n"))
    vocabulary, term = np.unique(term, return_inverse=True)
    ids, place = np.unique(doc, return_inverse=True)
    votes = np.zeros(len(ids))
    votes[place] = label

    words = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def texts_with(batches):
        total, rows = np.zeros(len(words.value), np.int64), 0
        for batch in batches:
            rows += len(batch)
            for _, found, _ in _known_terms(batch.column("text"), words.value):
                total += np.bincount(found, minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(-1, seen)), pa.array(np.append(rows, total[seen]))], names=["term", "n"])

    counted = docs.select("text").mapInArrow(texts_with, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    seen = np.zeros(len(vocabulary) + 1)
    seen[counted.column("term").to_numpy() + 1] = counted.column("n").to_numpy()
    idf = np.log((1 + seen[0]) / (1 + seen[1:])) + 1

    weight = (1 + np.log(count)) * idf[term]
    weight = weight / np.sqrt(np.bincount(place, weight**2, minlength=len(ids)))[place]
    with_toxic = np.bincount(term, label, minlength=len(vocabulary))
    with_clean = np.bincount(term, minlength=len(vocabulary)) - with_toxic
    lean = _lean(with_toxic, with_clean, toxic, clean)
    index = Index(vocabulary, idf, lean, **post(term, place, weight, len(vocabulary)), ids=ids, votes=votes, curve=np.zeros(3), usual=usual)

    alone = _lean(with_toxic[term] - label, with_clean[term] - (1 - label), toxic - label, clean - (1 - label))
    leans = np.cbrt(np.bincount(place, alone, minlength=len(ids)))
    order = np.argsort(place, kind="stable")
    near = nearest(open_index(index), place[order], term[order], weight[order], len(ids), k, skip=np.arange(len(ids)))
    odds = _vote(index, *near, len(ids))
    nothing = float(np.log(usual / (1 - usual)))
    blank = {1: toxic - int(votes.sum()), 0: clean - int((1 - votes).sum())}
    x = np.column_stack([[*odds, nothing, nothing], [*leans, 0, 0]])
    share = {1: usual / max(1, toxic), 0: (1 - usual) / max(1, clean)}
    rows = np.array([share[int(v)] for v in votes] + [share[1] * blank[1], share[0] * blank[0]]) * max(1, toxic + clean)
    return index._replace(curve=_fit(x, np.array([*votes, 1, 0]), rows))


def score_texts(docs: DataFrame, index: Index, k: int = 25, evidence: int = 3) -> DataFrame:
    """(doc_id, score, evidence): the probability that a whole text is toxic, and its nearest examples' ids.

    A text without any term of the examples, such as a null or empty one, has no
    evidence and gets the score of a text that nothing speaks for or against.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def run(batches):
        index = shared.value
        examples = open_index(index)
        for batch in batches:
            size = len(batch)
            parts = [*_known_terms(batch.column("text"), index.vocabulary)]
            text, term, count = (np.concatenate(x) for x in zip(*parts)) if parts else [np.zeros(0, np.int64)] * 3
            near = nearest(examples, text, term, unit_weights(index, text, term, count, size), size, k)
            leans = np.cbrt(np.bincount(text, index.lean[term], minlength=size))
            odds = np.column_stack([_vote(index, *near, size), leans, np.ones(size)]) @ index.curve
            first = np.arange(len(near[0])) - np.searchsorted(near[0], near[0]) < evidence
            of, ids = near[0][first], index.ids[near[1][first]]
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(of, np.arange(size + 1)).astype(np.int32)), pa.array(ids, pa.int64()))
            scores = pa.array(1 / (1 + np.exp(-np.clip(odds, -30, 30))))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores, lists], names=["doc_id", "score", "evidence"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, score double, evidence array<long>")
