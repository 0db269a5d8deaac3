"""Byte-pair encoding of whole texts through a table of distinct words, and decoding by joining pieces.

Running a tokenizer over every text costs the same for the ten-millionth "the"
as for the first. Here Spark tasks split texts into words, encode each distinct
word once per worker, and join the ids back by the words' positions. Words are
cut only where the tokenizer itself always cuts, so ids equal those of the
whole text. Decoding joins each id with its piece of text and puts the pieces
together in order.

A join of all positions with one table for the whole corpus gives the same
ids but shuffles every word of every text twice; workers that keep their own
table shuffle nothing and recover by themselves.
"""

from __future__ import annotations

import functools
import json
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from wardbook.llm import wordscan as scan

MOST_WORDS = 1_000_000
TOGETHER = 200_000

_LETTER = np.isin(np.arange(256), np.r_[65:91, 97:123])
_STOP = np.isin(np.arange(256), [0x2C, 0x2E])
_WIDE = np.isin(np.arange(256), [0xE1, 0xE2, 0xE3])


def gather(begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Positions of consecutive ranges that start at ``begin`` and are ``length`` long."""
    before = np.cumsum(length) - length
    return np.repeat(begin - before, length) + np.arange(int(length.sum()))


class WordTable:
    """Ids of every distinct word seen so far, looked up by a 64-bit hash of the word.

    ``keep_spaces``: for tokenizers whose pieces hold the space before a word.
    At ``MOST_WORDS`` the table starts afresh, which bounds its memory and
    changes no id.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as f:
            self.keep_spaces = json.load(f)["normalizer"] is None
        self.clear()

    def clear(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.begin = np.zeros(0, np.int64)
        self.length = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def split(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Byte ranges that the tokenizer encodes independently of each other.

        A full stop or comma after an ASCII letter always begins a new piece.
        A single space between two visible characters begins one where spaces
        are kept; longer white space stays with its surroundings, as do spaces
        beside characters that may be other Unicode white space.
        """
        cut = np.zeros(len(data), dtype=bool)
        cut[1:] = _STOP[data[1:]] & _LETTER[data[:-1]]
        firsts = offsets[:-1][np.diff(offsets) > 0]
        if not self.keep_spaces:
            cut[firsts] = False
            w, cuts = scan.words(data, offsets), np.flatnonzero(cut)
            return np.sort(np.concatenate([w.start, cuts])), np.sort(np.concatenate([w.end, cuts]))
        if len(data) > 4:
            at = np.flatnonzero(data[3:-1] == 0x20) + 3
            after, before = data[at + 1], data[at - 1]
            plain = (before > 0x20) & (after > 0x20) & (after != 0xC2) & ~_WIDE[after] & (data[at - 2] != 0xC2) & ~_WIDE[data[at - 3]]
            cut[at[plain]] = True
        cut[firsts] = True
        start = np.flatnonzero(cut)
        return start, np.append(start[1:], len(data))[: len(start)]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a slice of texts in order, and how many each text has."""
        start, end = self.split(data, offsets)
        hashes = scan.hashes(data if self.keep_spaces else scan.LOWER[data], start, end)
        distinct, first, place = np.unique(hashes, return_index=True, return_inverse=True)
        at = self._known(distinct)
        new = at < 0
        if new.any():
            if len(self.keys) + int(new.sum()) > MOST_WORDS:
                self.clear()
                new[:] = True
            self._add(data, distinct[new], start[first[new]], end[first[new]])
            at = self._known(distinct)
        at = at[place]
        length = self.length[at]
        total = np.concatenate([[0], np.cumsum(length)])
        return self.ids[gather(self.begin[at], length)], np.diff(total[np.searchsorted(start, offsets)])

    def _known(self, wanted: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.full(len(wanted), -1)
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, at, -1)

    def _add(self, data: np.ndarray, keys: np.ndarray, start: np.ndarray, end: np.ndarray) -> None:
        raw = data.tobytes()
        words = [raw[s:e].decode("utf-8") for s, e in zip(start.tolist(), end.tolist())]
        found = [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        length = np.fromiter(map(len, found), np.int64, len(found))
        begin = len(self.ids) + np.cumsum(length) - length
        self.ids = np.concatenate([self.ids, np.fromiter((i for x in found for i in x), np.int32, int(length.sum()))])
        at = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, at, keys)
        self.begin = np.insert(self.begin, at, begin)
        self.length = np.insert(self.length, at, length)


@functools.lru_cache(maxsize=2)
def word_table(path: str) -> WordTable:
    """The worker's table for a tokenizer file; it outlives a task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTable(path)


def _encoder(path: str, ids: str):
    """Replaces ``__text``, a batch's last column, by ids; gives batches of a few megabytes."""

    def run(batches):
        table = word_table(path)
        for batch in batches:
            for low, data, offsets in scan.slices(batch.column("__text")):
                values, counts = table.encode(data, offsets)
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)), pa.array(values))
                part = batch.slice(low, len(counts))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], lists], names=[*batch.schema.names[:-1], ids])

    return run


def encode_texts(docs: DataFrame, path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the column ``text`` replaced by the array ``ids``.

    Ids equal those of the tokenizer file's own library for the whole text,
    without added special tokens, truncation or padding. Null and empty texts
    have no ids. All other columns stay.
    """
    kept = [c for c in docs.columns if c != text]
    schema = StructType([*docs.select(*kept).schema.fields, StructField(ids, ArrayType(IntegerType()))])
    return docs.select(*kept, F.col(text).alias("__text")).mapInArrow(_encoder(path, ids), schema)


def pieces(path: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of every piece of a byte-level vocabulary, one after the other, where each id's begin and how long they are.

    One empty piece follows the last id, for ids outside the vocabulary.

    Such vocabularies write each byte as one character: printable Latin-1
    characters stand for themselves, the other bytes for characters from 256 on.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(sorted(set(range(256)) - set(shown)))}
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    names = {i: name for name, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
    raw = [b""] * (max(names) + 2)
    for i, name in names.items():
        raw[i] = bytes(byte_of[c] for c in name) if all(c in byte_of for c in name) else name.encode()
    length = np.fromiter(map(len, raw), np.int64, len(raw))
    return np.frombuffer(b"".join(raw), np.uint8), np.cumsum(length) - length, length


def _decoder(path: str, ids: str, text: str):
    """Adds the text of each row's ids to its batch."""

    def run(batches):
        data, begin, length = pieces(path)
        for batch in batches:
            lists = batch.column(ids)
            lists = pa.array(lists.to_pylist(), lists.type) if lists.null_count else lists
            values, bounds, texts = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy(), []
            low = 0
            while low < len(lists):
                high = max(low + 1, int(np.searchsorted(bounds, bounds[low] + TOGETHER, side="right")) - 1)
                part = values[bounds[low] : bounds[high]]
                part = np.where((part < 0) | (part >= len(begin) - 1), len(begin) - 1, part)
                ends = np.cumsum(length[part])
                joined = data[gather(begin[part], length[part])].tobytes()
                cuts = np.concatenate([[0], ends])[bounds[low : high + 1] - bounds[low]].tolist()
                texts += [joined[s:e].decode("utf-8", "replace") for s, e in zip(cuts[:-1], cuts[1:])]
                low = high
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, text])

    return run


def decode_texts(rows: DataFrame, path: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """``rows`` with the column ``text`` added or replaced, made from the array ``ids`` by joining every id with its piece.

    Special tokens give their own text, ids outside the vocabulary nothing, and
    bytes that are no valid UTF-8 the replacement character. Null ids give an
    empty text.
    """
    rows = rows.drop(text)
    return rows.mapInArrow(_decoder(path, ids, text), StructType([*rows.schema.fields, StructField(text, StringType())]))


def round_trip(docs: DataFrame, path: str) -> DataFrame:
    """(doc_id, ids, text) with each text encoded and decoded again, both in one task."""
    encode, decode = _encoder(path, "ids"), _decoder(path, "ids", "text")
    schema = StructType([docs.schema["doc_id"], StructField("ids", ArrayType(IntegerType())), StructField("text", StringType())])
    return docs.select("doc_id", F.col("text").alias("__text")).mapInArrow(lambda batches: decode(encode(batches)), schema)


def ids_digest(ids: Column) -> Column:
    """Lowercase hex SHA-256 of the decimal ids joined by commas."""
    return F.sha2(F.concat_ws(",", ids.cast("array<string>")), 256)
