"""Token ids in flat binary files, found by document key in constant time.

**Files.** Documents in ascending order of their key are cut into shards. A
shard file holds the ids of its documents back to back, each document closed
by an end id, as little-endian integers of two bytes where the vocabulary
allows it and of four otherwise, then the documents' start positions (int64,
one more than there are documents), and last the number of documents and the
width of an id (two int64). Training code can map the ids without parsing.

**Index.** A minimal perfect hash gives every distinct key its own slot
without storing keys: bit arrays, each twice as long as it has keys left, where
keys that meet move on to the next one. A slot holds a 32-bit fingerprint of
its key, so an unknown key is told apart, and the key's shard, its first
document there and how many documents share the key. The index is built and
read in buckets of about 50,000 keys.

Files are written through the shared folder's own file system under a name of
the task's attempt. Only files of tasks that succeeded are listed, so a lost
executor costs its own tasks only.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.llm import wordscan as scan
from wardbook.llm.bpe import word_table
from wardbook.llm.storage import fresh_folder, stored

BUCKET_KEYS = 50_000


class TokenStore(NamedTuple):
    """Shard files by number, ids before each shard, and the index (one row for each bucket)."""

    files: dict[int, str]
    before: dict[int, int]
    index: DataFrame
    buckets: int


def _open(path: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(path)


def _write_shards(folder: str, tokenizer: str, end_id: int):
    def run(batches):
        from pyspark import TaskContext

        task = TaskContext.get()
        shard, file = task.partitionId(), f"{folder}/ids-{task.partitionId():06d}-{task.taskAttemptId()}.bin"
        table = word_table(tokenizer)
        width = 2 if table.tokenizer.get_vocab_size() <= 1 << 16 else 4
        out, lengths, done = None, [], 0
        for batch in batches:
            if not len(batch):
                continue
            if out is None:
                system, path = _open(file)
                out = system.open_output_stream(path)
            counted = []
            for _, data, offsets in scan.slices(batch.column("text")):
                ids, counts = table.encode(data, offsets)
                ids = np.insert(ids, np.cumsum(counts), end_id)
                out.write(ids.astype(f"<u{width}").tobytes())
                counted.append(counts + 1)
            counted = np.concatenate(counted)
            lengths.append(counted)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.full(len(counted), shard, np.int32)), pa.array(np.arange(done, done + len(counted))), pa.array(counted), pa.array([file] * len(counted))],
                names=["doc_id", "shard", "number", "n_tokens", "file"],
            )
            done += len(counted)
        if out is not None:
            starts = np.concatenate([[0], np.cumsum(np.concatenate(lengths))]).astype("<i8")
            out.write(starts.tobytes() + np.array([done, width], "<i8").tobytes())
            out.close()

    return run


def build_hash(keys: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Bit arrays of a minimal perfect hash of distinct 64-bit keys, and each key's slot."""
    levels, left = [], keys
    while len(left):
        at = _place(left, len(levels), 2 * len(left))
        bits = np.bincount(at, minlength=2 * len(left)) == 1
        levels.append(bits)
        left = left[~bits[at]]
    return levels, find_slots(levels, keys)


def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (scan.mix(keys + np.uint64(0x9E3779B97F4A7C15 * (level + 1) % (1 << 64))) % np.uint64(size)).astype(np.int64)


def find_slots(levels: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    """Slot of each key; of a key that was not indexed, any slot or -1."""
    slots, used = np.full(len(keys), -1), 0
    for level, bits in enumerate(levels):
        at = _place(keys, level, len(bits))
        hit = bits[at] & (slots < 0)
        slots[hit] = used + np.cumsum(bits)[at[hit]] - 1
        used += int(bits.sum())
    return slots


_INDEX = "bucket int, sizes array<int>, bits array<binary>, print binary, shard binary, first binary, copies binary"


def _index_bucket(key, frame: pd.DataFrame) -> pd.DataFrame:
    levels, slots = build_hash(frame["key"].to_numpy().view(np.uint64))
    order = np.argsort(slots)
    column = lambda name, kind: frame[name].to_numpy()[order].astype(kind).tobytes()
    return pd.DataFrame(
        {
            "bucket": [key[0]], "sizes": [[len(x) for x in levels]], "bits": [[np.packbits(x).tobytes() for x in levels]],
            "print": [column("print", "<u4")], "shard": [column("shard", "<i4")], "first": [column("first", "<i8")], "copies": [column("copies", "<i8")],
        }
    )


def _keyed(df: DataFrame, buckets: int) -> DataFrame:
    """Adds the hash of doc_id that is indexed, its fingerprint and its bucket; a missing id is a key like others."""
    return (
        df.withColumn("key", F.xxhash64("doc_id"))
        .withColumn("print", F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("none")).cast("binary")))
        .withColumn("bucket", F.pmod(F.shiftright("key", 7), F.lit(buckets)).cast("int"))
    )


def write_tokens(docs: DataFrame, tokenizer: str, end_id: int, folder: str | None = None) -> TokenStore:
    """Encode whole texts and write shards and index; see the module for the format.

    Null and empty texts have just the end id. Documents with a shared doc_id
    are all kept, next to each other. An empty table gives no file.
    """
    spark = docs.sparkSession
    folder = folder or fresh_folder(spark, "tokens")
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id")
    ordered = ordered.sortWithinPartitions("doc_id", F.xxhash64("text"))
    _make_folder(folder)
    placed = stored(ordered.mapInArrow(_write_shards(folder, tokenizer, end_id), "doc_id long, shard int, number long, n_tokens long, file string"), "placed")
    shards = placed.groupBy("shard").agg(F.first("file").alias("file"), F.sum("n_tokens").alias("n"), F.count("*").alias("docs")).orderBy("shard").collect()
    before, total = {}, 0
    for s in shards:
        before[s.shard], total = total, total + s.n
    buckets = max(1, -(-sum(s.docs for s in shards) // BUCKET_KEYS))
    keys = placed.groupBy("doc_id").agg(F.min("shard").alias("shard"), F.min("number").alias("first"), F.count("*").alias("copies"))
    index = stored(_keyed(keys, buckets).drop("doc_id").groupBy("bucket").applyInPandas(_index_bucket, _INDEX), "index")
    return TokenStore({s.shard: s.file for s in shards}, before, index, buckets)


def _make_folder(folder: str) -> None:
    system, path = _open(folder)
    system.create_dir(path, recursive=True)


def find_documents(store: TokenStore, keys: DataFrame) -> DataFrame:
    """(doc_id, shard, number) of every document with one of the given ``doc_id``s; unknown ids give nothing."""

    def look(key, asked: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
        if not len(index) or not len(asked):
            return pd.DataFrame({"doc_id": [], "shard": [], "first": [], "copies": []})
        row = index.iloc[0]
        levels = [np.unpackbits(np.frombuffer(b, np.uint8))[:n].astype(bool) for n, b in zip(row["sizes"], row["bits"])]
        slots = find_slots(levels, asked["key"].to_numpy().view(np.uint64))
        known = (slots >= 0) & (np.frombuffer(row["print"], "<u4")[slots] == asked["print"].to_numpy())
        column = lambda name, kind: np.frombuffer(row[name], kind)[slots[known]]
        return pd.DataFrame({"doc_id": asked["doc_id"][known], "shard": column("shard", "<i4"), "first": column("first", "<i8"), "copies": column("copies", "<i8")})

    asked = _keyed(keys.select(F.col("doc_id").cast("long").alias("doc_id")).distinct(), store.buckets)
    found = asked.groupBy("bucket").cogroup(store.index.groupBy("bucket")).applyInPandas(look, "doc_id long, shard int, first long, copies long")
    return found.select("doc_id", "shard", F.explode(F.sequence(F.col("first"), F.col("first") + F.col("copies") - 1)).alias("number"))


def read_tokens(store: TokenStore, found: DataFrame) -> DataFrame:
    """Per document of ``found``, from the shard files: (doc_id, start, ids as little-endian 32-bit integers).

    ``start`` counts the ids of all documents before it in the store.
    """
    files, before = store.files, store.before

    def read(batches):
        for batch in batches:
            shard_of, number = batch.column("shard").to_numpy(), batch.column("number").to_numpy()
            start, ids = np.zeros(len(batch), np.int64), [b""] * len(batch)
            for shard in np.unique(shard_of).tolist():
                system, path = _open(files[shard])
                rows = np.flatnonzero(shard_of == shard)
                with system.open_input_file(path) as f:
                    size = f.size()
                    docs, width = np.frombuffer(f.read_at(16, size - 16), "<i8").tolist()
                    starts = np.frombuffer(f.read_at(8 * (docs + 1), size - 16 - 8 * (docs + 1)), "<i8")
                    for r in rows.tolist():
                        low, high = int(starts[number[r]]), int(starts[number[r] + 1])
                        start[r] = before[shard] + low
                        ids[r] = np.frombuffer(f.read_at(width * (high - low), width * low), f"<u{width}").astype("<u4").tobytes()
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(start), pa.array(ids, pa.binary())], names=["doc_id", "start", "ids"])

    spread = found.repartition("shard").sortWithinPartitions("shard", "number")
    return spread.mapInArrow(read, "doc_id long, start long, ids binary")
