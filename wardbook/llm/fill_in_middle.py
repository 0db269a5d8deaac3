"""Fill-in-the-middle examples: texts cut in three, with the middle moved to the end.

Cuts are counted in code points, texts are stored in bytes. Most characters are
one byte, so a text's index holds only the exceptions: the positions of
characters of several bytes and how many bytes beyond one they and those before
them take. A cut becomes a byte position by one binary search in that list plus an
addition; a text of ASCII characters alone has an empty list.
"""

from __future__ import annotations

from itertools import permutations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from wardbook.llm import wordscan as scan

MARKS = ("<P>", "<S>", "<M>")
_ADDED = ("n_chars", "form", "prefix_chars", "middle_chars", "output")


class WideCharacters:
    """Where characters of several bytes stand in a run of texts, and the bytes beyond one that they take.

    ``at`` holds their code-point positions in the run, ``excess`` the extra bytes of
    all of them up to each, from 0 before the first.
    """

    def __init__(self, data: np.ndarray):
        lead = np.flatnonzero(data >= 0xC0)
        extra = 1 + (data[lead] >= 0xE0) + (data[lead] >= 0xF0)
        self.excess = np.concatenate([[0], np.cumsum(extra)])
        self.at = lead - self.excess[:-1]

    def to_bytes(self, chars: np.ndarray) -> np.ndarray:
        """Byte positions of code-point positions."""
        return chars + self.excess[np.searchsorted(self.at, chars, side="left")]

    def to_chars(self, positions: np.ndarray) -> np.ndarray:
        """Code-point positions of the byte positions at which characters begin."""
        return positions - self.excess[np.searchsorted(self.at + self.excess[:-1], positions, side="left")]


def _draws(key: str) -> Column:
    """The first 16 bytes of a hash of the row's key: four numbers that decide its cuts and its form."""
    digest = F.sha2(F.concat(F.lit("1:"), F.coalesce(F.col(key).cast("string"), F.lit(""))).cast("binary"), 256)
    return F.unhex(F.substring(digest, 1, 32))


def _arrange(marks: tuple[str, str, str], percent: int, suffix_first: int):
    before, after, middle = (m.encode() for m in marks)

    def run(batches):
        for batch in batches:
            texts = batch.column("__text").fill_null("")
            marked = pc.match_substring(texts, marks[0])
            for mark in marks[1:]:
                marked = pc.or_(marked, pc.match_substring(texts, mark))
            marked = marked.to_numpy(zero_copy_only=False)
            draws = np.frombuffer(b"".join(batch.column("__draws").to_pylist()), ">u4").astype(np.int64).reshape(-1, 4)
            for low, data, offsets in scan.slices(texts):
                count = len(offsets) - 1
                h = draws[low : low + count]
                wide = WideCharacters(data)
                first = wide.to_chars(offsets)
                chars = np.diff(first)
                plain = (chars == 0) | marked[low : low + count] | (h[:, 2] % 100 >= percent)
                spm = h[:, 3] % 100 < suffix_first
                cuts = np.sort(h[:, :2] % (chars[:, None] + 1), axis=1)
                places = wide.to_bytes(first[:-1, None] + cuts)

                raw, out = memoryview(data), []
                for start, end, (a, b), p, s in zip(offsets[:-1].tolist(), offsets[1:].tolist(), places.tolist(), plain.tolist(), spm.tolist()):
                    if p:
                        out.append(raw[start:end])
                    elif s:
                        out += (after, raw[b:end], before, raw[start:a], middle, raw[a:b])
                    else:
                        out += (before, raw[start:a], after, raw[b:end], middle, raw[a:b])
                ends = np.concatenate([[0], np.cumsum(np.diff(offsets) + np.where(plain, 0, len(before) + len(after) + len(middle)))])
                joined = pa.LargeStringArray.from_buffers(count, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(b"".join(out)))
                none = pa.array(plain)
                added = [
                    pa.array(chars),
                    pa.array(np.where(plain, "plain", np.where(spm, "spm", "psm")), pa.string()),
                    pc.if_else(none, None, pa.array(cuts[:, 0])),
                    pc.if_else(none, None, pa.array(cuts[:, 1] - cuts[:, 0])),
                    joined.cast(pa.string()),
                ]
                part = batch.slice(low, count)
                yield pa.RecordBatch.from_arrays([*part.columns[:-2], *added], names=[*batch.schema.names[:-2], *_ADDED])

    return run


def check_marks(marks: tuple[str, str, str]) -> None:
    """Marks must be found again in the output, so none may hold another or end with another's beginning."""
    inside = any(one in other for one, other in permutations(marks, 2))
    overlap = any(other.startswith(one[k:]) for one, other in product(marks, marks) for k in range(1, len(one)))
    if inside or overlap:
        raise ValueError(f"marks overlap: {marks}")


def fill_in_middle(
    docs: DataFrame, key: str = "doc_id", text: str = "text", marks: tuple[str, str, str] = MARKS, percent: int = 90, suffix_first: int = 20
) -> DataFrame:
    """``docs`` without ``text`` and with ``n_chars``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``marks`` stand before the prefix, the suffix and the middle. Of the texts,
    ``percent`` in a hundred are rearranged, of these ``suffix_first`` in a hundred
    with the suffix before the prefix (form ``spm``, else ``psm``). The key alone
    decides how a row is cut, so repeated rows give equal output. Null texts
    count as empty. Empty texts, and texts that hold a mark, stay as they are: form
    ``plain``, without lengths. The docs' own columns of the added names give way.
    """
    check_marks(marks)
    kept = [c for c in docs.columns if c != text and c not in _ADDED]
    plan = docs.select(*kept, F.col(text).alias("__text"), _draws(key).alias("__draws"))
    kinds = (LongType(), StringType(), LongType(), LongType(), StringType())
    schema = StructType([*docs.select(*kept).schema.fields, *(StructField(n, k) for n, k in zip(_ADDED, kinds))])
    return plan.mapInArrow(_arrange(marks, percent, suffix_first), schema)


def restored_text(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that an example was made from."""
    before, after, middle = map(F.lit, marks)
    part = lambda text, mark, k: F.split_part(text, mark, F.lit(k))
    body = part(output, middle, 1)
    psm = F.concat(part(part(body, after, 1), before, 2), part(output, middle, 2), part(body, after, 2))
    spm = F.concat(part(body, before, 2), part(output, middle, 2), part(part(body, before, 1), after, 2))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
