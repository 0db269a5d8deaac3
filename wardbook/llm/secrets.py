"""Credentials in texts, linked from their parts.

Some secrets show by themselves: an assigned password, an access key id, a
long hex run. Others are only plausible: a user name, a short or bare random
string, a service address. These weak parts are reported only where a part of
another role stands close by, since an identifier with its secret, or a secret
with its endpoint, is a usable credential. Nearness is a join of intervals
within one text, on buckets as wide as the reach. A weak part stands in every
bucket that it touches, and is kept once however many partners it has.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.llm.storage import stored

REACH = 200
KINDS = ("assign", "access", "hex", "identifier", "secret", "endpoint")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ASSIGN_HINTS = ("passw", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")

_IDENTIFIER = re.compile(r"""(?:user(?:name)?|login|account|client_?id|access_?key_?id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@._-]{3,})""", re.I | re.A)
_IDENTIFIER_HINTS = ("user", "login", "account", "clientid", "client_id", "accesskey", "access_key")
_ENDPOINT = re.compile(r"""[a-z][a-z0-9+]*://[^\s"'<>]+""", re.A)
_BARE = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}", re.A)


def find_parts(text: str) -> tuple[list, list]:
    """(strong, weak) spans of a text as (kind, start, end) in code points.

    Strong spans are found from the left without overlap, each kind by itself.
    A weak span lies outside all strong ones.
    """
    strong, weak = [], []
    low = text.lower() if text.isascii() else text.translate(_LOWER)
    if any(x in low for x in _ASSIGN_HINTS):
        for m in _ASSIGN.finditer(text):
            if m.end(2) - m.start(2) >= 12:
                strong.append(("assign", *m.span()))
            elif m.end(2) - m.start(2) >= 6:
                weak.append(("secret", *m.span(2)))
    if "AKIA" in text:
        strong += [("access", *m.span()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 18]
    strong += [("hex", *m.span()) for m in _HEX.finditer(text)]
    if any(x in low for x in _IDENTIFIER_HINTS):
        weak += [("identifier", *m.span(1)) for m in _IDENTIFIER.finditer(text)]
    if "://" in text:
        weak += [("endpoint", *m.span()) for m in _ENDPOINT.finditer(text)]
    if strong or weak:
        for m in _BARE.finditer(text):
            run = m.group()
            if any(c.isdigit() for c in run) and any(c.isupper() for c in run) and any(c.islower() for c in run):
                weak.append(("secret", *m.span()))
    weak = [x for x in dict.fromkeys(weak) if not any(x[1] < e and s < x[2] for _, s, e in strong)] if weak else weak
    return strong, weak


_LOWER = {c: c + 32 for c in range(65, 91)}
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def _scan(batches):
    for batch in batches:
        found = [find_parts(t.as_py() or "") for t in batch.column("text")]
        columns = [pa.array([[dict(zip(("kind", "start", "end"), s)) for s in f[k]] for f in found], _SPANS) for k in (0, 1)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"), *columns], names=["doc_id", "text_key", "strong", "weak"])


def text_key() -> Column:
    """Tells rows with a shared id apart; rows equal in id and text are alike and share their findings."""
    return F.xxhash64(F.col("doc_id"), F.col("text"))


def find_credentials(docs: DataFrame, reach: int = REACH) -> DataFrame:
    """One row per text: doc_id, text_key, ``strong`` spans and the weak spans that ``linked`` to a partner.

    Spans are arrays of (kind, start, end) in code points, end exclusive. Null
    and empty texts have none.
    """
    spans = "array<struct<kind:string,start:bigint,end:bigint>>"
    parts = docs.select("doc_id", text_key().alias("text_key"), "text").mapInArrow(_scan, f"doc_id long, text_key long, strong {spans}, weak {spans}")
    parts = stored(parts, "parts")
    buckets = lambda wider: F.explode(F.sequence(F.floor(F.col("p.start") / reach) - wider, F.floor(F.col("p.end") / reach) + wider))
    role = F.when(F.col("p.kind").isin("access", "identifier"), "identifier").when(F.col("p.kind") == "endpoint", "endpoint").otherwise("secret")
    weak = parts.select("text_key", F.explode("weak").alias("p")).distinct().withColumn("role", role).withColumn("bucket", buckets(0))
    every = (
        parts.where(F.size("weak") > 0)
        .select("text_key", F.explode(F.concat("strong", "weak")).alias("p"))
        .withColumn("role", role)
        .withColumn("bucket", buckets(1))
        .select("text_key", "bucket", F.col("role").alias("other"), F.col("p.start").alias("s"), F.col("p.end").alias("e"))
    )
    near = (F.col("s") - F.col("p.end") <= reach) & (F.col("p.start") - F.col("e") <= reach)
    linked = weak.join(every, (weak.text_key == every.text_key) & (weak.bucket == every.bucket) & (F.col("role") != F.col("other")) & near, "left_semi")
    linked = linked.groupBy("text_key").agg(F.collect_set("p").alias("linked"))
    return parts.drop("weak").join(linked, "text_key", "left").withColumn("linked", F.coalesce("linked", F.array().cast(spans)))


def ordered_spans(spans: Column) -> Column:
    """``kind:start:end`` of each span by start, then kind, joined by commas."""
    rank = F.create_map(*[F.lit(x) for i, k in enumerate(KINDS) for x in (k, i)])
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), rank[s["kind"]].alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")))
    return F.concat_ws(",", F.transform(F.array_sort(keyed), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def mask_credentials(docs: DataFrame, mark: str = "[credential]", reach: int = REACH) -> DataFrame:
    """``docs`` with every found span replaced by ``mark``; texts without one stay as they are.

    Columns stay the same; ``n_chars``, where there is one, follows the text.
    """
    found = find_credentials(docs, reach).where("size(strong) + size(linked) > 0")
    spans = found.groupBy("text_key").agg(F.first(F.concat("strong", "linked")).alias("spans"))
    key, plan = "__text_key", docs.withColumn("__text_key", text_key())

    def cut(text: Column, spans: Column) -> Column:
        ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].cast("int").alias("s"), s["end"].cast("int").alias("e"))))
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("kept"))
        step = lambda acc, s: F.when(s["s"] >= acc["at"], F.struct(s["e"].alias("at"), F.concat(acc["kept"], F.array(F.substring(text, acc["at"] + 1, s["s"] - acc["at"]), F.lit(mark))).alias("kept"))).otherwise(
            F.struct(F.greatest(acc["at"], s["e"]).alias("at"), acc["kept"].alias("kept"))
        )
        done = lambda acc: F.concat(F.array_join(acc["kept"], ""), F.substring(text, acc["at"] + 1, F.length(text)))
        return F.aggregate(ordered, start, step, done)

    masked = plan.join(spans.withColumnRenamed("text_key", key), key, "left")
    masked = masked.withColumn("text", F.when(F.col("spans").isNull(), F.col("text")).otherwise(cut(F.col("text"), F.col("spans"))))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.when(F.col("spans").isNull(), F.col("n_chars")).otherwise(F.length("text").cast(docs.schema["n_chars"].dataType)))
    return masked.select(*docs.columns)
