"""Mixing sources to target weights by proportionate fair scheduling.

Each source's rows form blocks. With a target weight of w slots in a period of
P, a source's k-th block may not start before slot floor(k P / w) and must be
placed before slot ceil((k + 1) P / w). Taking, in every slot, the released
block with the earliest deadline meets all deadlines when the weights fill the
period, so at any point of the mix every source is less than one block away
from its exact share. The schedule repeats after one period, so one period is
worked out and every block's place follows by arithmetic.

Everything here is DataFrame operations. Rows are numbered within their source
in hash buckets, about as many as the square root of the row count, so a
source with a third of all rows is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_SCHEDULE = """
aggregate(
  sequence(0L, period - 1),
  struct(transform(sources, s -> struct(s.__source as source, s.slots as slots, 0L as done)) as state, cast(array() as array<string>) as line),
  (acc, slot) -> named_struct(
    'state', transform(acc.state, s -> struct(s.source as source, s.slots as slots, s.done + if(s.source = array_min(transform(
        filter(acc.state, x -> (x.done * period) div x.slots <= slot),
        x -> struct(((x.done + 1) * period + x.slots - 1) div x.slots as deadline, x.source as source))).source, 1L, 0L) as done)),
    'line', array_append(acc.line, array_min(transform(
        filter(acc.state, x -> (x.done * period) div x.slots <= slot),
        x -> struct(((x.done + 1) * period + x.slots - 1) div x.slots as deadline, x.source as source))).source)),
  acc -> acc.line)
"""


def _key(source: str):
    return F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))


def source_slots(docs: DataFrame, weights: Mapping[str, float] | None, source: str, flatten: float, precision: int) -> DataFrame:
    """(__source, slots): each source's slots in a period of about ``precision``, one at least."""
    counts = docs.groupBy(_key(source).alias("__source")).agg(F.count("*").alias("n"))
    if weights is None:
        share = F.pow("n", F.lit(flatten))
    else:
        table = F.create_map(*[F.lit(x) for k, w in weights.items() for x in (f"={k}", float(w))]) if weights else F.create_map().cast("map<string,double>")
        share = F.coalesce(table[F.col("__source")], F.lit(0.0))
    weighed = counts.select("__source", share.alias("w")).withColumn("total", F.sum("w").over(Window.partitionBy(F.lit(0))))
    exact = F.round(precision * F.col("w") / F.greatest("total", F.lit(1e-300)))
    return weighed.select("__source", F.greatest(F.lit(1), exact).cast("long").alias("slots"))


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, float] | None = None,
    source: str = "source",
    key: str = "doc_id",
    block_rows: int = 16,
    flatten: float = 0.5,
    precision: int = 1000,
) -> DataFrame:
    """``docs`` with ``mix_block`` and ``mix_row``: ordered by these two, sources interleave at their target weights.

    ``weights`` names each source's weight; a source not named gets the
    smallest share there is. Without weights, shares follow row counts raised
    to ``flatten``, which lifts small sources. Targets are met to one part in
    ``precision``. All rows stay: once a source has run out, the others go on
    in proportion to each other. Rows without a source count as a source of
    their own. Within a source the order is random but fixed. Sources are
    scheduled in one pass over a list of them, so there should be no more than
    a few thousand; an empty table stays empty.
    """
    slots = source_slots(docs, weights, source, flatten, precision)
    per_source = (
        slots.agg(F.array_sort(F.collect_list(F.struct("__source", "slots"))).alias("sources"), F.sum("slots").alias("period"))
        .where("period > 0")
        .select("period", F.posexplode(F.expr(_SCHEDULE)).alias("slot", "__source"))
        .groupBy("__source")
        .agg(F.count("*").alias("__slots"), F.first("period").alias("__period"), F.sort_array(F.collect_list("slot")).alias("__line"))
    )

    buckets = max(1, int(docs.count() ** 0.5))
    spot = F.xxhash64(F.col(key), F.lit("mix"))
    placed = docs.withColumns({"__source": _key(source), "__spot": spot, "__bucket": F.pmod(spot, F.lit(buckets))})
    before = (
        placed.groupBy("__source", "__bucket")
        .count()
        .select("__source", "__bucket", (F.sum("count").over(Window.partitionBy("__source").orderBy("__bucket")) - F.col("count")).alias("__before"))
    )
    local = F.row_number().over(Window.partitionBy("__source", "__bucket").orderBy("__spot", key)) - 1
    numbered = placed.withColumn("__local", local).join(before, ["__source", "__bucket"]).withColumn("__at", F.col("__before") + F.col("__local"))
    block = F.floor(F.col("__at") / block_rows)
    return (
        numbered.join(F.broadcast(per_source), "__source")
        .withColumn("mix_block", F.floor(block / F.col("__slots")) * F.col("__period") + F.element_at("__line", (block % F.col("__slots") + 1).cast("int")))
        .withColumn("mix_row", (F.col("__at") % block_rows).cast("int"))
        .select(*docs.columns, "mix_block", "mix_row")
    )
