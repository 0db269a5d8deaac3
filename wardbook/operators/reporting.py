"""Small report-building helpers: period checks, ERP filters, ordered distinct lists, formats, running sums."""

from __future__ import annotations

import datetime as dt
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardbook.functions.columns import DateLike, iso

# Date formats of the printed registers: day/month/year, day-month name-year, weekday with 12-hour time.
DAY_MONTH_YEAR = "dd/MM/yyyy"
DAY_MONTH_NAME_YEAR = "dd-MMM-yyyy"
WEEKDAY_DATE_TIME = "EEEE-dd-MMM-yyyy hh:mm:ss a"


def is_whole_month(start: DateLike, end: DateLike) -> bool:
    """True when the period is exactly one calendar month (first day to last day)."""
    a, b = dt.date.fromisoformat(iso(start)), dt.date.fromisoformat(iso(end))
    last = (a.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)
    return a.day == 1 and b == last


def only_for_whole_month(df: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """The report's rows when the period is one calendar month, else no rows (a folded constant filter)."""
    return df.where(F.lit(is_whole_month(start, end)))


def field_filter(df: DataFrame, conditions: Sequence[tuple[str, str, object]]) -> DataFrame:
    """AND of (field, operator, value) triples as ERP search filters write them (=, !=, <, <=, >, >=, in)."""
    ops = {
        "=": lambda c, v: c == v, "!=": lambda c, v: c != v, "<": lambda c, v: c < v, "<=": lambda c, v: c <= v,
        ">": lambda c, v: c > v, ">=": lambda c, v: c >= v, "in": lambda c, v: c.isin(list(v)),
    }
    out = df
    for name, op, value in conditions:
        out = out.where(ops[op](F.col(name), value))
    return out


def concat_distinct(value: Column, order: Column, sep: str = ",") -> Column:
    """Aggregate: distinct values joined in the order of their first ``order``; null when there are none.

    Each value keeps its smallest ordering key, so a value seen twice sits
    where it first appeared.
    """
    firsts = F.array_sort(
        F.collect_list(F.when(value.isNotNull(), F.struct(order.alias("o"), value.cast("string").alias("v"))))
    )
    seen = F.aggregate(
        firsts,
        F.array().cast("array<string>"),
        lambda acc, x: F.when(F.array_contains(acc, x["v"]), acc).otherwise(F.concat(acc, F.array(x["v"]))),
    )
    return F.when(F.size(seen) > 0, F.array_join(seen, sep))


def running_sum(
    df: DataFrame, value: Column, order: Sequence[str], bucket: Column, out: str = "running", within: Sequence[str] = ()
) -> DataFrame:
    """``df`` with ``out``: the sum of ``value`` over all rows up to this one in ``order``, of each group ``within``.

    ``bucket`` grows with the order and cuts it into ranges, such as hours of a
    time. Totals of the ranges are added up first; each range then starts from the
    total before it and sums its own rows, so a task sorts one range at a time.
    Group and bucket must not be null.
    """
    keyed = df.withColumns({"__bucket": bucket, "__value": value})
    so_far = Window.partitionBy(*within).orderBy("__bucket")
    totals = keyed.groupBy(*within, "__bucket").agg(F.sum("__value").alias("__total"))
    before = totals.select(*within, "__bucket", (F.sum("__total").over(so_far) - F.col("__total")).alias("__before"))
    local = Window.partitionBy(*within, "__bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = keyed.withColumn("__own", F.sum("__value").over(local))
    return summed.join(before, [*within, "__bucket"]).select(*df.columns, (F.col("__before") + F.col("__own")).alias(out))
