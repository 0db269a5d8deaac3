"""Column expressions shared by the reports.

All of these are built from Spark's own functions, so they stay inside
whole-stage code generation and are pushed into scans where Catalyst can.
"""

from __future__ import annotations

import datetime as dt
from typing import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

DateLike = str | dt.date


def iso(d: DateLike) -> str:
    """A date parameter as ``yyyy-MM-dd``."""
    if isinstance(d, dt.datetime):
        return d.date().isoformat()
    if isinstance(d, dt.date):
        return d.isoformat()
    return str(d)[:10]


def next_day(d: DateLike) -> str:
    return (dt.date.fromisoformat(iso(d)) + dt.timedelta(days=1)).isoformat()


def ts_lit(value: str | dt.datetime | dt.date) -> Column:
    """A zone-less timestamp literal."""
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S")
    elif isinstance(value, dt.date):
        text = value.isoformat() + " 00:00:00"
    else:
        text = value if len(value) > 10 else value + " 00:00:00"
    return F.lit(text).cast("timestamp_ntz")


def date_lit(value: DateLike) -> Column:
    return F.lit(iso(value)).cast("date")


def in_period(col: Column | str, start: DateLike, end: DateLike) -> Column:
    """A timestamp falls in the inclusive date range ``[start, end]``.

    Written as a half-open timestamp range so the predicate reaches the
    Parquet scan as two pushed filters.
    """
    c = F.col(col) if isinstance(col, str) else col
    return (c >= ts_lit(iso(start))) & (c < ts_lit(next_day(end)))


def date_in_period(col: Column | str, start: DateLike, end: DateLike) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return (c >= date_lit(start)) & (c <= date_lit(end))


def live(col: str = "voided") -> Column:
    """Soft deletion: a row is live when its ``voided`` flag is false."""
    return ~F.coalesce(F.col(col), F.lit(False))


def norm(col: Column | str) -> Column:
    """Case- and outer-space-blind form of a name."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))


def norm_text(value: str) -> str:
    return value.strip().lower()


def is_one_of(col: Column | str, values: Iterable[str]) -> Column:
    """Case- and outer-space-blind membership test against literal names."""
    return norm(col).isin([norm_text(v) for v in values])


def blank_to_null(col: Column) -> Column:
    t = F.trim(col)
    return F.when(t != "", t)


def ymd(col: Column) -> Column:
    """A date as the integer yyyymmdd; differences of it give completed years."""
    return F.year(col) * 10000 + F.month(col) * 100 + F.dayofmonth(col)


def completed_years(birth: Column, at: Column) -> Column:
    """Whole years from ``birth`` to ``at`` (a birthday not yet reached does not count)."""
    return F.floor((ymd(at) - ymd(birth)) / 10000).cast("int")


def completed_months(birth: Column, at: Column) -> Column:
    """Whole months from ``birth`` to ``at``; from 31 January to 28 February none is complete."""
    months = 12 * (F.year(at) - F.year(birth)) + F.month(at) - F.month(birth)
    return (months - (F.dayofmonth(at) < F.dayofmonth(birth)).cast("int")).cast("int")


def shortest_decimal(col: Column) -> Column:
    """A double in its shortest decimal form, without an exponent: ``72.0`` as ``72``, ``5.0E-4`` as ``0.0005``.

    Values that need more than 18 decimals or 20 digits before them keep the exponent.
    """
    text = col.cast("string")
    plain = F.regexp_replace(text.try_cast("decimal(38,18)").cast("string"), r"\.?0+$", "")
    return F.when(col.isNull(), None).when(
        (col == F.floor(col)) & (F.abs(col) < 1e15), col.cast("bigint").cast("string")
    ).when(text.contains("E") & (plain.try_cast("double") == col), plain).otherwise(text)


def ts_text(col: Column) -> Column:
    return F.date_format(col, "yyyy-MM-dd HH:mm:ss")


def first_live(arr: Column, pred=None) -> Column:
    """First element of an array of structs that is not voided (and matches ``pred``)."""
    if pred is None:
        kept = F.filter(arr, lambda x: ~F.coalesce(x["voided"], F.lit(False)))
    else:
        kept = F.filter(arr, lambda x: ~F.coalesce(x["voided"], F.lit(False)) & pred(x))
    return F.get(kept, 0)


def preferred_live_name(names: Column) -> Column:
    """The live name marked preferred, else the first live name."""
    live_names = F.filter(names, lambda x: ~F.coalesce(x["voided"], F.lit(False)))
    preferred = F.get(F.filter(live_names, lambda x: F.coalesce(x["preferred"], F.lit(False))), 0)
    return F.coalesce(preferred, F.get(live_names, 0))


def join_name_parts(*parts: Column) -> Column:
    """Trimmed parts joined by one space, null or blank parts skipped; null when none."""
    joined = F.concat_ws(" ", *[blank_to_null(p) for p in parts])
    return F.when(joined != "", joined)


def full_name(names: Column, middle: bool = True) -> Column:
    n = preferred_live_name(names)
    parts = [n["given_name"], n["middle_name"], n["family_name"]] if middle else [
        n["given_name"], n["family_name"]]
    return join_name_parts(*parts)


def hospital_number(identifiers: Column, trim: bool = True) -> Column:
    """The first live identifier of type ``Hospital number``."""
    ident = first_live(identifiers, lambda x: x["identifier_type"] == "Hospital number")["identifier"]
    return F.trim(ident) if trim else ident


def clean_identifier(col: Column) -> Column:
    return F.upper(F.trim(col))
