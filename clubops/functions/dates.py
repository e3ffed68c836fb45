"""Calendar helpers: Spanish month and weekday names, day and month ranges that Parquet can prune."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from clubops.functions.text import as_column

# Month names the desk stores in members.join_month, January first.
MONTH_NAMES = [
    "Enero",
    "Febrero",
    "Marzo",
    "Abril",
    "Mayo",
    "Junio",
    "Julio",
    "Agosto",
    "Septiembre",
    "Octubre",
    "Noviembre",
    "Diciembre",
]

# Lower-case month names of long Spanish dates, January first.
LONG_MONTH_NAMES = [name.lower() for name in MONTH_NAMES]

# Short month names of the activity feed's absolute dates, January first.
SHORT_MONTH_NAMES = ["ene", "feb", "mar", "abr", "may", "jun", "jul", "ago", "sept", "oct", "nov", "dic"]

# Weekday names of long Spanish dates, Monday first.
WEEKDAY_NAMES = ["lunes", "martes", "miércoles", "jueves", "viernes", "sábado", "domingo"]


def _pick(names: list[str], index: Column) -> Column:
    return F.element_at(F.array(*(F.lit(n) for n in names)), index)


def month_name(day: Column | str) -> Column:
    """Spanish month name (Enero ... Diciembre) of a date."""
    return _pick(MONTH_NAMES, F.month(as_column(day)))


def long_spanish_date(day: Column | str) -> Column:
    """`martes, 30 de enero de 2024`."""
    d = as_column(day)
    return F.concat(
        _pick(WEEKDAY_NAMES, F.weekday(d) + 1),
        F.lit(", "),
        F.day(d).cast("string"),
        F.lit(" de "),
        _pick(LONG_MONTH_NAMES, F.month(d)),
        F.lit(" de "),
        F.year(d).cast("string"),
    )


def short_spanish_stamp(ts: Column | str) -> Column:
    """`23 ene, 08:05`: two-digit day, short month, two-digit 24-hour time."""
    t = as_column(ts)
    two = lambda part: F.lpad(part.cast("string"), 2, "0")
    return F.concat(
        two(F.day(t)),
        F.lit(" "),
        _pick(SHORT_MONTH_NAMES, F.month(t)),
        F.lit(", "),
        two(F.hour(t)),
        F.lit(":"),
        two(F.minute(t)),
    )


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def midnight(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day)


def on_day(ts: Column | str, day: str | dt.date) -> Column:
    """`ts` falls on the calendar day: a half-open range, so it is pushed to the Parquet scan."""
    d = as_date(day)
    start = midnight(d)
    return (as_column(ts) >= F.lit(start).cast("timestamp_ntz")) & (
        as_column(ts) < F.lit(start + dt.timedelta(days=1)).cast("timestamp_ntz")
    )


def month_bounds(day: str | dt.date) -> tuple[dt.datetime, dt.datetime]:
    d = as_date(day)
    first = dt.datetime(d.year, d.month, 1)
    nxt = dt.datetime(d.year + (d.month == 12), d.month % 12 + 1, 1)
    return first, nxt


def in_month(ts: Column | str, day: str | dt.date) -> Column:
    """`ts` falls in the calendar month and year of `day`, as a prunable half-open range."""
    first, nxt = month_bounds(day)
    return (as_column(ts) >= F.lit(first).cast("timestamp_ntz")) & (
        as_column(ts) < F.lit(nxt).cast("timestamp_ntz")
    )
