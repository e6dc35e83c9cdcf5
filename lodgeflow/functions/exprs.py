"""Native Column expressions for the domain's scalar rules.

All of them stay inside whole-stage codegen; none is a Python UDF.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts(value: str | _dt.datetime | Column) -> Column:
    """A zone-free timestamp literal (or pass a Column through).

    Built from text, so the session time zone never shifts it (a Python
    datetime literal would pass through the session zone first).
    """
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def full_name(first: Column | str, middle: Column | str, last: Column | str) -> Column:
    """First name, a space, the middle name and a space when present, then the last name.

    Null when the first or last name is null; nothing is trimmed.
    """
    first, middle, last = _col(first), _col(middle), _col(last)
    return F.concat(first, F.lit(" "), F.coalesce(F.concat(middle, F.lit(" ")), F.lit("")), last)


def age_at(birth: Column | str, as_of: Column | str) -> Column:
    """Whole years from ``birth`` to ``as_of``.

    Year difference, minus one when the as-of month and day come before the
    birth month and day; someone born on 29 February ages on 1 March in
    non-leap years. Null birth date gives null.
    """
    birth, as_of = _col(birth), _col(as_of)
    before = (F.month(as_of) * 100 + F.dayofmonth(as_of)) < (F.month(birth) * 100 + F.dayofmonth(birth))
    return (F.year(as_of) - F.year(birth) - F.when(before, 1).otherwise(0)).cast("int")


def room_label(branch: Column | str, room: Column | str) -> Column:
    """Branch number then room number, both in decimal without padding (10, 306 -> '10306')."""
    return F.concat(_col(branch).cast("string"), _col(room).cast("string"))


def room_floor(room: Column | str) -> Column:
    """First digit of the room number written in decimal (1009 -> 1)."""
    return F.substring(_col(room).cast("string"), 1, 1).cast("int")


def sunday_week(t: Column | str) -> Column:
    """Week of the year where weeks start on Sunday and 1 January is in week 1.

    2019-01-05 is week 1, 2019-01-06 week 2, 2019-12-31 week 53.
    """
    t = _col(t)
    return ((F.dayofyear(t) + F.dayofweek(F.trunc(F.to_date(t), "year")) - 2) / 7).cast("int") + 1


def _day_number(t: Column) -> Column:
    return F.datediff(F.to_date(t), F.lit(_dt.date(1970, 1, 1)))


def _hour_number(t: Column) -> Column:
    return _day_number(t).cast("long") * 24 + F.hour(t)


def day_boundaries(start: Column | str, end: Column | str) -> Column:
    """Midnights crossed from ``start`` to ``end`` (difference of their dates)."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def month_boundaries(start: Column | str, end: Column | str) -> Column:
    """Month boundaries crossed: (year*12+month) of end minus that of start."""
    start, end = _col(start), _col(end)
    return ((F.year(end) * 12 + F.month(end)) - (F.year(start) * 12 + F.month(start))).cast("int")


def hour_boundaries(start: Column | str, end: Column | str) -> Column:
    """Hour boundaries crossed (10:59 to 11:01 is 1), computed from wall-clock fields."""
    start, end = _col(start), _col(end)
    return _hour_number(end) - _hour_number(start)


def minute_boundaries(start: Column | str, end: Column | str) -> Column:
    """Minute boundaries crossed, computed from wall-clock fields."""
    start, end = _col(start), _col(end)
    return (_hour_number(end) * 60 + F.minute(end)) - (_hour_number(start) * 60 + F.minute(start))


def code(c: Column | str) -> Column:
    """A one-letter code compared after trimming, ignoring case."""
    return F.upper(F.trim(_col(c)))


def norm_text(c: Column | str) -> Column:
    """Free text compared and reported trimmed and in lower case."""
    return F.lower(F.trim(_col(c)))


def entry_supply(entries_supply: Column | str = "supply_number",
                 returning: Column | str = "returning_supply_number") -> Column:
    """A ledger entry's supply: supply_number, else returning_supply_number."""
    return F.coalesce(_col(entries_supply), _col(returning))
