"""Defaults and small column helpers shared by the jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The reporting instant used when a caller gives none.
DEFAULT_AS_OF = dt.datetime(2026, 6, 15, 12, 0, 0)

# Role names as they appear in staff.roles, in the order that decides a position.
MANAGER = "Manager"
ACCOUNTANT = "Accountant"
CLEANER = "Cleaning Personnel"
SECURITY = "Security"


def position(roles: Column | str = "roles") -> Column:
    """The first of Manager, Accountant, Cleaning Personnel held, else Security."""
    r = F.col(roles) if isinstance(roles, str) else roles
    return (F.when(F.array_contains(r, MANAGER), F.lit(MANAGER))
            .when(F.array_contains(r, ACCOUNTANT), F.lit(ACCOUNTANT))
            .when(F.array_contains(r, CLEANER), F.lit(CLEANER))
            .otherwise(F.lit(SECURITY)))


def bill_total(lines: Column | str = "lines") -> Column:
    """Sum of line amounts of one bill, computed inside the row (null when no amount)."""
    arr = F.col(lines) if isinstance(lines, str) else lines
    amounts = F.filter(F.transform(arr, lambda l: l["amount"]), lambda a: a.isNotNull())
    return F.when(F.size(amounts) > 0,
                  F.aggregate(amounts, F.lit(0).cast("decimal(29,4)"),
                              lambda acc, a: (acc + a).cast("decimal(29,4)")))


def sum_or_zero(values: Column) -> Column:
    """Sum of the non-null decimals of an array column, 0 when there are none."""
    kept = F.filter(values, lambda a: a.isNotNull())
    return F.aggregate(kept, F.lit(0).cast("decimal(29,4)"), lambda acc, a: (acc + a).cast("decimal(29,4)"))


def distinct_ids(actions: Column | str) -> Column:
    """Distinct non-null action ids of an action list, ascending."""
    arr = F.col(actions) if isinstance(actions, str) else actions
    return F.array_sort(F.array_distinct(F.filter(F.transform(arr, lambda a: a["action_id"]),
                                                  lambda x: x.isNotNull())))


def minus_months(t: dt.datetime, months: int) -> dt.datetime:
    """Calendar month arithmetic on a parameter, clipping the day to the month's end."""
    import calendar
    total = t.year * 12 + (t.month - 1) - months
    year, month = divmod(total, 12)
    day = min(t.day, calendar.monthrange(year, month + 1)[1])
    return t.replace(year=year, month=month + 1, day=day)


def check_window(start: dt.datetime, end: dt.datetime) -> None:
    if start > end:
        raise ValueError(f"window start {start} is after its end {end}")
