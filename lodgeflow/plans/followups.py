"""Queries built on the reports: filters and second-level aggregates of them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeflow.functions import full_name, room_label, sunday_week, ts
from lodgeflow.plans.common import DEFAULT_AS_OF, minus_months
from lodgeflow.plans.reports import (customer_rental_summary, employee_payroll,
                                     monthly_avg_payment, monthly_max_payment, room_status)


def payroll_for_week(payments: DataFrame, staff: DataFrame, branch: int | Column,
                     year: int, week: int) -> DataFrame:
    """Wage payments of one branch's employees within one Sunday-start week of a year.

    The year is also stated as a paid_time range so the filter reaches the
    Parquet scan.
    """
    lo, hi = dt.datetime(year, 1, 1), dt.datetime(year + 1, 1, 1)
    p = payments.where((F.col("paid_time") >= ts(lo)) & (F.col("paid_time") < ts(hi)))
    return (employee_payroll(p, staff)
            .where((F.col("branch_number") == branch) & (sunday_week("paid_time") == week)))


def recently_departed(guests: DataFrame, rentals: DataFrame, branches: list[int] | Column,
                      as_of: dt.datetime = DEFAULT_AS_OF, months: int = 4) -> DataFrame:
    """Customers whose last stay ended within ``months`` before ``as_of`` at the given
    branches, newest first."""
    lo, hi = ts(minus_months(as_of, months)), ts(as_of)
    last = customer_rental_summary(rentals, as_of).select(
        "customer_num", F.col("last.rental_number").alias("last_rental_number"),
        F.col("last.last_end").alias("last_end"), F.col("last.branch_number").alias("branch_number"))
    in_branches = (F.col("branch_number").isin(list(branches)) if isinstance(branches, (list, tuple))
                   else F.array_contains(branches, F.col("branch_number")))
    hit = last.where(in_branches & (F.col("last_end") >= lo) & (F.col("last_end") <= hi))
    names = guests.select("customer_num",
                          full_name("first_name", "middle_name", "last_name").alias("full_name"))
    return (hit.join(names, "customer_num")
            .select("customer_num", "full_name", "last_rental_number", "last_end", "branch_number")
            .orderBy(F.col("last_end").desc(), F.col("customer_num").asc()))


def nationality_avg_of_max(bills: DataFrame, guests: DataFrame, y0: int, y1: int) -> DataFrame:
    """Per nationality, the mean over months of the largest monthly amount on one bill."""
    m = monthly_max_payment(bills, guests).where(F.col("year").between(y0, y1))
    return m.groupBy("nationality").agg(
        F.avg(F.col("max_billed").cast("double")).alias("avg_of_max"),
        F.count(F.lit(1)).alias("months"))


def nationality_avg_of_avg(bills: DataFrame, guests: DataFrame, y0: int, y1: int) -> DataFrame:
    """Per nationality, the unweighted mean over months of the monthly mean amount per bill."""
    m = monthly_avg_payment(bills, guests).where(F.col("year").between(y0, y1))
    return m.groupBy("nationality").agg(
        F.avg("avg_billed").alias("avg_of_avg"), F.count(F.lit(1)).alias("months"))


def available_rooms_now(branches: DataFrame, rentals: DataFrame, reservations: DataFrame,
                        branch: int | Column, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Rooms of one branch that are both free and unreserved at ``as_of``, by room number."""
    s = room_status(branches.where(F.col("branch_number") == branch), rentals, reservations, as_of)
    return (s.where((F.col("occupancy") == "Free") & (F.col("reservation") == "Not Reserved"))
            .select("room_number", room_label("branch_number", "room_number").alias("room_label"),
                    "room_floor", "room_size")
            .orderBy("room_number"))


def role_roster(staff: DataFrame, role: str) -> DataFrame:
    """Full employee records of everyone holding ``role`` exactly."""
    return staff.where(F.array_contains("roles", role)).select(
        "employee_num", "first_name", "middle_name", "last_name", "birth_date", "gender",
        "daily_wage", "citizen_id", "email", "branch_number")
