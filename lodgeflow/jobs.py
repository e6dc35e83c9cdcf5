"""Runnable jobs: each takes a SparkSession and the folder holding the operations
tables, and returns the job's result as a DataFrame.

These bind the library functions to stored tables with the standard run
parameters (reporting instant, windows, thresholds). Jobs that write tables
take an output folder as well.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.operators import history
from lodgeflow.operators.intake import commit_intake
from lodgeflow.plans import (audits, cleanup, erasure, followups, identities, intake, lookups, management, planning, refresh, reports,
                             usage, vacancies)
from lodgeflow.plans.common import CLEANER, DEFAULT_AS_OF
from lodgeflow.session import run_folder
from lodgeflow.sources.store import write_new
from lodgeflow.sources.tables import Tables
from lodgeflow.streaming import increments
from lodgeflow.streaming import jobs as streams


def _t(spark: SparkSession, path: str | Tables) -> Tables:
    return path if isinstance(path, Tables) else Tables(spark, path)


def _lowest(df: DataFrame, column: str):
    return df.agg(F.min(column)).scalar()


# Reports

def employee_details(spark: SparkSession, path: str) -> DataFrame:
    return reports.employee_details(_t(spark, path).staff, DEFAULT_AS_OF)


def employee_payroll(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return reports.employee_payroll(t.payments, t.staff)


def customer_profile(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return reports.customer_profile(t.guests, t.rentals, DEFAULT_AS_OF)


def supply_summary(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return reports.supply_summary(t.stock_entries, t.supplies)


def weekly_supply_usage(spark: SparkSession, path: str) -> DataFrame:
    return reports.weekly_supply_usage(_t(spark, path).stock_entries)


def room_status(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return reports.room_status(t.branches, t.rentals, t.reservations, DEFAULT_AS_OF)


def demographic_payments(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return reports.demographic_payments(t.guests, t.bills, DEFAULT_AS_OF)


def monthly_max_payment(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return reports.monthly_max_payment(t.bills, t.guests)


def monthly_avg_payment(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return reports.monthly_avg_payment(t.bills, t.guests)


def monthly_rental_flow(spark: SparkSession, path: str) -> DataFrame:
    return reports.monthly_rental_flow(_t(spark, path).rentals)


def room_service_log(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return reports.room_service_log(t.room_services, t.rentals)


def branch_rental_stats(spark: SparkSession, path: str) -> DataFrame:
    return reports.branch_rental_stats(_t(spark, path).rentals)


def inspection_maintenance(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return reports.inspection_maintenance(t.inspections, t.rentals)


def top_monthly_transactions(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return reports.top_monthly_transactions(t.bills, t.payments, t.rentals, t.guests, n=10)


def rental_supply_usage(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return reports.rental_supply_usage(t.rentals, t.bills, t.stock_entries, t.room_services)


def reservation_details(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return reports.reservation_details(t.reservations, t.guests, t.staff)


def branch_contacts(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return reports.branch_contacts(t.branches, t.staff)


def feedback_status(spark: SparkSession, path: str) -> DataFrame:
    return reports.feedback_status(_t(spark, path).guests)


# Lookups over every key

def last_bill_line(spark: SparkSession, path: str) -> DataFrame:
    return lookups.last_bill_line(_t(spark, path).bills)


def returnable_on_hand(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return lookups.returnable_on_hand(t.stock_entries, t.supplies, t.branches)


def employee_branch(spark: SparkSession, path: str) -> DataFrame:
    return lookups.employee_branch(_t(spark, path).staff)


def branch_accountant(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return lookups.branch_accountant(t.branches, t.staff)


def branches_by_province(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return lookups.branches_by_province(t.branches, t.staff, "Nakhon Lamphun")


def employee_search(spark: SparkSession, path: str) -> DataFrame:
    staff = _t(spark, path).staff
    return lookups.employee_search(staff, DEFAULT_AS_OF, first="%a%",
                                   branch=_lowest(staff, "branch_number"))


def recent_customer_rentals(spark: SparkSession, path: str) -> DataFrame:
    return lookups.recent_customer_rentals(_t(spark, path).rentals, window_end=DEFAULT_AS_OF)


def rental_guests(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return lookups.rental_guests(t.rentals, t.guests, DEFAULT_AS_OF)


def expiring_rentals(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return lookups.expiring_rentals(t.rentals, t.guests, window_start=DEFAULT_AS_OF)


def free_rooms(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return lookups.free_rooms(t.branches, t.rentals, t.reservations, window_start=DEFAULT_AS_OF)


def customer_rentals(spark: SparkSession, path: str) -> DataFrame:
    return lookups.customer_rentals(_t(spark, path).rentals)


def rental_service_actions(spark: SparkSession, path: str) -> DataFrame:
    return lookups.rental_service_actions(_t(spark, path).room_services)


def branch_top_wage(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return lookups.branch_top_wage(t.payments, t.staff, t.branches)


def bill_payments(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return lookups.bill_payments(t.bills, t.payments)


# Follow-up queries

def payroll_for_week(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return followups.payroll_for_week(t.payments, t.staff, _lowest(t.staff, "branch_number"),
                                      year=2025, week=10)


def recently_departed(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    lowest_three = (t.rentals.select("branch_number").distinct().orderBy("branch_number").limit(3)
                    .agg(F.collect_list("branch_number")).scalar())
    return followups.recently_departed(t.guests, t.rentals, lowest_three, DEFAULT_AS_OF, months=4)


def nationality_avg_of_max(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return followups.nationality_avg_of_max(t.bills, t.guests, 2022, 2025)


def nationality_avg_of_avg(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return followups.nationality_avg_of_avg(t.bills, t.guests, 2022, 2025)


def available_rooms_now(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return followups.available_rooms_now(t.branches, t.rentals, t.reservations,
                                         _lowest(t.branches, "branch_number"), DEFAULT_AS_OF)


def role_roster(spark: SparkSession, path: str) -> DataFrame:
    return followups.role_roster(_t(spark, path).staff, CLEANER)


# Cleanup and enrichment

def backfill_maintenance_requester(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    tasks = write_new(cleanup.backfill_maintenance_requester(t.inspections, t.staff), run_folder(spark, "requesters"))
    write_new(tasks.where("violation"), run_folder(spark, "requester_violations"))
    return tasks


def cap_customer_phones(spark: SparkSession, path: str) -> DataFrame:
    return cleanup.cap_customer_phones(_t(spark, path).guests, k=3)


def cap_employee_phones(spark: SparkSession, path: str) -> DataFrame:
    return cleanup.cap_employee_phones(_t(spark, path).staff, k=3)


def conform_schema(spark: SparkSession, path: str) -> DataFrame:
    readings = _t(spark, path).meter_readings
    widened = cleanup.conform_schema(readings, cleanup.meter_readings_v2_schema(readings))
    return write_new(widened, run_folder(spark, "meter_readings"))


def relabel_entry_sample(spark: SparkSession, path: str) -> DataFrame:
    return cleanup.relabel_entry_sample(_t(spark, path).stock_entries, percent=54, seed=42)


def repair_entry_quantities(spark: SparkSession, path: str) -> DataFrame:
    return (cleanup.repair_entry_quantities(_t(spark, path).stock_entries, fill=5)
            .select("entry_number", "quantity"))


def realign_transaction_times(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return (cleanup.realign_transaction_times(t.payments, t.bills)
            .select("transaction_number", "paid_time", "created_time", "modified_time"))


def sync_inspection_rooms(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return (cleanup.sync_inspection_rooms(t.inspections, t.rentals)
            .select("inspection_number", "branch_number", "room_number"))


def remap_maintenance_categories(spark: SparkSession, path: str) -> DataFrame:
    return (cleanup.remap_maintenance_categories(_t(spark, path).inspections)
            .select("maintenance_number", "category"))


def recompute_rental_ends(spark: SparkSession, path: str) -> DataFrame:
    return cleanup.recompute_rental_ends(_t(spark, path).rentals).select("rental_number", "end_time")


def label_ages(spark: SparkSession, path: str) -> DataFrame:
    return (cleanup.label_ages(_t(spark, path).guests, DEFAULT_AS_OF)
            .select("customer_num", "birth_date", "age"))


def label_names_and_rooms(spark: SparkSession, path: str) -> DataFrame:
    return cleanup.label_names_and_rooms(_t(spark, path).reservations)


# Audits

def audit_accountant_coverage(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return audits.audit_accountant_coverage(t.branches, t.staff)


def audit_phone_counts(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return audits.audit_phone_counts(t.guests, t.staff, k=3)


def audit_withdrawn_totals(spark: SparkSession, path: str) -> DataFrame:
    return audits.audit_withdrawn_totals(_t(spark, path).stock_entries)


def audit_entry_types(spark: SparkSession, path: str) -> DataFrame:
    return audits.audit_entry_types(_t(spark, path).stock_entries)


def audit_transaction_years(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return audits.audit_transaction_years(t.payments, t.bills)


def audit_inspection_rooms(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return audits.audit_inspection_rooms(t.inspections, t.rentals)


def audit_maintenance_categories(spark: SparkSession, path: str) -> DataFrame:
    return audits.audit_maintenance_categories(_t(spark, path).inspections)


def audit_constraints(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return audits.audit_constraints(t.branches, t.bills, t.stock_entries, t.rentals, t.guests,
                                    t.payments, t.inspections)


# Intake over whole tables

def open_rental_periods(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    result = intake.open_rental_periods(t.rentals, t.bills, t.staff)
    return commit_intake(result, run_folder(spark, "open_rental_periods"), "open_rental_periods", "1").outcome


# Streams (each run keeps its checkpoint and output under the shared checkpoint folder)

def rental_period_stream(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    run = run_folder(spark, "rental_period_stream")
    return streams.rental_period_stream(spark, f"{t.root}/rentals*.parquet", t.path("rentals"), t.staff,
                                        t.bills, f"{run}/checkpoint", f"{run}/out")


def stock_on_hand_stream(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    run = run_folder(spark, "stock_on_hand_stream")
    return streams.stock_on_hand_stream(spark, f"{t.root}/stock_entries*.parquet",
                                        t.path("stock_entries"), f"{run}/checkpoint", f"{run}/out")


def utility_billing_stream(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    run = run_folder(spark, "utility_billing_stream")
    return streams.utility_billing_stream(spark, f"{t.root}/meter_readings*.parquet",
                                          t.path("meter_readings"), t.rentals,
                                          f"{run}/checkpoint", f"{run}/out", 8.0, 22.0, bills=t.bills)


def account_statements(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return increments.account_statements(spark, f"{t.root}/bills*.parquet", f"{t.root}/payments*.parquet",
                                         run_folder(spark, "account_statements"))


# Guests, rooms and contacts over time

def guest_identities(spark: SparkSession, path: str) -> DataFrame:
    return identities.guest_identities(_t(spark, path).guests)


def vacancy_calendar(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return vacancies.vacancy_calendar(t.branches, t.rentals, t.reservations)


def contact_history(spark: SparkSession, path: str) -> DataFrame:
    """Every contact that customers ever booked with and when it was valid, stored so that later bookings can be added."""
    said = _t(spark, path).reservations.withColumn("booking_contact", F.trim("booking_contact"))
    return history.record(said.where("customer_num is not null"), run_folder(spark, "contact_history"), 0,
                          "customer_num", ["booking_contact"], "created_time", "reservation_number")


def erase_old_guests(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return erasure.erase_old_guests(t.guests, t.reservations, t.rentals, run_folder(spark, "erase_old_guests"))


# Planning

def assign_rooms(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return planning.assign_rooms(t.reservations, t.branches)


def arrivals_forecast(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return planning.arrivals_forecast(t.branches, t.rentals, t.reservations, dt.datetime(2026, 6, 14))


# Usage

def monthly_utility_usage(spark: SparkSession, path: str) -> DataFrame:
    return usage.monthly_utility_usage(_t(spark, path).meter_readings)


def overdue_returns(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return usage.overdue_returns(t.stock_entries, t.supplies).select(
        "entry_number", "branch_number", "supply_number", "quantity", "due_time", "on_time", "late", "still_out")


# Added reports

def branch_occupancy(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return reports.branch_occupancy(t.branches, t.rentals)


def overdue_bills(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return reports.overdue_bills(t.bills, t.rentals, t.guests, DEFAULT_AS_OF, days=30)


# Management reports

def supply_reorder(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return management.supply_reorder(t.stock_entries, t.supplies, threshold=20)


def weekly_stock_levels(spark: SparkSession, path: str) -> DataFrame:
    return management.weekly_stock_levels(_t(spark, path).stock_entries)


def shift_coverage(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return management.shift_coverage(t.branches, t.staff)


def damage_costs(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return management.damage_costs(t.inspections, t.bills)


def branch_feedback(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return management.branch_feedback(t.guests, t.rentals, t.branches)


def booking_conflicts(spark: SparkSession, path: str) -> DataFrame:
    return management.booking_conflicts(_t(spark, path).reservations)


def branch_profit(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return management.branch_profit(t.payments, t.bills, t.rentals, t.staff, t.stock_entries, t.supplies)


def payment_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return management.payment_reconciliation(t.payments, t.bills)


def move_out_settlement(spark: SparkSession, path: str) -> DataFrame:
    t = _t(spark, path)
    return management.move_out_settlement(t.rentals, t.bills, t.inspections, DEFAULT_AS_OF)


DAILY_REPORTS = (
    employee_details, employee_payroll, customer_profile, supply_summary, weekly_supply_usage, room_status,
    demographic_payments, monthly_max_payment, monthly_avg_payment, monthly_rental_flow, room_service_log,
    branch_rental_stats, inspection_maintenance, top_monthly_transactions, rental_supply_usage, reservation_details,
    branch_contacts, feedback_status, branch_occupancy, overdue_bills, supply_reorder, weekly_stock_levels,
    shift_coverage, damage_costs, branch_feedback, booking_conflicts, branch_profit, payment_reconciliation,
    move_out_settlement,
)


def report_refresh(spark: SparkSession, path: str) -> DataFrame:
    """Rebuilds all daily reports from one state of the tables and publishes them together."""
    builds = {job.__name__: lambda t, job=job: job(spark, t) for job in DAILY_REPORTS}
    return refresh.refresh_reports(_t(spark, path), builds, run_folder(spark, "report_refresh")).select("report", "rows")
