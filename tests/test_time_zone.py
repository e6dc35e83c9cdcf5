"""Results do not depend on the session time zone: stored times carry no zone, and every
instant the jobs build is zone-free."""

from lodgeflow import jobs
from tests.oracle import compare_frames

TIME_JOBS = ["room_status", "expiring_rentals", "customer_profile", "payroll_for_week",
             "recent_customer_rentals", "free_rooms", "rental_service_actions", "employee_details",
             "weekly_supply_usage", "open_rental_periods"]


def test_time_zone_does_not_change_results(spark, small_dir):
    utc = {name: getattr(jobs, name)(spark, small_dir).collect() for name in TIME_JOBS}
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        for name in TIME_JOBS:
            shifted = getattr(jobs, name)(spark, small_dir)
            compare_frames(shifted, spark.createDataFrame(utc[name], shifted.schema))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
