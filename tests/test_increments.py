"""Reports refreshed from new files equal those built from whole tables."""

from pyspark.sql import functions as F

from lodgeflow import jobs
from lodgeflow.plans import reports
from lodgeflow.streaming import increments
from tests.oracle import compare_frames


def test_refresh_after_an_append_equals_a_full_rebuild(spark, odd_dir, tmp_path):
    guests, bills, payments = (spark.read.parquet(f"{odd_dir}/{t}.parquet") for t in ("guests", "bills", "payments"))
    paths = {"bills": str(tmp_path / "bills"), "payments": str(tmp_path / "payments")}
    folder, read = str(tmp_path / "state"), []

    def refresh():
        monthly = increments.monthly_payments(spark, paths["bills"], guests, folder)
        return *monthly, increments.account_statements(spark, paths["bills"], paths["payments"], folder)

    # Payments of the second half arrive first, and the other way round.
    for part in (0, 1):
        bills.where(F.col("billing_number") % 2 == part).coalesce(2).write.mode("append").parquet(paths["bills"])
        payments.where(F.col("transaction_number") % 2 == 1 - part).coalesce(2).write.mode("append").parquet(paths["payments"])
        got = refresh()
    compare_frames(got[0], reports.monthly_max_payment(bills, guests))
    compare_frames(got[1], reports.monthly_avg_payment(bills, guests))
    compare_frames(got[2], jobs.account_statements(spark, odd_dir))

    # Only files that no earlier refresh has seen are read.
    def noted(rows):
        read.append(rows.count())
        return rows.select("billing_number")

    for more in (0, 7):
        bills.limit(more).coalesce(1).write.mode("append").parquet(paths["bills"])
        increments.fold_new_files(spark, paths["bills"], str(tmp_path / "noted"), noted)
    assert read[-1] == 7 and sum(read) == bills.count() + 7
