"""The daily rebuild of reports: one state of the tables, and no work lost or repeated by a stop."""

import pytest

from lodgeflow.plans.refresh import refresh_reports
from lodgeflow.sources.tables import TABLE_NAMES, Tables


def test_a_stopped_refresh_goes_on_from_the_same_state(spark, tmp_path):
    for name in TABLE_NAMES:
        spark.range(3).write.parquet(f"{tmp_path}/tables/{name}.parquet")
    built = []

    def count(name, fail=False):
        def build(t):
            if fail:
                raise RuntimeError("stopped by the test")
            built.append(name)
            return t.staff.groupBy().count()
        return build

    folder = f"{tmp_path}/day"
    open_tables = lambda: Tables(spark, f"{tmp_path}/tables")
    with pytest.raises(RuntimeError):
        refresh_reports(open_tables(), {"a": count("a"), "b": count("b", fail=True)}, folder)
    spark.range(5).write.mode("append").parquet(f"{tmp_path}/tables/staff.parquet")
    for _ in range(2):
        out = refresh_reports(open_tables(), {"a": count("a"), "b": count("b")}, folder).collect()
        assert [r["report"] for r in out] == ["a", "b"]
        assert [spark.read.parquet(r["path"]).first()[0] for r in out] == [3, 3]
    assert built == ["a", "b"]
