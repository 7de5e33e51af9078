"""Reading what others deliver: families of tables and exported text files."""

from __future__ import annotations

import datetime as dt

import pytest
from tidepool.sources.storage import new_work_dir
from tidepool.sources.tables import find_tables, read_table_family


def test_all_tables_of_a_folder_are_read_from_a_date_on(spark):
    folder = new_work_dir(spark, "family")
    rows = [("007", 1, "2025-10-31"), ("007", 2, "2025-11-01"), (" A b/c%", 3, "2025-11-02"), ("late", 4, "2025-10-01")]
    df = spark.createDataFrame(rows, "source string, n int, day string").selectExpr("source", "n", "date(day) AS day")
    df.write.partitionBy("source", "day").parquet(folder)
    assert set(find_tables(spark, folder, "source=")) == {"007", " A b/c%", "late"}

    read = read_table_family(spark, folder, "2025-11-01", "day", "source=", {"n": None})
    assert {(r["source"], r["n"], r["day"]) for r in read.collect()} == {
        ("007", 2, dt.date(2025, 11, 1)), (" A b/c%", 3, dt.date(2025, 11, 2))}
    plan = read._jdf.queryExecution().executedPlan().toString()
    assert plan.count("PartitionFilters: [isnotnull(day") == 3  # older dates are not opened
    with pytest.raises(ValueError, match="lacks required columns: m"):
        read_table_family(spark, folder, "2025-11-01", "day", "source=", {"m": None})


# Made-up cells with everything that text files treat specially.
ODD = ['a,b\tc', 'say "hi"', '"', '""', 'back\\slash\\', '\\"', "two\nlines\n", " padded　", "0012", "#REF!", "'", "\\N", "null"]
