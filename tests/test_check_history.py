"""The history of checks equals the report over the rows landed by each day, and old rows aren't needed again."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from riverbed.operators.checks import ACCEPTED_VALUES, NOT_NULL, UNIQUE, Check, failures_over_time
from riverbed.plans.check_history import DATED_SUITE, EVIDENCE, check_history
from riverbed.plans.quality import DATA_TEST_REPORT_SQL
from riverbed.sources.tables import read_table


def reports_by_day(folder, customers, every):
    """The report's reference SQL over only the rows landed by a day, for some days and the last."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW raw_customers AS SELECT * FROM '{customers}'")
    landed = {n: f"CAST(timezone('UTC', {e.stamp}) AS DATE)" for n, e in EVIDENCE.items()}
    path = lambda n: os.path.join(folder, f"{n}.parquet")
    days = [d for d, in con.execute(" UNION ".join(f"SELECT {day} AS d FROM '{path(n)}'" for n, day in landed.items()) + " ORDER BY d").fetchall()]
    for day in days[::every] + days[-1:]:
        for n, landing_day in landed.items():
            con.execute(f"CREATE OR REPLACE TEMP TABLE {n} AS SELECT * FROM '{path(n)}' WHERE {landing_day} <= DATE '{day}'")
        yield day, len(days), {tuple(r) for r in con.execute(DATA_TEST_REPORT_SQL).fetchall() if r[0] != "customer_summary"}


def by_day(report):
    found = {}
    for r in report.collect():
        found.setdefault(r["load_date"], []).append(tuple(r)[1:])
    return found


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_each_day_equals_the_report_over_rows_landed_by_then(spark, data_dir, scratch, folder):
    path = os.path.join(data_dir, folder)
    found = by_day(check_history(spark, scratch, {n: read_table(spark, path, n) for n in EVIDENCE}))
    failing = 0
    for day, count, want in reports_by_day(path, os.path.join(path, "raw_customers.parquet"), 12):
        assert len(found) == count and len(found[day]) == len(DATED_SUITE) == 45
        assert set(found[day]) == want, (day, set(found[day]) ^ want)
        failing += sum(r[-1] == "fail" for r in want)
    assert failing or folder != "odd"  # that copy of the tables holds rows that fail


def test_later_runs_need_no_old_rows(spark, data_dir, scratch):
    landings = {n: read_table(spark, os.path.join(data_dir, "odd"), n) for n in EVIDENCE}
    between = lambda low, high: {n: df.where(F.col(EVIDENCE[n].stamp).between(low, high)) for n, df in landings.items()}
    check_history(spark, f"{scratch}/steps", between("2024-01-01", "2024-05-01"))
    check_history(spark, f"{scratch}/steps", between("2024-05-01", "2024-09-10"))
    found = check_history(spark, f"{scratch}/steps", between("2024-09-09", "2026-01-01"))
    assert by_day(found).keys() == by_day(check_history(spark, f"{scratch}/whole", landings)).keys()
    whole = check_history(spark, f"{scratch}/whole", landings)  # again: nothing new, nothing changes
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, whole.collect()))


def test_empty_landings_give_no_days(spark, data_dir, scratch):
    landings = {n: read_table(spark, os.path.join(data_dir, "odd"), n).limit(0) for n in EVIDENCE}
    assert check_history(spark, scratch, landings).count() == 0


def test_failures_rise_and_fall_with_the_rows(spark):
    rows = [(1, "a", "2024-01-01", None), (1, "b", "2024-01-02", "2024-01-03"), (None, "b", "2024-01-02", "2024-01-04"), (2, None, "2024-01-03", None)]
    table = spark.createDataFrame(rows, "id long, label string, since string, until string").withColumns({c: F.col(c).cast("date") for c in ("since", "until")})
    days = spark.range(1, 5).select(F.make_date(F.lit(2024), F.lit(1), F.col("id").cast("int")).alias("load_date"))
    checks = [Check("t", "id", NOT_NULL), Check("t", "id", UNIQUE), Check("t", "label", ACCEPTED_VALUES, ("a",))]
    found = {(r["load_date"].day, r["check_name"]): r["failures"] for r in failures_over_time({"t": table}, checks, days).collect()}
    series = {kind: [found[day, kind] for day in range(1, 5)] for kind in (NOT_NULL, UNIQUE, ACCEPTED_VALUES)}
    assert series == {NOT_NULL: [0, 1, 1, 0], UNIQUE: [0, 1, 0, 0], ACCEPTED_VALUES: [0, 1, 1, 0]}
