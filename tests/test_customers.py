"""Customer and sales jobs on built rows, and what their plans read."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tablesmith.operators.components import components
from tablesmith.plans import customers, sales, staff
from tablesmith.session import new_work_dir


@pytest.mark.parametrize(
    "notes,expected,count",
    [
        (None, None, 0),
        ("", "", 0),
        # Addresses and numbers are made up for the test.
        ("mail a@b.example, or x", "mail ***REDACTED*** or x", 1),
        ("<a@b><c@d>  @", "***REDACTED***  ***REDACTED***", 2),
        ("call +1 555-123-4567 or (555) 123-4567.", "call ***REDACTED*** or ***REDACTED***.", 2),
        ("5551234567x5551234567", "***REDACTED***x***REDACTED***", 2),
        ("55512345678 and 1555-123-4567", "55512345678 and 1555-123-4567", 0),
        ("111 555 123 4567", "111 ***REDACTED***", 1),
        ("5+1 555 123 4567", "5***REDACTED***", 1),
    ],
)
def test_notes_lose_contacts_only(spark, notes, expected, count):
    once = staff.redact_contacts(spark.createDataFrame([(notes,)], "notes string"), "notes")
    row = once.first()
    assert (row.notes_redacted, row.redactions) == (expected, count)
    assert staff.redact_contacts(once.select(F.col("notes_redacted").alias("notes")), "notes").first().redactions == 0


def test_standard_contacts_are_stable(spark, tmp_path):
    rows = [(1, " Ana  \t Li ", " A@B.example ", "+1 (555) 123-4567", "us", " VIP "), (2, "N/A", "a@b@c", "123", "Unknown", None)]
    columns = "member_id long, full_name string, email string, phone string, country string, segment string"
    spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/one/members.parquet")
    once = customers.member_standard_contacts(spark, f"{tmp_path}/one")
    found = {tuple(r) for r in once.collect()}
    assert found == {(1, "Ana Li", "a@b.example", "+15551234567", "US", "vip"), (2, None, None, None, None, None)}
    once.write.parquet(f"{tmp_path}/two/members.parquet")
    assert {tuple(r) for r in customers.member_standard_contacts(spark, f"{tmp_path}/two").collect()} == found


def test_long_chain_is_one_component(spark):
    chain = spark.range(1, 300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = components(chain).collect()
    assert len(found) == 300 and {r.component for r in found} == {1}


def test_month_ends_read_only_their_partitions(spark):
    work = new_work_dir(spark, "month-ends")
    spark.range(90).select(F.col("id").alias("purchase_id"), F.lit(1).cast("decimal(21,2)").alias("amount"),
                           F.date_add(F.lit("2025-01-01").cast("date"), F.col("id").cast("int")).alias("purchase_date")
                           ).write.partitionBy("purchase_date").parquet(f"{work}/sales")
    spark.range(90).select(F.date_add(F.lit("2025-01-01").cast("date"), F.col("id").cast("int")).alias("day")).withColumn(
        "month_end", F.last_day("day")).write.parquet(f"{work}/calendar")
    stored = spark.read.schema("purchase_id long, amount decimal(21,2), purchase_date date").parquet(f"{work}/sales")
    report = sales.month_ends(stored, spark.read.parquet(f"{work}/calendar"))
    assert "dynamicpruning" in report._jdf.queryExecution().executedPlan().toString().lower()
    assert {str(r.purchase_date) for r in report.collect()} == {"2025-01-31", "2025-02-28", "2025-03-31"}


def test_forecast_can_be_replaced(spark):
    day = lambda d: dt.date(2025, 1, d)
    daily = spark.createDataFrame([("A", day(1), 4), ("A", day(4), 8), ("B", day(3), 2)], "sku string, day date, units long")
    mean = {r.sku: (r.days, r.units, r.forecast) for r in sales.forecast_demand(daily, lambda s: float(s.mean())).collect()}
    assert mean == {"A": (4, 12, 3.0), "B": (2, 2, 1.0)}


def test_second_erasure_removes_nothing(spark, odd):
    from tablesmith.sources.tables import load

    erased = load(spark, odd, "members").where("segment = 'student'").select("member_id").distinct()
    for name, (before, after) in customers.erase_members(spark, odd, erased, new_work_dir(spark, "erase")).items():
        assert after.columns == before.columns, name
        if name == "purchases":
            again = customers.without_members(after, erased, [F.col("member_id")])
            assert again.count() == after.count() < before.count()
            assert after.where("member_id is null").count() == before.where("member_id is null").count()


def test_deep_hierarchy_with_cycles(spark):
    """A chain of 1,500 managers settles; cycles and unknown managers are not reached."""
    chain = [(i, i - 1 if i > 1 else None) for i in range(1, 1501)]
    lost = [(2001, 2002), (2002, 2001), (2003, 2003), (2004, 2001), (2005, 9999), (2006, 2005)]
    found = staff.reporting_levels(spark.createDataFrame(chain + lost, "emp_id long, manager_id long")).collect()
    assert {(r.emp_id, r.root_id, r.level) for r in found} == {(i, 1, i - 1) for i in range(1, 1501)}
