"""Delivered files come back with every value as it was written."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tablesmith.plans.loads import delivered_purchases
from tablesmith.session import new_work_dir
from tablesmith.sources.tables import PURCHASES_SCHEMA
from tablesmith.sources.writers import CSV_DELIVERY, write_table

#: Texts made up to break a careless reader.
TEXTS = [None, "", " ", " a ", '"', '""', 'say "hi", twice', "a\\", '\\"', "one\ntwo", "one\r\ntwo", "\u0001", "null", "zażółć 語", "a,b", "'", "#x"]
AT = dt.datetime(2025, 1, 2, 3, 4, 5, 678901, tzinfo=dt.timezone.utc)


def purchase(i: int, text: str | None) -> tuple:
    return (i, None, text or "", text, Decimal("1.50"), 2, "EUR", text, AT, "returned" if i % 2 else "Returned", AT)


@pytest.mark.parametrize("fmt", ["csv", "json", "orc"])
def test_values_survive(spark, fmt):
    rows = [purchase(i, t) for i, t in enumerate(TEXTS)] * 2
    table = spark.createDataFrame(rows, PURCHASES_SCHEMA)
    path = new_work_dir(spark, "delivery")
    write_table(table.select(*table.columns[::-1]), path, fmt=fmt, options=CSV_DELIVERY if fmt == "csv" else None)
    got = delivered_purchases(spark, {fmt: path}, {})
    assert got.columns == [*PURCHASES_SCHEMA.names, "source_format"]
    assert got.drop("source_format").exceptAll(table).count() == 0 and got.count() == len(rows)
    renamed = delivered_purchases(spark, {fmt: path}, {"returned": "reversed"})
    assert {r["status"] for r in renamed.select("status").distinct().collect()} == {"reversed", "Returned"}


def test_empty_and_incomplete_files(spark):
    table = spark.createDataFrame([], PURCHASES_SCHEMA)
    path = new_work_dir(spark, "delivery")
    write_table(table, f"{path}/none", fmt="csv", options=CSV_DELIVERY)
    assert delivered_purchases(spark, {"csv": f"{path}/none"}, {}).count() == 0
    write_table(spark.createDataFrame([purchase(1, "a")], PURCHASES_SCHEMA).drop("sku"), f"{path}/less", fmt="csv", options=CSV_DELIVERY)
    with pytest.raises(ValueError, match="sku"):
        delivered_purchases(spark, {"csv": f"{path}/less"}, {})
