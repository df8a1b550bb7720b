"""Totals below each manager, against walking up from every employee."""

from __future__ import annotations

import random

import pytest

from tablesmith.plans import sales
from tablesmith.plans.staff import reports_below


def walked(rows: list[tuple]) -> dict[int, tuple[int, int]]:
    manager = {e: m for e, _, m in rows}
    below: dict[int, set[int]] = {}
    for start in manager:
        seen, at = set(), manager[start]
        while at in manager and at not in seen:
            seen.add(at)
            below.setdefault(at, set()).add(start)
            at = manager[at]
    pay = {e: s or 0 for e, s, _ in rows}
    return {m: (len(r - {m}), sum(pay[e] for e in r - {m})) for m, r in below.items() if r - {m}}


CHAIN = [(i, i, i - 1 if i else None) for i in range(70)]
RING = [(i, 10, (i + 1) % 9) for i in range(9)]
#: Two cycles, one with a tail longer than itself; someone who manages themself, alone and with a report; a manager who left.
MIXED = [
    (1, 5, 2), (2, None, 1), (3, 7, 1), (4, 1, 3), (5, 1, 4), (6, 1, 5), (7, -3, 6),
    (10, 1, 11), (11, 1, 12), (12, 1, 10), (20, 4, 20), (21, 4, 21), (22, 9, 21), (30, 1, 999), (31, 2, 30), (40, 3, None),
]


def drawn(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    return [(i, rng.randint(-5, 90), rng.choice([None, rng.randint(0, 45), rng.randint(0, max(i - 1, 0))])) for i in range(40)]


@pytest.mark.parametrize("rows", [CHAIN, RING, MIXED, drawn(1), drawn(2), [(1, 1, None)], []], ids=["chain", "ring", "mixed", "drawn1", "drawn2", "one", "none"])
def test_reports_below(spark, rows):
    got = reports_below(spark.createDataFrame(rows, "emp_id long, salary long, manager_id long"))
    assert {r["emp_id"]: (r["all_reports"], r["payroll"]) for r in got.collect()} == walked(rows)


def test_last_touch_parses_each_field_once(spark, sf0001, monkeypatch):
    plan = lambda df: df._jdf.queryExecution().optimizedPlan().toString().lower().replace("_", "")
    stored = []
    monkeypatch.setattr(sales, "store", lambda df, label, store=sales.store: stored.append(plan(df)) or store(df, label))
    report = sales.purchase_last_touch(spark, sf0001)
    assert [p.count("parsejson") for p in stored] == [1]
    assert "parsejson" not in plan(report)
