"""Sessions and abandoned carts over made-up events that arrive in any order, against plain loops."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tablesmith.session import new_work_dir, path_exists
from tablesmith.sources.tables import ACTIVITY_SCHEMA
from tablesmith.streaming.batches import BatchLog, FirstArrivals
from tablesmith.streaming.carts import abandoned_carts

START = dt.datetime(2025, 1, 1)


def arrive(spark, source, events):
    """Write ``(event_id, minute, user_id, event_type)`` rows as one new file."""
    rows = [(i, START + dt.timedelta(minutes=m), START, u, kind, None, None, None) for i, m, u, kind in events]
    spark.createDataFrame(rows, ACTIVITY_SCHEMA).coalesce(1).write.mode("append").parquet(source)


def plain_sessions(events, gap=5):
    out, last = [], {}
    for _, minute, user, _ in sorted({e for e in events if e[2] is not None}, key=lambda e: (e[2], e[1])):
        if user in last and minute - last[user][2] <= gap:
            last[user][2] = minute
            last[user][3] += 1
        else:
            last[user] = [user, minute, minute, 1]
            out.append(last[user])
    return {(u, START + dt.timedelta(minutes=a), START + dt.timedelta(minutes=b + gap), n) for u, a, b, n in out}


@pytest.fixture
def work(spark):
    return new_work_dir(spark, "stream-sessions")


def test_replayed_batches_find_the_same_new_rows(spark, work):
    seen = FirstArrivals(spark, f"{work}/seen", "id")
    for n, ids, new in [(0, [1, 1, None], [None, 1]), (1, [1, 2, None], [2]), (1, [1, 2, None], [2]), (2, [2, 3, 3], [3])]:
        batch = spark.createDataFrame([(i, "x") for i in ids], "id bigint, v string")
        assert sorted((r.id for r in seen.of(batch, n).collect()), key=str) == sorted(new, key=str)


def plain_carts(events):
    events = set(events)
    latest = max(e[1] for e in events)
    day = 24 * 60
    bought = [(u, m) for _, m, u, kind in events if kind.strip().lower() == "purchase"]
    return {i for i, m, u, kind in events if kind.strip().lower() == "add_to_cart" and u is not None and m + day <= latest and not any(u == v and m <= t <= m + day for v, t in bought)}


def test_abandoned_carts(spark, work):
    rng = random.Random(9)
    kinds = ["add_to_cart", " Add_To_Cart", "purchase", "view", "view"]
    events = [(i, rng.randint(0, 9 * 1440), rng.choice([*range(30), None]), rng.choice(kinds)) for i in range(700)]
    events += [(1000, 0, 50, "add_to_cart"), (1001, 1440, 50, "purchase"), (1002, 0, 51, "add_to_cart"), (1003, 1441, 51, "purchase"), (1004, 9 * 1440, None, "view")]
    rng.shuffle(events)
    seen, ever = [], set()
    for part in range(3):
        arrive(spark, f"{work}/in", events[part::3] + events[:9])
        seen += events[part::3] + events[:9]
        found = {r.event_id for r in abandoned_carts(spark, f"{work}/in", f"{work}/out", f"{work}/ck", interval="0 seconds").collect()}
        assert found == plain_carts(seen), part
        ever |= found
    assert ever - found  # some reports were taken back


def test_cart_watch_remembers_no_event_ids(spark, work):
    events = [(1, 0, 1, "add_to_cart"), (2, 0, 2, "add_to_cart"), (3, 3000, 3, "view")]
    for more in ([], events, [(4, 60, 2, "purchase")], events):  # copies come before and after a late purchase
        arrive(spark, f"{work}/in", events + more)
        found = abandoned_carts(spark, f"{work}/in", f"{work}/out", f"{work}/ck", interval="0 seconds")
    assert [r.event_id for r in found.collect()] == [1]
    assert not path_exists(spark, f"{work}/ck/state")


def test_batch_log_merges_old_folders(spark, work):
    log = BatchLog(spark, f"{work}/log", "n bigint", lambda rows: rows.groupBy().sum("n").toDF("n"), merge_every=3)
    assert log.read().count() == 0
    for n in [0, 1, 2, 3, 3, 4, 5, 6, 7, 7]:  # batches 3 and 7 are replayed
        log.write(spark.createDataFrame([(10**n,)], "n bigint"), n)
        assert log.read(before=n).groupBy().sum("n").first()[0] == (int("1" * n) if n else None)
    assert log.read().groupBy().sum("n").first()[0] == 11_111_111
    assert log.read().count() == 3
