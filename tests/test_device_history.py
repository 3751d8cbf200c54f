"""Attribute periods and credited launches against plain Python, on records made up for the test."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from devpulse.operators import history
from devpulse.plans import device_jobs, launch_reports

LONG = 2**63 - 1


def periods(records):
    found, known = [], {}
    for mid, ts, _, _, *new in sorted(records, key=lambda r: r[:4]):
        old = known.get(mid)
        now = [n if n is not None else o for n, o in zip(new, old or [None] * len(new))]
        if now != old:
            if old is not None:
                found[-1][3] = ts
            number = 1 if old is None else found[-1][1] + 1
            found.append([mid, number, ts, None, *now, 0])
        found[-1][-1] += 1
        known[mid] = now
    return sorted(map(tuple, found), key=lambda r: r[:2])


def test_attribute_periods_equal_a_plain_loop(spark):
    draw = random.Random(5)
    times = [-LONG, -7, -1, 0, 1, 9, 10, 11, 35, 36, 90, LONG]
    records = [
        (draw.choice("aaab"), draw.choice(times), draw.randrange(2), i, draw.choice([None, None, "x", "y"]), draw.choice([None, "1", "1", "2"]))
        for i in range(300)
    ]
    records += [("never known", 5, 0, 900, None, None), ("never known", 50, 0, 901, None, None)]
    table = spark.createDataFrame(records, "mid string, ts long, partition int, offset long, uid string, vc string").repartition(5)
    for span in (1, 10, 1000):
        got = history.attribute_periods(table, ["uid", "vc"], span).collect()
        assert sorted(map(tuple, got), key=lambda r: r[:2]) == periods(records)


def test_events_are_credited_to_the_latest_launch(spark):
    draw = random.Random(6)
    started = [(draw.choice("aaab"), draw.randrange(-60, 60), draw.randrange(3), i) for i in range(40)]
    events = [(draw.choice("aabc"), draw.randrange(-80, 200)) for _ in range(200)]
    expected = Counter()
    for mid, ts in events:
        before = [s[1:] for s in started if s[0] == mid and s[1] <= ts]
        if before:
            expected[mid, max(before)] += 1
    launches = spark.createDataFrame(started, "mid string, ts long, partition int, offset long")
    launches = launches.withColumn("launch", F.struct(*history.RECORD_ORDER))
    for span in (1, 25, 1000):
        got = history.credited_launches(launches, spark.createDataFrame(events, "mid string, ts long"), span).collect()
        assert {(r["mid"], tuple(r["launch"])): r["events"] for r in got} == expected


def test_a_span_has_a_length(spark):
    with pytest.raises(ValueError):
        history.attribute_periods(spark.createDataFrame([], "mid string, ts long"), [], 0)


def test_reports_cover_all_launches(spark, sf001):
    valid = launch_reports.valid_launches(spark, sf001).count()
    rows = device_jobs.device_history(spark, sf001).collect()
    assert sum(r["launches"] for r in rows) == valid
    by_device = defaultdict(list)
    for r in sorted(rows, key=lambda r: r["period"]):
        by_device[r["mid"]].append(r)
    for mine in by_device.values():
        assert [r["period"] for r in mine] == list(range(1, len(mine) + 1))
        assert [r["until_ts"] for r in mine] == [r["from_ts"] for r in mine[1:]] + [None]
    credited = device_jobs.launch_attribution(spark, sf001).collect()
    assert sum(r["launches"] for r in credited) == valid
    assert any(r["paying"] for r in credited) and all(r["paying"] <= min(r["launches"], r["payments"]) for r in credited)
