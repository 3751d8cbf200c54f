"""Approximate queries stay within their stated error of the exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from devpulse.operators import activity
from devpulse.plans import launch_reports as reports


@pytest.fixture(scope="module")
def valid(spark, sf001):
    return reports.valid_launches(spark, sf001).cache()


def test_approx_daily_active_devices(spark, sf001, valid):
    exact = {r.dt: r.devices for r in activity.daily_active_devices(valid).collect()}
    est = {r.dt: r.devices_est for r in reports.approx_daily_active_devices(spark, sf001).collect()}
    assert set(est) == set(exact)
    for dt, n in exact.items():
        assert abs(est[dt] - n) <= 0.05 * n


def test_approx_dau_by_channel(spark, sf001, valid):
    daily = valid.groupBy("dt", "ch").agg(F.count_distinct("mid").alias("n"))
    span = valid.groupBy("ch").agg(F.count_distinct("mid").alias("n")).withColumn("dt", F.lit(None).cast("string"))
    exact = {(r.dt, r.ch): r.n for r in daily.unionByName(span).collect()}
    est = {(r.dt, r.ch): r.devices_est for r in reports.approx_dau_by_channel(spark, sf001).collect()}
    assert set(est) == set(exact)
    for key, n in exact.items():
        assert abs(est[key] - n) <= 0.05 * n


def test_approx_monthly_active_devices(spark, sf001, valid):
    pairs = valid.select("dt", "mid").distinct()
    exact = {r.month: r.devices for r in activity.monthly_active_devices(pairs).collect()}
    exact["all"] = pairs.select("mid").distinct().count()
    est = {r.month: r.devices_est for r in reports.approx_monthly_active_devices(spark, sf001).collect()}
    assert set(est) == set(exact)
    for month, n in exact.items():
        assert abs(est[month] - n) <= 0.05 * n


def test_approx_heavy_devices_guarantees(spark, sf001, valid):
    counts = {(r.dt, r.mid): r.c for r in valid.groupBy("dt", "mid").agg(F.count("*").alias("c")).collect()}
    totals = {r.dt: r.n for r in valid.groupBy("dt").agg(F.count("*").alias("n")).collect()}
    got = {(r.dt, r.mid): r.launches_est for r in reports.approx_heavy_devices(spark, sf001).collect()}
    for (dt, mid), c in counts.items():
        n = totals[dt]
        if c >= 0.01 * n:
            assert (dt, mid) in got
        if c < 0.005 * n:
            assert (dt, mid) not in got
        if (dt, mid) in got:
            assert c <= got[(dt, mid)] <= c + 0.005 * n


def test_arrival_delay_quantiles_ranks(spark, sf001, valid):
    delays = valid.select("dt", (F.unix_millis("timestamp") - F.col("ts")).alias("d"))
    per_day = {}
    for r in delays.collect():
        per_day.setdefault(r.dt, []).append(r.d)
    for r in reports.arrival_delay_quantiles(spark, sf001).collect():
        values = sorted(per_day[r.dt])
        assert r.records == len(values)
        for q, got in ((0.5, r.p50_ms), (0.9, r.p90_ms), (0.99, r.p99_ms)):
            target = math.ceil(q * len(values))
            lo = sum(1 for v in values if v < got) + 1
            hi = sum(1 for v in values if v <= got)
            assert got in values
            assert lo - 0.01 * len(values) - 1 <= target <= hi + 0.01 * len(values) + 1
