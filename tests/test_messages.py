"""Hand-written message cases: routing, launch validation, day boundaries and labels."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from devpulse.functions import time_labels as tl
from devpulse.operators import activity, collector, launches
from devpulse.plans import collector_jobs
from devpulse.sinks import partitioned

# Request bodies made up for the test, each with its expected route.
ROUTES = [
    ('{"start":{"a":1}}', "launch"),
    ('{"start":{}}', "launch"),
    ('{"start":[]}', "launch"),
    ('{"start":0}', "launch"),
    ('{"start":false}', "launch"),
    ('{"start":" "}', "launch"),
    ('{"start":"null"}', "launch"),
    ('  {\n "start": {"x": 1}\n}\n', "launch"),
    ('{"start":""}', "event"),
    ('{"start":null}', "event"),
    ('{"Start":{"a":1}}', "event"),
    ("{}", "event"),
    ("{bad", "quarantine"),
    ("null", "quarantine"),
    ("[1]", "quarantine"),
    ('[{"start":{}}]', "quarantine"),
    ("", "quarantine"),
    ("plain text", "quarantine"),
    ('{"start":{}', "quarantine"),
    ('"a string"', "quarantine"),
    ("{'start': 1}", "quarantine"),
    ('{"start":{}}{}', "quarantine"),
    ('{"start":{}}}', "quarantine"),
    ('{"start":{}} x }', "quarantine"),
    ("{},{}", "quarantine"),
    ("{}]", "quarantine"),
    ('{"start":"","start":"x"}', "launch"),
]


def test_routes(spark):
    at = dt.datetime(2021, 2, 1, 10, 0, 0)
    rows = [(i, "logc-01", at, body) for i, (body, _) in enumerate(ROUTES)]
    df = spark.createDataFrame(rows, "req_seq BIGINT, collector STRING, received_at TIMESTAMP, body STRING")
    got = {r.req_seq: r.route for r in collector.classify(df).collect()}
    assert got == {i: route for i, (_, route) in enumerate(ROUTES)}


# Launch messages made up for the test: (value, expected reason, expected mid, expected ts).
LAUNCHES = [
    ('{"common":{"mid":"a"},"start":{},"ts":"1612137600000"}', None, "a", 1612137600000),
    ('{"common":{"mid":7},"start":{},"ts":1612137600000}', None, "7", 1612137600000),
    ('{"common":{"mid":" A "},"ts":5}', None, " A ", 5),
    ('{"common":{"mid":1.50},"ts":5}', None, "1.50", 5),
    ('{"page":{"mid":1.5},"common":{"mid" : 1e3},"ts":5}', None, "1e3", 5),
    ('{"common":{"mid":123456789012345678901234567890123456789012},"ts":5}', None, "123456789012345678901234567890123456789012", 5),
    ('{"common":{"mid":"1.50","uid":1.5},"ts":5}', None, "1.50", 5),
    ('{"common":{"mid":"a"},"ts":"5\\n"}', "bad_ts", None, None),
    ('{"common":{"mid":"a"}}', "missing_ts", None, None),
    ('{"common":{"mid":"a"},"ts":null}', "missing_ts", None, None),
    ('{"common":{"mid":"a"},"ts":1.9}', "bad_ts", None, None),
    ('{"common":{"mid":"a"},"ts":1.0}', "bad_ts", None, None),
    ('{"common":{"mid":"a"},"ts":"12a"}', "bad_ts", None, None),
    ('{"common":{"mid":"a"},"ts":""}', "bad_ts", None, None),
    ('{"common":{"mid":"a"},"ts":true}', "bad_ts", None, None),
    ('{"ts":1}', "missing_common", None, None),
    ('{"common":"x","ts":1}', "missing_common", None, None),
    ('{"common":null,"ts":1}', "missing_common", None, None),
    ('{"common":{},"ts":1}', "missing_mid", None, None),
    ('{"common":{"mid":null},"ts":1}', "missing_mid", None, None),
    ('{"common":{"mid":true},"ts":1}', "missing_mid", None, None),
    ('{"common":{"mid":{"x":1}},"ts":1}', "missing_mid", None, None),
    ("not json", "not_json_object", None, None),
    (None, "not_json_object", None, None),
]


def test_launch_validation(spark):
    rows = [("app_start", 0, i, dt.datetime(2021, 2, 1), v) for i, (v, *_) in enumerate(LAUNCHES)]
    df = spark.createDataFrame(rows, "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, value STRING")
    got = {r.offset: (r.reason, r.mid, r.ts) for r in launches.parse_messages(df).collect()}
    for i, (_, reason, mid, ts) in enumerate(LAUNCHES):
        if reason is None:
            assert got[i] == (None, mid, ts), LAUNCHES[i]
        else:
            assert got[i][0] == reason, LAUNCHES[i]


def test_missing_fields_become_null(spark):
    df = spark.createDataFrame(
        [("app_start", 0, 0, dt.datetime(2021, 2, 1), '{"common":{"mid":"m","uid":null},"ts":1,"start":"x"}')],
        "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, value STRING",
    )
    r = launches.parse_messages(df).first()
    assert (r.uid, r.ar, r.ch, r.vc, r.start) == (None, None, None, None, "x")


@pytest.mark.parametrize(
    "ts, tz, day, hour",
    [
        (1612195199999, "UTC", "2021-02-01", "15"),
        (1612195200000, "UTC", "2021-02-01", "16"),
        (1612223999999, "UTC", "2021-02-01", "23"),
        (1612224000000, "UTC", "2021-02-02", "00"),
        (1612195199999, "Asia/Shanghai", "2021-02-01", "23"),
        (1612195200000, "Asia/Shanghai", "2021-02-02", "00"),
        (1612223999999, "Asia/Shanghai", "2021-02-02", "07"),
        (1612224000000, "Asia/Shanghai", "2021-02-02", "08"),
    ],
)
def test_day_boundaries(spark, ts, tz, day, hour):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        r = spark.range(1).select(
            tl.event_day(F.lit(ts), tz).alias("d"), tl.event_hour(F.lit(ts), tz).alias("h")
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (r.d, r.h) == (day, hour)


FAR_DAYS = [
    (1612137600000, "2021-02-01"),
    (253402300800000, "10000-01-01"),
    (1612137600000000, "53056-08-10"),
    (1612137600000000000, "51088576-11-04"),
    (2**63 - 1, "292278994-08-17"),
    (-(2**63), "-292275055-05-16"),
]


def test_every_long_has_a_day_and_an_hour(spark):
    times = spark.createDataFrame([(t,) for t, _ in FAR_DAYS], "ts BIGINT")
    day = F.col("dt")
    rows = times.withColumn("dt", tl.event_day(F.col("ts"), "UTC")).select(
        "ts", "dt", tl.event_hour(F.col("ts"), "UTC").alias("hr"), tl.add_days(day, 31).alias("later"),
        tl.month_label(day).alias("month"), tl.day_end_instant(day).alias("ends"),
    ).collect()
    got = {r.ts: r for r in rows}
    for ts, want in FAR_DAYS:
        assert got[ts].dt == want
        assert got[ts].hr == f"{ts // 3_600_000 % 24:02d}" and got[ts].ends is not None
    assert (got[253402300800000].later, got[253402300800000].month) == ("10000-02-01", "10000-01")
    assert got[1612137600000].later == "2021-03-04"


def test_first_seen_day_orders_long_years(spark):
    days = spark.createDataFrame([("2021-02-01", "a"), ("10000-01-01", "a")], "dt STRING, mid STRING")
    seen = activity.device_first_seen_day(days).first()
    assert (seen.first_dt, seen.last_dt) == ("2021-02-01", "10000-01-01")
    assert {r.dt: r.returning for r in activity.new_devices_per_day(days).collect()} == {"2021-02-01": 0, "10000-01-01": 1}
    assert activity.rolling_active_devices(days).count() == activity.next_day_retention(days).count() == 2


def test_first_launch_uses_arrival_order(spark):
    # Made-up launches of FIXTURES-style devices: an earlier event that arrives later loses.
    base = dt.datetime(2021, 2, 1, 10, 0, 0)
    rows = [
        ("app_start", 0, 1, base + dt.timedelta(seconds=1), '{"common":{"mid":"a"},"start":{},"ts":1612173600000}'),
        ("app_start", 1, 1, base + dt.timedelta(seconds=2), '{"common":{"mid":"a"},"start":{},"ts":1612173600000}'),
        ("app_start", 0, 2, base + dt.timedelta(hours=2), '{"common":{"mid":"a"},"start":{},"ts":1612170000000}'),
        ("app_start", 2, 7, base + dt.timedelta(seconds=1), '{"common":{"mid":"b"},"start":{},"ts":1612173600000}'),
        ("app_start", 1, 3, base + dt.timedelta(seconds=1), '{"common":{"mid":"b"},"start":{},"ts":1612173600000}'),
    ]
    df = spark.createDataFrame(rows, "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, value STRING")
    won = launches.first_launch_per_day(launches.valid_launches(df)).collect()
    assert sorted((r.mid, r.partition, r.offset) for r in won) == [("a", 0, 1), ("b", 1, 3)]


def test_channels_are_counted_together(spark):
    names = ["web", " Web\u00a0", "WEB\n", "w eb", None, "", " \t\u3000"]
    table = spark.createDataFrame([("2021-02-01", n) for n in names], "dt string, ch string")
    got = {r["ch"]: r["devices"] for r in activity.dau_by_channel(table).collect()}
    assert got == {"web": 3, "w eb": 1, None: 1, "": 2}


def test_requests_are_archived_before_any_is_parsed(spark, tmp_path, monkeypatch):
    at = dt.datetime(2021, 2, 1, 10)
    rows = [(i, "logc-01", at, body) for i, body in enumerate(["{bad", "", '{"start":{}}'])]
    table = spark.createDataFrame(rows, "req_seq BIGINT, collector STRING, received_at TIMESTAMP, body STRING")
    table.write.parquet(f"{tmp_path}/landing")

    def broken(*_):
        raise RuntimeError("made to fail")

    with monkeypatch.context() as patch:
        patch.setattr(collector, "classify", broken)
        with pytest.raises(RuntimeError):
            collector_jobs.collect_app_logs_job(spark, f"{tmp_path}/landing", f"{tmp_path}/out")
    archive = spark.read.parquet(f"{tmp_path}/out/archive")
    assert sorted((r["req_seq"], r["body"]) for r in archive.collect()) == [(i, r[3]) for i, r in enumerate(rows)]
    out = collector_jobs.collect_app_logs_job(spark, f"{tmp_path}/landing", f"{tmp_path}/out")
    assert sorted(r["route"] for r in collector_jobs.collected_requests(spark, out).collect()) == ["launch", "quarantine", "quarantine"]


def shuffled_bytes(df) -> int:
    """Bytes of rows that running ``df`` shuffles."""
    df.collect()

    def of(plan) -> int:
        name = plan.nodeName()
        if name == "AdaptiveSparkPlan":
            return of(plan.executedPlan())
        if name.endswith("QueryStage"):
            return of(plan.plan())
        children = plan.children()
        own = plan.metrics().apply("dataSize").value() if name == "Exchange" else 0
        return own + sum(of(children.apply(i)) for i in range(children.size()))

    return of(df._jdf.queryExecution().executedPlan())


def test_only_repeated_requests_are_shuffled_with_their_bodies(spark, tmp_path):
    at, body = dt.datetime(2021, 2, 1, 10), "made up " * 500
    # Some numbers have one remainder, without being equal.
    numbers = [*range(100), 7, 7, 99, -5, -5, 1 + collector.MARKED_NUMBERS, 99 + collector.MARKED_NUMBERS, None, None]
    rows = [(i, "logc-01", at, f"{i} {body}") for i in numbers]
    spark.createDataFrame(rows, "req_seq BIGINT, collector STRING, received_at TIMESTAMP, body STRING").write.parquet(f"{tmp_path}/landing")
    requests = collector.distinct_requests(spark.read.parquet(f"{tmp_path}/landing"))
    assert sorted(map(str, requests.collect())) == sorted({str(r) for r in spark.read.parquet(f"{tmp_path}/landing").collect()})
    assert shuffled_bytes(requests) < 20 * len(body)


def test_topic_records_are_written_in_the_order_they_come(spark, tmp_path, monkeypatch):
    at = dt.datetime(2021, 2, 1, 10)
    rows = [(i, "logc-01", at + dt.timedelta(hours=i), '{"start":{}}') for i in range(40)]
    spark.createDataFrame(rows, "req_seq BIGINT, collector STRING, received_at TIMESTAMP, body STRING").write.parquet(f"{tmp_path}/landing")
    shuffled, gathered = [], partitioned.gathered
    monkeypatch.setattr(partitioned, "gathered", lambda df, by: shuffled.append(list(by)) or gathered(df, by))
    out = collector_jobs.collect_app_logs_job(spark, f"{tmp_path}/landing", f"{tmp_path}/out")
    assert ["ingest_dt"] in shuffled and ["topic", "day"] not in shuffled
    records = spark.read.parquet(out.topics).orderBy("partition", "offset").collect()
    for p in range(4):
        mine = [r for r in records if r["partition"] == p]
        assert [r["offset"] for r in mine] == list(range(len(mine)))
        assert [r["req_seq"] for r in mine] == sorted(r["req_seq"] for r in mine)
    assert sorted(r["req_seq"] for r in records) == list(range(40))
