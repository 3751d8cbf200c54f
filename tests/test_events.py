"""Event details, visits and funnels against plain Python, on messages made up for the test."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql import functions as F

from devpulse.operators import visits
from devpulse.plans import event_jobs

HOUR = 3_600_000
DAY = 1_700_006_400_000  # midnight in UTC


def message(mid, ts, **fields) -> str:
    return json.dumps({"common": {"mid": mid}, "ts": ts} | fields)


@pytest.fixture
def write_topics(spark, tmp_path):
    """Writes (topic, partition, value) rows as a table of topic records; offsets count up."""

    def write(rows) -> str:
        table = spark.createDataFrame(
            [(t, p, i, v) for i, (t, p, v) in enumerate(rows)], "topic string, partition int, offset long, value string"
        )
        table = table.withColumn("timestamp", F.timestamp_millis(F.lit(DAY) + F.col("offset")))
        table.select("topic", "partition", "offset", "timestamp", "value").write.mode("append").parquet(f"{tmp_path}/topic_records.parquet")
        return str(tmp_path)

    return write


def test_details_of_all_kinds_and_shapes(spark, write_topics):
    full = (
        '{"common":{"mid":7},"ts":"%d","page":{"page_id":"home","item":1.50,"item_type":"sku_id"},'
        '"displays":[{"display_type":"promotion","item":"3"},5,null,{"item":12345678901234567890123456789012345678901234},[1]],'
        '"actions":[{"action_id":1e3,"item":{"a":1}}],"err":{"error_code":404}}' % DAY
    )
    odd = message("b", DAY, page=[1], displays={"item": "1"}, actions="x", err=None)
    base = write_topics([("app_event", 0, full), ("app_event", 1, odd), ("app_event", 0, "{bad"), ("app_start", 0, full)])
    root = f"{base}/out"
    for _ in range(2):  # The second run finds everything there.
        path = event_jobs.event_tables_job(spark, f"{base}/topic_records.parquet", root)
    rows = spark.read.schema(event_jobs.DETAIL_TABLE).parquet(path)
    got = sorted(tuple(r) for r in rows.select("offset", "kind", "pos", "mid", "dt", "page_id", "code", "item_type", "item").collect())
    day = "2023-11-15"
    assert got == [
        (0, "action", 1, "7", day, "home", "1e3", None, '{"a":1}'),
        (0, "display", 1, "7", day, "home", "promotion", None, "3"),
        (0, "display", 4, "7", day, "home", None, None, "12345678901234567890123456789012345678901234"),
        (0, "error", 1, "7", day, "home", "404", None, None),
        (0, "page", 1, "7", day, "home", None, "sku_id", "1.50"),
    ]
    assert spark.read.parquet(f"{root}/quarantine").count() == 1
    # New messages of the same day are added to it.
    write_topics([("app_event", 5, message("c", DAY, page={"page_id": "home"}))])
    event_jobs.event_tables_job(spark, f"{base}/topic_records.parquet", root)
    assert spark.read.schema(event_jobs.DETAIL_TABLE).parquet(path).where("kind = 'page'").count() == 2


def cut(records, idle):
    found = []
    for mid in sorted({r[0] for r in records}):
        mine = sorted((r for r in records if r[0] == mid), key=lambda r: r[1])
        visit = []
        for r in mine + [None]:
            if visit and (r is None or r[1] - visit[-1][1] > idle):
                launches = sum(v[2] for v in visit)
                found.append((mid, visit[0][1], visit[-1][1], launches, len(visit) - launches))
                visit = []
            visit.append(r)
    return found


def test_sessions_equal_brute_force(spark):
    chance = random.Random(6)
    records = [(chance.choice("abc"), chance.randint(-300, 300), chance.random() < 0.5) for _ in range(400)]
    records += [("d", 0, True), ("d", 10, False), ("d", 21, True), ("e", 2**63 - 1, True), ("e", -(2**63), False)]
    table = spark.createDataFrame(records, "mid string, ts long, is_launch boolean")
    for idle in (1, 3, 10):
        got = visits.sessions(table, idle).select("mid", "started_ts", "ended_ts", "launches", "events").collect()
        assert sorted(tuple(r) for r in got) == cut(records, idle)
    assert visits.sessions(table.limit(0)).count() == 0


def test_a_busy_device_gives_few_rows_to_shuffle(spark):
    """A device that sends every second: its records are summed up before they are moved."""
    busy = spark.range(200_000).selectExpr("'rig' as mid", "id * 1000 as ts", "true as is_launch")
    plan = visits.sessions(busy)._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Window") < plan.index("partial_count") and "partial_min" in plan
    assert [tuple(r) for r in visits.sessions(busy).collect()] == [("rig", 0, 199_999_000, 200_000, 0)]


def test_device_sessions_count_both_topics(spark, write_topics):
    late = DAY + 24 * HOUR - 60_000
    base = write_topics([
        ("app_start", 0, message("a", late, start={"entry": "icon"})), ("app_event", 0, message("a", late + 1_800_000)),
        ("app_event", 1, message("a", late + 3_600_001)), ("app_event", 1, message(None, late)), ("other", 0, message("a", late)),
    ])
    got = sorted(tuple(r) for r in event_jobs.device_sessions(spark, base).collect())
    assert got == [("a", late, late + 1_800_000, "2023-11-15", 1, 1), ("a", late + 3_600_001, late + 3_600_001, "2023-11-16", 0, 1)]


def reached(views, pages):
    counts = [0] * len(pages)
    for mid in {v[0] for v in views}:
        step = 0
        for _, page, _ in sorted((v for v in views if v[0] == mid), key=lambda v: v[2]):
            if step < len(pages) and page == pages[step]:
                counts[step] += 1
                step += 1
    return counts


def test_funnel_equals_brute_force(spark):
    chance = random.Random(7)
    views = [(f"d{chance.randrange(40)}", chance.choice("xyz"), (chance.randrange(9), 0, i)) for i in range(300)]
    table = spark.createDataFrame(views, "mid string, page_id string, at struct<ts:long,partition:int,offset:long>")
    for pages in (["x", "y", "z"], ["x", "x", "x", "x"], ["none", "x"]):
        rows = sorted(visits.funnel(table, pages).collect())
        want = reached(views, pages)
        assert [(r["step"], r["page_id"], r["devices"]) for r in rows] == [(i + 1, p, n) for i, (p, n) in enumerate(zip(pages, want))]
        assert [r["rate"] for r in rows] == [n / want[0] if want[0] else None for n in want]


def test_purchase_funnel_breaks_ties_by_position(spark, write_topics):
    same = [("app_event", 0, message("a", DAY, page={"page_id": p})) for p in ("home", "detail")]
    turned = [("app_event", 0, message("b", DAY, page={"page_id": p})) for p in ("detail", "home")]
    base = write_topics(same + turned + [("app_event", 0, message("c", DAY, page="home"))])
    got = {r["page_id"]: r["devices"] for r in event_jobs.purchase_funnel(spark, base).collect()}
    assert got == {"home": 2, "detail": 1, "cart": 0, "trade": 0, "payment": 0}


def test_products_are_counted_per_day(spark, write_topics):
    shown = {"item_type": "sku_id", "item": "9"}
    base = write_topics([
        ("app_event", 0, message("a", DAY, displays=[shown, shown], actions=[shown | {"action_id": "cart_add"}])),
        ("app_event", 0, message("b", DAY, page=shown, actions=[shown | {"action_id": "share"}, {"item": "9"}])),
    ])
    assert [tuple(r) for r in event_jobs.product_daily_stats(spark, base).collect()] == [("2023-11-15", "9", 2, 1, 2, 1, 2)]
