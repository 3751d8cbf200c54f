"""Physical plans: pushed-down filters, pre-shuffle limits, top-k pages, no Python UDFs."""

from __future__ import annotations

from devpulse.plans import collector_jobs, launch_reports, search_jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_topic_filter_reaches_the_scan(spark, sf001):
    text = plan(launch_reports.parse_app_log(spark, sf001))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,app_start)]" in text


def test_first_launch_limits_before_the_shuffle(spark, sf001):
    text = plan(launch_reports.first_launch_per_day(spark, sf001))
    assert "WindowGroupLimit" in text and "Partial" in text
    partial_at = text.index("Partial")
    exchange_at = text.index("Exchange")
    assert partial_at > exchange_at  # printed below the exchange, so it runs before it


def test_page_is_a_top_k(spark, sf001):
    assert "TakeOrderedAndProject" in plan(search_jobs.paginate(spark, sf001))


def test_no_python_udfs(spark, sf001):
    frames = [
        launch_reports.first_launch_per_day(spark, sf001),
        launch_reports.daily_active_devices(spark, sf001),
        launch_reports.approx_heavy_devices(spark, sf001),
        collector_jobs.message_field_profile(spark, sf001),
        search_jobs.movie_search(spark, sf001),
    ]
    for df in frames:
        text = plan(df)
        assert "PythonUDF" not in text and "EvalPython" not in text and "ArrowEval" not in text


def test_json_parsed_once(spark, sf001):
    text = launch_reports.parse_app_log(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert text.count("try_parse_json") <= 1 or text.count("parse_json") <= 1
