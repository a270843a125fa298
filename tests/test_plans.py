"""Physical plans: pushed filters and pruned columns at the scan, a top-1 limit before the
shuffle, broadcast dimensions and no Python evaluation in the main jobs."""

from __future__ import annotations

import datetime as dt

from lakeshore.plans import files, issues, prices, services


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_latest_offers_limits_before_the_shuffle(spark, sf001):
    text = plan_text(prices.latest_offer_prices(spark, sf001))
    assert "WindowGroupLimit" in text and "Partial" in text
    assert "BroadcastHashJoin" in text
    assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_day_window_reaches_the_scan(spark, sf001):
    text = plan_text(prices.recent_offer_folders(spark, sf001, dt.date(2026, 11, 30), 16))
    assert "PushedFilters" in text and "year" in text and "day" in text


def test_projection_prunes_scan_columns(spark, sf001):
    df = prices.offer_effective_price(spark, sf001)
    scan = [line for line in plan_text(df).splitlines() if "FileScan" in line][0]
    assert "FileScan parquet [converted_price" in scan
    assert "pickup_station" not in scan and "shop_detail" not in scan


def test_per_issue_work_needs_no_extra_shuffle(spark, sf001):
    text = plan_text(issues.issue_mart_status_intervals(spark, sf001))
    shuffles = sum(text.count(f"Exchange {kind}") for kind in ("hashpartitioning", "rangepartitioning",
                                                                   "SinglePartition"))
    assert shuffles <= 1
    assert "PythonUDF" not in text


def test_service_and_file_jobs_stay_in_the_jvm(spark, sf001):
    for df in (services.outage_table_refresh(spark, sf001), services.availability_table_refresh(spark, sf001),
               files.pending_input_files(spark, sf001), files.file_backlog_drain(spark, sf001)):
        text = plan_text(df)
        assert "PythonUDF" not in text and "ArrowEvalPython" not in text
