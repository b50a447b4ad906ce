"""Query tests on small synthetic datasets, checked against hand-calculated results."""

from datetime import date, timedelta

import pytest

from tests.building import at, table, to_sorted_tuples, write
from wellpulse.queries import catalog
from wellpulse.sources import inputs

FORECAST = "/api/v1/forecast"
WELLS = [("a", "North", "Alpha"), ("b", "North", "Alpha")]


@pytest.fixture
def ask(spark, tmp_path):
    """Write the given input tables and run a query. Tables persist across calls within a test."""

    def run_query(query_name, *columns, **tables):
        for name, rows in tables.items():
            write(
                tmp_path / f"{name}.parquet",
                table(getattr(inputs, name.upper()).schema, rows),
            )
        return to_sorted_tuples(catalog()[query_name](spark, str(tmp_path)), *columns)

    return run_query


def day(offset):
    return date(2026, 1, 1) + timedelta(offset)


def readings(*volumes):
    return [
        (i, well, day(d), prod, None, None, at(0))
        for i, (well, d, prod) in enumerate(volumes)
    ]


def run(run_id, issue_day, volumes, version="m", well="a"):
    points = [{"date": day(d), "prod": prod} for d, prod in volumes]
    return run_id, well, day(issue_day), version, None, None, points


def test_counter_delta_is_not_reset_adjusted_and_skips_failed_scrapes(ask):
    def make_scrape(scrape_id, status, *counts):
        body = "\n".join(
            f'http_requests_total{{endpoint="{FORECAST}"}} {x}' for x in counts
        )
        return scrape_id, "api", "a", at(scrape_id), status, body

    scrapes = [
        make_scrape(1, 200, 2, 3),
        make_scrape(2, 503, 7),
        make_scrape(3, 200, 9, "NaN"),
        make_scrape(4, 200, 1),
    ]
    actual = ask(
        "counter_delta", "endpoint", "scrape_id", "total", "delta", scrapes=scrapes * 2
    )
    assert [row[1:] for row in actual] == [
        *((1, 5, None), (3, 9, 4), (4, 1, -8)),
        *((1, 0, None), (3, 0, 0), (4, 0, 0)),
    ]


def test_up_series_marks_missed_and_failed_scrapes_as_down(ask):
    responses = [(1, 503, ""), (14, 200, ""), (47, 200, None)]
    scrapes = [(t, "api", "a", at(t), status, body) for t, status, body in responses]
    actual = ask("up_series", "slot", "attempts", "up", scrapes=scrapes * 2)
    assert actual == [(0, 2, 1), (15, 0, 0), (30, 0, 0), (45, 1, 0)]


def test_forecast_mape_compares_against_last_value_baseline(ask):
    production = readings(
        ("a", 0, 80), ("a", 1, 1), ("a", 1, 100), ("a", 2, 0), ("a", 31, 40)
    )
    runs = [
        run(1, 0, [(0, 5.0), (1, 110.0), (2, 7.0), (31, 30.0)]),
        run(2, -1, [(1, 1.0)]),
    ]
    assert ask(
        "forecast_mape", forecast_runs=runs, well_production=production, wells=WELLS
    ) == [
        ("m", "medium", 1, 25, 100, 0.75),
        ("m", "short", 1, 10, 20, 0.5),
    ]


def test_scenario_attributes_loss_to_turn_on_delay_before_downtime(ask):
    runs = [run(1, 0, [(1, 99.0)]), run(2, 0, [(1, 1.0), (2, 2.0), (3, 4.0)])]
    runs.append(run(3, 0, [(1, 50.0)], well="b"))
    edits = [
        (1, 7, 1, at(5), "a", False, day(2), day(1), day(2)),
        (2, 7, 1, at(0), "a", False),
    ]
    edits += [(3, 7, 1, at(0), "b", False), (4, 7, 1, at(0), "b", True)]
    assert ask("scenario_compare", forecast_runs=runs, scenario_edits=edits) == [
        (7, 1, 7, 1, 2, 4)
    ]
    columns = ["date", "base_prod", "scenario_prod", "cumulative_loss"]
    assert ask("scenario_daily_curves", *columns) == [
        (day(1), 1, 0, 1),
        (day(2), 2, 0, 3),
        (day(3), 4, 4, 3),
    ]


def test_alert_noise_report_computes_flaps_active_time_and_peak_concurrency(ask):
    intervals = [
        ("x", 0, 100),
        ("x", 100, 150),
        ("y", 50, 120),
        ("y", 721, 730),
        ("y", 900, 900),
    ]
    feed = [
        dict(
            alert_id=i,
            alertname="Noisy",
            instance=instance,
            starts_at=at(start),
            ends_at=at(end),
        )
        for i, (instance, start, end) in enumerate(intervals)
    ]
    actual = ask(
        "alert_noise_report",
        "alerts",
        "flaps",
        "active_s",
        "peak_active",
        alert_feed=feed,
    )
    assert actual == [(4, 1, 159, 2)]


def test_missing_days_are_zero_filled_in_trends_but_excluded_from_linear_fit(ask):
    production = readings(("a", 0, 10.0), ("b", 0, 2.0), ("a", 2, 6.0))
    columns = ["date", "prod_total", "well_count", "mean_30d", "cumulative", "year_ago"]
    assert ask(
        "production_trends", *columns, well_production=production, wells=WELLS
    ) == [
        (day(0), 12, 2, 12, 12, None),
        (day(1), 0, 0, 6, 12, None),
        (day(2), 6, 1, 6, 18, None),
    ]
    (trend_fit,) = ask(
        "well_trend_fit", "day_count", "level", "slope", "prod_in_30_days"
    )
    assert trend_fit == pytest.approx((2, 6, -2, 0))


def test_model_change_audit_compares_runs_on_overlapping_days(ask):
    runs = [
        run(5, 0, [(1, 1.0), (2, 2.0)], None),
        run(4, 1, [(2, 3.0), (2, 4.0), (3, 9.0)]),
    ]
    assert ask("model_change_audit", forecast_runs=runs) == [
        (4, "a", 5, True, False, 1, 2, 7)
    ]


def test_served_forecast_error_scores_only_producing_days(ask):
    requests = [
        (
            i,
            at(0),
            1,
            "forecast",
            "a",
            str(day(start_day)),
            str(day(9)),
            None,
            "sample-key",
        )
        for i, start_day in enumerate([0, 2, 3])
    ]
    tables = {
        "well_production": readings(("a", 2, 50.0), ("a", 3, 0.0)),
        "wells": WELLS,
    }
    actual = ask("served_forecast_error", api_requests=requests * 2, **tables)
    assert actual == [("a", 2, 2, 105, 52.5)]


def test_daily_kpi_report_lists_missed_targets(ask):
    log = [
        (
            i,
            "a",
            at(0),
            at(10 - latency_s),
            at(10),
            "http",
            "GET",
            url,
            status,
            1,
            at(10),
        )
        for i, (url, status, latency_s) in enumerate(
            [(FORECAST, 200, 5), ("/", None, 9)]
        )
    ]
    up_samples = [
        dict(metric="up", job="api", instance="a", ts=at(t), value=t % 2)
        for t in (1, -1, -2)
    ]
    columns = ["day", "requests", "error_pct", "forecast_p99_s", "uptime_pct", "missed"]
    assert ask(
        "daily_kpi_report", *columns, request_log=log, metric_samples=up_samples
    ) == [
        (date(2026, 5, 31), 0, None, None, 50, ["uptime"]),
        (date(2026, 6, 1), 2, 50, 5, 100, ["error_rate"]),
    ]
