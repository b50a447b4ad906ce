"""Generate small edge-case input tables: ties, boundaries, nulls, duplicates and unusual strings.

All data is synthetic, including the API keys and the corrupted text.
"""

import json
from datetime import date, timedelta
from math import inf, nan
from pathlib import Path
from random import Random

from tests.building import at, table, write
from wellpulse.sources import inputs

FORECAST = "/api/v1/forecast"
LISTING = "/api/v1/wells"
DEBUG = "/api/v1/_debug/error"
WELL_IDS = ["W1", "W2", "W3", "W4", "", 'Ñ"\\\n井😀']
UNKNOWN_WELL_IDS = ["w1", " W1", "x" * 3000]
INSTANCES = ["a:8000", "b:8000", "", "ü/=%:" + "y" * 300]
DAY = date(2026, 1, 25)


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    """Write every input table to ``output_dir`` in random row order, adding duplicates to feeds."""
    rng = Random(seed)
    reference_tables = {
        inputs.API_CALLERS: [
            (1, "x", True),
            (2, "x", True),
            (3, None, True),
            (4, "", False),
            (5,),
        ],
        inputs.SCRAPE_TARGETS: [
            ("a:8000", "api", "a", "api", "live", "api"),
            ("b:8000", "api", "b"),
            ("a:9100", "node-exporter", "a", None, "live", "host"),
            ("a:9101", "node-exporter", "a"),
        ],
        inputs.WELLS: [
            ("W1", "North", "Alpha", DAY),
            ("W2", "North", "Beta"),
            ("W3", None, "Alpha"),
            ("W4", "South"),
            (WELL_IDS[4],),
            (WELL_IDS[5], "North", "Alpha"),
            ("planned", "North", "Alpha", DAY + timedelta(100)),
        ],
        inputs.HEALTH_SNAPSHOTS: _generate_snapshots(rng),
        inputs.FORECAST_RUNS: _generate_forecast_runs(rng),
    }
    feeds = {
        inputs.API_REQUESTS: _generate_api_requests(rng),
        inputs.REQUEST_LOG: _generate_request_log(rng),
        inputs.METRIC_SAMPLES: _generate_samples(rng),
        inputs.SCRAPES: _generate_scrapes(rng),
        inputs.ALERT_FEED: _generate_alerts(rng),
        inputs.WELL_PRODUCTION: _generate_readings(rng),
        inputs.SCENARIO_EDITS: _generate_scenario_edits(rng),
    }
    for source, generated_rows in (reference_tables | feeds).items():
        rows = list(generated_rows)
        if source in feeds:
            rows += rng.choices(rows, k=len(rows) // 4) + rows[:1] * (len(rows) // 2)
        rng.shuffle(rows)
        write(output_dir / f"{source.name}.parquet", table(source.schema, rows))


def _random_offset_seconds(rng: Random, range_s: int) -> float:
    """Return a random offset from midnight in seconds, usually on or 1 microsecond off a 15s tick."""
    tick = rng.randint(-range_s // 15, range_s // 15)
    return 15 * tick + rng.choice([0, 0, 1e-6, -1e-6, 7])


def _day(rng: Random) -> date | None:
    recent_date = DAY + timedelta(rng.randint(0, 45))
    return rng.choice([recent_date] * 8 + [recent_date - timedelta(365), None])


def _generate_api_requests(rng: Random):
    malformed = [
        None,
        "",
        "2026/03/30",
        "2026-3-30",
        "2026-02-30",
        "0000-01-01",
        "2026-03-30\n",
    ]
    malformed += [
        " 2026-03-30",
        "２０２６-03-30",
        "2026-03-30T00:00",
        "12026-03-30",
        "1900-02-29",
    ]
    ranges = [("0001-01-01", "0001-01-03"), ("9999-12-30", "9999-12-31")]
    ranges += [("1582-10-03", "1582-10-16"), ("2000-02-28", "2026-03-01")]
    for request_id in range(300):
        dates = [str(DAY + timedelta(rng.randint(n, n + 30))) for n in (0, 10, 0)]
        if rng.random() < 0.3:
            dates[rng.randrange(3)] = rng.choice(malformed)
        elif rng.random() < 0.2:
            dates[:2] = rng.choice(ranges)
            dates[2] = dates[0]
        yield (
            request_id,
            at(_random_offset_seconds(rng, 60)),
            rng.choice([1, 2, 3, None]),
            rng.choice(["forecast"] * 4 + ["wells", "wells", "Forecast"]),
            rng.choice([*WELL_IDS, *UNKNOWN_WELL_IDS, "W1", "W1", None]),
            *dates,
            rng.choice(["sample-key"] * 12 + [None, "", "sample-key ", "SAMPLE-KEY"]),
        )


def _generate_request_log(rng: Random):
    urls = [
        f"{FORECAST}?id_well=W1&x=1",
        f"{FORECAST}?id_well=W1&id_well=W%202?",
        FORECAST,
    ] * 3
    urls += [
        f"{FORECAST}?id_well=W3&id_well=",
        f"{FORECAST}?xid_well=W4",
        f"{LISTING}?",
        LISTING,
    ]
    urls += [
        DEBUG,
        "/metrics",
        "/metrics?x",
        "/metrics/",
        FORECAST + "/",
        "",
        "?",
        "/ｚ",
        "/😀",
    ]
    latencies = [
        0,
        0.05,
        0.050001,
        0.1,
        0.25,
        0.3,
        0.5,
        1,
        2.5,
        5,
        5.000001,
        10,
        11.5,
        -0.25,
    ]
    for request_id in range(900):
        end_s = _random_offset_seconds(rng, 900) + rng.choice([0] * 9 + [7200])
        yield (
            request_id,
            rng.choice(INSTANCES[:1] * 3 + INSTANCES),
            at(rng.choice([-2000, -1000])),
            at(end_s - rng.choice([*latencies, rng.random()])),
            at(end_s),
            rng.choice(["http"] * 12 + ["websocket", "HTTP"]),
            rng.choice(["GET"] * 8 + ["get", 'P"\\\nT', ""]),
            rng.choice(urls),
            rng.choice([200] * 12 + [None, 0, 399, 400, 500, 599, 600, 1503]),
            rng.choice([1, 1, 2, 3, 4, 5, 6, None, request_id]),
            at(end_s + rng.choice([0, 1, 2, 3, 600, 600.000001, 86_400, -5])),
        )


def _generate_samples(rng: Random):
    def generate_series(metric, job, instance, next_value, **labels):
        labels |= {"metric": metric, "job": job, "instance": instance}
        seconds = _random_offset_seconds(rng, 300) - 1500
        value = rng.choice([0.0, 1.0, 500.0, -3.0])
        end_s = rng.choice([-1490, 300, 1500, 1500, 1500])
        while seconds < end_s:
            value = next_value(value)
            reported_value = rng.choice([value] * 40 + [nan, inf, -inf])
            yield labels | {"ts": at(seconds), "value": reported_value}
            seconds += rng.choice([15] * 40 + [30, 60, 0.5, 16.5, 300, 300.000001])

    def counter(*increments):
        return lambda value: rng.choice(
            [value + rng.choice(increments)] * 30 + [0.0, 2.0]
        )

    def gauge(*levels):
        return lambda v: v if v in levels and rng.random() < 0.9 else rng.choice(levels)

    health = gauge(0.0, 0.0, 1.0, 1.0, 0.25, 2.0)
    for instance in INSTANCES[:3]:
        yield from generate_series("up", "api", instance, health)
        yield from generate_series("up", "api", instance, health, device="")
        yield from generate_series("up", "prometheus", instance, health)
        for endpoint in (FORECAST, DEBUG, "", None):
            for status in rng.sample(
                ["200", "200 ", "500", "5x\n", "1503", "50", None], 3
            ):
                labels = {"endpoint": endpoint, "status_code": status, "method": "GET"}
                yield from generate_series(
                    "http_requests_total", "api", instance, counter(0, 9), **labels
                )
            metric_suffixes = [
                "errors_total",
                "latency_seconds_sum",
                "latency_seconds_count",
            ]
            for name in rng.sample(metric_suffixes, 2):
                yield from generate_series(
                    f"http_request_{name}", "api", instance, counter(0.5), **labels
                )
        for endpoint in (FORECAST, None):
            for increment, le in enumerate([None, nan, 0.05, 5.0, 10.0, inf]):
                metric, bucket_counter = "http_request_latency_seconds_bucket", counter(
                    0, increment, increment
                )
                yield from generate_series(
                    metric, "api", instance, bucket_counter, endpoint=endpoint, le=le
                )
    for host in ("a:9100", "a:9101", "c:9100"):
        target = ("node-exporter", host)
        yield from generate_series(
            "node_memory_MemTotal_bytes", *target, gauge(200.0, 200.0, 200.0, 0.0)
        )
        available = gauge(5.0, 20.0, 30.0, 50.0, 250.0)
        yield from generate_series("node_memory_MemAvailable_bytes", *target, available)
        yield from generate_series(
            "node_memory_MemTotal_bytes", *target, gauge(1.0), cpu="0"
        )
        for cpu, mode in [("0", "idle"), (None, "idle"), ("0", "user")]:
            yield from generate_series(
                "node_cpu_seconds_total", *target, counter(1, 4), cpu=cpu, mode=mode
            )
        for name in ("io_time_seconds", "read_bytes", "written_bytes"):
            for device in rng.sample(["sda", "sdb"], rng.randint(0, 2)):
                yield from generate_series(
                    f"node_disk_{name}_total", *target, counter(0, 3), device=device
                )
    # A day later, one series resumes after a restart, and the first uptime windows expire.
    yield dict(
        metric="old_total", job="api", instance="a:8000", ts=at(-9000), value=5.0
    )
    yield dict(
        metric="old_total", job="api", instance="a:8000", ts=at(86_400), value=1.0
    )
    for seconds, value in [(8 * 3600 - 1e-6, 1.0), (8 * 3600, 0.0), (18 * 3600, 1.0)]:
        yield dict(
            metric="up", job="api", instance="a:8000", ts=at(seconds), value=value
        )


def _generate_scrapes(rng: Random):
    lines = [
        "",
        "# HELP up 1",
        " # indented",
        "plain 1",
        "a:b{} -1.5e-3",
        "up +Inf",
        "x NaN",
        "x -Inf",
        "x 7.",
        "x 1e999",
        r'x{b="1, 2} 3",a="q\"\\n\n",a1="é😀",a="ｚ",c="="} +4',
        'x{a=",b=",b="\t\r",le="+Inf"} 0',
        'x{le="+Inf",endpoint=""} 2',
        'x{le="wide"} 2',
        'x{a="' + "long" * 20_000 + '"} 1',
        *(
            "x Inf",
            "x .5",
            "x 1 2",
            "x  1",
            "x 1\r",
            "1x 1",
            "x 1d",
            "x 0x10",
            "<html>",
            "x ١",
        ),
        *('x{a="1",} 1', r'x{a="\t"} 1', "x{a=1} 1", 'x{a="1" b="2"} 1', 'x{a="1"'),
        f'http_requests_total{{endpoint="{FORECAST}",status_code="200"}} 12.0',
        f'http_requests_total{{endpoint="{FORECAST}",status_code="500"}} 3e2',
        f'http_requests_total{{endpoint="{LISTING}"}} NaN',
        f'http_requests_total{{old_endpoint="{LISTING}", 5',
        f'http_requests_total_x{{endpoint="{LISTING}"}} 9',
    ]
    for scrape_id in range(120):
        body = "\n".join(rng.sample(lines, 12))
        yield (
            scrape_id,
            rng.choice(["api", "api", "node-exporter"]),
            rng.choice(INSTANCES),
            at(_random_offset_seconds(rng, 90) + rng.choice([0] * 15 + [7200])),
            rng.choice([200] * 5 + [503, None]),
            rng.choice([body] * 8 + ["", None]),
        )


def _generate_snapshots(rng: Random):
    def generate_target():
        job = rng.choice(["api", "api", "node-exporter", "node-exporter", "API", None])
        health = rng.choice(
            [{"health": "up"}] * 5 + [{"health": "Up"}, {"health": None}, {}]
        )
        target = {"labels": {"job": job}, **health}
        return rng.choice([target] * 9 + [{}, None, 3, {"labels": 1}])

    def to_fuzzed_json(response):
        text = json.dumps(response, indent=rng.choice([None, 1]))
        malformed = [
            text[:-1],
            text + "}",
            text + " x",
            f"{text},{text}",
            text.replace('"', "'"),
        ]
        unexpected = [
            None,
            "",
            "null",
            "3",
            '"OK"',
            "{}",
            f"[{text}]",
            '{"data": []}',
            "<html>",
        ]
        return rng.choice([text] * 30 + [f" {text}\n"] + malformed + unexpected)

    for snapshot_id in range(200):
        targets = [generate_target() for _ in range(rng.randint(0, 7))]
        targets_response = {
            "data": {"activeTargets": rng.choice([targets] * 9 + [None, {}, "[]"])}
        }
        status = rng.choice(
            [{"status": "OK"}] * 5 + [{"status": "ok"}, {"status": None}, {}]
        )
        yield snapshot_id, at(snapshot_id), to_fuzzed_json(
            targets_response
        ), to_fuzzed_json({"x": {"status": 1}, **status})


def _generate_alerts(rng: Random):
    templates = [
        None,
        "",
        "{{$labels.instance}}/{{  $labels.job }}/{{ $labels.other }}{{ $labels.severity }}",
        "{{ $value | humanize }} or {{$value|humanizePercentage}}{{ $labels.component}}",
        "{{{ $value|humanize}}} {{ $value }} {{ $labels. }} {{\t$labels.job}} $1 \\{{ $labels.é }}",
    ]
    values = [
        None,
        nan,
        inf,
        -inf,
        0.0,
        1.0,
        999.96,
        1234.56,
        -0.00123456,
        1e30,
        1e-30,
        0.5e-6,
    ]
    for alert_id in range(250):
        start_s = (
            _random_offset_seconds(rng, 20_000)
            if alert_id % 2
            else 10 * rng.randint(-90, 90)
        )
        duration_s = rng.choice(
            [-5, 0, 1e-6, 10, 30, 60, 300, 310, 600, 900] * 8 + [5000, 16_000]
        )
        yield (
            alert_id,
            rng.choice(["Down"] * 4 + ["down", "Slow"]),
            rng.choice(["critical", "warning", "warning", "Critical", None]),
            rng.choice(["host", "prometheus", "api", "", None]),
            rng.choice(["api", "{{ $labels.instance }}", "$0\\", None]),
            rng.choice([*INSTANCES, "unknown:1", None]),
            rng.choice([*values, rng.uniform(0, 2), 10 ** rng.uniform(-9, 9)]),
            at(start_s),
            rng.choice([at(start_s + duration_s)] * 40 + [None]),
            rng.choice(templates),
            rng.choice([None, "", "same", "same", "two\nlines ", f"alert {alert_id}"]),
        )


def _generate_readings(rng: Random):
    for reading_id in range(600):
        volume = rng.choice(
            [round(rng.uniform(1, 99), 1)] * 9 + [0.0, -1.0, nan, inf, None]
        )
        yield (
            reading_id,
            rng.choice([*WELL_IDS * 4, *UNKNOWN_WELL_IDS, None]),
            _day(rng),
            volume,
            rng.choice([24.0, 24.0, 12.0, 0.0, 36.0, nan, None]),
            rng.choice([80.0, 81.0, 0.0, -5.0, inf, None]),
            at(reading_id),
        )


def _generate_forecast_runs(rng: Random):
    def generate_volume():
        return rng.choice([rng.uniform(-9, 99)] * 9 + [nan, None])

    for run_id in range(60):
        issued_on = DAY + timedelta(rng.choice([-180, -30, 0, 0, 10]))
        points = [{"date": _day(rng), "prod": generate_volume()} for _ in range(40)]
        yield (
            run_id,
            rng.choice(WELL_IDS + UNKNOWN_WELL_IDS),
            issued_on,
            rng.choice(["m1", "m1", "m2", " ", "\t", None]),
            rng.choice([f"set{run_id % 9}"] * 5 + ["set1 ", "  ", "", None]),
            rng.choice(
                [run_id - 1] * 6 + [run_id + 1, run_id, rng.randrange(60), 999, None]
            ),
            rng.choice([points] * 6 + [[None, *points], [], None]),
        )


def _generate_scenario_edits(rng: Random):
    for edit_id in range(200):
        assumptions = [
            rng.choice([None, DAY + timedelta(n), _day(rng)]) for n in (9, 5, 20)
        ]
        yield (
            edit_id,
            rng.choice([0, 0, 0, 1, 2, edit_id]),
            rng.randrange(4),
            at(rng.choice([-1e-6, 0, 0, 5, 86_400, 40 * 86_400, -400 * 86_400])),
            rng.choice(WELL_IDS + UNKNOWN_WELL_IDS[:1]),
            rng.random() < 0.25,
            *assumptions,
        )
