"""Tests for rules and panels defined only in configuration, using a synthetic metric and labels."""

import pytest

from tests.building import adding_nothing, at, table, to_sorted_tuples, write
from wellpulse.cli import main
from wellpulse.config.custom import (
    load_custom_panels,
    load_custom_routes,
    load_custom_rules,
)
from wellpulse.jobs import custom
from wellpulse.operators.spans import to_micros
from wellpulse.plans.custom import union_sample_feeds
from wellpulse.sources.inputs import (
    METRIC_SAMPLES,
    SCRAPE_TARGETS,
    SCRAPES,
    read_monitoring_inputs,
)
from wellpulse.sources.store import Store

QUEUE_DEPTH_TOML = 'metric = "queue_depth"\nfunction = "latest"\n'
THRESHOLD_TOML = 'comparison = ">"\nthreshold = 5\nhold_s = 60\n'


@pytest.fixture
def data_dir(spark, tmp_path):
    """Write inputs for a target whose mail queue depth exceeds the threshold from 60s to 240s."""

    def make_scrape(t):
        mail_depth = 9 if 60 <= t < 240 else 1
        body = f'queue_depth{{queue="mail"}} {mail_depth}\nqueue_depth{{queue="test"}} 50\nqueue_depth 2'
        return t, "worker", "w:1", at(t), 200, body

    overridden_sample = dict(
        metric="queue_depth", job="worker", instance="w:1", ts=at(0), value=99.0
    )
    tables = {
        SCRAPES: map(make_scrape, range(0, 301, 30)),
        METRIC_SAMPLES: [overridden_sample],
        SCRAPE_TARGETS: [("w:1", "worker", "w", None, "trial")],
    }
    for source, rows in tables.items():
        write(tmp_path / f"{source.name}.parquet", table(source.schema, rows))
    return str(tmp_path)


def write_config(config_dir, text):
    (config_dir / "own.toml").write_text(text)
    return str(config_dir / "own.toml")


def test_late_samples_produce_same_alerts_as_single_run(spark, tmp_path, data_dir):
    text = f"""[deep]\n{QUEUE_DEPTH_TOML}{THRESHOLD_TOML}by = ["queue", "env"]\nunequal = {{queue = "test"}}
        [mute]\n{QUEUE_DEPTH_TOML}{THRESHOLD_TOML}equal = {{queue = ""}}\nno_data = "alerting"
        [misspelt]\n{QUEUE_DEPTH_TOML}{THRESHOLD_TOML}matching = {{queue = "mai"}}"""
    rules = load_custom_rules(write_config(tmp_path, text))
    timings = "group_wait_s = 0, group_interval_s = 1, repeat_interval_s = 1"
    text = f"""default = {{receiver = "all", {timings}}}
        route = [{{match = {{queue = "mail"}}, receiver = "post"}}]"""
    settings = rules, load_custom_routes(write_config(tmp_path, text))
    exported_df, scrapes_df, targets_df = read_monitoring_inputs(spark, data_dir)
    store = Store(spark, tmp_path / "output")

    def evaluate(scrape_batch_df, end_s):
        samples_df = union_sample_feeds(exported_df, scrape_batch_df, targets_df)
        return custom.evaluate_rules(
            store, samples_df, targets_df, *settings, to_micros(at(end_s))
        )

    assert evaluate(scrapes_df.filter("scrape_id IN (30, 90)"), 450) == ["misspelt"]
    evaluate(scrapes_df, 900)
    with adding_nothing(tmp_path / "output"):
        assert evaluate(scrapes_df, 900) == ["misspelt"]
    assert to_sorted_tuples(store.read(custom.ALERTS)) == [
        ("deep", ["env=trial", "queue=mail"], 60, 120, 210, 9, "post"),
        ("mute", [], 630, 690, 900, None, "all"),
    ]


def test_panel_refresh_groups_by_custom_label_and_replaces_previous_output(
    spark, tmp_path, data_dir, capsys
):
    command = [
        "custom-panels",
        "--input",
        data_dir,
        "--output",
        str(tmp_path / "output"),
    ]
    main(command, spark)
    assert "Selects no series: builds" in capsys.readouterr().out
    text = f"""[queues]\n{QUEUE_DEPTH_TOML}by = ["queue"]\nnot_matching = {{queue = "t.*"}}
        legend = "<{{{{ queue }}}}{{{{other}}}}>\""""
    main([*command, "--panels", write_config(tmp_path, text)], spark)
    points = to_sorted_tuples(Store(spark, tmp_path / "output").read(custom.PANELS))
    steps = range(0, 301, 30)
    assert points == [
        *(("queues", [], t, "<>", 2) for t in steps),
        *(
            ("queues", ["queue=mail"], t, "<mail>", 1 + 8 * (60 <= t < 240))
            for t in steps
        ),
    ]


@pytest.mark.parametrize(
    "mistake",
    [
        'by = "queue"',
        "window_s = 0",
        'aggregate = "most"',
        "percentile = 95",
        "colour = 1",
    ]
    + ['matching = {queue = "("}', "equal = {queue = 1}", 'by = ["no label"]'],
)
def test_invalid_config_raises_error_with_entry_name(tmp_path, mistake):
    with pytest.raises(ValueError, match="^faulty: "):
        load_custom_panels(
            write_config(
                tmp_path,
                f"[fine]\n{QUEUE_DEPTH_TOML}[faulty]\n{QUEUE_DEPTH_TOML}{mistake}",
            )
        )
    with pytest.raises(ValueError, match="^faulty: "):
        load_custom_rules(
            write_config(
                tmp_path, f"[faulty]\n{QUEUE_DEPTH_TOML}{THRESHOLD_TOML}{mistake}"
            )
        )
