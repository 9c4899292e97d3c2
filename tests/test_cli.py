"""End-to-end CLI tests, from a folder of raw files to a published warehouse."""

import json

import pyarrow.parquet as pq
import pytest

from starloom import cli
from starloom.config import read_config
from starloom.errors import ConfigurationError
from starloom.sources.feeds import FEEDS, FeedColumn, ParseMode
from starloom.warehouse.schema import FACT_LINE_ITEMS, FACT_ORDERS
from tests.support.exports import write_files

CONFIG = """
[staging]
allow_pickle = true

[load]
dated_orders = true
pair_lines = true

[feeds.order_delays]
columns = ["order_id", { name = "delay_in_days", reading = "integer", header = "delay_minutes" }]

[feeds.drafts]
pattern = "business/draft_*"
"""


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Return a helper that runs a command in the test SparkSession and parses its JSON lines."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(*args, status=0):
        assert cli.main(list(map(str, args))) == status
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_command


@pytest.fixture
def config(tmp_path):
    path = tmp_path / "shop.toml"
    path.write_text(CONFIG)
    return path


def test_config_overrides_only_specified_settings(config):
    settings = read_config(config)
    delays_feed = settings.feeds["order_delays"]
    assert delays_feed.pattern == FEEDS["order_delays"].pattern
    assert delays_feed.columns[1] == FeedColumn(
        "delay_in_days", ParseMode.INTEGER, "delay_minutes"
    )
    assert settings.load.pair_lines and not settings.load.strict


@pytest.mark.parametrize(
    "text",
    [
        "[load]\nstrct = true",
        "[lod]",
        "[feeds.new]",
        "not toml",
        '[staging]\nallow_pickle = "no"',
    ],
)
def test_invalid_config_is_rejected(config, text):
    config.write_text(text)
    with pytest.raises(ConfigurationError):
        read_config(config)


def test_run_writes_job_output(spark, run, messy_dir, tmp_path):
    run("run", messy_dir, "load_audit", "--output", tmp_path / "audit")
    assert spark.read.parquet(str(tmp_path / "audit")).count() == 6


@pytest.mark.parametrize(
    ("report", "rows"), [("manifest", 2), ("drift", 1), ("csv", 3)]
)
def test_inspect_writes_report_for_folder(spark, run, tmp_path, caplog, report, rows):
    files = {
        "business/product_list1.csv": b"a\n1\n2\n3\n",
        "business/product_list2.csv": b'"',
    }
    run(
        "inspect",
        write_files(tmp_path / "source", files),
        report,
        "--output",
        tmp_path / "found",
    )
    assert spark.read.parquet(str(tmp_path / "found")).count() == rows
    assert ("unreadable file business/product_list2.csv" in caplog.text) == (
        report == "csv"
    )


def test_missing_input_exits_with_error_message(run, tmp_path, caplog):
    run("load", tmp_path / "staging", tmp_path / "warehouse", status=1)
    assert "there is no table" in caplog.text
