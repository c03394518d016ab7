"""Tests for the command-line interface."""

import json

import pytest

from gaugeworks import cli
from tests.support.comparing import assert_same_rows


def run(spark, *args):
    return cli.run(spark, cli.build_parser().parse_args([str(arg) for arg in args]))


@pytest.mark.parametrize("words", [[], *([name] for name in cli.jobs())], ids=str)
def test_help_prints_usage_for_every_job(words, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([*words, "--help"])
    assert exc_info.value.code == 0 and "usage: gaugeworks" in capsys.readouterr().out


def test_passes_options_to_job(spark, feed, tmp_path):
    feed.add_readings(("a", 0, 32.0), ("a", 59_999, 212.0), ("a", 60_100, 32.0))
    path_args = ["--input", feed.path, "--output", tmp_path / "out"]
    options = ["--size-ms", 60_000, "--live", "--disorder-ms", 100]
    means_df = run(spark, "window_avg_celsius", *path_args, *options)
    assert_same_rows(means_df, [("a", 60_000, 2, 50.0), ("a", 120_000, 1, 0.0)])
    closed_windows_df = spark.read.parquet(
        str(tmp_path / "out" / "celsius_means_live.parquet")
    )
    assert_same_rows(closed_windows_df.drop("celsius_sum"), [("a", 60_000, 2, 50.0)])


def test_supports_list_option_from_file_and_table_path_override(spark, feed, tmp_path):
    feed.add_readings(("a", 0, 32.0))
    (tmp_path / "sites.json").write_text(json.dumps([["oslo", -5]]))
    table_override = f"sensor_readings={feed.path}"
    path_args = [
        "--input",
        "nowhere",
        "--table",
        table_override,
        "--output",
        tmp_path / "out",
    ]
    merged_df = run(
        spark, "union_sites", *path_args, "--sites", f"@{tmp_path / 'sites.json'}"
    )
    assert_same_rows(merged_df, [(1, "oslo_a", 0, -5.0)])


def test_saves_result_of_transform_only_job(spark, feed, work):
    feed.add(
        "sensor_controls",
        [(duration, "a", 0, "switch", duration) for duration in (1, 21, 22)],
    )
    run(
        spark,
        "scale_and_sum",
        "--input",
        feed.path,
        "--output",
        work.folder.path,
        "--factor",
        3,
    )
    assert_same_rows(work.read("scale_and_sum"), [("a", 3, 44, 132)])
