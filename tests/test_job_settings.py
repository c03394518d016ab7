"""Tests for non-default job settings and side outputs."""

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.functions import lit

from gaugeworks.functions.text import find_matching_terms, shard_of
from gaugeworks.operators.readings import repartition_readings
from gaugeworks.plans import alerts, feeds, loads, loads_sql
from gaugeworks.sources.inputs import literal_table
from tests.support.comparing import assert_same_rows, assert_same_table, run_sql
from tests.support.feeding import InputFeeder, load
from tests.support.odd_rows import EDGE_CASE_ROWS


@pytest.mark.parametrize("how", ["random", "even", "sensor", "single"])
def test_repartitioning_preserves_rows(spark, how):
    df = spark.range(100).selectExpr("id % 3 AS sensor_id", "id % 50 AS seq")
    assert_same_table(repartition_readings(df, how), df)


@pytest.mark.parametrize("shards", [1, 4, 7, 64])
def test_shard_is_arbitrary_length_numeric_suffix_modulo_shard_count(spark, shards):
    suffixes = [0, 5, 123, 2**63, 7**90]
    ids = [f"s1_{suffix}" for suffix in suffixes] + ["", "s_5 ", "s_5\n", "٣"]
    df = literal_table(spark, [(sensor_id,) for sensor_id in ids], "id string")
    actual = [row[0] for row in df.select(shard_of("id", shards)).collect()]
    assert actual == [suffix % shards for suffix in suffixes] + [0] * 4


def test_term_matching_is_case_insensitive_for_ascii_only(spark):
    # The first word starts with the Kelvin sign, which lowercases to an ASCII k.
    matches = find_matching_terms(
        lit("\u212aelvin, CAFé and ÉTÉ"), ["Café", "été", "kelvin", ""]
    )
    assert spark.range(1).select(matches).first()[0] == ["café"]


def test_stop_word_removal_preserves_token_positions(spark, feed):
    feed.add_readings(("sensor_3", 0, 1.0))
    tokens_df = feeds.sensor_id_tokens(spark, feed.path, stop_words=["sensor"])
    assert_same_rows(tokens_df, [(1, 1, "3")])


def test_preview_prints_results(spark, feed, capsys):
    converted_df = feeds.celsius_feed(
        spark, feed.add_readings(("kettle", 0, 212.0)), preview=True
    )
    assert "kettle" in capsys.readouterr().out and converted_df.count() == 1


def test_readings_pass_through_freezing_check_unchanged(spark, feed, work):
    feeds.freezing_alarms(
        spark, feed.add_readings(("a", 0, 31.9), ("a", 1, 32.0)), work
    )
    assert_same_table(work.read("checked_readings"), load(feed.path, "sensor_readings"))


def test_deduplication_is_idempotent(spark, tables, work):
    deduped_df = feeds.reading_dedupe(spark, tables, work)
    assert_same_table(
        feeds.reading_dedupe(spark, work.files("first_deliveries").root.path),
        deduped_df,
    )


def test_site_can_use_dedicated_source(spark, feed, tmp_path):
    site_feeds = {"rio": InputFeeder(tmp_path / "rio").add_readings(("b", 5, 212.0))}
    merged_df = feeds.union_sites(
        spark, feed.add_readings(("a", 0, 32.0)), own_feeds=site_feeds
    )
    expected = [("paris_a", 0, 0.0), ("tokyo_a", 0, -10.0), ("rio_b", 5, 110.0)]
    assert_same_rows(merged_df.drop("seq"), expected)


def test_connect_sites_writes_files_sorted_by_sensor(spark, tables):
    merged_df = feeds.connect_sites(spark, tables)
    file_order_df = spark.read.parquet(*merged_df.inputFiles()).orderBy(
        "_metadata.file_name", "_metadata.row_index"
    )
    sensor_ids = [row.sensor_id.encode() for row in file_order_df.collect()]
    assert sensor_ids == sorted(sensor_ids)


def test_restart_completes_pending_loads_without_duplicates(
    spark, tables, work, tmp_path
):
    broken_sources = {
        **dict.fromkeys(EDGE_CASE_ROWS, tables),
        "pressure_samples": str(tmp_path / "missing"),
    }
    with pytest.raises(AnalysisException):
        loads.run_all_feeds(spark, broken_sources, work, skip=["updates"])
    assert (
        work.keyed_table("readings", ["reading_id"])
        .read()
        .filter("change_seq > 0")
        .isEmpty()
    )
    report_df = loads.run_all_feeds(spark, tables, work)
    assert_same_table(report_df, run_sql(loads_sql.RUN_ALL_FEEDS, tables))
    skipped_counts = dict(report_df.select("load_name", "rows_skipped").collect())
    for name in ("sensor_info", "pressure"):
        assert work.read(f"{name}_rejected").count() == skipped_counts[name]


def test_skipping_unknown_load_raises(spark, tables):
    with pytest.raises(ValueError, match="no loads named"):
        loads.run_all_feeds(spark, tables, skip=["reading"])


def test_update_can_be_limited_to_lowest_ids(spark, feed):
    feed.add("db_readings", [(key, None, 0) for key in (30, 10, 20)])
    feed.add("db_changes", [(key, key, None, 1) for key in (5, 20, 30)])
    updated_df = loads.reading_update_by_key(spark, feed.path, lowest_ids=2)
    flags_df = updated_df.select("reading_id", "updated")
    assert_same_rows(flags_df, [(10, False), (20, True), (30, False)])


def test_term_matching_does_not_treat_unicode_fraction_as_digit(spark):
    matches = find_matching_terms(lit("sport½ usa٣"), ["sport", "usa"])
    assert spark.range(1).select(matches).first()[0] == ["sport"]


def test_deduplication_rejects_out_of_order_batches(spark, feed, work):
    feeds.reading_dedupe(spark, feed.add_readings(("a", 0, 1.0), first_seq=9), work)
    with pytest.raises(PySparkException, match="lower seq"):
        feeds.reading_dedupe(spark, feed.add_readings(("a", 0, 1.0), first_seq=1), work)


def test_recalibration_appends_only_changed_rules(spark, feed, work):
    feed.add_readings(("a", 0, 1.0), ("a", 1, 2.0), ("b", 0, 1.0), ("b", 1, 3.0))
    for new_readings in ([], [], [("a", 2, 10.0)]):
        feed.add_readings(*new_readings, first_seq=5)
        alerts.threshold_calibration(spark, feed.path, work, min_steps=1)
    rules_df = work.read("sensor_controls").select("seq", "sensor_id", "threshold")
    assert_same_rows(rules_df, [(1, "a", 2.0), (2, "b", 3.0), (3, "a", 5.0)])
