"""Dashboard panel aggregations over the points produced by ``series.Measurement``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    inline,
    lag,
    lit,
    max_by,
    posexplode,
    struct,
    try_element_at,
    unix_millis,
    when,
)

from gaugeworks.functions.numbers import is_finite
from gaugeworks.functions.times import (
    MINUTE_MS,
    SECOND_MS,
    subtract_delay,
    next_refresh_time,
    count_steps,
    time_sequence,
    window_end,
    window_start,
)
from gaugeworks.operators.memory import STATELESS, StateStore
from gaugeworks.operators.merges import MergeRule, union_all
from gaugeworks.operators.ordered import Aggregations
from gaugeworks.operators.quantiles import median, percentile, rank_for_quantiles
from gaugeworks.operators.windows import merge_sliding_windows
from gaugeworks.session import get_shuffle_parallelism

BUCKET_MS = 5 * SECOND_MS
REFRESH_MS = 5 * SECOND_MS

# Merges partial ``bucket_means`` results computed from disjoint sets of points.
BUCKET_MEANS_RULE = MergeRule(
    ["sensor_id", "bucket_start_ms"],
    aggregates={"point_count": "sum", "value_sum": "sum"},
    derived={"mean_value": "value_sum / point_count"},
)
# Keeps the latest ``recompute_bucket_means`` result per bucket and hides buckets that are now empty.
CURRENT_MEANS_RULE = MergeRule(
    BUCKET_MEANS_RULE.keys,
    last_by=["revision"],
    shown="point_count > 0",
    replacing=True,
)


def bucket_means(points: DataFrame, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Compute the count, sum and mean per sensor and time bucket, omitting empty buckets."""
    bucket_start = window_start("time_ms", bucket_ms).alias("bucket_start_ms")
    bucketed = points.select(
        "sensor_id", bucket_start, lit(1).alias("point_count"), "value"
    )
    return BUCKET_MEANS_RULE.apply(bucketed.withColumnRenamed("value", "value_sum"))


def assign_buckets(readings: DataFrame, bucket_ms: int, *extra_cols: str) -> DataFrame:
    """Return each stored reading's sensor, time bucket and ``value`` (null if not finite)."""
    bucket_start = window_start(unix_millis("reading_timestamp"), bucket_ms).alias(
        "bucket_start_ms"
    )
    value = when(is_finite("reading_value"), col("reading_value")).alias("value")
    return readings.select(*extra_cols, "sensor_id", bucket_start, value)


def recompute_bucket_means(
    current: DataFrame, changed: DataFrame | None, memory: StateStore = STATELESS
) -> DataFrame:
    """Recompute the count and mean of ``current`` values for each bucket in ``changed``.

    If ``changed`` is None, all rows are new and every bucket is aggregated without a semi join.
    """
    bucket_keys = list(BUCKET_MEANS_RULE.keys)
    if changed is None:
        grouped = current.dropna(subset=bucket_keys).groupBy(*bucket_keys)
    else:
        affected = memory.cache(changed.select(*bucket_keys).dropna().distinct())
        grouped = union_all(
            current.join(affected, bucket_keys, "left_semi"), affected
        ).groupBy(*bucket_keys)
    return grouped.agg(
        count("value").alias("point_count"), avg("value").alias("mean_value")
    )


def compute_gap_filled_means(
    points: DataFrame,
    bucket_seconds: Sequence[int] = (1, 5),
    panel_seconds: int = 60,
    from_ms: int = 0,
) -> DataFrame:
    """Compute bucket means, including empty buckets, for every panel in which a sensor has data.

    Each panel is collected into one row with at most one entry per bucket, then exploded. The
    time grid is never shuffled or joined, and panels without data cost nothing. Panels are
    aligned to ``from_ms``.
    """
    panel_ms = panel_seconds * SECOND_MS
    buckets = []
    for seconds in dict.fromkeys(bucket_seconds):
        count_steps(panel_ms, seconds * SECOND_MS)
        start = window_start("time_ms", seconds * SECOND_MS)
        buckets.append(
            struct(lit(seconds).alias("bucket_seconds"), start.alias("start_ms"))
        )
    panel_keys = ["sensor_id", "bucket_seconds", "panel_start_ms"]
    first_bucket = "panel_start_ms - pmod(panel_start_ms, bucket_seconds * 1000)"
    grid = f"sequence({first_bucket}, panel_start_ms + {panel_ms - 1}, bucket_seconds * 1000)"
    offset_ms = from_ms % panel_ms
    panel_start = (
        window_start(subtract_delay("time_ms", offset_ms), panel_ms) + offset_ms
    ).alias("panel_start_ms")
    return (
        points.select("sensor_id", "value", panel_start, inline(array(*buckets)))
        .groupBy(*panel_keys, "start_ms")
        .agg(count("*").alias("points"), avg("value").alias("mean"))
        # Fix the partition count, or Spark would size the tasks by the data before the explode.
        .repartition(get_shuffle_parallelism(points.sparkSession), *panel_keys)
        .groupBy(*panel_keys)
        .agg(
            expr("map_from_entries(collect_list((start_ms, (points, mean)))) AS filled")
        )
        .withColumn("bucket_start_ms", explode(expr(grid)))
        .withColumn("bucket", try_element_at("filled", "bucket_start_ms"))
        .selectExpr(
            "sensor_id",
            "bucket_seconds",
            "bucket_start_ms",
            "coalesce(bucket.points, 0) AS point_count",
            "bucket.mean AS mean_value",
        )
    )


def aggregate_trailing_window(
    points: DataFrame, aggs: Aggregations, range_ms: int, refresh_ms: int = REFRESH_MS
) -> DataFrame:
    """Aggregate each sensor's trailing ``range_ms`` at every refresh with a non-empty window."""
    first_refresh = next_refresh_time("until_ms", range_ms, refresh_ms).alias(
        "refresh_ms"
    )
    agg_exprs = [agg.of(agg.value).alias(name) for name, agg in aggs.items()]
    panes = points.groupBy("sensor_id", first_refresh).agg(*agg_exprs)
    merge_funcs = {name: agg.how for name, agg in aggs.items()}
    rule = MergeRule(["sensor_id", "refresh_ms"], aggregates=merge_funcs)
    return merge_sliding_windows(panes, rule, range_ms, refresh_ms)


def summarize_trailing_window(
    points: DataFrame, range_ms: int, refresh_ms: int = REFRESH_MS
) -> DataFrame:
    """Compute exact statistics of each sensor's trailing ``range_ms`` at every refresh with data."""
    first_refresh = next_refresh_time("until_ms", range_ms, refresh_ms)
    refreshes = time_sequence(
        first_refresh, count_steps(range_ms, refresh_ms), refresh_ms
    )
    windowed = points.withColumn("refresh_ms", explode(refreshes))
    return summarize_points(windowed, ["sensor_id", "refresh_ms"])


def summarize_points(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the count, mean, min, max, and exact median and 95th percentile per group."""
    return (
        rank_for_quantiles(points, keys, "value", "source_id")
        .groupBy(*keys)
        .agg(
            count("*").alias("point_count"),
            avg("value").alias("mean_value"),
            median("value").alias("median_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            percentile("value", 95).alias("p95_value"),
        )
    )


def compute_bucket_medians(points: DataFrame, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Compute the exact ``median_value`` per sensor and time bucket."""
    keys = ["sensor_id", "bucket_start_ms"]
    bucketed = points.withColumn("bucket_start_ms", window_start("time_ms", bucket_ms))
    return (
        rank_for_quantiles(bucketed, keys, "value", "source_id")
        .groupBy(*keys)
        .agg(count("*").alias("point_count"), median("value").alias("median_value"))
    )


def compute_heatmap(
    points: DataFrame, bucket_ms: int = BUCKET_MS, bins_per_unit: int = 20
) -> DataFrame:
    """Count points across all sensors per time bucket and value bin of width ``1 / bins_per_unit``."""
    return points.groupBy(
        window_start("time_ms", bucket_ms).alias("bucket_start_ms"),
        floor(col("value") * bins_per_unit).alias("value_bucket"),
    ).agg(count("*").alias("point_count"))


def compute_legend_stats(points: DataFrame, bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Compute the average, latest, minimum and maximum of each sensor's plotted bucket means."""
    return (
        bucket_means(points, bucket_ms)
        .groupBy("sensor_id")
        .agg(
            count("*").alias("bucket_count"),
            avg("mean_value").alias("avg_value"),
            max_by("mean_value", "bucket_start_ms").alias("current_value"),
            F.min("mean_value").alias("min_value"),
            F.max("mean_value").alias("max_value"),
        )
    )


def pivot_by_sensor(
    df: DataFrame, value_col: str, sensor_ids: Sequence[str]
) -> DataFrame:
    """Pivot to a single row with one column per listed sensor, filling missing values with 0.0."""
    sensor_cols = [
        coalesce(F.max(when(col("sensor_id") == name, col(value_col))), lit(0.0)).alias(
            name
        )
        for name in sensor_ids
    ]
    return df.filter(col("sensor_id").isin(*sensor_ids)).agg(*sensor_cols)


def evaluate_alert_rule(
    buckets: DataFrame,
    above: float = 0.57,
    range_ms: int = 5 * MINUTE_MS,
    for_ms: int = 5 * MINUTE_MS,
    tick_ms: int = MINUTE_MS,
) -> DataFrame:
    """Evaluate whether the trailing ``range_ms`` average of ``bucket_means`` exceeds ``above``.

    The ``state`` is 'ok' without a breach, 'pending' while a breach has lasted less than
    ``for_ms``, 'alerting' from then on, and 'no_data' for one tick once a sensor's range is empty.
    The only window function runs over one row per sensor and tick, regardless of the point count.
    """
    count_steps(tick_ms, BUCKET_MS)
    num_ticks = count_steps(range_ms, tick_ms)
    in_range = col("age") < num_ticks
    average = F.sum(when(in_range, col("means"))) / F.sum(
        when(in_range, col("buckets"))
    )
    averages = (
        buckets.groupBy(
            "sensor_id", window_end("bucket_start_ms", tick_ms).alias("first_ms")
        )
        .agg(F.sum("mean_value").alias("means"), count("*").alias("buckets"))
        .select(
            "*",
            posexplode(time_sequence("first_ms", num_ticks + 1, tick_ms)).alias(
                "age", "tick_ms"
            ),
        )
        .groupBy("sensor_id", "tick_ms")
        .agg(average.alias("avg_value"))
    )
    # Round to nine decimals so that summation order cannot flip a result at the threshold.
    is_breach = F.round("avg_value", 9) > above
    pending_window = (
        Window.partitionBy("sensor_id").orderBy("tick_ms").rangeBetween(-for_ms, 0)
    )
    state = (
        when(col("avg_value").isNull(), "no_data")
        .when(~is_breach, "ok")
        .when(count_if(is_breach).over(pending_window) > for_ms // tick_ms, "alerting")
        .otherwise("pending")
    )
    return averages.withColumn("state", state)


def get_state_changes(states: DataFrame) -> DataFrame:
    """Return the ticks from ``evaluate_alert_rule`` whose state differs from the previous tick."""
    sensor_window = Window.partitionBy("sensor_id").orderBy("tick_ms")
    previous_state = (
        lag("state", default="no_data").over(sensor_window).alias("previous_state")
    )
    with_previous = states.select(
        "sensor_id", "tick_ms", previous_state, "state", "avg_value"
    )
    return with_previous.filter("state != previous_state")
