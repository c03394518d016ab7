"""Event-time window aggregations.

Windows are epoch-aligned, end-exclusive and labelled by their end time. Every aggregate is
mergeable: Spark partially aggregates each task's rows before the shuffle, regardless of key skew,
and partial results for separate batches merge into the result for the full input.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lead,
    lit,
    pmod,
    sequence,
    struct,
    timestamp_millis,
    unix_millis,
    window,
)

from gaugeworks.functions.numbers import celsius, to_column
from gaugeworks.functions.text import ASCII_WHITESPACE, split_tokens
from gaugeworks.functions.times import (
    SECOND_MS,
    TIMESTAMP_RANGE_MS,
    count_steps,
    time_sequence,
    window_end,
    window_start,
    clamp_time,
)
from gaugeworks.operators.merges import MergeRule, last_by_key
from gaugeworks.operators.ordered import Aggregation, Aggregations, row_count
from gaugeworks.session import get_shuffle_parallelism

# Merges ``get_latest_window_max`` results: keep the latest window, then the highest temperature.
LATEST_MAX_RULE = MergeRule(["sensor_id"], last_by=["window_end_ms", "max_temperature"])

_WINDOWS_PER_CHUNK = 16


@dataclass(frozen=True)
class WindowSummary:
    """Specification of the aggregates to compute per ``key`` and ``ts_ms`` window.

    Attributes:
        folds: Sum, min and max aggregations, by output column name.
        derived: Additional columns, as SQL expressions over those aggregates.
        every_ms: Slide interval for sliding windows. By default, emit once per window length.
        growing: With ``every_ms``, emit cumulative results within the current tumbling window.
        label: Name of the column that holds each result's report time.
    """

    key: str
    size_ms: int
    folds: Aggregations
    derived: Mapping[str, str] = field(default_factory=dict)
    every_ms: int | None = None
    growing: bool = False
    label: str = "window_end_ms"

    def __post_init__(self):
        count_steps(self.size_ms, self._step_ms)

    @property
    def rule(self) -> MergeRule:
        """The rule for merging partial aggregates."""
        aggregates = {name: agg.how for name, agg in self.folds.items()}
        return MergeRule(
            [self.key, self.label], aggregates=aggregates, derived=self.derived
        )

    def of(self, df: DataFrame) -> DataFrame:
        """Compute the window aggregates for a table or a single micro-batch."""
        pane_end = self._first_report().alias(self.label)
        panes = df.groupBy(self.key, pane_end).agg(*self._aggregates())
        if self._step_ms == self.size_ms:
            return self.rule.complete(panes)
        # Overlapping windows share one partial aggregate per pane, so input rows are not copied.
        if self.growing:
            return self.rule.complete(self._accumulated(panes))
        return merge_sliding_windows(panes, self.rule, self.size_ms, self._step_ms)

    def of_live(self, stream: DataFrame, watermark_delay_ms: int) -> DataFrame:
        """Emit each window's result once, when the watermark passes it. Late rows are dropped."""
        time_window = window(
            "_time", f"{self.size_ms} milliseconds", f"{self._step_ms} milliseconds"
        )
        windowed = (
            stream.filter(col("ts_ms").between(-TIMESTAMP_RANGE_MS, TIMESTAMP_RANGE_MS))
            .withColumn("_time", timestamp_millis("ts_ms"))
            .withWatermark("_time", f"{watermark_delay_ms} milliseconds")
            .withColumn("_window", time_window)
        )
        end = unix_millis("_window.end")
        if self.growing:
            windowed = windowed.filter(end <= self._final_report(self._first_report()))
        aggregated = windowed.groupBy(self.key, "_window").agg(*self._aggregates())
        return self.rule.complete(
            aggregated.select(self.key, end.alias(self.label), *self.folds)
        )

    @property
    def _step_ms(self) -> int:
        return self.every_ms or self.size_ms

    def _first_report(self) -> Column:
        overlap_ms = self.size_ms if self.every_ms else 0
        return window_end(clamp_time("ts_ms", after=overlap_ms), self._step_ms)

    def _final_report(self, report_time: Column) -> Column:
        """Return the end of the cumulative window that ``report_time`` belongs to."""
        return report_time + pmod(-report_time, lit(self.size_ms))

    def _accumulated(self, panes: DataFrame) -> DataFrame:
        """Compute running aggregates per window and forward-fill report times with no pane."""
        window_spec = Window.partitionBy(self.key, "_final").orderBy(self.label)
        running_frame = window_spec.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        fill_until = coalesce(
            lead(self.label).over(window_spec) - self._step_ms, "_final"
        )
        running_aggs = {
            name: agg.of(name).over(running_frame) for name, agg in self.folds.items()
        }
        report_times = sequence(self.label, "_until", lit(self._step_ms))
        return (
            panes.withColumn("_final", self._final_report(col(self.label)))
            # Set the partition count explicitly, or Spark would size tasks on pre-explode data.
            .repartition(
                get_shuffle_parallelism(panes.sparkSession), self.key, "_final"
            )
            .withColumns({**running_aggs, "_until": fill_until})
            .select(self.key, explode(report_times).alias(self.label), *self.folds)
        )

    def _aggregates(self) -> list[Column]:
        return [
            agg.of(to_column(agg.value)).alias(name) for name, agg in self.folds.items()
        ]


def merge_sliding_windows(
    panes: DataFrame, rule: MergeRule, size_ms: int, slide_ms: int
) -> DataFrame:
    """Merge each pane's partial aggregate into every window of ``size_ms`` that covers it.

    The rule's last key is the time of a pane's first window. Panes are partitioned by time chunk
    before being exploded into windows, so only those at the end of a chunk are shuffled twice.
    """
    *keys, time_col = rule.keys
    report_times = time_sequence(time_col, count_steps(size_ms, slide_ms), slide_ms)
    chunk_ms = _WINDOWS_PER_CHUNK * size_ms
    chunk_bounds = (
        f"{time_col} DIV {chunk_ms}, ({time_col} + {size_ms - slide_ms}) DIV {chunk_ms}"
    )
    exploded = (
        panes.withColumn("_stretch", expr(f"explode(sequence({chunk_bounds}))"))
        .repartition(get_shuffle_parallelism(panes.sparkSession), *keys, "_stretch")
        .withColumn(time_col, explode(report_times))
        .filter(f"{time_col} DIV {chunk_ms} = _stretch")
    )
    return replace(rule, keys=[*rule.keys, "_stretch"]).apply(exploded).drop("_stretch")


def mean_celsius_summary(size_ms: int = 5 * SECOND_MS) -> WindowSummary:
    aggs = {
        "reading_count": row_count(),
        "celsius_sum": Aggregation("sum", celsius("temperature")),
    }
    mean_expr = "celsius_sum / reading_count"
    return WindowSummary("sensor_id", size_ms, aggs, {"avg_celsius": mean_expr})


def mean_temperature(size_ms: int = 15 * SECOND_MS) -> WindowSummary:
    aggs = {
        "reading_count": row_count(),
        "temperature_sum": Aggregation("sum", "temperature"),
    }
    mean_expr = "temperature_sum / reading_count"
    return WindowSummary("sensor_id", size_ms, aggs, {"avg_temperature": mean_expr})


def temperature_range_summary(size_ms: int = 5 * SECOND_MS) -> WindowSummary:
    aggs = {
        "min_temperature": Aggregation("min", "temperature"),
        "max_temperature": Aggregation("max", "temperature"),
    }
    return WindowSummary("sensor_id", size_ms, aggs)


def max_temperature_summary(size_ms: int = 10 * SECOND_MS) -> WindowSummary:
    return WindowSummary(
        "sensor_id", size_ms, {"max_temperature": Aggregation("max", "temperature")}
    )


def coldest_reading_summary(size_ms: int = 15 * SECOND_MS) -> WindowSummary:
    """Build a summary of the full ``coldest`` reading, breaking ties by earliest arrival."""
    reading = struct("temperature", "seq", "ts_ms", "location")
    return WindowSummary("sensor_id", size_ms, {"coldest": Aggregation("min", reading)})


def early_means(
    size_ms: int = 30 * SECOND_MS, every_ms: int = SECOND_MS
) -> WindowSummary:
    """Build a running mean for every tick after a window's first reading; the last is final."""
    summary = mean_temperature(size_ms)
    remaining_ms = f"pmod(-tick_ms, {size_ms})"
    derived = {
        **summary.derived,
        "window_end_ms": f"tick_ms + {remaining_ms}",
        "is_final": f"{remaining_ms} = 0",
    }
    return replace(
        summary, derived=derived, every_ms=every_ms, growing=True, label="tick_ms"
    )


def word_counts(
    size_ms: int = 5 * SECOND_MS, every_ms: int = SECOND_MS
) -> WindowSummary:
    return WindowSummary(
        "word", size_ms, {"word_count": row_count()}, every_ms=every_ms
    )


def words(lines: DataFrame, drop_empty: bool = False) -> DataFrame:
    """Split each ``line`` into one row per ``word``. Consecutive separators yield empty tokens."""
    tokens = lines.select(
        "ts_ms", explode(split_tokens("line", ASCII_WHITESPACE)).alias("word")
    )
    return tokens.filter(col("word") != "") if drop_empty else tokens


def with_window(df: DataFrame, size_ms: int) -> DataFrame:
    """Add the start and end of each row's tumbling window."""
    start = window_start("ts_ms", size_ms)
    end = window_end("ts_ms", size_ms)
    return df.withColumns({"window_start_ms": start, "window_end_ms": end})


def get_latest_window_max(
    readings: DataFrame, size_ms: int = 10 * SECOND_MS
) -> DataFrame:
    """Return each sensor's maximum temperature in its latest non-empty window."""
    return last_by_key(
        max_temperature_summary(size_ms).of(readings), ["sensor_id"], ["window_end_ms"]
    )
