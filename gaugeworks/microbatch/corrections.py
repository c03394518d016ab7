"""Keeping the results of an event-time rule right on a stream, however late its events come."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from gaugeworks.microbatch.pace import Pace
from gaugeworks.microbatch.steps import Outputs, Step, run_micro_batches
from gaugeworks.operators.event_time import TimeRule, changes, standing
from gaugeworks.sources.tables import MergeOnReadTable, RangePartitionedTable
from gaugeworks.sources.workspace import Workspace


def append_corrected(
    stream: DataFrame,
    work: Workspace,
    name: str,
    pace: Pace,
    rule: TimeRule,
    events_of: Callable[[DataFrame, Step], DataFrame] = lambda rows, step: rows,
) -> DataFrame:
    """Append a rule's results to the table ``name``, and withdraw those that later events refute.

    Each event is stored once, by span of time, and read again only if news reaches its span. After
    every micro-batch the ``standing`` rows of the table, which are returned, are what the rule
    gives for all events so far.
    """
    log = work.table(name)
    history = RangePartitionedTable(
        work.progress(name) / "events.parquet", "ts_ms", rule.span_ms
    )
    outline = MergeOnReadTable(work.progress(name) / "outline", rule.outline_rule)

    def correct(rows: DataFrame, step: Step) -> Outputs:
        events = events_of(rows, step)
        earlier = history.read_before(step.batch)
        if earlier is None:
            return {history: events, log: changes(None, rule.results(events))}

        old = outline.read_before(step.batch)
        unstored = new = step.cache(rule.outline(events))
        if old is None:
            # The first batch is outlined only now, which spares a job that runs once the work.
            old = step.cache(rule.outline(earlier))
            unstored = rule.outline_rule.apply(old.union(new))
        spans = step.cache(rule.spans(old, new))
        nearby = history.read_before(step.batch, near=spans.filter("reopened"))
        context = step.cache(rule.context(spans, nearby))
        corrections = changes(
            rule.results(context), rule.results(context.unionByName(events))
        )
        return {history: events, outline: unstored, log: corrections}

    run_micro_batches(stream, work, name, pace, correct)
    return standing(log.read())
