"""Jobs that filter, route and load posts and delete events from a raw social media feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, when

from gaugeworks.functions.json_values import prevent_recomputation
from gaugeworks.functions.text import find_matching_terms
from gaugeworks.functions.times import DAY_MS
from gaugeworks.microbatch.pace import BACKLOG, Pace
from gaugeworks.microbatch.sinks import filter_new_rows, write_stream
from gaugeworks.microbatch.steps import Outputs, Step, run_micro_batches
from gaugeworks.operators.merges import first_by_key, union_all
from gaugeworks.operators.posts import (
    DELETES,
    OTHER,
    STATUSES,
    TRACKED_TERMS,
    count_live_terms,
    parse_messages,
    post_checks,
)
from gaugeworks.operators.screening import (
    Checks,
    filter_valid_rows,
    filter_rejected_rows,
    required,
)
from gaugeworks.session import allow_duplicate_json_keys
from gaugeworks.sources.inputs import Source, read_table, stream_table
from gaugeworks.sources.workspace import Output, Workspace


def post_keyword_feed(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    terms: Sequence[str] = TRACKED_TERMS,
    topic: str = "tracked_posts",
    partitions: int = 6,
    pace: Pace = BACKLOG,
) -> DataFrame:
    """Publish the raw payloads of posts whose text contains any of ``terms`` as a whole word.

    Returns the published payloads with their post ids and matched terms.
    """
    workspace = Workspace.of(spark, output)
    topic_sink = workspace.topic(
        topic, partitions, "seq bigint, post_id bigint, terms string"
    )

    def publish(batch_df: DataFrame, step: Step) -> Outputs:
        matched_terms = array_join(find_matching_terms("text", terms), ",")
        post_terms = prevent_recomputation(
            when(col("route") == STATUSES, matched_terms)
        )
        records_df = parse_messages(batch_df).select(
            "seq", "post_id", post_terms.alias("terms"), _record_value_column()
        )
        return {topic_sink: step.cache(records_df.filter(col("terms") != ""))}

    run_micro_batches(
        _stream_post_feed(spark, source, pace),
        workspace,
        "post_keyword_feed",
        pace,
        publish,
    )
    return topic_sink.read().select("seq", "post_id", "terms", _payload_column())


def post_keyed_publish(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    topic: str = "keyed_posts",
    partitions: int = 6,
    pace: Pace = BACKLOG,
) -> DataFrame:
    """Publish raw posts keyed by their id, so that all versions of a post stay in order.

    Other payloads go to the ``unkeyed_payloads`` table with a rejection reason.
    """
    workspace = Workspace.of(spark, output)
    topic_sink = workspace.topic(topic, partitions, "seq bigint")
    rejected_table = workspace.files("unkeyed_payloads")

    def publish(batch_df: DataFrame, step: Step) -> Outputs:
        messages_df = step.cache(_route_messages(batch_df))
        records_df = filter_valid_rows(messages_df, post_checks()).select(
            "seq", _record_key_column(), _record_value_column()
        )
        return {
            topic_sink: records_df,
            rejected_table: _filter_rejected_messages(messages_df, post_checks()),
        }

    run_micro_batches(
        _stream_post_feed(spark, source, pace),
        workspace,
        "post_keyed_publish",
        pace,
        publish,
    )
    return topic_sink.read().selectExpr(
        "seq",
        "string(record_key) AS record_key",
        "string(record_value) AS record_value",
    )


def post_route_deletes(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    partitions: int = 3,
    pace: Pace = BACKLOG,
) -> DataFrame:
    """Route posts to the ``statuses`` topic and delete events to ``deletes``, keyed by post id.

    Everything else goes to the ``other_payloads`` table. Returns the union of all three sinks,
    labeled by a ``route`` column.
    """
    workspace = Workspace.of(spark, output)
    header_schema = "seq bigint, post_id bigint"
    topic_sinks = {
        route: workspace.topic(route, partitions, header_schema)
        for route in (STATUSES, DELETES)
    }
    other_table = workspace.files("other_payloads")

    def route_batch(batch_df: DataFrame, step: Step) -> Outputs:
        messages_df = step.cache(_route_messages(batch_df))
        records_df = messages_df.select(
            "route", "seq", "post_id", _record_key_column(), _record_value_column()
        )
        other_df = messages_df.filter(col("route") == OTHER).select(
            "seq", "route", "payload"
        )
        topic_outputs = {
            sink: records_df.filter(col("route") == route)
            for route, sink in topic_sinks.items()
        }
        return {**topic_outputs, other_table: other_df}

    run_micro_batches(
        _stream_post_feed(spark, source, pace),
        workspace,
        "post_route_deletes",
        pace,
        route_batch,
    )
    published_df = union_all(*(sink.read() for sink in topic_sinks.values())).select(
        "seq", col("topic").alias("route"), "post_id", _payload_column()
    )
    return union_all(published_df, other_table.read())


def post_table_load(
    spark: SparkSession, source: Source, output: Output = None, *, pace: Pace = BACKLOG
) -> DataFrame:
    """Insert the first version of each post into the ``posts`` table, ignoring later versions.

    Non-post payloads and posts without text go to ``posts_rejected`` with a rejection reason.
    """
    workspace = Workspace.of(spark, output)
    checks = {**post_checks(), **required("text")}
    # Post ids hold a millisecond timestamp above the low 22 bits, so this partitions by day.
    table = workspace.spanned_table("posts", "id", DAY_MS << 22)
    rejected_table = workspace.files("posts_rejected")

    def insert(batch_df: DataFrame, step: Step) -> Outputs:
        messages_df = step.cache(parse_messages(batch_df))
        posts_df = filter_valid_rows(messages_df, checks).select(
            col("post_id").alias("id"), "text", "created_at", "timestamp_ms", "seq"
        )
        deduped_df = first_by_key(posts_df, ["id"], ["seq"]).drop("seq")
        return {
            table: filter_new_rows(table, deduped_df, ["id"], step),
            rejected_table: _filter_rejected_messages(messages_df, checks),
        }

    run_micro_batches(
        _stream_post_feed(spark, source, pace),
        workspace,
        "post_table_load",
        pace,
        insert,
    )
    return table.read()


def post_index_sync(
    spark: SparkSession, source: Source, output: Output = None, *, pace: Pace = BACKLOG
) -> DataFrame:
    """Sync the ``post_documents`` table with the feed by upserting posts and applying deletes.

    A delete leaves a tombstone (a row with a null document), so an older version cannot restore
    the post. Returns the documents that are not deleted.
    """
    workspace = Workspace.of(spark, output)
    table = workspace.keyed_table("post_documents", ["post_id"], version="seq")
    document = when(col("route") == STATUSES, col("payload")).alias("document")
    allow_duplicate_json_keys(spark)
    events_df = _route_messages(_stream_post_feed(spark, source, pace)).filter(
        col("route") != OTHER
    )
    changes_df = events_df.select("post_id", "seq", document)
    return write_stream(changes_df, workspace, "post_index_sync", pace, table).filter(
        "document IS NOT NULL"
    )


def post_term_counts(
    spark: SparkSession, source: Source, *, terms: Sequence[str] = TRACKED_TERMS
) -> DataFrame:
    """Count posts per term and hour, after deduplicating and applying edits and deletes."""
    allow_duplicate_json_keys(spark)
    messages_df = parse_messages(read_table(spark, source, "post_feed"))
    return count_live_terms(messages_df, terms).withColumnRenamed(
        "start_ms", "hour_start_ms"
    )


def _stream_post_feed(spark: SparkSession, source: Source, pace: Pace) -> DataFrame:
    return stream_table(spark, source, "post_feed", pace).select("seq", "payload")


def _route_messages(feed_df: DataFrame) -> DataFrame:
    return parse_messages(feed_df).select(
        "seq", "payload", "well_formed", "route", "post_id"
    )


def _filter_rejected_messages(messages_df: DataFrame, checks: Checks) -> DataFrame:
    return filter_rejected_rows(messages_df, checks).select("seq", "payload", "reason")


def _record_key_column() -> Column:
    return col("post_id").cast("string").alias("record_key")


def _record_value_column() -> Column:
    return col("payload").alias("record_value")


def _payload_column() -> Column:
    return col("record_value").cast("string").alias("payload")
