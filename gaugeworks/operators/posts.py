"""Parsing and aggregation of a raw social media feed: posts, delete notices and other messages."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    regexp_extract,
    unix_millis,
    when,
)

from gaugeworks.functions.json_values import (
    prevent_recomputation,
    member,
    members,
    strict_cast,
)
from gaugeworks.functions.text import find_matching_terms
from gaugeworks.functions.times import HOUR_MS, window_start
from gaugeworks.operators.json_records import with_parsed_json
from gaugeworks.operators.merges import last_by_key
from gaugeworks.operators.screening import Checks, required

# Default terms to track.
TRACKED_TERMS = ("bitcoin", "usa", "politics", "sport", "soccer")

STATUSES = "statuses"
DELETES = "deletes"
OTHER = "other"


def parse_messages(feed: DataFrame) -> DataFrame:
    """Parse each JSON ``payload`` into columns. Fields of an unexpected type become null.

    ``route`` is 'statuses' for a post (an object with a 64-bit integer id), 'deletes' for a
    notice with such an id at ``delete.status.id``, and 'other' otherwise. ``post_id`` is that id.
    ``text``, ``created_at`` and ``timestamp_ms`` come from the JSON fields of the same name.
    """
    top_fields = members(
        "document", ["id", "text", "created_at", "timestamp_ms", "delete"]
    )
    id_cols = {
        "_posted": strict_cast("_top.id", "long"),
        "_deleted": strict_cast(member("_top.delete", "status.id"), "long"),
    }
    route = when(isnotnull("_posted"), STATUSES).when(isnotnull("_deleted"), DELETES)
    digits = regexp_extract(
        strict_cast("_top.timestamp_ms", "string"), r"\A[0-9]+\z", 0
    )
    timestamp_ms = coalesce(
        strict_cast("_top.timestamp_ms", "long"), digits.try_cast("long")
    )
    parsed = (
        with_parsed_json(feed, "payload")
        .withColumn("_top", prevent_recomputation(top_fields))
        .withColumns(id_cols)
    )
    return parsed.select(
        *feed.columns,
        isnotnull("document").alias("well_formed"),
        route.otherwise(OTHER).alias("route"),
        coalesce("_posted", "_deleted").alias("post_id"),
        strict_cast("_top.text", "string").alias("text"),
        strict_cast("_top.created_at", "string").alias("created_at"),
        timestamp_ms.alias("timestamp_ms"),
    )


def post_checks() -> Checks:
    """Return the checks a parsed message must pass to be a valid post."""
    return {
        **required("payload"),
        "malformed_json": col("well_formed"),
        "not_a_post": col("route") == STATUSES,
    }


def count_live_terms(
    messages: DataFrame, terms: Iterable[str] = TRACKED_TERMS, period_ms: int = HOUR_MS
) -> DataFrame:
    """Count the non-deleted posts that mention each term, windowed by their latest arrival time.

    Text is reduced to its matching terms before the shuffle that deduplicates by post id.
    """
    mentions = when(col("route") == STATUSES, find_matching_terms("text", terms))
    period_start = window_start(unix_millis("received_at"), period_ms)
    post_terms = messages.select(
        "post_id", "seq", mentions.alias("terms"), period_start.alias("start_ms")
    )
    return (
        last_by_key(post_terms, ["post_id"], ["seq"])
        .select(explode("terms").alias("term"), "start_ms")
        .groupBy("term", "start_ms")
        .agg(count("*").alias("post_count"))
    )
