"""Reference SQL for the expected output of the ``posts`` jobs with default settings."""

from gaugeworks.plans.common_sql import (
    try_cast_json,
    floor_to,
    json_member,
    epoch_millis_expr,
)

_MESSAGES_CTE = rf"""
parsed AS (SELECT *, {try_cast_json("payload")} AS message FROM post_feed),
members AS (
    SELECT *, {json_member("message", "id", "BIGINT")} AS posted,
           {json_member("message", "delete.status.id", "BIGINT")} AS deleted,
           {json_member("message", "text", "VARCHAR")} AS text
    FROM parsed),
messages AS (
    SELECT *, coalesce(posted, deleted) AS post_id,
           CASE WHEN posted IS NOT NULL THEN 'statuses' WHEN deleted IS NOT NULL THEN 'deletes'
                ELSE 'other' END AS route,
           list_sort(list_intersect(
               ['bitcoin', 'usa', 'politics', 'sport', 'soccer'],
               [lower(word) FOR word IN regexp_extract_all(text, '[\pL\p{{Nd}}]+')
                IF strlen(word) = length(word)])) AS mentions
    FROM members),
live AS (
    SELECT * FROM messages
    QUALIFY seq = max(seq) OVER (PARTITION BY post_id) AND route = 'statuses')
"""

POST_KEYWORD_FEED = f"""
WITH {_MESSAGES_CTE}
SELECT seq, post_id, array_to_string(mentions, ',') AS terms, payload FROM messages
WHERE route = 'statuses' AND len(mentions) > 0"""

POST_KEYED_PUBLISH = f"""
WITH {_MESSAGES_CTE}
SELECT seq, post_id::VARCHAR AS record_key, payload AS record_value FROM messages
WHERE route = 'statuses'"""

POST_ROUTE_DELETES = (
    f"WITH {_MESSAGES_CTE} SELECT seq, route, post_id, payload FROM messages"
)

POST_TABLE_LOAD = f"""
WITH {_MESSAGES_CTE}
SELECT post_id AS id, text, {json_member("message", "created_at", "VARCHAR")} AS created_at,
       coalesce(
           {json_member("message", "timestamp_ms", "BIGINT")},
           try_cast(regexp_extract({json_member("message", "timestamp_ms", "VARCHAR")}, '^[0-9]+$')
                    AS BIGINT)) AS timestamp_ms
FROM messages WHERE route = 'statuses' AND text IS NOT NULL
QUALIFY seq = min(seq) OVER (PARTITION BY post_id)"""

POST_INDEX_SYNC = (
    f"WITH {_MESSAGES_CTE} SELECT post_id, seq, payload AS document FROM live"
)

POST_TERM_COUNTS = f"""
WITH {_MESSAGES_CTE},
mentioned AS (
    SELECT unnest(mentions) AS term, {floor_to(epoch_millis_expr("received_at"), 3600000)} AS hour_start_ms
    FROM live)
SELECT term, hour_start_ms, count(*) AS post_count FROM mentioned GROUP BY ALL"""
