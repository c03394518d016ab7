"""Reference SQL for the expected output of the ``replication`` jobs with default settings."""

from gaugeworks.plans.common_sql import (
    LAST_CHANGES_CTE,
    try_cast_json,
    json_member,
    json_optional,
    topic_records_cte,
)

REPLICA_UPSERT_SINK = f"""
WITH {LAST_CHANGES_CTE}
SELECT * FROM db_readings ANTI JOIN last_changes USING (reading_id)
UNION ALL SELECT * FROM last_changes"""

# Envelope schema of the sample data. Only the key and timestamp are required.
_FIELDS = {
    "reading_id": "BIGINT",
    "reading_guid": "VARCHAR",
    "reading_timestamp": "BIGINT",
    "reading_value": "DOUBLE",
    "reading_description": "VARCHAR",
    "sensor_id": "VARCHAR",
}
_FIELD_EXPRS = [
    f"{json_member('envelope', f'payload.{name}', dtype)} AS {name}"
    for name, dtype in _FIELDS.items()
]
_TYPE_CHECKS = [
    json_optional("envelope", f"payload.{name}", dtype)
    for name, dtype in _FIELDS.items()
]

REPLICA_FROM_TOPIC = f"""
WITH {topic_records_cte("reading_envelopes")},
envelopes AS (SELECT *, {try_cast_json("try(decode(record_value))")} AS envelope FROM records)
SELECT {", ".join(_FIELD_EXPRS)} FROM envelopes
WHERE json_type(envelope, '$.schema.fields') = 'ARRAY' AND {" AND ".join(_TYPE_CHECKS)}
  AND reading_id IS NOT NULL AND reading_timestamp IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY reading_id ORDER BY record_offset DESC, partition_no DESC) = 1"""
