"""Reference SQL for the expected output of the ``payloads`` jobs with default settings."""

from gaugeworks.plans.common_sql import (
    try_cast_json,
    floor_to,
    json_elements_cte,
    json_member,
    json_optional,
    topic_records_cte,
)

_BLOCK_FIELDS = {
    "reading_guid": "VARCHAR",
    "reading_description": "VARCHAR",
    "reading_value": "DOUBLE",
    "sensor_id": "BIGINT",
    "reading_timestamp": "BIGINT",
}
_ENVELOPE_FIELDS = {
    "reading_id": "BIGINT",
    "reading_guid": "VARCHAR",
    "reading_timestamp": "BIGINT",
    "reading_value": "DOUBLE",
    "reading_description": "VARCHAR",
    "sensor_id": "VARCHAR",
}

_BLOCKS_CTE = f"""{topic_records_cte("reading_blocks")},
{json_elements_cte("records", "partition_no, record_offset", "try(decode(record_value))", "data")}"""

_OUTCOME_COLUMNS = """request_id, position,
       CASE WHEN position < 0 THEN 'bad_request' WHEN ok THEN 'ok' ELSE 'bad_record' END
           AS status"""

_PARTITION_EXPR = (
    f"if(ok, {json_member('element', 'partition', 'INTEGER')}, NULL) AS partition_no"
)


def _posted(body_format: str) -> str:
    from_clause = f"rest_batches WHERE body_format = '{body_format}'"
    return json_elements_cte(from_clause, "request_id", "body", "records")


def _is_base64(field_name: str) -> str:
    pattern = "([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?"
    text_expr = f"coalesce({json_member('element', field_name, 'VARCHAR')}, '')"
    return f"{json_optional('element', field_name, 'VARCHAR')} AND regexp_full_match({text_expr}, '{pattern}')"


def _hex(field_name: str) -> str:
    text_expr = f"if(ok, {json_member('element', field_name, 'VARCHAR')}, NULL)"
    return f"lower(hex(from_base64({text_expr}))) AS {field_name}_hex"


def _matches_field_types(fields: dict[str, str]) -> str:
    type_checks = (json_optional("element", *field) for field in fields.items())
    return " AND ".join(["json_type(element) = 'OBJECT'", *type_checks])


def _typed(fields: dict[str, str]) -> str:
    return ", ".join(
        f"if(status = 'ok', {json_member('element', field_name, data_type)}, NULL)"
        f" AS {field_name.replace('timestamp', 'ms')}"
        for field_name, data_type in fields.items()
    )


REST_BINARY_UNPACK = f"""
WITH {_posted("binary")},
checked AS (
    SELECT *,
           json_exists(element, '$.value') AND {_is_base64("key")} AND {_is_base64("value")} AS ok
    FROM elements)
SELECT {_OUTCOME_COLUMNS}, {_hex("key")}, {_hex("value")}, {_PARTITION_EXPR} FROM checked"""

REST_AVRO_UNPACK = f"""
WITH {_posted("avro")},
checked AS (
    SELECT *, {json_member("element", "value.name", "VARCHAR")} AS given_name,
           {json_member("element", "value.age.int", "INTEGER")} AS given_age,
           given_name IS NOT NULL AND (
               json_type(element, '$.value.age') = 'NULL'
               OR given_age IS NOT NULL AND json_keys(element, '$.value.age') = ['int']) AS ok
    FROM elements)
SELECT {_OUTCOME_COLUMNS}, if(ok, given_name, NULL) AS name, if(ok, given_age, NULL) AS age, {_PARTITION_EXPR}
FROM checked"""

READING_BLOCKS_UNPACK = f"""
WITH {_BLOCKS_CTE}
SELECT partition_no, record_offset, position,
       CASE WHEN position < 0 THEN 'bad_block' WHEN {_matches_field_types(_BLOCK_FIELDS)} THEN 'ok'
            ELSE 'bad_record' END AS status,
       {_typed(_BLOCK_FIELDS)}
FROM elements"""

READING_ENVELOPES_UNWRAP = f"""
WITH {topic_records_cte("reading_envelopes")},
opened AS (
    SELECT *, {try_cast_json("try(decode(record_value))")} AS document,
           coalesce(list_has_all(json_keys(document), ['schema', 'payload']), false) AS wrapped,
           if(wrapped, json_extract(document, '$.payload'), document) AS element
    FROM records)
SELECT partition_no, record_offset, wrapped,
       CASE WHEN record_value IS NULL OR json_type(element) = 'NULL' THEN 'tombstone'
            WHEN document IS NULL THEN 'bad_json'
            WHEN {_matches_field_types(_ENVELOPE_FIELDS)}
                 AND {json_member("element", "reading_id", "BIGINT")} IS NOT NULL THEN 'ok'
            ELSE 'bad_record' END AS status,
       {_typed(_ENVELOPE_FIELDS)}
FROM opened"""

TOPIC_TO_SERIES_MEANS = f"""
WITH {_BLOCKS_CTE},
points AS (
    SELECT DISTINCT {json_member("element", "reading_guid", "VARCHAR")} AS guid,
           {json_member("element", "reading_value", "DOUBLE")} AS value,
           {json_member("element", "sensor_id", "BIGINT")} AS sensor_id,
           {json_member("element", "reading_timestamp", "BIGINT")} AS time_ms
    FROM elements)
SELECT sensor_id, {floor_to("time_ms", 5000)} AS bucket_start_ms, count(*) AS point_count,
       avg(value) AS mean_value
FROM points WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL"""
