"""SQL fragments shared by the jobs' reference queries."""

READINGS_CTE = """
readings AS (
    SELECT * FROM sensor_readings
    WHERE sensor_id IS NOT NULL AND ts_ms IS NOT NULL AND isfinite(temperature))"""

CELSIUS_EXPR = "((temperature - 32) * (5::DOUBLE / 9))"

SENSORS_CTE = """
sensors AS (
    SELECT sensor_id, sensor_model, managed_by FROM sensor_info_feed
    WHERE sensor_id IS NOT NULL AND sensor_model IS NOT NULL AND managed_by IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY seq DESC) = 1)"""

LAST_CHANGES_CTE = """
last_changes AS (
    SELECT * EXCLUDE (change_seq) FROM db_changes
    QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY change_seq DESC) = 1)"""

PRECEDING_ROWS_WINDOW = (
    "(ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
)


def floor_to(value: str, size: int | str) -> str:
    return f"({value} - (({value}) % {size} + {size}) % {size})"


def window_end_expr(size_ms: int) -> str:
    """Return SQL for the end of the tumbling window that contains ``ts_ms``."""
    return f"({floor_to('ts_ms', size_ms)} + {size_ms})"


def epoch_millis_expr(timestamp: str) -> str:
    return f"({floor_to(f'epoch_us({timestamp})', 1000)} // 1000)"


PRESSURES_CTE = f"""
pressures AS (
    SELECT seq, try_cast(sensor_id AS BIGINT) AS sensor_id, {epoch_millis_expr("sampled_at")} AS time_ms,
           epoch_us(sampled_at) AS micros, pressure::DOUBLE AS pressure, pressure AS exact_pressure
    FROM pressure_samples
    WHERE sampled_at IS NOT NULL AND pressure IS NOT NULL
      AND try_cast(sensor_id AS BIGINT) = sensor_id)"""


def topic_records_cte(topic: str) -> str:
    return f"records AS (SELECT DISTINCT * FROM topic_records WHERE topic = '{topic}')"


def decode_utf8_expr(data: str) -> str:
    """Return SQL that decodes bytes as UTF-8, replacing each invalid byte with U+FFFD."""
    utf8_pattern = (
        "[0-7].|(?:C[2-9A-F]|D.)[89AB].|E.(?:[89AB].){2}|F[0-4](?:[89AB].){3}"
    )
    hex_sequences = f"regexp_extract_all(hex({data}), '{utf8_pattern}|..')"
    sanitized = f"[if(length(piece) = 2 AND piece >= '80', 'EFBFBD', piece) FOR piece IN {hex_sequences}]"
    return f"if({data} = ''::BLOB, '', decode(unhex(array_to_string({sanitized}, ''))))"


def try_cast_json(text: str) -> str:
    return f"try_cast({text} AS JSON)"


def json_member(document: str, path: str, data_type: str) -> str:
    """Return SQL that extracts a field as ``data_type``, or null on type mismatch or overflow."""
    allowed_json_types = {
        "VARCHAR": "'VARCHAR'",
        "BOOLEAN": "'BOOLEAN'",
        "INTEGER": "'BIGINT', 'UBIGINT'",
        "BIGINT": "'BIGINT', 'UBIGINT'",
    }.get(data_type, "'BIGINT', 'UBIGINT', 'DOUBLE'")
    value = f"try_cast(json_extract_string({document}, '$.{path}') AS {data_type})"
    return f"if(json_type({document}, '$.{path}') IN ({allowed_json_types}), {value}, NULL)"


def json_optional(document: str, path: str, data_type: str) -> str:
    """Return SQL that checks whether a JSON field is missing, null or a valid ``data_type``."""
    is_missing_or_null = f"coalesce(json_type({document}, '$.{path}'), 'NULL') = 'NULL'"
    return f"({is_missing_or_null} OR {json_member(document, path, data_type)} IS NOT NULL)"


def json_elements_cte(table: str, keys: str, json_text: str, array_path: str) -> str:
    """Return CTEs that explode a JSON array into ``elements``; position -1 means no array."""
    return f"""
documents AS (SELECT {keys}, {try_cast_json(json_text)} AS document FROM {table}),
arrays AS (
    SELECT {keys}, json_extract(document, '$.{array_path}[*]') AS items FROM documents
    WHERE json_type(document, '$.{array_path}') = 'ARRAY'),
elements AS (
    SELECT {keys}, (generate_subscripts(items, 1) - 1)::INTEGER AS position,
           unnest(items) AS element
    FROM arrays
    UNION ALL
    SELECT {keys}, -1, NULL FROM documents
    WHERE json_type(document, '$.{array_path}') IS DISTINCT FROM 'ARRAY')"""


def tokenize_expr(text: str, separator: str) -> str:
    """Return SQL that splits text on a single-character pattern and drops trailing empty tokens."""
    trimmed = f"regexp_replace({text}, '{separator}+$', '')"
    tokens = f"regexp_split_to_array({trimmed}, '{separator}')"
    return (
        f"CASE WHEN {text} = '' THEN [''] WHEN {trimmed} = '' THEN [] ELSE {tokens} END"
    )
