"""Explicit schemas for the input tables, used instead of schema inference.

``seq`` is a feed's arrival sequence number and ``ts_ms`` is the event time in epoch milliseconds.
"""

SENSOR_READINGS = """
    seq bigint, sensor_id string, ts_ms bigint, temperature double, location string,
    arrived_at timestamp"""

SMOKE_SAMPLES = (
    "seq bigint, sensor_id bigint, ts_ms bigint, density double, status_code int"
)

SENSOR_CONTROLS = """
    seq bigint, sensor_id string, ts_ms bigint, kind string, duration_ms bigint,
    threshold double"""

SENSOR_INFO_FEED = (
    "seq bigint, sensor_id bigint, sensor_model string, managed_by string"
)

PRESSURE_SAMPLES = (
    "seq bigint, sensor_id double, sampled_at timestamp, pressure decimal(15,5)"
)

DB_READINGS = """
    reading_id bigint, reading_guid string, reading_timestamp timestamp, reading_value double,
    reading_description string, sensor_id string"""

DB_CHANGES = f"change_seq bigint, {DB_READINGS}"

POST_FEED = "seq bigint, received_at timestamp, payload string"

TOPIC_RECORDS = """
    topic string, partition_no int, record_offset bigint, record_time timestamp,
    record_key binary, record_value binary"""

SCHEMA_REGISTRY = (
    "schema_id bigint, subject string, schema_version int, schema_text string"
)

REST_BATCHES = (
    "request_id bigint, received_at timestamp, body_format string, body string"
)

CUSTOMER_PROFILES = """
    profile_id bigint, first_name string, last_name string, nick_name string, age int,
    height float, weight float, automated_email boolean, phone_number string, email string,
    customer_emails array<string>,
    customer_address struct<
        address: string, city: string, postcode: struct<member0: string, member1: int>,
        type: string>,
    signup_ts timestamp"""

PAYMENTS = "id string, amount double"

SCHEMAS_BY_TABLE = {
    "sensor_readings": SENSOR_READINGS,
    "smoke_samples": SMOKE_SAMPLES,
    "sensor_controls": SENSOR_CONTROLS,
    "sensor_info_feed": SENSOR_INFO_FEED,
    "pressure_samples": PRESSURE_SAMPLES,
    "db_readings": DB_READINGS,
    "db_changes": DB_CHANGES,
    "post_feed": POST_FEED,
    "topic_records": TOPIC_RECORDS,
    "schema_registry": SCHEMA_REGISTRY,
    "rest_batches": REST_BATCHES,
    "customer_profiles": CUSTOMER_PROFILES,
    "payments": PAYMENTS,
}
