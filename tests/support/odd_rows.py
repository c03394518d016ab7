"""Edge-case rows for every input table. All rows, including malformed payloads, are synthetic.

Timestamps are epoch microseconds. IDs do not overlap with those in the sample tables.
"""

import random
from decimal import Decimal
from math import inf, nan

BASE_TIME_MS = 1_709_603_000_000
BASE_TIME_MICROS = BASE_TIME_MS * 1000
LONG_MAX = 2**63 - 1


def _add_sequence_numbers(*rows: tuple) -> list[tuple]:
    return [(10**15 + 3 * index, *row) for index, row in enumerate(rows)]


def _make_duplicated_topic_records(topic: str, *values) -> list[tuple]:
    """Build two records with the same offset for each value, all in a dedicated partition."""
    return 2 * [
        (topic, 99, 62 + n, BASE_TIME_MICROS + 999 * n, None, v)
        for n, v in enumerate(values)
    ]


def _generate_boundary_rows(count: int, *choices: list) -> list[tuple]:
    """Generate rows of random choices, timestamped on or near window and delay boundaries.

    Event times advance over one minute, with late events and a gap of exactly one hour.
    """
    pick = random.Random(count).choice

    def generate_event_time(index: int) -> int:
        second = index * 60 // count + (3600 if index > count * 0.6 else 0)
        lag_seconds = pick([0, 0, 0, 1, 4, 5, 9, 10, 14, 15, 60])
        return (
            BASE_TIME_MS
            + 3_000_000
            + (second - lag_seconds) * 1000
            + pick([-2, -1, -1, 0] + [-500] * 9)
        )

    return [(generate_event_time(index), *map(pick, choices)) for index in range(count)]


_SENSORS = ["sensor_9", "sensor_9", "sensor_1", "sensor_2", "\uffff", "😀"]
_TEMPERATURES = [0.0, 10.0, 11.0, 12.1, 30.0, 32.0, 60.0, 61.0, 100.0, 100.5, 110.0]

SENSOR_READINGS = _add_sequence_numbers(
    *(
        (sensor, ts_ms, temperature, "hall", BASE_TIME_MICROS)
        for ts_ms, sensor, temperature in _generate_boundary_rows(
            900, _SENSORS, _TEMPERATURES
        )
    ),
    *(
        (sensor, ts_ms, temperature, None, BASE_TIME_MICROS)
        for sensor, ts_ms, temperature in [
            (None, BASE_TIME_MS, 50.0),
            ("sensor_9", None, 50.0),
            ("sensor_9", BASE_TIME_MS, None),
            ("sensor_9", BASE_TIME_MS, nan),
            ("sensor_9", BASE_TIME_MS, inf),
            ("sensor_9", BASE_TIME_MS, -inf),
            ("sensor_9", BASE_TIME_MS, 100.0),
            ("sensor_9", BASE_TIME_MS, 100.0),
            ("sensor_9", BASE_TIME_MS, 500.0),
            ("sensor_9", BASE_TIME_MS - 1, 500.0),
            ("", -1, 32.0),
            ("", -5000, 0.0),
            ("", -5001, 31.5),
            ("", 0, -4.25),
            ("___", BASE_TIME_MS, 10.0),
            ("___", BASE_TIME_MS, 11.0),
            ("___", BASE_TIME_MS + 1000, 60.0),
            ("_a__b__", BASE_TIME_MS + 4999, 101.0),
            ("sensor_7\n", BASE_TIME_MS + 5000, 61.0),
            ("sensor_٣", BASE_TIME_MS, 61.0),
            ("sensor_" + "9" * 60 + "14", BASE_TIME_MS, 61.0),
            ("far_ahead", 4 * 10**18, 70.0),
            ("far_ahead", 4 * 10**18, 80.0),
            ("far_ahead", 4 * 10**18, 400.0),
        ]
    ),
)

SMOKE_SAMPLES = _add_sequence_numbers(
    *(
        (9, *sample)
        for sample in _generate_boundary_rows(90, [3.0, 3.1, 6.0, 6.1], [0, 1])
    ),
    (None, BASE_TIME_MS, 3.0, 1),
    (1, BASE_TIME_MS, 6.0, -3),
    (1, BASE_TIME_MS, nan, -2),
    (1, None, 1.0, 1),
    (-7, -1, -inf, 2**31 - 1),
    (LONG_MAX, -5000, -1.0, -(2**31) + 1),
    (2, BASE_TIME_MS + 4999, 3.0, None),
)

SENSOR_CONTROLS = _add_sequence_numbers(
    *(
        ("sensor_9", *command)
        for command in _generate_boundary_rows(
            60, ["switch", "threshold"], [1, 1000], [0.0, 1.0, 1.1]
        )
    ),
    ("___", BASE_TIME_MS, "switch", 1000, None),
    ("___", BASE_TIME_MS, "switch", 1, None),
    ("", -5001, "switch", 0, None),
    ("", -5001, "switch", -10, None),
    ("", -5001, "Switch", 10**6, None),
    ("far_ahead", BASE_TIME_MS, "switch", LONG_MAX, None),
    ("far_ahead", None, "switch", LONG_MAX, None),
    (None, BASE_TIME_MS, "switch", 5, None),
    ("___", BASE_TIME_MS, "threshold", None, 9.0),
    ("___", BASE_TIME_MS, "threshold", None, 0.5),
    ("___", BASE_TIME_MS + 1, "threshold", None, nan),
    ("___", BASE_TIME_MS + 1001, "threshold", None, 99.0),
)

SENSOR_INFO_FEED = _add_sequence_numbers(
    (9, "Model X", "Ada"),
    (9, " model x", "ADA "),
    (9, None, "Bo"),
    (None, "Model Y", "Bo"),
    (-7, "", ""),
)

PRESSURE_SAMPLES = _add_sequence_numbers(
    (1.5, BASE_TIME_MICROS, Decimal("0.5")),
    (nan, BASE_TIME_MICROS, Decimal("0.5")),
    (inf, BASE_TIME_MICROS, Decimal("0.5")),
    (2.0**63, BASE_TIME_MICROS, Decimal("0.5")),
    (1e15, -1, Decimal("9999999999.99999")),
    (1e15, -2, Decimal("9999999999.99998")),
    (-7.0, BASE_TIME_MICROS, Decimal("0.00001")),
    (-7.0, BASE_TIME_MICROS, Decimal("0.00002")),
    (-7.0, None, None),
)

DB_READINGS = _add_sequence_numbers(
    (None, BASE_TIME_MICROS, 0.987, None, "1"),
    ("", BASE_TIME_MICROS + 1, 0.988, "", "1"),
    ("g", BASE_TIME_MICROS - 1, nan, '__UPDATED__ "quoted" \\ \r\n\u2028 \x00 😀', "1"),
    ("g", BASE_TIME_MICROS, -inf, "null", " 1"),
    ("h", -1, -0.05, "before 1970", ""),
    ("i", BASE_TIME_MICROS, 7.0, "no sensor", None),
    *(
        ("j", BASE_TIME_MICROS + minute * 60_000_000, 0.57, "on the limit", "steady")
        for minute in range(8)
    ),
    *(
        ("k", BASE_TIME_MICROS + minute * 60_000_000, 0.58, "above it", "high")
        for minute in (0, 1, 7, 13)
    ),
)

DB_CHANGES = 2 * _add_sequence_numbers(
    (10**15, "ignored", BASE_TIME_MICROS + 10**10, 0.1, "first", "2"),
    (10**15, None, 5, None, None, None),
    (10**15 + 6, "g", BASE_TIME_MICROS + 10**10, nan, "", "1"),
    (-5, "below", BASE_TIME_MICROS + 10**10, 0.2, "slow insert", "3"),
    (10**16, "above", 7, inf, "old time", "3"),
)

POST_FEED = _add_sequence_numbers(
    *(
        (BASE_TIME_MICROS, payload)
        for payload in [
            None,
            "",
            "null",
            '[{"id": 1, "text": "usa"}]',
            '{"id": 1, "text": "usa',
            '{"id": 1, "text": "usa"} trailing',
            '{"id": "1", "text": "usa"}',
            '{"id": 1.0, "text": "usa"}',
            '{"id": 9223372036854775808, "text": "usa"}',
            '{"ID": 1, "user": {"id": 1}, "text": "usa"}',
            '{"delete": {"status": {"id": 2}}}',
            '{"id":2,"text":"#Sport, \\u0055SA_x sports sport24 ésoccer","timestamp_ms":"007"}',
            '{"id": 2, "text": "edited: bitcoin bitcoin", "created_at": 5, "timestamp_ms": "-5"}',
            '{"id": -9223372036854775808, "text": "", "timestamp_ms": -5}',
            '{"id": 3, "text": ["usa"], "delete": {"status": {"id": 2}}}',
            '{"id": 3, "text": "politics", "timestamp_ms": "99999999999999999999"}',
            '{"id": null, "delete": {"status": {"id": 3}}}',
            '{"delete": {"status": {"id": "2"}}}',
        ]
    )
)

_PERSON_JSON_FIELDS = (
    '"first_name": "A", "last_name": "", "height": 1e2, "weight": 16777217'
)
_READING_JSON_FIELDS = '"reading_guid": "g", "sensor_id": -1, "reading_timestamp": -1'

TOPIC_RECORDS = [
    *_make_duplicated_topic_records(
        "text_lines",
        None,
        b"",
        b" \t ",
        b" a  b\x0b\x0cc\r\n",
        b"\xffx\xfe",
        "no\u00a0break é",
    ),
    *_make_duplicated_topic_records(
        "customers_json",
        None,
        b'{"first_name": "\xff"}',
        "{}",
        "[]",
        '"{}"',
        f'{{{_PERSON_JSON_FIELDS}, "age": 2147483647, "phone_number": null}}',
        f'{{{_PERSON_JSON_FIELDS}, "age": 2147483648, "email": null}}',
        f'{{{_PERSON_JSON_FIELDS}, "age": 41.0, "phone_number": 5}}',
        f'{{{_PERSON_JSON_FIELDS}, "age": "41", "Email": 5}}',
        f'{{{_PERSON_JSON_FIELDS}, "age": -1, "automated_email": null}}',
        f'{{{_PERSON_JSON_FIELDS}, "age": 0, "automated_email": false}}',
    ),
    *_make_duplicated_topic_records(
        "reading_blocks",
        None,
        '{"data": null}',
        '{"data": "[]"}',
        '{"data": []}',
        '{"data": [null, 5, [], {}, {"sensor_id": 1.0}, {"reading_value": "1"}]}',
        f'{{"data": [{{{_READING_JSON_FIELDS}, "reading_value": 1}}, {{{_READING_JSON_FIELDS}, "reading_value": 1.0}}]}}',
        f'{{"data": [{{{_READING_JSON_FIELDS}, "reading_value": 3, "reading_description": 5}}]}}',
    ),
    *_make_duplicated_topic_records(
        "reading_envelopes",
        None,
        "null",
        "{",
        "[1]",
        '{"schema": null, "payload": null}',
        '{"schema": null, "payload": {"reading_id": 1, "reading_value": 2}}',
        '{"schema": {}, "payload": "text"}',
        '{"payload": {"reading_id": 1}}',
        '{"payload": 5, "reading_id": 1, "sensor_id": null}',
        '{"reading_id": 1, "sensor_id": 5}',
    ),
    *_make_duplicated_topic_records(
        "notes_avro", None, b"", b"\0\0\0\0", b"\1\0\0\0\5\0", b"\0\xff\xff\xff\xff"
    ),
    *_make_duplicated_topic_records(
        "customers_avro",
        b"\0\0\0\0\1",
        b"\0\0\0\0\7\2",
        b"\0\0\0\0\x63",
        b"\0\0\0\0\1" + bytes(20),
    ),
    ("expired", 0, 0, -1, b"", None),
]

SCHEMA_REGISTRY = [(99, "broken-value", 1, '{"type": "nothing of the kind"}')]

REST_BATCHES = _add_sequence_numbers(
    *(
        (BASE_TIME_MICROS, body_format, body)
        for body_format in ("binary", "json", "avro")
        for body in [
            None,
            '{"records": {}}',
            '{"records": []}',
            '{"records": [null, "YQ==", {}, {"value": null}, {"key": null, "value": ""}]}',
            '{"records":[{"value":"YQ"},{"value":"YQ==\\n"},{"value":"===="},{"value":"a-_b"}]}',
            '{"records":[{"key":5,"value":"YQ=="},{"value":"YQ==","partition":2147483648}]}',
            '{"records": [{"key": "+/8=", "value": "12", "partition": "1"}, {"value": [1, [2]]}]}',
            '{"records": [{"value": 1e2}, {"value": 123456789012345678901}, {"value": false}]}',
            '{"records":[{"value":{"name":"","age":{"int":-1},"more":1},"partition":-4}]}',
            '{"records":[{"value":{"name":"A"}},{"value":{"name":"A","age":{"int":null}}}]}',
            '{"records": [{"value": {"name": "A", "age": {"int": 1, "long": 1}}}]}',
        ]
    )
)

CUSTOMER_PROFILES = _add_sequence_numbers(
    (),
    ("", "", "", -(2**31), 0.0, -1.5, None, "", "", [], {"postcode": {}}, -1),
    (
        "A",
        "B",
        None,
        1,
        nan,
        1.0,
        False,
        None,
        None,
        [None, "x", "x"],
        {"type": "po box"},
    ),
    (
        "A",
        "B",
        None,
        1,
        1.0,
        inf,
        False,
        "1",
        None,
        None,
        {"postcode": {"member1": -7}},
    ),
    (
        "Ünal " * 40,
        "李",
        "null",
        2**31 - 1,
        1e-40,
        3e38,
        False,
        None,
        None,
        ["y"],
        {"type": "PO BOX", "postcode": {"member0": "007", "member1": 8}},
        1999,
    ),
)

EDGE_CASE_ROWS = {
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
}
