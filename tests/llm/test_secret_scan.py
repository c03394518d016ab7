"""Tests for pattern-based and entropy-based secret detection. All keys and passwords are fake."""

import math
import random
import string
from collections import Counter

import pyarrow as pa
import pytest

from gaugeworks.llm.secret_scan import (
    SecretScanner,
    find_secrets,
    redact_secrets,
    window_entropies,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

ALPHANUMERIC = string.ascii_letters + string.digits


def generate_key(seed, alphabet=ALPHANUMERIC, length=40):
    return "".join(random.Random(seed).choices(alphabet, k=length))


def scan(text, scanner=SecretScanner()):
    return scanner.scan(pa.array([text]))[0]


def test_sliding_window_entropy_matches_direct_calculation():
    text = generate_key(1, "abc", 300) + generate_key(2)
    windows = (Counter(text[i : i + 20]) for i in range(len(text) - 19))
    expected = [
        -sum(n / 20 * math.log2(n / 20) for n in counts.values()) for counts in windows
    ]
    assert list(window_entropies(text, 20)) == pytest.approx(expected)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("😀 API_Key\" : 'abc.de'", [("assign", 2, 20)]),
        ("password=short", []),
        ("token: token: abcdefg", []),
        ("to\u212aen=abcdefg ſecret=abcdefg token\t=abcdefg", []),
        ("xAKIA" + 16 * "A" + " AKIA" + 15 * "A", [("access", 1, 21)]),
        ("G" + 24 * "a" + " " + 23 * "a", [("hex", 1, 25)]),
        ("secret=" + 24 * "0", [("assign", 0, 31), ("hex", 7, 31)]),
    ],
)
def test_detects_known_patterns(text, expected):
    assert scan(text) == expected


@pytest.mark.parametrize(
    "alphabet",
    [
        ALPHANUMERIC,
        ALPHANUMERIC + "+/",
        "0123456789ABCDEF",
        string.ascii_uppercase + "234567",
    ],
)
def test_entropy_detects_random_keys_without_known_pattern(alphabet):
    results = [scan(f"see {generate_key(seed, alphabet)}.") for seed in range(300)]
    assert sum(any(span[1:] == (4, 44) for span in spans) for spans in results) >= 290


def test_sliding_window_detects_key_inside_low_entropy_padding():
    assert scan(200 * "0" + generate_key(1, length=26) + 200 * "z")


@pytest.mark.parametrize(
    "text",
    [
        "7F3A9C21-5B4E-4D68-A0C7-1E2B8D94F6A3",
        "sha384-" + generate_key(3),
        "getHTTPResponseHandlerFactory2",
        "usr/local/lib/python3/site-packages/quick_brown_fox",
        "QUICK_BROWN_FOX_JUMPS_OVER",
        "unverhaeltnismaessigkeitspruefung",
        string.ascii_letters + string.digits,
    ],
)
def test_allow_list_suppresses_false_positives(text):
    assert scan(text) == []


def test_allow_list_is_configurable_but_never_suppresses_pattern_matches():
    assert scan("sha384-" + generate_key(3), SecretScanner(allow_list=()))
    text = f"token={generate_key(4)} {generate_key(5)}"
    assert [span.kind for span in scan(text)] == ["assign", "entropy_base64"]
    assert [span.kind for span in scan(text, SecretScanner(allow_list=[".*"]))] == [
        "assign"
    ]


def test_scans_and_redacts_edge_case_rows(spark):
    long_text = generate_text(1, 100_000)
    secret_text = f"é secret={24 * 'a'} and {generate_key(6)}"
    texts = [*EDGE_CASE_TEXTS, secret_text, secret_text, f"{long_text} passwd:hunter22"]
    df = with_conflicting_columns(documents(spark, texts), "spans", "masked")
    spans = [[tuple(span) for span in row.spans] for row in find_secrets(df).collect()]
    assert spans[: len(EDGE_CASE_TEXTS)] == len(EDGE_CASE_TEXTS) * [[]]
    assert (
        spans[-3]
        == spans[-2]
        == [("assign", 2, 33), ("hex", 9, 33), ("entropy_base64", 38, 78)]
    )
    assert spans[-1] == [("assign", len(long_text) + 1, len(long_text) + 16)]

    redacted_df = redact_secrets(df)
    assert redacted_df.columns == df.columns
    expected = [
        *EDGE_CASE_TEXTS,
        *2 * ["é [SECRET] and [SECRET]"],
        f"{long_text} [SECRET]",
    ]
    assert [row.text for row in redacted_df.collect()] == expected
    assert find_secrets(df.limit(0)).isEmpty() and redact_secrets(df.limit(0)).isEmpty()
