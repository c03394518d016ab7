"""Detect credentials in text using regex patterns and Shannon entropy.

Candidates are long runs of characters commonly used in keys. Within a candidate, each character
class has its own window size and entropy threshold, since a 16-character hex alphabet cannot reach
the entropy of the 64-character Base64 alphabet. Detection takes a single pass with no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import log2
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from gaugeworks.llm.tasks import (
    clean_text_column,
    unique_column_name,
    with_computed_columns,
)


class SecretSpan(NamedTuple):
    """A detected secret, located by zero-based code point offsets (end exclusive)."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class SecretPattern:
    """A regex for a known secret format.

    ``least`` is the minimum length of the last captured group, or of the match if there is none.
    """

    kind: str
    pattern: str
    least: int

    def spans(self, text: str) -> Iterator[SecretSpan]:
        for match in re.finditer(self.pattern, text, re.ASCII):
            if len(match[match.lastindex or 0]) >= self.least:
                yield SecretSpan(self.kind, *match.span())


@dataclass(frozen=True)
class CharacterClass:
    """Flags a run of these characters if any window's entropy reaches ``bits`` per character."""

    kind: str
    characters: str
    window: int
    bits: float

    def spans(self, text: str, start: int, end: int) -> Iterator[SecretSpan]:
        for match in re.compile(f"[{self.characters}]{{{self.window},}}").finditer(
            text, start, end
        ):
            if any(
                entropy >= self.bits
                for entropy in window_entropies(match[0], self.window)
            ):
                yield SecretSpan(self.kind, *match.span())


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        least=6,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]+", least=20),
    SecretPattern("hex", r"[0-9a-f]{24,}", least=24),
)

# Decimal numbers have at most 3.32 bits of entropy per character, which is below every threshold.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "0-9A-Fa-f", window=24, bits=3.33),
    CharacterClass("entropy_base32", "A-Z2-7", window=24, bits=3.75),
    CharacterClass("entropy_base64", "A-Za-z0-9+/_-", window=20, bits=3.85),
)

# Known high-entropy false positives. Each pattern (RE2 syntax) must match the entire candidate.
ALLOW_LIST = (
    # UUIDs
    r"(?i)([a-z_/-]*[=/_-])?[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}",
    # Integrity checksums of packages and scripts
    r"sha(1|256|384|512)-.*",
    # Placeholders and sequential characters
    r"(?i).*(example|placeholder|changeme|redacted|xxxxxx|abcdefgh|0123456789).*",
    # Words, identifiers and paths
    r"[+/_=-]*((([A-Z]?[a-z]+)([A-Z]{1,5}[a-z]{2,})*[0-9]{0,4}|[A-Z]+|[0-9]+)([+/_=-]+|$))+",
)

_CANDIDATE_PATTERN = r"[A-Za-z0-9+/_=-]{20,}"
_SPANS_SCHEMA = "spans array<struct<kind: string, start: long, end: long>>"


def window_entropies(text: str, window: int) -> Iterator[float]:
    """Yield the Shannon entropy of each sliding window of an ASCII string, in bits per character.

    Entropy is ``log2(w) - sum(c * log2(c)) / w`` over the character counts ``c``. Each step updates
    only two counts, so it takes constant time regardless of window size.
    """
    entropy_terms = [0.0, *(count * log2(count) for count in range(1, window + 1))]
    codes = text.encode()
    counts = [0] * 128
    total = 0.0
    for position, incoming in enumerate(codes):
        if position >= window:
            outgoing = codes[position - window]
            counts[outgoing] -= 1
            total -= (
                entropy_terms[counts[outgoing] + 1] - entropy_terms[counts[outgoing]]
            )
        total += entropy_terms[counts[incoming] + 1] - entropy_terms[counts[incoming]]
        counts[incoming] += 1
        if position >= window - 1:
            yield log2(window) - total / window


@dataclass(frozen=True)
class SecretScanner:
    """A configurable secret scanner. The allow-list applies only to entropy-based findings."""

    shapes: Sequence[SecretPattern] = SECRET_PATTERNS
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    allow_list: Sequence[str] = ALLOW_LIST

    def scan(self, texts: pa.Array) -> list[list[SecretSpan]]:
        """Return each text's findings, sorted by start offset, then by pattern and class order."""
        findings: list[list[SecretSpan]] = [[] for _ in range(len(texts))]
        for secret_pattern in self.shapes:
            for row, text in _matching(texts, secret_pattern.pattern):
                findings[row] += secret_pattern.spans(text)
        for row, text, candidates in self._candidates(texts):
            findings[row] += self._random_runs(text, candidates, findings[row])
        return [sorted(spans, key=lambda span: span.start) for spans in findings]

    def _candidates(self, texts: pa.Array) -> Iterator[tuple[int, str, list[re.Match]]]:
        rows = [
            (row, text, list(re.finditer(_CANDIDATE_PATTERN, text)))
            for row, text in _matching(texts, _CANDIDATE_PATTERN)
        ]
        candidates = pa.array(
            {match[0] for *_, matches in rows for match in matches}, pa.string()
        )
        allow_pattern = "|".join(f"(?:{pattern})" for pattern in self.allow_list)
        allowed = {
            candidate
            for _, candidate in _matching(candidates, f"^(?:{allow_pattern})$")
        }
        for row, text, matches in rows:
            yield row, text, [match for match in matches if match[0] not in allowed]

    def _random_runs(
        self, text: str, candidates: list[re.Match], known_spans: list[SecretSpan]
    ) -> list[SecretSpan]:
        """Return the high-entropy spans that are not fully covered by earlier findings."""
        covered, new_spans = np.zeros(len(text), bool), []
        for span in known_spans:
            covered[span.start : span.end] = True
        for candidate in candidates:
            for character_class in self.classes:
                for span in character_class.spans(text, *candidate.span()):
                    if not covered[span.start : span.end].all():
                        covered[span.start : span.end] = True
                        new_spans.append(span)
        return new_spans


def find_secrets(
    docs: DataFrame, scanner: SecretScanner = SecretScanner()
) -> DataFrame:
    """Add a ``spans`` column of all secrets found in ``text``: (kind, start, end) in code points.

    Each pattern yields full, leftmost, non-overlapping matches. Spans of different kinds may
    overlap, and ties on start offset follow the scanner's order. Null or empty text has no spans.
    Rows are scanned independently, so duplicate rows get identical results. An existing ``spans``
    column is replaced.
    """
    return with_computed_columns(
        docs, clean_text_column(), lambda texts: [scanner.scan(texts)], _SPANS_SCHEMA
    )


def redact_secrets(
    docs: DataFrame, scanner: SecretScanner = SecretScanner(), mask: str = "[SECRET]"
) -> DataFrame:
    """Replace each detected secret in ``text`` with ``mask``, merging overlapping spans.

    All rows and other columns are preserved. Texts with no findings, including nulls, are unchanged.
    """

    def redact_batch(texts: pa.Array) -> list[list[str | None]]:
        findings = zip(texts, scanner.scan(texts))
        return [
            [
                _mask_spans(text.as_py(), spans, mask) if spans else None
                for text, spans in findings
            ]
        ]

    masked_col = unique_column_name(docs, "masked")
    docs = with_computed_columns(
        docs, clean_text_column(), redact_batch, f"{masked_col} string"
    )
    return docs.withColumn("text", coalesce(masked_col, "text")).drop(masked_col)


def _mask_spans(text: str, spans: list[SecretSpan], mask: str) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += text[cursor : span.start], mask
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]


def _matching(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    """Return (index, text) for matching texts. Filtering in Arrow keeps the rest out of Python."""
    indices = pc.indices_nonzero(pc.match_substring_regex(texts, pattern))
    return zip(indices.to_pylist(), texts.take(indices).to_pylist())
