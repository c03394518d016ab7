"""Text column expressions."""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    coalesce,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract,
    regexp_extract_all,
    right,
    rtrim,
    split,
    translate,
    when,
)

from gaugeworks.functions.numbers import to_column, long

# Space, tab, line feed, vertical tab, form feed and carriage return.
ASCII_WHITESPACE = " \t\n\v\f\r"

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def decode_utf8(data: Column | str) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(to_column(data).cast("string"))


def lower_hex(data: Column | str) -> Column:
    """Encode bytes as a lowercase hexadecimal string."""
    return lower(F.hex(data))


def split_tokens(text: Column | str, separators: str) -> Column:
    """Split on each separator character, dropping only trailing empty tokens.

    An empty string yields one empty token; a string containing only separators yields none.
    """
    text = to_column(text)
    trimmed = rtrim(text, lit(separators))
    pattern = (
        "[" + "".join(f"\\x{{{ord(separator):x}}}" for separator in separators) + "]"
    )
    only_separators = (trimmed == "") & (text != "")
    return when(only_separators, array()).otherwise(split(trimmed, pattern))


def find_matching_terms(text: Column | str, terms: Iterable[str]) -> Column:
    """Return the sorted, distinct terms that match whole words in the text, ignoring ASCII case.

    A word is a maximal run of Unicode letters and decimal digits.
    """
    lowered = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    words = split(lowered, r"[^\p{L}\p{Nd}]+")
    search_terms = sorted({term.translate(_ASCII_LOWER) for term in terms if term})
    return array_intersect(lit(search_terms).cast("array<string>"), words)


def shard_of(identifier: Column | str, num_shards: int) -> Column:
    """Return an id's numeric suffix modulo ``num_shards``, or 0 if it has no trailing ASCII digit.

    The suffix can be arbitrarily long.
    """
    if 100 % num_shards == 0:
        # Fast path: the remainder depends only on the last two digits.
        last_digits = regexp_extract(right(identifier, lit(2)), r"[0-9]*\z", 0)
        return coalesce(last_digits.try_cast("int") % num_shards, lit(0))
    digits = regexp_extract(identifier, r"(?<![0-9])[0-9]++\z", 0)
    digitwise_remainder = aggregate(
        regexp_extract_all(digits, lit("[0-9]"), 0),
        long(0),
        lambda acc, digit: (acc * 10 + digit.cast("long")) % num_shards,
    )
    return coalesce(digits.try_cast("long") % num_shards, digitwise_remainder).cast(
        "int"
    )
