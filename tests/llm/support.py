"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "a\u00a0b\u2028c \x00 d",
    "😀 İß ǅ 漢字",
    "1 2 3 !",
]


def table(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame from ``rows``, coalesced to two partitions."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    return spark.createDataFrame(arrow_table).coalesce(2)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, enumerate(texts), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, ``computed`` and one whose name needs quoting, all set to 'mine'."""
    return df.withColumns(
        {name: lit("mine") for name in (*names, "computed", "odd.name")}
    )


def generate_words(seed: int, num_words: int) -> list[str]:
    rng = random.Random(seed)
    letters = "abcdefghiklmnoprstu"
    return [
        "".join(rng.choices(letters, k=rng.randint(4, 11))) for _ in range(num_words)
    ]


def generate_text(seed: int, num_words: int) -> str:
    return " ".join(generate_words(seed, num_words))
