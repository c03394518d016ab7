"""Read and write folders of Avro container files with Spark's built-in Avro format."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from gaugeworks.functions.avro_schema import SchemaError, can_read
from gaugeworks.session import settings
from gaugeworks.sources.folders import Folder

# The short name "avro" works only with a module that PySpark doesn't ship; the class is built in.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

_SCHEMAS_DIR = "_schemas"


def write_avro(
    df: DataFrame, folder: Folder, schema_text: str, deflate_level: int | None = None
) -> None:
    """Append Avro files with the given schema. The folder may contain other schema versions."""
    codec_conf = (
        {}
        if deflate_level is None
        else {"spark.sql.avro.deflate.level": str(deflate_level)}
    )
    codec = "snappy" if deflate_level is None else "deflate"
    with settings(df.sparkSession, codec_conf):
        df.write.save(
            folder.path,
            AVRO_FORMAT,
            "append",
            avroSchema=schema_text,
            compression=codec,
        )
    # Store each writer schema once so compatibility can be checked without opening every file.
    schema_file = hashlib.sha256(schema_text.encode()).hexdigest() + ".json"
    if not (folder / _SCHEMAS_DIR / schema_file).exists():
        (folder / _SCHEMAS_DIR).write_json(schema_file, schema_text)


def read_avro(folder: Folder, reader_schema: str | None = None) -> DataFrame:
    """Read Avro files with their embedded schema, or resolve all versions to ``reader_schema``.

    Fails fast with ``SchemaError`` if the reader schema is incompatible with a schema stored by
    ``write_avro``. Incompatible files from other writers only fail at scan time.
    """
    reader = folder.spark.read.format(AVRO_FORMAT)
    if reader_schema is None:
        return reader.load(folder.path)
    for schema_file in (folder / _SCHEMAS_DIR).find_names(r"\w+\.json"):
        writer_schema = (folder / _SCHEMAS_DIR).read_json(schema_file)
        if not can_read(folder.spark, reader_schema, writer_schema):
            raise SchemaError(
                f"the reader cannot resolve files written as {writer_schema}"
            )
    return reader.option("avroSchema", reader_schema).load(folder.path)


def select_fields(df: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Select the given fields, filling missing ones with nulls of string type."""
    null_string = lit(None).cast("string")
    return df.select(
        *(n if n in df.columns else null_string.alias(n) for n in field_names)
    )
