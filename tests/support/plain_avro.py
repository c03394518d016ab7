"""Single-record reference codec backed by the Avro Java library, for verifying the batch codec.

Values are passed and returned in Avro's JSON encoding.
"""

from __future__ import annotations

import json
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession


class AvroDecodeError(Exception):
    pass


class ReferenceAvroCodec:
    def __init__(self, spark: SparkSession, schema_text: str):
        def get_jvm_class(name: str):
            return getattr(spark._jvm, name)

        self._schema = get_jvm_class("org.apache.avro.Schema$Parser")().parse(
            schema_text
        )
        self._reader = get_jvm_class("org.apache.avro.generic.GenericDatumReader")(
            self._schema
        )
        self._writer = get_jvm_class("org.apache.avro.generic.GenericDatumWriter")(
            self._schema
        )
        self._decoders = get_jvm_class("org.apache.avro.io.DecoderFactory").get()
        self._encoders = get_jvm_class("org.apache.avro.io.EncoderFactory").get()
        self._buffer = get_jvm_class("java.io.ByteArrayOutputStream")

    def encode(self, value: Any) -> bytes:
        text, buffer = json.dumps(value), self._buffer()
        decoder = self._decoders.jsonDecoder(self._schema, text)
        return self._copy(decoder, self._encoders.binaryEncoder(buffer, None), buffer)

    def decode(self, body: bytes) -> Any:
        decoder = self._decoders.binaryDecoder(body, None)
        buffer = self._buffer()
        try:
            text = self._copy(
                decoder, self._encoders.jsonEncoder(self._schema, buffer), buffer
            )
        except (Py4JJavaError, PySparkException) as error:
            raise AvroDecodeError from error
        return json.loads(text)

    def _copy(self, decoder, encoder, buffer) -> bytes:
        self._writer.write(self._reader.read(None, decoder), encoder)
        encoder.flush()
        return bytes(buffer.toByteArray())


def encode_wire_format(schema_id: int, body: bytes) -> bytes:
    return b"\0" + schema_id.to_bytes(4, "big") + body
