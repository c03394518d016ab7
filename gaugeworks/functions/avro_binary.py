"""Encode and decode individual values in Avro binary format, as used in topic messages.

Spark's ``to_avro`` and ``from_avro`` need a module that PySpark doesn't ship. These vectorised
Arrow UDFs process one field at a time across a whole batch, avoiding per-row Python overhead.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StringType, StructType

from gaugeworks.functions.avro_schema import Schema, SchemaError, parse_schema

# Pickle this module by value with the UDFs, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_FLOATS = {"float": np.dtype("<f4"), "double": np.dtype("<f8")}
_VARINT_BYTES = 10
# Items such as nulls take no bytes, so only this limit stops a corrupt count exhausting memory.
_MAX_EMPTY_ITEMS = 1 << 24
_NEEDS_ESCAPE = r'["\\\x00-\x1F\x{85}\x{2028}\x{2029}]'

# Matches well-formed UTF-8 byte sequences as defined by RFC 3629.
_UTF8 = (
    r"\A(?:[\x00-\x7F]|[\xC2-\xDF][\x80-\xBF]|\xE0[\xA0-\xBF][\x80-\xBF]"
    r"|[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}|\xED[\x80-\x9F][\x80-\xBF]|\xF0[\x90-\xBF][\x80-\xBF]{2}"
    r"|[\xF1-\xF3][\x80-\xBF]{3}|\xF4[\x80-\x8F][\x80-\xBF]{2})*\z"
)


def encode(value: Column, schema: Schema) -> Column:
    """Encode a column of the schema's Spark type as Avro. Nulls in non-nullable types raise."""

    @arrow_udf("binary")
    def avro_encode(values: pa.Array) -> pa.Array:
        return _encode(values, schema)

    return avro_encode(value.cast(schema.spark_type))


def decode(data: Column, writer_text: Column, reader_schema: Schema) -> Column:
    """Decode the leading Avro datum with the reader schema, returning ``status`` and ``value``.

    Each row supplies its writer schema. Fields match by name or alias: reader-only fields use their
    default, writer-only fields are dropped, and numeric types are promoted. The value is null
    unless the status is 'ok'; error statuses are 'unknown_schema', 'incompatible' and 'bad_body'.
    """

    def read_values(
        decoder: _VectorizedReader, writer_schema: Schema, rows: np.ndarray
    ) -> pa.Array:
        return decoder.read(writer_schema, reader_schema, rows)

    return _make_decoder_udf(read_values, reader_schema.spark_type)(data, writer_text)


def decode_to_json(data: Column, writer_text: Column) -> Column:
    """Like ``decode``, but return the value as Avro JSON using only the writer schema."""
    return _make_decoder_udf(_VectorizedReader.json, StringType())(data, writer_text)


def _make_decoder_udf(
    read_values: Callable, value_type: DataType
) -> Callable[[Column, Column], Column]:
    """Build a UDF that groups each batch by writer schema and decodes one group at a time."""
    arrow_type = to_arrow_type(value_type)

    def build_result(statuses: Sequence[str], values: pa.Array) -> pa.Array:
        columns = [pa.array(statuses, pa.string()), values.cast(arrow_type)]
        return pa.StructArray.from_arrays(columns, ["status", "value"])

    def build_null_result(status: str, payloads: pa.Array) -> pa.Array:
        return build_result(
            [status] * len(payloads), pa.nulls(len(payloads), arrow_type)
        )

    def decode_group(payloads: pa.Array, schema_json: str) -> pa.Array:
        try:
            writer_schema = parse_schema(schema_json, recursive=True)
        except SchemaError:
            return build_null_result("unknown_schema", payloads)
        decoder = _VectorizedReader(payloads)
        rows = np.arange(len(payloads))
        try:
            values = read_values(decoder, writer_schema, rows)
        except SchemaError:
            return build_null_result("incompatible", payloads)
        except RecursionError:
            # Bisect to isolate payloads that exceed the recursion limit, so the rest still decode.
            if len(payloads) == 1:
                return build_null_result("bad_body", payloads)
            halves = payloads[: len(payloads) // 2], payloads[len(payloads) // 2 :]
            return pa.concat_arrays(
                [decode_group(half, schema_json) for half in halves]
            )
        masked_values = values.take(pa.array(rows, mask=~decoder.intact))
        return build_result(pc.if_else(decoder.intact, "ok", "bad_body"), masked_values)

    @arrow_udf(StructType().add("status", "string").add("value", value_type))
    def avro_decode(payloads: pa.Array, writer_texts: pa.Array) -> pa.Array:
        schemas = writer_texts.fill_null("").dictionary_encode()
        indices = schemas.indices.to_numpy()
        texts = schemas.dictionary.to_pylist()
        groups = [
            decode_group(payloads.filter(indices == i), text)
            for i, text in enumerate(texts)
        ]
        return (
            _interleave(groups, indices)
            if groups
            else build_null_result("ok", payloads)
        )

    return avro_decode


def _build_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)


def _concat(*parts) -> pa.Array:
    return pc.binary_join_element_wise(*parts, b"", null_handling="replace")


def _scatter_with_nulls(values: pa.Array, mask: np.ndarray) -> pa.Array:
    """Scatter values to the positions where ``mask`` is true, filling the rest with nulls."""
    return values.take(pa.array(np.cumsum(mask) - 1, mask=~mask))


def _interleave(groups: Sequence[pa.Array], group_indices: np.ndarray) -> pa.Array:
    """Merge groups into row order, taking the next value from the group at each index."""
    return pa.concat_arrays(groups).take(
        np.argsort(np.argsort(group_indices, kind="stable"))
    )


def _build_struct_array(columns: dict[str, pa.Array], length: int) -> pa.Array:
    null_mask = pa.array(np.zeros(length, bool))
    return pa.StructArray.from_arrays(
        list(columns.values()), list(columns), mask=null_mask
    )


def _build_null_array(schema: Schema, length: int) -> pa.Array:
    return pa.nulls(length, to_arrow_type(schema.spark_type))


def _default_to_arrow(value, schema: Schema):
    """Convert a default from the schema's JSON to a Python value that Arrow accepts."""
    if value is None:
        return None
    if schema.kind == "union":
        first = _default_to_arrow(value, schema.choices[0])
        return {"member0": first} if len(schema.choices) > 1 else first
    if schema.kind == "record":
        return {
            f.name: _default_to_arrow(value.get(f.name, f.default), f.schema)
            for f in schema.fields
        }
    if schema.kind == "array":
        return [_default_to_arrow(item, *schema.members) for item in value]
    if schema.kind == "map":
        return [
            (key, _default_to_arrow(item, *schema.members))
            for key, item in value.items()
        ]
    return value.encode("latin-1") if schema.kind in ("bytes", "fixed") else value


def _is_zero_width(schema: Schema) -> bool:
    if schema.kind == "record":
        return all(_is_zero_width(field.schema) for field in schema.fields)
    return schema.kind == "null" or (schema.kind == "fixed" and not schema.size)


def _scalars_as_json(values: pa.Array) -> pa.Array:
    if pa.types.is_binary(values.type):
        values = pa.array(
            [value.decode("latin-1") for value in values.to_pylist()], pa.string()
        )
    text = values.cast(pa.string()).fill_null("null")
    if pa.types.is_string(values.type):
        needs_escape = pc.match_substring_regex(text, _NEEDS_ESCAPE)
        escaped = [
            json.dumps(value)[1:-1] for value in text.filter(needs_escape).to_pylist()
        ]
        text = pc.replace_with_mask(text, needs_escape, pa.array(escaped, pa.string()))
        return _concat(b'"', text.cast(pa.binary()), b'"')
    if pa.types.is_floating(values.type):
        for pattern, repl in (
            (r"-?\d+", r"\0.0"),
            ("(-?)inf", r'"\1Infinity"'),
            ("nan", '"NaN"'),
        ):
            text = pc.replace_substring_regex(text, f"^{pattern}$", repl)
    return text.cast(pa.binary())


def _encode_varints(numbers: np.ndarray) -> pa.Array:
    signed = numbers.astype(np.int64)
    zigzag = ((signed << 1) ^ (signed >> 63)).view(np.uint64)
    max_bytes = max(1, -(-int(zigzag.max(initial=0)).bit_length() // 7))
    shifted = zigzag[:, None] >> np.arange(0, 7 * max_bytes, 7, dtype=np.uint64)
    byte_mask = shifted != 0
    byte_mask[:, 0] = True
    varint_bytes = (shifted & 0x7F).astype(np.uint8) | (
        (shifted > 0x7F).astype(np.uint8) << 7
    )
    return _build_binary_array(_offsets(byte_mask.sum(axis=1)), varint_bytes[byte_mask])


def _encode(values: pa.Array, schema: Schema) -> pa.Array:
    kind = schema.kind
    empty_bytes = pa.repeat(b"", len(values))
    if kind == "union":
        return _encode_union(values, schema)
    if kind == "null":
        return empty_bytes
    if values.null_count:
        raise ValueError(f"null is not allowed as an Avro {schema.tag}")
    if kind == "record":
        fields = zip(values.flatten(), schema.fields)
        return _concat(
            empty_bytes, *(_encode(column, field.schema) for column, field in fields)
        )
    if kind in ("array", "map"):
        return _encode_items(values, schema)
    if kind == "enum":
        return _encode(
            pc.index_in(values, pa.array(schema.symbols)), Schema("int", schema.name)
        )
    if kind in ("string", "bytes", "fixed"):
        data = values.cast(pa.binary())
        lengths = pc.binary_length(values).to_numpy()
        if kind == "fixed" and (lengths != schema.size).any():
            raise ValueError(f"an Avro {schema.tag} has {schema.size} bytes")
        return data if kind == "fixed" else _concat(_encode_varints(lengths), data)
    numbers = values.to_numpy(zero_copy_only=False)
    if kind in ("int", "long"):
        return _encode_varints(numbers)
    numbers = numbers.astype(_FLOATS.get(kind, np.uint8))
    return _build_binary_array(np.arange(len(numbers) + 1) * numbers.itemsize, numbers)


def _encode_union(values: pa.Array, schema: Schema) -> pa.Array:
    columns = values.flatten() if len(schema.choices) > 1 else [values]
    branch_ids = np.full(len(values), -1)
    payloads = []
    for branch, column in zip(schema.choices, columns):
        mask = column.is_valid().to_numpy(zero_copy_only=False) & (branch_ids < 0)
        branch_ids[mask] = schema.members.index(branch)
        payloads.append(_scatter_with_nulls(_encode(column.filter(mask), branch), mask))
    if schema.nullable:
        branch_ids[branch_ids < 0] = [member.kind for member in schema.members].index(
            "null"
        )
    elif (branch_ids < 0).any():
        raise ValueError("null is not allowed in an Avro union without null")
    return _concat(_encode_varints(branch_ids), *payloads)


def _encode_items(values: pa.Array, schema: Schema) -> pa.Array:
    """Encode each array or map as one block of items, if any, plus a zero-count terminator."""
    offsets = values.offsets.to_numpy() if len(values) else np.zeros(1, np.int32)
    counts = np.diff(offsets)
    items = values.values[offsets[0] : offsets[-1]]
    if schema.kind == "map":
        keys, items = items.flatten()
        encoded = _concat(
            _encode(keys, Schema("string")), _encode(items, *schema.members)
        )
    else:
        encoded = _encode(items, *schema.members)
    blocks = pc.binary_join(pa.ListArray.from_arrays(_offsets(counts), encoded), b"")
    return _concat(_encode_varints(counts), blocks, pc.if_else(counts > 0, b"\0", b""))


class _VectorizedReader:
    """Decoder for a batch of Avro payloads that tracks one read offset per row.

    Each method reads the next value for ``rows``, an ascending array of row indices. Truncated or
    invalid rows have their ``intact`` flag cleared and yield placeholder values from then on.
    """

    def __init__(self, payloads: pa.Array):
        self.intact = payloads.is_valid().to_numpy(zero_copy_only=False).copy()
        # Pad the buffer so every offset stays in bounds, even if the last payload is empty.
        padded = pa.concat_arrays([payloads.cast(pa.binary()), pa.array([bytes(8)])])
        offsets = np.frombuffer(padded.buffers()[1], np.int32, len(padded)).astype(
            np.int64
        )
        self._data = np.frombuffer(padded.buffers()[2], np.uint8)
        self._at = offsets[:-1].copy()
        self._end = offsets[1:]

    def read(self, writer: Schema, reader: Schema, rows: np.ndarray) -> pa.Array:
        """Read values as the reader's type. Incompatible schemas raise regardless of the data."""
        if writer.kind == "union":
            return self._union(
                writer, rows, lambda member, subset: self.read(member, reader, subset)
            )
        resolved = writer.place_in(reader)
        if resolved.kind == "null":
            return _build_null_array(reader, len(rows))
        values = self._read_as(writer, resolved, rows)
        if len(reader.choices) > 1:
            members = [
                values if c is resolved else _build_null_array(c, len(rows))
                for c in reader.choices
            ]
            values = _build_struct_array(
                {f"member{i}": member for i, member in enumerate(members)}, len(rows)
            )
        return values.cast(to_arrow_type(reader.spark_type), safe=False)

    def json(self, schema: Schema, rows: np.ndarray) -> pa.Array:
        """Read values as JSON text. Traversal is data-driven, so the schema may be recursive."""
        empty_bytes = pa.repeat(b"", len(rows))
        if not self.intact[rows].any():
            return empty_bytes
        if schema.kind == "union":
            return self._union(schema, rows, self._tagged)
        if schema.kind == "record":
            parts = []
            for field in schema.fields:
                parts += (
                    b",",
                    f"{json.dumps(field.name)}:".encode(),
                    self.json(field.schema, rows),
                )
            return _concat(empty_bytes, b"{", *parts[1:], b"}")
        if schema.kind not in ("array", "map"):
            return _scalars_as_json(self._scalars(schema, rows))
        offsets, keys, items = self._items(
            schema, rows, partial(self.json, *schema.members)
        )
        if keys is not None:
            items = _concat(_scalars_as_json(keys), b":", items)
        joined = pc.binary_join(pa.ListArray.from_arrays(offsets, items), b",")
        return (
            _concat(b"[", joined, b"]") if keys is None else _concat(b"{", joined, b"}")
        )

    def _tagged(self, member: Schema, rows: np.ndarray) -> pa.Array:
        value = self.json(member, rows)
        tag = json.dumps(member.tag).encode()
        return value if member.kind == "null" else _concat(b"{", tag, b":", value, b"}")

    def _read_as(self, writer: Schema, reader: Schema, rows: np.ndarray) -> pa.Array:
        if writer.kind == "record":
            return self._record(writer, reader, rows)
        if writer.kind in ("array", "map"):
            read_item = partial(self.read, *writer.members, *reader.members)
            offsets, keys, items = self._items(writer, rows, read_item)
            if keys is None:
                return pa.ListArray.from_arrays(offsets, items)
            return pa.MapArray.from_arrays(offsets, keys, items)
        if writer.kind == "enum":
            symbols = [
                s if s in reader.symbols else reader.default_symbol
                for s in writer.symbols
            ]
            if None in symbols:
                raise SchemaError(f"{reader.tag} lacks a symbol and has no default")
            return self._scalars(Schema("enum", symbols=tuple(symbols)), rows)
        return self._scalars(reader if reader.kind == "string" else writer, rows)

    def _record(self, writer: Schema, reader: Schema, rows: np.ndarray) -> pa.Array:
        writer_names = {field.name for field in writer.fields}
        field_mapping = {}
        columns = {}
        for field in reader.fields:
            name = next(
                (name for name in (field.name, *field.aliases) if name in writer_names),
                None,
            )
            if name is None and not field.has_default:
                raise SchemaError(
                    f"field {field.name} is not written and has no default"
                )
            field_mapping[name] = field
            default = [None if name else _default_to_arrow(field.default, field.schema)]
            default_array = pa.array(default, to_arrow_type(field.schema.spark_type))
            columns[field.name] = default_array.take(np.zeros(len(rows), np.int64))
        for field in writer.fields:
            if target := field_mapping.get(field.name):
                columns[target.name] = self.read(field.schema, target.schema, rows)
            else:
                self.json(field.schema, rows)
        return _build_struct_array(columns, len(rows))

    def _scalars(self, schema: Schema, rows: np.ndarray) -> pa.Array:
        kind = schema.kind
        if kind == "null":
            return pa.nulls(len(rows))
        if kind == "enum":
            return pa.array(schema.symbols).take(
                self._within(rows, 0, len(schema.symbols))
            )
        if kind == "int":
            return pa.array(self._within(rows, -(2**31), 2**31).astype(np.int32))
        if kind == "long":
            return pa.array(self._longs(rows))
        if kind in _FLOATS:
            return pa.array(self._raw(rows, _FLOATS[kind].itemsize).view(_FLOATS[kind]))
        if kind == "boolean":
            flags = self._raw(rows, 1)
            self.intact[rows[flags > 1]] = False
            return pa.array(flags == 1)
        lengths = (
            np.full(len(rows), schema.size) if kind == "fixed" else self._longs(rows)
        )
        data = self._bytes(rows, lengths)
        return self._text(rows, data) if kind == "string" else data

    def _advance(self, rows: np.ndarray, lengths) -> np.ndarray:
        """Advance each row by ``lengths`` bytes if in bounds, and return the start offsets."""
        starts = self._at[rows]
        is_valid = (
            self.intact[rows] & (lengths >= 0) & (lengths <= self._end[rows] - starts)
        )
        self.intact[rows] = is_valid
        self._at[rows] = starts + np.where(is_valid, lengths, 0)
        return starts

    def _raw(self, rows: np.ndarray, width: int) -> np.ndarray:
        return self._data[
            self._advance(rows, width)[:, None] + np.arange(width)
        ].ravel()

    def _longs(self, rows: np.ndarray) -> np.ndarray:
        zigzag = np.zeros(len(rows), np.uint64)
        active_idx = np.flatnonzero(self.intact[rows])
        for shift in range(0, 7 * _VARINT_BYTES, 7):
            if not len(active_idx):
                break
            active_rows = rows[active_idx]
            next_bytes = self._raw(active_rows, 1)
            if shift == 63:
                self.intact[active_rows[next_bytes > 1]] = False
            zigzag[active_idx] |= (next_bytes & 0x7F).astype(np.uint64) << np.uint64(
                shift
            )
            active_idx = active_idx[(next_bytes > 0x7F) & self.intact[active_rows]]
        numbers = (zigzag >> np.uint64(1)).view(np.int64) ^ -(
            zigzag & np.uint64(1)
        ).view(np.int64)
        return np.where(self.intact[rows], numbers, 0)

    def _within(
        self, rows: np.ndarray, min_inclusive: int, max_exclusive: int
    ) -> np.ndarray:
        numbers = self._longs(rows)
        self.intact[rows[(numbers < min_inclusive) | (numbers >= max_exclusive)]] = (
            False
        )
        return np.where(self.intact[rows], numbers, 0)

    def _bytes(self, rows: np.ndarray, lengths: np.ndarray) -> pa.Array:
        # Split the buffer at each value's start and end offsets, then take every other slice.
        bounds = np.column_stack([self._advance(rows, lengths), self._at[rows]]).ravel()
        return _build_binary_array(np.concatenate([[0], bounds]), self._data).take(
            np.arange(1, len(bounds), 2)
        )

    def _text(self, rows: np.ndarray, data: pa.Array) -> pa.Array:
        try:
            return data.cast(pa.string())
        except pa.ArrowInvalid:
            is_valid_utf8 = pc.match_substring_regex(data, _UTF8)
            self.intact[rows] &= is_valid_utf8.to_numpy(zero_copy_only=False)
            return pc.if_else(is_valid_utf8, data, b"").cast(pa.string())

    def _union(
        self, schema: Schema, rows: np.ndarray, read_member: Callable
    ) -> pa.Array:
        branch_ids = self._within(rows, 0, len(schema.members))
        groups = [
            read_member(member, rows[branch_ids == i])
            for i, member in enumerate(schema.members)
        ]
        return _interleave(groups, branch_ids)

    def _items(
        self, schema: Schema, rows: np.ndarray, read_item: Callable
    ) -> tuple[np.ndarray, pa.Array | None, pa.Array]:
        """Read array or map items one position at a time across all rows with items remaining."""
        is_map = schema.kind == "map"
        is_zero_width = not is_map and _is_zero_width(*schema.members)
        remaining, items_read = np.zeros((2, len(rows)), np.int64)
        active_idx = np.arange(len(rows))
        parent_indices, keys, items = [], [], []
        while not parent_indices or len(active_idx):
            new_block_idx = active_idx[remaining[active_idx] == 0]
            counts = self._longs(rows[new_block_idx])
            # A negative count is followed by the block's size in bytes.
            self._longs(rows[new_block_idx[counts < 0]])
            remaining[new_block_idx] = np.abs(counts)
            active_rows = rows[active_idx]
            max_items = self._end[active_rows] - self._at[active_rows]
            max_items = (
                _MAX_EMPTY_ITEMS - items_read[active_idx]
                if is_zero_width
                else max_items
            )
            self.intact[
                active_rows[remaining[active_idx].view(np.uint64) > max_items]
            ] = False
            active_idx = active_idx[
                (remaining[active_idx] > 0) & self.intact[active_rows]
            ]
            num_to_read = remaining[active_idx] if is_zero_width else 1
            parent_indices.append(np.repeat(active_idx, num_to_read))
            if is_map:
                keys.append(self._scalars(Schema("string"), rows[active_idx]))
            items.append(read_item(rows[parent_indices[-1]]))
            remaining[active_idx] -= num_to_read
            items_read[active_idx] += num_to_read

        row_order = np.argsort(np.concatenate(parent_indices), kind="stable")
        keys = pa.concat_arrays(keys).take(row_order) if is_map else None
        return _offsets(items_read), keys, pa.concat_arrays(items).take(row_order)
