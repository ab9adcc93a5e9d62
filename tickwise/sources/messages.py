"""Log messages as bytes: a zero byte, the schema's number, and the record in Avro's binary form.

Records are flat, with fields of type string, double and long; nullable fields are unions with null.  A column
is encoded and decoded as a whole on Arrow buffers, so no value passes through Python by itself.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DoubleType, LongType, StringType, StructType

HEADER = 5  # bytes before the record


def _binary(lengths: np.ndarray, data: np.ndarray) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(ends.tobytes()), pa.py_buffer(data.tobytes())])


def _number_bytes(values: np.ndarray) -> pa.Array:
    """Longs with the sign in the last bit, seven bits to a byte, the lowest first."""
    left = ((values << 1) ^ (values >> 63)).view(np.uint64)
    table = np.empty((len(values), 10), np.uint8)
    for i in range(10):
        table[:, i] = (left & np.uint64(127)).astype(np.uint8) | np.where(left >> np.uint64(7) > 0, 128, 0).astype(np.uint8)
        left = left >> np.uint64(7)
    lengths = 1 + np.argmax(table < 128, axis=1)
    return _binary(lengths, table[np.arange(10) < lengths[:, None]])


def _field_bytes(column: pa.Array, nullable: bool) -> list[pa.Array]:
    there = np.asarray(column.is_valid())
    if pa.types.is_string(column.type) or pa.types.is_large_string(column.type):
        raw = pc.fill_null(column, "").cast(pa.large_string()).cast(pa.large_binary())
        parts = [_number_bytes(np.asarray(pc.binary_length(raw)).astype(np.int64)), raw]
    elif pa.types.is_floating(column.type):
        parts = [_binary(np.full(len(column), 8), np.asarray(pc.fill_null(column, 0.0)).astype("<f8").view(np.uint8))]
    else:
        parts = [_number_bytes(np.asarray(pc.fill_null(column, 0)).astype(np.int64))]
    if not nullable:
        return parts
    none = pa.scalar(b"", pa.large_binary())
    return [_number_bytes(there.astype(np.int64)), *[pc.if_else(pa.array(there), part, none) for part in parts]]


def encoded(record: StructType, schema_id: int, *columns: str) -> Column:
    """The message that holds ``columns`` as the fields of ``record``; null where a field that may not be null is."""
    header = b"\0" + schema_id.to_bytes(4, "big")

    def encode(*fields: pa.Array) -> pa.Array:
        parts = [part for field, f in zip(fields, record) for part in _field_bytes(field, f.nullable)]
        joined = pc.binary_join_element_wise(pa.scalar(header, pa.large_binary()), *parts, pa.scalar(b"", pa.large_binary()))
        return joined.cast(pa.binary())

    whole = F.lit(True)
    for column, f in zip(columns, record):
        if not f.nullable:
            whole = whole & F.col(column).isNotNull()
    return F.when(whole, F.arrow_udf(encode, "binary")(*columns))


class _Reader:
    """Reads one field after another from all messages at once; ``bad`` marks those that end too early or hold nonsense."""

    def __init__(self, data: np.ndarray, at: np.ndarray, end: np.ndarray):
        self.data, self.at, self.end = np.append(data, np.zeros(8, np.uint8)), at.copy(), end
        self.bad = at > end

    def number(self, wanted: np.ndarray) -> np.ndarray:
        value, going = np.zeros(len(self.at), np.uint64), wanted & ~self.bad
        for i in range(10):
            self.bad |= going & (self.at >= self.end)
            going &= ~self.bad
            byte = self.data[np.where(going, self.at, 0)].astype(np.uint64)
            value |= np.where(going, (byte & np.uint64(127)) << np.uint64(7 * i), np.uint64(0))
            self.at += going
            going &= byte > 127
        self.bad |= going
        return (value >> np.uint64(1)).view(np.int64) ^ -(value & np.uint64(1)).view(np.int64)

    def field(self, kind, nullable: bool) -> pa.Array:
        wanted = ~self.bad
        if nullable:
            branch = self.number(wanted)
            self.bad |= (branch < 0) | (branch > 1)
            wanted = wanted & (branch == 1) & ~self.bad
        if isinstance(kind, LongType):
            return pa.array(self.number(wanted), mask=~wanted)
        length = np.where(wanted, 8, 0) if isinstance(kind, DoubleType) else self.number(wanted)
        self.bad |= (length < 0) | (length > self.end - self.at)
        wanted = wanted & ~self.bad
        length, start = np.where(wanted, length, 0), self.at.copy()
        self.at += length
        if isinstance(kind, DoubleType):
            places = np.where(wanted, start, 0)[:, None] + np.arange(8)
            return pa.array(np.ascontiguousarray(self.data[places]).view("<f8").ravel(), mask=~wanted)
        before = np.cumsum(length) - length
        raw = _binary(length, self.data[np.repeat(start - before, length) + np.arange(length.sum())])
        try:
            text = raw.cast(pa.large_string())
        except pa.ArrowInvalid:  # some text is not UTF-8
            valid = np.array([_is_text(b) for b in raw.to_pylist()])
            self.bad |= ~valid
            text = pc.if_else(pa.array(valid), raw, pa.scalar(b"", pa.large_binary())).cast(pa.large_string())
        return pc.if_else(pa.array(wanted), text, pa.scalar(None, pa.large_string()))


def _is_text(data: bytes) -> bool:
    try:
        data.decode()
        return True
    except UnicodeDecodeError:
        return False


def decoded(message: str | Column, record: StructType, schema_id: int) -> Column:
    """The message's fields and ``problem``: ``null_value``, ``not_avro``, ``unknown_schema``, ``truncated``, or null.

    Fields are null where there is a problem.  ``truncated`` stands for every record that does not end where its message does.
    """
    fields = [(f.name, to_arrow_type(f.dataType)) for f in record]
    out = pa.struct([*fields, ("problem", pa.string())])

    def decode(column: pa.Array) -> pa.Array:
        there, column = np.asarray(column.is_valid()), pc.fill_null(column, b"").cast(pa.large_binary())
        _, places, data = column.buffers()
        edges = np.frombuffer(places, np.int64)[column.offset:column.offset + len(column) + 1]
        data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        reader = _Reader(data, edges[:-1] + HEADER, edges[1:])
        length = np.diff(edges)
        first = reader.data[np.where(length > 0, edges[:-1], 0)]
        number = reader.data[np.where(length >= HEADER, edges[:-1], 0)[:, None] + np.arange(1, HEADER)].astype(np.int64) @ (1 << np.arange(24, -1, -8))
        values = [reader.field(f.dataType, f.nullable) for f in record]
        problem = np.select([~there, (length > 0) & (first != 0), (length >= HEADER) & (number != schema_id), reader.bad | (reader.at != reader.end)],
                            ["null_value", "not_avro", "unknown_schema", "truncated"], "")
        sound = pa.array(problem == "")
        columns = [pc.if_else(sound, v.cast(t), pa.scalar(None, t)) for v, (_, t) in zip(values, fields)]
        return pa.StructArray.from_arrays([*columns, pa.array(problem.astype(object), pa.string(), mask=problem == "")], fields=list(out))

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in record)
    return F.arrow_udf(decode, f"struct<{types}, problem string>")(message)


def load_messages(messages: DataFrame, record: StructType, schema_id: int, value: str = "value") -> DataFrame:
    """The messages with their decoded fields and ``problem`` in place of nothing: every message gives a row."""
    return messages.withColumn("_record", decoded(value, record, schema_id)).select("*", "_record.*").drop("_record")
