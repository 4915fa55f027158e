"""Widening of drifted file schemas into one table schema.

Columns are matched by name with case ignored; the first spelling and the first
position seen win. Types widen as follows: integers to the larger integer,
decimals to a decimal holding both, any mix with float or double to double,
date with timestamp to timestamp, and any primitive with text to text. Other
pairs have no common type and are rejected, naming the column.
"""

from __future__ import annotations

from pyspark.sql import types as T


class SchemaConflict(ValueError):
    """Two files give one column types that have no common type."""


_INTEGRAL_ORDER = [T.ByteType, T.ShortType, T.IntegerType, T.LongType]
_INTEGRAL_DIGITS = {T.ByteType: 3, T.ShortType: 5, T.IntegerType: 10, T.LongType: 20}
_PRIMITIVES = (
    T.BooleanType,
    T.ByteType,
    T.ShortType,
    T.IntegerType,
    T.LongType,
    T.FloatType,
    T.DoubleType,
    T.DecimalType,
    T.DateType,
    T.TimestampType,
    T.TimestampNTZType,
    T.StringType,
)


def _integral_rank(t: T.DataType) -> int | None:
    for i, cls in enumerate(_INTEGRAL_ORDER):
        if isinstance(t, cls):
            return i
    return None


def _as_decimal(t: T.DataType) -> T.DecimalType | None:
    if isinstance(t, T.DecimalType):
        return t
    for cls, digits in _INTEGRAL_DIGITS.items():
        if isinstance(t, cls):
            return T.DecimalType(digits, 0)
    return None


def widen(column: str, a: T.DataType, b: T.DataType) -> T.DataType:
    """The common type of ``a`` and ``b`` for ``column``, or :class:`SchemaConflict`."""
    if a == b:
        return a
    ra, rb = _integral_rank(a), _integral_rank(b)
    if ra is not None and rb is not None:
        return a if ra >= rb else b
    numeric = (T.FloatType, T.DoubleType)
    if (isinstance(a, numeric) or isinstance(b, numeric)) and all(
        _as_decimal(t) is not None or isinstance(t, numeric) for t in (a, b)
    ):
        return T.DoubleType()
    da, db = _as_decimal(a), _as_decimal(b)
    if da is not None and db is not None:
        scale = max(da.scale, db.scale)
        whole = max(da.precision - da.scale, db.precision - db.scale)
        if whole + scale > 38:
            return T.DoubleType()
        return T.DecimalType(whole + scale, scale)
    temporal = (T.DateType, T.TimestampType, T.TimestampNTZType)
    if isinstance(a, temporal) and isinstance(b, temporal):
        if isinstance(a, T.TimestampType) or isinstance(b, T.TimestampType):
            return T.TimestampType()
        return T.TimestampNTZType()
    if isinstance(a, _PRIMITIVES) and isinstance(b, _PRIMITIVES):
        if isinstance(a, T.StringType) or isinstance(b, T.StringType):
            return T.StringType()
    raise SchemaConflict(f"column {column!r} has types {a.simpleString()} and {b.simpleString()} with no common type")


def merge_schemas(schemas: list[T.StructType]) -> T.StructType:
    """By-name union of ``schemas`` with widened types, in first-seen order."""
    order: list[str] = []
    fields: dict[str, T.StructField] = {}
    for schema in schemas:
        for f in schema.fields:
            key = f.name.lower()
            if key not in fields:
                order.append(key)
                fields[key] = T.StructField(f.name, f.dataType, True)
            else:
                cur = fields[key]
                fields[key] = T.StructField(cur.name, widen(cur.name, cur.dataType, f.dataType), True)
    return T.StructType([fields[k] for k in order])
