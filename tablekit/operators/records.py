"""Binding a DataFrame to a record type, with clear errors when the data does not fit it.

``conform_schema`` is what a typed Dataset's ``.as[T]`` does in Scala:
columns are matched by name, reordered and cast to the declared types; a
declared column that is missing fails at once, and a null in a required
(non-nullable) field fails when the rows are computed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class SchemaMismatch(ValueError):
    """A DataFrame lacks a column its declared record type needs."""


def _nullable_copy(dtype: T.DataType) -> T.DataType:
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, _nullable_copy(f.dataType), True) for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_nullable_copy(dtype.elementType), True)
    if isinstance(dtype, T.MapType):
        return T.MapType(dtype.keyType, _nullable_copy(dtype.valueType), True)
    return dtype


def conform_schema(df: DataFrame, schema: T.StructType, required: Iterable[str] | None = None) -> DataFrame:
    """Project ``df`` onto ``schema`` by name; fail on missing columns or null required fields.

    ``required`` defaults to the schema's non-nullable fields. Names match
    exactly (case included); extra columns are dropped.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise SchemaMismatch(f"missing declared columns: {', '.join(missing)}")
    required = list(required) if required is not None else [f.name for f in schema.fields if not f.nullable]
    bound = df.to(T.StructType([T.StructField(f.name, _nullable_copy(f.dataType), True) for f in schema.fields]))
    if not required:
        return bound
    missing_value = F.lit(None).cast("boolean")
    for name in required:
        failure = F.raise_error(F.lit(f"null value in required field {name}")).cast("boolean")
        missing_value = F.coalesce(missing_value, F.when(F.col(name).isNull(), failure))
    # A filter, unlike a check inside the columns, runs whichever columns are
    # read. The hash, never below the least long, has every column read.
    every_column = F.xxhash64(*[F.col(f.name) for f in schema.fields]) >= F.lit(-(2**63))
    return bound.where(F.coalesce(missing_value, every_column))


def declared(schema: T.StructType, required: Iterable[str]) -> T.StructType:
    """A copy of ``schema`` with the named fields non-nullable (required)."""
    req = set(required)
    return T.StructType([T.StructField(f.name, f.dataType, f.name not in req) for f in schema.fields])
