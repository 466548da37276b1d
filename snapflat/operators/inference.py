"""Schemas inferred from JSON documents, and flat tables that follow from a schema.

Spark's JSON reader merges the types of all documents: whole numbers are bigint,
other numbers double, a mix of the two double and any other mix string.  A field
of type string is one value, whatever it holds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapflat.functions.keys import short_key
from snapflat.sources.snapshot import is_document

#: Name of the key column of every table, and of the column of elements that are not objects.
KEY, VALUE = "document_key", "value"


def _tidy(dtype: T.DataType) -> T.DataType:
    """``dtype`` with bigint for whole numbers of any size and each field once (names are compared without case)."""
    if isinstance(dtype, T.DecimalType):
        return T.LongType()
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_tidy(dtype.elementType))
    if isinstance(dtype, T.StructType):
        fields = {f.name.lower(): f for f in reversed(dtype.fields)}
        return T.StructType([T.StructField(f.name, _tidy(f.dataType)) for f in sorted(fields.values(), key=lambda f: f.name)])
    return dtype


def infer_document_schema(lines: DataFrame) -> T.StructType:
    """One schema for all lines that are a JSON object; the others add nothing.

    The reader infers from files or strings only, so the lines pass through an RDD of strings.
    """
    documents = lines.where(is_document(F.col("line"))).select("line").rdd.map(lambda row: row[0])
    return _tidy(lines.sparkSession.read.json(documents).schema)


def field_types(dtype: T.DataType, path: str = "") -> Iterator[tuple[str, str]]:
    """Every field path below ``dtype`` with its type; ``[]`` stands for the elements of an array."""
    if isinstance(dtype, T.StructType):
        inner = [(f"{path}.{f.name}" if path else f.name, f.dataType) for f in dtype.fields]
    else:
        inner = [(f"{path}[]", dtype.elementType)] if isinstance(dtype, T.ArrayType) else []
    for name, kind in inner:
        yield name, kind.typeName() if isinstance(kind, (T.StructType, T.ArrayType)) else kind.simpleString()
        yield from field_types(kind, name)


def _inner(dtype: T.DataType, i: int) -> Callable[[Column], Column]:
    return lambda element: list(field_present(element, dtype))[i]


def field_present(value: Column, dtype: T.DataType) -> Iterator[Column]:
    """For each path of :func:`field_types`, in the same order, whether ``value`` holds anything there."""
    if isinstance(dtype, T.StructType):
        for f in dtype.fields:
            inner = value.getField(f.name)
            yield inner.isNotNull()
            yield from field_present(inner, f.dataType)
    elif isinstance(dtype, T.ArrayType):
        yield F.exists(value, lambda e: e.isNotNull())
        for i in range(sum(1 for _ in field_types(dtype.elementType))):
            yield F.exists(value, _inner(dtype.elementType, i))


def _columns(value: Column, dtype: T.DataType, path: str = "") -> tuple[dict[str, Column], dict[str, tuple[Column, T.DataType]]]:
    """The leaves of ``value`` by name, and its arrays with their element types."""
    if isinstance(dtype, T.ArrayType):
        return {}, {path or "[]": (value, dtype.elementType)}
    if not isinstance(dtype, T.StructType):
        return {path or VALUE: value}, {}
    leaves, arrays = {}, {}
    for f in dtype.fields:
        more, inner = _columns(value.getField(f.name), f.dataType, f"{path}.{f.name}" if path else f.name)
        leaves |= more
        arrays |= inner
    return leaves, arrays


def flat_tables(name: str, docs: DataFrame, schema: T.StructType) -> dict[str, DataFrame]:
    """A table of ``docs`` (a struct column ``doc`` of type ``schema``) and one for each array at any depth.

    The first is called ``name`` and has a row per document; an array's table adds its path to the name of the
    table that holds it and has a row per element, null and repeated ones included.  Columns are
    ``document_key``, the short key of the document's ``id``, and the leaves of the document or element.
    """
    key = short_key(F.col("doc.id").cast("string")) if "id" in schema.names else F.lit(None).cast("string")
    tables, todo = {}, [(name, docs.select(key.alias(KEY), F.col("doc").alias("item")), schema)]
    while todo:
        name, items, dtype = todo.pop(0)
        leaves, arrays = _columns(F.col("item"), dtype)
        tables[name] = items.select(KEY, *[c.alias(n) for n, c in leaves.items() if n.lower() != KEY])
        todo += [(f"{name}.{path}", items.select(KEY, F.explode(array).alias("item")), element) for path, (array, element) in arrays.items()]
    return tables
