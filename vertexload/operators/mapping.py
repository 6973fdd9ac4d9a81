"""Positional mapping, type coercion, rejects and the vertex identity.

A loading job binds input fields to attributes by position only; source
column names play no part. Values are cast to the attribute types, records
that cannot become a vertex are set aside with a reason, and the key becomes
the vertex identity.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vertexload.functions.scalar import parse_int64, trim_blanks
from vertexload.specs import VID, VertexType

# The greatest unsigned 64-bit integer.
MAX_UINT = str(2**64 - 1)
INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)

# Reasons a record cannot become a vertex, in the order they are tested.
REJECT_REASONS = ("too_few_fields", "missing_key", "bad_key", "bad_attribute")


def map_positional(
    df: DataFrame,
    positions: Sequence[int],
    attributes: Sequence[str],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Bind field ``positions[i]`` of ``df`` to ``attributes[i]``.

    ``carry`` names source columns kept alongside under their own names (for
    example the columns that rank competing rows). A source narrower than the
    highest position is an error raised before any job runs.
    """
    if len(positions) != len(attributes):
        raise ValueError("one position per attribute is required")
    width = len(df.columns)
    if positions and max(positions) >= width:
        raise ValueError(
            f"source has {width} columns but the mapping reads field {max(positions)}"
        )
    mapped = [df[df.columns[p]].alias(a) for p, a in zip(positions, attributes)]
    return df.select(*mapped, *[df[c] for c in carry if c not in attributes])


def incompatible_attributes(df: DataFrame, positions: Sequence[int], vertex_type: VertexType) -> list[str]:
    """Attributes whose mapped source column cannot load: an INT attribute
    needs an integer of at most 64 bits or text (parsed strictly), a STRING
    attribute needs text; a position past the source's width is missing."""
    fields = df.schema.fields
    bad = []
    for p, attr in zip(positions, vertex_type.attributes):
        if p >= len(fields):
            bad.append(attr.name)
            continue
        src = fields[p].dataType
        kind = attr.attr_type.upper()
        if kind == "INT" and not isinstance(src, (*INTEGRAL, T.StringType)):
            bad.append(attr.name)
        elif kind == "STRING" and not isinstance(src, T.StringType):
            bad.append(attr.name)
    return bad


def _coerce(c: Column, source: T.DataType, target: T.DataType) -> Column:
    """Cast one value to an attribute type without silent truncation."""
    if isinstance(target, T.StringType):
        return c.cast("string")
    if isinstance(target, T.DecimalType):
        text = trim_blanks(c.cast("string"))
        number = F.when(text.rlike(r"^\+?[0-9]+$"), text.try_cast(target))
        return F.when(number <= F.lit(MAX_UINT).cast(target), number)
    if isinstance(target, T.LongType) and isinstance(source, INTEGRAL):
        return c.cast(target)
    if isinstance(target, T.LongType):
        # Through the string form: 30.0 or 1.7 are rejected, never truncated,
        # and an empty string is NULL.
        text = c.cast("string")
        return F.when(trim_blanks(text) == "", F.lit(None).cast("bigint")).otherwise(
            parse_int64(text)
        )
    return F.when(trim_blanks(c.cast("string")) == "", F.lit(None)).otherwise(c.try_cast(target)).cast(target)


def coerce_types(df: DataFrame, vertex_type: VertexType) -> DataFrame:
    """Cast each attribute column of ``df`` to its declared type.

    Values that do not convert become NULL; :func:`reject_invalid` tells them
    apart from values that were NULL to begin with. Other columns pass through.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for c in df.columns:
        attr = next((a for a in vertex_type.attributes if a.name == c), None)
        if attr is None:
            out.append(F.col(c))
        else:
            out.append(_coerce(F.col(c), types[c], attr.spark_type).alias(c))
    return df.select(*out)


def reject_reason(raw: DataFrame, vertex_type: VertexType) -> Column:
    """The first reason that applies to a mapped, not yet cast, record:
    ``missing_key``, ``bad_key`` or ``bad_attribute``; NULL for a valid
    record. ``raw`` holds the attribute columns before the cast. (Text
    records that are too short are caught earlier, see
    :mod:`vertexload.operators.lines`.)
    """
    types = {f.name: f.dataType for f in raw.schema.fields}
    key = vertex_type.key
    key_type = next(a for a in vertex_type.attributes if a.name == key).spark_type
    key_raw = F.col(key)

    def converts(name: str, target: T.DataType) -> Column:
        src = types[name]
        value = _coerce(F.col(name), src, target)
        blank = F.col(name).isNull()
        if not isinstance(src, INTEGRAL):
            blank = blank | (trim_blanks(F.col(name).cast("string")) == "")
        return blank | value.isNotNull()

    missing = key_raw.isNull()
    if not isinstance(types[key], INTEGRAL):
        missing = missing | (trim_blanks(key_raw.cast("string")) == "")
    bad_key = ~converts(key, key_type)
    bad_attr = F.lit(False)
    for a in vertex_type.attributes:
        if a.name != key:
            bad_attr = bad_attr | ~converts(a.name, a.spark_type)
    return F.when(missing, "missing_key").when(bad_key, "bad_key").when(bad_attr, "bad_attribute")


def reject_invalid(
    raw: DataFrame, vertex_type: VertexType, reason_col: str = "reason"
) -> tuple[DataFrame, DataFrame]:
    """Split mapped records into (valid, rejected).

    Valid rows come back cast to the attribute types. Rejected rows keep
    their original values plus ``reason_col``. Both sides come from one plan;
    cache ``raw`` if both are written.
    """
    flagged = raw.withColumn(reason_col, reject_reason(raw, vertex_type))
    valid = coerce_types(flagged.filter(F.col(reason_col).isNull()).drop(reason_col), vertex_type)
    rejected = flagged.filter(F.col(reason_col).isNotNull())
    return valid, rejected


def key_as_attribute(df: DataFrame, vertex_type: VertexType) -> DataFrame:
    """Expose the vertex identity ``_vid`` in front of the attributes.

    With ``key_as_attribute`` the key also stays an ordinary attribute; without
    it the key appears only as ``_vid``.
    """
    key = vertex_type.key
    stored_key = key if key in df.columns else VID
    attrs = []
    for a in vertex_type.attribute_names:
        if a == key:
            if vertex_type.key_as_attribute:
                attrs.append(F.col(stored_key).alias(key))
        else:
            attrs.append(F.col(a))
    return df.select(F.col(stored_key).alias(VID), *attrs)
