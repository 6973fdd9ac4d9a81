"""Declarative descriptions of vertex types, loading jobs and text formats.

These are small frozen values built on the Spark driver. They describe the target
of a load; the data itself never passes through them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Declared attribute types and the Spark type each one is stored as. INT is
# stored as 64-bit so that no source integer overflows; UINT may exceed the
# signed 64-bit range, so it is stored as a 20-digit decimal.
ATTR_SPARK_TYPES: dict[str, T.DataType] = {
    "INT": T.LongType(),
    "UINT": T.DecimalType(20, 0),
    "STRING": T.StringType(),
    "DOUBLE": T.DoubleType(),
    "BOOL": T.BooleanType(),
    "DATETIME": T.TimestampNTZType(),
}

VID = "_vid"


def spark_type_of(attr_type: str) -> T.DataType:
    try:
        return ATTR_SPARK_TYPES[attr_type.upper()]
    except KeyError as exc:
        raise ValueError(f"unsupported attribute type {attr_type!r}") from exc


@dataclass(frozen=True)
class Attribute:
    name: str
    attr_type: str

    @property
    def spark_type(self) -> T.DataType:
        return spark_type_of(self.attr_type)


@dataclass(frozen=True)
class VertexType:
    """A named, ordered list of typed attributes with one primary id.

    ``key_as_attribute`` keeps the primary id under its own name as an
    ordinary column; without it the key is stored once, as ``_vid``.
    """

    name: str
    attributes: tuple[Attribute, ...]
    key: str
    key_as_attribute: bool = True

    def __post_init__(self) -> None:
        names = [a.name for a in self.attributes]
        if self.key not in names:
            raise ValueError(f"primary id {self.key!r} is not an attribute of {self.name}")
        if len(set(names)) != len(names):
            raise ValueError(f"repeated attribute names in {self.name}")

    @property
    def attribute_names(self) -> list[str]:
        return [a.name for a in self.attributes]

    def stored_name(self, attribute: str) -> str:
        """Column name under which an attribute is stored."""
        if attribute == self.key and not self.key_as_attribute:
            return VID
        return attribute

    def stored_schema(self) -> T.StructType:
        return T.StructType(
            [
                T.StructField(self.stored_name(a.name), a.spark_type, a.name != self.key)
                for a in self.attributes
            ]
        )

    @property
    def stored_key(self) -> str:
        return self.stored_name(self.key)


# The one vertex type of the sample data: Person(id INT primary, name STRING,
# age INT), with the key kept as an attribute.
PERSON = VertexType(
    name="Person",
    attributes=(Attribute("id", "INT"), Attribute("name", "STRING"), Attribute("age", "INT")),
    key="id",
    key_as_attribute=True,
)


@dataclass(frozen=True)
class TextFormat:
    """A delimited record format.

    ``quoted=False`` is the raw dialect a loading job declares: fields joined by
    the separator with no quoting, NULL written as empty. ``quoted=True`` can
    carry any text: fields holding the separator, a quote, CR or LF (and the
    empty string) are enclosed in double quotes with inner quotes doubled, and
    NULL is written as ``null_marker``.
    """

    separator: str = ","
    terminator: str = "\n"
    header: bool = False
    quoted: bool = False
    null_marker: str = "\\N"

    def __post_init__(self) -> None:
        if not self.separator:
            raise ValueError("separator must not be empty")


@dataclass(frozen=True)
class LoadSpec:
    """A loading job: which input field feeds each attribute, and the format.

    ``positions[i]`` is the 0-based input field of the i-th attribute of the
    vertex type. ``order_by`` names source columns that rank competing rows of
    one key (greatest wins).
    """

    name: str
    graph: str
    vertex_type: VertexType
    positions: tuple[int, ...]
    text_format: TextFormat = field(default_factory=TextFormat)
    order_by: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if len(self.positions) != len(self.vertex_type.attributes):
            raise ValueError(
                f"loading job {self.name} maps {len(self.positions)} fields "
                f"to {len(self.vertex_type.attributes)} attributes"
            )
        if any(p < 0 for p in self.positions):
            raise ValueError(f"loading job {self.name} has a negative position")


@dataclass(frozen=True)
class SourceSpec:
    """Where a job's source lives. The storage key never appears in ``repr``."""

    kind: str  # "local" or "object_store"
    uri: str
    account: str | None = None
    account_key: str | None = field(default=None, repr=False)

    def reader_options(self) -> dict[str, str]:
        if self.kind == "object_store" and self.account and self.account_key:
            return {f"fs.azure.account.key.{self.account}.dfs.core.windows.net": self.account_key}
        return {}
