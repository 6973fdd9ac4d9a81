"""Column expressions used by the operators. All but :mod:`.text` are JVM-side."""

from vertexload.functions.scalar import (
    derive_cyclic_int,
    derive_label,
    encode_fields,
    is_int64_text,
    latest_first,
    parse_int64,
    quote_field,
    trim_blanks,
)

__all__ = [
    "derive_cyclic_int",
    "derive_label",
    "encode_fields",
    "is_int64_text",
    "latest_first",
    "parse_int64",
    "quote_field",
    "trim_blanks",
]
