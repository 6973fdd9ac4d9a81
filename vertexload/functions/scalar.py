"""Scalar column expressions. Each one is a native Spark expression, so it runs
inside whole-stage code generation over a whole table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from vertexload.specs import TextFormat

# Characters stripped from both ends of a text field before it is read as an
# integer: space, tab and carriage return.
BLANKS = " \t\r"

_INT_TEXT = r"^[+-]?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def derive_label(c: Column | str, prefix: str) -> Column:
    """``prefix`` followed by the integer in plain decimal (no padding)."""
    return F.concat(F.lit(prefix), _col(c).cast("string"))


def derive_cyclic_int(c: Column | str, base: int, period: int) -> Column:
    """``base + (c mod period)`` with the non-negative remainder."""
    return F.lit(base).cast("bigint") + F.pmod(_col(c), F.lit(period).cast("bigint"))


def trim_blanks(c: Column | str) -> Column:
    """Strip spaces, tabs and carriage returns at both ends."""
    return F.btrim(_col(c), F.lit(BLANKS))


def is_int64_text(c: Column | str) -> Column:
    """True when the trimmed text is an optional sign and decimal digits that
    fit a signed 64-bit integer. NULL text gives false."""
    t = trim_blanks(c)
    return F.coalesce(t.rlike(_INT_TEXT) & t.try_cast("bigint").isNotNull(), F.lit(False))


def parse_int64(c: Column | str) -> Column:
    """Strictly parse text as a signed 64-bit integer after trimming blanks.

    Leading zeros are allowed (``007`` is 7). Decimals, exponents, words,
    empty text and out-of-range values give NULL; nothing is truncated.
    """
    t = trim_blanks(c)
    return F.when(t.rlike(_INT_TEXT), t.try_cast("bigint"))


def latest_first(*cols: Column | str) -> Column:
    """A ranking value over ``cols`` in order: the greatest struct wins, NULL
    ranks lowest in every field and strings compare in binary order."""
    return F.struct(*[_col(c) for c in cols])


def quote_field(c: Column | str, fmt: TextFormat) -> Column:
    """One field of the quoted dialect.

    A value holding the separator, a double quote, CR or LF, or the empty
    string, is enclosed in double quotes with inner quotes doubled. NULL is
    the format's null marker, unquoted. Other values pass as they are.
    """
    s = _col(c).cast("string")
    needs_quotes = (
        s.contains(fmt.separator)
        | s.contains('"')
        | s.contains("\r")
        | s.contains("\n")
        | (s == F.lit(""))
    )
    quoted = F.concat(F.lit('"'), F.replace(s, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(s.isNull(), F.lit(fmt.null_marker)).when(needs_quotes, quoted).otherwise(s)


def encode_fields(cols: Sequence[Column | str], fmt: TextFormat) -> Column:
    """Join fields into one record (without terminator).

    Raw dialect: values joined by the separator, NULL written as empty.
    Quoted dialect: see :func:`quote_field`.
    """
    if fmt.quoted:
        parts = [quote_field(c, fmt) for c in cols]
        return F.array_join(F.array(*parts), fmt.separator)
    parts = [_col(c).cast("string") for c in cols]
    return F.array_join(F.array(*parts), fmt.separator, "")


def fingerprint(columns: Sequence[str], seed: int = 0) -> Column:
    """128 bits that stand for the values of several columns: a struct of two
    hashes, ``a`` and ``b``. NULL is a value of its own."""
    parts = [part for c in columns for part in (F.col(c).isNull(), F.col(c))]
    return F.struct(*[F.xxhash64(F.lit(seed + i), *parts).alias(half) for i, half in enumerate("ab")])
