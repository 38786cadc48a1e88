"""Column expressions for raw text fields.

All of these are built-in Spark expressions (JVM side, inside whole-stage
codegen); none of them calls Python per row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing characters U+0000 to U+0020 (space, tab, CR, LF and the
# other control characters). F.trim only removes spaces, so a regex is used.
_EDGE_BLANKS = r"^[\x00-\x20]+|[\x00-\x20]+\z"

# Whole numbers: optional sign, then digits.
SIGNED_INT_PATTERN = r"^[+-]?[0-9]+\z"
# Unsigned digits only.
DIGITS_PATTERN = r"^[0-9]+\z"
# Decimal numbers: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent. NaN and Infinity are deliberately not matched.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c: Column | str) -> Column:
    """Remove leading and trailing characters U+0000 to U+0020."""
    return F.regexp_replace(_col(c), _EDGE_BLANKS, "")


def split_literal(c: Column | str, sep: str) -> Column:
    """Split on a literal separator, keeping empty trailing fields."""
    return F.split(_col(c), re.escape(sep), -1)


def split_stripped(c: Column | str, sep: str) -> Column:
    """Split on a literal separator and strip every field."""
    return F.transform(split_literal(c, sep), lambda x: strip_blanks(x))


def field(parts: Column, index: int) -> Column:
    """The 0-based field of a split array, NULL past the end."""
    return F.get(parts, index)


def parse_long(c: Column | str, pattern: str = SIGNED_INT_PATTERN) -> Column:
    """Text written as an integer to a 64-bit long; NULL otherwise or on overflow."""
    c = _col(c)
    return F.when(c.rlike(pattern), c.try_cast("bigint"))


def parse_int(c: Column | str, pattern: str = SIGNED_INT_PATTERN) -> Column:
    """Text written as an integer to a 32-bit int; NULL otherwise or out of range."""
    c = _col(c)
    return F.when(c.rlike(pattern), c.try_cast("int"))


def parse_digits_long(c: Column | str) -> Column:
    """Unsigned digits to a 64-bit long; NULL otherwise or on overflow."""
    return parse_long(c, DIGITS_PATTERN)


def parse_decimal(c: Column | str) -> Column:
    """A decimal number (sign, fraction, exponent) to double; NaN/Infinity give NULL."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def empty_to_null(c: Column | str) -> Column:
    c = _col(c)
    return F.when(c != F.lit(""), c)


def null_safe_differs(a: Column, b: Column) -> Column:
    """True when two values differ, NULL counting as equal to NULL."""
    return ~a.eqNullSafe(b)


def split_fields(df, col: str, names: list[str], sep: str):
    """Split a raw-line column into named fields by position; extra fields are ignored."""
    parts = split_literal(F.col(col), sep)
    return df.select("*", *[field(parts, i).alias(n) for i, n in enumerate(names)])


def trim_fields(df, cols: list[str]):
    """Strip U+0000-U+0020 from both ends of each named column."""
    return df.withColumns({c: strip_blanks(F.col(c)) for c in cols})


def cast_fields(df, types: dict[str, str], on_error: str = "fail"):
    """Text columns to numbers.

    ``on_error="null"`` gives NULL for a missing or unparsable field. With
    ``"fail"`` such a row fails the job, whichever columns are read later.
    """
    if on_error not in ("fail", "null"):
        raise ValueError("on_error must be 'fail' or 'null'")
    parsers = {"long": parse_long, "bigint": parse_long, "int": parse_int, "double": parse_decimal}
    values = {c: parsers[t](F.col(c)) for c, t in types.items()}
    if on_error == "fail":
        for c, value in values.items():
            message = F.concat(F.lit(f"cannot cast {c}: "), F.coalesce(F.col(c), F.lit("no value")))
            df = df.where(F.when(value.isNull(), F.raise_error(message).cast("boolean")).otherwise(True))
    return df.withColumns(values)
