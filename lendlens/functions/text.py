"""Column expressions for cleaning and parsing raw strings."""

from __future__ import annotations

import math
import string
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property. Spark's default trim only removes spaces.
_ASCII_SPACE = "\t\n\v\f\r "
_OTHER_SPACE = (
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = _ASCII_SPACE + "".join(map(chr, _OTHER_SPACE))

_DECIMAL_PATTERN = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"
_INTEGER_PATTERN = r"\A[+-]?+[0-9]{1,18}+\z"


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    # ASCII fast path: cost grows with the trim character set, and nearly all values are ASCII.
    return F.btrim(text, F.when(_is_ascii(text), _ASCII_SPACE).otherwise(WHITE_SPACE))


def null_if_in(value: Column, tokens: Iterable[object]) -> Column:
    """Replace values that exactly match one of ``tokens`` with null."""
    return F.when(~value.isin(*tokens), value)


def recode(value: Column, replacements: Mapping[str, str | None]) -> Column:
    """Replace values by exact match. A replacement of ``None`` sets the value to null."""
    recoded = value
    for code, replacement in replacements.items():
        recoded = F.when(value == code, F.lit(replacement)).otherwise(recoded)
    return recoded


def parse_decimal(text: Column) -> Column:
    """Parse a finite ASCII decimal number as a double, returning null for anything else.

    A plain cast is too lenient: it accepts ``1d``, ``0x1p3``, ``inf``, ``nan`` and padding.
    """
    # Modulo infinity preserves finite values and turns overflow into NaN, so one cast is enough.
    return F.when(
        text.rlike(_DECIMAL_PATTERN),
        F.nanvl(text.try_cast("double") % math.inf, F.lit(None)),
    )


def is_whole_number(text: Column) -> Column:
    """Check whether the text is an integer that is guaranteed to fit in a bigint."""
    return text.rlike(_INTEGER_PATTERN)


def standard_name(name: str) -> str:
    """Normalise a column name: trim, lowercase, and replace hyphens and spaces with underscores."""
    return name.strip(WHITE_SPACE).lower().translate(str.maketrans("- ", "__"))


def standard_name_of(name: Column) -> Column:
    """Apply the ``standard_name`` rules to a column of names, such as header fields."""
    # Avoid lower for ASCII: its first call takes seconds per executor to load Unicode case tables.
    ascii_lower = F.translate(name, string.ascii_uppercase, string.ascii_lowercase)
    lower = F.when(_is_ascii(name), ascii_lower).otherwise(F.lower(name))
    return F.translate(F.btrim(lower, F.lit(WHITE_SPACE)), "- ", "__")


def _is_ascii(text: Column) -> Column:
    return F.octet_length(text) == F.length(text)
