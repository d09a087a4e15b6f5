"""Strict parsing of a single CSV line.

``from_csv`` requires one schema for all rows and silently repairs malformed quoting. Here each file
has its own header, and malformed lines must be detected rather than repaired.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^,"]*+'
_LINE_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_LINE_PATTERN), raw_fields
    )


def unquote(field: Column) -> Column:
    """Strip a field's surrounding quotes and unescape doubled quotes."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
