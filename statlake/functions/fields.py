"""Parse delimited lines from files whose headers vary or follow a preamble."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'


def split_fields(line: Column, separator: str = ";") -> Column:
    """Split a line into fields, preserving quotes and ignoring separators inside quoted fields."""
    sep_pattern = rf"\x{{{ord(separator):x}}}"
    quote_aware_fields = F.regexp_extract_all(
        F.concat(line, F.lit(separator)),
        F.lit(rf"\G({_QUOTED_FIELD}|[^{sep_pattern}]*+){sep_pattern}"),
        1,
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(
        F.split(line, sep_pattern)
    )


def unquoted(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape the doubled quotes inside them."""
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unescaped).otherwise(field)


def field_at(fields: Column, index: Column | int) -> Column:
    """Return the unquoted field at a zero-based index, or null if the index is out of range."""
    return unquoted(F.get(fields, index))
