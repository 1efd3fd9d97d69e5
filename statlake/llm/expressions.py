"""Column expressions shared by the text operators."""

import string
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Word separators, as the body of a regex character class: ASCII whitespace, or all non-alphanumeric ASCII.
# Java regexes look single characters up in a table but test ranges one by one, which is several times slower.
WHITE_SPACE = r"\x20\x09\x0A\x0B\x0C\x0D"
PUNCTUATION = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)


def text_or_empty(col_name: str = "text") -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def extract_words(text: Column, separators: str) -> Column:
    return F.regexp_extract_all(text, F.lit(f"[^{separators}]+"), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z, so that the result is independent of locale and Unicode version."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row.

    A named column is not enough for an array that a lambda indexes: Spark may inline it and recompute it per element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def index_range(start: Column, stop: Column, step: int = 1) -> Column:
    """Build an index array like Python's ``range``. It is empty unless ``start`` is less than ``stop``."""
    return F.when(start < stop, F.sequence(start, stop - 1, F.lit(step))).otherwise(
        F.array()
    )


def array_slice(array: Column, start: Column, stop: Column) -> Column:
    """Slice like Python's ``array[start:stop]``. Inside a lambda, Spark's ``slice`` copies the whole array first."""
    return F.transform(
        index_range(start, F.least(stop, F.size(array))), lambda index: array[index]
    )


def temp_column_name(prefix: str) -> str:
    """Generate a temporary column name that can't collide with the caller's columns."""
    return f"_{prefix}_{uuid.uuid4().hex}"


def filter_by_key(
    df: DataFrame, key: Column, keys_df: DataFrame, present: bool
) -> DataFrame:
    """Semi-join ``df`` on ``key`` to the single column of ``keys_df``, or anti-join if ``present`` is false."""
    key_col = temp_column_name("key")
    return df.join(
        keys_df.toDF(key_col),
        key == F.col(key_col),
        "left_semi" if present else "left_anti",
    )
