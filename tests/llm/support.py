"""Document DataFrame builders, edge-case rows that every operator must handle, and pure-Python reference tokenizers."""

import random
import re
import string

from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names that collide with the operators' internal columns, tested with different casing and data types.
CLASHING_NAMES = (
    "key salt host kept n_words Spans hash words at first length start window row copy digest node rank leader block "
    "texts ids matches findings score symbols stop complete written kept0 a.b _tick"
).split()
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed, num_words):
    """Generate random words from the given seed, 12 per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("aeioubdklmnrst", k=rng.randint(2, 8)))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, num_words, 12)
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "one"),
    (5, "İSTANBUL Straße ΟΔΟΣ K 😀 no break line 漢字 a\x00b " * 3),
    (6, generate_text(6, 60_000)),
    (7, generate_text(7, 40)),
    (7, generate_text(7, 40)),
    (7, generate_text(8, 40)),
    (None, generate_text(9, 40)),
    (None, None),
    (-(2**63), "x" * 100_000),
    (2**63 - 1, "la " * 3000),
]


def create_documents_df(spark, rows):
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    full_rows = [
        (doc_id, text, None, *(source or ["site"]), text and len(text) or None)
        for doc_id, text, *source in rows
    ]
    return spark.createDataFrame(full_rows, DOCUMENT_SCHEMA)


def with_clashing_columns(df):
    return df.select("*", *(F.lit(["clash"]).alias(name) for name in CLASHING_NAMES))


def ascii_lower(text):
    return (text or "").translate(_LOWER)


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_normalized_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def to_sorted_tuples(rows):
    """Plain tuples in the order of :func:`tests.support.tuples`."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
