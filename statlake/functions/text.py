"""Trimming, casing, code padding and accent folding."""

import functools
import sys
import unicodedata
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode property White_Space, as a list and as a pattern.
_ASCII_SPACES = (*range(0x09, 0x0E), 0x20)
_OTHER_SPACES = (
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
WHITE_SPACE = "".join(map(chr, _ASCII_SPACES + _OTHER_SPACES))
SPACE = r"\p{IsWhite_Space}"

_BLANK = "(?i:nan)?"
# A Hangul syllable encodes its leading consonant, vowel and optional trailing consonant as offsets from these bases.
_SYLLABLE = "[\uac00-\ud7a3]"
_FIRST_SYLLABLE = 0xAC00
_FIRST_LEAD = 0x1100
_FIRST_VOWEL = 0x1161
_NO_TRAIL = 0x11A7
_LEADS, _VOWELS, _TRAILS = 19, 21, 28


def trim_whitespace(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace, including non-breaking spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def matches_trimmed(text: Column, pattern: str) -> Column:
    """Check whether the entire text matches the pattern, ignoring surrounding whitespace."""
    return text.rlike(rf"\A{SPACE}*+(?:{pattern}){SPACE}*+\z")


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty, all whitespace, or the ``nan`` that exports write for empty cells."""
    return text.isNull() | matches_trimmed(text, _BLANK)


def clean(text: Column) -> Column:
    """Trim the text and convert blanks to null. Most values are already clean and take a single-regex fast path."""
    already_clean = text.rlike(rf"(?s)\A(?!{SPACE}|(?i:nan)\z).++(?<!{SPACE})")
    return F.when(already_clean, text).when(
        ~matches_trimmed(text, _BLANK), trim_whitespace(text)
    )


def null_if_in(text: Column, placeholders: Sequence[str]) -> Column:
    """Replace the text with null if it exactly matches one of the placeholders."""
    return F.when(~text.isin(*placeholders), text)


def title_case(text: Column) -> Column:
    """Capitalise every run of letters, as in ``D'Alto-Sur S.A.``.

    ``initcap`` starts a word only after a space, so each run gets a space in front and loses it again.
    """
    spaced = F.regexp_replace(text, r"\p{L}+", " $0")
    return F.regexp_replace(F.initcap(spaced), r" (?=\p{L})", "")


def padded_code(text: Column, width: int) -> Column:
    """Zero-pad a code that a spreadsheet stored as a number (``901.0`` to ``0901``). Long codes are not truncated."""
    digits = F.substring_index(clean(text), ".", 1)
    return F.lpad(digits, F.greatest(F.length(digits), F.lit(width)), "0")


def without_ending(text: Column, word: str) -> Column:
    """Trimmed, after dropping a last word such as the ``Inicio`` of ``2009-2010 Inicio``."""
    return trim_whitespace(F.regexp_replace(text, rf"{SPACE}\Q{word}\E\z", ""))


@functools.cache
def _base_characters() -> tuple[str, str]:
    """Build the ``translate`` mapping from decomposable uppercase or caseless characters to their NFD base."""
    decomposable = filter(
        unicodedata.decomposition, map(chr, range(sys.maxunicode + 1))
    )
    base_by_char = {
        char: unicodedata.normalize("NFD", char)[0] for char in decomposable
    }
    source_chars = [
        char for char, base in base_by_char.items() if base != char == char.upper()
    ]
    return "".join(source_chars), "".join(map(base_by_char.get, source_chars))


def _decompose_hangul(char: Column) -> Column:
    """Decompose a Hangul syllable into its two or three jamo. Other characters are returned unchanged."""

    def get_jamo(base: int, count: int, index: Column) -> Column:
        return F.substring(
            F.lit("".join(map(chr, range(base, base + count)))),
            index.cast("int") + 1,
            1,
        )

    syllable_index = (
        F.conv(F.hex(F.encode(char, "UTF-16BE")), 16, 10).cast("int") - _FIRST_SYLLABLE
    )
    jamo = F.concat_ws(
        "",
        get_jamo(_FIRST_LEAD, _LEADS, syllable_index / (_VOWELS * _TRAILS)),
        get_jamo(_FIRST_VOWEL, _VOWELS, syllable_index / _TRAILS % _VOWELS),
        F.when(
            syllable_index % _TRAILS > 0,
            get_jamo(_NO_TRAIL, _TRAILS, syllable_index % _TRAILS),
        ),
    )
    return F.when(char.rlike(_SYLLABLE), jamo).otherwise(char)


def folded(text: Column) -> Column:
    """Normalize a name for comparison: clean, uppercase, canonically decompose and strip combining marks."""
    uppercased = F.upper(clean(text))
    hangul_decomposed = F.array_join(
        F.transform(F.split(uppercased, ""), _decompose_hangul), ""
    )
    normalized = F.when(text.rlike(_SYLLABLE), hangul_decomposed).otherwise(uppercased)
    return F.regexp_replace(F.translate(normalized, *_base_characters()), r"\p{M}+", "")
