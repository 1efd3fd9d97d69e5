"""Parse dates, years and periods from text. Invalid dates return null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from statlake.functions.numbers import null_if_out_of_range
from statlake.functions.text import matches_trimmed, trim_whitespace

# Spanish month abbreviations in calendar order.
MONTHS = (
    "ene",
    "feb",
    "mar",
    "abr",
    "may",
    "jun",
    "jul",
    "ago",
    "sep",
    "oct",
    "nov",
    "dic",
)

_DATE = r"(?!0000)[0-9]{4}(?:-[0-9]{2}(?:-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2})?)?|/[0-9]{2}/[0-9]{2})"


def to_date(text: Column) -> Column:
    """Parse ``yyyy-MM-dd`` (ignoring a trailing time), ``yyyy/MM/dd`` or ``yyyy-MM`` (as the first of the month)."""
    iso_date = F.replace(
        F.substring(trim_whitespace(text), 1, 10), F.lit("/"), F.lit("-")
    )
    return F.when(matches_trimmed(text, _DATE), iso_date.try_cast("date"))


def month_start(year: Column, month: Column) -> Column:
    """Return the first day of the month, or null for an invalid month or a year outside 1900-9999."""
    return F.make_date(
        null_if_out_of_range(year, 1900, 9999),
        null_if_out_of_range(month, 1, 12),
        F.lit(1),
    )


def year_start(year: Column) -> Column:
    """Return 1 January of the year, the reference date for annual figures."""
    return month_start(year, F.lit(1))


def year_in(label: Column) -> Column:
    """Extract the year as the first four consecutive digits of a label such as ``2024 (p)``."""
    return F.regexp_substr(label, F.lit("[0-9]{4}")).cast("int")


def full_year(two_digit_year: Column, pivot: int) -> Column:
    """Expand a two-digit year to 20xx if it is at most ``pivot``, otherwise to 19xx."""
    return two_digit_year + F.when(two_digit_year <= pivot, 2000).otherwise(1900)


def short_date(text: Column, pivot: int) -> Column:
    """Parse a date in ``dd/mm/yy`` format."""
    year = full_year(F.substring(text, 7, 2).try_cast("int"), pivot)
    iso_date = F.concat_ws("-", year, F.substring(text, 4, 2), F.substring(text, 1, 2))
    return F.when(
        text.rlike(r"\A[0-9]{2}/[0-9]{2}/[0-9]{2}\z"), iso_date.try_cast("date")
    )


def named_month(text: Column, pivot: int) -> Column:
    """The first day of a period such as ``dic-07`` or ``Septiembre-19``."""
    period = F.lower(trim_whitespace(text))
    month = F.array_position(F.lit(list(MONTHS)), F.substring(period, 1, 3)).cast("int")
    year = F.when(
        period.rlike(r"-[0-9]{2}\z"), F.substring(period, -2, 2).try_cast("int")
    )
    return month_start(full_year(year, pivot), month)


def calendar_parts(date_col: Column) -> dict[str, Column]:
    """Return year, month and quarter expressions, keyed by their warehouse column names."""
    return {
        "anio": F.year(date_col),
        "mes": F.month(date_col),
        "trimestre": F.quarter(date_col),
    }


def quarter_label(date_col: Column) -> Column:
    """Format a date as a quarter label such as ``2024-T3``."""
    return F.concat(F.year(date_col), F.lit("-T"), F.quarter(date_col))
