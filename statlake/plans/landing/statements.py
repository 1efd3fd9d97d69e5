"""Parse the INSERT statements of a database export into typed landing records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statlake.functions.dates import short_date
from statlake.functions.payload import with_root_type
from statlake.functions.text import SPACE, trim_whitespace
from statlake.operators.columns import columns_from_array, prevent_filter_pushdown
from statlake.session import repartition_for_parsing
from statlake.plans.landing.table import COMPLETE, INCOMPLETE

# Columns in VALUES clause order, excluding the leading id.
RECORD_COLUMNS = (
    "indicador",
    "fecha_extraccion",
    "estado",
    "necesita_respaldo",
    "detalle_error",
    "datos_json",
    "dato_clave",
    "hash_contenido",
)
# Maximum string lengths for the landing table's columns.
MAX_LENGTHS = {
    "indicador": 50,
    "detalle_error": 4000,
    "dato_clave": 200,
    "hash_contenido": 32,
}
# The source database interprets two-digit years up to and including this value as 20yy.
CENTURY_PIVOT = 49

_WHITESPACE = f"{SPACE}*+"
_QUOTED = "'[^']*+(?:''[^']*+)*+'"
_DATE_CALL = rf"to_date{_WHITESPACE}\({_WHITESPACE}{_QUOTED}{_WHITESPACE},{_WHITESPACE}{_QUOTED}{_WHITESPACE}\)"
_VALUE = f"(?>{_QUOTED}|{_DATE_CALL}|[^'(),{SPACE}]++)"
_RECORD_START = rf"(?i)\A{_WHITESPACE}insert into tab_consolidado"
_VALUE_LIST = (
    rf"(?is)\A(?>.*?values){_WHITESPACE}"
    rf"\(((?:{_WHITESPACE}{_VALUE}{_WHITESPACE},){{{len(RECORD_COLUMNS)},}}+{_WHITESPACE}{_VALUE}){_WHITESPACE}\)"
    rf"{_WHITESPACE};?{_WHITESPACE}\z"
)


def is_record_line() -> Column:
    """Check whether a line starts an INSERT into the landing table, excluding comments and other statements."""
    return F.col("linea").rlike(_RECORD_START)


def parse_statements(lines_df: DataFrame) -> DataFrame:
    """Parse and validate the record lines in a DataFrame of ``(row_id, archivo, linea)``.

    Valid lines have a null ``reason``. Invalid lines report the first failed check and keep their raw ``linea``.
    ``position`` is stable across reads of the same file: the line number ``fila`` if available, otherwise ``row_id``.
    """
    position = F.col("fila" if "fila" in lines_df.columns else "row_id").alias(
        "position"
    )
    values = F.regexp_extract_all(
        F.regexp_extract("linea", _VALUE_LIST, 1), F.lit(f"(?i){_VALUE}"), 0
    )
    tokens_df = (
        repartition_for_parsing(lines_df.filter(is_record_line()))
        .withColumn("values", values)
        .select(
            "row_id",
            "archivo",
            position,
            "linea",
            *columns_from_array("values", ("id", *RECORD_COLUMNS)),
        )
    )
    literals = {name: _parse_literal(F.col(name)) for name in RECORD_COLUMNS}
    records_df = tokens_df.withColumns(
        {
            **literals,
            "fecha_extraccion": _parse_date(F.col("fecha_extraccion")).cast(
                "timestamp_ntz"
            ),
            "estado": F.coalesce(literals["estado"], F.lit(COMPLETE)),
            "necesita_respaldo": _parse_flag(
                F.coalesce(literals["necesita_respaldo"], F.lit("0"))
            ),
            "datos_json": unescape_json(literals["datos_json"]),
            "hash_contenido": F.coalesce(literals["hash_contenido"], F.lit("")),
        }
    )
    validated_df = with_root_type(records_df, "datos_json", "json_kind").withColumn(
        "reason", _rejection_reason()
    )
    rejected_line = F.when(F.isnotnull("reason"), F.col("linea")).alias("linea")
    return prevent_filter_pushdown(
        validated_df.select(
            "row_id", "archivo", "position", rejected_line, "reason", *RECORD_COLUMNS
        )
    )


def get_valid_records(statements_df: DataFrame) -> DataFrame:
    """Return the landing records from parsed statements that passed validation."""
    return statements_df.filter(F.isnull("reason")).drop("position", "linea", "reason")


def rejected(statements_df: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with their rejection reasons."""
    return statements_df.filter(F.isnotnull("reason")).select(
        "row_id", "archivo", "position", "linea", "reason"
    )


def unescape_json(text: Column) -> Column:
    """Strip one enclosing pair of plain or escaped quotes from exported JSON and unescape the inner quotes."""
    unquoted = F.regexp_replace(trim_whitespace(text), r'(?s)\A(\\?")(.*)\1\z', "$2")
    return F.replace(unquoted, F.lit(r"\""), F.lit('"'))


def _parse_literal(token: Column) -> Column:
    """Parse a SQL literal as a string, returning null for both ``null`` and the empty string."""
    unquoted = F.replace(
        token.substr(F.lit(2), F.length(token) - 2), F.lit("''"), F.lit("'")
    )
    return F.when(token.startswith("'"), F.when(token != "''", unquoted)).when(
        F.lower(token) != "null", token
    )


def _parse_date(token: Column) -> Column:
    text = F.regexp_extract(token, "'([^']*+)'", 1)
    return F.when(
        token.rlike(r"\A'(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}'\z"), text.try_cast("date")
    ).when(token.endswith(")"), short_date(text, CENTURY_PIVOT))


def _parse_flag(text: Column) -> Column:
    return F.regexp_extract(text, r"\A[+-]?[0-9]++\z", 0).try_cast("smallint")


def _rejection_reason() -> Column:
    exceeds_max_length = F.greatest(
        *(F.length(name) > limit for name, limit in MAX_LENGTHS.items())
    )
    return (
        F.when(F.isnull("id"), "syntax")
        .when(F.col("json_kind").isin("invalid", "null"), "json")
        .when(F.isnull("indicador") | F.isnull("dato_clave"), "key")
        .when(F.isnull("fecha_extraccion"), "date")
        .when(~F.col("estado").isin(COMPLETE, INCOMPLETE), "state")
        .when(F.isnull("necesita_respaldo"), "flag")
        .when(exceeds_max_length, "length")
    )
