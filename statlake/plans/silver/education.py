"""Parse the education ministry's school registry: files of about 250 columns, with column order varying by file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statlake.functions.fields import field_at, split_fields, unquoted
from statlake.functions.measures import zero_if_null, null_safe_add
from statlake.functions.numbers import to_integer
from statlake.functions.text import clean, null_if_in, padded_code, title_case
from statlake.operators.columns import columns_from_array
from statlake.operators.dedup import first_per_key
from statlake.sources.scratch import stage

HEADER_LINE = 11
NULL_MARKERS = ("", "-")
# Expected columns mapped to their headers, spelled exactly as in the source files.
TEXT_HEADERS = {
    "ao_lectivo": "Año_Lectivo",
    "amie": "AMIE",
    "nombre_institucion": "Nombre Institución",
    "zona": "Zona  ",
    "provincia": "Provincia",
    "cod_provincia": "Cod_Provincia",
    "canton": "Cantón",
    "cod_canton": "Cod_Cantón",
    "parroquia": "Parroquia",
    "tipo_educacion": "Tipo Educación",
    "nivel_educacion": "Nivel Educación",
    "sostenimiento": "Sostenimiento",
}
COUNT_HEADERS = {
    "total_docentes": "Total_Docentes",
    "total_estudiantes": "Total_Estudiantes",
    "estudiantes_femenino": "Estudiantes_Femenino",
    "estudiantes_masculino": "Estudiantes_Masculino",
    "bach3_femenino": "EstudiantesFemeninoTercerAñoBACH",
    "bach3_masculino": "EstudiantesMasculinoTercerAñoBACH",
    "bach3_fem_promovidos": "EstudiantesFemeninoPromovidosTercerAñoBACH",
    "bach3_masc_promovidos": "EstudiantesMasculinoPromovidosTercerAñoBACH",
    "bach3_fem_no_promovidos": "EstudiantesFemeninoNoPromovidosTercerAñoBACH",
    "bach3_masc_no_promovidos": "EstudiantesMasculinoNoPromovidosTercerAñoBACH",
    "bach3_fem_abandono": "EstudiantesFemeninoAbandonoTercerAñoBACH",
    "bach3_masc_abandono": "EstudiantesMasculinoAbandonoTercerAñoBACH",
}
HEADERS = TEXT_HEADERS | COUNT_HEADERS


def _is_data_line() -> Column:
    return (F.col("fila") > HEADER_LINE) & (F.col("linea") != "")


def _parse_file_layouts(lines_df: DataFrame) -> DataFrame:
    """Return the field count and the index of each expected column (-1 if missing) for each file with a header."""
    headers_df = first_per_key(
        lines_df.filter((F.col("fila") == HEADER_LINE) & (F.col("linea") != "")),
        ["lote"],
        "row_id",
    )
    names = F.col("names")
    indexes = F.transform(
        F.lit(list(HEADERS.values())),
        lambda header: F.array_position(names, header).cast("int") - 1,
    )
    return headers_df.withColumn(
        "names", F.transform(split_fields(F.col("linea")), unquoted)
    ).select("lote", F.size(names).alias("header_fields"), indexes.alias("indexes"))


def school_registry(lines_df: DataFrame) -> DataFrame:
    """Extract and cast the 24 expected columns from each data line, and add the total of final-year students.

    The layouts are staged so that Spark knows their size and can broadcast them when small, which avoids shuffling
    the wide lines.
    """
    extracted_df = (
        lines_df.filter(_is_data_line())
        .join(stage(_parse_file_layouts(lines_df)), "lote", "left")
        .withColumn("fields", split_fields(F.col("linea")))
        .withColumn(
            "wanted",
            F.transform(
                "indexes",
                lambda index: null_if_in(
                    field_at(F.col("fields"), index), NULL_MARKERS
                ),
            ),
        )
        .select("row_id", "lote", *columns_from_array("wanted", list(HEADERS)))
    )
    typed_df = extracted_df.withColumns(
        {
            **{
                name: title_case(clean(F.col(name)))
                for name in ("provincia", "canton", "parroquia")
            },
            "cod_provincia": padded_code(F.col("cod_provincia"), 2),
            "cod_canton": padded_code(F.col("cod_canton"), 4),
            **{name: to_integer(F.col(name)) for name in COUNT_HEADERS},
        }
    )
    return typed_df.withColumn(
        "bach3_total", null_safe_add(F.col("bach3_femenino"), F.col("bach3_masculino"))
    )


def check_schema(lines_df: DataFrame) -> DataFrame:
    """Report each file's missing columns and the number of lines whose field count differs from the header's."""
    field_counts_df = lines_df.groupBy(
        "lote",
        F.when(_is_data_line(), F.size(split_fields(F.col("linea")))).alias("width"),
    ).count()
    missing_exprs = [
        F.when(F.coalesce(F.get("indexes", index), F.lit(-1)) < 0, name)
        for index, name in enumerate(HEADERS)
    ]
    missing_columns = F.sort_array(F.array_compact(F.array(*missing_exprs)))
    joined_df = field_counts_df.join(
        _parse_file_layouts(lines_df), "lote", "left"
    ).withColumns(
        {
            "header_fields": zero_if_null("header_fields"),
            "missing_count": F.size(missing_columns),
            "missing_columns": F.array_join(missing_columns, ","),
        }
    )
    return joined_df.groupBy(
        "lote", "header_fields", "missing_count", "missing_columns"
    ).agg(
        zero_if_null(F.sum(F.when(F.isnotnull("width"), F.col("count")))).alias(
            "data_lines"
        ),
        zero_if_null(
            F.sum(F.when(F.col("width") != F.col("header_fields"), F.col("count")))
        ).alias("ragged_lines"),
    )
