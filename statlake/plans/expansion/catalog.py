"""Specs for the eleven typed tables built from thirteen source indicators."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from statlake.functions.dates import month_start, year_start
from statlake.functions.measures import zero_if_null
from statlake.functions.numbers import to_integer
from statlake.functions.text import matches_trimmed, trim_whitespace
from statlake.plans.expansion.readers import (
    PayloadField,
    Reader,
    bigint,
    constant,
    date,
    decimal,
    integer,
    tag,
    text,
    title,
    year,
)
from statlake.plans.expansion.specs import (
    LOCATION_KEY,
    ExplodeSpec,
    Field,
    LocationSpec,
    SkipPolicy,
    TableSpec,
)

CENSUS_YEAR = 2022
# Default for annual records with a missing year.
FALLBACK_YEAR = "2000"


def _parse_fiscal_month(year_text: Column, month_text: Column) -> Column:
    return month_start(
        to_integer(F.coalesce(year_text, F.lit(FALLBACK_YEAR))),
        to_integer(F.coalesce(month_text, F.lit("1"))),
    )


def _parse_provisional_year(content: Column, label: Column) -> Column:
    """Parse a year with an optional provisional marker, such as ``2024P``, into the first day of that year."""
    digits = F.regexp_replace(label, "[^0-9]+", "")
    return year_start(
        F.when(content.isNull() | (digits == ""), FALLBACK_YEAR)
        .otherwise(digits)
        .try_cast("int")
    )


def _positive_or_null(count: Column) -> Column:
    return F.nullif(F.greatest(count, F.lit(0)), F.lit(0))


def _final_year_pupils_reader(*sex_codes: str) -> Reader:
    """Build a reader summing final-year pupils: ``m`` is female (mujeres), ``h`` male (hombres). Zero becomes null."""

    def sum_counts(*counts: Column) -> Column:
        return _positive_or_null(
            sum(
                zero_if_null(to_integer(count)).cast("bigint") for count in counts
            ).try_cast("int")
        )

    return Reader(
        "int",
        tuple(
            PayloadField(f"estudiantes_detallado.bachillerato_3er_ano.{sex_code}")
            for sex_code in sex_codes
        ),
        sum_counts,
    )


def _parse_numeric_year(label: Column) -> Column:
    return _positive_or_null(
        F.when(
            matches_trimmed(label, "[0-9]++"), trim_whitespace(label).try_cast("int")
        )
    )


def build_oil_risk_spec(missing_value: str | None = "0") -> TableSpec:
    """Build the daily oil price and country risk spec. Pass ``None`` to leave missing values null instead of 0."""
    return TableSpec(
        name="petroleo_riesgo",
        indicators=("PRECIO_PETROLEO_WTI", "RIESGO_PAIS"),
        key=("fecha",),
        fields=(
            Field("fecha", date("fecha_fiscal"), SkipPolicy.IF_NULL),
            Field(
                "precio_wti",
                decimal(10, 4, "valor", missing=missing_value),
                fed_by="PRECIO_PETROLEO_WTI",
            ),
            Field(
                "riesgo_pais_pb",
                integer("valor", missing=missing_value),
                fed_by="RIESGO_PAIS",
            ),
        ),
        dated=True,
    )


OIL_RISK = build_oil_risk_spec()

EXPECTATIONS = TableSpec(
    name="iee",
    indicators=("BCE_IEE_GLOBAL",),
    key=("fecha",),
    fields=(
        Field("fecha", date("periodo_fiscal", "fecha_publicacion"), SkipPolicy.IF_NULL),
        Field("iee_global", decimal(6, 2, "metricas.iee_global")),
        Field("iee_comercio", decimal(6, 2, "metricas.comercio")),
        Field("iee_construccion", decimal(6, 2, "metricas.construccion")),
        Field("iee_manufactura", decimal(6, 2, "metricas.manufactura")),
        Field("iee_servicios", decimal(6, 2, "metricas.servicios")),
    ),
    dated=True,
)

_FISCAL_YEAR = Field(
    "fecha", year("anio_fiscal", "anio", missing=FALLBACK_YEAR), SkipPolicy.IF_NULL
)

GDP_REAL = TableSpec(
    name="pib_real",
    indicators=("PIB_REAL_PER_CAPITA",),
    key=("fecha",),
    fields=(
        _FISCAL_YEAR,
        Field("pib_musd", decimal(14, 4, "pib_real_millones")),
        Field("poblacion", decimal(14, 4, "poblacion_total")),
        Field("pib_percapita", decimal(12, 4, "pib_pc_real_usd")),
        Field("variacion_pct", decimal(8, 4, "tasa_variacion_anual")),
    ),
    dated=True,
)

GDP_NOMINAL = TableSpec(
    name="pib_nominal",
    indicators=("PIB_NOMINAL_PER_CAPITA",),
    key=("fecha",),
    fields=(
        _FISCAL_YEAR,
        Field("pib_percapita_nominal_usd", decimal(12, 2, "pib_pc_nominal_usd")),
    ),
    dated=True,
)

LABOUR_SURVEY = TableSpec(
    name="enemdu",
    indicators=("INEC_ENEMDU_POBLACIONES",),
    key=("fecha", "nombre_indicador"),
    fields=(
        Field(
            "fecha",
            Reader(
                "date",
                (PayloadField("anio_fiscal"), PayloadField("mes_fiscal")),
                _parse_fiscal_month,
            ),
            SkipPolicy.IF_NULL,
        ),
        Field("nombre_indicador", text("nombre_indicador"), SkipPolicy.IF_NULL),
        Field("periodo_original", text("periodo_original"), refresh=False),
        Field("nacional_total", decimal(14, 2, "metricas.nacional_total")),
        Field("area_urbana", decimal(14, 2, "metricas.area_urbana")),
        Field("area_rural", decimal(14, 2, "metricas.area_rural")),
        Field("sexo_hombre", decimal(14, 2, "metricas.sexo_hombre"), refresh=False),
        Field("sexo_mujer", decimal(14, 2, "metricas.sexo_mujer"), refresh=False),
    ),
    dated=True,
)

VALUE_ADDED = TableSpec(
    name="vab_cantonal",
    indicators=("VAB_CANTONAL_CIIU",),
    key=("fecha", *LOCATION_KEY, "sector"),
    fields=(Field("fecha", year("anio"), SkipPolicy.IF_UNREADABLE),),
    entries=ExplodeSpec("sectores", "sector", "vab_miles_usd", "decimal(16,4)"),
    place=LocationSpec("provincia", "canton", "codigo_provincia", "codigo_canton"),
    dated=True,
)

_MATRIX_TYPES = {"MATRIZ_EMPLEO_VAB": "VAB", "MATRIZ_EMPLEO_TOTAL": "EMPLEO_TOTAL"}

EMPLOYMENT_MATRIX = TableSpec(
    name="matriz_empleo",
    indicators=tuple(_MATRIX_TYPES),
    key=("fecha", "codigo_cie", "tipo"),
    fields=(
        Field(
            "fecha",
            Reader(
                "date",
                (PayloadField("anio"), PayloadField("anio", as_text=True)),
                _parse_provisional_year,
            ),
            SkipPolicy.IF_NULL,
        ),
        Field("codigo_cie", text("codigo_cie")),
        Field("tipo", tag(_MATRIX_TYPES)),
        Field("seccion", text("seccion"), refresh=False),
        Field("industria", text("industria"), refresh=False),
        Field("unidad", text("unidad"), refresh=False),
        Field("valor", decimal(16, 2, "valor")),
    ),
    dated=True,
)


def _build_census_spec(
    name: str, indicator: str, explode_spec: ExplodeSpec
) -> TableSpec:
    return TableSpec(
        name=name,
        indicators=(indicator,),
        key=(*LOCATION_KEY, "sexo", "rango_edad", explode_spec.name),
        fields=(
            Field("sexo", text("sexo")),
            Field("rango_edad", text("rango_edad")),
            Field("anio_censo", constant(CENSUS_YEAR, "int")),
        ),
        entries=explode_spec,
        place=LocationSpec("provincia", "canton", "codigo_provincia"),
    )


CENSUS_ACTIVITY = _build_census_spec(
    "censo_actividad",
    "CENSO_RAMA_ACTIVIDAD",
    ExplodeSpec("ramas_actividad", "rama_actividad", "personas_ocupadas", "int"),
)

CENSUS_OCCUPATION = _build_census_spec(
    "censo_ocupacion",
    "CENSO_GRUPO_OCUPACION",
    ExplodeSpec("grupos_ocupacion", "grupo_ocupacion", "personas", "int"),
)

SCHOOLS = TableSpec(
    name="mineduc_amie",
    indicators=("MINEDUC_AMIE_COSTA",),
    key=("amie", "periodo_lectivo"),
    fields=(
        Field("amie", text("institucion.amie"), SkipPolicy.IF_NULL),
        Field("periodo_lectivo", text("periodo_lectivo")),
        Field("anio_base", integer("anio_base"), refresh=False),
        Field("nombre_institucion", text("institucion.nombre"), refresh=False),
        Field("zona", text("institucion.zona"), refresh=False),
        Field("parroquia", text("institucion.parroquia"), refresh=False),
        Field("nivel_educacion", text("institucion.nivel_educacion"), refresh=False),
        Field("sostenimiento", text("institucion.sostenimiento"), refresh=False),
        Field("total_estudiantes", integer("estudiantes_resumen.total_estudiantes")),
        Field("bach3_total", _final_year_pupils_reader("h", "m")),
        Field("bach3_femenino", _final_year_pupils_reader("m")),
        Field("bach3_masculino", _final_year_pupils_reader("h")),
    ),
    place=LocationSpec(
        "institucion.provincia",
        "institucion.canton",
        "institucion.cod_provincia",
        "institucion.cod_canton",
        refresh=False,
    ),
    partitioned_by="periodo_lectivo",
)

COMPANIES = TableSpec(
    name="supercias_directorio",
    indicators=("SUPERCIAS_DIRECTORIO",),
    key=("expediente", "periodo_reporte"),
    fields=(
        Field(
            "expediente",
            bigint("empresa_metadata.expediente", missing="0"),
            SkipPolicy.IF_NULL,
        ),
        Field("periodo_reporte", text("periodo_reporte")),
        Field("ruc", text("empresa_metadata.ruc"), refresh=False),
        Field("nombre", title("empresa_metadata.nombre"), refresh=False),
        Field("situacion_legal", text("empresa_metadata.situacion_legal")),
        Field("tipo_compania", text("empresa_metadata.tipo_compania"), refresh=False),
        Field("ciiu_nivel1", text("financiero_ciiu.ciiu_nivel1"), refresh=False),
        Field("ciiu_nivel6", text("financiero_ciiu.ciiu_nivel6"), refresh=False),
        Field(
            "capital_suscrito",
            decimal(16, 2, "financiero_ciiu.capital_suscrito"),
            refresh=False,
        ),
        Field(
            "ultimo_balance_anio",
            Reader(
                "int",
                (PayloadField("financiero_ciiu.ultimo_balance_anio", as_text=True),),
                _parse_numeric_year,
            ),
            refresh=False,
        ),
    ),
    place=LocationSpec("ubicacion.provincia", "ubicacion.canton"),
    large=True,
    partitioned_by="periodo_reporte",
)

# Order matters: when tables spell a location differently, the one listed first takes precedence.
TABLES = (
    OIL_RISK,
    EXPECTATIONS,
    GDP_REAL,
    GDP_NOMINAL,
    LABOUR_SURVEY,
    VALUE_ADDED,
    EMPLOYMENT_MATRIX,
    CENSUS_OCCUPATION,
    CENSUS_ACTIVITY,
    SCHOOLS,
    COMPANIES,
)

INDICATORS = tuple(indicator for table in TABLES for indicator in table.indicators)
