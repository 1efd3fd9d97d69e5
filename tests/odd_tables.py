"""Generate small raw tables in which nearly every row contains an edge case.

All names, tax IDs and malformed strings are synthetic. Values are sampled with a fixed seed from small sets of valid
values, to force key collisions, and from pools of malformed ones.
"""

import hashlib
import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.model.silver import COUNT_HEADERS, HEADERS
from tests.model.streams import EXPANDABLE_INDICATORS

_TYPES = {
    **dict.fromkeys(("id", "row_id", "call_id", "entrega", "lote"), pa.int64()),
    **dict.fromkeys(("fecha_extraccion", "recibido"), pa.timestamp("us")),
    "fila": pa.int32(),
    "necesita_respaldo": pa.int16(),
    "celdas": pa.list_(pa.string()),
}
BLANKS = [None, "", " ", "\xa0\t", "nan", " NaN\N{EM SPACE}"]
NUMBERS = [
    *BLANKS,
    *"0 -0 -0.0 -1 -7.9 .5 -.5 3. +4 0012 12.0 1.005 2.675 -2.675 0.00005 2E+03 1e-3 25e-1 9999.995 200 200.01".split(),
    *"2147483647 2147483648 -2147483649 1e400 1,5 1.204,50 - s/d Infinity 1d 0x10 1_0 1e . --1 ١٢".split(),
    *"1e-10000 0e10000 2019.9999999999999 9.99999999999999999999e0".split(),
    " 7 ",
    "\xa08.25\t",
    "1 2",
]
DATES = [
    *BLANKS,
    *"2026-02-30 2026-13 2026-07 2026/07/15 2026/07 2026-07-16 2025-07-14 2026-7-1 2026 15/07/2026 0000-01-01".split(),
    *"2024-02-29 2026-07-15T10:00:00 2026-07-15T10:00 2026-07-15Z 2031-01-01".split(),
    " 2026-07-14 08:00:00\xa0",
    "2026/07/14 08:00:00",
]
YEARS = [
    *BLANKS,
    "1899",
    "1900",
    "9999",
    "10000",
    "2020 (p)",
    "2024P",
    "2019-2020",
    "2022.0",
    "2022.9",
    " 2021 ",
    "2.022e3",
    "s/f",
]
CODES = [*BLANKS, "9", "9.0", "09", " 9 ", "901.0", "123456", ".5", "x"]
PROVINCES = ["VALDORIA", "CAÑAVELDA", "LOS ÁLMEROS", "TORMIEL-ULTRA"]
SPELLINGS = [
    *BLANKS,
    " valdoria\xa0",
    "Canavelda",
    "CAN\N{COMBINING TILDE}AVELDA",
    "los álmeros\t",
    "VALDORÍA",
    "VALDORA",
    "ŐRŠÉG",
    "한",
]
CANTONS = [
    "SOLMIRA",
    "SOLMIRO",
    "SOLMIROS",
    "OLMIROS",
    "D'ALTO-SUR",
    "PEÑA",
    "PENA ",
    "peñas",
    "SOMLIRA",
    "A",
    "B",
    "AB",
]
TEXTS = [
    *BLANKS,
    "true",
    "{x}",
    "[1]",
    " d'alto-sur 3ra s.a. ",
    'a "b"; c',
    ':1.50,"x":',
    "ñandú ÁGIL",
    "備考 𝒳",
    "-",
    "ab " * 120,
]
WRONG_TYPE_JSON_VALUES = ["true", "false", "[]", "[2024]", "{}", '{"a":1}', "null"]
JSON_NUMBER_LITERALS = "0 9 901 901.0 4807.30 2022 2022.0 1e3 -3.50 1.00499999999999999999 9007199254740993 1790012345001".split()


class EdgeCaseGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)

    def one(self, *values):
        return self.random.choice(values)

    def mostly(self, valid_values, edge_cases, edge_case_rate=0.25):
        return self.random.choice(
            edge_cases if self.random.random() < edge_case_rate else valid_values
        )

    def number(self, max_value=100):
        return self.mostly([f"{self.random.uniform(0, max_value):.3f}"], NUMBERS)

    def count(self):
        return self.mostly([str(self.random.randrange(4))], NUMBERS, 0.12)

    def day(self, lookback_days=45):
        return self.mostly(
            [str(date(2026, 7, 15) - timedelta(self.random.randrange(lookback_days)))],
            DATES,
        )

    def year(self):
        return self.mostly(
            [str(self.one(2005, 2006, 2019, 2021, 2022, 2022, 2023, 2024, 2025, 2026))],
            YEARS,
        )

    def text(self, *valid_values):
        return self.mostly(valid_values, TEXTS)

    def province(self):
        return self.mostly(PROVINCES, SPELLINGS)

    def time(self):
        return datetime(2026, 1, 1) + timedelta(
            days=self.random.randrange(180), seconds=self.one(0, 1, 86399)
        )

    def json(self, value):
        """Serialize a value to JSON, occasionally dropping a field, duplicating it or changing its type."""
        if self.random.random() < 0.03:
            return self.one(*WRONG_TYPE_JSON_VALUES, *JSON_NUMBER_LITERALS[:2])
        if not isinstance(value, dict):
            is_json_number = (
                value
                and value.replace(".", "", 1).isdigit()
                and value.isascii()
                and value[0] not in "0."
                and value[-1] != "."
            )
            serialized = (
                value
                if is_json_number and self.one(True, False)
                else json.dumps(value, ensure_ascii=self.one(True, False))
            )
            return self.mostly([serialized], JSON_NUMBER_LITERALS, 0.04)
        members = [
            (name, child)
            for name, child in value.items()
            for _ in range(self.mostly([1], [0, 0, 2], 0.08))
        ]
        self.random.shuffle(members)
        padding = self.one("", "", " ", "\t ")
        return (
            "{"
            + ",".join(
                f"{json.dumps(name)}{padding}:{padding}{self.json(child)}{padding}"
                for name, child in members
            )
            + "}"
        )

    def entries(self, *names):
        return {
            name: self.number()
            for name in self.random.sample(
                [*names, "", "a.b", "Pesca ", "ñ"], self.random.randrange(5)
            )
        }

    def place(self, province_code_field=None, canton_code_field=None):
        codes = {
            province_code_field: self.mostly(["09", "03"], CODES),
            canton_code_field: self.mostly(["0901", "0902", None], CODES),
        }
        names = {
            "provincia": self.province(),
            "canton": self.mostly(CANTONS, BLANKS, 0.1),
        }
        return names | {name: value for name, value in codes.items() if name}

    def tax_number(self):
        return self.mostly(
            [f"09{self.random.randrange(90):08}001"],
            [*BLANKS, " 0900000001001\xa0", "123", "09000000010011", "09-1", "١" * 13],
        )

    def company(self):
        edge_cases = [
            *BLANKS,
            "0",
            "0012",
            "12.0",
            "s/n",
            "9007199254740993",
            "9007199254740992",
            "9223372036854775808",
            "-5",
        ]
        return self.mostly([str(self.random.randrange(1, 90))], edge_cases, 0.12)

    def content(self, indicator):
        census = self.place("codigo_provincia") | {
            "sexo": self.text("Mujer"),
            "rango_edad": self.mostly(["15-19"], BLANKS),
        }
        matrix = {
            name: self.text("01", "02")
            for name in ("codigo_cie", "seccion", "industria", "unidad")
        }
        gdp_fields = (
            "pib_real_millones",
            "poblacion_total",
            "pib_pc_real_usd",
            "pib_pc_nominal_usd",
        )
        school = {
            name: self.text("A", "B")
            for name in (
                "nombre",
                "zona",
                "parroquia",
                "nivel_educacion",
                "sostenimiento",
            )
        }
        match indicator.split("_")[0]:
            case "PRECIO" | "RIESGO":
                return {"fecha_fiscal": self.day(), "valor": self.number()}
            case "BCE":
                indexes = {
                    name: self.number()
                    for name in ("comercio", "construccion", "manufactura")
                }
                indexes |= {
                    "iee_global": self.one("50", "55", "45", self.number()),
                    "servicios": "50.1",
                }
                return {
                    "periodo_fiscal": self.day(2200),
                    "fecha_publicacion": self.day(2200),
                    "metricas": indexes,
                }
            case "PIB":
                growth = {
                    "tasa_variacion_anual": self.one("0", "2", "-1", self.number(4))
                }
                return (
                    {"anio_fiscal": self.year(), "anio": self.year()}
                    | {name: self.number() for name in gdp_fields}
                    | growth
                )
            case "INEC":
                rates = {
                    name: self.number()
                    for name in (
                        "nacional_total",
                        "area_urbana",
                        "area_rural",
                        "sexo_hombre",
                        "sexo_mujer",
                    )
                }
                period = {
                    "anio_fiscal": self.year(),
                    "mes_fiscal": self.mostly(["3", "12"], [*NUMBERS, "13"]),
                }
                return period | {
                    "periodo_original": self.text("dic-07"),
                    "nombre_indicador": self.text("Empleo"),
                    "metricas": rates,
                }
            case "VAB":
                return self.place("codigo_provincia", "codigo_canton") | {
                    "anio": self.year(),
                    "sectores": self.entries("pesca", "minas"),
                }
            case "MATRIZ":
                return matrix | {"anio": self.year(), "valor": self.number()}
            case "CENSO":
                return census | {
                    "ramas_actividad": self.entries("pesca"),
                    "grupos_ocupacion": self.entries("campo"),
                }
            case "MINEDUC":
                return {
                    "periodo_lectivo": self.text("2023-2024", "2022-2023"),
                    "anio_base": self.year(),
                    "institucion": school
                    | self.place("cod_provincia", "cod_canton")
                    | {"amie": self.text(*"KLMNOP")},
                    "estudiantes_resumen": {"total_estudiantes": self.number()},
                    "estudiantes_detallado": {
                        "bachillerato_3er_ano": {"h": self.count(), "m": self.count()}
                    },
                }
            case "SUPERCIAS":
                names = {
                    "nombre": self.text("COMERCIAL S.A."),
                    "tipo_compania": self.text("ANÓNIMA"),
                }
                identifiers = {
                    "expediente": self.mostly(["1", "2", "3"], [self.company()], 0.5),
                    "ruc": self.tax_number(),
                }
                activity = {
                    "ciiu_nivel1": self.text("G"),
                    "ciiu_nivel6": self.text("G4807.31", "4807.30"),
                }
                return {
                    "periodo_reporte": self.text("2026-01", "2026-02", "2026-04"),
                    "empresa_metadata": names
                    | identifiers
                    | {"situacion_legal": self.text("ACTIVA", "ACTIVA", "Activa")},
                    "ubicacion": self.place(),
                    "financiero_ciiu": activity
                    | {
                        "capital_suscrito": self.number(),
                        "ultimo_balance_anio": self.year(),
                    },
                }
            case "REMESAS":
                return {
                    "periodo": self.day(3),
                    "codigo_canton": self.mostly(["0901"], CODES),
                    "canales": self.entries("giro"),
                }
        return {
            "a.b": self.text("x"),
            "a": {"b": self.text("y"), "": {"c": {"d": {"e": self.number()}}}},
        }

    def payload(self, indicator):
        text = self.json(self.content(indicator))
        malformed_payloads = [
            text[:-1],
            f"{text} x",
            f"{text},{text}",
            f"{text}]",
            text.replace('"', "'"),
            '{"valor":NaN}',
            '{"valor":01}',
            "",
        ]
        return self.mostly([text, text, f" {text}\n"], malformed_payloads, 0.05)

    def landing_records(self):
        indicators = [
            *EXPANDABLE_INDICATORS,
            "REMESAS_CANTONALES",
            "riesgo_pais",
        ] * 40 + ["SUPERCIAS_DIRECTORIO", "VAB_CANTONAL_CIIU"] * 60
        self.random.shuffle(indicators)
        for index, indicator in enumerate(indicators):
            payload = self.payload(indicator)
            digest = hashlib.md5(payload.encode()).hexdigest()
            yield {
                "id": 3 * index + 1,
                "indicador": indicator,
                "fecha_extraccion": self.time(),
                "estado": self.mostly(
                    ["COMPLETO"], ["INCOMPLETO", "INCOMPLETO", "completo"]
                ),
                "necesita_respaldo": self.one(0, 0, 1, -2),
                "detalle_error": self.one(None, "sin respuesta"),
                "datos_json": payload,
                "dato_clave": (
                    f"k{index}"
                    if index < 40
                    else f"{self.one('a', 'B', 'ñ', 'ﬁ', '𝒳', ' ')}{index}"
                ),
                "hash_contenido": (
                    self.one("h1", "")
                    if index < 40
                    else self.mostly([digest], ["", digest.upper(), "h2"])
                ),
            }

    def statement(self, indicator, key):
        def quote_sql(text):
            return "'" + text.replace("'", "''") + "'"

        payload = self.payload(indicator).replace("\n", " ")
        escaped = payload.replace('"', '\\"')
        edge_case_dates = [
            "'2026-07-01'",
            "'2026-02-30'",
            "2026-07-01",
            "sysdate",
            "null",
            "to_date('31/04/26','DD/MM/RR')",
        ]
        column_choices = [
            (["1", "'2'"], ["null"]),
            ([quote_sql(indicator)], ["null", "''", quote_sql("X" * 51), indicator]),
            (
                [
                    f"to_date('{day}','DD/MM/RR')"
                    for day in ("09/07/26", "29/02/00", "01/01/49")
                ],
                edge_case_dates,
            ),
            (
                ["'COMPLETO'", "'INCOMPLETO'", "NULL", "''"],
                ["'completo'", "' COMPLETO'"],
            ),
            (["'0'", "1", "null", "'-3'"], ["'+32767'", "32768", "'1.0'", "' 1'"]),
            (
                ["null", quote_sql("it's cut, (values) here")],
                [quote_sql("ñ" * 4000), quote_sql("e" * 4001), "'null'"],
            ),
            (
                [
                    quote_sql(f'"{escaped}"'),
                    quote_sql(f' \\"{escaped}\\" '),
                    quote_sql(payload),
                ],
                [
                    "null",
                    "'null'",
                    "'\"'",
                    "7",
                    "'\"\"'",
                    quote_sql('{"a":1}],"x":[1'),
                    quote_sql(f"[{'9' * 1001}]"),
                ],
            ),
            ([quote_sql(key)], ["''", quote_sql("k" * 201), quote_sql(f" {key}")]),
            (["'h1'", "'h2'", "'H1'", "''", "null"], [quote_sql("f" * 33)]),
        ]
        values = [
            self.mostly(valid_values, edge_cases, 0.05)
            for valid_values, edge_cases in column_choices
        ]
        values[2] = self.mostly(
            [values[2]], ["TO_DATE ( '31/12/50' , 'DD/MM/RR' )"], 0.1
        )
        values_sql = self.one(",", ", ", "\t,\xa0").join(
            self.mostly([values], [values[:8], [*values, "'extra'"]], 0.06)
        )
        insert_prefix = self.one(
            "Insert into TAB_CONSOLIDADO (ID,INDICADOR) values (",
            " \tINSERT INTO tab_consolidado VALUES( ",
        )
        line = (
            insert_prefix
            + values_sql
            + self.mostly([");", ")", " ) ;\r"], ["", "); commit;", "));"], 0.06)
        )
        return self.mostly(
            [line],
            [
                line[: len(line) // 2],
                "",
                "commit;",
                f"-- {line}",
                "insert into other values (1);",
            ],
            0.08,
        )

    def dump_lines(self, landing_rows):
        keys = [(row["indicador"], row["dato_clave"]) for row in landing_rows[:25]] + [
            (name, "new'key") for name in EXPANDABLE_INDICATORS
        ]
        for index in range(300):
            line = self.statement(*self.mostly(keys, keys[:1], 0.33))
            yield {
                "row_id": 1000 * index - 7,
                "archivo": f"export_{index // 80}.sql",
                "linea": line,
            }

    def refresh_calls(self):
        indicators = [
            "RIESGO_PAIS",
            "riesgo_pais",
            "TODOS",
            "REMESAS_CANTONALES",
            "MATRIZ_EMPLEO_VAB",
            "nadie",
            " ",
            "",
            "7",
        ]
        for call_id in range(60):
            body = self.mostly(
                [self.json({"indicador": self.one(*indicators)})],
                [None, "", '{"indicador": ', '{"indicador":"X"} y'],
            )
            yield {"call_id": call_id, "recibido": self.time(), "cuerpo": body}

    def sheet_cells(self, sheet):
        numbers = [self.number(220) for _ in range(6)]
        periods = [
            *BLANKS,
            " DIC-30 ",
            "ene-31",
            "Septiembre-19",
            "xyz-10",
            "mar-2019",
            "may 19",
            "abr-7",
            "dic-07\n",
        ]
        return {
            "pib_real": [
                self.mostly(
                    ["1999", "2024 (p)", "2024(p)"],
                    [*YEARS, "2024 ", "2024\n", "2024*"],
                ),
                *numbers,
            ],
            "vab": [self.mostly(["9", "03", "123"], CODES), self.province(), *numbers],
            "iee": [self.day(8), *numbers],
            "enemdu": [
                self.text("HOGARES"),
                self.mostly(["dic-07"], periods, 0.5),
                self.text("Empleo"),
                *numbers,
            ],
        }[sheet][: self.mostly([9], range(5), 0.12)]

    def sheet_rows(self):
        rows = []
        for delivery in (10, 20, 30):
            for sheet in ("pib_real", "vab", "iee", "enemdu"):
                for row_number in range(1, 36):
                    cells = self.sheet_cells(sheet)
                    if (sheet, row_number) == ("vab", 9):
                        cells = [
                            "COD. 2001",
                            "Provincia",
                            *self.random.sample(
                                ["2022", "2024 (p)", "Notas", None, "x20229", "2022"], 6
                            ),
                        ]
                    if (delivery, sheet, row_number) != (30, "vab", 9):
                        rows.append(
                            {
                                "row_id": len(rows),
                                "entrega": delivery,
                                "hoja": sheet,
                                "fila": row_number,
                                "celdas": cells,
                            }
                        )
        return rows

    def line(self, values):
        def format_csv_field(value):
            needs_quotes = (
                any(char in value for char in ';"') or self.random.random() < 0.1
            )
            return '"' + value.replace('"', '""') + '"' if needs_quotes else value

        output_values = self.mostly(
            [values], [values[:1], values[:-2], [*values, "extra"], []], 0.1
        )
        return ";".join(format_csv_field(value or "") for value in output_values)

    def series_lines(self):
        rows = []
        for delivery in (5, 6, 70_000, 900_000):
            for name in ("pib_nominal", "wti", "crudo", "riesgo"):
                line_count = {(900_000, "wti"): 0, (900_000, "crudo"): 1}.get(
                    (delivery, name), 30
                )
                for line_number in range(1, line_count + 1):
                    value = self.one("5", (self.number() or "").replace(".", ","))
                    line = self.line([self.day(self.one(6, 60)), value])
                    rows.append(
                        {
                            "row_id": len(rows),
                            "entrega": delivery,
                            "archivo": name,
                            "fila": line_number,
                            "linea": line,
                        }
                    )
        return rows

    def registry_field(self, header):
        if header in COUNT_HEADERS:
            return self.count()
        if header.startswith("Cod_"):
            return self.mostly(["09", "3"], [*CODES, "-"])
        return (
            self.province()
            if header == "Provincia"
            else self.text(*(f"K{index}" for index in range(30)))
        )

    def registry_lines(self):
        rows = []
        for batch_id in range(5):
            header = self.random.sample(
                [*HEADERS, "Zona", "AMIE", "a;b", "Canton"], 28 if batch_id % 2 else 24
            )
            lines = {line_number: "Nota;;" for line_number in range(1, 11)}
            lines |= {3: {}, 4: {11: ""}}.get(
                batch_id,
                {
                    11: ";".join(
                        f'"{name}"' if ";" in name or batch_id == 2 else name
                        for name in header
                    )
                },
            )
            lines |= {
                line_number: self.line([self.registry_field(name) for name in header])
                for line_number in range(12, 50 if batch_id < 3 else 15)
            }
            for line_number, line in lines.items():
                rows.append(
                    {
                        "row_id": len(rows),
                        "lote": batch_id,
                        "fila": line_number,
                        "linea": line,
                    }
                )
        return rows

    def school_history(self):
        location_columns = (
            "zona",
            "canton",
            "cod_canton",
            "parroquia",
            "cod_parroquia",
            "regimen_escolar",
        )
        categorical_defaults = dict(
            tipo_educacion="Ordinaria",
            sostenimiento="Fiscal",
            area="Rural",
            modallidad="Presencial",
            jornada="Matutina",
        )
        count_columns = [
            f"{role}_{sex}"
            for role in ("docentes", "estudiantes")
            for sex in ("femenino", "masculino")
        ]
        periods = [
            *BLANKS,
            "2022-2023",
            " 2022-2023\xa0Inicio",
            "2022-2023Inicio",
            "2022-2023 Inicio ",
            "2022-2024",
            " Inicio",
            "2008-2009",
        ]
        for row_id in self.random.sample(range(5000), 400):
            year = self.one(2009, 2015, 2016, 2020, 2022, 2022, 2023)
            yield {
                "row_id": row_id,
                "clave_primaria": "x",
                "periodo": self.mostly([f"{year}-{year + 1} Inicio"], periods, 0.12),
                "codigo_institucion": self.mostly(
                    [f"K{self.random.randrange(70)}"], [*BLANKS, "k1"], 0.08
                ),
                "provincia": self.province(),
                "cod_provincia": self.mostly(["09"], CODES, 0.08),
                **{
                    name: self.mostly(["A"], [None, "", "a"], 0.04)
                    for name in location_columns
                },
                **{
                    name: self.text(value)
                    for name, value in categorical_defaults.items()
                },
                "nombre_institucion": self.text("ESCUELA"),
                "nivel_educativo": self.text("EGB", "Inicial/EGB"),
                **{
                    name: self.count()
                    for name in (*count_columns, "total_docentes", "total_estudiantes")
                },
            }

    def company_ranking(self):
        for _ in range(500):
            magnitude = 10 ** self.random.uniform(1, 7)
            row = {
                "expediente": self.company(),
                "anio": self.mostly(["2019", "2021", "2022", "2023"], YEARS, 0.1),
                "ciiu_n1": self.mostly(["G", " g", "ñ"], BLANKS),
                "ciiu_n6": self.mostly(
                    ["G4807.31", "g4807.31\t", "0101.01"], BLANKS, 0.1
                ),
                "ingresos_ventas": self.mostly([self.number(magnitude)], ["0", "100"]),
                **{
                    name: self.number(magnitude)
                    for name in ("activos", "patrimonio", "utilidad_an_imp")
                },
                "n_empleados": self.number(magnitude**0.4),
                **{
                    name: self.number()
                    for name in (
                        "costos_ventas",
                        "gastos_financieros",
                        "impuesto_renta",
                        "inventarios",
                    )
                },
            }
            yield from [row] * self.mostly([1], [2, 3], 0.1)

    def company_directory(self):
        for _ in range(110):
            row = {
                "expediente": self.company(),
                "ruc": self.tax_number(),
                "nombre": self.text("CASA S.A.", None),
            }
            row |= {
                "tipo": self.text("ANÓNIMA"),
                "pro_codigo": self.mostly(["09", "09", "03"], CODES),
                "provincia": self.province(),
            }
            yield from self.mostly(
                [[row]], [[row, row], [row, row | {"nombre": None, "pro_codigo": "01"}]]
            )

    def census_counts(self):
        for _ in range(80):
            row = {
                "provincia": self.province(),
                "canton": self.text(*CANTONS),
                "sector_censal": "1",
                "grupo_edad": "15-19",
            }
            row |= {
                "sexo": self.text(" Mujer"),
                "rama_actividad": self.text("arte.y.ocio"),
                "total_personas": self.number(),
            }
            yield self.mostly([row], [dict.fromkeys(row, self.one(*BLANKS))], 0.1)


def province_codes():
    pairs = [
        ("VALDORIA", "09"),
        ("CAÑAVELDA", "03"),
        ("LOS ÁLMEROS", "12"),
        (" Los Almeros", "11"),
        ("FRANJA", "90"),
        ("", "00"),
    ]
    return [{"provincia": name, "cod_provincia": code} for name, code in pairs]


def write_table(path: Path, rows: list[dict], columns=None) -> None:
    schema = pa.schema(
        [(name, _TYPES.get(name, pa.string())) for name in columns or rows[0]]
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(output_dir: Path, seed: int = 1, empty: bool = False) -> Path:
    """Write all eleven raw tables to Parquet in random row order, or only their schemas if ``empty`` is set."""
    generator = EdgeCaseGenerator(seed)
    landing_rows = list(generator.landing_records())
    tables = {
        "province_codes": province_codes(),
        "landing_records": landing_rows,
        "dump_lines": list(generator.dump_lines(landing_rows)),
    }
    for name in (
        "refresh_calls",
        "sheet_rows",
        "series_lines",
        "registry_lines",
        "school_history",
        "census_counts",
    ):
        tables[name] = list(getattr(generator, name)())
    tables |= {
        "company_ranking": list(generator.company_ranking()),
        "company_directory": list(generator.company_directory()),
    }
    for name, rows in tables.items():
        write_table(
            output_dir / f"{name}.parquet",
            [] if empty else generator.random.sample(rows, len(rows)),
            rows[0],
        )
    return output_dir
