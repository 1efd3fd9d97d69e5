"""Expression builders for the ``sql`` modules, which reimplement the queries in DuckDB SQL as an independent check.

The SQL expects each raw table to be registered as a view of the same name. It handles common dirty data the same way
as the library, but not edge cases such as duplicate JSON keys or numbers that exceed double precision.
"""

WHITESPACE_PATTERN = r"[\s\p{Z}\x{0b}\x{85}]"


def trim_whitespace(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def clean(expr: str) -> str:
    return f"nullif(regexp_replace({trim_whitespace(expr)}, '^nan$', '', 'i'), '')"


def number(expr: str, sql_type: str = "DOUBLE") -> str:
    numeric_text = rf"regexp_extract({trim_whitespace(expr)}, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')"
    return f"TRY_CAST({numeric_text} AS {sql_type})"


def to_integer(expr: str, sql_type: str = "INTEGER") -> str:
    return f"TRY_CAST(trunc({number(expr, 'DECIMAL(38,15)')}) AS {sql_type})"


def day(expr: str) -> str:
    date_text = rf"regexp_extract({trim_whitespace(expr)}, '^\d{{4}}(-\d\d(-\d\d([ T]\d\d:\d\d:\d\d)?)?|/\d\d/\d\d)$')"
    return f"TRY_CAST(left(replace({date_text}, '/', '-') || '-01', 10) AS DATE)"


def first_of_month(year: str, month: str = "1") -> str:
    return f"CASE WHEN {year} BETWEEN 1900 AND 9999 AND {month} BETWEEN 1 AND 12 THEN make_date({year}, {month}, 1) END"


def zero_pad_code(expr: str, width: int) -> str:
    digits = f"split_part({clean(expr)}, '.', 1)"
    return f"CASE WHEN {clean(expr)} IS NOT NULL THEN repeat('0', {width} - length({digits})) || {digits} END"


def title(expr: str) -> str:
    tokens = rf"regexp_extract_all({expr}, '\p{{L}}+|\P{{L}}+')"
    return f"array_to_string(list_transform({tokens}, lambda run: upper(run[1]) || lower(run[2:])), '')"


def normalize_text(expr: str) -> str:
    return f"strip_accents(upper({clean(expr)}))"


def fields(line: str) -> str:
    raw_fields = f"""regexp_extract_all({line} || ';', '("(?:[^"]|"")*"|[^;]*);', 1)"""
    unquoted_field = """if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)"""
    return f"list_transform({raw_fields}, lambda field: {unquoted_field})"


def ratio(
    numerator: str, denominator: str, precision: int, scale: int, factor: int = 1
) -> str:
    """Divide and round half away from zero using integer arithmetic, because DuckDB divides decimals as doubles."""
    scaled_numerator = (
        f"(CAST({numerator} AS DECIMAL(32,4)) * 10000)::HUGEINT * {factor * 10**scale}"
    )
    scaled_denominator = (
        f"nullif((CAST({denominator} AS DECIMAL(32,4)) * 10000)::HUGEINT, 0)"
    )
    quotient = f"sign({numerator}) * sign({denominator}) * ((2 * abs({scaled_numerator}) // abs({scaled_denominator}) + 1) // 2)"
    return f"CAST(({quotient})::DECIMAL(30,0) * {10**-scale:.{scale}f} AS DECIMAL({precision},{scale}))"


def total(expr: str) -> str:
    """Build an integer sum, cast to BIGINT to match Spark's result type."""
    return f"sum({expr})::BIGINT"


def count_if(condition: str) -> str:
    return f"count(*) FILTER (WHERE {condition})"


def union(queries) -> str:
    return "\nUNION ALL\n".join(f"({query})" for query in queries)
