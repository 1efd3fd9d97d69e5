"""Lossless parsing of JSON payloads.

``from_json`` parses fractional numbers as doubles, which turns ``4807.30`` into ``4807.3``, and it returns the same
text for ``true`` and ``"true"``. To avoid this, a regex rewrites every string or numeric member as a string with a
marker prefix before parsing. In this module, a *value* is the parsed result: either a marker-prefixed string or the
JSON text of an object, array or boolean.

Spark's variant type is not an option: it decodes strings with the JVM's default charset, which corrupts accented
characters on executors with no locale set.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sorts after the first character of any other JSON value.
_MARK = "~"
_SENTINEL_KEY = "seal of the payload"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_fault",
}

# Both patterns follow the JSON grammar strictly, so rewriting never makes an invalid payload valid.
_STRING_BODY = (
    r'[^"\\\x00-\x1f]*+(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})[^"\\\x00-\x1f]*+)*+'
)
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+(?=\s*+[,}])"
# Spark's parser rejects numbers longer than this many characters. The pattern matches the excess digits of a long
# digit run outside strings, and captures everything before them in a group.
_MAX_NUMBER_LENGTH = 1000
_EXCESS_DIGITS = (
    rf'\G((?:[^"0-9]++|"{_STRING_BODY}"|[0-9]{{1,300}}+(?![0-9]))*+[0-9]{{300}})[0-9]++'
)


def with_json_fields(
    df: DataFrame, json_col: str, paths: Mapping[str, str], numbers_as_text: bool = True
) -> DataFrame:
    """Extract JSON fields from ``json_col``. ``paths`` maps output columns to paths such as ``metricas.comercio``.

    A value is null if the member is missing or null, or if its parent is not a valid object. For duplicate keys, the
    last occurrence is used. If ``numbers_as_text`` is false, only strings get the marker prefix.
    """
    path_segments = {name: path.split(".") for name, path in paths.items()}
    scalar_pattern = (
        _member_prefix_pattern('"0-9-' if numbers_as_text else '"')
        + f'(?:"({_STRING_BODY})"|({_NUMBER}))'
    )
    marked_json = F.regexp_replace(json_col, scalar_pattern, f'$1"{_MARK}$2$3"')
    parsed = F.col("_object")
    data_type = _build_object_schema({**path_segments, _SENTINEL_KEY: [_SENTINEL_KEY]})
    parsed_df = df.withColumn(
        "_object", _parse_with_sentinels(json_col, marked_json, data_type)
    )
    is_valid = _is_single_json_value(
        parsed, parsed["values"][_SENTINEL_KEY], _sentinel_hash(json_col)
    )
    return _extract_paths(
        parsed_df.withColumn("_object", F.when(is_valid, F.get(parsed["values"], 1))),
        "_object",
        path_segments,
    )


def with_root_type(df: DataFrame, json_col: str, output_col: str) -> DataFrame:
    """Add a column with the root type of the JSON in ``json_col`` (see :func:`json_type`), or ``invalid``."""
    parsed_df = df.withColumn(
        output_col, _parse_with_sentinels(json_col, F.col(json_col), "string")
    )
    root_type = json_type(F.regexp_substr(json_col, F.lit(r"\S")))
    is_valid = _is_single_json_value(
        F.col(output_col), F.col(output_col)["values"], _sentinel_object(json_col)
    )
    return parsed_df.withColumn(
        output_col, F.when(is_valid, root_type).otherwise("invalid")
    )


def scalar_text(value: Column) -> Column:
    """Return a string's contents or a number's original text. Empty strings and other JSON types return null."""
    return F.when(value > _MARK, F.substr(value, F.lit(2)))


def scalar_text_or_json(value: Column) -> Column:
    """Like :func:`scalar_text`, but return the JSON text for other types.

    Such values count as present, even though they can't be parsed as numbers or dates.
    """
    return scalar_text(value).when(value < _MARK, value)


def object_entries(value: Column) -> Column:
    """Return an object's members as an array of ``key``/``value`` structs, or null for other JSON types."""
    return F.map_entries(
        F.from_json(F.when(value.startswith("{"), value), "map<string,string>")
    )


def deduplicate_entries(entries: Column) -> Column:
    """Deduplicate entries by key, keeping the last occurrence."""
    keys, count = entries["key"], F.size(entries)
    deduplicated = F.filter(
        entries,
        lambda entry, index: ~F.array_contains(
            F.slice(keys, index + 2, count), entry["key"]
        ),
    )
    return F.when(F.size(F.array_distinct(keys)) == count, entries).otherwise(
        deduplicated
    )


def json_type(value: Column) -> Column:
    """Infer ``object``, ``array``, ``string``, ``number``, ``boolean`` or ``null`` from the first character."""
    first_char = F.substring(value, 1, 1)
    return (
        F.when(value.isNull() | (first_char == "n"), "null")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin(_MARK, '"'), "string")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def mask_values(text: Column) -> Column:
    """Replace the payload's string and numeric member values with a fixed placeholder for each type.

    Keys, types and syntax errors are preserved, so payloads with the same layout compare equal.
    """
    strings_masked = F.regexp_replace(
        text, _member_prefix_pattern('"') + f'"{_STRING_BODY}"', f'$1"{_MARK}"'
    )
    return F.btrim(
        F.regexp_replace(
            strings_masked, _member_prefix_pattern("0-9-") + _NUMBER, r"$1\0"
        ),
        F.lit(" \t\r\n"),
    )


def _member_prefix_pattern(first_chars: str) -> str:
    """Build a regex group that captures everything up to the next member value starting with one of ``first_chars``.

    It resumes from the previous match and skips whole strings, so a colon inside a string is never treated as syntax.
    """
    return rf'\G((?:[^":]++|"{_STRING_BODY}"|:(?!\s*+[{first_chars}]))*+:\s*+)'


def _sentinel_hash(json_col: str) -> Column:
    return F.xxhash64(json_col).cast("string")


def _sentinel_object(json_col: str) -> Column:
    return F.concat(
        F.lit(f'{{"{_SENTINEL_KEY}":"'), _sentinel_hash(json_col), F.lit('"}')
    )


def _parse_with_sentinels(json_col: str, text: Column, data_type: str) -> Column:
    """Parse the text in an array between two sentinels, because Spark's parser ignores anything after the first value.

    The sentinel contains the payload's own hash, so a payload that escapes the array can't forge it. Numbers that are
    still unmarked here are only validated, never extracted, so very long ones can safely be truncated.
    """
    may_exceed_limit = F.octet_length(json_col) > _MAX_NUMBER_LENGTH
    text = F.when(
        may_exceed_limit, F.regexp_replace(text, _EXCESS_DIGITS, "$1")
    ).otherwise(text)
    sentinel = _sentinel_object(json_col)
    wrapped_json = F.concat(
        F.lit('{"values":['),
        sentinel,
        F.lit(","),
        text,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    return F.from_json(
        wrapped_json,
        f"`values` array<{data_type}>, _fault string",
        _STRICT_JSON_OPTIONS,
    )


def _is_single_json_value(parsed: Column, elements: Column, sentinel: Column) -> Column:
    return (
        parsed["_fault"].isNull()
        & (F.size(elements) == 3)
        & (F.get(elements, 0) == sentinel)
        & (F.get(elements, 2) == sentinel)
    )


def _build_object_schema(path_segments: Mapping[str, Sequence[str]]) -> str:
    """Build an all-string struct schema, so that a member with an unexpected type can't affect its siblings."""
    members = dict.fromkeys(path[0] for path in path_segments.values())
    return f"struct<{', '.join(f'`{member}`: string' for member in members)}>"


def _extract_paths(
    df: DataFrame, struct_col: str, path_segments: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Recursively extract the given paths from the parsed object in ``struct_col``, then drop that column."""
    nested_paths: dict[str, dict[str, Sequence[str]]] = {}
    leaf_columns = {}
    for name, (member, *rest) in path_segments.items():
        if rest:
            nested_paths.setdefault(member, {})[name] = rest
        else:
            leaf_columns[name] = F.col(struct_col)[member]
    for member, child_paths in nested_paths.items():
        child_col = f"_inner{struct_col}"
        df = _extract_paths(
            df.withColumn(
                child_col,
                F.from_json(
                    F.col(struct_col)[member], _build_object_schema(child_paths)
                ),
            ),
            child_col,
            child_paths,
        )
    return df.withColumns(leaf_columns).drop(struct_col)
