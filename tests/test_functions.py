"""Tests for column expressions on hand-picked values. The malformed strings are synthetic test data."""

import random
import sys
import unicodedata
from datetime import date
from decimal import Decimal
from functools import partial
from operator import eq, gt

import pytest
from pyspark.sql import functions as F

from statlake.functions import dates, fields, measures, numbers, payload, text
from tests.model.values import (
    InvalidJson,
    normalize_text,
    get_json_text,
    parse_json,
    ratio,
)

CASES = {
    "clean": (
        text.clean,
        {
            "\xa0 a b\t\r": "a b",
            " NaN ": None,
            "nan": None,
            "nano": "nano",
            "": None,
            "a\n": "a",
        },
    ),
    "is_blank": (
        text.is_blank,
        {None: True, "\N{EM SPACE}": True, "NAN": True, "-": False},
    ),
    "title_case": (
        text.title_case,
        {
            "D'ALTO-SUR S.A.": "D'Alto-Sur S.A.",
            " ñandú  3ra\tÁGIL ": " Ñandú  3Ra\tÁgil ",
            "": "",
            None: None,
        },
    ),
    "padded_code": (
        partial(text.padded_code, width=4),
        {"901.0": "0901", " 9 ": "0009", "123456": "123456", "nan": None},
    ),
    "folded": (
        text.folded,
        {
            " Cañar ": "CANAR",
            "CAN\N{COMBINING TILDE}AR": "CANAR",
            "ǖ ø ß": "U Ø SS",
            " ": None,
        },
    ),
    "without_ending": (
        partial(text.without_ending, word="Inicio"),
        {
            " 2009-2010\xa0 Inicio": "2009-2010",
            "2009Inicio": "2009Inicio",
            "2009 Inicio ": "2009 Inicio",
        },
    ),
    "null_if_in": (
        partial(text.null_if_in, placeholders=["", "-"]),
        {"-": None, "": None, " -": " -"},
    ),
    "to_double": (
        numbers.to_double,
        {"-1.5": -1.5, ".5": 0.5, "3.": 3.0, " 2E+03\xa0": 2000.0}
        | dict.fromkeys(["NaN", "Infinity", "1d", "1,5", "1e400", "٣"]),
    ),
    "comma_to_double": (
        numbers.comma_to_double,
        {"1,5": 1.5, "1.5": 1.5, "1.204,50": None},
    ),
    "to_decimal": (
        partial(numbers.to_decimal, precision=6, scale=2),
        {
            "1.005": Decimal("1.01"),
            "-2.675": Decimal("-2.68"),
            "9999.995": None,
            "-100.5e-2": Decimal("-1.01"),
        }
        | dict.fromkeys(
            [
                "1e-999",
                "1e-10000",
                "0e10000",
                "-1e-999999999",
                "1e-" + "9" * 400,
                ".00e+" + "9" * 30,
            ],
            0,
        )
        | {
            "1e10000": None,
            "0." + "0" * 20000 + "125e20001": Decimal("1.25"),
            "7" + "0" * 20000 + "e-20000": 7,
        },
    ),
    "to_integer": (
        partial(numbers.to_integer, data_type="bigint"),
        {
            "0012": 12,
            "-7.9": -7,
            "25e-1": 2,
            "9007199254740993.0": 2**53 + 1,
            "0." + "9" * 30: 0,
            str(2**63): None,
        },
    ),
    "to_int": (
        numbers.to_integer,
        {
            "2019.9999999999999": 2019,
            "9.99999999999999999999e0": 9,
            " +2147483647.99999999999": 2**31 - 1,
            "-.5": 0,
        }
        | {
            "1e-10000": 0,
            "0e10000": 0,
            "-21474836489e-1": -(2**31),
            "2147483648e0": None,
            "1e": None,
            ".": None,
        },
    ),
    "to_date": (
        dates.to_date,
        dict.fromkeys(
            ["2024-02-01", " 2024/02/01", "2024-02", "2024-02-01T10:00:00"],
            date(2024, 2, 1),
        )
        | dict.fromkeys(
            ["2023-02-29", "2024", "2024-2-1", "01/02/2024", "2024/02", "0000-01-01"]
        ),
    ),
    "short_date": (
        partial(dates.short_date, pivot=49),
        {
            "09/07/26": date(2026, 7, 9),
            "01/01/49": date(2049, 1, 1),
            "31/12/50": date(1950, 12, 31),
            "31/04/26": None,
        },
    ),
    "named_month": (
        partial(dates.named_month, pivot=30),
        {
            "dic-07": date(2007, 12, 1),
            " Enero-31 ": date(1931, 1, 1),
            "xyz-10": None,
            "mar-2019": None,
        },
    ),
    "year_in": (dates.year_in, {"2024 (p)": 2024, "Notas": None}),
    "second_field": (
        lambda line: fields.field_at(fields.split_fields(line), 1),
        {
            "a;b": "b",
            '"a;x";"say ""b"";c";d': 'say "b";c',
            "a": None,
            "a;": "",
            'a;5" disk': '5" disk',
            'a;""': "",
        },
    ),
}


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def either_mode(request, spark):
    """Return an isolated session with ANSI mode on or off, to cover both behaviors for invalid casts."""
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)
    return session


def create_values_df(spark, values):
    return spark.range(1).select(F.explode(F.lit(list(values))).alias("value"))


@pytest.mark.parametrize("name", CASES)
def test_column_function_returns_expected_values(either_mode, name):
    column_fn, expected = CASES[name]
    assert (
        dict(
            create_values_df(either_mode, expected)
            .select("value", column_fn(F.col("value")))
            .collect()
        )
        == expected
    )


def test_composed_and_decomposed_unicode_normalize_identically(spark):
    chars = map(chr, range(sys.maxunicode + 1))
    composed = [char for char in chars if not unicodedata.is_normalized("NFD", char)]
    names = [
        f"x{''.join(composed[start : start + 50])}😀"
        for start in range(0, len(composed), 50)
    ]
    names += [unicodedata.normalize("NFD", name) for name in names]
    result_df = create_values_df(spark, names).select(
        "value", text.folded(F.col("value"))
    )
    assert dict(result_df.collect()) == {name: normalize_text(name) for name in names}


def test_rounded_percent_avoids_double_rounding(spark):
    rng = random.Random(3)
    pairs = [
        (
            Decimal(rng.randrange(-(10**18), 10**18)) / 10000,
            Decimal(rng.randrange(1, 10**9)) / 10000,
        )
        for _ in range(200)
    ]
    pairs += [
        (Decimal(5 * 10**15 - 1), Decimal(10**20)),
        (Decimal(-5), Decimal(100000)),
        (Decimal(1), Decimal(0)),
    ]
    df = spark.createDataFrame(pairs, "above decimal(26,4), below decimal(26,4)")
    actual = df.select(measures.rounded_percent(df.above, df.below, 26, 2)).collect()
    assert [row[0] for row in actual] == [
        ratio(numerator, denominator, 2, 100) for numerator, denominator in pairs
    ]


def test_null_safe_add_and_mismatch_flag_do_not_overflow(spark):
    df = spark.createDataFrame(
        [(2**31 - 1, 1), (None, 2), (None, None)], "a int, b int"
    )
    result_df = df.select(
        measures.null_safe_add(df.a, df.b), measures.mismatch_flag(F.lit(0), df.a, df.b)
    )
    assert result_df.collect() == [(2**31, 1), (2, None), (None, None)]


def test_bucketize_uses_first_matching_rule(spark):
    label = measures.bucketize(
        F.col("value"),
        [(gt, 2, "high"), (gt, 0, "low"), (eq, 0, "flat")],
        "falling",
        "unknown",
    )
    actual = create_values_df(spark, [3, 2, 0, -1, None]).select(label).collect()
    assert [row[0] for row in actual] == ["high", "low", "flat", "falling", "unknown"]


def test_root_type_detection_requires_strict_json(spark):
    expected = {
        ' {"a":1}\n': "object",
        "[]": "array",
        '"7"': "string",
        "1e3": "number",
        "true": "boolean",
        "null": "null",
    }
    expected |= dict.fromkeys(
        [
            '{"a":1} x',
            "{},{}",
            "{}]",
            "{'a':1}",
            '{"a":NaN}',
            '{"a":01}',
            '{"a":1.}',
            "",
            '{"a":"\t"}',
        ],
        "invalid",
    )
    expected |= dict.fromkeys(
        ['{"a":1}],"x":[1', '1],"values":[2,{}', "{},{}]}", '{},{}],"x":[1'], "invalid"
    )
    expected |= {
        "9" * 1001: "number",
        f'{{"a":[-1.{"5" * 3000}e{"7" * 1200}]}}': "object",
        f"[0{'1' * 2000}]": "invalid",
    }
    df = create_values_df(spark, expected).withColumn(
        "skeleton", payload.mask_values(F.col("value"))
    )
    for source_column in ("value", "skeleton"):
        assert (
            dict(
                payload.with_root_type(df, source_column, "kind")
                .select("value", "kind")
                .collect()
            )
            == expected
        )


def test_scalar_text_preserves_number_format_and_rejects_unsupported_types(spark):
    cases = {
        "4807.30": "4807.30",
        "1e3": "1e3",
        "9": "9",
        '"true"': "true",
        '1, "a": "last"': "last",
    }
    cases |= dict.fromkeys(["true", "[1]", "{}", "null", '""'])
    expected = {
        f'{{"note": "x\\":1.50,", "a": {literal}}}': value
        for literal, value in cases.items()
    }
    parsed_df = payload.with_json_fields(
        create_values_df(spark, expected), "value", {"a": "a"}
    )
    assert (
        dict(parsed_df.select("value", payload.scalar_text(parsed_df.a)).collect())
        == expected
    )


def test_json_field_extraction_handles_long_numbers_and_rejects_injection(spark):
    digits = "1234567890" * 150
    expected = {
        f'{{"list":[{digits}],"a":{digits}}}': digits,
        f'{{"a":"{digits}"}}': digits,
        '{"a":1}],"x":[1': None,
    }
    parsed_df = payload.with_json_fields(
        create_values_df(spark, expected), "value", {"a": "a"}
    )
    assert (
        dict(parsed_df.select("value", payload.scalar_text(parsed_df.a)).collect())
        == expected
    )


def test_json_parsing_matches_strict_parser_on_fuzzed_payloads(spark):
    valid_json = (
        '{"a":{"b":-1.50e1,"c":"ñ\\":2,"},"l":[":3",{"b":0}],"a2":{"b":true},"t":"x"}'
    )
    rng = random.Random(7)

    def mutate(json_text):
        position = rng.randrange(len(json_text) + 1)
        return (
            json_text[:position]
            + rng.choice(["", "", *'{}[]",:\\ 0.-e\t/'])
            + json_text[position + rng.randrange(2) :]
        )

    fuzzed_payloads = {
        mutate(mutate(valid_json) if mutate_twice else valid_json)
        for mutate_twice in [False, True] * 3000
    }
    df = spark.createDataFrame(
        [(json_text,) for json_text in fuzzed_payloads], "value string"
    )
    df = payload.with_root_type(
        df.withColumn("layout", payload.mask_values(df.value)), "layout", "kind"
    )
    paths = {"b": "a.b", "c": "a.c", "t": "t"}
    field_exprs = [payload.scalar_text(F.col(name)) for name in paths]
    for json_text, root_type, *actual in (
        payload.with_json_fields(df, "value", paths)
        .select("value", "kind", *field_exprs)
        .collect()
    ):
        parsed = parse_json(json_text)
        assert (root_type == "invalid") == (parsed is InvalidJson), json_text
        assert actual == [
            get_json_text(parsed, path) for path in paths.values()
        ], json_text


def test_regexes_handle_megabyte_strings(spark):
    escaped_json = F.concat(
        F.lit('{"note":"'), F.repeat(F.lit('a\\"'), 300_000), F.lit('","n":1.50}')
    )
    quoted_line = F.concat(F.lit('"'), F.repeat(F.lit('a"";'), 300_000), F.lit('";end'))
    result_df = spark.range(1).select(
        payload.mask_values(escaped_json),
        fields.field_at(fields.split_fields(quoted_line), 1),
    )
    assert result_df.first() == ('{"note":"~","n":0}', "end")
