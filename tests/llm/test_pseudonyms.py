import ipaddress
import re
from datetime import date, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st

from statlake.llm.pseudonyms import (
    FeistelCipher,
    Pseudonymiser,
    iban_check_digits,
    luhn_valid,
    pseudonymise,
    ssn_valid,
)
from statlake.llm.queries import pseudonymised_documents
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    to_sorted_tuples,
    generate_text,
    with_clashing_columns,
)
from tests.support import tuples

# The key and all PII in this file are fake test values.
KEY = b"a key for the tests only"
CARD = "4111111111111111"
PII_TYPE_BY_VALUE = {
    "4111 1111 1111 1111": "card",
    "378282246310005": "card",
    "4111111111111112": "account",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "DE89370400440532013000": "iban",
    "219-09-9999": "ssn",
    "+1 (415) 555-0100": "phone",
    "+44 20 7946 0958": "phone",
    "192.0.2.17": "ip",
    "1984-02-29": "date",
    "3/25/2001": "date",
    "07.11.1999": "date",
    "Ann.Émile7@example.com": "email",
}
FORWARD = Pseudonymiser(FeistelCipher(KEY))
BACKWARD = Pseudonymiser(FeistelCipher(KEY, reverse=True))


def pseudonymise_text(text):
    return FORWARD.rewrite(text)[0]


def shape(text):
    return "".join(
        "9" if c.isdigit() else "A" if c.isupper() else "a" if c.islower() else c
        for c in text
    )


@pytest.mark.parametrize("size", [1, 2, 3, 10, 101, 1000])
def test_feistel_cipher_is_invertible_permutation(size):
    ciphertexts = [
        FeistelCipher(KEY).number(value, size, "tweak") for value in range(size)
    ]
    assert sorted(ciphertexts) == list(range(size))
    assert [
        FeistelCipher(KEY, reverse=True).number(ciphertext, size, "tweak")
        for ciphertext in ciphertexts
    ] == list(range(size))


@pytest.mark.parametrize("value", PII_TYPE_BY_VALUE)
def test_pseudonym_differs_but_preserves_format_and_pii_type(value):
    text, spans = FORWARD.rewrite(f"😀 ({value}).")
    assert spans == [(PII_TYPE_BY_VALUE[value], 3, 3 + len(value))]
    assert value not in text and shape(text) == shape(f"😀 ({value}).")
    assert BACKWARD.rewrite(text) == (f"😀 ({value}).", spans)


def test_pseudonyms_pass_validation():
    iban = pseudonymise_text("DE89370400440532013000")
    assert iban[2:4] == iban_check_digits("DE", iban[4:])
    assert luhn_valid(pseudonymise_text(CARD)) and ssn_valid(
        pseudonymise_text("219-09-9999")
    )
    assert ipaddress.ip_address(pseudonymise_text("203.0.113.255"))
    dates = [date(1999, 1, 1) + timedelta(offset) for offset in range(500)]
    assert len(
        {date.fromisoformat(pseudonymise_text(day.isoformat())) for day in dates}
    ) == len(dates)


def test_pseudonyms_are_consistent_across_formats():
    assert pseudonymise_text("4111-1111-1111-1111").replace(
        "-", ""
    ) == pseudonymise_text(CARD)
    phones = ("+1 (415) 555-0100", "415-555-0100", "+14155550100")
    assert (
        len({re.sub(r"\D", "", pseudonymise_text(phone))[-10:] for phone in phones})
        == 1
    )
    day = date.fromisoformat(pseudonymise_text("2001-03-25"))
    assert (
        pseudonymise_text("25.03.2001, March 25, 2001, 2001-03-25T08:30")
        == f"{day:%d.%m.%Y, %B %d, %Y, %Y-%m-%d}T08:30"
    )


@pytest.mark.parametrize(
    "text",
    [
        "2023-02-30",
        "1492-10-12",
        "999.1.1.1",
        "1.2.3.4.5",
        "000-12-3456",
        "DE00370400440532013000",
        "3.14159265358979",
    ],
)
def test_invalid_values_are_unchanged(text):
    assert FORWARD.rewrite(text) == (text, [])


@given(
    st.lists(
        st.sampled_from([*PII_TYPE_BY_VALUE, "May 5, 2020", "12", "é", "x" * 700, "@"])
    ),
    st.sampled_from(["; ", "\n"]),
)
def test_mixed_values_round_trip(parts, separator):
    text, spans = FORWARD.rewrite(separator.join(parts))
    assert len(spans) == sum(
        part in PII_TYPE_BY_VALUE or part.startswith("May") for part in parts
    )
    assert BACKWARD.rewrite(text)[0] == separator.join(parts)


@given(st.text("0123456789 +-./()@aZT,٣²", max_size=60))
def test_handles_arbitrary_numeric_text_and_preserves_length(text):
    assert len(pseudonymise_text(text)) == len(text)


def test_documents_share_pseudonyms_and_edge_cases_are_unchanged(spark):
    rows = EDGE_CASE_ROWS + [
        (100 + n, f"{generate_text(n, 400 * n)} {CARD}") for n in range(20)
    ]
    documents_df = with_clashing_columns(create_documents_df(spark, rows))
    pseudonymised_df = pseudonymise(documents_df, KEY)
    expected = [
        (doc_id, text and text.replace(CARD, pseudonymise_text(CARD)))
        for doc_id, text in rows
    ]
    assert tuples(pseudonymised_df.select("doc_id", "text")) == to_sorted_tuples(
        expected
    )
    assert tuples(
        pseudonymise(pseudonymised_df, KEY, reverse=True).select("doc_id", "text")
    ) == to_sorted_tuples(rows)


def test_skips_luhn_invalid_numbers_when_accounts_disabled():
    text, _ = Pseudonymiser(FeistelCipher(KEY), accounts=False).rewrite(
        f"{CARD}, 4111111111111112"
    )
    assert text == f"{pseudonymise_text(CARD)}, 4111111111111112"


def test_pseudonyms_depend_on_key_and_short_keys_are_rejected():
    assert Pseudonymiser(FeistelCipher(KEY[::-1])).rewrite(CARD)[
        0
    ] != pseudonymise_text(CARD)
    with pytest.raises(ValueError, match="at least"):
        FeistelCipher(b"short")


def test_replaces_all_pii_in_sample(spark, sample):
    pii_pattern = re.compile(
        r"\b[0-9]{16}\b|\w+\.[0-9]+@[\w.]+|\+1 \([0-9]+\) [0-9-]+|(?:[0-9]+\.){3}[0-9]+"
    )
    results_by_id = {
        row.doc_id: row
        for row in pseudonymised_documents(spark, sample.folder).collect()
    }
    for row in sample["documents"]:
        pii_values = pii_pattern.findall(row["text"])
        result = results_by_id[row["doc_id"]]
        assert result.n_replaced == len(pii_values) and (
            result.text == row["text"]
        ) == (not pii_values)
        assert not set(pii_values) & set(pii_pattern.findall(result.text))
