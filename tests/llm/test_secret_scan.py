import base64
import hashlib
import re
import zlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from statlake.llm.queries import secret_findings
from statlake.llm.secret_scan import (
    BASE58,
    BASE62,
    GENERIC_RULES,
    RULES,
    SecretScanner,
    redact_secrets,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    to_sorted_tuples,
    generate_text,
    with_clashing_columns,
)
from tests.support import tuples

PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}


def encode_base_n(number, alphabet, length):
    return "".join(
        alphabet[number // len(alphabet) ** position % len(alphabet)]
        for position in reversed(range(length))
    )


def make_extended_key():
    payload = bytes.fromhex("0488ade4") + bytes(range(74))
    return encode_base_n(
        int.from_bytes(
            payload + hashlib.sha256(hashlib.sha256(payload).digest()).digest()[:4]
        ),
        BASE58,
        111,
    )


def make_pem(der_bytes):
    return f"-----BEGIN RSA PRIVATE KEY-----\n{base64.encodebytes(der_bytes).decode()}-----END RSA PRIVATE KEY-----"


def make_jwt(header):
    return (
        base64.urlsafe_b64encode(header).decode().rstrip("=") + ".e30." + "MadeUp" * 4
    )


# All credentials in this file are fake test values. Each pair in CREDENTIALS is (valid, corrupted).
TOKEN_BODY = "MadeUp" * 5 + encode_base_n(zlib.crc32(b"MadeUp" * 5), BASE62, 6)
AGE_KEY = "AGE-SECRET-KEY-1" + "GFPYYSJZ" * 6 + "GFPQ4EGAEX"
CREDENTIALS = {
    "github": (f"ghp_{TOKEN_BODY}", f"ghp_X{TOKEN_BODY[1:]}"),
    "npm": (f"npm_{TOKEN_BODY}", f"npm_{TOKEN_BODY[::-1]}"),
    "age": (AGE_KEY, AGE_KEY.replace("GFPQ", "GFQQ")),
    "xprv": (make_extended_key(), make_extended_key()[:-2] + "11"),
    "jwt": (make_jwt(b'{"alg":"HS256"}'), make_jwt(b'{"other":"thing"}')),
    "pem": (
        make_pem(b"\x30\x82\x01\x00" + b"made up!" * 32),
        make_pem(b"\x30\x82\x01\x00" + b"made up!" * 31),
    ),
}
TEXT_FRAGMENTS = ["TOKEN", "api_key", "Passwd", "ſecret", "toKen", "=", " : ", '"']
TEXT_FRAGMENTS += ["AKIA", "akia", "Z" * 7, "0a1b2c3d", "é", "😀"]


def expected_generic_spans(text):
    matches = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for _, _, span in sorted(matches)]


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=10, max_size=40).map("".join))
def test_prefilter_preserves_all_regex_matches(text):
    assert [
        f"{kind}:{start}:{end}"
        for kind, start, end, _ in SecretScanner(GENERIC_RULES).scan(text)
    ] == expected_generic_spans(text)


@pytest.mark.parametrize("kind", CREDENTIALS)
def test_detects_only_valid_credentials(kind):
    valid, corrupted = CREDENTIALS[kind]
    assert SecretScanner(RULES).scan(f"😀 {valid} {corrupted}") == [
        (kind, 2, 2 + len(valid), 2)
    ]


def test_secret_findings_match_regex_search(spark, sample, folder_of):
    def expected_report(text):
        spans = expected_generic_spans(text)
        counts = [sum(span.startswith(kind) for span in spans) for kind in PATTERNS]
        return (
            *counts,
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
            ",".join(spans),
        )

    rows = EDGE_CASE_ROWS + [
        (row["doc_id"], row["text"]) for row in sample["documents"]
    ]
    rows += [
        (1, "f" * 200_000),
        (2, f"{generate_text(0, 30_000)} AKIA{'Z' * 16}"),
        (3, "token=secret = 'passes_unnoticed'"),
    ]
    result_df = secret_findings(
        spark,
        folder_of(documents=with_clashing_columns(create_documents_df(spark, rows))),
    )
    assert tuples(result_df) == to_sorted_tuples(
        (doc_id, *expected_report(text)) for doc_id, text in rows
    )


def test_redaction_replaces_only_secrets(spark):
    secret_rows = [
        (20, f'Token = "{"ab12" * 10}" and {CREDENTIALS["npm"][0]}.'),
        (21, "c0ffee" * 4),
    ]
    documents_df = with_clashing_columns(
        create_documents_df(spark, EDGE_CASE_ROWS + secret_rows)
    )
    redacted_df = redact_secrets(documents_df)
    assert redacted_df.dtypes == documents_df.dtypes
    assert tuples(redacted_df.drop("text")) == tuples(documents_df.drop("text"))
    expected = EDGE_CASE_ROWS + [
        (20, 'Token = "[REDACTED]" and [REDACTED].'),
        (21, "[REDACTED]"),
    ]
    assert tuples(redacted_df.select("doc_id", "text")) == to_sorted_tuples(expected)
