"""Detect and redact credentials in text.

Aho-Corasick automata locate each rule's keywords, and the rule's regex is only tried at those offsets. A match is
reported only if it passes the rule's validator, which for most formats verifies a checksum embedded in the secret.
"""

import base64
import hashlib
import re
import string
import zlib
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import ahocorasick
from pyspark.sql import DataFrame

from statlake.llm.batches import map_text_rows
from statlake.operators.columns import column

PLACEHOLDER = "[REDACTED]"

# Encoding alphabets used by checksummed secrets, and the Bech32 checksum generator.
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)

# Tables that normalize text before the keyword search. Secrets without a keyword are located by character class.
LOWERCASE_TABLE = bytes(range(256)).lower()
HEX_TO_ZERO_TABLE = bytes.maketrans(b"0123456789abcdef", b"0" * 16)


class Rule(NamedTuple):
    """A detection rule for one kind of secret.

    ``pattern`` is matched from the start of a keyword, and no keyword may be a substring of another in the same rule.
    The secret is the pattern's last capture group, or the full match if it has none, and is checked by ``valid``.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    valid: Callable[[str], bool]
    folding: bytes = LOWERCASE_TABLE


class Finding(NamedTuple):
    """A rule match with code point offsets. The secret itself spans ``secret_start`` to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int
    secret_start: int


def _min_length_validator(min_length: int) -> Callable[[str], bool]:
    return lambda secret: len(secret) >= min_length


def _decode_base_n(digits: str, alphabet: str) -> int:
    return reduce(
        lambda acc, digit: acc * len(alphabet) + alphabet.index(digit), digits, 0
    )


def _has_crc32(token: str) -> bool:
    """Check that the last six characters are the Base62-encoded CRC-32 of the random payload after the prefix."""
    body = token.partition("_")[2]
    return zlib.crc32(body[:-6].encode()) == _decode_base_n(body[-6:], BASE62)


def _has_base58_check(key: str) -> bool:
    """Check that the last four of the 82 decoded bytes are a prefix of the double SHA-256 of the preceding bytes."""
    decoded = _decode_base_n(key, BASE58).to_bytes(82)
    return (
        hashlib.sha256(hashlib.sha256(decoded[:-4]).digest())
        .digest()
        .startswith(decoded[-4:])
    )


def _has_bech32_check(key: str) -> bool:
    prefix, _, data = key.lower().rpartition("1")
    checksum = 1
    for value in [
        *(ord(c) >> 5 for c in prefix),
        0,
        *(ord(c) & 31 for c in prefix),
        *map(BECH32.index, data),
    ]:
        high_bits = checksum >> 25
        checksum = (checksum & 0x1FFFFFF) << 5 | value
        for bit, term in enumerate(BECH32_GENERATOR):
            checksum ^= term * (high_bits >> bit & 1)
    return checksum == 1


def _has_declared_length(block: str) -> bool:
    """Check that a PEM block contains an OpenSSH key, or a DER sequence whose size matches its length field."""
    body = re.sub(r"\s|\\[nr]|=", "", block.split("-----")[2])
    decoded = base64.b64decode(body + "==") if len(body) % 4 != 1 else b""
    if len(decoded) < 2 or decoded[0] != 0x30:
        return decoded.startswith(b"openssh-key-v1\0")
    n_length_bytes = max(decoded[1] - 0x80, 0)
    return len(decoded) == 2 + n_length_bytes + (
        int.from_bytes(decoded[2 : 2 + n_length_bytes])
        if n_length_bytes
        else decoded[1]
    )


def _has_jwt_alg_header(token: str) -> bool:
    header = token.partition(".")[0]
    return len(header) % 4 != 1 and b'"alg"' in base64.urlsafe_b64decode(header + "==")


GENERIC_RULES = (
    Rule(
        "assign",
        ("password", "passwd", "secret", "token", "api_key", "apikey"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        _min_length_validator(12),
    ),
    Rule("access", ("akia",), r"AKIA[A-Z0-9]+", _min_length_validator(18)),
    Rule(
        "hex", ("0" * 16,), r"[0-9a-f]+", _min_length_validator(16), HEX_TO_ZERO_TABLE
    ),
)
SELF_CHECKING_RULES = (
    Rule(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        r"\bgh[pousr]_[A-Za-z0-9]{36,251}\b",
        _has_crc32,
    ),
    Rule("npm", ("npm_",), r"\bnpm_[A-Za-z0-9]{36}\b", _has_crc32),
    Rule(
        "age",
        ("age-secret-key-1",),
        rf"AGE-SECRET-KEY-1[{BECH32.upper()}]{{58}}\b",
        _has_bech32_check,
    ),
    Rule("xprv", ("xprv",), rf"\bxprv[{BASE58}]{{107}}\b", _has_base58_check),
    Rule(
        "jwt",
        ("eyj",),
        r"(?<![\w-])eyJ[\w-]++\.[\w-]++\.[\w-]{16,}",
        _has_jwt_alg_header,
    ),
    Rule(
        "pem",
        ("-----begin ",),
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s\\]++-----END [A-Z ]{0,20}PRIVATE KEY-----",
        _has_declared_length,
    ),
)
RULES = GENERIC_RULES + SELF_CHECKING_RULES


def find_secrets(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Scan the full ``text`` and return the ``keep`` columns and ``findings``, sorted by start and then rule order.

    Each rule yields leftmost, non-overlapping matches, and those that fail validation are dropped. Matches from
    different rules may overlap. Null text has no findings. Returns one row per input row, including duplicates.
    """
    scanner = SecretScanner(rules)
    schema = "findings array<struct<kind: string, start: long, end: long, secret_start: long>>"
    return map_text_rows(
        documents, "text", keep, schema, lambda text: (scanner.scan(text or ""),)
    )


def redact_secrets(
    documents: DataFrame, rules: Sequence[Rule] = RULES, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Replace each contiguous secret span in ``text`` with ``placeholder``, preserving all rows, columns and nulls."""
    scanner = SecretScanner(rules)

    def redact(text: str | None) -> tuple[str | None]:
        parts, cursor = [], 0
        for start, end in sorted(
            (finding.secret_start, finding.end) for finding in scanner.scan(text or "")
        ):
            if start > cursor or not parts:
                parts += [text[cursor:start], placeholder]
            cursor = max(cursor, end)
        return ("".join([*parts, text[cursor:]]) if parts else text,)

    redacted = map_text_rows(
        documents, "text", documents.columns, "text string", redact
    )
    return redacted.select(*map(column, documents.columns))


class SecretScanner:
    """Scans text with compiled rules, using one Aho-Corasick automaton per normalization table."""

    def __init__(self, rules: Sequence[Rule]):
        self._rules = [(rule, re.compile(rule.pattern, re.ASCII)) for rule in rules]
        self._automata = {rule.folding: ahocorasick.Automaton() for rule in rules}
        for rule_idx, rule in enumerate(rules):
            automaton = self._automata[rule.folding]
            for keyword in rule.keywords:
                automaton.add_word(
                    keyword, [*automaton.get(keyword, []), (rule_idx, len(keyword))]
                )
        for automaton in self._automata.values():
            automaton.make_automaton()

    def scan(self, text: str) -> list[Finding]:
        findings = []
        last_end_by_rule = [0] * len(self._rules)
        for rule_idx, start in self._keyword_hits(text):
            rule, pattern = self._rules[rule_idx]
            if start >= last_end_by_rule[rule_idx] and (
                match := pattern.match(text, start)
            ):
                last_end_by_rule[rule_idx] = match.end()
                if rule.valid(match[pattern.groups]):
                    finding = Finding(
                        rule.kind, start, match.end(), match.start(pattern.groups)
                    )
                    findings.append((start, rule_idx, finding))
        return [finding for _, _, finding in sorted(findings)]

    def _keyword_hits(self, text: str) -> Iterator[tuple[int, int]]:
        # Encode one byte per code point so that offsets stay valid in the original text.
        ascii_bytes = text.encode("ascii", "replace")
        for translation_table, automaton in self._automata.items():
            for end_idx, rule_entries in automaton.iter(
                ascii_bytes.translate(translation_table).decode("ascii")
            ):
                for rule_idx, keyword_length in rule_entries:
                    yield rule_idx, end_idx + 1 - keyword_length
