"""Replace personal identifiers, dates and email addresses with format-preserving pseudonyms.

A keyed Feistel network permutes the valid values of each format. The mapping is therefore one-to-one, consistent across
documents and reversible with the key alone, with no lookup table to store or shuffle.
"""

import hashlib
import math
import re
import string
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from statlake.llm.batches import map_text_rows

FEISTEL_ROUNDS = 10
MIN_KEY_BYTES = 16
DAYS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
MONTHS = "January February March April May June July August September October November December".split()
OCTETS_BY_DIGITS = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
# Characters map within their own alphabet (digits, or ASCII or Latin-1 letters of the same case). Others are unchanged.
ACCENTED = "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ"
ALPHABETS = (
    string.digits,
    string.ascii_lowercase,
    string.ascii_uppercase,
    ACCENTED,
    ACCENTED.upper(),
)

_MONTH = "|".join(MONTHS)
# Order matters: the first format that matches at a position takes precedence.
FORMATS = {
    "email": r"[\w.%+-]{1,64}+@(?:[\w-]{1,63}\.){1,8}[^\W\d_]{2,63}",
    "iban": r"[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2}(?: (?=[A-Z]{0,3}[0-9])[A-Z0-9]{1,4}){1,6})",
    "ip": r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}",
    "date": (
        r"[0-9]{4}[-/][0-9]{2}[-/][0-9]{2}(?:T[0-9]{2})?|[0-9]{1,2}[-/.][0-9]{1,2}[-/.][0-9]{4}"
        rf"|[0-9]{{1,2}} (?:{_MONTH}) [0-9]{{4}}|(?:{_MONTH}) [0-9]{{1,2}}, [0-9]{{4}}"
    ),
    "ssn": r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
    "phone": (
        r"(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4}"
        r"|\+[0-9]{8,15}|\+[0-9]{1,3}(?:[ .-][0-9]{1,8}){2,5}"
    ),
    "card": r"[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}",
}
_CANDIDATE = re.compile(
    r"(?<![0-9A-Za-z])(?<![0-9]\.)(?:"
    + "|".join(f"(?P<{kind}>{pattern})" for kind, pattern in FORMATS.items())
    + r")(?![0-9A-Za-z]|\.[0-9])"
)
# Every match contains one of these trigger characters, and starts and ends within this distance of one.
_CLUE, _REACH = "[0-9@]", 640
_TRIGGER_CLUSTER = re.compile(f"{_CLUE}(?:[^0-9@]{{0,{2 * _REACH}}}+{_CLUE})*+")


def pseudonymise(
    documents: DataFrame,
    key: bytes,
    day_first: bool = True,
    accounts: bool = True,
    reverse: bool = False,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns, the pseudonymised ``text`` and the ``spans`` of the replacements.

    Spans are code point offsets into the output text, end exclusive. Their kinds are ``card`` (Luhn-valid), ``account``
    (any other number in a card format), ``iban``, ``ssn``, ``phone``, ``ip``, ``date`` (1900 to 2099) and ``email``.
    Pseudonyms pass the same validation as the originals, and invalid values are left unchanged. Preserving the format
    leaks country codes, email domains, letters outside Latin-1, the digit count of each component, and whether the day
    of the month is after the 12th.

    ``day_first`` controls how ambiguous dates such as 03/04/2020 are parsed, and ``reverse`` restores the original
    values. An ``account`` may be a mistyped card number or just an order number; set ``accounts=False`` to skip these.

    Null text stays null. Returns one row per input row, including duplicates.
    """
    pseudonymiser = Pseudonymiser(FeistelCipher(key, reverse), day_first, accounts)
    schema = "text string, spans array<struct<kind: string, start: long, end: long>>"
    return map_text_rows(documents, "text", keep, schema, pseudonymiser.rewrite)


class FeistelCipher:
    """A keyed format-preserving cipher. Each ``tweak`` selects an independent permutation."""

    def __init__(self, key: bytes, reverse: bool = False):
        if len(key) < MIN_KEY_BYTES:
            raise ValueError(f"the key needs at least {MIN_KEY_BYTES} bytes")
        self._key = hashlib.blake2b(key).digest()
        self._reverse = reverse

    def number(self, value: int, size: int, tweak: str) -> int:
        """Permute ``value`` within ``range(size)`` by cycle walking over the smallest enclosing square domain."""
        modulus = math.isqrt(size - 1) + 1

        def hash_round(round_idx: int, half: int) -> int:
            return int.from_bytes(
                hashlib.blake2b(
                    f"{round_idx} {half} {size} {tweak}".encode(), key=self._key
                ).digest()
            )

        while True:
            left, right = divmod(value, modulus)
            for round_idx in range(FEISTEL_ROUNDS):
                if self._reverse:
                    left, right = (
                        right - hash_round(FEISTEL_ROUNDS - 1 - round_idx, left)
                    ) % modulus, left
                else:
                    left, right = right, (left + hash_round(round_idx, right)) % modulus
            if (value := left * modulus + right) < size:
                return value

    def parts(
        self,
        values: Sequence,
        domains: Sequence[Sequence],
        tweak: str,
        classify: Callable = bool,
    ) -> list:
        """Jointly permute values within their domains, cycle walking until the ``classify`` result is preserved."""
        number = 0
        size = 1
        target_class = classify(values)
        for value, domain in zip(values, domains):
            number = number + size * domain.index(value)
            size = size * len(domain)
        while True:
            remaining = number = self.number(number, size, tweak)
            permuted = []
            for domain in domains:
                remaining, index = divmod(remaining, len(domain))
                permuted.append(domain[index])
            if classify(permuted) == target_class:
                return permuted

    def characters(
        self, text: str, tweak: str, classify: Callable[[str], object] = bool
    ) -> str:
        """Encrypt or decrypt the digits and letters in ``text``, leaving punctuation unchanged."""
        domains = {
            i: alphabet
            for i, char in enumerate(text)
            for alphabet in ALPHABETS
            if char in alphabet
        }
        values = [text[i] for i in domains]
        permuted = dict(
            zip(
                domains,
                self.parts(
                    values,
                    [*domains.values()],
                    tweak,
                    lambda chars: classify("".join(chars)),
                ),
            )
        )
        return "".join(permuted.get(i, char) for i, char in enumerate(text))


class Pseudonymiser:
    """Replaces PII in text. Each format has a method of the same name that returns a pseudonym, or None if invalid."""

    def __init__(
        self, cipher: FeistelCipher, day_first: bool = True, accounts: bool = True
    ):
        self._cipher = cipher
        self._day_first = day_first
        self._accounts = accounts

    def rewrite(
        self, text: str | None
    ) -> tuple[str | None, list[tuple[str, int, int]]]:
        parts, spans, cursor, length_delta = [], [], 0, 0
        for cluster in _TRIGGER_CLUSTER.finditer(text or ""):
            for match in _CANDIDATE.finditer(
                text, max(cluster.start() - _REACH, cursor), cluster.end() + _REACH
            ):
                kind, value = match.lastgroup, match[0]
                if pseudonym := getattr(self, kind)(value):
                    start = match.start() + length_delta
                    kind = (
                        "account" if kind == "card" and not luhn_valid(value) else kind
                    )
                    spans.append((kind, start, start + len(pseudonym)))
                    parts += [text[cursor : match.start()], pseudonym]
                    cursor = match.end()
                    length_delta = length_delta + len(pseudonym) - len(value)
        return "".join([*parts, text[cursor:]]) if parts else text, spans

    def email(self, value: str) -> str:
        local_part, _, domain = value.partition("@")
        return (
            f"{self._cipher.characters(local_part, f'email {domain.lower()}')}@{domain}"
        )

    def iban(self, value: str) -> str | None:
        country = value[:2]
        check_digits = value[2:4]
        account = value[4:]
        if check_digits != iban_check_digits(country, account):
            return None
        account = self._cipher.characters(account, f"iban {country}")
        return country + iban_check_digits(country, account) + account

    def ip(self, value: str) -> str | None:
        octets, domains = zip(
            *((int(part), OCTETS_BY_DIGITS[len(part)]) for part in value.split("."))
        )
        if not all(octet in domain for octet, domain in zip(octets, domains)):
            return None
        return ".".join(map(str, self._cipher.parts(octets, domains, "ip")))

    def ssn(self, value: str) -> str | None:
        return (
            self._cipher.characters(value, "ssn", ssn_valid)
            if ssn_valid(value)
            else None
        )

    def phone(self, value: str) -> str | None:
        # Exclude the country code so that the national and international forms of a number map to the same digits.
        country_code = re.match(
            r"\+[0-9]{1,3}(?=[ .(-])|\+[0-9]+(?=[0-9]{10})|\+[0-9]|", value
        )[0]
        if sum(map(str.isdigit, value)) < 8:
            return None
        return country_code + self._cipher.characters(
            value.removeprefix(country_code), "phone"
        )

    def card(self, value: str) -> str | None:
        return (
            self._cipher.characters(value, "card", luhn_valid)
            if self._accounts or luhn_valid(value)
            else None
        )

    def date(self, value: str) -> str | None:
        tokens = re.split(r"(\W+|T)", value)
        first, second = tokens[0], tokens[2]
        if first.isdigit() and len(first) == 4:
            ymd_indices = (0, 2, 4)
        elif (
            first in MONTHS
            or second.isdigit()
            and int(first) <= 12
            and (int(second) > 12 or not self._day_first)
        ):
            ymd_indices = (4, 0, 2)
        else:
            ymd_indices = (4, 2, 0)
        try:
            dt = date(
                *(
                    (
                        MONTHS.index(tokens[i]) + 1
                        if tokens[i] in MONTHS
                        else int(tokens[i])
                    )
                    for i in ymd_indices
                )
            )
        except ValueError:
            return None
        if dt.toordinal() not in DAYS:
            return None
        dt = date.fromordinal(
            *self._cipher.parts([dt.toordinal()], [DAYS], "date", _date_shape)
        )
        for i, number in zip(ymd_indices, (dt.year, dt.month, dt.day)):
            tokens[i] = (
                MONTHS[number - 1]
                if tokens[i] in MONTHS
                else str(number).zfill(len(tokens[i]))
            )
        return "".join(tokens)


def luhn_valid(number: str) -> bool:
    digits = [int(digit) for digit in reversed(number) if digit.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def ssn_valid(number: str) -> bool:
    return bool(
        re.fullmatch(r"(?!000|666|9)[0-9]{3}-?(?!00)[0-9]{2}-?(?!0000)[0-9]{4}", number)
    )


def iban_check_digits(country: str, account: str) -> str:
    digits = "".join(
        str(int(char, 36)) for char in f"{account}{country}00" if char != " "
    )
    return f"{98 - int(digits) % 97:02}"


def _date_shape(ordinals: Sequence[int]) -> tuple[bool, bool, bool]:
    """Return the properties a date must preserve to keep its digit counts and round-trip in every format."""
    dt = date.fromordinal(*ordinals)
    return dt.month < 10, dt.day < 10, dt.day <= 12
