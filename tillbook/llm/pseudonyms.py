"""Format-preserving pseudonymisation of personally identifiable information (PII).

Each value that passes validation is ranked among all valid values of its format and replaced by its
successor under a keyed Feistel permutation. Pseudonyms are therefore also valid, preserve length and
separators, and are consistent across documents without a lookup table or a shuffle.
"""

import math
import re
import string
from collections.abc import Iterator, Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.documents import with_struct_fields
from tillbook.llm.feistel import FeistelPermutation
from tillbook.llm.workers import make_arrow_udf

# Candidate PII patterns. If several match at the same position, the first valid match is used.
_PATTERNS = {
    "email": r"[\w.%+-]{1,64}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
    "iban": r"[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)",
    "card": r"[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}",
    "ssn": r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
    "ipv4": r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}",
    "date": r"[0-9]{4}[-/][0-9]{2}[-/][0-9]{2}|[0-9]{2}[-/.][0-9]{2}[-/.][0-9]{4}",
    "phone": (
        r"(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4}"
        r"|\+[1-9](?:(?:[ .-]| ?\(|\) ?)?[0-9]){7,14}"
    ),
}
PII_KINDS = tuple(_PATTERNS)

# A match must not be part of a longer word or dotted number. A date may be followed by a time.
_LEFT_BOUNDARY = r"(?<![A-Za-z0-9_])(?:(?<![0-9]\.)|(?![0-9]))"
_RIGHT_BOUNDARY = r"(?:(?![A-Za-z0-9_])(?:(?<![0-9])|(?!\.[0-9]))|(?=T[0-9]{2}:))"
_REGEX_BY_KIND = {
    kind: re.compile(f"(?:{pattern}){_RIGHT_BOUNDARY}")
    for kind, pattern in _PATTERNS.items()
}
_ANY_PII_REGEX = re.compile(
    f"{_LEFT_BOUNDARY}(?:{'|'.join(_PATTERNS.values())}){_RIGHT_BOUNDARY}"
)
_PREFILTER_REGEX = re.compile("[0-9@]")

_ALPHABETS = {
    character: alphabet
    for alphabet in (string.digits, string.ascii_lowercase, string.ascii_uppercase)
    for character in alphabet
}
_OCTETS_BY_WIDTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
# Valid area, group and serial numbers for US social security numbers.
_SSN_PARTS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)
_DATE_ORDINALS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())

_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
)
_RESULT_TYPE = pa.struct([("text", pa.string()), ("pii_spans", pa.list_(_SPAN_TYPE))])


def pseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace PII in ``text`` and record each replacement in ``pii_spans`` (kind, start and end in code points).

    Covers card numbers (Luhn), IBANs (mod 97), US social security numbers, IPv4 addresses, calendar
    dates from 1900 to 2099, phone numbers and email addresses. Values that fail validation are left
    unchanged. Null and empty texts pass through with no spans. Duplicate rows get identical results.
    Long texts are not truncated, empty input yields empty output, and existing columns of the same name are overwritten.
    """
    return _rewrite_pii(docs, Pseudonyms(key))


def depseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """Restore the values that ``pseudonymise`` replaced using the same key."""
    return _rewrite_pii(docs, Pseudonyms(key, steps=-1))


def _rewrite_pii(docs: DataFrame, pseudonyms: "Pseudonyms") -> DataFrame:
    def rewrite_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [pseudonyms.rewrite(text) for text in texts.to_pylist()], _RESULT_TYPE
        )

    return_type = "struct<text: string, pii_spans: array<struct<kind: string, start: int, end: int>>>"
    return with_struct_fields(
        docs,
        make_arrow_udf(docs.sparkSession, rewrite_batch, return_type)(
            F.make_valid_utf8("text")
        ),
    )


class Pseudonyms:
    """Keyed pseudonym generator. Each PII kind has a method that returns a pseudonym, or None for an invalid value."""

    def __init__(self, key: bytes, steps: int = 1):
        if not key:
            raise ValueError("pseudonyms need a secret key")
        self._key, self._steps = key, steps

    def rewrite(
        self, text: str | None
    ) -> tuple[str | None, list[tuple[str, int, int]]]:
        """Return the pseudonymised text and the (kind, start, end) span of each replacement."""
        if not text or not _PREFILTER_REGEX.search(text):
            return text, []
        parts, spans, last_end, search_pos = [], [], 0, 0
        while candidate := _ANY_PII_REGEX.search(text, search_pos):
            start = candidate.start()
            search_pos = start + 1
            for kind, value in _iter_candidate_matches(text, start):
                if pseudonym := getattr(self, kind)(value):
                    parts += [text[last_end:start], pseudonym]
                    last_end = search_pos = start + len(value)
                    spans.append((kind, start, last_end))
                    break
        return "".join(parts) + text[last_end:], spans

    def email(self, value: str) -> str | None:
        """Replace the ASCII letters and digits before the top-level domain. The mapping is case-insensitive."""
        prefix, dot, tld = value.rpartition(".")
        shifted = self._shift_characters("email", _alphanumerics(prefix).lower())
        if not shifted:
            return None
        case_restored = (
            new.upper() if "A" <= old <= "Z" else new
            for old, new in zip(prefix, _apply_format(shifted, prefix))
        )
        return "".join(case_restored) + dot + tld

    def iban(self, value: str) -> str | None:
        """Pseudonymise an IBAN, preserving the country code and recomputing the check digits."""
        compact = _alphanumerics(value)
        country = compact[:2]
        check_digits = compact[2:4]
        account = compact[4:]
        if len(account) < 11 or check_digits != _iban_check_digits(country, account):
            return None
        account = self._shift_characters(f"iban {country}", account)
        return _apply_format(
            country + _iban_check_digits(country, account) + account, value
        )

    def card(self, value: str) -> str | None:
        """Pseudonymise a card number, preserving the first digit (industry identifier) and recomputing the check digit."""
        digits = _alphanumerics(value)
        if digits[0] == "0" or digits[-1] != _luhn_check_digit(digits[:-1]):
            return None
        payload = digits[0] + self._shift_characters(f"card {digits[0]}", digits[1:-1])
        return _apply_format(payload + _luhn_check_digit(payload), value)

    def ssn(self, value: str) -> str | None:
        parts = self._shift("ssn", [int(part) for part in value.split("-")], _SSN_PARTS)
        return parts and "{:03}-{:02}-{:04}".format(*parts)

    def ipv4(self, value: str) -> str | None:
        """Pseudonymise an IPv4 address, preserving the number of digits in each octet."""
        parts = value.split(".")
        octets = self._shift(
            "ipv4",
            [int(part) for part in parts],
            [_OCTETS_BY_WIDTH[len(part)] for part in parts],
        )
        return octets and ".".join(map(str, octets))

    def date(self, value: str) -> str | None:
        """Pseudonymise a date consistently across year-first and day-first formats.

        A date is parsed as month-first only if its second field is too large to be a month.
        """
        first, second, third = (int(part) for part in re.split("[-/.]", value))
        year_first = value[:4].isdigit()
        month_first = not year_first and second > 12
        if year_first:
            fields = (first, second, third)
            date_format = "%Y%m%d"
        elif month_first:
            fields = (third, first, second)
            date_format = "%m%d%Y"
        else:
            fields = (third, second, first)
            date_format = "%d%m%Y"
        try:
            ordinals = [date(*fields).toordinal()]
        except ValueError:
            return None
        while ordinals := self._shift("date", ordinals, [_DATE_ORDINALS]):
            shifted_date = date.fromordinal(ordinals[0])
            if shifted_date.day > 12 or not month_first:
                return _apply_format(shifted_date.strftime(date_format), value)
        return None

    def phone(self, value: str) -> str:
        """Replace the last ten digits, but never a country code's first digit. A ``+1`` prefix does not affect the mapping."""
        digits = _alphanumerics(value)
        prefix_length = max(len(digits) - 10, int(value.startswith("+")))
        return _apply_format(
            digits[:prefix_length]
            + self._shift_characters("phone", digits[prefix_length:]),
            value,
        )

    def _shift_characters(self, tweak: str, characters: str) -> str:
        return "".join(
            self._shift(
                tweak, characters, [_ALPHABETS[character] for character in characters]
            )
        )

    def _shift(
        self, tweak: str, parts: Sequence, domains: Sequence[Sequence]
    ) -> list | None:
        """Permute the parts as a single mixed-radix number. Return None if any part is outside its domain."""
        rank = 0
        for part, domain in zip(parts, domains):
            if part not in domain:
                return None
            rank = rank * len(domain) + domain.index(part)
        rank = FeistelPermutation(self._key, tweak, math.prod(map(len, domains))).shift(
            rank, self._steps
        )
        shifted = []
        for domain in reversed(domains):
            rank, index = divmod(rank, len(domain))
            shifted.append(domain[index])
        return shifted[::-1]


def _iter_candidate_matches(text: str, start: int) -> Iterator[tuple[str, str]]:
    """Yield each candidate (kind, value) that begins at ``start``.

    A match on space-separated groups can overrun into the following words, so shorter matches are also tried.
    """
    for kind, pattern in _REGEX_BY_KIND.items():
        end = len(text)
        while match := pattern.match(text, start, end):
            yield kind, match[0]
            end = text.rfind(" ", start, match.end())


def _alphanumerics(value: str) -> str:
    return "".join(character for character in value if character in _ALPHABETS)


def _apply_format(characters: str, template: str) -> str:
    """Replace the letters and digits of ``template`` with ``characters``, preserving separators."""
    replacements = iter(characters)
    return "".join(
        next(replacements) if character in _ALPHABETS else character
        for character in template
    )


def _luhn_check_digit(payload: str) -> str:
    weighted = (
        int(digit) * (2 - position % 2)
        for position, digit in enumerate(reversed(payload))
    )
    return str(-sum(value // 10 + value % 10 for value in weighted) % 10)


def _iban_check_digits(country: str, account: str) -> str:
    number = int(
        "".join(str(int(character, 36)) for character in f"{account}{country}00")
    )
    return f"{98 - number % 97:02}"
