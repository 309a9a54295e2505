"""Detect and mask personally identifiable information (PII) using anchor expansion.

A single Aho-Corasick pass finds all candidate locations (anchors): at-signs, URL schemes, digit pairs and
keywords such as "IBAN". A small parser runs only at those locations, expanding the anchor to the full
span and validating it. Text without anchors costs a single scan.
"""

import re
import string
from collections.abc import Callable, Iterable
from functools import partial
from typing import NamedTuple

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import named
from tillwise.llm.batches import map_each_text
from tillwise.llm.documents import sanitize_text

# Parsers receive text with ASCII letters lowercased.
DIGITS = frozenset(string.digits)
ALPHANUMERIC = DIGITS | frozenset(string.ascii_lowercase)
HOST_LABEL_CHARS = ALPHANUMERIC | frozenset("-")
EMAIL_LOCAL_CHARS = ALPHANUMERIC | frozenset("._%+-")
PHONE_CHARS = DIGITS | frozenset(" ().-")
URL_CHARS = ALPHANUMERIC | frozenset("-._~:/?#@!$&*+,;=%")

# Optional text between a keyword and its number, as in "account no.: 123".
KEYWORD_SUFFIX_PATTERN = re.compile(r"\.? ?(?:number|no|nr|id)?[ .:#=]{0,4}")
# A house number and up to three words, immediately before a suffix such as "street".
STREET_PREFIX_PATTERN = re.compile(
    r"(?<![\w.,-])[0-9]{1,5}[a-z]?(?: [\w.'-]{1,20}){1,3}\Z"
)
MAX_STREET_LOOKBEHIND = 70
IBAN_LENGTHS = range(15, 35)


class ParsedSpan(NamedTuple):
    """The span a parser consumed. The scanner also skips past invalid spans, so no part of one is parsed again."""

    start: int
    end: int
    valid: bool


class Anchor(NamedTuple):
    """An anchor's location in a text. `floor` is the end offset of the previous span of the same kind."""

    text: str
    start: int
    end: int
    floor: int


def _scan_left(anchor: Anchor, allowed: frozenset) -> int:
    pos = anchor.start
    while pos > anchor.floor and anchor.text[pos - 1] in allowed:
        pos -= 1
    return pos


def _scan_right(text: str, pos: int, allowed: frozenset) -> int:
    while text[pos : pos + 1] in allowed:
        pos += 1
    return pos


def _parse_groups(
    text: str, pos: int, allowed: frozenset, separators: str, most: int | None = None
) -> tuple[list[str], int]:
    """Return the groups of `allowed` characters from `pos`, delimited by single separators, and their end offset."""
    groups, end = [], pos
    while len(groups) != most and (group_end := _scan_right(text, pos, allowed)) > pos:
        groups.append(text[pos:group_end])
        end, pos = group_end, group_end + 1
        if group_end == len(text) or text[group_end] not in separators:
            break
    return groups, end


def _find_value_start(anchor: Anchor) -> int | None:
    """Return the start offset of the value after a keyword, or None if the keyword is a suffix of a longer word."""
    if anchor.start and anchor.text[anchor.start - 1].isalnum():
        return None
    return KEYWORD_SUFFIX_PATTERN.match(anchor.text, anchor.end).end()


def _parse_email(anchor: Anchor) -> ParsedSpan | None:
    start = _scan_left(anchor, EMAIL_LOCAL_CHARS)
    labels, end = _parse_groups(anchor.text, anchor.end, HOST_LABEL_CHARS, ".")
    return (
        ParsedSpan(start, end, True)
        if start < anchor.start and len(labels) > 1
        else None
    )


def _parse_ip_address(anchor: Anchor) -> ParsedSpan | None:
    start = _scan_left(anchor, DIGITS)
    octets, end = _parse_groups(anchor.text, start, DIGITS, ".", most=4)
    if len(octets) < 4:
        return None
    return ParsedSpan(
        start, end, all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in octets)
    )


def _parse_card_number(anchor: Anchor) -> ParsedSpan:
    groups, end = _parse_groups(anchor.text, anchor.start, DIGITS, " -")
    digits = "".join(groups)
    return ParsedSpan(
        anchor.start, end, 12 <= len(digits) <= 19 and _passes_luhn(digits)
    )


def _parse_phone_number(anchor: Anchor) -> ParsedSpan:
    number = anchor.text[
        anchor.start : _scan_right(anchor.text, anchor.end, PHONE_CHARS)
    ].rstrip(" ().-")
    return ParsedSpan(
        anchor.start,
        anchor.start + len(number),
        9 <= sum(map(DIGITS.__contains__, number)) <= 15,
    )


def _parse_url(anchor: Anchor) -> ParsedSpan:
    body = anchor.text[
        anchor.end : _scan_right(anchor.text, anchor.end, URL_CHARS)
    ].rstrip(".,;:!?")
    host = re.split("[/?#]", body, maxsplit=1)[0].rpartition("@")[2]
    labels, _ = _parse_groups(host, 0, HOST_LABEL_CHARS, ".")
    return ParsedSpan(anchor.start, anchor.end + len(body), len(labels) > 1)


def _parse_street_address(anchor: Anchor) -> ParsedSpan | None:
    if anchor.text[anchor.end : anchor.end + 1].isalnum():
        return None
    prefix_match = STREET_PREFIX_PATTERN.search(
        anchor.text,
        max(anchor.floor, anchor.start - MAX_STREET_LOOKBEHIND),
        anchor.start,
    )
    return prefix_match and ParsedSpan(prefix_match.start(), anchor.end, True)


def _parse_iban(anchor: Anchor) -> ParsedSpan | None:
    """Parse the longest checksum-valid IBAN after the keyword, since trailing words can look like extra groups."""
    if (start := _find_value_start(anchor)) is None or not re.fullmatch(
        "[a-z]{2}[0-9]{2}", anchor.text[start : start + 4]
    ):
        return None
    groups, _ = _parse_groups(anchor.text, start, ALPHANUMERIC, " ", most=9)
    for num_groups in range(len(groups), 0, -1):
        iban = "".join(groups[:num_groups])
        if (
            len(iban) in IBAN_LENGTHS
            and int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97
            == 1
        ):
            return ParsedSpan(start, start + len(iban) + num_groups - 1, True)
    return None


def _parse_number_after_keyword(
    is_valid: Callable[[str], bool], anchor: Anchor
) -> ParsedSpan | None:
    if (start := _find_value_start(anchor)) is None:
        return None
    groups, end = _parse_groups(anchor.text, start, DIGITS, ".-/")
    return ParsedSpan(start, end, is_valid("".join(groups)))


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_cpf(digits: str) -> bool:
    """Validate a Brazilian taxpayer number (CPF): nine digits followed by two check digits."""

    def compute_check_digit(length: int) -> int:
        return (
            10
            * sum(
                int(digit) * (length + 1 - index)
                for index, digit in enumerate(digits[:length])
            )
            % 11
            % 10
        )

    return (
        len(digits) == 11
        and len(set(digits)) > 1
        and digits[9:] == f"{compute_check_digit(9)}{compute_check_digit(10)}"
    )


def _is_ssn(digits: str) -> bool:
    """Return whether `digits` is a US Social Security number in an issued range."""
    return bool(re.fullmatch("(?!000|666|9)...(?!00)..(?!0000)....", digits))


def _digit_pairs(*separators: str) -> list[str]:
    return [
        left + separator + right
        for left in string.digits
        for separator in separators
        for right in string.digits
    ]


# Maps each PII kind to its anchors and parser. Matches with the same start offset are returned in this order.
PII_DETECTORS = {
    "email": (["@"], _parse_email),
    "ip": (_digit_pairs("."), _parse_ip_address),
    "card": (_digit_pairs("", " ", "-"), _parse_card_number),
    "phone": (["+" + digit for digit in string.digits], _parse_phone_number),
    "url": (["http://", "https://", "ftp://", "ssh://"], _parse_url),
    "street": (
        [" street", " avenue", " road", " boulevard", " lane"],
        _parse_street_address,
    ),
    "iban": (["iban"], _parse_iban),
    "account": (
        ["account", "acct", "conta", "konto"],
        partial(_parse_number_after_keyword, lambda digits: 6 <= len(digits) <= 20),
    ),
    "cpf": (["cpf"], partial(_parse_number_after_keyword, _is_cpf)),
    "ssn": (["ssn", "social security"], partial(_parse_number_after_keyword, _is_ssn)),
}


def build_scanner(
    kinds: Iterable[str] = PII_DETECTORS,
) -> Callable[[str], list[tuple[str, int, int]]]:
    """Build a function that returns (kind, start, end) for each PII match in a text."""
    detector_order = list(PII_DETECTORS)
    if not (kinds := set(kinds)) or not kinds.issubset(detector_order):
        raise ValueError(f"choose one or more kinds of {detector_order}")
    automaton = ahocorasick.Automaton()
    for kind in kinds:
        for pattern in PII_DETECTORS[kind][0]:
            automaton.add_word(pattern, (kind, len(pattern)))
    automaton.make_automaton()

    def scan(text: str) -> list[tuple[str, int, int]]:
        lowercased = text.encode().lower().decode()
        prev_ends, matches = dict.fromkeys(kinds, 0), []
        for last_index, (kind, length) in automaton.iter(lowercased):
            start = last_index + 1 - length
            if start >= prev_ends[kind] and (
                span := PII_DETECTORS[kind][1](
                    Anchor(lowercased, start, last_index + 1, prev_ends[kind])
                )
            ):
                prev_ends[kind] = span.end
                if span.valid:
                    matches.append((kind, span.start, span.end))
        return sorted(
            matches, key=lambda match: (match[1], detector_order.index(match[0]))
        )

    return scan


def find_personal_data(
    docs: DataFrame, text: str = "text", kinds: Iterable[str] = PII_DETECTORS
) -> DataFrame:
    """Add a `personal_data` column listing the `kind`, `start` and `end` of each PII match.

    Matches are sorted by `start`, then in `PII_DETECTORS` order. Offsets are zero-based code points, and `end` is
    exclusive. Only matches of different kinds can overlap. Null or empty text gives an empty list, and long texts
    are not truncated. Rows are processed independently without a shuffle, so duplicates and nulls elsewhere have
    no effect. Empty input returns empty output. An existing `personal_data` column is overwritten.
    """
    matches = map_each_text(
        sanitize_text(text),
        build_scanner(kinds),
        "array<struct<kind string, start long, end long>>",
    )
    return docs.withColumn("personal_data", matches)


def mask_personal_data(
    docs: DataFrame, text: str = "text", kinds: Iterable[str] = PII_DETECTORS
) -> DataFrame:
    """Replace PII in `text` with placeholders such as `[EMAIL]`. Overlapping matches share the first placeholder.

    Null text stays null, and all other columns and rows are unchanged.
    """
    scan = build_scanner(kinds)

    def mask(doc_text: str) -> str:
        parts, cursor = [], 0
        for kind, start, end in scan(doc_text):
            if start >= cursor:
                parts += [doc_text[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        return "".join([*parts, doc_text[cursor:]])

    return docs.withColumn(
        text,
        F.when(
            named(text).isNotNull(), map_each_text(sanitize_text(text), mask, "string")
        ),
    )
