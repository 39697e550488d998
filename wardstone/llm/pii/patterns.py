"""PII regexes: strict patterns that are always trusted, and loose patterns that yield candidates.

All patterns run in linear time. Offsets are in code points, and end offsets are exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import regex

Span = tuple[str, int, int]

KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "secret")

# Every match of the patterns below contains one of these, so texts with none can be skipped.
PREFILTER_PATTERN = r"[0-9@:=]|[\[({][aA][tT]|[dD][oO][tT]"

# The lookbehinds don't affect the results. They avoid retrying at each character of a failed run.
_STRICT_PATTERNS = {
    "email": regex.compile(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
STRICT_KINDS = tuple(_STRICT_PATTERNS)

_MAILBOX = r"(?<![\w.%+-])[\w.%+-]{1,64}+"
_HOST = r"[\w-]{1,63}+"
_DOT = r"(?:\.| ?[\[({]dot[\])}] ?| dot )"
_LOOSE_PATTERNS = [
    (kind, re.compile(pattern))
    for kind, pattern in (
        (
            "email",
            rf"(?i)({_MAILBOX} ?(?:@|[\[({{]at[\])}}]) ?{_HOST}(?:{_DOT}{_HOST}){{1,8}})",
        ),
        ("email", rf"(?i)({_MAILBOX} at {_HOST}(?: dot {_HOST}){{1,8}})"),
        ("ip", r"(?<![0-9])([0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3})(?![0-9])"),
        ("ip", r"(?i)(?<![\w:])((?:[0-9a-f]{0,4}:){2,7}[0-9a-f]{1,4})(?![\w:])"),
        ("iban", r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?)\b"),
        ("secret", r"(?a)(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])([\w+/-]{20,}+)"),
        (
            "secret",
            r"""(?i)(?:password|passwd|pwd|secret|token|key) ?[=:] ?["']?([^\s"']{6,})""",
        ),
    )
]

# A number is a sequence of digit groups. Each contiguous subsequence is a candidate for every kind
# whose range includes its digit count.
_NUMBER = re.compile(r"(?<!\w)[+(]?[0-9]++(?:(?:[ .-]?\(|\)?[ .-]?)[0-9]++)*(?!\w)")
_GROUP = re.compile(r"[+(]?([0-9]+)")
_DIGIT_COUNT_RANGES = {
    "card": range(13, 20),
    "phone": range(7, 16),
    "ssn": range(9, 10),
}
_MAX_GROUPS = 6


def find_strict_spans(text: str) -> Iterator[Span]:
    """Yield each kind's leftmost non-overlapping matches that pass validation."""
    for kind, pattern in _STRICT_PATTERNS.items():
        for match in pattern.finditer(text):
            if is_valid(kind, match[0]):
                yield kind, *match.span()


def find_loose_spans(text: str) -> Iterator[Span]:
    """Yield all potential PII spans, which may include overlaps and duplicates."""
    for kind, pattern in _LOOSE_PATTERNS:
        for match in pattern.finditer(text):
            yield kind, *match.span(1)
    for number in _NUMBER.finditer(text):
        groups = [
            (*group.span(), len(group[1]))
            for group in _GROUP.finditer(text, *number.span())
        ]
        for i, (start, _, _) in enumerate(groups):
            n_digits = 0
            for _, end, group_length in groups[i : i + _MAX_GROUPS]:
                n_digits += group_length
                yield from (
                    (kind, start, end)
                    for kind, valid_range in _DIGIT_COUNT_RANGES.items()
                    if n_digits in valid_range
                )


def is_valid(kind: str, value: str) -> bool:
    """Return whether a value passes the range check or checksum for its kind, if there is one."""
    digits = re.sub(r"[^0-9]", "", value)
    if kind == "ip" and ":" in value:
        return value.count(":") == 7 or value.count("::") == 1
    if kind == "ip":
        octets = (octet.lstrip("0") for octet in re.findall(r"[0-9]+", value))
        return all((len(octet), octet) <= (3, "255") for octet in octets)
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn_sum(digits) % 10 == 0
    if kind == "phone":
        return 9 <= len(digits) <= 15
    if kind == "iban":
        return iban_remainder(value.replace(" ", "")) == 1
    return True


def luhn_sum(digits: str) -> int:
    """Return the digit sum after doubling every second digit from the right."""
    return sum(
        sum(divmod(int(digit) << (i % 2), 10)) for i, digit in enumerate(digits[::-1])
    )


def iban_remainder(iban: str) -> int:
    """Return the ISO 13616 mod-97 remainder, which is 1 for a valid IBAN."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97
