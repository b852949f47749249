"""PII detection in a single text by anchor expansion.

One Aho-Corasick pass finds the anchors: at-signs, URL schemes, digit patterns and cue keywords. Each anchor's parser
then scans outwards to the boundaries of a candidate and validates it. For each kind, parsing resumes after the
previous candidate.

Parsers receive the anchor as ``text[first:after]`` and the end of the previous candidate of that kind as ``floor``.
"""

import re
from collections.abc import Callable
from itertools import product
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import ahocorasick

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "url", "iban", "account", "ssn", "secret")

# Lowercase anchor strings for each kind of identifier.
SCHEMES = (
    "http://",
    "https://",
    "ftp://",
    "ftps://",
    "ssh://",
    "mysql://",
    "postgres://",
    "postgresql://",
)
ACCOUNT_CUES = (
    "account",
    "account no",
    "account number",
    "acct",
    "acct no",
    "routing number",
)
SSN_CUES = ("ssn", "social security no", "social security number")
SECRET_CUES = (
    "password",
    "passwd",
    "secret",
    "token",
    "api_key",
    "api-key",
    "api key",
    "apikey",
    "access_key",
)

_ALPHANUMERIC_CHARS = ascii_letters + digits
_EMAIL_LOCAL_CHARS = _ALPHANUMERIC_CHARS + "._%+-"
_URL_CHARS = _ALPHANUMERIC_CHARS + "-._~:/?#@!$&*+,;=%"
_SECRET_CHARS = _ALPHANUMERIC_CHARS + "-._~+/=!@#$%^&*"

# Anchors are matched against an ASCII copy of the text with letters lowercased and all digits mapped to 0.
_NORMALIZATION_TABLE = bytes.maketrans(
    (ascii_uppercase + digits).encode(), (ascii_lowercase + "0" * 10).encode()
)
_PERSONAL_URL = re.compile(
    r"^\w+://[^/?#]+@|/(~|users?/|profiles?/)\w|[?&](user|email|token|key|session)\w*=\w"
)

# (start, end, is_valid), or None if the anchor yields no candidate.
Candidate = tuple[int, int, bool] | None
Parser = Callable[[str, int, int, int], Candidate]


def build_anchor_automaton() -> ahocorasick.Automaton:
    four_digit_patterns = [
        "0" + "0".join(separators) + "0"
        for separators in product(("", " ", "-"), repeat=3)
    ]
    anchors: dict[str, tuple[Parser, tuple | list]] = {
        "email": (_parse_email, ["@"]),
        "ip": (_parse_ip, ["0.0"]),
        "card": (_parse_card, four_digit_patterns),
        "phone": (_parse_phone, ["+0"]),
        "url": (_parse_url, SCHEMES),
        "iban": (_parse_iban, ["iban"]),
        "account": (_parse_account, ACCOUNT_CUES),
        "ssn": (_parse_ssn, SSN_CUES),
        "secret": (_parse_secret, SECRET_CUES),
    }
    automaton = ahocorasick.Automaton()
    for kind, (parser, patterns) in anchors.items():
        for pattern in patterns:
            automaton.add_word(pattern, (kind, parser, len(pattern)))
    automaton.make_automaton()
    return automaton


def find_spans(
    text: str, automaton: ahocorasick.Automaton
) -> list[tuple[str, int, int]]:
    """Return ``(kind, start, end)`` spans in code points, sorted by start and then in ``KINDS`` order."""
    normalized = (
        text.encode("ascii", "replace").translate(_NORMALIZATION_TABLE).decode()
    )
    spans, cursors = [], dict.fromkeys(KINDS, 0)
    for last, (kind, parser, length) in automaton.iter(normalized):
        first = last + 1 - length
        if first >= cursors[kind] and (
            candidate := parser(text, first, last + 1, cursors[kind])
        ):
            start, cursors[kind], is_valid = candidate
            if is_valid:
                spans.append((kind, start, cursors[kind]))
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def _scan_forward(text: str, pos: int, allowed: str) -> int:
    while pos < len(text) and text[pos] in allowed:
        pos += 1
    return pos


def _scan_backward(text: str, pos: int, allowed: str, floor: int) -> int:
    while pos > floor and text[pos - 1] in allowed:
        pos -= 1
    return pos


def _scan_groups(
    text: str, pos: int, allowed: str, separators: str, most: int | None = None
) -> tuple[list[str], int]:
    """Return up to ``most`` groups of ``allowed`` characters delimited by single separators, and the end offset."""
    groups, end = [], pos
    while (
        len(groups) != most and (group_end := _scan_forward(text, pos, allowed)) > pos
    ):
        groups.append(text[pos:group_end])
        end, pos = group_end, group_end + 1
        if group_end == len(text) or text[group_end] not in separators:
            break
    return groups, end


def _parse_email(text: str, first: int, after: int, floor: int) -> Candidate:
    start = _scan_backward(text, first, _EMAIL_LOCAL_CHARS, floor)
    labels, end = _scan_groups(text, after, _ALPHANUMERIC_CHARS + "-", ".")
    return (start, end, True) if start < first and len(labels) > 1 else None


def _parse_ip(text: str, first: int, after: int, floor: int) -> Candidate:
    start = _scan_backward(text, first, digits, floor)
    octets, end = _scan_groups(text, start, digits, ".", most=4)
    return (
        (start, end, all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in octets))
        if len(octets) == 4
        else None
    )


def _parse_card(text: str, first: int, after: int, floor: int) -> Candidate:
    groups, end = _scan_groups(text, first, digits, " -")
    number = "".join(groups)
    luhn_terms = (
        sum(divmod(int(digit) << index % 2, 10))
        for index, digit in enumerate(reversed(number))
    )
    return first, end, 12 <= len(number) <= 19 and sum(luhn_terms) % 10 == 0


def _parse_phone(text: str, first: int, after: int, floor: int) -> Candidate:
    end = _scan_backward(
        text, _scan_forward(text, after, digits + " ().-"), " ().-", after
    )
    return first, end, 9 <= sum(map(str.isdigit, text[first:end])) <= 15


def _parse_url(text: str, first: int, after: int, floor: int) -> Candidate:
    """Parse a URL, treating it as PII if it has credentials, a user profile path or an identifying parameter."""
    start = _scan_backward(text, first, ascii_letters, floor)
    end = _scan_backward(text, _scan_forward(text, after, _URL_CHARS), ".,;:!?", after)
    return start, end, bool(_PERSONAL_URL.search(text[start:end]))


def _find_value_start(text: str, first: int, after: int) -> int | None:
    """Return the offset of the value after a keyword, or None if the keyword is inside a word or has no delimiter."""
    start = _scan_forward(text, after, " \t.:=#\"'")
    return (
        start
        if start > after and not text[max(first - 1, 0) : first].isalpha()
        else None
    )


def _parse_iban(text: str, first: int, after: int, floor: int) -> Candidate:
    """Match the longest sequence of groups that passes the ISO 13616 mod-97 check."""
    if (start := _find_value_start(text, first, after)) is None:
        return None
    groups, _ = _scan_groups(text, start, ascii_uppercase + digits, " ", most=9)
    for count in range(len(groups), 0, -1):
        number = "".join(groups[:count])
        is_well_formed = (
            15 <= len(number) <= 34 and number[:2].isalpha() and number[2:4].isdigit()
        )
        if (
            is_well_formed
            and int("".join(str(int(char, 36)) for char in number[4:] + number[:4]))
            % 97
            == 1
        ):
            return start, start + len(number) + count - 1, True
    return None


def _parse_account(text: str, first: int, after: int, floor: int) -> Candidate:
    if (start := _find_value_start(text, first, after)) is None:
        return None
    groups, end = _scan_groups(text, start, digits, " -")
    return (start, end, 8 <= sum(map(len, groups)) <= 17) if groups else None


def _parse_ssn(text: str, first: int, after: int, floor: int) -> Candidate:
    """Parse the area, group and serial numbers of an SSN, rejecting ranges that are never issued."""
    if (start := _find_value_start(text, first, after)) is None:
        return None
    groups, end = _scan_groups(text, start, digits, " -", most=3)
    if [len(group) for group in groups] != [3, 2, 4]:
        return None
    area, group, serial = map(int, groups)
    return start, end, 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _parse_secret(text: str, first: int, after: int, floor: int) -> Candidate:
    """Match a value assigned to the keyword: at least eight characters, and either quoted or not purely alphabetic."""
    start = _find_value_start(text, first, after)
    if start is None or not {"=", ":"} & set(text[after:start]):
        return None
    end = _scan_backward(text, _scan_forward(text, start, _SECRET_CHARS), ".", start)
    return (
        start,
        end,
        end - start >= 8
        and (text[start - 1] in "\"'" or not text[start:end].isalpha()),
    )
