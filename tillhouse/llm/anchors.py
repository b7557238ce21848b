"""PII detection rules: anchor substrings and the parsers that expand an anchor match into a candidate span.

Each parser takes the text, the anchor's ``start`` and ``end`` offsets, and ``floor``: the end of its previous match,
which is the lower bound for scanning left. Parsers scan only characters adjacent to the anchor and never backtrack.
"""

from collections.abc import Callable, Container, Iterable
from ipaddress import IPv6Address
from itertools import product
from string import ascii_letters, ascii_uppercase, digits, hexdigits
from typing import NamedTuple

_DIGITS = frozenset(digits)
_ALPHANUMERIC = frozenset(ascii_letters + digits)
_CODE_CHARS = frozenset(ascii_uppercase + digits)
_EMAIL_LOCAL_CHARS = _ALPHANUMERIC | set("._%+-")
_DOMAIN_LABEL_CHARS = _ALPHANUMERIC | {"-"}
_PHONE_CHARS = _DIGITS | set(" ().-")
_IPV6_CHARS = frozenset(hexdigits + ":")
_USER_INFO_CHARS = _ALPHANUMERIC | set("-._~%!$&*+;=:")
_ACCESS_KEY_CHARS = _ALPHANUMERIC | set("_-")
_SECRET_CHARS = _ALPHANUMERIC | set("_-+/=.!@#$%^*~")
_FILLER_WORDS = ("number", "no", "nr", "is")

# Access key prefixes used by well-known services.
_KEY_PREFIXES = (
    "AKIA",
    "ASIA",
    "AIza",
    "ghp_",
    "gho_",
    "github_pat_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
)


class CandidateSpan(NamedTuple):
    """A potential PII match. If it is not ``valid``, the whole span is skipped rather than rescanned."""

    start: int
    end: int
    valid: bool = True


class Rule(NamedTuple):
    kind: str
    anchors: Iterable[str]
    parse: Callable[[str, int, int, int], CandidateSpan | None]


def _parse_email(text: str, start: int, end: int, floor: int) -> CandidateSpan | None:
    left = _scan_left(text, start, _EMAIL_LOCAL_CHARS, floor)
    right, num_labels = _groups(text, end, _DOMAIN_LABEL_CHARS, ".")
    return CandidateSpan(left, right) if left < start and num_labels > 1 else None


def _parse_ipv4(text: str, start: int, end: int, floor: int) -> CandidateSpan | None:
    left = _scan_left(text, start, _DIGITS, floor)
    right, num_octets = _groups(text, left, _DIGITS, ".", most=4)
    if num_octets < 4:
        return None
    octets = [part.lstrip("0") or "0" for part in text[left:right].split(".")]
    return CandidateSpan(
        left, right, all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
    )


def _parse_card_number(text: str, start: int, end: int, floor: int) -> CandidateSpan:
    right, _ = _groups(text, start, _DIGITS, " -")
    card_digits = _extract_digits(text[start:right])
    return CandidateSpan(
        start, right, 16 <= len(card_digits) <= 19 and _passes_luhn(card_digits)
    )


def _parse_phone(text: str, start: int, end: int, floor: int) -> CandidateSpan:
    right = _find_last_digit_end(text, end, _PHONE_CHARS)
    return CandidateSpan(
        start, right, 8 <= len(_extract_digits(text[start:right])) <= 15
    )


def _parse_ipv6(text: str, start: int, end: int, floor: int) -> CandidateSpan:
    left = _scan_left(text, start, _IPV6_CHARS, floor)
    right = _scan_right(text, end, _IPV6_CHARS)
    address = text[left:right]
    is_plausible = (
        _has_word_boundaries(text, left, right)
        and sum(map(bool, address.split(":"))) >= 3
    )
    try:
        return CandidateSpan(
            left, right, is_plausible and not IPv6Address(address).is_unspecified
        )
    except ValueError:
        return CandidateSpan(left, right, False)


def _parse_url_credentials(
    text: str, start: int, end: int, floor: int
) -> CandidateSpan:
    """Parse the username and password between a URL's scheme and host."""
    right = _scan_right(text, end, _USER_INFO_CHARS)
    return CandidateSpan(end, right, right > end and text.startswith("@", right))


def _parse_local_phone(text: str, start: int, end: int, floor: int) -> CandidateSpan:
    left = _find_value_start(text, end)
    right = _find_last_digit_end(text, left, _PHONE_CHARS)
    return CandidateSpan(
        left,
        right,
        _has_word_boundaries(text, start, end)
        and 7 <= len(_extract_digits(text[left:right])) <= 15,
    )


def _parse_iban(text: str, start: int, end: int, floor: int) -> CandidateSpan | None:
    """Parse the shortest sequence of groups after the anchor that has a valid IBAN checksum."""
    left = right = _find_value_start(text, end)
    iban = ""
    while (
        len(iban) < 34 and (group_end := _scan_right(text, right, _CODE_CHARS)) > right
    ):
        iban += text[right:group_end]
        if 15 <= len(iban) <= 34 and iban[:2].isalpha() and _passes_mod_97(iban):
            return CandidateSpan(left, group_end)
        right = group_end + text.startswith(" ", group_end)
    return None


def _parse_account_number(text: str, start: int, end: int, floor: int) -> CandidateSpan:
    left = _find_value_start(text, end)
    right, _ = _groups(text, left, _DIGITS, " -")
    has_boundaries = _has_word_boundaries(text, start, end) and _has_word_boundaries(
        text, left, right
    )
    return CandidateSpan(
        left,
        right,
        has_boundaries and 8 <= len(_extract_digits(text[left:right])) <= 20,
    )


def _parse_secret_assignment(
    text: str, start: int, end: int, floor: int
) -> CandidateSpan | None:
    operator_pos = _scan_right(text, end, " \"'")
    if not text.startswith(("=", ":"), operator_pos):
        return None
    left = _scan_right(text, operator_pos + 1, " \"'")
    value = text[left : _scan_right(text, left, _SECRET_CHARS)].rstrip(".")
    return CandidateSpan(
        left, left + len(value), len(value) >= 8 and bool(_extract_digits(value))
    )


def _parse_access_key(text: str, start: int, end: int, floor: int) -> CandidateSpan:
    right = _scan_right(text, end, _ACCESS_KEY_CHARS)
    body = text[end:right]
    looks_random = bool(_extract_digits(body)) or not body.islower()
    return CandidateSpan(
        start,
        right,
        _has_word_boundaries(text, start, right) and len(body) >= 16 and looks_random,
    )


def _parse_street_address(
    text: str, start: int, end: int, floor: int
) -> CandidateSpan | None:
    """Parse a house number and up to three capitalised words before the street suffix."""
    pos = start
    for num_words in range(4):
        if pos <= floor or text[pos - 1] != " ":
            break
        left = _scan_left(text, pos - 1, _ALPHANUMERIC, floor)
        word = text[left : pos - 1]
        if num_words and word.isdigit() and len(word) <= 5:
            return CandidateSpan(left, end, _has_word_boundaries(text, left, end))
        if not word.istitle():
            break
        pos = left
    return None


def _scan_left(text: str, pos: int, allowed: Container[str], floor: int) -> int:
    while pos > floor and text[pos - 1] in allowed:
        pos -= 1
    return pos


def _scan_right(text: str, pos: int, allowed: Container[str]) -> int:
    while pos < len(text) and text[pos] in allowed:
        pos += 1
    return pos


def _find_last_digit_end(text: str, pos: int, allowed: frozenset[str]) -> int:
    """Return the offset after the last digit in the run of ``allowed`` characters starting at ``pos``."""
    return _scan_left(text, _scan_right(text, pos, allowed), allowed - _DIGITS, pos)


def _groups(
    text: str,
    pos: int,
    allowed: Container[str],
    separators: str,
    most: int | None = None,
) -> tuple[int, int]:
    """Scan groups of ``allowed`` characters delimited by single ``separators`` and return the end offset and count."""
    right, count = pos, 0
    while count != most and (group_end := _scan_right(text, pos, allowed)) > pos:
        right = group_end
        count = count + 1
        pos = group_end + 1
        if right == len(text) or text[right] not in separators:
            break
    return right, count


def _find_value_start(text: str, pos: int) -> int:
    """Return the start offset of the value in phrases like ``account no.: 1``."""
    pos = _scan_right(text, pos, " .:#")
    for filler in _FILLER_WORDS:
        if text[pos : pos + len(filler)].lower() == filler and _has_word_boundaries(
            text, pos, pos + len(filler)
        ):
            pos = _scan_right(text, pos + len(filler), " .:#")
    return pos


def _has_word_boundaries(text: str, start: int, end: int) -> bool:
    return (
        not (start and text[start - 1].isalnum()) and not text[end : end + 1].isalnum()
    )


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character in _DIGITS]


def _passes_luhn(card_digits: list[int]) -> bool:
    return (
        sum(card_digits[::-2])
        + sum(sum(divmod(2 * digit, 10)) for digit in card_digits[-2::-2])
    ) % 10 == 0


def _passes_mod_97(iban: str) -> bool:
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )


def _concat_combinations(*choices: Iterable[str]) -> list[str]:
    return ["".join(parts) for parts in product(*choices)]


def _case_variants(*keywords: str) -> list[str]:
    return [
        variant
        for keyword in keywords
        for variant in (keyword, keyword.capitalize(), keyword.upper())
    ]


RULES = (
    Rule("email", ["@"], _parse_email),
    Rule("ip", _concat_combinations(digits, ".", digits), _parse_ipv4),
    Rule(
        "card", _concat_combinations(digits, ["", " ", "-"], digits), _parse_card_number
    ),
    Rule("phone", _concat_combinations("+", digits), _parse_phone),
    Rule("ipv6", _concat_combinations(hexdigits, ":", hexdigits + ":"), _parse_ipv6),
    Rule("login", ["://"], _parse_url_credentials),
    Rule(
        "local_phone",
        _case_variants("tel", "telephone", "phone", "mobile", "fax"),
        _parse_local_phone,
    ),
    Rule(
        "street",
        ["Street", "Avenue", "Road", "Boulevard", "Lane"],
        _parse_street_address,
    ),
    Rule("iban", _case_variants("iban"), _parse_iban),
    Rule(
        "account",
        _case_variants("account", "acct", "routing", "ssn", "passport"),
        _parse_account_number,
    ),
    Rule(
        "secret",
        _case_variants("password", "passwd", "secret", "token", "api_key", "apikey"),
        _parse_secret_assignment,
    ),
    Rule("access_key", _KEY_PREFIXES, _parse_access_key),
)
