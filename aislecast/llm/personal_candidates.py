"""Candidate PII span extraction and the labeling functions that vote on each candidate.

A labeling function returns 1 for PII, -1 for non-PII, or 0 to abstain. None is trusted alone.
"""

import ipaddress
import re
from collections.abc import Iterator
from string import ascii_letters, digits
from typing import NamedTuple

HIGH_CONFIDENCE_PII_TYPES = ("email", "ip", "card", "phone")
# The loose_* types cover numbers that the strict patterns miss or merge with an adjacent number.
PII_TYPES = (
    *HIGH_CONFIDENCE_PII_TYPES,
    *"loose_card loose_phone ssn iban ipv6 secret address person".split(),
)

_CONTEXT_CHARS = 40
_EMAIL_LOCAL_PART_CHARS = ascii_letters + digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_STREET_SUFFIXES = (
    "Avenue|Ave|Boulevard|Blvd|Court|Drive|Lane|Place|Road|Rd|Square|Street|Terrace|Way"
)
# These patterns are only applied to lines that contain a digit.
_NUMERIC_PII_PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9]){12,}"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
    "loose_card": re.compile(r"\b\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}\b", re.ASCII),
    "loose_phone": re.compile(
        r"(?:\+1 ?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}", re.ASCII
    ),
    "ssn": re.compile(r"[0-9]{3}-[0-9]{2}-[0-9]{4}"),
    "iban": re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?"),
    "ipv6": re.compile(r"(?<![\w:])[0-9A-Fa-f]{4}(?::{1,2}[0-9A-Fa-f]{1,4}){2,7}"),
    "secret": re.compile(
        r"(?<![\w-])(?=[\w-]*[0-9])(?=[\w-]*[A-Za-z])[\w-]{20,}", re.ASCII
    ),
    "address": re.compile(
        rf"[0-9]{{1,5}} (?:[A-Z][a-z]+ ){{1,3}}(?:{_STREET_SUFFIXES})\b"
    ),
}
_DIGIT = re.compile("[0-9]")
_ASSIGNED_VALUE = re.compile(r"""[=:] ?["']?([^\s"',;]{6,})""")
_CAPITALISED_PAIR = re.compile(r"[A-Z][a-z]+(?= ([A-Z][a-z]+(?:-[A-Z][a-z]+)?))")
_TITLE = re.compile(
    r"\b(?:Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Mme|Sra?|[Nn]ame is|Name:|Dear)\.? $"
)
_SECRET_NAME = re.compile(
    r"""(?i)(?:passw(?:or)?d|pwd|secret|token|key)["']? ?[=:] ?["']?$"""
)

_STRICT_FORMATS = {
    "email": re.compile(r"[A-Za-z0-9][^@]{0,63}@.+\.[A-Za-z]{2,24}"),
    "ip": re.compile(r"(?:(?:0|[1-9][0-9]{0,2})\.?){4}"),
    "card": re.compile(
        r"[0-9]{4}([ -])[0-9]{4,6}\1[0-9]{4,5}(?:\1[0-9]{4})?|3[47][0-9]{13}"
    ),
    "phone": re.compile(r"\+[1-9][0-9]{0,2}(?:[ .-]?\([0-9]{1,4}\))?[ .0-9-]{6,16}"),
    "loose_phone": re.compile(r"\+1.*|\([2-9]..\) ?...[ -]....|[2-9]..([.-])...\1...."),
    "secret": re.compile(
        r"AKIA[A-Z0-9]{16}|gh[opsu]_\w{36}|[sr]k[_-][\w-]{20,}|xox[abp]-[\w-]+"
    ),
    "address": re.compile(r"[1-9].*"),
}
# Gazetteers.
_FIRST_NAMES = frozenset(
    """ahmed aisha alice amanda andrew barbara brian carlos carmen charles chloe christopher claire
    daniel david diego elizabeth emily emma fatima francesca george hannah henry ivan jacques james
    jane javier jennifer jessica john jorge joseph juan julia karen katarina klaus laura linda lucy
    luis margaret maria marie mary matthew michael michelle mohammed nancy olga oliver patricia paul
    pedro peter pierre priya rahul richard robert sabine sarah sophie stefan steven susan thomas
    ursula victoria william wolfgang yuki""".split()
)
_TOP_LEVEL_DOMAINS = tuple(
    ".com .de .edu .es .eu .fr .gov .info .io .net .org .uk".split()
)
_CARD_ISSUER_PREFIXES = tuple("34 36 37 4 51 52 53 54 55 6011 62 65".split())
_IBAN_COUNTRIES = tuple("at be ch de dk es fi fr gb ie it lu nl no pl pt se".split())
_PLACEHOLDERS = (
    *"$ % < { *** xxx 0.0.0.0 127. 255.255. 000 123-45-6789 changeme example".split(),
    *"noreply@ no-reply@ password redacted required your".split(),
)
_CARD_KEYWORDS = "amex card credit mastercard payment visa"
_PHONE_KEYWORDS = "call fax mobile phone tel telefon telephone"
_CONTEXT_KEYWORDS = {
    "email": "contact email mail write",
    "ip": "address client host ip login",
    "card": _CARD_KEYWORDS,
    "loose_card": _CARD_KEYWORDS,
    "phone": _PHONE_KEYWORDS,
    "loose_phone": _PHONE_KEYWORDS,
    "ssn": "security social ssn",
    "iban": "account bank iban transfer",
    "ipv6": "address client host ip ipv6",
    "secret": "authorization bearer credential key password secret token",
    "address": "address deliver lives living resides ship",
    "person": "author contact customer patient signed",
}
_NON_PII_KEYWORDS = frozenset(
    """build checksum commit doi hash invoice isbn md5 order part release section serial sha sha1
    sha256 sku tracking version""".split()
)


class Candidate(NamedTuple):
    """A candidate span (code point offsets, end exclusive) with its text and context."""

    kind: str
    start: int
    end: int
    value: str
    before: str
    after: str

    @property
    def is_certain(self) -> bool:
        """Whether the span is high-confidence PII, reported regardless of the votes."""
        if self.kind == "card" and len(_extract_digits(self.value)) < 16:
            return False
        return self.kind in HIGH_CONFIDENCE_PII_TYPES and _validation_vote(self) >= 0


def find_candidates(text: str) -> list[Candidate]:
    """Return candidates sorted by kind, then start offset, in time linear in the text length."""
    spans = set(_find_candidate_spans(text))
    return [
        Candidate(
            kind,
            start,
            end,
            text[start:end],
            text[max(start - _CONTEXT_CHARS, 0) : start],
            text[end : end + 1],
        )
        for kind, start, end in sorted(
            spans, key=lambda span: (PII_TYPES.index(span[0]), span)
        )
    ]


def votes(candidate: Candidate) -> list[int]:
    """Return one vote per function in ``LABELING_FUNCTIONS``."""
    return [int(labeling_fn(candidate)) for labeling_fn in LABELING_FUNCTIONS.values()]


def _find_candidate_spans(text: str) -> Iterator[tuple[str, int, int]]:
    yield from _find_email_spans(text)
    offset = 0
    for line in text.split("\n") if _DIGIT.search(text) else ():
        for kind, pattern in (
            _NUMERIC_PII_PATTERNS.items() if _DIGIT.search(line) else ()
        ):
            for match in pattern.finditer(line):
                yield kind, offset + match.start(), offset + match.end()
        offset += len(line) + 1
    for match in _ASSIGNED_VALUE.finditer(text) if "=" in text or ":" in text else ():
        if _SECRET_NAME.search(text, max(match.start() - 12, 0), match.start(1)):
            yield "secret", *match.span(1)
    for match in _CAPITALISED_PAIR.finditer(text):
        start = match.start()
        if match[0].lower() in _FIRST_NAMES or _TITLE.search(
            text, max(start - 10, 0), start
        ):
            yield "person", start, match.end(1)


def _find_email_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Scan backwards from each domain, since a full email regex is quadratic on long words."""
    search_start = 0
    for match in _DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : match.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        search_start = match.start()
        if start < match.start():
            search_start = match.end()
            yield "email", start, match.end()


def _extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in _DIGIT.findall(value)]


def _is_card(value: str) -> bool:
    reversed_digits = _extract_digits(value)[::-1]
    luhn_sum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return len(reversed_digits) <= 19 and luhn_sum % 10 == 0


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return True


_VALIDATORS = {
    "ip": lambda value: all(
        int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split(".")
    ),
    "card": _is_card,
    "loose_card": _is_card,
    "phone": lambda value: 8 <= len(_extract_digits(value)) <= 15,
    "ssn": lambda value: not re.match(r"000|666|9|....00|.......0000", value),
    "iban": _is_iban,
    "ipv6": _is_ipv6,
}


def _validation_vote(candidate: Candidate) -> int:
    validator = _VALIDATORS.get(candidate.kind)
    return 0 if validator is None else 1 if validator(candidate.value) else -1


def _has_strict_format(candidate: Candidate) -> int:
    pattern = _STRICT_FORMATS.get(candidate.kind)
    if candidate.kind == "secret" and candidate.value.strip(".").isalpha():
        return -1
    return (
        bool(pattern and pattern.fullmatch(candidate.value))
        and _validation_vote(candidate) >= 0
    )


def _matches_gazetteer(candidate: Candidate) -> bool:
    kind = candidate.kind
    value = candidate.value.lower()
    return _validation_vote(candidate) >= 0 and (
        (kind == "email" and value.endswith(_TOP_LEVEL_DOMAINS))
        or (kind in ("card", "loose_card") and value.startswith(_CARD_ISSUER_PREFIXES))
        or (kind == "iban" and value.startswith(_IBAN_COUNTRIES))
        or (kind == "person" and value.split()[0] in _FIRST_NAMES)
    )


def _words_before(candidate: Candidate, count: int) -> set[str]:
    return set(re.findall(r"\w+", candidate.before.lower())[-count:])


def _has_context_keyword(candidate: Candidate) -> bool:
    prefix_pattern = {"person": _TITLE, "secret": _SECRET_NAME}.get(candidate.kind)
    if prefix_pattern and prefix_pattern.search(candidate.before):
        return True
    return not _words_before(candidate, 4).isdisjoint(
        _CONTEXT_KEYWORDS[candidate.kind].split()
    )


LABELING_FUNCTIONS = {
    "pattern: strict form": _has_strict_format,
    "pattern: ranges and check digits": _validation_vote,
    "gazetteer: known part": _matches_gazetteer,
    "gazetteer: placeholder": lambda c: -c.value.lower().startswith(_PLACEHOLDERS),
    "context: announced": _has_context_keyword,
    "context: impersonal": lambda c: -bool(_words_before(c, 2) & _NON_PII_KEYWORDS),
    "context: part of a longer word": lambda c: -(
        c.before[-1:].isalnum() or c.after.isalnum()
    ),
}
