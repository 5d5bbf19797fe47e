"""Find confirmed and candidate PII spans in text. Every search runs in linear time."""

from __future__ import annotations

import re
import string
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple


class Span(NamedTuple):
    """A text span with code point offsets and an exclusive end. Base spans are confirmed PII."""

    kind: str
    start: int
    end: int
    is_base: bool


_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_BASE_NUMBER_PATTERNS = {
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
BASE_KINDS = ("email", *_BASE_NUMBER_PATTERNS)

_NAME_PATTERN = r"[A-Z][a-z]{1,20}"
_AT = r" ?[\[(]at[\])] ?"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?)"
# Permissive patterns that generate additional candidate spans.
_CANDIDATE_PATTERNS = {
    "account": r"\b(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4,6}){2,3})\b",
    "iban": r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    "identity": r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
    "telephone": r"(?:\([0-9]{2,4}\) ?|\b[0-9]{2,4}[ .-])[0-9]{3,4}[ .-][0-9]{4}\b",
    "birthday": r"\b(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})\b",
    "address": rf"\b[0-9]{{1,5}}(?: {_NAME_PATTERN}){{2,4}}\b",
    "secret": r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{20,}+",
    "mailbox": rf"\b[\w.+-]{{1,64}}{_AT}[\w-]{{1,63}}(?:{_DOT}[A-Za-z]{{2,24}}){{1,4}}",
    "name": rf"[A-Z](?<!\w.)(?!(?<=[MD])(?:r|s|rs)\b)[a-z]{{1,20}}(?: {_NAME_PATTERN}){{1,2}}\b",
}
KINDS = (*BASE_KINDS, *_CANDIDATE_PATTERNS)
_PATTERNS = {
    kind: re.compile(pattern, re.NOFLAG if kind == "name" else re.ASCII)
    for kind, pattern in (_BASE_NUMBER_PATTERNS | _CANDIDATE_PATTERNS).items()
}
_DIGIT_REGION_KINDS = [
    kind for kind in _PATTERNS if kind not in ("phone", "mailbox", "name")
]
# Matches a cluster of nearby digits, the rest of the last word, and up to 100 trailing characters.
_DIGIT_REGION_PATTERN = re.compile(
    r"[0-9](?:[\w-]*+[^0-9]{0,100}+[0-9])*+[\w-]*+[^0-9]{0,100}", re.ASCII
)
_WORD_CHARACTERS = string.ascii_letters + "_-"
# Texts that don't match contain no spans. Kept simple enough for Arrow's fast regex engine.
PII_PREFILTER_PATTERN = r"[0-9@]|[\[(]at[\])]|[A-Z][a-z]+ [A-Z][a-z]"


def extract_digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_valid(kind: str, match: str) -> bool:
    if kind == "ip":
        octets = (octet.lstrip("0") for octet in match.split("."))
        return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)
    digits = extract_digits(match)
    if kind == "card":
        return 14 <= len(digits) <= 19 and passes_luhn(digits)
    return 10 <= len(digits) <= 15


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by expanding from the @, as trying every start is quadratic on long words."""
    min_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        min_start = max(min_start, text.rfind("@", 0, domain.start()))
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end(), True)
            min_start = domain.end()


def _find_digit_regions(text: str) -> Iterator[tuple[int, int]]:
    """Yield ranges covering every span with a digit, so digit-free text is scanned only once."""
    min_start = 0
    for region in _DIGIT_REGION_PATTERN.finditer(text):
        word_start = min_start + len(
            text[min_start : region.start()].rstrip(_WORD_CHARACTERS)
        )
        yield max(word_start - 1, 0), region.end()
        min_start = region.start()


def find_spans(text: str) -> list[Span]:
    """Return base spans and candidates not contained in a base span, sorted by start, then kind.

    Base spans are the leftmost non-overlapping matches of each kind that pass validation: IP octets
    are at most 255, cards have 14 to 19 digits and pass the Luhn check, and phone numbers have 10
    to 15 digits.
    """
    searches = [
        (kind, *region)
        for region in _find_digit_regions(text)
        for kind in _DIGIT_REGION_KINDS
    ]
    searches += [("phone", 0, len(text)), ("name", 0, len(text))]
    if "at]" in text or "at)" in text:
        searches.append(("mailbox", 0, len(text)))
    base, candidates = list(_find_emails(text)), []
    for kind, start, end in searches:
        for match in _PATTERNS[kind].finditer(text, start, end):
            if kind in _CANDIDATE_PATTERNS:
                candidates.append(Span(kind, *match.span(), False))
            elif _is_valid(kind, match[0]):
                base.append(Span(kind, *match.span(), True))
    base.sort(key=lambda span: span.start)
    starts = [s.start for s in base]
    max_ends = [0, *accumulate((s.end for s in base), max)]
    uncovered = [
        span
        for span in candidates
        if max_ends[bisect_right(starts, span.start)] < span.end
    ]
    return sorted(
        base + uncovered, key=lambda span: (span.start, KINDS.index(span.kind))
    )
