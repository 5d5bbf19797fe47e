"""Labeling functions: cheap, noisy heuristics that vote on whether a span is PII."""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import NamedTuple
from zlib import crc32

from nightledger.llm.pii.spans import BASE_KINDS, Span, extract_digits, passes_luhn

FOR, ABSTAIN, AGAINST = 1, 0, -1
_CONTEXT_CHARACTERS, _CONTEXT_WORDS = 48, 4


def _parse_word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Strict format for each candidate kind that has one. Every pattern matches in linear time.
_STRICT_FORMATS = {
    "account": re.compile(r"[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}"),
    "identity": re.compile(r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}"),
    "telephone": re.compile(
        r"(\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}|0[0-9 ]{11,12}"
    ),
    "secret": re.compile(
        r"[0-9a-f]{32,}+|(?=(?:[^0-9]*+[0-9]){2})(?>\w+[_-])?[A-Za-z0-9]{20,}+"
    ),
    "mailbox": re.compile(r".+"),
}

# Gazetteers: common given names, family names, street types, top-level domains, payment card and
# API key prefixes, and words that indicate a place or organisation rather than a person.
_GIVEN_NAMES = _parse_word_set(
    "ahmed alice ana andreas anna antonio barbara carlos carmen charles claire daniel david elena"
    " elizabeth emily emma fatima hans isabel ivan james jane jean jennifer john jose juan julia"
    " laura linda lucas luis maria marie mark mary michael mohammed olga patricia paul peter pierre"
    " richard robert sarah sophie stefan susan thomas wei william"
)
_FAMILY_NAMES = _parse_word_set(
    "bernard brown chen davis doe dubois fernandez fischer garcia gonzalez ivanov johnson jones"
    " khan kim lee lopez martin martinez meyer miller moreau nguyen patel rodriguez schmidt"
    " schneider singh smith taylor wang weber williams wilson"
)
_STREET_TYPES = _parse_word_set(
    "ave avenue blvd boulevard court drive lane place rd road square st street"
)
_TOP_LEVEL_DOMAINS = _parse_word_set("com de edu es eu fr gov info io net org uk")
_CARD_PREFIXES = ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "62", "65")
_API_KEY_PREFIXES = (
    "AIza",
    "AKIA",
    "ghp_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
)
_NON_PERSON_WORDS = _parse_word_set(
    "bank city company county general institute lake license national new north public river saint"
    " south states street the united university"
)

# Preceding words that indicate each PII kind, and those that indicate a non-personal identifier.
_PAYMENT_CUES = _parse_word_set(
    "account amex card carte credit debit iban karte mastercard tarjeta visa"
)
_PHONE_CUES = _parse_word_set(
    "call cell fax mobile phone tel telefon telephone teléfono téléphone"
)
_MAIL_CUES = _parse_word_set("contact correo courriel email mail write")
_CUES = {
    "email": _MAIL_CUES,
    "mailbox": _MAIL_CUES,
    "ip": _parse_word_set("client host ip login"),
    "card": _PAYMENT_CUES,
    "account": _PAYMENT_CUES,
    "iban": _PAYMENT_CUES,
    "phone": _PHONE_CUES,
    "telephone": _PHONE_CUES,
    "identity": _parse_word_set("passport security social ssn taxpayer"),
    "birthday": _parse_word_set("birth birthday born dob geboren nacido née"),
    "address": _parse_word_set("address adresse dirección lives resides"),
    "secret": _parse_word_set(
        "apikey auth bearer credential key passwd password secret token"
    ),
    "name": _parse_word_set("dear dr frau herr mr mrs ms name patient señor señora"),
}
_LABEL_CUES = _parse_word_set(
    "barcode build checksum commit digest ean hash invoice isbn md order serial sha sku timestamp"
    " tracking version"
)


class Mention(NamedTuple):
    """A span's kind and text, with the preceding context words in lower case."""

    kind: str
    text: str
    before: list[str]


def _vote(is_pii: object) -> int:
    return FOR if is_pii else AGAINST


def strict_form(mention: Mention) -> int:
    """Vote on the span's format, rejecting well-formed placeholders like 0000 0000 0000 0000."""
    if len(set(mention.text) - set(" ().+-")) <= 2:
        return AGAINST
    if mention.kind in BASE_KINDS:
        return FOR
    if pattern := _STRICT_FORMATS.get(mention.kind):
        return _vote(pattern.fullmatch(mention.text))
    return ABSTAIN


def check_digits(mention: Mention) -> int:
    """Vote on the checksum. Abstain on a failed Luhn check: a mistyped card number is still PII."""
    if mention.kind == "iban":
        compact = mention.text.replace(" ", "")
        number = "".join(
            str(int(character, 36)) for character in compact[4:] + compact[:4]
        )
        return _vote(int(number) % 97 == 1)
    if mention.kind in ("card", "account") and passes_luhn(
        extract_digits(mention.text)
    ):
        return FOR
    return ABSTAIN


def known_start(mention: Mention) -> int:
    if mention.kind == "name":
        return (
            FOR
            if _GIVEN_NAMES.intersection(mention.text.lower().split()[:-1])
            else ABSTAIN
        )
    prefixes = {
        "card": _CARD_PREFIXES,
        "account": _CARD_PREFIXES,
        "secret": _API_KEY_PREFIXES,
    }
    return FOR if mention.text.startswith(prefixes.get(mention.kind, ())) else ABSTAIN


def known_ending(mention: Mention) -> int:
    words = re.findall(r"\w+", mention.text.lower())
    if mention.kind == "name":
        family_name_vote = FOR if words[-1] in _FAMILY_NAMES else ABSTAIN
        return AGAINST if _NON_PERSON_WORDS.intersection(words) else family_name_vote
    if mention.kind == "address":
        return _vote(_STREET_TYPES.intersection(words[2:]))
    if mention.kind in ("email", "mailbox"):
        return _vote(words[-1] in _TOP_LEVEL_DOMAINS)
    return ABSTAIN


def context(mention: Mention) -> int:
    """Vote based on the nearest preceding cue word."""
    for word in reversed(mention.before):
        if word in _CUES[mention.kind] or word in _LABEL_CUES:
            return _vote(word not in _LABEL_CUES)
    return ABSTAIN


# Maps each labeler to its prior accuracy.
LABELERS: dict[Callable[[Mention], int], float] = {
    strict_form: 0.75,
    check_digits: 0.9,
    known_start: 0.8,
    known_ending: 0.8,
    context: 0.95,
}
# Maximum features per span, number of feature hash buckets, and the bucket reserved for padding.
N_TRAITS, N_BUCKETS, NO_TRAIT = 15, 1 << 18, 0
_WORD_PATTERN = re.compile(r"[^\W\d_]+")


def _word_shape(text: str) -> str:
    """Collapse each uppercase, lowercase or digit run to one symbol: ``Aa Aa`` or ``0.0.0``."""
    return re.sub("[0-9]+", "0", re.sub("[a-z]+", "a", re.sub("[A-Z]+", "A", text)))


def _extract_features(
    mention: Mention, left_context: str, right_context: str
) -> list[str]:
    """Extract classifier features from a span and its context. Labeler votes are not included."""
    words = re.findall(r"[^\W_]+", mention.text.lower())
    is_assigned = left_context.rstrip().endswith(('"', "'", "=", ":"))
    return [
        "kind",
        f"length {min(len(mention.text) // 12, 3)}",
        f"assigned {is_assigned}",
        f"shape {_word_shape(mention.text)} {len(set(words))}",
        *(f"word {word}" for word in {*words[:2], *words[-1:]}),
        *(f"before {word}" for word in set(mention.before)),
        *(
            f"follows {' '.join(mention.before[-n:])}"
            for n in (1, 2)
            if n <= len(mention.before)
        ),
        *(
            f"after {word}"
            for word in set(_WORD_PATTERN.findall(right_context.lower())[:2])
        ),
    ]


def extract_evidence(text: str, span: Span) -> tuple[int, ...]:
    """Return every labeler's vote on a span, followed by its hashed feature buckets.

    Features are namespaced by kind. Base spans are never classified, so they have no features.
    """
    left_context = text[max(span.start - _CONTEXT_CHARACTERS, 0) : span.start]
    right_context = text[span.end : span.end + _CONTEXT_CHARACTERS]
    preceding_words = _WORD_PATTERN.findall(left_context.lower())[-_CONTEXT_WORDS:]
    mention = Mention(span.kind, text[span.start : span.end], preceding_words)
    features = (
        [] if span.is_base else _extract_features(mention, left_context, right_context)
    )
    buckets = (
        1 + crc32(f"{span.kind} {feature}".encode()) % (N_BUCKETS - 1)
        for feature in features
    )
    return (
        *(labeler(mention) for labeler in LABELERS),
        *sorted(buckets),
        *[NO_TRAIT] * (N_TRAITS - len(features)),
    )
