"""Candidate PII span extraction, and the regex, gazetteer and context labeling functions that vote on the spans.

A labeling function returns 1 for PII, -1 for not PII, and 0 to abstain. Individual functions may be noisy.
"""

import ipaddress
import re
from collections.abc import Iterator
from typing import NamedTuple

STRICT_KINDS = ("email", "ip", "card", "phone")
PII_KINDS = (*STRICT_KINDS, "national_id", "iban", "birth_date", "address", "name")
_CONTEXT_CHARS = 32


class Candidate(NamedTuple):
    kind: str
    start: int
    end: int
    certain: bool
    value: str
    before: str
    after: str


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)[::-1]
    luhn_terms = (
        sum(divmod(int(digit) << index % 2, 10)) for index, digit in enumerate(digits)
    )
    return 12 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


def _is_ip(value: str) -> bool:
    if ":" not in value:
        return all(
            len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
            for octet in value.split(".")
        )
    try:
        return not ipaddress.IPv6Address(value).is_unspecified
    except ValueError:
        return False


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


_VALIDATORS = {
    "ip": _is_ip,
    "card": _is_card,
    "phone": lambda value: 9 <= len(_extract_digits(value)) <= 15,
    "national_id": lambda value: not re.match("000|666|9|....00|.*0000$", value),
    "iban": _is_iban,
}

_EMAIL_PATTERN = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The lookbehinds are only an optimization: they stop the search from restarting at each character of a long run.
_NEXT_EMAIL_PATTERN = re.compile(r"(?<![A-Za-z0-9._%+-])" + _EMAIL_PATTERN.pattern)
_STRICT_NUMBER_PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

_STREET_TYPES = (
    "street st road rd avenue ave lane drive boulevard way court place square".split()
)
_MONTHS = "January|February|March|April|May|June|July|August|September|October|November|December"
_CAPITAL = "[A-ZÀ-ÖØ-Þ]"
_LOWER = "[a-zß-öø-ÿ]{1,24}"
_LOOSE_NUMBER_PATTERNS = {
    kind: re.compile(rf"(?<!\w)(?:{pattern})(?!\w)", re.ASCII)
    for kind, pattern in {
        "ip": r"\d{1,3}(?:\.\d{1,3}){3}|[0-9a-fA-F]{4}(?::[0-9a-fA-F]{0,4}){2,7}",
        "card": r"\d{13,19}|\d{4}(?:[ .-]\d{4}){3}",
        "phone": r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{3}[ .-])\d{3,4}[ .-]\d{4}|0\d(?:[ .]\d\d){4}",
        "national_id": r"\d{3}-\d\d-\d{4}",
        "iban": r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){3,7}(?: ?\d{1,3})?",
        "birth_date": rf"\d{{4}}-\d\d-\d\d|(?:\d\d?[./]\d\d?[./]|\d\d? (?:{_MONTHS}) |(?:{_MONTHS}) \d\d?, )\d{{4}}",
        "address": rf"\d{{1,5}} (?:{_CAPITAL}{_LOWER} ){{1,3}}(?:{'|'.join(_STREET_TYPES).title()})",
    }.items()
}
_OBFUSCATED_AT_PATTERN = re.compile(r"[\[(]at[\])]")
_OBFUSCATED_EMAIL_PATTERN = re.compile(
    r"\b[\w.]{1,64} ?[\[(]at[\])] ?[\w-]{1,63}(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]{1,63})+"
)
# Match the second word in a lookahead so that it can also start a candidate.
_NAME_PATTERN = re.compile(
    rf"{_CAPITAL}(?<!\w.){_LOWER}(?=((?: {_CAPITAL}\.)? {_CAPITAL}{_LOWER})\b)"
)


def _find_strict_spans(text: str, has_digit: bool) -> Iterator[tuple[str, int, int]]:
    match = "@" in text and _NEXT_EMAIL_PATTERN.search(text)
    while match:
        yield "email", *match.span()
        match = _EMAIL_PATTERN.match(text, match.end()) or _NEXT_EMAIL_PATTERN.search(
            text, match.end()
        )
    if has_digit:
        for kind, pattern in _STRICT_NUMBER_PATTERNS.items():
            yield from (
                (kind, *match.span())
                for match in pattern.finditer(text)
                if _VALIDATORS[kind](match[0])
            )


def _find_loose_spans(text: str, has_digit: bool) -> Iterator[tuple[str, int, int]]:
    if has_digit:
        for kind, pattern in _LOOSE_NUMBER_PATTERNS.items():
            yield from ((kind, *match.span()) for match in pattern.finditer(text))
    if _OBFUSCATED_AT_PATTERN.search(text):
        yield from (
            ("email", *match.span())
            for match in _OBFUSCATED_EMAIL_PATTERN.finditer(text)
        )
    yield from (
        ("name", match.start(), match.end(1)) for match in _NAME_PATTERN.finditer(text)
    )


def find_candidates(text: str) -> Iterator[Candidate]:
    """Yield validated matches of the four strict formats, marked `certain`, followed by all loose matches."""
    has_digit = any(digit in text for digit in "0123456789")
    spans = dict.fromkeys(_find_strict_spans(text, has_digit), True)
    for span in _find_loose_spans(text, has_digit):
        spans.setdefault(span, False)
    for (kind, start, end), certain in spans.items():
        before = text[max(0, start - _CONTEXT_CHARS) : start]
        yield Candidate(
            kind,
            start,
            end,
            certain,
            text[start:end],
            before,
            text[end : end + _CONTEXT_CHARS],
        )


# Gazetteers for English, German, French and Spanish texts.
_GIVEN_NAMES = """
    james john robert michael william david richard joseph thomas daniel paul peter mark mary patricia jennifer
    linda elizabeth susan sarah emma anna laura jane alice hans klaus jürgen stefan ursula sabine jean pierre
    michel marie sophie camille josé juan carlos antonio luis maría maria carmen ana lucía mohammed wei priya
""".split()
_SURNAMES = """
    smith johnson williams brown jones miller davis wilson taylor anderson moore jackson lee clark müller schmidt
    schneider fischer weber meyer wagner martin bernard dubois durand moreau garcía garcia rodríguez martínez
    lópez gonzález pérez sánchez wang chen kim nguyen singh patel khan
""".split()
_NAME_STOPWORDS = frozenset("""
    the a an of and to in is it that this for on with as at by from or be are was der die das und ein eine von
    le la les des du et un une el los las en y que mr mrs ms dr dear new north south east west united saint san
    city county river street road avenue university college company group bank hotel museum park
    """.split())
_KNOWN_PREFIX_PATTERNS = {
    "name": re.compile(f"(?:{'|'.join(_GIVEN_NAMES)}) ", re.IGNORECASE),
    "email": re.compile(rf"(?:{'|'.join(_GIVEN_NAMES)})\b", re.IGNORECASE),
    # Common calling codes, and countries that issue IBANs.
    "phone": re.compile(r"\+(?:1|33|34|39|41|43|44|49|52|55|61|81|86|91)"),
    "iban": re.compile("AT|BE|CH|DE|ES|FR|GB|IE|IT|NL|PL|PT"),
}
_CARD_NETWORK_PATTERN = re.compile("4|5[1-5]|2[2-7]|3[4-8]|6011|62|65")
_KNOWN_SUFFIXES = {
    "name": _SURNAMES,
    "address": _STREET_TYPES,
    "email": "com org net edu gov io de fr es uk".split(),
}

_COMMON_FORMAT_PATTERNS = {
    "email": re.compile(r".*[.\]) ][A-Za-z]{2,6}"),
    "card": re.compile(r"\d{4}([ .-])\d{4}\1\d{4}\1\d{4}"),
    "phone": re.compile(r"[+(].*|\d{3}-\d{3}-\d{4}"),
}
_CUE_PATTERNS = {
    kind: re.compile(rf"\b(?:{cues})\b{gap}\Z", re.IGNORECASE)
    for kind, cues, gap in (
        ("email", "e-?mail|mail|contact|write|courriel|correo", r"\D*"),
        ("ip", "ip|ipv6|host|client|login", r"\D*"),
        ("card", "card|visa|mastercard|amex|karte|carte|tarjeta", r"\D*"),
        ("phone", "phone|tel|call|mobile|fax|telefon|téléphone|teléfono", r"\D*"),
        ("national_id", "ssn|social security|tax id", r"\D*"),
        ("iban", "iban|account|konto|compte|cuenta", r"\D*"),
        ("birth_date", "born|birth|birthday|dob|geboren|née?|nacid[oa]", r"\D*"),
        ("address", "lives?|address|resides?|ship to", r"\D*"),
        (
            "name",
            "mr|mrs|ms|dr|prof|herr|frau|mme|sr|sra|dear|name is|name|patient|signed",
            "[.:]? ",
        ),
    )
}
_NEGATIVE_CUE_PATTERN = re.compile(
    r"\b(?:version|release|build|order|invoice|isbn|serial|sku|part|ref|tracking|published|updated)\b\D{0,12}\Z",
    re.IGNORECASE,
)


def passes_validation(span: Candidate) -> int:
    """Vote using the span's validator. Abstain on phone numbers with no calling code, as the regex checks length."""
    if (
        span.kind not in _VALIDATORS
        or span.kind == "phone"
        and not span.value.startswith("+")
    ):
        return 0
    return 1 if _VALIDATORS[span.kind](span.value) else -1


def usual_layout(span: Candidate) -> int:
    return int(
        span.kind in _COMMON_FORMAT_PATTERNS
        and bool(_COMMON_FORMAT_PATTERNS[span.kind].fullmatch(span.value))
    )


def filler_digits(span: Candidate) -> int:
    digits = _extract_digits(span.value)
    return -(
        len(digits) >= 9 and (len(set(digits)) == 1 or digits in "01234567890123456789")
    )


def known_start(span: Candidate) -> int:
    return int(
        span.kind in _KNOWN_PREFIX_PATTERNS
        and bool(_KNOWN_PREFIX_PATTERNS[span.kind].match(span.value))
    )


def unknown_card_network(span: Candidate) -> int:
    return -(span.kind == "card" and not _CARD_NETWORK_PATTERN.match(span.value))


def known_end(span: Candidate) -> int:
    return int(
        re.split(r"\W", span.value.lower())[-1] in _KNOWN_SUFFIXES.get(span.kind, ())
    )


def ordinary_word(span: Candidate) -> int:
    return -(
        span.kind == "name"
        and not _NAME_STOPWORDS.isdisjoint(span.value.lower().split())
    )


def cue_before(span: Candidate) -> int:
    return (
        1
        if _CUE_PATTERNS[span.kind].search(span.before)
        else -bool(_NEGATIVE_CUE_PATTERN.search(span.before))
    )


def inside_longer_token(span: Candidate) -> int:
    return -bool(
        re.search(r"\w[./_-]\Z", span.before) or re.match(r"[./_-]\d", span.after)
    )


REGEX_LABELERS = (passes_validation, usual_layout, filler_digits)
GAZETTEER_LABELERS = (known_start, known_end, unknown_card_network, ordinary_word)
CONTEXT_LABELERS = (cue_before, inside_longer_token)
LABELERS = (*REGEX_LABELERS, *GAZETTEER_LABELERS, *CONTEXT_LABELERS)
