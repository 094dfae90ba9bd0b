"""Detect secrets in text and score their strength by the estimated number of guesses.

Matches of three fixed formats are always reported. Other values found in a credential context are split into
minimum-cost segments, which are used to distinguish passwords from masks, placeholders and ordinary prose.
"""

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from playmart.llm.blocks import Columns, add_computed_columns
from playmart.llm.guess_cost import COMMON_PASSWORDS, GuessModel, Segment

SECRET_PATTERNS = {
    "assign": re.compile(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        re.ASCII | re.IGNORECASE,
    ),
    "access": re.compile(r"(?P<value>AKIA[A-Z0-9]{16,})"),
    "hex": re.compile(r"(?P<value>[0-9a-f]{24,})"),
}
SECRET_KINDS = (*SECRET_PATTERNS, "credential")
MIN_VALUE_LENGTH = 6

_KEYWORD_PATTERN = "password|passwd|passphrase|passcode|passwort|kennwort|contraseña|mot de passe|pwd|secret|token|api[_-]?key"
_VALUE_PATTERN = r"""["']?(?P<value>[^\s"']*[^\s"'.,;)])"""
_CONTEXT_PATTERNS = tuple(
    re.compile(pattern, re.ASCII | re.IGNORECASE)
    for pattern in (
        rf"""(?:{_KEYWORD_PATTERN})["']?[ \t]*+(?:=>|:=|[:=])[ \t]*+{_VALUE_PATTERN}""",
        rf"(?P<prose>(?:{_KEYWORD_PATTERN}) (?:is|was|ist|est|es):? |\bbearer ){_VALUE_PATTERN}",
        rf"--(?:{_KEYWORD_PATTERN}) (?!-){_VALUE_PATTERN}",
        r"://[^\s/:@]++:(?P<value>[^\s/@]++)@",
    )
)
# Text that fails this prefilter cannot match any pattern above, so it is never converted to a Python string.
_PREFILTER_PATTERN = rf"(?i:{_KEYWORD_PATTERN}|bearer )|://|AKIA|[0-9a-f]{{24}}"

# Words used as placeholders for secrets in documentation and templates.
PLACEHOLDER_WORDS = """
    your my the here example sample dummy placeholder redacted hidden changeme insert enter value string key
    api token none null true false empty required optional invalid expired missing todo
""".split()
_PLACEHOLDER_TOKENS = frozenset([*PLACEHOLDER_WORDS, "password", "secret", ""])

_SCHEMA = """secrets array<struct<
    kind string, start long, end long, log10_guesses double, weak boolean, patterns array<string>>>"""


def _format_matches(text: str) -> Iterator[tuple[str, re.Match]]:
    for kind, pattern in SECRET_PATTERNS.items():
        yield from (
            (kind, match)
            for match in pattern.finditer(text)
            if len(match["value"]) >= MIN_VALUE_LENGTH
        )


def _is_secret(value: str, segments: list[Segment], in_prose: bool) -> bool:
    """Return False for masks, placeholders, and word-like values in prose that have a brute-force segment."""
    parts = [
        value[segment.start : segment.end].lower().strip("_-") for segment in segments
    ]
    if value.startswith(("${", "{{", "<", "%(")) or all(
        p in _PLACEHOLDER_TOKENS or len(set(p)) == 1 < len(p) for p in parts
    ):
        return False
    is_word_like = value.replace("-", "").isalpha() and value[1:].islower()
    return not (
        in_prose
        and is_word_like
        and any(segment.pattern == "brute_force" for segment in segments)
    )


def find_secrets_in_text(
    text: str, model: GuessModel, weak_threshold: float
) -> list[tuple]:
    """Return the secrets detected in a single text. See `find_secrets` for the output format."""
    secrets, covered = [], bytearray(len(text))

    def add_secret(
        kind: str, start: int, end: int, cost: float, segments: list[Segment]
    ) -> None:
        secrets.append(
            (
                kind,
                start,
                end,
                cost,
                cost < weak_threshold,
                [segment.pattern for segment in segments],
            )
        )
        covered[start:end] = b"\1" * (end - start)

    for kind, match in _format_matches(text):
        add_secret(kind, *match.span(), *model.cheapest(match["value"]))
    for match in (
        match for pattern in _CONTEXT_PATTERNS for match in pattern.finditer(text)
    ):
        start, end = match.span("value")
        if end - start >= MIN_VALUE_LENGTH and not all(covered[start:end]):
            cost, segments = model.cheapest(match["value"])
            if _is_secret(match["value"], segments, "prose" in match.groupdict()):
                add_secret("credential", start, end, cost, segments)
    return sorted(
        secrets, key=lambda secret: (secret[1], SECRET_KINDS.index(secret[0]))
    )


def find_secrets(
    docs: DataFrame,
    wordlist: Sequence[str] = COMMON_PASSWORDS,
    weak_threshold: float = 10.0,
    keep_text: bool = True,
) -> DataFrame:
    """Add a `secrets` column of spans detected in the full text, sorted by start offset, then `SECRET_KINDS` order.

    Offsets are in code points and the end is exclusive. Fixed-format spans cover the whole match, while
    `credential` spans cover only the value. Each span includes `log10_guesses` for an attacker who knows
    `wordlist`, a `weak` flag set when that is below `weak_threshold`, and the `patterns` of its segments.
    The secret value itself is not included.

    Rows are scanned independently without a shuffle, so ids may be null or duplicated. Null or empty text
    yields no secrets, an existing `secrets` column is replaced, and empty input produces empty output.
    """
    model = GuessModel([*wordlist, *PLACEHOLDER_WORDS])

    def scan_block(column: pa.Array) -> Columns:
        texts = zip(
            column,
            pc.match_substring_regex(column, _PREFILTER_PATTERN).to_pylist(),
            strict=True,
        )
        return {
            "secrets": [
                (
                    find_secrets_in_text(text.as_py(), model, weak_threshold)
                    if is_candidate
                    else []
                )
                for text, is_candidate in texts
            ]
        }

    return add_computed_columns(docs, scan_block, _SCHEMA, keep_input=keep_text)
