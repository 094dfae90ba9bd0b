"""Estimate the number of guesses needed to crack a password by an attacker who knows common password patterns.

Based on Wheeler, "zxcvbn: Low-Budget Password Strength Estimation" (USENIX Security 2016). Substrings are matched
as dictionary words, dates, repeats or keyboard walks, with brute force as the fallback, and dynamic programming
finds the minimum-cost segmentation. All costs are base-10 logarithms of the number of guesses.
"""

import re
import string
from collections.abc import Iterator, Sequence
from math import inf, log10
from typing import NamedTuple

# Common passwords and password fragments, in descending order of frequency.
COMMON_PASSWORDS = """
    password qwerty iloveyou admin welcome monkey login dragon letmein football master sunshine princess
    baseball shadow superman michael trustno starwars freedom whatever hello charlie jordan hunter secret love
    pass root test user guest summer winter spring autumn batman soccer hockey killer george andrew jessica
    daniel thomas robert jennifer ashley nicole pepper ginger cookie cheese orange banana purple silver golden
    flower tiger angel computer internet access mustang ranger buster harley matrix ninja lucky happy money
    correct horse battery staple blue red green black star moon music house family god dog cat
""".split()

# US keyboard layout, unshifted and shifted. Each row is offset half a key to the right of the row above.
_KEY_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
_SHIFTED_ROWS = ("!@#$%^&*()_+", "QWERTYUIOP{}", 'ASDFGHJKL:"', "ZXCVBNM<>?")
_KEY_POSITIONS = {
    key: (y, x)
    for rows in (_KEY_ROWS, _SHIFTED_ROWS)
    for y, row in enumerate(rows)
    for x, key in enumerate(row)
}
_SHIFTED_KEYS = frozenset("".join(_SHIFTED_ROWS))
_ADJACENT_KEY_OFFSETS = frozenset({(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)})

_UNLEET_TABLE = str.maketrans(
    string.ascii_uppercase + "@4310$57", string.ascii_lowercase + "aaeiosst"
)
_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_MONTH = "(?:0[1-9]|1[0-2])"
_YEAR = "(?:19|20)?[0-9]{2}"
_DATE_PATTERN = re.compile(
    rf"(?:19|20)[0-9]{{2}}|{_DAY}([-./]?){_MONTH}\1{_YEAR}|{_MONTH}([-./]?){_DAY}\2{_YEAR}"
    rf"|{_YEAR}([-./]?){_MONTH}\3{_DAY}"
)

# Each segment after the first adds the cost of choosing among the five pattern types.
JOIN_COST = log10(5)
_SHIFT_COST = log10(2)


class Segment(NamedTuple):
    pattern: str
    start: int
    end: int
    cost: float


def brute_force_cost(character: str) -> float:
    if not character.isascii():
        return 2.0
    return log10(10 if character.isdigit() else 26 if character.isalpha() else 33)


def _match_dates(value: str, start: int) -> Iterator[Segment]:
    if value[start].isdigit():
        for end in range(start + 4, min(start + 10, len(value)) + 1, 2):
            if match := _DATE_PATTERN.fullmatch(value, start, end):
                guesses_per_year = (
                    1 if end - start == 4 else 366 * (4 if any(match.groups()) else 1)
                )
                yield Segment("date", start, end, log10(100 * guesses_per_year))


def _match_keyboard_walks(value: str, start: int) -> Iterator[Segment]:
    """Yield keyboard walks from `start`. The cost covers the first key, length, direction of each turn and shift use."""
    turns = 0
    direction = None
    shifted = value[start] in _SHIFTED_KEYS
    for index in range(start + 1, len(value)):
        prev_pos = _KEY_POSITIONS.get(value[index - 1])
        curr_pos = _KEY_POSITIONS.get(value[index])
        offset = (
            prev_pos
            and curr_pos
            and (curr_pos[0] - prev_pos[0], curr_pos[1] - prev_pos[1])
        )
        if offset not in _ADJACENT_KEY_OFFSETS:
            return
        turns = turns + (offset != direction)
        direction = offset
        shifted = shifted or value[index] in _SHIFTED_KEYS
        if (length := index + 1 - start) >= 3:
            cost = (
                log10(len(_KEY_POSITIONS) / 2 * length)
                + turns * log10(len(_ADJACENT_KEY_OFFSETS))
                + shifted * _SHIFT_COST
            )
            yield Segment("keyboard", start, index + 1, cost)


def _advance(
    walks: list[Iterator[Segment]], prefix_costs: list[float]
) -> dict[Segment, Iterator[Segment]]:
    """Advance the keyboard walks, oldest first, to the same next key and prune those that can no longer be optimal.

    From that key on, all walks incur the same turn costs, and an older walk's extra length and shift cost only shrinks.
    """

    def total_cost(segment: Segment) -> float:
        return prefix_costs[segment.start] + segment.cost

    def cost_without_length(segment: Segment) -> float:
        return total_cost(segment) - log10(segment.end - segment.start)

    candidates: list[tuple[Segment, Iterator[Segment]]] = []
    for walk in walks:
        if (segment := next(walk, None)) and (
            not candidates or total_cost(segment) < total_cost(candidates[-1][0])
        ):
            while candidates and cost_without_length(
                candidates[-1][0]
            ) - _SHIFT_COST >= cost_without_length(segment):
                candidates.pop()
            candidates.append((segment, walk))
    return dict(candidates)


def _common_prefix_length(text: str, left_start: int, right_start: int) -> int:
    """Return the length of the longest common prefix of `text[left_start:]` and `text[right_start:]`."""
    length, step = 0, 1
    while step:
        if text.startswith(
            text[left_start + length : left_start + length + step], right_start + length
        ):
            length, step = length + step, 2 * step
        else:
            step //= 2
    return length


def _find_periodic_runs(value: str) -> list[list[tuple[int, int]]]:
    """Return, per position, the (period, run end) of each primitive (non-periodic) unit that repeats from there.

    Every run includes a multiple of its period before its last repetition, so only those positions are checked.
    """
    runs = [[] for _ in value]
    reversed_value = value[::-1]
    for period in range(1, len(value) // 2 + 1):
        end = 0
        for position in range(0, len(value) - period, period):
            if position + period < end or value[position] != value[position + period]:
                continue
            if any(
                period % shorter_period == 0 and position + period <= run_end
                for shorter_period, run_end in runs[position]
            ):
                continue
            run_start = position - _common_prefix_length(
                reversed_value, len(value) - position - period, len(value) - position
            )
            end = (
                position
                + period
                + _common_prefix_length(value, position, position + period)
            )
            for start in range(run_start, end - 2 * period + 1):
                runs[start].append((period, end))
    return runs


class GuessModel:
    """Cost model for an attacker who tries the dictionary `words` in the given order."""

    def __init__(self, words: Sequence[str] = COMMON_PASSWORDS) -> None:
        normalized_words = dict.fromkeys(
            word.translate(_UNLEET_TABLE) for word in words
        )
        self.ranks = {word: rank for rank, word in enumerate(normalized_words, 1)}
        self.prefixes = {
            word[:length]
            for word in normalized_words
            for length in range(1, len(word) + 1)
        }

    def patterns_at(self, value: str, start: int) -> Iterator[Segment]:
        """Yield every word, date, repeat and keyboard walk that begins at `start`."""
        for matcher in (self._words, _match_dates, _match_keyboard_walks):
            yield from matcher(value, start)
        yield from self._repeats(value, start, _find_periodic_runs(value)[start], {})

    def _words(self, value: str, start: int) -> Iterator[Segment]:
        """Yield dictionary matches. Guesses are the rank, doubled per uppercase or leet character, or once if all caps."""
        for end in range(start + 1, len(value) + 1):
            token = value[start:end]
            if (word := token.translate(_UNLEET_TABLE)) not in self.prefixes:
                return
            if word in self.ranks:
                substitutions = (
                    1
                    if word != token == word.upper()
                    else sum(map(str.__ne__, token, word))
                )
                yield Segment(
                    "word", start, end, log10(self.ranks[word] * 2**substitutions)
                )

    def _repeats(
        self,
        value: str,
        start: int,
        runs: list[tuple[int, int]],
        unit_costs: dict[str, float],
    ) -> Iterator[Segment]:
        """Yield repeat matches. The cost covers the primitive unit and the repeat count.

        A match either consumes all repetitions or leaves the last one for the next segment.
        """
        for period, end in runs:
            unit = value[start : start + period]
            max_repeats = (end - start) // period
            if unit not in unit_costs:
                unit_costs[unit] = (
                    brute_force_cost(unit)
                    if period == 1
                    else self._cheapest(unit, unit_costs)[0]
                )
            for n_repeats in range(max(2, max_repeats - 1), max_repeats + 1):
                yield Segment(
                    "repeat",
                    start,
                    start + n_repeats * period,
                    unit_costs[unit] + log10(n_repeats),
                )

    def cheapest(self, value: str) -> tuple[float, list[Segment]]:
        """Return the minimum total cost of `value` and its segmentation, or `(0.0, [])` for an empty value."""
        return self._cheapest(value, {})

    def _cheapest(
        self, value: str, unit_costs: dict[str, float]
    ) -> tuple[float, list[Segment]]:
        # `prefix_costs[i]` is the minimum cost of `value[:i]` plus the cost of appending another segment.
        prefix_costs = [0.0] + [inf] * len(value)
        backpointers = [None] * (len(value) + 1)
        brute_force = Segment("brute_force", 0, 0, 0.0)
        runs = _find_periodic_runs(value)
        walks = {}
        for position, character in enumerate(value):
            if (
                prefix_costs[position]
                < prefix_costs[brute_force.start] + brute_force.cost
            ):
                brute_force = Segment("brute_force", position, position, 0.0)
            brute_force = Segment(
                "brute_force",
                brute_force.start,
                position + 1,
                brute_force.cost + brute_force_cost(character),
            )
            repeats = self._repeats(value, position, runs[position], unit_costs)
            walks = _advance(
                [*walks.values(), _match_keyboard_walks(value, position)], prefix_costs
            )
            for segment in (
                *self._words(value, position),
                *_match_dates(value, position),
                *repeats,
                *walks,
                brute_force,
            ):
                if (
                    total_cost := prefix_costs[segment.start] + segment.cost + JOIN_COST
                ) < prefix_costs[segment.end]:
                    prefix_costs[segment.end], backpointers[segment.end] = (
                        total_cost,
                        segment,
                    )
        segments, end = [], len(value)
        while end:
            segments.append(backpointers[end])
            end = backpointers[end].start
        return max(prefix_costs[-1] - JOIN_COST, 0.0), segments[::-1]
