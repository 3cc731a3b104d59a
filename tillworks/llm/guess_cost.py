"""Estimate password strength as the number of guesses a pattern-aware attacker needs (Wheeler, 2016).

A value is segmented into dictionary words, dates, repeats, keyboard walks and brute-force spans. Dynamic
programming finds the minimum-cost segmentation. Costs are in bits: log2 of the number of guesses.
"""

import heapq
import math
import re
import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import pairwise
from operator import attrgetter
from typing import NamedTuple

# Common passwords and placeholders, ordered from most to least likely.
COMMON_WORDS = """
    password admin root test secret changeme default example welcome letmein login guest user pass
    token key api your my the here value none null true false todo dummy sample placeholder redacted
    hidden string insert enter replace master hello love iloveyou monkey dragon football baseball
    sunshine princess shadow superman trustno1 hunter freedom whatever spring summer autumn winter
""".split()

# Leetspeak substitutions and the letters they replace.
LEET_SUBSTITUTIONS = "@4", "3", "1!", "0", "$5", "7"
LEET_LETTERS = "a", "e", "i", "o", "s", "t"

# US keyboard layout. Each row is (unshifted keys, shifted keys, offset in half-key widths).
KEYBOARD = (
    ("`1234567890-=", "~!@#$%^&*()_+", 0),
    ("qwertyuiop[]\\", "QWERTYUIOP{}|", 3),
    ("asdfghjkl;'", 'ASDFGHJKL:"', 4),
    ("zxcvbnm,./", "ZXCVBNM<>?", 5),
)

# Per-segment overhead: guessing whether another segment follows and which of the five patterns it uses.
SEGMENT_BITS = math.log2(2 * 5)

# Maximum length of a word, walk or repeated unit. Keeps the runtime linear in the input length.
MAX_PATTERN_LENGTH = 32

_NUM_YEARS = 200
_DAY = r"(?:[12]\d|3[01]|0?[1-9])"
_MONTH = r"(?:1[0-2]|0?[1-9])"
_YEAR = r"(?:19|20)?\d\d"
_DATE_ORDERS = ((_DAY, _MONTH, _YEAR), (_MONTH, _DAY, _YEAR), (_YEAR, _MONTH, _DAY))
_DATE_PATTERNS = [
    re.compile(rf"{first}([-./_]?){second}\1{third}")
    for first, second, third in _DATE_ORDERS
]
_REPEAT_PATTERNS = [
    re.compile(rf"(.{{1,{MAX_PATTERN_LENGTH}}}{lazy})\1++", re.DOTALL)
    for lazy in ("?", "")
]
_ALPHABETS = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.punctuation + " ",
)
_OTHER_ALPHABET_SIZE = 100
_LEET_TO_LETTER = {
    symbol: letter
    for symbols, letter in zip(LEET_SUBSTITUTIONS, LEET_LETTERS)
    for symbol in symbols
}
_KEYBOARD_POSITIONS = {
    character: (row, offset + 2 * column, shifted)
    for row, (*layers, offset) in enumerate(KEYBOARD)
    for shifted, layer in enumerate(layers)
    for column, character in enumerate(layer)
}
# Model the alphabet as a single-row keyboard so that sequences like "abc" match as walks.
_ALPHABET_POSITIONS = {
    character: (0, 2 * column, shifted)
    for shifted, layer in enumerate(_ALPHABETS[:2])
    for column, character in enumerate(layer)
}
_NEIGHBOUR_OFFSETS = {(0, -2), (0, 2), (-1, -1), (-1, 1), (1, -1), (1, 1)}


class Segment(NamedTuple):
    """A span of a value, the pattern it matches, and its cost under that pattern."""

    start: int
    end: int
    pattern: str
    bits: float


class _Cut(NamedTuple):
    """A segmentation of the prefix up to ``end``: its ``last`` segment and a backpointer, ``earlier``."""

    bits: float
    end: int
    last: Segment | None
    earlier: "_Cut | None"

    def extended(self, segment: Segment) -> "_Cut":
        return _Cut(self.bits + segment.bits + SEGMENT_BITS, segment.end, segment, self)


def total_bits(segments: Sequence[Segment]) -> float:
    """Return the total cost of a segmentation, including per-segment overhead."""
    return sum(segment.bits + SEGMENT_BITS for segment in segments)


def character_bits(value: str) -> float:
    """Return the brute-force cost per character, based on the character classes in ``value``."""
    distinct_chars = set(value)
    charset_size = sum(
        len(alphabet)
        for alphabet in _ALPHABETS
        if distinct_chars.intersection(alphabet)
    )
    return math.log2(
        max(
            1,
            charset_size
            + _OTHER_ALPHABET_SIZE * bool(distinct_chars.difference(*_ALPHABETS)),
        )
    )


class GuessCostEstimator:
    """Estimates guess cost using a ranked dictionary of ``COMMON_WORDS`` followed by ``words``."""

    def __init__(self, words: Sequence[str] = ()):
        self._words = [*COMMON_WORDS, *words]

    def cheapest(self, value: str) -> list[Segment]:
        """Return the segmentation of ``value`` that minimizes :func:`total_bits`."""
        bits_per_char = character_bits(value)
        matches = self.matches(value)
        next_match = next(matches, None)
        # Keep only the segmentations that can still be extended, to limit memory use on long values.
        best = span_prefix = _Cut(0.0, 0, None, None)
        candidates_by_end = defaultdict(list)
        for end in range(1, len(value) + 1):
            while next_match and next_match.start == best.end:
                candidates_by_end[next_match.end].append(best.extended(next_match))
                next_match = next(matches, None)
            # Brute-force cost is constant per character, so only the best span start needs tracking.
            if (
                best.bits
                < span_prefix.bits + (best.end - span_prefix.end) * bits_per_char
            ):
                span_prefix = best
            span = Segment(
                span_prefix.end,
                end,
                "brute_force",
                (end - span_prefix.end) * bits_per_char,
            )
            best = min(
                [span_prefix.extended(span), *candidates_by_end.pop(end, ())],
                key=attrgetter("bits"),
            )

        segments = []
        while best.last:
            segments.append(best.last)
            best = best.earlier
        return segments[::-1]

    def matches(self, value: str) -> Iterator[Segment]:
        """Return all pattern matches in ``value``, ordered by start offset. Matches may overlap."""
        walks = (
            _find_keyboard_walks(value, layout)
            for layout in (_KEYBOARD_POSITIONS, _ALPHABET_POSITIONS)
        )
        repeats = (self._repeats(value, pattern) for pattern in _REPEAT_PATTERNS)
        match_iterators = (
            self._dictionary_words(value),
            _find_dates(value),
            *repeats,
            *walks,
        )
        return heapq.merge(*match_iterators, key=attrgetter("start"))

    @cached_property
    def _ranks(self) -> dict[str, int]:
        """Mapping of normalized words to their ranks. Prefixes that are not words map to 0."""
        normalized = [
            "".join(map(_normalize_character, word))
            for word in self._words
            if len(word) <= MAX_PATTERN_LENGTH
        ]
        prefixes = {
            word[:length]: 0 for word in normalized for length in range(len(word))
        }
        return prefixes | {
            word: rank for rank, word in reversed(list(enumerate(normalized, 1)))
        }

    def _dictionary_words(self, value: str) -> Iterator[Segment]:
        normalized = "".join(map(_normalize_character, value))
        for start in range(len(value)):
            end = start + 1
            while (
                end <= len(value)
                and (rank := self._ranks.get(normalized[start:end])) is not None
            ):
                if rank:
                    yield Segment(
                        start,
                        end,
                        "word",
                        math.log2(rank) + _variation_bits(value[start:end]),
                    )
                end += 1

    def _repeats(self, value: str, pattern: re.Pattern) -> Iterator[Segment]:
        bits_by_unit = {}
        for match in pattern.finditer(value):
            full_match, unit = match.group(0, 1)
            if unit not in bits_by_unit:
                bits_by_unit[unit] = total_bits(self.cheapest(unit)) - SEGMENT_BITS
            yield Segment(
                *match.span(),
                "repeat",
                bits_by_unit[unit] + math.log2(len(full_match) // len(unit)),
            )


def _normalize_character(character: str) -> str:
    return _LEET_TO_LETTER.get(character) or character.lower()[0]


def _variation_bits(word: str) -> float:
    """Return the capitalization cost plus one bit per leetspeak substitution."""
    num_uppercase = sum(map(str.isupper, word))
    has_common_casing = word.isupper() or (num_uppercase == 1 and word[0].isupper())
    case_bits = (
        1 if has_common_casing else math.log2(math.comb(len(word), num_uppercase))
    )
    return case_bits + sum(character in _LEET_TO_LETTER for character in word)


def _find_dates(value: str) -> Iterator[Segment]:
    for match in re.finditer(r"(?=(\d[-./_\d]{3,9}))", value):
        for length in range(4, len(match[1]) + 1):
            candidate, span = match[1][:length], (match.start(), match.start() + length)
            if re.fullmatch(r"(?:19|20)\d\d", candidate):
                yield Segment(*span, "date", math.log2(_NUM_YEARS))
            elif any(pattern.fullmatch(candidate) for pattern in _DATE_PATTERNS):
                yield Segment(
                    *span,
                    "date",
                    math.log2(_NUM_YEARS * 366 * (1 if candidate.isdigit() else 4)),
                )


def _find_keyboard_walks(
    value: str, layout: dict[str, tuple[int, int, int]]
) -> Iterator[Segment]:
    """Yield runs of three or more adjacent keys. Each change of direction or shift state adds cost."""
    for start in range(len(value) - 2):
        bits, direction = math.log2(len(layout)), None
        keys = map(layout.get, value[start : start + MAX_PATTERN_LENGTH])
        for length, (key, next_key) in enumerate(pairwise(keys), 2):
            step = key and next_key and (next_key[0] - key[0], next_key[1] - key[1])
            if step not in _NEIGHBOUR_OFFSETS:
                break
            bits += (step != direction) * math.log2(len(_NEIGHBOUR_OFFSETS)) + (
                key[2] != next_key[2]
            )
            direction = step
            if length > 2:
                yield Segment(start, start + length, "walk", bits + math.log2(length))
