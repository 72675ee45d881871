"""Restore words obfuscated with character substitutions, spacing or repeated letters.

The observed text is modelled as the output of a noisy channel. Each candidate decoding is a path through a lattice,
scored as the channel cost of the obfuscations it assumes plus the language model cost of its characters. The Viterbi
algorithm finds the lowest-cost path. The unchanged word is always a path, so numbers and ordinary words are preserved.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import accumulate, groupby

import numpy as np

from shopstrata.llm import characters as chars
from shopstrata.llm.arrays import concat_ranges, find_true_runs
from shopstrata.llm.character_model import (
    NUM_CONTEXTS,
    NGRAM_ORDER,
    SPACE,
    NUM_SYMBOLS,
    ngrams_ending_at,
    symbol_of,
    to_symbols,
)
from shopstrata.llm.characters import roll_left, roll_right

# Maps each substitute character to the letters it may represent: digits and symbols first, then Cyrillic and Greek
# homoglyphs of Latin letters.
CHARACTER_SUBSTITUTIONS = {
    **{
        "0": "o",
        "1": "il",
        "2": "z",
        "3": "e",
        "4": "a",
        "5": "s",
        "6": "gb",
        "7": "t",
        "8": "b",
        "9": "g",
    },
    **{"@": "a", "$": "s", "€": "e", "!": "il", "|": "il", "+": "t", "*": "aeiou"},
    **{
        "а": "a",
        "с": "c",
        "е": "e",
        "і": "i",
        "к": "k",
        "о": "o",
        "р": "p",
        "ѕ": "s",
        "х": "x",
        "у": "y",
    },
    **{"α": "a", "ε": "e", "ι": "i", "κ": "k", "ο": "o", "ρ": "p", "τ": "t", "υ": "u"},
}
# These can also trail ordinary words, so they count as substitutes only when another character follows.
TRAILING_SYMBOLS = "!|+*"
# The letters of a word may be separated by up to ``WIDEST_GAP`` of these characters.
SEPARATORS, WIDEST_GAP = " .-_*/", 3

# Channel costs, in nats, of a substitution, a separator inside a word and a run of a repeated letter.
STAND_IN_COST = 2.0
SEPARATOR_COST = 1.0
REPEAT_COST = 6.0
# Ordinary adjacent words often score slightly better merged, so removing a gap next to a longer fragment costs more.
SPLIT_COST = 6.0

# Longer spans, such as encoded data, rarely recur and would make the decoding cache's memory use unbounded.
_MAX_CACHED_LENGTH = 64

# Soft hyphen and zero-width characters.
_INVISIBLE = re.compile("[\u00ad\u200b-\u200d\u2060\ufeff]")
_GAP = f"[{re.escape(SEPARATORS)}]"
_LONGER_PIECE = r"[^\W_]{2}"
_SPLIT = re.compile(f"(?<={_LONGER_PIECE}){_GAP}|(?<!{_GAP}){_GAP}+(?={_LONGER_PIECE})")
_is_substitute = chars.CharacterTable(CHARACTER_SUBSTITUTIONS.__contains__)
_default_letter = chars.CharacterTable(
    lambda character: ord(CHARACTER_SUBSTITUTIONS.get(character, character)[0]),
    np.int32,
)
_is_trailing_symbol = chars.CharacterTable(TRAILING_SYMBOLS.__contains__)
_is_separator = chars.CharacterTable(SEPARATORS.__contains__)
_is_latin = chars.CharacterTable(
    lambda character: character.isalpha() and ord(character) < 0x250
)

DecodingCandidates = list[tuple[str, float]]


class Deobfuscator:
    def __init__(self, character_costs: np.ndarray):
        self._costs = character_costs
        self._remembered = lru_cache(maxsize=1 << 16)(self._viterbi)

    def restore(self, texts: Sequence[str]) -> list[str]:
        """Lowercase the texts and replace each potentially obfuscated span with its best decoding."""
        buffer = chars.CharacterBuffer(
            _INVISIBLE.sub("", chars.normalize_unicode(text)).lower() for text in texts
        )
        starts, ends = self._suspect_stretches(buffer.codes)
        contexts = ngrams_ending_at(buffer.codes, starts - 1) % NUM_CONTEXTS
        spans = zip(starts.tolist(), ends.tolist(), contexts.tolist())
        restored = []
        for cursor, next_text_start, num_spans in zip(
            buffer.starts, buffer.starts[1:], buffer.per_text(starts)
        ):
            pieces = []
            for _, (start, end, context) in zip(range(num_spans), spans):
                pieces += [
                    buffer.text[cursor:start],
                    self.decode(buffer.text[start:end], context),
                ]
                cursor = end
            restored.append(
                "".join([*pieces, buffer.text[cursor : next_text_start - 1]])
            )
        return restored

    def decode(self, span: str, context: int) -> str:
        """Return the lowest-cost decoding of a span preceded by ``context`` and followed by a space."""
        return (self._remembered if len(span) <= _MAX_CACHED_LENGTH else self._viterbi)(
            span, context
        )

    def _viterbi(self, span: str, context: int) -> str:
        costs = memoryview(self._costs)
        paths: dict[int, tuple[float, tuple]] = {context: (0.0, ())}
        for candidates in (*build_lattice(span), [(" ", 0.0)]):
            next_paths: dict[int, tuple[float, tuple]] = {}
            for candidate, channel_cost in candidates:
                symbols = list(map(symbol_of, candidate))
                for state, (cost, path) in paths.items():
                    cost += channel_cost
                    for symbol in symbols:
                        cost += costs[state * NUM_SYMBOLS + symbol]
                        state = (state * NUM_SYMBOLS + symbol) % NUM_CONTEXTS
                    if state not in next_paths or cost < next_paths[state][0]:
                        next_paths[state] = (cost, (candidate, path))
            paths = next_paths
        _, (_, path) = min(paths.values(), key=lambda scored_path: scored_path[0])
        pieces = []
        while path:
            candidate, path = path
            pieces.append(candidate)
        return "".join(reversed(pieces))

    def _suspect_stretches(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of potentially obfuscated spans.

        These are words with a substitution, an unlikely repeat or a separator between two letters, adjacent fragments
        that score clearly better as one word, and sequences of three or more separated characters.
        """
        latin = _is_latin(codes)
        substitute = _is_substitute(codes)
        separator = _is_separator(codes)
        repeat = codes == roll_right(codes)
        is_decorative_run = roll_left(repeat) & roll_left(repeat, 2)
        ends_word = roll_right(latin) & ~_is_trailing_symbol(codes) & ~is_decorative_run
        flagged = substitute & (roll_left(latin) | ends_word)
        letter = latin | flagged
        symbols = to_symbols(codes)
        symbols[flagged] = to_symbols(_default_letter(codes[flagged]))

        doubles = np.flatnonzero(latin & repeat)
        surprisal = np.max(
            [
                self._costs[ngrams_ending_at(codes, doubles + offset)]
                for offset in range(NGRAM_ORDER - 1)
            ],
            axis=0,
        )
        flagged[doubles[(surprisal > REPEAT_COST) | repeat[doubles - 1]]] = True

        word_char = (latin | substitute) & ~separator
        isolated = word_char & ~roll_right(word_char) & ~roll_left(word_char)
        starts, ends = find_true_runs(separator)
        is_gap = (ends - starts <= WIDEST_GAP) & isolated[starts - 1] & isolated[ends]
        before, after = starts[is_gap] - 1, ends[is_gap]
        has_letter = latin[before[:-1]] | latin[after[:-1]] | latin[after[1:]]
        flagged[after[:-1][(after[:-1] == before[1:]) & has_letter]] = True

        in_span = ~chars.is_space(codes)
        between_letters = (
            (ends - starts <= WIDEST_GAP) & letter[starts - 1] & letter[ends]
        )
        starts, ends = starts[between_letters], ends[between_letters]
        has_no_space = np.all(
            [
                in_span[np.minimum(starts + offset, ends)]
                for offset in range(WIDEST_GAP)
            ],
            axis=0,
        )
        is_split = has_no_space | (
            self._saved_by_joining(symbols, starts, ends) > SPLIT_COST
        )
        flagged[starts[is_split]] = True

        in_span[concat_ranges(starts[is_split], (ends - starts)[is_split])] = True
        in_span[concat_ranges(before, after - before)] = True
        starts, ends = find_true_runs(in_span)
        flagged_spans = np.unique(
            np.searchsorted(ends, np.flatnonzero(flagged), side="right")
        )
        return starts[flagged_spans], ends[flagged_spans]

    def _saved_by_joining(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the language model cost saved by removing each gap instead of replacing it with a space."""
        joined = sum(
            symbols.take(starts - 1 - offset, mode="clip") * NUM_SYMBOLS**offset
            for offset in range(NGRAM_ORDER - 1)
        )
        spaced = joined * NUM_SYMBOLS + SPACE
        savings = self._costs[spaced]
        for offset in range(NGRAM_ORDER - 1):
            symbol = symbols.take(ends + offset, mode="clip")
            spaced, joined = (
                ngram % NUM_CONTEXTS * NUM_SYMBOLS + symbol
                for ngram in (spaced, joined)
            )
            savings += self._costs[spaced] - self._costs[joined]
        return savings


def build_lattice(span: str) -> Iterator[DecodingCandidates]:
    """Yield the candidate decodings and their channel costs for each run of identical characters."""
    runs = ["".join(run) for _, run in groupby(span)]
    splits = {gap.start() for gap in _SPLIT.finditer(span)}
    for index, (run, start) in enumerate(
        zip(runs, accumulate(map(len, runs), initial=0))
    ):
        character, is_last = run[0], index == len(runs) - 1
        letters = [(character, 0.0)] if character.isalpha() else []
        if not (is_last and character in TRAILING_SYMBOLS):
            letters += [
                (letter, STAND_IN_COST)
                for letter in CHARACTER_SUBSTITUTIONS.get(character, "")
            ]
        candidates = {run: 0.0}
        for letter, cost in letters:
            candidates[letter * len(run)] = cost
            candidates.update(
                {
                    letter * length: cost + REPEAT_COST
                    for length in (1, 2)
                    if length < len(run)
                }
            )
        if character in SEPARATORS and index and not is_last:
            candidates[""] = SPLIT_COST if start in splits else SEPARATOR_COST
            # Also allow a word boundary here; otherwise two words would be merged just to drop an unlikely symbol.
            candidates.setdefault(" ", SEPARATOR_COST)
        yield list(candidates.items())
