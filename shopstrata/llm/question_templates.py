"""Convert texts to templates: token sequences in which numbers, units and names are typed slots.

Case and punctuation are ignored. Any capitalized word counts as a name, even at the start of a sentence, so that a
passage has the same template wherever it appears. Each text has two tokenizations: one word by word, and one with
multi-word names and numbers merged into single slots, so that "Ann Lee" can match "Bo" and "twenty-five" can match "3".
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from copy import copy
from functools import cache

import numpy as np
import pandas as pd

from shopstrata.llm import characters as chars
from shopstrata.llm.arrays import (
    SpanHashes,
    lengths_to_offsets,
    concat_ranges,
    row_indices,
    row_sums,
    mix64,
)
from shopstrata.llm.characters import roll_left, roll_right

WORD, NUMBER, UNIT, NAME = range(4)
# Windows are hashed at three masking levels: no slots; numbers and units; numbers, units and names. The first detects
# duplicates that consist mostly of slots, and the second detects duplicates with different capitalization.
MASKING_LEVELS = (WORD, UNIT, NAME)

# English words for numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
"""
# Units of length, mass, volume, time, speed, money and proportion. Each may take a plural s.
UNIT_WORDS = """
    mm cm m km millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch inches ft foot feet yard
    mile mg g kg gram kilogram ton tonne oz ounce lb pound ml l liter litre pint quart gallon cup s sec second min
    minute h hr hour day week month year mph kph cent dollar euro rupee yen percent degree
"""

_is_unit_symbol = chars.CharacterTable(
    lambda character: character in "%‰°" or unicodedata.category(character) == "Sc"
)
_is_ideograph = chars.CharacterTable(
    lambda letter: letter.isalpha() and unicodedata.east_asian_width(letter) == "W"
)


class TokenizedTexts:
    """A batch of tokenized texts, with token hashes (``values``), types (``kinds``) and counts (``per_text``)."""

    def __init__(self, texts: Sequence[str]):
        self.values, self.kinds, self.per_text, is_adjacent = _tokenize(texts)
        self.joins_slots = False
        self.text = row_indices(self.per_text)
        self.position = concat_ranges(0, self.per_text)
        is_number_word = (
            pd.Series(self.values).isin(_hash_words(NUMBER_WORDS)).to_numpy()
        )
        self.kinds[is_number_word] = NUMBER
        after_number = np.flatnonzero(
            (roll_right(self.kinds) == NUMBER) & (self.position > 0)
        )
        unit_hashes = _hash_words(
            " ".join(f"{unit} {unit}s" for unit in UNIT_WORDS.split())
        )
        self.kinds[after_number[np.isin(self.values[after_number], unit_hashes)]] = UNIT
        is_mergeable = is_adjacent & (is_number_word | (self.kinds == NAME))
        self._continues_slot = is_mergeable & (self.kinds == roll_right(self.kinds))

    def readings(self) -> tuple[TokenizedTexts, TokenizedTexts]:
        """Return this tokenization and a copy with each multi-word name or number merged into one token."""
        merged = copy(self)
        starts = np.flatnonzero(~self._continues_slot)
        merged.joins_slots = True
        merged.values = row_sums(self.values, np.diff(starts, append=len(self.values)))
        merged.kinds, merged.text = self.kinds[starts], self.text[starts]
        merged.per_text = np.bincount(merged.text, minlength=len(self.per_text))
        merged.position = concat_ranges(0, merged.per_text)
        return self, merged

    def windows(
        self, lengths: Sequence[int]
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the window length, start indices, hashes and masked slot counts for each masking level and length.

        Windows that are unchanged from the previous masking level are skipped. Merged slots hide more of the text, so
        the merged tokenization only uses the highest masking level.
        """
        levels = MASKING_LEVELS[-1:] if self.joins_slots else MASKING_LEVELS
        placeholders = mix64(np.arange(NAME + 1))[self.kinds]
        remaining_tokens = self.per_text[self.text] - self.position
        prev_n_masked = dict.fromkeys(lengths, -1)
        for level in levels:
            is_masked = (self.kinds != WORD) & (self.kinds <= level)
            hashes = SpanHashes(np.where(is_masked, placeholders, self.values))
            masked_cumsum = lengths_to_offsets(is_masked)
            for length in lengths:
                n_masked = masked_cumsum[length:] - masked_cumsum[:-length]
                starts = np.flatnonzero(
                    (n_masked > prev_n_masked[length])
                    & (remaining_tokens[: len(n_masked)] >= length)
                )
                prev_n_masked[length] = n_masked
                # The two tokenizations count positions differently, so their windows must not match each other.
                keys = (
                    hashes.between(starts, starts + length).view(np.int64)
                    ^ self.joins_slots
                )
                yield length, starts, keys, n_masked[starts]


def _tokenize(
    texts: Sequence[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return token hashes, token types, token counts per text and adjacency flags.

    A token is a run of letters, a number including any internal periods and commas, a unit symbol or an ideograph. It
    is flagged as adjacent if only a single space or hyphen separates it from the previous token.
    """
    buffer = chars.CharacterBuffer(
        chars.normalize_unicode(text).replace("ß", "ss").replace("ς", "σ")
        for text in texts
    )
    codes = buffer.codes
    is_digit = chars.is_digit(codes)
    is_symbol = _is_unit_symbol(codes)
    is_digit |= (
        roll_right(is_digit)
        & roll_left(is_digit)
        & ((codes == ord(".")) | (codes == ord(",")))
    )
    is_standalone = is_symbol | _is_ideograph(codes)
    is_letter = chars.is_letter(codes) & ~is_standalone
    continues_token = (is_letter & roll_right(is_letter)) | (
        is_digit & roll_right(is_digit)
    )
    in_token = is_letter | is_digit | is_standalone
    starts = np.flatnonzero(in_token & ~continues_token)
    ends = np.flatnonzero(in_token & ~roll_left(continues_token)) + 1

    is_name = chars.is_upper(codes[starts]) & ~chars.is_upper(codes[ends - 1])
    kinds = np.select(
        [is_digit[starts], is_symbol[starts], is_name], [NUMBER, UNIT, NAME], WORD
    ).astype(np.int8)
    hashes = SpanHashes(codes + chars.lowercase_offset(codes)).between(starts, ends)
    is_adjacent = (starts - roll_right(ends) == 1) & np.isin(
        codes[starts - 1], [ord(" "), ord("-")]
    )
    return hashes, kinds, buffer.per_text(starts), is_adjacent


@cache
def _hash_words(words: str) -> np.ndarray:
    return _tokenize([words])[0]
