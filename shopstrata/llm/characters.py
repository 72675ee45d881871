"""Represent a batch of texts as a single array of code points for vectorized classification and hashing."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterable
from functools import cached_property

import numpy as np

from shopstrata.llm.arrays import lengths_to_offsets

# Lookup tables cover the first two Unicode planes. Higher code points are mostly ideographs and are clipped to U+20000.
_TABLE_SIZE = 0x20001


class CharacterTable:
    """A lookup table indexed by code point, built lazily by applying a function to every character."""

    def __init__(self, rule: Callable[[str], object], dtype: type = bool):
        self._rule, self._dtype = rule, dtype

    @cached_property
    def _values(self) -> np.ndarray:
        return np.fromiter(
            map(self._rule, map(chr, range(_TABLE_SIZE))), self._dtype, _TABLE_SIZE
        )

    def __call__(self, code_points: np.ndarray) -> np.ndarray:
        return self._values.take(code_points, mode="clip")


is_letter = CharacterTable(lambda character: unicodedata.category(character)[0] in "LM")
is_digit = CharacterTable(str.isdecimal)
is_space = CharacterTable(str.isspace)
is_upper = CharacterTable(str.isupper)
lowercase_offset = CharacterTable(
    lambda character: ord(character.lower()[0]) - ord(character), np.int32
)


class CharacterBuffer:
    """Concatenated texts as a string (``text``) and as code points (``codes``), with a newline before and after each."""

    def __init__(self, texts: Iterable[str]):
        texts = list(texts)
        self.text = "\n".join(["", *texts, ""])
        self.codes = np.frombuffer(self.text.encode("utf-32-le"), "<u4").astype(
            np.int64
        )
        self.starts = 1 + lengths_to_offsets(
            np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        )

    def per_text(self, positions: np.ndarray) -> np.ndarray:
        """Count the positions that fall within each text. ``positions`` must be sorted in ascending order."""
        return np.diff(np.searchsorted(positions, self.starts))


def normalize_unicode(text: str) -> str:
    """Apply NFKC normalization, converting full-width, styled and decomposed characters to their standard form."""
    return unicodedata.normalize("NFKC", text)


def roll_right(values: np.ndarray, shift: int = 1) -> np.ndarray:
    return np.roll(values, shift)


def roll_left(values: np.ndarray, shift: int = 1) -> np.ndarray:
    return np.roll(values, -shift)
