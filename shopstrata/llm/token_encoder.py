"""Encode texts as token ids with the ``tokenizers`` library, using a word cache to avoid repeated encoding."""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shopstrata.llm.arrays import to_list_array, from_list_array, row_sums, split_words

REMEMBERED_BYTES = 48 << 20
_WORDS_PER_CALL = 2048
# Tokenizers that encode words independently of context also split between a letter and any of these characters.
_PUNCTUATION = ".,;:!?"
_PROBE_TEXT = (
    " It's a\tsmall,  Tést:\nof 12.5 words... (and marks)!! We'll 3 4 see? \r\nÉnd. end"
)
_LOCAL_STEPS = {
    "Sequence",
    "NFC",
    "NFD",
    "Lowercase",
    "StripAccents",
    "Split",
    "ByteLevel",
    "Whitespace",
}


class TokenEncoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)`` without truncation or padding.

    If the tokenizer drops whitespace and encodes words independently, a text's ids are the concatenation of its words'
    ids. Each distinct word is then encoded once and cached, which is several times faster. Other tokenizers fall back
    to encoding whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.highest_id = max(self._tokenizer.get_vocab().values())
        self._forget_words()
        self.reads_words_alone = (
            _has_only_local_steps(json.loads(definition)) and self._passes_probe()
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Texts must be non-null."""
        return self._by_words(texts) if self.reads_words_alone else self._whole(texts)

    def _passes_probe(self) -> bool:
        probe = pa.array([_PROBE_TEXT])
        return self._by_words(probe).equals(self._whole(probe))

    def _whole(self, texts: pa.Array) -> pa.ListArray:
        ids_per_text = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts.to_pylist()
        )
        return pa.array(
            [np.array(ids, np.uint32) for ids in ids_per_text], pa.list_(pa.uint32())
        )

    def _by_words(self, texts: pa.Array) -> pa.ListArray:
        words, word_indices, words_per_text = split_words(texts)
        spaced_words = pc.replace_substring_regex(
            words, f"([a-zA-Z])([{_PUNCTUATION}]+)$", r"\1 \2"
        )
        pieces, piece_indices, pieces_per_word = split_words(
            spaced_words.cast(pa.string())
        )
        return _gather_and_concat(
            _gather_and_concat(self._ids_of(pieces), piece_indices, pieces_per_word),
            word_indices,
            words_per_text,
        )

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > REMEMBERED_BYTES:
            self._forget_words()
        matches = pc.fill_null(pc.index_in(self._words, words), -1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        uncached = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(uncached))
        batches = (
            uncached[start : start + _WORDS_PER_CALL].to_pylist()
            for start in range(0, len(uncached), _WORDS_PER_CALL)
        )
        self._ids = pa.concat_arrays([self._ids, *map(self._encode_words, batches)])
        self._words = pa.concat_arrays([self._words, uncached])
        return self._ids.take(cache_indices)

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        encoded = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoded.word_ids, np.int64), minlength=len(words)
        )
        return to_list_array(np.array(encoded.ids, np.uint32), lengths)

    def _forget_words(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.uint32())
        )


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> TokenEncoder:
    """Return one encoder per Python process, so that an executor's tasks share its word cache."""
    return TokenEncoder(definition)


def _has_only_local_steps(definition: dict) -> bool:
    """Return True if no added token, normalizer or pre-tokenizer can span a word boundary."""
    steps = [
        step for step in (definition["normalizer"], definition["pre_tokenizer"]) if step
    ]
    for step in steps:
        steps.extend(step.get("normalizers", []) + step.get("pretokenizers", []))
    whitespace_normalizer = {
        "type": "Replace",
        "pattern": {"Regex": r"\s+"},
        "content": " ",
    }
    added_token_chars = "".join(
        token["content"] for token in definition["added_tokens"]
    )
    spans_word_boundary = any(
        character.isspace() or character in _PUNCTUATION
        for character in added_token_chars
    )
    has_dropout = bool(definition["model"].get("dropout"))
    return not (spans_word_boundary or has_dropout) and all(
        s["type"] in _LOCAL_STEPS or s == whitespace_normalizer for s in steps
    )


def _gather_and_concat(
    lists: pa.ListArray, indices: np.ndarray, indices_per_row: np.ndarray
) -> pa.ListArray:
    """Gather the lists at ``indices`` and concatenate them within each output row."""
    values, lengths = from_list_array(lists.take(indices))
    return to_list_array(values, row_sums(lengths, indices_per_row))
