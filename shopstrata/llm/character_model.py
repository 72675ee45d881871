"""A character-level 4-gram language model, estimated from counts over a whole corpus.

The vocabulary has 30 symbols: whitespace, the letters a to z (ignoring accents), other letters, digits and all other
characters. The model size is therefore fixed at a few megabytes, regardless of corpus size.
"""

from __future__ import annotations

import math
import string
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shopstrata.llm import tasks
from shopstrata.llm.characters import CharacterBuffer, CharacterTable
from shopstrata.llm.frames import sanitize_text

NGRAM_ORDER = 4
SPACE = 0
OTHER_LETTER = 27
DIGIT = 28
OTHER_SIGN = 29
NUM_SYMBOLS = 30
NUM_CONTEXTS = NUM_SYMBOLS ** (NGRAM_ORDER - 1)
# Pseudocount weight for interpolating each context's counts with the next lower-order distribution.
_SMOOTHING = 10.0
# Approximate number of characters that share the probability of each catch-all symbol.
_CHARACTERS_PER_SYMBOL = {OTHER_LETTER: 30, DIGIT: 10, OTHER_SIGN: 5}


@cache
def symbol_of(character: str) -> int:
    return _classify(character)


def _classify(character: str) -> int:
    if character.isalpha():
        return (
            string.ascii_lowercase.find(
                unicodedata.normalize("NFKD", character.casefold())[0]
            )
            + 1
            or OTHER_LETTER
        )
    return (
        SPACE if character.isspace() else DIGIT if character.isdecimal() else OTHER_SIGN
    )


to_symbols = CharacterTable(_classify, np.int32)


def fit_character_model(documents: DataFrame) -> np.ndarray:
    """Fit on all full texts. Return negative log-probabilities in nats, indexed by ``context * NUM_SYMBOLS + symbol``."""
    partial_counts = tasks.map_partitions(
        documents.select(sanitize_text().alias("text")),
        _count_ngrams,
        "gram int, count long",
    )
    ngrams, totals = (
        column.to_numpy()
        for column in partial_counts.groupBy("gram").sum("count").toArrow().columns
    )
    counts = np.bincount(ngrams, totals, NUM_SYMBOLS**NGRAM_ORDER).reshape(
        (NUM_SYMBOLS,) * NGRAM_ORDER
    )
    probs = np.full(NUM_SYMBOLS, 1 / NUM_SYMBOLS)
    for num_summed_axes in reversed(range(NGRAM_ORDER)):
        marginal_counts = counts.sum(axis=tuple(range(num_summed_axes)))
        probs = (marginal_counts + _SMOOTHING * probs) / (
            marginal_counts.sum(axis=-1, keepdims=True) + _SMOOTHING
        )
    neg_log_probs = -np.log(probs)
    for symbol, num_characters in _CHARACTERS_PER_SYMBOL.items():
        neg_log_probs[..., symbol] += math.log(num_characters)
    return neg_log_probs.astype(np.float32).ravel()


def ngrams_ending_at(code_points: np.ndarray, positions: np.ndarray) -> np.ndarray:
    symbols = (
        to_symbols(code_points.take(positions - lag, mode="clip"))
        for lag in range(NGRAM_ORDER)
    )
    return sum(symbol * NUM_SYMBOLS**lag for lag, symbol in enumerate(symbols))


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
    counts = np.zeros(NUM_SYMBOLS**NGRAM_ORDER, np.int64)
    for batch in tasks.slice_batches(batches):
        ngrams = symbols = to_symbols(CharacterBuffer(batch["text"].to_pylist()).codes)
        for offset in range(1, NGRAM_ORDER):
            ngrams = ngrams[:-1] * NUM_SYMBOLS + symbols[offset:]
        counts += np.bincount(ngrams, minlength=len(counts))
    yield {"gram": np.flatnonzero(counts).astype(np.int32), "count": counts[counts > 0]}
