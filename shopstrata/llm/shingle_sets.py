"""Word shingle sets, partitioned into segments for a Jaccard similarity join.

Two sets that meet the similarity threshold differ in at most H shingles, where H depends on their sizes. Shingles are
hash-partitioned into segments, identically for all sets in a size band. A probing set allocates a budget of H + 1 units
across its segments: one unit finds sets with an identical segment, and two also find those whose segment differs by one
shingle. By the pigeonhole principle, every allocation finds all matches, so units go to the segments with the shortest
posting lists. See Deng, Li, Wen and Feng, "An efficient partition based method for exact set similarity joins".
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from shopstrata.errors import SettingsError
from shopstrata.llm.arrays import (
    SpanHashes,
    lengths_to_offsets,
    concat_ranges,
    row_indices,
    row_sums,
    mix64,
    split_words,
)

# The lowest bit of a posting list id marks whether it indexes whole segments or segments with one shingle deleted.
WHOLE, LESS_ONE = 0, 1
# Segments per unit of probe budget. The extra segments let a set skip those that are empty or frequent.
_SEGMENTS_PER_UNIT = 1.25


@dataclass(frozen=True)
class Similarity:
    """Similarity threshold: a Jaccard index of at least ``min_percent`` over shingles of ``shingle_words`` words."""

    shingle_words: int = 5
    min_percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 50 <= self.min_percent <= 100:
            raise SettingsError(
                "Shingles need at least one word, and the similarity must be 50 to 100 percent."
            )

    def is_met(self, overlap, size, other_size):
        return 100 * overlap >= self.min_percent * (size + other_size - overlap)

    def most_differences(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        return (
            (size + other_size) * (100 - self.min_percent) // (100 + self.min_percent)
        )

    def holds(self, text: str, other_text: str) -> bool:
        """Return whether two texts meet the threshold, comparing exact shingles rather than hashes."""
        left = self._shingles(text)
        right = self._shingles(other_text)
        return bool(left) and self.is_met(len(left & right), len(left), len(right))

    def _shingles(self, text: str) -> set[tuple[bytes, ...]]:
        words = text.encode().lower().split()
        return set(
            zip(
                *(words[start:] for start in range(min(self.shingle_words, len(words))))
            )
        )


class ShingleSets:
    """Stores each text's sorted, distinct 64-bit shingle hashes in ``hashes`` and the count per text in ``sizes``."""

    def __init__(self, texts: pa.Array, similarity: Similarity):
        self.similarity = similarity
        width = similarity.shingle_words
        words, word_indices, words_per_text = split_words(pc.ascii_lower(texts))
        word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )
        text_offsets = lengths_to_offsets(words_per_text + width)
        padded = np.zeros(text_offsets[-1], np.uint64)
        padded[concat_ranges(text_offsets[:-1], words_per_text)] = word_hashes[
            word_indices
        ]

        counts = np.maximum(words_per_text - width + 1, words_per_text > 0)
        shingle_starts = concat_ranges(text_offsets[:-1], counts)
        offsets = lengths_to_offsets(counts)
        hashes = SpanHashes(padded).between(shingle_starts, shingle_starts + width)
        for text_hashes in np.split(hashes, offsets[1:-1]):
            text_hashes.sort()
        is_first_occurrence = hashes != np.roll(hashes, 1)
        is_first_occurrence[offsets[:-1][counts > 0]] = True
        self.hashes = hashes[is_first_occurrence]
        self.sizes = row_sums(is_first_occurrence, counts)

    def fingerprints(self) -> list[bytes]:
        """Return a 128-bit fingerprint for each set. Equal sets have equal fingerprints."""
        return [
            xxh3_128_digest(text_hashes)
            for text_hashes in np.split(
                self.hashes, lengths_to_offsets(self.sizes)[1:-1]
            )
        ]

    def minima(self, num_hashes: int) -> np.ndarray:
        """Return each set's MinHash signature using ``num_hashes`` hash functions. All sets must be non-empty."""
        starts = lengths_to_offsets(self.sizes)[:-1]
        return np.stack(
            [
                np.minimum.reduceat(mix64(self.hashes + seed), starts)
                for seed in range(num_hashes)
            ],
            axis=1,
        )


class Segments:
    """Partitions shingle sets into segments for each size band.

    Size bands end at powers of two, and a pair is matched in the band of its larger set. Each set therefore has one
    view (partitioning) in its own band, and another in the next band if a match could be large enough to fall there.
    """

    def __init__(self, sets: ShingleSets):
        similarity, sizes = sets.similarity, sets.sizes
        max_match_size = sizes * 100 // similarity.min_percent
        first_band, last_band = (
            np.frexp(size - 1)[1].astype(np.int64) for size in (sizes, max_match_size)
        )
        self.views_per_set = np.where(sizes > 0, last_band - first_band + 1, 0)
        set_indices = row_indices(self.views_per_set)
        band = concat_ranges(first_band, self.views_per_set)
        view_size = sizes[set_indices]
        band_max = 1 << band
        self.units = (
            similarity.most_differences(
                view_size, np.minimum(band_max, max_match_size[set_indices])
            )
            + 1
        )
        self.per_view = np.ceil(
            _SEGMENTS_PER_UNIT * (similarity.most_differences(band_max, band_max) + 1)
        ).astype(np.int64)

        self.view = row_indices(self.per_view)
        self.set = set_indices[self.view]
        self._shingles = sets.hashes[
            concat_ranges(lengths_to_offsets(sizes)[set_indices], view_size)
        ]
        segment_indices = (self._shingles >> np.uint64(33)).view(np.int64) * np.repeat(
            self.per_view, view_size
        ) >> 31
        self.sizes = np.bincount(
            segment_indices
            + np.repeat(lengths_to_offsets(self.per_view)[:-1], view_size),
            minlength=len(self.view),
        )
        self.signatures = row_sums(self._shingles, self.sizes) + mix64(
            concat_ranges(band << 32, self.per_view)
        )

    @cached_property
    def _deletions(self) -> np.ndarray:
        """Segment signatures with each shingle deleted in turn. Signatures are sums, so deletion is a subtraction."""
        return np.repeat(self.signatures, self.sizes) - self._shingles

    def postings(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the inverted index entries as parallel arrays of posting list ids and set indices."""
        list_ids = [
            _posting_list_ids(self.signatures, WHOLE),
            _posting_list_ids(self._deletions, LESS_ONE),
        ]
        return np.concatenate(list_ids), np.concatenate(
            [self.set, np.repeat(self.set, self.sizes)]
        )

    def cheapest_probes(
        self, get_list_lengths: Callable[[np.ndarray], np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids of non-empty posting lists that cover every set's matches, and the set that probes each."""
        list_ids = [
            _posting_list_ids(self.signatures, kind) for kind in (WHOLE, LESS_ONE)
        ] + [_posting_list_ids(self._deletions, WHOLE)]
        exact_cost, insertion_cost, deletion_cost = map(get_list_lengths, list_ids)
        second_unit_cost = np.maximum(
            exact_cost, insertion_cost + row_sums(deletion_cost, self.sizes)
        )
        # The stable sort puts a segment's first unit before its second, which never costs less.
        cost_order = np.lexsort(
            (np.concatenate([exact_cost, second_unit_cost]), np.tile(self.view, 2))
        )
        is_allocated = np.zeros(len(cost_order), bool)
        is_allocated[
            cost_order[
                concat_ranges(2 * lengths_to_offsets(self.per_view)[:-1], self.units)
            ]
        ] = True
        has_first_unit, has_second_unit = is_allocated.reshape(2, -1)
        should_probe = np.concatenate(
            [has_first_unit, has_second_unit, np.repeat(has_second_unit, self.sizes)]
        )
        should_probe &= np.concatenate([exact_cost, insertion_cost, deletion_cost]) > 0
        set_indices = np.concatenate(
            [self.set, self.set, np.repeat(self.set, self.sizes)]
        )
        return np.concatenate(list_ids)[should_probe], set_indices[should_probe]


def _posting_list_ids(signatures: np.ndarray, kind: int) -> np.ndarray:
    return signatures.view(np.int64) & -2 | kind
