"""Detect benchmark items in a corpus, even when their numbers, names or units have been replaced.

Items and documents are converted to templates, whose token windows are joined by hash. Matches with the same offset
between item and document form an alignment. An alignment is valid if its slots are substituted consistently: each value
in the item maps to a single value in the document, and distinct names stay distinct. A question in which other people
merely do the same things in different roles is therefore not flagged.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstrata.llm import tasks
from shopstrata.llm.arrays import to_list_array
from shopstrata.llm.frames import pack, unpack, sanitize_text
from shopstrata.llm.question_templates import NAME, WORD, TokenizedTexts
from shopstrata.operators.joins import fits_broadcast, lookup, lookup_stored
from shopstrata.sources.scratch import keeps_only_result, materialize

# Tasks emit a window for the join only if its hash prefix also occurs in the benchmark. Capping the prefix length
# keeps the prefix bitmap within 64 MB.
_MAX_PREFIX_BITS = 29
_WINDOW_SCHEMA = "text_hash long, window long, position long, values array<long>"
# Grouping key for a text paired with one of an item's two masked variants.
_PAIR_COLUMNS = ("text_hash", "item_hash", "item_id", "item_tokens", "joins_slots")


@dataclass(frozen=True)
class MatchThresholds:
    """Thresholds for deciding whether a document contains a benchmark item.

    The document must match ``min_coverage`` of the item's tokens, or ``min_passage`` tokens in a single alignment.
    Items shorter than ``window`` tokens form one window; those shorter than ``shortest_item`` are skipped as too common.
    A masked window needs ``min_words`` unmasked words. An alignment is valid if ``min_consistency`` of its slots are
    substituted consistently, or if ``min_verbatim`` of its tokens are unchanged.
    """

    window: int = 8
    shortest_item: int = 5
    min_words: int = 3
    min_coverage: float = 0.6
    min_passage: int = 13
    min_consistency: float = 0.8
    min_verbatim: float = 0.9


def mark_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    strictness: MatchThresholds = MatchThresholds(),
) -> DataFrame:
    """Add a ``contaminated`` flag and ``n_items``, the number of benchmark items found in each row's ``text``.

    Also adds the ``item_id``, token ``coverage`` and ``changed_slots`` of the item with the highest coverage, breaking
    ties by smallest id. Results depend only on a row's full text, so duplicate rows and null ids need no special
    handling. Null and empty texts never match on either side, and items are deduplicated by text. Other columns pass
    through unless they share a name with a result column.
    """
    packed = pack(documents, id=F.col("doc_id"), text_hash=F.xxhash64(sanitize_text()))
    marked = lookup_stored(
        packed, _contaminated_texts(documents, benchmark, strictness), "text_hash", "id"
    )
    summary_columns = {
        "contaminated": F.col("n_items").isNotNull(),
        "n_items": F.coalesce("n_items", F.lit(0)),
    }
    return unpack(
        marked,
        summary_columns
        | {name: F.col(name) for name in ("item_id", "coverage", "changed_slots")},
    )


@keeps_only_result
def _contaminated_texts(
    documents: DataFrame, benchmark: DataFrame, strictness: MatchThresholds
) -> DataFrame:
    items = benchmark.groupBy(sanitize_text().alias("text")).agg(
        F.min("item_id").cast("bigint").alias("item_id")
    )
    schema = f"{_WINDOW_SCHEMA}, kinds array<tinyint>, item_id long, item_tokens long, joins_slots boolean"
    item_windows = tasks.map_partitions(
        _with_text_hash(items), partial(_item_windows, strictness), schema
    )
    item_windows = materialize(item_windows, "item_windows")
    num_windows, lengths = item_windows.agg(
        F.count("*"), F.collect_set(F.size("values"))
    ).first()
    prefixes = documents.sparkSession.sparkContext.broadcast(
        _build_prefix_bitmap(item_windows, num_windows)
    )
    texts = _with_text_hash(documents.select(sanitize_text().alias("text")))
    doc_windows = tasks.map_partitions(
        texts, partial(_document_windows, sorted(lengths), prefixes), _WINDOW_SCHEMA
    )

    renames = {
        "text_hash": "item_hash",
        "position": "item_position",
        "values": "item_values",
    }
    matched = _find_matched_items(
        _aggregate_alignments(
            _join_windows(doc_windows, item_windows.withColumnsRenamed(renames))
        ),
        strictness,
    )
    rank = F.struct("coverage", F.bitwise_not("item_id"), ~F.col("joins_slots"))
    best = F.max_by(F.struct("item_id", "coverage", "changed_slots"), rank)
    by_text = matched.groupBy("text_hash").agg(
        F.count_distinct("item_hash").alias("n_items"), best.alias("best")
    )
    return by_text.select("text_hash", "n_items", "best.*")


def _with_text_hash(texts: DataFrame) -> DataFrame:
    return texts.withColumn("text_hash", F.xxhash64("text"))


def _join_windows(doc_windows: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Join windows by hash. If the item side is too large to broadcast, deduplicate the other side and salt hot keys."""
    if fits_broadcast(item_windows):
        return doc_windows.join(F.broadcast(item_windows), "window")
    return lookup(
        materialize(doc_windows.distinct(), "document_windows"),
        item_windows,
        "window",
        "text_hash",
        "inner",
    )


def _aggregate_alignments(matches: DataFrame) -> DataFrame:
    """Collect the matched ``tokens`` per text, item and offset, with at most one entry per item token."""
    token_sql = "struct(item_position + i AS place, kinds[i] AS kind, item_values[i] AS original, value AS found)"
    paired = matches.withColumn(
        "token", F.expr(f"explode(transform(values, (value, i) -> {token_sql}))")
    )
    return paired.groupBy(*_PAIR_COLUMNS, F.expr("position - item_position")).agg(
        F.collect_set("token").alias("tokens")
    )


def _find_matched_items(
    alignments: DataFrame, strictness: MatchThresholds
) -> DataFrame:
    def count_conflicts(tokens: Column, field: str) -> Column:
        """Return the number of distinct (original, found) pairs minus the number of distinct values of ``field``."""
        pairs = F.arrays_zip(tokens["original"], tokens["found"])
        return F.size(F.array_distinct(pairs)) - F.size(F.array_distinct(tokens[field]))

    def count_positions(tokens: Column) -> Column:
        return F.size(
            F.array_distinct(F.flatten(F.collect_set(F.sort_array(tokens["place"]))))
        )

    tokens = F.col("tokens")
    slots = F.filter(tokens, lambda token: token["kind"] != WORD)
    names = F.filter(tokens, lambda token: token["kind"] == NAME)
    changed = F.filter(tokens, lambda token: token["original"] != token["found"])
    num_consistent = (
        F.size(slots)
        - count_conflicts(slots, "original")
        - count_conflicts(names, "found")
    )
    is_consistent = num_consistent >= strictness.min_consistency * F.size(slots)
    is_verbatim = F.size(tokens) - F.size(changed) >= strictness.min_verbatim * F.size(
        tokens
    )
    valid_by_pair = alignments.where(is_consistent | is_verbatim).groupBy(
        *_PAIR_COLUMNS
    )
    items = valid_by_pair.agg(
        (count_positions(tokens) / F.col("item_tokens")).alias("coverage"),
        count_positions(changed).alias("changed_slots"),
        F.max(F.size(tokens)).alias("passage"),
    )
    return items.where(
        (F.col("coverage") >= strictness.min_coverage)
        | (F.col("passage") >= strictness.min_passage)
    )


def _build_prefix_bitmap(windows: DataFrame, num_windows: int) -> np.ndarray:
    """Build a bitmap of the hash prefixes that occur in ``windows``. About one bit in a thousand is set."""
    prefix_bits = min(num_windows.bit_length() + 10, _MAX_PREFIX_BITS)
    prefixes = windows.select(
        F.shiftrightunsigned("window", 64 - prefix_bits).alias("prefix")
    )
    words = prefixes.groupBy(F.shiftright("prefix", 6)).agg(
        F.expr("bit_or(shiftleft(1L, int(prefix & 63)))")
    )
    word_indices, word_values = (
        column.to_numpy() for column in words.toArrow().columns
    )
    bitmap = np.zeros(1 << (prefix_bits - 6), "<i8")
    bitmap[word_indices] = word_values
    return bitmap.view(np.uint8)


def _iter_masked_variants(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, TokenizedTexts]]:
    return (
        (batch, variant)
        for batch in tasks.slice_batches(batches)
        for variant in TokenizedTexts(batch["text"].to_pylist()).readings()
    )


def _item_windows(
    strictness: MatchThresholds, batches: Iterator[pa.RecordBatch]
) -> Iterator[tasks.Columns]:
    for batch, items in _iter_masked_variants(batches):
        for length, starts, hashes, num_masked in items.windows(
            range(strictness.shortest_item, strictness.window + 1)
        ):
            is_eligible = (
                np.minimum(items.per_text[items.text[starts]], strictness.window)
                == length
            )
            is_eligible &= (num_masked == 0) | (
                length - num_masked >= strictness.min_words
            )
            starts = starts[is_eligible]
            yield {
                **_build_window_rows(batch, items, length, starts, hashes[is_eligible]),
                "kinds": _extract_spans(items.kinds, starts, length),
                "item_id": batch["item_id"].take(items.text[starts]),
                "item_tokens": items.per_text[items.text[starts]],
                "joins_slots": np.full(len(starts), items.joins_slots),
            }


def _document_windows(
    lengths: Sequence[int], prefixes: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[tasks.Columns]:
    bitmap = prefixes.value
    unused_bits = np.uint64(65 - (8 * len(bitmap)).bit_length())
    for batch, templates in _iter_masked_variants(batches):
        for length, starts, hashes, _ in templates.windows(lengths):
            prefix = (hashes.view(np.uint64) >> unused_bits).view(np.int64)
            candidates = np.flatnonzero(bitmap[prefix >> 3] >> (prefix & 7) & 1)
            yield _build_window_rows(
                batch, templates, length, starts[candidates], hashes[candidates]
            )


def _build_window_rows(
    batch: pa.RecordBatch,
    templates: TokenizedTexts,
    length: int,
    starts: np.ndarray,
    hashes: np.ndarray,
) -> tasks.Columns:
    return {
        "text_hash": batch["text_hash"].take(templates.text[starts]),
        "window": hashes,
        "position": templates.position[starts],
        "values": _extract_spans(templates.values.view(np.int64), starts, length),
    }


def _extract_spans(values: np.ndarray, starts: np.ndarray, length: int) -> pa.ListArray:
    return to_list_array(
        values[starts[:, None] + np.arange(length)].ravel(),
        np.full(len(starts), length),
    )
