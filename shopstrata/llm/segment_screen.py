"""Prefilter for the Jaccard join, which rules out most documents by proving that they have no match.

A shingle set cannot be similar to any other if its unique segments cover all its required units. Segments are counted
across the corpus using six-byte records, and only documents that are not ruled out continue to the rest of the join.
"""

from __future__ import annotations

import secrets
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.llm import tasks
from shopstrata.llm.arrays import (
    to_binary_array,
    to_list_array,
    from_binary_array,
    from_list_array,
    row_sums,
)
from shopstrata.llm.shingle_sets import Segments, ShingleSets, Similarity
from shopstrata.sources.scratch import keeps_only_result, materialize

_DOCUMENTS_PER_BUCKET = 2000
# Keep slices small enough for their view indices to fit in 16 bits.
_SLICE_BYTES = 8192 * tasks.ROW_BYTES
# Collisions between truncated signatures only cause false positives, which add work but never drop a matching pair.
_OCCURRENCE_DTYPE = np.dtype([("signature", "<u4"), ("view", "<i2")])
_NO_REPLY_NEEDED = -1
_DOCUMENT_SCHEMA = (
    "to long, place long, doc_id long, n_shingles long, fingerprint binary"
)


@keeps_only_result
def screen(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each document's ``n_shingles``, shingle set ``fingerprint``, candidate flag (``may_link``) and ``n_rows``.

    Rows are deduplicated by ``doc_id``, keeping the one with the most shingles. Rows with a null id are not merged.
    """
    buckets = max(
        4 * tasks.task_count(texts.sparkSession), texts.count() // _DOCUMENTS_PER_BUCKET
    )
    schema = f"{_DOCUMENT_SCHEMA}, spare_units array<long>, sender long, records binary"
    # Messages and documents are matched by slice id, so both must come from the same task attempt.
    emitted = materialize(
        tasks.map_partitions(
            texts, partial(_emit_segments, similarity, buckets), schema
        ),
        "segments",
    )
    occurrences = emitted.where("records IS NOT NULL").select("to", "sender", "records")
    shared_segments = tasks.map_groups(
        occurrences, ["to"], _find_shared_segments, "to long, records binary"
    )
    by_slice = (
        emitted.where("n_shingles IS NOT NULL")
        .drop("sender", "records")
        .unionByName(shared_segments, True)
    )
    flagged = tasks.map_groups(
        by_slice, ["to"], _flag_candidates, f"{_DOCUMENT_SCHEMA}, may_link boolean"
    )
    null_id_key = F.when(F.col("doc_id").isNull(), F.struct("to", "place"))
    largest = F.max(F.struct("n_shingles", "fingerprint", "may_link")).alias("largest")
    documents = flagged.groupBy("doc_id", null_id_key).agg(
        largest, F.count("*").alias("n_rows")
    )
    return documents.select("doc_id", "largest.*", "n_rows")


def pack_messages(
    destinations: np.ndarray, records: np.ndarray, **header: int
) -> tasks.Columns:
    """Pack ``records`` into one binary message per destination (``to``), repeating the ``header`` fields on each."""
    keys, counts = np.unique(destinations, return_counts=True)
    header_columns = {name: np.full(len(keys), value) for name, value in header.items()}
    return {
        "to": keys.astype(np.int64),
        "records": to_binary_array(records[np.argsort(destinations)], counts),
        **header_columns,
    }


def _emit_segments(
    similarity: Similarity, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tasks.Columns]:
    """Emit segment messages and document rows. Segments are deduplicated per slice so hot keys cannot skew a bucket."""
    for batch in tasks.slice_batches(batches, _SLICE_BYTES):
        sets = ShingleSets(batch["text"], similarity)
        slice_id = secrets.randbits(63)
        segments = Segments(sets)
        views = segments.view[segments.sizes > 0]
        signature_codes, signatures = pd.factorize(
            segments.signatures[segments.sizes > 0]
        )
        is_unique = np.bincount(signature_codes)[signature_codes] == 1
        spare_units = (
            np.bincount(views[is_unique], minlength=len(segments.units))
            - segments.units
        )
        needs_global_check = is_unique & (spare_units[views] >= 0)

        occurrences = np.empty(len(signatures), _OCCURRENCE_DTYPE)
        occurrences["signature"], occurrences["view"] = signatures, _NO_REPLY_NEEDED
        occurrences["view"][signature_codes[needs_global_check]] = views[
            needs_global_check
        ]
        yield pack_messages(
            (signatures >> np.uint64(32)).astype(np.uint32) % buckets,
            occurrences,
            sender=slice_id,
        )
        yield {
            "to": np.full(len(batch), slice_id),
            "doc_id": batch["doc_id"],
            "n_shingles": sets.sizes,
            "fingerprint": sets.fingerprints(),
            "place": np.arange(len(batch)),
            "spare_units": to_list_array(spare_units, segments.views_per_set),
        }


def _find_shared_segments(bucket: pa.Table) -> tasks.Columns:
    occurrences, counts = from_binary_array(bucket["records"], _OCCURRENCE_DTYPE)
    is_shared = (
        pd.Series(occurrences["signature"].copy()).duplicated(keep=False).to_numpy()
    )
    needs_reply = is_shared & (occurrences["view"] != _NO_REPLY_NEEDED)
    return pack_messages(
        np.repeat(bucket["sender"].to_numpy(), counts)[needs_reply],
        occurrences["view"][needs_reply],
    )


def _flag_candidates(mail: pa.Table) -> tasks.Columns:
    documents = mail.filter(pc.is_null(mail["records"])).sort_by("place")
    spare_units, views_per_set = from_list_array(documents["spare_units"])
    shared_views, _ = from_binary_array(
        mail["records"].drop_null(), _OCCURRENCE_DTYPE["view"]
    )
    exceeds_spare_units = (
        np.bincount(shared_views, minlength=len(spare_units)) > spare_units
    )
    document_columns = {
        name: documents[name]
        for name in ("to", "place", "doc_id", "n_shingles", "fingerprint")
    }
    return {
        **document_columns,
        "may_link": row_sums(exceeds_spare_units, views_per_set) > 0,
    }
