"""Jaccard join steps that run on a single block of documents or a single bucket of posting lists."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from shopstrata.llm.arrays import (
    to_list_array,
    from_binary_array,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)
from shopstrata.llm.segment_screen import pack_messages
from shopstrata.llm.shingle_sets import (
    LESS_ONE,
    WHOLE,
    Segments,
    ShingleSets,
    Similarity,
)
from shopstrata.llm.tasks import Columns

_POSTING_COUNT_DTYPE = np.dtype([("list", "<i8"), ("count", "<u2")])


def count_postings(similarity: Similarity, buckets: int, block: pa.Table) -> Columns:
    """Count the block's documents in each posting list and route the counts to that list's bucket."""
    postings, _ = Segments(
        ShingleSets(block["text"].combine_chunks(), similarity)
    ).postings()
    list_ids, counts = np.unique(postings, return_counts=True)
    records = np.empty(len(list_ids), _POSTING_COUNT_DTYPE)
    records["list"], records["count"] = list_ids, np.minimum(counts, 2**16 - 1)
    return pack_messages(
        (list_ids >> 1) % buckets,
        records,
        block=block["block"][0].as_py(),
        owner=block["owner"][0].as_py(),
    )


def measure_lists(bucket: pa.Table) -> Columns:
    """Return the postings that another owner's documents could probe, with list lengths summed over later owners.

    If an owner has several blocks in the same posting list, exactly one is flagged ``is_first``.
    """
    records, records_per_message = from_binary_array(
        bucket["records"], _POSTING_COUNT_DTYPE
    )
    senders = {
        name: np.repeat(bucket[name].to_numpy(), records_per_message)
        for name in ("block", "owner")
    }
    postings = pd.DataFrame(
        {"list": records["list"], "count": records["count"].astype(np.int64), **senders}
    )
    postings["signature"] = postings["list"] // 2
    postings = postings[postings["signature"].duplicated(keep=False)]
    is_whole = postings["list"] % 2 == WHOLE
    postings = postings.assign(
        whole=postings["count"] * is_whole, less_one=postings["count"] * ~is_whole
    )

    by_owner = postings.groupby(["signature", "owner"])
    owner_counts = by_owner[["whole", "less_one"]].sum()
    total_counts = owner_counts.groupby(level="signature").transform("sum")
    later_counts = (
        total_counts - owner_counts.groupby(level="signature").cumsum()
    ).to_numpy()[by_owner.ngroup()]
    has_other_owner = (total_counts - owner_counts).to_numpy()[by_owner.ngroup()] > 0
    is_shared = has_other_owner[:, WHOLE] | (
        has_other_owner[:, LESS_ONE] & is_whole.to_numpy()
    )
    shared_postings = postings[is_shared].assign(
        later_whole=later_counts[is_shared, WHOLE],
        later_less_one=later_counts[is_shared, LESS_ONE],
    )
    return dict(
        shared_postings.assign(is_first=~shared_postings.duplicated(["list", "owner"]))
    )


def choose_probes(similarity: Similarity, block: pa.Table) -> Columns:
    """Use the measured list lengths to select which posting lists of later owners a block's documents must probe."""
    documents, list_stats = (
        block.filter(pc.is_valid(block[name])) for name in ("text", "list")
    )
    base_ids = list_stats["list"].to_numpy() & -2
    list_ids, first_indices = np.unique(
        np.concatenate([base_ids | WHOLE, base_ids | LESS_ONE]), return_index=True
    )
    lengths = np.concatenate(
        [list_stats[name].to_numpy() for name in ("later_whole", "later_less_one")]
    )[first_indices]
    segments = Segments(ShingleSets(documents["text"].combine_chunks(), similarity))
    probes, probe_rows = segments.cheapest_probes(
        _build_length_lookup(pd.Index(list_ids), lengths)
    )
    unique_probes, counts = np.unique(probes, return_counts=True)
    doc_ids = to_list_array(
        documents["doc_id"].to_numpy()[probe_rows[np.argsort(probes)]], counts
    )
    block_columns = {
        name: np.full(len(unique_probes), documents[name][0].as_py())
        for name in ("block", "owner")
    }
    return {**block_columns, "list": unique_probes, "doc_ids": doc_ids}


def link(similarity: Similarity, meeting: pa.Table) -> Columns:
    """Return enough edges to connect each document flagged ``probes`` to every similar one flagged ``is_indexed``.

    Documents already in the same ``component`` are not compared, so a cluster of near-duplicates costs about one
    comparison per member. Candidate overlap is computed on shingle hashes, and each edge is verified on the words.
    """
    meeting = meeting.sort_by([("is_indexed", "descending"), ("doc_id", "ascending")])
    texts = meeting["text"].combine_chunks()
    doc_ids = meeting["doc_id"].to_numpy()
    component = meeting["component"].to_numpy().copy()
    sets = ShingleSets(texts, similarity)
    shingles, vocabulary = pd.factorize(sets.hashes)
    offsets = lengths_to_offsets(sets.sizes)
    in_probe = np.zeros(len(vocabulary), bool)
    edges = []
    for probe, hits in _generate_candidates(Segments(sets), meeting, component):
        size = sets.sizes[probe]
        candidates = pd.unique(
            hits[(hits < probe) & (component[hits] != component[probe])]
        )
        candidates = candidates[
            similarity.is_met(
                np.minimum(size, sets.sizes[candidates]), size, sets.sizes[candidates]
            )
        ]
        if not len(candidates):
            continue
        probe_shingles = shingles[offsets[probe] : offsets[probe + 1]]
        sizes = sets.sizes[candidates]
        in_probe[probe_shingles] = True
        overlaps = row_sums(
            in_probe[shingles[concat_ranges(offsets[candidates], sizes)]], sizes
        )
        in_probe[probe_shingles] = False
        for candidate in candidates[similarity.is_met(overlaps, size, sizes)]:
            if component[candidate] != component[probe] and similarity.holds(
                texts[probe].as_py(), texts[candidate].as_py()
            ):
                edges.append((probe, candidate))
                component[component == component[candidate]] = component[probe]
    src_ids, dst_ids = doc_ids[np.array(edges, np.int64).reshape(-1, 2).T]
    return {"one": src_ids, "other": dst_ids}


def _generate_candidates(
    segments: Segments, meeting: pa.Table, component: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each probe row with candidates from its cheapest posting lists. The caller updates ``component`` in place.

    The first entry of each list is yielded first. If that connects the probe to all preceding indexed rows, the
    remaining entries are skipped.
    """
    is_indexed = meeting["is_indexed"].to_numpy()
    is_probe = meeting["probes"].to_numpy()
    list_ids, posting_rows = segments.postings()
    list_codes, unique_list_ids = pd.factorize(list_ids[is_indexed[posting_rows]])
    posting_rows = posting_rows[is_indexed[posting_rows]][
        np.argsort(list_codes, kind="stable")
    ]
    index = pd.Index(unique_list_ids)
    lengths = np.bincount(list_codes)
    probe_lists, probe_rows = segments.cheapest_probes(
        _build_length_lookup(index, lengths)
    )
    probe_lists = index.get_indexer(probe_lists)[np.argsort(probe_rows, kind="stable")]
    list_offsets = lengths_to_offsets(lengths)
    probe_offsets = lengths_to_offsets(np.bincount(probe_rows, minlength=len(is_probe)))
    for probe in np.flatnonzero(is_probe):
        list_indices = probe_lists[probe_offsets[probe] : probe_offsets[probe + 1]]
        yield probe, posting_rows[list_offsets[list_indices]]
        if (is_indexed[:probe] & (component[:probe] != component[probe])).any():
            yield probe, posting_rows[
                concat_ranges(list_offsets[list_indices] + 1, lengths[list_indices] - 1)
            ]


def _build_length_lookup(
    list_index: pd.Index, lengths: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    lengths_with_default = np.append(lengths, 0)
    return lambda ids: lengths_with_default[list_index.get_indexer(ids)]
