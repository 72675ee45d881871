"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. ``segment_screen`` prunes documents with too many unique segments to have a match. Identical sets are deduplicated.
2. Likely matches are assigned to the same blocks and joined locally. This is only an optimization: it connects large
   groups of near-duplicates in linear time, and documents in the same component are never compared again.
3. Posting list lengths are aggregated across all blocks. Each document uses them to select its cheapest lists, and is
   sent to the blocks with postings on those lists for exact verification. This step alone guarantees completeness.

A block's owner is either the block itself or a component large enough to need dedicated blocks. Documents only probe
owners with higher ids, and large components sort last. Pairs are only generated within tasks, one document at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.llm import segment_blocks, tasks
from shopstrata.llm.arrays import to_list_array
from shopstrata.llm.components import connected_components
from shopstrata.llm.frames import pack, unpack, sanitize_text
from shopstrata.llm.segment_screen import screen
from shopstrata.llm.shingle_sets import ShingleSets, Similarity
from shopstrata.operators.joins import broadcast_if_small, lookup_stored
from shopstrata.sources.scratch import keeps_only_result, materialize

SHINGLES_PER_BLOCK = 1 << 18
# Fixed overhead added to each document's shingle count, to limit the number of short documents in a block.
_BASE_WEIGHT = 64
_NUM_MINHASHES = 4
# Owner ids at or above this value identify large components with dedicated blocks.
_FIRST_LARGE_GROUP_ID = 1 << 62


@keeps_only_result
def similarity_classes(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    shingles_per_block: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Return each ``doc_id`` with its ``n_shingles``, ``component_id`` and input row count, ``n_rows``.

    The component id is the smallest id in the document's connected component of the similarity graph. Text is split on
    ASCII whitespace, with A to Z lowercased. A text shorter than one shingle counts as a single shingle. Null or blank
    texts match nothing. Rows that share an id are treated as one document, using the text with the most shingles.
    Each row with a null id is returned with a null component. Other columns are ignored. ``shingles_per_block`` bounds
    task memory and does not affect the result.
    """
    texts = documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), sanitize_text().alias("text")
    )
    screened = screen(texts, similarity)
    candidate_sets = screened.where("may_link AND doc_id IS NOT NULL").groupBy(
        "fingerprint"
    )
    representatives = materialize(
        candidate_sets.agg(F.min("doc_id").alias("node")), "originals"
    )
    candidates = _fetch_candidate_texts(texts, representatives, similarity)
    blocks = _CandidateBlocks(candidates, similarity, shingles_per_block)

    initial_components = connected_components(blocks.link_likely_partners())
    final_components = connected_components(
        blocks.link_the_rest(initial_components).union(initial_components)
    )
    classes = representatives.join(broadcast_if_small(final_components), "node", "left")
    classes = materialize(
        classes.select(
            "fingerprint", F.coalesce("component", "node").alias("component")
        ),
        "classes",
    )
    component_id = F.when(
        F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")
    ).alias("component_id")
    return lookup_stored(screened, classes, "fingerprint", "doc_id").select(
        "doc_id", "n_shingles", component_id, "n_rows"
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest id. All rows with a null id are kept."""
    classes = similarity_classes(documents, similarity).where(
        "doc_id != component_id OR n_rows > 1"
    )
    duplicate_ids = classes.select(
        F.col("doc_id").alias("id"), F.expr("doc_id = component_id AS stays")
    )
    packed = pack(documents, id=F.col("doc_id").cast("bigint"), text=sanitize_text())
    flagged = lookup_stored(packed, duplicate_ids, "id", "text")
    deduplicated = flagged.where("stays IS NULL").select("packed")
    if not duplicate_ids.where("stays").isEmpty():
        longest_row = F.max_by(
            "packed",
            F.struct(F.length("text"), F.xxhash64(F.col("packed").cast("string"))),
        )
        deduplicated = deduplicated.union(
            flagged.where("stays").groupBy("id").agg(longest_row).drop("id")
        )
    return unpack(deduplicated, {})


def _fetch_candidate_texts(
    texts: DataFrame, representatives: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return one text per distinct candidate shingle set, with its ``weight`` and MinHash signature."""

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tasks.Columns]:
        for batch in tasks.slice_batches(batches):
            sets = ShingleSets(batch["text"], similarity)
            expected_fingerprints = batch["fingerprint"].to_pylist()
            yield {
                "doc_id": batch["doc_id"],
                "text": batch["text"],
                "weight": sets.sizes + _BASE_WEIGHT,
                "minima": to_list_array(
                    sets.minima(_NUM_MINHASHES).ravel().view(np.int64),
                    np.full(len(batch), _NUM_MINHASHES),
                ),
                "is_wanted": [
                    actual == expected
                    for actual, expected in zip(
                        sets.fingerprints(), expected_fingerprints
                    )
                ],
            }

    candidates = lookup_stored(
        texts,
        representatives.withColumnRenamed("node", "doc_id"),
        "doc_id",
        "text",
        "inner",
    )
    schema = (
        "doc_id long, text string, weight long, minima array<long>, is_wanted boolean"
    )
    with_signatures = tasks.map_partitions(
        candidates.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")),
        compute_signatures,
        schema,
    )
    return materialize(
        with_signatures.where("is_wanted").drop("is_wanted").dropDuplicates(["doc_id"]),
        "members",
    )


class _CandidateBlocks:
    """Candidate documents, partitioned into blocks of bounded weight."""

    def __init__(self, members: DataFrame, similarity: Similarity, capacity: int):
        self._members = members
        self._similarity = similarity
        self._capacity = capacity
        self._count = math.ceil(
            (members.agg(F.sum("weight")).first()[0] or 1) / capacity
        )

    def link_likely_partners(self) -> DataFrame:
        """Join documents on their first MinHash. Oversized buckets use every MinHash, to connect their blocks."""
        buckets = self._members.select(
            "doc_id", "text", "weight", F.posexplode("minima").alias("turn", "family")
        )
        partitioned = self._deal(buckets, "doc_id").where(
            "turn = 0 OR pieces IS NOT NULL"
        )
        candidates = partitioned.withColumns(
            {
                "component": F.col("doc_id"),
                "is_indexed": F.lit(True),
                "probes": F.lit(True),
            }
        )
        return self._link(candidates, "block")

    def link_the_rest(self, known_components: DataFrame) -> DataFrame:
        """Return edges that connect all similar documents not already connected in ``known_components``."""
        partitioned = self._deal_components(known_components)
        is_shared_block = F.col("owner") < _FIRST_LARGE_GROUP_ID
        probe_docs = partitioned.drop("block", "owner").join(
            broadcast_if_small(self._visits(partitioned)), "doc_id"
        )

        # Mitigate skew by splitting a heavily probed block's probes into parts, each handled by a separate task.
        num_parts = (
            F.ceil(F.sum("weight") / (2 * self._capacity)).cast("int").alias("parts")
        )
        by_owner = (
            partitioned.select("owner", "block")
            .unionByName(probe_docs.select("owner", "weight"), True)
            .groupBy("owner")
        )
        target_blocks = by_owner.agg(
            F.collect_set("block").alias("block"), num_parts
        ).where(F.col("parts").isNotNull() | is_shared_block)
        target_blocks = broadcast_if_small(
            materialize(
                target_blocks.fillna(1).withColumn("block", F.explode("block")),
                "venues",
            )
        )
        probe_side = probe_docs.join(target_blocks, "owner").withColumn(
            "part", F.pmod(F.hash("doc_id"), "parts")
        )
        build_side = partitioned.join(target_blocks, ["owner", "block"]).withColumn(
            "part", F.expr("explode(sequence(0, parts - 1))")
        )
        probe_side = probe_side.withColumns(
            {"is_indexed": F.lit(False), "probes": F.lit(True)}
        )
        build_side = build_side.withColumns(
            {
                "is_indexed": F.lit(True),
                "probes": (F.col("part") == 0) & is_shared_block,
            }
        )
        return self._link(build_side.unionByName(probe_side), "block", "part")

    def _visits(self, partitioned: DataFrame) -> DataFrame:
        """Pair each ``doc_id`` with every higher ``owner`` that appears in one of its cheapest posting lists."""
        texts = partitioned.select("block", "owner", "doc_id", "text")
        count_postings = partial(
            segment_blocks.count_postings, self._similarity, self._count
        )
        posting_counts = tasks.map_groups(
            texts,
            ["block"],
            count_postings,
            "to long, block long, owner long, records binary",
        )
        schema = "block long, owner long, list long, later_whole long, later_less_one long, is_first boolean"
        list_stats = materialize(
            tasks.map_groups(
                posting_counts, ["to"], segment_blocks.measure_lists, schema
            ),
            "lists",
        )

        choose_probes = partial(segment_blocks.choose_probes, self._similarity)
        schema = "block long, owner long, list long, doc_ids array<long>"
        probes = tasks.map_groups(
            texts.unionByName(list_stats, True), ["block"], choose_probes, schema
        )
        hits = probes.join(
            list_stats.where("is_first").selectExpr("list", "owner AS host"), "list"
        ).where("host > owner")
        probe_ids = F.array_distinct(F.flatten(F.collect_set("doc_ids"))).alias(
            "callers"
        )
        probe_targets = (
            hits.groupBy("block", "host")
            .agg(probe_ids)
            .selectExpr("explode(callers) AS doc_id", "host AS owner")
        )
        return materialize(probe_targets, "visits")

    def _deal_components(self, known_components: DataFrame) -> DataFrame:
        """Assign each candidate a ``component``, ``block`` and ``owner``.

        Each component is bucketed by the MinHash value it shares with the most components. This co-locates near matches,
        such as documents dominated by the same passage, so that they have few blocks to probe.
        """
        labelled = self._members.join(
            broadcast_if_small(known_components.withColumnRenamed("node", "doc_id")),
            "doc_id",
            "left",
        )
        labelled = labelled.withColumn("component", F.coalesce("component", "doc_id"))
        signature = F.array(
            *(F.min(F.col("minima")[i]) for i in range(_NUM_MINHASHES))
        ).alias("minima")
        components = materialize(
            labelled.groupBy("component").agg(
                F.sum("weight").alias("weight"), signature
            ),
            "groups",
        )
        buckets = components.select(
            "component", "weight", F.explode("minima").alias("family")
        )
        shared_buckets = materialize(
            buckets.groupBy("family").count().where("count > 1"), "widespread"
        )
        top_bucket = F.max(F.struct("count", "family"))["family"].alias("family")
        selected_buckets = (
            lookup_stored(buckets, shared_buckets, "family", "component")
            .groupBy("component", "weight")
            .agg(top_bucket)
        )
        num_blocks = F.ceil(F.col("weight") / self._capacity).alias("own_blocks")
        component_blocks = self._deal(
            materialize(selected_buckets, "families"), "component"
        ).select("component", "block", num_blocks)

        salt = F.pmod(F.xxhash64("doc_id"), "own_blocks")
        is_large = F.col("own_blocks") > 1
        assignment_cols = (
            F.when(is_large, _FIRST_LARGE_GROUP_ID + F.shiftrightunsigned(key, 3))
            .otherwise(F.col("block"))
            .alias(name)
            for name, key in {
                "block": F.xxhash64("component", salt),
                "owner": F.xxhash64("component"),
            }.items()
        )
        assigned = lookup_stored(labelled, component_blocks, "component", "doc_id")
        return materialize(
            assigned.select("doc_id", "text", "weight", "component", *assignment_cols),
            "blocks",
        )

    def _deal(self, df: DataFrame, id_col: str) -> DataFrame:
        """Assign a ``block`` by MinHash bucket (``family``), salting oversized buckets across ``pieces`` blocks."""
        bucket_splits = df.groupBy("family").agg(
            F.ceil(F.sum("weight") / self._capacity).alias("pieces")
        )
        with_splits = lookup_stored(
            df,
            materialize(bucket_splits.where("pieces > 1"), "crowds"),
            "family",
            id_col,
        )
        shared_block = F.when(
            F.col("pieces").isNull(), F.pmod(F.xxhash64("family"), self._count)
        )
        salted_key = F.xxhash64(
            "family", F.pmod(F.xxhash64("family", id_col), "pieces")
        )
        return with_splits.withColumn(
            "block",
            F.coalesce(shared_block, self._count + F.shiftrightunsigned(salted_key, 3)),
        )

    def _link(self, candidates: DataFrame, *group_cols: str) -> DataFrame:
        projected = candidates.select(
            *group_cols, "doc_id", "text", "component", "is_indexed", "probes"
        )
        return tasks.map_groups(
            projected,
            group_cols,
            partial(segment_blocks.link, self._similarity),
            "one long, other long",
        )
