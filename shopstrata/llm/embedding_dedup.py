"""Detect near-duplicate embeddings by cosine similarity.

Identical vectors are deduplicated, and only compact codes are shuffled to the ``vector_index`` cells. Similarity
estimates and confidence bounds from the codes leave a few candidate pairs, and only their vectors are fetched and
compared exactly. Oversized cells are split into slices, and each pair of slices forms a tile for one task, unless both
belong to the same ball (see ``vector_balls``). Tasks emit counts and star edges, never the full list of pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstrata.errors import SettingsError
from shopstrata.llm import tasks
from shopstrata.llm.components import connected_components
from shopstrata.llm.training import hash_sample
from shopstrata.llm.vector_balls import find_balls
from shopstrata.llm.vector_index import VectorIndex
from shopstrata.operators.joins import broadcast_if_small, lookup_stored
from shopstrata.sources.scratch import keeps_only_result, materialize

_TILE_DDL = (
    "tile struct<dimensions:int,table:int,cell:long,low_slice:long,high_slice:long>"
)


@keeps_only_result
def near_duplicate_vectors(
    embeddings: DataFrame,
    *,
    min_cosine: float = 0.95,
    miss_rate: float = 1e-4,
    slice_size: int = 1024,
    sample_size: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Return each ``vec_id`` with its ``n_links``, ``component_id`` (the smallest reachable id) and ``kept`` flag.

    Pairs below ``min_cosine`` are never linked. A pair at or above it is missed with probability at most ``miss_rate``,
    regardless of table size. Up to ``sample_size`` vectors are sampled to tune cell granularity, which only affects
    performance.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked. Neither are vectors
    of different dimensions. Rows are deduplicated by id, keeping the greatest vector. Every row with a null id is kept,
    with a null ``component_id``. Other columns are ignored.
    """
    if not (0 < min_cosine < 1 and 0 < miss_rate < 1):
        raise SettingsError("The cosine and the miss rate must lie between 0 and 1.")
    df = embeddings.select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding")
    vectors = _deduplicate_by_id(df.where("vec_id IS NOT NULL"))
    sample = hash_sample(vectors, "vec_id", sample_size).toArrow()["embedding"]
    index = VectorIndex.fit(
        sample.combine_chunks(),
        vectors.count(),
        min_cosine,
        miss_rate,
        slice_size,
        seed,
    )
    schema = "vec_id long, fingerprint binary, dimensions int, code binary, cells array<long>"
    coded = materialize(tasks.map_partitions(vectors, index.describe, schema), "codes")
    first_row = F.min(F.struct(*coded.columns)).alias("first")
    distinct = (
        coded.groupBy("fingerprint")
        .agg(first_row, F.count("*").alias("copies"))
        .select("first.*", "copies")
    )

    linked = _link(materialize(distinct, "distinct_codes"), vectors, index, slice_size)
    linked = lookup_stored(
        coded.select("vec_id", "fingerprint"), linked, "fingerprint", "vec_id", "inner"
    )
    all_vectors = vectors.select("vec_id").join(linked, "vec_id", "left")
    return all_vectors.unionByName(
        df.where("vec_id IS NULL").select("vec_id"), True
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        F.expr("component IS NULL OR component = vec_id").alias("kept"),
    )


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Keep the greatest vector per id. Ids are checked first to avoid shuffling vectors when there are no duplicates."""
    if df.groupBy("vec_id").count().where("count > 1").isEmpty():
        return df
    return materialize(
        df.groupBy("vec_id").agg(F.max("embedding").alias("embedding")), "vectors"
    )


@keeps_only_result
def _link(
    coded: DataFrame, vectors: DataFrame, index: VectorIndex, slice_size: int
) -> DataFrame:
    """Return ``n_links`` and ``component`` for each ``fingerprint`` with at least one near or exact duplicate."""
    assignments = _assign_cells(coded).select("vec_id", "place")
    oversized_cells = materialize(
        assignments.groupBy("place").count().where(F.col("count") > 2 * slice_size),
        "crowded_cells",
    )
    cell_members = lookup_stored(
        assignments, oversized_cells, "place", "vec_id", "inner"
    )
    balls = broadcast_if_small(find_balls(cell_members, vectors, index.min_cosine))
    with_balls = coded.join(balls, "vec_id", "left")

    tiles = _assign_tiles(
        with_balls, _plan_slices(cell_members.join(balls, "vec_id", "left"), slice_size)
    )
    schema = f"{_TILE_DDL}, slice long, vec_id long"
    candidates = materialize(
        tasks.map_groups(tiles, ["tile"], index.shortlist, schema), "shortlist"
    )
    candidate_ids = broadcast_if_small(candidates.select("vec_id").distinct())
    candidate_vectors = with_balls.join(candidate_ids, "vec_id", "left_semi").join(
        vectors.join(candidate_ids, "vec_id", "left_semi"), "vec_id"
    )
    tile_vectors = candidates.join(candidate_vectors, "vec_id")
    verified = tasks.map_groups(
        tile_vectors, ["tile"], index.verify, "vec_id long, n_links long, reaches long"
    )
    exact_duplicates = coded.where("copies > 1").selectExpr(
        "vec_id", "copies - 1", "vec_id AS reaches"
    )
    links = materialize(
        verified.union(exact_duplicates).union(_edges_within_balls(with_balls)), "links"
    )
    components = connected_components(
        links.select("vec_id", "reaches")
    ).withColumnRenamed("node", "vec_id")
    link_counts = links.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    labelled = link_counts.join(coded, "vec_id").join(components, "vec_id", "left")
    return labelled.select(
        "fingerprint", "n_links", F.coalesce("component", "vec_id").alias("component")
    )


def _assign_cells(coded: DataFrame) -> DataFrame:
    """Explode each code into one row per index table, with its cell key in ``place``."""
    exploded = coded.select("*", F.posexplode("cells").alias("table", "cell"))
    return exploded.withColumn("place", F.struct("dimensions", "table", "cell"))


def _cell_group_key() -> Column:
    """Return the key that groups vectors by cell and ball. Vectors without a ball form one group per cell."""
    return F.struct("place", "ball").alias("party")


def _plan_slices(cell_members: DataFrame, slice_size: int) -> DataFrame:
    """Allocate slices to each group (``party``) in an oversized cell.

    Returns the group's slice count (``slices``), its offset (``first_slice``) and the cell's total (``all_slices``).
    """
    groups = cell_members.groupBy(_cell_group_key()).agg(
        F.ceil(F.count("*") / slice_size).alias("slices")
    )
    cell_window = Window.partitionBy("party.place")
    first_slice = (
        F.sum("slices").over(cell_window.orderBy("party.ball")) - F.col("slices")
    ).alias("first_slice")
    return materialize(
        groups.select(
            "*", first_slice, F.sum("slices").over(cell_window).alias("all_slices")
        ),
        "slices",
    )


def _assign_tiles(coded: DataFrame, slice_plan: DataFrame) -> DataFrame:
    """Replicate each code to every ``tile`` it belongs to, tagged with its own ``slice`` of the cell.

    In an oversized cell, each ball has dedicated slices, which do not need to be compared with each other.
    """
    planned = lookup_stored(
        _assign_cells(coded).select("vec_id", "code", _cell_group_key()),
        slice_plan,
        "party",
        "vec_id",
    )
    planned = planned.withColumn(
        "skipped", F.when(F.col("party.ball").isNotNull(), F.col("slices"))
    )
    planned = planned.fillna(
        {"slices": 1, "first_slice": 0, "all_slices": 1, "skipped": 0}
    )
    skipped = F.col("skipped")
    own_slice = (F.col("first_slice") + F.pmod(F.xxhash64("vec_id"), "slices")).alias(
        "slice"
    )
    pair_indices = F.when(
        F.col("all_slices") > skipped,
        F.sequence(F.lit(0), F.col("all_slices") - skipped - 1),
    )
    other_slice = F.col("turn") + F.when(
        F.col("turn") >= F.col("first_slice"), skipped
    ).otherwise(0)
    slice_pair = (
        F.least("slice", other_slice).alias("low_slice"),
        F.greatest("slice", other_slice).alias("high_slice"),
    )
    replicated = planned.select("*", own_slice, F.explode(pair_indices).alias("turn"))
    tile = F.struct("party.place.*", *slice_pair).alias("tile")
    return replicated.select(tile, "slice", "vec_id", "code", "party.ball")


def _edges_within_balls(coded: DataFrame) -> DataFrame:
    members = coded.where("ball IS NOT NULL").select("vec_id", "ball", "copies")
    totals = members.groupBy("ball").agg(
        F.sum("copies").alias("size"), F.min("vec_id").alias("reaches")
    )
    with_totals = lookup_stored(
        members, materialize(totals, "ball_sizes"), "ball", "vec_id"
    )
    return with_totals.selectExpr("vec_id", "size - copies", "reaches")
