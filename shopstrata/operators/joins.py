"""Skew-aware joins and size-checked broadcast helpers."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstrata.sources.scratch import materialize

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024

HOT_KEY_SAMPLE_RATE = 0.01
# Keys with fewer sampled rows than this are too rare to cause a straggler task.
HOT_KEY_MIN_SAMPLE_COUNT = 20
PIECES_PER_PARTITION = 8

# Maximum number of keys to push down as an IN filter. Larger key sets use a min/max range filter.
MAX_PUSHDOWN_KEYS = 256

# Maximum Bloom filter size in 64-bit words, for key sets too large to broadcast. Affects performance only.
SIEVE_WORDS = 2**19


def fits_broadcast(rows: DataFrame, copies: int = 1) -> bool:
    """Check whether the estimated size of ``rows`` times ``copies`` is within the broadcast limit."""
    row_overhead = 32 + 8 * len(rows.columns)
    size_bytes = rows.selectExpr(
        f"sum(octet_length(CAST(struct(*) AS STRING)) + {row_overhead})"
    ).first()[0]
    return (size_bytes or 0) * copies <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``rows`` is within the broadcast limit; otherwise return it unchanged."""
    return F.broadcast(rows) if fits_broadcast(rows) else rows


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left equi-join in which null keys match each other."""
    aliases = {key: f"right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def join_group_summary(
    rows: DataFrame, summary: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join each row to its group's single summary row.

    If ``by`` is empty, the one global summary row is added as a literal to avoid a join.
    """
    if by:
        return join_null_safe(
            rows, broadcast_if_small(materialize(summary, "summary")), by, "left"
        )
    summary_row = summary.selectExpr("to_json(struct(*))").first()
    summary_literal = F.from_json(
        F.lit(summary_row[0] if summary_row else "{}"), summary.schema
    )
    return (
        rows.withColumn("group_summary", summary_literal)
        .select("*", "group_summary.*")
        .drop("group_summary")
    )


def among(large_df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Semi-join the stored table ``large_df`` to the much smaller ``keys_df``."""
    return build_key_filter(keys_df, keys)(large_df)


def build_key_filter(
    keys_df: DataFrame, keys: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a stored table to the rows whose ``keys`` occur in ``keys_df``.

    A predicate on the first key is pushed down, enabling data skipping on tables sorted by it. The exact join is
    broadcast if the key set is small enough. Otherwise it is salted and prefiltered with :func:`build_bloom_splitter`.
    """
    wanted = keys_df.select(*keys).dropna().distinct()
    key_values = (
        [row[0] for row in wanted.take(MAX_PUSHDOWN_KEYS + 1)]
        if len(keys) == 1
        else None
    )
    if key_values is not None and len(key_values) <= MAX_PUSHDOWN_KEYS:
        in_key_set = F.col(keys[0]).isin(key_values)
        return lambda df: df.where(in_key_set)
    wanted = materialize(wanted, "keys")
    in_key_range = F.col(keys[0]).between(
        *wanted.agg(F.min(keys[0]), F.max(keys[0])).first()
    )
    if fits_broadcast(wanted):
        return lambda df: df.where(in_key_range).join(
            F.broadcast(wanted), list(keys), "left_semi"
        )[df.columns]
    bloom_split = build_bloom_splitter(wanted, keys)
    return lambda df: _salted_semi_join(
        bloom_split(df.where(in_key_range))[0], wanted, keys
    )[df.columns]


def build_bloom_splitter(
    keys_df: DataFrame, keys: Sequence[str]
) -> Callable[[DataFrame], tuple[DataFrame, DataFrame]]:
    """Return a function that splits rows into possible matches in ``keys_df`` and non-matches, without a shuffle.

    Each key sets one bit in a bounded Bloom filter, which is broadcast. There are no false negatives, so only the
    possible matches need the exact join. The ``keys`` must have the same types on both sides.
    """
    position_sql = (
        f"pmod(xxhash64({', '.join(f'`{key}`' for key in keys)}), {64 * SIEVE_WORDS})"
    )
    word_index = F.expr(f"{position_sql} DIV 64")
    bit_mask = F.expr(f"shiftleft(1L, int({position_sql} % 64))")
    bloom_filter = keys_df.groupBy(word_index.alias("sieve_word")).agg(
        F.bit_or(bit_mask).alias("sieve_bits")
    )
    may_match = F.coalesce("sieve_bits", F.lit(0)).bitwiseAND(bit_mask) != 0

    def split_rows(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        joined = rows.join(
            F.broadcast(bloom_filter), word_index == F.col("sieve_word"), "left"
        )
        return (
            joined.where(may_match)[rows.columns],
            joined.where(~may_match)[rows.columns],
        )

    return split_rows


def _salted_semi_join(
    rows: DataFrame, wanted: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi-join with hot keys salted. A shuffle hash join built on ``wanted`` avoids sorting the larger ``rows``."""
    rows, wanted = (df.withColumn("key", F.struct(*keys)) for df in (rows, wanted))
    if (hot_keys := find_hot_keys(rows, "key")) is not None:
        (rows, wanted), keys = _with_salt(
            rows, wanted, "key", rows.columns, hot_keys
        ), [*keys, "salt"]
    return rows.drop("key").join(wanted.hint("shuffle_hash"), list(keys), "left_semi")


def find_hot_keys(rows: DataFrame, key: str) -> DataFrame | None:
    """Return the ``key_hash`` and salt bucket count (``pieces``) of each hot key, or None if there are none.

    A key is hot if it holds more than one bucket's share of the sampled rows. There are therefore fewer hot keys than
    buckets regardless of table size, so the result is safe to broadcast.
    """
    sample = rows.select(F.xxhash64(key).alias("key_hash")).sample(
        HOT_KEY_SAMPLE_RATE, seed=0
    )
    row_count = F.col("count")
    is_key = F.col("key_hash").isNotNull()
    frequent = materialize(
        sample.rollup("key_hash").count().where(row_count >= HOT_KEY_MIN_SAMPLE_COUNT),
        "frequent_keys",
    )
    sample_size, max_key_count = frequent.agg(
        F.max(row_count), F.max(F.when(is_key, row_count))
    ).first()
    total_buckets = PIECES_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    if not max_key_count or total_buckets * max_key_count <= sample_size:
        return None
    num_buckets = (
        F.ceil(total_buckets * row_count / sample_size).cast("int").alias("pieces")
    )
    return frequent.where(is_key).select("key_hash", num_buckets).where("pieces > 1")


def with_pieces(rows: DataFrame, key: str, hot: DataFrame) -> DataFrame:
    """Add a ``pieces`` column with each key's salt bucket count from :func:`find_hot_keys`, defaulting to 1."""
    joined = rows.withColumn("key_hash", F.xxhash64(key)).join(
        F.broadcast(hot), "key_hash", "left"
    )
    return joined.withColumn("pieces", F.coalesce("pieces", F.lit(1))).drop("key_hash")


def lookup(
    facts: DataFrame, dimension: DataFrame, key: str, salt_by: str, how: str = "left"
) -> DataFrame:
    """Perform a many-to-one left or inner join from facts to a dimension.

    Facts with a hot key are salted by their unique column ``salt_by``, and the dimension row is replicated once per
    salt value. Sampling for hot keys affects only partition balance, never the result.
    """
    hot_keys = find_hot_keys(facts, key)
    if hot_keys is None:
        return facts.join(dimension, key, how)
    salted, replicated = _with_salt(facts, dimension, key, [salt_by], hot_keys)
    return salted.join(replicated, [key, "salt"], how).drop("salt")


def _with_salt(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    salt_by: Sequence[str],
    hot: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    salted = with_pieces(facts, key, hot).withColumn(
        "salt", F.pmod(F.hash(*salt_by), "pieces")
    )
    replicated = with_pieces(dimension, key, hot).withColumn(
        "salt", F.expr("explode(sequence(0, pieces - 1))")
    )
    return salted.drop("pieces"), replicated.drop("pieces")


def lookup_stored(
    facts: DataFrame, dimension: DataFrame, key: str, salt_by: str, how: str = "left"
) -> DataFrame:
    """Like :func:`lookup`, but broadcast the dimension if it fits. The size check is cheap for a stored table."""
    if fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), key, how)
    return lookup(facts, dimension, key, salt_by, how)
