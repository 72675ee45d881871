"""Read and write a corpus as binary token shards, sorted by ascending ``doc_id``.

Each task encodes one range of document ids and streams it to uniquely named shards. The ``manifest`` table lists only
the shards of successful tasks, so orphaned files from a lost executor or an earlier run are never read.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstrata.llm import tasks
from shopstrata.llm.arrays import to_binary_array, from_list_array, lengths_to_offsets
from shopstrata.llm.frames import sanitize_text
from shopstrata.llm.shard_format import ShardReader, ShardWriter
from shopstrata.llm.token_encoder import encoder_for
from shopstrata.sources import files
from shopstrata.sources.tables import OutputFolder

MANIFEST = "manifest"
DOCUMENTS_PER_SHARD = 1 << 18
_TEXT_BYTES_PER_BATCH = 4 << 20
_TOKENS_PER_BATCH = 1 << 20


def write_token_shards(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    *,
    end_id: int,
    tokens_per_shard: int = 1 << 27,
) -> DataFrame:
    """Tokenize every ``text``, append ``end_id`` to each, write the shards to ``folder`` and return the manifest.

    ``tokenizer_file`` is a ``tokenizers`` JSON file on the submitting machine. The folder must be on a file system that
    pyarrow can write to. A shard is closed soon after it reaches ``tokens_per_shard``.

    Every row becomes a document, including duplicates. Rows with the same ``doc_id`` are ordered by a hash of their
    text, and null ids sort last. A null or empty text produces only ``end_id``. Other columns are ignored.
    """
    output = OutputFolder(documents.sparkSession, folder)
    sort_keys = (F.col("doc_id").asc_nulls_last(), F.col("tie"), F.col("origin"))
    texts_df = documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), sanitize_text().alias("text")
    )
    # Use the source partition id as a tiebreaker, so that range partitioning can split large groups of duplicate rows.
    keyed_df = texts_df.withColumns(
        {"tie": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    sorted_df = keyed_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    write_partition = partial(
        _write_shards,
        output.folder,
        Path(tokenizer_file).read_text("utf-8"),
        end_id,
        tokens_per_shard,
    )
    schema = "file string, doc_id long, tie long, origin int, sequence int, n_documents long, n_tokens long"
    shards_df = tasks.map_partitions(sorted_df, write_partition, schema)
    cumulative_window = Window.orderBy(*sort_keys, "sequence").rowsBetween(
        Window.unboundedPreceding, 0
    )
    start_offset = (
        F.sum("n_tokens").over(cumulative_window) - F.col("n_tokens")
    ).alias("start")
    manifest_df = shards_df.select(
        "file",
        F.col("doc_id").alias("first_doc_id"),
        "n_documents",
        "n_tokens",
        start_offset,
    )
    return output.replace(MANIFEST, manifest_df)


def read_token_shards(
    spark: SparkSession, folder: str, *, as_bytes: bool = False
) -> DataFrame:
    """Return each document's ``doc_id``, ``start`` (its token offset in the corpus), ``n_tokens`` and ``token_ids``.

    ``token_ids`` is an array or, if ``as_bytes`` is set, a binary value of packed little-endian uint32 integers.
    """
    folder = files.qualify_path(spark, folder)
    manifest_df = spark.read.parquet(files.join_path(folder, MANIFEST)).select(
        "file", "start"
    )
    repartitioned_df = manifest_df.repartition(
        max(1, min(manifest_df.count(), tasks.task_count(spark)))
    )
    schema = f"doc_id long, start long, n_tokens long, token_ids {'binary' if as_bytes else 'array<int>'}"
    return tasks.map_partitions(
        repartitioned_df, partial(_read_shards, folder, as_bytes), schema
    )


def _write_shards(
    folder: str,
    tokenizer: str,
    end_id: int,
    tokens_per_shard: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tasks.Columns]:
    batch_iter = tasks.slice_batches(
        batches, min(_TEXT_BYTES_PER_BATCH, tokens_per_shard)
    )
    for shard_index, first_batch in enumerate(batch_iter):
        encoder = encoder_for(tokenizer)
        relative_path = f"shards/{uuid4().hex}.ids"
        writer = ShardWriter(
            files.join_path(folder, relative_path),
            id_bytes=2 if max(encoder.highest_id, end_id) < 2**16 else 4,
        )
        for batch in chain([first_batch], batch_iter):
            ids, lengths = from_list_array(encoder.encode(batch["text"]))
            writer.append(
                batch["doc_id"], np.insert(ids, np.cumsum(lengths), end_id), lengths + 1
            )
            if (
                writer.n_tokens >= tokens_per_shard
                or writer.n_documents >= DOCUMENTS_PER_SHARD
            ):
                break
        writer.finish()
        counts = {"n_documents": [writer.n_documents], "n_tokens": [writer.n_tokens]}
        first_key = {
            column: first_batch[column][:1] for column in ("doc_id", "tie", "origin")
        }
        yield {
            "file": [relative_path],
            **first_key,
            "sequence": [shard_index],
            **counts,
        }


def _read_shards(
    folder: str, as_bytes: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[tasks.Columns]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with ShardReader(files.join_path(folder, entry["file"])) as reader:
            start_doc = 0
            while start_doc < len(reader):
                token_offset = reader.boundaries[start_doc]
                end_doc = max(
                    reader.document_at(token_offset + _TOKENS_PER_BATCH), start_doc + 1
                )
                token_lists = reader.token_ids(start_doc, end_doc)
                ids, lengths = from_list_array(token_lists)
                yield {
                    "doc_id": reader.doc_ids(start_doc, end_doc),
                    "start": entry["start"]
                    + token_offset
                    + lengths_to_offsets(lengths)[:-1],
                    "n_tokens": lengths,
                    "token_ids": (
                        to_binary_array(ids.astype("<u4"), lengths)
                        if as_bytes
                        else token_lists
                    ),
                }
                start_doc = end_doc
