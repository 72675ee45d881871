"""Classify document quality with a byte-level convolutional network applied to the full text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shopstrata.llm import tasks
from shopstrata.llm.byte_network import CHUNK_BYTES, ByteNetwork, chunk_texts, train
from shopstrata.llm.frames import sanitize_text
from shopstrata.llm.training import sample_labelled_documents, with_prediction


def fit_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    max_examples: int = 8192,
    chunks_per_example: int = 16,
    steps: int = 500,
    seed: int = 0,
) -> ByteNetwork:
    """Train a classifier on the texts whose ``doc_id`` has a ``label`` of 1 (high quality) or 0 (low quality).

    Training is deterministic and uses at most ``max_examples`` documents, with up to ``chunks_per_example`` chunks
    spaced evenly across each one. The defaults limit this to 32 MB. With no labels, every score is 0.5.
    """

    def sample_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
        for batch in tasks.slice_batches(batches):
            chunks, counts = chunk_texts(batch["text"])
            sampled_chunks = [
                doc_chunks[
                    np.linspace(
                        0,
                        len(doc_chunks) - 1,
                        min(len(doc_chunks), chunks_per_example),
                        dtype=int,
                    )
                ].tobytes()
                for doc_chunks in np.split(chunks, np.cumsum(counts)[:-1])
            ]
            yield {"label": batch["label"], "chunks": sampled_chunks}

    sample = sample_labelled_documents(documents, labels, label, max_examples).select(
        "label", "text"
    )
    examples = sorted(
        tasks.map_partitions(
            sample, sample_chunks, "label int, chunks binary"
        ).collect()
    )
    chunks = np.frombuffer(b"".join(row.chunks for row in examples), np.uint8).reshape(
        -1, CHUNK_BYTES
    )
    counts = np.array([len(row.chunks) // CHUNK_BYTES for row in examples], np.int64)
    return train(
        chunks,
        counts,
        np.array([row.label for row in examples], np.float32),
        steps,
        seed,
    )


def score_quality(documents: DataFrame, network: ByteNetwork) -> DataFrame:
    """Add ``score``, the probability that ``text`` is high quality, and ``predicted``, without a shuffle.

    Each row is scored independently on its full text, so duplicate rows and null ids need no special handling. Null
    text is scored as an empty string. Other columns pass through unless an output column has the same name.
    """
    score_udf = tasks.make_text_udf(
        documents.sparkSession,
        lambda texts: pa.array(network.probabilities(texts)),
        "double",
    )
    return with_prediction(documents, score_udf(sanitize_text()))
