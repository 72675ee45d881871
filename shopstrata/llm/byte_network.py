"""A small byte-level convolutional text classifier, with its backpropagation and optimizer.

Each text is split into overlapping chunks. The bytes are embedded, passed through a 1D convolution and max-pooled per
filter and chunk. A hidden layer maps the pooled features to a chunk logit, and the text's logit is the mean over its
chunks. Pooling first runs over short windows, and the hidden layer also receives how often a window has the same maxima
as the previous one. This feature detects repetition regardless of the repeated content.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import as_strided, sliding_window_view

from shopstrata.llm.arrays import lengths_to_offsets, concat_ranges, row_indices
from shopstrata.llm.training import sigmoid

CHUNK_BYTES = 256
# Chunks overlap by more than the filter width, so every filter-sized byte sequence is fully contained in some chunk.
CHUNK_STRIDE = 240
FILTER_BYTES = 8
BYTE_EMBEDDING_DIM = 8
NUM_FILTERS = 24
POOL_WINDOW_BYTES = 20
HIDDEN_UNITS = 24
# Pads texts shorter than one chunk. This byte never occurs in UTF-8.
PADDING = 0xFF

_CHUNKS_PER_BATCH = 64
_TEXTS_PER_STEP, _CHUNKS_PER_TEXT = 32, 2


def chunk_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all chunks as rows of bytes, and the chunk count per text. A text's last chunk is aligned to its end."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
    last_start = np.maximum(sizes - CHUNK_BYTES, 0)
    counts = -(-last_start // CHUNK_STRIDE) + 1
    text_ids = row_indices(counts)
    starts = lengths_to_offsets(sizes)[text_ids] + np.minimum(
        concat_ranges(0, counts) * CHUNK_STRIDE, last_start[text_ids]
    )
    buffer = np.frombuffer(b"".join([*encoded, bytes(CHUNK_BYTES)]), np.uint8)
    chunks = sliding_window_view(buffer, CHUNK_BYTES)[starts]
    chunks[np.arange(CHUNK_BYTES) >= sizes[text_ids, None]] = PADDING
    return chunks, counts


@dataclass
class ByteNetwork:
    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> ByteNetwork:
        """Initialize random weights with a zeroed output layer, so that every text starts at probability 0.5."""

        def init_weights(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        return cls(
            embedding=init_weights(0.5, 256, BYTE_EMBEDDING_DIM),
            filters=init_weights(0.1, NUM_FILTERS, FILTER_BYTES * BYTE_EMBEDDING_DIM),
            hidden=init_weights(NUM_FILTERS**-0.5, NUM_FILTERS + 1, HIDDEN_UNITS),
            hidden_bias=init_weights(0, HIDDEN_UNITS),
            output=init_weights(0, HIDDEN_UNITS),
            output_bias=init_weights(0, 1),
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        chunks, counts = chunk_texts(texts)
        batches = (
            chunks[start : start + _CHUNKS_PER_BATCH]
            for start in range(0, len(chunks), _CHUNKS_PER_BATCH)
        )
        pooled = np.concatenate(
            [_pool(self._responses(batch), batch) for batch in batches]
        )
        logits = self._activations(pooled) @ self.output + self.output_bias
        return sigmoid(np.bincount(row_indices(counts), logits) / counts)

    def gradients(
        self, chunks: np.ndarray, labels: np.ndarray
    ) -> tuple[float, dict[str, np.ndarray]]:
        """Return the mean cross-entropy and gradients by parameter. Each label needs equally many consecutive chunks."""
        feature_maps = self._responses(chunks)
        argmax = feature_maps.argmax(axis=0).T
        pooled = _pool(feature_maps, chunks)
        activations = self._activations(pooled)
        logits = (
            (activations @ self.output + self.output_bias)
            .reshape(len(labels), -1)
            .mean(axis=1)
        )

        grad_output = np.repeat(
            sigmoid(logits) - labels, len(chunks) // len(labels)
        ) / len(chunks)
        grad_hidden = np.outer(grad_output, self.output) * (activations > 0)
        grad_pooled = grad_hidden @ self.hidden[:NUM_FILTERS].T
        peak_bytes = chunks[
            np.arange(len(chunks))[:, None, None],
            argmax[:, :, None] + np.arange(FILTER_BYTES),
        ]
        peak_inputs = self.embedding[peak_bytes].reshape(len(chunks), NUM_FILTERS, -1)
        grad_inputs = (grad_pooled[:, :, None] * self.filters).reshape(
            -1, BYTE_EMBEDDING_DIM
        )
        return float(np.logaddexp(0, logits * (1 - 2 * labels)).mean()), {
            "embedding": np.stack(
                [
                    np.bincount(peak_bytes.ravel(), column, 256)
                    for column in grad_inputs.T
                ],
                axis=1,
            ),
            "filters": np.einsum("cf,cfi->fi", grad_pooled, peak_inputs),
            "hidden": pooled.T @ grad_hidden,
            "hidden_bias": grad_hidden.sum(axis=0),
            "output": activations.T @ grad_output,
            "output_bias": grad_output.sum(keepdims=True),
        }

    def _responses(self, chunks: np.ndarray) -> np.ndarray:
        """Return the convolution feature maps, indexed by position, filter and chunk."""
        inputs = np.ascontiguousarray(
            self.embedding.take(chunks.T, axis=0).transpose(0, 2, 1)
        )
        shape = (
            CHUNK_BYTES - FILTER_BYTES + 1,
            FILTER_BYTES * BYTE_EMBEDDING_DIM,
            len(chunks),
        )
        return self.filters @ as_strided(inputs, shape, inputs.strides, writeable=False)

    def _activations(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled @ self.hidden + self.hidden_bias, 0)


def _pool(feature_maps: np.ndarray, chunks: np.ndarray) -> np.ndarray:
    """Max-pool each filter per chunk, and append the mean number of filters whose maximum repeats in the next window."""
    tail_start = len(feature_maps) // POOL_WINDOW_BYTES * POOL_WINDOW_BYTES
    window_max = (
        feature_maps[:tail_start]
        .reshape(-1, POOL_WINDOW_BYTES, NUM_FILTERS, len(chunks))
        .max(axis=1)
    )
    is_text = chunks[:, POOL_WINDOW_BYTES:tail_start:POOL_WINDOW_BYTES].T != PADDING
    repetition = ((window_max[1:] == window_max[:-1]).sum(axis=1) * is_text).sum(
        axis=0
    ) / (is_text.sum(axis=0) + 1)
    chunk_max = np.maximum(
        window_max.max(axis=0), feature_maps[tail_start:].max(axis=0)
    )
    return np.vstack([chunk_max, repetition.astype(chunk_max.dtype)]).T


def train(
    chunks: np.ndarray, counts: np.ndarray, labels: np.ndarray, steps: int, seed: int
) -> ByteNetwork:
    """Train with Adam on class-balanced batches, then correct the output bias for the true class prior.

    With fewer than two classes, training is skipped and every text is scored with the smoothed frequency of label 1.
    """
    rng = np.random.default_rng(seed)
    model = ByteNetwork.untrained(rng)
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    chunk_offsets = lengths_to_offsets(counts)
    exp_avg, exp_avg_sq = (
        {name: np.zeros_like(param) for name, param in vars(model).items()}
        for _ in range(2)
    )
    for step in range(1, steps + 1) if all(map(len, class_indices)) else ():
        batch = np.concatenate(
            [rng.choice(indices, _TEXTS_PER_STEP // 2) for indices in class_indices]
        )
        text_ids = np.repeat(batch, _CHUNKS_PER_TEXT)
        _, gradients = model.gradients(
            chunks[chunk_offsets[text_ids] + rng.integers(counts[text_ids])],
            labels[batch],
        )
        step_size = (
            0.02
            * min(step / 10, 1.02 - step / steps)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for name, param in vars(model).items():
            exp_avg[name] += 0.1 * (gradients[name] - exp_avg[name])
            exp_avg_sq[name] += 0.01 * (np.square(gradients[name]) - exp_avg_sq[name])
            param -= step_size * exp_avg[name] / (np.sqrt(exp_avg_sq[name]) + 1e-6)
    model.output_bias += np.log(
        (len(class_indices[1]) + 1) / (len(class_indices[0]) + 1)
    )
    return model
