"""Toxicity scoring for text, after reversing the obfuscation used to evade content filters.

Deobfuscated text is scored by its words. A word's stems are the word itself and its prefixes. Each stem is weighted by
how much more frequent it is in toxic documents than in clean ones, and a word takes the maximum weight of its stems.
Logistic regression, trained on out-of-fold weights, converts a text's weight per word into a probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.llm import characters as chars
from shopstrata.llm import tasks
from shopstrata.llm.arrays import (
    SpanHashes,
    to_list_array,
    from_list_array,
    row_indices,
    mix64,
    find_true_runs,
)
from shopstrata.llm.character_model import fit_character_model
from shopstrata.llm.deobfuscation import Deobfuscator
from shopstrata.llm.frames import sanitize_text
from shopstrata.llm.training import (
    fit_logistic,
    sample_labelled_documents,
    sigmoid,
    with_prediction,
)
from shopstrata.sources.scratch import scratch_scope, materialize

STEM_LENGTHS = range(3, 9)
# A stem gets a positive weight only if its toxic-to-clean frequency ratio exceeds this minimum. Counts are smoothed
# first to suppress noise, by discounting the toxic count and adding a pseudocount to the clean count.
_LEAST_RATIO = 4.0
_CHANCE_TOXIC_USES = 1.5
_CHANCE_CLEAN_USES = 1.0
_NUM_FOLDS = 5
# Prior regression coefficients, which classify every text as clean.
_PRIOR = np.array([-3.0, 0.0, 0.0])


class Words:
    """A tokenized batch of texts. For each token, ``text`` is its text index and ``number`` its vocabulary index."""

    def __init__(self, texts: Sequence[str]):
        buffer = chars.CharacterBuffer(texts)
        starts, ends = find_true_runs(chars.is_letter(buffer.codes))
        self._hashes = SpanHashes(buffer.codes)
        self.per_text = buffer.per_text(starts)
        self.text = row_indices(self.per_text)
        self.number, self.distinct = pd.factorize(self._hashes.between(starts, ends))
        token_indices = np.empty(len(self.distinct), np.int64)
        token_indices[self.number] = np.arange(len(starts))
        self._starts = starts[token_indices]
        self._lengths = (ends - starts)[token_indices]

    def stems(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield vocabulary indices and stem hashes, first for whole words and then for each prefix length."""
        yield np.arange(len(self.distinct)), mix64(self.distinct).view(np.int64)
        for length in STEM_LENGTHS:
            word_ids = np.flatnonzero(self._lengths > length)
            yield word_ids, self._hashes.between(
                self._starts[word_ids], self._starts[word_ids] + length
            ).view(np.int64)

    def features(self, stems: pd.Index, weights: np.ndarray) -> np.ndarray:
        """Return each text's features: intercept, square root of weight per word, and log of distinct-word weight."""
        word_weights = np.zeros(len(self.distinct))
        padded_weights = np.append(weights, 0)
        for word_ids, hashes in self.stems():
            word_weights[word_ids] = np.maximum(
                word_weights[word_ids], padded_weights[stems.get_indexer(hashes)]
            )
        has_weight = (word_weights > 0)[self.number]
        weighted_tokens = pd.DataFrame(
            {"text": self.text[has_weight], "word": self.number[has_weight]}
        )
        total_weight, distinct_weight = (
            np.bincount(
                tokens["text"], word_weights[tokens["word"]], len(self.per_text)
            )
            for tokens in (weighted_tokens, weighted_tokens.drop_duplicates())
        )
        return np.stack(
            [
                np.ones(len(total_weight)),
                np.sqrt(100 * total_weight / (self.per_text + 100)),
                np.log1p(distinct_weight),
            ],
            axis=1,
        )


@dataclass(frozen=True)
class ToxicityModel:
    character_costs: np.ndarray
    stems: np.ndarray
    stem_weights: np.ndarray
    coefficients: np.ndarray

    @cached_property
    def _tools(self) -> tuple[Deobfuscator, pd.Index]:
        return Deobfuscator(self.character_costs), pd.Index(self.stems)

    def __reduce__(self):
        return type(self), (
            self.character_costs,
            self.stems,
            self.stem_weights,
            self.coefficients,
        )

    def probabilities(self, texts: Sequence[str]) -> np.ndarray:
        deobfuscator, stem_index = self._tools
        return sigmoid(
            Words(deobfuscator.restore(texts)).features(stem_index, self.stem_weights)
            @ self.coefficients
        )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    label: str = "toxic",
    max_examples: int = 20_000,
    max_stems: int = 100_000,
) -> ToxicityModel:
    """Fit the character model on all documents and the classifier on at most ``max_examples`` labelled ones.

    The ``label`` column is 1 for toxic and 0 for clean. The model keeps the top ``max_stems`` stems by weight. Without
    toxic examples, it classifies every text as clean.
    """
    character_costs = fit_character_model(documents)
    with scratch_scope(documents.sparkSession):
        sample = deobfuscate_texts(
            sample_labelled_documents(documents, labels, label, max_examples),
            character_costs,
        )
        fold = F.pmod(F.hash("restored"), _NUM_FOLDS).alias("fold")
        sample = materialize(
            sample.select("label", fold, F.col("restored").alias("text")), "restored"
        )
        stems, weights = _fit_stem_weights(sample, max_stems)

        def compute_out_of_fold_features(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tasks.Columns]:
            stem_index = pd.Index(stems)
            for batch in tasks.slice_batches(batches):
                for fold in np.unique(batch["fold"]):
                    fold_batch = batch.filter(batch["fold"].to_numpy() == fold)
                    features = Words(fold_batch["text"].to_pylist()).features(
                        stem_index, weights[:, fold]
                    )
                    yield {
                        "label": fold_batch["label"],
                        "features": to_list_array(
                            features.ravel(), [len(_PRIOR)] * len(fold_batch)
                        ),
                    }

        featurized = tasks.map_partitions(
            sample, compute_out_of_fold_features, "label int, features array<double>"
        )
        examples = sorted(featurized.collect())
    features = np.array([row.features for row in examples]).reshape(-1, len(_PRIOR))
    coefficients = fit_logistic(
        features, np.array([row.label for row in examples]), _PRIOR, stiffness=0.1
    )
    return ToxicityModel(character_costs, stems, weights[:, _NUM_FOLDS], coefficients)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the whole ``text`` is toxic, and ``predicted``, without a shuffle.

    Rows are scored independently on their text, so duplicate rows and null ids need no special handling. Null text is
    scored as an empty string. Other columns pass through unless they share a name with an output column.
    """

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(texts.to_pylist()))

    return with_prediction(
        documents,
        tasks.make_text_udf(documents.sparkSession, score, "double")(sanitize_text()),
    )


def deobfuscate_texts(documents: DataFrame, character_costs: np.ndarray) -> DataFrame:
    """Add ``restored``: the lowercased, deobfuscated ``text``, or an empty string if it is null."""

    def deobfuscate(texts: pa.Array) -> pa.Array:
        return pa.array(
            Deobfuscator(character_costs).restore(texts.to_pylist()), pa.string()
        )

    deobfuscate_udf = tasks.make_text_udf(documents.sparkSession, deobfuscate, "string")
    return documents.withColumn("restored", deobfuscate_udf(sanitize_text()))


def _fit_stem_weights(
    sample: DataFrame, max_stems: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top stems and their weight matrix: one column per held-out fold, then one fitted on all folds."""
    stem_counts = materialize(
        tasks.map_partitions(
            sample, _count_stems, "stem long, fold int, label int, uses long"
        ),
        "stems",
    )
    label_totals = dict(stem_counts.groupBy("label").sum("uses").collect())
    offset = math.log(label_totals.get(0, 1) / label_totals.get(1, 1) / _LEAST_RATIO)

    def build_weight_sql(held_out_fold: int) -> str:
        toxic, clean = (
            f"sum(IF(label = {label} AND fold != {held_out_fold}, uses, 0))"
            for label in (1, 0)
        )
        return f"greatest(0D, {offset}D + ln(({toxic} - {_CHANCE_TOXIC_USES}D) / ({clean} + {_CHANCE_CLEAN_USES}D)))"

    stem_weights = stem_counts.groupBy("stem").agg(
        F.expr(
            f"array({', '.join(map(build_weight_sql, range(_NUM_FOLDS + 1)))}) AS weights"
        )
    )
    overall_weight = F.col("weights")[_NUM_FOLDS]
    top_stems = (
        stem_weights.where(overall_weight > 0)
        .orderBy(overall_weight.desc(), "stem")
        .limit(max_stems)
        .toArrow()
    )
    return top_stems["stem"].to_numpy(), from_list_array(top_stems["weights"])[
        0
    ].reshape(-1, _NUM_FOLDS + 1)


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
    """Count stems by fold and label. A word counts once per document, so one spam page cannot make it toxic."""
    for batch in tasks.slice_batches(batches, 4 * tasks.SLICE_BYTES):
        for (fold, label), texts in batch.to_pandas().groupby(["fold", "label"])[
            "text"
        ]:
            words = Words(texts)
            deduplicated_words = pd.unique(
                words.number * len(texts) + words.text
            ) // len(texts)
            document_frequencies = np.bincount(
                deduplicated_words, minlength=len(words.distinct)
            )
            word_ids, stems = map(np.concatenate, zip(*words.stems()))
            stem_ids, stems = pd.factorize(stems)
            counts = np.bincount(stem_ids, document_frequencies[word_ids]).astype(
                np.int64
            )
            yield {
                "stem": stems,
                "fold": np.full(len(counts), fold),
                "label": np.full(len(counts), label),
                "uses": counts,
            }
