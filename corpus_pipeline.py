"""Build binary training data from raw documents: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes the session, the previous stage's output, and the data directory, from which it reads labels and
benchmark items. All stages except the last preserve the input columns. See the operators' docstrings for how nulls,
empty texts and duplicate rows are handled. Empty input produces empty output at every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstrata.llm import jobs
from shopstrata.llm.decontamination import mark_contamination
from shopstrata.llm.frames import pack, unpack
from shopstrata.llm.jaccard_join import drop_near_duplicates
from shopstrata.llm.mixing import mix_sources, prose_share, repeat_copies, word_count
from shopstrata.llm.quality import fit_quality_classifier, score_quality
from shopstrata.sources.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents in ``sf_dir``."""
    model = fit_quality_classifier(
        *(jobs.read_table(spark, sf_dir, table) for table in ("documents", "labels"))
    )
    return unpack(
        score_quality(_pack_rows(docs, "text"), model).where("predicted = 1"), {}
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the first in each group of exact or near duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    flagged = mark_contamination(
        _pack_rows(docs, "doc_id", "text"), jobs.read_table(spark, sf_dir, "benchmark")
    )
    return unpack(flagged.where("NOT contaminated"), {})


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights, returning one row for each time a document is sampled."""
    packed = _pack_rows(docs, "doc_id", "source", "text")
    return unpack(
        repeat_copies(
            mix_sources(
                packed, jobs.SOURCE_WEIGHTS, size=word_count(), quality=prose_share()
            )
        ),
        {},
    )


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the binary shards, then read them back and return each document's location and checksum."""
    return jobs.write_and_list_tokens(docs, output_dir, tokenizer_file=None)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, staging intermediate results as Parquet. Shards go to ``<output_dir>/tokens``."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    *transform_stages, (_, write_stage) = STAGES
    for name, stage in transform_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return write_stage(spark, docs, sf_dir, output_dir)


def _pack_rows(docs: DataFrame, *input_columns: str) -> DataFrame:
    """Pack each row alongside an operator's input columns, so its output cannot overwrite a document column."""
    return pack(docs, **{name: F.col(name) for name in input_columns})
