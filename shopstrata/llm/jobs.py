"""Jobs that run the operators on a data folder, where each table is a file or folder named ``<table>.parquet``."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstrata.errors import MissingInputError, SettingsError
from shopstrata.llm import (
    chat,
    decontamination,
    embedding_dedup,
    html_extraction,
    jaccard_join,
    licenses,
    mixing,
    quality,
    token_shards,
    toxicity,
)
from shopstrata.llm.shingle_sets import Similarity
from shopstrata.sources import files
from shopstrata.sources.scratch import materialize
from shopstrata.sources.tables import OutputFolder

SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
DEFAULT_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    path = files.join_path(folder, f"{table}.parquet")
    if not files.exists(spark, path):
        raise MissingInputError(f"The input table {table} is missing: expected {path}.")
    return spark.read.parquet(path)


def in_fold(fold: int, num_folds: int) -> Column:
    """Return a predicate for rows whose ``doc_id`` hashes to ``fold``. Rows with a null id belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page, without menus, ads, comments and other boilerplate."""
    pages = read_table(spark, data_dir, "pages")
    extracted = html_extraction.extract_main_text(
        pages, html_extraction.fit_block_classifier(pages)
    )
    return extracted.select("page_id", "url", "text", "n_chars")


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation as ChatML, with the spans of the assistant messages."""
    return chat.format_conversations(read_table(spark, data_dir, "conversations"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses whose notice or text appears in each document."""
    return licenses.find_licenses(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality. One third of the labels are ``held_out`` from training for evaluation."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(1, 3)
    model = quality.fit_quality_classifier(
        documents, read_table(spark, data_dir, "labels").where(~is_held_out)
    )
    return quality.score_quality(documents, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. One fifth of the labels are ``held_out`` from training for evaluation."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(0, 5)
    model = toxicity.fit_toxicity_model(
        documents, read_table(spark, data_dir, "labels").where(~is_held_out)
    )
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def near_duplicate_classes(
    spark: SparkSession, data_dir: str, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Label every document with the smallest id in its near-duplicate cluster, using an exact Jaccard join."""
    documents = read_table(spark, data_dir, "documents")
    return jaccard_join.similarity_classes(
        documents, Similarity(shingle_words, min_percent)
    ).drop("n_rows")


def embedding_duplicates(
    spark: SparkSession, data_dir: str, min_cosine: float = 0.95
) -> DataFrame:
    """Cluster embeddings by cosine similarity and flag one per connected component to keep."""
    return embedding_dedup.near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), min_cosine=min_cosine
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a ``benchmark`` item, either verbatim or with names and numbers changed."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return decontamination.mark_contamination(
        documents, read_table(spark, data_dir, "benchmark")
    ).drop("text")


def source_mix(
    spark: SparkSession,
    data_dir: str,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    max_epochs: int = 3,
) -> DataFrame:
    """Compute how many words each document contributes to a corpus-sized mix, with ``weights`` assigned to sources."""
    documents = read_table(spark, data_dir, "documents")
    metric_cols = (
        mixing.word_count().alias("size"),
        mixing.prose_share().alias("quality"),
    )
    doc_metrics = materialize(
        documents.select("doc_id", "source", *metric_cols), "measured"
    )
    mixed = mixing.mix_sources(
        doc_metrics, weights, size="size", quality="quality", max_epochs=max_epochs
    )
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write the documents as binary token shards, then read them back to return each document's offset and checksum."""
    return write_and_list_tokens(
        read_table(spark, data_dir, "documents"), output_dir, tokenizer_file
    )


def write_and_list_tokens(
    documents: DataFrame, output_dir: str | None, tokenizer_file: str | None
) -> DataFrame:
    """Write shards to the ``tokens`` folder. If no tokenizer is given, load the default one from ``TOKENIZER_DIR``."""
    if not tokenizer_file and "TOKENIZER_DIR" not in os.environ:
        raise SettingsError(
            f"Name a tokenizer file, or set TOKENIZER_DIR to the folder of {DEFAULT_TOKENIZER}."
        )
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
    )
    shard_dir = OutputFolder(documents.sparkSession, output_dir).path("tokens")
    token_shards.write_token_shards(
        documents, shard_dir, tokenizer_file, end_id=END_OF_DOCUMENT
    )
    stored_tokens = token_shards.read_token_shards(
        documents.sparkSession, shard_dir, as_bytes=True
    )
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )
