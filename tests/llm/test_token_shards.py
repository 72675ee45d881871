from __future__ import annotations

import math
import os
import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shopstrata.errors import MissingInputError
from shopstrata.llm import jobs, token_encoder
from shopstrata.llm.elias_fano import EliasFano
from shopstrata.llm.shard_format import ShardReader
from shopstrata.llm.token_shards import read_token_shards, write_token_shards
from tests.llm.corpora import create_documents_df, prose, with_conflicting_columns


def get_tokenizer_path(name: str = jobs.DEFAULT_TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_texts(texts: list, name: str = jobs.DEFAULT_TOKENIZER) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 9)),
    st.integers(1, 90),
    st.data(),
)
def test_elias_fano_round_trips_any_slice(values, repeats, data):
    values = sorted(values * repeats)
    encoded = EliasFano.from_bytes(
        EliasFano.encode(np.array(values, np.uint64)).to_bytes()
    )
    start, stop = sorted(data.draw(st.integers(0, len(values))) for _ in range(2))
    assert encoded.select(start, stop).tolist() == values[start:stop]
    assert encoded.select(0, len(encoded)).tolist() == values


def test_elias_fano_size_is_near_optimal():
    offsets = np.cumsum(np.random.default_rng(0).integers(1, 2000, 100_000))
    encoded = EliasFano.encode(offsets)
    assert (
        8 * len(encoded.to_bytes()) / len(offsets)
        < math.log2(offsets[-1] / len(offsets)) + 2.2
    )
    assert [encoded[i] for i in (0, 255, 256, 99_999)] == offsets[
        [0, 255, 256, 99_999]
    ].tolist()
    with pytest.raises(ValueError, match="ascending"):
        EliasFano.encode(offsets[::-1])


@pytest.mark.parametrize(
    ("name", "by_words"), [(jobs.DEFAULT_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_reference_tokenizer(monkeypatch, name, by_words):
    monkeypatch.setattr(token_encoder, "REMEMBERED_BYTES", 20_000)
    rng = random.Random(1)
    fragments = [
        *"aZ.,!?;:'  \t\n\r\v\f\x1c\x85\xa0\0\xe9\xdf12<|>",
        *map(chr, (0x301, 0x338, 0x3A3, 0x130, 0x1F381)),
    ]
    fragments += ["'s", "'ll", "word", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(4000)]
    encoder = token_encoder.TokenEncoder(
        Path(get_tokenizer_path(name)).read_text("utf-8")
    )
    encoded = [
        ids
        for i in range(0, 4000, 200)
        for ids in encoder.encode(pa.array(texts)[i : i + 200]).to_pylist()
    ]
    assert encoder.reads_words_alone == by_words and encoded == encode_texts(
        texts, name
    )


def test_token_ids_job_returns_offset_and_checksum_per_document(spark, sample_shop):
    doc_ids, texts = zip(
        *sorted(
            jobs.read_table(spark, sample_shop, "documents")
            .select("doc_id", "text")
            .collect()
        )
    )
    ids = [np.array([*tokens, 2], "<u4") for tokens in encode_texts(texts)]
    expected = zip(
        doc_ids,
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        map(zlib.crc32, ids),
    )
    assert sorted(jobs.token_ids(spark, sample_shop).collect()) == list(expected)


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_edge_case_rows_round_trip_in_order_across_shards(
    spark, tmp_path, configure, end_id
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(2)
    rows = [
        (-(2**63), "first"),
        (-5, None),
        (0, ""),
        *[(7, "a copy")] * 40,
        (8, prose(rng, 50) * 3000),
    ]
    rows += [
        *((doc_id, prose(rng, 30)) for doc_id in range(9, 90)),
        (2**63 - 1, "last"),
        *[(None, "no id")] * 2,
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rng.sample(rows, len(rows))), "tie", "start"
    )
    output_dir = str(tmp_path / "token ids")

    manifest_df = write_token_shards(
        docs_df, output_dir, get_tokenizer_path(), end_id=end_id, tokens_per_shard=100
    )

    ids = [[*tokens, end_id] for tokens in encode_texts([text for _, text in rows])]
    expected = zip(
        (doc_id for doc_id, _ in rows),
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        ids,
    )
    assert sorted(
        read_token_shards(spark, output_dir).collect(), key=lambda row: row.start
    ) == list(expected)
    assert manifest_df.count() > 20


def test_skewed_duplicate_rows_are_split_across_tasks(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [(1, "before"), *[(2, "one of many copies")] * 800, (3, "after")]

    manifest_df = write_token_shards(
        create_documents_df(spark, rows).repartition(8),
        str(tmp_path),
        get_tokenizer_path(),
        end_id=2,
    )

    assert max(entry.n_documents for entry in manifest_df.collect()) < 400
    offsets = accumulate(
        (len(tokens) + 1 for tokens in encode_texts([text for _, text in rows])),
        initial=0,
    )
    stored_df = read_token_shards(spark, str(tmp_path)).select("start", "doc_id")
    assert sorted(stored_df.collect()) == [
        (start, doc_id) for start, (doc_id, _) in zip(offsets, rows)
    ]


def test_shard_supports_lookup_and_memory_mapping_without_spark(spark, tmp_path):
    texts = [f"document number {i}" for i in range(600)]
    docs_df = create_documents_df(
        spark, [(3 * i, text) for i, text in enumerate(texts)]
    )
    (entry,) = write_token_shards(
        docs_df, str(tmp_path), get_tokenizer_path(), end_id=2
    ).collect()
    with ShardReader(str(tmp_path / entry.file)) as shard:
        assert (len(shard), shard.find(900), len(shard.find(901))) == (
            600,
            range(300, 301),
            0,
        )
        token_mmap = np.memmap(tmp_path / entry.file, "<u2", "r", shape=entry.n_tokens)
        assert token_mmap[shard.boundaries[300] : shard.boundaries[301]].tolist() == [
            *encode_texts(texts)[300],
            2,
        ]
        assert shard.document_at(shard.boundaries[301] - 1) == 300

    (tmp_path / "cut short").write_bytes((tmp_path / entry.file).read_bytes()[:-1])
    with pytest.raises(MissingInputError, match="not a complete shard"):
        ShardReader(str(tmp_path / "cut short"))


def test_reads_only_latest_run_even_if_empty(spark, tmp_path):
    for rows in ([(1, "one"), (2, "two")], [(3, "three")], []):
        write_token_shards(
            create_documents_df(spark, rows),
            str(tmp_path),
            get_tokenizer_path(),
            end_id=2,
        )
        assert [
            row.doc_id for row in read_token_shards(spark, str(tmp_path)).collect()
        ] == [row[0] for row in rows]
