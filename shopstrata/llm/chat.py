"""Format conversations as training text with a loss mask.

A conversation does not have to fit in a single task. Turns are grouped by turn number into chunks (the ``stretch``
column), and cumulative chunk counts give each turn its position. A long conversation is rendered in several parts that
can be concatenated. Oversized chunks, caused by duplicate or null turn numbers, are split further into sorted ranges.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstrata.llm import tasks
from shopstrata.llm.frames import sanitize_text
from shopstrata.llm.template_compiler import ChatTemplate, Turn, unescape
from shopstrata.operators.joins import broadcast_if_small
from shopstrata.operators.selection import KEY_RANGE, with_key_ranges
from shopstrata.sources.scratch import materialize

CHATML = ChatTemplate(
    source=r"""
{%- for message in messages -%}
    {{ turn_start ~ message.role | escape('\n') ~ '\n' }}
    {%- if message.role == 'assistant' -%}
        {% generation %}{{ message.content | escape }}{{ turn_end if learn_turn_end }}{% endgeneration %}
        {{- turn_end if not learn_turn_end }}
    {%- else -%}
        {{ message.content | escape }}{{ turn_end }}
    {%- endif -%}
    {{ '\n' }}
{%- endfor -%}
{%- if add_generation_prompt %}{{ turn_start ~ 'assistant\n' }}{% endif -%}
""".strip(),
    control_strings=("<|",),
    constants={
        "turn_start": "<|im_start|>",
        "turn_end": "<|im_end|>",
        "learn_turn_end": False,
        "add_generation_prompt": False,
    },
)
_CHATML_TURN = re.compile(
    r"<\|im_start\|>((?:[^\\\n]|\\.)*)\n(.*?)<\|im_end\|>\n", re.DOTALL
)

TURNS_PER_CHUNK = 128
MOST_ROWS_PER_STRETCH = 1 << 13
CHARACTERS_PER_PART = 1 << 20
_STRETCH = ["conversation", "stretch"]
_TURN_ORDER = ["turn", "role", "text"]
_PART_SCHEMA = "conv_id long, first_turn long, is_whole boolean, text string, loss_spans array<struct<start:int,end:int>>"
_DIGEST_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = CHATML,
    *,
    turns_per_stretch: int = TURNS_PER_CHUNK,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` into parts with a ``text`` and its ``loss_spans``.

    A typical conversation produces one part, flagged ``is_whole``. Parts of a long one are ordered by ``first_turn``.
    Every row is a turn, including duplicates. Null turn numbers sort last, and ties are broken by role, then text. A
    null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Other columns are
    ignored.
    """
    template.compile()
    conversation = F.struct(F.col("conv_id").cast("bigint").alias("conv_id"))
    chunk_id = F.coalesce(F.floor(F.col("turn") / turns_per_stretch), F.lit(2**63 - 1))
    df = turns.select(
        conversation, chunk_id, "turn", sanitize_text("role"), sanitize_text()
    )
    df = df.toDF("conversation", "stretch", "turn", "role", "text")
    df, counts = _split_oversized_chunks(df)

    join_keys = [*_STRETCH, KEY_RANGE]
    window = Window.partitionBy("conversation")
    offset = (
        F.sum("count").over(window.orderBy("stretch", KEY_RANGE)) - F.col("count")
    ).alias("before")
    chunk_offsets = counts.select(
        *join_keys, offset, F.sum("count").over(window).alias("length")
    )
    position = (
        F.col("before")
        + F.row_number().over(Window.partitionBy(*join_keys).orderBy(*_TURN_ORDER))
        - 1
    )
    # Use a sort-merge join: the offsets table grows with the input, and the rows must be shuffled by these keys anyway.
    indexed = df.join(chunk_offsets.hint("merge"), join_keys)
    indexed = indexed.select(
        "conversation.conv_id",
        "stretch",
        "role",
        "text",
        position.alias("position"),
        "length",
    )
    return tasks.map_partitions(indexed, partial(_render, template), _PART_SCHEMA)


def compute_chatml_digests(parts: DataFrame) -> DataFrame:
    """Parse ``CHATML`` output into each conversation's length, plus counts and SHA-256 of its turns and loss spans.

    Comparing these with digests of the input verifies that no text was lost, altered or misparsed as markup. Hashing
    is sequential, so all parts of a conversation are streamed through a single task.
    """
    multipart = (
        parts.where("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "first_turn")
    )
    return tasks.map_partitions(
        parts.where("is_whole").union(multipart), _digest_batches, _DIGEST_SCHEMA
    )


def parse_chatml(text: str) -> list[tuple[str, str]]:
    """Return the unescaped role and content of each turn."""
    return [
        (unescape(role), unescape(content))
        for role, content in _CHATML_TURN.findall(text)
    ]


def _split_oversized_chunks(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the rows with a ``key_range`` that increases in sort order within a chunk, and each range's ``count``."""
    counts = materialize(df.groupBy(*_STRETCH).count(), "stretches")
    is_oversized = F.col("count") > MOST_ROWS_PER_STRETCH
    default_range = {KEY_RANGE: F.lit(0)}
    if counts.where(is_oversized).isEmpty():
        return df.withColumns(default_range), counts.withColumns(default_range)
    oversized_keys = broadcast_if_small(counts.where(is_oversized).select(*_STRETCH))
    # Break ties between identical rows by source partition ID, which is stable across task retries.
    oversized_rows = df.withColumn("origin", F.spark_partition_id()).join(
        oversized_keys, _STRETCH, "left_semi"
    )
    split = with_key_ranges(oversized_rows, *_STRETCH, *_TURN_ORDER, "origin").drop(
        "origin"
    )
    return (
        split.unionByName(
            df.join(oversized_keys, _STRETCH, "left_anti").withColumns(default_range)
        ),
        split.groupBy(*_STRETCH, KEY_RANGE)
        .count()
        .unionByName(counts.where(~is_oversized).withColumns(default_range)),
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (
        row
        for batch in tasks.slice_batches(batches)
        for row in zip(*batch.to_pydict().values())
    )


def _batch_rows(rows: Iterable[dict]) -> Iterator[tasks.Columns]:
    buffer, size = [], 0
    for row in rows:
        buffer.append(row)
        size += len(row.get("text", "")) + tasks.ROW_BYTES
        if size >= tasks.SLICE_BYTES:
            yield {name: [row[name] for row in buffer] for name in buffer[0]}
            buffer, size = [], 0
    if buffer:
        yield {name: [row[name] for row in buffer] for name in buffer[0]}


def _group_consecutive_turns(
    rows: Iterable[tuple],
) -> Iterator[tuple[int | None, list[Turn]]]:
    for (conv_id, _), chunk_rows in groupby(rows, itemgetter(0, 1)):
        turns, size = [], 0
        for turn in (Turn(*row[2:]) for row in chunk_rows):
            if turns and (
                size >= CHARACTERS_PER_PART or turn.position != turns[-1].position + 1
            ):
                yield conv_id, turns
                turns, size = [], 0
            turns.append(turn)
            size += len(turn.content) + tasks.ROW_BYTES
        yield conv_id, turns


def _render(
    template: ChatTemplate, batches: Iterator[pa.RecordBatch]
) -> Iterator[tasks.Columns]:
    render = template.compile()

    def render_part(conv_id: int | None, turns: list[Turn]) -> dict:
        rendered = render(turns)
        metadata = {
            "conv_id": conv_id,
            "first_turn": turns[0].position,
            "is_whole": len(turns) == turns[0].length,
        }
        return {**metadata, "text": rendered.text, "loss_spans": rendered.loss_spans}

    return _batch_rows(
        render_part(*group) for group in _group_consecutive_turns(_rows(batches))
    )


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
    return _batch_rows(
        _digest_conversation(conv_id, parts)
        for conv_id, parts in groupby(_rows(batches), itemgetter(0))
    )


def _digest_conversation(conv_id: int | None, parts: Iterable[tuple]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for *_, text, spans in parts:
        turns = parse_chatml(text)
        loss_text = "".join(
            unescape(text[span["start"] : span["end"]]) for span in spans
        )
        turns_hash.update(
            "".join(f"{role}\n{content}\n" for role, content in turns).encode()
        )
        loss_hash.update(loss_text.encode())
        for name, items in zip(counts, (turns, loss_text, text)):
            counts[name] += len(items)
    return {
        "conv_id": conv_id,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **counts,
    }
