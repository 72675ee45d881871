"""Tests for chat formatting. The turns are synthetic, and some deliberately mimic control strings."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shopstrata.llm import chat
from shopstrata.llm.chat import (
    CHATML,
    compute_chatml_digests,
    format_conversations,
    parse_chatml,
)
from shopstrata.llm.template_compiler import ChatTemplate, Turn, unescape
from shopstrata.llm.template_syntax import Constant, Print, TemplateError, Variable
from tests.comparison import assert_same_rows
from tests.llm.corpora import create_documents_df, with_conflicting_columns

SCHEMA = "conv_id long, turn long, role string, text string"
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from([*"\\<|>\n é", "<|im_end|>", "<|im_start|>", "assistant"])
).map("".join)


def render_messages(template: ChatTemplate, messages: list[tuple[str, str]]):
    return template.compile()(
        Turn(*message, i, len(messages)) for i, message in enumerate(messages)
    )


def make_loop_template(body: str, **constants) -> ChatTemplate:
    return ChatTemplate(
        "{% for m in messages %}" + body + "{% endfor %}", constants=constants
    )


@pytest.mark.parametrize(
    ("body", "expected"),
    [
        ("{{ m.role | upper }}: {{ m['content'] | trim }};", "USER: Hi;BOT: Yo;"),
        ("{{ loop.index }}/{{ loop.length }}{{ ',' if not loop.last }}", "1/2,2/2"),
        (
            "{% if m.role == 'x' %}a{% elif loop.first and 'H' in m.content %}b{% else %}c{% endif %}",
            "bc",
        ),
        (
            "{{ 1 + 7 % 4 - 2 }}{{ (1 + 7) % 4 ~ '' }}{{ not loop.index0 >= 1 or none }}",
            "20True20None",
        ),
        (
            "{{ loop.index0 and 3 % loop.index0 }}{{ loop.first or 3 % loop.index0 }}",
            "0True00",
        ),
        (
            ' {#- note -#} a\n {{- "}}\\n" -}} \nb {% if true -%} c {%- endif %}',
            "a}}\nb c" * 2,
        ),
    ],
)
def test_templates_render_expected_text(body, expected):
    assert (
        render_messages(
            make_loop_template(body), [("user", " Hi "), ("bot", "Yo")]
        ).text
        == expected
    )


def test_constants_are_folded_and_dead_branches_dropped():
    body = "[{{ name | upper if false else name ~ (1 + 1) }}]{% if loud %}!{% else %}.{% endif %}{{ m.role }}"
    assert make_loop_template(body, name="x", loud=False).folded() == (
        Print(Constant("[x2].")),
        Print(Variable(("role",))),
    )


def test_constant_folding_short_circuits_conditions():
    body = "{% if loud and m.role == 'x' %}!{% endif %}{{ loud or m.role }}"
    assert make_loop_template(body, loud=False).folded() == (
        Print(Variable(("role",))),
    )


def test_escapes_control_string_starting_with_escaped_character():
    template = ChatTemplate(
        r"{% for m in messages %}{{ m.content | escape('\n') }}{% endfor %}",
        ["\nUser:"],
    )
    text = render_messages(template, [("user", "a\nUser: b\\")]).text
    assert "\nUser:" not in text and unescape(text) == "a\nUser: b\\"


@pytest.mark.parametrize(
    ("body", "problem"),
    [
        ("{{ m.__class__ }}", "cannot use m.__class__"),
        ("{{ m.role.upper }}", "cannot use"),
        ("{{ open }}", "cannot use open"),
        ("{{ m.role | eval }}", "no filter eval"),
        ("{{ open('x') }}", "'}}' is expected"),
        ("{{ 'a' * 9 }}", "unknown sign"),
        ("{{ '%999999999d' % 1 }}", "misuses %"),
        ("{% for n in messages %}{% endfor %}", "cannot be nested"),
        ("\n{% include 'x' %}", "Line 2.*'include' is not expected"),
        ("{% if true %}", "'endfor' is not expected"),
        ("{{ }}", "a value is expected"),
        ("{% endfor %}{% for m in messages %}", "exactly one loop"),
        pytest.param("{{" + "(" * 5000, "nested too deeply", id="endless brackets"),
    ],
)
def test_rejects_invalid_templates_and_sandbox_escapes(body, problem):
    with pytest.raises(TemplateError, match=problem):
        make_loop_template(body).compile()


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.just("assistant") | ADVERSARIAL_TEXT, ADVERSARIAL_TEXT), min_size=1
    )
)
def test_messages_round_trip_without_turn_injection(messages):
    rendering = render_messages(CHATML, messages)
    assert (
        rendering.text.count("<|") == 2 * len(messages)
        and parse_chatml(rendering.text) == messages
    )
    loss_texts = [
        unescape(rendering.text[start:end]) for start, end in rendering.loss_spans
    ]
    assert loss_texts == [text for role, text in messages if role == "assistant"]


def test_supports_loss_on_turn_end_and_generation_prompt():
    options = {"learn_turn_end": True, "add_generation_prompt": True}
    rendering = render_messages(
        ChatTemplate(CHATML.source, ("<|",), CHATML.constants | options),
        [("assistant", "a")],
    )
    assert (
        rendering.text == "<|im_start|>assistant\na<|im_end|>\n<|im_start|>assistant\n"
    )
    assert [rendering.text[start:end] for start, end in rendering.loss_spans] == [
        "a<|im_end|>"
    ]


def test_long_conversation_parts_concatenate_to_full_rendering(spark):
    template = ChatTemplate(
        "<s>"
        + make_loop_template(
            "{{ loop.index }}/{{ loop.length }} {{ m.content }} "
        ).source
        + "</s>"
    )
    rows = [(1, 3 * i - 50, "user", f"t{i}") for i in range(1000)]
    parts = format_conversations(
        create_documents_df(spark, random.Random(1).sample(rows, 1000), SCHEMA),
        template,
    ).collect()
    assert len(parts) > 20 and not any(part.is_whole for part in parts)
    assert (
        "".join(part.text for part in sorted(parts))
        == render_messages(template, [row[2:] for row in rows]).text
    )


def test_skewed_turn_numbers_are_split_across_tasks_in_order(
    spark, configure, monkeypatch
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(chat, "MOST_ROWS_PER_STRETCH", 200)
    template = make_loop_template("{{ loop.index }}/{{ loop.length }} {{ m.content }} ")
    rows = [
        (None, -500, "user", "first"),
        *[(None, 0, "user", "a copy")] * 900,
        (None, 500, "user", "between"),
    ]
    rows += [(None, None, "user", f"t{i:03}") for i in range(600)]
    turns_df = create_documents_df(
        spark,
        [*random.Random(1).sample(rows, len(rows)), (1, 0, "user", "alone")],
        SCHEMA,
    )

    parts = format_conversations(turns_df.repartition(8), template).collect()

    assert [part.text for part in parts if part.is_whole] == ["1/1 alone "]
    texts = [
        part.text
        for part in sorted(parts, key=lambda part: part.first_turn)
        if part.conv_id is None
    ]
    assert "".join(texts) == render_messages(template, [row[2:] for row in rows]).text
    assert max(text.count("/") for text in texts) < 600


def test_digests_handle_edge_case_conversations(spark):
    def compute_expected_digest(conv_id: int | None, turns: list[tuple]) -> tuple:
        messages = [(role or "", text or "") for _, role, text in turns]
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        loss_text = "".join(text for role, text in messages if role == "assistant")
        hashes = [sha256(text.encode()).hexdigest() for text in (transcript, loss_text)]
        return (
            conv_id,
            len(turns),
            hashes[0],
            len(loss_text),
            hashes[1],
            len(render_messages(CHATML, messages).text),
        )

    conversations = {
        1: [
            (0, None, "a"),
            (1, "assistant", None),
            (1, "user", "a"),
            (1, "user", "a"),
            (None, "assistant", "\\"),
        ],
        2: [(i, "assistant", "\N{WRAPPED PRESENT}<|" * 300_000) for i in range(4)],
        3: [(i, ("user", "assistant")[i % 2], f"t{i}") for i in range(700)],
        None: [(5, "user", "")],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, turns in conversations.items()
        for turn in reversed(turns)
    ]
    turns_df = with_conflicting_columns(
        create_documents_df(spark, rows, SCHEMA), "position", "length", "count"
    )
    expected = [
        compute_expected_digest(*conversation) for conversation in conversations.items()
    ]
    assert_same_rows(
        compute_chatml_digests(format_conversations(turns_df)).collect(), expected
    )
    assert (
        compute_chatml_digests(format_conversations(turns_df.where("false"))).collect()
        == []
    )
