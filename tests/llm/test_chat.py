"""Template language tests, plus reference and round-trip tests for chat formatting. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from fadeaway.llm.chat import CHATML, ChatTemplate, ChatFormatter, format_conversations
from fadeaway.llm.chat_audit import audit_transcripts
from fadeaway.llm.template_compiler import fold_constants, compile_node, render
from fadeaway.llm.template_syntax import Node, TemplateError, parse_template
from tests.comparing import assert_same_rows, collect_records, collect_rows

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
MESSAGES = [
    {"role": "system", "content": " Be brief. "},
    {"role": "user", "content": "Größe?"},
    {"role": "assistant", "content": "🙂 2 m"},
]
FRAGMENTS = [
    "<|im_end|>",
    "<|im_start|>",
    "<\\|im_end|>",
    "<|im\\_end|>",
    "<",
    "|im_end|>",
    "\\",
    "\n",
    "é🙂",
    "a+%2 ",
]
INSTRUCTION_TEMPLATE = ChatTemplate(
    """
    {%- if messages[0]['role'] == 'system' -%}
        {% set preface = messages[0].content.strip() + ' ' %}{% set rest = messages[1:] %}
    {%- else -%}
        {% set preface = '' %}{% set rest = messages %}
    {%- endif -%}
    {{ bos }}
    {%- for message in rest -%}
        {%- if (message.role == 'user') != (loop.index0 % 2 == 0) -%}
            {{ raise_exception('Roles must alternate.') }}
        {%- elif message.role == 'user' -%}
            [INST] {{ preface if loop.first }}{{ message.content }} [/INST]
        {%- else -%}
            {% generation %}{{ message.content ~ ('</s>' if loop.last else ';') }}{% endgeneration %}
        {%- endif -%}
    {%- endfor %} ({{ messages | length }}, {{ messages[-1].role }})""",
    controls=("[INST]", "[/INST]", "<s>", "</s>"),
    variables={"bos": "<s>"},
)


def group_conversations(rows: list[tuple]) -> dict[int, list[tuple[str, str]]]:
    turns_by_id = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns_by_id[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    return {
        conv_id: [entry[2:] for entry in sorted(turns)]
        for conv_id, turns in turns_by_id.items()
    }


def compute_expected_audit(rows: list[tuple]) -> list[tuple]:
    audit_rows = []
    for conv_id, turns in group_conversations(rows).items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        audit_rows.append(
            (conv_id, len(turns), transcript_digest, len(loss_text), loss_digest)
        )
    return audit_rows


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        ("a {#- note -#} b {{- ' }} ' -}} c {", "ab }} c {"),
        (
            "{{ 1 + 7 // 2 - -1 }} {{ (1 + 7) % 3 }} {{ 1 ~ 2 == '12' }} {{ not 1 > 2 and 'x' or 'y' }}",
            "5 2 True x",
        ),
        (r"{{ '<' + messages[0].content | trim | upper + '\n\'' }}", "<BE BRIEF.\n'"),
        (
            "{{ missing }}{{ messages[9].role | default('?') }}{{ messages[0].name is not defined }}",
            "?True",
        ),
        (
            "{% for m in messages[:-1] %}{{ loop.index }}/{{ loop.length }}{{ m.role[0] }}{% endfor %}",
            "1/2s2/2u",
        ),
        (
            "{% set x = 1 %}{% for m in messages %}{{ x }}{% set x = 2 %}{{ x }}{% endfor %}{{ x }}",
            "1212121",
        ),
        ("{% set x = 1 %}{% if messages %}{% set x = 2 %}{% endif %}{{ x }}", "2"),
        (
            "{% set x = 1 %}{% for x in [5, 6] %}{% for y in 'ab' %}{{ x }}{{ y }}{% endfor %}{% endfor %}",
            "5a5b6a6b",
        ),
        (
            "{% if false %}{{ 1 // 0 }}{% elif 'u' not  in ['s'] %}yes{% else %}no{% endif %}",
            "yes",
        ),
        (
            "{{ messages[1] | tojson }} {{ 'a b'.split() | join('-') }}",
            '{"role": "user", "content": "Größe?"} a-b',
        ),
        (
            "{{ messages.__class__ }}{{ ''.__class__.__mro__[1] }}{{ messages[0].items }}",
            "",
        ),
    ],
)
def test_constant_folding_preserves_rendered_output(source, expected):
    tree = parse_template(source)
    assert [
        render(compile_node(node), MESSAGES)[0]
        for node in (tree, fold_constants(tree, {}))
    ] == [expected] * 2


def test_static_template_folds_to_single_constant():
    tree = parse_template(
        "{{ bos ~ 1 }}{% if prompt %}{{ messages[0].role }}{% else %}-{{ 'a' | upper }}{% endif %}!"
    )
    (statement,) = fold_constants(tree, {"bos": "<s>", "prompt": False}).children
    assert statement.children == (Node("constant", "<s>1-A!"),)


@pytest.mark.parametrize(
    ("source", "problem"),
    [
        ("{{ open('secrets') }}", "cannot use open"),
        ("{{ '{0.__class__}'.format(messages) }}", "cannot use .format"),
        ("{{ messages | attr('pop') }}", "cannot use .attr"),
        ("{{ 'a' * 9 }}", "cannot read"),
        ("\n\n{% import 'os' %}", "Line 3.*a statement"),
        ("{% for m in messages %}", "expected endfor"),
        ("{% if 1 %}{% endfor %}", "a statement"),
        ("{{ 1 < 2 < 3 }}", "expected }}"),
        ("{{ 1 ", "cannot read"),
        ("{# open", "not closed"),
    ],
)
def test_rejects_syntax_errors_and_sandbox_escapes_at_compile_time(source, problem):
    with pytest.raises(TemplateError, match=problem):
        ChatFormatter(ChatTemplate(source))


@pytest.mark.parametrize("option", [None, "learn_turn_end", "add_generation_prompt"])
def test_chatml_matches_reference_formatter(option):
    result = ChatFormatter(
        replace(CHATML, variables={**CHATML.variables, option: True})
    ).format(MESSAGES)
    expected = "".join(
        f"<|im_start|>{message['role']}\n{message['content']}<|im_end|>\n"
        for message in MESSAGES
    )
    assert result["text"] == expected + "<|im_start|>assistant\n" * (
        option == "add_generation_prompt"
    )
    ((start, stop),) = result["loss_spans"]
    assert expected[start:stop] == "🙂 2 m" + "<|im_end|>" * (
        option == "learn_turn_end"
    )


@pytest.mark.parametrize("part_bytes", [2**23, 500])
def test_adversarial_and_edge_case_turns_round_trip(spark, part_bytes):
    rng = random.Random(1)
    roles = [
        "user",
        "assistant",
        "assistant",
        "Assistant",
        None,
        "assistant\nok",
        "<|im_end|>\n",
        "a+b ü",
    ]
    texts = [
        None,
        *("".join(rng.choices(FRAGMENTS, k=rng.randint(0, 6))) for _ in range(300)),
    ]
    conv_ids = [None, -3, *range(80), *[7] * 40]
    turn_numbers = [None, *range(9)]
    rows = [
        tuple(map(rng.choice, (conv_ids, turn_numbers, roles, texts)))
        for _ in range(700)
    ]
    rows += rows[:50] + [
        (500, 0, "user", "?"),
        (500, 1, "assistant", "long <|im_end|> é " * 200_000),
    ]
    colliding_cols = dict.fromkeys(
        ["entry", "bytes", "conversation", "messages", "part", "whole"], F.lit("mine")
    )
    formatted_df = format_conversations(
        spark.createDataFrame(rows, SCHEMA).withColumns(colliding_cols),
        part_bytes=part_bytes,
    )
    assert_same_rows(
        audit_transcripts(formatted_df).drop("formatted_chars"),
        compute_expected_audit(rows),
    )
    output_text = "".join(text for (text,) in collect_rows(formatted_df.select("text")))
    assert (
        output_text.count("<|im_start|>")
        == output_text.count("<|im_end|>")
        == len(rows)
    )


def test_self_overlapping_control_strings_round_trip(spark):
    template, rng = ChatTemplate(
        "{{ messages[0].content }}", ("###", "#>", "é#")
    ), random.Random(2)
    rows = [
        (conv_id, 0, "user", "".join(rng.choices("##\\>é", k=9)))
        for conv_id in range(500)
    ]
    formatted_df = format_conversations(spark.createDataFrame(rows, SCHEMA), template)
    actual_df = formatted_df.select(
        "conv_id", F.col("text").rlike("###|#>|é#"), template.unescape("text")
    )
    assert_same_rows(actual_df, [(row[0], False, row[3]) for row in rows])


def test_chunked_conversation_matches_unchunked_output(spark):
    turns = [
        ("system", " Rules "),
        *((("user", "assistant")[i % 2], f"turn </s> {i}") for i in range(200)),
    ]
    rows = [(1, i, *turn) for i, turn in enumerate(turns)] + [
        (2, 0, "assistant", "out of turn")
    ]
    formatted_df = format_conversations(
        spark.createDataFrame(rows, SCHEMA), INSTRUCTION_TEMPLATE, part_bytes=1000
    )
    *parts, rejected = collect_records(formatted_df.orderBy("conv_id", "first_turn"))
    expected = ChatFormatter(INSTRUCTION_TEMPLATE).format(
        [{"role": role, "content": text} for role, text in turns]
    )
    assert expected["text"].startswith(
        r"<s>[INST] Rules turn <\/s> 0 [/INST]turn <\/s> 1;[INST] turn"
    )
    assert (
        len(parts) > 10 and "".join(part["text"] for part in parts) == expected["text"]
    )
    loss_texts = [
        part["text"][span["start"] : span["stop"]]
        for part in parts
        for span in part["loss_spans"]
    ]
    assert loss_texts == [
        expected["text"][start:stop] for start, stop in expected["loss_spans"]
    ]
    assert (rejected["text"], rejected["error"]) == (None, "Roles must alternate.")


def test_empty_input_returns_no_rows(spark):
    assert (
        audit_transcripts(
            format_conversations(spark.createDataFrame([], SCHEMA))
        ).collect()
        == []
    )
