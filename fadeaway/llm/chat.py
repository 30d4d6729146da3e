"""Apply a chat template to conversations, producing training text and the spans used to compute the loss.

Turns are shuffled once, by conversation. Conversation sizes are computed first: one that is too large for a single
row is indexed and split into parts without being collected in one task. The parts concatenate to the exact full text.
"""

import json
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fadeaway.llm.frames import limit_arrow_batch_size, release_memory
from fadeaway.llm.template_compiler import (
    MessageSlice,
    fold_constants,
    compile_node,
    render,
)
from fadeaway.llm.template_syntax import TemplateError, parse_template
from fadeaway.operators.columns import summarize
from fadeaway.operators.joins import join_lookup
from fadeaway.operators.ranking import add_running_total
from fadeaway.workspace import materialize, materialize_and_measure

PART_BYTES = 2**20
# Per-turn overhead on top of the role and text, so that parts made of empty turns are also bounded in size.
_TURN_BYTES = 64
_MESSAGES_AGG = {"messages": "sort_array(collect_list(entry)).message"}
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))
_RENDERED_TYPE = pa.struct(
    {"text": pa.string(), "loss_spans": _SPANS_TYPE, "error": pa.string()}
)
_RENDERED_DDL = (
    "text string, loss_spans array<struct<start bigint, stop bigint>>, error string"
)


def _escape_regex(text: str) -> str:
    """Escape ``text`` so that it matches literally in both Python and Java regexes."""
    return "".join(
        f"\\x{ord(character):02x}" if character.isascii() else character
        for character in text
    )


@dataclass(frozen=True)
class ChatTemplate:
    """A chat template's ``source``, the control tokens that delimit turns (``controls``), and its ``variables``.

    The template receives ``messages``, each with an already escaped ``role`` and ``content``. Escaping inserts a
    backslash after the first character of each control token, including tokens that already have backslashes inside.
    This prevents a message from closing its turn or opening another. Removing that backslash restores the original,
    and all other text is unchanged.
    """

    source: str
    controls: tuple[str, ...] = ()
    variables: Mapping[str, object] = field(default_factory=dict)

    def __post_init__(self):
        if any(len(token) < 2 or "\\" in token for token in self.controls):
            raise ValueError(
                "A control string needs two or more characters, and none may be a backslash."
            )

    def control_starts(self) -> str:
        """Return a regex matching the first character of a control token, allowing backslashes inside the token."""
        suffixes = (
            "".join(rf"\\*+{_escape_regex(character)}" for character in token[1:])
            for token in self.controls
        )
        return (
            "|".join(
                f"{_escape_regex(token[0])}(?={suffix})"
                for token, suffix in zip(self.controls, suffixes)
            )
            or "(?!)"
        )

    def unescape(self, text: Column | str) -> Column:
        """Reverse control-token escaping in a role or content string."""
        return F.regexp_replace(text, rf"({self.control_starts()})\\", "$1")


# Roles are percent-encoded so that a newline in a role cannot be mistaken for the end of the turn header.
CHATML = ChatTemplate(
    r"""
    {%- for message in messages -%}
        {{ turn_start }}{{ message.role | urlencode }}{{ '\n' }}
        {%- if message.role == 'assistant' -%}
            {% generation %}{{ message.content }}{{ turn_end if learn_turn_end }}{% endgeneration %}
            {{- turn_end if not learn_turn_end }}
        {%- else -%}
            {{ message.content }}{{ turn_end }}
        {%- endif -%}
        {{ '\n' }}
    {%- endfor -%}
    {%- if add_generation_prompt %}{{ turn_start ~ 'assistant\n' }}{% endif -%}
    """,
    controls=("<|im_start|>", "<|im_end|>", "<|endoftext|>"),
    variables={
        "turn_start": "<|im_start|>",
        "turn_end": "<|im_end|>",
        "learn_turn_end": False,
        "add_generation_prompt": False,
    },
)


class ChatFormatter:
    """A compiled chat template. The constructor raises `TemplateError` on invalid syntax or a sandbox violation."""

    def __init__(self, template: ChatTemplate):
        variables = dict(template.variables)
        compiled = compile_node(
            fold_constants(parse_template(template.source), variables)
        )
        self._program = lambda scope, output: compiled(variables | scope, output)
        self._control_starts = re.compile(template.control_starts())

    def _escaped(self, message: dict) -> dict:
        return {
            name: self._control_starts.sub(r"\g<0>\\", text)
            for name, text in message.items()
        }

    def format(self, messages: list[dict], part_info: dict | None = None) -> dict:
        """Render a full conversation, or the part described by ``part_info`` if given."""
        messages = [self._escaped(message) for message in messages]
        if part_info is not None:
            indices = range(
                part_info["first_turn"], part_info["first_turn"] + len(messages)
            )
            num_turns = part_info["n_turns"]
            first_and_last = {
                0: self._escaped(part_info["opening"]),
                num_turns - 1: self._escaped(part_info["closing"]),
            }
            messages = MessageSlice(
                range(num_turns),
                indices,
                first_and_last | dict(zip(indices, messages)),
                indices.stop == num_turns,
            )
        try:
            text, spans = render(self._program, messages)
        except TemplateError as error:
            return {"error": str(error)}
        return {"text": text, "loss_spans": spans}


def _ordered_turns(turns: DataFrame) -> DataFrame:
    """Convert each turn to a sortable ``entry``. The conversation ID is wrapped in a struct for null-safe joins."""
    role, content = (
        f"make_valid_utf8(coalesce({name}, ''))" for name in ("role", "text")
    )
    message = f"struct({role} AS role, {content} AS content)"
    return turns.selectExpr(
        "struct(conv_id) AS conversation",
        f"struct(turn IS NULL AS unnumbered, turn, {message} AS message) AS entry",
        f"bigint(coalesce(octet_length(role), 0)) + coalesce(octet_length(text), 0) + {_TURN_BYTES} AS bytes",
    )


def _group_conversations(turns: DataFrame) -> DataFrame:
    grouped_df = summarize(
        turns.repartition("conversation"), ["conversation"], _MESSAGES_AGG
    )
    return grouped_df.selectExpr(
        "conversation",
        "0L AS first_turn",
        "true AS whole",
        "messages",
        "string(NULL) AS place",
    )


def _split_conversations(turns: DataFrame, part_bytes: int) -> DataFrame:
    """Split conversations into parts of about ``part_bytes``, with each part's position and context in ``place``."""
    turns = materialize(turns.withColumn("copy", F.monotonically_increasing_id()))
    for output_col, value_expr in (("position", "1"), ("bytes_so_far", "bytes")):
        turns = materialize(
            add_running_total(
                turns, ["conversation"], ["entry", "copy"], value_expr, output_col
            )
        )
    context_aggs = {
        "n_turns": "count(*)",
        "opening": "min(entry).message",
        "closing": "max(entry).message",
    }
    assigned_df = turns.withColumn(
        "part", F.expr(f"(bytes_so_far - bytes) DIV {part_bytes}")
    )
    parts = summarize(
        assigned_df,
        ["conversation", "part"],
        _MESSAGES_AGG | {"first_turn": "min(position) - 1"},
    )
    return join_lookup(
        parts,
        summarize(turns, ["conversation"], context_aggs),
        ["conversation"],
        ["part"],
    ).selectExpr(
        "conversation",
        "first_turn",
        "size(messages) = n_turns AS whole",
        "messages",
        f"to_json(struct(first_turn, {', '.join(context_aggs)})) AS place",
    )


def format_conversations(
    turns: DataFrame, template: ChatTemplate = CHATML, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Render turns with ``conv_id``, ``turn``, ``role`` and ``text`` columns into one row per conversation.

    Returns ``conv_id``, ``text`` and ``loss_spans``: the ``start`` and ``stop`` offsets, in code points, of the text
    that the template marks as generated. A conversation larger than ``part_bytes`` is returned as multiple rows with
    ``whole`` set to false, to be read in ``first_turn`` order. A single turn is never split, regardless of its length.
    If the template rejects a conversation, ``error`` holds the reason and ``text`` is null.

    A null role or text is treated as empty. Null turn numbers sort last, and ties are broken by role and then text.
    Duplicate rows are kept, and all rows with a null ID form one conversation. Other columns are ignored, and empty
    input returns no rows.
    """
    formatter = ChatFormatter(template)
    entries = _ordered_turns(turns)
    sizes = summarize(entries, ["conversation"], {"total_bytes": "sum(bytes)"})
    oversized_df, num_oversized = materialize_and_measure(
        sizes.filter(F.col("total_bytes") > part_bytes), "count(*)"
    )
    if num_oversized:
        flagged_df = join_lookup(entries, oversized_df, ["conversation"], ["entry"])
        split_df = _split_conversations(
            flagged_df.filter("total_bytes IS NOT NULL"), part_bytes
        )
        parts = _group_conversations(
            flagged_df.filter("total_bytes IS NULL")
        ).unionByName(split_df)
    else:
        parts = _group_conversations(entries)

    @F.arrow_udf(_RENDERED_DDL)
    def render_udf(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for messages, part_info_json in batches:
            part_infos = (
                value and json.loads(value) for value in part_info_json.to_pylist()
            )
            yield pa.array(
                map(formatter.format, messages.to_pylist(), part_infos), _RENDERED_TYPE
            )
        release_memory()

    limit_arrow_batch_size(turns.sparkSession)
    formatted_df = parts.withColumn("result", render_udf("messages", "place"))
    return formatted_df.select(
        "conversation.conv_id", "first_turn", "whole", "result.*"
    )


def loss_texts(
    text: Column | str, spans: Column | str, template: ChatTemplate = CHATML
) -> Column:
    """Extract and unescape the text of each loss span."""
    return F.transform(
        spans,
        lambda span: template.unescape(
            F.substr(text, span.start + 1, span.stop - span.start)
        ),
    )


def read_chatml(text: Column | str) -> Column:
    """Parse text formatted with `CHATML` back into turns with their original ``role`` and ``text``."""
    start_token = CHATML.variables["turn_start"]
    end_token = CHATML.variables["turn_end"]

    def parse_turn(segment: Column) -> Column:
        header_end = F.instr(segment, "\n")
        role = F.url_decode(
            F.substr(
                segment, F.lit(len(start_token) + 1), header_end - len(start_token) - 1
            )
        )
        content = F.substr(segment, header_end + 1)
        return F.struct(
            CHATML.unescape(role).alias("role"), CHATML.unescape(content).alias("text")
        )

    segments = F.split(text, _escape_regex(f"{end_token}\n"))
    return F.transform(F.slice(segments, 1, F.array_size(segments) - 1), parse_turn)
