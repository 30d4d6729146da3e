"""Parallel reassembly of CSV records whose quoted fields span multiple lines.

Spark's ``multiLine`` option reads each file in a single task, because a line alone does not show whether it starts
inside quotes. However, each line defines a transition from start to end quote state, and these transitions compose.
They are composed within blocks of lines in parallel, then across one summary row per block to resolve each block's
initial state. Every line can then be mapped to the last line of its record.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fadeaway.functions.csv_fields import ends_inside_quotes, strip_line
from fadeaway.operators.columns import derive_columns, summarize
from fadeaway.operators.joins import join_lookup
from fadeaway.sources.downloads import add_line_ids
from fadeaway.workspace import materialize

MAX_RECORD_BYTES = 2**28
_BLOCK_LINES = 4096
_BLOCK_KEYS = ["file_path", "block"]
_END_OF_FILE = 2**63 - 1


def _compose_quote_transitions(transitions: DataFrame, window: str) -> DataFrame:
    """Replace ``from_outside`` and ``from_inside`` with their cumulative composition over ``window``.

    Each column indicates whether a transition ends inside quotes, given that start state. A transition preserves,
    toggles or resets the state, so the result depends only on the last reset and the number of toggles since.
    """
    with_swaps = derive_columns(
        transitions,
        {"swaps": f"sum(int(from_outside AND NOT from_inside)) OVER {window}"},
    )
    last_reset = f"last(if(from_outside = from_inside, int(from_inside) + swaps, NULL), true) OVER {window}"
    start_states = {"from_outside": 0, "from_inside": 1}
    return derive_columns(
        with_swaps,
        {
            name: f"(coalesce({last_reset}, {start}) + swaps) % 2 = 1"
            for name, start in start_states.items()
        },
    )


def _scan_blocks(lines: DataFrame) -> DataFrame:
    """Compute each line's quote state and the next record end within its block, for both initial block states."""
    transitions = lines.withColumns(
        {"block": F.expr(f"line_id DIV {_BLOCK_LINES}"), "bare": strip_line("line")}
    ).withColumns(
        {
            "from_outside": ends_inside_quotes("bare"),
            "from_inside": ends_inside_quotes("""concat('"', line)"""),
        }
    )
    lookahead_window = "OVER (PARTITION BY file_path, block ORDER BY line_id DESC)"
    record_ends = {
        f"end_{state}": f"min(if({state}, NULL, line_id)) {lookahead_window}"
        for state in ("from_outside", "from_inside")
    }
    return derive_columns(
        _compose_quote_transitions(
            transitions.drop("bare"), "(PARTITION BY file_path, block ORDER BY line_id)"
        ),
        record_ends,
    )


def _resolve_block_boundaries(
    scanned_lines: DataFrame, max_record_bytes: int
) -> DataFrame:
    """Return each block's initial quote state (``begins_inside``) and the first record end after the block."""
    end_states = {
        name: f"max_by({name}, line_id)" for name in ("from_outside", "from_inside")
    }
    first_ends = {f"end_{name}": f"min(end_{name})" for name in end_states}
    blocks = summarize(
        scanned_lines,
        _BLOCK_KEYS,
        end_states | first_ends | {"bytes": "sum(octet_length(line) + 1)"},
    )
    block_window = "(PARTITION BY file_path ORDER BY block)"
    with_start_state = derive_columns(
        _compose_quote_transitions(blocks, block_window),
        {"begins_inside": f"lag(from_outside, 1, false) OVER {block_window}"},
    )
    with_first_end = derive_columns(
        with_start_state,
        {"first_end": "if(begins_inside, end_from_inside, end_from_outside)"},
    )
    lookahead_window = "(PARTITION BY file_path ORDER BY block DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    with_later_end = derive_columns(
        with_first_end,
        {
            "later_end": f"coalesce(min(first_end) OVER {lookahead_window}, {_END_OF_FILE})"
        },
    )
    open_quote_bytes = (
        "sum(if(first_end IS NULL, bytes, 0)) OVER (PARTITION BY file_path, later_end)"
    )
    error_expr = f"raise_error(file_path || ' has a quote that stays open for over {max_record_bytes} bytes.')"
    validated_end = f"if({open_quote_bytes} > {max_record_bytes}, {error_expr}, later_end) AS later_end"
    return with_later_end.selectExpr(*_BLOCK_KEYS, "begins_inside", validated_end)


def join_quoted_lines(
    lines: DataFrame, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Return one row per record, with its ``file_path``, first ``line_id`` and concatenated lines as ``line``.

    A quote only opens a quoted field at the start of a field, so a stray quote corrupts only its own line. An
    unterminated field consumes the rest of the file, which the parser then rejects as one record. Because a record
    must fit in a single task, exceeding roughly ``max_record_bytes`` raises an error instead.
    """
    scanned_lines = materialize(_scan_blocks(add_line_ids(lines)))
    with_boundaries = join_lookup(
        scanned_lines,
        _resolve_block_boundaries(scanned_lines, max_record_bytes),
        _BLOCK_KEYS,
        ["line_id"],
        "inner",
    )
    with_last_line = derive_columns(
        with_boundaries,
        {
            "last_line": "coalesce(if(begins_inside, end_from_inside, end_from_outside), later_end)"
        },
    )
    aggregations = {
        "line_id": "min(line_id)",
        "line": r"array_join(sort_array(collect_list((line_id, line))).line, '\n')",
    }
    return summarize(with_last_line, ["file_path", "last_line"], aggregations).drop(
        "last_line"
    )
