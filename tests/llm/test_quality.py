"""Test per-document text statistics and per-host removal of frequent lines."""

import random
import re

from fadeaway.llm import queries
from fadeaway.llm.line_frequency import LineLimits, remove_frequent_lines
from fadeaway.llm.text_statistics import text_statistics
from fadeaway.operators.joins import BROADCAST_BYTES_SETTING
from tests.comparing import assert_same_rows, collect_records, collect_rows
from tests.llm.corpora import documents, generate_text


def test_text_statistics_match_expected_counts(spark):
    expected = {
        "a b c d a b c": (7, 7, 0, 0, 6),
        "x x x x": (4, 4, 0, 0, 4),
        "x x x": (3, 3, 0, 0, 0),
        "é🙂 <b> |\n\n \n \né🙂 <b> |\né🙂 <b> | ": (6, 21, 9, 1, 6),
        "": (0, 0, 0, 0, 0),
        None: (0, 0, 0, 0, 0),
    }
    stats_df = documents(spark, list(enumerate(expected))).select(
        "text", text_statistics("text")
    )
    assert {
        text: tuple(counts.values()) for text, counts in collect_rows(stats_df)
    } == expected


def test_removes_frequent_lines_per_host(spark):
    notice = "All  rights reserved, {}."
    rows = [
        (
            n,
            f"{generate_text(30, n)}\n\n{notice.format(1990 + n)}\n{generate_text(9, -n - 50)}",
            "aa",
            "one",
        )
        for n in range(3)
    ]
    rows += [(3, f"ALL RIGHTS RESERVED, 7.\nshort\n{notice.format(8)}", "aa", "one")]
    rows += [
        (
            n,
            f"{generate_text(30, n)}\n{notice.format(1)}\n{notice.format(1)}",
            "aa",
            "two",
        )
        for n in range(10, 13)
    ]
    rows += [
        (n, f"menu\n{generate_text(30, n)}", "aa", None) for n in (20, 21, 22, 23, 23)
    ]
    rows += [
        (n, f"{generate_text(30, 30)}\nsigned", "aa", "copies")
        for n in (30, 31, 32, 33, 34, 34)
    ]
    rows += [
        (n, generate_text(30, n) + "\nrare here" * (n < 105), "aa", "large")
        for n in range(100, 160)
    ]
    rows += [(40, None, "aa", "one"), (41, " \n", "aa", "one")]
    cleaned = collect_records(
        remove_frequent_lines(
            documents(spark, rows), limits=LineLimits(3, max_share=0.1)
        )
    )
    assert len(cleaned) == len(rows)
    changed = {
        row["doc_id"]: (row["removed_lines"], row["clean_text"])
        for row in cleaned
        if row["removed_lines"]
    }
    assert changed == {
        **{
            n: ([2], f"{generate_text(30, n)}\n\n{generate_text(9, -n - 50)}")
            for n in range(3)
        },
        3: ([0, 2], "short"),
        **{n: ([0], generate_text(30, n)) for n in range(20, 24)},
    }
    assert all(
        row["clean_text"] == row["text"]
        for row in cleaned
        if row["doc_id"] not in changed
    )
    assert {row["doc_id"] for row in cleaned if row["depleted"]} == {3, 40, 41}


def test_quality_results_match_brute_force_line_counts_per_host(spark, write_corpus):
    rng = random.Random(1)
    boilerplate = [generate_text(25, seed) for seed in range(40)]
    rows = []
    for doc_id in range(120):
        shared_lines = (
            f"{rng.choice([str.upper, str])(line)}  {doc_id}"
            for line in rng.sample(boilerplate, doc_id % 6)
        )
        rows.append(
            (
                doc_id,
                "\n".join([*shared_lines, "", generate_text(55, 100 + doc_id)]),
                "aa",
                rng.choice(["a", "b", None]),
            )
        )
    rows += [(200 + i, *rows[1][1:]) for i in range(5)]

    def normalize_line(line: str) -> str:
        return re.sub("[0-9]+", "0", "".join(line.lower().split()))

    expected = []
    for doc_id, text, _, host in rows:
        host_line_sets = [
            set(map(normalize_line, doc.split("\n")))
            for doc in {row[1] for row in rows if row[3] == host}
        ]
        lines = list(filter(None, text.split("\n")))
        rare_lines = [
            line
            for line in lines
            if sum(normalize_line(line) in line_set for line_set in host_line_sets) <= 3
        ]
        expected.append(
            (
                doc_id,
                False,
                2 * len("".join(rare_lines)) >= len("".join(lines)),
                len(lines) - len(rare_lines),
            )
        )
    assert 5 < sum(not row[2] for row in expected) < 100
    quality_df = queries.quality_verdicts(spark, write_corpus(rows))
    assert_same_rows(
        quality_df.select("doc_id", "base_failed", "kept", "n_removed_lines"), expected
    )


def test_non_broadcast_quality_join_does_not_shuffle_text(
    spark, write_corpus, setting, capsys
):
    data_dir = write_corpus(
        [
            *(
                (n, f"{generate_text(70, 0)}\n{generate_text(20 * n, n)}")
                for n in range(1, 7)
            ),
            (7, None),
            (8, " "),
        ]
    )
    with setting(BROADCAST_BYTES_SETTING, "0"), setting(
        "spark.sql.autoBroadcastJoinThreshold", "-1"
    ):
        quality_df = queries.quality_verdicts(spark, data_dir)
        quality_df.explain("formatted")
        assert {
            row["doc_id"] for row in collect_records(quality_df) if row["kept"]
        } == {4, 5, 6}
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput(.*)\nArguments: hashpartitioning.*digest",
        capsys.readouterr().out,
    )
    assert shuffle_inputs and not any("text#" in columns for columns in shuffle_inputs)
