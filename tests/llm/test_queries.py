"""Test corpus jobs on edge-case rows with colliding column names, on empty tables, and against reference SQL."""

import os
import subprocess
import sys
from collections import Counter
from functools import partial
from pathlib import Path

import pytest

from fadeaway.llm import queries
from tests.comparing import collect_records
from tests.llm.corpora import assert_matches_sql, make_edge_case_rows

# Expected output fields of each job, excluding the ID, for a document with null text.
EXPECTED_FOR_NULL_TEXT = {
    "benchmark_leaks": {"contaminated": False, "n_items": 0, "item_id": None},
    "token_counts": {"n_bytes": 0, "n_tokens": 0, "over_limit": False},
    "quality_verdicts": {
        "n_words": 0,
        "n_dup_lines": 0,
        "base_failed": True,
        "kept": False,
    },
    "near_duplicate_groups": {"n_shingles": 0, "component_id": 9001, "kept": True},
    "page_texts": {"url": None, "text": "", "n_chars": 0},
    "packed_pieces": {"start": 0, "length": 1, "doc_tokens": 1},
    "toxicity_scores": {"held_out": False},
    "repeated_passages": {"n_bytes": 0, "n_removed": 0, "n_spans": 0},
    "language_model_scores": {"n_tokens": 1, "n_known": 1},
    "document_languages": {"lang_pred": "und", "score": 0.0},
    "collapsed_documents": {"runs": [], "text": ""},
}


@pytest.fixture(scope="module")
def results(spark, awkward, write_corpus, side_by_side, selected_names):
    def run_job(name, data_dir):
        return collect_records(getattr(queries, name)(spark, data_dir))

    data_dirs = {"awkward": awkward, "empty": write_corpus([])}
    tasks = {
        (name, corpus): partial(run_job, name, data_dirs[corpus])
        for name in selected_names
        for corpus in data_dirs
    }
    return side_by_side(tasks)


@pytest.mark.parametrize("name", EXPECTED_FOR_NULL_TEXT)
def test_returns_result_for_every_edge_case_row(results, name):
    rows = [row for row in results[name, "awkward"].result() if not row.get("start")]
    keyed_rows = [(row.get("doc_id", row.get("page_id")), row) for row in rows]
    assert Counter(doc_id for doc_id, _ in keyed_rows) == Counter(
        row[0] for row in make_edge_case_rows()
    )
    assert dict(keyed_rows)[9001].items() >= EXPECTED_FOR_NULL_TEXT[name].items()
    assert not any("mine" in row.values() for row in rows)
    first, second = (
        row | {"sequence_id": 0, "offset": 0}
        for doc_id, row in keyed_rows
        if doc_id == 9006
    )
    assert first == second


@pytest.mark.parametrize("name", EXPECTED_FOR_NULL_TEXT)
def test_empty_tables_return_no_rows(results, name):
    assert results[name, "empty"].result() == []


@pytest.mark.parametrize(
    ("name", "sql", "corpus"),
    [
        ("quality_verdicts", "quality_counts", "small_corpus"),
        ("near_duplicate_groups", "near_duplicate_groups", "small_corpus"),
        ("language_model_scores", "word_count_scores", "small_corpus"),
        ("language_model_scores", "word_count_scores", "awkward"),
    ],
)
def test_job_matches_reference_sql(spark, request, name, sql, corpus):
    data_dir = request.getfixturevalue(corpus)
    assert_matches_sql(getattr(queries, name)(spark, data_dir), sql, data_dir)


def test_job_runs_without_library_on_worker_pythonpath(small_corpus, tmp_path):
    root = str(Path(queries.__file__).parents[2])
    script = f"import runpy, sys; sys.path.append({root!r}); runpy.run_module('fadeaway.llm')"
    command = [
        sys.executable,
        "-c",
        script,
        "benchmark_leaks",
        small_corpus,
        "--save",
        "leaks",
    ]
    subprocess.run(
        command,
        cwd=tmp_path,
        env=os.environ | {"PYTHONPATH": ""},
        check=True,
        timeout=600,
    )
    assert (tmp_path / "leaks" / "_SUCCESS").exists()
