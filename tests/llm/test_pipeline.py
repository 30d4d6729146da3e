"""Stage-level and end-to-end tests for the corpus pipeline."""

import pyarrow as pa
import pytest

import corpus_pipeline
from fadeaway.llm.frames import rebatch
from tests.comparing import collect_records
from tests.llm.corpora import (
    COLLIDING_COLUMN_NAMES,
    SCHEMA,
    make_edge_case_rows,
    documents,
    edit_words,
    generate_text,
)

PASSAGE = generate_text(60, 100)
ITEM = generate_text(30, 101)
PLANTED_DOCUMENTS = [
    *(
        (doc_id, generate_text(150, doc_id, lang), lang)
        for doc_id, lang in enumerate(["aa", "bb", "cc"] * 3)
    ),
    (10, generate_text(150, 0)),
    (11, edit_words(generate_text(150, 1, "bb"), [70]), "bb"),
    (12, f"{generate_text(100, 12)}\n{PASSAGE}"),
    (13, f"{generate_text(100, 13)}\t{PASSAGE}"),
    (14, f"{generate_text(50, 14)} {ITEM} {generate_text(50, 15)}"),
    (15, PASSAGE),
]


def test_each_stage_processes_previous_stage_output(spark, write_corpus, monkeypatch):
    stage_inputs = {}

    def spy_on_stage(name, stage):
        def run(session, docs, data_dir):
            stage_inputs[name] = collect_records(docs)
            return stage(session, docs, data_dir)

        return name, run

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [spy_on_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    output_rows = collect_records(
        corpus_pipeline.run(
            spark, write_corpus(PLANTED_DOCUMENTS + make_edge_case_rows(), [(1, ITEM)])
        )
    )
    ids_by_stage = [
        {row["doc_id"] for row in rows}
        for rows in (*stage_inputs.values(), output_rows)
    ]
    dropped_ids = [
        (before - after) - {-5, 2**62}
        for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ]
    assert dropped_ids == [{9001, 9002, 9003, 9004}, {10, 11}, {15}, {14}, set()]
    final_docs = {row["doc_id"]: row for row in stage_inputs["packing"]}
    assert [final_docs[doc_id]["text"] for doc_id in (*range(9), 12)] == [
        row[1] for row in (*PLANTED_DOCUMENTS[:9], PLANTED_DOCUMENTS[11])
    ]
    assert (final_docs[13]["text"], final_docs[13]["n_chars"]) == (
        f"{generate_text(100, 13)}\t",
        len(generate_text(100, 13)) + 1,
    )
    assert sum(row["doc_id"] in (9006, None) for row in stage_inputs["packing"]) == 2
    assert list(final_docs[0]) == SCHEMA.names + COLLIDING_COLUMN_NAMES and {
        final_docs[0][name] for name in COLLIDING_COLUMN_NAMES
    } == {"mine"}


def test_language_filter_keeps_all_rows_of_unlabeled_corpus(spark):
    docs = documents(spark, [(1, generate_text(30, 1), None), (2, None, "aa")])
    assert corpus_pipeline.keep_known_languages(spark, docs, "unused").count() == 2


def test_empty_corpus_returns_no_rows(spark, write_corpus):
    assert corpus_pipeline.run(spark, write_corpus([])).isEmpty()


@pytest.mark.parametrize("arriving", [1, 4, 100])
def test_rebatch_preserves_rows_without_splitting_groups(arriving):
    keys = [0, 1, 1, 1, 1, 1, 1, 2, 3, 3, 4, 5, 6, 6]
    table = pa.table({"key": keys, "text": ["x" * 1000] * len(keys)})
    batches = rebatch(table.to_batches(arriving), "text", 3000, "key")
    assert [batch["key"].to_pylist() for batch in batches] == [
        keys[:7],
        keys[7:10],
        keys[10:],
    ]
