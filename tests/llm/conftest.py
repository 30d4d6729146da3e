import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import (
    COLLIDING_COLUMN_NAMES,
    make_edge_case_rows,
    generate_text,
    make_documents_table,
)


@pytest.fixture(scope="session")
def write_corpus(tmp_path_factory):
    """Write a test corpus. Every table gets extra columns whose names collide with those the operators use."""

    def write(
        rows: list[tuple], items: list[tuple] = (), labels: list[tuple] = ()
    ) -> str:
        data_dir = tmp_path_factory.mktemp("corpus")
        docs = make_documents_table(rows)
        tables = {
            "documents": docs,
            "pages": pa.table(
                {"page_id": docs["doc_id"], "url": docs["source"], "html": docs["text"]}
            ),
            "benchmark": make_documents_table(items)
            .select([0, 1])
            .rename_columns(["item_id", "text"]),
            "labels": pa.Table.from_pylist(
                [dict(zip(["doc_id", "toxic"], row)) for row in labels],
                pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()}),
            ),
        }
        for name, table in tables.items():
            for column_name in COLLIDING_COLUMN_NAMES:
                if column_name not in table.column_names:
                    table = table.append_column(
                        column_name, pa.repeat("mine", len(table))
                    )
            pq.write_table(table, data_dir / f"{name}.parquet")
        return str(data_dir)

    return write


@pytest.fixture(scope="session")
def awkward(write_corpus) -> str:
    items = [
        (1, None),
        (2, ""),
        (None, generate_text(30, 9006)),
        (3, "two words"),
        (4, generate_text(20, 4)),
        (4, generate_text(20, 4)),
    ]
    labels = [
        (9001, 1),
        (9002, 0),
        (9005, 0),
        (9006, 1),
        (9006, 0),
        (9007, None),
        (None, 1),
        (77, 1),
    ]
    return write_corpus(make_edge_case_rows(), items, labels)


@pytest.fixture(scope="session")
def small_corpus(data_root) -> str:
    return str(data_root / "sf0.001")
