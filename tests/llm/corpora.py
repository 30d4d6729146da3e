"""Small test corpora. All text is synthetic."""

import random
import zlib

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fadeaway.llm.tables import read_reference_sql
from tests.comparing import assert_same_rows

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "aa": "ta ne mi so ru ka lo ven dar is".split(),
    "bb": "zü sch ung ei pf keit äu ber lich ß".split(),
    "cc": "que ión ll ez ña do os ue rr ó".split(),
}
# Column names that the operators use internally or in their output.
COLLIDING_COLUMN_NAMES = (
    "score kept rank tie start length node root digest host block bucket label train rows found counts leaks repeats "
    "n_tokens component_id depleted held_out toxic _salt _digest _rank _repeats _leaks _verdict"
).split()


def generate_text(num_words: int, seed: int, lang: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def edit_words(text: str, positions: range | list[int], prefix: str = "changed") -> str:
    words = text.split(" ")
    for position in positions:
        words[position] = f"{prefix}{position}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls, blanks, very long text, duplicate rows, duplicate IDs and special characters."""
    return [
        (9001, None, None, None),
        (9002, ""),
        (9003, " \n\t\r\x0b\x0c "),
        (9004, "12345 !!! ###"),
        (9005, generate_text(40_000, 9005)),
        (9006, generate_text(80, 9006)),
        (9006, generate_text(80, 9006)),
        (9007, generate_text(70, 9007)),
        (9007, generate_text(70, 9008), None, None),
        (None, generate_text(60, 9009)),
        (None, generate_text(60, 9009)),
        (-5, "\x00 naïve café 日本語 🙂 é <s> <|endoftext|> ▁ x " * 9),
        (2**62, "a" * 3000),
    ]


def make_documents_table(rows: list[tuple]) -> pa.Table:
    """Build a documents table from ``(doc_id, text[, lang[, source]])`` tuples."""
    full_rows = [
        (*row, *("aa", "host")[len(row) - 2 :], row[1] and len(row[1]) or 0)
        for row in rows
    ]
    return pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row)) for row in full_rows], SCHEMA
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(make_documents_table(rows)).coalesce(3)


def assert_matches_sql(
    actual_df: DataFrame, query_name: str, data_dir: str, tolerance: float = 1e-6
):
    with duckdb.connect() as conn:
        conn.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        conn.execute(
            f"CREATE VIEW documents AS SELECT doc_id, text FROM '{data_dir}/documents.parquet'"
        )
        expected = conn.sql(read_reference_sql(query_name))
        assert_same_rows(
            actual_df.select(*expected.columns), expected.fetchall(), tolerance
        )
