"""Fixtures for the smallest test corpus plus edge-case rows, as lists of dicts and as a Parquet directory."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.samples import EDGE_CASE_TEXTS


@pytest.fixture(scope="session")
def corpus_tables(data_root):
    def read_with_extra_rows(name, rows):
        base_table = pq.read_table(data_root / "sf0.001" / f"{name}.parquet")
        return pa.concat_tables(
            [base_table, pa.Table.from_pylist(rows, base_table.schema)]
        )

    edge_cases = list(enumerate([*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS[-4:]], 10_000))
    return {
        "documents": read_with_extra_rows(
            "documents", [{"doc_id": key, "text": text} for key, text in edge_cases]
        ),
        "pages": read_with_extra_rows(
            "pages", [{"page_id": key, "html": text} for key, text in edge_cases]
        ),
        "labels": read_with_extra_rows(
            "labels",
            [{"doc_id": 10_000, "quality": 0}, {"doc_id": 10_001}, {"quality": 1}],
        ),
        "benchmark": read_with_extra_rows(
            "benchmark",
            [{"item_id": 100, "text": "Straße, 東京"}, {"item_id": 101, "text": "..."}],
        ),
    }


@pytest.fixture(scope="session")
def corpus(corpus_tables):
    return {name: table.to_pylist() for name, table in corpus_tables.items()}


def _write(folder, tables):
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="session")
def corpus_dir(corpus_tables, tmp_path_factory):
    return _write(tmp_path_factory.mktemp("corpus"), corpus_tables)


@pytest.fixture(scope="session")
def empty_dir(corpus_tables, tmp_path_factory):
    return _write(
        tmp_path_factory.mktemp("empty"),
        {name: table.slice(0, 0) for name, table in corpus_tables.items()},
    )


@pytest.fixture(scope="session")
def answer(corpus_tables):
    """Return a function that runs DuckDB SQL against the corpus."""
    connection = duckdb.connect()
    for name, table in corpus_tables.items():
        connection.register(name, table)
    return lambda sql: pa.table(connection.sql(sql)).to_pylist()
