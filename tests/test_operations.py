"""Tests for publishing, grants, triage, withdrawal and erasure, using plain Python checks on the reference SQL results."""

import json
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from hirelake.queries import governance
from tests.brute_force import max_non_null
from tests.samples import loaded
from tests.support import collect_dicts

# An early edge-case batch that creates dimension versions that later batches depend on.
WITHDRAWN_BATCH_ID = "batch_20240717040506"
QUERIES = (governance.role_sql_access,)


@pytest.fixture(scope="module")
def result_of(spark, data_dir):
    with ThreadPoolExecutor(len(QUERIES)) as pool:
        futures = {
            query: pool.submit(
                lambda query_fn: collect_dicts(query_fn(spark, data_dir)), query
            )
            for query in QUERIES
        }
    return lambda query: futures[query].result()


def test_role_access_matches_grants(result_of, specification, tables):
    access_matrix = {
        (row["viewer_role"], row["relation"]): row
        for row in result_of(governance.role_sql_access)
    }
    allowed_counts = Counter(
        role for (role, _), row in access_matrix.items() if row["allowed"]
    )
    assert len(access_matrix) == 115
    assert allowed_counts == {
        "ROLE_ADMIN": 23,
        "ROLE_ETL": 23,
        "ROLE_INGEST": 5,
        "ROLE_ANALYST": 13,
        "ROLE_APP": 4,
    }
    assert all(
        (row["visible_rows"] is not None) == row["allowed"]
        for row in access_matrix.values()
    )
    masked_row_counts = {
        key: row["masked_rows"]
        for key, row in access_matrix.items()
        if row["masked_rows"]
    }
    assert masked_row_counts == {
        ("ROLE_INGEST", "raw_students"): len(tables["raw_students"])
    }
    assert access_matrix["ROLE_ADMIN", "rejects"]["visible_rows"] == len(
        specification["dq_rejects"]
    )
    mart_row_counts = {
        (row["viewer_role"], row["mart"]): row["mart_rows"]
        for row in specification["marts_by_role"]
    }
    for role, reference_role in (
        ("ROLE_ETL", "ROLE_ETL"),
        ("ROLE_ANALYST", "ROLE_ANALYST"),
        ("ROLE_APP", "ROLE_ANALYST"),
    ):
        assert all(
            access_matrix[role, mart]["visible_rows"]
            == mart_row_counts[reference_role, mart]
            for _, mart in mart_row_counts
        )
