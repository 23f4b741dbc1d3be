"""Tests that the CLI writes an operator's full result and never overwrites existing output."""

import pytest
from pyspark.errors import AnalysisException

from hirelake.llm import queries
from hirelake.llm.__main__ import main
from tests.support import collect_sorted_tuples


def test_writes_result_and_fails_if_output_exists(spark, corpus_dir, tmp_path):
    argv = ["tokens", corpus_dir, f"{tmp_path}/counts"]
    main(argv, spark)
    with pytest.raises(AnalysisException, match="already exists"):
        main(argv, spark)
    assert collect_sorted_tuples(spark.read.parquet(argv[-1])) == collect_sorted_tuples(
        queries.paragraph_token_counts(spark, corpus_dir)
    )
