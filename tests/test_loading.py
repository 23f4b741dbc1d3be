"""Tests for batch and streaming ingestion of landing files. The malformed lines are synthetic."""

import gzip
import shutil
from datetime import datetime

import pytest

from hirelake.entities import STUDENTS
from hirelake.sources.landing import LandingZone
from hirelake.streaming.ingest import ingest_files
from tests.samples import write_landing_file, make_record
from tests.support import options, collect_sorted_tuples

LOADED_AT = datetime(2026, 7, 21)


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing zone"


def test_row_numbers_follow_file_order_across_splits(spark, landing, scratch):
    write_landing_file(
        landing,
        STUDENTS,
        "batch_1",
        *(line for number in range(1, 301) for line in (f"S{number}", " " * 20)),
    )
    zone = LandingZone(spark, str(landing))
    with options(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        lines_df = zone.number(zone.lines(), scratch).filter("row_number > 0")
    assert collect_sorted_tuples(lines_df.select("row_number", "line_text")) == [
        (number, f"S{number}") for number in range(1, 301)
    ]


def test_files_are_ingested_exactly_once_after_checkpoint_loss(
    spark, landing, warehouse, tmp_path
):
    for batch_id in ("batch_1", "batch_2"):
        write_landing_file(landing, STUDENTS, batch_id, make_record(STUDENTS))
        ingest_files(LandingZone(spark, str(landing), [STUDENTS]), warehouse)
        shutil.rmtree(tmp_path / "warehouse" / "_streams")
    assert collect_sorted_tuples(
        warehouse.latest()["raw_students"].select("batch_id")
    ) == [("batch_1",), ("batch_2",)]
