"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the input table directory, and processes the full output of
the previous stage. All stages except the last preserve the input columns. See the operators' docstrings for how null
text, null or duplicate ids and ties are handled. Every stage returns an empty table for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm.decontamination import drop_contaminated
from hirelake.llm.language import fit_language_model, filter_by_language_score
from hirelake.llm.queries import read_table, build_training_pieces
from hirelake.llm.secret_scan import bootstrap_secret_model, redact_secrets
from hirelake.llm.simhash import drop_near_duplicates
from hirelake.session import create_session, apply_skew_defaults
from hirelake.sources.filesystem import Folder, TempFolder
from hirelake.sources.scratch import ScratchFolder

# An even mix of two known languages scores just under 0.5, so this threshold keeps it.
MIN_LANGUAGE_SCORE = 0.4

# Use a custom completion marker because the cluster may disable Spark's _SUCCESS file.
_COMPLETE = "_COMPLETE"


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages in the labelled documents."""
    return filter_by_language_score(
        docs, fit_language_model(docs, ScratchFolder(spark)), MIN_LANGUAGE_SCORE
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest doc_id in each group."""
    return drop_near_duplicates(docs, ScratchFolder(spark))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain text from a benchmark item."""
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), ScratchFolder(spark)
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders, recomputing n_chars only for modified documents."""
    length_col = "n_chars" if "n_chars" in docs.columns else None
    return redact_secrets(
        docs, bootstrap_secret_model(docs, ScratchFolder(spark)), length=length_col
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence."""
    return build_training_pieces(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("secret_scan", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    return spark.read.parquet(
        run_remaining_stages(spark, sf_dir, ScratchFolder(spark).path("stages"))
    )


def run_remaining_stages(spark: SparkSession, sf_dir: str, work_dir: str) -> str:
    """Resume after the last completed stage in `work_dir` and return the path of the final table.

    Each attempt writes to a new directory named after its stage, so an interrupted job loses only the stage in progress.
    Earlier stages' directories are never read again and may be expired. Use a new `work_dir` for different input.
    """
    work_folder = Folder(spark, work_dir)
    checkpoint_path = None
    remaining_stages = STAGES
    for stage_no, (name, _) in enumerate(STAGES, 1):
        for marker in work_folder.matches(f"{name}-*/{_COMPLETE}"):
            checkpoint_path = f"{work_folder.location}/{marker.partition('/')[0]}"
            remaining_stages = STAGES[stage_no:]
    apply_skew_defaults(spark)
    for name, stage in remaining_stages:
        docs = (
            spark.read.parquet(checkpoint_path)
            if checkpoint_path
            else read_table(spark, sf_dir, "documents")
        )
        attempt_folder = TempFolder(spark, work_folder.location, name)
        stage(spark, docs, sf_dir).write.parquet(attempt_folder.location)
        attempt_folder.create(_COMPLETE, b"")
        checkpoint_path = attempt_folder.location
    return checkpoint_path


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed sequences, and print where these lie."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "work_dir",
        help="a shared folder for the stages; name it again to resume a job that stopped",
    )
    args = parser.parse_args()
    print(run_remaining_stages(create_session(), args.tables, args.work_dir))


if __name__ == "__main__":
    main()
