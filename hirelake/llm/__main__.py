"""Run one corpus operator on a folder of tables, and write its whole result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from hirelake.llm import queries
from hirelake.session import create_session

COMMANDS = {
    "secrets": queries.secret_findings,
    "duplicates": queries.near_duplicates,
    "contamination": queries.benchmark_contamination,
    "rules": queries.quality_verdicts,
    "languages": queries.languages,
    "tokens": queries.paragraph_token_counts,
    "extract": queries.page_texts,
    "archive": queries.archived_pages,
    "quality": queries.quality_scores,
    "pack": queries.packed_pieces,
    "sequences": queries.training_sequences,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m hirelake.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, query in COMMANDS.items():
        subparser = subparsers.add_parser(name, help=query.__doc__)
        subparser.add_argument(
            "tables", help="the folder with documents.parquet, pages.parquet and so on"
        )
        subparser.add_argument(
            "output", help="a folder for the result, which must not exist yet"
        )
    args = parser.parse_args(argv)
    COMMANDS[args.command](spark or create_session(), args.tables).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
