"""Run one operator on a folder of corpus tables: ``python -m shelfline.llm --help``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from shelfline import build_session, temporary_results
from shelfline.llm import queries

JOBS = {
    job.__name__: job
    for job in (
        queries.main_texts,
        queries.toxicity_scores,
        queries.quality_scores,
        queries.language_model_scores,
        queries.license_findings,
        queries.exact_copies,
        queries.near_copy_groups,
        queries.benchmark_leaks,
        queries.packed_pieces,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "shelfline.llm", description="Prepare a text corpus as training data."
    )
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "--input", required=True, metavar="FOLDER", help="the folder of corpus tables"
    )
    parser.add_argument(
        "--save",
        required=True,
        metavar="FOLDER",
        help="a new folder for the result, as Parquet",
    )
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; leave it out under spark-submit",
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    with temporary_results(spark):
        JOBS[args.job](spark, args.input).write.parquet(args.save)


if __name__ == "__main__":
    main()
