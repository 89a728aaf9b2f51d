"""Run one corpus operator over a folder of NAME.parquet tables, and write its whole result."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from trendmill.llm import queries
from trendmill.runtime import build_session

JOBS = (
    queries.quality_scores,
    queries.source_mix,
    queries.texts_without_boilerplate,
    queries.predicted_languages,
    queries.benchmark_leaks,
    queries.embedding_components,
    queries.page_texts,
    queries.shingle_components,
    queries.texts_without_repeats,
    queries.license_findings,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m trendmill.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("tables", help="folder of NAME.parquet tables")
        subparser.add_argument("output", help="new folder for the result as Parquet")
    args = parser.parse_args(argv)
    args.job(spark or build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
