"""``python -m pricewright.llm``: run one corpus operator on a directory of input tables."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from pricewright.llm import queries
from pricewright.session import get_spark, temporary_workspaces

REPORTS = (
    queries.page_texts,
    queries.url_verdicts,
    queries.toxicity_scores,
    queries.document_licenses,
    queries.exact_duplicate_groups,
    queries.near_duplicate_clusters,
    queries.benchmark_contamination,
    queries.source_mix,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = _build_parser().parse_args(argv)
    spark = spark or get_spark(options.master)
    with temporary_workspaces(spark):
        report_df = options.report(spark, options.data)
        if options.output:
            report_df.write.parquet(options.output)
        else:
            report_df.show()


def _build_parser() -> argparse.ArgumentParser:
    root = argparse.ArgumentParser(prog="pricewright.llm")
    root.add_argument("--master", help="the Spark master, unless spark-submit sets it")
    subparsers = root.add_subparsers(required=True, metavar="report")
    for report in REPORTS:
        parser = subparsers.add_parser(
            report.__name__, help=report.__doc__.splitlines()[0]
        )
        parser.set_defaults(report=report)
        parser.add_argument(
            "--data", required=True, help="the folder of the input tables"
        )
        parser.add_argument(
            "--output", help="a new Parquet folder; without it, rows are shown"
        )
    return root


if __name__ == "__main__":
    main()
