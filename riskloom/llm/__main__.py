"""Write one of the ready-made corpus reports as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from riskloom.llm import queries
from riskloom.session import build_session

REPORTS = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m riskloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="report", required=True, metavar="REPORT")
    for name, report_fn in REPORTS.items():
        subparser = subparsers.add_parser(
            name, help=report_fn.__doc__, description=report_fn.__doc__
        )
        subparser.add_argument("corpus", help="the folder with the corpus tables")
        subparser.add_argument("output", help="a new folder for the report")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.report)
    REPORTS[args.report](spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
