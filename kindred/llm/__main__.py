"""Run a built-in corpus report and save the result: ``python -m kindred.llm <report> <tables> <output>``."""

import inspect
from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence

from kindred.llm import queries
from kindred.plans.scratch import ScratchScope
from kindred.session import build_session
from kindred.sources import files

REPORTS = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one report and write it as Parquet."""
    parser = ArgumentParser(
        prog="python -m kindred.llm",
        epilog="\n".join(
            f"{name}: {report.__doc__}" for name, report in REPORTS.items()
        ),
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "report", choices=REPORTS, metavar="report", help="one of the names below"
    )
    parser.add_argument("tables", help="folder of Parquet tables")
    parser.add_argument("output", help="output folder, which must not exist")
    args = parser.parse_args(argv)
    spark = build_session()
    files.raise_if_exists(spark, args.output)
    with ScratchScope(spark):
        REPORTS[args.report](spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
