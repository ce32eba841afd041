"""``python -m shoptrail.llm NAME --source SOURCE --save FOLDER`` runs one corpus report."""

import argparse
import inspect
from collections.abc import Sequence

from shoptrail.llm import reports
from shoptrail.session import build_session

REPORTS = [
    reports.document_licenses,
    reports.url_verdicts,
    reports.piece_digests,
    reports.near_copy_groups,
    reports.exact_copy_groups,
    reports.packed_documents,
    reports.embedding_groups,
    reports.document_languages,
    reports.repeated_passages,
]


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named report and write its result as Parquet."""
    parser = argparse.ArgumentParser(prog="shoptrail.llm")
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for report in REPORTS:
        subparser = subparsers.add_parser(
            report.__name__, help=inspect.getdoc(report).replace("%", "%%")
        )
        subparser.set_defaults(report=report)
        subparser.add_argument(
            "--source", required=True, help="a folder, or catalog:DATABASE"
        )
        subparser.add_argument(
            "--save", required=True, metavar="FOLDER", help="a new folder"
        )
    options = parser.parse_args(argv)
    spark = build_session(options.report.__name__)
    options.report(spark, options.source).write.parquet(options.save)


if __name__ == "__main__":
    main()
