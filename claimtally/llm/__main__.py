"""Apply a text operator to a folder of Parquet tables, and write the full result."""

import argparse
from collections.abc import Sequence

from claimtally.llm import queries
from claimtally.session import build_session

OPERATORS = {
    "quality": queries.document_quality,
    "language": queries.document_languages,
    "toxicity": queries.document_toxicity,
    "licenses": queries.document_licenses,
    "simhash": queries.document_near_duplicates,
    "decontamination": queries.benchmark_contamination,
    "tokens": queries.document_tokens,
    "search": queries.nearest_embeddings,
    "mixing": queries.source_mix,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m claimtally.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(
        dest="operator", required=True, metavar="OPERATOR"
    )
    for name, operator in OPERATORS.items():
        subparser = subparsers.add_parser(
            name, help=operator.__doc__, description=operator.__doc__
        )
        subparser.add_argument("data", help="the folder of input tables")
        subparser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    OPERATORS[args.operator](build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
