"""Run a corpus query on a data folder and save its result."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from feverline.errors import FeverlineError
from feverline.llm.queries import QUERIES, save_result
from feverline.session import get_session


def main(argv: Sequence[str] | None = None) -> int:
    """Run one query and return the exit status."""
    parser = argparse.ArgumentParser(
        prog="python -m feverline.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in QUERIES.items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--data", required=True, help="data folder of Parquet tables"
        )
        subparser.add_argument("--output", required=True, help="folder to write to")
    args = parser.parse_args(argv)
    try:
        save_result(get_session(), args.query, args.data, args.output)
    except FeverlineError as error:
        print(f"feverline: {error}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
