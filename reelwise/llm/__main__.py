"""Command-line interface for corpus queries: ``python -m reelwise.llm <query> --data <folder> --output <folder>``."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Sequence

from reelwise.llm import queries
from reelwise.session import build_session
from reelwise.sources.tables import publish


def main(argv: Sequence[str] | None = None) -> int:
    functions = inspect.getmembers(queries, inspect.isfunction)
    queries_by_name = {
        name: function
        for name, function in functions
        if function.__module__ == queries.__name__
    }
    parser = argparse.ArgumentParser(
        prog="reelwise.llm", description="Apply a corpus operator to a whole table."
    )
    parser.add_argument(
        "query",
        choices=list(queries_by_name),
        metavar="query",
        help="one of: %(choices)s",
    )
    parser.add_argument(
        "--data", required=True, help="folder of <table>.parquet inputs"
    )
    parser.add_argument(
        "--output",
        required=True,
        help="folder that receives the result, and keeps any cache",
    )
    args = parser.parse_args(argv)

    query = queries_by_name[args.query]
    kwargs = (
        {"cache_dir": f"{args.output}/cache"}
        if "cache_dir" in inspect.signature(query).parameters
        else {}
    )
    try:
        publish(
            query(build_session(), args.data, **kwargs), f"{args.output}/result"
        ).show()
    except (FileNotFoundError, ValueError) as error:
        print(f"reelwise.llm: {error}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
