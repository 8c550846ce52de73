"""Run one corpus query on a folder of tables, and save its result."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from cartlake.llm import queries
from cartlake.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = {query.__name__: query for query in queries.ALL}
    parser = ArgumentParser(prog="cartlake.llm", description=__doc__)
    parser.add_argument("name", choices=queries_by_name)
    parser.add_argument(
        "--sources", required=True, help="folder of input tables, in Parquet"
    )
    parser.add_argument(
        "--save", required=True, help="new folder for the result, in Parquet"
    )
    args = parser.parse_args(argv)
    queries_by_name[args.name](build_session(), args.sources).write.parquet(args.save)


if __name__ == "__main__":
    main()
